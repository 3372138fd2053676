"""Command line: ``python -m churnkit <job> <tables_dir> [--store DIR] [--show N]``.

Runs one job over a folder of raw tables and prints its first rows.  The store
folder defaults to a subfolder of the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from churnkit.plans import cohort_jobs, daily_jobs, feature_jobs, loading, model_jobs
from churnkit.session import build_session
from churnkit.streaming import jobs as stream_jobs

JOBS = {
    "cohort": cohort_jobs.churn_sample_table,
    "profiles": cohort_jobs.profile_table,
    "load": loading.load_churn_tables,
    "load-current": loading.load_current_period,
    "audit": loading.load_audit,
    "export": loading.export_churn_csv,
    "refresh": loading.refresh_daily_range,
    "features": feature_jobs.raw_feature_matrix,
    "clean": feature_jobs.clean_feature_matrix,
    "train": model_jobs.train_churn_model,
    "score": model_jobs.batch_score_churn,
    "train-and-score": model_jobs.train_then_score,
    "stream-logins": stream_jobs.stream_daily_logins,
    **{f"daily-{name}": getattr(daily_jobs, f"daily_{name}_table")
       for name in ("payments", "reports", "abusers", "logins", "pings", "sessions", "shop")},
}

STORE_AWARE = {"load", "load-current", "audit", "export", "refresh", "features", "clean", "train", "score", "train-and-score"}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="churnkit")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--store", default=None, help="folder for materialised tables, models and outputs")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    kwargs = {"store_root": args.store} if args.store and args.job in STORE_AWARE else {}
    JOBS[args.job](spark, args.tables_dir, **kwargs).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
