"""Standardisation: centre each feature by its mean and scale by its population deviation."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Standardizer:
    names: list
    means: list
    deviations: list

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Standardizer":
        return cls(**json.loads(text))

    def apply(self, df: DataFrame, keep=("user_id", "is_churned")) -> DataFrame:
        """``(x - mean) / sd`` per feature, or ``x - mean`` for a constant feature."""
        exprs = []
        for name, mean, sd in zip(self.names, self.means, self.deviations):
            centred = F.col(name).cast("double") - F.lit(mean or 0.0)
            exprs.append((centred / F.lit(sd) if sd else centred).alias(name))
        kept = [c for c in keep if c in df.columns]
        return df.select(*kept, *exprs)


def fit_standardizer(df: DataFrame, names) -> Standardizer:
    """Means and population deviations of ``names`` in one aggregate."""
    aggs = []
    for i, name in enumerate(names):
        aggs += [F.avg(F.col(name).cast("double")).alias(f"m{i}"), F.stddev_pop(F.col(name).cast("double")).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return Standardizer(list(names), [row[f"m{i}"] for i in range(len(names))],
                        [row[f"s{i}"] for i in range(len(names))])
