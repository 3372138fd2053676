"""Default parameters of the churn jobs.

Every operator takes these as keyword arguments; the values here are only the
defaults a caller gets when it passes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Period:
    """A half-open day range ``[start, end)``."""

    start: dt.date
    end: dt.date

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    def shifted(self, days_before_start: int = 0) -> "Period":
        return Period(self.start - dt.timedelta(days=days_before_start), self.end)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def period(start, end) -> Period:
    return Period(as_date(start), as_date(end))


def period_until(today, start="2019-01-01", gap_days: int = 30) -> Period:
    """The default churn window: from ``start`` up to ``gap_days`` before ``today``.

    A player whose last login falls in it has then been silent for at least
    ``gap_days`` days by ``today``.
    """
    return Period(as_date(start), as_date(today) - dt.timedelta(days=gap_days))


# Churn month used for training and the following month used for scoring.
TRAIN_PERIOD = Period(dt.date(2019, 9, 1), dt.date(2019, 10, 1))
SCORE_PERIOD = Period(dt.date(2019, 10, 1), dt.date(2019, 11, 1))

# Days covered by the daily activity tables.
DATA_RANGE = Period(dt.date(2019, 1, 1), dt.date(2020, 1, 1))

# The game's project id in the account table, and the payment channels that count as spend.
GAME_PROJECT = 1234
PAYMENT_PROJECTS = (10, 20, 30)

# Inclusive level band a labelled player must be in on the anchor day.
LEVEL_BAND = (1, 100)

# A retained player started more than this many days before the churn month and
# was still seen more than this many days after it.
RETENTION_GAP_DAYS = 30

# Seed of every key hash (anchor draw, hold-out split, oversampling).
SEED = 42

# Date at which ages are computed.
AS_OF = dt.date(2019, 11, 1)

# Look-back windows as inclusive day offsets before the anchor; the anchor day is day 1.
WINDOWS = ((1, 3), (4, 10), (11, 17), (18, 24), (25, 31))

# Probability above which a player is predicted to churn.
CHURN_THRESHOLD = 0.28554

# Oversampling target (churned rows / retained rows) and neighbour count.
SMOTE_RATIO = 0.15
SMOTE_NEIGHBOURS = 5

# Share of players held out for validation.
HOLDOUT_SHARE = 0.25

# Plausible age range; ages outside it are repaired.
AGE_BAND = (7, 80)

# Client session end reasons that count as a technical disconnect.
TECHNICAL_END_REASONS = ("disconnect", "timeout", "crash")

# Boosted-tree settings: 100 trees at learning rate 0.1, seeded.
GBT_TREES = 100
GBT_STEP = 0.1
GBT_DEPTH = 5
GBT_MIN_ROWS_PER_NODE = 20
GBT_BINS = 255

# The 65 model features, in the order the classifier receives them.
MODEL_FEATURES = (
    "session_amt_1", "disconnect_amt_1", "age", "level", "session_amt_5", "trans_amt_2",
    "sess_with_abusers_amt_1", "trans_amt_1", "leavings_rate_1", "session_player_1",
    "session_amt_4", "session_amt_2", "reports_amt_1", "gender", "trans_amt_5", "trans_amt_3",
    "sess_with_abusers_amt_2", "session_amt_3", "win_rate_1", "trans_amt_4", "reports_amt_2",
    "disconnect_amt_5", "reports_amt_4", "days_between_fl_df", "avg_min_ping_1", "kd_1",
    "disconnect_amt_2", "reports_amt_5", "reports_amt_3", "has_return_date", "has_phone_number",
    "disconnect_amt_3", "sess_with_abusers_amt_5", "disconnect_amt_4", "session_player_5", "kd_5",
    "gold_spent_1", "session_player_2", "session_player_3", "session_player_4", "silver_spent_4",
    "silver_spent_2", "kd_3", "avg_min_ping_2", "win_rate_3", "leavings_rate_2", "pay_amt_1",
    "pay_amt_5", "win_rate_5", "donate_total", "silver_spent_1", "sess_with_abusers_amt_3",
    "leavings_rate_5", "avg_min_ping_5", "avg_min_ping_3", "leavings_rate_3", "gold_spent_2",
    "silver_spent_5", "gold_spent_4", "gold_spent_5", "silver_spent_3", "gold_spent_3",
    "days_between_reg_fl", "avg_min_ping_4", "pay_amt_2",
)
