"""churnkit: player-churn modelling on Spark.

Labels a churned/retained cohort from account tables, rolls raw game events up
into daily activity, builds point-in-time look-back features, repairs missing and
invalid values, rebalances classes, and trains, evaluates and batch-scores a
gradient-boosted classifier.  Every step is a DataFrame-to-DataFrame function so
the whole chain stays one lazy Catalyst plan until an action or a checkpoint.
"""

from churnkit.params import (
    DATA_RANGE,
    SCORE_PERIOD,
    TRAIN_PERIOD,
    Period,
)

__all__ = ["DATA_RANGE", "SCORE_PERIOD", "TRAIN_PERIOD", "Period"]
