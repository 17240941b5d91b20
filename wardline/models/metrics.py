"""Scores predicted classes against labels."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardline.functions.columns import aliased_columns
from wardline.schema import LABEL

_CONFUSION_EXPRESSIONS = {
    "tp": f"count_if(predicted = 1 AND {LABEL} = 1)",
    "fp": f"count_if(predicted = 1 AND {LABEL} = 0)",
    "fn": f"count_if(predicted = 0 AND {LABEL} = 1)",
    "tn": f"count_if(predicted = 0 AND {LABEL} = 0)",
}

METRICS = {
    "accuracy": "zeroifnull(try_divide(tp + tn, tp + fp + fn + tn))",
    "precision": "zeroifnull(try_divide(tp, tp + fp))",
    "recall": "zeroifnull(try_divide(tp, tp + fn))",
    "f1": "zeroifnull(try_divide(2 * tp, 2 * tp + fp + fn))",
    "auc": "(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2",
}


class ConfusionMatrix(NamedTuple):
    """True and false positives, false and true negatives."""

    tp: int = 0
    fp: int = 0
    fn: int = 0
    tn: int = 0

    @classmethod
    def of(cls, scores: DataFrame) -> ConfusionMatrix:
        return cls(*scores.agg(*aliased_columns(_CONFUSION_EXPRESSIONS)).first())

    @classmethod
    def from_tally(cls, counts: np.ndarray) -> ConfusionMatrix:
        return cls(*map(int, counts))

    @property
    def f1(self) -> float:
        return 2 * self.tp / (2 * self.tp + self.fp + self.fn) if self.tp else 0.0

    @property
    def accuracy(self) -> float:
        return (self.tp + self.tn) / sum(self) if any(self) else 0.0


def compute_confusion_counts(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The counts of a ``Confusion``, in its order, from log-odds inside a task."""
    return np.bincount(2 * ~(margins > 0) + (labels == 0), minlength=4)


def with_predicted_class(scores: DataFrame) -> DataFrame:
    return scores.withColumn("predicted", expr("if(probability > 0.5, 1, 0)"))


def classification_metrics(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Outcome counts, accuracy, precision, recall, F1 and AUC over the rows that have a label.

    The AUC is that of the hard classes, the mean of sensitivity and specificity, and is null
    unless both labels occur. The other metrics are 0 where their denominator is.
    """
    return (
        scores.groupBy(*by)
        .agg(*aliased_columns(_CONFUSION_EXPRESSIONS))
        .select("*", *aliased_columns(METRICS))
    )
