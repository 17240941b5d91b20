"""Evaluate probabilities at every threshold. Patients at or above a threshold are predicted positive, so ties are grouped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, to_json

from wardline.functions.columns import aliased_columns, with_columns
from wardline.models.metrics import METRICS
from wardline.operators.stays import Stays
from wardline.schema import LABEL, PanelSpec
from wardline.sources.workspace import materialize

DEFAULT_THRESHOLD = 0.5

_RATE_EXPRESSIONS = {
    "recall": "try_divide(tp, tp + fn)",
    "false_alarm_rate": "try_divide(fp, fp + tn)",
    "precision": METRICS["precision"],
    "f1": METRICS["f1"],
}


def score_curves(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's ROC and precision-recall curves, with one point per distinct ``probability``.

    Each point has the ``positives`` and ``negatives`` counts at that exact probability, plus the confusion counts
    and rates using it as the threshold. The running totals are partitioned across tasks, as for a long stay.
    """
    class_counts = {
        "positives": f"count_if({LABEL} = 1)",
        "negatives": f"count_if({LABEL} = 0)",
    }
    counts_df = (
        scores_df.where(f"{LABEL} IN (0, 1)")
        .groupBy(*group_cols, "probability")
        .agg(*aliased_columns(class_counts))
    )
    points_df = materialize(
        counts_df.withColumns(
            {"curve": to_json(struct(*group_cols)), "place": -col("probability")}
        )
    )
    panel = Stays.of(points_df, PanelSpec("curve", ("place",)))
    panel = panel.with_running({"tp": ("sum", "positives"), "fp": ("sum", "negatives")})
    panel = panel.with_totals(
        {"all_positives": ("sum", "positives"), "all_negatives": ("sum", "negatives")}
    )
    confusion_counts = panel.with_columns(
        {"fn": "all_positives - tp", "tn": "all_negatives - fp"}
    )
    return with_columns(
        confusion_counts.rows(
            *group_cols, "probability", *class_counts, "tp", "fp", "fn", "tn"
        ),
        _RATE_EXPRESSIONS,
    )


def best_thresholds(
    curves_df: DataFrame, group_cols: Sequence[str], filter_expr: str
) -> DataFrame:
    """Select each group's threshold with the highest F1 among the points matching ``filter_expr``.

    Ties go to the higher threshold. Fall back to the default if no matching point has a true positive.
    """
    best_threshold_expr = f"max(struct(f1, probability)) FILTER (WHERE tp > 0 AND ({filter_expr})).probability"
    return curves_df.groupBy(*group_cols).agg(
        coalesce(expr(best_threshold_expr), lit(DEFAULT_THRESHOLD)).alias("threshold")
    )


def evaluate_at_threshold(curves_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each curve's confusion counts and F1 at its ``threshold``, along with its ranking metrics.

    ``roc_auc`` gives ties half credit, and ``average_precision`` is the mean precision over positive patients.
    Both are null unless both classes are present.
    """
    n_pairs_expr = "double(sum(positives)) * sum(negatives)"
    metric_exprs = {
        "tp": "sum(if(probability >= threshold, positives, 0))",
        "fp": "sum(if(probability >= threshold, negatives, 0))",
        "fn": "sum(if(probability < threshold, positives, 0))",
        "tn": "sum(if(probability < threshold, negatives, 0))",
        "roc_auc": f"try_divide(sum(positives * (tn + negatives / 2)), {n_pairs_expr})",
        "average_precision": f"if({n_pairs_expr} > 0, try_divide(sum(positives * precision), sum(positives)), NULL)",
    }
    metrics_df = (
        curves_df.groupBy(*group_cols, "threshold")
        .agg(*aliased_columns(metric_exprs))
        .withColumn("f1", expr(METRICS["f1"]))
    )
    return metrics_df.select(
        *group_cols,
        "threshold",
        "tp",
        "fp",
        "fn",
        "tn",
        "f1",
        "roc_auc",
        "average_precision",
    )
