"""Select a model's alarm threshold and backtest how often and how early it would raise alarms on a ward."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardline.models.curves import (
    DEFAULT_THRESHOLD,
    best_thresholds,
    evaluate_at_threshold,
    score_curves,
)
from wardline.models.trees import SavedTrees
from wardline.operators.cohorts import filter_by_dataset
from wardline.operators.features import FEATURES, features_at_every_hour
from wardline.operators.panel import stay_anchors
from wardline.operators.stays import Stays
from wardline.operators.vectors import FeatureVectors
from wardline.schema import ANCHOR, LABEL, PanelSpec
from wardline.sources.workspace import write_and_read

_COUNTS = ("scored_hours", "alarm_hours", "n_episodes")


def choose_thresholds(scores: DataFrame, output: str) -> DataFrame:
    """Select a threshold per ``model_name`` on the validation set and evaluate it on the validation and test sets.

    Writes the ``curves`` of both datasets and the ``thresholds``.
    """
    group_cols = ["model_name", "dataset"]
    curves = write_and_read(
        score_curves(filter_by_dataset(scores, "val", "test"), group_cols),
        f"{output}/curves",
    )
    thresholds = write_and_read(
        best_thresholds(curves, ["model_name"], "dataset = 'val'"),
        f"{output}/thresholds",
    )
    return evaluate_at_threshold(curves.join(thresholds, "model_name"), group_cols)


def backtest(
    hours: DataFrame,
    model: SavedTrees,
    output: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score every hour of each stay up to its anchor using point-in-time features, and summarize the alarms.

    Writes the probabilities to ``hourly_scores``. See ``summarize_alarms`` for the result.
    """
    features = FeatureVectors.of(features_at_every_hour(Stays.of(hours)), FEATURES)
    scores = model.score(features).select("id", "iculos", "probability")
    return summarize_alarms(
        write_and_read(scores, f"{output}/hourly_scores"),
        stay_anchors(hours),
        threshold,
    )


def summarize_alarms(
    scores: DataFrame, anchors: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Aggregate the scores per ``iculos`` hour into alarm statistics for each stay in ``anchors``.

    An alarm fires when the probability exceeds the threshold. An episode is a run of consecutive alarm hours;
    unscored hours do not interrupt it. ``warning_hours`` is the lead time from the start of the episode to
    onset, and is null unless an alarm fires in the onset hour.
    """
    hourly_alarms = Stays.of(
        scores.withColumn("alarm", scores["probability"] > threshold),
        PanelSpec("id", ("iculos",)),
    )
    is_episode_start = "alarm AND recent_alarms = 1"
    alarm_stats = hourly_alarms.with_trailing(
        {"recent_alarms": ("sum", "int(alarm)")}, 1
    ).aggregate(
        {
            **dict(
                zip(
                    _COUNTS,
                    ("count(*)", "count_if(alarm)", f"count_if({is_episode_start})"),
                )
            ),
            "peak_probability": "max(probability)",
            "first_alarm_hour": "min(iculos) FILTER (WHERE alarm)",
            "last_alarm_hour": "max(iculos) FILTER (WHERE alarm)",
            "last_start": f"max(iculos) FILTER (WHERE {is_episode_start})",
        }
    )
    warning_hours_expr = f"if({LABEL} = 1 AND last_alarm_hour = {ANCHOR}, {ANCHOR} - last_start, NULL) AS warning_hours"
    all_stays = anchors.join(alarm_stats, "id", "left").fillna(0, list(_COUNTS))
    return all_stays.selectExpr(
        "* EXCEPT (last_alarm_hour, last_start)", warning_hours_expr
    )
