"""Builds one feature row per stay from lookback statistics and lab measurement frequencies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from wardline.functions.clinical import RISK_FLAG, WARD_INDICATORS, risk_points
from wardline.functions.columns import aliased_columns, quoted, vector_sql, with_columns
from wardline.functions.statistics import variance
from wardline.operators.activity import count_name, rate_name, with_rolling_counts
from wardline.operators.panel import truncate_and_align, filter_to_lookback
from wardline.operators.quantiles import aggregate_with_quantiles
from wardline.operators.stays import Stays
from wardline.operators.trailing import summarize_trailing
from wardline.schema import (
    ANCHOR,
    DEFAULT_LOOKBACK,
    DEFAULT_WINDOW,
    FEED_SPEC,
    LABEL,
    LABS,
    MEASURES,
    OFFSET,
    WINDOW_LABS,
    PanelSpec,
)

# Statistics computed for each column over the lookback period, in the models' feature order.
_COLUMN_STATISTICS = {
    "sofa": ("max",),
    "unit1": ("max",),
    "unit2": ("max",),
    "unit3": ("max",),
    "hr": ("median", "max", "std"),
    "map_bp": ("median", "min"),
    "o2sat": ("mean", "std"),
    "resp": ("median", "max", "std"),
    "sbp": ("median", "min", "std"),
    "hct": ("median", "min"),
    "potassium": ("mean",),
    "glucose": ("mean", "std"),
    "temp_c": ("mean", "min"),
    "dbp": ("mean",),
    "wbc": ("median", "min", "std"),
    "etco2": ("mean",),
    "baseexcess": ("mean",),
    "hco3": ("mean",),
    "fio2": ("mean", "std"),
    "sao2": ("mean",),
    "ast": ("mean",),
    "lactate": ("mean",),
    "magnesium": ("mean",),
    "phosphate": ("mean",),
    "troponini": ("mean",),
    "hgb": ("mean",),
    "ptt": ("mean",),
    "platelets": ("mean",),
    "age": ("mean",),
    "hospadmtime": ("mean",),
    "ph": ("std", "median"),
}
_FLAGS = {"sofa": RISK_FLAG, **WARD_INDICATORS}
_READINGS = tuple(name for name in _COLUMN_STATISTICS if name not in _FLAGS)
_UNPACKED_READINGS = {
    name: f"get(_readings, {index})" for index, name in enumerate(_READINGS)
}

_AGG_TEMPLATES = {
    "mean": "avg({c})",
    "min": "min({c})",
    "max": "max({c})",
    "std": "stddev_samp({c})",
}
# A long stay's variance is merged from partial aggregates, which could leave rounding error when all values are equal.
_MERGED_AGG_TEMPLATES = {**_AGG_TEMPLATES, "std": f"sqrt({variance('{c}')})"}

RATES = tuple(map(rate_name, LABS))


def get_column_statistics(window: int = DEFAULT_WINDOW) -> dict[str, tuple[str, ...]]:
    return {
        **_COLUMN_STATISTICS,
        **{count_name(lab, window): ("mean",) for lab in WINDOW_LABS},
    }


def feature_names(window: int = DEFAULT_WINDOW) -> tuple[str, ...]:
    """Return the 81 feature names in feature table order."""
    stat_columns = [
        f"{column}__{stat}"
        for column, stats in get_column_statistics(window).items()
        for stat in stats
    ]
    return (ANCHOR, "gender", *stat_columns, *RATES)


FEATURES = feature_names()


def summarize_stays(
    stays: Stays,
    statistics: Mapping[str, Sequence[str]],
    by: Sequence[str] = (),
    others: Mapping[str, str] | None = None,
) -> DataFrame:
    """Group by stay and ``by``, computing ``COLUMN__STATISTIC`` columns and any extra aggregates in ``others``.

    Supported statistics are mean, min, max, exact median and sample std. All of them ignore nulls.
    """
    group_columns, others = [stays.spec.key, *by], others or {}
    # Short stays fit in a task by definition, so only values from long stays count towards the size limit.
    return stays.map(
        lambda df: _aggregate(
            df, group_columns, statistics, others, _AGG_TEMPLATES, n_rows=0
        ),
        lambda df: _aggregate(
            df,
            group_columns,
            statistics,
            others,
            _MERGED_AGG_TEMPLATES,
            stays.slicing.n_rows,
        ),
    ).rows()


def _aggregate(
    df: DataFrame,
    group_columns: Sequence[str],
    statistics: Mapping[str, Sequence[str]],
    others: Mapping[str, str],
    templates: Mapping[str, str],
    n_rows: int,
) -> DataFrame:
    outputs = {
        f"{column}__{stat}": (column, stat)
        for column, stats in statistics.items()
        for stat in stats
    }
    medians = {
        column: {alias: 0.5}
        for alias, (column, stat) in outputs.items()
        if stat == "median"
    }
    agg_exprs = {
        alias: templates[stat].format(c=quoted(column))
        for alias, (column, stat) in outputs.items()
        if stat != "median"
    }
    return aggregate_with_quantiles(
        df, group_columns, {**agg_exprs, **others}, medians, n_rows * len(medians)
    )


def stay_features(
    stays: Stays,
    window: int = DEFAULT_WINDOW,
    lookback: int = DEFAULT_LOOKBACK,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the feature table: key, the per-stay columns in ``keep``, label and the 81 features.

    Stays are truncated at onset. Lab counts and rates use the whole panel. All other features use
    rows from ``lookback`` hours before the anchor that have a non-null gender. Stays with no such
    rows are dropped.
    """
    return _summarize(
        _recent_rows(_build_packed_panel(stays), window, lookback), window, keep
    )


def panel_features(
    panel: Stays, window: int = DEFAULT_WINDOW, lookback: int = DEFAULT_LOOKBACK
) -> DataFrame:
    """Build the feature table from a stored panel without truncating it again or recomputing offsets.

    Stays that share a key are merged into one, using their maximum label and anchor.
    """
    merged = _pack_readings(panel).with_totals(
        {"_label": ("max", LABEL), "_anchor": ("max", ANCHOR)}
    )
    return _summarize(
        _recent_rows(
            merged.with_columns({LABEL: "_label", ANCHOR: "_anchor"}), window, lookback
        ),
        window,
    )


def features_for_lookbacks(
    stays: Stays, lookbacks: Sequence[int], window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Build the feature table for each ``lookback``, shuffling the rows only once."""
    recent = _replicate_for_values(
        _recent_rows(_build_packed_panel(stays), window, max(lookbacks)),
        "lookback",
        lookbacks,
    )
    return _summarize(recent.where(f"{OFFSET} >= -lookback"), window, ["lookback"])


def features_ahead_of_anchor(
    stays: Stays,
    leads: Sequence[int],
    window: int = DEFAULT_WINDOW,
    lookback: int = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Build the feature table as of ``lead_hours`` before the anchor, with the final label.

    Rolling counts are backward-looking, so they are computed once and reused for every lead time.
    """
    with_counts = with_rolling_counts(
        truncate_and_align(_pack_readings(stays).in_bounded_tasks(len(leads))),
        WINDOW_LABS,
        window,
    )
    hourly = _replicate_for_values(
        with_counts.slices_in_bounded_tasks(len(leads)), "lead_hours", leads
    )
    truncated = _with_lab_totals(
        hourly.where(f"{OFFSET} <= -lead_hours"), by=["lead_hours"]
    )
    realigned = truncated.with_columns(
        {ANCHOR: "_last_hour", OFFSET: f"{stays.spec.time} - _last_hour"}
    )
    return _summarize(filter_to_lookback(realigned, lookback), window, ["lead_hours"])


def features_at_every_hour(
    stays: Stays, window: int = DEFAULT_WINDOW, lookback: int = DEFAULT_LOOKBACK
) -> DataFrame:
    """Build the feature table as of each recorded hour up to the anchor, with that hour also in the time column.

    Rolling and running counts are backward-looking, so they are computed once. Short stays are then summarized in a
    single pass. For long stays, each row is exploded to every hour whose lookback includes it, then aggregated.
    """
    time_column = stays.spec.time
    count_aggs = {f"_n_{lab}": ("sum", stays.observed(lab)) for lab in LABS}
    panel = truncate_and_align(
        _pack_readings(stays).in_bounded_tasks(lookback + 1)
    ).where(f"{OFFSET} <= 0")
    hourly = (
        with_rolling_counts(panel, WINDOW_LABS, window)
        .with_running(count_aggs)
        .slices_in_bounded_tasks(lookback + 1)
    )
    hourly = hourly.with_columns(
        {**_UNPACKED_READINGS, "_lab_counts": f"array({', '.join(count_aggs)})"}
    )
    # A row with a null gender still contributes its hour and lab counts, but its other values are ignored.
    hourly = hourly.with_columns(
        {
            name: f"if(gender IS NULL, NULL, {quoted(name)})"
            for name in get_column_statistics(window)
        }
    )

    def summarize_short_stays(df: DataFrame) -> DataFrame:
        statistics = {**get_column_statistics(window), "gender": ("max",)}
        summary_df = summarize_trailing(
            df, stays.spec, statistics, lookback, [LABEL, "_lab_counts"]
        )
        return summary_df.withColumnsRenamed(
            {time_column: "_hour", "gender__max": "gender"}
        )

    def summarize_long_stays(df: DataFrame) -> DataFrame:
        exploded_df = with_columns(
            df,
            {
                "_hour": f"explode(sequence({time_column}, {time_column} + least({lookback}, -{OFFSET})))"
            },
        )
        extra_aggs = {
            "gender": "max(gender)",
            "_lab_counts": f"max(_lab_counts) FILTER (WHERE {time_column} = _hour)",
        }
        group_columns = [stays.spec.key, LABEL, "_hour"]
        n_rows = stays.slicing.n_rows * (lookback + 1)
        return _aggregate(
            exploded_df,
            group_columns,
            get_column_statistics(window),
            extra_aggs,
            _MERGED_AGG_TEMPLATES,
            n_rows,
        )

    features_df = (
        hourly.map(summarize_short_stays, summarize_long_stays)
        .rows()
        .where("gender IS NOT NULL AND _lab_counts IS NOT NULL")
    )
    column_exprs = {time_column: "_hour", ANCHOR: "_hour", **_rate_expressions("_hour")}
    return with_columns(features_df, column_exprs).selectExpr(
        stays.spec.key, time_column, LABEL, *map(quoted, feature_names(window))
    )


def _rate_expressions(hour_column: str) -> dict[str, str]:
    return {
        rate: f"try_divide(get(_lab_counts, {index}), {hour_column})"
        for index, rate in enumerate(RATES)
    }


def _pack_readings(stays: Stays) -> Stays:
    """Pack the readings into one array column so window operators copy them in bulk instead of field by field."""
    unused_columns = [name for name in MEASURES if name not in _READINGS]
    return stays.with_columns({"_readings": vector_sql(_READINGS), **_FLAGS}).drop(
        *_READINGS, *unused_columns
    )


def _build_packed_panel(stays: Stays) -> Stays:
    return truncate_and_align(_pack_readings(stays.short_in_bounded_tasks()))


def _recent_rows(panel: Stays, window: int, lookback: int) -> Stays:
    """Return the lookback rows with lab counts. Earlier rows are only counted, so their readings are nulled first."""
    panel = panel.with_columns(
        {"_readings": f"if({OFFSET} >= {-lookback}, _readings, NULL)"}
    )
    return filter_to_lookback(
        with_rolling_counts(_with_lab_totals(panel), WINDOW_LABS, window), lookback
    )


def _replicate_for_values(stays: Stays, column: str, values: Sequence[int]) -> Stays:
    values_sql = ", ".join(str(int(value)) for value in dict.fromkeys(values))
    return stays.with_columns({column: f"explode(array({values_sql}))"})


def _with_lab_totals(panel: Stays, by: Sequence[str] = ()) -> Stays:
    """Add per-stay totals to every row so the wide aggregation only needs to read the lookback rows."""
    count_aggs = {f"_n_{lab}": ("sum", panel.observed(lab)) for lab in LABS}
    totals = panel.with_totals(
        {"_last_hour": ("max", panel.spec.time), **count_aggs}, by
    )
    return totals.with_columns({"_lab_counts": f"array({', '.join(count_aggs)})"}).drop(
        *count_aggs
    )


def _summarize(recent: Stays, window: int, by: Sequence[str] = ()) -> DataFrame:
    summary_df = summarize_stays(
        recent.where("gender IS NOT NULL").with_columns(_UNPACKED_READINGS),
        get_column_statistics(window),
        by=[*by, LABEL, ANCHOR, "_last_hour"],
        others={"gender": "max(gender)", "_lab_counts": "first(_lab_counts)"},
    )
    features_df = with_columns(summary_df, _rate_expressions("_last_hour"))
    return features_df.selectExpr(
        recent.spec.key, *by, LABEL, *map(quoted, feature_names(window))
    )


def nest_features(features_df: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Nest the feature table into one struct per source column and a single ``freq`` array."""
    feature_columns = set(feature_names(window))
    structs = []
    for column, stats in get_column_statistics(window).items():
        fields = ", ".join(
            quoted(f"{column}__{stat}") + f" AS {stat}" for stat in stats
        )
        structs.append(f"struct({fields}) AS {quoted(column)}")
    passthrough_columns = [
        quoted(name) for name in features_df.columns if name not in feature_columns
    ]
    return features_df.selectExpr(
        *passthrough_columns, ANCHOR, "gender", *structs, f"{vector_sql(RATES)} AS freq"
    )


def risk_scores(panel: Stays, lookback: int = DEFAULT_LOOKBACK) -> DataFrame:
    """Score each stay from 0 to 4 by adding the risk points for its worst lookback hour and for its medians."""
    summary_df = summarize_stays(
        filter_to_lookback(panel, lookback),
        {"sbp": ["median"], "resp": ["median"]},
        by=[LABEL],
        others={"hour_points": f"max({risk_points()})"},
    ).withColumnsRenamed({"sbp__median": "sbp_median", "resp__median": "resp_median"})
    median_points = risk_points("sbp_median", "resp_median")
    score = f"hour_points + {median_points}"
    return with_columns(
        summary_df,
        {
            "median_points": median_points,
            "score": score,
            "flag": f"if({score} > 0, 1, 0)",
        },
    )


def join_feature_tables(key: str, *dfs: DataFrame, how: str = "inner") -> DataFrame:
    """Join feature tables on ``key``, a patient or row ID. It is unique in each table, so the join has no skew."""
    columns = [name for df in dfs for name in df.columns if name != key]
    if duplicates := sorted({name for name in columns if columns.count(name) > 1}):
        raise ValueError(f"more than one block has the columns {duplicates}")
    return reduce(lambda left, right: left.join(right, key, how), dfs)


def stay_maxima(
    df: DataFrame, columns: Sequence[str] = (), spec: PanelSpec = FEED_SPEC
) -> DataFrame:
    """Return the label and the maximum of each column per stay."""
    max_exprs = {
        LABEL: f"max(if({spec.event} = 1, 1, 0))",
        **{name: f"max({quoted(name)})" for name in columns},
    }
    return df.groupBy(spec.key).agg(*aliased_columns(max_exprs))
