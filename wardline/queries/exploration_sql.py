"""DuckDB reference SQL for the exact (non-approximate) queries in ``exploration``."""

from collections.abc import Sequence

from wardline.operators.features import FEATURES, RATES
from wardline.operators.sequences import INPUT_VITALS, NETWORK_INPUTS
from wardline.queries.features_sql import LAB_COUNTS_CTE
from wardline.queries.inputs_sql import (
    ACTIVITY_CTES,
    FEATURE_CTES,
    PANEL_CTES,
    build_query,
    build_unpivot_subquery,
)
from wardline.queries.sequences_sql import INPUT_CTES
from wardline.schema import LABS, PANEL_FIELDS

_QUARTILES = "quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3"
_VALUES = f"known AS (SELECT * FROM {build_unpivot_subquery('features', FEATURES, 'label')} WHERE value IS NOT NULL)"
_DEMOGRAPHICS = """demographics AS (
    SELECT id, label, max(gender) AS gender, max(age) AS age, max(iculos) AS iculos FROM panel GROUP BY id, label)"""
_STUDIED = "studied AS (SELECT * REPLACE (time_bm::INT AS time_bm) FROM steps WHERE dataset IN ('train', 'val'))"


def _completeness_sql(table: str, columns: Sequence[str]) -> str:
    return f"""SELECT *, (row_number() OVER (ORDER BY pct_label0 DESC NULLS LAST, feature))::INT AS completeness_rank
        FROM (
            SELECT feature, 100 * avg((value IS NOT NULL)::INT) FILTER (label = 0) AS pct_label0,
                100 * avg((value IS NOT NULL)::INT) FILTER (label = 1) AS pct_label1
            FROM {build_unpivot_subquery(table, columns, "label")} GROUP BY feature)"""


def _pearson_corr_sql(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


PATIENT_DEMOGRAPHICS = build_query(
    *PANEL_CTES, _DEMOGRAPHICS, "SELECT * FROM demographics"
)

CATEGORY_COUNTS = build_query(
    *PANEL_CTES,
    _DEMOGRAPHICS,
    f"""SELECT feature AS attribute, value::INT AS category, count(*) AS n_patients,
        count(*) FILTER (label = 0) AS n_label0, count(*) FILTER (label = 1) AS n_label1
    FROM {build_unpivot_subquery("demographics", ["label", "gender"], "label")} WHERE value IS NOT NULL GROUP BY ALL""",
)

DESCRIBE_LAB_COUNTS = build_query(
    *PANEL_CTES,
    LAB_COUNTS_CTE,
    f"""SELECT feature, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS lowest,
        {_QUARTILES}, max(value) AS highest
    FROM {build_unpivot_subquery("lab_counts", [f"n_{name}" for name in ("rows", *LABS)], "id")} GROUP BY feature""",
)

PANEL_COMPLETENESS = build_query(
    *PANEL_CTES,
    _completeness_sql("(SELECT * FROM panel WHERE time_bm >= -10)", PANEL_FIELDS),
)

FEATURE_COMPLETENESS = build_query(
    *FEATURE_CTES, _completeness_sql("features", ["id", "label", *FEATURES])
)

ROLLING_COUNT_DISTRIBUTION = build_query(
    *ACTIVITY_CTES,
    f"""SELECT feature[8:] AS lab, label, value::INT AS window_count, count(*) AS n_rows,
        count(*) / any_value(class_rows) AS share
    FROM {build_unpivot_subquery("activity", [f"5w_sum_{lab}" for lab in LABS], "label")}
    JOIN (SELECT label, count(*) AS class_rows FROM panel GROUP BY label) USING (label) GROUP BY ALL""",
)

BINNED_RATE_DISTRIBUTION = build_query(
    *FEATURE_CTES,
    _VALUES,
    """SELECT feature, label, CASE WHEN value > 0.15 AND value < 0.5 THEN 0.5 ELSE round(value) END AS bin,
        count(*) AS n_patients, count(*) / any_value(class_size) AS share
    FROM known JOIN (SELECT label, count(*) AS class_size FROM features GROUP BY label) USING (label)
    WHERE starts_with(feature, '5w_sum_') GROUP BY ALL""",
)

FEATURE_HISTOGRAMS = build_query(
    *FEATURE_CTES,
    _VALUES,
    f"""extents AS (
        SELECT feature, label, count(*) AS n, min(value) AS lowest, max(value) - min(value) AS span, {_QUARTILES}
        FROM known GROUP BY ALL)""",
    """layouts AS (
        SELECT *, CASE WHEN span < 1e-9 THEN 1 ELSE least(50, greatest(1, CASE WHEN q3 - q1 < 1e-9
                THEN floor(sqrt(n)) ELSE ceil(span * cbrt(n) / (2 * (q3 - q1)) - 1e-9) END)) END::INT AS k,
            CASE WHEN span < 1e-9 THEN 0 ELSE span / k END AS width
        FROM extents)""",
    """placed AS (
        SELECT feature, label, value,
            CASE WHEN width = 0 THEN 0 ELSE least(k - 1, floor((value - lowest) / width + 1e-9)) END::INT AS bin_no
        FROM known JOIN layouts USING (feature, label))""",
    """SELECT feature, label, bin_no, lowest, width, count(value) AS n_patients,
        count(value) / nullif(any_value(n) * width, 0) AS density
    FROM (SELECT *, unnest(range(k))::INT AS bin_no FROM layouts) LEFT JOIN placed USING (feature, label, bin_no)
    GROUP BY feature, label, bin_no, lowest, width""",
)

FEATURE_DENSITIES = build_query(
    *FEATURE_CTES,
    _VALUES,
    """spreads AS (
        SELECT feature, label, stddev_samp(value) * count(*) ^ -0.2 AS h, min(value) AS lowest, max(value) AS highest
        FROM known GROUP BY ALL HAVING stddev_samp(value) >= 1e-9)""",
    """points AS (
        SELECT *, lowest - 3 * h + point_no * (highest - lowest + 6 * h) / 199 AS x
        FROM (SELECT *, unnest(range(200))::INT AS point_no FROM spreads))""",
    """curves AS (
        SELECT feature, label, point_no, x, avg(exp(-pow((x - value) / h, 2) / 2) / h / sqrt(2 * pi())) AS height
        FROM points JOIN known USING (feature, label) GROUP BY ALL)""",
    "SELECT feature, label, point_no, x, CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density FROM curves",
)

FEATURE_BOX_STATS = build_query(
    *FEATURE_CTES,
    _VALUES,
    f"""marked AS (
        SELECT *, value < q1 - 1.5 * (q3 - q1) - 1e-9 OR value > q3 + 1.5 * (q3 - q1) + 1e-9 AS outlier
        FROM known JOIN (SELECT feature, label, {_QUARTILES} FROM known GROUP BY ALL) USING (feature, label))""",
    """SELECT feature, label, count(*) AS n, q1, median, q3, least(q1, min(value) FILTER (NOT outlier)) AS low_whisker,
        greatest(q3, max(value) FILTER (NOT outlier)) AS high_whisker, count(*) FILTER (outlier) AS n_outliers
    FROM marked GROUP BY feature, label, q1, median, q3""",
)

CLASS_TRAJECTORIES = build_query(
    *INPUT_CTES,
    _STUDIED,
    f"""SELECT label, time_bm, feature, count(*) AS n_rows, avg(value) AS mean
    FROM {build_unpivot_subquery("studied", NETWORK_INPUTS[:-1], "label, time_bm")} GROUP BY ALL""",
)

LABEL_CORRELATION_BY_OFFSET = build_query(
    *INPUT_CTES,
    _STUDIED,
    f"""SELECT time_bm, feature, count(*) AS n_rows, {_pearson_corr_sql("value", "label")} AS r
    FROM {build_unpivot_subquery("studied", [*INPUT_VITALS, *RATES], "label, time_bm")} WHERE time_bm <= 0 GROUP BY ALL""",
)

STRONGEST_SIGNAL_BY_OFFSET = f"""SELECT * FROM ({LABEL_CORRELATION_BY_OFFSET}) WHERE r IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY time_bm ORDER BY abs(r) DESC, feature) = 1"""

VITAL_CORRELATION_MATRIX = build_query(
    *INPUT_CTES,
    _STUDIED,
    f"""anchored AS (
        SELECT * FROM {build_unpivot_subquery("studied", [*INPUT_VITALS, "label"], "row_id, time_bm")} WHERE time_bm = 0)""",
    f"""SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_rows, {_pearson_corr_sql("a.value", "b.value")} AS r
    FROM anchored a JOIN anchored b USING (row_id) GROUP BY ALL""",
)


def _table_counts_sql(**tables: str) -> str:
    count_queries = [
        f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM ({sql})"
        for name, sql in tables.items()
    ]
    return " UNION ALL ".join(count_queries)


COHORT_REPORT = _table_counts_sql(
    panel_completeness=PANEL_COMPLETENESS,
    feature_completeness=FEATURE_COMPLETENESS,
    patient_demographics=PATIENT_DEMOGRAPHICS,
    category_counts=CATEGORY_COUNTS,
    describe_lab_counts=DESCRIBE_LAB_COUNTS,
    rolling_count_distribution=ROLLING_COUNT_DISTRIBUTION,
    binned_rate_distribution=BINNED_RATE_DISTRIBUTION,
    feature_histograms=FEATURE_HISTOGRAMS,
    feature_densities=FEATURE_DENSITIES,
    welch_tests=f"SELECT * FROM ({FEATURE_COMPLETENESS}) WHERE feature NOT IN ('id', 'label', 'gender')",
)

_TEMPORAL_SIZES = _table_counts_sql(
    class_trajectories=CLASS_TRAJECTORIES,
    label_correlation_by_offset=LABEL_CORRELATION_BY_OFFSET,
    vital_correlation_matrix=VITAL_CORRELATION_MATRIX,
)
TEMPORAL_REPORT = build_query(
    *INPUT_CTES,
    _STUDIED,
    f"""SELECT *, (SELECT count(*) FROM studied) AS input_rows,
        (SELECT count(DISTINCT id) FROM studied) AS input_patients
    FROM ({_TEMPORAL_SIZES})""",
)
