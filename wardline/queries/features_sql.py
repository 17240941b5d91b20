"""DuckDB reference SQL for the queries in ``features``."""

from wardline.queries.features import COMPARED_LOOKBACKS
from wardline.queries.inputs_sql import (
    ACTIVITY_CTES,
    FEATURE_CTES,
    HOURS_CTE,
    NESTED_FEATURES,
    PANEL_CTES,
    RATE_COLUMNS,
    format_columns,
    build_features_cte,
    build_query,
    build_unpivot_subquery,
)
from wardline.schema import LABS, MEASURES

PATIENT_FEATURES = build_query(
    *FEATURE_CTES, f"SELECT id, label, {NESTED_FEATURES} FROM features"
)

FEATURES_BY_LOOKBACK = build_query(
    *ACTIVITY_CTES,
    *(
        build_features_cte("activity", f"features_{hours}", lookback=str(hours))
        for hours in COMPARED_LOOKBACKS
    ),
    " UNION ALL ".join(
        f"SELECT {hours} AS lookback, id, label, {NESTED_FEATURES} FROM features_{hours}"
        for hours in COMPARED_LOOKBACKS
    ),
)

_ROLLING_COUNT_COLUMNS = format_columns('"5w_sum_{c}"', LABS)
ROLLING_LAB_COUNTS = build_query(
    *ACTIVITY_CTES, f"SELECT row_id, id, iculos, {_ROLLING_COUNT_COLUMNS} FROM activity"
)

RUNNING_LAB_RATES = build_query(
    *ACTIVITY_CTES, f"SELECT row_id, id, iculos, {RATE_COLUMNS} FROM activity"
)

LAB_COUNTS_CTE = f"""lab_counts AS (
    SELECT id, count(*) AS n_rows, {format_columns("count({c}) AS n_{c}", LABS)} FROM panel GROUP BY id)"""
LAB_COUNTS_PER_PATIENT = build_query(
    *PANEL_CTES, LAB_COUNTS_CTE, "SELECT * FROM lab_counts"
)

LAST_OBSERVED_VALUES = build_query(
    *PANEL_CTES,
    f"""SELECT id, feature AS measure, value AS last_seen, iculos
    FROM {build_unpivot_subquery("panel", MEASURES, "id, iculos, row_id")} WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, feature ORDER BY iculos DESC, row_id DESC) = 1""",
)

UNIT_AND_RISK_FLAGS = build_query(
    HOURS_CTE,
    """SELECT row_id, id, iculos, coalesce(h.unit1, 0) AS unit1, coalesce(h.unit2, 0) AS unit2,
        coalesce(h.unit1 = 0 AND h.unit2 = 0 OR coalesce(h.unit1, h.unit2) IS NULL, false)::INT AS unit3,
        coalesce(sbp <= 100, false)::INT AS low_sbp, coalesce(resp >= 22, false)::INT AS fast_resp,
        coalesce(sbp <= 100 OR resp >= 22, false)::INT AS sofa
    FROM hours h""",
)

SUMMED_RISK_SCORE = build_query(
    *PANEL_CTES,
    "points AS (SELECT *, coalesce(sbp <= 100, false)::INT + coalesce(resp >= 22, false)::INT AS earned FROM panel)",
    """SELECT id, label, median(sbp) AS sbp_median, median(resp) AS resp_median, max(earned) AS hour_points,
        coalesce(sbp_median <= 100, false)::INT + coalesce(resp_median >= 22, false)::INT AS median_points,
        hour_points + median_points AS score, (score > 0)::INT AS flag
    FROM points WHERE time_bm >= -10 GROUP BY id, label""",
)

PATIENT_OVERVIEW = build_query(
    *PANEL_CTES,
    f"""SELECT id, label, max(gender) AS gender, max(age) AS age, dataset, count(*) AS n_rows,
        count(lactate) AS n_lactate, score
    FROM panel LEFT JOIN patient_sets USING (id) JOIN (SELECT id, score FROM ({SUMMED_RISK_SCORE})) USING (id)
    GROUP BY id, label, dataset, score""",
)
