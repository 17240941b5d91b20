"""DuckDB reference SQL for the state of the ``incremental`` tables after all input has been processed."""

from wardline.queries.files_sql import FILE_FEATURE_CTES
from wardline.queries.incremental import REFRESH_CUTOFF
from wardline.queries.inputs_sql import (
    FEATURE_CTES,
    HOURS_CTE,
    NESTED_FEATURES,
    PANEL_CTES,
    RATE_COLUMNS,
    RECORD_COLUMNS,
    WINDOW_COUNT_COLUMNS,
    build_activity_cte,
    build_panel_cte,
    build_query,
)
from wardline.queries.scoring_sql import build_tree_score_ctes

STREAM_UPSERT_HOURS = build_query(
    HOURS_CTE,
    f"""SELECT row_id, id, {RECORD_COLUMNS}, received_at, count(*) OVER (PARTITION BY id, iculos) AS n_versions
    FROM hours QUALIFY row_number() OVER (PARTITION BY id, iculos ORDER BY received_at DESC, row_id DESC) = 1""",
)

STREAM_ONSET_STATE = build_query(
    *PANEL_CTES,
    """SELECT id, label, max_iculos, max(row_id) FILTER (sepsislabel = 1) AS onset_row_id, n_rows,
        count(*) AS panel_rows
    FROM panel JOIN (SELECT id, count(*) AS n_rows FROM hours GROUP BY id) USING (id) GROUP BY ALL""",
)

STREAM_LAB_ACTIVITY = build_query(
    HOURS_CTE,
    build_activity_cte("hours"),
    f"""SELECT id, iculos AS last_iculos, {WINDOW_COUNT_COLUMNS}, {RATE_COLUMNS} FROM activity
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY iculos DESC, row_id DESC) = 1""",
)

STREAM_DAILY_RISK_FLAGS = build_query(
    HOURS_CTE,
    """SELECT received_at::DATE AS day,
        CASE WHEN unit1 = 1 THEN 'unit1' WHEN unit2 = 1 THEN 'unit2'
            WHEN unit1 = 0 AND unit2 = 0 OR coalesce(unit1, unit2) IS NULL THEN 'unit3' ELSE 'none' END AS unit,
        count(*) AS n_rows, count(*) FILTER (sbp <= 100 OR resp >= 22) AS flagged_rows,
        count(DISTINCT id) FILTER (sbp <= 100 OR resp >= 22) AS flagged_patients
    FROM hours GROUP BY ALL""",
)

STREAM_PATIENT_SCORES = build_query(
    *FEATURE_CTES,
    *build_tree_score_ctes("features"),
    """SELECT id, label, max_iculos, probability, predicted
    FROM scores JOIN features USING (id) WHERE model_name = 'boosted'""",
)

STREAM_SCORE_FILES = build_query(
    *FILE_FEATURE_CTES,
    *build_tree_score_ctes("file_features", "file_path"),
    """SELECT id, file_path, count(*) OVER (PARTITION BY id) AS n_files, probability, predicted
    FROM scores JOIN judged USING (file_path) WHERE model_name = 'boosted'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, file_path DESC) = 1""",
)

REFRESH_PATIENT_FEATURES = build_query(
    *FEATURE_CTES,
    build_panel_cte(
        f"(SELECT * FROM hours WHERE received_at < '{REFRESH_CUTOFF}')", "first_panel"
    ),
    f"""SELECT id,
        CASE WHEN id NOT IN (SELECT id FROM hours WHERE received_at >= '{REFRESH_CUTOFF}') THEN 'kept'
            WHEN id IN (SELECT id FROM first_panel WHERE time_bm >= -10 AND gender IS NOT NULL) THEN 'updated'
            ELSE 'inserted' END AS change,
        label, {NESTED_FEATURES}
    FROM features""",
)
