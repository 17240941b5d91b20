"""DuckDB SQL equivalents of the ``panel`` queries."""

from wardline.queries.inputs_sql import (
    DATASET_OR_NONE,
    HOURS_CTE,
    PANEL_CTES,
    RECORD_COLUMNS,
    build_query,
)

AUDIT_STAYS = build_query(
    HOURS_CTE,
    f"""per_hour AS (
        SELECT id, iculos, count(*) AS versions
        FROM (SELECT DISTINCT id, {RECORD_COLUMNS} FROM hours) GROUP BY ALL)""",
    """marked AS (
        SELECT *, received_at > min(received_at) OVER (
            PARTITION BY id ORDER BY iculos RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS late
        FROM hours JOIN per_hour USING (id, iculos))""",
    """SELECT id, count(*) AS n_rows, min(iculos) AS first_hour, max(iculos) AS last_hour,
        max(iculos) - min(iculos) + 1 - count(DISTINCT iculos) AS skipped_hours,
        count(*) - count(DISTINCT iculos) AS repeated_rows,
        count(DISTINCT iculos) FILTER (versions > 1) AS conflicting_hours,
        count(*) FILTER (late) AS late_rows,
        coalesce(max(iculos) FILTER (sepsislabel = 0) > min(iculos) FILTER (sepsislabel = 1), false)
            AS label_reverts,
        count(DISTINCT gender) AS n_genders
    FROM marked GROUP BY id""",
)

BUILD_PANEL = build_query(
    *PANEL_CTES,
    f"SELECT row_id, id, {RECORD_COLUMNS}, label, max_iculos, time_bm FROM panel",
)

CUT_STRICTLY_AT_ONSET = build_query(
    HOURS_CTE,
    """kept AS (
        SELECT * FROM hours QUALIFY count(*) FILTER (sepsislabel = 1) OVER (
            PARTITION BY id ORDER BY iculos, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0)""",
    f"""SELECT row_id, id, {RECORD_COLUMNS}, max(sepsislabel) OVER stay AS label,
        max(iculos) OVER stay AS max_iculos, iculos - max(iculos) OVER stay AS time_bm
    FROM kept WINDOW stay AS (PARTITION BY id)""",
)

ALIGN_TO_LAST_HOUR = build_query(
    *PANEL_CTES,
    """SELECT row_id, id, iculos, last_iculos, iculos - last_iculos AS hours_to_last
    FROM panel JOIN (SELECT id, max(iculos) AS last_iculos FROM panel GROUP BY id) USING (id)""",
)

LOOKBACK_COHORT = build_query(
    *PANEL_CTES,
    """SELECT row_id, id, iculos, time_bm, lactate, hr, sbp, resp FROM panel
    WHERE label = 1 AND time_bm BETWEEN -10 AND 0 AND lactate IS NOT NULL""",
)

LISTED_PATIENT_HISTORIES = build_query(
    HOURS_CTE,
    """entries AS (
        SELECT *, (row_number() OVER (PARTITION BY list_name, id))::INT AS copy_no
        FROM patient_lists WHERE list_name != 'excluded')""",
    f"SELECT list_name, copy_no, row_id, id, {RECORD_COLUMNS} FROM entries JOIN hours USING (id)",
)

DROP_EXCLUDED_PATIENTS = build_query(
    HOURS_CTE,
    f"""SELECT row_id, id, dataset, {RECORD_COLUMNS} FROM hours JOIN patient_sets USING (id)
    ANTI JOIN (SELECT id FROM patient_lists WHERE list_name = 'excluded') USING (id)
    WHERE dataset IN ('train', 'val')""",
)

PANEL_CSV_ROUND_TRIP = build_query(
    *PANEL_CTES,
    f"""SELECT row_id, id, {RECORD_COLUMNS}, label, max_iculos, time_bm, {DATASET_OR_NONE} AS dataset
    FROM panel LEFT JOIN patient_sets USING (id)""",
)

STORE_ORDERED_STAYS = build_query(
    HOURS_CTE,
    f"""SELECT row_id, id, row_number() OVER (PARTITION BY id ORDER BY iculos, row_id) AS step_no, {RECORD_COLUMNS}
    FROM hours""",
)
