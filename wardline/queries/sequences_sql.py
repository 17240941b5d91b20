"""DuckDB SQL equivalents of the ``sequences`` queries."""

from wardline.operators.features import RATES
from wardline.operators.sequences import INPUTS_WITH_GAPS, NETWORK_INPUTS
from wardline.queries.inputs_sql import (
    ACTIVITY_CTES,
    IS_TRAINING_PATIENT,
    RATE_COLUMNS,
    WINDOW_COUNT_COLUMNS,
    format_columns,
    build_query,
)

_TRAINING_MEAN_TEMPLATE = f"(SELECT avg({{c}}) FROM panel WHERE {IS_TRAINING_PATIENT})"
_IMPUTED_INPUT_COLUMNS = format_columns(
    f"coalesce({{c}}, {_TRAINING_MEAN_TEMPLATE}, 0) AS {{c}}", INPUTS_WITH_GAPS
)

INPUT_CTES = (
    *ACTIVITY_CTES,
    f"""steps AS MATERIALIZED (
        SELECT row_id, id, dataset, max_iculos::DOUBLE AS max_iculos, {_IMPUTED_INPUT_COLUMNS}, iculos::DOUBLE AS iculos,
            {format_columns("coalesce({c}, 0) AS {c}", RATES)}, time_bm::DOUBLE AS time_bm, label
        FROM activity LEFT JOIN patient_sets USING (id) WHERE time_bm >= -10)""",
)

_SEQUENCES_CTE = f"""sequences AS (
    SELECT id, dataset, label, count(*)::INT AS n_steps,
        list([{", ".join(NETWORK_INPUTS)}] ORDER BY iculos, row_id) AS inputs
    FROM steps GROUP BY id, dataset, label)"""

PREPARE_SEQUENCE_TABLES = build_query(*INPUT_CTES, "SELECT * FROM steps")

SEQUENCE_FEATURES_WITH_WINDOWS = build_query(
    *ACTIVITY_CTES,
    f"""SELECT row_id, id, max_iculos, {", ".join(INPUTS_WITH_GAPS)}, iculos, {WINDOW_COUNT_COLUMNS}, {RATE_COLUMNS},
        time_bm, label
    FROM activity WHERE time_bm >= -10""",
)

PATIENT_SEQUENCES = build_query(*INPUT_CTES, _SEQUENCES_CTE, "SELECT * FROM sequences")

PADDED_BATCHES = build_query(
    *INPUT_CTES,
    _SEQUENCES_CTE,
    "batched AS (SELECT *, (row_number() OVER (ORDER BY id) - 1) // 64 AS batch_no FROM sequences)",
    "measured AS (SELECT *, max(n_steps) OVER (PARTITION BY batch_no) AS padded_steps FROM batched)",
    """padded AS (
        SELECT id, batch_no, label, n_steps, padded_steps,
            inputs || [[0::DOUBLE FOR x IN range(35)] FOR step IN range(padded_steps - n_steps)] AS inputs
        FROM measured)""",
    "SELECT *, [[x != 0 FOR x IN step] FOR step IN inputs] AS mask FROM padded",
)

PACKED_BATCHES = build_query(
    *INPUT_CTES,
    """cut AS (
        SELECT *, (row_number() OVER (PARTITION BY id ORDER BY iculos, row_id) - 1) // 256 * 256 AS first_step
        FROM steps)""",
    f"""pieces AS (
        SELECT id, first_step, label, count(*)::INT AS n_steps,
            list([{", ".join(NETWORK_INPUTS)}] ORDER BY iculos, row_id) AS inputs
        FROM cut GROUP BY id, first_step, label)""",
    "lengths AS (SELECT (digits << shift)::INT AS steps FROM range(16) one(digits), range(6) other(shift))",
    "rounded AS (SELECT *, (SELECT min(steps) FROM lengths WHERE steps >= n_steps) AS padded_steps FROM pieces)",
    """filled AS (
        SELECT * REPLACE (inputs || [[0::DOUBLE FOR x IN range(35)] FOR y IN range(padded_steps - n_steps)] AS inputs),
            row_number() OVER (PARTITION BY padded_steps ORDER BY id, first_step) - 1 AS place
        FROM rounded)""",
    f"""SELECT row_number() OVER (ORDER BY padded_steps, min(place)) - 1 AS batch_no, padded_steps,
        {format_columns("list({c} ORDER BY place) AS {c}", ["id", "first_step", "label", "n_steps", "inputs"])}
    FROM filled GROUP BY padded_steps, place // (1024 // padded_steps)""",
)
