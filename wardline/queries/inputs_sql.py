"""Building blocks of the DuckDB statements that the tests compare the queries with."""

from __future__ import annotations

from collections.abc import Iterable

from wardline.operators.features import RATES, get_column_statistics
from wardline.schema import LABS, RECORD_FIELDS, RECORD_TYPES, WINDOW_LABS


def format_columns(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """The template once per name, which stands for ``{c}``."""
    return separator.join(template.replace("{c}", name) for name in names)


def build_query(*parts: str) -> str:
    """Common table expressions, each included once, followed by the final select."""
    *tables, select = parts
    return "WITH RECURSIVE " + ",\n".join(dict.fromkeys(tables)) + "\n" + select


def build_unpivot_subquery(table: str, names: Iterable[str], keep: str) -> str:
    """A subquery with the columns in ``keep``, ``feature`` and ``value``, nulls included."""
    names = list(names)
    features = format_columns("'{c}'", names)
    values = format_columns('"{c}"::DOUBLE', names)
    return f"(SELECT {keep}, unnest([{features}]) AS feature, unnest([{values}]) AS value FROM {table})"


RECORD_COLUMNS = ", ".join(RECORD_FIELDS)

_NAN_TO_NULL_COLUMNS = ", ".join(
    (
        f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}"
        if kind == "double"
        else name
    )
    for name, kind in RECORD_TYPES.items()
)
HOURS_CTE = (
    f"hours AS (SELECT row_id, id, {_NAN_TO_NULL_COLUMNS}, received_at FROM icu_hours)"
)


def build_panel_cte(
    source: str, name: str = "panel", key: str = "id", tie: str = "row_id"
) -> str:
    return f"""{name} AS (
        SELECT *, iculos - max_iculos AS time_bm FROM (
            SELECT *, max(sepsislabel) OVER stay AS label,
                coalesce(min(iculos) FILTER (sepsislabel = 1) OVER stay, max(iculos) OVER stay) AS max_iculos
            FROM (
                SELECT * FROM {source} WHERE sepsislabel IN (0, 1)
                QUALIFY sepsislabel = 0
                    OR row_number() OVER (PARTITION BY {key}, sepsislabel ORDER BY iculos, {tie}) = 1)
            WINDOW stay AS (PARTITION BY {key})))"""


def build_activity_cte(
    source: str, name: str = "activity", key: str = "id", tie: str = "row_id"
) -> str:
    counts = format_columns(
        '(count({c}) OVER (stay ROWS 5 PRECEDING))::INT AS "5w_sum_{c}"', LABS
    )
    rates = format_columns(
        "count({c}) OVER (stay ROWS UNBOUNDED PRECEDING) / nullif(iculos, 0) AS freq_{c}",
        LABS,
    )
    stay = f"PARTITION BY {key} ORDER BY iculos, {tie}"
    return (
        f"{name} AS (SELECT *, {counts}, {rates} FROM {source} WINDOW stay AS ({stay}))"
    )


def build_features_cte(
    source: str, name: str = "features", key: str = "id", lookback: str = "10"
) -> str:
    functions = {
        "mean": "avg",
        "std": "stddev_samp",
        "min": "min",
        "max": "max",
        "median": "median",
    }
    statistics = ", ".join(
        f'{functions[statistic]}("{column}") AS "{column}__{statistic}"'
        for column, wanted in get_column_statistics().items()
        for statistic in wanted
    )
    return f"""{name} AS MATERIALIZED (
        SELECT * FROM (
            SELECT {key}, label, max_iculos, max(gender) AS gender, {statistics}
            FROM (
                SELECT * REPLACE (coalesce(unit1, 0) AS unit1, coalesce(unit2, 0) AS unit2),
                    coalesce(sbp <= 100 OR resp >= 22, false)::INT AS sofa,
                    coalesce(unit1 = 0 AND unit2 = 0 OR coalesce(unit1, unit2) IS NULL, false)::INT AS unit3
                FROM {source} WHERE time_bm >= -{lookback} AND gender IS NOT NULL)
            GROUP BY ALL)
        JOIN (
            SELECT {key}, {format_columns("count({c}) / nullif(max(iculos), 0) AS freq_{c}", LABS)}
            FROM {source} GROUP BY ALL) USING ({key}))"""


PANEL_CTES = (HOURS_CTE, build_panel_cte("hours"))
ACTIVITY_CTES = (*PANEL_CTES, build_activity_cte("panel"))
FEATURE_CTES = (*ACTIVITY_CTES, build_features_cte("activity"))

WINDOW_COUNT_COLUMNS = format_columns('"5w_sum_{c}"', WINDOW_LABS)
RATE_COLUMNS = ", ".join(RATES)

_FEATURE_STRUCTS = ", ".join(
    "struct_pack("
    + format_columns(f'"{{c}}" := "{column}__{{c}}"', wanted)
    + f') AS "{column}"'
    for column, wanted in get_column_statistics().items()
)
NESTED_FEATURES = f"max_iculos, gender, {_FEATURE_STRUCTS}, [{RATE_COLUMNS}] AS freq"

IS_TRAINING_PATIENT = "id IN (SELECT id FROM patient_sets WHERE dataset = 'train')"
DATASET_OR_NONE = (
    "CASE WHEN dataset IN ('train', 'val', 'test') THEN dataset ELSE 'none' END"
)
