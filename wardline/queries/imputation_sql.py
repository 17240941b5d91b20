"""DuckDB reference SQL for the exact queries in ``imputation``, using brute-force nearest-neighbour search."""

from wardline.operators.features import FEATURES
from wardline.queries.inputs_sql import (
    FEATURE_CTES,
    IS_TRAINING_PATIENT,
    NESTED_FEATURES,
    PANEL_CTES,
    format_columns,
    build_query,
    build_unpivot_subquery,
)
from wardline.schema import MEASURES, PANEL_FIELDS

_MEANS_CTE = f"""means AS MATERIALIZED (
    SELECT {format_columns("avg({c}) AS {c}", MEASURES)} FROM panel WHERE {IS_TRAINING_PATIENT})"""


def build_knn_imputation_ctes(
    source: str, cte_name: str = "filled", key: str = "id"
) -> tuple[str, ...]:
    """Build CTEs that KNN-impute the features in ``source`` from the training set, with the result in ``cte_name``."""
    imputed_columns = format_columns(
        """max(coalesce(value, fill)) FILTER (feature = '{c}') AS "{c}\"""", FEATURES
    )
    return (
        f"""given AS MATERIALIZED (
            SELECT id AS donor, feature, value FROM {build_unpivot_subquery("features", FEATURES, "id")}
            WHERE {IS_TRAINING_PATIENT} AND value IS NOT NULL)""",
        f"asking AS MATERIALIZED {build_unpivot_subquery(source, FEATURES, f'{key}, label')}",
        f"""distances AS MATERIALIZED (
            SELECT {key}, donor, avg((asking.value - given.value) * (asking.value - given.value)) AS distance
            FROM asking JOIN given USING (feature) WHERE asking.value IS NOT NULL GROUP BY ALL)""",
        f"""fills AS (
            SELECT {key}, feature, list_avg(arg_min(given.value, (distance, donor), 3)) AS fill
            FROM asking JOIN given USING (feature) JOIN distances USING ({key}, donor)
            WHERE asking.value IS NULL GROUP BY {key}, feature)""",
        f"{cte_name} AS (SELECT {key}, label, {imputed_columns} FROM asking LEFT JOIN fills USING ({key}, feature) GROUP BY ALL)",
    )


def _mean_imputation_sql(source: str, is_missing: str) -> str:
    mean_expr = "(SELECT {c} FROM means)"
    return f"""SELECT row_id, id, iculos, {format_columns(f"CASE WHEN {is_missing} THEN {mean_expr} ELSE p.{{c}} END AS {{c}}", MEASURES)},
        {format_columns(f"({is_missing} AND {mean_expr} IS NOT NULL)::INT", MEASURES, " + ")} AS n_filled FROM {source} p"""


TRAINING_MEANS = build_query(
    *PANEL_CTES,
    f"""SELECT feature, count(value) FILTER ({IS_TRAINING_PATIENT}) AS n_values,
        avg(value) FILTER ({IS_TRAINING_PATIENT}) AS mean
    FROM {build_unpivot_subquery("panel", PANEL_FIELDS, "id")} GROUP BY feature""",
)

IMPUTE_TRAINING_MEAN = build_query(
    *PANEL_CTES, _MEANS_CTE, _mean_imputation_sql("panel", "p.{c} IS NULL")
)

IMPUTE_EMPTY_COLUMNS = build_query(
    *PANEL_CTES,
    _MEANS_CTE,
    _mean_imputation_sql(
        "(SELECT * FROM panel WHERE time_bm >= -10)",
        "count(p.{c}) OVER (PARTITION BY id) = 0",
    ),
)

IMPUTE_NEAREST_PATIENTS = build_query(
    *FEATURE_CTES,
    *build_knn_imputation_ctes("features"),
    f"SELECT id, label, {NESTED_FEATURES} FROM filled",
)
