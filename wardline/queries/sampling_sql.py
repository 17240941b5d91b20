"""DuckDB SQL equivalent of the only ``sampling`` query that uses no randomness."""

from wardline.operators.features import FEATURES
from wardline.queries.imputation_sql import build_knn_imputation_ctes
from wardline.queries.inputs_sql import (
    FEATURE_CTES,
    IS_TRAINING_PATIENT,
    build_query,
    build_unpivot_subquery,
)

MINORITY_NEIGHBOURS = build_query(
    *FEATURE_CTES,
    f"train AS (SELECT * FROM features WHERE {IS_TRAINING_PATIENT})",
    """minority AS (
        SELECT * FROM train
        WHERE label = (SELECT (count(*) FILTER (label = 1) <= count(*) FILTER (label = 0))::INT FROM train))""",
    *build_knn_imputation_ctes("minority"),
    f"peers AS {build_unpivot_subquery('filled', FEATURES, 'id')}",
    """pairs AS (
        SELECT a.id, b.id AS neighbour_id, sqrt(sum(pow(a.value - b.value, 2))) AS distance
        FROM peers a JOIN peers b USING (feature) WHERE a.id != b.id GROUP BY ALL)""",
    """SELECT id, (row_number() OVER (PARTITION BY id ORDER BY distance, neighbour_id))::INT AS neighbour_rank,
        neighbour_id, distance
    FROM pairs QUALIFY neighbour_rank <= 5""",
)
