"""DuckDB SQL equivalents of the ``scoring`` queries that do not need a recurrent network."""

from wardline.operators.features import FEATURES
from wardline.queries.inputs_sql import (
    DATASET_OR_NONE,
    FEATURE_CTES,
    PANEL_CTES,
    build_activity_cte,
    build_features_cte,
    build_query,
    build_unpivot_subquery,
)
from wardline.queries.scoring import LEAD_HOURS


def build_tree_score_ctes(source: str, key: str = "id") -> tuple[str, ...]:
    """Build CTEs, ending in ``scores``, that score each row of ``source`` by traversing both models' trees."""
    return (
        f"""offered AS MATERIALIZED (
            SELECT * FROM {build_unpivot_subquery(source, FEATURES, key)} JOIN model_features USING (feature))""",
        f"""walk AS (
            SELECT {key}, model_name, tree_no, node_no
            FROM (SELECT DISTINCT {key}, model_name FROM offered) JOIN tree_nodes USING (model_name) WHERE node_no = 0
            UNION ALL
            SELECT {key}, model_name, tree_no,
                CASE WHEN coalesce(value < threshold, missing_left) THEN left_no ELSE right_no END
            FROM walk JOIN tree_nodes USING (model_name, tree_no, node_no)
            LEFT JOIN offered USING ({key}, model_name, feature_pos) WHERE feature_pos >= 0)""",
        f"""scores AS (
            SELECT {key}, model_name,
                CASE model_name WHEN 'boosted' THEN 1 / (1 + exp(-sum(leaf_value))) ELSE avg(leaf_value) END
                    AS probability,
                (probability > 0.5)::INT AS predicted
            FROM walk JOIN tree_nodes USING (model_name, tree_no, node_no)
            WHERE feature_pos < 0 GROUP BY {key}, model_name)""",
    )


MODEL_INPUT_VECTORS = build_query(
    *FEATURE_CTES,
    """wanted AS (
        SELECT id, label, unnest((SELECT list(model_features) FROM model_features), recursive := true)
        FROM features)""",
    f"""SELECT id, model_name, label, list(value ORDER BY feature_pos) AS inputs,
        (count(*) - count(value))::INT AS n_missing
    FROM wanted LEFT JOIN {build_unpivot_subquery("features", FEATURES, "id")} USING (id, feature) GROUP BY id, model_name, label""",
)

EXPLAIN_SAVED_MODELS = build_query(
    """splits AS (
        SELECT *, gain / nullif(sum(gain) OVER (PARTITION BY model_name, tree_no), 0) AS share
        FROM tree_nodes WHERE feature_pos >= 0)""",
    """scored AS (
        SELECT model_name, feature_pos, feature,
            coalesce(CASE model_name WHEN 'boosted' THEN avg(gain) ELSE sum(share) END, 0) AS score
        FROM model_features LEFT JOIN splits USING (model_name, feature_pos)
        GROUP BY model_name, feature_pos, feature)""",
    """SELECT model_name, feature_pos, feature,
        coalesce(score / nullif(sum(score) OVER (PARTITION BY model_name), 0), 0) AS importance,
        (row_number() OVER (PARTITION BY model_name ORDER BY score DESC, feature_pos))::INT AS importance_rank,
        feature IN (SELECT feature FROM model_features other WHERE other.model_name != scored.model_name) AS shared
    FROM scored""",
)

SCORE_SAVED_TREES = build_query(
    *FEATURE_CTES,
    *build_tree_score_ctes("features"),
    "SELECT id, model_name, label, probability, predicted FROM scores JOIN features USING (id)",
)

SCORE_AT_EARLIER_HOURS = build_query(
    *PANEL_CTES,
    f"""earlier AS (
        SELECT * REPLACE (max(iculos) OVER stay AS max_iculos, iculos - max(iculos) OVER stay AS time_bm)
        FROM (SELECT *, unnest({list(LEAD_HOURS)}) AS lead_hours FROM panel) led WHERE led.time_bm <= -lead_hours
        WINDOW stay AS (PARTITION BY id, lead_hours))""",
    build_activity_cte("earlier", key="id, lead_hours"),
    build_features_cte("activity", key="id, lead_hours"),
    *build_tree_score_ctes("features", "id, lead_hours"),
    """SELECT id, lead_hours, label, max_iculos, probability, predicted
    FROM scores JOIN features USING (id, lead_hours) WHERE model_name = 'boosted'""",
)

BACKTEST_HOURLY_ALARMS = build_query(
    *PANEL_CTES,
    """known AS (
        SELECT * REPLACE (now AS max_iculos, iculos - now AS time_bm)
        FROM panel JOIN (SELECT DISTINCT id, iculos AS now FROM panel WHERE time_bm <= 0) USING (id)
        WHERE iculos <= now)""",
    build_activity_cte("known", key="id, now"),
    build_features_cte("activity", key="id, now"),
    *build_tree_score_ctes("features", "id, now"),
    """hourly AS (
        SELECT *, sum(1 - predicted) OVER (PARTITION BY id ORDER BY now) AS episode
        FROM scores WHERE model_name = 'boosted')""",
    "episodes AS (SELECT id, min(now) AS began, max(now) AS ended FROM hourly WHERE predicted GROUP BY id, episode)",
    """SELECT id, label, max_iculos, count(now) AS scored_hours, count(now) FILTER (predicted) AS alarm_hours,
        count(DISTINCT episode) FILTER (predicted) AS n_episodes, max(probability) AS peak_probability,
        min(now) FILTER (predicted) AS first_alarm_hour,
        (SELECT ended - began FROM episodes WHERE episodes.id = stay.id AND ended = max_iculos AND label = 1)
            AS warning_hours
    FROM (SELECT DISTINCT id, label, max_iculos FROM panel) stay LEFT JOIN hourly USING (id)
    GROUP BY id, label, max_iculos""",
)

RISK_FLAG_METRICS = build_query(
    *FEATURE_CTES,
    f"""outcomes AS (
        SELECT {DATASET_OR_NONE} AS dataset,
            count(*) FILTER (sofa__max = 1 AND label = 1) AS tp, count(*) FILTER (sofa__max = 1 AND label = 0) AS fp,
            count(*) FILTER (sofa__max = 0 AND label = 1) AS fn, count(*) FILTER (sofa__max = 0 AND label = 0) AS tn
        FROM features LEFT JOIN patient_sets USING (id) GROUP BY 1)""",
    """SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
        coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
        (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc
    FROM outcomes""",
)
