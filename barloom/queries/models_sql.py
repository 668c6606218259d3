"""DuckDB reference SQL for the saved model queries. Trees are traversed with a recursive CTE."""

from barloom.queries.features_sql import (
    FEATURE_LIST,
    FEATURE_TABLE_BUILD,
    TRAINING_MATRIX,
)
from barloom.queries.shared_sql import SERVED_ENTRIES
from barloom.schemas import FEATURES

MODEL_RESOLVE = rf"""
SELECT registry_name, coalesce(entry.model_version, 'legacy') AS model_version,
       CASE WHEN entry.model_version IS NULL THEN 'default' WHEN override_version <> '' THEN 'override'
            ELSE 'active' END AS chosen_by,
       entry.model_path, entry.metrics_path,
       printf('v%.1f', 1 + coalesce(list_max([
           v.model_version[2:]::DOUBLE FOR v IN versions IF regexp_full_match(v.model_version, 'v[0-9]+(\.[0-9]+)?')
       ]), 0)) AS next_version
FROM ({SERVED_ENTRIES})
"""

SERVED_VERSION = f"SELECT coalesce(max(model_version), 'legacy') FROM ({MODEL_RESOLVE}) WHERE registry_name = 'main'"


def scored(input_sql: str, key_columns: str, versions_sql: str) -> str:
    """Build SQL that computes ``model_proba`` for each input row and each model version in ``versions_sql``.

    ``key_columns`` must uniquely identify the rows of ``input_sql``.
    """
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY {key_columns}) AS row_no, [{FEATURE_LIST}] AS vector FROM ({input_sql})
    ), tree_nodes AS MATERIALIZED (
        SELECT *, list_position({list(FEATURES)}, feature) AS slot
        FROM (
            SELECT model_version, tree_no, generate_subscripts(nodes, 1) - 1 AS position,
                   unnest(nodes, recursive := true)
            FROM model_trees
            WHERE model_version IN ({versions_sql})
        )
    ), walk AS (
        SELECT unnest(range(1, (SELECT count(*) + 1 FROM inputs))) AS row_no, model_version, tree_no, position
        FROM tree_nodes
        WHERE position = 0
        UNION ALL
        SELECT row_no, model_version, tree_no,
               CASE WHEN slot IS NULL THEN if_missing WHEN vector[slot] < threshold THEN if_less ELSE if_not_less END
        FROM walk JOIN tree_nodes USING (model_version, tree_no, position) JOIN inputs USING (row_no)
        WHERE feature IS NOT NULL
    )
    SELECT *
    FROM inputs JOIN (
        SELECT row_no, model_version, 1 / (1 + exp(-sum(leaf_value))) AS model_proba
        FROM walk JOIN tree_nodes USING (model_version, tree_no, position)
        WHERE feature IS NULL
        GROUP BY row_no, model_version
    ) USING (row_no)
    """


SCORE_BARS = f"""
SELECT symbol, ts, model_version, model_proba, (model_proba >= 0.5)::INT AS model_pred, target
FROM ({scored(FEATURE_TABLE_BUILD, "symbol, ts", SERVED_VERSION)})
"""

MODEL_COMPARISON = f"""
SELECT model_version,
       count(*) FILTER (model_proba < 0.5 AND target = 0) AS tn,
       count(*) FILTER (model_proba >= 0.5 AND target = 0) AS fp,
       count(*) FILTER (model_proba < 0.5 AND target = 1) AS fn,
       count(*) FILTER (model_proba >= 0.5 AND target = 1) AS tp,
       (tp + tn) / count(*) AS accuracy,
       avg(-ln(IF(target = 1, model_proba, 1 - model_proba))) AS log_loss
FROM ({scored(TRAINING_MATRIX, "symbol, ts", "SELECT model_version FROM model_trees")})
GROUP BY model_version
"""

APPLY_TUNED_THRESHOLD = f"""
WITH counts AS MATERIALIZED (
    SELECT symbol, model_version, threshold_pct,
           count(*) FILTER (NOT called AND target = 0) AS tn, count(*) FILTER (called AND target = 0) AS fp,
           count(*) FILTER (NOT called AND target = 1) AS fn, count(*) FILTER (called AND target = 1) AS tp,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
    FROM (
        SELECT *, model_proba >= threshold_pct / 100 AS called
        FROM (
            SELECT symbol, model_version, model_proba, target, unnest(range(10, 91))::INT AS threshold_pct
            FROM ({scored(TRAINING_MATRIX, "symbol, ts", SERVED_VERSION)})
        )
    )
    GROUP BY symbol, model_version, threshold_pct
)
SELECT tuned.*, usual.f1_score AS default_f1_score, abs(tuned.tp + tuned.fp - usual.tp - usual.fp) AS flipped
FROM counts AS tuned JOIN counts AS usual USING (symbol)
WHERE usual.threshold_pct = 50 AND tuned.threshold_pct = (
    SELECT threshold_pct FROM counts GROUP BY threshold_pct
    ORDER BY coalesce(sum(2 * tp) / nullif(sum(2 * tp + fp + fn), 0), 0) DESC, threshold_pct LIMIT 1
)
"""

_SWITCHED_VERSION = f"""
SELECT IF(override_version <> '', ({SERVED_VERSION}), 'v9.0') FROM model_registry WHERE registry_name = 'main'
"""

MODEL_SWITCH_RESCORE = f"""
SELECT symbol, ({SERVED_VERSION}) AS old_version, ({_SWITCHED_VERSION}) AS new_version, count(*) AS scored_rows,
       count(*) FILTER (old_proba >= 0.5) AS old_positives, count(*) FILTER (new_proba >= 0.5) AS new_positives,
       count(*) FILTER ((old_proba >= 0.5) <> (new_proba >= 0.5)) AS flipped,
       avg(old_proba) AS old_mean_proba, avg(new_proba) AS new_mean_proba
FROM (
    SELECT symbol, ts,
           max(model_proba) FILTER (model_version = ({SERVED_VERSION})) AS old_proba,
           max(model_proba) FILTER (model_version = ({_SWITCHED_VERSION})) AS new_proba
    FROM ({scored(FEATURE_TABLE_BUILD, "symbol, ts", f"{SERVED_VERSION} UNION {_SWITCHED_VERSION}")})
    GROUP BY symbol, ts
)
GROUP BY symbol
"""
