"""DuckDB SQL reference implementations of the evaluation queries."""

_LABELLED_PREDICTIONS = """
SELECT *, (model_proba >= 0.5)::INT AS model_pred FROM scored_bars WHERE isfinite(model_proba) AND target IN (0, 1)
"""


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"IF({denominator} = 0, 0, {numerator} / {denominator})"


CONFUSION_MATRIX = f"""
SELECT model_version, cell[1] AS target, cell[2] AS model_pred,
       count(*) FILTER (cell = [scores.target, scores.model_pred]) AS row_count
FROM (SELECT *, unnest([[0, 0], [0, 1], [1, 0], [1, 1]]) AS cell FROM ({_LABELLED_PREDICTIONS})) AS scores
GROUP BY model_version, cell
"""

CLASSIFICATION_REPORT = f"""
WITH counts AS (
    SELECT model_version, class, count(*) FILTER (target = class) AS support,
           count(*) FILTER (model_pred = class) AS predicted,
           count(*) FILTER (target = class AND model_pred = class) AS hits,
           avg((target = model_pred)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({_LABELLED_PREDICTIONS}))
    GROUP BY model_version, class
), classes AS (
    SELECT model_version, class::VARCHAR AS report_row,
           {_safe_divide("hits", "predicted")} AS precision_score, {_safe_divide("hits", "support")} AS recall_score,
           {_safe_divide("2 * precision_score * recall_score", "(precision_score + recall_score)")} AS f1_score,
           support, accuracy
    FROM counts
)
SELECT * FROM classes
UNION ALL
SELECT model_version, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score),
       sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_version
UNION ALL
SELECT model_version, 'weighted avg', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
       weighted_avg(f1_score, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_version
"""

PROFIT_FACTOR = f"""
SELECT model_version, symbol, bar_interval, count(*) AS row_count,
       count(*) FILTER (model_pred = 1 AND target = 1) AS wins,
       count(*) FILTER (model_pred = 1 AND target = 0) AS losses,
       {_safe_divide("wins", "(wins + losses)")} AS precision_score,
       IF(precision_score = 1, 'inf'::DOUBLE, precision_score / greatest(1 - precision_score, 1e-12)) AS profit_factor,
       avg((target = model_pred)::INT) AS accuracy
FROM ({_LABELLED_PREDICTIONS})
GROUP BY model_version, symbol, bar_interval
"""


def _threshold_sweep_sql(group_keys: str) -> str:
    return f"""
    SELECT {group_keys}, threshold_pct::INT AS threshold_pct,
           count(*) FILTER (model_proba >= threshold_pct / 100 AND target = 1) AS tp,
           count(*) FILTER (model_proba >= threshold_pct / 100 AND target = 0) AS fp,
           count(*) FILTER (model_proba < threshold_pct / 100 AND target = 1) AS fn,
           {_safe_divide("tp", "(tp + fp)")} AS precision_score, {_safe_divide("tp", "(tp + fn)")} AS recall_score,
           {_safe_divide("2 * tp", "(2 * tp + fp + fn)")} AS f1_score
    FROM (SELECT *, unnest(range(10, 91)) AS threshold_pct FROM ({_LABELLED_PREDICTIONS}))
    GROUP BY {group_keys}, threshold_pct
    """


THRESHOLD_SWEEP = _threshold_sweep_sql("model_version")

BEST_THRESHOLD = f"""
SELECT * EXCLUDE (tp, fp, fn)
FROM ({_threshold_sweep_sql("model_version, bar_interval")})
QUALIFY row_number() OVER (PARTITION BY model_version, bar_interval ORDER BY f1_score DESC, threshold_pct) = 1
"""


def _pnl_curve_sql(partition_keys: str) -> str:
    window_clause = f"OVER (PARTITION BY {partition_keys} ORDER BY ts, score_id)"
    return f"""
    SELECT *, max(pnl) {window_clause} AS peak, pnl - peak AS drawdown
    FROM (
        SELECT score_id, {partition_keys}, ts, CASE WHEN model_pred = 0 THEN 0 WHEN target = 1 THEN 1 ELSE -1 END AS pnl_step,
               (sum(pnl_step) {window_clause})::BIGINT AS pnl
        FROM ({_LABELLED_PREDICTIONS})
    )
    """


PNL_CURVE = _pnl_curve_sql("model_version, symbol, bar_interval")

PORTFOLIO_DRAWDOWN = f"""
SELECT model_version, count(*) FILTER (pnl_step <> 0) AS trades,
       last(pnl ORDER BY ts, score_id) AS final_pnl, last(peak ORDER BY ts, score_id) AS peak_pnl,
       min(drawdown) AS max_drawdown, first(score_id ORDER BY drawdown, ts, score_id) AS trough_score_id,
       first(ts ORDER BY drawdown, ts, score_id) AS trough_ts
FROM ({_pnl_curve_sql("model_version")})
GROUP BY model_version
"""

SCORE_PERCENTILES = """
SELECT model_version, bar_interval, count(*) AS row_count, avg(model_proba) AS mean,
       quantile_cont(model_proba, 0.05) AS p05, quantile_cont(model_proba, 0.5) AS p50,
       quantile_cont(model_proba, 0.95) AS p95
FROM scored_bars
WHERE isfinite(model_proba)
GROUP BY model_version, bar_interval
"""
