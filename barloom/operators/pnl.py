"""Cumulative PnL and drawdown of a model's trades, counting a win as +1 and a loss as -1."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from barloom.functions.formulas import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    over,
    with_formulas,
)
from barloom.operators.evaluation import (
    DECISION_THRESHOLD,
    filter_evaluable_rows,
    prediction,
)
from barloom.operators.lookup import join_summaries
from barloom.operators.pieces import BUCKET_COLUMN, with_range_buckets

TRADE_ORDER = ("ts", "score_id")


def pnl_curve(
    scores: DataFrame,
    keys: Sequence[str],
    threshold: float = DECISION_THRESHOLD,
    pieces: int | None = None,
) -> DataFrame:
    """Return each evaluable row's PnL change with its account's cumulative PnL, running peak and drawdown.

    An account is identified by ``keys``. Its peak starts at its first cumulative PnL, not at zero.
    """
    pnl_step = prediction(threshold) * (2 * col("target") - 1)
    steps = filter_evaluable_rows(scores).select(
        *keys, *TRADE_ORDER, pnl_step.alias("pnl_step")
    )
    bucket_key = [*keys, BUCKET_COLUMN]
    within_bucket = over(bucket_key, TRADE_ORDER, CUMULATIVE_FRAME)
    preceding_buckets = over(keys, [BUCKET_COLUMN], PRECEDING_FRAME)

    bucketed = with_range_buckets(steps, [*keys, *TRADE_ORDER], pieces)
    local_pnl = with_formulas(bucketed, _pnl=f"sum(pnl_step) {within_bucket}")
    bucket_totals = local_pnl.groupBy(*bucket_key).agg(
        F.sum("pnl_step").alias("_net"), F.max("_pnl").alias("_top")
    )
    bucket_totals = with_formulas(
        bucket_totals, _opening=f"coalesce(sum(_net) {preceding_buckets}, 0)"
    )
    bucket_totals = with_formulas(
        bucket_totals, _earlier_peak=f"max(_opening + _top) {preceding_buckets}"
    )

    curve = join_summaries(
        with_formulas(local_pnl, _peak=f"max(_pnl) {within_bucket}"),
        bucket_totals,
        bucket_key,
    )
    curve = with_formulas(
        curve, pnl="_opening + _pnl", peak="greatest(_earlier_peak, _opening + _peak)"
    )
    return curve.selectExpr(
        "score_id", *keys, "ts", "pnl_step", "pnl", "peak", "pnl - peak AS drawdown"
    )


def max_drawdowns(curve: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize a ``pnl_curve`` per account: totals, maximum drawdown and the first row that reaches it."""
    trough = F.min(struct("drawdown", *TRADE_ORDER))
    return curve.groupBy(*keys).agg(
        expr("count_if(pnl_step != 0) AS trades"),
        F.sum("pnl_step").alias("final_pnl"),
        F.max("pnl").alias("peak_pnl"),
        trough["drawdown"].alias("max_drawdown"),
        trough["score_id"].alias("trough_score_id"),
        trough["ts"].alias("trough_ts"),
    )
