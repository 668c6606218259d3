"""Converting probabilities to trade signals: weighting, classification, and hysteresis to suppress side reversals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    flatten,
    inline,
    lit,
    map_values,
    try_element_at,
    when,
)

from barloom.functions.formulas import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    over,
    with_formulas,
)
from barloom.functions.numeric import is_finite
from barloom.functions.trading import (
    lookback_minutes,
    should_trade,
    signal_class,
    signal_side,
)
from barloom.operators.lookup import join_summaries
from barloom.operators.partitions import repartition_by_keys
from barloom.operators.pieces import BUCKET_COLUMN, with_range_buckets
from barloom.sources.settings import Rule, build_rule_map

SIGNAL_SERIES = ("mode_name", "symbol", "bar_interval")
SIGNAL_COLUMNS = (*SIGNAL_SERIES, "ts", "signal", "prob", "price", "model_version")
DECISION_COLUMNS = (
    *SIGNAL_SERIES,
    "ts",
    "raw_signal",
    "may_flip",
    "passes",
    "prob",
    "price",
    "model_version",
)
HYSTERESIS_COLUMNS = (
    "score_id",
    *SIGNAL_SERIES,
    "ts",
    "prob",
    "raw_signal",
    "signal",
    "held",
)


def signal_grid(watchlist: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return every mode, symbol and interval that the engine monitors, with its effective parameters."""
    grid = (
        watchlist.select("symbol")
        .distinct()
        .select("symbol", inline(flatten(map_values(build_rule_map(rules)))))
    )
    lookback = lookback_minutes(col("mode_name")).alias("lookback_minutes")
    return grid.select(
        *SIGNAL_SERIES,
        "weight",
        "poll_seconds",
        lookback,
        "strong_buy",
        "buy",
        "sell",
        "strong_sell",
    )


def with_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Explode each row into one row per ``rule`` for its interval, also matching on ``mode_name`` if present."""
    exploded = df.withColumn(
        "rule", explode(try_element_at(build_rule_map(rules), "bar_interval"))
    )
    if "mode_name" in df.columns:
        return exploded.where("mode_name = rule.mode_name")
    return exploded.withColumn("mode_name", col("rule.mode_name"))


def classify(df: DataFrame) -> DataFrame:
    """Add the weighted ``prob``, ``raw_signal`` and ``may_flip``. Requires ``rule`` and a finite ``model_proba``."""
    prob = expr("model_proba * rule.weight")
    rule = col("rule")
    signal = signal_class(prob, rule)
    may_flip = when(
        signal_side(signal) > 0, prob <= rule.buy - rule.flip_buffer
    ).otherwise(prob >= rule.sell + rule.flip_buffer)
    return df.withColumns({"prob": prob, "raw_signal": signal, "may_flip": may_flip})


def classify_scores(scores: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Classify each finite score under every mode that has a rule for its interval."""
    return classify(with_rules(scores.where(is_finite("model_proba")), rules)).drop(
        "rule"
    )


def classify_with_hysteresis(
    scores: DataFrame, rules: Sequence[Rule], num_buckets: int | None = None
) -> DataFrame:
    """Classify stored scores and apply hysteresis in bar timestamp order."""
    order_by = ("ts", "score_id")
    bucketed = with_range_buckets(
        scores, ["symbol", "bar_interval", *order_by], num_buckets
    )
    return apply_hysteresis(classify_scores(bucketed, rules), order_by)


def apply_hysteresis(
    df: DataFrame, order_by: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Add ``signal`` and ``held`` to classified, bucketed rows.

    A signal that reverses side is replaced by the previous signal. In non-recursive terms: a run
    starts after each neutral row, or on a row with ``may_flip``, and takes its first row's side; each
    row in the run emits the latest raw signal of that side. A bucket therefore needs only three values from
    the preceding buckets: the side of the open run, the latest buy signal and the latest sell signal.

    If an estimated ``row_count`` is given, the number of sort tasks scales with it.
    """
    bucket_key = [*SIGNAL_SERIES, BUCKET_COLUMN]
    # The row and bucket-end branches reuse a shuffle only if their inputs are identical. So all other columns act
    # as tiebreakers, and the bucket is made non-nullable to avoid a null filter on just one branch.
    df = df.withColumn(BUCKET_COLUMN, coalesce(BUCKET_COLUMN, lit(0)))
    if row_count is not None:
        df = repartition_by_keys(df, row_count, *bucket_key)
    order_by = [
        *order_by,
        *(f"`{name}`" for name in df.columns if name not in (*bucket_key, *order_by)),
    ]
    bucket_window = over(bucket_key, order_by)
    cumulative_window = over(bucket_key, order_by, CUMULATIVE_FRAME)
    local_state = with_formulas(
        df.withColumn("_side", signal_side(col("raw_signal"))),
        _starts_run=f"may_flip OR lag(_side) {bucket_window} = 0",
        _ends_piece=f"lead(_side) {bucket_window} IS NULL",
    )
    local_state = with_formulas(
        local_state,
        _first_side=f"first(_side) {cumulative_window}",
        _run_side=f"last(CASE WHEN _starts_run THEN _side END, true) {cumulative_window}",
        _buy=f"last(CASE WHEN _side > 0 THEN raw_signal END, true) {cumulative_window}",
        _sell=f"last(CASE WHEN _side < 0 THEN raw_signal END, true) {cumulative_window}",
    )

    series_window = over(SIGNAL_SERIES, [BUCKET_COLUMN])
    preceding_buckets = over(SIGNAL_SERIES, [BUCKET_COLUMN], PRECEDING_FRAME)
    bucket_ends = with_formulas(
        local_state.where("_ends_piece"),
        _fresh=f"IF(lag(_side, 1, 0) {series_window} = 0, _first_side, NULL)",
    )
    initial_state = bucket_ends.selectExpr(
        *bucket_key,
        f"coalesce(_fresh, last(coalesce(_run_side, _fresh), true) {preceding_buckets}) AS _open_side",
        f"last(_buy, true) {preceding_buckets} AS _earlier_buy",
        f"last(_sell, true) {preceding_buckets} AS _earlier_sell",
    )

    is_held = "_side * coalesce(_run_side, _open_side) < 0"
    held_signal = (
        "IF(_side < 0, coalesce(_buy, _earlier_buy), coalesce(_sell, _earlier_sell))"
    )
    return join_summaries(local_state, initial_state, bucket_key).selectExpr(
        *df.columns,
        f"IF({is_held}, {held_signal}, raw_signal) AS signal",
        f"{is_held} AS held",
    )


def filter_tradable(signals: DataFrame) -> DataFrame:
    """Return the rows whose ``signal`` is strong enough to trade in their mode."""
    return signals.where(should_trade(col("signal"), col("mode_name")))
