"""Bootstrap resampling of scored rows to estimate the sampling variability of a model's results.

Each sampled row is a win, a loss or no trade, with probabilities fully determined by three counts. Rows are
therefore aggregated once and never joined to the draws. Each run is split into blocks of draws that tasks
simulate independently, and a window over the blocks computes the run's overall drawdown.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, percentile

from barloom.functions.formulas import PRECEDING_FRAME, over, with_formulas
from barloom.operators.percentiles import PERCENTILES
from barloom.session import parallelism

_BLOCK_INPUTS = ("_seed", "_draws", "_trade_share", "_win_share")
_BLOCK_RESULTS = ("_wins", "_losses", "_top", "_bottom", "_drawdown")


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for ``runs`` resamples, each of size ``share`` times the row count and at least ``min_draws``."""

    runs: int = 500
    share: float = 0.5
    min_draws: int = 10
    seed: int = 42
    block_draws: int = 1 << 20


DEFAULT_BOOTSTRAP_SETTINGS = BootstrapSettings()


def bootstrap_runs(
    counts: DataFrame,
    keys: Sequence[str],
    settings: BootstrapSettings = DEFAULT_BOOTSTRAP_SETTINGS,
) -> DataFrame:
    """Simulate each run's wins, losses, profit factor and drawdown, per group of ``confusion_counts``."""
    num_partitions = parallelism(counts.sparkSession)
    block_size = settings.block_draws
    runs = (
        counts.selectExpr("*", "tn + fp + fn + tp AS _rows")
        .where("_rows > 0")
        .selectExpr(
            *keys,
            f"explode(sequence(1, {settings.runs})) AS run_no",
            f"greatest({settings.min_draws}, floor(_rows * {settings.share!r}D)) AS draws",
            "(tp + fp) / _rows AS _trade_share",
            "tp / greatest(tp + fp, 1) AS _win_share",
        )
    )
    # The running peak starts at the first draw's total, so that draw gets its own block with zero drawdown.
    blocks = runs.repartition(num_partitions, *keys, "run_no").selectExpr(
        "*",
        f"explode(sequence(0, (draws + {block_size - 2}) div {block_size})) AS _block",
    )
    blocks = with_formulas(
        blocks,
        _seed=f"xxhash64({', '.join([str(settings.seed), *keys])}, run_no, _block)",
        _draws=f"IF(_block = 0, 1, least({block_size}, draws - 1 - (_block - 1) * {block_size}))",
    )
    schema = ", ".join(
        [blocks.schema.toDDL(), *(f"{name} bigint" for name in _BLOCK_RESULTS)]
    )
    block_stats = blocks.repartition(num_partitions, "_seed").mapInArrow(
        _draw_blocks, schema
    )

    preceding_window = over([*keys, "run_no"], ["_block"], PRECEDING_FRAME)
    block_stats = with_formulas(
        block_stats, _opening=f"sum(_wins - _losses) {preceding_window}"
    )
    block_stats = with_formulas(
        block_stats, _earlier_peak=f"max(_opening + _top) {preceding_window}"
    )
    return block_stats.groupBy(*keys, "run_no", "draws").agg(
        expr("sum(_wins) AS wins"),
        expr("sum(_losses) AS losses"),
        expr("(sum(_wins) + 1e-9) / greatest(sum(_losses), 1e-9) AS profit_factor"),
        expr(
            "min(IF(_block = 0, 0, least(_drawdown, _opening + _bottom - _earlier_peak))) AS drawdown"
        ),
    )


def bootstrap_summary(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean and exact percentiles of each metric over a group's fixed number of runs."""
    percentiles = (
        percentile("value", quantile).alias(name)
        for name, quantile in PERCENTILES.items()
    )
    return (
        _unpivot_metrics(runs, keys)
        .groupBy(*keys, "metric")
        .agg(
            count("*").alias("runs"),
            F.max("draws").alias("draws"),
            avg("value").alias("mean"),
            *percentiles,
        )
    )


def bootstrap_histograms(
    runs: DataFrame, keys: Sequence[str], bins: int = 30
) -> DataFrame:
    """Build an equal-width histogram of each metric. Bins include their lower edge; the last includes both edges."""
    ranges = (
        _unpivot_metrics(runs, keys)
        .groupBy(*keys, "metric")
        .agg(
            expr("collect_list(value) AS _values"),
            expr("min(value) - IF(min(value) = max(value), 0.5D, 0) AS _low"),
            expr("max(value) + IF(min(value) = max(value), 0.5D, 0) AS _high"),
        )
    )
    width = f"((_high - _low) / {bins})"
    is_last = f"bin_no = {bins - 1}"
    edges = with_formulas(
        ranges.selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin_no"),
        bin_low=f"_low + bin_no * {width}",
        bin_high=f"IF({is_last}, _high, _low + (bin_no + 1) * {width})",
    )
    return edges.selectExpr(
        *keys,
        "metric",
        "bin_no",
        "bin_low",
        "bin_high",
        f"bigint(size(filter(_values, v -> v >= bin_low AND (v < bin_high OR {is_last})))) AS run_count",
        "bigint(size(_values)) AS total_runs",
    )


def _unpivot_metrics(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    metrics = "'pf', profit_factor, 'drawdown', double(drawdown), 'win_loss_diff', double(wins - losses)"
    return runs.selectExpr(*keys, "draws", f"stack(3, {metrics}) AS (metric, value)")


def _draw_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [
            _draw(*block)
            for block in zip(*(batch[name].to_pylist() for name in _BLOCK_INPUTS))
        ]
        for index, name in enumerate(_BLOCK_RESULTS):
            batch = batch.append_column(
                name, pa.array([result[index] for result in results], pa.int64())
            )
        yield batch


def _draw(
    seed: int, num_draws: int, trade_rate: float, win_rate: float
) -> tuple[int, ...]:
    """Simulate one block. Return wins, losses, and the max, min and drawdown of its running total from zero."""
    rng = np.random.default_rng(seed % 2**64)
    num_trades = rng.binomial(num_draws, trade_rate)
    is_win = rng.random(num_trades) < win_rate
    totals = np.zeros(num_trades + 1, np.int32)
    np.cumsum(2 * is_win.view(np.int8) - 1, dtype=np.int32, out=totals[1:])
    peaks = np.maximum.accumulate(totals)
    num_wins = np.count_nonzero(is_win)
    return (
        num_wins,
        num_trades - num_wins,
        int(peaks[-1]),
        int(totals.min()),
        int((totals - peaks).min()),
    )
