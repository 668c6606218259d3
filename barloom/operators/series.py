"""Row-based windows over bar series of any length.

A window partitioned by symbol would put a symbol's whole history into one task. Instead, each series is split
into chunks with roughly equal bar counts, and each chunk gets a copy of the preceding bars as overlap:

1. Bars are counted and summed per *slice*, a short time range. This aggregate is combined map-side
   and is hundreds of times smaller than dense bars. A thinly traded series has about one slice per bar.
2. Cumulative totals give each slice's offset in its series, which determines its primary chunk and
   the later chunks that need it as overlap. Sparse and dense series produce equally full chunks.
3. Bars are joined to this routing table by slice, and windows run per chunk. The totals from step 2 make
   row numbers and cumulative sums relative to the whole series.

The routing table is materialized and its size estimated. If it is small enough to broadcast, the bars are shuffled
once, by chunk. Otherwise the join needs an extra shuffle by slice. The task count of both shuffles scales
with the number of bars, as it does in steps 1 and 2, for which the bars are counted first. A second
split of the same bars can reuse the routing table and start at step 3.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    floor,
    lit,
    octet_length,
    unix_micros,
)

from barloom.functions.formulas import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    Formulas,
    over,
    with_formulas,
)
from barloom.functions.intervals import interval_width
from barloom.functions.times import MINUTE
from barloom.operators.lookup import BROADCAST_BYTES, join_summaries
from barloom.operators.partitions import tasks_sized_for
from barloom.scratch import materialize
from barloom.session import parallelism

CHUNK = "_chunk"
SLICE = "_slice"

CHUNKS_PER_TASK = 8

# Number of bars that follow a chunk row in its series.
BARS_AFTER = "series_bars - bar_no"


@dataclass(frozen=True)
class ChunkRoutes:
    """The materialized routing table that maps slices to chunks, with its size statistics.

    ``bars`` is the number of routed bars, including copies, and ``reach`` is the overlap per chunk, in bars.
    """

    rows: DataFrame
    count: int
    key_bytes: int
    bars: int
    reach: int


@dataclass(frozen=True)
class Chunks:
    """Bars partitioned for window functions: each chunk contains the bars it owns plus the overlap they need.

    Every row has ``bar_no``, its one-based position in the series, and ``series_bars``, the length of the
    series. Window results are exact for the rows a chunk owns.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...] = ("ts",)
    routes: ChunkRoutes | None = None

    def over(self, frame: str = "") -> str:
        """Return the SQL window clause partitioned by series and chunk."""
        return over([*self.keys, CHUNK], self.order, frame)

    def add(self, **formulas: str) -> "Chunks":
        return replace(self, rows=with_formulas(self.rows, **formulas))

    def where(self, condition: str) -> "Chunks":
        return replace(self, rows=self.rows.where(condition))

    def own_rows(self, first_bar: int = 1) -> DataFrame:
        """Drop the overlap rows and return each bar from position ``first_bar`` onward exactly once."""
        return self.rows.where(f"_own AND bar_no >= {first_bar}")


@dataclass(frozen=True)
class SeriesSpec:
    """The key columns that identify a series, and the settings for splitting it into chunks.

    Keys and ``ts`` must not be null, and ``ts`` must be unique within a series. The size settings only
    affect how work is distributed, never the result. A slice spans ``slice_bars`` bar widths and is never split,
    so use a smaller value for feeds with many bars per minute. Streaming jobs pass a ``store`` whose tables
    are scoped to the micro-batch. If an upper bound on the number of bars is known, pass it as
    ``expected_bars`` to skip the scan that counts them.
    """

    keys: tuple[str, ...] = ("symbol",)
    chunk_bars: int = 65_536
    slice_bars: int = 1_440
    broadcast_bytes: int = BROADCAST_BYTES
    store: Callable[[DataFrame], DataFrame] | None = None
    expected_bars: int | None = None

    def split(
        self,
        bars: DataFrame,
        before: int,
        after: int = 0,
        totals: Formulas | None = None,
        routes: ChunkRoutes | None = None,
    ) -> Chunks:
        """Split into chunks where every owned bar has ``before`` bars of lookback and ``after`` bars of lookahead.

        Each entry of ``totals`` becomes a column with the cumulative sum of its formula from the series' first bar.
        Pass the ``routes`` from this spec's earlier split of the same bars to skip the slice aggregation. That split
        must have included these totals and at least as much overlap.
        """
        totals, reach = totals or {}, before + after
        sliced_bars, slices = self._slices(bars, totals)
        required_routes = route_slices_to_chunks(slices, self.chunk_bars, reach)
        if routes is None:
            routes = self._stored_routes(sliced_bars, required_routes, reach)
        elif reach <= routes.reach:
            pruned_routes = routes.rows.where(
                f"{CHUNK} <= (_bars_before + _bars + {reach}) div {self.chunk_bars}"
            )
            routes = replace(
                routes, rows=pruned_routes.select(*required_routes.columns), reach=reach
            )
        else:
            raise ValueError(
                f"the routes give {routes.reach} bars of context, but {reach} are needed"
            )
        chunks = replace(self._gather(sliced_bars, routes, totals), routes=routes)
        if not after:
            return chunks.add(_own="_at_home")
        # A bar is owned by the primary chunk of its last lookahead bar, so overlap is only copied to later chunks.
        return chunks.add(
            _own=f"coalesce(lead(_at_home, {after}) {chunks.over()}, _in_final)"
        )

    def tail(
        self,
        bars: DataFrame,
        count: int,
        before: int = 0,
        totals: Formulas | None = None,
        lazy: bool = False,
    ) -> Chunks:
        """Return one chunk per series that owns its latest ``count`` bars. Older history is only aggregated.

        If the few required slices can be broadcast, the rest of the history is never shuffled.
        ``lazy`` skips materializing them, which helps when most bars are retained and are expensive to compute.
        """
        totals = totals or {}
        sliced_bars, slices = self._slices(bars, totals)
        routes = slices.where(f"_bars_before + _bars > series_bars - {count + before}")
        routes = routes.withColumn(CHUNK, col("series_bars"))
        chunks = self._gather(
            sliced_bars,
            routes if lazy else self._stored_routes(sliced_bars, routes, before),
            totals,
        )
        return chunks.add(_own=f"{BARS_AFTER} < {count}")

    def _slices(self, bars: DataFrame, totals: Formulas) -> tuple[DataFrame, DataFrame]:
        bar_width = (
            interval_width("bar_interval") if "bar_interval" in self.keys else MINUTE
        )
        # A non-nullable slice ID avoids a null filter in both scans that would evaluate it a second time.
        slice_id = coalesce(
            floor(unix_micros("ts") / (bar_width * self.slice_bars)), lit(0)
        )
        sliced_bars = bars.withColumn(SLICE, slice_id)
        sum_exprs = [
            expr(f"sum({formula}) AS _{name}") for name, formula in totals.items()
        ]
        slices = sliced_bars.groupBy(*self.keys, SLICE).agg(
            expr("count(*) AS _bars"), *sum_exprs
        )
        return sliced_bars, with_slice_offsets(
            slices, self.keys, [f"_{name}" for name in totals]
        )

    def _stored_routes(
        self, sliced_bars: DataFrame, routes: DataFrame, reach: int
    ) -> ChunkRoutes:
        with tasks_sized_for(sliced_bars, self.expected_bars):
            routes = self.store(routes) if self.store else materialize(routes, "routes")
        stats = routes.agg(
            F.count("*"), F.sum(octet_length(concat_ws("", *self.keys))), F.sum("_bars")
        )
        route_count, key_bytes, bar_count = (total or 0 for total in stats.first())
        return ChunkRoutes(routes, route_count, key_bytes, bar_count, reach)

    def _gather(
        self, sliced_bars: DataFrame, routes: ChunkRoutes | DataFrame, totals: Formulas
    ) -> Chunks:
        join_key = [*self.keys, SLICE]
        num_partitions = parallelism(sliced_bars.sparkSession)
        route_bytes = math.inf
        lazy = not isinstance(routes, ChunkRoutes)
        if not lazy:
            route_bytes = routes.key_bytes + 8 * len(routes.rows.columns) * routes.count
            num_partitions = max(
                num_partitions,
                math.ceil(routes.bars / (CHUNKS_PER_TASK * self.chunk_bars)),
            )
            routes = routes.rows
        can_broadcast = route_bytes <= self.broadcast_bytes
        if not can_broadcast and not lazy:
            # Each join task builds a hash table of all its routes and buffers all its bars for the next shuffle.
            sliced_bars = sliced_bars.repartition(num_partitions, *join_key)
            routes = routes.repartition(num_partitions, *join_key)
        routed = (
            sliced_bars.join(broadcast(routes), join_key)
            if can_broadcast
            else join_summaries(sliced_bars, routes, join_key)
        )
        # Windows cost much more than their input size suggests, so Spark must not coalesce these partitions by size.
        chunks = Chunks(
            routed.repartition(num_partitions, *self.keys, CHUNK), self.keys
        )
        cumulative_window = chunks.over(CUMULATIVE_FRAME)
        running_totals = {
            name: f"first(_{name}_before) {cumulative_window} + sum({term}) {cumulative_window}"
            for name, term in totals.items()
        }
        return chunks.add(
            bar_no=f"first(_bars_before) {cumulative_window} + row_number() {cumulative_window}",
            **running_totals,
        )


BY_SYMBOL = SeriesSpec()
BY_INTERVAL = SeriesSpec(("bar_interval", "symbol"))


def with_slice_offsets(
    slices: DataFrame, keys: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the totals of the preceding slices and the series length. Requires the count column ``_bars``."""
    preceding_window = over(keys, [SLICE], PRECEDING_FRAME)
    series_window = over(keys, [SLICE], UNBOUNDED_FRAME)
    offsets = {
        f"{name}_before": f"coalesce(sum({name}) {preceding_window}, 0)"
        for name in ("_bars", *sum_cols)
    }
    return with_formulas(
        slices,
        **offsets,
        series_bars=f"sum(_bars) {series_window}",
        _last_bars=f"last(_bars) {series_window}",
    )


def route_slices_to_chunks(slices: DataFrame, chunk_bars: int, reach: int) -> DataFrame:
    """Return one row per slice and target chunk. The slices must already have their offsets.

    The targets are the slice's primary chunk and the series' later chunks that start within ``reach`` bars of its end.
    """
    primary_chunk = f"_bars_before div {chunk_bars}"
    last_chunk = f"(series_bars - _last_bars) div {chunk_bars}"
    slice_end = "_bars_before + _bars"
    overlap_bounds = ", ".join(
        f"least(({slice_end} + {offset}) div {chunk_bars}, {last_chunk})"
        for offset in (0, reach)
    )
    routes = slices.selectExpr(
        "*",
        f"explode(array_union(array({primary_chunk}), sequence({overlap_bounds}))) AS {CHUNK}",
    )
    return with_formulas(
        routes,
        _at_home=f"{CHUNK} = {primary_chunk}",
        _in_final=f"{CHUNK} = {last_chunk}",
    )
