"""NumPy kernel that computes the latest bar's features from a symbol's bounded cache after each live poll.

The VWAP is anchored at the first cached minute, which advances with every poll, so polls cannot share
windows. A join would pair each poll with all 5,000 cached minutes. Instead, each poll updates only its own
minutes and their bins, and the stable middle segment of the cache is aggregated once and reused across polls.
The formulas are then vectorized over many snapshots. The parity check verifies them against the batch operators.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import timestamp_micros, unix_micros

from barloom.functions.candles import EPSILON
from barloom.functions.intervals import ONE_MINUTE, Interval
from barloom.operators.indicators import DEFAULT_FEATURE_SETTINGS
from barloom.operators.resample import finite_values
from barloom.schemas import BAR_KEY, FEATURES, OHLCV_COLUMNS, double_columns_ddl
from barloom.session import parallelism

VECTOR_FIELDS = (
    f"bar_interval string, micros bigint, price double, {double_columns_ddl(FEATURES)}"
)

# Number of bars at each end excluded from the pre-aggregated middle segment, to absorb evictions and corrections.
_SLACK_BARS = 64
_OPEN, _HIGH, _LOW, _CLOSE, _VOLUME = map(
    OHLCV_COLUMNS.index, ("open", "high", "low", "close", "volume")
)


def minute_columns() -> list[Column]:
    """Return the kernel's input columns: epoch ``micros`` and OHLCV values that are finite or null."""
    return [unix_micros("ts").alias("micros"), *finite_values()]


def to_minute_arrays(minutes: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Convert rows with the ``minute_columns`` to a timestamp array and an OHLCV array of shape (5, n)."""
    return minutes["micros"].to_numpy(), minutes[list(OHLCV_COLUMNS)].to_numpy().T


def cache_vectors(minutes: DataFrame, min_bars: int) -> DataFrame:
    """Compute the kernel's features for each symbol's latest minute. ``minutes`` must be bounded per symbol."""

    def compute_latest_vector(bars: pd.DataFrame) -> pd.DataFrame:
        cache = MinuteCache(bars["micros"].to_numpy(), len(bars))
        cache.merge(*to_minute_arrays(bars))
        series = cache.series(ONE_MINUTE)
        return pd.DataFrame(
            [{"symbol": bars["symbol"].iat[0], **series.vector()}]
            if len(series) >= min_bars
            else []
        )

    partitioned_df = minutes.select("symbol", *minute_columns()).repartition(
        parallelism(minutes.sparkSession), "symbol"
    )
    vectors = partitioned_df.groupBy("symbol").applyInPandas(
        compute_latest_vector, f"symbol string, {VECTOR_FIELDS}"
    )
    return vectors.withColumn("ts", timestamp_micros("micros")).select(
        *BAR_KEY, *FEATURES
    )


class MinuteCache:
    """Cache of one symbol's latest ``size`` minute bars, with a preallocated slot for each expected timestamp.

    ``open_slots`` and ``close_slots`` hold a minute's own slot index if it has that price. Otherwise they point
    to an empty sentinel slot at the end, indexed so that it never outranks a real price as a bin's earliest
    open or latest close.
    """

    def __init__(self, timestamps: np.ndarray, size: int, recent_bars: int = 0):
        self.times = np.unique(timestamps)
        self._room = size
        num_slots = len(self.times)
        self.values = np.full((len(OHLCV_COLUMNS), num_slots + 1), np.nan)
        self._is_filled = np.zeros(num_slots, bool)
        self.open_slots = np.full(num_slots, num_slots)
        self.close_slots = np.full(num_slots, -1)
        self.volumes = np.zeros(num_slots)
        self.first = self.end = 0
        self._recent_bars = max(recent_bars, DEFAULT_FEATURE_SETTINGS.longest_window)
        self._series = {}

    def merge(self, micros: np.ndarray, values: np.ndarray) -> None:
        """Upsert minute bars in arrival order, keeping the latest version of each."""
        incoming_slots = enumerate(self.times.searchsorted(micros).tolist())
        latest_by_slot = {
            slot: index for index, slot in incoming_slots if slot >= self.first
        }
        if not latest_by_slot:
            return
        slots = np.array(list(latest_by_slot))
        values = values.take(list(latest_by_slot.values()), axis=1)
        is_missing = np.isnan(values)
        min_slot = min(latest_by_slot)
        max_slot = max(latest_by_slot)
        self._room -= int(np.count_nonzero(~self._is_filled[slots]))
        self.values[:, slots], self._is_filled[slots] = values, True
        self.open_slots[slots] = np.where(is_missing[_OPEN], len(self.times), slots)
        self.close_slots[slots] = np.where(is_missing[_CLOSE], -1, slots)
        self.volumes[slots] = np.where(is_missing[_VOLUME], 0, values[_VOLUME])
        self.end = max(self.end, max_slot + 1)
        while self._room < 0:
            self._room, self.first = (
                self._room + self._is_filled.item(self.first),
                self.first + 1,
            )
        for series in self._series.values():
            series.changed = min(series.changed[0], min_slot), max(
                series.changed[1], max_slot
            )

    def series(self, interval: Interval) -> "CachedSeries":
        """Return the up-to-date series of complete bars, resampled to ``interval``."""
        if (series := self._series.get(interval)) is None:
            series = self._series[interval] = CachedSeries(
                self, interval, self._recent_bars
            )
        series.catch_up()
        return series


class _Totals(NamedTuple):
    """Partial VWAP sums and RSI averages for a segment of bars. Array fields hold one value per segment."""

    bars: int | np.ndarray = 0
    value: float | np.ndarray = 0.0
    volume: float | np.ndarray = 0.0
    gain: float | np.ndarray = 0.0
    loss: float | np.ndarray = 0.0
    close: float | np.ndarray = np.nan

    @classmethod
    def of(
        cls,
        bars: np.ndarray,
        previous_close: float | np.ndarray,
        count: int | np.ndarray,
    ) -> "_Totals":
        """Aggregate segments of ``count`` bars, left-padded with zeros. ``previous_close`` is NaN at series start."""
        _, highs, lows, closes, volumes = bars
        lags = np.arange(closes.shape[-1])[::-1]
        seed_close = np.asarray(previous_close)[..., None]
        positions = np.asarray(count)[..., None] - 1 - lags
        is_start = np.isnan(seed_close)
        changes = closes - np.where(
            positions > 0, np.roll(closes, 1, axis=-1), seed_close
        )
        changes = np.where(
            is_start & (positions == 1),
            changes,
            changes / DEFAULT_FEATURE_SETTINGS.rsi_bars,
        )
        changes = (
            np.where(positions >= is_start, changes, 0)
            * DEFAULT_FEATURE_SETTINGS.rsi_decay**lags
        )
        vwap_sums = np.vecdot((highs + lows + closes) / 3, volumes), volumes.sum(-1)
        return cls(
            count,
            *vwap_sums,
            np.maximum(changes, 0).sum(-1),
            np.maximum(-changes, 0).sum(-1),
            closes.T[-1],
        )

    def then(self, later: "_Totals") -> "_Totals":
        decay = DEFAULT_FEATURE_SETTINGS.rsi_decay**later.bars
        sums = (
            self.bars + later.bars,
            self.value + later.value,
            self.volume + later.volume,
        )
        return _Totals(
            *sums,
            self.gain * decay + later.gain,
            self.loss * decay + later.loss,
            later.close,
        )


class Snapshot(NamedTuple):
    """Point-in-time copy of a series, with its last bar's timestamp. Unaffected by later polls."""

    bar_interval: str
    micros: int
    head: np.ndarray
    middle: _Totals
    recent: np.ndarray


class CachedSeries:
    """An interval's bars, split into a short head, a pre-aggregated middle and a tail of at least ``recent_bars``."""

    def __init__(self, cache: MinuteCache, interval: Interval, recent_bars: int):
        self._cache = cache
        self._interval = interval
        self._recent_bars = recent_bars
        bin_starts = cache.times - (cache.times - interval.origin) % interval.width
        self._starts, first_slots, self._bin_of = np.unique(
            bin_starts, return_index=True, return_inverse=True
        )
        self._bounds = np.append(first_slots, len(bin_starts))
        self._bins = np.full((len(OHLCV_COLUMNS), len(first_slots)), np.nan)
        self._is_complete = np.zeros(len(first_slots), bool)
        self._first_slot = cache.first
        self.changed = (cache.first, cache.end - 1)
        self._settled = None

    def __len__(self) -> int:
        return len(self._head) + self._middle.bars + len(self._recent)

    def catch_up(self) -> None:
        cache, (first_dirty_slot, last_dirty_slot), slot_to_bin = (
            self._cache,
            self.changed,
            self._bin_of.item,
        )
        first_bin = slot_to_bin(cache.first)
        end_bin = slot_to_bin(cache.end - 1) + 1
        if cache.first > max(self._first_slot, self._bounds.item(first_bin)):
            self._rebuild(first_bin, first_bin)
        self._first_slot, self.changed = cache.first, (len(cache.times), 0)
        if last_dirty_slot >= (first_dirty_slot := max(first_dirty_slot, cache.first)):
            self._rebuild(slot_to_bin(first_dirty_slot), slot_to_bin(last_dirty_slot))
            if self._settled and slot_to_bin(first_dirty_slot) < self._settled[1]:
                self._settled = None
        if self._settled:
            self._head, self._recent = self._complete(
                first_bin, self._settled[0]
            ), self._complete(self._settled[1], end_bin)
            if (
                len(self._head) >= 2
                and 0 <= len(self._recent) - self._recent_bars <= 3 * _SLACK_BARS
            ):
                return
        self._settle(self._complete(first_bin, end_bin))

    def recent_bars(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the timestamps and OHLCV values of the bars after the pre-aggregated middle segment."""
        return self._starts[
            self._recent
        ] + self._interval.label_offset, self._bins.take(self._recent, axis=1)

    def snapshot(self) -> Snapshot:
        timestamps, recent_values = self.recent_bars()
        return Snapshot(
            self._interval.name,
            timestamps[-1],
            self._bins.take(self._head, axis=1),
            self._middle,
            recent_values,
        )

    def vector(self) -> dict:
        """Return the ``VECTOR_FIELDS`` of the last bar."""
        return {
            name: column.item()
            for name, column in compute_vector_columns([self.snapshot()]).items()
        }

    def _settle(self, complete_bins: np.ndarray) -> None:
        tail_size = self._recent_bars + _SLACK_BARS
        if len(complete_bins) <= _SLACK_BARS + tail_size:
            self._head, self._middle, self._recent, self._settled = (
                complete_bins[:0],
                _Totals(),
                complete_bins,
                None,
            )
            return
        self._head, middle_bins, self._recent = (
            complete_bins[:_SLACK_BARS],
            complete_bins[_SLACK_BARS:-tail_size],
            complete_bins[-tail_size:],
        )
        self._middle = _Totals.of(
            self._bins.take(middle_bins, axis=1),
            self._bins[_CLOSE, self._head[-1]],
            len(middle_bins),
        )
        self._settled = middle_bins.item(0), self._recent.item(0)

    def _complete(self, first_bin: int, end_bin: int) -> np.ndarray:
        return first_bin + self._is_complete[first_bin:end_bin].nonzero()[0]

    def _rebuild(self, first_bin: int, last_bin: int) -> None:
        """Re-aggregate a range of bins. A complete bin has all four prices; one-minute bins also require volume."""
        cache = self._cache
        bins = self._bins[:, first_bin : last_bin + 1]
        end_slot = self._bounds.item(last_bin + 1)
        first_slots = np.maximum(self._bounds[first_bin : last_bin + 1], cache.first)
        minute_bars = cache.values
        if self._interval == ONE_MINUTE:
            bins[:] = minute_bars[:, first_slots[0] : end_slot]
        else:
            bins[_OPEN] = minute_bars[_OPEN][
                np.minimum.reduceat(cache.open_slots[:end_slot], first_slots)
            ]
            bins[_HIGH] = np.fmax.reduceat(minute_bars[_HIGH, :end_slot], first_slots)
            bins[_LOW] = np.fmin.reduceat(minute_bars[_LOW, :end_slot], first_slots)
            bins[_CLOSE] = minute_bars[_CLOSE][
                np.maximum.reduceat(cache.close_slots[:end_slot], first_slots)
            ]
            bins[_VOLUME] = np.add.reduceat(cache.volumes[:end_slot], first_slots)
        self._is_complete[first_bin : last_bin + 1] = ~np.isnan(bins).any(axis=0)


def compute_vector_columns(
    snapshots: Sequence[Snapshot], windows: Sequence[int] = ()
) -> dict[str, np.ndarray]:
    """Compute ``VECTOR_FIELDS`` for each snapshot's last bar, plus the stddev of closes over each of ``windows``.

    When snapshots are batched together, each must have enough bars for the longest feature window.
    """
    interval_names, micros, heads, middles, tails = zip(*snapshots)
    (head, head_count), (bars, bar_count) = _pad_and_stack(heads), _pad_and_stack(tails)
    prior_totals = _Totals.of(head, np.nan, head_count).then(
        _Totals(*map(np.array, zip(*middles)))
    )
    totals = prior_totals.then(_Totals.of(bars, prior_totals.close, bar_count))
    _, highs, lows, closes, volumes = bars
    open_, high, low, close, _ = bars[..., -1].copy()
    bar_range = _replace_zero_with_epsilon(high - low)

    recent = bars[..., -DEFAULT_FEATURE_SETTINGS.pressure_bars :]
    up_deltas = (recent[0] - recent[2]) - (recent[1] - recent[3])
    down_deltas = (recent[1] - recent[0]) - (recent[3] - recent[2])
    deltas = np.where(up_deltas != 0, up_deltas, down_deltas)
    pos_stddev = _replace_zero_with_epsilon(
        _sample_stddev(np.maximum(deltas, 0)) * DEFAULT_FEATURE_SETTINGS.sensitivity
    )
    neg_stddev = _replace_zero_with_epsilon(
        _sample_stddev(np.minimum(deltas, 0)) * DEFAULT_FEATURE_SETTINGS.sensitivity
    )

    window = np.s_[:, -DEFAULT_FEATURE_SETTINGS.stretch_bars :]
    cum_value = (
        prior_totals.value[:, None]
        + ((highs + lows + closes) / 3 * volumes).cumsum(-1)[window]
    )
    cum_volume = prior_totals.volume[:, None] + volumes.cumsum(-1)[window]
    vwaps = np.divide(
        cum_value,
        cum_volume,
        out=closes[window].copy(),
        where=(volumes[window] != 0) & (cum_volume != 0),
    )
    vwap_distances = closes[window] - vwaps

    atr_highs = highs[:, -DEFAULT_FEATURE_SETTINGS.atr_bars :]
    atr_lows = lows[:, -DEFAULT_FEATURE_SETTINGS.atr_bars :]
    previous_closes = closes[:, -DEFAULT_FEATURE_SETTINGS.atr_bars - 1 : -1]
    true_ranges = np.maximum(
        atr_highs - atr_lows,
        np.maximum(abs(atr_highs - previous_closes), abs(atr_lows - previous_closes)),
    )

    return {
        "bar_interval": np.array(interval_names),
        "micros": np.array(micros),
        "price": close,
        "uptop": high - close,
        "upbot": open_ - low,
        "dntop": high - open_,
        "dnbot": close - low,
        "up_delta": up_deltas[:, -1],
        "down_delta": down_deltas[:, -1],
        "delta": deltas[:, -1],
        "pos_std_dev": pos_stddev,
        "neg_std_dev": neg_stddev,
        "strength": abs(deltas[:, -1])
        / np.where(deltas[:, -1] < 0, neg_stddev, pos_stddev),
        "bear_rejection_ratio": (high - close) / bar_range,
        "bull_rejection_ratio": (close - low) / bar_range,
        "vwap": vwaps[:, -1].copy(),
        "stretch_z": (vwap_distances[:, -1:] - vwap_distances).mean(-1)
        / _replace_zero_with_epsilon(_sample_stddev(vwap_distances)),
        "rsi": 100 - 100 / (1 + totals.gain / _replace_zero_with_epsilon(totals.loss)),
        "atr": true_ranges.sum(-1) / DEFAULT_FEATURE_SETTINGS.atr_bars,
        **{
            stddev_column_name(size): np.where(
                bar_count >= size, _sample_stddev(closes[:, -size:]), np.nan
            )
            for size in windows
        },
    }


def stddev_column_name(window: int) -> str:
    return f"_spread_{window}"


def _pad_and_stack(segments: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the segments as one (field, segment, position) array, left-padded with zeros, and their lengths."""
    lengths = [segment.shape[1] for segment in segments]
    width = max(1, *lengths)
    stacked = np.zeros((len(OHLCV_COLUMNS), len(segments), width))
    for index, segment in enumerate(segments):
        stacked[:, index, width - lengths[index] :] = segment
    return stacked, np.array(lengths)


def _replace_zero_with_epsilon(values: np.ndarray) -> np.ndarray:
    return np.where(values == 0, EPSILON, values)


def _sample_stddev(values: np.ndarray) -> np.ndarray:
    """Return the sample standard deviation of each row. Constant rows yield exactly zero."""
    offsets = values - values[:, -1:]
    count = values.shape[1]
    return np.sqrt(
        ((offsets * offsets).sum(-1) - offsets.sum(-1) ** 2 / count) / (count - 1)
    )
