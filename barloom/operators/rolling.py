"""Rolling statistics that Spark's window functions lack or compute slowly, built from lags and sums."""

import math
from dataclasses import dataclass, replace

from barloom.functions.formulas import PRECEDING_FRAME, CUMULATIVE_FRAME, Formulas, over
from barloom.operators.series import CHUNK, Chunks

# Number of spans to merge per pass, in order of preference. Each span requires a window frame.
_SPAN_COUNTS = (6, 4, 2, 5, 3)


@dataclass(frozen=True, order=True)
class Moments:
    """The rolling moments of ``column`` over the last ``bars`` bars, as added by ``with_rolling_moments``."""

    column: str
    bars: int

    @property
    def mean(self) -> str:
        return self.column if self.bars == 1 else f"_mean_{self.bars}_{self.column}"

    @property
    def squares(self) -> str:
        """Column name for the sum of squared deviations from the mean."""
        return f"_squares_{self.bars}_{self.column}"

    @property
    def deviation(self) -> str:
        """SQL expression for the sample standard deviation."""
        return f"sqrt({self.squares} / {self.bars - 1})"

    @property
    def spans(self) -> list["Moments"]:
        """The sub-windows that make up this window, newest first."""
        num_spans = next(
            (count for count in _SPAN_COUNTS if self.bars % count == 0), _SPAN_COUNTS[0]
        )
        span_length, remainder = divmod(self.bars, num_spans)
        return [replace(self, bars=span_length)] * num_spans + [
            replace(self, bars=1)
        ] * remainder


def with_rolling_moments(chunks: Chunks, *windows: Moments) -> Chunks:
    """Add rolling moment columns for each window; values are null until the window is full.

    ``stddev`` over a sliding frame rescans the whole frame for each output row. This function merges
    sub-windows instead: 120 bars from six spans of 20, and each of those from four spans of 5, which takes
    a tenth of the time. Values are centered on the newest span's mean, which avoids catastrophic
    cancellation and gives constant values a variance of exactly zero.
    """
    if any(window.bars < 2 for window in windows):
        raise ValueError("a standard deviation needs a window of at least 2 bars")
    pending = set()
    for window in windows:
        while window.bars > 1:
            pending.add(window)
            window = window.spans[0]
    while pending:
        ready = sorted(window for window in pending if window.spans[0] not in pending)
        chunks = _merge_span_moments(chunks, ready)
        pending.difference_update(ready)
    return chunks


def _merge_span_moments(chunks: Chunks, windows: list[Moments]) -> Chunks:
    """Merge the moments of each window's spans in one pass. The span moments must already be computed."""
    lag_exprs, moment_exprs = {}, {}

    def register_lag(name: str, lag_bars: int) -> str:
        lag_exprs[f"_lag_{lag_bars}_{name}"] = (
            f"lag({name}, {lag_bars}) {chunks.over()}"
        )
        return f"_lag_{lag_bars}_{name}"

    for window in windows:
        newest_span, *older_spans = window.spans
        delta_terms = []
        square_terms = [newest_span.squares] if newest_span.bars > 1 else []
        lag_bars = newest_span.bars
        for span in older_spans:
            delta = f"({register_lag(span.mean, lag_bars)} - {newest_span.mean})"
            delta_terms.append(f"{span.bars}D * {delta}")
            square_terms.append(f"{span.bars}D * {delta} * {delta}")
            if span.bars > 1:
                square_terms.append(register_lag(span.squares, lag_bars))
            lag_bars += span.bars
        delta_sum = f"({' + '.join(delta_terms)})"
        moment_exprs[window.mean] = f"{newest_span.mean} + {delta_sum} / {window.bars}D"
        moment_exprs[window.squares] = (
            f"{' + '.join(square_terms)} - {delta_sum} * {delta_sum} / {window.bars}D"
        )
    return chunks.add(**lag_exprs).add(**moment_exprs)


def decay_horizon_bars(decay: float) -> int:
    """Return the number of bars for a weight to decay to e**-750, which underflows to zero as a double."""
    return math.ceil(-750 / math.log(decay))


def with_decaying_sums(chunks: Chunks, terms: Formulas, decay: float) -> Chunks:
    """Add the recurrence ``y = decay * previous y + term`` for each of ``terms``, using running sums only.

    Within a block of ``decay_horizon_bars(decay)`` bars, ``y[j] = decay**j * sum(term[i] / decay**i)``.
    Terms must be non-negative to avoid catastrophic cancellation, and exponents are shifted to keep the
    powers within the range of a double. The previous block's last value is decayed and carried forward.
    Older contributions underflow to zero, so chunks need one block of lookback to match the result
    computed over the full history.

    The returned chunks are ordered by block and time, so that later windows reuse the sort.
    """
    horizon = decay_horizon_bars(decay)
    position = f"bar_no % {horizon}"
    exponent_shift = horizon // 4
    chunks = chunks.add(
        _block=f"bar_no div {horizon}",
        _scale=f"pow({decay!r}D, {position} - {exponent_shift})",
        **terms,
    )
    block_window = over([*chunks.keys, CHUNK, "_block"], chunks.order, CUMULATIVE_FRAME)
    chunks = replace(chunks, order=("_block", *chunks.order))
    chunks = chunks.add(
        **{name: f"_scale * sum({name} / _scale) {block_window}" for name in terms}
    )

    def add_block_carryover(name: str) -> str:
        block_end = f"last(CASE WHEN {position} = {horizon - 1} THEN {name} END, true) {chunks.over(PRECEDING_FRAME)}"
        return f"{name} + coalesce({block_end} * (_scale * {decay ** (exponent_shift + 1)!r}D), 0)"

    return chunks.add(**{name: add_block_carryover(name) for name in terms})
