"""Bar intervals: bin boundaries and timestamp labels for resampling."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from barloom.functions.times import DAY, HOUR, MINUTE, WEEK

_UNITS = {"m": MINUTE, "min": MINUTE, "h": HOUR, "d": DAY}


@dataclass(frozen=True)
class Interval:
    """A resampling interval with bins of ``width`` microseconds.

    Bin starts are aligned to ``origin`` microseconds after the epoch. Each bin is labelled with the timestamp
    ``label_offset`` microseconds after its start.
    """

    name: str
    width: int
    origin: int = 0
    label_offset: int = 0

    @classmethod
    def left_closed(cls, name: str) -> "Interval":
        """Create an interval with left-closed, left-labelled bins, as used by research tables."""
        return cls(name, _width(name))

    @classmethod
    def right_closed(cls, name: str) -> "Interval":
        """Create an interval with right-closed, right-labelled bins, as used by live bars."""
        width = _width(name)
        return cls(name, width, origin=1, label_offset=width - 1)

    def label(self, ts_col: str) -> Column:
        """Return the label of the bin containing the timestamp in ``ts_col``."""
        offset_in_bin = f"pmod(unix_micros({ts_col}) - {self.origin}L, {self.width}L)"
        return expr(
            f"timestamp_micros(unix_micros({ts_col}) - {offset_in_bin} + {self.label_offset}L)"
        )


def _width(name: str) -> int:
    match = re.fullmatch(r"([1-9]\d*)(m|min|h|d)", name.lower())
    width = int(match[1]) * _UNITS[match[2]] if match else 0
    if not width or DAY % width:
        raise ValueError(
            f"{name!r} is not an interval that divides a day, such as 5min, 4H or 1D"
        )
    return width


# Weeks start on Monday (four days after the epoch, a Thursday) and are labelled with their Sunday.
WEEKLY = Interval("1w", WEEK, origin=4 * DAY, label_offset=6 * DAY)

# Timeframes stored for research, and those the live engine can evaluate.
RESEARCH_INTERVALS = tuple(
    map(
        Interval.left_closed,
        ("2min", "3min", "5min", "10min", "15min", "30min", "1H", "4H", "1D"),
    )
)
RIGHT_CLOSED_INTERVALS = tuple(
    map(Interval.right_closed, ("2m", "3m", "5m", "10m", "4h", "1d"))
)
LIVE_INTERVALS = (*RIGHT_CLOSED_INTERVALS, WEEKLY)

# The live engine can also evaluate raw minute bars. One-microsecond bins make resampling a no-op.
ONE_MINUTE = Interval("1m", width=1)
ENGINE_INTERVALS = (ONE_MINUTE, *LIVE_INTERVALS)


def interval_width(interval_col: str) -> Column:
    """Map the interval name in ``interval_col`` to its width in microseconds, defaulting to one minute."""
    cases = " ".join(
        f"WHEN '{interval.name}' THEN {interval.width}L"
        for interval in RESEARCH_INTERVALS + LIVE_INTERVALS
    )
    return expr(f"CASE `{interval_col}` {cases} ELSE {MINUTE}L END")
