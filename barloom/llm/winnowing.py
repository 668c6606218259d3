"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), in DataFrame functions only.

Every run of ``gram`` tokens is hashed, and every window of ``window`` such hashes contributes its
smallest. Two texts that share ``gram + window - 1`` tokens in a row therefore share a hash, and its
positions say where; shared runs of fewer than ``gram`` tokens are ignored. Nothing is shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_position,
    array_union,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    reverse,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from barloom.llm.columns import WORD_PATTERN, let, find_matches

CHARACTER = r"[\p{L}\p{N}]"


@dataclass(frozen=True)
class Winnowing:
    """Tokens are the matches of ``token`` in the lower-cased text. ``CHARACTER`` suits scripts without spaces."""

    gram: int = 5
    window: int = 8
    token: str = WORD_PATTERN

    def __post_init__(self):
        if not (1 <= self.gram <= 64 and self.window >= 1):
            raise ValueError(
                "a gram has 1 to 64 tokens, and a window at least one gram"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """An array of ``(hash, position)`` in text order; ``position`` numbers the gram's first token from 0.

        A text shorter than a gram is one gram, and one shorter than a window is one window. A null text,
        or one without tokens, has an empty fingerprint. Among equal hashes in a window the rightmost wins.
        """
        token_hashes = transform(
            find_matches(lower(text), self.token), lambda token: xxhash64(token)
        )
        return let(let(token_hashes, self._gram_hashes), self._window_minima)

    def _gram_hashes(self, tokens: Column) -> Column:
        """The cyclic-polynomial rolling hash. SQL cannot scan an array, so each step rolls a token into all grams."""
        count = greatest(size(tokens) - self.gram + 1, lit(1))
        hashes = F.slice(tokens, 1, count)
        for step in range(2, self.gram + 1):
            hashes = zip_with(
                hashes, F.slice(tokens, step, count), _update_rolling_hash
            )
        return hashes

    def _window_minima(self, hashes: Column) -> Column:
        def rightmost_minimum(window: Column, start: Column) -> Column:
            return (
                start
                + size(window)
                - array_position(reverse(window), array_min(window))
            ).cast("int")

        firsts = F.slice(hashes, 1, greatest(size(hashes) - self.window + 1, lit(1)))
        windows = transform(
            firsts, lambda _, start: F.slice(hashes, start + 1, self.window)
        )
        chosen = array_distinct(transform(windows, rightmost_minimum))
        return transform(
            chosen, lambda at: struct(hashes[at].alias("hash"), at.alias("position"))
        )


def with_fingerprint(
    docs: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    scheme: Winnowing = Winnowing(),
) -> DataFrame:
    """Add each row's ``Winnowing.fingerprint`` of its whole text. Repeated rows get equal ones."""
    return docs.withColumn(name, scheme.fingerprint(text))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """The Jaccard similarity of two fingerprints' hashes, from 0 to 1. Two empty fingerprints are alike."""
    shared = size(array_intersect(left["hash"], right["hash"]))
    return coalesce(
        try_divide(shared, size(array_union(left["hash"], right["hash"]))), lit(1.0)
    )


def shared_ngrams(left: Column, right: Column) -> Column:
    """An array of ``(hash, left_position, right_position)``: where each shared hash first stands in either text."""

    def entries(fingerprint: Column, side: int) -> Column:
        return transform(
            fingerprint, lambda x: x.withField("position", side * (x["position"] + 1))
        )

    def if_shared(one: Column, following: Column) -> Column:
        places = (-one["position"] - 1).alias("left_position"), (
            following["position"] - 1
        ).alias("right_position")
        sides_meet = (
            (one["hash"] == following["hash"])
            & (one["position"] < 0)
            & (following["position"] > 0)
        )
        return when(sides_meet, struct(one["hash"].alias("hash"), *places))

    # With the left positions negated, sorting puts a hash's first places in the two texts side by side.
    ordered = sort_array(concat(entries(left, -1), entries(right, 1)))
    return let(
        ordered,
        lambda both: array_compact(
            zip_with(both, F.slice(both, 2, size(both)), if_shared)
        ),
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """A fingerprint as ``HASH@position`` entries with spaces between them, the hashes in hexadecimal."""
    entries = transform(
        fingerprint,
        lambda x: concat_ws("@", F.hex(x["hash"]), x["position"].cast("string")),
    )
    return array_join(entries, " ")


def _update_rolling_hash(state: Column, token: Column) -> Column:
    rotated = shiftleft(state, 1).bitwiseOR(shiftrightunsigned(state, 63))
    return rotated.bitwiseXOR(coalesce(token, lit(0)))
