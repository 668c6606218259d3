"""Count tokens per section or field from a single encoding of the whole document.

Encoding sections separately would miscount, because tokens merge across section boundaries. Instead, token
character spans are interval-joined to the sections, and a rule allocates each token that crosses a boundary:

- ``first``: to the section containing the token's first character;
- ``majority``: to the section containing most of its characters, with ties going to the earlier one;
- ``proportional``: to each section, in proportion to its share of the characters.

Gaps outside the sections take part in allocation too, so the counts always sum to the total. No shuffle is needed.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    char_length,
    col,
    concat_ws,
    lit,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from barloom.llm.batches import (
    positions_in_runs,
    run_starts,
    sanitize_text,
    slice_texts,
)
from barloom.llm.columns import with_fields
from barloom.llm.vocabulary import EncodedText, OffsetTokenizer, Vocabulary

ALLOCATION_RULES = ("first", "majority", "proportional")
PARAGRAPH_PATTERN = r"(?P<paragraph>[^\n]+\n?)"

_SPANS_SCHEMA = "array<struct<name string, start int, end int>>"
_COUNTS_SCHEMA = (
    "n_tokens long, crossing_tokens long, outside_tokens double, "
    "sections array<struct<name string, start int, end int, tokens double>>"
)


def count_by_section(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sections: Column | str = PARAGRAPH_PATTERN,
    rule: str = "majority",
    text_col: Column | str = "text",
) -> DataFrame:
    """Add ``n_tokens``, ``crossing_tokens``, ``outside_tokens`` and ``sections``: ``(name, start, end, tokens)``.

    ``sections`` is a column of ``(name, start, end)`` spans, or a regex whose matches are the spans, each named
    after its last matched group. Spans are sorted and clipped to the text, and overlaps go to the earlier span.
    Spans with a null bound are skipped. All rows are preserved; null text has zero tokens.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(
            f"unknown rule {rule!r}: use one of {', '.join(ALLOCATION_RULES)}"
        )
    pattern = regex.compile(sections) if isinstance(sections, str) else None
    schema = StructType.fromDDL(_COUNTS_SCHEMA)

    def count_doc_tokens(
        tokenizer: OffsetTokenizer, text: str, input_spans: list[dict] | None
    ) -> tuple:
        if pattern:
            spans = [
                (*match.span(), match.lastgroup) for match in pattern.finditer(text)
            ]
        else:
            spans = [
                (span["start"], span["end"], span["name"])
                for span in input_spans or ()
                if span
            ]
            spans = sorted(
                (span for span in spans if None not in span[:2]),
                key=lambda span: span[:2],
            )
        bounds = np.array(
            [0, *(bound for span in spans for bound in span[:2]), len(text)]
        )
        bounds = np.maximum.accumulate(bounds.clip(0, len(text)))
        tokens = tokenizer.encode(text)
        counts, num_crossing = allocate_tokens(tokens, bounds, rule)
        section_counts = zip(
            (span[2] for span in spans),
            bounds[1::2].tolist(),
            bounds[2::2].tolist(),
            counts[1::2].tolist(),
        )
        return len(tokens.ids), num_crossing, counts[::2].sum(), list(section_counts)

    @arrow_udf(schema)
    def count_tokens_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        tokenizer = OffsetTokenizer(vocabulary)
        for texts, spans in batches:
            for chunk in slice_texts(texts):
                pairs = zip(texts[chunk].to_pylist(), spans[chunk].to_pylist())
                yield pa.array(
                    [count_doc_tokens(tokenizer, *pair) for pair in pairs],
                    to_arrow_type(schema),
                )

    return with_fields(
        docs,
        count_tokens_udf(
            sanitize_text(text_col),
            (lit(None) if pattern else sections).cast(_SPANS_SCHEMA),
        ),
    )


def count_by_field(
    df: DataFrame,
    vocabulary: Vocabulary,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "majority",
) -> DataFrame:
    """Run ``count_by_section`` on each row's concatenated ``fields``, treating null fields as empty strings."""
    values = [sanitize_text(col(name).cast("string")) for name in fields]
    spans, start = [], lit(0)
    for name, value in zip(fields, values):
        end = start + char_length(value)
        spans.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return count_by_section(
        df, vocabulary, array(*spans), rule, concat_ws(separator, *values)
    )


def allocate_tokens(
    tokens: EncodedText, bounds: np.ndarray, rule: str
) -> tuple[np.ndarray, int]:
    """Return the token count per interval of the ascending ``bounds``, and the number of boundary-crossing tokens."""
    start_intervals = np.searchsorted(bounds, tokens.starts, side="right") - 1
    crossing_idx = np.flatnonzero(tokens.ends > bounds[start_intervals + 1])
    num_intervals = len(bounds) - 1
    if rule == "first" or not len(crossing_idx):
        return np.bincount(start_intervals, minlength=num_intervals).astype(float), len(
            crossing_idx
        )

    intervals_per_token = (
        np.searchsorted(bounds, tokens.ends[crossing_idx])
        - start_intervals[crossing_idx]
    )
    token_idx = np.repeat(crossing_idx, intervals_per_token)
    interval_idx = start_intervals[token_idx] + positions_in_runs(intervals_per_token)
    starts = tokens.starts[token_idx]
    ends = tokens.ends[token_idx]
    overlaps = np.minimum(ends, bounds[interval_idx + 1]) - np.maximum(
        starts, bounds[interval_idx]
    )
    if rule == "majority":
        majority_intervals = interval_idx[
            np.lexsort((interval_idx, -overlaps, token_idx))
        ][run_starts(token_idx)]
        allocated = np.bincount(majority_intervals, minlength=num_intervals)
    else:
        allocated = np.bincount(interval_idx, overlaps / (ends - starts), num_intervals)
    return np.bincount(
        np.delete(start_intervals, crossing_idx), minlength=num_intervals
    ) + allocated.astype(float), len(crossing_idx)
