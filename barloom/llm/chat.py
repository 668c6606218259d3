"""Chat formatting with offset-aligned loss masks.

Each conversation is rendered in full and tokenized once, exactly as the model will see it. The loss mask is
built by intersecting the turns' character spans with token offsets using binary search. Control strings are
single tokens and never occur in escaped text, so no token crosses a turn boundary.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from barloom.llm.batches import MAX_SLICE_BYTES, offsets, slice_by_size, sanitize_text
from barloom.llm.columns import attach, with_fields
from barloom.llm.vocabulary import EncodedText, OffsetTokenizer, Vocabulary
from barloom.operators.pieces import BUCKET_COLUMN, with_range_buckets
from barloom.scratch import materialize

TURNS_PER_PART = 10_000

_TURN_ORDER = ("turn", "role", "text")
_FORMATTED_SCHEMA = (
    "formatted string, turn_spans array<struct<role string, start int, end int>>, "
    "token_ids array<int>, loss_mask array<boolean>"
)


class TurnSpan(NamedTuple):
    """Character span of a turn's escaped text within the formatted conversation."""

    role: str
    start: int
    end: int


@dataclass(frozen=True)
class ChatTemplate:
    """Template that emits ``begin``, then each turn in its role's markers. Other roles are named using ``other_role``.

    Control strings in text are escaped by inserting a backslash after the first character, even if they
    already have backslashes there. Escaping is reversible and leaves all other text unchanged.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "a control string needs a first character that stands nowhere else, and no backslash"
            )
        if any(
            prefix != other and other.startswith(prefix)
            for prefix in self.controls
            for other in self.controls
        ):
            raise ValueError("no control string may begin with another")
        if len(
            {self.other_role[0], *(opening for opening, _ in self.markers.values())}
        ) <= len(self.markers):
            raise ValueError("every role needs an opening marker of its own")

    @cached_property
    def controls(self) -> tuple[str, ...]:
        role_markers = [marker for pair in self.markers.values() for marker in pair]
        return tuple(dict.fromkeys([self.begin, *role_markers, *self.other_role]))

    def escape(self, text: str) -> str:
        return self._any_spelling.sub(
            lambda match: f"{match[0][0]}\\{match[0][1:]}", text
        )

    def unescape(self, text: str) -> str:
        return self._any_spelling.sub(lambda match: match[0].replace("\\", "", 1), text)

    def render(
        self, turns: Iterable[tuple[str, str]], is_first_part: bool = True
    ) -> tuple[str, list[TurnSpan]]:
        """Render ``(role, text)`` turns and return the formatted text with each turn's span."""
        parts = [self.begin if is_first_part else ""]
        spans, length = [], len(parts[0])
        for role, text in turns:
            opening, closing = self.markers.get(role) or self._spelled_out(role)
            body = self.escape(text)
            start = length + len(opening)
            parts += [opening, body, closing]
            spans.append(TurnSpan(role, start, start + len(body)))
            length = start + len(body) + len(closing)
        return "".join(parts), spans

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse the text produced by ``render`` back into ``(role, text)`` turns."""
        roles = {opening: role for role, (opening, _) in self.markers.items()}
        _, *segments = re.split(
            f"({'|'.join(map(re.escape, self.controls))})",
            formatted.removeprefix(self.begin),
        )
        pairs = zip(segments[::2], segments[1::2])
        turns = []
        for opening, body in pairs:
            role, body = (
                (roles[opening], body)
                if opening in roles
                else (self.unescape(body), next(pairs)[1])
            )
            turns.append((role, self.unescape(body)))
            next(pairs)
        return turns

    def _spelled_out(self, role: str) -> tuple[str, str]:
        opening, separator, closing = self.other_role
        return opening + self.escape(role) + separator, closing

    @cached_property
    def _any_spelling(self) -> re.Pattern:
        return re.compile(
            "|".join(
                rf"{re.escape(control[0])}\\*{re.escape(control[1:])}"
                for control in self.controls
            )
        )


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    train_on_end: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format conversations as ``conv_id``, ``part``, ``formatted``, ``turn_spans``, ``token_ids`` and ``loss_mask``.

    ``turns`` has columns ``(conv_id, turn, role, text)``. The loss mask covers the text of ``trained_roles``,
    plus their closing markers if ``train_on_end`` is set.

    Conversations longer than ``turns_per_part`` rows are split by row count, regardless of turn numbers, so
    that no task has to hold one in full. Each part becomes an output row flagged ``is_cut``. Concatenating
    the texts, token IDs and masks in ``part`` order reconstructs the conversation.

    A null role or text is treated as empty. Null turn numbers sort first, ties are broken by role and then
    text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces empty output.
    """
    schema = StructType.fromDDL(_FORMATTED_SCHEMA)

    def format_part(tokenizer: OffsetTokenizer, rows: list[dict], part: int) -> tuple:
        formatted, spans = template.render(
            ((row["role"], row["text"]) for row in rows), part == 0
        )
        tokens = tokenizer.encode(formatted)
        loss_spans = [
            (span.start, span.end + train_on_end)
            for span in spans
            if span.role in trained_roles
        ]
        return formatted, spans, tokens.ids, overlap_mask(tokens, loss_spans)

    @arrow_udf(schema)
    def format_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        tokenizer = OffsetTokenizer(vocabulary, template.controls)
        for conversations, parts in batches:
            for chunk in slice_by_size(_text_bytes(conversations), MAX_SLICE_BYTES):
                pairs = zip(conversations[chunk].to_pylist(), parts[chunk].to_pylist())
                yield pa.array(
                    [format_part(tokenizer, *pair) for pair in pairs],
                    to_arrow_type(schema),
                )

    turns = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    parts_df = _with_parts(turns, turns_per_part)
    turn = struct(*_TURN_ORDER)
    grouped = parts_df.groupBy("conv_id", "part", "is_cut").agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    return with_fields(grouped, format_batches("turns", "part")).drop("turns")


def overlap_mask(tokens: EncodedText, spans: Sequence[tuple[int, int]]) -> np.ndarray:
    """Return a boolean mask of the tokens that overlap any of the character spans."""
    starts, ends = (
        np.array([span for span in spans if span[0] < span[1]], np.int64)
        .reshape(-1, 2)
        .T
    )
    start_idx = np.searchsorted(tokens.ends, starts, side="right")
    end_idx = np.searchsorted(tokens.starts, ends)
    size = len(tokens.ids) + 1
    return (
        np.cumsum(
            np.bincount(start_idx, minlength=size)
            - np.bincount(end_idx, minlength=size)
        )[:-1]
        > 0
    )


def decode_masked_tokens(
    tokenizer: OffsetTokenizer,
    template: ChatTemplate,
    ids: np.ndarray,
    mask: np.ndarray,
) -> list[str]:
    """Return the training targets by decoding and unescaping each run of tokens where ``mask`` is true."""
    bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return [
        template.unescape(tokenizer.decode(ids[start:end].tolist()))
        for start, end in bounds.reshape(-1, 2)
    ]


def _with_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    sizes = turns.groupBy("conv_id").agg(count("*").alias("size"))
    long_conversations = materialize(
        sizes.where(col("size") > turns_per_part), "long_conversations"
    )
    unsplit_columns = {"part": lit(0).cast("long"), "is_cut": lit(False)}
    if long_conversations.isEmpty():
        return turns.withColumns(unsplit_columns)
    joined = attach(
        turns, col("conv_id"), long_conversations, spread_by=spark_partition_id()
    )
    ranked = _with_ranks(joined.where("size IS NOT NULL").drop("size"))
    split_turns = ranked.withColumns(
        {"part": expr(f"rank div {turns_per_part}"), "is_cut": lit(True)}
    ).drop("rank")
    return (
        joined.where("size IS NULL")
        .drop("size")
        .withColumns(unsplit_columns)
        .unionByName(split_turns)
    )


def _with_ranks(turns: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` per conversation: the row's position in its range bucket plus the bucket's offset."""
    # A materialized row ID breaks ties, so that even duplicate rows can be split across buckets.
    numbered = materialize(
        turns.withColumn("serial", monotonically_increasing_id()), "long_turns"
    )
    sort_columns = [*_TURN_ORDER, "serial"]
    rows = with_range_buckets(numbered, ["conv_id", *sort_columns])
    key = struct("conv_id", BUCKET_COLUMN)
    running_count = F.sum("count").over(
        Window.partitionBy("conv_id").orderBy(BUCKET_COLUMN)
    )
    buckets = (
        rows.groupBy("conv_id", BUCKET_COLUMN)
        .count()
        .select(key.alias("key"), (running_count - col("count")).alias("before"))
    )
    rows = attach(
        rows, key, materialize(buckets, "turn_pieces"), spread_by=col("serial")
    )
    row_number = F.row_number().over(
        Window.partitionBy("conv_id", BUCKET_COLUMN).orderBy(*sort_columns)
    )
    return rows.select(*turns.columns, (col("before") + row_number - 1).alias("rank"))


def _text_bytes(conversations: pa.ListArray) -> np.ndarray:
    byte_offsets = offsets(
        pc.binary_length(conversations.flatten().field("text")).to_numpy() + 1
    )
    return np.diff(
        byte_offsets[offsets(pc.list_value_length(conversations).to_numpy())]
    )
