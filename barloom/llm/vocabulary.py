"""Load byte-level BPE vocabularies from rank files and encode text with per-token character offsets."""

import base64
import os
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import regex
import tiktoken

# Pre-tokenization pattern: BPE merges apply only within each match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_VOCAB_FILE = "byte_bpe_multi_50k.tiktoken"
MAX_FILE_BYTES = 64 << 20

# tiktoken's regex engine overflows its stack at about a million consecutive whitespace characters.
_LONG_BLANK_RUN = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank, which is also the token id, plus the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")

    @classmethod
    def load(
        cls,
        filename: str = MULTILINGUAL_VOCAB_FILE,
        folder: str | None = None,
        pattern: str = SPLIT_PATTERN,
    ) -> "Vocabulary":
        """Read a rank file from ``folder`` (default ``$TOKENIZER_DIR``). The file is only needed on the driver."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], filename)
        if path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to send to every executor")
        entries = (
            line.split() for line in path.read_bytes().splitlines() if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


@cache
def newer_characters() -> str | None:
    """Return a character class of code points assigned in ``regex`` but not in tiktoken, or ``None`` if there are none.

    Each library bundles its own Unicode tables. tiktoken can be probed because it encodes only what its pattern matches.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    assigned_chars = regex.sub(r"[\p{Cn}\p{Co}]+", "", all_chars)
    byte_ranks = {bytes([value]): value for value in range(256)}
    probe = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    code_points = np.array(
        [
            ord(character)
            for character in probe.decode(probe.encode_ordinary(assigned_chars))
        ]
    )
    if not len(code_points):
        return None
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"


class EncodedText(NamedTuple):
    """Token ids and character spans. A multi-byte character split across tokens is included in each token's span."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class OffsetTokenizer:
    """Tokenizer that tracks character offsets. Each of ``special_tokens`` gets one id after the vocabulary's ids."""

    def __init__(self, vocabulary: Vocabulary, special_tokens: Sequence[str] = ()):
        first_special_id = max(vocabulary.ranks.values()) + 1
        self._ranks = vocabulary.ranks
        self._encoding = self._build(
            vocabulary.pattern,
            {text: first_special_id + i for i, text in enumerate(special_tokens)},
        )
        tokens = {rank: token for token, rank in vocabulary.ranks.items()}
        tokens = [tokens.get(rank, b"") for rank in range(first_special_id)] + [
            text.encode() for text in special_tokens
        ]
        continuation_bytes = bytes(range(0x80, 0xC0))
        self._new_characters = np.array(
            [len(token.translate(None, continuation_bytes)) for token in tokens]
        )
        self._starts_inside = np.array(
            [b"\x80" <= token[:1] < b"\xc0" for token in tokens]
        )

    def encode(self, text: str) -> EncodedText:
        ids = np.concatenate(list(self._id_runs(text))).astype(np.int32)
        char_counts = self._new_characters[ids]
        ends = np.cumsum(char_counts)
        return EncodedText(ids, ends - char_counts - self._starts_inside[ids], ends)

    def decode(self, ids: Sequence[int]) -> str:
        return self._encoding.decode(ids, errors="strict")

    def _id_runs(self, text: str):
        offset = 0
        if len(text) > _LONG_BLANK_RUN:
            for match in regex.finditer(
                rf"(?<!\s)\s{{{_LONG_BLANK_RUN},}}(?!\S)", text
            ):
                yield self._encoding.encode_to_numpy(
                    text[offset : match.start()], allowed_special="all"
                )
                yield self._build(r"\s+", {}).encode_to_numpy(match[0])
                offset = match.end()
        yield self._encoding.encode_to_numpy(text[offset:], allowed_special="all")

    def _build(self, pattern: str, special_tokens: dict[str, int]) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=pattern,
            mergeable_ranks=self._ranks,
            special_tokens=special_tokens,
        )
