"""Helpers for adding columns to DataFrames with arbitrary schemas, using only the DataFrame API."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    to_json,
    transform,
    xxhash64,
)

from barloom.operators.selection import with_column_evaluated_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BROADCAST_BYTES = 32 << 20
ROWS_PER_SALT = 100_000
MAX_HOT_KEYS = 10_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for every array element."""
    return transform(array(value), body)[0]


def find_matches(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of ``pattern``, or an empty array if ``text`` is null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def unique_column_name(rows: DataFrame, base: str) -> str:
    """Return a column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{base}"
    while name in existing_names:
        name += "_"
    return name


def with_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive ``struct`` expression as columns, evaluating it once per row."""
    struct_col = unique_column_name(rows, "fields")
    return _flatten_struct(
        with_column_evaluated_once(rows, struct_col, struct), struct_col
    )


def attach(
    rows: DataFrame,
    key: Column,
    stored: DataFrame,
    spread_by: Column,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Left join ``stored`` on a null-safe match between ``key`` and its first column, adding its other columns.

    Runs an action to estimate the size of ``stored``, and broadcasts it if small enough to avoid shuffling ``rows``.
    """
    entry_col = unique_column_name(rows, "entry")
    lookup = stored.select(F.struct("*").alias(entry_col))
    (size_bytes,) = lookup.agg(F.sum(octet_length(to_json(entry_col)))).first()
    if (size_bytes or 0) > broadcast_bytes:
        return attach_by_shuffle(rows, key, stored, spread_by)
    joined = rows.join(
        broadcast(lookup), key.eqNullSafe(col(entry_col)[stored.columns[0]]), "left"
    )
    return _flatten_struct(joined, entry_col, stored.columns[1:])


def attach_by_shuffle(
    rows: DataFrame,
    key: Column,
    stored: DataFrame,
    spread_by: Column,
    frequency: str | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform ``attach`` as a salted sort-merge join, for lookup tables that grow with the corpus.

    Rows with a hot key are salted by a hash of ``spread_by``, and the lookup row is replicated for each salt.
    Key counts come from the ``frequency`` column of ``stored`` if given, and are otherwise computed from ``rows``.
    """
    entry_col, hash_col, count_col, salt, replica = (
        unique_column_name(rows, base)
        for base in ("entry", "hot", "salts", "salt", "copy")
    )
    num_salts = coalesce(count_col, lit(1))
    lookup_key = col(entry_col)[stored.columns[0]]
    row_hash, lookup_hash = (
        xxhash64(value.cast("string")) for value in (key, lookup_key)
    )
    lookup = stored.select(F.struct("*").alias(entry_col))
    key_counts = (
        lookup.select(lookup_hash, col(entry_col)[frequency])
        if frequency
        else rows.groupBy(row_hash).count()
    )
    salt_counts = key_counts.toDF(hash_col, count_col).withColumn(
        count_col, ceil(col(count_col) / rows_per_salt)
    )
    hot_keys = broadcast(
        salt_counts.where(col(count_col) > 1)
        .orderBy(desc(count_col), hash_col)
        .limit(MAX_HOT_KEYS)
    )

    salted = rows.join(hot_keys, row_hash == col(hash_col), "left")
    salted = salted.withColumn(salt, pmod(xxhash64(spread_by), num_salts)).drop(
        hash_col, count_col
    )
    replicas = lookup.join(hot_keys, lookup_hash == col(hash_col), "left")
    replicas = replicas.select(
        entry_col, explode(sequence(lit(0), num_salts - 1)).alias(replica)
    )
    joined = salted.join(
        replicas.hint("merge"),
        key.eqNullSafe(lookup_key) & (col(salt) == col(replica)),
        "left",
    )
    return _flatten_struct(joined.drop(salt, replica), entry_col, stored.columns[1:])


def _flatten_struct(
    rows: DataFrame, struct_col: str, fields: list[str] | None = None
) -> DataFrame:
    fields = fields or rows.schema[struct_col].dataType.names
    return rows.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )
