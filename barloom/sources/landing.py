"""Landing folder that stores the provider's files as gzip under their original paths.

Spark's built-in text source and sink cannot set file names or number lines, and a corrupt archive either
fails the job or is silently truncated. Tasks therefore do the file I/O directly, block by block, while Spark
handles listing, shuffling and parsing. No file is ever fully loaded into memory.
"""

import gzip
import itertools
import logging
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    replace,
    substr,
    try_url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from barloom.operators.lookup import join_lookup
from barloom.session import parallelism, log_sample_warning
from barloom.sources.files import SharedPath, TaskFolder
from barloom.sources.flatfiles import RAW_SUFFIX, parse_lines, with_layout

BLOCK_LINES = 100_000
BLOCK_BYTES = 1 << 20

# Compressed files up to the small size are parsed by the decompressing task; above the large size, always shuffled.
SMALL_FILE_BYTES = 128 << 10
LARGE_FILE_BYTES = 32 << 20

UNREADABLE_FILE_REASON = "unreadable_file"

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_BLOCK_SCHEMA = "file_path string, header binary, first_line_no bigint, text binary, damaged boolean"

log = logging.getLogger(__name__)


class LandingFolder:
    """A folder accessible to all executors. It is created if missing, and rejected if tasks cannot open it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        path = SharedPath(spark.sparkContext, folder)
        path.make_folder()
        self.root = path.qualified
        self._in_tasks = TaskFolder.at(path)

    def files(self, suffix: str = RAW_SUFFIX) -> DataFrame:
        """Recursively list the landed files with their ``file_path`` and ``length``."""
        return self._listing(self.spark.read, suffix)

    def arrivals(self, max_files: int | None = None) -> DataFrame:
        """Stream the daily file listing with the schema of ``files``. Each file is emitted once, regardless of age."""
        rate_limit = {"maxFilesPerTrigger": max_files} if max_files else {}
        return self._listing(
            self.spark.readStream.options(maxFileAge="36500d", **rate_limit), RAW_SUFFIX
        )

    def land(self, lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
        """Write the files in ``lines`` that have not landed yet. Nothing is written until the result is evaluated.

        The result has ``file_path`` and ``error`` for each file that could not be written. Blocks of lines
        are compressed in parallel and concatenated as gzip members into a temporary file, which is renamed
        once it is complete.
        """
        new_lines = lines.select("file_path", "line_no", "line").join(
            self.files(""), "file_path", "left_anti"
        )
        members = (
            new_lines.selectExpr(
                "*", f"IF(line_no = 1, NULL, floor(line_no / {block_lines})) AS block"
            )
            .repartition("file_path", "block")
            .groupBy("file_path", "block")
            .applyInArrow(
                _compress_block, "file_path string, block bigint, member binary"
            )
        )
        sorted_df = members.repartition(
            parallelism(self.spark), "file_path"
        ).sortWithinPartitions("file_path", "block")
        return sorted_df.mapInArrow(
            partial(_write_files, self._in_tasks), "file_path string, error string"
        )

    def parse(self, files: DataFrame) -> DataFrame:
        """Apply ``parse_lines`` to the listed files. A corrupt, missing or inaccessible file yields a rejected row.

        Each archive is decompressed once, and corruption may only be detected at the end of the file. Callers
        should therefore materialize the result and pass it through ``drop_unreadable_file_lines``.
        """
        blocks = self._unpack(files)
        lines = with_layout(
            blocks.withColumn("header", col("header").cast("string"))
        ).selectExpr("*", r"posexplode(split(string(text), '\n')) AS (offset, line)")
        lines = lines.selectExpr(
            "file_path",
            "first_line_no + offset AS line_no",
            "line",
            "layout",
            "damaged",
        )
        reason = when(col("damaged"), UNREADABLE_FILE_REASON).otherwise(col("reason"))
        return parse_lines(lines).withColumn("reason", reason).drop("damaged")

    def _unpack(self, files: DataFrame) -> DataFrame:
        """Decompress files into blocks, repartitioning large files' blocks to avoid skew as gzip is not splittable."""
        total_bytes, max_bytes = files.selectExpr(
            "coalesce(sum(length), 0)", "coalesce(max(length), 0)"
        ).first()
        bytes_per_task = min(
            max(total_bytes // parallelism(self.spark), SMALL_FILE_BYTES),
            LARGE_FILE_BYTES,
        )
        read_blocks = partial(_read_files, self._in_tasks)
        blocks = files.where(col("length") <= bytes_per_task).mapInArrow(
            read_blocks, _BLOCK_SCHEMA
        )
        if max_bytes <= bytes_per_task:
            return blocks
        large_file_blocks = files.where(col("length") > bytes_per_task).mapInArrow(
            read_blocks, _BLOCK_SCHEMA
        )
        return blocks.unionByName(
            large_file_blocks.repartition(
                parallelism(self.spark), "file_path", "first_line_no"
            )
        )

    def _listing(
        self, reader: DataFrameReader | DataStreamReader, suffix: str
    ) -> DataFrame:
        reader = reader.format("binaryFile").schema(_LISTING_SCHEMA)
        listing = reader.options(
            recursiveFileLookup=True, pathGlobFilter=f"*{suffix}"
        ).load(self.root)
        stored_path = substr("path", lit(len(self.root) + 2))
        file_path = coalesce(
            try_url_decode(replace(stored_path, lit("+"), lit("%2B"))), stored_path
        )
        return listing.select(
            file_path.alias("file_path"), stored_path.alias("stored_as"), "length"
        )


def drop_unreadable_file_lines(df: DataFrame) -> DataFrame:
    """Drop all parsed lines of each unreadable file, except the rejected row that marks it as unreadable."""
    is_marker = col("reason").eqNullSafe(UNREADABLE_FILE_REASON)
    markers = df.where(is_marker).selectExpr("file_path", "true AS _is_unreadable")
    if markers.isEmpty():
        return df
    return (
        join_lookup(df, markers, ["file_path"])
        .where(is_marker | isnull("_is_unreadable"))
        .select(df.columns)
    )


def warn_about_skipped_files(rejected_df: DataFrame) -> None:
    """Log a warning about files that were rejected entirely."""
    skipped_df = rejected_df.where(
        col("reason").isin("bad_header", UNREADABLE_FILE_REASON)
    )
    log_sample_warning(
        log,
        skipped_df.select(concat_ws(": ", "file_path", "reason")).distinct(),
        "skipped files",
    )


def _encode_file_name(file_path: str) -> str:
    """Percent-encode a path to prevent path traversal and stop Spark from treating the file as hidden."""
    return re.sub(
        r"(?:^|(?<=/))[/._]", lambda match: f"%{ord(match[0]):02X}", quote(file_path)
    )


def _compress_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
    text = "\n".join([*block.sort_by("line_no")["line"].to_pylist(), ""])
    # Readers treat "\r\n" as a line ending, so a line ending in "\r" needs a full CRLF to preserve that character.
    member = gzip.compress(
        text.replace("\r\n", "\r\r\n").encode(), compresslevel=3, mtime=0
    )
    return pa.table(
        {
            "file_path": [key[0]],
            "block": pa.array([key[1].as_py()], pa.int64()),
            "member": [member],
        }
    )


def _write_files(
    root: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = root.open()
    rows = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
    for file_path, members in itertools.groupby(rows, key=lambda row: row["file_path"]):
        try:
            _write_file(fs, f"{folder}/{_encode_file_name(file_path)}", members)
        except OSError as error:
            yield pa.record_batch({"file_path": [file_path], "error": [str(error)]})


def _write_file(fs: FileSystem, path: str, members: Iterable[dict]) -> None:
    folder = posixpath.dirname(path)
    fs.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.partial"
    with fs.open_output_stream(temp_path, compression=None) as out:
        for position, row in enumerate(members):
            if position == 0 and row["block"] is not None:
                # Line 1 is missing. Write an empty one so the first data line is not parsed as the header.
                out.write(gzip.compress(b"\n", mtime=0))
            out.write(row["member"])
    fs.move(temp_path, path)


def _read_files(
    root: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = root.open()
    for file in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        for block in _read_file(fs, f"{folder}/{file['stored_as']}"):
            yield pa.RecordBatch.from_pylist(
                [{"file_path": file["file_path"], **block}]
            )


def _read_file(fs: FileSystem, path: str) -> Iterator[dict]:
    """Yield blocks of complete data lines, then a marker if the file is unreadable. Other errors trigger a task retry."""
    try:
        with fs.open_input_stream(path, compression=None) as raw, gzip.open(
            raw
        ) as archive:
            header, line_no = _normalize_line_endings(archive.readline()), 2
            while block := archive.read(BLOCK_BYTES) + archive.readline():
                text = _normalize_line_endings(block)
                yield {
                    "header": header,
                    "first_line_no": line_no,
                    "text": text,
                    "damaged": False,
                }
                line_no += text.count(b"\n") + 1
    except (
        FileNotFoundError,
        PermissionError,
        gzip.BadGzipFile,
        EOFError,
        zlib.error,
    ) as error:
        yield {
            "header": b"",
            "first_line_no": 0,
            "text": str(error).encode(),
            "damaged": True,
        }


def _normalize_line_endings(lines: bytes) -> bytes:
    return lines.replace(b"\r\n", b"\n").removesuffix(b"\n")
