"""Tests for the landing, extract and resample jobs: output files, run metadata and idempotency.

The CSV lines and corrupt archives are synthetic.
"""

import datetime
import gzip
import json
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.sql.functions import spark_partition_id

from barloom.plans.ingest import IngestRun, save_replay_bars, summarize_runs
from barloom.schemas import BAR_COLUMNS
from barloom.scratch import materialize
from barloom.sources import landing as landing_module
from barloom.sources.files import TaskFolder
from barloom.sources.landing import SMALL_FILE_BYTES, LandingFolder
from barloom.sources.run_metadata import read_metadata, resample_counts
from barloom.streaming.replay import replay_files
from tests.builders import CSV_HEADER, at, bar, make_csv_line, make_file_lines, result
from tests.compare import assert_same_rows, get_physical_plan, records, to_sorted_tuples

MARCH_4 = datetime.date(2024, 3, 4)
MARCH_7 = datetime.date(2024, 3, 7)

PROVIDER_LINES = [
    *make_file_lines("a/2024-03-04.csv.gz", CSV_HEADER, make_csv_line("AAA", 0)),
    *make_file_lines(
        "a/2024-03-05.csv.gz",
        CSV_HEADER,
        make_csv_line("AAA", 1440),
        make_csv_line("AAA", 1441),
        make_csv_line("Z", 0),
        "junk",
    ),
    *make_file_lines("b/2024-03-06.csv.gz", CSV_HEADER, make_csv_line("BBB", 2880)),
]


@pytest.fixture
def provider(table):
    return table("flatfile_lines", PROVIDER_LINES)


@pytest.fixture
def watchlist(table):
    return table("watchlist", [{"symbol": "AAA"}, {"symbol": "BBB"}])


def read_stage_metadata(spark, output_dir: str, stage: str) -> list[dict]:
    return [
        json.loads(body)
        for (body,) in to_sorted_tuples(
            read_metadata(spark, output_dir).where(f"stage = '{stage}'"), "body"
        )
    ]


def test_landing_preserves_line_order_across_parallel_blocks(spark, table, tmp_path):
    lines = [CSV_HEADER, *(make_csv_line("AAA", minute) for minute in range(60))]
    reversed_df = table("flatfile_lines", make_file_lines("x.csv.gz", *lines)[::-1])
    failures_df = LandingFolder(spark, str(tmp_path)).land(reversed_df, block_lines=7)
    assert not records(failures_df)
    assert (
        gzip.decompress((tmp_path / "x.csv.gz").read_bytes()).decode().splitlines()
        == lines
    )


def test_landing_prevents_path_traversal(spark, table, tmp_path):
    paths = ["../escape.csv.gz", "/absolute.csv.gz", "_hidden/.dot.csv.gz"]
    landing = LandingFolder(spark, str(tmp_path / "landing"))
    lines_df = table(
        "flatfile_lines",
        [row for path in paths for row in make_file_lines(path, CSV_HEADER)],
    )
    assert not records(landing.land(lines_df))
    assert [path.name for path in tmp_path.iterdir()] == ["landing"]
    assert to_sorted_tuples(landing.files(), "file_path") == [(path,) for path in paths]


def test_large_file_is_split_across_partitions_preserving_line_numbers(spark, tmp_path):
    lines = [CSV_HEADER, *(make_csv_line("AAA", minute) for minute in range(70_000))]
    (tmp_path / "big.csv.gz").write_bytes(gzip.compress("\r\n".join(lines).encode()))
    landing = LandingFolder(spark, str(tmp_path))
    assert (tmp_path / "big.csv.gz").stat().st_size > SMALL_FILE_BYTES
    parsed_df = landing.parse(landing.files())
    assert parsed_df.select(spark_partition_id()).distinct().count() > 1
    assert to_sorted_tuples(parsed_df, "line_no", "ts", "reason") == [
        (minute + 2, at(minute), None) for minute in range(70_000)
    ]


def test_sync_resumes_after_interruption_and_isolates_failed_day(
    spark, table, provider, tmp_path, out
):
    landing_dir = tmp_path / "landing"
    existing_bars_df = table("minute_bars", [bar(1439, 1.0)])
    (landing_dir / "a").mkdir(parents=True)
    (landing_dir / "a" / ".0123.partial").write_bytes(b"half a file")
    (landing_dir / "b").write_text("a file where a folder is needed")

    def run_sync() -> list[tuple]:
        report_df = IngestRun(spark, out, run_id=1).sync(
            provider, str(landing_dir), MARCH_4, MARCH_7, existing_bars_df
        )
        return [
            row[1:]
            for row in to_sorted_tuples(
                report_df, "trade_date", "status", "files_landed", "lines_landed"
            )
        ]

    assert run_sync() == [
        ("skipped", 0, 0),
        ("downloaded", 1, 5),
        ("error", 0, 0),
        ("missing", 0, 0),
    ]
    (metadata,) = read_stage_metadata(spark, out, "download")
    expected_metadata = {
        "downloaded": 1,
        "skipped": 1,
        "missing": 1,
        "error": 1,
        "total_dates": 4,
        "start_date": "2024-03-04",
    }
    assert (
        expected_metadata.items() <= metadata.items()
        and metadata["elapsed_seconds"] > 0
    )

    landed_file = landing_dir / "a" / "2024-03-05.csv.gz"
    original_mtime = landed_file.stat().st_mtime_ns
    (landing_dir / "b").unlink()
    assert run_sync() == [
        ("skipped", 0, 0),
        ("downloaded", 1, 5),
        ("downloaded", 1, 2),
        ("missing", 0, 0),
    ]
    assert landed_file.stat().st_mtime_ns == original_mtime
    assert sorted(path.name for path in landing_dir.rglob("*.gz")) == [
        "2024-03-05.csv.gz",
        "2024-03-06.csv.gz",
    ]


def test_extract_skips_corrupt_and_invalid_files_entirely(
    spark, watchlist, tmp_path, out, caplog
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    archive = gzip.compress(
        "\n".join(
            [CSV_HEADER, *(make_csv_line("BBB", minute) for minute in range(5000))]
        ).encode()
    )
    (landing_dir / "cut.csv.gz").write_bytes(archive[:-20])
    (landing_dir / "plain.csv.gz").write_text(CSV_HEADER)
    (landing_dir / "empty.csv.gz").touch()
    (landing_dir / "columns.csv.gz").write_bytes(gzip.compress(b"ticker\nBBB\n"))
    (landing_dir / "good.csv.gz").write_bytes(
        gzip.compress(f"{CSV_HEADER}\n{make_csv_line('aaa', 0)}\n\n".encode())
    )

    assert to_sorted_tuples(
        IngestRun(spark, out).extract(str(landing_dir), watchlist), "symbol", "ts"
    ) == [("AAA", at(0))]
    assert to_sorted_tuples(
        spark.read.parquet(f"{out}/rejected_lines"), "file_path", "line_no", "reason"
    ) == [
        ("columns.csv.gz", 2, "bad_header"),
        ("cut.csv.gz", 0, "unreadable_file"),
        ("good.csv.gz", 3, "field_count"),
        ("plain.csv.gz", 0, "unreadable_file"),
    ]
    assert (
        "cut.csv.gz: unreadable_file" in caplog.text
        and "columns.csv.gz: bad_header" in caplog.text
    )


def test_archive_is_decompressed_once_and_truncation_drops_all_its_rows(
    spark, tmp_path, monkeypatch
):
    archive = gzip.compress(
        "\n".join(
            [CSV_HEADER, *(make_csv_line("AAA", minute) for minute in range(70_000))]
        ).encode()
    )
    for name, content in {
        "whole": archive,
        "cut": archive[:-20],
        "gone": archive,
    }.items():
        (tmp_path / f"{name}.csv.gz").write_bytes(content)
    landing = LandingFolder(spark, str(tmp_path))
    files_df = materialize(landing.files(), "listing")
    (tmp_path / "gone.csv.gz").unlink()
    parsed_df = landing_module.drop_unreadable_file_lines(
        materialize(landing.parse(files_df), "parsed")
    )
    assert to_sorted_tuples(parsed_df.groupBy("file_path", "reason").count()) == [
        ("cut.csv.gz", "unreadable_file", 1),
        ("gone.csv.gz", "unreadable_file", 1),
        ("whole.csv.gz", None, 70_000),
    ]

    open_calls, original_open = [], gzip.open
    monkeypatch.setattr(
        gzip, "open", lambda stream: open_calls.append(stream) or original_open(stream)
    )
    assert (
        len(
            list(
                landing_module._read_file(LocalFileSystem(), f"{tmp_path}/whole.csv.gz")
            )
        )
        > len(open_calls)
        == 1
    )


def test_task_folder_fails_fast_on_unsupported_filesystem():
    with pytest.raises(ValueError, match="tasks cannot open ftp://host/landing"):
        TaskFolder.at(
            SimpleNamespace(
                resolved="ftp://host/landing", qualified="ftp://host/landing"
            )
        )


def test_file_replay_prunes_partitions_per_delivery(
    spark, provider, tmp_path, monkeypatch
):
    landing = LandingFolder(spark, str(tmp_path))
    plans = []
    original_land = landing.land
    monkeypatch.setattr(
        landing,
        "land",
        lambda lines: plans.append(get_physical_plan(lines, "formatted"))
        or original_land(lines),
    )
    landed_df = replay_files(
        provider,
        landing,
        SimpleNamespace(catch_up=lambda _: None, result=landing.files),
        deliveries=3,
    )
    assert landed_df.count() == 3
    assert all(
        re.search(rf"PartitionFilters: .*delivery#\d+ = {n}", plan)
        for n, plan in enumerate(plans)
    )


def test_empty_extract_preserves_schema_and_skips_resampling(
    spark, watchlist, tmp_path, out, caplog
):
    run = IngestRun(spark, out)
    assert run.extract(str(tmp_path / "nothing"), watchlist).isEmpty()
    assert tuple(spark.read.parquet(f"{out}/minute_bars").columns) == BAR_COLUMNS
    assert (
        run.resample(f"{out}/minute_bars").isEmpty()
        and run.resample(f"{out}/absent").isEmpty()
    )
    assert caplog.text.count("nothing to resample") == 2


def test_resample_error_lists_missing_columns(spark, table, out):
    table("minute_bars", [bar(0, 1.0)]).drop("low", "volume").write.parquet(
        f"{out}/bars"
    )
    with pytest.raises(ValueError, match="low, volume"):
        IngestRun(spark, out).resample(f"{out}/bars")


def test_full_ingest_is_idempotent_and_writes_metadata_per_run(
    spark, provider, watchlist, out
):
    first_run_rows = records(
        IngestRun(spark, out, run_id=1).run_all(provider, watchlist)
    )
    assert_same_rows(
        IngestRun(spark, out, run_id=2).run_all(provider, watchlist), first_run_rows
    )
    assert len(list(Path(out, "timeframes").glob("bar_interval=*"))) == 9

    (summary,) = records(spark.read.json(f"{out}/run_summary"))
    expected_summary = {
        "run_id": 2,
        "downloaded": 0,
        "skipped": 3,
        "rows_total": 4,
        "symbols_resampled": 2,
        "raw_files": 3,
    }
    assert expected_summary.items() <= summary.items()
    assert (
        summary["ts_max"] == "2024-03-06T00:00:00+00:00"
        and summary["resampled_rows"] == 27
    )
    table_names = ("minute_bars", "timeframes")
    assert summary["processed_files"] == sum(
        len(list(Path(out, name).rglob("*.parquet"))) for name in table_names
    )
    assert {"symbols": {"AAA": {"rows": 3}}} in read_stage_metadata(
        spark, out, "extract"
    )

    counts_df = resample_counts(read_metadata(spark, out)).where(
        "run_id = 1 AND bar_interval = '1D'"
    )
    assert to_sorted_tuples(counts_df, "symbol", "bar_count", "source_rows") == [
        ("AAA", 2, 3),
        ("BBB", 1, 1),
    ]


def test_run_report_flags_stages_with_missing_or_malformed_metadata(
    spark, table, out, caplog
):
    stages = [
        ("download", '{"downloaded": 2, "elapsed_seconds": 1.5}'),
        ("extract", '{"rows_total"'),
    ]
    summarize_runs(
        table(
            "run_metas",
            [{"run_id": 7, "stage": stage, "body": body} for stage, body in stages],
        ),
        out,
    )
    assert [row["value"] for row in records(spark.read.text(f"{out}/run_report"))] == [
        "Run 7",
        "  download: downloaded 2, skipped 0, missing 0, errors 0",
        "  extract: no usable metadata",
        "  resample: no usable metadata",
        "  seconds: 1.50",
    ]
    assert "runs with absent or unreadable metadata: 7" in caplog.text


def test_save_replay_bars_reports_symbols_without_data(spark, table, watchlist, out):
    body = json.dumps({"results": [result(bar(minute, 1.0)) for minute in (2, 0, 1)]})
    responses = [
        {"request_id": 1, "symbol": "AAA", "request_date": MARCH_7, "body": body},
        {"request_id": 2, "symbol": "BBB", "request_date": MARCH_4, "body": body},
    ]
    saved_df = save_replay_bars(
        table("api_responses", responses), watchlist, out, days=2
    )
    assert [(row["symbol"], row["ts"]) for row in records(saved_df)] == [
        ("AAA", at(minute)) for minute in range(3)
    ]
    assert to_sorted_tuples(spark.read.json(f"{out}/symbols_without_data")) == [
        ("BBB",)
    ]
