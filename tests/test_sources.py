"""Tests for reading external files, JSON and settings. File contents are synthetic."""

import datetime
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet
import pytest
from pyspark.sql.functions import col, concat, lit, repeat

from barloom.functions.json_fields import number_field, parse_document
from barloom.functions.times import format_iso_timestamp, parse_iso_instant
from barloom.sources.bar_files import read_bar_files
from barloom.sources.settings import Rule, rules_from_config
from barloom.sources.signal_log import parse_typed_records
from barloom.sources.tables import create_literal_table
from tests.builders import at, bar
from tests.compare import records, to_sorted_tuples


def evaluate(spark, column_fn, texts) -> list:
    df = create_literal_table(spark, [{"text": text} for text in texts], "text string")
    return [
        row["value"]
        for row in records(df.select(column_fn(col("text")).alias("value")))
    ]


def test_parse_document_accepts_only_complete_strict_json(spark):
    malformed = [
        '{"a": 1}x',
        '{"a": 1}}',
        '{"a": 1}]',
        '{"a": 1},{"a": 1}',
        '{"a": 1,}',
        '{"a": 1, "b": NaN}',
    ]
    malformed += ["", None]
    numbers = evaluate(
        spark,
        lambda text: number_field(parse_document(text), "a"),
        [*malformed, ' {"a": 1, "a": 2} '],
    )
    assert numbers == [None] * len(malformed) + [2.0]


def test_parse_iso_instant_requires_time_zone(spark):
    valid = [
        "2024-03-04T00:00Z",
        "2024-03-04T01:00:00+01",
        "2024-03-04T05:30:00.000+0530",
        "2024-03-03T19:00-05:00",
    ]
    invalid = [
        "2024-03-04",
        "2024-03-04T00:00:00",
        "2024-03-04T25:00:00Z",
        "2024-03-04T00:00:00Z\n",
        "now",
    ]
    assert (
        evaluate(spark, parse_iso_instant, valid + invalid) == [at(0)] * 4 + [None] * 5
    )


def test_format_iso_timestamp_uses_utc_during_dst_transition(table):
    instants = [at(6 * 1440 + 150), at(0.5 + 1e-6)]
    formatted = to_sorted_tuples(
        table("minute_bars", [{"ts": ts} for ts in instants]).select(
            format_iso_timestamp("ts").alias("text")
        )
    )
    assert formatted == [
        ("2024-03-04T00:00:30.00006+00:00",),
        ("2024-03-10T02:30:00+00:00",),
    ]


def test_csv_columns_are_matched_by_case_insensitive_name(spark, tmp_path):
    path = tmp_path / "bars.csv"
    path.write_text(
        "CLOSE,note,Timestamp,open,High,low,Volume\n4,x,2024-03-04 00:00:00,1,2,3,\n"
    )
    assert to_sorted_tuples(read_bar_files(spark, str(path), "csv", "DEF")) == [
        ("DEF", at(0), 1.0, 2.0, 3.0, 4.0, None, "csv")
    ]
    with pytest.raises(ValueError, match="symbol"):
        read_bar_files(spark, str(path), "csv")


def test_parquet_reader_preserves_symbol_and_treats_naive_timestamps_as_utc(spark, out):
    row = {
        "SYMBOL": "OWN",
        "timestamp": datetime.datetime(2024, 3, 4),
        "Open": 1,
        "High": 2,
        "Low": 3,
        "Close": 4,
    }
    schema = "SYMBOL string, timestamp timestamp_ntz, Open int, High int, Low int, Close int, Volume bigint"
    create_literal_table(spark, [row], schema).write.parquet(out)
    assert to_sorted_tuples(read_bar_files(spark, out, "parquet", "DEF")) == [
        ("OWN", at(0), 1.0, 2.0, 3.0, 4.0, None, "parquet")
    ]


def test_bar_file_error_lists_missing_required_columns(spark, table, out):
    table("minute_bars", [bar(0, 1.0)]).drop("volume").write.parquet(out)
    with pytest.raises(ValueError, match="timestamp, volume"):
        read_bar_files(spark, out, "parquet")


@pytest.mark.parametrize("names", ["ab", "ba"])
@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_each_bar_file_is_read_with_its_own_schema(spark, tmp_path, file_format, names):
    def write_bar_file(name: str, **columns) -> None:
        prices = dict.fromkeys(["open", "high", "low"], [1.0])
        write_fn = {
            "parquet": pyarrow.parquet.write_table,
            "csv": pyarrow.csv.write_csv,
        }[file_format]
        write_fn(
            pyarrow.table({"timestamp": [at(0)], **prices, **columns}),
            tmp_path / f"{name} [1].{file_format}",
        )

    write_bar_file(names[0], symbol=["REAL"], close=[2.5], volume=[1.5])
    write_bar_file(names[1], Close=[3], Volume=[7])
    bars_df = read_bar_files(spark, str(tmp_path), file_format, "DEFAULT")
    assert to_sorted_tuples(bars_df, "symbol", "ts", "close", "volume") == [
        ("DEFAULT", at(0), 3, 7),
        ("REAL", at(0), 2.5, 1.5),
    ]
    write_bar_file("c", symbol=["REAL"], close=[1.0])
    with pytest.raises(ValueError, match=r"c \[1\].* lacks required columns: volume"):
        read_bar_files(spark, str(tmp_path), file_format, "DEFAULT")


def test_symbol_is_inferred_from_partition_directory(spark, table, out):
    table("minute_bars", [bar(0, 1.0)]).withColumnRenamed(
        "ts", "timestamp"
    ).write.parquet(out, partitionBy="symbol")
    assert to_sorted_tuples(
        read_bar_files(spark, out, "parquet", "DEFAULT"), "symbol"
    ) == [("AAA",)]


def test_oversized_record_is_kept_unless_malformed(spark):
    reason = repeat(col("id").cast("string"), 21_000_000)
    suffix = lit(['"}', '"', '"}{}'])[col("id")]
    line = concat(lit('{"symbol": "AAA", "reason": "'), reason, suffix)
    lines_df = spark.range(3).select(col("id").alias("line_id"), line.alias("line"))
    assert to_sorted_tuples(parse_typed_records(lines_df), "line_id", "symbol") == [
        (0, "AAA")
    ]


def test_example_config_is_parsed_into_rules():
    yaml = pytest.importorskip("yaml")
    config = yaml.safe_load(
        (Path(__file__).parents[1] / "examples" / "engine.yaml").read_text()
    )
    config["modes"]["off"] = {"enabled": False, "derived_intervals": ["2m"]}
    rules = rules_from_config({**config, "hysteresis_buffer": 0.05})
    risk_limits = {
        "std_max": 3.0,
        "atr_min": 0.02,
        "atr_max": 1.5,
        "blocked_hours": (13, 20),
    }
    assert len(rules) == 5
    assert rules[0] == Rule(
        "intraday",
        "2m",
        0.95,
        30,
        strong_buy=0.75,
        strong_sell=0.25,
        flip_buffer=0.05,
        **risk_limits,
    )
    assert rules[3] == Rule("swing", "4h", poll_seconds=300, flip_buffer=0.05)
