"""Edge-case test tables. All data, including the malformed text, is synthetic."""

import datetime
import json
import random

from barloom.models.trees import TreeModel
from barloom.schemas import FEATURES
from barloom.sources.tables import TABLE_SCHEMAS, create_literal_table, table_path
from tests import builders
from tests.builders import (
    CSV_HEADER,
    INF,
    NAN,
    SMALL_MODEL,
    at,
    bar,
    make_csv_line,
    make_file_lines,
    to_epoch_millis,
    result,
    score,
    make_random_walk,
)

SCHEMAS = {
    **TABLE_SCHEMAS,
    "events": "event_id bigint, ts timestamp_ntz, event_type string, value double, props string",
}

_MINUTES_SINCE_EPOCH = to_epoch_millis(at(0)) // 60_000


def write_tables(spark, data_dir: str, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        shuffled = random.Random(name).sample(rows, len(rows))
        create_literal_table(spark, shuffled, SCHEMAS[name]).coalesce(2).write.parquet(
            table_path(data_dir, name)
        )
    return data_dir


def make_edge_case_tables() -> dict[str, list[dict]]:
    other_model = TreeModel(
        "v10.0",
        (
            *SMALL_MODEL.trees[:3],
            builders.make_stump("close", 0.0, 5.0, 5.0, missing=-0.1),
        ),
    )
    return {
        "minute_bars": _make_minute_bars(),
        "flatfile_lines": _make_flatfile_lines(),
        "api_responses": _make_api_responses(),
        "live_polls": [
            *builders.make_overlapping_polls(
                make_random_walk("AAA", 1500, start=-900, gaps=(1, 1, 1, 2, 40)), 0
            ),
            *builders.make_overlapping_polls(
                make_random_walk("B.B", 500, start=-300), 1000
            ),
            builders.make_poll(2000, 5, None, "MUTE"),
        ],
        "scored_bars": _make_scored_bars(),
        "signal_lines": _make_signal_lines(),
        "run_metas": _make_run_metadata(),
        "watchlist": [
            {"symbol": symbol}
            for symbol in ("AAA", "AAA", "B.B", "ccc", "MUTE", "LIST", "CUT", "TOTAL")
        ],
        "engine_modes": _make_engine_modes(),
        "interval_weights": [
            {"bar_interval": "2m", "weight": 1.25},
            {"bar_interval": "3m", "weight": None},
        ],
        "model_registry": [
            builders.make_registry_row(
                "main",
                "v10.0",
                ["v9.0", "v10.0"],
                features=["RSI", *FEATURES[::-1], None, "close"],
            ),
            builders.make_registry_row(
                "twice",
                "v1",
                ["v1", None, "v1", "v1.25", "v7.", "v.9", "V8", "v3.1.4"],
                "",
            ),
            builders.make_registry_row("pinned", "v1", ["v1", ""], "v2"),
            builders.make_registry_row("blank", "", [""]),
            builders.make_registry_row("none", None, None),
        ],
        "model_trees": builders.make_tree_rows(SMALL_MODEL)
        + builders.make_tree_rows(other_model),
        "events": _make_events(),
    }


def _make_minute_bars() -> list[dict]:
    halted_bars = [
        bar(3000 + minute, 50.1, 50.1, 50.1, 50.1, 0.0) for minute in range(300)
    ]
    return [
        *make_random_walk("AAA", 900, start=-700),
        *halted_bars,
        *make_random_walk("AAA", 200, start=3300),
        *make_random_walk("AROUND1970", 500, start=-_MINUTES_SINCE_EPOCH - 600),
        *make_random_walk("OFF GRID é", 700, gaps=(1 / 60_000_000, 0.25, 1, 3)),
        *make_random_walk("SPARSE", 330, start=-2_500_000, gaps=(1440, 5000, 10_080)),
        *make_random_walk("ALL", 135, damage=0),
        *make_random_walk("", 120, damage=0),
        bar(0, 2.0, 1.0, 3.0, 0.0, 5.0, symbol="ODD"),
        bar(1, 1.0, 3.0, 1.0, 0.0, -5.0, symbol="ODD"),
        bar(2, -1.0, 3.0, -2.0, -1.0, 4.0, symbol="ODD"),
        bar(4130 + 1 / 60_000_000, None, None, None, None, None, symbol="EMPTY"),
    ]


def _make_flatfile_lines() -> list[dict]:
    numbers = ["", "+5", ".5", "5.", "1E+2", "-0", "1e999"]
    numbers += [" 1", "1d", "NaN", "Infinity", "0x10", "1_0", ".", "1e", '"1"']
    timestamps = [
        "-1",
        "-1000",
        "+1999",
        "9223372036854775807",
        "9223372036854775808",
        "1.0",
        " 1",
        "",
    ]
    return [
        *make_file_lines(
            "feed/2024/04/2024-04-01.csv.gz",
            CSV_HEADER,
            *(
                make_csv_line("aaa", minute, number)
                for minute, number in enumerate(numbers)
            ),
            *(f"B.b,1,1,1,1,1,{ts}" for ts in timestamps),
            *(
                "",
                CSV_HEADER,
                ",,,,,,",
                "AAA,1",
                make_csv_line("AAA", 0, 2),
                make_csv_line("AAA ", 99),
                make_csv_line("ccc", 0),
            ),
            make_csv_line("AAA", 98) + "\r",
        ),
        *make_file_lines(
            "_early/2024-04-01.csv.gz",
            CSV_HEADER,
            make_csv_line("AAA", 1, 7),
            make_csv_line("TOTAL", 1),
        ),
        *make_file_lines(
            "../up/a b+c%20=é:/2024-03-04.csv.gz", CSV_HEADER, make_csv_line("AAA", 50)
        ),
        *make_file_lines(
            "/rooted//2024-04-02.csv.gz",
            CSV_HEADER,
            make_csv_line("AAA", 50, 3),
            make_csv_line("AAA", 51),
        ),
        *make_file_lines(
            "2024-04-03.csv.gz",
            "LOW,Window-Start,low,HIGH,close,open,Volume,Ticker,_windowstart",
            "9,x,1,2,3,4,5,AAA,77000",
        ),
        *make_file_lines(
            "zz/headless.csv.gz", CSV_HEADER, make_csv_line("AAA", 60), first=2
        ),
        *make_file_lines("zz/only_header.csv.gz", CSV_HEADER),
        *make_file_lines(
            "zz/padded.csv.gz",
            CSV_HEADER.replace("low", " low"),
            make_csv_line("AAA", 61),
        ),
        *make_file_lines("zz/2024-04-04.CSV.GZ", CSV_HEADER, make_csv_line("AAA", 62)),
        *make_file_lines("zz/table.parquet", "not text"),
    ]


def _make_api_responses() -> list[dict]:
    valid_results = [result(bar(minute, 1.5)) for minute in range(3)]
    malformed_results = [
        None,
        7,
        json.dumps(valid_results[0]),
        [valid_results[0]],
        {"t": "1"},
        {"t": 1.5},
        {"t": 2.0},
        {"T": 1},
    ]
    malformed_results.append({"t": -5, "o": "1", "h": True, "l": {}, "c": 1e2})
    responses = [
        ("AAA", 0, json.dumps({"results": valid_results})),
        ("AAA", 1, json.dumps({"results": valid_results})),
        ("AAA", 1, json.dumps({"results": []})),
        (
            "AAA",
            4,
            json.dumps(
                {
                    "results": [
                        *malformed_results,
                        *valid_results,
                        {**valid_results[0], "v": None},
                    ]
                }
            ),
        ),
        ("AAA", 8, json.dumps({"results": valid_results}) + "}"),
        ("AAA", 9, json.dumps({"results": {"t": 1}})),
        ("B.B", 3, None),
        ("B.B", 9, json.dumps({"results": valid_results[::-1] * 2}, indent=1)),
        ("LIST", 8, json.dumps([{"results": valid_results}])),
        ("MUTE", 8, "null"),
        ("CUT", 8, json.dumps({"results": valid_results})[:-1]),
        (
            "UNWATCHED",
            9,
            json.dumps(
                {"Results": valid_results, "nested": {"results": valid_results}}
            ),
        ),
    ]
    return [
        {
            "request_id": request_id,
            "symbol": symbol,
            "request_date": datetime.date(2024, 3, 1 + day_offset),
            "body": body,
        }
        for request_id, (symbol, day_offset, body) in enumerate(responses)
    ]


def _make_scored_bars() -> list[dict]:
    rng = random.Random(1)
    edge_values = [
        None,
        NAN,
        INF,
        -0.25,
        1.5,
        0.0,
        1.0,
        0.5,
        0.29,
        0.57,
        0.58,
        0.7,
        0.1 + 0.2,
        0.16,
        0.32,
        0.48,
        0.6,
        0.64,
    ]
    return [
        score(
            i * 7 - 500,
            rng.choice(edge_values) if rng.random() < 0.4 else rng.random(),
            rng.choice([0, 0, 1, 1, 1, None, 2]),
            minute=0 if i % 3 == 0 else rng.randrange(-5000, 5000),
            symbol=rng.choice(["AAA", "AAA", "B.B"]),
            bar_interval=rng.choice(["2m", "2m", "3m", "4h", "1m", "2M"]),
            model_version=rng.choice(["v1.0", "v2.0"]),
            price=rng.choice([None, NAN, 1e-7, 12.34]),
        )
        for i in range(1500)
    ] + [
        score(10**15, 0.9, 1, 0, model_version="winner"),
        score(-(10**15), 0.05, 0, 0, model_version="idle"),
    ]


def _make_signal_lines() -> list[dict]:
    timestamps = [
        *(f"2024-03-10T02:30:00{suffix}" for suffix in ("Z", ".5+05:30", "")),
        "2024-02-30T00:00:00Z",
        "",
        None,
    ]
    values = [0.57, 0.29, 1, 1.5, -0.457, 250, 45.9, "0.7", True, None]
    rng, lines = random.Random(2), []
    for _ in range(900):
        record = {
            "timestamp": rng.choice(timestamps),
            "symbol": rng.choice(["AAA"] * 5 + ["aaa", " ", "", "é", None]),
        }
        record[rng.choice(["signal", "direction", "Signal"])] = rng.choice(
            ["buy", "Strong_Sell", "", None]
        )
        record[
            rng.choice(["confidence", "confidence_pct", "prob", "probability", "price"])
        ] = rng.choice(values)
        record.update(
            risk_blocked=rng.choice([True, False, "true", 1, None]),
            reason='tab\t"quote" 😀\n',
        )
        line = json.dumps(
            record, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, None, 0])
        )
        malformed_line = rng.choice(
            ["", "null", f"[{line}]", line[:-1], line + line, line.replace('"', "'")]
        )
        lines += rng.choice(
            [[line], [line], [line, f" {line}\r"], [line, malformed_line, line], ["{}"]]
        )
    return [{"line_id": i**3 - 1000, "line": line} for i, line in enumerate(lines)]


def _make_run_metadata() -> list[dict]:
    symbol_stats = {
        "AAA": {
            "source_rows": 9,
            "ts_min": "early",
            "freq_counts": {"2min": 5, "7 MIN": 2, "1D": None},
        },
        "b.b": {"freq_counts": {"1H": 1}},
        "EMPTY": {},
        "NULL": None,
        "BARE": {"source_rows": 1},
    }
    entries = [
        (
            1,
            "download",
            json.dumps(
                {"downloaded": 3, "error": None, "rows_total": 8, "elapsed_seconds": 1}
            ),
        ),
        (1, "extract", json.dumps({"ts_min": "a", "elapsed_seconds": 0.25})),
        (1, "resample", json.dumps({"symbols": symbol_stats}, indent=2)),
        (2, "download", "{}"),
        (2, "extract", "[1]"),
        (2, "resample", json.dumps({"symbols": symbol_stats})[:-1]),
        (3, "Download", json.dumps({"downloaded": 1, "elapsed_seconds": 5})),
        (4, "resample", json.dumps({"symbols": None})),
        (4, "extract", None),
    ]
    return [
        {"run_id": run_id, "stage": stage, "body": body}
        for run_id, stage, body in entries
    ]


def _make_engine_modes() -> list[dict]:
    return [
        {
            "mode_name": "intraday",
            "enabled": True,
            "derived_intervals": ["2m", "3m", "2m", None, "1m"],
            "prob_thresholds": {"strong_buy": 0.75},
            "volatility": {"window_bars": 37, "std_max": 0.2013},
            "atr_limits": {"atr_min": 0.0911},
            "blocked_hours": [None, 3],
        },
        {
            "mode_name": "swing",
            "enabled": True,
            "derived_intervals": ["2m", "4h", "1d", "1w"],
            "volatility": {"window_bars": 170, "std_max": 0.5017},
        },
        {
            "mode_name": "tiny",
            "enabled": True,
            "derived_intervals": ["3m"],
            "volatility": {"window_bars": 1, "std_max": -1.0},
        },
        {"mode_name": "idle", "enabled": True},
        {"mode_name": "retired", "enabled": None, "derived_intervals": ["2m"]},
    ]


def _make_events() -> list[dict]:
    rng = random.Random(3)
    start = datetime.datetime(2024, 3, 10)
    return [
        {
            "event_id": rng.randrange(20),
            "ts": rng.choice(
                [None, *(start + datetime.timedelta(minutes=30 * n) for n in range(9))]
            ),
            "event_type": rng.choice(["click", "Click", None]),
            "value": rng.choice([None, NAN, -INF, *(rng.random() for _ in range(5))]),
            "props": rng.choice(
                [
                    '{"k": 3}',
                    '{"k": -4}',
                    '{"k": 2.5}',
                    '{"k": "3"}',
                    '{"k": 3',
                    "[]",
                    None,
                ]
            ),
        }
        for _ in range(400)
    ]
