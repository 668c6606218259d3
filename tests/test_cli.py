"""End-to-end CLI tests, from synthetic provider files to the dashboard feed."""

import datetime
import inspect
import json
import os
from pathlib import Path

import pytest

from barloom import cli, commands
from barloom.plans import health
from barloom.plans.store import BarStore
from barloom.sources.settings import Rule
from barloom.streaming.feed import DashboardFeed
from tests import brute_force
from tests.builders import (
    CSV_HEADER,
    SMALL_MODEL,
    bar,
    make_csv_line,
    make_file_lines,
    to_epoch_millis,
    make_overlapping_polls,
    make_poll,
    score,
    make_random_walk,
)
from tests.compare import to_sorted_tuples
from tests.odd_tables import make_edge_case_tables, write_tables


@pytest.fixture
def settings() -> Path:
    pytest.importorskip("yaml")
    return Path(__file__).parents[1] / "examples" / "engine.yaml"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_cli_options_match_command_parameters():
    param_names = {
        name
        for command in commands.COMMANDS
        for name in list(inspect.signature(command).parameters)[1:]
    }
    assert param_names == set(cli.OPTIONS)


def test_end_to_end_from_provider_files_to_dashboard(
    spark, run, settings, tmp_path, capsys
):
    lines = [
        f"AAA,{b['volume']},{b['open']},{b['close']},{b['high']},{b['low']},{to_epoch_millis(b['ts']) * 10**6}"
        for b in make_random_walk("AAA", 600, damage=0)
    ]
    tables = {
        "flatfile_lines": make_file_lines("2024-03-04.csv.gz", CSV_HEADER, *lines),
        "live_polls": make_overlapping_polls(make_random_walk("AAA", 500), 0),
    }
    write_tables(spark, str(tmp_path), tables)
    serving_args = f"--registry @lab/model_registry --settings {settings}"

    assert (
        run("ingest --provider @flatfile_lines.parquet --symbols AAA --out @data") == 0
    )
    assert run("train --bars @data/minute_bars --out @lab --tree-count 2") == 0
    assert (
        run(
            "score --features @lab/feature_table --registry @lab/model_registry --out @lab"
        )
        == 0
    )
    assert run("activate --version v7.0 --registry @lab/model_registry --out @lab") == 2
    assert run("activate --version v1.0 --registry @lab/model_registry --out @lab") == 0
    assert (
        run(
            f"engine --inbox @live_polls.parquet {serving_args} --out @engine --shadow --once"
        )
        == 0
    )
    assert run("follow-log --log @engine/signal_log --out @feed --dashboard") == 0

    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/lab/scores").groupBy("model_version").count()
    ) == [("v1.0", 481)]
    assert set(
        to_sorted_tuples(
            DashboardFeed(spark, f"{tmp_path}/feed").result(), "symbol", "bar_interval"
        )
    ) >= {("AAA", "2m")}
    assert not (tmp_path / "engine" / "alert_log").exists()

    capsys.readouterr()
    assert (
        run("show-model --registry @lab/model_registry")
        == run("show-feed --out @feed --symbol AAA")
        == 0
    )
    stdout = capsys.readouterr().out
    assert "validation_auc" in stdout and "|AAA   |2m" in stdout


def test_settings_file_configures_symbols_model_and_minute_interval(
    spark, run, tmp_path, caplog, capsys
):
    polls = make_overlapping_polls(
        make_random_walk("AAA", 300), 0
    ) + make_overlapping_polls(make_random_walk("BBB", 300), 1000)
    tables = {
        name: make_edge_case_tables()[name]
        for name in ("model_registry", "model_trees")
    }
    write_tables(
        spark,
        str(tmp_path),
        {**tables, "live_polls": polls, "minute_bars": make_random_walk("AAA", 9)},
    )
    config = {
        "symbols": ["AAA"],
        "model": {
            "registry_path": f"{tmp_path}/model_registry.parquet",
            "active_version": "v9.0",
        },
        "modes": {
            "intraday": {
                "enabled": True,
                "derived_intervals": ["1m"],
                "prob_thresholds": {"by": 0.7},
            }
        },
        "colour": "red",
    }
    (tmp_path / "engine.json").write_text(json.dumps(config))
    serving_args = "--settings @engine.json --trees @model_trees.parquet"
    alert_args = "--alert-fields poll_id model_version desk=north price=withheld"
    assert (
        run(
            f"engine --inbox @live_polls.parquet {serving_args} {alert_args} --out @engine --once"
        )
        == 0
    )

    alerts_df = spark.read.json(f"{tmp_path}/engine/alert_log")
    expected = brute_force.compute_engine_signals(
        polls, [Rule("intraday", "1m")], lambda _: SMALL_MODEL
    )
    assert to_sorted_tuples(
        alerts_df, "poll_id", "interval", "model_version", "desk", "price"
    ) == sorted(
        (row["poll_id"], "1m", "v9.0", "north", "withheld")
        for row in expected
        if row["symbol"] == "AAA"
    )
    assert "ignored: modes.intraday.prob_thresholds.by, colour" in caplog.text
    assert (
        run("late-rows --out @engine") == 0 and "0 set aside" in capsys.readouterr().out
    )
    assert (
        run(
            f"backfill-signals --bars @minute_bars.parquet {serving_args} --out @history --backtest"
        )
        == 0
    )
    assert "does not judge the intervals 1m" in caplog.text


def test_hyperparameters_and_thresholds_are_configurable(spark, run, tmp_path):
    write_tables(spark, str(tmp_path), {"minute_bars": make_random_walk("AAA", 600)})
    train_command = "train --bars @minute_bars.parquet --out @lab"
    serving_args = "--registry @lab/model_registry"
    assert run(f"{train_command} --boosting colour=3") == 2
    assert (
        run(
            f"{train_command} --boosting trees=2 depth=1 max_fit_rows=200 --threshold 0"
        )
        == 0
    )
    assert (
        to_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/lab/models/v1.0/trees").selectExpr(
                "size(nodes) AS n"
            )
        )
        == [(3,)] * 2
    )
    assert to_sorted_tuples(
        spark.read.json(f"{tmp_path}/lab/models/v1.0/metrics"), "tn", "fn"
    ) == [(0, 0)]

    assert (
        run(
            f"score --features @lab/feature_table {serving_args} --threshold 1 --out @strict"
        )
        == 0
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/strict/scores").select("model_pred").distinct()
    ) == [(0,)]
    assert run(f"tune --bars @minute_bars.parquet {serving_args} --out @tuned") == 0
    assert {"threshold", "scores", "confusion_matrix", "class_report"} == set(
        os.listdir(tmp_path / "tuned")
    )


def test_replay_release_switches_model_at_release_time(spark, run, settings, tmp_path):
    polls = make_overlapping_polls(make_random_walk("AAA", 600, gaps=(1,)), 0)
    tables = {
        name: make_edge_case_tables()[name]
        for name in ("model_registry", "model_trees", "watchlist")
    }
    write_tables(
        spark,
        str(tmp_path),
        {**tables, "live_polls": polls, "minute_bars": make_random_walk("AAA", 600)},
    )
    input_args = "--polls @live_polls.parquet --store @store --landing @landing --watchlist @watchlist.parquet"
    serving_args = f"--settings {settings} --registry @model_registry.parquet --trees @model_trees.parquet"
    assert run("update-store --store @store --history @minute_bars.parquet") == 0
    assert (
        run(
            f"replay-release {input_args} {serving_args} --release-at 2024-03-04T08:00 --tree-count 2 --out @release"
        )
        == 0
    )
    poll_times = {poll["poll_id"]: poll["polled_at"] for poll in polls}
    decisions = to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/release/engine/decisions"),
        "poll_id",
        "model_version",
    )
    assert {
        (poll_times[poll_id].hour >= 8, version) for poll_id, version in decisions
    } == {(False, "v10.0"), (True, "v11.0")}


def test_ingest_stages_run_individually(spark, run, tmp_path):
    write_tables(
        spark,
        str(tmp_path),
        {
            "flatfile_lines": make_file_lines(
                "2024-03-04.csv.gz", CSV_HEADER, make_csv_line("AAA", 0)
            )
        },
    )
    date_args = "--start 2024-03-04 --end 2024-03-05"
    output_args = "--out @data --run-id 5"
    assert (
        run(
            f"sync --provider @flatfile_lines.parquet --landing @landing {date_args} {output_args}"
        )
        == 0
    )
    assert run(f"extract --landing @landing --symbols AAA {output_args}") == 0
    assert (
        run(f"resample --bars @data/minute_bars --intervals 5min 2H {output_args}") == 0
    )
    assert run("run-summary --out @data") == 0
    summary_df = spark.read.json(f"{tmp_path}/data/run_summary")
    assert to_sorted_tuples(
        summary_df, "run_id", "downloaded", "missing", "rows_total", "resampled_rows"
    ) == [(5, 1, 1, 1, 2)]


def test_rejects_missing_input(run):
    assert run("build-features --bars @absent --out @lab") == 2


def test_engine_does_not_start_without_model(run, settings, tmp_path):
    assert (
        run(
            f"engine --inbox @ --registry @absent --settings {settings} --out @engine --once"
        )
        == 2
    )
    assert not (tmp_path / "engine").exists()


def test_updates_store_and_streaming_tables(spark, run, settings, tmp_path):
    tables = {
        "minute_bars": [bar(0, 1.0)],
        "live_polls": [make_poll(1, 5, [bar(1, 2.0)])],
        "scored_bars": [score(1, 0.9)],
    }
    write_tables(spark, str(tmp_path), tables)
    (tmp_path / "more.csv").write_text(
        "timestamp,open,high,low,close,volume\n2024-03-04T00:02:00Z,3,3,3,3,1\n"
    )

    assert (
        run("import-bars --files @more.csv --file-format csv --symbol AAA --out @more")
        == 0
    )
    input_args = "--history @minute_bars.parquet --bars @more/minute_bars --polls @live_polls.parquet"
    assert run(f"update-store --store @store {input_args} --compact") == 0
    assert run("follow --job changes --inbox @live_polls.parquet --out @polls") == 0
    assert (
        run(
            f"follow-scores --inbox @scored_bars.parquet --settings {settings} --out @scores"
        )
        == 0
    )

    daily_bars_df = (
        BarStore(spark, f"{tmp_path}/store")
        .timeframes.read()
        .where("bar_interval = '1D'")
    )
    assert to_sorted_tuples(daily_bars_df, "open", "close", "volume") == [
        (1.0, 3.0, 3.0)
    ]
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/polls/changes"), "close", "revision"
    ) == [(2.0, 0)]
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/scores/signals"), "signal"
    ) == [("STRONG_BUY",)]


def test_health_fails_if_any_check_fails(spark, run, tmp_path, capsys):
    responses = [
        {
            "request_id": day,
            "symbol": "AAA",
            "request_date": datetime.date(2024, 3, day),
            "body": "{}",
        }
        for day in (1, 2)
    ]
    write_tables(spark, str(tmp_path), {"api_responses": responses})
    health_command = "health --responses @api_responses.parquet --symbols AAA"
    assert run(f"{health_command} --features @api_responses.parquet") == 0
    assert "feature table: ok (columns request_id, symbol" in capsys.readouterr().out
    assert [
        run(f"{health_command} {extra_args}")
        for extra_args in ("MUTE", "--features @absent", "--registry @absent")
    ] == [1, 1, 1]
    assert capsys.readouterr().out.count("FAILED") == 3


def test_parity_fails_if_live_features_diverge(spark, run, tmp_path, monkeypatch):
    write_tables(spark, str(tmp_path), {"minute_bars": make_random_walk("AAA", 250)})
    assert run("parity --bars @minute_bars.parquet --out @checks") == 0
    original_cache_vectors = health.cache_vectors
    monkeypatch.setattr(
        health,
        "cache_vectors",
        lambda cache_df, *args: original_cache_vectors(
            cache_df.where("volume > 0"), *args
        ),
    )
    assert run("parity --bars @minute_bars.parquet --out @checks") == 1


def test_predefined_query_writes_results(spark, run, tmp_path):
    write_tables(spark, str(tmp_path), {"minute_bars": [bar(0, 1.0)]})
    assert run("query --name weekly_bars --data @ --out @results") == 0
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/results/weekly_bars"), "bar_interval", "close"
    ) == [("1w", 1.0)]
