"""Tests for signal hysteresis, position sizing, log export and the dashboard feed. Log lines are synthetic."""

import json
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from barloom.functions.trading import position_size
from barloom.operators import feed
from barloom.operators.signals import classify_with_hysteresis, filter_tradable
from barloom.plans.signals import export_signals
from barloom.session import run_concurrently
from barloom.sources.settings import Rule
from barloom.sources.signal_log import ALERT_LOG, build_log_lines
from tests import brute_force
from tests.builders import score
from tests.compare import to_sorted_tuples

RULE = Rule("intraday", "2m")


def compute_signals(table, probabilities, rule=RULE, pieces=None) -> list[str]:
    scores_df = table(
        "scored_bars",
        [
            score(score_id, probability)
            for score_id, probability in enumerate(probabilities)
        ],
    )
    return [
        signal
        for _, signal in to_sorted_tuples(
            classify_with_hysteresis(scores_df, [rule], pieces), "score_id", "signal"
        )
    ]


def read_log_records(log_dir: Path) -> list[dict]:
    return [
        json.loads(line)
        for path in log_dir.glob("part-*")
        for line in path.read_text().splitlines()
    ]


@pytest.mark.parametrize("pieces", [1, 40, 600])
def test_hysteresis_matches_brute_force_regardless_of_partitioning(table, pieces):
    probabilities = random.Random(pieces).choices(
        [0.1, 0.3, 0.5, 0.7, 0.9], weights=[6, 6, 1, 6, 6], k=600
    )
    expected = [None]
    for probability in probabilities:
        expected.append(brute_force.next_signal(expected[-1], probability, RULE))
    assert compute_signals(table, probabilities, pieces=pieces) == expected[1:]


@pytest.mark.parametrize(
    ("buffer", "expected"),
    [
        (0.05, ["BUY", "BUY", "BUY", "STRONG_BUY", "BUY"]),
        (-0.15, ["BUY", "BUY", "SELL", "SELL", "BUY"]),
        (-1.0, ["BUY", "STRONG_SELL", "SELL", "STRONG_BUY", "BUY"]),
    ],
)
def test_negative_buffer_allows_flips_near_threshold(table, buffer, expected):
    rule = Rule("intraday", "2m", flip_buffer=buffer)
    assert compute_signals(table, [0.7, 0.1, 0.3, 0.9, 0.7], rule, pieces=3) == expected


def test_concurrent_actions_on_shared_plan_return_all_rows(spark, table):
    signals_df = classify_with_hysteresis(
        table("scored_bars", [score(score_id, 0.7) for score_id in range(3000)]), [RULE]
    )
    assert (
        run_concurrently(
            spark, *[lambda: len(to_sorted_tuples(signals_df, "signal"))] * 8
        )
        == [3000] * 8
    )


def test_position_sizes_are_non_negative_integers(spark):
    cases = [
        (0.1 + 0.2, 60_000, 0.005),
        (3.0, 1000, 0.01),
        (0.0, 1000, 0.01),
        (-1.0, 1000, 0.01),
        (1.0, -1000, 0.01),
    ]
    sizes_df = spark.range(1).select(
        *(position_size(lit(stop), equity, risk) for stop, equity, risk in cases)
    )
    assert tuple(sizes_df.first()) == (1000, 3, 0, 0, 0)


def test_export_appends_to_logs_and_skips_alerts_in_shadow_mode(table, tmp_path):
    signals_df = filter_tradable(
        classify_with_hysteresis(
            table("scored_bars", [score(0, 0.29, price=None)]), [RULE]
        )
    )
    export_signals(signals_df, str(tmp_path), "shadow")
    common_fields = {
        "timestamp": "2024-03-04T00:00:00+00:00",
        "symbol": "AAA",
        "interval": "2m",
    }
    assert read_log_records(tmp_path / "signal_log") == [
        {
            **common_fields,
            "direction": "SELL",
            "confidence_pct": 28,
            "risk_blocked": False,
        },
        {
            **common_fields,
            "mode": "intraday",
            "signal": "SELL",
            "prob": 0.29,
            "price": None,
            "version": "v1.0",
        },
    ]
    assert not (tmp_path / "alert_log").exists()

    export_signals(signals_df, str(tmp_path), "live")
    (alert,) = read_log_records(tmp_path / "alert_log")
    assert len(read_log_records(tmp_path / "signal_log")) == 4
    assert list(alert) == [
        "timestamp",
        "symbol",
        "interval",
        "mode",
        "signal",
        "probability",
        "price",
    ]
    assert (
        json.loads(
            build_log_lines(signals_df, "live", {"desk": "north"})[ALERT_LOG].first()[0]
        )["desk"]
        == "north"
    )
    with pytest.raises(ValueError, match="run mode"):
        export_signals(signals_df, str(tmp_path), "Live")


def test_consecutive_duplicates_are_removed_across_partitions_and_malformed_lines(
    table,
):
    symbols = random.Random(6).choices(["AAA", "BBB", None], weights=[5, 1, 6], k=300)
    lines = [
        {"line_id": n, "line": json.dumps({"symbol": s}) if s else "junk"}
        for n, s in enumerate(symbols)
    ]
    expected = []
    for line_id, symbol in enumerate(symbols):
        if symbol and (not expected or expected[-1][1] != symbol):
            expected.append((line_id, symbol))
    events_df = feed.deduplicate_events(table("signal_lines", lines), pieces=120)
    assert to_sorted_tuples(events_df, "line_id", "symbol") == expected
    assert to_sorted_tuples(
        feed.filter_feed(events_df, "BBB"), "line_id", "symbol"
    ) == [row for row in expected if row[1] == "BBB"]
    assert feed.filter_feed(events_df, "ALL") is events_df
