"""Tests for classification reports, percentiles, cumulative PnL and bootstrap resampling."""

import itertools
import random

import numpy as np
import pytest

from barloom.operators import bootstrap, evaluation, percentiles, pnl
from barloom.operators.bootstrap import BootstrapSettings
from barloom.operators.pieces import BUCKET_COLUMN, with_range_buckets
from barloom.queries import evaluation as queries
from barloom.sources.tables import create_literal_table, load_table
from tests.builders import score
from tests.compare import assert_same_rows, records, to_sorted_tuples


def counts(spark, tn=0, fp=0, fn=0, tp=0):
    row = {"tn": tn, "fp": fp, "fn": fn, "tp": tp}
    return create_literal_table(
        spark, [row], "tn bigint, fp bigint, fn bigint, tp bigint"
    )


def test_metrics_for_known_confusion_matrix(spark):
    confusion_df = counts(spark, tn=29, fp=7, fn=10, tp=8)
    report = {
        label: metrics
        for label, *metrics in to_sorted_tuples(
            evaluation.classification_report(confusion_df, [])
        )
    }
    assert report["0"] == pytest.approx([0.7436, 0.8056, 0.7733, 36, 0.6852], abs=5e-5)
    assert report["1"] == pytest.approx([0.5333, 0.4444, 0.4848, 18, 0.6852], abs=5e-5)
    assert report["macro avg"] == pytest.approx(
        [0.6385, 0.6250, 0.6291, 54, 0.6852], abs=5e-5
    )
    assert report["weighted avg"] == pytest.approx(
        [0.6735, 0.6852, 0.6772, 54, 0.6852], abs=5e-5
    )
    assert to_sorted_tuples(
        evaluation.profit_factors(confusion_df, []), "profit_factor"
    ) == [(pytest.approx(8 / 7),)]


def test_threshold_sweep_boundaries_are_inclusive_and_exact(table):
    values = [
        value
        for percent in range(101)
        for value in (percent / 100, float(np.nextafter(percent / 100, -1)))
    ]
    sweep_df = evaluation.threshold_sweep(
        table("scored_bars", [score(n, value) for n, value in enumerate(values)]), []
    )
    assert to_sorted_tuples(sweep_df, "threshold_pct", "tp") == [
        (p, sum(v >= p / 100 for v in values)) for p in range(10, 91)
    ]


def test_range_buckets_are_balanced_and_ordered_with_skewed_timestamps(table):
    scores_df = table(
        "scored_bars",
        [score(n, 0.5, minute=0 if n % 3 == 0 else n * n) for n in range(6000)],
    )
    bucket_ids = [
        row[-1]
        for row in to_sorted_tuples(
            with_range_buckets(scores_df, ["ts", "score_id"], 20),
            "ts",
            "score_id",
            BUCKET_COLUMN,
        )
    ]
    assert bucket_ids == sorted(bucket_ids)
    assert np.bincount(bucket_ids).max() < 2 * 6000 / 20


def test_pnl_curve_propagates_running_totals_and_peaks_across_buckets(table):
    rng = random.Random(4)
    pnl_deltas = [-1, -1] + [rng.choice([-1, 0, 1]) for _ in range(400)]
    scores = [
        score(n, 0.9 if delta else 0.1, int(delta > 0))
        for n, delta in enumerate(pnl_deltas)
    ]
    cumulative_pnl = list(itertools.accumulate(pnl_deltas))
    curve_df = pnl.pnl_curve(table("scored_bars", scores), ["model_version"], pieces=90)
    assert to_sorted_tuples(curve_df, "score_id", "pnl", "peak") == list(
        zip(range(402), cumulative_pnl, itertools.accumulate(cumulative_pnl, max))
    )


def test_exact_percentiles_handle_ties_and_tightly_clustered_values(table):
    rng = random.Random(5)
    clustered_values = [0.5 + rng.random() * 1e-9 for _ in range(700)]
    groups = {"one": [0.3], "ties": [0.5] * 900 + [0.7] * 48, "tight": clustered_values}
    rows = [
        score(0, value, symbol=name)
        for name, values in groups.items()
        for value in values
    ]
    actual_df = percentiles.exact_percentiles(
        table("scored_bars", rows), ["symbol"], "model_proba"
    )
    assert to_sorted_tuples(actual_df, "symbol", "p05", "p50", "p95") == [
        (
            name,
            *(
                pytest.approx(p, rel=1e-15, abs=0)
                for p in np.percentile(values, [5, 50, 95])
            ),
        )
        for name, values in groups.items()
    ]


def test_approximate_percentiles_have_bounded_rank_error(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scores_pdf = (
        load_table(spark, data_dir, "scored_bars")
        .dropna(subset="model_proba")
        .drop("ts")
        .toPandas()
    )
    groups = scores_pdf.groupby(["model_version", "symbol"])["model_proba"]
    actual = records(queries.score_percentiles_approx(spark, data_dir))
    assert len(actual) == groups.ngroups
    for row in actual:
        values = groups.get_group((row["model_version"], row["symbol"]))
        assert (row["row_count"], row["lowest"], row["highest"]) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, quantile in percentiles.PERCENTILES.items():
            assert (values < row[name]).sum() <= (quantile + 0.002) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.002) * len(values) - 1


@pytest.mark.parametrize("block_draws", [7, 1 << 20])
def test_bootstrap_distribution_matches_row_level_resampling(spark, block_draws):
    pnl_deltas = np.random.default_rng(0).choice(
        [0] * 110 + [-1] * 50 + [1] * 40, size=(40_000, 100)
    )
    cumulative_pnl = pnl_deltas.cumsum(axis=1)
    expected_metrics = {
        "wins": (pnl_deltas > 0).sum(axis=1),
        "losses": (pnl_deltas < 0).sum(axis=1),
        "drawdown": (
            cumulative_pnl - np.maximum.accumulate(cumulative_pnl, axis=1)
        ).min(axis=1),
    }
    bootstrap_settings = BootstrapSettings(runs=4000, block_draws=block_draws)
    runs_pdf = bootstrap.bootstrap_runs(
        counts(spark, tn=80, fp=50, fn=30, tp=40), [], bootstrap_settings
    ).toPandas()
    assert sorted(runs_pdf["run_no"]) == list(range(1, 4001)) and set(
        runs_pdf["draws"]
    ) == {100}
    for name, expected in expected_metrics.items():
        assert abs(runs_pdf[name].mean() - expected.mean()) < 0.06 * expected.std()
        assert runs_pdf[name].std() == pytest.approx(expected.std(), rel=0.06)


def test_all_loss_run_measures_drawdown_from_first_cumulative_pnl(spark):
    runs_df = bootstrap.bootstrap_runs(
        counts(spark, fp=3), [], BootstrapSettings(runs=5, block_draws=4)
    )
    assert set(to_sorted_tuples(runs_df, "draws", "wins", "losses", "drawdown")) == {
        (10, 0, 10, -9)
    }
    histogram_df = bootstrap.bootstrap_histograms(runs_df, []).where(
        "metric = 'drawdown'"
    )
    bins = to_sorted_tuples(histogram_df, "bin_low", "bin_high", "run_count")
    assert (bins[0][0], bins[-1][1], [count for *_, count in bins]) == (
        -9.5,
        -8.5,
        [0] * 15 + [5] + [0] * 14,
    )


def test_bootstrap_summaries_and_histograms_match_deterministic_runs(spark, odd_dir):
    runs_pdf = queries.bootstrap_runs(spark, odd_dir).toPandas()
    runs_pdf = runs_pdf.assign(
        pf=runs_pdf["profit_factor"],
        win_loss_diff=runs_pdf["wins"] - runs_pdf["losses"],
    )
    expected_summaries, expected_histograms = [], []
    metrics = ("pf", "drawdown", "win_loss_diff")
    for (version, group), metric in itertools.product(
        runs_pdf.groupby("model_version"), metrics
    ):
        values, key = group[metric].to_numpy(float), {
            "model_version": version,
            "metric": metric,
        }
        quantiles = dict(zip(("p05", "p50", "p95"), np.percentile(values, [5, 50, 95])))
        expected_summaries.append(
            {
                **key,
                "runs": 500,
                "draws": group["draws"].max(),
                "mean": values.mean(),
                **quantiles,
            }
        )
        bin_counts, edges = np.histogram(values, 30)
        expected_histograms += [
            {
                **key,
                "bin_no": n,
                "bin_low": edges[n],
                "bin_high": edges[n + 1],
                "run_count": count,
                "total_runs": 500,
            }
            for n, count in enumerate(bin_counts)
        ]
    assert_same_rows(queries.bootstrap_summary(spark, odd_dir), expected_summaries)
    assert_same_rows(queries.bootstrap_histograms(spark, odd_dir), expected_histograms)
