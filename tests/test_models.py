"""Tests for saved models: tree traversal, the model registry and scoring reports."""

import json
import math
from pathlib import Path

import pytest
from pyspark.errors import PySparkException, PythonException

from barloom.models import registry
from barloom.models.trees import Node, TreeModel
from barloom.plans import scoring
from barloom.sources.tables import create_literal_table
from tests.builders import (
    NAN,
    SMALL_MODEL,
    at,
    make_leaf,
    make_registry_row,
    make_stump,
    make_tree_rows,
)
from tests.compare import records, to_sorted_tuples


def predict_log_odds(spark, tree, values) -> list[float]:
    df = create_literal_table(spark, [{"x": value} for value in values], "x double")
    probabilities = [
        row.model_proba for row in TreeModel("test", (tree,)).score(df).collect()
    ]
    return [math.log(probability / (1 - probability)) for probability in probabilities]


@pytest.fixture
def registries(table):
    return table(
        "model_registry",
        [
            make_registry_row("main", "v2.0", ["v9.0", "v2.0"]),
            make_registry_row("other", "v2.0", []),
        ],
    )


def test_split_branches_on_threshold_and_missing_values(spark):
    assert predict_log_odds(
        spark, make_stump("x", 1.0, -1, 1, missing=3), [0.5, 1.0, NAN, None]
    ) == pytest.approx([-1, 1, 1, 3])
    assert predict_log_odds(
        spark, make_stump("absent", 1.0, -1, 1, missing=3), [0.5, 2.0]
    ) == pytest.approx([3, 3])


def test_rows_reach_leaves_at_any_depth_of_unbalanced_tree(spark):
    levels = [
        (
            Node("x", depth + 0.5, 2 * depth + 1, 2 * depth + 2, 1, None),
            make_leaf(depth / 100),
        )
        for depth in range(200)
    ]
    tree = (*(node for level in levels for node in level), make_leaf(-1.0))
    assert predict_log_odds(spark, tree, [1.0, 150.0, 999.0, None]) == pytest.approx(
        [0.01, 1.5, -1, 0]
    )
    assert predict_log_odds(spark, (make_leaf(0.5),), [1.0, None]) == pytest.approx(
        [0.5, 0.5]
    )


@pytest.mark.parametrize(
    "dead_end",
    [0, 2, 9, -1, None],
    ids=["loop", "no value", "beyond", "negative", "null"],
)
def test_invalid_branch_raises_only_for_rows_that_reach_it(spark, dead_end):
    tree = (
        Node("x", 1.0, 1, dead_end, dead_end, None),
        make_leaf(0.5),
        make_leaf(None),
    )
    assert predict_log_odds(spark, tree, [0.0]) == pytest.approx([0.5])
    with pytest.raises(PythonException, match="reaches no leaf value"):
        predict_log_odds(spark, tree, [2.0])


def test_loading_served_model_without_trees_raises(table, registries):
    for trees_df in (None, table("model_trees", make_tree_rows(SMALL_MODEL))):
        with pytest.raises(LookupError, match="v2.0"):
            registry.load_served_model(registries, trees_df)


def test_missing_or_corrupt_registry_is_read_as_empty(spark, tmp_path):
    # Synthetic content that is not valid Parquet.
    (tmp_path / "damaged").write_text("{not parquet")
    for name in ("absent", "damaged"):
        resolution = registry.resolve(
            registry.read_registry(spark, str(tmp_path / name))
        )
        assert (resolution.model_version, resolution.next_version) == ("legacy", "v1.0")


def test_transient_registry_read_error_is_propagated(
    spark, registries, out, monkeypatch
):
    def raise_timeout(_):
        raise PySparkException("made-up time-out")

    registry.write_registry(registries, out)
    monkeypatch.setattr(type(registries), "toArrow", raise_timeout)
    with pytest.raises(PySparkException, match="time-out"):
        registry.read_registry(spark, f"{out}/model_registry")


def test_plain_parquet_registry_is_read_when_first_snapshot_is_incomplete(
    spark, registries, out
):
    registries.write.parquet(out)
    Path(out, "snapshot=0").mkdir()
    assert registry.resolve(registry.read_registry(spark, out)).model_version == "v2.0"


def test_tuned_threshold_is_applied_and_written_with_reports(spark, out):
    """The model predicts 0.269 for x < 1 and 0.450 otherwise, so thresholds from 0.27 to 0.45 are optimal."""
    rows = [
        {"symbol": "AB"[n // 3], "ts": at(n), "x": n % 3, "target": int(n in (1, 2, 4))}
        for n in range(6)
    ]
    matrix_df = create_literal_table(
        spark, rows, "symbol string, ts timestamp, x double, target int"
    )
    changes_df = scoring.tune_and_rescore(
        TreeModel("v", (make_stump("x", 1, -1, -0.2),)), matrix_df, out
    )
    assert to_sorted_tuples(changes_df) == [
        ("A", "v", 27, 1, 0, 0, 2, 1, 0, 2),
        ("B", "v", 27, 1, 1, 0, 1, 2 / 3, 0, 2),
    ]
    assert to_sorted_tuples(
        spark.read.json(f"{out}/threshold"), "precision_score", "recall_score"
    ) == [(0.75, 1)]
    assert to_sorted_tuples(
        spark.read.parquet(f"{out}/scores").groupBy("model_pred").count()
    ) == [(0, 2), (1, 4)]
    assert to_sorted_tuples(
        spark.read.json(f"{out}/confusion_matrix"), "row_count"
    ) == [(0,), (1,), (2,), (3,)]
    assert scoring.tune_and_rescore(SMALL_MODEL, matrix_df.limit(0), out).isEmpty()


def test_new_version_can_be_registered_in_place(spark, registries, out):
    registry.write_registry(registries, out)
    stored_df = registry.read_registry(spark, f"{out}/model_registry")
    updated_df = registry.write_registry(
        registry.register(stored_df, "v10.0", ["rsi"], "model", "metrics"), out
    )
    assert to_sorted_tuples(
        updated_df, "registry_name", "active_version", "versions.model_version"
    ) == [
        ("main", "v10.0", ["v9.0", "v2.0", "v10.0"]),
        ("other", "v2.0", []),
    ]
    assert registry.resolve(updated_df) == registry.Resolution(
        "v10.0", "active", "model", "metrics", "v11.0", ["rsi"]
    )


def test_switch_updates_only_active_version_and_writes_nothing_if_rejected(
    spark, table, registries, out
):
    df = create_literal_table(
        spark,
        [{"symbol": "A", "ts": at(0), "rsi": 80.0}],
        "symbol string, ts timestamp, rsi double",
    )
    trees_df = table(
        "model_trees",
        make_tree_rows(SMALL_MODEL)
        + make_tree_rows(TreeModel("v2.0", ((make_leaf(-1.0),),))),
    )
    for version, name in (("v9", "main"), ("v9.0", "absent")):
        with pytest.raises(LookupError):
            scoring.switch_and_rescore(registries, version, df, out, trees_df, name)
    assert not Path(out).exists()

    changes_df = scoring.switch_and_rescore(registries, "v9.0", df, out, trees_df)
    assert to_sorted_tuples(
        changes_df, "old_version", "new_version", "old_positives", "flipped"
    ) == [("v2.0", "v9.0", 0, 1)]
    (main, other), stored_df = records(registries), registry.read_registry(
        spark, f"{out}/model_registry"
    )
    assert records(stored_df) == [{**main, "active_version": "v9.0"}, other]


def test_bootstrap_report_requires_target_and_writes_json(spark, out):
    df = create_literal_table(
        spark, [{"rsi": 80.0, "target": 1}], "rsi double, target int"
    )
    with pytest.raises(ValueError, match="target"):
        scoring.bootstrap_report(SMALL_MODEL, df.drop("target"), out)
    assert scoring.bootstrap_report(SMALL_MODEL, df.limit(0), out).isEmpty()

    scoring.bootstrap_report(SMALL_MODEL, df, out)
    summary_rows = [
        json.loads(line)
        for path in Path(out, "bootstrap_summary").glob("part-*")
        for line in path.open()
    ]
    means = {row["metric"]: row["mean"] for row in summary_rows}
    assert means == {"pf": pytest.approx(1e10), "drawdown": 0, "win_loss_diff": 10}
    assert spark.read.json(f"{out}/bootstrap_histograms").count() == 90
