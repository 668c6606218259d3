"""Tests for the training matrix and the stratified train/validation split."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, desc
from barloom.operators.labels import labelled_features
from barloom.operators.matrix import stratified_split, training_matrix
from barloom.plans.features import build_feature_table
from barloom.scratch import materialize
from barloom.sources.tables import create_literal_table
from tests.builders import NAN, at, make_registry_row, make_random_walk
from tests.compare import assert_same_rows, to_sorted_tuples


def make_synthetic_matrix(spark, num_rows: int, positives: int):
    rows = [
        {
            "symbol": f"S{n % 3}",
            "ts": at(n),
            "x": n % 17 / 4,
            "target": int(n < positives),
        }
        for n in range(num_rows)
    ]
    return create_literal_table(
        spark, rows, "symbol string, ts timestamp, x double, target int"
    )


def test_training_matrix_keeps_numeric_features_and_complete_rows(spark):
    rows = [
        {
            "symbol": "AAA",
            "ts": at(n),
            "b": [1.0, NAN, None, 1.0, 1.0][n],
            "a": n,
            "target": 1,
        }
        for n in range(5)
    ]
    schema = "symbol string, ts timestamp, close double, b double, note string, skipped double, a int, target int"
    features_df = create_literal_table(spark, rows, schema)
    matrix_df = training_matrix(features_df, lookahead=1, exclude=["skipped"])
    assert matrix_df.columns == ["symbol", "ts", "b", "a", "target"]
    assert to_sorted_tuples(matrix_df, "a") == [(0,), (3,)]
    with pytest.raises(ValueError, match="target"):
        training_matrix(features_df.drop("target"))


def test_stored_and_recomputed_features_produce_same_matrix(table, out):
    bars_df = table(
        "minute_bars",
        make_random_walk("AAA", 200)
        + make_random_walk("BBB", 130)
        + make_random_walk("CCC", 200),
    )
    stored_df = build_feature_table(bars_df, out, ["AAA", "BBB"])
    assert_same_rows(
        training_matrix(stored_df),
        training_matrix(labelled_features(bars_df.where("symbol != 'CCC'"))),
    )
    with pytest.raises(LookupError, match="DDD"):
        build_feature_table(bars_df, out, ["AAA", "DDD"])
    with pytest.raises(ValueError, match="volume"):
        build_feature_table(bars_df.drop("volume"), out)


def test_stratified_split_is_exact_uniform_and_independent_of_row_order(spark):
    matrix_df = make_synthetic_matrix(spark, 9002, positives=1)
    split_df = stratified_split(matrix_df)
    assert to_sorted_tuples(
        split_df.where("split_name = 'validation'").groupBy("target").count()
    ) == [(0, 1801), (1, 1)]
    assert to_sorted_tuples(split_df) == to_sorted_tuples(
        stratified_split(matrix_df.orderBy(desc("ts")).repartition(5))
    )
    is_validation = (col("split_name") == "validation").cast("int")
    by_symbol_and_period = split_df.groupBy(
        "symbol", (col("ts") < at(4500)).alias("early")
    )
    for _, _, validation_fraction in to_sorted_tuples(
        by_symbol_and_period.agg(avg(is_validation).alias("share"))
    ):
        assert abs(validation_fraction - 0.2) < 1.5 / math.sqrt(1500)
