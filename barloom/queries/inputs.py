"""Loaders for shared query inputs: engine rules, the served model and the bar store."""

from pyspark.sql import SparkSession

from barloom.models.registry import load_served_model
from barloom.models.trees import TreeModel
from barloom.plans.store import BarStore
from barloom.scratch import scratch_folder
from barloom.sources.settings import Rule, rules_from_tables
from barloom.sources.tables import load_table


def load_engine_rules(spark: SparkSession, data_dir: str) -> list[Rule]:
    """Load the engine rules from the settings tables."""
    return rules_from_tables(
        *(
            load_table(spark, data_dir, name)
            for name in ("engine_modes", "interval_weights")
        )
    )


def served_model(spark: SparkSession, data_dir: str) -> TreeModel:
    """Load the model served by the main registry."""
    return load_served_model(
        *(
            load_table(spark, data_dir, name)
            for name in ("model_registry", "model_trees")
        )
    )


def open_store(spark: SparkSession, data_dir: str) -> BarStore:
    """Create a writable bar store in a scratch directory, initialized with the minute bar history."""
    return BarStore(spark, scratch_folder(spark, "store")).load_history(
        load_table(spark, data_dir, "minute_bars")
    )
