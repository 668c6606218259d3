"""Streaming signal hysteresis. The only state is the last signal per mode, symbol and interval."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barloom.operators.pieces import BUCKET_COLUMN, with_range_buckets
from barloom.operators.selection import last_per_key
from barloom.operators.signals import SIGNAL_SERIES, classify_scores, apply_hysteresis
from barloom.scratch import temporary_tables
from barloom.session import run_concurrently
from barloom.sources.batch_table import BatchTable
from barloom.sources.settings import Rule
from barloom.streaming.jobs import MicroBatchJob
from barloom.streaming.state import State, union_with_state, build_symbol_filter

SERIES_FIELDS = "mode_name string, symbol string, bar_interval string"

_SEED_PARTITION_ID = -(2**63)


def last_signal_state(spark: SparkSession, folder: str) -> State:
    return State(
        spark,
        f"{folder}/last_signals",
        f"{SERIES_FIELDS}, signal string",
        ["mode_name", "bar_interval"],
    )


def resume_hysteresis(
    previous_signals: DataFrame, classified_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Run ``apply_hysteresis`` on bucketed, classified rows, seeding each series with its previous signal."""
    seed_df = previous_signals.withColumnRenamed("signal", "raw_signal").withColumn(
        BUCKET_COLUMN, lit(_SEED_PARTITION_ID)
    )
    return apply_hysteresis(union_with_state(seed_df, classified_df), order_by)


def last_signals(hysteresis_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the last signal per series from the output of ``resume_hysteresis``, to be saved as state."""
    return last_per_key(
        hysteresis_df.select(*SIGNAL_SERIES, "signal", BUCKET_COLUMN, *order_by),
        SIGNAL_SERIES,
        [BUCKET_COLUMN, *order_by],
    )


class ScoreHysteresis(MicroBatchJob):
    """Classifies scores and applies hysteresis in write order. Late scores are evaluated on arrival."""

    def __init__(self, spark: SparkSession, folder: str, rules: Sequence[Rule]):
        super().__init__(spark, folder)
        self.rules = rules
        self.previous = last_signal_state(spark, folder)
        result_fields = (
            "ts timestamp, prob double, raw_signal string, signal string, held boolean"
        )
        self.signals = BatchTable(
            spark,
            f"{folder}/signals",
            f"score_id bigint, {SERIES_FIELDS}, {result_fields}",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        classified_df = classify_scores(
            with_range_buckets(batch_df, ["symbol", "bar_interval", "score_id"]),
            self.rules,
        )
        previous_signals = build_symbol_filter(batch_df)(self.previous.read(batch_id))
        with temporary_tables(self.spark) as materialize:
            hysteresis_df = materialize(
                resume_hysteresis(previous_signals, classified_df, ["score_id"])
            )
            run_concurrently(
                self.spark,
                lambda: self.signals.write(hysteresis_df.where("is_new"), batch_id),
                lambda: self.previous.save(
                    previous_signals,
                    last_signals(hysteresis_df, ["score_id"]),
                    batch_id,
                ),
            )

    def result(self) -> DataFrame:
        return self.signals.read()
