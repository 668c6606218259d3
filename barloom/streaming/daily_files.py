"""Monitor the landing directory and ingest each daily file as it arrives."""

from pyspark.sql import DataFrame

from barloom.schemas import BAR_KEY, BAR_SCHEMA
from barloom.scratch import temporary_tables
from barloom.session import run_concurrently
from barloom.sources import flatfiles
from barloom.sources.batch_table import BatchTable
from barloom.sources.landing import (
    LandingFolder,
    warn_about_skipped_files,
    drop_unreadable_file_lines,
)
from barloom.sources.tables import build_date_range_filter
from barloom.streaming.jobs import MicroBatchJob


class DailyFileLoader(MicroBatchJob):
    """Append new watchlist bars from ``landing.arrivals()`` to the minute table, keeping the first version received.

    A file may restate a bar of any age, so a watermark cannot bound the deduplication state. Instead, incoming
    bars are anti-joined against the table itself, filtered to the dates present in the batch.
    """

    def __init__(self, landing: LandingFolder, output_dir: str, watchlist: DataFrame):
        super().__init__(landing.spark, output_dir)
        self.landing, self.watchlist = landing, watchlist
        self.bars = BatchTable(
            self.spark,
            f"{output_dir}/minute_bars",
            f"{BAR_SCHEMA}, file_path string",
            order=["ts"],
        )
        self.rejected = BatchTable(
            self.spark, f"{output_dir}/rejected_lines", flatfiles.REJECT_SCHEMA
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(self.spark) as materialize:
            parsed = materialize(
                flatfiles.drop_unwatched_bars(self.landing.parse(batch), self.watchlist)
            )
            parsed = drop_unreadable_file_lines(parsed)
            existing_bars = self.bars.read().where(
                build_date_range_filter(parsed.where("reason IS NULL"))
            )
            new_bars = flatfiles.deduplicate_bars(parsed).join(
                existing_bars, list(BAR_KEY), "left_anti"
            )
            run_concurrently(
                self.spark,
                lambda: self.bars.write(new_bars, batch_id),
                lambda: warn_about_skipped_files(
                    self.rejected.write(flatfiles.rejected_lines(parsed), batch_id)
                ),
            )

    def result(self) -> DataFrame:
        return self.bars.read()
