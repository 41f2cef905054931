"""Write a job's tables, reports and models to its output directory."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadsieve.runtime import run_concurrently, new_scratch_dir
from leadsieve.sources.csv_files import write_csv
from leadsieve.sources.tables import write_table

log = logging.getLogger(__name__)


class OutputWriter:
    """Writes Parquet tables for downstream jobs and human-readable CSV reports, overwriting outputs of the same name.

    ``folder`` defaults to a new directory under the session's shared scratch directory.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self._spark = spark
        self.folder = folder or new_scratch_dir(spark, "output")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        log.info("Writing table %s", self.path(name))
        return write_table(df, self.path(name))

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a CSV report and return ``df``."""
        log.info("Writing report %s", self.path(name))
        write_csv(df, self.path(name))
        return df

    def reports(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent reports concurrently, and return them by name."""
        actions = (
            partial(self._build_report, name, builder)
            for name, builder in builders.items()
        )
        return dict(zip(builders, run_concurrently(self._spark, actions), strict=True))

    def _build_report(self, name: str, builder: Callable[[], DataFrame]) -> DataFrame:
        return self.report(name, builder())
