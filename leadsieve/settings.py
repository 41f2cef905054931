"""Size thresholds that select between execution strategies. They affect how a job runs, never its results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer option read from the Spark session config."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum uncompressed size of a lookup table to broadcast.
BROADCAST_BYTES = Setting("spark.leadsieve.broadcastBytes", 64 * 1024 * 1024)

# Maximum rows to sort in a single task; larger tables are partitioned first.
SINGLE_SORT_ROWS = Setting("spark.leadsieve.singleSortRows", 65_536)

# The equivalent limit for distinct-value tables, which have only a few numeric columns.
SINGLE_SORT_VALUES = Setting("spark.leadsieve.singleSortValues", 500_000)

# Maximum size of a multiline CSV file to read in a single task.
WHOLE_FILE_BYTES = Setting("spark.leadsieve.wholeFileBytes", 32 * 1024 * 1024)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
WINDOW_GROUP_LIMIT_THRESHOLD = Setting(
    "spark.sql.optimizer.windowGroupLimitThreshold", 1000
)
