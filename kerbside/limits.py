"""Size thresholds that select execution strategies or cap memory use. They never affect results.

Each is a Spark config, so it can be passed to ``spark-submit --conf`` or set on the session.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    setting: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum uncompressed bytes that a single join may broadcast.
BROADCAST_BYTES = Limit("spark.kerbside.broadcastBytes", 64 * 1024**2)

# Maximum number of rows from one group that a single task sorts.
ROWS_PER_TASK = Limit("spark.kerbside.rowsPerTask", 1_000_000)

# Maximum number of groups whose centers are held in memory at once during a per-group fit.
GROUPS_PER_FIT = Limit("spark.kerbside.groupsPerFit", 5_000)

# Maximum number of model table rows (centers or tree nodes) loaded and sent to executors.
MODEL_ROWS = Limit("spark.kerbside.modelRows", 10_000_000)
