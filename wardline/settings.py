"""Size thresholds at which operators switch execution strategy. Each is a Spark configuration property."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """A positive integer setting, read from the session configuration on every access."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# Maximum number of rows from one stay or group assigned to a single task.
GROUP_ROWS = IntSetting("spark.wardline.groupRows", 65_536)

# Maximum average number of hourly rows sorted per task, including replicated rows.
SORTED_ROWS = IntSetting("spark.wardline.sortedRows", 400_000)

# Maximum number of stays to broadcast so that rows of all other stays are filtered out before the shuffle.
MAX_BROADCAST_STAYS = IntSetting("spark.wardline.broadcastStays", 1_000_000)

# Chunk size, in time steps, for feeding a long stay's sequence to a network.
CHUNK_STEPS = IntSetting("spark.wardline.chunkSteps", 2_048)

# Maximum number of parallel passes over a long stay's chunks before falling back to a single task.
MAX_BOUNDARY_PASSES = IntSetting("spark.wardline.seamPasses", 8)

# Maximum number of values, across all groups, for computing exact medians or quartiles in a task's memory.
COUNTED_VALUES = IntSetting("spark.wardline.countedValues", 10_000_000)

# Maximum number of donor values (rows times features, 8 bytes each) that a neighbour search broadcasts.
MAX_BROADCAST_VALUES = IntSetting("spark.wardline.broadcastValues", 8_000_000)

# Number of donors per task when MAX_BROADCAST_VALUES is exceeded.
SEARCH_BLOCK_ROWS = IntSetting("spark.wardline.searchBlockRows", 32_768)

# Maximum number of values (rows times features, 1 byte each) for fitting boosted trees in a single task.
BOOSTED_VALUES = IntSetting("spark.wardline.boostedValues", 4_000_000)

# Maximum number of values that training collects to the driver without summing them on the executors first.
MAX_COLLECT_VALUES = IntSetting("spark.wardline.collectValues", 8_000_000)

# Maximum number of rows per file in a stored history. A batch reads only the files that contain its patients.
HISTORY_FILE_ROWS = IntSetting("spark.wardline.historyFileRows", 1_000_000)

# Maximum age of a file in the hourly feed, relative to the newest file. A stream tracks the names of all
# files within this age, so lower it for a feed with millions of files.
MAX_FILE_AGE_DAYS = IntSetting("spark.wardline.fileAgeDays", 36_500)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for stages whose cost Spark would underestimate from their data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(
    spark: SparkSession, n_rows: int, min_task_rows: int, max_task_rows: int
) -> int:
    """Return a task count of at least two: one per core, adjusted to avoid undersized or oversized tasks."""
    return max(
        2,
        min(spark.sparkContext.defaultParallelism, n_rows // min_task_rows),
        math.ceil(n_rows / max_task_rows),
    )
