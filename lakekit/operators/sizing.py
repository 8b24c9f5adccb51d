"""Size-based broadcast and repartitioning decisions. These use optimizer estimates and trigger no Spark job."""

import math

from pyspark.sql import DataFrame

MIN_TASK_BYTES = 512 * 1024
ROW_GROUP_BYTES = 128 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Whether the frame is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small scan ahead of work that costs much more per row than reading it.

    A Parquet row group is read by one task, so an input with fewer row groups than the cluster has cores would
    leave cores idle. Such inputs are repartitioned; larger ones are not shuffled.
    """
    size_bytes = estimate_size_bytes(df)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if MIN_TASK_BYTES < size_bytes < n_cores * ROW_GROUP_BYTES:
        return df.repartition(min(n_cores, math.ceil(size_bytes / MIN_TASK_BYTES)))
    return df
