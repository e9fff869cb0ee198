"""Size estimates available without running a job. They affect only the execution strategy, never the result."""

from pyspark.sql import DataFrame, SparkSession

MEGABYTE = 1 << 20


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes, which is negative if auto-broadcast is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is accurate for files and literals but overestimates joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's source relations."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).computeStats().sizeInBytes()))
        for index in range(leaves.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast join threshold."""
    return estimated_bytes(df) <= broadcast_limit(df.sparkSession)
