"""Partition sizing for stages whose memory use cannot be predicted from their input size.

Adaptive query execution sizes tasks by their compressed shuffle input. Rows that are exploded or
widened after the shuffle can need 100 times that memory, so such stages are sized by row count.
"""

import math

from pyspark.sql import SparkSession

ROWS_PER_TASK = 1_000_000


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that uses every core and caps tasks at about ``ROWS_PER_TASK`` rows."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))
