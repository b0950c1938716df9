"""Global ranks without gathering a table into one task.

``row_number`` over an unpartitioned window moves every row to a single
task. Instead rows are range-partitioned on the order key, numbered inside
each partition, and each partition's count is turned into an offset. The
numbered table is checkpointed first, so the range boundaries (chosen from a
sample) cannot change between the pass that counts and the pass that reads.
The offsets table has one row per partition, a size bounded by the partition
count, so broadcasting it is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framepress.session import ensure_checkpoint_dir


def global_row_number(df: DataFrame, order_cols: list[str], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... in ascending ``order_cols`` order (which must be unique)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    numbered = (
        ranged.withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
        .drop("_mid")
        .checkpoint(eager=True)
    )
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna({"_off": 0})
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_off") + F.col("_local") + 1)
        .drop("_pid", "_local", "_off")
    )
