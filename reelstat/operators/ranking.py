"""Exact global positions without sending a table through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.session import ensure_checkpoint_dir


def global_positions(df: DataFrame, order: Sequence[str], partitions: int | None = None,
                     name: str = "position") -> DataFrame:
    """Add the 1-based position of every row in the total order ``order`` (which must be unique).

    The rows are range-partitioned on ``order`` (so a popular value is split by the later
    sort keys), written to the checkpoint folder to pin the partition contents, numbered
    within each partition, and shifted by the row count of the partitions before them.
    Only one count per partition passes through a single task.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_part").orderBy(*order)
    numbered = ranged.withColumn("_local", F.row_number().over(local))
    return numbered.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + F.col("_local")).alias(name)
    )
