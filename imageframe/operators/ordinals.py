"""Numbering rows in a total order without a single-partition window.

The keys are range-partitioned and sorted within each partition; each row's position inside its
partition comes from ``monotonically_increasing_id`` and each partition's offset from a table of
per-partition counts (one row per partition, so small by construction). The numbered keys are
written to the checkpoint folder first, which fixes the partitioning that the offsets refer to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from imageframe.session import scratch_path

_ID_SHIFT = 1 << 33


def number_rows(
    df: DataFrame,
    order_by: list[str],
    name: str = "ordinal",
    partitions: int | None = None,
) -> DataFrame:
    """``df``'s ``order_by`` columns plus ``name`` = 0-based position in ascending key order.

    Keys should be unique; equal keys get distinct, arbitrary-but-stable positions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    ranged = df.select(*order_by).repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order_by])
    ranged = ranged.sortWithinPartitions(*order_by)
    tagged = ranged.select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    )
    path = scratch_path(spark, "ordinals")
    tagged.write.parquet(path)
    tagged = spark.read.parquet(path)
    counts = tagged.groupBy("_pid").count()
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_off"))
    return tagged.join(F.broadcast(offsets), "_pid").select(
        *order_by,
        (F.col("_off") + F.col("_mid") - F.col("_pid").cast("long") * F.lit(_ID_SHIFT)).alias(name),
    )


def number_within(
    df: DataFrame,
    group_by: list[str],
    order_by: list[str],
    name: str = "ordinal",
) -> DataFrame:
    """Position of each row within its group, 0-based in ascending ``order_by`` order.

    Built from one global numbering over (group, order) minus each group's first number; groups
    of any size stay spread over many partitions.
    """
    numbered = number_rows(df, group_by + order_by, "_g")
    first = numbered.groupBy(*group_by).agg(F.min("_g").alias("_first"))
    return numbered.join(first, group_by).select(
        *group_by, *order_by, (F.col("_g") - F.col("_first")).alias(name)
    )
