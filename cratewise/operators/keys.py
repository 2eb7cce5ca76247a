"""Surrogate keys and lineage cuts.

Dimension keys are dense integers 1..n. A single global ``row_number`` would pull the whole
dimension into one task, so keys are numbered the distributed way: range-partition the
rows on the order columns, number rows inside each partition, and add the running count of
the partitions before it. Only the per-partition counts (one row per partition) are
combined. The range-partitioned rows are checkpointed first so that the counts and the
numbering see the same partitioning even if a task is recomputed after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``).

    When the session names none, a ``_checkpoints`` folder under the session's warehouse
    folder (``spark.sql.warehouse.dir``, shared storage on a cluster) is used instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_dense_key(df: DataFrame, name: str, order: list[str | Column],
                   partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n following ``order`` (ascending), numbered in parallel."""
    return rank_within(df, name, order, [], partitions)


def rank_within(df: DataFrame, name: str, order: list[str | Column], group: list[str],
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n per ``group`` following ``order`` (a row number), skew-safe.

    Rows are range-partitioned on ``group + order``, so one large group spreads over many
    partitions instead of landing in one task. Each partition numbers its rows per group;
    the counts of the earlier partitions of the same group (a table of at most one row per
    partition and group) give the offset added to each local number.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    sort = [*group, *order]
    ranged = (df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
              .withColumn("_part", F.spark_partition_id()))
    ranged = reliable_checkpoint(ranged)
    counts = ranged.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_cnt"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", *group, F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_part", *group).orderBy(*order)
    keys = ["_part", *group]
    if group:
        joined = ranged.join(offsets, keys)
    else:
        # one offset row per partition: at most ``n`` rows, so broadcasting it is bounded
        joined = ranged.join(F.broadcast(offsets), keys)
    return (joined.withColumn(name, (F.col("_off") + F.row_number().over(within)).cast("bigint"))
            .drop("_part", "_off"))
