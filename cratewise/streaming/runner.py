"""Running a file stream to completion while folding batches into a versioned table."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.plans import storage


BUCKETS = 64


def stream_table(spark: SparkSession, path: str, schema: str, files_per_batch: int = 100) -> DataFrame:
    """A file stream over a Parquet table (a folder, or one file inside a folder)."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if os.path.isdir(path) or "://" in path:
        return reader.option("recursiveFileLookup", "true").parquet(path)
    folder, name = os.path.split(path)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _state_rows(spark: SparkSession, folder: str, places: DataFrame) -> DataFrame | None:
    """State rows of the given buckets, each read from the batch that last wrote it."""
    epochs = [r.Epoch for r in places.select("Epoch").distinct().collect()]  # at most one per bucket
    if not epochs:
        return None
    rows = os.path.join(folder, "rows")
    return (spark.read.option("basePath", rows).parquet(*(os.path.join(rows, f"Epoch={e}") for e in epochs))
            .join(places, ["Epoch", "Bucket"], "left_semi").drop("Epoch", "Bucket"))


def fold_stream(stream: DataFrame, state_folder: str, checkpoint: str, stage: Callable[[DataFrame, int], DataFrame],
                merge: Callable[[DataFrame], DataFrame], key: list[str], buckets: int = BUCKETS) -> DataFrame | None:
    """Run ``stream`` over all available input, folding each batch into the state table.

    ``stage(batch, epoch)`` turns a batch into state rows and ``merge(rows)`` combines the rows of each
    ``key``. The state lies in buckets by a hash of the key; a batch reads and writes only the buckets
    of its own keys, and a small table says which batch wrote each bucket last. ``buckets`` must stay
    the same for one state table. Returns the final state, or ``None`` if no row ever arrived.
    """
    spark = stream.sparkSession
    places_folder = os.path.join(state_folder, "places")

    def on_batch(batch: DataFrame, epoch: int) -> None:
        previous = storage.version_path(places_folder, epoch)
        if epoch > 0 and not storage.exists(spark, previous):
            raise RuntimeError(f"the checkpoint has seen {epoch} batches, but their state {previous} is missing")
        bucket = F.pmod(F.hash(*key), F.lit(buckets)).alias("Bucket")
        staged = os.path.join(state_folder, "staged", f"Epoch={epoch + 1}")
        stage(batch, epoch).write.mode("overwrite").parquet(staged)
        rows = spark.read.parquet(staged)
        touched = rows.select(bucket).distinct()
        places = touched.withColumn("Epoch", F.lit(epoch + 1))
        if epoch > 0:
            before = spark.read.parquet(previous)
            held = _state_rows(spark, state_folder, before.join(touched, "Bucket", "left_semi"))
            rows = rows if held is None else held.unionByName(rows)
            places = places.unionByName(before.join(touched, "Bucket", "left_anti"))
        (merge(rows).select("*", bucket).repartition("Bucket").write.mode("overwrite").partitionBy("Bucket")
         .parquet(os.path.join(state_folder, "rows", f"Epoch={epoch + 1}")))
        places.coalesce(1).write.mode("overwrite").parquet(storage.version_path(places_folder, epoch + 1))

    query = (stream.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    places = storage.read_current(spark, places_folder)
    return None if places is None else _state_rows(spark, state_folder, places)
