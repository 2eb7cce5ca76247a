"""JSON record sink: a header row with its detail rows nested as an array of structs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nest_records(header: DataFrame, detail: DataFrame, key: list[str],
                 row_cols: list[str], order_by: list[str], rows_name: str = "rows") -> DataFrame:
    """Attach to each header row the array of its detail rows, sorted by ``order_by``.

    The detail is grouped on ``key`` in a distributed aggregate; the array of one header is
    only as large as that header's own detail.
    """
    sort_struct = F.struct(*[F.col(c) for c in order_by],
                           *[F.col(c).alias("_v_" + c) for c in row_cols])
    grouped = detail.groupBy(*key).agg(F.array_sort(F.collect_list(sort_struct)).alias("_sorted"))
    rows = F.transform(
        F.col("_sorted"),
        lambda s: F.struct(*[s["_v_" + c].alias(c) for c in row_cols]),
    )
    nested = grouped.select(*key, rows.alias(rows_name))
    empty = F.array().cast(nested.schema[rows_name].dataType)
    return (header.join(nested, key, "left")
            .withColumn(rows_name, F.coalesce(F.col(rows_name), empty)))


def write_json_records(df: DataFrame, path: str) -> str:
    """Write newline-delimited JSON, one record per line; dates as ``yyyy-mm-dd``."""
    df.write.mode("overwrite").option("dateFormat", "yyyy-MM-dd").json(path)
    return path
