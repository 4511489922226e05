"""Dense, increasing surrogate keys without a single-task sort.

``row_number()`` over an unpartitioned window moves every row to one task.
Instead the rows are range-partitioned and sorted by the key order (Spark
samples the keys to balance the ranges), each row records its partition and
its place in it (``monotonically_increasing_id``), and the tagged rows are
written once to the shared checkpoint folder, which fixes the tags. A
per-partition count, one row per partition and hence bounded by the
partition count, gives each partition its offset, and a broadcast join adds
it back.

The order must be total (end with a unique column) for the ids to be
reproducible; ties are otherwise broken arbitrarily.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.session import new_work_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def assign_ids(df: DataFrame, order_by: list, start: int = 0, id_col: str = "new_id") -> DataFrame:
    """Add ``id_col`` = ``start`` + the row's 1-based place in ``order_by`` order."""
    return ids_of_places(with_place(df.orderBy(*order_by)), start, id_col)


def with_place(df: DataFrame) -> DataFrame:
    """Mark each row with its partition and its place there, for :func:`ids_of_places`."""
    return df.withColumn("_row_tag", F.monotonically_increasing_id())


def ids_of_places(df: DataFrame, start: int = 0, id_col: str = "new_id") -> DataFrame:
    """Add ``id_col`` = ``start`` + the row's 1-based place among all rows, as :func:`with_place` marked them."""
    spark = df.sparkSession
    staged = new_work_dir(spark, "keys")
    # The marked rows are written once, tag included, to the shared folder;
    # the tag is a stored value from then on, so retries and re-reads cannot
    # change it, and the lineage to the sort is cut.
    df.write.parquet(staged)
    tagged = spark.read.parquet(staged)
    part = F.shiftright(F.col("_row_tag"), _ROW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    place = F.col("_row_tag") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.lit(start) + F.col("_offset") + place + 1).cast("long"))
        .drop("_part", "_offset", "_row_tag")
    )


def next_id(df: DataFrame, column: str) -> int:
    """The largest value of ``column`` in ``df``, or 0 when it is empty."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def ordered(columns: list[str]) -> list[Column]:
    """Ascending sort expressions with NULLs first, for :func:`assign_ids`."""
    return [F.col(c).asc_nulls_first() for c in columns]
