"""Reading corpus tables and staging intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.session import configure, new_work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """The table ``name`` below ``root``, only the given columns."""
    configure(spark)
    return spark.read.parquet(f"{root}/{name}.parquet").select(*columns)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation. What was shuffled
    for ``df`` is not needed again either, so its files go at once instead of at a later garbage
    collection, and the local disks hold the shuffles of one step at a time.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def rows_of(rows: DataFrame, ids: DataFrame, column: str, most_words: int = 1_000_000) -> DataFrame:
    """Those of the ``rows``, which are wide, whose integer ``column`` is among the distinct ``ids``.

    Few ids would still send every row through the shuffle of the join. So a map with about eight
    bits for each id goes to all tasks first, and most other rows fall before the shuffle.
    """
    ids = staged(ids, "ids")
    words = ids.count() // 8 + 1
    if words <= most_words:
        hashed = F.xxhash64(column)
        word, bit = F.pmod(hashed, F.lit(words)).alias("_word"), F.shiftrightunsigned(hashed, 58).cast("int").alias("_bit")
        bits = ids.select(word, bit).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
        rows = rows.select("*", word, bit).join(F.broadcast(bits), "_word").where("getbit(_bits, _bit) = 1").drop("_word", "_bit", "_bits")
    return rows.join(ids, column, "left_semi")
