"""Warehouse tables stored as Parquet below one root folder.

A table ``name`` lives at ``<root>/<name>.parquet`` (a file or a folder of
part files). Reads always pass the explicit schema, so the scan prunes to the
columns a job selects and pushes its filters into the Parquet reader.

Dimensions and the summary change as a whole: a job writes the new content to a
folder of its own below ``<root>/<name>.versions`` and then adds one row to the
table's list of versions. From then on readers get the new content; a job that
fails before that leaves the table as it was. One job at a time may store a table.

A new version of the summary may hold its latest hours only. Rows of those hours in earlier
versions then no longer count, so an hourly refresh writes a few hours, not all of history.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sightline.functions.timefns import ts_lit
from sightline.schemas import CLASS_DIM, DETECTION_FACTS, SOURCE_DIM, SUMMARY, TABLE_SCHEMAS, TIME_DIM
from sightline.session import configure

# The warehouse's own tables, created empty by create_star_schema.
STAR_SCHEMA = {
    "class_dim": CLASS_DIM,
    "time_dim": TIME_DIM,
    "source_dim": SOURCE_DIM,
    "detection_facts": DETECTION_FACTS,
    "summary_history": SUMMARY,
}

# Tables that jobs replace as a whole.
STORED = {"class_dim", "source_dim", "summary_history", "summary_progress", "quarantined_facts"}
LAYERS = 24  # versions with single hours after which the next one is whole again
_VERSIONS = "version long, folder string, since long"


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _versions(spark: SparkSession, root: str, name: str) -> list[Row]:
    """The stored versions that make up the table, newest first: the last whole one and those after it."""
    try:
        versions = spark.read.schema(_VERSIONS).parquet(f"{root.rstrip('/')}/{name}.versions/list")
        rows = versions.orderBy(F.desc("version")).limit(LAYERS + 1).collect()
    except AnalysisException:
        return []
    whole = next((i for i, row in enumerate(rows) if row["since"] is None), len(rows))
    return rows[: whole + 1]


def store_table(df: DataFrame, root: str, name: str, since: int | None = None) -> DataFrame:
    """Make ``df`` the content of table ``name`` below ``root``, as one unit, and return the table as stored.

    With ``since`` (microseconds since the epoch), ``df`` replaces only rows whose ``hour_bucket`` is not before it.
    """
    if name not in STORED:
        raise ValueError(f"table {name} is not replaced as a whole")
    spark = df.sparkSession
    earlier = _versions(spark, root, name)
    if since is not None and len(earlier) >= LAYERS:
        df = read_table(spark, root, name).where(F.col("hour_bucket") < ts_lit(since)).unionByName(df)
        since = None
    folder = f"data-{uuid.uuid4().hex}"
    versions = f"{root.rstrip('/')}/{name}.versions"
    df.write.parquet(f"{versions}/{folder}")
    row = spark.createDataFrame([(earlier[0]["version"] + 1 if earlier else 1, folder, since)], _VERSIONS)
    row.coalesce(1).write.mode("append").parquet(f"{versions}/list")
    return read_table(spark, root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one warehouse table with its declared schema, in its newest stored version."""
    configure(spark)
    parts, until = [], None
    for version in _versions(spark, root, name) if name in STORED else []:
        # keeps the types that it was stored with
        part = spark.read.parquet(f"{root.rstrip('/')}/{name}.versions/{version['folder']}")
        parts.append(part if until is None else part.where(F.col("hour_bucket") < ts_lit(until)))
        if version["since"] is None:
            break
        until = version["since"] if until is None else min(until, version["since"])
    else:
        schema = TABLE_SCHEMAS.get(name)
        reader = spark.read if schema is None else spark.read.schema(schema)
        part = reader.parquet(table_path(root, name))
        parts.append(part if until is None else part.where(F.col("hour_bucket") < ts_lit(until)))
    return reduce(DataFrame.unionByName, parts)


def bounded_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows.

    Dimension tables are small, but nothing forces them to stay small, so the
    size is counted first (a cheap job on a small table). Beyond the bound the
    DataFrame is returned unhinted and Spark plans a shuffle join instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def create_star_schema(spark: SparkSession, root: str) -> list[str]:
    """Create each warehouse table below ``root`` that does not exist yet.

    A table is created as an empty Parquet table with its declared schema;
    existing tables are left alone. Returns the names created.
    """
    configure(spark)
    created = []
    for name, schema in STAR_SCHEMA.items():
        path = table_path(root, name)
        try:
            spark.read.parquet(path)
            continue
        except AnalysisException:
            pass
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
        created.append(name)
    return created


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict,
    partition_column: str | None = "detection_id",
    partitions: int = 64,
) -> DataFrame:
    """Read a warehouse table from a database, in parallel ranges of ``partition_column``.

    The column's bounds come from one ``min``/``max`` query; each of the
    ``partitions`` tasks then reads one range, so no single connection reads
    the whole table.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if not partition_column:
        return reader.load()
    bounds = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f"SELECT min({partition_column}) AS lo, max({partition_column}) AS hi FROM {name}")
        .options(**properties)
        .load()
        .first()
    )
    if bounds is None or bounds["lo"] is None:
        return reader.load()
    return (
        reader.option("partitionColumn", partition_column)
        .option("lowerBound", int(bounds["lo"]))
        .option("upperBound", int(bounds["hi"]) + 1)
        .option("numPartitions", partitions)
        .load()
    )


def append_jdbc(df: DataFrame, url: str, name: str, properties: dict, writers: int = 16) -> None:
    """Append rows to a database table from at most ``writers`` parallel connections.

    Delivery is at least once: a retried task may insert its rows again, so
    use the Parquet fact table where replays must not add copies.
    """
    writer = df.coalesce(writers).write.format("jdbc").mode("append").option("url", url).option("dbtable", name)
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.save()
