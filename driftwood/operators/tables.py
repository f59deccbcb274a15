"""Catalog namespaces and table writes with physical layouts.

Layouts:

* plain: files as the tasks produce them, no placement or order;
* distributed: rows placed in buckets by a key, so two tables bucketed alike on their
  join key join by sort-merge with no exchange;
* sorted: range-partitioned and sorted within files, so Parquet min/max statistics let a
  filter on the sort key skip row groups and files;
* replicated: a table property marks a small dimension for broadcast; the recorded size
  is checked against a limit before a reader broadcasts it.

Every write that replaces rows goes to a new folder, and the catalog is switched to it when all
files are there. A failed write therefore leaves the table as it was, and results that were read
from it earlier stay readable. Replaced folders are never deleted here: only the owner of the storage
knows when nobody reads them any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from driftwood.session import checkpoint_root

REPLICATE_PROPERTY = "driftwood.replicate"
SORT_PROPERTY = "driftwood.sort_column"


def create_namespace(spark: SparkSession, name: str, location: str | None = None,
                     reset: bool = False) -> str:
    """Create a database if absent (dropping it first when ``reset``); returns its name.

    With a lasting catalog (a Hive metastore) tables go to its warehouse and stay. The
    in-memory catalog forgets its tables when the application ends, and a later application
    must not find their folders in its way: there the default location is a folder of this
    application under the shared checkpoint folder. :func:`register_distributed` enters such
    stored tables in another application's catalog.
    """
    if reset:
        spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")
    if not location and spark.conf.get("spark.sql.catalogImplementation") != "hive":
        location = f"{checkpoint_root(spark)}/driftwood/warehouse/{spark.sparkContext.applicationId}/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`" + (f" LOCATION '{location}'" if location else ""))
    return name


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def new_folder(spark: SparkSession, database: str, table: str) -> str:
    """A folder of its own for one write of a table, in the database's location."""
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{table}-{uuid.uuid4().hex[:12]}"


def replace_table(writer: DataFrameWriter, spark: SparkSession, database: str, table: str) -> str:
    """Write all files to a new folder, then give the table's name to them."""
    folder = new_folder(spark, database, table)
    written = qualified(database, folder.rsplit("/", 1)[1].replace("-", "_"))
    writer.format("parquet").option("path", folder).saveAsTable(written)
    spark.sql(f"DROP TABLE IF EXISTS {qualified(database, table)}")
    spark.sql(f"ALTER TABLE {written} RENAME TO {qualified(database, table)}")
    return qualified(database, table)


def snapshot(spark: SparkSession, database: str, table: str) -> DataFrame:
    """The rows of a table as they are stored now, without partition columns; later writes do not change them."""
    stored = spark.table(qualified(database, table))
    parts = {c.name for c in spark.catalog.listColumns(f"{database}.{table}") if c.isPartition}
    rows, files = stored.drop(*parts), stored.inputFiles()
    return spark.read.schema(rows.schema).parquet(*files) if files else rows.limit(0)


def write_plain(df: DataFrame, database: str, table: str) -> str:
    """Store a table with no placement or sort hints."""
    return replace_table(df.write, df.sparkSession, database, table)


def append_table(df: DataFrame, database: str, table: str) -> str:
    """Append rows to a table, creating it on first use; existing rows are never changed."""
    if not df.sparkSession.catalog.tableExists(f"{database}.{table}"):
        return write_plain(df, database, table)
    df.write.mode("append").format("parquet").saveAsTable(qualified(database, table))
    return qualified(database, table)


def write_distributed(df: DataFrame, database: str, table: str, key: str, buckets: int,
                      sort_key: str | None = None) -> str:
    """Store a table bucketed by ``key`` into ``buckets`` files per writer, optionally sorted.

    Rows are first hash-partitioned on the key into as many tasks as buckets, so each
    bucket is written by one task as one file.
    """
    writer = df.repartition(buckets, key).write.bucketBy(buckets, key)
    return replace_table(writer.sortBy(sort_key) if sort_key else writer, df.sparkSession, database, table)


def register_distributed(spark: SparkSession, database: str, table: str, path: str, key: str, buckets: int,
                         sort_key: str | None = None) -> str:
    """Enter a table that :func:`write_distributed` stored under ``path`` in this catalog, with its buckets.

    ``key``, ``buckets`` and ``sort_key`` must be those it was written with. Joins on the key
    then run without an exchange, as in the application that wrote the table.
    """
    name = qualified(database, table)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    order = f" SORTED BY (`{sort_key}`)" if sort_key else ""
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`){order} "
              f"INTO {buckets} BUCKETS LOCATION '{path}'")
    return name


def write_sorted(df: DataFrame, database: str, table: str, key: str, files: int | None = None) -> str:
    """Store a table range-partitioned and sorted on ``key``: files cover disjoint key ranges."""
    spark = df.sparkSession
    n = files or max(1, spark.sparkContext.defaultParallelism)
    name = replace_table(df.repartitionByRange(n, key).sortWithinPartitions(key).write, spark, database, table)
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{SORT_PROPERTY}' = '{key}')")
    return name


def write_replicated(df: DataFrame, database: str, table: str, sort_key: str | None = None) -> str:
    """Store a small dimension and mark it for replication, recording its size in bytes."""
    spark = df.sparkSession
    out = df.coalesce(max(1, spark.sparkContext.defaultParallelism))
    out = out.sortWithinPartitions(sort_key) if sort_key else out
    name = replace_table(out.write, spark, database, table)
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS NOSCAN")
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{REPLICATE_PROPERTY}' = 'true')")
    return name


def table_bytes(spark: SparkSession, name: str) -> int | None:
    """The size in bytes recorded in the catalog for a table, if statistics exist."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Statistics").collect()
    if not rows:
        return None
    text = rows[0]["data_type"].split(" bytes")[0].replace(",", "").strip()
    return int(text) if text.isdigit() else None


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").where(F.col("key") == key).collect()
    return rows[0]["value"] if rows else None


def is_replicated(spark: SparkSession, name: str, limit_bytes: int) -> bool:
    """True when the table is marked for replication and its recorded size is under the limit."""
    if table_property(spark, name, REPLICATE_PROPERTY) != "true":
        return False
    size = table_bytes(spark, name)
    return size is not None and size <= limit_bytes


def overwrite_partitions(df: DataFrame, database: str, table: str, partition: str) -> None:
    """Replace the partitions that ``df`` has rows for; other partitions stay, and the table is made if absent.

    ``partition`` is a column of numbers, dates or plain names, without nulls. ``df`` is read twice.
    """
    spark, name = df.sparkSession, qualified(database, table)
    folder = new_folder(spark, database, table)
    if not spark.catalog.tableExists(f"{database}.{table}"):
        df.write.format("parquet").option("path", folder).partitionBy(partition).saveAsTable(name)
        return
    df.write.partitionBy(partition).parquet(folder)
    places = {f"PARTITION (`{partition}` = '{r[0]}')": f"LOCATION '{folder}/{partition}={r[0]}'"
              for r in df.select(partition).distinct().collect()}
    if places:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS " + " ".join(f"{part} {at}" for part, at in places.items()))
    for part, at in places.items():
        spark.sql(f"ALTER TABLE {name} {part} SET {at}")
