"""Physical layouts of the sales star and their effect on the star queries.

* plain: five catalog tables with no placement or order;
* distributed: ``lineorder`` and ``part`` bucketed on the part key into the same number
  of buckets, so their join is a sort-merge join without an exchange on either side;
* replicated: ``customer``, ``supplier`` and ``dwdate`` marked for broadcast; a reader
  broadcasts a marked table only if its recorded size is under the limit;
* sorted: dimensions sorted on their keys and the fact on ``lo_orderdate``, with files
  covering disjoint ranges, so a date range skips files and row groups.

The tuned layout combines the last three. The comparison runs the four star queries
on both layouts with no caching, to completion, and reports rows and seconds.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.numeric import percent_improvement
from driftwood.operators.tables import (create_namespace, is_replicated, qualified, write_distributed, write_plain,
                                        write_replicated, write_sorted)
from driftwood.operators.validate import ColumnSpec, TableSpec
from driftwood.plans.sales import SOURCE_TABLES, STAR_QUERIES, Star, colocated_join, read_star
from driftwood.session import use_utc

PLAIN_DB = "ssb_plain"
TUNED_DB = "ssb_tuned"
SORTED_DB = "ssb_sorted"

SORT_COLUMNS = {"customer": "c_custkey", "supplier": "s_suppkey", "part": "p_partkey", "dwdate": "d_datekey",
                "lineorder": "lo_orderdate"}
DISTRIBUTION_KEYS = {"lineorder": "lo_partkey", "part": "p_partkey"}
REPLICATED = ("customer", "supplier", "dwdate")

#: Largest recorded table size, in compressed bytes, that a reader will replicate to every
#: task; in memory a table takes several times that.
REPLICATE_LIMIT_BYTES = 32 * 1024 * 1024


def _s(name: str, n: int) -> ColumnSpec:
    return ColumnSpec(name, "string", max_length=n)


#: The five star tables in file order, every column NOT NULL, strings within their lengths.
SSB_SPECS = (
    TableSpec("customer", (ColumnSpec("c_custkey", "bigint"), _s("c_name", 25), _s("c_address", 25),
                           _s("c_city", 10), _s("c_nation", 15), _s("c_region", 12), _s("c_phone", 15),
                           _s("c_mktsegment", 10))),
    TableSpec("dwdate", (ColumnSpec("d_datekey", "int"), _s("d_date", 19), _s("d_dayofweek", 10), _s("d_month", 10),
                         ColumnSpec("d_year", "int"), ColumnSpec("d_yearmonthnum", "int"), _s("d_yearmonth", 8),
                         ColumnSpec("d_daynuminweek", "int"), ColumnSpec("d_daynuminmonth", "int"),
                         ColumnSpec("d_daynuminyear", "int"), ColumnSpec("d_monthnuminyear", "int"),
                         ColumnSpec("d_weeknuminyear", "int"), _s("d_sellingseason", 13),
                         _s("d_lastdayinweekfl", 1), _s("d_lastdayinmonthfl", 1), _s("d_holidayfl", 1),
                         _s("d_weekdayfl", 1))),
    TableSpec("lineorder", (ColumnSpec("lo_orderkey", "bigint"), ColumnSpec("lo_linenumber", "int"),
                            ColumnSpec("lo_custkey", "bigint"), ColumnSpec("lo_partkey", "bigint"),
                            ColumnSpec("lo_suppkey", "bigint"), ColumnSpec("lo_orderdate", "int"),
                            _s("lo_orderpriority", 15), _s("lo_shippriority", 1), ColumnSpec("lo_quantity", "int"),
                            ColumnSpec("lo_extendedprice", "int"), ColumnSpec("lo_ordertotalprice", "int"),
                            ColumnSpec("lo_discount", "int"), ColumnSpec("lo_revenue", "int"),
                            ColumnSpec("lo_supplycost", "int"), ColumnSpec("lo_tax", "int"),
                            ColumnSpec("lo_commitdate", "int"), _s("lo_shipmode", 10))),
    TableSpec("part", (ColumnSpec("p_partkey", "bigint"), _s("p_name", 22), _s("p_mfgr", 6), _s("p_category", 7),
                       _s("p_brand1", 9), _s("p_color", 11), _s("p_type", 25), ColumnSpec("p_size", "int"),
                       _s("p_container", 10))),
    TableSpec("supplier", (ColumnSpec("s_suppkey", "bigint"), _s("s_name", 25), _s("s_address", 25),
                           _s("s_city", 10), _s("s_nation", 15), _s("s_region", 12), _s("s_phone", 15))),
)


#: Stored bytes per bucket the default bucket count aims at.
BUCKET_TARGET_BYTES = 256 * 1024 * 1024


def bucket_count(df: DataFrame, target_bytes: int = BUCKET_TARGET_BYTES) -> int:
    """Buckets for a table: its input bytes over ``target_bytes``, and at least one per core.

    Input sizes come from a file listing; file contents are not read.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if not files:
        return cores
    total = spark.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0] or 0
    return max(cores, -(-int(total) // target_bytes))


def write_plain_layout(star: Star, database: str = PLAIN_DB) -> DataFrame:
    """Store the five tables with no hints; ``(table_name, rows)``."""
    spark = star["lineorder"].sparkSession
    create_namespace(spark, database)
    for name in sorted(SOURCE_TABLES):
        write_plain(star[name], database, name)
    return _counts(spark, database, sorted(SOURCE_TABLES))


def write_distributed_layout(star: Star, database: str = TUNED_DB, buckets: int | None = None) -> DataFrame:
    """Bucket ``lineorder`` and ``part`` on the part key; ``(table_name, rows, buckets)``."""
    spark = star["lineorder"].sparkSession
    n = buckets or bucket_count(star["lineorder"])
    create_namespace(spark, database)
    write_distributed(star["lineorder"], database, "lineorder", "lo_partkey", n, sort_key="lo_orderdate")
    write_distributed(star["part"], database, "part", "p_partkey", n, sort_key="p_partkey")
    return _counts(spark, database, ["lineorder", "part"]).withColumn("buckets", F.lit(n))


def write_replicated_dimensions(star: Star, database: str = TUNED_DB) -> DataFrame:
    """Store the small dimensions sorted on their keys and marked for replication; ``(table_name, rows)``."""
    spark = star["dwdate"].sparkSession
    create_namespace(spark, database)
    for name in REPLICATED:
        write_replicated(star[name], database, name, sort_key=SORT_COLUMNS[name])
    return _counts(spark, database, list(REPLICATED))


def write_sorted_layout(star: Star, database: str = SORTED_DB) -> DataFrame:
    """Store every table range-partitioned and sorted on its sort column; ``(table_name, rows, sort_column)``."""
    spark = star["lineorder"].sparkSession
    create_namespace(spark, database)
    names = sorted(SOURCE_TABLES)
    for name in names:
        write_sorted(star[name], database, name, SORT_COLUMNS[name], files=bucket_count(star[name]))
    sort_col = F.create_map(*[F.lit(x) for kv in SORT_COLUMNS.items() for x in kv])[F.col("table_name")]
    return _counts(spark, database, names).withColumn("sort_column", sort_col)


class _CatalogTables(Mapping):
    """Catalog tables of one database, opened on first use."""

    def __init__(self, spark: SparkSession, database: str):
        self._spark, self._db, self._open = spark, database, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._open:
            self._open[name] = self._spark.table(qualified(self._db, name))
        return self._open[name]

    def __iter__(self):
        return iter(SOURCE_TABLES)

    def __len__(self) -> int:
        return len(SOURCE_TABLES)


def read_catalog_star(spark: SparkSession, database: str, limit_bytes: int = REPLICATE_LIMIT_BYTES) -> Star:
    """The star from catalog tables; dimensions marked for replication and small enough are broadcast."""
    marked = {name for name in REPLICATED if spark.catalog.tableExists(f"{database}.{name}")
              and is_replicated(spark, qualified(database, name), limit_bytes)}
    return Star(_CatalogTables(spark, database), frozenset(marked | {"dwdate"}))


def write_tuned_layout(star: Star, database: str = TUNED_DB, buckets: int | None = None) -> None:
    write_distributed_layout(star, database, buckets)
    write_replicated_dimensions(star, database)


def compare_timings(plain: DataFrame, tuned: DataFrame, key: str) -> DataFrame:
    """Left-join two ``(key, rows, seconds)`` measurement tables and add the percent improvement."""
    left = plain.select(key, F.col("rows").alias("plain_rows"), F.col("seconds").alias("plain_seconds"))
    right = tuned.select(key, F.col("rows").alias("tuned_rows"), F.col("seconds").alias("tuned_seconds"))
    joined = left.join(right, key, "left")
    return joined.select(key, "plain_rows", "tuned_rows", "plain_seconds", "tuned_seconds",
                         percent_improvement("plain_seconds", "tuned_seconds").alias("improvement_pct"))


def time_queries(star: Star, colocated: bool = False) -> list[tuple[str, int, float]]:
    """Run each star query once to the ``noop`` sink: ``(query_name, rows, seconds)``."""
    out = []
    for name, query in STAR_QUERIES.items():
        kwargs = {"colocated": True} if (colocated and name == "ssb_daily_discount_revenue") else {}
        t0 = time.perf_counter()
        rows = _run_and_count(query(star, **kwargs))
        out.append((name, rows, time.perf_counter() - t0))
    return out


def compare_layouts(plain: Star, tuned: Star) -> DataFrame:
    """Run each star query once per layout; report rows, seconds and improvement."""
    spark = plain["lineorder"].sparkSession
    schema = "query_name string, rows bigint, seconds double"
    plain_times = spark.createDataFrame(time_queries(plain), schema)
    tuned_times = spark.createDataFrame(time_queries(tuned, colocated=True), schema)
    return compare_timings(plain_times, tuned_times, "query_name")


def _run_and_count(df: DataFrame) -> int:
    """Run ``df`` to completion, discarding rows, and return how many there were."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    return int(seen.get["rows"])


def _counts(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    frames = [spark.table(qualified(database, n)).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(n).alias("table_name"), "rows") for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def ssb_plain_layout(spark: SparkSession, root: str) -> DataFrame:
    return write_plain_layout(read_star(use_utc(spark), root))


def ssb_distributed_layout(spark: SparkSession, root: str) -> DataFrame:
    return write_distributed_layout(read_star(use_utc(spark), root))


def ssb_replicated_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return write_replicated_dimensions(read_star(use_utc(spark), root))


def ssb_sorted_layout(spark: SparkSession, root: str) -> DataFrame:
    return write_sorted_layout(read_star(use_utc(spark), root))


def ssb_colocated_join(spark: SparkSession, root: str) -> DataFrame:
    """Fact joined to part on the bucketing key of both stored tables."""
    write_distributed_layout(read_star(use_utc(spark), root))
    return colocated_join(read_catalog_star(spark, TUNED_DB))


def ssb_layout_comparison(spark: SparkSession, root: str) -> DataFrame:
    star = read_star(use_utc(spark), root)
    write_plain_layout(star)
    write_tuned_layout(star)
    plain = read_catalog_star(spark, PLAIN_DB, limit_bytes=-1)
    plain = Star(plain.tables, frozenset({"dwdate"}))
    return compare_layouts(plain, read_catalog_star(spark, TUNED_DB))


PLAIN_LAYOUT_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, COUNT(*) AS rows FROM {src}" for n, src in sorted(SOURCE_TABLES.items()))

REPLICATED_DIMENSIONS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, COUNT(*) AS rows FROM {SOURCE_TABLES[n]}" for n in REPLICATED)

SORTED_LAYOUT_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, COUNT(*) AS rows, '{SORT_COLUMNS[n]}' AS sort_column FROM {src}"
    for n, src in sorted(SOURCE_TABLES.items()))
