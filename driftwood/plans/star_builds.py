"""Rebuild the listening star while earlier builds stay readable.

Every build writes tables of its own. One property then names the build that is current, so all five
tables are switched by a single change of the catalog and no reader sees a mixture. A build that
fails leaves the current one in place.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators.tables import create_namespace, qualified, table_property, write_plain
from driftwood.plans.listening import STAR_TABLES, artists_dim, songplays_fact, songs_dim, time_dim, users_dim

#: The table whose property names the current build.
POINTER = "star_build"
CURRENT = "driftwood.current_build"


def _drop(spark: SparkSession, database: str, build: str) -> None:
    for table in STAR_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS {qualified(database, f'{table}_{build}')}")


def build_star(catalog: DataFrame, events: DataFrame, database: str) -> str:
    """Write songs, artists, users, time and songplays as a new build and make it current; returns its name."""
    spark, build = catalog.sparkSession, uuid.uuid4().hex[:12]
    create_namespace(spark, database)

    def written(rows: DataFrame, table: str) -> DataFrame:
        return spark.table(write_plain(rows, database, f"{table}_{build}"))

    try:
        songs, artists = written(songs_dim(catalog), "songs"), written(artists_dim(catalog), "artists")
        written(users_dim(events), "users")
        written(time_dim(events), "time")
        written(songplays_fact(events, songs, artists), "songplays")
    except BaseException:
        _drop(spark, database, build)
        raise
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(database, POINTER)} (build STRING) USING parquet")
    spark.sql(f"ALTER TABLE {qualified(database, POINTER)} SET TBLPROPERTIES ('{CURRENT}' = '{build}')")
    return build


def current_build(spark: SparkSession, database: str) -> str | None:
    """The name of the build that readers get, or none before the first one."""
    if not spark.catalog.tableExists(f"{database}.{POINTER}"):
        return None
    return table_property(spark, qualified(database, POINTER), CURRENT)


def open_star(spark: SparkSession, database: str, build: str | None = None) -> dict[str, DataFrame]:
    """The five tables by name, all of one build: the current one unless another is given."""
    build = build or current_build(spark, database)
    if build is None:
        raise ValueError(f"{database} has no finished build")
    return {table: spark.table(qualified(database, f"{table}_{build}")) for table in STAR_TABLES}


def remove_build(spark: SparkSession, database: str, build: str) -> None:
    """Take an earlier build out of the catalog. Its files stay until the storage's own retention deletes them."""
    if build == current_build(spark, database):
        raise ValueError(f"{build} is the current build")
    _drop(spark, database, build)


def build_report(spark: SparkSession, database: str, builds: list[str]) -> DataFrame:
    """Rows of every table of the given builds, numbered from 1, and which build is current."""
    current = current_build(spark, database)
    return reduce(DataFrame.unionAll, [
        rows.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(number).alias("build"), F.lit(table).alias("table_name"), F.lit(build == current).alias("is_current"), "row_count")
        for number, build in enumerate(builds, 1) for table, rows in open_star(spark, database, build).items()])
