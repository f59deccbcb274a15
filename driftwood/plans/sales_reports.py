"""Reports over the sales star: profit at several levels, parts by revenue, and order lines that star joins would lose."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators.sequence import running_sums
from driftwood.plans.sales import Star, read_star
from driftwood.session import use_utc

#: Each key of the fact with the dimension and column that it refers to.
REFERENCES = {"lo_custkey": ("customer", "c_custkey"), "lo_suppkey": ("supplier", "s_suppkey"),
              "lo_partkey": ("part", "p_partkey"), "lo_orderdate": ("dwdate", "d_datekey")}


def profit_rollup(star: Star) -> DataFrame:
    """Lines, revenue and profit per year, region and nation, per year and region, per year, and in all.

    Null stands for "all". The fact is read and summed once, at the finest level; the higher levels add up
    those few sums.
    """
    fact = star["lineorder"].select("lo_custkey", "lo_orderdate", F.col("lo_revenue").cast("bigint").alias("revenue"),
                                    (F.col("lo_revenue").cast("bigint") - F.col("lo_supplycost")).alias("profit"))
    customers = star["customer"].select("c_custkey", "c_region", "c_nation")
    customers = F.broadcast(customers) if star.replicate("customer") else customers
    dated = fact.join(F.broadcast(star["dwdate"].select("d_datekey", "d_year")), F.col("lo_orderdate") == F.col("d_datekey"))
    finest = dated.join(customers, F.col("lo_custkey") == F.col("c_custkey")).groupBy("d_year", "c_region", "c_nation").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"))
    return finest.rollup("d_year", "c_region", "c_nation").agg(*[F.sum(c).alias(c) for c in ("lines", "revenue", "profit")])


def orphan_report(star: Star) -> DataFrame:
    """Per key of the fact: its lines, and how many lines, keys and how much revenue lack their dimension row.

    The fact is summed per key before the lookup, so a key that many lines share is looked up once.
    """
    def report(column: str, dimension: str, key: str) -> DataFrame:
        keys = star["lineorder"].groupBy(F.col(column).alias("key")).agg(
            F.count(F.lit(1)).alias("lines"), F.sum(F.col("lo_revenue").cast("bigint")).alias("revenue"))
        known = star[dimension].select(F.col(key).alias("key"), F.lit(True).alias("known"))
        orphan = F.col("known").isNull()
        totals = {"lines": F.sum("lines"), "orphan_lines": F.sum(F.when(orphan, F.col("lines"))),
                  "orphan_keys": F.count(F.when(orphan, 1)), "orphan_revenue": F.sum(F.when(orphan, F.col("revenue")))}
        return keys.join(known, "key", "left").agg(*[F.coalesce(total, F.lit(0)).alias(name) for name, total in totals.items()]).select(
            F.lit(column).alias("column_name"), *totals)

    return reduce(DataFrame.unionAll, [report(column, *to) for column, to in REFERENCES.items()])


def revenue_concentration(star: Star) -> DataFrame:
    """Every sold part ranked by revenue, with the revenue of this and all higher ranks and its share of the total.

    The fact is summed per part before the lookup. Ranks and running sums are computed in ranges of revenue,
    so the number of parts is not limited by what one task can sort.
    """
    sums = star["lineorder"].groupBy("lo_partkey").agg(F.sum(F.col("lo_revenue").cast("bigint")).alias("revenue"))
    parts = sums.join(star["part"].select("p_partkey", "p_name"), F.col("lo_partkey") == F.col("p_partkey")).select(
        F.col("p_partkey").cast("bigint").alias("p_partkey"), "p_name", "revenue", F.lit(1).alias("rank"))
    ranked = running_sums(parts, [F.desc("revenue"), F.asc("p_partkey")], ["rank", "revenue"])
    return ranked.select("p_partkey", "p_name", "revenue", F.col("running_rank").alias("revenue_rank"), "running_revenue",
                         F.try_divide("running_revenue", "total_revenue").alias("running_share"))


def sales_profit_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Profit by year, customer region and nation, with subtotals."""
    return profit_rollup(read_star(use_utc(spark), root))


def sales_star_orphan_report(spark: SparkSession, root: str) -> DataFrame:
    """Order lines without their customer, supplier, part or date."""
    return orphan_report(read_star(use_utc(spark), root))


def part_revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Which few parts carry the business: all parts by revenue, with their running share."""
    return revenue_concentration(read_star(use_utc(spark), root))


SALES_PROFIT_ROLLUP_SQL = """
SELECT d_year, c_region, c_nation, COUNT(*) AS lines, CAST(SUM(lo_revenue) AS BIGINT) AS revenue,
       CAST(SUM(lo_revenue - lo_supplycost) AS BIGINT) AS profit
FROM ssb_lineorder JOIN ssb_customer ON lo_custkey = c_custkey JOIN ssb_date ON lo_orderdate = d_datekey
GROUP BY ROLLUP (d_year, c_region, c_nation)
"""

SALES_STAR_ORPHAN_REPORT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{column}' AS column_name, COUNT(*) AS lines, COUNT(*) FILTER (WHERE d.k IS NULL) AS orphan_lines,
       COUNT(DISTINCT {column}) FILTER (WHERE d.k IS NULL) AS orphan_keys,
       CAST(COALESCE(SUM(lo_revenue) FILTER (WHERE d.k IS NULL), 0) AS BIGINT) AS orphan_revenue
FROM ssb_lineorder LEFT JOIN (SELECT {key} AS k FROM {table}) d ON {column} = d.k
""" for column, table, key in [
    ("lo_custkey", "ssb_customer", "c_custkey"), ("lo_suppkey", "ssb_supplier", "s_suppkey"),
    ("lo_partkey", "ssb_part", "p_partkey"), ("lo_orderdate", "ssb_date", "d_datekey")])

PART_REVENUE_CONCENTRATION_SQL = """
WITH p AS (SELECT p_partkey, p_name, CAST(SUM(lo_revenue) AS BIGINT) AS revenue
           FROM ssb_lineorder JOIN ssb_part ON lo_partkey = p_partkey GROUP BY 1, 2)
SELECT p_partkey, p_name, revenue, row_number() OVER w AS revenue_rank, CAST(SUM(revenue) OVER w AS BIGINT) AS running_revenue,
       SUM(revenue) OVER w / NULLIF(SUM(revenue) OVER (), 0) AS running_share
FROM p WINDOW w AS (ORDER BY revenue DESC, p_partkey ROWS UNBOUNDED PRECEDING)
"""
