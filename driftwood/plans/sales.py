"""Sales star (SSB shape): the four star queries over a fact and four dimensions.

The fact ``lineorder`` joins ``dwdate`` on ``lo_orderdate = d_datekey``, ``part`` on the
part key, ``supplier`` on the supplier key and ``customer`` on the customer key.

Plan choices:

* dimension filters are applied before the join, and the filtered dimensions are
  joined most selective first;
* ``dwdate`` is a calendar of a fixed number of days, so it is always broadcast;
  other dimensions grow with the data and are broadcast only when marked for
  replication with a recorded size under the limit (see ``layouts``) or when the
  planner's own size check allows it;
* a date filter is turned into a range on ``lo_orderdate`` (the key range of the
  matching calendar days), which Parquet row-group statistics use to skip fact data
  when the fact is stored sorted by order date.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.numeric import discount_amount
from driftwood.operators.relational import filter_members, filter_ranges, sort_rows
from driftwood.session import read_table, use_utc

#: Project table name of each star table.
SOURCE_TABLES = {
    "lineorder": "ssb_lineorder",
    "customer": "ssb_customer",
    "supplier": "ssb_supplier",
    "part": "ssb_part",
    "dwdate": "ssb_date",
}

#: Dimensions whose size does not grow with the data and may always be broadcast.
FIXED_SIZE_DIMENSIONS = frozenset({"dwdate"})


@dataclass(frozen=True)
class Star:
    """The five star tables plus the names of the dimensions to replicate to every task."""

    tables: Mapping[str, DataFrame]
    replicated: frozenset[str] = field(default=FIXED_SIZE_DIMENSIONS)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def replicate(self, name: str) -> bool:
        return name in self.replicated


class _LazyTables(Mapping):
    """Star tables opened on first use, so a query lists and reads only the tables it joins."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root, self._open = spark, root, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._open:
            self._open[name] = read_table(self._spark, self._root, SOURCE_TABLES[name])
        return self._open[name]

    def __iter__(self):
        return iter(SOURCE_TABLES)

    def __len__(self) -> int:
        return len(SOURCE_TABLES)


def read_star(spark: SparkSession, root: str) -> Star:
    """The star as Parquet tables under ``root``."""
    return Star(_LazyTables(spark, root))


def _date_keys_in(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Restrict the fact to the key range of the selected calendar days.

    The calendar is small and fixed, so its min and max key cost one tiny job; the range
    then reaches the fact scan as pushed-down filters.
    """
    lo, hi = dates.agg(F.min("d_datekey"), F.max("d_datekey")).first()
    if lo is None:
        return fact.where(F.lit(False))
    return fact.where(F.col("lo_orderdate").between(lo, hi))


def discount_revenue(star: Star, year: int = 1997, discount: tuple[int, int] = (1, 3),
                     quantity_below: int = 24) -> DataFrame:
    """One row, ``revenue``: sum of ``lo_extendedprice * lo_discount`` over the year's small-quantity lines.

    Null when no line qualifies.
    """
    dates = filter_ranges(star["dwdate"].select("d_datekey", "d_year"), equal={"d_year": year})
    fact = filter_ranges(star["lineorder"].select("lo_orderdate", "lo_discount", "lo_quantity",
                                                  "lo_extendedprice"),
                         between={"lo_discount": discount}, below={"lo_quantity": quantity_below})
    fact = _date_keys_in(fact, dates)
    joined = fact.join(F.broadcast(dates.select("d_datekey")),
                       F.col("lo_orderdate") == F.col("d_datekey"), "left_semi")
    return joined.agg(F.sum(discount_amount("lo_extendedprice", "lo_discount")).alias("revenue"))


def brand_revenue(star: Star, category: str = "MFGR#12", region: str = "AMERICA") -> DataFrame:
    """``(revenue, d_year, p_brand1)``: ``lo_revenue`` summed per year and brand for one category and supplier region."""
    part = filter_members(star["part"].select("p_partkey", "p_category", "p_brand1"),
                          {"p_category": [category]}).drop("p_category")
    supplier = filter_members(star["supplier"].select("s_suppkey", "s_region"),
                              {"s_region": [region]}).select("s_suppkey")
    dates = star["dwdate"].select("d_datekey", "d_year")
    fact = star["lineorder"].select("lo_orderdate", "lo_partkey", "lo_suppkey", "lo_revenue")
    joined = (fact
              .join(_maybe_broadcast(star, "part", part), F.col("lo_partkey") == F.col("p_partkey"))
              .join(_maybe_broadcast(star, "supplier", supplier), F.col("lo_suppkey") == F.col("s_suppkey"),
                    "left_semi")
              .join(F.broadcast(dates), F.col("lo_orderdate") == F.col("d_datekey")))
    out = joined.groupBy("d_year", "p_brand1").agg(F.sum(F.col("lo_revenue").cast("long")).alias("revenue"))
    return out.select("revenue", "d_year", "p_brand1")


def city_revenue(star: Star, cities: Sequence[str] = ("UNITED KI1", "UNITED KI5"),
                 yearmonth: str = "Dec1997") -> DataFrame:
    """``(c_city, s_city, d_year, revenue)`` between cities of a set in one month; year ascending, revenue descending."""
    customer = filter_members(star["customer"].select("c_custkey", "c_city"), {"c_city": cities})
    supplier = filter_members(star["supplier"].select("s_suppkey", "s_city"), {"s_city": cities})
    dates = filter_members(star["dwdate"].select("d_datekey", "d_year", "d_yearmonth"),
                           {"d_yearmonth": [yearmonth]}).drop("d_yearmonth")
    fact = star["lineorder"].select("lo_orderdate", "lo_custkey", "lo_suppkey", "lo_revenue")
    fact = _date_keys_in(fact, dates)
    joined = (fact
              .join(F.broadcast(dates), F.col("lo_orderdate") == F.col("d_datekey"))
              .join(_maybe_broadcast(star, "customer", customer), F.col("lo_custkey") == F.col("c_custkey"))
              .join(_maybe_broadcast(star, "supplier", supplier), F.col("lo_suppkey") == F.col("s_suppkey")))
    out = joined.groupBy("c_city", "s_city", "d_year").agg(
        F.sum(F.col("lo_revenue").cast("long")).alias("revenue"))
    return sort_rows(out, [("d_year", "asc"), ("revenue", "desc"), ("c_city", "asc"), ("s_city", "asc")])


def daily_discount_revenue(star: Star, colocated: bool = False) -> DataFrame:
    """``(lo_orderdate, revenue)`` over fact lines whose part exists, date ascending.

    Part keys are unique, so the inner join is a semi-join: the part side contributes
    keys only. With ``colocated`` the join is a sort-merge join over tables bucketed on
    the part key, which needs no exchange on either side.
    """
    fact = star["lineorder"].select("lo_partkey", "lo_orderdate", "lo_extendedprice", "lo_discount")
    part = star["part"].select("p_partkey")
    if colocated:
        part = part.hint("merge")
    else:
        part = _maybe_broadcast(star, "part", part)
    joined = fact.join(part, F.col("lo_partkey") == F.col("p_partkey"), "left_semi")
    out = joined.groupBy("lo_orderdate").agg(
        F.sum(discount_amount("lo_extendedprice", "lo_discount")).alias("revenue"))
    return sort_rows(out, [("lo_orderdate", "asc")])


def colocated_join(star: Star) -> DataFrame:
    """Fact lines joined to their part on the placement key both tables are bucketed by."""
    fact = star["lineorder"].select("lo_orderkey", "lo_linenumber", "lo_partkey", "lo_orderdate",
                                    "lo_extendedprice", "lo_discount")
    part = star["part"].select("p_partkey", "p_brand1", "p_category").hint("merge")
    joined = fact.join(part, F.col("lo_partkey") == F.col("p_partkey"))
    return joined.select("lo_orderkey", "lo_linenumber", "lo_partkey", "lo_orderdate",
                         "lo_extendedprice", "lo_discount", "p_brand1", "p_category")


def _maybe_broadcast(star: Star, name: str, df: DataFrame) -> DataFrame:
    return F.broadcast(df) if star.replicate(name) else df


#: The four star queries by name, each a function of a ``Star``.
STAR_QUERIES = {
    "ssb_discount_revenue": discount_revenue,
    "ssb_brand_revenue": brand_revenue,
    "ssb_city_revenue": city_revenue,
    "ssb_daily_discount_revenue": daily_discount_revenue,
}


def ssb_discount_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Discount revenue of 1997's small-quantity lines over the Parquet star under ``root``."""
    return discount_revenue(read_star(use_utc(spark), root))


def ssb_brand_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per year and brand of category MFGR#12 sold by American suppliers."""
    return brand_revenue(read_star(use_utc(spark), root))


def ssb_city_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue between the cities UNITED KI1 and UNITED KI5 in December 1997, per year."""
    return city_revenue(read_star(use_utc(spark), root))


def ssb_daily_discount_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Discount revenue per order date over lines whose part exists."""
    return daily_discount_revenue(read_star(use_utc(spark), root))


DISCOUNT_REVENUE_SQL = """
SELECT CAST(SUM(CAST(lo_extendedprice AS BIGINT) * lo_discount) AS BIGINT) AS revenue
FROM ssb_lineorder JOIN ssb_date ON lo_orderdate = d_datekey
WHERE d_year = 1997 AND lo_discount BETWEEN 1 AND 3 AND lo_quantity < 24
"""

BRAND_REVENUE_SQL = """
SELECT CAST(SUM(lo_revenue) AS BIGINT) AS revenue, d_year, p_brand1
FROM ssb_lineorder
JOIN ssb_date ON lo_orderdate = d_datekey
JOIN ssb_part ON lo_partkey = p_partkey
JOIN ssb_supplier ON lo_suppkey = s_suppkey
WHERE p_category = 'MFGR#12' AND s_region = 'AMERICA'
GROUP BY d_year, p_brand1
"""

CITY_REVENUE_SQL = """
SELECT c_city, s_city, d_year, CAST(SUM(lo_revenue) AS BIGINT) AS revenue
FROM ssb_lineorder
JOIN ssb_customer ON lo_custkey = c_custkey
JOIN ssb_supplier ON lo_suppkey = s_suppkey
JOIN ssb_date ON lo_orderdate = d_datekey
WHERE c_city IN ('UNITED KI1', 'UNITED KI5') AND s_city IN ('UNITED KI1', 'UNITED KI5')
  AND d_yearmonth = 'Dec1997'
GROUP BY c_city, s_city, d_year
ORDER BY d_year ASC, revenue DESC, c_city, s_city
"""

DAILY_DISCOUNT_REVENUE_SQL = """
SELECT lo_orderdate, CAST(SUM(CAST(lo_extendedprice AS BIGINT) * lo_discount) AS BIGINT) AS revenue
FROM ssb_lineorder JOIN ssb_part ON lo_partkey = p_partkey
GROUP BY lo_orderdate
ORDER BY lo_orderdate
"""

COLOCATED_JOIN_SQL = """
SELECT lo_orderkey, lo_linenumber, lo_partkey, lo_orderdate, lo_extendedprice, lo_discount,
       p_brand1, p_category
FROM ssb_lineorder JOIN ssb_part ON lo_partkey = p_partkey
"""
