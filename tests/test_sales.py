from driftwood.plans import sales
from tests.oracle import assert_same_rows, plan_text


def test_brand_revenue_matches_sql(spark, sf001):
    n = assert_same_rows(sales.ssb_brand_revenue(spark, sf001), sf001, sales.BRAND_REVENUE_SQL)
    assert n > 0


def test_discount_revenue_matches_sql(spark, sf001):
    df = sales.ssb_discount_revenue(spark, sf001)
    assert assert_same_rows(df, sf001, sales.DISCOUNT_REVENUE_SQL) == 1


def test_city_revenue_matches_sql_in_order(spark, sf001):
    assert_same_rows(sales.ssb_city_revenue(spark, sf001), sf001, sales.CITY_REVENUE_SQL, ordered=True)


def test_daily_discount_revenue_matches_sql_in_order(spark, sf001):
    n = assert_same_rows(sales.ssb_daily_discount_revenue(spark, sf001), sf001,
                         sales.DAILY_DISCOUNT_REVENUE_SQL, ordered=True)
    assert n > 0


def test_discount_revenue_counts_only_discounts_one_to_three_below_quantity_24(spark):
    fact = spark.createDataFrame(
        [(19970105, d, q, 100) for d in (0, 1, 3, 4) for q in (23, 24)],
        "lo_orderdate int, lo_discount int, lo_quantity int, lo_extendedprice int")
    dates = spark.createDataFrame([(19970105, 1997)], "d_datekey int, d_year int")
    star = sales.Star({"lineorder": fact, "dwdate": dates})
    assert sales.discount_revenue(star).first()["revenue"] == 100 * 1 + 100 * 3


def test_discount_revenue_is_null_when_nothing_qualifies(spark):
    fact = spark.createDataFrame([(19960105, 2, 5, 100)],
                                 "lo_orderdate int, lo_discount int, lo_quantity int, lo_extendedprice int")
    dates = spark.createDataFrame([(19960105, 1996)], "d_datekey int, d_year int")
    row = sales.discount_revenue(sales.Star({"lineorder": fact, "dwdate": dates})).collect()
    assert len(row) == 1 and row[0]["revenue"] is None


def test_daily_discount_revenue_excludes_missing_parts(spark):
    fact = spark.createDataFrame([(1, 19970101, 10, 2), (99, 19970101, 10, 5)],
                                 "lo_partkey long, lo_orderdate int, lo_extendedprice int, lo_discount int")
    part = spark.createDataFrame([(1,)], "p_partkey long")
    out = sales.daily_discount_revenue(sales.Star({"lineorder": fact, "part": part})).collect()
    assert [(r.lo_orderdate, r.revenue) for r in out] == [(19970101, 20)]


def test_star_filters_reach_the_fact_scan(spark, sf001):
    plan = plan_text(sales.ssb_discount_revenue(spark, sf001))
    scan = [line for line in plan.splitlines() if "PushedFilters" in line and "lo_discount" in line]
    assert scan, plan
