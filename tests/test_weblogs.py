import datetime as dt

import pytest
from pyspark.sql import functions as F

from driftwood.plans import weblogs
from tests.oracle import assert_same_rows, duckdb_rows, plan_text

ORACLES = [
    (weblogs.access_log_structuring, weblogs.STRUCTURED_LOG_SQL, False),
    (weblogs.access_log_columns, weblogs.ACCESS_LOG_COLUMNS_SQL, False),
    (weblogs.access_log_times, weblogs.LOG_TIMES_SQL, False),
    (weblogs.access_log_top_hosts, weblogs.TOP_HOSTS_SQL, True),
    (weblogs.access_log_top_endpoints, weblogs.TOP_ENDPOINTS_SQL, True),
    (weblogs.access_log_largest_responses_text, weblogs.LARGEST_RESPONSES_TEXT_SQL, True),
    (weblogs.access_log_largest_responses, weblogs.LARGEST_RESPONSES_SQL, True),
    (weblogs.access_log_status_summary, weblogs.STATUS_SUMMARY_SQL, False),
    (weblogs.access_log_hourly_traffic, weblogs.HOURLY_TRAFFIC_SQL, False),
    (weblogs.access_log_malformed_lines, weblogs.MALFORMED_LINES_SQL, False),
    (weblogs.access_log_error_hosts, weblogs.ERROR_HOSTS_SQL, True),
]


@pytest.mark.parametrize("query,sql,ordered", ORACLES, ids=[q.__name__ for q, _, _ in ORACLES])
def test_log_queries_match_sql(spark, sf001, query, sql, ordered):
    assert assert_same_rows(query(spark, sf001), sf001, sql, ordered=ordered) > 0


def _parse(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    return weblogs.flatten_fields(weblogs.structure_lines(df))


def test_grammar_edge_cases(spark):
    # Made-up log lines, one per grammar case.
    lines = [
        'h1 - - [05/Mar/2020:23:30:00 -0400] "GET /a HTTP/1.0" 200 -',
        'h2 - - [05/Mar/2020:23:30:00 -0400] "GET /b" 200 12',
        'h3 - - [05/Mar/2020:23:30:00 +0000] "GET /c HTTP/1.1" 200 7 "http://ref" "agent"',
        '',
        'h4 - - [05/Mar/2020:23:30:00 -0400] "GET /d HTTP/1.1 extra" 200 7',
        'h5 - - [05/Mar/2020:23:30:00 -0400] "GET /e HTTP/1.1" 20',
    ]
    rows = {r.value: r for r in _parse(spark, lines).collect()}
    assert rows[lines[0]].content_size == "0" and rows[lines[0]].content_size_bytes == 0
    assert rows[lines[1]].protocol == "" and rows[lines[1]].endpoint == "/b"
    assert rows[lines[2]].content_size == "7" and rows[lines[2]].response_code == 200
    for bad in lines[3:]:
        assert rows[bad].host is None and rows[bad].content_size is None


def test_size_ranking_text_versus_number(spark):
    # Made-up log lines that differ only in their size field.
    lines = [f'h - - [05/Mar/2020:23:30:00 -0400] "GET /s{s} HTTP/1.0" 200 {s}'
             for s in ("999", "1000", "3000000000", "x")]
    cols = _parse(spark, lines)
    text = [r.content_size for r in weblogs.largest_responses_lexical(cols).collect()]
    num = [r.content_size for r in weblogs.largest_responses(cols).collect()]
    assert text[:2] == ["x", "999"]
    assert num[0] == "3000000000" and num[-1] == "x"


def test_log_time_to_utc_and_invalid_dates(spark):
    df = spark.createDataFrame([("05/Mar/2020:23:30:00 -0400",), ("30/Feb/2019:10:00:00 +0000",)],
                               "date_time string")
    got = [r.t for r in weblogs.with_event_time(df).select(F.col("event_time").alias("t")).collect()]
    assert got == [dt.datetime(2020, 3, 6, 3, 30), None]


def test_parse_runs_without_python(spark, sf001):
    plan = plan_text(weblogs.access_log_columns(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_approx_distinct_hosts_within_five_percent(spark, sf001):
    exact = dict(duckdb_rows(sf001, f"""
        SELECT CAST(event_time AS DATE), COUNT(DISTINCT host) FROM ({weblogs.LOG_COLUMNS_SQL})
        WHERE event_time IS NOT NULL GROUP BY 1""")[1])
    got = {r.request_date: r.hosts_estimate for r in weblogs.approx_distinct_hosts(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_quantiles_within_rank_error(spark, sf001):
    cols = duckdb_rows(sf001, f"""SELECT response_code, content_size_bytes FROM ({weblogs.LOG_COLUMNS_SQL})
                                  WHERE content_size_bytes IS NOT NULL""")[1]
    groups = {}
    for code, size in cols:
        groups.setdefault(code, []).append(size)
    got = weblogs.approx_response_size_quantiles(spark, sf001).collect()
    assert {r.response_code for r in got} == set(groups)
    for r in got:
        vals = groups[r.response_code]
        n = len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            assert sum(x < v for x in vals) / n <= q + 0.01
            assert sum(x <= v for x in vals) / n >= q - 0.01


def test_heavy_hitter_endpoints(spark, sf001):
    rows = duckdb_rows(sf001, f"""SELECT endpoint, COUNT(*) FROM ({weblogs.LOG_COLUMNS_SQL})
                                  WHERE endpoint IS NOT NULL GROUP BY 1""")[1]
    exact = dict(rows)
    n = sum(exact.values())
    got = {r.endpoint: r.count_estimate for r in weblogs.approx_top_endpoints(spark, sf001).collect()}
    assert {e for e, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[e] >= 0.009 * n and abs(exact[e] - c) <= 0.001 * n for e, c in got.items())
