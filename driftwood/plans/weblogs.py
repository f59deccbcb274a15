"""Web-server access logs: schema on read, typed columns, rankings and traffic summaries.

Raw lines become a map of nine named fields with native regular-expression
functions, so the parse stays inside whole-stage code generation. Lines that do not
parse keep their row and raw text with a null map, and form their own (null) group in
the rankings. Every aggregate here is a hash aggregate with a map-side partial step,
so a host sending a large share of all lines costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.logs import LOG_FIELDS, LOG_PATTERN, capture_groups, fields_map, parse_log_time, size_bytes, split_spaces
from driftwood.functions.numeric import computed_once
from driftwood.operators.relational import count_top_k, top_k
from driftwood.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from driftwood.session import read_table, spread, use_utc

LINES_TABLE = "access_log_lines"


def structure_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Add ``parsed``: the nine log fields as a map, null for a line that does not parse."""
    staged = lines.withColumn("_groups", computed_once(capture_groups(F.col(column))))
    return staged.withColumn("parsed", fields_map(F.col("_groups"))).drop("_groups")


def structure_as_text(lines: DataFrame, column: str = "value") -> DataFrame:
    """Add ``parsed`` as one JSON text per line (the map rendered as JSON), null when the line does not parse."""
    return structure_lines(lines, column).withColumn("parsed", F.to_json("parsed"))


def access_log_parsed_text(spark: SparkSession, root: str) -> DataFrame:
    """Every log line with its fields as one JSON text, for consumers that take a string instead of a map."""
    return structure_as_text(read_lines(spark, root).select("value"))


def access_log_space_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every log line split at each single space, a first look at a log whose format is not known yet."""
    return read_lines(spark, root).select("value", split_spaces("value").alias("tokenized"))


SPACE_TOKENS_SQL = "SELECT line AS value, string_split(line, ' ') AS tokenized FROM access_log_lines"


def flatten_fields(structured: DataFrame) -> DataFrame:
    """The map as typed columns plus ``content_size_bytes``; other columns are kept in front."""
    keep = [c for c in structured.columns if c != "parsed"]
    fields = []
    for name in LOG_FIELDS:
        value = F.col("parsed")[name]
        fields.append((value.cast("int") if name == "response_code" else value).alias(name))
    flat = structured.select(*keep, *fields)
    return flat.withColumn("content_size_bytes", size_bytes("content_size"))


def with_event_time(columns: DataFrame) -> DataFrame:
    """Add ``event_time``, the UTC instant of ``date_time``."""
    return columns.withColumn("event_time", parse_log_time("date_time"))


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw log lines of the Parquet table as ``value`` (and ``log_file``)."""
    lines = read_table(use_utc(spark), root, LINES_TABLE).select("log_file", F.col("line").alias("value"))
    return spread(lines, keep_above=["value"])


def log_columns(spark: SparkSession, root: str, with_file: bool = False) -> DataFrame:
    lines = read_lines(spark, root)
    if not with_file:
        lines = lines.drop("log_file")
    return flatten_fields(structure_lines(lines))


def access_log_structuring(spark: SparkSession, root: str) -> DataFrame:
    """One row per raw line: ``value`` and the ``parsed`` map (null when the line does not parse)."""
    return structure_lines(read_lines(spark, root).drop("log_file"))


def access_log_columns(spark: SparkSession, root: str) -> DataFrame:
    """The structured log as nine typed columns plus the size as a 64-bit number."""
    return log_columns(spark, root)


def access_log_times(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct ``date_time`` with its UTC ``event_time``."""
    times = log_columns(spark, root).select("date_time").where(F.col("date_time").isNotNull()).distinct()
    return times.withColumn("event_time", parse_log_time("date_time"))


def top_hosts(columns: DataFrame, k: int = 10) -> DataFrame:
    return count_top_k(columns, "host", k)


def top_endpoints(columns: DataFrame, k: int = 10) -> DataFrame:
    return count_top_k(columns, "endpoint", k)


def access_log_top_hosts(spark: SparkSession, root: str) -> DataFrame:
    """The ten hosts with most requests; unparsed lines form one null group."""
    return top_hosts(log_columns(spark, root).select("host"))


def access_log_top_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """The ten endpoints requested most often, query strings included."""
    return top_endpoints(log_columns(spark, root).select("endpoint"))


def largest_responses_lexical(columns: DataFrame, k: int = 10) -> DataFrame:
    """``(endpoint, content_size)`` of the ``k`` largest sizes compared as text ("999" outranks "1000")."""
    return top_k(columns.select("endpoint", "content_size"),
                 [F.col("content_size").desc_nulls_last(), F.col("endpoint").asc_nulls_last()], k)


def largest_responses(columns: DataFrame, k: int = 10) -> DataFrame:
    """``(endpoint, content_size)`` of the ``k`` largest numeric sizes; the number itself is not output."""
    ranked = top_k(columns.select("endpoint", "content_size", "content_size_bytes"),
                   [F.col("content_size_bytes").desc_nulls_last(), F.col("endpoint").asc_nulls_last(),
                    F.col("content_size").asc_nulls_last()], k)
    return ranked.select("endpoint", "content_size")


def access_log_largest_responses_text(spark: SparkSession, root: str) -> DataFrame:
    return largest_responses_lexical(log_columns(spark, root))


def access_log_largest_responses(spark: SparkSession, root: str) -> DataFrame:
    return largest_responses(log_columns(spark, root))


def status_summary(columns: DataFrame) -> DataFrame:
    """Requests and bytes per UTC day and response code, over lines with a real time."""
    timed = with_event_time(columns).where(F.col("event_time").isNotNull())
    return (timed.groupBy(F.to_date("event_time").alias("request_date"), "response_code")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.coalesce(F.sum("content_size_bytes"), F.lit(0).cast("bigint")).alias("bytes")))


def hourly_traffic(columns: DataFrame) -> DataFrame:
    """Requests, distinct hosts and bytes per UTC hour."""
    timed = with_event_time(columns).where(F.col("event_time").isNotNull())
    return (timed.groupBy(F.date_trunc("hour", "event_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.countDistinct("host").alias("hosts"),
                 F.coalesce(F.sum("content_size_bytes"), F.lit(0).cast("bigint")).alias("bytes")))


def malformed_lines(structured: DataFrame) -> DataFrame:
    """Per log file: lines, lines that failed to parse, and their share."""
    out = structured.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("parsed").isNull(), 1)).alias("unparsed"))
    return out.withColumn("unparsed_share", F.col("unparsed") / F.col("lines"))


def error_hosts(columns: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts with most 5xx responses, with their request counts."""
    parsed = columns.where(F.col("host").isNotNull())
    per_host = parsed.groupBy("host").agg(
        F.count(F.when(F.col("response_code").between(500, 599), 1)).alias("errors"),
        F.count(F.lit(1)).alias("requests"))
    return top_k(per_host.where(F.col("errors") > 0), [F.col("errors").desc(), F.col("host").asc()], k)


def access_log_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return status_summary(log_columns(spark, root))


def access_log_hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    return hourly_traffic(log_columns(spark, root))


def access_log_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    return malformed_lines(structure_lines(read_lines(spark, root)))


def access_log_error_hosts(spark: SparkSession, root: str) -> DataFrame:
    return error_hosts(log_columns(spark, root))


def approx_distinct_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct hosts per UTC day (HyperLogLog++, 1% standard error)."""
    timed = with_event_time(log_columns(spark, root)).where(F.col("event_time").isNotNull())
    return timed.groupBy(F.to_date("event_time").alias("request_date")).agg(
        approx_distinct("host").alias("hosts_estimate"))


def approx_response_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the response size per response code."""
    sized = log_columns(spark, root).where(F.col("content_size_bytes").isNotNull())
    q = sized.groupBy("response_code").agg(approx_quantiles("content_size_bytes", (0.5, 0.9, 0.99)).alias("q"))
    return q.select("response_code", *[F.col("q")[i].cast("bigint").alias(n)
                                       for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Endpoints with at least 1% of parsed requests, with counts estimated to within 0.1%."""
    endpoints = log_columns(spark, root).select("endpoint").where(F.col("endpoint").isNotNull())
    hh = heavy_hitters(endpoints, "endpoint", share=0.01, slack=0.001)
    return hh.select(F.col("value").alias("endpoint"), "count_estimate")


# DuckDB statements that state the same results; the log grammar is written once above.
_P = LOG_PATTERN


def _field_sql(i: int) -> str:
    return f"CASE WHEN regexp_matches(line, '{_P}') THEN regexp_extract(line, '{_P}', {i}) END"


STRUCTURED_LOG_SQL = f"""
SELECT line AS value,
       CASE WHEN regexp_matches(line, '{_P}') THEN MAP {{
         {", ".join(f"'{n}': " + (f"CASE WHEN regexp_extract(line, '{_P}', 9) = '-' THEN '0' ELSE regexp_extract(line, '{_P}', 9) END" if n == 'content_size' else f"regexp_extract(line, '{_P}', {i})") for i, n in enumerate(LOG_FIELDS, start=1))}
       }} END AS parsed
FROM access_log_lines
"""

LOG_COLUMNS_SQL = f"""
WITH f AS (
  SELECT log_file, line AS value,
         {", ".join(f"{_field_sql(i)} AS {n}" for i, n in enumerate(LOG_FIELDS, start=1) if n not in ("response_code", "content_size"))},
         CAST({_field_sql(8)} AS INTEGER) AS response_code,
         CASE WHEN {_field_sql(9)} = '-' THEN '0' ELSE {_field_sql(9)} END AS content_size
  FROM access_log_lines)
SELECT *, CASE WHEN regexp_matches(content_size, '^[0-9]+$') THEN TRY_CAST(content_size AS BIGINT) END
          AS content_size_bytes,
       timezone('UTC', try_strptime(date_time, '%d/%b/%Y:%H:%M:%S %z')) AS event_time
FROM f
"""

ACCESS_LOG_COLUMNS_SQL = f"""
SELECT value, host, client_identd, user_id, date_time, method, endpoint, protocol, response_code,
       content_size, content_size_bytes
FROM ({LOG_COLUMNS_SQL})
"""

LOG_TIMES_SQL = f"""
SELECT DISTINCT date_time, event_time FROM ({LOG_COLUMNS_SQL}) WHERE date_time IS NOT NULL
"""

TOP_HOSTS_SQL = f"""
SELECT host, COUNT(*) AS count FROM ({LOG_COLUMNS_SQL})
GROUP BY host ORDER BY count DESC, host ASC NULLS LAST LIMIT 10
"""

TOP_ENDPOINTS_SQL = f"""
SELECT endpoint, COUNT(*) AS count FROM ({LOG_COLUMNS_SQL})
GROUP BY endpoint ORDER BY count DESC, endpoint ASC NULLS LAST LIMIT 10
"""

LARGEST_RESPONSES_TEXT_SQL = f"""
SELECT endpoint, content_size FROM ({LOG_COLUMNS_SQL})
ORDER BY content_size DESC NULLS LAST, endpoint ASC NULLS LAST LIMIT 10
"""

LARGEST_RESPONSES_SQL = f"""
SELECT endpoint, content_size FROM ({LOG_COLUMNS_SQL})
ORDER BY content_size_bytes DESC NULLS LAST, endpoint ASC NULLS LAST, content_size ASC NULLS LAST LIMIT 10
"""

STATUS_SUMMARY_SQL = f"""
SELECT CAST(event_time AS DATE) AS request_date, response_code, COUNT(*) AS requests,
       CAST(COALESCE(SUM(content_size_bytes), 0) AS BIGINT) AS bytes
FROM ({LOG_COLUMNS_SQL}) WHERE event_time IS NOT NULL
GROUP BY 1, 2
"""

HOURLY_TRAFFIC_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour_start, COUNT(*) AS requests,
       COUNT(DISTINCT host) AS hosts, CAST(COALESCE(SUM(content_size_bytes), 0) AS BIGINT) AS bytes
FROM ({LOG_COLUMNS_SQL}) WHERE event_time IS NOT NULL
GROUP BY 1
"""

MALFORMED_LINES_SQL = f"""
SELECT log_file, COUNT(*) AS lines, COUNT(*) FILTER (WHERE NOT regexp_matches(line, '{_P}')) AS unparsed,
       COUNT(*) FILTER (WHERE NOT regexp_matches(line, '{_P}')) / COUNT(*) AS unparsed_share
FROM access_log_lines GROUP BY log_file
"""

ERROR_HOSTS_SQL = f"""
SELECT host, COUNT(*) FILTER (WHERE response_code BETWEEN 500 AND 599) AS errors, COUNT(*) AS requests
FROM ({LOG_COLUMNS_SQL}) WHERE host IS NOT NULL
GROUP BY host HAVING errors > 0
ORDER BY errors DESC, host ASC LIMIT 10
"""
