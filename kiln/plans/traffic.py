"""Mobile traffic log jobs: parse a ragged log, total per phone, rank, split into parts, decode codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, LongType, StringType

from kiln.functions.compute import with_computed_once
from kiln.functions.text import split_keep_inner
from kiln.operators.aggregates import job_counters, traffic_totals as sum_traffic
from kiln.operators.joins import decode_values
from kiln.operators.layout import partition_by_parity, partition_by_prefix
from kiln.operators.ordering import write_in_order
from kiln.session import load_table, scratch_path
from kiln.sources.files import parse_ragged, route_lines, write_compressed_text, write_delimited

# Field positions in a traffic log line: phone is the 2nd field, up and down the 3rd- and 2nd-last.
TRAFFIC_FIELDS = {"phone": 2, "up": -3, "down": -2}

# Status codes of the traffic log and their names.
STATUS_NAMES = {"200": "OK", "404": "Not Found", "500": "Server Error"}

# Phone prefixes that get their own output part; everything else goes to part 0.
PHONE_PREFIX_PARTS = {"135": 1, "136": 2, "137": 3, "138": 4}

TOTALS_SCHEMA = StructType(
    [StructField("phone", StringType()), StructField("up", LongType()), StructField("down", LongType()),
     StructField("total", LongType())]
)


def parse_traffic(flow_log: DataFrame) -> DataFrame:
    """Parse the log: phone, up, down by position; ``_bad`` marks short lines and bad numbers."""
    return parse_ragged(flow_log, "line", "\t", TRAFFIC_FIELDS, numeric=("up", "down"), min_fields=3)


def traffic_counters(parsed: DataFrame) -> dict:
    """Counter definitions over a parsed log (empty, short, bad-number and good lines)."""
    empty = F.col("line") == ""
    short = ~empty & (F.col("_n_fields") < 3)
    bad_number = (F.col("_n_fields") >= 3) & F.col("_bad")
    return {
        "lines": F.lit(True),
        "empty_lines": empty,
        "short_lines": short,
        "bad_number_lines": bad_number,
        "good_lines": ~F.col("_bad"),
    }


def run_traffic_totals(spark: SparkSession, flow_log: DataFrame, out_dir: str,
                       quarantine: bool = False) -> tuple[DataFrame, dict]:
    """The totals job: writes ``phone<TAB>up<TAB>down<TAB>total`` lines and, with ``quarantine``, the bad lines.

    Returns the totals read back and the line-quality counters gathered in the same pass.
    """
    parsed = parse_traffic(flow_log)
    observed, obs = job_counters(parsed, traffic_counters(parsed), "traffic_lines")
    totals = sum_traffic(observed.filter(~F.col("_bad")))
    written = write_delimited(totals, f"{out_dir}/totals")
    counters = obs.get
    if quarantine:
        # A second, narrow scan, cheaper at scale than keeping the parsed log between the two writes.  It reads
        # through the observed frame, whose metrics node keeps the split from being copied into the filter.
        write_bad_lines(observed, f"{out_dir}/quarantine")
    return read_totals(spark, written), counters


def write_bad_lines(parsed: DataFrame, path: str) -> None:
    """Set the bad lines of a parsed log aside with the reason for each."""
    reason = (
        F.when(F.col("line") == "", F.lit("empty"))
        .when(F.col("_n_fields") < 3, F.lit("short"))
        .otherwise(F.lit("bad_number"))
    )
    parsed.filter(F.col("_bad")).select("line_no", "line", reason.alias("reason")).write.mode("errorifexists").parquet(path)


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-separated totals lines; the total is recomputed from up and down."""
    fields = split_keep_inner("value", "\t")
    return spark.read.text(path).select(
        fields.getItem(0).alias("phone"),
        fields.getItem(1).cast("bigint").alias("up"),
        fields.getItem(2).cast("bigint").alias("down"),
    ).withColumn("total", F.col("up") + F.col("down"))


def traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload, download and total bytes per phone over the good lines of the traffic log."""
    log = load_table(spark, data_dir, "flow_log")
    totals, _ = run_traffic_totals(spark, log, scratch_path(spark, "traffic"), quarantine=True)
    return totals


def traffic_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad log lines set aside by the totals job, with their line number and reason."""
    out_dir = scratch_path(spark, "traffic")
    run_traffic_totals(spark, load_table(spark, data_dir, "flow_log"), out_dir, quarantine=True)
    return spark.read.parquet(f"{out_dir}/quarantine").select("line_no", "line", "reason")


def traffic_job_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-quality counters observed while the totals job parses the log."""
    _, counters = run_traffic_totals(spark, load_table(spark, data_dir, "flow_log"), scratch_path(spark, "traffic"))
    names = ["lines", "empty_lines", "short_lines", "bad_number_lines", "good_lines"]
    schema = StructType([StructField(n, LongType(), False) for n in names])
    return spark.createDataFrame([tuple(int(counters[n]) for n in names)], schema)


def traffic_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals split by parity of the total (odd to part 0) and sorted by total descending in each part."""
    out_dir = scratch_path(spark, "traffic-rank")
    totals, _ = run_traffic_totals(spark, load_table(spark, data_dir, "flow_log"), f"{out_dir}/job1")
    parted = partition_by_parity(totals.withColumn("total", F.col("up") + F.col("down")), "total")
    order = [F.col("part"), F.col("total").desc(), F.col("phone")]
    ranked = write_in_order(parted, order, f"{out_dir}/ranked", partition_by="part")
    return ranked.select(F.col("part").cast("int"), "pos", "phone", "up", "down", "total")


def traffic_prefix_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-phone totals written to five parts by the phone's first three digits."""
    out_dir = scratch_path(spark, "traffic-parts")
    totals, _ = run_traffic_totals(spark, load_table(spark, data_dir, "flow_log"), f"{out_dir}/job1")
    parted = partition_by_prefix(totals, "phone", PHONE_PREFIX_PARTS, default=0, length=3)
    parted.write.partitionBy("part").parquet(f"{out_dir}/parts")
    back = spark.read.parquet(f"{out_dir}/parts")
    return back.select("phone", "up", "down", "total", F.col("part").cast("int"))


def decode_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status code names from a small dictionary; an unknown code fails the job."""
    lines = load_table(spark, data_dir, "flow_log")
    fields = split_keep_inner("line", "\t")
    kept = with_computed_once(lines.select("line_no", "line"), {"_f": fields}).filter(F.size("_f") >= 3)
    kept = kept.select("line_no", F.element_at("_f", -1).alias("status"))
    return decode_values(kept, "status", STATUS_NAMES, "status_name")


def route_distinct_lines(spark: SparkSession, data_dir: str, needle: str = "video") -> DataFrame:
    """Distinct log lines routed to ``target`` when they contain the needle, else ``other``."""
    lines = load_table(spark, data_dir, "flow_log")
    return route_lines(lines, "line", needle, scratch_path(spark, "routes"))


def compressed_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traffic log rewritten as gzip text files and read back line for line."""
    folder = write_compressed_text(load_table(spark, data_dir, "flow_log"), "line", scratch_path(spark, "gzip"), "gzip")
    return spark.read.text(folder).select(F.col("value").alias("line"))


def split_fields_udtf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log line to one row per tab-separated field, by a user table function callable from SQL."""
    from kiln.operators.udfs import SplitFields, apply_udtf

    lines = load_table(spark, data_dir, "flow_log").select("line_no", "line")
    return apply_udtf(spark, lines, "split_fields", SplitFields)


TRAFFIC_TOTALS_SQL = r"""
WITH f AS (SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS p FROM flow_log),
g AS (SELECT p[2] AS phone, p[len(p) - 2] AS up_t, p[len(p) - 1] AS down_t FROM f WHERE len(p) >= 3),
ok AS (SELECT phone, TRY_CAST(up_t AS BIGINT) AS up, TRY_CAST(down_t AS BIGINT) AS down FROM g
       WHERE regexp_full_match(up_t, '-?[0-9]+') AND regexp_full_match(down_t, '-?[0-9]+'))
SELECT phone, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
       CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM ok WHERE up IS NOT NULL AND down IS NOT NULL GROUP BY phone
"""

TRAFFIC_RANK_SQL = r"""
WITH t AS (""" + TRAFFIC_TOTALS_SQL + r"""),
p AS (SELECT CAST(CASE WHEN total % 2 = 1 THEN 0 ELSE 1 END AS INTEGER) AS part, * FROM t)
SELECT part, row_number() OVER (PARTITION BY part ORDER BY total DESC, phone) AS pos, phone, up, down, total FROM p
"""

TRAFFIC_PREFIX_PARTS_SQL = r"""
WITH t AS (""" + TRAFFIC_TOTALS_SQL + r""")
SELECT phone, up, down, total,
       CAST(CASE left(phone, 3) WHEN '135' THEN 1 WHEN '136' THEN 2 WHEN '137' THEN 3 WHEN '138' THEN 4 ELSE 0 END
            AS INTEGER) AS part
FROM t
"""

TRAFFIC_JOB_COUNTERS_SQL = r"""
WITH f AS (SELECT line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS p FROM flow_log),
g AS (SELECT line, len(p) AS n, CASE WHEN len(p) >= 3 THEN p[len(p) - 2] END AS up_t,
             CASE WHEN len(p) >= 3 THEN p[len(p) - 1] END AS down_t FROM f),
c AS (SELECT line, n, regexp_full_match(up_t, '-?[0-9]+') AND regexp_full_match(down_t, '-?[0-9]+')
             AND TRY_CAST(up_t AS BIGINT) IS NOT NULL AND TRY_CAST(down_t AS BIGINT) IS NOT NULL AS ok FROM g)
SELECT count(*) AS lines,
       count(*) FILTER (WHERE line = '') AS empty_lines,
       count(*) FILTER (WHERE line <> '' AND n < 3) AS short_lines,
       count(*) FILTER (WHERE n >= 3 AND NOT ok) AS bad_number_lines,
       count(*) FILTER (WHERE n >= 3 AND ok) AS good_lines
FROM c
"""

TRAFFIC_QUARANTINE_SQL = r"""
WITH f AS (SELECT line_no, line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS p FROM flow_log),
g AS (SELECT line_no, line, len(p) AS n, CASE WHEN len(p) >= 3 THEN p[len(p) - 2] END AS up_t,
             CASE WHEN len(p) >= 3 THEN p[len(p) - 1] END AS down_t FROM f),
c AS (SELECT *, coalesce(regexp_full_match(up_t, '-?[0-9]+') AND regexp_full_match(down_t, '-?[0-9]+')
             AND TRY_CAST(up_t AS BIGINT) IS NOT NULL AND TRY_CAST(down_t AS BIGINT) IS NOT NULL, false) AS ok FROM g)
SELECT line_no, line, CASE WHEN line = '' THEN 'empty' WHEN n < 3 THEN 'short' ELSE 'bad_number' END AS reason
FROM c WHERE n < 3 OR NOT ok
"""

DECODE_STATUS_CODES_SQL = r"""
WITH f AS (SELECT line_no, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS p FROM flow_log)
SELECT line_no, p[len(p)] AS status,
       CASE p[len(p)] WHEN '200' THEN 'OK' WHEN '404' THEN 'Not Found' WHEN '500' THEN 'Server Error' END AS status_name
FROM f WHERE len(p) >= 3
"""

ROUTE_DISTINCT_LINES_SQL = r"""
SELECT DISTINCT line, CASE WHEN contains(line, 'video') THEN 'target' ELSE 'other' END AS route FROM flow_log
"""

COMPRESSED_REWRITE_SQL = "SELECT line FROM flow_log"

SPLIT_FIELDS_SQL = r"""
WITH f AS (SELECT line_no, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, '\t+$', '') = '' THEN []
                            ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS p FROM flow_log)
SELECT line_no, CAST(i AS INTEGER) AS field_no, p[i] AS field FROM f, range(1, len(p) + 1) r(i)
"""
