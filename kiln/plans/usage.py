"""App usage warehouse jobs: distinct counts, windows, top packages, exports, partitions and buckets."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.columns import normalize_string, to_document
from kiln.operators import warehouse as wh
from kiln.operators.relational import classify_rows
from kiln.operators.aggregates import count_distinct, grouping_sets, salted_aggregate
from kiln.operators.layout import bucket_sample, partition_by_ranges
from kiln.operators.ordering import cluster_by, file_positions, sort_by, top_k, window_columns, write_in_order
from kiln.operators.ranges import balanced_splits
from kiln.operators.recommend import recommend_items
from kiln.session import load_table, scratch_path
from kiln.sources.files import export_directory, multi_export
from kiln.sources.formats import orc_table
from kiln.sources.versions import replace_output

USAGE_SCHEMA = "aid STRING, pkgname STRING, uptime BIGINT, country STRING, gp STRING"
USAGE_COLS = ["aid", "pkgname", "uptime", "country", "gp"]


def _usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "app_usage")


def distinct_devices_per_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct devices per package."""
    return count_distinct(_usage(spark, data_dir), ["pkgname"], "aid", "devices")


def usage_window_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and day: uptime, running total, previous day's uptime and the day's rank by uptime."""
    daily = (
        _usage(spark, data_dir)
        .filter(F.col("gp").isNotNull() & F.col("uptime").isNotNull())
        .groupBy("aid", "gp")
        .agg(F.sum("uptime").alias("day_uptime"))
    )
    with_cols = window_columns(
        daily, ["aid"], [F.col("gp")],
        {
            "running_uptime": lambda w: F.sum("day_uptime").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "prev_uptime": lambda w: F.lag("day_uptime").over(w),
        },
    )
    ranked = window_columns(
        with_cols, ["aid"], [F.col("day_uptime").desc()], {"uptime_rank": lambda w: F.rank().over(w)}
    )
    return ranked.select("aid", "gp", "day_uptime", "running_uptime", "prev_uptime",
                         F.col("uptime_rank").cast("int"))


def usage_top_packages(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` packages with the largest total uptime."""
    sums = (
        _usage(spark, data_dir).filter(F.col("uptime").isNotNull())
        .groupBy("pkgname").agg(F.sum("uptime").alias("uptime_sum"))
    )
    best = top_k(sums, [F.col("uptime_sum").desc(), F.col("pkgname")], k)
    return best.select(F.col("pos").cast("int"), "pkgname", "uptime_sum")


def app_uses(usage: DataFrame) -> DataFrame:
    """How strongly each device uses each app: ``aid, pkgname, strength``, 1 plus the logarithm of its hours, at least 1.

    Repeated rows count once.  An unknown or negative uptime adds no time, but the app was used.
    """
    hours = F.coalesce(F.sum(F.greatest("uptime", F.lit(0))), F.lit(0)) / 3600
    return usage.select(*USAGE_COLS).distinct().groupBy("aid", "pkgname").agg((1 + F.log1p(hours)).alias("strength"))


def usage_recommend_apps(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every device the ``k`` apps it hasn't used that suit it best, by what devices use and for how long."""
    return recommend_items(app_uses(_usage(spark, data_dir)), "aid", "pkgname", "strength", k)


def uptime_classes() -> list:
    """First-match rules labelling a usage row by its uptime (seconds)."""
    u = F.col("uptime")
    return [(u.isNull(), "unknown"), (u < 0, "invalid"), (u < 60, "short"), (u < 3600, "normal")]


def classify_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row labelled by uptime with first-match rules, with a missing country filled as ``ZZ``."""
    labeled = classify_rows(_usage(spark, data_dir), uptime_classes(), "long", "class")
    return labeled.select(
        "aid", "pkgname", "uptime", F.coalesce("country", F.lit("ZZ")).alias("country_or_zz"), "class"
    )


def normalize_package_names(spark: SparkSession, data_dir: str, suffix: str = ".LITE") -> DataFrame:
    """Upper-cased package names with ``suffix`` appended unless already there."""
    names = _usage(spark, data_dir).select("pkgname").distinct()
    return names.select("pkgname", normalize_string("pkgname", suffix).alias("normalized"))


def to_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON document per usage row, NULL fields left out."""
    usage = _usage(spark, data_dir)
    return usage.select("aid", to_document(USAGE_COLS).alias("doc"))


def usage_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and uptime sums for (country, pkgname), (country), (pkgname) and the total in one result."""
    out = grouping_sets(
        _usage(spark, data_dir),
        [["country", "pkgname"], ["country"], ["pkgname"], []],
        ["country", "pkgname"],
        [F.count(F.lit(1)).alias("runs"), F.sum("uptime").alias("uptime_sum")],
    )
    return out.select("gid", "country", "pkgname", "runs", "uptime_sum")


def usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and uptime by country and package with per-country subtotals and a grand total."""
    out = grouping_sets(
        _usage(spark, data_dir), [["country", "pkgname"], ["country"], []], ["country", "pkgname"],
        [F.count(F.lit(1)).alias("runs"), F.sum("uptime").alias("uptime_sum")],
    )
    return out.select("gid", "country", "pkgname", "runs", "uptime_sum")


def usage_salted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-package statistics computed in two salted stages so a dominant package is split."""
    return salted_aggregate(_usage(spark, data_dir), "pkgname", "uptime").select(
        "pkgname", "runs", "uptime_sum", "uptime_min", "uptime_max", "uptime_avg"
    )


def usage_bucket_sample(spark: SparkSession, data_dir: str, x: int = 1, y: int = 16) -> DataFrame:
    """Store usage in ``y`` buckets by device (sorted by uptime) and take bucket ``x`` of ``y`` by hash."""
    db = f"usage_{uuid.uuid4().hex[:10]}"
    wh.create_database(spark, db, scratch_path(spark, "db"))
    table = f"{db}.app_usage_bucketed"
    wh.write_bucketed(_usage(spark, data_dir), table, ["aid"], y, ["uptime"])
    return bucket_sample(spark.table(table), "aid", x, y).select(*USAGE_COLS)


def usage_export_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage rows exported as Ctrl-A separated text lines with ``\\N`` for NULL, read back."""
    folder = export_directory(_usage(spark, data_dir).select(*USAGE_COLS), scratch_path(spark, "export"))
    return spark.read.text(folder).select(F.col("value").alias("line"))


# Branches of the multi-export: name and predicate.
def usage_branches() -> dict:
    return {
        "cn": F.col("country") == "CN",
        "long": F.col("uptime") > 3600,
        "launcher": F.col("pkgname") == "com.example.launcher",
    }


def usage_multi_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scan feeding three filtered exports, each in its own folder; a row may go to several."""
    path = scratch_path(spark, "multi")
    multi_export(_usage(spark, data_dir), usage_branches(), path)
    return spark.read.parquet(path).select("branch", *USAGE_COLS)


def orc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage written as compressed ORC files and scanned back."""
    return orc_table(_usage(spark, data_dir), scratch_path(spark, "orc")).select(*USAGE_COLS)


def usage_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage loaded into a managed table partitioned by day with dynamic partition overwrite."""
    db = f"warehouse_{uuid.uuid4().hex[:10]}"
    wh.create_database(spark, db, scratch_path(spark, "db"))
    table = f"{db}.app_usage"
    wh.create_partitioned_table(spark, table, USAGE_SCHEMA, ["gp"])
    wh.insert_dynamic_partitions(_usage(spark, data_dir), table)
    return spark.table(table).select(*USAGE_COLS)


def usage_static_insert(spark: SparkSession, data_dir: str, day: str = "20260605", next_day: str = "20260606") -> DataFrame:
    """Static partition load, overwrite, guarded insert, append and truncate on a day-partitioned table."""
    db = f"warehouse_{uuid.uuid4().hex[:10]}"
    wh.create_database(spark, db, scratch_path(spark, "db"))
    table = f"{db}.app_usage"
    wh.create_partitioned_table(spark, table, USAGE_SCHEMA, ["gp"])
    usage = _usage(spark, data_dir)
    staged = scratch_path(spark, "staged")
    usage.filter(F.col("gp") == day).write.parquet(staged)
    wh.load_files(spark, staged, table, {"gp": day})
    day_rows = f"day_rows_{db}"
    spark.read.parquet(staged).createOrReplaceTempView(day_rows)
    wh.insert_rows(spark, day_rows, table, {"gp": day}, overwrite=True)
    wh.insert_rows(spark, day_rows, table, {"gp": day}, overwrite=True, if_not_exists=True)
    next_rows = f"next_rows_{db}"
    usage.filter(F.col("gp") == next_day).createOrReplaceTempView(next_rows)
    wh.insert_rows(spark, next_rows, table, {"gp": next_day})
    wh.truncate_table(spark, table, {"gp": next_day})
    return spark.table(table).select(*USAGE_COLS)


def usage_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active devices, runs and uptime per day and country, stored by day; a rerun replaces the days it covers."""
    db = f"warehouse_{uuid.uuid4().hex[:10]}"
    wh.create_database(spark, db, scratch_path(spark, "db"))
    table = f"{db}.daily_report"
    wh.create_partitioned_table(
        spark, table, "country STRING, devices BIGINT, runs BIGINT, uptime BIGINT, gp STRING", ["gp"]
    )
    rows = _usage(spark, data_dir).filter(F.col("gp").isNotNull()).select(*USAGE_COLS).distinct()
    report = rows.groupBy("gp", F.upper(F.trim("country")).alias("country")).agg(
        F.count_distinct("aid").alias("devices"), F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum(F.when(F.col("uptime") >= 0, F.col("uptime"))), F.lit(0)).alias("uptime"),
    )
    for _ in range(2):
        wh.insert_dynamic_partitions(report, table)
    return spark.table(table).select("gp", "country", "devices", "runs", "uptime")


def usage_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the devices first seen on a day, how many are active again on each later day."""
    day = F.when(F.col("gp").rlike("^[0-9]{8}$"), F.try_to_date("gp", "yyyyMMdd"))
    # A device has at most one entry for each calendar day, so its set of days stays small.
    devices = (
        _usage(spark, data_dir).select("aid", day.alias("day")).filter(F.col("day").isNotNull())
        .groupBy("aid").agg(F.min("day").alias("first_day"), F.collect_set("day").alias("days"))
    )
    seen = devices.select("first_day", F.explode("days").alias("day"))
    active = seen.groupBy("first_day", F.date_diff("day", "first_day").alias("day_no")).agg(
        F.count(F.lit(1)).alias("active")
    )
    # One row per pair of days is left here.
    first = F.max(F.when(F.col("day_no") == 0, F.col("active"))).over(Window.partitionBy("first_day"))
    return active.select("first_day", "day_no", first.alias("devices"), "active")


def usage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each app's devices by day: active, new, returned after a pause, and lost since the day before.

    A device's days in one app are few, so the days around each one are found within that pair.
    """
    day = F.when(F.col("gp").rlike(r"^[0-9]{8}\z"), F.try_to_date("gp", "yyyyMMdd"))
    seen = _usage(spark, data_dir).select("pkgname", "aid", day.alias("day")).filter(F.col("day").isNotNull()).distinct()
    days = Window.partitionBy("pkgname", "aid").orderBy("day")
    around = seen.withColumns({"before": F.lag("day").over(days), "after": F.lead("day").over(days)})
    last_day = seen.select(F.max("day")).scalar()
    tomorrow = F.date_add("day", 1)
    leaves = (F.col("after").isNull() | (F.col("after") > tomorrow)) & (F.col("day") < last_day)

    def change(on, **flags) -> Column:
        names = ("active", "new", "returned", "lost")
        return F.struct(on.alias("day"), *[flags.get(n, F.lit(False)).cast("bigint").alias(n) for n in names])

    present = change(F.col("day"), active=F.lit(True), new=F.col("before").isNull(),
                     returned=F.coalesce(F.date_add("before", 1) < F.col("day"), F.lit(False)))
    gone = F.when(leaves, F.array(change(tomorrow, lost=F.lit(True)))).otherwise(F.array())
    changes = around.select("pkgname", F.inline(F.concat(F.array(present), gone)))
    return changes.groupBy("pkgname", "day").agg(*[F.sum(n).alias(n) for n in ("active", "new", "returned", "lost")])


def usage_sorted_layouts(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Usage written as ``n`` files twice: each file sorted by uptime, and rows clustered by device."""
    usage = _usage(spark, data_dir).select(*USAGE_COLS)
    layouts = {
        "sorted": sort_by(usage.repartition(n), [F.col("uptime").desc_nulls_last()]),
        "clustered": cluster_by(usage, ["aid"], n),
    }

    def write(folder: str) -> None:
        for name, rows in layouts.items():
            file_positions(rows).write.parquet(f"{folder}/layout={name}")

    return spark.read.parquet(replace_output(spark, scratch_path(spark, "layouts"), write)).select("layout", "file", "pos", *USAGE_COLS)


def usage_bulk_load(spark: SparkSession, data_dir: str, ranges: int = 8) -> DataFrame:
    """Usage as cells of the wide-column table: balanced key ranges, each written as sorted cells to its own folder.

    The split points are stored beside the ranges.  Rows without an uptime or a real day are left out; the greatest
    uptime of a device, package and day counts.
    """
    day = F.when(F.col("gp").rlike(r"^[0-9]{8}\z"), F.try_to_date("gp", "yyyyMMdd"))
    rows = _usage(spark, data_dir).select(
        F.col("aid").alias("row_key"), F.lit("cf").alias("family"), F.col("pkgname").alias("qualifier"),
        F.unix_millis(day.cast("timestamp")).alias("ts"), "uptime",
    ).filter("uptime IS NOT NULL AND ts IS NOT NULL")
    cells = rows.groupBy("row_key", "family", "qualifier", "ts").agg(F.max("uptime").cast("string").alias("value")).checkpoint()
    path = scratch_path(spark, "bulk-load")
    splits = balanced_splits(cells, "row_key", ranges)
    spark.createDataFrame(list(enumerate(splits, 1)), "split_no int, boundary string").write.parquet(f"{path}/splits")
    ranged = partition_by_ranges(cells, "row_key", splits)
    order = ["range_no", "row_key", "qualifier", F.col("ts").desc()]
    loaded = write_in_order(ranged, order, f"{path}/cells", partition_by="range_no")
    return loaded.select(F.col("range_no").cast("int"), "pos", "row_key", "family", "qualifier", "ts", "value")


DISTINCT_DEVICES_SQL = "SELECT pkgname, count(DISTINCT aid) AS devices FROM app_usage GROUP BY pkgname"

USAGE_WINDOW_COLUMNS_SQL = """
WITH d AS (SELECT aid, gp, CAST(sum(uptime) AS BIGINT) AS day_uptime FROM app_usage
           WHERE gp IS NOT NULL AND uptime IS NOT NULL GROUP BY aid, gp)
SELECT aid, gp, day_uptime,
       CAST(sum(day_uptime) OVER (PARTITION BY aid ORDER BY gp ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_uptime,
       lag(day_uptime) OVER (PARTITION BY aid ORDER BY gp) AS prev_uptime,
       CAST(rank() OVER (PARTITION BY aid ORDER BY day_uptime DESC) AS INTEGER) AS uptime_rank
FROM d
"""

USAGE_TOP_PACKAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY uptime_sum DESC, pkgname) AS INTEGER) AS pos, pkgname, uptime_sum FROM (
  SELECT pkgname, CAST(sum(uptime) AS BIGINT) AS uptime_sum FROM app_usage WHERE uptime IS NOT NULL GROUP BY pkgname
) ORDER BY uptime_sum DESC, pkgname LIMIT 20
"""

CLASSIFY_USAGE_SQL = """
SELECT aid, pkgname, uptime, coalesce(country, 'ZZ') AS country_or_zz,
       CASE WHEN uptime IS NULL THEN 'unknown' WHEN uptime < 0 THEN 'invalid' WHEN uptime < 60 THEN 'short'
            WHEN uptime < 3600 THEN 'normal' ELSE 'long' END AS class
FROM app_usage
"""

NORMALIZE_PACKAGE_NAMES_SQL = """
SELECT pkgname, CASE WHEN suffix(upper(pkgname), '.LITE') THEN upper(pkgname) ELSE upper(pkgname) || '.LITE' END
       AS normalized
FROM (SELECT DISTINCT pkgname FROM app_usage)
"""

USAGE_GROUPING_SETS_SQL = """
SELECT CAST(grouping(country, pkgname) AS INTEGER) AS gid, country, pkgname, count(*) AS runs,
       CAST(sum(uptime) AS BIGINT) AS uptime_sum
FROM app_usage GROUP BY GROUPING SETS ((country, pkgname), (country), (pkgname), ())
"""

USAGE_ROLLUP_SQL = """
SELECT CAST(grouping(country, pkgname) AS INTEGER) AS gid, country, pkgname, count(*) AS runs,
       CAST(sum(uptime) AS BIGINT) AS uptime_sum
FROM app_usage GROUP BY ROLLUP (country, pkgname)
"""

USAGE_SALTED_TOTALS_SQL = """
SELECT pkgname, count(*) AS runs, CAST(sum(uptime) AS BIGINT) AS uptime_sum, min(uptime) AS uptime_min,
       max(uptime) AS uptime_max, avg(uptime) AS uptime_avg
FROM app_usage GROUP BY pkgname
"""

USAGE_BUCKET_SAMPLE_SQL = """
SELECT aid, pkgname, uptime, country, gp FROM app_usage
WHERE CAST(('0x' || left(md5(aid), 8)) AS UBIGINT) % 16 = 0
"""

USAGE_EXPORT_TEXT_SQL = r"""
SELECT concat_ws(chr(1),
  coalesce(regexp_replace(aid, '([\\' || chr(1) || '])', '\\\1', 'g'), '\N'),
  coalesce(regexp_replace(pkgname, '([\\' || chr(1) || '])', '\\\1', 'g'), '\N'),
  coalesce(CAST(uptime AS VARCHAR), '\N'),
  coalesce(regexp_replace(country, '([\\' || chr(1) || '])', '\\\1', 'g'), '\N'),
  coalesce(regexp_replace(gp, '([\\' || chr(1) || '])', '\\\1', 'g'), '\N')) AS line
FROM app_usage
"""

USAGE_MULTI_EXPORT_SQL = """
SELECT 'cn' AS branch, aid, pkgname, uptime, country, gp FROM app_usage WHERE country = 'CN'
UNION ALL SELECT 'long', aid, pkgname, uptime, country, gp FROM app_usage WHERE uptime > 3600
UNION ALL SELECT 'launcher', aid, pkgname, uptime, country, gp FROM app_usage WHERE pkgname = 'com.example.launcher'
"""

USAGE_ROWS_SQL = "SELECT aid, pkgname, uptime, country, gp FROM app_usage"

USAGE_STATIC_INSERT_SQL = "SELECT aid, pkgname, uptime, country, gp FROM app_usage WHERE gp = '20260605'"

USAGE_DAILY_REPORT_SQL = """
SELECT gp, upper(trim(country, ' ')) AS country, count(DISTINCT aid) AS devices, count(*) AS runs,
       CAST(coalesce(sum(uptime) FILTER (WHERE uptime >= 0), 0) AS BIGINT) AS uptime
FROM (SELECT DISTINCT aid, pkgname, uptime, country, gp FROM app_usage WHERE gp IS NOT NULL) GROUP BY ALL
"""

USAGE_RETENTION_SQL = """
WITH seen AS (SELECT DISTINCT aid, CAST(try_strptime(gp, '%Y%m%d') AS DATE) AS day FROM app_usage
              WHERE regexp_full_match(gp, '[0-9]{8}') AND try_strptime(gp, '%Y%m%d') IS NOT NULL),
firsts AS (SELECT aid, min(day) AS first_day FROM seen GROUP BY aid),
sizes AS (SELECT first_day, count(*) AS devices FROM firsts GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS day_no, devices, count(*) AS active
FROM seen JOIN firsts USING (aid) JOIN sizes USING (first_day) GROUP BY ALL
"""

USAGE_GROWTH_SQL = """
WITH seen AS (SELECT DISTINCT pkgname, aid, CAST(try_strptime(gp, '%Y%m%d') AS DATE) AS day FROM app_usage
              WHERE regexp_full_match(gp, '[0-9]{8}') AND try_strptime(gp, '%Y%m%d') IS NOT NULL),
firsts AS (SELECT pkgname, aid, min(day) AS first_day FROM seen GROUP BY ALL),
here AS (SELECT s.pkgname, s.day, count(*) AS active, count(*) FILTER (s.day = first_day) AS new,
                count(*) FILTER (s.day > first_day AND y.day IS NULL) AS returned
         FROM seen s JOIN firsts f USING (pkgname, aid)
         LEFT JOIN seen y ON y.pkgname = s.pkgname AND y.aid = s.aid AND y.day = s.day - 1 GROUP BY ALL),
gone AS (SELECT y.pkgname, CAST(y.day + 1 AS DATE) AS day, count(*) AS lost FROM seen y
         WHERE y.day < (SELECT max(day) FROM seen)
           AND NOT EXISTS (FROM seen s WHERE s.pkgname = y.pkgname AND s.aid = y.aid AND s.day = y.day + 1) GROUP BY ALL)
SELECT pkgname, day, coalesce(active, 0) AS active, coalesce(new, 0) AS new, coalesce(returned, 0) AS returned,
       coalesce(lost, 0) AS lost
FROM here FULL JOIN gone USING (pkgname, day)
"""
