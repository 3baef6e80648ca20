"""Versioned wide-column table jobs over the ``cell_changes`` log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import cells as C
from kiln.operators.layout import key_split_points as split_points, partition_by_ranges, spread_keys
from kiln.operators.ordering import with_position
from kiln.session import load_table, scratch_path

# Version limits per column family (families not listed keep one version).
FAMILY_VERSION_LIMITS = {"c_f1": 3, "c_f2": 1, "web": 5}

# Columns of the wide export: output name -> (family, qualifier).
WIDE_COLUMNS = {
    "name": ("c_f1", "name"), "age": ("c_f1", "age"), "sex": ("c_f1", "sex"), "city": ("c_f1", "city"),
    "cert_no": ("c_f2", "cert_no"), "cert_type": ("c_f2", "cert_type"),
}

DAY_MS = 86_400_000


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "cell_changes")


def cells_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest visible value of every cell."""
    return C.latest(_changes(spark, data_dir)).select(*C.CELL, "ts", "seq", "value")


def cells_as_of(spark: SparkSession, data_dir: str, as_of: int = 1_781_049_600_000) -> DataFrame:
    """The visible cells as they were at a past timestamp (2026-06-10 00:00 UTC unless given)."""
    return C.latest_as_of(_changes(spark, data_dir), as_of).select(*C.CELL, "ts", "seq", "value")


def cells_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of every cell with the time span in which it held."""
    return C.history(_changes(spark, data_dir)).select(*C.CELL, "valid_from", "valid_to", "value")


def cells_get_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every deleted place holds now: each delete is a get request for its row, family or column."""
    changes = _changes(spark, data_dir)
    deletes = C.distinct_changes(changes.filter(F.col("op").startswith("delete_")))
    requests = deletes.select(
        F.col("seq").alias("request"), F.substring_index("op", "_", -1).alias("scope"), *C.CELL
    )
    return C.get_batch(changes, requests)


def cells_versions(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each cell's newest ``min(n, family limit)`` visible versions."""
    kept = C.newest_versions(C.versions(_changes(spark, data_dir)), n, FAMILY_VERSION_LIMITS, default_limit=1)
    return kept.select(*C.CELL, F.col("version").cast("int"), "ts", "value")


def cells_get(spark: SparkSession, data_dir: str, keys=("id1", "id12", "id20", "nope"), family: str = "c_f1") -> DataFrame:
    """Latest cells of one family for a list of row keys; missing rows give nothing."""
    return C.get_rows(_changes(spark, data_dir), keys, family).select(*C.CELL, "ts", "value")


def cells_scan_range(spark: SparkSession, data_dir: str, start: str = "id2", stop: str = "id3", limit: int = 1000) -> DataFrame:
    """Latest cells of the first ``limit`` rows in ``[start, stop)``, numbered in scan order."""
    picked = C.scan_range(_changes(spark, data_dir), start, stop, limit)
    return with_position(picked, C.scan_order(), "pos").select("pos", *C.CELL, "ts", "value")


def cells_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every latest cell as one text line in scan order, written as text."""
    cells = C.latest(_changes(spark, data_dir))
    lines = with_position(cells.select(*C.CELL, C.dump_line(cells).alias("line")), C.scan_order(), "pos")
    path = scratch_path(spark, "dump")
    lines.sortWithinPartitions("pos").select(F.col("line").alias("value")).write.text(path)
    return lines.select("pos", "line")


def cells_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter columns (web:views, web:clicks) as sums of their put deltas."""
    return C.increments(_changes(spark, data_dir), "web", ["views", "clicks"])


def cells_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of live rows and live cells."""
    cells = C.latest(_changes(spark, data_dir))
    return cells.agg(F.count_distinct("row_key").alias("rows"), F.count(F.lit(1)).alias("cells"))


def cells_purge(spark: SparkSession, data_dir: str, versions: int = 3, ttl_ms: int = 7 * DAY_MS,
                as_of: int = 1781481600000) -> DataFrame:
    """Retention: keep each cell's newest visible versions younger than the TTL, written to a new location."""
    vers = C.versions(_changes(spark, data_dir)).filter(F.col("ts") >= as_of - ttl_ms)
    kept = C.newest_versions(vers, versions).select(
        *C.CELL, "ts", "seq", F.lit("put").alias("op"), "value"
    )
    path = scratch_path(spark, "purged")
    kept.write.parquet(path)
    return spark.read.parquet(path).select(*C.CELL, "ts", "seq", "value")


def cells_filter_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest cells passing all-of (A and B) or one-of (A or C) compare-filter lists."""
    cells = C.latest(_changes(spark, data_dir))
    a = C.compare_flag(cells, "value", "=", "binary", "110125")
    b = C.compare_flag(cells, "qualifier", "=", "regex", "^cert")
    c = C.compare_flag(cells, "value", "=", "substring", "ab")
    flagged = cells.withColumn("all_of", C.filter_list([a, b], "all")).withColumn("one_of", C.filter_list([a, c], "one"))
    return flagged.filter(F.col("all_of") | F.col("one_of")).select(*C.CELL, "value", "all_of", "one_of")


def cells_dependent_column(spark: SparkSession, data_dir: str, family: str = "c_f1", qualifier: str = "name") -> DataFrame:
    """Versions sharing (row, ts) with a version of a reference column, the reference included."""
    vers = C.versions(_changes(spark, data_dir))
    return C.dependent_versions(vers, family, qualifier).select(*C.CELL, "ts", "value")


def cells_where_column(spark: SparkSession, data_dir: str, family: str = "c_f1", qualifier: str = "sex",
                       value: str = "m") -> DataFrame:
    """Whole rows whose latest tested column equals ``value``, without the tested column."""
    cells = C.latest(_changes(spark, data_dir))
    return C.where_column(cells, family, qualifier, F.col("value") == value).select(*C.CELL, "value")


def cells_prefix_filter(spark: SparkSession, data_dir: str, row_prefix: str = "id12", column_prefix: str = "c") -> DataFrame:
    """Latest cells whose row key and qualifier start with the given prefixes."""
    changes = _changes(spark, data_dir).filter(F.col("row_key").startswith(row_prefix))
    cells = C.latest(changes).filter(F.col("qualifier").startswith(column_prefix))
    return cells.select(*C.CELL, "ts", "value")


def cells_at_timestamps(spark: SparkSession, data_dir: str, step_ms: int = 3_600_000) -> DataFrame:
    """Visible versions whose timestamp is a whole multiple of ``step_ms``."""
    vers = C.versions(_changes(spark, data_dir))
    return C.at_timestamps(vers, F.col("ts") % step_ms == 0).select(*C.CELL, "ts", "value")


def cells_first_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first latest cell of each row in scan order."""
    return C.first_per_row(C.latest(_changes(spark, data_dir)))


def _short_value(max_len: int = 100):
    return F.coalesce(F.length("value") <= max_len, F.lit(False))


def cells_skip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows all of whose latest cells have values of at most 100 characters."""
    cells = C.latest(_changes(spark, data_dir))
    return C.skip_rows(cells, _short_value()).select(*C.CELL, "value")


def cells_while_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest cells in scan order up to (not including) the first with a value over 100 characters."""
    cells = C.latest(_changes(spark, data_dir))
    kept = C.while_match(cells, _short_value())
    return with_position(kept, C.scan_order(), "pos").select("pos", *C.CELL, "value")


def cells_page(spark: SparkSession, data_dir: str, after_key: str = "id5", size: int = 50) -> DataFrame:
    """Latest cells of the ``size`` rows that follow ``after_key``."""
    return C.page_after(_changes(spark, data_dir), after_key, size).select(*C.CELL, "ts", "value")


def cells_diff(spark: SparkSession, data_dir: str, cut_ts: int = 1780876800000) -> DataFrame:
    """Differences between the table as of ``cut_ts`` (exclusive) and now."""
    changes = _changes(spark, data_dir)
    left = C.latest(changes.filter(F.col("ts") < cut_ts))
    right = C.latest(changes)
    return C.diff(left, right)


def cells_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log copied with its full history to a new location, read back."""
    return C.cells_copy(_changes(spark, data_dir), scratch_path(spark, "cell-copy")).select(*C.CHANGE_COLUMNS)


def cells_export_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest cells merged into one record per row (six listed columns) and written as ORC."""
    wide = C.to_wide(C.latest(_changes(spark, data_dir)), WIDE_COLUMNS)
    path = scratch_path(spark, "wide")
    wide.write.orc(path)
    return spark.read.orc(path).select("row_key", *WIDE_COLUMNS)


def key_split_points(spark: SparkSession, data_dir: str, prefix_len: int = 4, n: int = 8) -> DataFrame:
    """Boundaries of ``n`` balanced row-key ranges from a histogram of key prefixes."""
    return split_points(_changes(spark, data_dir), "row_key", prefix_len, n)


# Row-key split points of the range layout.
RANGE_SPLITS = ["id2", "id4", "id6", "id8"]


def range_partition_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change with its row-key range number, written one folder per range."""
    ranged = partition_by_ranges(_changes(spark, data_dir).select("seq", "row_key"), "row_key", RANGE_SPLITS)
    path = scratch_path(spark, "ranges")
    ranged.write.partitionBy("range_no").parquet(path)
    return spark.read.parquet(path).select("seq", "row_key", F.col("range_no").cast("int"))


def spread_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change rekeyed by an MD5 prefix and by reversal."""
    return spread_keys(_changes(spark, data_dir).select("seq", "row_key"), "row_key")


VISIBLE_CELLS_CTE = """
c AS (SELECT DISTINCT ON (seq) * FROM cell_changes),
puts AS (SELECT * FROM c WHERE op = 'put' AND family IS NOT NULL AND qualifier IS NOT NULL),
dr AS (SELECT row_key, max(ts) AS t FROM c WHERE op = 'delete_row' GROUP BY row_key),
dfm AS (SELECT row_key, family, max(ts) AS t FROM c WHERE op = 'delete_family' GROUP BY row_key, family),
dcl AS (SELECT row_key, family, qualifier, max(ts) AS t FROM c WHERE op = 'delete_column'
        GROUP BY row_key, family, qualifier),
vis AS (SELECT p.* FROM puts p
        LEFT JOIN dr ON p.row_key = dr.row_key
        LEFT JOIN dfm ON p.row_key = dfm.row_key AND p.family = dfm.family
        LEFT JOIN dcl ON p.row_key = dcl.row_key AND p.family = dcl.family AND p.qualifier = dcl.qualifier
        WHERE (dr.t IS NULL OR p.ts > dr.t) AND (dfm.t IS NULL OR p.ts > dfm.t) AND (dcl.t IS NULL OR p.ts > dcl.t)),
versions AS (SELECT row_key, family, qualifier, ts, max(seq) AS seq, arg_max_null(value, seq) AS value FROM vis
             GROUP BY row_key, family, qualifier, ts),
latest AS (SELECT row_key, family, qualifier, max(ts) AS ts, arg_max(seq, ts) AS seq, arg_max_null(value, ts) AS value
           FROM versions GROUP BY row_key, family, qualifier)
"""

CELLS_LATEST_SQL = "WITH " + VISIBLE_CELLS_CTE + "SELECT row_key, family, qualifier, ts, seq, value FROM latest"

CELLS_AS_OF_SQL = CELLS_LATEST_SQL.replace("* FROM cell_changes", "* FROM cell_changes WHERE ts <= 1781049600000")

CELLS_HISTORY_SQL = "WITH " + VISIBLE_CELLS_CTE + """,
stamps AS (SELECT row_key, family, qualifier, ts, arg_max_null(value, seq) AS value FROM puts GROUP BY ALL),
ends AS (SELECT row_key, family, qualifier, ts, op FROM c WHERE op <> 'put'),
next_stamps AS (SELECT *, lead(ts) OVER (PARTITION BY row_key, family, qualifier ORDER BY ts) AS next FROM stamps),
spans AS (
  SELECT s.row_key, s.family, s.qualifier, s.ts AS valid_from, least(any_value(s.next), min(e.ts)) AS valid_to,
         any_value(s.value) AS value
  FROM next_stamps s LEFT JOIN ends e ON e.row_key = s.row_key AND e.ts >= s.ts AND (e.op = 'delete_row'
    OR e.family = s.family AND (e.op = 'delete_family' OR e.op = 'delete_column' AND e.qualifier = s.qualifier))
  GROUP BY ALL)
SELECT * FROM spans WHERE valid_to IS NULL OR valid_to > valid_from
"""

CELLS_GET_BATCH_SQL = "WITH " + VISIBLE_CELLS_CTE + """
SELECT d.seq AS request, l.row_key, l.family, l.qualifier, l.ts, l.value
FROM c d JOIN latest l ON d.row_key = l.row_key AND (d.op = 'delete_row' OR d.op = 'delete_family' AND d.family = l.family
  OR d.op = 'delete_column' AND d.family = l.family AND d.qualifier = l.qualifier)
"""

CELLS_VERSIONS_SQL = "WITH " + VISIBLE_CELLS_CTE + """
SELECT row_key, family, qualifier, CAST(version AS INTEGER) AS version, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS version FROM versions)
WHERE version <= least(3, CASE family WHEN 'c_f1' THEN 3 WHEN 'c_f2' THEN 1 WHEN 'web' THEN 5 ELSE 1 END)
"""

CELLS_GET_SQL = "WITH " + VISIBLE_CELLS_CTE + """
SELECT row_key, family, qualifier, ts, value FROM latest
WHERE row_key IN ('id1', 'id12', 'id20', 'nope') AND family = 'c_f1'
"""

CELLS_SCAN_RANGE_SQL = "WITH " + VISIBLE_CELLS_CTE + """,
keys AS (SELECT DISTINCT row_key FROM latest WHERE row_key >= 'id2' AND row_key < 'id3' ORDER BY row_key LIMIT 1000)
SELECT row_number() OVER (ORDER BY row_key, family, qualifier) AS pos, row_key, family, qualifier, ts, value
FROM latest WHERE row_key IN (SELECT row_key FROM keys)
"""

CELLS_DUMP_SQL = "WITH " + VISIBLE_CELLS_CTE + """
SELECT row_number() OVER (ORDER BY row_key, family, qualifier) AS pos,
       row_key || chr(9) || 'column=' || family || ':' || qualifier || ', timestamp=' || CAST(ts AS VARCHAR)
       || ', value=' || coalesce(value, '') AS line
FROM latest
"""

CELLS_INCREMENT_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM cell_changes)
SELECT row_key, family, qualifier, CAST(sum(TRY_CAST(value AS BIGINT)) AS BIGINT) AS counter FROM c
WHERE op = 'put' AND family = 'web' AND qualifier IN ('views', 'clicks') AND regexp_full_match(value, '-?[0-9]+')
  AND TRY_CAST(value AS BIGINT) IS NOT NULL
GROUP BY row_key, family, qualifier
"""

CELLS_COUNT_SQL = "WITH " + VISIBLE_CELLS_CTE + "SELECT count(DISTINCT row_key) AS rows, count(*) AS cells FROM latest"

CELLS_PURGE_SQL = "WITH " + VISIBLE_CELLS_CTE + """
SELECT row_key, family, qualifier, ts, seq, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS n FROM versions
  WHERE ts >= 1781481600000 - 604800000)
WHERE n <= 3
"""

CELLS_FILTER_LIST_SQL = "WITH " + VISIBLE_CELLS_CTE + """,
f AS (SELECT *, coalesce(value = '110125', false) AS a, coalesce(regexp_matches(qualifier, '^cert'), false) AS b,
             coalesce(contains(lower(value), 'ab'), false) AS cc FROM latest)
SELECT row_key, family, qualifier, value, a AND b AS all_of, a OR cc AS one_of FROM f WHERE (a AND b) OR (a OR cc)
"""

CELLS_DEPENDENT_COLUMN_SQL = "WITH " + VISIBLE_CELLS_CTE + """
SELECT v.row_key, v.family, v.qualifier, v.ts, v.value FROM versions v
WHERE EXISTS (SELECT 1 FROM versions r WHERE r.family = 'c_f1' AND r.qualifier = 'name'
              AND r.row_key = v.row_key AND r.ts = v.ts)
"""

CELLS_WHERE_COLUMN_SQL = "WITH " + VISIBLE_CELLS_CTE + """
SELECT row_key, family, qualifier, value FROM latest
WHERE row_key IN (SELECT row_key FROM latest WHERE family = 'c_f1' AND qualifier = 'sex' AND value = 'm')
  AND NOT (family = 'c_f1' AND qualifier = 'sex')
"""

CELLS_PREFIX_FILTER_SQL = "WITH " + VISIBLE_CELLS_CTE + """
SELECT row_key, family, qualifier, ts, value FROM latest WHERE starts_with(row_key, 'id12') AND starts_with(qualifier, 'c')
"""

CELLS_AT_TIMESTAMPS_SQL = "WITH " + VISIBLE_CELLS_CTE + """
SELECT row_key, family, qualifier, ts, value FROM versions WHERE ts % 3600000 = 0
"""

CELLS_FIRST_PER_ROW_SQL = "WITH " + VISIBLE_CELLS_CTE + """
SELECT row_key, family, qualifier, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY family, qualifier) AS n FROM latest) WHERE n = 1
"""

CELLS_SKIP_ROWS_SQL = "WITH " + VISIBLE_CELLS_CTE + """
SELECT row_key, family, qualifier, value FROM latest
WHERE row_key NOT IN (SELECT row_key FROM latest WHERE NOT coalesce(length(value) <= 100, false))
"""

CELLS_WHILE_MATCH_SQL = "WITH " + VISIBLE_CELLS_CTE + """,
o AS (SELECT *, row_number() OVER (ORDER BY row_key, family, qualifier) AS pos FROM latest),
stop AS (SELECT min(pos) AS p FROM o WHERE NOT coalesce(length(value) <= 100, false))
SELECT pos, row_key, family, qualifier, value FROM o WHERE pos < coalesce((SELECT p FROM stop), 9223372036854775807)
"""

CELLS_PAGE_SQL = "WITH " + VISIBLE_CELLS_CTE + """,
keys AS (SELECT DISTINCT row_key FROM latest WHERE row_key > 'id5' ORDER BY row_key LIMIT 50)
SELECT row_key, family, qualifier, ts, value FROM latest WHERE row_key IN (SELECT row_key FROM keys)
"""

CELLS_DIFF_SQL = """
WITH l AS (""" + CELLS_LATEST_SQL.replace("FROM cell_changes", "FROM cell_changes WHERE ts < 1780876800000") + """),
r AS (""" + CELLS_LATEST_SQL + """)
SELECT coalesce(l.row_key, r.row_key) AS row_key, coalesce(l.family, r.family) AS family,
       coalesce(l.qualifier, r.qualifier) AS qualifier,
       CASE WHEN r.row_key IS NULL THEN 'only_left' WHEN l.row_key IS NULL THEN 'only_right' ELSE 'changed' END AS change,
       l.value AS left_value, r.value AS right_value
FROM l FULL JOIN r ON l.row_key = r.row_key AND l.family = r.family AND l.qualifier = r.qualifier
WHERE l.row_key IS NULL OR r.row_key IS NULL OR l.value IS DISTINCT FROM r.value
"""

CELLS_EXPORT_WIDE_SQL = "WITH " + VISIBLE_CELLS_CTE + """
SELECT row_key,
  max(value) FILTER (WHERE family = 'c_f1' AND qualifier = 'name') AS name,
  max(value) FILTER (WHERE family = 'c_f1' AND qualifier = 'age') AS age,
  max(value) FILTER (WHERE family = 'c_f1' AND qualifier = 'sex') AS sex,
  max(value) FILTER (WHERE family = 'c_f1' AND qualifier = 'city') AS city,
  max(value) FILTER (WHERE family = 'c_f2' AND qualifier = 'cert_no') AS cert_no,
  max(value) FILTER (WHERE family = 'c_f2' AND qualifier = 'cert_type') AS cert_type
FROM latest
WHERE (family = 'c_f1' AND qualifier IN ('name', 'age', 'sex', 'city')) OR (family = 'c_f2' AND qualifier IN ('cert_no', 'cert_type'))
GROUP BY row_key
"""

KEY_SPLIT_POINTS_SQL = """
WITH h AS (SELECT left(row_key, 4) AS prefix, count(*) AS c FROM cell_changes GROUP BY 1),
t AS (SELECT sum(c) AS total FROM h),
cum AS (SELECT prefix, sum(c) OVER (ORDER BY prefix ROWS UNBOUNDED PRECEDING) AS cum FROM h)
SELECT CAST(i AS INTEGER) AS split_no, (SELECT min(prefix) FROM cum, t WHERE cum.cum * 8 >= i * t.total) AS boundary
FROM range(1, 8) r(i)
"""

RANGE_PARTITION_CELLS_SQL = """
SELECT seq, row_key, CAST((row_key >= 'id2')::INT + (row_key >= 'id4')::INT + (row_key >= 'id6')::INT
                          + (row_key >= 'id8')::INT AS INTEGER) AS range_no FROM cell_changes
"""

SPREAD_HOT_KEYS_SQL = """
SELECT seq, row_key, left(md5(row_key), 8) || '_' || row_key AS md5_key, reverse(row_key) AS reversed_key FROM cell_changes
"""

CELLS_COPY_SQL = "SELECT row_key, family, qualifier, ts, seq, op, value FROM cell_changes"
