"""Message log jobs in batch: resume offsets, compacted values and timestamped values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.aggregates import latest_by_key, next_offsets
from kiln.session import load_table
from kiln.streaming.transforms import stamp_value


def consumer_next_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume position per consumer group, topic and partition."""
    commits = load_table(spark, data_dir, "consumer_commits")
    return next_offsets(commits, ["group_id", "topic", "partition"])


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consumer group, topic and partition: records after the resume position (log end minus next offset)."""
    resume = consumer_next_offsets(spark, data_dir)
    ends = load_table(spark, data_dir, "topic_records").groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset")
    )
    joined = resume.join(ends, ["topic", "partition"], "left")
    return joined.select(
        "group_id", "topic", "partition", "next_offset", "end_offset",
        (F.col("end_offset") - F.col("next_offset")).alias("lag"),
    )


def latest_value_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of each (topic, key); a NULL latest value deletes the key."""
    records = load_table(spark, data_dir, "topic_records").filter(F.col("key").isNotNull())
    current = latest_by_key(records, ["topic", "key"], ["ts", "partition", "offset"], "value")
    return current.filter(F.col("value").isNotNull()).select("topic", "key", "value")


def stamp_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's value prefixed with its epoch milliseconds and a comma."""
    records = load_table(spark, data_dir, "topic_records")
    return stamp_value(records).select("topic", "partition", "offset", "key", "value")


CONSUMER_NEXT_OFFSETS_SQL = """
SELECT group_id, topic, partition, max("offset") + 1 AS next_offset FROM consumer_commits
GROUP BY group_id, topic, partition
"""

LATEST_VALUE_PER_KEY_SQL = """
SELECT topic, key, value FROM (
  SELECT topic, key, arg_max_null(value, struct_pack(t := ts, p := partition, o := "offset")) AS value
  FROM topic_records WHERE key IS NOT NULL GROUP BY topic, key) WHERE value IS NOT NULL
"""

STAMP_RECORDS_SQL = """
SELECT topic, partition, "offset", key,
       CAST(floor(epoch_us(ts) / 1000) AS BIGINT)::VARCHAR || ',' || value AS value FROM topic_records
"""

CONSUMER_LAG_SQL = """
WITH r AS (SELECT group_id, topic, partition, max("offset") + 1 AS next_offset FROM consumer_commits
           GROUP BY group_id, topic, partition),
e AS (SELECT topic, partition, max("offset") + 1 AS end_offset FROM topic_records GROUP BY topic, partition)
SELECT r.group_id, r.topic, r.partition, r.next_offset, e.end_offset, e.end_offset - r.next_offset AS lag
FROM r LEFT JOIN e ON r.topic = e.topic AND r.partition = e.partition
"""
