"""Join jobs: order facts to product names from tagged files, and message records to people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.text import split_keep_inner
from kiln.operators.joins import (
    broadcast_lookup_join,
    equi_join,
    latest_per_key,
    null_bypass_join as bypass_join,
    null_salted_join as salted_left_join,
    shuffle_lookup_join,
)
from kiln.plans.people import people
from kiln.session import load_table, scratch_path
from kiln.sources.files import read_tagged, write_delimited

# Files whose name starts with this prefix hold order facts; every other file holds products.
FACT_PREFIX = "order"


def facts_and_products(join_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the folder's lines into facts ``(id, pid, amount)`` and products ``(pid, pname, file_name, line_no)``."""
    tagged = read_tagged(join_files, "file_name", {FACT_PREFIX: "facts"}, "products")
    fields = split_keep_inner("line", "\t")
    facts = tagged.filter(F.col("table") == "facts").select(
        F.try_element_at(fields, F.lit(1)).try_cast("bigint").alias("id"),
        F.nullif(F.try_element_at(fields, F.lit(2)), F.lit("")).alias("pid"),
        F.try_element_at(fields, F.lit(3)).try_cast("int").alias("amount"),
    )
    products = tagged.filter(F.col("table") == "products").select(
        F.nullif(F.substring_index("line", "\t", 1), F.lit("")).alias("pid"),
        F.when(F.instr("line", "\t") > 0, F.expr("substr(line, instr(line, '\t') + 1)")).alias("pname"),
        "file_name",
        "line_no",
    )
    return facts, products.filter(F.col("pid").isNotNull())


def latest_products(products: DataFrame) -> DataFrame:
    """One name per pid: the product line last by (file_name, line_no)."""
    return latest_per_key(products, "pid", ["file_name", "line_no"], ["pname"])


def reduce_side_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts left-joined to product names in a shuffle join; a missing product gives ``''``."""
    facts, products = facts_and_products(load_table(spark, data_dir, "join_files"))
    joined = shuffle_lookup_join(facts, latest_products(products), "pid", default="")
    joined = joined.select("id", "pid", F.coalesce("pname", F.lit("")).alias("pname"), "amount")
    written = write_delimited(joined, scratch_path(spark, "reduce-join"))
    return joined_lines(spark, written, ["id", "pid", "pname", "amount"])


def map_side_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts left-joined to product names against a broadcast product list; a missing product gives NULL.

    The rows are also written as text lines, where NULL and a product named ``null`` look alike.
    """
    facts, products = facts_and_products(load_table(spark, data_dir, "join_files"))
    joined = broadcast_lookup_join(facts, latest_products(products), "pid").select("id", "pname", "amount")
    write_delimited(joined, scratch_path(spark, "map-join"), null_text="null")
    return joined


def joined_lines(spark: SparkSession, path: str, cols: list[str]) -> DataFrame:
    """Read tab-separated join output, whose name column may itself hold tabs.

    The amount is read from the end of the line and the name is what lies between it and the first columns.  The text
    ``null`` is NULL, except as a name.
    """
    parts = F.split(F.col("value"), "\t", -1)
    lead = len(cols) - 2
    name = F.concat_ws("\t", F.slice(parts, lead + 1, F.size(parts) - lead - 1))
    fields = {c: F.nullif(parts.getItem(i), F.lit("null")) for i, c in enumerate(cols[:lead])}
    fields["id"] = fields["id"].cast("bigint")
    fields["pname"] = name
    fields["amount"] = F.nullif(F.element_at(parts, -1), F.lit("null")).cast("int")
    return spark.read.text(path).select(*[fields[c].alias(c) for c in cols])


def null_bypass_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain left join of facts to every product line; NULL-pid facts skip the shuffle."""
    facts, products = facts_and_products(load_table(spark, data_dir, "join_files"))
    return bypass_join(facts, products.select("pid", "pname"), "pid").select("id", "pid", "pname", "amount")


def _records_and_people(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    records = load_table(spark, data_dir, "topic_records").select("topic", "partition", "offset", "key")
    persons = people(load_table(spark, data_dir, "person_lines")).select(F.col("uid").alias("key"), "name")
    return records, persons


def equi_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join of records to people on user id, one row per matching person row."""
    records, persons = _records_and_people(spark, data_dir)
    return equi_join(records, persons, "key", "inner").select("topic", "partition", "offset", "key", "name")


def null_salted_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join of records to people with NULL and hot keys salted over many tasks."""
    records, persons = _records_and_people(spark, data_dir)
    return salted_left_join(records, persons, "key").select("topic", "partition", "offset", "key", "name")


JOIN_FILES_CTE = r"""
fl AS (SELECT string_split(line, chr(9)) AS p FROM join_files WHERE starts_with(file_name, 'order')),
facts AS (SELECT TRY_CAST(p[1] AS BIGINT) AS id, NULLIF(p[2], '') AS pid, TRY_CAST(p[3] AS INTEGER) AS amount FROM fl),
products AS (SELECT NULLIF(split_part(line, chr(9), 1), '') AS pid,
                    CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) END AS pname,
                    file_name, line_no
             FROM join_files WHERE NOT starts_with(file_name, 'order')),
latest AS (SELECT pid, arg_max_null(pname, struct_pack(f := file_name, l := line_no)) AS pname
           FROM products WHERE pid IS NOT NULL GROUP BY pid)
"""

REDUCE_SIDE_JOIN_SQL = "WITH " + JOIN_FILES_CTE + """
SELECT f.id, f.pid, coalesce(l.pname, '') AS pname, f.amount FROM facts f LEFT JOIN latest l ON f.pid = l.pid
"""

MAP_SIDE_JOIN_SQL = "WITH " + JOIN_FILES_CTE + """
SELECT f.id, l.pname, f.amount FROM facts f LEFT JOIN latest l ON f.pid = l.pid
"""

NULL_BYPASS_JOIN_SQL = "WITH " + JOIN_FILES_CTE + """
SELECT f.id, f.pid, p.pname, f.amount FROM facts f LEFT JOIN products p ON f.pid = p.pid
"""

PEOPLE_KEYS_CTE = r"""
p AS (SELECT line_id, TRY_CAST(line AS JSON) AS j FROM person_lines
      WHERE json_valid(line) AND json_type(TRY_CAST(line AS JSON)) = 'OBJECT'),
people AS (SELECT CASE WHEN json_type(j, '$.uid') = 'VARCHAR' THEN j ->> '$.uid' END AS uid,
                  CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j ->> '$.name' END AS name FROM p)
"""

EQUI_JOIN_FANOUT_SQL = "WITH " + PEOPLE_KEYS_CTE + """
SELECT r.topic, r.partition, r.offset, r.key, p.name FROM topic_records r JOIN people p ON r.key = p.uid
"""

NULL_SALTED_JOIN_SQL = "WITH " + PEOPLE_KEYS_CTE + """
SELECT r.topic, r.partition, r.offset, r.key, p.name FROM topic_records r LEFT JOIN people p ON r.key = p.uid
"""
