"""Person JSON lines: typed loads, SQL filters, nested columns, per-city lists and user functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.columns import collect_typed
from kiln.functions.compute import with_computed_once
from kiln.functions.json import json_integer, json_string, parse_object
from kiln.operators.aggregates import collect_matching
from kiln.operators.udfs import make_append_salt, register_udf
from kiln.session import load_table


def parsed_people(person_lines: DataFrame) -> DataFrame:
    """Lines that are complete JSON objects, with the object as variant ``_v``; other lines are skipped."""
    return with_computed_once(person_lines, {"_v": parse_object("line")}).filter(F.col("_v").isNotNull())


def people(person_lines: DataFrame) -> DataFrame:
    """``line_id, uid, name, age, city`` of every JSON-object line; age only when it is a JSON integer."""
    v = F.col("_v")
    return parsed_people(person_lines).select(
        "line_id",
        json_string(v, "$.uid").alias("uid"),
        json_string(v, "$.name").alias("name"),
        json_integer(v, "$.age", "int").alias("age"),
        json_string(v, "$.address.city").alias("city"),
    )


def people_sql_filter(spark: SparkSession, data_dir: str, min_age: int = 20) -> DataFrame:
    """Adults older than ``min_age`` selected with SQL over a named view of the typed people."""
    typed = people(load_table(spark, data_dir, "person_lines")).select("line_id", "uid", "name", "age")
    view = "people_typed"
    typed.createOrReplaceTempView(view)
    return spark.sql(f"SELECT line_id, uid, name, age FROM {view} WHERE age > {int(min_age)}")


def collect_matching_names(spark: SparkSession, data_dir: str, letter: str = "h") -> DataFrame:
    """Per city (NULL is a group), every name containing ``letter``, repeats kept, sorted by bytes."""
    typed = people(load_table(spark, data_dir, "person_lines"))
    return collect_matching(typed, ["city"], "name", F.col("name").contains(letter), "names")


def append_salt_udf(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Names with a random number in [0, 10) appended by a vectorized function registered for SQL."""
    fn = make_append_salt(seed)
    register_udf(spark, "append_salt", fn)
    typed = people(load_table(spark, data_dir, "person_lines"))
    return typed.select("line_id", "name", fn(F.col("name"), F.col("line_id")).alias("salted"))


def mixed_list_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the mixed-type ``scores`` list keep the JSON integers, in order, plus one."""
    parsed = parsed_people(load_table(spark, data_dir, "person_lines"))
    items = F.coalesce(F.try_variant_get("_v", "$.scores", "array<variant>"), F.array().cast("array<variant>"))
    plus_one = collect_typed(items, fn=lambda x: x + 1)
    return parsed.select("line_id", plus_one.alias("plus_one"))


PEOPLE_CTE = r"""
p AS (SELECT line_id, TRY_CAST(line AS JSON) AS j FROM person_lines
      WHERE json_valid(line) AND json_type(TRY_CAST(line AS JSON)) = 'OBJECT'),
people AS (SELECT line_id,
  CASE WHEN json_type(j, '$.uid') = 'VARCHAR' THEN j ->> '$.uid' END AS uid,
  CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j ->> '$.name' END AS name,
  CASE WHEN json_type(j, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.age' AS INTEGER) END AS age,
  CASE WHEN json_type(j, '$.address.city') = 'VARCHAR' THEN j ->> '$.address.city' END AS city
  FROM p)
"""

PEOPLE_SQL_FILTER_SQL = "WITH " + PEOPLE_CTE + "SELECT line_id, uid, name, age FROM people WHERE age > 20"

COLLECT_MATCHING_NAMES_SQL = (
    "WITH " + PEOPLE_CTE + "SELECT city, list_sort(list(name)) AS names FROM people "
    "WHERE contains(name, 'h') GROUP BY city"
)

MIXED_LIST_TYPED_SQL = "WITH " + PEOPLE_CTE.split("people AS")[0].rstrip().rstrip(",") + r"""
SELECT line_id, CAST(coalesce(list_transform(list_filter(
         CASE WHEN json_type(j, '$.scores') = 'ARRAY' THEN CAST(j -> '$.scores' AS JSON[]) END,
         lambda x: json_type(x) IN ('BIGINT', 'UBIGINT')), lambda x: CAST(x AS BIGINT) + 1), []) AS BIGINT[]) AS plus_one
FROM p
"""
