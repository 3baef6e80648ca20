"""Bundle pricing over a forest of items and bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.operators.trees import bundle_rollup
from kiln.session import load_table


def bundle_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of every node; nodes on or under a cycle get NULL."""
    return bundle_rollup(load_table(spark, data_dir, "bundle_nodes"))


BUNDLE_PRICES_SQL = """
WITH RECURSIVE n AS (
  SELECT b.id, CASE WHEN EXISTS (SELECT 1 FROM bundle_nodes p WHERE p.id = b.parent_id) THEN b.parent_id END AS parent,
         (CASE WHEN EXISTS (SELECT 1 FROM bundle_nodes c WHERE c.parent_id = b.id) THEN 0 ELSE coalesce(b.price, 0) END)
           - b.discount AS v
  FROM bundle_nodes b),
up(node, anc, depth) AS (
  SELECT id, parent, 1 FROM n WHERE parent IS NOT NULL
  UNION ALL
  SELECT up.node, n.parent, up.depth + 1 FROM up JOIN n ON up.anc = n.id
  WHERE n.parent IS NOT NULL AND up.depth <= (SELECT count(*) FROM bundle_nodes)),
cyc AS (SELECT DISTINCT node FROM up WHERE depth > (SELECT count(*) FROM bundle_nodes)),
sums AS (SELECT anc, sum(v) AS s FROM (SELECT DISTINCT node, anc FROM up) u JOIN n ON n.id = u.node GROUP BY anc)
SELECT n.id, CASE WHEN n.id IN (SELECT node FROM cyc) THEN NULL ELSE CAST(n.v + coalesce(s.s, 0) AS BIGINT) END AS cost
FROM n LEFT JOIN sums s ON s.anc = n.id
"""
