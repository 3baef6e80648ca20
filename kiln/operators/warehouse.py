"""Catalog tables: databases, managed and external tables, partition inserts, buckets and truncation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """A named database whose managed tables live under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)} LOCATION '{location}'")


def create_partitioned_table(spark: SparkSession, table: str, schema: str, partition_cols: Sequence[str],
                             fmt: str = "parquet", location: str | None = None) -> None:
    """An empty table partitioned by ``partition_cols``; with ``location`` it is external."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE {quote(table)} ({schema}) USING {fmt} PARTITIONED BY ({', '.join(partition_cols)}){where}"
    )


def save_table(df: DataFrame, table: str, partition_cols: Sequence[str] = (), location: str | None = None,
               mode: str = "errorifexists") -> None:
    """Store ``df`` as a catalog table; with ``location`` the table is external and dropping keeps its files."""
    writer = df.write.mode(mode)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)


def insert_dynamic_partitions(df: DataFrame, table: str) -> None:
    """Overwrite only the partitions present in ``df``; other partitions of the table survive."""
    spark = df.sparkSession
    ordered = df.select(*spark.table(table).columns)
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        ordered.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, previous)


def insert_rows(spark: SparkSession, source_view: str, table: str, partition: dict | None = None,
                overwrite: bool = False, if_not_exists: bool = False) -> None:
    """Append to, or replace, a table or one static partition from a view's rows."""
    verb = "INSERT OVERWRITE TABLE" if overwrite else "INSERT INTO"
    spec = ""
    if partition:
        spec = " PARTITION (" + ", ".join(f"{k} = '{v}'" for k, v in partition.items()) + ")"
    guard = " IF NOT EXISTS" if (overwrite and if_not_exists and partition) else ""
    cols = [c for c in spark.table(table).columns if not partition or c not in partition]
    spark.sql(f"{verb} {quote(table)}{spec}{guard} SELECT {', '.join(quote(c) for c in cols)} FROM {source_view}")


def partition_exists(spark: SparkSession, table: str, partition: dict) -> bool:
    spec = ", ".join(f"{k}='{v}'" for k, v in partition.items())
    return spark.sql(f"SHOW PARTITIONS {quote(table)} PARTITION ({spec})").count() > 0


def load_files(spark: SparkSession, path: str, table: str, partition: dict | None = None,
               overwrite: bool = False, fmt: str = "parquet") -> None:
    """Load files into a table or partition using the table's schema; the source files stay in place."""
    cols = [c for c in spark.table(table).columns if not partition or c not in partition]
    rows = spark.read.format(fmt).load(path).select(*cols)
    view = f"load_{abs(hash((path, table))) % 10**9}"
    rows.createOrReplaceTempView(view)
    insert_rows(spark, view, table, partition, overwrite=overwrite)
    spark.catalog.dropTempView(view)


def truncate_table(spark: SparkSession, table: str, partition: dict | None = None) -> None:
    """Empty a table or one partition."""
    spec = ""
    if partition:
        spec = " PARTITION (" + ", ".join(f"{k} = '{v}'" for k, v in partition.items()) + ")"
    spark.sql(f"TRUNCATE TABLE {quote(table)}{spec}")


def write_bucketed(df: DataFrame, table: str, cols: Sequence[str], n: int, sort_cols: Sequence[str] = (),
                   location: str | None = None) -> None:
    """Store ``df`` in ``n`` buckets by ``cols`` (Spark's bucket hash), sorted within buckets, as one file each."""
    writer = df.repartition(n, *cols).write.bucketBy(n, *cols)
    if sort_cols:
        writer = writer.sortBy(*sort_cols)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)


def define_view(spark: SparkSession, df_or_sql, name: str) -> DataFrame:
    """A named, session-scoped view of a DataFrame or query text."""
    df = spark.sql(df_or_sql) if isinstance(df_or_sql, str) else df_or_sql
    df.createOrReplaceTempView(name)
    return spark.table(name)
