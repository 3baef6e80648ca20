"""Running totals in an external database that a repeated batch leaves as they are."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.json import json_integer, parse_object
from kiln.streaming.deliveries import first_deliveries
from kiln.streaming.sinks import run_to_end, start

Connect = Callable[[], Any]


def create_totals(connect: Connect, table: str, keys: dict[str, str], sums: Sequence[str]) -> None:
    """Create a table of totals by ``keys`` (name to SQL type) unless it exists."""
    columns = [f"{k} {kind} NOT NULL" for k, kind in keys.items()] + [f"{s} BIGINT NOT NULL" for s in (*sums, "batch_id")]
    with closing(connect()) as store:
        store.cursor().execute(f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(columns)}, PRIMARY KEY ({', '.join(keys)}))")
        store.commit()


def add_to_totals(rows: DataFrame, batch_id: int, connect: Connect, table: str, keys: Sequence[str], sums: Sequence[str],
                  mark: str = "?") -> None:
    """Add ``rows`` (one per key) to the totals of a table made by ``create_totals``.

    Every partition opens one connection and commits once.  Each total keeps the number of the last batch that changed
    it, so a batch that is written again, in whole or after some partitions had committed, adds only what is missing.
    The table must belong to one stream with one checkpoint.  ``connect`` opens a DB-API connection to a database with
    ``INSERT ... ON CONFLICT``, such as PostgreSQL or SQLite, and ``mark`` is its sign for a parameter.
    """
    names = [*keys, *sums, "batch_id"]
    changes = [f"{s} = {table}.{s} + excluded.{s}" for s in sums] + ["batch_id = excluded.batch_id"]
    command = (
        f"INSERT INTO {table} ({', '.join(names)}) VALUES ({', '.join([mark] * len(names))}) "
        f"ON CONFLICT ({', '.join(keys)}) DO UPDATE SET {', '.join(changes)} WHERE {table}.batch_id < excluded.batch_id"
    )

    def write(part: Iterator[tuple]) -> None:
        values = [(*row, batch_id) for row in part]
        if values:
            with closing(connect()) as store:
                store.cursor().executemany(command, values)
                store.commit()

    rows.select(*keys, *sums).foreachPartition(write)


def read_totals(spark: SparkSession, connect: Connect, table: str, schema: str, split_by: str, parts: int = 4) -> DataFrame:
    """The rows of a table of totals, read by ``parts`` tasks that split it by the remainder of a whole-number column."""
    names = spark.createDataFrame([], schema).columns

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (int(p) for batch in batches for p in batch["id"]):
            with closing(connect()) as store:
                cursor = store.cursor()
                cursor.execute(f"SELECT {', '.join(names)} FROM {table} WHERE abs({split_by} % {parts}) = {part}")
                while rows := cursor.fetchmany(10_000):
                    yield pd.DataFrame(rows, columns=names)

    return spark.range(0, parts, 1, parts).mapInPandas(read, schema)


def city_revenue(orders: DataFrame, people: DataFrame, connect: Connect, checkpoint: str, table: str = "city_revenue",
                 delay_minutes: int = 2880) -> None:
    """Keep the orders and their amount per day and city of the buyer current in an external table.

    ``orders`` is a stream of records whose value is a JSON object with a whole ``amount``; others are skipped, and
    redelivered ones count once.  An order may be ``delay_minutes`` late.  ``people`` has uid, line_id and city; the highest line_id of a uid counts.  Orders of
    unknown buyers and cities go to the city ''.
    """
    create_totals(connect, table, {"day": "VARCHAR(10)", "city": "VARCHAR(1000)"}, ["orders", "amount"])
    cities = people.filter("uid IS NOT NULL").groupBy(F.col("uid").alias("key")).agg(F.max_by("city", "line_id").alias("city"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        sold = batch.select(
            F.to_date("ts").cast("string").alias("day"), "key", json_integer(parse_object("value"), "$.amount").alias("amount")
        ).filter("amount IS NOT NULL")
        # Added up per buyer first, so a frequent one is a few rows in the join.
        buyers = sold.groupBy("day", "key").agg(F.count("*").alias("orders"), F.sum("amount").alias("amount"))
        placed = buyers.join(cities, "key", "left").withColumn("city", F.coalesce("city", F.lit("")))
        totals = placed.groupBy("day", "city").agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
        add_to_totals(totals, batch_id, connect, table, ["day", "city"], ["orders", "amount"])

    run_to_end(start(first_deliveries(orders, delay_minutes), checkpoint, per_batch))
