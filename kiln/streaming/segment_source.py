"""A user-defined stream source over a log stored as segment files, one folder per topic partition.

Layout: ``<root>/topic=<t>/partition=<p>/<segment>.parquet``; segments of a partition sort by name in
write order.  A partition's offset is the number of its segments already delivered, so the source's
offset is a map ``"t/p" -> n``.  Planning lists folders only; executors read the new segments with Arrow
and return Arrow batches, so no row passes through Python one by one.
"""

from __future__ import annotations

import os

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SEGMENT_SCHEMA = "topic string, partition int, offset bigint, key string, value string, ts timestamp"


def _segments(root: str) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for topic_dir in sorted(os.listdir(root)):
        if not topic_dir.startswith("topic="):
            continue
        for part_dir in sorted(os.listdir(os.path.join(root, topic_dir))):
            if not part_dir.startswith("partition="):
                continue
            folder = os.path.join(root, topic_dir, part_dir)
            files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
            out[f"{topic_dir[6:]}/{part_dir[10:]}"] = [os.path.join(folder, f) for f in files]
    return out


class SegmentPartition(InputPartition):
    """One segment file, so that the new segments of a busy partition are read side by side."""

    def __init__(self, topic: str, partition: int, path: str):
        super().__init__(None)
        self.topic, self.partition, self.path = topic, partition, path


class SegmentStreamReader(DataSourceStreamReader):
    def __init__(self, root: str):
        self.root = root

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return {tp: len(files) for tp, files in _segments(self.root).items()}

    def partitions(self, start: dict, end: dict):
        listing = _segments(self.root)
        parts = []
        for tp, upto in sorted(end.items()):
            done = start.get(tp, 0)
            if upto > done:
                topic, partition = tp.rsplit("/", 1)
                parts += [SegmentPartition(topic, int(partition), path) for path in listing[tp][done:upto]]
        return parts

    def read(self, partition: SegmentPartition):
        import pyarrow as pa
        import pyarrow.parquet as pq

        table = pq.read_table(partition.path, columns=["offset", "key", "value", "ts"])
        n = table.num_rows
        yield from pa.table({
            "topic": pa.array([partition.topic] * n, pa.string()),
            "partition": pa.array([partition.partition] * n, pa.int32()),
            "offset": table.column("offset").cast(pa.int64()),
            "key": table.column("key").cast(pa.string()),
            "value": table.column("value").cast(pa.string()),
            "ts": table.column("ts").cast(pa.timestamp("us", tz="UTC")),
        }).to_batches()

    def commit(self, end: dict) -> None:
        pass


class SegmentLogSource(DataSource):
    """``spark.readStream.format("segment_log").load(root)``: a partitioned log of segment files."""

    @classmethod
    def name(cls) -> str:
        return "segment_log"

    def schema(self) -> str:
        return SEGMENT_SCHEMA

    def streamReader(self, schema):
        return SegmentStreamReader(self.options["path"])


def register(spark) -> None:
    """Make the source available as ``format("segment_log")``."""
    spark.dataSource.register(SegmentLogSource)
