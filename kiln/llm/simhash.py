"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.components import components
from kiln.llm.tables import sorted_groups, stored, whole_text

HASH_SEED = 42


def fingerprint(text: str, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of a whole text: each bit is set if it is in over half of the shingle hashes.

    Words are what ASCII white space separates, with A-Z in lower case.  A text with fewer words than a shingle is one
    shingle; one without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint (long) of each text; NULL counts as empty."""

    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(name, F.pandas_udf(each, "long")(whole_text()))


def tree_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Pairs of positions that join all ``values`` linked through at most ``radius`` differing bits.

    A BK-tree holds the values: a child hangs on the edge of its distance from the parent, so only edges within
    ``radius`` of a new value's own distance can lead to its neighbours.  What hangs on an edge of at most
    ``radius`` is linked with the parent already, and is skipped once the new value is too.
    """
    children: list[dict[int, int]] = [{}]
    leader = [0]

    def lead(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    for new in range(1, len(values)):
        value = values[new]
        leader.append(new)
        children.append({})
        search = [0]
        while search:
            node = search.pop()
            distance = (values[node] ^ value).bit_count()
            own, other = lead(new), lead(node)
            if distance <= radius and own != other:
                leader[max(own, other)] = min(own, other)
                yield node, new
            for edge, child in children[node].items():
                if abs(edge - distance) <= radius and not (edge <= radius and lead(new) == lead(node)):
                    search.append(child)
        node = 0
        while (child := children[node].get(edge := (values[node] ^ value).bit_count())) is not None:
            node = child
        children[node][edge] = new


def near_links(marks: DataFrame, radius: int, blocks: int | None = None) -> DataFrame:
    """Links ``a, b`` that join all rows of ``id, fingerprint`` within ``radius`` differing bits of each other.

    The 64 bits are cut into ``blocks`` (``radius`` + 2 unless given).  Two fingerprints that near agree in all but
    ``radius`` of the blocks, so each choice of that many equal blocks deals the fingerprints out to small shards,
    and one tree is built and searched for each shard.  Nothing is missed, and no tree has to hold everything.
    Fingerprints must be distinct: so many lie within a few bits of one another at most, however many copies exist.
    """
    blocks = blocks or radius + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [
        sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen) for chosen in combinations(range(blocks), blocks - radius)
    ]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = F.explode(
        F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                  for i, m in enumerate(signed)])
    )
    dealt = marks.select("id", "fingerprint", shards.alias("shard")).select("shard.*", "id", "fingerprint")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in sorted_groups(batches, ["table", "bits"], at_least=2):
            ids = shard["id"].to_numpy()
            values = shard["fingerprint"].to_numpy().view(np.uint64).tolist()
            if pairs := list(tree_links(values, radius)):
                a, b = np.array(pairs).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    ordered = dealt.repartition("table", "bits").sortWithinPartitions("table", "bits")
    return ordered.mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``; doc_id may be of any type that has an order.

    Documents whose fingerprints differ in at most ``radius`` bits are linked; component_id is the smallest doc_id
    reachable by links.  Texts without words share fingerprint 0 and are linked like any others.  A NULL doc_id never
    names a component, unless no row of the component has an id.
    """
    marked = stored(fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text"), "fingerprints")
    classes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "classes")
    links = near_links(classes.select(F.col("fingerprint").alias("id"), "fingerprint"), radius)
    joined = stored(components(links).withColumnRenamed("node", "fingerprint"), "components")
    # Only fingerprints with a link have a component; the others stand alone.
    linked = classes.join(joined, "fingerprint")
    smallest = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    named = stored(joined.join(smallest, "component").drop("component"), "classes")
    found = classes.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "id").alias("component_id")
    )
    return marked.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")
