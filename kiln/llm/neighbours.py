"""Near-duplicate embeddings: a neighbour graph refined by NN-descent, and the links within its components."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.components import components
from kiln.llm.tables import sorted_groups, stored

#: Vectors compared with each other at once; larger groups are dealt out to several comparisons.
GROUP_ROWS = 1024
#: Average vectors in a cell of one random projection.
CELL_ROWS = 32

PAIRS = "a long, b long, cosine double, joined boolean"


def _unit(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    # Scaling by the largest component first keeps very large and very small vectors finite.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _pairs(a: np.ndarray, b: np.ndarray, cosine: np.ndarray, joined: bool) -> pa.RecordBatch:
    columns = [pa.array(a), pa.array(b), pa.array(cosine), pa.array(np.full(len(a), joined))]
    return pa.RecordBatch.from_arrays(columns, ["a", "b", "cosine", "joined"])


def _first_reached(linked: np.ndarray) -> np.ndarray:
    """For every row of a symmetric matrix of links the first row that it reaches through them."""
    first = np.arange(len(linked))
    left = linked.any(axis=1)
    for row in np.flatnonzero(left):
        if left[row]:
            reached = np.zeros(len(linked), bool)
            reached[row] = True
            edge = reached
            while edge.any():
                edge = linked[edge].any(axis=0) & ~reached
                reached = reached | edge
            first[reached] = row
            left[reached] = False
    return first


def _compared(members: DataFrame, keys: list[str], threshold: float, size: int) -> DataFrame:
    """What comparing all rows within each group of ``keys, id, embedding`` gives, as pairs with cosines.

    These are the ``size`` nearest rows of every row and, marked ``joined``, one pair for every row that links join to
    an earlier one of its group.  So all links count for the components, however many a row has.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, keys, at_least=2):
            ids, first = np.unique(group["id"].to_numpy(), return_index=True)
            if len(ids) < 2:
                continue
            unit = _unit(group["embedding"])[first]
            cosine = unit @ unit.T
            np.fill_diagonal(cosine, -2)
            k = min(size, len(ids) - 1)
            rows, best = np.arange(len(ids)), np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            yield _pairs(np.repeat(ids, k), ids[best].ravel(), cosine[rows[:, None], best].ravel(), False)
            linked = cosine >= threshold
            reached = _first_reached(linked | linked.T)
            later = np.flatnonzero(reached != rows)
            yield _pairs(ids[later], ids[reached[later]], cosine[later, reached[later]], True)

    return members.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, PAIRS)


def _dealt(members: DataFrame, keys: list[str]) -> DataFrame:
    """``members`` with a column ``part`` that splits groups of over ``GROUP_ROWS`` rows at random."""
    large = members.groupBy(*keys).agg(F.count("*").alias("_n")).filter(F.col("_n") > GROUP_ROWS)
    part = F.coalesce(F.pmod(F.xxhash64("id", *keys), F.ceil(F.col("_n") / GROUP_ROWS)), F.lit(0))
    return members.join(stored(large, "large-groups"), keys, "left").withColumn("part", part).drop("_n")


def _cells(vectors: DataFrame, n_vectors: int, tables: int, seed: int) -> DataFrame:
    """Each vector in one cell of every random projection: vectors on the same sides of its planes share a cell."""
    bits = max(1, int(np.ceil(np.log2(max(2, n_vectors / CELL_ROWS)))))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in sorted_groups(iter([batch.sort_by("dims")]), ["dims"]):
                unit, dims = _unit(group["embedding"]), group["dims"][0].as_py()
                planes = np.random.default_rng([seed, dims]).standard_normal((dims, tables * bits))
                sides = (unit @ planes > 0).reshape(len(unit), tables, bits)
                codes = sides @ (1 << np.arange(bits, dtype=np.int64))
                for table in range(tables):
                    key = pa.array(codes[:, table] * tables + table)
                    yield pa.RecordBatch.from_arrays(
                        [group["dims"], key, group["id"], group["embedding"]], ["dims", "cell", "id", "embedding"]
                    )

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.select("dims", "id", "embedding").mapInArrow(
        project, f"dims int, cell long, id long, embedding {kind}"
    )


def _nearest(pairs: DataFrame, threshold: float, size: int) -> DataFrame:
    """Neighbour lists of ``size``; a list full of links is saturated and holds up to four times as many.

    The lists only guide the search.  Pairs marked ``joined`` are all kept beside them.
    """
    place = F.row_number().over(Window.partitionBy("a", "joined").orderBy(F.desc("cosine"), "b"))
    ranked = pairs.dropDuplicates(["a", "b", "joined"]).withColumn("_place", place)
    near = (F.col("_place") <= size) | (F.col("_place") <= 4 * size) & (F.col("cosine") >= threshold)
    return ranked.filter(F.col("joined") | near).drop("_place")


def _descend(graph: DataFrame, vectors: DataFrame, threshold: float, size: int) -> DataFrame:
    """Compare the neighbours of every vector, in either direction, with each other: a step of NN-descent."""
    lists = graph.filter(~F.col("joined"))
    both = lists.select(F.col("a").alias("at"), F.col("b").alias("id")).union(
        lists.select(F.col("b").alias("at"), F.col("a").alias("id"))
    )
    around = both.union(vectors.select(F.col("id").alias("at"), "id")).distinct()
    members = _dealt(around, ["at"]).join(vectors.select("id", "embedding"), "id")
    return _compared(members.select("at", "part", "id", "embedding"), ["at", "part"], threshold, size)


def _grouped(vectors: DataFrame, found: DataFrame) -> DataFrame:
    """``vectors`` with the component that the ``joined`` pairs of ``found`` put each into."""
    joined = components(found.filter("joined").select("a", "b")).withColumnRenamed("node", "id")
    component = F.coalesce("component", "id").alias("component")
    return stored(vectors.join(joined, "id", "left").select(*vectors.columns, component), "vector-groups")


def _audit(groups: DataFrame, threshold: float, sample: int, turn: int) -> DataFrame:
    """``id, own, component, links``: the links of ``sample`` vectors, compared with all others, by component.

    ``own`` is the component of the vector itself.  Every ``turn`` draws other vectors.
    """
    chosen = groups.orderBy(F.xxhash64("id", F.lit(turn)), "id").limit(sample).toArrow()
    queries = [
        (group["dims"][0].as_py(), group["id"].to_numpy(), group["component"].to_numpy(), _unit(group["embedding"]))
        for group in sorted_groups(iter(chosen.sort_by("dims").combine_chunks().to_batches()), ["dims"])
    ]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in sorted_groups(iter([batch.sort_by("dims")]), ["dims"]):
                names, component = np.unique(group["component"].to_numpy(), return_inverse=True)
                for dims, ids, own, unit in queries:
                    if dims == group["dims"][0].as_py():
                        links = unit @ _unit(group["embedding"]).T >= threshold
                        links &= ids[:, None] != group["id"].to_numpy()
                        row, other = np.nonzero(links)
                        pairs, n = np.unique(row * len(names) + component[other], return_counts=True)
                        row, other = np.divmod(pairs, len(names))
                        columns = [pa.array(c) for c in (ids[row], own[row], names[other], n)]
                        yield pa.RecordBatch.from_arrays(columns, ["id", "own", "component", "links"])

    counts = groups.mapInArrow(compare, "id long, own long, component long, links long")
    return stored(counts.groupBy("id", "own", "component").agg(F.sum("links").alias("links")), "audit")


def _recall(audit: DataFrame) -> float:
    """The share of its links that an audited vector has within its component, on average over those with links.

    Each vector counts alike, so a large group with most of the links does not hide what small ones miss.
    """
    within = F.sum(F.when(F.col("own") == F.col("component"), F.col("links")).otherwise(0))
    shares = audit.groupBy("id").agg((within / F.sum("links")).alias("share"))
    share = shares.agg(F.avg("share")).first()[0]
    return 1.0 if share is None else share


def _count_links(groups: DataFrame, threshold: float) -> DataFrame:
    """``id, links``: how many other vectors of its component each vector is linked with, copies included.

    A large component is cut into parts, and each task compares one part with one other; only counts leave it.
    """
    sizes = groups.groupBy("component").agg(F.count("*").alias("_n")).filter("_n > 1")
    parts = F.ceil(F.col("_n") / GROUP_ROWS).cast("int")
    cut = groups.join(stored(sizes, "component-sizes"), "component").withColumn("_parts", parts)
    cut = cut.withColumn("part", F.pmod(F.xxhash64("id"), F.col("_parts")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    common = ["component", "id", "n", "embedding"]
    left = cut.select(*common, F.col("part").alias("p"), others.alias("q"), F.lit(0).alias("side"))
    right = cut.select(*common, others.alias("p"), F.col("part").alias("q"), F.lit(1).alias("side"))
    keys = ["component", "p", "q"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, keys):
            side, ids, n = (group[c].to_numpy() for c in ("side", "id", "n"))
            unit = _unit(group["embedding"])
            linked = unit[side == 0] @ unit[side == 1].T >= threshold
            linked &= ids[side == 0][:, None] != ids[side == 1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[side == 0]), pa.array(linked @ n[side == 1])], ["id", "links"]
            )

    dealt = left.union(right).repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def usable(embedding: Column) -> Column:
    """Whether a vector has a direction: some component is not zero and all are finite numbers."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.95, size: int = 8, tables: int = 12, target: float = 0.999,
    audited: int = 1000,
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vec_id, embedding``.

    Vectors are linked when their cosine is at least ``threshold``.  Equal vectors are compared once and counted as
    often as they occur.  The neighbour graph starts from ``tables`` random projections and is refined through
    neighbours of neighbours.  All links that these comparisons meet join components.  ``audited`` vectors are then
    compared with all, and the links missed so far join components too; while the average
    share of an audited vector's links that lay within its component is below ``target``, another round with new
    projections adds to the graph.  That ends, since every such round leaves fewer components.  Links are counted exactly within the components.  NULL, empty and zero vectors, those with a NULL or non-finite component, and vectors of
    different lengths are not linked; an unlinked row is its own component.
    """
    good = embeddings.filter(usable(F.col("embedding"))).select("vec_id", "embedding")
    classes = good.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))
    vectors = stored(
        classes.filter("id IS NOT NULL").select("id", "n", "embedding", F.size("embedding").alias("dims")), "vectors"
    )
    n_vectors = vectors.count()
    found = None
    for turn in count():
        cells = _dealt(_cells(vectors, n_vectors, tables, turn), ["dims", "cell"])
        near = _compared(cells, ["dims", "cell", "part"], threshold, size)
        graph = stored(_nearest(near if found is None else near.union(found), threshold, size), "graph")
        found = stored(_nearest(graph.union(_descend(graph, vectors, threshold, size)), threshold, size), "graph")
        groups = _grouped(vectors, found)
        audit = _audit(groups, threshold, audited, turn)
        missed = audit.filter("own != component").select("own", "component", F.lit(threshold), F.lit(True))
        found, recall = found.union(missed), _recall(audit)
        if recall >= target:
            break
    if recall < 1:
        groups = _grouped(vectors, found)
    links = groups.join(_count_links(groups, threshold), "id", "left").select(
        "id", "n", "embedding", "component", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links")
    )
    linked = stored(links.filter("n_links > 0").select("embedding", "component", "n_links"), "linked-vectors")
    rows = embeddings.select("vec_id", "embedding").join(linked, "embedding", "left")
    component_id = F.coalesce("component", "vec_id")
    return rows.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )
