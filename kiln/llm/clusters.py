"""Clustering vectors around centroids, in whole numbers so that every machine gets the same result."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.tables import stored

#: Components beyond this size could overflow a squared distance.
LARGEST = 1 << 26


class Bisectors:
    """The plane halfway between every two centroids, as a whole-number normal and threshold.

    A vector lies beyond the plane of a and b, on the side of b, if its product with the normal exceeds the threshold.
    """

    def __init__(self, centroids: np.ndarray):
        squares = (centroids**2).sum(axis=1)
        self.centroids = centroids
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest centroid of each vector, the first of equally near ones.

        A tournament: each further centroid meets the best one so far, and a tie leaves the earlier one in place.
        """
        best = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[best, rival])
            best[side > self.thresholds[best, rival]] = rival
        return best


def whole_numbers(vectors: pa.Array, dimensions: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of all components, in double precision."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if values.size and np.abs(values).max() > LARGEST:
        raise ValueError(f"a component is larger than {LARGEST // scale}; scale the vectors down")
    return values.astype(np.int64).reshape(-1, dimensions)


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, salt: str = "2:"
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` (squared) of each vector, and the centroids they were assigned to.

    Takes the vectors of exactly ``dimensions`` finite components; others are left out.  Every component x counts as
    floor(scale * x).  The first centroids are the vectors whose salted vec_id has the smallest SHA-256, fewer than
    ``clusters`` if there are fewer vectors.  In each round all vectors go to the nearest centroid and each
    centroid moves to the floor of their mean; one without vectors stays.  Repeated vec_ids are vectors of their own.
    Components over ``LARGEST / scale`` in size raise an error, as their distances would not fit 64 bits.
    """
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.filter((F.size("embedding") == dimensions) & finite).select("vec_id", "embedding")
    by_hash = F.sha2(F.concat(F.lit(salt), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    first = kept.orderBy(by_hash, "embedding").limit(clusters).select("embedding").toArrow()["embedding"]
    if not len(first):
        none = kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return none, np.zeros((0, dimensions), np.int64)
    centroids = whole_numbers(first.combine_chunks(), dimensions, scale)

    for _ in range(rounds):
        planes = Bisectors(centroids)

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(planes.centroids), dimensions + 1), np.int64)
            for batch in batches:
                own = whole_numbers(batch["embedding"], dimensions, scale)
                nearest = planes.nearest(own)
                order = np.argsort(nearest, kind="stable")
                found, starts = np.unique(nearest[order], return_index=True)
                if len(found):
                    total[found] += np.add.reduceat(np.column_stack([own, np.ones_like(nearest)])[order], starts)
            yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(total)), "sums": list(total)})

        # Each task sends one row per centroid, and one row per centroid reaches the driver.
        parts = kept.mapInArrow(sums, "cluster long, sums array<long>")
        exact = [F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")) for i in range(dimensions + 1)]
        centroids = centroids.copy()
        for row in parts.groupBy("cluster").agg(F.array(*exact).alias("sums")).collect():
            *total, n = map(int, row["sums"])
            if n:
                centroids[row["cluster"]] = [x // n for x in total]

    planes = Bisectors(centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = whole_numbers(batch["embedding"], dimensions, scale)
            nearest = planes.nearest(own)
            distance = ((own - planes.centroids[nearest]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(nearest, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    ids = vectors.schema["vec_id"].dataType.simpleString()
    return kept.mapInArrow(assigned, f"vec_id {ids}, cluster int, distance long"), centroids


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``assigned`` with the distances summed over each cluster and over all, and a digest of each centroid.

    The digest is the SHA-256 of the centroid's components as decimal numbers joined by commas.
    """
    rows = stored(assigned, "clusters")
    sums = {r["cluster"]: int(r["n"]) for r in rows.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("n")).collect()}
    facts = [
        (i, Decimal(sums.get(i, 0)), hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest())
        for i, c in enumerate(centroids)
    ]
    # One row per centroid.
    table = rows.sparkSession.createDataFrame(facts, "cluster int, sum decimal(38,0), centroid_sha256 string")
    return rows.join(F.broadcast(table), "cluster").select(
        "vec_id", "cluster", "distance", F.col("sum").cast("long").alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"), "centroid_sha256",
    )
