"""Clusters of embedding vectors around centroids, in exact integer arithmetic.

Components are turned into whole numbers, so every machine and every order of
the rows gives the same clusters.  Each vector keeps its dot product with every
centroid.  When a centroid moves, the products change only by the components in
which it moved; the nearest centroid then follows from the products and the
centroids' own lengths.  A pass writes the products and each task's sums, and
only those sums, a few numbers a centroid, come to the driver."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.steps import Steps
from marketlens.sources.tables import read_table


def as_rows(values: np.ndarray) -> pa.Array:
    """Each row of a matrix of 64-bit integers as one binary value."""
    n, width = values.shape
    offsets = np.arange(n + 1, dtype=np.int64) * width * 8
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """The inverse of ``as_rows``."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(-1, width)


def moved(products: np.ndarray, vectors: np.ndarray, old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Dot products with the ``new`` centroids from those with the ``old`` ones."""
    products = products.copy()
    for k, change in enumerate(new - old):
        parts = np.flatnonzero(change)
        if len(parts):
            products[:, k] += vectors[:, parts] @ change[parts]
    return products


def nearest(products: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equally near ones, and their squared distance less the vector's squared length."""
    gaps = (centroids**2).sum(axis=1) - 2 * products
    near = gaps.argmin(axis=1)
    return near, gaps[np.arange(len(gaps)), near]


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Per usable row of ``vectors(vec_id, embedding)``: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.

    Usable vectors have ``size`` components, all finite; the others are left out.
    A component x counts as floor(``scale`` * x).  The first centroids are the ``k``
    vectors with the smallest SHA-256 of ``seed:vec_id``, or all if there are fewer;
    a null ``vec_id`` counts as an empty one, and equal ones follow in the order of
    their components.  In each of ``rounds`` a centroid moves to the floor of its
    vectors' mean and one without vectors stays.  Of equally near centroids the
    first takes the vector.  ``distance`` is squared, ``cluster_inertia`` and
    ``inertia`` are its sums over the cluster and over all vectors, and
    ``centroid_sha256`` is the digest of the centroid's comma-joined components.
    Repeated rows count each time; other columns are not read.  Scaled components
    must stay below 2 ** 27 in size, so that squared distances fit 64 bits."""
    spark = vectors.sparkSession
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(
        (F.size("embedding") == size) & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    whole = usable.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("parts"))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    first = whole.orderBy(F.sha2(name, 256), "parts").limit(k).collect()
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], schema)
    centroids = np.array([row.parts for row in first], np.int64)
    k = len(centroids)

    def passed(rows: DataFrame, old: np.ndarray, new: np.ndarray) -> DataFrame:
        """``rows`` with products for the ``new`` centroids, and a last row a task with the sums and sizes of its clusters."""
        def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((k, size + 1), np.int64)
            for batch in batches:
                if "products" in batch.schema.names:
                    own, products = as_matrix(batch.column("parts"), size), as_matrix(batch.column("products"), k)
                else:
                    own = batch.column("parts").flatten().to_numpy().reshape(-1, size)
                    products = np.zeros((len(own), k), np.int64)
                products = moved(products, own, old, new)
                near, gaps = nearest(products, new)
                for c in np.unique(near):
                    members = own[near == c]
                    sums[c] += [*members.sum(axis=0), len(members)]
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_id"), "parts": as_rows(own), "products": as_rows(products), "cluster": pa.array(near, pa.int32()),
                    "distance": pa.array((own**2).sum(axis=1) + gaps), "sums": pa.nulls(len(own), pa.list_(pa.int64()))})
            yield pa.RecordBatch.from_pydict({
                "vec_id": pa.nulls(1, pa.int64()), "parts": pa.nulls(1, pa.binary()), "products": pa.nulls(1, pa.binary()),
                "cluster": pa.nulls(1, pa.int32()), "distance": pa.nulls(1, pa.int64()), "sums": pa.array([sums.ravel()], pa.list_(pa.int64()))})

        return rows.mapInArrow(update, "vec_id long, parts binary, products binary, cluster int, distance long, sums array<long>")

    tables = Steps(spark, "clusters")
    table = tables.write(passed(whole, np.zeros_like(centroids), centroids))
    for _ in range(rounds):
        totals = table.where("sums is not null").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
        sums = np.array([row.total for row in totals], np.int64).reshape(k, size + 1)
        old, filled = centroids, sums[:, -1] > 0
        centroids = old.copy()
        centroids[filled] = sums[filled, :-1] // sums[filled, -1:]
        table = tables.write(passed(table.where("sums is null").select("vec_id", "parts", "products"), old, centroids))
    found = table.where("sums is null").select("vec_id", "cluster", "distance")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    return found.select(
        "vec_id", "cluster", "distance", F.lit([inertia.get(c, 0) for c in range(k)])[F.col("cluster")].cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), F.lit(digests)[F.col("cluster")].alias("centroid_sha256"))


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding's cluster of like texts, to balance or thin a corpus by topic."""
    return cluster_vectors(read_table(spark, base, "embeddings"))
