"""Groups of vectors around centres (k-means).

Trial runs on a bounded sample only choose where to start. Every step after that reads all vectors: each
task assigns its vectors and hands on one weighted sum for each centre. Equal vectors are one row with a
weight, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imageframe.session import scratch_path, ship_package

#: Most distinct vectors that the trial runs see, and the number of these runs.
SAMPLE = 8192
TRIALS = 20
#: The centres stand still when none moves further than this.
STILL = 1e-9


def squared(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to each centre."""
    return np.stack([((vectors - centre) ** 2).sum(1) for centre in centres], axis=1)


def _trial(vectors: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> tuple[float, np.ndarray]:
    """Cost and centres of one run on the sample, from starts drawn far from each other."""
    centres = vectors[[rng.choice(len(vectors), p=weights / weights.sum())]]
    while len(centres) < k:
        away = weights * squared(vectors, centres).min(1)
        centres = np.vstack([centres, vectors[rng.choice(len(vectors), p=away / away.sum())]])
    cost = np.inf
    while True:
        far = squared(vectors, centres)
        nearest, now = far.argmin(1), float(weights @ far.min(1))
        if not now < cost * (1 - 1e-9):
            return now, centres
        cost = now
        for i in range(k):
            inside = nearest == i
            if inside.any():
                centres[i] = np.average(vectors[inside], axis=0, weights=weights[inside])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def find_centres(vectors: DataFrame, k: int, vec_col: str = "descriptor", most_steps: int = 1000) -> np.ndarray:
    """``k`` centres, each the mean of the vectors nearest to it, or all distinct vectors if there are fewer.

    The centres come in ascending order of their coordinates; the same vectors give the same centres on
    every run, up to the rounding of sums. Vectors must be non-null, finite and of one length. Centres that
    still move after ``most_steps`` passes over all vectors are an error.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    path = scratch_path(spark, "grouped-vectors")
    vectors.groupBy(F.col(vec_col).cast("array<double>").alias("vec")).agg(F.count("*").cast("double").alias("weight")).write.parquet(path)
    distinct = spark.read.parquet(path)
    drawn = distinct.orderBy(F.xxhash64("vec"), "vec").limit(SAMPLE).collect()
    sample, weights = np.array([r.vec for r in drawn], np.float64), np.array([r.weight for r in drawn])
    if len(drawn) <= k:
        return np.array(sorted(sample.tolist()))
    rng = np.random.default_rng(0)
    centres = min((_trial(sample, weights, k, rng) for _ in range(TRIALS)), key=lambda run: run[0])[1]

    for _ in range(most_steps):
        now = centres.copy()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, total = np.zeros_like(now), np.zeros(k)
            worst, farthest = np.full(k, -1.0), now.copy()
            for batch in filter(len, batches):
                block, weight = _matrix(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False)
                far = squared(block, now)
                nearest, away = far.argmin(1), far.min(1)
                for i in np.unique(nearest):
                    inside = np.flatnonzero(nearest == i)
                    sums[i] += weight[inside] @ block[inside]
                    total[i] += weight[inside].sum()
                    last = inside[away[inside].argmax()]
                    if away[last] > worst[i]:
                        worst[i], farthest[i] = away[last], block[last]
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(some, pa.int32()), pa.array(total[some]), pa.array(list(sums[some]), pa.list_(pa.float64())),
                 pa.array(worst[some]), pa.array(list(farthest[some]), pa.list_(pa.float64()))],
                names=["centre", "weight", "sums", "away", "farthest"])

        parts = distinct.mapInArrow(run, "centre int, weight double, sums array<double>, away double, farthest array<double>")
        means = [(F.sum(F.col("sums")[i]) / F.sum("weight")).alias(f"m{i}") for i in range(now.shape[1])]
        found = parts.groupBy("centre").agg(F.max(F.struct("away", "farthest")).alias("last"), *means).collect()
        for r in found:
            centres[r.centre] = r[2:]
        # A centre that lost all its vectors starts anew at the vector that lies farthest from its own.
        empty = sorted(set(range(k)) - {r.centre for r in found})
        for i, r in zip(empty, sorted(found, key=lambda r: (-r.last.away, r.last.farthest))):
            centres[i] = r.last.farthest
        if not empty and np.abs(centres - now).max() <= STILL:
            return np.array(sorted(centres.tolist()))
    raise RuntimeError(f"the centres still move after {most_steps} passes")


def assign(vectors: DataFrame, centres: np.ndarray, id_col: str = "image_id", vec_col: str = "descriptor") -> DataFrame:
    """(id, group_id, distance): the nearest centre of every vector and how far away it is."""
    kind = vectors.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            far = squared(_matrix(batch.column(0)), centres)
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(far.argmin(1), pa.int32()), pa.array(np.sqrt(far.min(1)))],
                                             names=[id_col, "group_id", "distance"])

    return vectors.select(F.col(vec_col).cast("array<double>"), id_col).mapInArrow(run, f"{id_col} {kind}, group_id int, distance double")
