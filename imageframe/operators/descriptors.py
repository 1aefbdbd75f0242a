"""Descriptor columns and single-query search: histograms, normalization, L1 distance, top n.

Descriptors are ``array<double>`` columns. All expressions here are Spark SQL higher-order
functions, so they run in the JVM next to the scan.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

# Sums of absolute values at or below this are treated as zero when normalizing.
NORMALIZE_EPSILON = 1.4e-42
# Distances are compared at this many decimals when ranking, so that summation order cannot
# reorder equal distances.
RANK_DECIMALS = 12


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sample_histogram(samples, bins: int = 16) -> Column:
    """Histogram of 0..255 samples with ``bins`` equal bins, divided by the sample count.

    Meant for small rasters held as arrays; decoded images use the Arrow kernel in
    ``imageframe.functions.pixels.gray_histogram`` instead.
    """
    s = _col(samples)
    counts = F.transform(
        F.sequence(F.lit(0), F.lit(bins - 1)),
        lambda b: F.size(F.filter(s, lambda v: F.floor(v * bins / 256) == b)).cast("double"),
    )
    return F.when(F.size(s) > 0, F.transform(counts, lambda c: c / F.size(s)))


def abs_sum(vec) -> Column:
    v = _col(vec)
    return F.aggregate(v, F.lit(0.0).cast("double"), lambda acc, x: acc + F.abs(x))


def normalize(vec) -> Column:
    """Divide by the sum of absolute values; a sum at most 1.4e-42 gives ``1/n`` everywhere.

    Null and empty vectors give null; lengths are kept.
    """
    v = _col(vec)
    total = abs_sum(v)
    n = F.size(v)
    return (
        F.when(v.isNull() | (n == 0), F.lit(None))
        .when(total <= NORMALIZE_EPSILON, F.array_repeat(F.lit(1.0) / n, n))
        .otherwise(F.transform(v, lambda x: x / total))
    )


def l1_distance(a, b) -> Column:
    """Sum of absolute differences; null when either side is null, empty or of another length."""
    x, y = _col(a), _col(b)
    ok = x.isNotNull() & y.isNotNull() & (F.size(x) > 0) & (F.size(x) == F.size(y))
    return F.when(
        ok,
        F.aggregate(
            F.zip_with(x, y, lambda p, q: F.abs(p - q)),
            F.lit(0.0).cast("double"),
            lambda acc, d: acc + d,
        ),
    )


@arrow_udf(T.DoubleType())
def _l1_rows(a: pa.Array, b: pa.Array) -> pa.Array:
    if isinstance(a, pa.ChunkedArray):
        a = a.combine_chunks()
    if isinstance(b, pa.ChunkedArray):
        b = b.combine_chunks()
    la = pc.list_value_length(a).to_numpy(zero_copy_only=False)
    lb = pc.list_value_length(b).to_numpy(zero_copy_only=False)
    valid = (a.is_valid().to_numpy(zero_copy_only=False) & b.is_valid().to_numpy(zero_copy_only=False))
    la = np.where(valid, la, 0)
    lb = np.where(valid, lb, 0)
    ok = valid & (la > 0) & (la == lb)
    out = np.full(len(a), np.nan)
    if ok.any():
        va = pc.list_flatten(a.filter(pa.array(ok))).to_numpy(zero_copy_only=False).astype(np.float64)
        vb = pc.list_flatten(b.filter(pa.array(ok))).to_numpy(zero_copy_only=False).astype(np.float64)
        lens = la[ok].astype(np.int64)
        diffs = np.abs(va - vb)
        if (lens == lens[0]).all():
            out[ok] = diffs.reshape(-1, int(lens[0])).sum(axis=1)
        else:
            starts = np.concatenate([[0], np.cumsum(lens)[:-1]])
            out[ok] = np.add.reduceat(diffs, starts)
    return pa.array(out, pa.float64(), mask=~ok)


def l1_distance_rows(a, b) -> Column:
    """As ``l1_distance``, computed for a whole Arrow batch of vector pairs at once.

    Meant for joins that score many pairs: the pairs of one batch become two matrices and one
    NumPy reduction.
    """
    return _l1_rows(_col(a), _col(b))


def vector_literal(values) -> Column:
    """An ``array<double>`` literal."""
    return F.array(*[F.lit(float(v)).cast("double") for v in values])


def nearest(
    candidates: DataFrame,
    query_vec,
    n: int,
    id_col: str = "image_id",
    vec_col: str = "descriptor",
    decimals: int = RANK_DECIMALS,
) -> DataFrame:
    """The ``n`` candidates nearest to ``query_vec`` by L1, as (id, distance, rank).

    Ranks run from 1 by ascending distance, rounded to ``decimals``, with ties to the smaller id. The plan is a per-partition
    top-n followed by one merge (``TakeOrderedAndProject``); the table is never sorted as a whole.
    """
    q = vector_literal(query_vec) if not isinstance(query_vec, Column) else query_vec
    scored = candidates.select(
        F.col(id_col), l1_distance(F.col(vec_col), q).alias("distance")
    ).filter(F.col("distance").isNotNull())
    top = scored.orderBy(F.round("distance", decimals), F.col(id_col)).limit(n)
    w = Window.orderBy(F.round("distance", decimals), F.col(id_col))
    return top.select(id_col, "distance", F.row_number().over(w).alias("rank"))


def pick_query(
    descriptors: DataFrame,
    among: int = 1,
    seed: int = 0,
    id_col: str = "image_id",
    vec_col: str = "descriptor",
):
    """The query row of a search: the smallest id, or a seeded choice among the first ``among``.

    Eligible rows have a non-null, non-empty vector. Only ``among`` rows reach the driver.
    """
    eligible = descriptors.filter(F.col(vec_col).isNotNull() & (F.size(vec_col) > 0))
    first = eligible.select(id_col, vec_col).orderBy(id_col).limit(among)
    if among == 1:
        return first.limit(1)
    return first.orderBy(F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string"))), id_col).limit(1)
