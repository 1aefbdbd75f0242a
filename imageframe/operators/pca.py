"""Principal components of descriptor vectors and the uncentred projection onto them.

The sample covariance is aggregated in Spark (a sum of outer products with map-side partial
aggregation); only the d x d matrix reaches the driver, where NumPy solves it. Each component is
signed so that its largest-magnitude entry is positive.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imageframe.operators.descriptors import vector_literal


def covariance(vectors: DataFrame, vec_col: str = "descriptor") -> tuple[np.ndarray, int]:
    """Sample covariance (divided by n - 1) of equal-length vectors, and their count."""
    x = F.col(vec_col)
    outer = F.flatten(F.transform(x, lambda a: F.transform(x, lambda b: a * b)))
    agg = vectors.select(
        array_to_vector(x).alias("v"), array_to_vector(outer).alias("o")
    ).agg(
        vector_to_array(Summarizer.sum(F.col("v"))).alias("s"),
        vector_to_array(Summarizer.sum(F.col("o"))).alias("ss"),
        F.count("*").alias("n"),
    ).first()
    n = int(agg["n"])
    if n < 2:
        raise ValueError("covariance needs at least two vectors")
    s = np.asarray(agg["s"], dtype=np.float64)
    d = s.size
    ss = np.asarray(agg["ss"], dtype=np.float64).reshape(d, d)
    mean = s / n
    cov = (ss - n * np.outer(mean, mean)) / (n - 1)
    return (cov + cov.T) / 2, n


def fit_components(vectors: DataFrame, k: int = 8, vec_col: str = "descriptor") -> DataFrame:
    """(component 1..k, variance = eigenvalue, loadings) of the vectors' sample covariance."""
    cov, _ = covariance(vectors, vec_col)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    rows = []
    for i, j in enumerate(order, start=1):
        v = vecs[:, j]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        rows.append((i, float(vals[j]), [float(a) for a in v]))
    return vectors.sparkSession.createDataFrame(rows, "component int, variance double, loadings array<double>")


def project(vectors: DataFrame, components: DataFrame, vec_col: str = "descriptor") -> DataFrame:
    """``vectors`` plus ``projection`` = dot products with each component, mean not removed."""
    comps = [r["loadings"] for r in components.orderBy("component").collect()]
    x = F.col(vec_col)
    dots = [
        F.aggregate(F.zip_with(x, vector_literal(c), lambda a, b: a * b), F.lit(0.0).cast("double"), lambda s, t: s + t)
        for c in comps
    ]
    return vectors.withColumn("projection", F.array(*dots))
