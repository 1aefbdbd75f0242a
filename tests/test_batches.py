"""Decoded images reach the Python workers in small batches, however many files a task reads."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from imageframe.functions import codec
from imageframe.functions import pixels as px
from imageframe.sources.images import decoded


@pytest.fixture(scope="module")
def pictures(spark):
    """40 plain pictures of 750 KB each, read by one task."""
    header = F.encode(F.lit("P6 500 500 255\n"), "UTF-8")
    return decoded(spark.range(0, 40, 1, 1).select("id", F.concat(header, F.encode(F.repeat(F.lit("x"), 750_000), "UTF-8")).alias("content")))


def _batch_bytes(df) -> int:
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([sum(c.nbytes for c in batch.columns)])], names=["n"])

    return df.mapInArrow(run, "n long").agg(F.max("n")).first()[0]


def test_batches_of_pictures_are_small(pictures):
    assert _batch_bytes(pictures.select("pixels")) <= codec.BATCH_BYTES + 1_000_000


def test_a_picture_longer_than_a_chunk_counts_whole(pictures):
    # The letter x is sample 120, in bin 7 of 16.
    row = pictures.limit(1).select(px.gray_histogram(F.col("pixels"), F.lit(False)).alias("h")).first()
    assert row.h == [float(i == 7) for i in range(16)]


SAMPLES = np.random.default_rng(1).integers(0, 256, 6_000_000, dtype=np.uint8)
RASTER = pa.array([SAMPLES.tobytes()], pa.binary())
FLOATS = pa.array([SAMPLES / np.float32(255)], pa.list_(pa.float32()))
COLOUR = pa.array([False])
# What is computed, from what, and the most memory it may take for each sample, in bytes.
COMPUTED = [
    (px._histogram, (RASTER, COLOUR, pa.array([16])), 5),
    (px._delinear, (FLOATS,), 6),
    (px._floats, (RASTER, pa.array([1.0]), pa.array([0.1])), 12),
    (px._floats, (RASTER, pa.array([0.5]), pa.array([0.0])), 12),
    (px._float_to_byte, (FLOATS,), 5),
    (px._gray_bytes, (RASTER, COLOUR), 5),
    (px._pair_mse, (RASTER, RASTER), 4),
    (px._luminance, (RASTER, COLOUR, *(pa.array([w]) for w in px.LUMINANCE_WEIGHTS)), 5),
]


@pytest.mark.parametrize("function, values, most", COMPUTED)
def test_memory_for_each_sample(function, values, most):
    tracemalloc.start()
    try:
        function.func(*values)
        assert tracemalloc.get_traced_memory()[1] < most * len(SAMPLES)
    finally:
        tracemalloc.stop()
