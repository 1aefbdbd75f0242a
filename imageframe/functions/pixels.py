"""Pixel columns computed in Arrow batches.

Decoded rasters travel as ``binary`` (8-bit RGB, interleaved, sample index ``(y*w + x)*3 + c``).
The functions here turn them into arrays, grey values, histograms, linear-light floats and the
like. Each one is an Arrow UDF: the batch's bytes are viewed as one NumPy buffer and the per-row
boundaries come from the Arrow offsets, so no Python code runs per pixel.

Samples become floats up to eight times their size. Sums over them are therefore worked out ``CHUNK``
samples at a time, and ``imageframe.functions.codec`` keeps the batches of a session that decodes
images to a few megabytes, so the memory of a Python worker does not grow with the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

# Weights of the grey conversion used for descriptors and patch statistics (ITU-R BT.601).
GRAY_WEIGHTS = (0.299, 0.587, 0.114)
# Default weights of the luminance transform.
LUMINANCE_WEIGHTS = (0.30, 0.59, 0.11)
# Samples or pixels worked on at once.
CHUNK = 1 << 18


def _chunks(n: int):
    return (slice(low, min(low + CHUNK, n)) for low in range(0, n, CHUNK))


def _binary(arr: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(offsets int64 rebased to 0, flat uint8 data, validity) of a binary Arrow array."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    odt = np.int64 if pa.types.is_large_binary(arr.type) else np.int32
    bufs = arr.buffers()
    n = len(arr)
    if bufs[1] is None:
        offs = np.zeros(n + 1, dtype=np.int64)
    else:
        offs = np.frombuffer(bufs[1], dtype=odt)[arr.offset : arr.offset + n + 1].astype(np.int64)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    valid = np.asarray(arr.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
    lengths = np.where(valid, np.diff(offs), 0)
    if n and (offs[0] != 0 or not np.array_equal(np.diff(offs), lengths)):
        flat = np.concatenate(
            [data[offs[i] : offs[i + 1]] for i in range(n) if valid[i]] or [np.zeros(0, np.uint8)]
        )
    else:
        flat = data[offs[0] : offs[-1]] if n else data[:0]
    new_offs = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(lengths, out=new_offs[1:])
    return new_offs, flat, valid


def _numpy(arr: pa.Array, dtype) -> np.ndarray:
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    return np.asarray(arr.to_numpy(zero_copy_only=False), dtype=dtype)


def _list(offsets: np.ndarray, values: np.ndarray, valid: np.ndarray, value_type) -> pa.Array:
    """List array from element offsets, flat values and row validity."""
    mask = pa.array(~valid) if not valid.all() else None
    return pa.ListArray.from_arrays(
        pa.array(offsets.astype(np.int32), pa.int32()),
        pa.array(values, value_type),
        mask=mask,
    )


def _row_ids(offsets: np.ndarray) -> np.ndarray:
    """Row index of every element described by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _gray_u8(flat: np.ndarray, offs: np.ndarray, gray: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grey value per pixel: the stored sample for grey sources, else round-half-up of BT.601."""
    rgb = flat.reshape(-1, 3)
    poffs = offs // 3
    out = rgb[:, 0].copy()
    for i in np.flatnonzero(~gray):
        for part in _chunks(poffs[i + 1] - poffs[i]):
            part = slice(poffs[i] + part.start, poffs[i] + part.stop)
            r, g, b = rgb[part].T.astype(np.float64)
            weighted = np.floor(GRAY_WEIGHTS[0] * r + GRAY_WEIGHTS[1] * g + GRAY_WEIGHTS[2] * b + 0.5)
            out[part] = np.clip(weighted, 0, 255)
    return out, poffs


# sRGB decoding of an 8-bit sample to linear light, as a table over the 256 levels.
_S = np.arange(256, dtype=np.float64) / 255.0
SRGB_TO_LINEAR = np.where(_S <= 0.04045, _S / 12.92, ((_S + 0.055) / 1.055) ** 2.4)


def linear_to_srgb_u8(v: np.ndarray) -> np.ndarray:
    """Linear light to 8-bit sRGB: round-half-up(255 f(v)) clamped to 0..255."""
    v = np.asarray(v, dtype=np.float64)
    f = np.where(v <= 0.0031308, 12.92 * v, 1.055 * np.power(np.maximum(v, 0.0), 1 / 2.4) - 0.055)
    return np.clip(np.floor(255.0 * f + 0.5), 0, 255).astype(np.int16)


@arrow_udf(T.ArrayType(T.ShortType()))
def _samples(pixels: pa.Array) -> pa.Array:
    offs, flat, valid = _binary(pixels)
    return _list(offs, flat.astype(np.int16), valid, pa.int16())


def samples(pixels: Column) -> Column:
    """8-bit samples of a raster as ``array<smallint>`` (0..255), same order as the bytes."""
    return _samples(pixels)


@arrow_udf(T.ArrayType(T.FloatType()))
def _floats(pixels: pa.Array, scale: pa.Array, offset: pa.Array) -> pa.Array:
    offs, flat, valid = _binary(pixels)
    levels = np.arange(256, dtype=np.float32) / np.float32(255.0)
    vals = np.empty(len(flat), np.float32)
    for i, (sc, of) in enumerate(zip(_numpy(scale, np.float32), _numpy(offset, np.float32))):
        vals[offs[i] : offs[i + 1]] = (levels * sc + of)[flat[offs[i] : offs[i + 1]]]
    return _list(offs, vals, valid, pa.float32())


def floats(pixels: Column, scale: float = 1.0, offset: float = 0.0) -> Column:
    """Float samples ``(v/255)*scale + offset`` in single precision, unclamped."""
    return _floats(pixels, F.lit(float(scale)), F.lit(float(offset)))


@arrow_udf(T.ArrayType(T.ShortType()))
def _float_to_byte(values: pa.Array) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    valid = np.asarray(values.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
    offs = np.asarray(values.offsets.to_numpy(), dtype=np.int64)
    flat = np.asarray(values.values.to_numpy(zero_copy_only=False), dtype=np.float32)
    start, end = offs[0], offs[-1]
    flat = flat[start:end]
    offs = offs - start
    out = np.empty(len(flat), np.int16)
    for part in _chunks(len(flat)):
        out[part] = np.clip(np.trunc(np.float32(255.0) * flat[part]), 0, 255)
    return _list(offs, out, valid, pa.int16())


def float_to_byte(values: Column) -> Column:
    """Float samples back to bytes: ``trunc(255 f)`` clamped to 0..255, no gamma (0.5 gives 127)."""
    return _float_to_byte(values)


def _binary_out(offsets: np.ndarray, flat: np.ndarray, valid: np.ndarray) -> pa.Array:
    """Binary Arrow array from byte offsets, flat bytes and row validity."""
    bitmap = None if valid.all() else pa.array(valid, pa.bool_()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(valid),
        [bitmap, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(flat.tobytes())],
        null_count=int((~valid).sum()),
    )


@arrow_udf(T.BinaryType())
def _gray_bytes(pixels: pa.Array, gray: pa.Array) -> pa.Array:
    offs, flat, valid = _binary(pixels)
    out, poffs = _gray_u8(flat, offs, _numpy(gray.fill_null(False), bool))
    return _binary_out(poffs, out, valid)


def gray_bytes(pixels: Column, gray: Column) -> Column:
    """One grey byte per pixel: the stored sample of grey sources, else round-half-up(BT.601)."""
    return _gray_bytes(pixels, gray)


@arrow_udf(T.ArrayType(T.DoubleType()))
def _histogram(pixels: pa.Array, gray: pa.Array, bins: pa.Array) -> pa.Array:
    offs, flat, valid = _binary(pixels)
    n = len(valid)
    nb = int(_numpy(bins, np.int64)[0]) if n else 1
    g = _numpy(gray.fill_null(False), bool)
    values, poffs = _gray_u8(flat, offs, g)
    counts_px = np.diff(poffs)
    bin_of = np.arange(256) * nb // 256
    hist = np.zeros((n, nb))
    for i in range(n):
        for part in _chunks(counts_px[i]):
            hist[i] += np.bincount(bin_of[values[poffs[i] + part.start : poffs[i] + part.stop]], minlength=nb)
    with np.errstate(invalid="ignore", divide="ignore"):
        hist = hist / counts_px[:, None]
    ok = valid & (counts_px > 0)
    return _list(np.arange(n + 1) * nb, hist.reshape(-1), ok, pa.float64())


def gray_histogram(pixels: Column, gray: Column, bins: int = 16) -> Column:
    """Grey histogram with ``bins`` equal bins over [0, 256), divided by the pixel count."""
    if bins <= 0:
        raise ValueError("bins must be positive")
    return _histogram(pixels, gray, F.lit(int(bins)))


def area_shares(pixels: int, cells: int) -> np.ndarray:
    """How much of each pixel (columns) lies in each of ``cells`` equal parts (rows) of a line of pixels."""
    edges = np.arange(cells + 1) * (pixels / cells)
    start = np.arange(pixels)
    return np.clip(np.minimum(start + 1, edges[1:, None]) - np.maximum(start, edges[:-1, None]), 0, None)


def area_means(picture: np.ndarray, high: int, wide: int) -> np.ndarray:
    """The picture (rows, columns, bands) cut into ``high`` x ``wide`` equal parts, as the mean of each part.

    Only the rows of one line of parts are held as floats at a time.
    """
    columns = area_shares(picture.shape[1], wide)
    out = np.empty((high, wide, picture.shape[2]))
    for i, share in enumerate(area_shares(len(picture), high)):
        inside = np.flatnonzero(share)
        out[i] = columns @ np.tensordot(share[inside], picture[inside[0] : inside[-1] + 1], 1)
    return out * (high * wide / (picture.shape[0] * picture.shape[1]))


@arrow_udf(T.BinaryType())
def _shrink(pixels: pa.Array, width: pa.Array, wide: pa.Array, high: pa.Array) -> pa.Array:
    offs, flat, valid = _binary(pixels)
    width, wide, high = (_numpy(c.fill_null(0), np.int64) for c in (width, wide, high))
    out = []
    for i in range(len(valid)):
        if not valid[i] or offs[i] == offs[i + 1]:
            out.append(None)
            continue
        picture = flat[offs[i] : offs[i + 1]].reshape(-1, width[i], 3)
        if picture.shape[:2] != (high[i], wide[i]):
            picture = np.floor(area_means(picture, high[i], wide[i]) + 0.5).astype(np.uint8)
        out.append(picture.tobytes())
    return pa.array(out, pa.binary())


def shrink(pixels: Column, width: Column, wide: Column, high: Column) -> Column:
    """The raster shrunk to ``wide`` x ``high`` pixels, each the mean of the area that it covers."""
    return _shrink(pixels, width, wide, high)


@arrow_udf(T.ArrayType(T.DoubleType()))
def _grid_means(pixels: pa.Array, gray: pa.Array, width: pa.Array, cells: pa.Array) -> pa.Array:
    offs, flat, valid = _binary(pixels)
    values, poffs = _gray_u8(flat, offs, _numpy(gray.fill_null(False), bool))
    n = int(cells[0].as_py()) if len(cells) else 1
    widths = _numpy(width.fill_null(0), np.int64)
    out = np.zeros((len(offs) - 1, n * n))
    for i in np.flatnonzero(valid & (np.diff(poffs) > 0)):
        out[i] = area_means(values[poffs[i] : poffs[i + 1]].reshape(-1, widths[i], 1), n, n).ravel()
    return _list(np.arange(len(out) + 1) * n * n, out.ravel(), valid, pa.float64())


def grid_means(pixels: Column, gray: Column, width: Column, cells: int = 8) -> Column:
    """Mean grey of each of ``cells`` x ``cells`` equal parts of the picture, row by row.

    A pixel on a border counts in each part by the share of its area there.
    """
    return _grid_means(pixels, gray, width, F.lit(int(cells)))


@arrow_udf(T.ArrayType(T.FloatType()))
def _linear(pixels: pa.Array) -> pa.Array:
    offs, flat, valid = _binary(pixels)
    return _list(offs, SRGB_TO_LINEAR.astype(np.float32)[flat], valid, pa.float32())


def srgb_to_linear(pixels: Column) -> Column:
    """Linear-light float per sample: ``s/12.92`` up to 0.04045, else ``((s+0.055)/1.055)^2.4``."""
    return _linear(pixels)


@arrow_udf(T.ArrayType(T.ShortType()))
def _delinear(values: pa.Array) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    valid = np.asarray(values.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
    offs = np.asarray(values.offsets.to_numpy(), dtype=np.int64)
    flat = values.values.to_numpy(zero_copy_only=False)[offs[0] : offs[-1]]
    out = np.empty(len(flat), np.int16)
    for part in _chunks(len(flat)):
        out[part] = linear_to_srgb_u8(flat[part])
    return _list(offs - offs[0], out, valid, pa.int16())


def linear_to_srgb(values: Column) -> Column:
    """Linear-light floats back to 8-bit sRGB samples, rounded half up and clamped."""
    return _delinear(values)


@arrow_udf(T.ArrayType(T.FloatType()))
def _luminance(pixels: pa.Array, gray: pa.Array, wr: pa.Array, wg: pa.Array, wb: pa.Array) -> pa.Array:
    offs, flat, valid = _binary(pixels)
    n = len(valid)
    w = [float(_numpy(x, np.float64)[0]) if n else 0.0 for x in (wr, wg, wb)]
    rgb = flat.reshape(-1, 3)
    poffs = offs // 3
    out = rgb[:, 0].astype(np.float32)
    for i in np.flatnonzero(~_numpy(gray.fill_null(False), bool)):
        for part in _chunks(poffs[i + 1] - poffs[i]):
            part = slice(poffs[i] + part.start, poffs[i] + part.stop)
            r, g, b = rgb[part].T.astype(np.float32)
            out[part] = np.float32(w[0]) * r + np.float32(w[1]) * g + np.float32(w[2]) * b
    return _list(poffs, out, valid, pa.float32())


def luminance(pixels: Column, gray: Column, weights=LUMINANCE_WEIGHTS) -> Column:
    """One float per pixel ``wR*R + wG*G + wB*B`` on the 0..255 scale; grey sources pass through."""
    return _luminance(pixels, gray, *(F.lit(float(x)) for x in weights))


@arrow_udf(T.BinaryType())
def _crop(pixels: pa.Array, width: pa.Array, x: pa.Array, y: pa.Array, w: pa.Array, h: pa.Array) -> pa.Array:
    offs, flat, valid = _binary(pixels)
    ws = _numpy(width.fill_null(0), np.int64)
    xs, ys, cw, ch = (_numpy(a.fill_null(0), np.int64) for a in (x, y, w, h))
    out = []
    for i in range(len(valid)):
        if not valid[i]:
            out.append(None)
            continue
        img = flat[offs[i] : offs[i + 1]].reshape(-1, ws[i], 3)
        out.append(np.ascontiguousarray(img[ys[i] : ys[i] + ch[i], xs[i] : xs[i] + cw[i], :]).tobytes())
    return pa.array(out, pa.binary())


def crop(pixels: Column, width: Column, x, y, w, h) -> Column:
    """Rectangle of an RGB raster from the top-left corner, all bands, row-major, as bytes.

    Bounds are checked by the caller; the rectangle must lie inside the raster.
    """
    return _crop(pixels, width, _int_col(x), _int_col(y), _int_col(w), _int_col(h))


def _int_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(int(v))


@arrow_udf(T.StringType())
def _preview(pixels: pa.Array, width: pa.Array, height: pa.Array, count: pa.Array) -> pa.Array:
    offs, flat, valid = _binary(pixels)
    ws = _numpy(width.fill_null(0), np.int64)
    hs = _numpy(height.fill_null(0), np.int64)
    k = int(_numpy(count, np.int64)[0]) if len(valid) else 0
    out = []
    for i in range(len(valid)):
        if not valid[i]:
            out.append(None)
            continue
        m = min(k, int(ws[i] * hs[i]))
        px = flat[offs[i] : offs[i] + 3 * m].reshape(-1, 3)
        body = " ".join(f"({p[0]} {p[1]} {p[2]})" for p in px)
        out.append(f"ByteImage: {ws[i]} x {hs[i]} x 3 [{body}]")
    return pa.array(out, pa.string())


def preview(pixels: Column, width: Column, height: Column, count: int = 10) -> Column:
    """'ByteImage: w x h x 3 [(r g b) ...]' with the first ``count`` pixels in raster order."""
    return _preview(pixels, width, height, F.lit(int(count)))


def _pair(a: pa.Array, b: pa.Array):
    """Flat samples of two equal-shaped raster columns; rows where either is null are invalid."""
    oa, fa, va = _binary(a)
    ob, fb, vb = _binary(b)
    same = np.diff(oa) == np.diff(ob)
    valid = va & vb & same
    if not valid.all():
        keep = np.repeat(valid, np.diff(oa))
        fa = fa[keep]
        fb = fb[np.repeat(valid, np.diff(ob))]
        lens = np.where(valid, np.diff(oa), 0)
        oa = np.zeros(len(valid) + 1, dtype=np.int64)
        np.cumsum(lens, out=oa[1:])
    return oa, fa, fb, valid


@arrow_udf(T.ArrayType(T.FloatType()))
def _pair_sum(a: pa.Array, b: pa.Array) -> pa.Array:
    offs, fa, fb, valid = _pair(a, b)
    out = fa.astype(np.float32) / np.float32(255.0) + fb.astype(np.float32) / np.float32(255.0)
    return _list(offs, out, valid, pa.float32())


@arrow_udf(T.ArrayType(T.FloatType()))
def _pair_product(a: pa.Array, b: pa.Array) -> pa.Array:
    offs, fa, fb, valid = _pair(a, b)
    out = (fa.astype(np.float32) / np.float32(255.0)) * (fb.astype(np.float32) / np.float32(255.0))
    return _list(offs, out, valid, pa.float32())


@arrow_udf(T.IntegerType())
def _pair_max_diff(a: pa.Array, b: pa.Array) -> pa.Array:
    offs, fa, fb, valid = _pair(a, b)
    d = np.abs(fa.astype(np.int16) - fb.astype(np.int16))
    rows = _row_ids(offs)
    out = np.zeros(len(valid), dtype=np.int32)
    np.maximum.at(out, rows, d.astype(np.int32))
    return pa.array(out, pa.int32(), mask=~valid)


@arrow_udf(T.DoubleType())
def _pair_mse(a: pa.Array, b: pa.Array) -> pa.Array:
    offs, fa, fb, valid = _pair(a, b)
    sums, counts = np.zeros(len(valid)), np.diff(offs)
    for i in range(len(valid)):
        for part in _chunks(counts[i]):
            part = slice(offs[i] + part.start, offs[i] + part.stop)
            d = fa[part].astype(np.float64) - fb[part]
            sums[i] += d @ d
    with np.errstate(invalid="ignore", divide="ignore"):
        out = sums / counts
    return pa.array(out, pa.float64(), mask=~(valid & (counts > 0)))


def pair_sum(a: Column, b: Column) -> Column:
    """Sample-wise ``a/255 + b/255`` of two rasters of one shape; null when lengths differ."""
    return _pair_sum(a, b)


def pair_product(a: Column, b: Column) -> Column:
    """Sample-wise ``(a/255) * (b/255)`` of two rasters of one shape; null when lengths differ."""
    return _pair_product(a, b)


def pair_max_difference(a: Column, b: Column) -> Column:
    """Largest absolute 8-bit sample difference of two rasters; null when lengths differ."""
    return _pair_max_diff(a, b)


def pair_mse(a: Column, b: Column) -> Column:
    """Mean squared 8-bit sample difference of two rasters; null when lengths differ."""
    return _pair_mse(a, b)
