"""Decoding image tables.

``decoded`` appends the decoder's columns to any table with an encoded-bytes column. It calls the
decoder through ``inline(array(...))``: a generator is evaluated once per row and filters on its
output stay above it, so the decoder runs exactly once even when a job both filters on the error
and selects the pixels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imageframe.functions import codec

DECODED_FIELDS = ("format", "width", "height", "gray", "pixels", "error")
_FIELD_TYPES = ("string", "int", "int", "boolean", "binary", "string")


def decoded(df: DataFrame, content: str = "content", prefix: str = "") -> DataFrame:
    """``df`` plus ``{prefix}format, width, height, gray, pixels, error`` from the decoder.

    Usable images have a null error and 8-bit RGB pixels (grey copied to all bands, alpha
    dropped). A prefix keeps the decoder's columns apart from header columns already in ``df``.
    """
    arr = F.array(codec.decode(F.col(content)))
    if prefix:
        fields = ",".join(f"{prefix}{n}:{t}" for n, t in zip(DECODED_FIELDS, _FIELD_TYPES))
        arr = arr.cast(f"array<struct<{fields}>>")
    return df.select("*", F.inline(arr))


def usable(df: DataFrame, content: str = "content", prefix: str = "") -> DataFrame:
    """Rows whose bytes decode completely, with the decoder's columns."""
    return decoded(df, content, prefix).filter(F.col(f"{prefix}error").isNull())


def matches_stored_size(prefix: str = "dec_") -> Column:
    """True when a decoded stored image has no error and the stored width and height."""
    return (
        F.col(f"{prefix}error").isNull()
        & (F.col(f"{prefix}width") == F.col("width"))
        & (F.col(f"{prefix}height") == F.col("height"))
    )


def decodable_stored(stored: DataFrame) -> DataFrame:
    """Stored images that decode completely to their stored width and height.

    Adds ``dec_*`` columns; ``dec_pixels`` holds the RGB raster.
    """
    return decoded(stored, "content", "dec_").filter(F.coalesce(matches_stored_size("dec_"), F.lit(False)))


def base_name(path) -> Column:
    """Text after the last '/'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([^/]*)$", 1)


def folder_of(path) -> Column:
    """Text before the last '/' (empty when there is none)."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"^(.*)/[^/]*$", 1)
