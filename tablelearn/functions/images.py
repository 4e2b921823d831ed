"""Helpers for images stored as arrays of pixel rows.

An image is ``ARRAY<ARRAY<INT>>``: rows top to bottom, grey values 0..255.
Flattening is row by row, and scaling maps 0..255 onto -1..1 as
``(v - 127.5) / 127.5`` computed in double and stored as float.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEIGHT = 28
WIDTH = 28


def has_height(image: Column, height: int = HEIGHT) -> Column:
    return F.coalesce(F.size(image) == height, F.lit(False))


def rows_have_width(image: Column, width: int = WIDTH) -> Column:
    """Every row is non-NULL with exactly ``width`` values."""
    return F.coalesce(
        F.forall(image, lambda r: F.coalesce(F.size(r) == width, F.lit(False))), F.lit(False)
    )


def values_in_range(image: Column, low: int = 0, high: int = 255) -> Column:
    """Every value is non-NULL and within ``low..high`` (NULL rows are skipped)."""
    return F.coalesce(
        F.forall(
            image,
            lambda r: F.coalesce(
                F.forall(r, lambda v: F.coalesce(v.between(low, high), F.lit(False))),
                F.lit(True),
            ),
        ),
        F.lit(False),
    )


def is_valid_image(image: Column, height: int = HEIGHT, width: int = WIDTH) -> Column:
    return (
        image.isNotNull()
        & has_height(image, height)
        & rows_have_width(image, width)
        & values_in_range(image)
    )


def scaled_pixels(image: Column) -> Column:
    """Row-major pixels mapped to -1..1 as float."""
    return F.transform(F.flatten(image), lambda v: ((v.cast("double") - 127.5) / 127.5).cast("float"))
