"""Column selection, previews and unions by name.

Selections only change the projection, so Catalyst prunes the unused columns
all the way down to the Parquet or CSV scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order."""
    return df.select(*[df[n] for n in names])


def exclude_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep every column not on the list; matching is case-sensitive and
    unknown names are ignored."""
    drop = set(names)
    return df.select(*[df[c] for c in df.columns if c not in drop])


def slice_columns(df: DataFrame, start: int | None = None, stop: int | None = None) -> DataFrame:
    """Keep a positional range of columns, as in ``columns[start:stop]``."""
    return df.select(*[df[c] for c in df.columns[start:stop]])


def feature_columns(df: DataFrame, label: str | None = None, exclude: Sequence[str] = ()) -> list[str]:
    """Feature names in stored order: every column but the label (the last
    column by default) and the excluded ones, such as keys."""
    label = df.columns[-1] if label is None else label
    skip = set(exclude) | {label}
    return [c for c in df.columns if c not in skip]


def preview(df: DataFrame, key: str, n: int = 20, show: bool = True) -> list:
    """The first ``n`` rows in key order, printed as a table when ``show``.
    Spark plans this as a top-k: each task keeps its best ``n`` rows, so no
    full sort happens."""
    rows = df.orderBy(key).limit(n).collect()
    if show:
        df.sparkSession.createDataFrame(rows, df.schema).show(n, truncate=False)
    return rows


def union_parts(*parts: DataFrame) -> DataFrame:
    """Append tables with the same columns by name, keeping duplicates."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
