"""Set operations over sources that share a schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_sources(
    sources: Mapping[str, DataFrame],
    columns: Sequence[str],
    defaults: Mapping[str, Mapping[str, Column]] | None = None,
    label_column: str = "service_type",
) -> DataFrame:
    """``UNION ALL`` of labelled sources projected to ``columns``; duplicates stay.

    The result has ``columns`` followed by ``label_column``.  ``defaults[label]``
    gives typed values for columns a source lacks.  Columns are matched by
    name, never by position.
    """
    defaults = defaults or {}
    out = None
    for label, df in sources.items():
        fill = defaults.get(label, {})
        cols = [fill[c].alias(c) if c in fill else F.col(c) for c in columns]
        part = df.select(*cols, F.lit(label).alias(label_column))
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("union_sources needs at least one source")
    return out


def union_common(
    sources: Mapping[str, DataFrame],
    columns: Sequence[str],
    label_column: str = "service_type",
) -> DataFrame:
    """``UNION ALL`` of the ``columns`` every source shares, plus a source label.

    Columns only some sources have are left out; duplicates stay.
    """
    return union_sources(sources, columns, label_column=label_column)
