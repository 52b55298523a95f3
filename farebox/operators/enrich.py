"""Lookups and dimension joins.

Spark chooses each join by the lookup's size: small ones are broadcast.  Every join here is a left
outer equi-join, so no fact row is ever lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def lookup(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    dim_key: str,
    label: str,
    out: str,
    null_key=0,
    default="Unknown",
) -> DataFrame:
    """Replace NULL ``key`` by ``null_key`` and attach ``dim.label`` as ``out``.

    Codes missing from ``dim`` keep their value and get ``default``.
    """
    small = (dim.select(F.col(dim_key).alias("__k"), F.col(label).alias("__label")))
    keyed = df.withColumn(key, F.coalesce(F.col(key), F.lit(null_key).cast(df.schema[key].dataType)))
    joined = keyed.join(small, keyed[key] == small["__k"], "left")
    return joined.withColumn(out, F.coalesce(F.col("__label"), F.lit(default))).drop("__k", "__label")


def join_dimension(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    dim_key: str,
    attributes: dict[str, str],
) -> DataFrame:
    """Left-join ``dim`` on ``key = dim_key`` and add ``{out_name: dim_column}``.

    The dimension is renamed first, so the same dimension can be joined in
    several roles without ambiguous columns.  Unmatched rows keep NULLs.
    """
    tag = f"__{key}"
    renamed = dim.select(
        F.col(dim_key).alias(tag),
        *[F.col(src).alias(name) for name, src in attributes.items()],
    )
    small = (renamed)
    return df.join(small, df[key] == small[tag], "left").drop(tag)
