"""Typed raw loads: match columns by name, convert types, quarantine bad rows.

A bulk load binds file columns to the target by name, ignoring case.  Target
columns absent from the file are NULL and extra file columns are ignored.  A
row loads only if every non-NULL value converts; the others are set aside with
the file and the first column that failed, so a bad row never stops a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.casts import whole_long_or_null
from farebox.functions.times import WHITE_SPACE, to_wall_clock
from farebox.schemas import GREEN_CHECKED, GREEN_RAW, GREEN_TIMES

REJECT_COLUMN = "_failed_column"
REJECT_VALUE = "_raw_value"


def _source_columns(df: DataFrame) -> dict[str, T.StructField]:
    return {f.name.lower(): f for f in df.schema.fields}


def _convert(src: Column, src_type: T.DataType, target: T.DataType) -> Column:
    """Convert one value to the target type, giving NULL when it cannot convert."""
    if isinstance(target, T.LongType):
        if isinstance(src_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            return src.cast(T.LongType())
        if isinstance(src_type, T.StringType):
            return whole_long_or_null(F.trim(src, F.lit(WHITE_SPACE)).try_cast(T.DoubleType()))
        return whole_long_or_null(src.cast(T.DoubleType()))
    if isinstance(target, T.TimestampNTZType):
        return to_wall_clock(src, src_type)
    if isinstance(target, T.DoubleType):
        if isinstance(src_type, T.StringType):
            return F.trim(src, F.lit(WHITE_SPACE)).try_cast(T.DoubleType())
        return src.cast(T.DoubleType())
    return src.cast(target)


def typed_with_reasons(
    df: DataFrame,
    target: T.StructType = GREEN_RAW,
    checked: tuple[str, ...] = GREEN_CHECKED,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Bind ``df`` to ``target`` by name and mark rows whose values fail conversion.

    Returns the target columns, then ``keep`` columns copied from the input,
    then ``_failed_column`` (first failing checked column, NULL if the row
    loads) and ``_raw_value`` (that column's stored value as text).
    """
    source = _source_columns(df)
    converted: dict[str, tuple[Column, Column]] = {}
    typed = []
    for field in target.fields:
        src_field = source.get(field.name.lower())
        if src_field is None:
            typed.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        src = F.col(f"`{src_field.name}`")
        value = _convert(src, src_field.dataType, field.dataType)
        converted[field.name] = (src, value)
        typed.append(value.alias(field.name))
    failures, raw = [], []
    for name in checked:
        if name not in converted:
            continue
        src, value = converted[name]
        failed = src.isNotNull() & value.isNull()
        failures.append(F.when(failed, F.lit(name)))
        raw.append(F.when(failed, src.cast(T.StringType())))
    reason = F.coalesce(*failures) if failures else F.lit(None).cast(T.StringType())
    raw_value = F.coalesce(*raw) if raw else F.lit(None).cast(T.StringType())
    return df.select(
        *typed,
        *[F.col(c) for c in keep],
        reason.alias(REJECT_COLUMN),
        raw_value.alias(REJECT_VALUE),
    )


def split_rejects(
    df: DataFrame,
    target: T.StructType = GREEN_RAW,
    checked: tuple[str, ...] = GREEN_CHECKED,
    file_column: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (loaded, rejected).

    ``loaded`` has exactly the target columns.  ``rejected`` has
    ``source_file``, ``failed_column`` and ``raw_value``; ``file_column``
    names the file (defaults to a ``source_file`` column, else the scanned
    file's name).
    """
    if file_column is None:
        lower = {f.name.lower(): f.name for f in df.schema.fields}
        if "source_file" in lower:
            file_column = F.col(lower["source_file"])
        else:
            file_column = F.col("_metadata.file_name")
    marked = typed_with_reasons(df.withColumn("__file", file_column), target, checked, keep=("__file",))
    loaded = marked.where(F.col(REJECT_COLUMN).isNull()).select(*target.fieldNames())
    rejected = marked.where(F.col(REJECT_COLUMN).isNotNull()).select(
        F.col("__file").alias("source_file"),
        F.col(REJECT_COLUMN).alias("failed_column"),
        F.col(REJECT_VALUE).alias("raw_value"),
    )
    return loaded, rejected


def load_green(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw green rows with valid times, as the typed raw table, for staging.

    Other values that don't convert are NULL here; only the raw table's own load
    rejects their rows.  ``keep`` names input columns (such as ``source_file``)
    to carry along.
    """
    marked = typed_with_reasons(df, checked=GREEN_TIMES, keep=keep)
    return marked.where(F.col(REJECT_COLUMN).isNull()).select(*GREEN_RAW.fieldNames(), *keep)


def green_rejects(df: DataFrame) -> DataFrame:
    """Raw green rows that a typed load skips, with file, column and stored value."""
    return split_rejects(df)[1]


def load_by_name(df: DataFrame, target: T.StructType) -> DataFrame:
    """Select ``target``'s columns from ``df`` by case-insensitive name, casting each.

    Missing columns become typed NULLs; extra columns are dropped.  Casts are
    strict, so a value that does not fit fails the load.
    """
    source = _source_columns(df)
    cols = []
    for field in target.fields:
        src_field = source.get(field.name.lower())
        if src_field is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{src_field.name}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)
