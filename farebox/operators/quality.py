"""Data-quality checks.

Each check returns a DataFrame of violations (no rows means a pass), so checks
compose with any plan and run on the executors.  ``run_checks`` turns a list
of declared checks into one pass/fail table with a failure count per check.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.times import ntz_literal


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value that occurs twice or more, with its count.

    Values are moved only if two of them have the same hash, which is rare where all differ.
    """
    known = df.where(F.col(column).isNotNull())
    alike = known.groupBy(F.xxhash64(column).alias("hash")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return (
        known.where(alike.exists())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def accepted_values(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """One row per distinct non-NULL value outside ``values``, with its count."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no ``parent.field`` (an anti join)."""
    keys = (parent.select(F.col(field).alias("__parent_key")).distinct())
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("__parent_key"), "left_anti"
    )


def unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per tuple of ``columns`` that occurs twice or more; NULLs group together."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def freshness(
    df: DataFrame,
    column: str,
    as_of: datetime,
    warn_after_hours: float = 24,
    error_after_hours: float = 48,
) -> DataFrame:
    """Age in hours of the newest ``column`` value at ``as_of`` and a status.

    ``error`` when older than ``error_after_hours`` or when there is no value;
    ``warn`` when older than ``warn_after_hours``; otherwise ``pass``.  The age
    is negative when the newest value lies after ``as_of``.
    """
    newest = df.agg(F.max(F.col(column)).alias("newest"))
    return newest.select(
        F.col("newest"),
        age_hours(ntz_literal(as_of), F.col("newest")).alias("age_hours"),
    ).select(
        "newest",
        "age_hours",
        freshness_status(F.col("age_hours"), warn_after_hours, error_after_hours).alias("status"),
    )


def age_hours(as_of, newest):
    """Fractional hours from ``newest`` to ``as_of`` (both wall-clock, no zone)."""
    micros = F.timestamp_diff("MICROSECOND", newest, as_of)
    return micros.cast("double") / F.lit(3_600_000_000.0)


def freshness_status(age, warn_after_hours: float, error_after_hours: float):
    return (
        F.when(age.isNull() | (age > F.lit(error_after_hours)), F.lit("error"))
        .when(age > F.lit(warn_after_hours), F.lit("warn"))
        .otherwise(F.lit("pass"))
    )


# ---------------------------------------------------------------- contracts


def contract_violations(spark: SparkSession, schema: T.StructType, declared: T.StructType) -> DataFrame:
    """Every difference between a schema and a declared contract, as rows.

    Names compare exactly; types compare by Spark type name; nullability and
    column order are ignored and nothing is cast.  Columns: ``column``,
    ``kind`` (missing, extra or type), ``expected_type``, ``found_type``.
    """
    expected = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    found = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    spec = "name string, type string"
    exp_df = spark.createDataFrame(expected, spec).select(
        F.col("name").alias("e_name"), F.col("type").alias("expected_type")
    )
    got_df = spark.createDataFrame(found, spec).select(
        F.col("name").alias("f_name"), F.col("type").alias("found_type")
    )
    both = exp_df.join(got_df, F.col("e_name") == F.col("f_name"), "full_outer")
    kind = (
        F.when(F.col("f_name").isNull(), F.lit("missing"))
        .when(F.col("e_name").isNull(), F.lit("extra"))
        .when(F.col("expected_type") != F.col("found_type"), F.lit("type"))
    )
    return (
        both.select(
            F.coalesce(F.col("e_name"), F.col("f_name")).alias("column"),
            kind.alias("kind"),
            F.col("expected_type"),
            F.col("found_type"),
        )
        .where(F.col("kind").isNotNull())
    )


def schema_differences(schema: T.StructType, declared: T.StructType) -> list[tuple[str, str]]:
    """(column, kind) for each difference; the same rules as ``contract_violations``."""
    got = {f.name: f.dataType.simpleString() for f in schema.fields}
    exp = {f.name: f.dataType.simpleString() for f in declared.fields}
    out = [(n, "missing") for n in exp if n not in got]
    out += [(n, "extra") for n in got if n not in exp]
    out += [(n, "type") for n in exp if n in got and got[n] != exp[n]]
    return out


class ContractError(ValueError):
    """A relation's columns or types differ from its declared contract."""


def assert_contract(df: DataFrame, declared: T.StructType) -> None:
    """Raise ``ContractError`` unless ``df`` has exactly the declared names and types."""
    diffs = schema_differences(df.schema, declared)
    if diffs:
        raise ContractError(f"contract violated: {diffs}")


# ---------------------------------------------------------------- suites


@dataclass(frozen=True)
class Check:
    """One declared test: a kind, the relation it reads and its columns."""

    kind: str
    relation: str
    columns: tuple[str, ...]
    values: tuple[object, ...] = ()
    parent: str | None = None
    parent_field: str | None = None

    @property
    def test_id(self) -> str:
        return f"{self.kind}:{self.relation}:{','.join(self.columns)}"


def violations(check: Check, relations: dict[str, DataFrame]) -> DataFrame:
    df = relations[check.relation]
    if check.kind == "not_null":
        return not_null(df, check.columns[0])
    if check.kind == "unique":
        return unique(df, check.columns[0])
    if check.kind == "accepted_values":
        return accepted_values(df, check.columns[0], check.values)
    if check.kind == "relationships":
        assert check.parent and check.parent_field
        return relationships(df, check.columns[0], relations[check.parent], check.parent_field)
    if check.kind == "unique_combination":
        return unique_combination(df, check.columns)
    raise ValueError(f"unknown check kind {check.kind}")


def run_checks(relations: dict[str, DataFrame], checks: Iterable[Check]) -> DataFrame:
    """Pass or fail with a failure count for every check, as one result table.

    NULL checks on the same relation share one scan: they become a single
    aggregation of ``count_if`` terms, unpivoted into rows.  Other checks are
    small aggregations over their relation.  The pieces are unioned into one
    plan, so a single action runs the whole suite.
    """
    checks = list(checks)
    parts: list[DataFrame] = []
    by_relation: dict[str, list[Check]] = {}
    for c in checks:
        if c.kind == "not_null":
            by_relation.setdefault(c.relation, []).append(c)
    for rel, group in by_relation.items():
        counts = relations[rel].agg(
            *[F.count_if(F.col(c.columns[0]).isNull()).alias(f"c{i}") for i, c in enumerate(group)]
        )
        stack = ", ".join(f"'{c.test_id}', c{i}" for i, c in enumerate(group))
        parts.append(counts.selectExpr(f"stack({len(group)}, {stack}) as (test_id, failures)"))
    for c in checks:
        if c.kind == "not_null":
            continue
        v = violations(c, relations)
        parts.append(v.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(c.test_id).alias("test_id"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "test_id",
        F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )
