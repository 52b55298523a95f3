"""A Parquet table that is merged into: one row for each key, kept by calendar month.

Plain Parquet has no ``MERGE``.  A change rewrites only the months that it touches, or
only some buckets of keys within them.  What is about to replace stored rows is first
written in full beside the table and noted in a small file, so a change that stops
half-way is completed by the next one, whichever that is, and nothing old comes back.
The note also holds the table's columns, so no reader has to open every file to learn
them, and the months that lost all their rows, whose old files no reader opens any more.
One writer at a time is assumed.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.times import month_date
from farebox.sources.tables import file_exists, parquet_writer, read_text, several_open_files, write_text

MONTH, BUCKET = "pickup_month", "key_bucket"

#: What the note says of the table: complete, being written for the first time, or having months or all of it replaced.
READY, FIRST, MONTHS, WHOLE = "ready", "first", "months", "whole"


class StoredTable:
    """The table at ``path``, by the month of ``time_column``; ``columns`` come first when it is read.

    ``buckets`` divides each month by a hash of ``key``.  It counts when the table is
    first written; after that the stored number holds.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, time_column: str, columns: list[str] | None = None, buckets: int = 1):
        self.spark, self.path, self.key, self.time_column = spark, path.rstrip("/"), key, time_column
        self.columns = columns or []
        self.note = f"{self.path}-note.json"
        self.pending = f"{self.path}-pending"
        self.buckets = self._noted().get("buckets", buckets)

    # ------------------------------------------------------------ state

    def _noted(self) -> dict:
        text = read_text(self.spark, self.note) if file_exists(self.spark, self.note) else ""
        return json.loads(text) if text else {}

    def _put_note(self, state: str, schema: T.StructType, emptied: Iterable[str] = (), emptied_after: Iterable[str] = ()) -> None:
        """Note the state, the columns, and the parts without rows: now, and once the change under way is complete."""
        data = [f for f in schema.fields if f.name not in (MONTH, BUCKET)]
        note = {"state": state, "buckets": self.buckets, "schema": T.StructType(data).jsonValue()}
        write_text(self.spark, self.note, json.dumps(note | {"emptied": sorted(emptied), "emptied_after": sorted(emptied_after)}))

    def _parts(self) -> list[str]:
        return [MONTH] if self.buckets == 1 else [MONTH, BUCKET]

    def exists(self) -> bool:
        """Whether the table was written.

        Only an absent path and a folder without data count as no table.  A table that
        can't be read raises, so no caller takes it for a new one and replaces it.
        """
        if self._noted():
            return True
        try:
            self.spark.read.parquet(self.path).schema
        except AnalysisException as e:
            if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return False
            raise
        return True

    def finish_interrupted(self) -> None:
        """Complete a change that stopped half-way; every change does this first.

        A first write has nothing to complete it from, so what it left is emptied.
        """
        noted = self._noted()
        if noted.get("state", READY) == READY:
            return
        schema = T.StructType.fromJson(noted["schema"])
        if noted["state"] == FIRST:
            self._write(self.spark.createDataFrame([], schema), WHOLE)
        else:
            self._write(self.spark.read.schema(schema).parquet(self.pending), noted["state"])
        self._put_note(READY, schema, noted.get("emptied_after", ()))

    # ------------------------------------------------------------ reading

    def stored(self) -> DataFrame:
        """A scan of the table with its month and bucket columns."""
        noted = self._noted()
        if not noted:
            return self.spark.read.option("mergeSchema", "true").parquet(self.path)
        schema = T.StructType.fromJson(noted["schema"]).add(MONTH, "date")
        df = self.spark.read.schema(schema if self.buckets == 1 else schema.add(BUCKET, T.IntegerType())).parquet(self.path)
        return df.where(~self._part_name().isin(noted["emptied"])) if noted.get("emptied") else df

    def read(self) -> DataFrame:
        """The table's rows; ``columns`` first, then any added later."""
        df = self.stored()
        data = [c for c in df.columns if c not in (MONTH, BUCKET)]
        first = [c for c in self.columns if c in data]
        return df.select(*first, *[c for c in data if c not in first])

    def newest(self):
        """The largest value of ``time_column``, or None.

        The newest month is found from folder names, and only that month is scanned.
        """
        if not self.exists():
            return None
        stored = self.stored()
        month = stored.agg(F.max(MONTH)).first()[0]
        return month and stored.where(F.col(MONTH) == F.lit(month)).agg(F.max(self.time_column)).first()[0]

    # ------------------------------------------------------------ writing

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _with_parts(self, df: DataFrame) -> DataFrame:
        out = df.withColumn(MONTH, month_date(self.time_column))
        return out if self.buckets == 1 else out.withColumn(BUCKET, self._bucket())

    def _part_name(self) -> Column:
        """Month and bucket as text; a filter on it uses folder names alone, so other parts are not read."""
        return F.concat_ws(":", F.coalesce(F.col(MONTH).cast("string"), F.lit("-")), *self._parts()[1:])

    def _part_names(self, df: DataFrame) -> set[str]:
        return {r[0] for r in df.select(self._part_name()).distinct().collect()}

    def _write(self, df: DataFrame, scope: str) -> None:
        """Write rows to their months; all of the table, or only the parts that ``df`` has, is replaced.

        Each task writes the months of the rows that it holds.  That makes more and smaller
        files than dealing rows out by month first, which would move every wide row once more.
        """
        mode = "static" if scope == WHOLE else "dynamic"
        with several_open_files(df.sparkSession):
            parquet_writer(self._with_parts(df)).option("partitionOverwriteMode", mode).partitionBy(*self._parts()).parquet(self.path)

    def _swap_in(self, rows: DataFrame, scope: str, given_up: Iterable[str] = ()) -> None:
        """Write ``rows`` over what they replace; parts ``given_up`` that get no rows are empty from now on."""
        parquet_writer(rows).parquet(self.pending)
        copy = self.spark.read.schema(rows.schema).parquet(self.pending)
        before = set(self._noted().get("emptied", ()))
        after = before.union(given_up) if scope == MONTHS else set()
        if after:
            after -= self._part_names(self._with_parts(copy))
        self._put_note(scope, rows.schema, before | after, after)
        self._write(copy, scope)
        self._put_note(READY, rows.schema, after)
        self.spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(self.pending)

    def replace(self, rows: DataFrame) -> None:
        """Replace the whole table.  Until the new rows are complete the old ones stay."""
        self.finish_interrupted()
        if self.exists():
            self._swap_in(rows, WHOLE)
        else:
            self._put_note(FIRST, rows.schema)
            self._write(rows, WHOLE)
            self._put_note(READY, rows.schema)

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], months: list | None = None) -> list:
        """Change the parts of the table that ``batch`` has rows for; returns their months.

        ``combine(stored, batch)`` gives the new rows of those parts from their stored
        ones; it must keep at least one row of each part and may add columns.  An
        absent table counts as empty, and an empty batch writes nothing.  ``months``
        are those of the batch, where the caller knows them.
        """
        self.finish_interrupted()
        if months is None:
            month, bucket = month_date(self.time_column), self._bucket() if self.buckets > 1 else F.lit(0)
            parts = batch.select(month.alias("month"), bucket.alias("bucket")).distinct().collect()
            months = sorted({p["month"] for p in parts}, key=lambda m: (m is not None, m))
            touched = self._in_parts(parts) if self.buckets > 1 else in_months(months)
        else:
            touched = in_months(months)
        if not months:
            return []
        if not self.exists():
            self.replace(combine(self.spark.createDataFrame([], batch.schema), batch))
        else:
            stored = self.stored().where(touched).drop(MONTH, BUCKET)
            merged = combine(stored, batch)
            first = [c for c in (self.columns or stored.columns) if c in merged.columns]
            self._swap_in(merged.select(*first, *[c for c in merged.columns if c not in first]), MONTHS)
        return months

    def replace_months(self, rows: DataFrame, months: list) -> None:
        """Make ``rows``, all of them of ``months``, everything that the table holds of these months.

        A month without any among them is emptied.  Columns that ``rows`` lack become NULL.
        """
        self.finish_interrupted()
        if not months:
            return
        if not self.exists():
            self.replace(rows)
            return
        held = self._part_names(self.stored().where(in_months(months)))
        self._swap_in(self.read().limit(0).unionByName(rows, allowMissingColumns=True), MONTHS, held)

    def _in_parts(self, parts: list) -> Column:
        """Whether a stored row lies in one of the parts."""
        return self._part_name().isin([f"{p['month'] or '-'}:{p['bucket']}" for p in parts])


def in_months(months: list) -> Column:
    """Whether a stored row's month is one of ``months``, which may hold None."""
    known = [m for m in months if m is not None]
    found = F.col(MONTH).isin(known) if known else F.lit(False)
    return found | F.col(MONTH).isNull() if None in months else found
