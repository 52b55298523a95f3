"""What the corpus operators share: array work over text batches, stored steps."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from farebox.llm.text_arrays import Texts, text_slices
from farebox.sources.tables import new_run_dir, store


def map_texts(
    docs: DataFrame,
    text: str,
    keep: list[str],
    fn: Callable[[Texts, list[pa.Array]], dict[str, pa.Array]],
    schema: str,
) -> DataFrame:
    """Apply ``fn`` to slices of whole texts inside the tasks that read them.

    ``fn`` gets the slice and its rows' ``keep`` columns, and returns the output
    columns by name.  Only the text and ``keep`` leave the JVM.
    """

    def run(batches):
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                rows = [c.slice(texts.first_row, len(texts)) for c in batch.columns[1:]]
                out = fn(texts, rows)
                yield pa.RecordBatch.from_arrays(list(out.values()), names=list(out))

    return docs.select(text, *keep).mapInArrow(run, schema)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a step to the shared folder and read it back, which cuts its lineage."""
    return store(df, f"{new_run_dir(df.sparkSession, label)}/rows.parquet")
