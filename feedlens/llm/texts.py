"""Helpers shared by the document operators: row keys and Arrow maps over whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from feedlens.sources.tables import table_path

#: Words are runs of anything but space, tab, line feed, vertical tab, form feed and
#: carriage return. ``bytes.split()`` cuts UTF-8 text at exactly these characters.
WORD = r"[^\x20\x09-\x0D]+"

#: Texts handed to a Python function at once; one longer text comes alone.
SLICE_BYTES = 8 << 20


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Identity of a row: its id (which may be null or repeated) with a hash of its text.

    Rows equal in both are one document to the operators that join by key.
    """
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_hash"))


def text_slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts take about SLICE_BYTES."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(sizes)], strict=True):
        yield batch.slice(start, stop - start)


def _as_type(column: pa.Array, kind: pa.DataType) -> pa.Array:
    return column if column.type == kind else column.cast(kind)


def map_texts(docs: DataFrame, keep: dict[str, Column], text_col: str,
              start: Callable[[], Callable[[list[str | None]], list[list]]],
              fields: list[StructField]) -> DataFrame:
    """One row per document: the columns ``keep`` and what Python derives from the text.

    ``start`` runs once per task and returns a function that takes a list of
    texts and returns one list of values per field.
    """
    rows = docs.select(*[c.alias(name) for name, c in keep.items()],
                       F.col(text_col).cast("string").alias("__text"))
    schema = StructType([*rows.schema.fields[:-1], *fields])
    arrow = to_arrow_schema(schema)
    n_kept = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in text_slices(batch, n_kept) if batch.num_rows else ():
                made = compute(part.column(n_kept).to_pylist())
                columns = [_as_type(part.column(i), arrow.field(i).type) for i in range(n_kept)]
                columns += [pa.array(v, field.type) for v, field in zip(made, list(arrow)[n_kept:], strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return rows.mapInArrow(run, schema)


def keep_texts(docs: DataFrame, text_col: str,
               start: Callable[[], Callable[[list[str | None]], list[bool]]]) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text a Python test accepts."""
    at = docs.columns.index(text_col)
    arrow = to_arrow_schema(docs.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accept = start()
        for batch in batches:
            for part in text_slices(batch, at) if batch.num_rows else ():
                kept = part.filter(pa.array(accept(part.column(at).to_pylist()), pa.bool_()))
                yield pa.RecordBatch.from_arrays(
                    [_as_type(c, arrow.field(i).type) for i, c in enumerate(kept.columns)], schema=arrow)

    return docs.mapInArrow(run, docs.schema)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash per word of a text, the same in every process."""
    words = (text or "").encode("utf-8", "replace").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """A hash per run of k words; a text of fewer words is one run, one without words has none."""
    if len(words) == 0:
        return words
    k = min(k, len(words))
    out = np.zeros(len(words) - k + 1, np.uint64)
    for i in range(k):
        out = (out ^ words[i:len(words) - k + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out
