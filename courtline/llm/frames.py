"""Shared pieces of the text operators: reading the corpus, and adding columns computed on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.shipping import ship_with_jobs
from courtline.sources.tables import read_table
from courtline.sources.workspace import ensure_checkpoint_dir, fresh_dir

ship_with_jobs(__name__)

#: Characters that a Python task works on at once, unless a single text is longer.
SLICE_BYTES = 16 << 20
#: Rows that are compressed or read back between two results of a task.
PACKED_ROWS = 500
#: Settings while a step is written. Spark hands 10,000 rows at a time to Python unless told otherwise, which for whole
#: documents takes much memory on both sides.
WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def text_of(column: str = "text") -> F.Column:
    """The text, a null one read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[list[str]]:
    """The texts in order, in lists of at most `most` characters, or one longer text; nulls become empty."""
    part: list[str] = []
    size = 0
    for value in column:
        text = value.as_py() or ""
        if part and size + len(text) > most:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def with_arrow_columns(
    df: DataFrame, column: str, new: dict[str, T.DataType], compute: Callable[[pa.Array], Iterator[list[list]]],
    keep: bool = True,
) -> DataFrame:
    """Append columns computed from one column, batch by batch, in Python tasks; no row moves.

    `compute` gets the column's Arrow array and yields, slice by slice, one list of values or Arrow array per new column.
    An input column that has the name of a new one is replaced. Every other column passes through unchanged, but for
    the source column if `keep` is false.
    """
    taken = {n.lower() for n in new}
    passed = [c for c in df.columns if c.lower() not in taken and (keep or c != column)]
    source = "\0source"
    schema = T.StructType([df.schema[c] for c in passed] + [T.StructField(n, t) for n, t in new.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kinds = [to_arrow_type(t) for t in new.values()]
        for batch in batches:
            start = 0
            for made in compute(batch.column(batch.num_columns - 1)):
                rows = len(made[0])
                old = [batch.column(i).slice(start, rows) for i in range(len(passed))]
                arrays = [v if isinstance(v, pa.Array) else pa.array(v, kind) for v, kind in zip(made, kinds)]
                yield pa.RecordBatch.from_arrays(old + arrays, names=schema.names)
                start += rows

    return df.select(*[F.col(f"`{c}`") for c in passed], F.col(f"`{column}`").alias(source)).mapInArrow(run, schema)


def packed(df: DataFrame, text: str = "text") -> DataFrame:
    """Put `packed`, the compressed text, in the place of the text, before rows that carry it are moved."""
    def compute(column: pa.Array) -> Iterator[list[list]]:
        import zstandard

        compress = zstandard.ZstdCompressor(3).compress
        for start in range(0, len(column), PACKED_ROWS):
            yield [[None if t.as_py() is None else compress(t.as_py().encode()) for t in column.slice(start, PACKED_ROWS)]]

    return with_arrow_columns(df, text, {"packed": T.BinaryType()}, compute, keep=False)


def unpack(column: pa.Array) -> Iterator[list[bytes | None]]:
    """The texts' UTF-8 bytes, some rows at a time."""
    import zstandard

    decompress = zstandard.ZstdDecompressor().decompress
    for start in range(0, len(column), PACKED_ROWS):
        yield [None if p.as_py() is None else decompress(p.as_py()) for p in column.slice(start, PACKED_ROWS)]


def unpacked(df: DataFrame, text: str = "text") -> DataFrame:
    """Put the text back in the place of `packed`."""
    def compute(column: pa.Array) -> Iterator[list[list]]:
        for texts in unpack(column):
            yield [[None if t is None else t.decode() for t in texts]]

    return with_arrow_columns(df, "packed", {text: T.StringType()}, compute, keep=False)


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Within it Spark deletes what a query has shuffled as soon as the query ends, so jobs of many steps need the disk
    of their largest step alone, and Python tasks get fewer rows at once."""
    before = {name: spark.conf.get(name, None) for name in WRITING}
    for name, value in WRITING.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a table in the shared folder, so that nothing before it runs again."""
    path = fresh_dir(df.sparkSession, name)
    with step_settings(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows from the shared checkpoint folder; Spark deletes them there when nothing refers to them any more."""
    ensure_checkpoint_dir(df.sparkSession)
    with step_settings(df.sparkSession):
        return df.checkpoint()
