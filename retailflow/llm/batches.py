"""Apply a function on lists of values to a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes of input handled at once; a longer single text is handled alone.
BATCH_BYTES = 8 << 20
#: The same where numpy arrays of many times the text's size are made of it.
ARRAY_BYTES = 2 << 20


def pieces_of(batch: pa.RecordBatch, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about `limit` bytes, at least one row each."""
    rows = max(1, min(batch.num_rows, batch.num_rows * limit // max(1, batch.nbytes)))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def free_name(df: DataFrame, name: str) -> str:
    """A column name like this one that the table doesn't use, whatever the case of its letters."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def map_texts(df: DataFrame, column: str, added: str, function: Callable[[list], list[pa.Array]], arrays: bool = False) -> DataFrame:
    """Add columns computed from one column's values; existing columns of those names are replaced.

    added: the new columns as a schema string. function: from a list of values to
    one Arrow array for each new column. arrays: give it an Arrow array instead of a list.
    """
    new = StructType.fromDDL(added)
    source = df.select(*[df[c] for c in df.columns if c.lower() not in {n.lower() for n in new.names}], df[column].alias(free_name(df, "given")))
    kept = source.schema.fields[:-1]
    schema = StructType([*kept, *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces_of(batch, ARRAY_BYTES if arrays else BATCH_BYTES):
                given = part.column(part.num_columns - 1)
                given = given if arrays else given.to_pylist()
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *function(given)], names=schema.names)

    return source.mapInArrow(run, schema)
