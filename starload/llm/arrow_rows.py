"""Running Python over the rows of a document table in small Arrow slices.

Spark ships batches by row count; one batch may hold very long texts. The
helpers below cut each batch so that a task works on a few megabytes of
text at a time (a single longer text still goes through whole).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from sys import getsizeof

import pyarrow as pa
from pyspark.sql import DataFrame

from starload.session import ship_package

SLICE_BYTES = 4 << 20
ENTRY_BYTES = 100  # of a dictionary entry, beside key and value


class WordCache(dict):
    """Results of a function per word, emptied when they fill about ``limit`` bytes.

    The cache only saves work: results never depend on what it holds.
    """

    def __init__(self, function: Callable, limit: int = 24 << 20):
        super().__init__()
        self.function, self.limit, self.held = function, limit, 0

    def __missing__(self, word):
        value = self.function(word)
        if len(word) <= 64:
            if self.held >= self.limit:
                self.clear()
                self.held = 0
            self[word] = value
            self.held += getsizeof(word) + getsizeof(value) + ENTRY_BYTES
        return value


def slices(batches: Iterable[pa.RecordBatch], column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of ``column`` hold about ``limit`` bytes."""
    for batch in batches:
        rows = batch.num_rows
        if not rows:
            continue
        step = max(1, int(rows * limit / max(batch.column(column).nbytes, 1)))
        for start in range(0, rows, step):
            yield batch.slice(start, step)


def map_texts(df: DataFrame, make: Callable[[], Callable[[list], list]], fields: pa.Schema, schema: str) -> DataFrame:
    """``df`` has an id and a text column; ``make()`` gives, once per task, the
    function from a list of texts (None included) to one tuple per text.

    Returns the id column followed by the tuple's fields, one row per input row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for part in slices(batches, 1):
            rows = function(part.column(1).to_pylist())
            columns = list(zip(*rows, strict=True))
            arrays = [pa.array(c, type=f.type) for c, f in zip(columns, fields, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(0), *arrays], names=[part.schema.names[0], *fields.names])

    ship_package(df.sparkSession)
    id_field = df.schema.fields[0]
    return df.mapInArrow(run, f"`{id_field.name}` {id_field.dataType.simpleString()}, {schema}")
