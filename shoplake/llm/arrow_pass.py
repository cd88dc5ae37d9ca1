"""One Arrow pass over a table: columns in, columns out, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string


def each_batch(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], dict]], schema: str) -> DataFrame:
    """Map every Arrow batch of ``df`` to a table of the given schema.

    ``make`` runs once per task and returns the function that turns a batch
    into a dict of columns, so per-task state (loaded models, caches, running
    counts) lives in its closure.
    """
    wanted: StructType = _parse_datatype_string(schema)
    arrow = to_arrow_schema(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        handle = make()
        for batch in batches:
            columns = handle(batch)
            yield pa.RecordBatch.from_arrays(
                [_as_array(columns[f.name], f.type) for f in arrow], schema=arrow
            )

    return df.mapInArrow(run, wanted)


def _as_array(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if isinstance(values, pa.Array):
        return values if values.type == kind else values.cast(kind)
    return pa.array(values, type=kind)
