"""Adds columns that a Python function computes from a text column, task by task in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

SLICE_BYTES = 8 << 20


def slices(batch: pa.RecordBatch, column: str):
    """A batch in slices of about SLICE_BYTES by the size of one column; a larger row is a slice of its own."""
    first = size = 0
    column = batch.column(column)
    ends = np.frombuffer(column.buffers()[1], np.int64 if pa.types.is_large_string(column.type) else np.int32)[column.offset:column.offset + len(batch) + 1]
    for k, n in enumerate(np.diff(ends).tolist()):
        if k > first and size + n > SLICE_BYTES:
            yield batch.slice(first, k - first)
            first, size = k, 0
        size += n
    if len(batch) > first:
        yield batch.slice(first)


def with_computed(rows: DataFrame, source: str, add: dict[str, str], compute: Callable[[], Callable[[pa.Array], list]]) -> DataFrame:
    """``rows`` with the columns ``add`` (name: SQL type), which replace columns of the same names.

    ``compute()`` is called once per task and gives a function from an array of ``source`` to one
    list or array per new column. All other columns pass through, whatever their names and types.
    """
    own = [f for f in rows.schema.fields if f.name not in add]
    new = [_parse_datatype_string(kind) for kind in add.values()]
    codes = [f"_{k}" for k in range(len(own) + len(new))]
    schema = StructType([StructField(code, kind, True) for code, kind in zip(codes, [*(f.dataType for f in own), *new], strict=True)])

    def run(batches):
        function = compute()
        for batch in batches:
            for part in slices(batch, "_source"):
                found = function(part.column(len(own)))
                yield pa.RecordBatch.from_arrays([*part.columns[:len(own)], *(x if isinstance(x, pa.Array) else pa.array(x) for x in found)], codes)

    coded = rows.select(*(F.col(f"`{f.name}`").alias(code) for f, code in zip(own, codes, strict=False)), F.col(f"`{source}`").alias("_source"))
    names = [*(f.name for f in own), *add]
    return coded.mapInArrow(run, schema).select(*(F.col(code).alias(name) for code, name in zip(codes, names, strict=True)))
