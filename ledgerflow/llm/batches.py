"""Add columns computed in Python to a DataFrame, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of the input column that one call of the function gets, unless a single value is longer.
SLICE_BYTES = 4 << 20


def slices(values: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(start, length) of consecutive rows with about `most` bytes in `values`, or in its first field."""
    if pa.types.is_struct(values.type):
        values = values.field(0)
    size = np.cumsum(pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(values):
        before = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, before + most, side="right")))
        yield start, end - start
        start = end


def with_columns(docs: DataFrame, column: str, outputs: dict[str, str], function: Callable[[pa.Array], list], drop: bool = False) -> DataFrame:
    """`docs` with the columns `outputs` (name: Spark type) that `function` makes of `column`.

    `function` gets an Arrow array and returns one array or list for each
    output. All other columns pass through; those named like an output are
    replaced. With `drop`, `column` is left out of the result, which spares
    sending long texts back.
    """
    added = T.StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in outputs.items()))
    kept = [f for f in docs.schema.fields if f.name not in outputs and not (drop and f.name == column)]
    names = [f.name for f in kept]
    at = names.index(column) if column in names else len(names)
    source = docs.select(*(docs[f"`{n}`"] for n in names), *([] if column in names else [docs[f"`{column}`"].alias("__input")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in slices(batch.column(at)):
                part = batch.slice(start, length)
                made = [
                    value if isinstance(value, pa.Array) else pa.array(value, type=arrow_type(field.dataType))
                    for value, field in zip(function(part.column(at)), added, strict=True)
                ]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(names)], *made], names=[*names, *outputs])

    return source.mapInArrow(run, T.StructType([*kept, *added]))


def arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)
