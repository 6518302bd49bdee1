"""Row-wise Python steps over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

# Rows held back before a batch is handed on; bounds memory for wide results.
BATCH_ROWS = 2000


def map_rows(df: DataFrame, make: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """Call ``make`` with the values of each row; it yields rows of ``schema``.

    Each task reads and writes batch by batch, and holds one batch at a time.
    """
    struct: StructType = _parse_datatype_string(schema)
    arrow = to_arrow_schema(struct)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for batch in source:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                for row in zip(*(column.to_pylist() for column in part.columns), strict=True):
                    out.extend(make(*row))
                    if len(out) >= BATCH_ROWS:
                        yield record_batch(out, arrow)
                        out = []
        if out:
            yield record_batch(out, arrow)

    return df.mapInArrow(batches, struct)


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.record_batch(
        [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
    )
