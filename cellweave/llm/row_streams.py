"""Stream each partition's rows, in order, through a stateful transform."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellweave.llm.tasks import CHUNK_BYTES, use_small_batches

_ROW_BYTES = 128


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[dict]],
    schema: StructType,
) -> DataFrame:
    """Apply `transform` to each partition's rows. Keys missing from an output row become null.

    Rows are transferred in Arrow batches, sized by string and binary content rather than row count.
    """
    use_small_batches(df.sparkSession)
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    text_columns = [
        field.name
        for field in schema
        if field.dataType.typeName() in ("string", "binary")
    ]

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for row in transform(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            n_bytes += _ROW_BYTES + sum(
                len(row.get(name) or "") for name in text_columns
            )
            if n_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_partition, schema)
