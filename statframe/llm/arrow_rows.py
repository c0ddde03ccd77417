"""Arrow functions over tables whose columns may have any name."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: StructType) -> DataFrame:
    """``df.mapInArrow(function, schema)``, also for names with a dot, which Spark
    would take for a field of a struct."""
    names = df.columns
    places = [f"c{i}" for i in range(max(len(names), len(schema)))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in function(batch.rename_columns(names) for batch in batches):
            yield batch.rename_columns(places[: batch.num_columns])

    found = StructType([StructField(place, field.dataType) for place, field in zip(places, schema)])
    return df.toDF(*places[: len(names)]).mapInArrow(run, found).toDF(*schema.names)
