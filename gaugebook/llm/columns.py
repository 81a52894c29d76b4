"""Helpers for adding computed columns to document DataFrames with arbitrary schemas."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gaugebook.functions.names import unique_column_name
from gaugebook.llm.arrays import iter_text_slices


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, replacing existing columns of the same name.

    Exploding a single-element array keeps the optimizer from inlining the expression into downstream filters.
    """
    temp_col = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_col, explode(array(struct_expr)))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def make_text_udf(
    kernel: Callable[..., Sequence], schema_ddl: str, bulky: bool = False
) -> Callable[..., Column]:
    """Create a struct-valued Arrow UDF that runs ``kernel`` over slices of bounded size.

    The kernel takes Arrow arrays, with the texts first, and returns one array per field in ``schema_ddl``.

    Args:
        bulky: Set if the kernel takes only the texts and its output is several times their size. Each slice's
            result is then streamed back to Spark immediately instead of being buffered for the whole batch.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_slice(columns: Sequence[pa.Array], row_slice: slice) -> pa.Array:
        results = kernel(*(column[row_slice] for column in columns))
        arrays = [
            pa.array(result, field.type)
            for result, field in zip(results, arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                process_slice(columns, row_slice)
                for row_slice in iter_text_slices(columns[0])
            ]
        )

    def stream_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            process_slice([texts], row_slice)
            for texts in batches
            for row_slice in iter_text_slices(texts)
        )

    return arrow_udf(stream_slices if bulky else process_batch, schema)
