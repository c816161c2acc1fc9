"""Helpers for selecting required columns from DataFrames with arbitrary extra columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INPUT_ROW_COLUMN = "input_row"


def select_typed_columns(
    df: DataFrame, keep_row: bool = False, **column_types: str
) -> DataFrame:
    """Select the named columns and cast them to the given types.

    With ``keep_row``, also include the original row as a struct in ``INPUT_ROW_COLUMN``. Columns
    are resolved by position, so other columns can have any name, even one that differs only by
    case. Invalid UTF-8 bytes in strings are converted to replacement characters.
    """
    column_names = df.columns
    if missing := [name for name in column_types if name not in column_names]:
        raise ValueError(f"the table lacks the columns {', '.join(missing)}")
    positional_names = [f"c{i}" for i in range(len(column_names))]

    def cast_column(name: str, data_type: str) -> Column:
        value = F.col(positional_names[column_names.index(name)]).cast(data_type)
        return (F.make_valid_utf8(value) if data_type == "string" else value).alias(
            name
        )

    input_row_cols = (
        [F.struct(*positional_names).alias(INPUT_ROW_COLUMN)] if keep_row else []
    )
    return df.toDF(*positional_names).select(
        *(cast_column(*item) for item in column_types.items()), *input_row_cols
    )


def documents(
    docs: DataFrame, keep_row: bool = False, **column_types: str
) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns; fill null text with an empty string."""
    selected_df = select_typed_columns(
        docs, keep_row, doc_id="bigint", text="string", **column_types
    )
    return selected_df.withColumn("text", F.coalesce("text", F.lit("")))


def restore_original_rows(df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Expand the row struct from ``select_typed_columns`` into the columns of ``original_df``."""
    return df.select(f"{INPUT_ROW_COLUMN}.*").toDF(*original_df.columns)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark would otherwise inline the expression into lambdas and re-evaluate it for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]
