"""Parse landing files into dataset rows, regardless of column order, header case or which columns are present."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.catalog import Dataset
from creaseline.functions.text import literal, parse_integer
from creaseline.landing.lines import cell_at, explode_data_lines, split_files

LINE_SCHEMA = "file_id bigint, arrived_at timestamp, row_index bigint"


def text_schema(dataset: Dataset) -> str:
    """Return the output schema of :func:`parse_text_rows`."""
    return ", ".join([LINE_SCHEMA, *(f"{name} string" for name in dataset.columns)])


def parse_text_rows(
    files: DataFrame,
    dataset: Dataset,
    extra_columns: Mapping[str, str] | None = None,
    *,
    with_places: bool = False,
) -> DataFrame:
    """Parse the dataset's files into one row per data line: lineage columns, then dataset columns as strings.

    Each column maps to the first case-insensitive header match, and is null if the file has none. ``extra_columns``
    maps additional output columns to their lowercase headers. ``with_places`` adds a ``places`` array with each
    column's index in the file, or -1 if it is missing.
    """
    headers = {name: name for name in dataset.columns} | dict(extra_columns or {})
    # Avoid a SQL lambda over the names: Spark would split and lowercase the header again for each one.
    position_exprs = ", ".join(
        f"int(array_position(header, {literal(name)})) - 1" for name in headers.values()
    )
    files_with_positions = (
        split_files(files.filter(F.col("file_name") == dataset.file_name))
        .withColumn("header", F.expr("transform(header, name -> lower(name))"))
        .withColumn("places", F.expr(f"array({position_exprs})"))
    )
    column_exprs = (
        f"{cell_at(f'places[{index}]')} AS {name}" for index, name in enumerate(headers)
    )
    lines = explode_data_lines(files_with_positions, "file_id", "arrived_at", "places")
    return lines.selectExpr(
        "file_id", "arrived_at", "row_index", *column_exprs, *["places"] * with_places
    )


def cast_to_raw_schema(text_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast string columns to the raw table's types. Values that fail to cast become null; no rows are dropped."""
    cast_exprs = {
        field.name: (
            f"try_cast({field.name} AS double)"
            if field.dtype == "double"
            else parse_integer(field.name, field.dtype)
        )
        for field in dataset.fields
        if field.dtype != "string"
    }
    return text_df.selectExpr(
        *(
            f"{cast_exprs[name]} AS {name}" if name in cast_exprs else name
            for name in text_df.columns
        )
    )
