"""Readers for the source CSV files, which have header rows.

There are three read modes. ``text`` preserves the raw values for validation. ``inferred`` uses schema
inference to explore an unfamiliar export. ``declared`` uses the catalog schema, which is fastest and stops
a single malformed value from changing a column's type.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Literal
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.catalog import DATASETS, Dataset
from creaseline.functions.text import parse_number, quoted, strip_whitespace
from creaseline.operators.frames import union_all
from creaseline.session import run_concurrently
from creaseline.sources.filesystem import FileSystem, join_path

log = logging.getLogger(__name__)

# Embedded quotes are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Corrupt record column: holds the string values of a row that doesn't match the declared schema; otherwise null.
UNPARSED = "_unparsed"

_GLOB_CHARACTERS = r"[][{}*?\\]"


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    infer_types: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same columns in any order, as strings by default.

    ``infer_types`` requires an extra pass over the data. ``multi_line`` allows line breaks in quoted fields, but
    prevents Spark from splitting a file across tasks.
    """
    reader = spark.read.options(
        **CSV_DIALECT, header=True, inferSchema=infer_types, multiLine=multi_line
    )
    return _read_grouped_by_header(spark, path, reader.csv)


def read_csv_with_schema(
    spark: SparkSession, path: str, dataset: Dataset, *, multi_line: bool = False
) -> DataFrame:
    """Read a CSV file using its header's column names and the dataset's declared types, and add ``UNPARSED``."""
    declared_types = {field.name: field.dtype for field in dataset.fields}

    def read_files(files: list[str]) -> DataFrame:
        reader = spark.read.options(**CSV_DIALECT, header=True, multiLine=multi_line)
        header_schema = reader.csv(files[0]).schema
        column_defs = [
            f"{quoted(name)} {declared_types.get(name.lower(), 'string')}"
            for name in (*header_schema.names, UNPARSED)
        ]
        df = reader.csv(
            files, schema=", ".join(column_defs), columnNameOfCorruptRecord=UNPARSED
        )
        return df.withColumn(
            UNPARSED, F.from_csv(UNPARSED, header_schema.toDDL(), CSV_DIALECT)
        )

    return _read_grouped_by_header(spark, path, read_files)


def _read_grouped_by_header(
    spark: SparkSession, path: str, read_files: Callable[[list[str]], DataFrame]
) -> DataFrame:
    """Read the files under ``path`` grouped by header, because Spark resolves CSV columns by position."""
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        raise FileNotFoundError(f"no CSV file at {path}")
    files_by_header: dict[str, list[str]] = {}
    files = sorted(map(unquote, spark.read.text(path).inputFiles()))
    with ThreadPoolExecutor() as pool:
        for file, header in zip(files, pool.map(fs.first_line, files), strict=True):
            if header is not None:
                files_by_header.setdefault(header, []).append(file)
    if not files_by_header:
        raise FileNotFoundError(f"not even a header in {path}")
    dfs = [
        read_files([re.sub(_GLOB_CHARACTERS, r"\\\g<0>", file) for file in group])
        for group in files_by_header.values()
    ]
    for df, group in zip(dfs, files_by_header.values(), strict=True):
        if sorted(df.columns) != sorted(dfs[0].columns):
            raise OSError(f"{group[0]} has other columns than the rest of {path}")
    return union_all(dfs)


def load_datasets(
    spark: SparkSession,
    folder: str,
    schema_mode: Literal["text", "inferred", "declared"] = "text",
    *,
    datasets: Iterable[Dataset] = DATASETS.values(),
    multi_line: str = "",
) -> dict[str, DataFrame]:
    """Read each dataset's file from ``folder``, skipping missing or empty files. At least one must load.

    ``multi_line`` is a comma-separated list of the datasets whose fields may span lines.
    """

    def load_dataset(dataset: Dataset) -> DataFrame | None:
        path = join_path(folder, dataset.file_name)
        is_multi_line = dataset.name in multi_line.split(",")
        try:
            if schema_mode == "declared":
                return read_csv_with_schema(
                    spark, path, dataset, multi_line=is_multi_line
                )
            return read_csv(
                spark,
                path,
                infer_types=schema_mode == "inferred",
                multi_line=is_multi_line,
            )
        except FileNotFoundError as exc:
            log.warning("dataset %s is left out: %s", dataset.name, exc)
            return None

    results = run_concurrently(
        spark, {dataset.name: partial(load_dataset, dataset) for dataset in datasets}
    )
    dfs = {name: df for name, df in results.items() if df is not None}
    if not dfs:
        raise FileNotFoundError(f"none of the datasets has a file in {folder}")
    return dfs


def read_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the small UTF-8 files in ``folder`` as ``landing_files`` rows; ``file_id`` is the path hash."""
    return spark.read.load(folder, "binaryFile", recursiveFileLookup=True).selectExpr(
        "xxhash64(path) AS file_id",
        "substring_index(path, '/', -1) AS file_name",
        "modificationTime AS arrived_at",
        "make_valid_utf8(string(content)) AS content",
    )


def build_cast_exprs(df: DataFrame, dataset: Dataset) -> dict[str, str]:
    """Build SQL expressions that cast each dataset column to its declared type, matching names case-insensitively.

    Every number that passes validation keeps its value: surrounding whitespace is allowed, and ``4.0`` parses as 4.
    Unparseable values and missing columns become null.
    """
    source_columns = {
        name.lower(): (quoted(name), dtype) for name, dtype in reversed(df.dtypes)
    }

    def build_cast(name: str, dtype: str) -> str:
        column, source_type = source_columns.get(name, ("NULL", None))
        if dtype != "string" and source_type == "string":
            return parse_number(strip_whitespace(column), dtype)
        if dtype != "string" and source_type and UNPARSED in source_columns:
            return f"if({UNPARSED} IS NULL, {column}, {parse_number(strip_whitespace(f'{UNPARSED}.{column}'), dtype)})"
        return f"try_cast({column} AS {dtype})"

    return {field.name: build_cast(field.name, field.dtype) for field in dataset.fields}


def cast_to_schema(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast rows from any read mode to the dataset's raw schema, keeping extra columns at the end."""
    extra_columns = {
        name.lower(): quoted(name)
        for name in df.columns
        if name.lower() not in (*dataset.columns, UNPARSED)
    }
    column_exprs = build_cast_exprs(df, dataset) | extra_columns
    return df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in column_exprs.items())
    )
