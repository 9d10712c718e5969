"""Schema evolution: build silver tables from landing files, preserving any extra columns."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.catalog import DATASETS, TEAMS, Dataset
from creaseline.functions.text import literal, array_literal, parse_number, quoted
from creaseline.landing.lines import split_files
from creaseline.landing.loading import parse_text_rows
from creaseline.operators.frames import latest, union_all
from creaseline.session import run_concurrently, settings, create_local_frame
from creaseline.sources.store import WRITE_SETTINGS, Store, write_each
from creaseline.sources.workspace import checkpoint, delete_checkpoints
from creaseline.warehouse.cleaning import clean_datasets

log = logging.getLogger(__name__)

UNREADABLE_CELLS = "unreadable_cells"


def evolve_silver(files: DataFrame, silver: Store) -> DataFrame:
    """Cast, clean and write each dataset's landing rows, and return a summary of every written column.

    Columns outside the dataset's schema are kept as strings and are null for rows from files that lack them.
    Numeric cells that fail to parse become null and are recorded in the ``UNREADABLE_CELLS`` table.
    """
    spark = files.sparkSession
    extra_columns = _find_extra_columns(files)
    # Extra columns can have arbitrary names, so use numbered aliases until they are written.
    aliases = {
        name: {f"extra_{n}": header for n, header in enumerate(headers)}
        for name, headers in extra_columns.items()
    }
    with settings(spark, WRITE_SETTINGS):
        read_tasks = {
            name: partial(
                checkpoint, parse_text_rows(files, DATASETS[name], aliases[name])
            )
            for name in extra_columns
        }
        text_dfs = run_concurrently(spark, read_tasks)
        cleaned = clean_datasets(
            {
                name: _to_raw_rows(df, DATASETS[name], aliases[name])
                for name, df in text_dfs.items()
            }
        )
        tables = {
            name: df.toDF(*(aliases[name].get(c, c) for c in df.columns))
            for name, df in cleaned.items()
        }
        write_tasks = {
            name: partial(
                silver.write,
                name,
                df,
                values=F.array(*(F.count(quoted(c)) for c in df.columns)),
            )
            for name, df in tables.items()
        }
        if text_dfs:
            unreadable_df = union_all(
                _find_unreadable_cells(df, DATASETS[name])
                for name, df in text_dfs.items()
            )
            write_tasks[UNREADABLE_CELLS] = partial(
                silver.write, UNREADABLE_CELLS, unreadable_df
            )
        write_results = write_each(spark, write_tasks).complete()
    delete_checkpoints(*text_dfs.values())
    if (
        unreadable_result := write_results.get(UNREADABLE_CELLS)
    ) and unreadable_result.row_count:
        log.warning(
            "%d number cells are unreadable or too large; they are in %s",
            unreadable_result.row_count,
            unreadable_result.path,
        )

    column_stats = [
        (
            name,
            column,
            dtype,
            column in extra_columns[name],
            write_results[name].row_count,
            non_null_count,
        )
        for name, df in tables.items()
        for (column, dtype), non_null_count in zip(
            df.dtypes, write_results[name].measures["values"], strict=True
        )
    ]
    schema = "dataset string, column_name string, dtype string, is_extra boolean, row_count bigint, n_values bigint"
    return create_local_frame(spark, column_stats, schema)


def _find_extra_columns(files: DataFrame) -> dict[str, Sequence[str]]:
    """Return the lowercase headers not in the schema, for each dataset that has a file with data rows."""
    dataset_files = files.filter(
        F.col("file_name").isin([dataset.file_name for dataset in DATASETS.values()])
    )
    header_expr = "explode(if(size(lines) > 0, transform(header, name -> lower(name)), NULL)) AS name"
    headers = (
        split_files(dataset_files)
        .selectExpr("file_name", header_expr)
        .distinct()
        .collect()
    )
    extra_columns = {}
    for dataset in DATASETS.values():
        observed_columns = {
            name for file_name, name in headers if file_name == dataset.file_name
        }
        if not observed_columns:
            log.warning(
                "dataset %s is left out: none of its files has data", dataset.name
            )
            continue
        extra_columns[dataset.name] = sorted(
            observed_columns.difference(dataset.columns)
        )
        if extra_columns[dataset.name]:
            log.warning(
                "dataset %s has unexpected columns: %s",
                dataset.name,
                ", ".join(extra_columns[dataset.name]),
            )
    return extra_columns


def _numeric_parse_exprs(dataset: Dataset) -> dict[str, str]:
    return {
        field.name: parse_number(field.name, field.dtype)
        for field in dataset.fields
        if field.dtype != "string"
    }


def _to_raw_rows(
    text_df: DataFrame, dataset: Dataset, extra_columns: Mapping[str, str]
) -> DataFrame:
    typed_df = text_df.withColumns(
        {name: F.expr(expr) for name, expr in _numeric_parse_exprs(dataset).items()}
    )
    if dataset is TEAMS:
        # Record numbers repeat across files, so break ties by the highest file_id and row_index when deduplicating.
        typed_df = latest(
            typed_df, TEAMS.key, [TEAMS.record_number, "file_id", "row_index"]
        )
    return typed_df.select(*dataset.columns, *extra_columns)


def _find_unreadable_cells(text_df: DataFrame, dataset: Dataset) -> DataFrame:
    parse_exprs = _numeric_parse_exprs(dataset)
    unreadable_exprs = ", ".join(
        f"if({expr} IS NULL, {name}, NULL)" for name, expr in parse_exprs.items()
    )
    cells = text_df.selectExpr(
        "file_id",
        "row_index",
        f"posexplode(array({unreadable_exprs})) AS (place, cell)",
    )
    return cells.filter("cell IS NOT NULL").selectExpr(
        f"{literal(dataset.name)} AS dataset",
        *("file_id", "row_index"),
        f"{array_literal(parse_exprs)}[place] AS column_name",
        "cell",
    )
