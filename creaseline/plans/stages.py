"""Pipeline stages from raw CSV files to chart data.

Each stage reads only the previous stage's persisted output, so it can be run or rerun independently.
Report metrics are collected while tables are written, avoiding an extra scan.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from creaseline.analytics.charts import (
    CHARTS,
    LEADING_CHARTS,
    POINTS_SCHEMA,
    Chart,
    precompute_chart_totals,
)
from creaseline.catalog import BALL_BY_BALL, DATASETS, FILE_DATASETS, TEAMS, Dataset
from creaseline.functions.measures import count_nulls_in_row, sum_or_zero
from creaseline.functions.text import literal, quoted
from creaseline.operators.frames import union_all
from creaseline.quality import failures, profiling, validation
from creaseline.quality.rules import (
    any_violation_sql,
    invalid_line_sql,
    build_row_rules,
)
from creaseline.session import (
    WIDE_ROW_SETTINGS,
    cached,
    run_concurrently,
    settings,
    small_split_settings,
    create_local_frame,
)
from creaseline.sources.csv_files import (
    load_datasets,
    read_landing_files,
    cast_to_schema,
    build_cast_exprs,
)
from creaseline.sources.filesystem import FileSystem
from creaseline.sources.layout import Layout
from creaseline.sources.store import (
    WRITE_SETTINGS,
    Store,
    WriteReport,
    WriteResult,
    write_each,
)
from creaseline.sources.workspace import checkpoint, checkpoint_with_count
from creaseline.warehouse import cleaning, star
from creaseline.warehouse.fact_table import FactTable

log = logging.getLogger(__name__)

VALIDATION_ERRORS = "validation_errors"


def explore(
    spark: SparkSession,
    layout: Layout,
    *,
    n_rows: int = profiling.PREVIEW_ROWS,
    infer_types: bool = False,
    multi_line: str = "",
) -> DataFrame:
    """Profile the columns present in each raw file, and log its shape, sample rows and missing-value counts."""
    raw_frames = load_datasets(
        spark, layout.raw, "inferred" if infer_types else "text", multi_line=multi_line
    )
    frames = {
        name: df.toDF(*map(str.lower, df.columns)) for name, df in raw_frames.items()
    }
    declared_types = {
        name: {field.name: field.dtype for field in DATASETS[name].fields}
        for name in frames
    }
    profile_df = checkpoint(
        profiling.profile_columns(frames, None if infer_types else declared_types)
    )
    with settings(spark, WIDE_ROW_SETTINGS):
        previews = run_concurrently(
            spark,
            {
                name: partial(profiling.preview, df, n_rows)
                for name, df in frames.items()
            },
        )
    for stats in sorted(
        profile_df.collect(), key=lambda row: (row.dataset, row.position)
    ):
        if stats.position == 1:
            log.info(
                "%s has %d rows and %d columns",
                stats.dataset,
                stats.row_count,
                stats.column_count,
            )
            for record in previews[stats.dataset]:
                log.info("  %s", record)
        if stats.n_missing:
            log.info(
                "  %s lacks %d values (%.1f%%)",
                stats.column_name,
                stats.n_missing,
                stats.missing_pct,
            )
    return profile_df


def _log_validity(name: str, metrics: Mapping[str, Any]) -> None:
    level = logging.WARNING if metrics["failed"] else logging.INFO
    log.log(
        level,
        "%d of the %d rows of %s break a rule",
        metrics["failed"],
        metrics["validated"],
        name,
    )


def validate_frames(
    frames: Mapping[str, DataFrame],
    store: Store,
    datasets: Mapping[str, Dataset] = DATASETS,
) -> DataFrame:
    """Validate every row, write each error with its row's business key, and return a per-dataset report."""
    observations, error_dfs = {}, []
    for name, rules in validation.build_rules_by_dataset(frames, datasets).items():
        dataset = datasets[name]
        cast_exprs = build_cast_exprs(frames[name], dataset)
        key_entries = ", ".join(
            f"{literal(c)}, bigint({cast_exprs[c]})"
            for c in (dataset.record_number, *dataset.key)
            if c
        )
        observed_df, observations[name] = validation.observe_validity(
            frames[name], any_violation_sql(rules)
        )
        invalid_df = observed_df.filter(validation.IS_INVALID)
        error_dfs.append(
            validation.explode_row_errors(
                invalid_df,
                rules,
                f"{literal(name)} AS dataset",
                f"map({key_entries}) AS row_key",
            )
        )
    store.write(VALIDATION_ERRORS, union_all(error_dfs))
    rows = []
    for name, observation in observations.items():
        metrics = observation.get
        _log_validity(name, metrics)
        rows.append(
            (name, metrics["validated"], metrics["validated"], metrics["failed"])
        )
    schema = "dataset string, total bigint, validated bigint, failed bigint"
    return validation.format_validation_report(
        create_local_frame(store.spark, rows, schema)
    )


def validate(
    spark: SparkSession,
    layout: Layout,
    *,
    sample_size: int | None = None,
    multi_line: str = "",
) -> DataFrame:
    """Validate the raw files and write their errors. With ``sample_size``, only report on each file's first rows."""
    frames = load_datasets(spark, layout.raw, "text", multi_line=multi_line)
    if sample_size is not None:
        return validation.build_validation_report(frames, sample_size, FILE_DATASETS)
    return validate_frames(frames, Store(spark, layout.quality), FILE_DATASETS)


def first_failures(
    spark: SparkSession,
    layout: Layout,
    *,
    max_examples: int = validation.MAX_EXAMPLES,
    multi_line: str = "",
) -> DataFrame:
    """Return all errors for each raw file's first invalid rows, with a count of the remaining invalid rows."""
    frames = load_datasets(spark, layout.raw, "text", multi_line=multi_line)
    return validation.get_failure_examples(frames, max_examples, FILE_DATASETS)


def build_exports(
    spark: SparkSession, layout: Layout, *, multi_line: str = ""
) -> WriteReport:
    """Export the raw files and any landing files to Parquet for queries that need raw values."""
    frames = load_datasets(spark, layout.raw, "declared", multi_line=multi_line)
    tables = {
        f"raw_{name}": cast_to_schema(raw_df, DATASETS[name])
        for name, raw_df in frames.items()
    }
    if FileSystem(spark, layout.drops).exists(layout.drops):
        tables["landing_files"] = read_landing_files(spark, layout.drops)
    return store_tables(Store(spark, layout.exports), tables)


def store_tables(store: Store, tables: Mapping[str, DataFrame]) -> WriteReport:
    """Write a layer's tables concurrently, collecting ``null_cells`` and, for deliveries, ``total`` runs as metrics."""

    def write_table(name: str, df: DataFrame) -> WriteResult:
        measures = {"null_cells": sum_or_zero(count_nulls_in_row(df.columns))}
        if "runs_scored" in df.columns:
            measures["total"] = sum_or_zero("runs_scored")
        return (
            FactTable(store).build(df, **measures)
            if name == star.FACT
            else store.write(name, df, **measures)
        )

    with settings(store.spark, WRITE_SETTINGS | small_split_settings(store.spark)):
        return write_each(
            store.spark,
            {name: partial(write_table, name, df) for name, df in tables.items()},
        )


def build_silver(
    spark: SparkSession,
    layout: Layout,
    *,
    null_markers: bool = False,
    multi_line: str = "",
) -> WriteReport:
    """Validate, clean and write each raw file in a single pass. Invalid rows are counted but not quarantined.

    The first invalid rows are logged with their errors. With ``null_markers``, values such as ``N/A`` become null.
    """
    raw_tables, observations = {}, {}
    for name, raw_df in load_datasets(
        spark, layout.raw, "declared", multi_line=multi_line
    ).items():
        dataset = FILE_DATASETS[name]
        # Spark cannot collapse projections across an observation, so validate and cast on the same side of it.
        flagged_df = cast_to_schema(
            raw_df.withColumn(
                validation.IS_INVALID, F.expr(invalid_line_sql(raw_df, dataset))
            ),
            dataset,
        )
        measures = (
            [sum_or_zero("runs_scored").alias("raw_total")]
            if "runs_scored" in dataset.columns
            else []
        )
        observed_df, observations[name] = validation.observe_validity(
            flagged_df, validation.IS_INVALID, *measures
        )
        raw_tables[name] = observed_df.drop(validation.IS_INVALID)
    if TEAMS.name in raw_tables:
        # Teams feed two tables, so checkpoint them to count their rows only once.
        raw_tables[TEAMS.name] = checkpoint(raw_tables[TEAMS.name])
    if null_markers:
        raw_tables = {
            name: cleaning.markers_to_null(df) for name, df in raw_tables.items()
        }

    report = store_tables(
        Store(spark, layout.silver), cleaning.clean_datasets(raw_tables, inline=True)
    )
    written = {}
    for name, result in report.written.items():
        metrics = observations[name].get
        _log_validity(name, metrics)
        written[name] = replace(result, measures={**result.measures, **metrics})
    failed_counts = {
        name: result.measures["failed"]
        for name, result in written.items()
        if result.measures["failed"]
    }
    with settings(spark, WIDE_ROW_SETTINGS):
        examples = run_concurrently(
            spark,
            {
                name: partial(_read_failing_lines, spark, layout, name, multi_line)
                for name in failed_counts
            },
        )
    for name, count in failed_counts.items():
        failures.log_examples(name, examples[name], count)
    return replace(report, written=written)


def _read_failing_lines(
    spark: SparkSession, layout: Layout, name: str, multi_line: str
) -> list[Row]:
    """Return the keys and errors of a file's first invalid rows. The scan stops once enough are found."""
    dataset = FILE_DATASETS[name]
    raw_df = load_datasets(
        spark, layout.raw, datasets=[dataset], multi_line=multi_line
    )[name]
    key_cols = [
        quoted(column)
        for column in raw_df.columns
        if column.lower() in (dataset.record_number, *dataset.key)
    ]
    errors_df = raw_df.selectExpr(
        *key_cols,
        f"explode(array({failures.error_list_sql(build_row_rules(raw_df, dataset))})) AS errors",
    )
    return errors_df.filter("size(errors) > 0").take(validation.MAX_EXAMPLES)


def build_silver_with_failures(
    raw_tables: Mapping[str, DataFrame], layout: Layout
) -> DataFrame:
    """Build silver from typed raw tables, and write and return each validation error with its cleaning outcome."""
    spark = raw_tables[TEAMS.name].sparkSession
    quality_store = Store(spark, layout.quality)

    def validate_dataset(name: str) -> DataFrame:
        failed_df, failed_count = checkpoint_with_count(
            failures.get_failed_rows(raw_tables, name)
        )
        key_cols = (
            failures.ROW_KEY if name == BALL_BY_BALL.name else failures.ROW_KEY[:1]
        )
        sorted_df = failed_df.select(*key_cols, "errors").orderBy(
            *map(F.asc_nulls_last, key_cols), "errors"
        )
        failures.log_examples(
            name, sorted_df.take(validation.MAX_EXAMPLES), failed_count
        )
        return failed_df

    def write_report() -> WriteResult:
        failed_dfs = run_concurrently(
            spark, {name: partial(validate_dataset, name) for name in raw_tables}
        )
        return quality_store.write(
            failures.FAILURE_REPORT,
            failures.failure_report(union_all(failed_dfs.values())),
        )

    jobs = {
        "silver": partial(
            store_tables,
            Store(spark, layout.silver),
            cleaning.clean_datasets(raw_tables),
        ),
        "report": partial(write_each, spark, {failures.FAILURE_REPORT: write_report}),
    }
    with settings(spark, WRITE_SETTINGS):
        for report in run_concurrently(spark, jobs).values():
            report.complete()
    return quality_store.read(failures.FAILURE_REPORT, failures.FAILURE_REPORT_SCHEMA)


def build_gold(spark: SparkSession, layout: Layout) -> WriteReport:
    """Build the star schema from the persisted silver tables, all of which must exist."""
    return _store_star(spark, layout, DATASETS)


def _store_star(
    spark: SparkSession, layout: Layout, datasets: Iterable[str]
) -> WriteReport:
    silver_tables = Store(spark, layout.silver).read_all(
        {name: cleaning.SILVER_SCHEMAS[name] for name in datasets}
    )
    return store_tables(Store(spark, layout.gold), star.star_tables(silver_tables))


def read_gold(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    """Read the five star schema tables, keyed by name."""
    return Store(spark, layout.gold).read_all(star.STAR_SCHEMAS)


def missing_in_gold(spark: SparkSession, layout: Layout) -> DataFrame:
    """Report the gold columns that have missing values, with each table's shape."""
    return profiling.report_missing_values(read_gold(spark, layout)).withColumnRenamed(
        "dataset", "table_name"
    )


def build_charts(spark: SparkSession, layout: Layout) -> WriteReport:
    """Run the chart queries against the gold tables and write each chart's data points under its name."""
    gold_tables = read_gold(spark, layout)
    report_store = Store(spark, layout.reports)
    totals = precompute_chart_totals(gold_tables)

    def write_chart(chart: Chart) -> WriteResult:
        return report_store.write(
            chart.name,
            chart.points({**gold_tables, star.FACT: totals}),
            total=sum_or_zero("value"),
        )

    jobs = {chart.name: partial(write_chart, chart) for chart in CHARTS}
    with cached(totals.players, totals.groups):
        leading_report = write_each(
            spark, {name: jobs[name] for name in LEADING_CHARTS}
        )
        remaining_report = write_each(
            spark, {name: jobs[name] for name in jobs if name not in LEADING_CHARTS}
        )
    written = leading_report.written | remaining_report.written
    return WriteReport(
        {name: written[name] for name in jobs if name in written},
        leading_report.failed | remaining_report.failed,
    )


def read_charts(spark: SparkSession, layout: Layout) -> DataFrame:
    """Read the persisted data points for all charts."""
    report_store = Store(spark, layout.reports)
    return spark.read.schema(POINTS_SCHEMA).parquet(
        *(report_store.path(chart.name) for chart in CHARTS)
    )


def summarise_silver(spark: SparkSession, report: WriteReport) -> DataFrame:
    """Return the input and invalid row counts, shape and null count for each silver table."""
    rows = [
        (
            name,
            t.measures["validated"],
            t.measures["failed"],
            t.row_count,
            t.column_count,
            t.measures["null_cells"],
        )
        for name, t in report.complete().items()
    ]
    input_metrics_schema = "dataset string, rows_read bigint, rows_invalid bigint"
    return create_local_frame(
        spark,
        rows,
        f"{input_metrics_schema}, row_count bigint, column_count int, null_cells bigint",
    )


def summarise_gold(spark: SparkSession, report: WriteReport) -> DataFrame:
    """Return the shape and null count for each gold table."""
    rows = [
        (name, t.row_count, t.column_count, t.measures["null_cells"])
        for name, t in report.complete().items()
    ]
    return create_local_frame(
        spark,
        rows,
        "table_name string, row_count bigint, column_count int, null_cells bigint",
    )


def run_all(
    spark: SparkSession,
    layout: Layout,
    *,
    null_markers: bool = False,
    multi_line: str = "",
) -> DataFrame:
    """Run every stage and return a row count and control total for each input and output.

    If a table write fails, the stage still writes its other tables, then aborts the run so that the next
    stage does not read stale data. A missing file also aborts the run if the star schema requires it.
    """
    silver_results = build_silver(
        spark, layout, null_markers=null_markers, multi_line=multi_line
    ).complete()
    if missing_sources := [name for name in star.SOURCES if name not in silver_results]:
        raise FileNotFoundError(
            f"the star needs {', '.join(missing_sources)}, which this run did not load"
        )
    gold_results = _store_star(spark, layout, silver_results).complete()
    chart_results = build_charts(spark, layout).complete()

    rows = [
        ("raw", name, t.measures["validated"], t.measures.get("raw_total"))
        for name, t in silver_results.items()
    ]
    rows += [
        ("invalid", name, t.measures["failed"], None)
        for name, t in silver_results.items()
    ]
    for stage, tables in (
        ("silver", silver_results),
        ("gold", gold_results),
        ("report", chart_results),
    ):
        rows += [
            (stage, name, t.row_count, t.measures.get("total"))
            for name, t in tables.items()
        ]
    rows = [
        (*row, None if control_total is None else float(control_total))
        for *row, control_total in rows
    ]
    return create_local_frame(
        spark, rows, "stage string, name string, row_count bigint, total double"
    )
