"""Non-blocking row validation that reports and summarizes every error in every row."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from creaseline.catalog import DATASETS, Dataset
from creaseline.functions.text import literal, quoted
from creaseline.operators.frames import first_rows, default_sort_order, union_all
from creaseline.quality.rules import Rule, any_violation_sql, build_row_rules
from creaseline.session import run_concurrently

log = logging.getLogger(__name__)

SAMPLE_SIZE = 1000
MAX_EXAMPLES = 5
IS_INVALID = "_is_invalid"


def build_rules_by_dataset(
    dfs: Mapping[str, DataFrame], datasets: Mapping[str, Dataset] = DATASETS
) -> dict[str, list[Rule]]:
    """Build the rules for each DataFrame. Any that is not in ``datasets`` is skipped with a warning."""
    for name in dfs.keys() - datasets.keys():
        log.warning("dataset %s is not validated: it has no rules", name)
    rules = {
        name: build_row_rules(df, datasets[name])
        for name, df in dfs.items()
        if name in datasets
    }
    if not rules:
        raise ValueError("none of the datasets has rules")
    return rules


def select_invalid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that violate at least one rule.

    This deliberately avoids a filter. When columns are aliased, as in a stream, Spark's constraint propagation
    expands a filter for every combination of old and new names, and runs out of memory with dozens of columns.
    """
    return df.selectExpr(
        "*", f"explode(if({any_violation_sql(rules)}, array(true), NULL)) AS _fails"
    ).drop("_fails")


def explode_row_errors(
    df: DataFrame, rules: Sequence[Rule], *select_exprs: str
) -> DataFrame:
    """Return one row per rule violation: ``select_exprs``, then field, error_type, bad_value and message.

    No shuffle is needed, so this also works on streaming DataFrames.
    """
    error_exprs = (
        f"CASE WHEN {rule.broken} THEN named_struct('rule', {index}, 'value', string({rule.value})) END"
        for index, rule in enumerate(rules)
    )

    def rule_attr_sql(attribute: str) -> str:
        return f"array({', '.join(literal(getattr(rule, attribute)) for rule in rules)})[_error.rule] AS {attribute}"

    return (
        select_invalid_rows(df, rules)
        .selectExpr(
            *select_exprs, f"explode(array({', '.join(error_exprs)})) AS _error"
        )
        .filter("_error IS NOT NULL")
        .selectExpr(
            "*",
            rule_attr_sql("field"),
            rule_attr_sql("error_type"),
            "_error.value AS bad_value",
            rule_attr_sql("message"),
        )
        .drop("_error")
    )


def _validation_aggregates(is_invalid: str) -> list[Column]:
    return [
        F.count("*").alias("validated"),
        F.expr(f"count_if({is_invalid}) AS failed"),
    ]


def observe_validity(
    df: DataFrame, is_invalid: str, *metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that counts ``validated`` and ``failed`` rows during another action, saving a scan.

    The returned DataFrame flags invalid rows in the ``IS_INVALID`` column.
    """
    observation = Observation()
    flagged_df = df.withColumn(IS_INVALID, F.expr(is_invalid))
    return (
        flagged_df.observe(observation, *_validation_aggregates(IS_INVALID), *metrics),
        observation,
    )


def format_validation_report(counts_df: DataFrame) -> DataFrame:
    """Derive the validation report from the dataset, total, validated and failed columns."""
    return counts_df.selectExpr(
        "dataset",
        "total",
        "validated",
        "validated - failed AS passed",
        "failed",
        "failed = 0 AS is_valid",
    )


def _get_heads_and_counts(
    dfs: Mapping[str, DataFrame], n: int
) -> dict[str, tuple[DataFrame, int]]:
    """Return each DataFrame's first ``n`` rows and total row count."""
    spark = next(iter(dfs.values())).sparkSession
    return run_concurrently(
        spark, {name: partial(first_rows, df, n) for name, df in dfs.items()}
    )


def build_validation_report(
    dfs: Mapping[str, DataFrame],
    sample_size: int | None = None,
    datasets: Mapping[str, Dataset] = DATASETS,
) -> DataFrame:
    """Count passing and failing rows per dataset. If ``sample_size`` is set, validate only that many leading rows."""
    rules = build_rules_by_dataset(dfs, datasets)

    def summarize(name: str, df: DataFrame, total: int | str) -> DataFrame:
        counts_df = df.agg(*_validation_aggregates(any_violation_sql(rules[name])))
        return counts_df.selectExpr(
            f"{literal(name)} AS dataset", f"bigint({total}) AS total", "*"
        )

    if sample_size is None:
        return format_validation_report(
            union_all(summarize(name, dfs[name], "validated") for name in rules)
        )
    samples = _get_heads_and_counts({name: dfs[name] for name in rules}, sample_size)
    return format_validation_report(
        union_all(summarize(name, df, total) for name, (df, total) in samples.items())
    )


def get_failure_examples(
    dfs: Mapping[str, DataFrame],
    max_examples: int = MAX_EXAMPLES,
    datasets: Mapping[str, Dataset] = DATASETS,
) -> DataFrame:
    """Return all errors in each dataset's first invalid rows; ``remaining`` counts the invalid rows not shown."""
    rules = build_rules_by_dataset(dfs, datasets)
    invalid_samples = _get_heads_and_counts(
        {name: select_invalid_rows(dfs[name], rules[name]) for name in rules},
        max_examples,
    )
    return union_all(
        explode_row_errors(
            sample_df.withColumn(
                "_example_no",
                F.row_number().over(Window.orderBy(*default_sort_order(sample_df))),
            ),
            rules[name],
            f"{literal(name)} AS dataset",
            "_example_no AS example_no",
            f"try_cast({quoted(sample_df.columns[0])} AS bigint) AS row_key",
            f"bigint({max(invalid_count - max_examples, 0)}) AS remaining",
        )
        for name, (sample_df, invalid_count) in invalid_samples.items()
    )
