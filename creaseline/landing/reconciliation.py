"""Reconcile landing files against the raw tables to identify new, existing and changed records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.catalog import DATASETS, Dataset, Field
from creaseline.functions.text import literal, array_literal
from creaseline.landing.loading import parse_text_rows, cast_to_raw_schema
from creaseline.operators.frames import union_all
from creaseline.operators.lookup import KeyBloomFilter, Lookup, join_lookups
from creaseline.sources.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    delete_checkpoints,
)

_RECORD_KEY = ("dataset", "key")
_LINE_KEY = ["file_id", "row_index"]


def reconcile(files: DataFrame, raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``status`` of each landing row relative to the raw tables: unkeyed, new, changed or known.

    A column present in the source file is listed in ``changed_columns`` if no raw row with the same key has the same
    value. Record numbers are not compared. Each column is compared against its distinct raw values, which avoids a
    many-to-many join when both sides have duplicate keys. Raw rows with no matching key are filtered at scan time.
    """
    landing_records = union_all(
        _normalize_landing_records(files, dataset) for dataset in DATASETS.values()
    )
    incoming, metrics = checkpoint_with_metrics(landing_records, keys=F.count("key"))
    key_filter = KeyBloomFilter(
        incoming.filter("key IS NOT NULL"), "key_hash", metrics["keys"]
    )
    existing = checkpoint(
        union_all(
            _normalize_records(key_filter.candidates(raw_tables[n], _key_hash(d)), d)
            for n, d in DATASETS.items()
        )
    )

    # Fast path: one comparison is enough if the row matches the selected raw version or no other version exists.
    version_aggs = F.min("values").alias("values"), F.expr(
        "min(values) != max(values) AS has_others"
    )
    versions = Lookup.saved(
        existing.groupBy(*_RECORD_KEY).agg(*version_aggs), *_RECORD_KEY
    )
    joined = join_lookups(
        incoming.drop("key_hash"),
        versions.by(*_RECORD_KEY, version="values", has_others="has_others"),
    )
    diff_expr = rf"""if(values != version, filter(
        transform(
            zip_with(split(values, '\n'), split(version, '\n'), (own, held) -> nullif(own, held)),
            (value, at) -> (at AS place, value AS value)),
        cell -> cell.value IS NOT NULL AND getbit(places, cell.place) = 1), NULL) AS differences"""
    compared = checkpoint(
        joined.selectExpr(
            *_LINE_KEY,
            *_RECORD_KEY,
            "version IS NULL AS is_new",
            "has_others",
            diff_expr,
        )
    )
    delete_checkpoints(incoming, versions.table)

    unresolved = compared.filter("has_others AND size(differences) > 0")
    unresolved_cells = unresolved.selectExpr(
        *_LINE_KEY, *_RECORD_KEY, "inline(differences)"
    )
    unresolved_keys = Lookup.saved(
        unresolved.select(*_RECORD_KEY).distinct(), *_RECORD_KEY
    ).for_join()
    cells_expr = r"posexplode(split(values, '\n')) AS (place, value)"
    existing_cells = existing.join(
        unresolved_keys, list(_RECORD_KEY), "semi"
    ).selectExpr(*_RECORD_KEY, cells_expr)
    changed_cells = unresolved_cells.join(
        existing_cells.distinct(), [*_RECORD_KEY, "place", "value"], "left_anti"
    )
    changes = changed_cells.groupBy(*_LINE_KEY).agg(
        F.sort_array(F.collect_list("place")).alias("changes")
    )

    field_names = ", ".join(
        f"{literal(name)}, {array_literal(f.name for f in _get_compared_fields(d))}"
        for name, d in DATASETS.items()
    )
    status_expr = """CASE WHEN key IS NULL THEN 'unkeyed' WHEN is_new THEN 'new'
        WHEN changes IS NULL THEN 'known' ELSE 'changed' END AS status"""
    changed_columns_expr = f"array_join(transform(changes, at -> map({field_names})[dataset][at]), ',') AS changed_columns"
    all_changes = F.expr(
        "if(NOT has_others AND size(differences) > 0, differences.place, changes)"
    )
    reconciled = compared.join(changes, _LINE_KEY, "left").withColumn(
        "changes", all_changes
    )
    return reconciled.selectExpr(
        *_LINE_KEY, "dataset", status_expr, changed_columns_expr
    )


def _get_compared_fields(dataset: Dataset) -> list[Field]:
    excluded = (*dataset.key, dataset.record_number, "playermatch_key")
    return [field for field in dataset.fields if field.name not in excluded]


def _key_hash(dataset: Dataset) -> str:
    return f"xxhash64({literal(dataset.name)}, {', '.join(f'try_cast({name} AS bigint)' for name in dataset.key)})"


def _normalize_records(df: DataFrame, dataset: Dataset, *extra_exprs: str) -> DataFrame:
    """Project typed rows of any dataset to a common schema, serializing the key and compared values as strings.

    The key is null if any key column is null. Values are newline-delimited, with nulls as empty strings. Landing
    cells never contain a newline, so a value that does is replaced by a space, which also matches no trimmed cell.
    """
    key_expr = " || '/' || ".join(f"string({name})" for name in dataset.key)
    string_exprs = (
        (
            rf"if(contains({f.name}, '\n'), ' ', trim({f.name}))"
            if f.dtype == "string"
            else f"string({f.name})"
        )
        for f in _get_compared_fields(dataset)
    )
    cell_exprs = ", ".join(f"coalesce({expr}, '')" for expr in string_exprs)
    values_expr = rf"concat_ws('\n', {cell_exprs}) AS values"
    return df.selectExpr(
        f"{literal(dataset.name)} AS dataset",
        f"{key_expr} AS key",
        values_expr,
        *extra_exprs,
    )


def _normalize_landing_records(files: DataFrame, dataset: Dataset) -> DataFrame:
    """Apply :func:`_normalize_records` to landing rows. ``places`` is a bitmask of the compared columns in the file."""
    field_indices = (
        dataset.fields.index(field) for field in _get_compared_fields(dataset)
    )
    column_mask = " | ".join(
        f"if(places[{index}] >= 0, {1 << bit}L, 0L)"
        for bit, index in enumerate(field_indices)
    )
    typed_rows = cast_to_raw_schema(
        parse_text_rows(files, dataset, with_places=True), dataset
    )
    return _normalize_records(
        typed_rows,
        dataset,
        *_LINE_KEY,
        f"{column_mask} AS places",
        f"{_key_hash(dataset)} AS key_hash",
    )
