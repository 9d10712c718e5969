"""Parse landing file content into a header, lines and cells using Spark string functions.

Spark's CSV reader expects all files to share a header, which landing files do not. Multiline cells are not supported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from creaseline.functions.text import literal
from creaseline.operators.frames import ensure_parallelism

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_CELL_PATTERN = r',(?:"([^"]*+(?:""[^"]*+)*+)"(?![^,])|([^,]*+))'


def split_cells(line: str) -> str:
    """Build SQL that splits a CSV line into unquoted cells, keeping empty cells as empty strings.

    In lines with quotes, delimiter commas are first replaced with newlines, which cannot occur inside a cell.
    """
    newline_delimited = rf"substring(regexp_replace(concat(',', {line}), r'{_CELL_PATTERN}', '\n$1$2'), 2)"
    return rf"""if(contains({line}, '"'), split(replace({newline_delimited}, '""', '"'), '\n'), split({line}, ','))"""


def cell_count(line: str) -> str:
    """Build SQL that counts the cells in a CSV line without splitting it."""
    without_quoted_text = (
        f"""if(contains({line}, '"'), regexp_replace({line}, '"[^"]*+"', ''), {line})"""
    )
    return f"octet_length({without_quoted_text}) - octet_length(replace({without_quoted_text}, ',')) + 1"


def cell_at(index: str) -> str:
    """Build SQL that reads ``cells`` at a zero-based index; null if the cell is empty or the index is out of bounds."""
    return f"CASE WHEN get(cells, {index}) != '' THEN get(cells, {index}) END"


def split_files(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``header`` (column names, null for an empty file) and ``lines`` (data lines)."""
    content_expr = f"if(startswith(content, {literal(_BYTE_ORDER_MARK)}), substring(content, 2), content)"
    lines_expr = rf"array_remove(split(replace({content_expr}, '\r\n', '\n'), '\n'), '') AS _lines"
    passthrough_columns = [name for name in files.columns if name != "content"]
    return (
        ensure_parallelism(files, "file_id")
        .selectExpr(*passthrough_columns, lines_expr)
        .selectExpr(
            *passthrough_columns,
            f"{split_cells('get(_lines, 0)')} AS header",
            "slice(_lines, 2, size(_lines)) AS lines",
        )
    )


def explode_data_lines(
    split_df: DataFrame, *passthrough_columns: str, keep_empty_files: bool = False
) -> DataFrame:
    """Explode the output of :func:`split_files` into one row per data line.

    Each row has ``passthrough_columns``, a zero-based ``row_index`` and ``cells``.
    """
    explode_fn = "posexplode_outer" if keep_empty_files else "posexplode"
    # Exploding the column without slice() would make Spark split every file again just to filter out empty ones.
    lines = split_df.selectExpr(
        *passthrough_columns,
        f"{explode_fn}(slice(lines, 1, size(lines))) AS (row_index, line)",
    )
    return lines.selectExpr(
        *passthrough_columns,
        "bigint(row_index) AS row_index",
        f"{split_cells('line')} AS cells",
    )
