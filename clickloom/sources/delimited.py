"""CSV utilities for quoted files with a header and for unquoted, headerless lines."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from clickloom.functions import sql
from clickloom.sources import files

# Quotes inside a field are escaped by doubling; backslashes and surrounding whitespace are preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EMPTY_OR_DECIMAL = r"\A(-?[0-9]+(\.[0-9]+)?)?\z"


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header to a new folder; nulls are written as empty fields."""
    df.write.options(**_CSV_OPTIONS, lineSep="\n").csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: str, multiline: bool = True
) -> DataFrame:
    """Read CSV files with a header using an explicit schema; empty fields are read as null.

    A header or record that does not match the schema fails the job. Files are splittable across
    tasks only with ``multiline=False``, which requires that no field contains a line break.
    """
    options = {
        **_CSV_OPTIONS,
        "multiLine": multiline,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    df = spark.read.schema(schema).options(**options).csv(files.literal_pattern(path))
    return df.selectExpr(
        *(
            (
                f"nullif({name}, '') AS {name}"
                if isinstance(field.dataType, StringType)
                else name
            )
            for field in df.schema
            for name in [sql.name(field.name)]
        )
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one text file as ``(line_no, line)`` rows; ``line_no`` increases in file order but is not consecutive."""
    # The low bits hold the row index within a task, and a split never has more lines than bytes.
    line_no_expr = f"2 * _metadata.file_block_start + (monotonically_increasing_id() & {2**33 - 1}L)"
    return spark.read.text(files.literal_pattern(path)).selectExpr(
        f"{line_no_expr} AS line_no", "value AS line"
    )


def parse_lines(
    lines_df: DataFrame,
    fields: Sequence[str],
    numeric_fields: Collection[str],
    skip: int = 0,
) -> DataFrame:
    """Parse the unquoted ``line`` column into ``fields`` and a ``status``, ignoring the first ``skip`` fields.

    ``status`` is ``bad_width``, ``bad_number`` (a numeric field that is neither empty nor a plain
    decimal) or ``ok``. Strings are preserved verbatim. Empty fields, and all fields of a malformed
    line, are null.
    """
    field_exprs = {
        field: f"get(_parts, {index})" for index, field in enumerate(fields, skip)
    }
    numeric_checks = [
        f"{field_exprs[field]} RLIKE {sql.text(_EMPTY_OR_DECIMAL)}"
        for field in fields
        if field in numeric_fields
    ]
    status_expr = f"""CASE
        WHEN NOT array_size(_parts) <=> {skip + len(fields)} THEN 'bad_width'
        WHEN NOT ({' AND '.join(numeric_checks) or 'true'}) THEN 'bad_number'
        ELSE 'ok' END"""
    # Wrapping the split in a generator runs it once per line; a downstream filter cannot inline it per field.
    validated_df = lines_df.selectExpr(
        "*", "explode(array(split(line, ',', -1))) AS _parts"
    ).selectExpr("*", f"{status_expr} AS status")

    def build_column_expr(field: str) -> str:
        value_expr = (
            f"try_cast({field_exprs[field]} AS double)"
            if field in numeric_fields
            else field_exprs[field]
        )
        return f"if(status = 'ok' AND {field_exprs[field]} != '', {value_expr}, NULL) AS {sql.name(field)}"

    return validated_df.selectExpr("* EXCEPT (_parts)", *map(build_column_expr, fields))
