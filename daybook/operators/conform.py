"""Validate and conform rows against the database-style constraints of a table spec."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.sources.spec import Field, TableSpec


class ConstraintError(ValueError):
    """Raised when rows about to be written violate their table's constraints."""


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated in order, or null if none is."""
    names = (F.when(condition, name) for name, condition in conditions.items())
    return F.nullif(F.concat_ws(",", *names), F.lit(""))


def violations(spec: TableSpec) -> Column:
    """List a row's columns that are too long, or are required but null with no default."""
    checks = {field.name: _is_violated(field) for field in spec.fields}
    return concat_matching_names(
        {name: check for name, check in checks.items() if check is not None}
    )


def _is_violated(field: Field) -> Column | None:
    rejects_null = field.required and field.default is None
    if field.max_length is None:
        return F.isnull(field.name) if rejects_null else None
    return F.coalesce(F.length(field.name) > field.max_length, F.lit(rejects_null))


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``violations``, then fill defaults and pad fixed-width columns in valid rows.

    Rejected rows keep their raw values. Values are never trimmed or truncated, and key uniqueness
    is not checked.
    """
    is_valid = F.isnull("violations")
    conformed_cols = {
        field.name: F.when(is_valid, _apply_default_and_padding(field)).otherwise(
            F.col(field.name)
        )
        for field in spec.fields
        if field.default is not None or field.fixed_width
    }
    return df.select(*spec.columns, violations(spec).alias("violations")).withColumns(
        conformed_cols
    )


def _apply_default_and_padding(field: Field) -> Column:
    value = F.coalesce(field.name, field.literal(field.default))
    return F.rpad(value, field.max_length, " ") if field.fixed_width else value


def count_constraint_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count violating rows in a single scan, returning one row per constraint.

    ``rule`` is 'required' or 'max_length' for a column, or 'unique' for the key. Every row with a
    duplicate key counts as a 'unique' violation; null keys compare equal.
    """
    count_exprs = {"row_count": "count(*)"}
    for field in spec.fields:
        name = field.name
        if field.required:
            count_exprs[f"required {name}"] = f"count_if(`{name}` IS NULL)"
        if field.max_length is not None:
            count_exprs[f"max_length {name}"] = (
                f"count_if(length(`{name}`) > {field.max_length})"
            )
    if spec.key:
        count_exprs[f"unique {','.join(spec.key)}"] = "if(count(*) > 1, count(*), 0)"
    return (
        df.groupBy(*spec.key)
        .agg(*(F.expr(f"{sql} AS `{name}`") for name, sql in count_exprs.items()))
        .selectExpr(*(f"zeroifnull(sum(`{name}`)) AS `{name}`" for name in count_exprs))
        .unpivot("row_count", None, "constraint", "violating_rows")
        .select(
            F.lit(spec.name).alias("table_name"),
            F.substring_index("constraint", " ", 1).alias("rule"),
            F.substring_index("constraint", " ", -1).alias("column_names"),
            "row_count",
            "violating_rows",
        )
    )


def check_constraints(df: DataFrame, spec: TableSpec) -> None:
    """Raise :class:`ConstraintError` if any row violates a constraint. Triggers a Spark job."""
    failures = (
        count_constraint_violations(df, spec)
        .filter(F.col("violating_rows") > 0)
        .collect()
    )
    if failures:
        messages = (
            f"{row.violating_rows} rows break {row.rule} {row.column_names}"
            for row in failures
        )
        raise ConstraintError(f"{spec.name}: {'; '.join(messages)}")
