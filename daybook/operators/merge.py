"""Upsert staged rows into a keyed target table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.conform import concat_matching_names, violations
from daybook.operators.skew import join_dimension
from daybook.session import checkpoint
from daybook.sources.spec import TableSpec

CONFLICTING_KEY = "conflicting_key"

# Maps (attribute name, stored value, staged value) to the merged value.
UpdateRule = Callable[[str, Column, Column], Column]


def get_accepted_rows(staged_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the staged rows eligible for merging, one per key.

    Rows that violate the table spec are rejected and exact duplicates are removed. A key that
    still has conflicting rows is rejected entirely, as there is no ordering to choose between them.
    """
    summary_df = _summarize_contents_by_key(
        staged_df.filter(violations(spec).isNull()), spec
    )
    return summary_df.filter("agrees").select(*spec.key, "content.*")


def get_rejected_rows(staged_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the staged rows rejected by :func:`get_accepted_rows`.

    ``reason`` lists the columns that violate the table spec, or is 'conflicting_key' otherwise.
    """
    checked_df = staged_df.select(*spec.columns, violations(spec).alias("reason"))
    valid_df = checked_df.filter(F.isnull("reason"))
    conflict_keys_df = (
        _summarize_contents_by_key(valid_df, spec)
        .filter("NOT agrees")
        .select(*spec.key)
    )
    conflicts_df = join_dimension(
        valid_df, checkpoint(conflict_keys_df), spec.key, "left_semi"
    )
    invalid_df = checked_df.filter(F.isnotnull("reason"))
    return invalid_df.unionByName(
        conflicts_df.withColumn("reason", F.lit(CONFLICTING_KEY))
    )


def _summarize_contents_by_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each key's minimum ``content`` struct and whether all its rows match (``agrees``)."""
    content = F.struct(*spec.attributes)
    return df.groupBy(*spec.key).agg(
        F.min(content).alias("content"),
        (F.min(content) == F.max(content)).alias("agrees"),
    )


def take_all(_name: str, _stored: Column, staged: Column) -> Column:
    """Return the staged value, even if it is null. This is the update rule for a full merge."""
    return staged


def make_column_update_rule(column: str) -> UpdateRule:
    """Create a rule that updates only ``column``, and only if both values are non-null and differ."""

    def rule(name: str, stored: Column, staged: Column) -> Column:
        return (
            F.when(stored != staged, staged).otherwise(stored)
            if name == column
            else stored
        )

    return rule


def _join_target_and_load(
    target_df: DataFrame, staged_df: DataFrame, spec: TableSpec, how: str
) -> DataFrame:
    """Join on the key, with one attribute struct per side that is null only if unmatched."""
    content = F.struct(*spec.attributes)
    stored_df = target_df.select(*spec.key, content.alias("stored"))
    return staged_df.select(*spec.key, content.alias("staged")).join(
        stored_df, list(spec.key), how
    )


def merge(
    target_df: DataFrame,
    staged_df: DataFrame,
    spec: TableSpec,
    rule: UpdateRule = take_all,
) -> DataFrame:
    """Return the upserted target: matched keys are updated by ``rule`` and new keys are inserted.

    No rows are deleted. Both sides have one row per key, so the join can't be skewed.
    """

    def merge_column(name: str) -> Column:
        stored = F.col(f"stored.{name}")
        staged = F.col(f"staged.{name}")
        return (
            F.when(F.isnull("staged"), stored)
            .when(F.isnull("stored"), staged)
            .otherwise(rule(name, stored, staged))
            .alias(name)
        )

    joined_df = _join_target_and_load(target_df, staged_df, spec, "full")
    return joined_df.select(*spec.key, *map(merge_column, spec.attributes))


def preview_merge(
    target_df: DataFrame,
    staged_df: DataFrame,
    spec: TableSpec,
    partial_rule: UpdateRule,
) -> DataFrame:
    """Dry-run a full merge and report the outcome for each staged key.

    Returns ``action``, ``changed_columns`` for updates, and ``missed``, which is true if
    ``partial_rule`` would leave any change unapplied.
    """
    is_matched = F.isnotnull("stored")

    def diff_against_staged(rule: UpdateRule) -> Column:
        mismatches = {}
        for name in spec.attributes:
            stored = F.col(f"stored.{name}")
            staged = F.col(f"staged.{name}")
            mismatches[name] = ~F.equal_null(rule(name, stored, staged), staged)
        return F.when(is_matched, concat_matching_names(mismatches))

    changed_cols = diff_against_staged(lambda _name, stored, _staged: stored)
    action = (
        F.when(~is_matched, "insert")
        .when(changed_cols.isNull(), "unchanged")
        .otherwise("update")
    )
    return _join_target_and_load(target_df, staged_df, spec, "left").select(
        *spec.key,
        action.alias("action"),
        changed_cols.alias("changed_columns"),
        diff_against_staged(partial_rule).isNotNull().alias("missed"),
    )
