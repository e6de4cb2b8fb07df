"""Test constraint checks and row rejection in the registry jobs. All systems are synthetic."""

from collections import Counter

import pytest

from daybook.jobs import registry as jobs
from daybook.operators.conform import ConstraintError, check_constraints
from daybook.plans.audits import constraint_audit
from daybook.sources.tables import LOAD_TABLES, SOURCE_SYSTEM, SOURCE_SYSTEM_STAGE
from daybook.sources.warehouse import Warehouse
from tests.odd_tables import make_edge_case_tables
from tests.support import to_multiset, create_df, land_rows


def system(system_id, name="Ledger", version="1", is_production=True):
    return dict(
        zip(
            SOURCE_SYSTEM.columns, (system_id, name, version, None, None, is_production)
        )
    )


def test_rejected_rows_are_stored_with_reason(spark, tmp_path, warehouse_dir):
    staged = [
        system(1),
        system(1),
        system(2),
        system(2, version=None),
        system(None, "x" * 33),
    ]
    staged += [system(3), system(3, is_production=None)]
    source_dir = land_rows(tmp_path, SOURCE_SYSTEM_STAGE, staged)
    registry = jobs.source_system_merge(spark, source_dir, warehouse_dir)
    assert to_multiset(registry) == to_multiset(
        create_df(spark, SOURCE_SYSTEM, [system(1), system(3)])
    )
    rejected_df = (
        Warehouse(spark, warehouse_dir).table(jobs.REJECTED_STAGED_SYSTEM).read()
    )
    assert to_multiset(rejected_df.select("source_system_id", "reason")) == {
        (2, "conflicting_key"): 2,
        (3, "is_production"): 1,
        (None, "source_system_id,system_name"): 1,
    }


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (jobs.source_system_merge, [("New", "2"), (None, "2"), ("New", "2")]),
        (
            jobs.source_system_upsert_name_only,
            [("New", "1"), ("Ledger", "1"), (None, "1")],
        ),
    ],
)
def test_upsert_strategies_update_expected_columns(
    spark, tmp_path, warehouse_dir, job, expected
):
    land_rows(
        tmp_path, SOURCE_SYSTEM, [system(0), system(1), system(2), system(3, None)]
    )
    staged = [
        system(system_id, name, "2")
        for system_id, name in enumerate(("New", None, "New", None), 1)
    ]
    registry = job(
        spark, land_rows(tmp_path, SOURCE_SYSTEM_STAGE, staged), warehouse_dir
    )
    rows = (
        registry.orderBy("source_system_id")
        .select("system_name", "system_version")
        .collect()
    )
    assert rows == [("Ledger", "1"), *expected, (None, "2")]


def test_placeholder_insertion_is_idempotent(spark, odd_dir, warehouse_dir):
    inserted_count = jobs.insert_missing_systems(spark, odd_dir, warehouse_dir).count()
    assert inserted_count > 0
    assert jobs.insert_missing_systems(spark, odd_dir, warehouse_dir).count() == 0
    registry = Warehouse(spark, warehouse_dir).table(SOURCE_SYSTEM)
    assert (
        registry.row_count()
        == len(make_edge_case_tables()[SOURCE_SYSTEM]) + inserted_count
    )


@pytest.mark.parametrize(
    ("row", "complaint"),
    [
        (system(1), "2 rows break unique source_system_id"),
        (system(2, is_production=None), "1 rows break required is_production"),
        (system(2, "x" * 33), "1 rows break max_length system_name"),
    ],
)
def test_error_message_identifies_violated_constraint(spark, row, complaint):
    check_constraints(create_df(spark, SOURCE_SYSTEM, [system(1)]), SOURCE_SYSTEM)
    with pytest.raises(ConstraintError, match=complaint):
        check_constraints(
            create_df(spark, SOURCE_SYSTEM, [system(1), row]), SOURCE_SYSTEM
        )


def test_constraint_audit_matches_reference_counts(spark, odd_dir):
    tables = make_edge_case_tables()
    expected = Counter()
    for spec in LOAD_TABLES:
        rows = tables[spec]
        key_counts = Counter(tuple(row[name] for name in spec.key) for row in rows)
        violations = {
            ("unique", ",".join(spec.key)): sum(n for n in key_counts.values() if n > 1)
        }
        for field in spec.fields:
            values = [row.get(field.name) for row in rows]
            if field.required:
                violations["required", field.name] = values.count(None)
            if field.max_length:
                lengths = (len(text or "") for text in values)
                violations["max_length", field.name] = sum(
                    n > field.max_length for n in lengths
                )
        expected.update(
            (spec.name, *rule, len(rows), n) for rule, n in violations.items()
        )
    assert to_multiset(constraint_audit(spark, odd_dir)) == expected
