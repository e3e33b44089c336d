"""Tests for how each type of data quality check detects and counts violations."""

from collections import Counter

import pytest

from tallywind.operators import checks
from tallywind.quality import rules
from tallywind.quality.audit import audit
from tallywind.sources.tables import create_small_df
from tallywind.warehouse.catalog import MODELS
from tests.feeds import NAN
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def rows(spark):
    return create_small_df(
        spark,
        [
            ("a", "ok", -0.1, 1, 2),
            ("a", "OK", 0.0, 2, 2),
            ("a", "OK", 1.0, 3, 2),
            (None, None, 1.1, None, 2),
            (None, "", NAN, 1, None),
            ("b", "ok", None, -1, 5),
        ],
        "id string, label string, share double, start int, end int",
    )


@pytest.fixture(scope="module")
def parent(spark):
    return create_small_df(spark, [("b",), ("b",), (None,)], "id string")


def test_audit_counts_failing_rows_values_or_keys_by_check_type(rows, parent):
    expected = {
        rules.not_null("id")[0]: 2,
        rules.unique("id"): 1,
        rules.unique_grain("id"): 2,
        rules.accepted_values("label", ["ok"]): 2,
        rules.accepted_values("id", ["a", "b"]): 0,
        rules.exists_in("id", "parent"): 3,
        rules.in_range("share"): 3,
        rules.non_negative("share", "start"): 2,
        rules.ends_after_start("start", "end"): 2,
    }
    result = audit(rows, list(expected), {"parent": parent})
    assert (result.row_count, result.failures, result.failed_checks) == (6, expected, 8)


def test_checks_return_violations(rows, parent):
    assert collect_sorted_rows(checks.check_unique(rows, "id")) == [("a", 3)]
    assert collect_sorted_rows(checks.check_unique_grain(rows, ["id"])) == [
        ("a", 3),
        (None, 2),
    ]
    assert collect_sorted_rows(checks.check_accepted_values(rows, "label", ["ok"])) == [
        ("", 1),
        ("OK", 2),
    ]
    assert (
        collect_sorted_rows(checks.check_relationships(rows, "id", parent).select("id"))
        == [("a",)] * 3
    )
    assert collect_sorted_rows(
        checks.check_interval_order(rows, "start", "end").select("start")
    ) == [(2,), (3,)]
    null_violations_df = checks.check_not_null(rows, "id", "label").select(
        "column_name"
    )
    assert collect_sorted_rows(null_violations_df) == [("id",), ("id",), ("label",)]


def test_catalog_declares_all_models_and_checks():
    assert len(MODELS) == 19
    assert Counter(
        check.name for model in MODELS.values() for check in model.checks
    ) == {
        "not_null": 83,
        "unique": 10,
        "accepted_values": 10,
        "relationships": 6,
        "unique_grain": 4,
        "range": 4,
        "non_negative": 3,
        "interval_order": 2,
    }


def test_models_are_in_dependency_order():
    order = list(MODELS)
    for name, model in MODELS.items():
        check_parents = [
            c.parent for c in model.checks if isinstance(c, rules.ParentCheck)
        ]
        assert {*model.parents, *check_parents} <= set(order[: order.index(name)])
