"""Renaming and pivoting."""

import pytest

from signalbox.operators.reshape import pivot_sums, rename_columns
from tests.building import make_df
from tests.comparing import assert_rows


@pytest.fixture
def pair(spark):
    return make_df(spark, "a int, b int", [(1, 2)])


@pytest.fixture
def ledger(spark):
    entries = [
        (1, "US", 5_000),
        (1, "US", -1),
        (1, "EU", 4_000),
        (2, "us", 3),
        (2, None, 4),
    ]
    return make_df(
        spark, "quarter int, region string, revenue bigint", [*entries, (3, "h.q.", 5)]
    )


def test_renames_sequentially_and_ignores_missing_columns(pair):
    assert rename_columns(pair, {"a": "x", "x": "y", "missing": "z"}).columns == [
        "y",
        "b",
    ]


def test_swapping_columns_requires_simultaneous_rename(pair):
    swap = {"a": "b", "b": "a"}
    assert rename_columns(pair, swap, at_once=True).first().asDict() == {"b": 1, "a": 2}
    with pytest.raises(ValueError, match="equal names"):
        rename_columns(pair, swap)


def test_pivot_with_explicit_values_preserves_all_keys(ledger):
    pivoted = pivot_sums(ledger, ["quarter"], "region", "revenue", ["US", "EU"])
    assert_rows(pivoted, [(1, 4_999, 4_000), (2, None, None), (3, None, None)])


def test_inferred_pivot_columns_are_sorted_and_writable_to_parquet(
    spark, ledger, tmp_path
):
    pivot_sums(ledger, ["quarter"], "region", "revenue").write.parquet(
        str(tmp_path / "wide")
    )
    pivoted = spark.read.parquet(str(tmp_path / "wide"))
    assert pivoted.columns == ["quarter", "null", "EU", "US", "h.q.", "us_2"]
    assert_rows(pivoted.filter("quarter = 2"), [(2, 4, None, None, None, 3)])


def test_pivot_raises_when_values_exceed_max_columns(ledger):
    with pytest.raises(ValueError, match="over 4 values"):
        pivot_sums(ledger, ["quarter"], "region", "revenue", max_columns=4)
