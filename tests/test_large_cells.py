"""Tests that high-cardinality reports limit the groups per partition without changing results."""

import pytest

from ledgercast.cli import named_queries
from ledgercast.functions.money import sum_amounts
from ledgercast.operators import cells
from tests.even_tables import make_uniform_tables
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import (
    assert_same_table,
    max_groups_per_partition,
    force_large_table_aggregation,
)

CELL_QUERIES = [
    "monthly_executive_report",
    "merge_actuals_corrections",
    "variance_drivers",
    "warehouse_ledger_build",
]


@pytest.mark.parametrize("name", CELL_QUERIES)
def test_aggregation_limits_groups_per_partition(spark, tmp_path, monkeypatch, name):
    edge_case_tables = make_edge_case_tables()
    tables = {
        table: rows + edge_case_tables[table]
        for table, rows in make_uniform_tables(100).items()
    }
    query = named_queries()[name]
    data_dir = write_tables(tables, tmp_path)
    group_counts = []
    expected = query(spark, data_dir).toArrow()

    def sum_amounts_spy(df, keys, *args, **kwargs):
        group_counts.append(max_groups_per_partition(df, keys))
        return sum_amounts(df, keys, *args, **kwargs)

    force_large_table_aggregation(monkeypatch)
    monkeypatch.setattr(cells, "sum_amounts", sum_amounts_spy)
    assert_same_table(query(spark, data_dir), expected)
    assert max(group_counts) < 800
