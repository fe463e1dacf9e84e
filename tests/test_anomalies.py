"""Test z-score anomaly detection and iterative sigma clipping."""

import statistics
from collections import defaultdict

import pytest

from ledgercast.operators import anomalies, kpi
from ledgercast.operators.cleaning import clean_lines
from ledgercast.queries.variance import iterative_anomaly_clipping, zscore_anomalies
from tests import brute_force
from tests.support import assert_same_rows, collect_column, ledger


def expected_clipped_rows(data_dir: str) -> list[tuple]:
    amounts_by_department = defaultdict(dict)
    for row in brute_force.read_table_rows(data_dir, "revenue_ledger"):
        if row["department"] is not None and brute_force.parse_month_index(
            row["period"]
        ):
            amount = brute_force.number_of(row["actual_revenue"]) or 0
            amounts_by_department[row["department"]][row["line_id"]] = amount
    clipped_rows = []
    for remaining in amounts_by_department.values():
        iteration, flagged = 0, True
        while flagged and len(set(remaining.values())) > 1:
            mean, stddev = statistics.mean(remaining.values()), statistics.stdev(
                remaining.values()
            )
            z_scores = {
                line_id: round((amount - mean) / stddev, 3)
                for line_id, amount in remaining.items()
            }
            iteration, flagged = iteration + 1, [
                line_id for line_id in z_scores if abs(z_scores[line_id]) > 2.5
            ]
            clipped_rows += [
                (line_id, iteration, z_scores[line_id]) for line_id in flagged
            ]
            remaining = {
                line_id: amount
                for line_id, amount in remaining.items()
                if line_id not in flagged
            }
    return clipped_rows


@pytest.mark.parametrize(("usual", "expected"), [(7, []), (8, [2.667])])
def test_minimum_department_size_for_anomaly(spark, usual, expected):
    lines_df = clean_lines(ledger(spark, actual_revenue=[100] * usual + [200]))
    assert collect_column(anomalies.anomalies(lines_df), "z_score") == expected


def test_constant_amounts_have_null_z_score_across_partitions(spark):
    raw_df = ledger(spark, actual_revenue=[0.1] * 999, product_line="Basic")
    lines_df = clean_lines(raw_df).repartition(7)
    assert anomalies.anomalies(lines_df).isEmpty()
    assert {row[-2:] for row in kpi.compute_z_scores(lines_df).collect()} == {
        (None, "NORMAL")
    }


def test_clipping_matches_reference_and_first_round_matches_single_pass(
    spark, any_data
):
    rows = iterative_anomaly_clipping(spark, any_data).collect()
    actual = [(row.line_id, row.found_in_round, row.z_score) for row in rows]
    assert_same_rows(actual, expected_clipped_rows(any_data))
    first_round_ids = {row.line_id for row in rows if row.found_in_round == 1}
    assert len(first_round_ids) < len(rows)
    assert first_round_ids == set(
        collect_column(zscore_anomalies(spark, any_data), "line_id")
    )


def test_clipping_matches_reference_for_departments_over_task_limit(
    spark, odd_data, monkeypatch
):
    monkeypatch.setattr(anomalies, "CLIPPING_LINES", 41)
    clipped_df = iterative_anomaly_clipping(spark, odd_data)
    actual_df = clipped_df.select("line_id", "found_in_round", "z_score")
    assert_same_rows(actual_df.collect(), expected_clipped_rows(odd_data))
