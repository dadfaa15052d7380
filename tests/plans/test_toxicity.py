import csv

import numpy as np
import pandas as pd
import pytest

from tabulith.plans.toxicity import queries, sql
from tabulith.plans.toxicity.audit import HUMAN_LABELS
from tabulith.plans.toxicity.scoring import export_by_score
from tabulith.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_rows, parametrize_sql_cases


@parametrize_sql_cases(
    {
        queries.toxic_score_summary: sql.TOXIC_SCORE_SUMMARY,
        queries.comment_scoring: sql.OFFLINE_COMMENT_SCORES,
        queries.comments_sorted_export: sql.COMMENTS_BY_SCORE,
    }
)
def test_query_matches_sql(spark, rough_data, query, expected):
    assert_matches_sql(query(spark, rough_data), expected, rough_data)


def test_export_is_globally_sorted_in_filename_order(
    spark, rough_data, tmp_path, like_a_cluster
):
    export_by_score(
        read_table(spark, rough_data, "scored_comments"), str(tmp_path / "export")
    )
    paths = sorted(tmp_path.glob("export/*/*.csv"))
    serial_numbers = []
    for path in paths:
        with path.open(newline="") as csv_file:
            serial_numbers += [
                int(row["serial_no"]) for row in csv.DictReader(csv_file)
            ]
    assert len(paths) > 1
    assert serial_numbers == list(range(1, len(serial_numbers) + 1))


@pytest.fixture
def scores_of(rough_data):
    comments = pd.read_parquet(f"{rough_data}/scored_comments.parquet")
    return lambda label, value: np.sort(
        comments.score[np.isfinite(comments.score) & (comments[label] == value)]
    )


def test_approx_quartiles_are_within_rank_tolerance(spark, rough_data, scores_of):
    groups = queries.approx_score_quartiles(spark, rough_data).collect()
    assert len(groups) == 2 * len(HUMAN_LABELS)
    for label, value, n, *quartiles in groups:
        scores = scores_of(label, value)
        assert n == len(scores)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (
                np.abs(np.flatnonzero(scores == estimate) + 1 - quantile * n).min()
                <= 0.001 * n + 1
            )


def test_approx_auc_and_threshold_are_within_tolerance(
    spark, rough_data, empty_data, scores_of
):
    for row in queries.approx_best_threshold(spark, rough_data).collect():
        positive, negative = scores_of(row.label, 1), scores_of(row.label, 0)
        youden_j = [
            (positive >= cutoff).mean() - (negative >= cutoff).mean()
            for cutoff in (row.threshold, *positive)
        ]
        assert (row.positives, row.negatives) == (len(positive), len(negative))
        assert row.auc == pytest.approx(
            (np.sign(positive[:, None] - negative).mean() + 1) / 2, abs=0.002
        )
        assert youden_j[0] >= max(youden_j) - 0.003
    assert_rows(
        queries.approx_best_threshold(spark, empty_data),
        [(name, 0, 0, None, None) for name in HUMAN_LABELS],
    )
