import numpy as np
import pytest

from tabulith.ml.clustering import two_means_per_group
from tests.comparing import assert_rows


def reference_two_means(rows):
    """Run 2-means per group on (key, group, *features) rows and yield (key, group, distance to nearest centroid)."""
    for group in {row[1] for row in rows}:
        group_rows = sorted(row for row in rows if row[1] == group)
        x = np.array([row[2:] for row in group_rows])
        x = (x - x.min(axis=0)) / np.where(np.ptp(x, axis=0) > 0, np.ptp(x, axis=0), 1)
        centroids = x[[x[:, 0].argmin(), x[:, 0].argmax()]]
        for _ in range(300):
            labels = np.linalg.norm(x[:, None] - centroids, axis=2).argmin(axis=1)
            centroids = np.array(
                [
                    x[labels == k].mean(axis=0) if k in labels else centroids[k]
                    for k in (0, 1)
                ]
            )
        distances = np.linalg.norm(x[:, None] - centroids, axis=2).min(axis=1)
        yield from (
            (row[0], group, float(distance))
            for row, distance in zip(group_rows, distances)
        )


@pytest.mark.parametrize("rows_per_task", [1000, 20])
def test_clustering_matches_reference_on_skewed_groups(frame, rows_per_task):
    rng = np.random.default_rng(0)
    groups = ["hot"] * 90 + ["small"] * 15 + ["single"]
    rows = [
        (key, group, float(rng.integers(5)), rng.normal())
        for key, group in enumerate(groups)
    ]
    rows += [(key, "constant", 1.0, 2.0) for key in range(200, 230)]
    df = frame("id int, station string, x double, y double", *rows)
    assert_rows(
        two_means_per_group(df, "station", "id", ["x", "y"], rows_per_task),
        reference_two_means(rows),
    )
