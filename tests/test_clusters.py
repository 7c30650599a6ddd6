"""Clusters of rows and of companies against their definition, on points made up for the tests and on the tables."""

import math
import random

import pytest

from ledgerlake.operators.clusters import settled_clusters, standardised
from ledgerlake.plans import analytics


def check_settled(rows, clusters):
    """Every row is nearest to the mean of its own cluster, and no cluster is empty."""
    members = {}
    for row in rows:
        members.setdefault(row["cluster"], []).append([row["x"], row["y"]])
    assert sorted(members) == list(range(clusters))
    centres = {k: [sum(axis) / len(own) for axis in zip(*own)] for k, own in members.items()}
    for row in rows:
        away = {k: math.dist((row["x"], row["y"]), centre) for k, centre in centres.items()}
        assert abs(away[row["cluster"]] - row["distance"]) < 1e-6 and row["distance"] <= 1.01 * min(away.values()) + 1e-9


@pytest.mark.parametrize("seed", [1, 2])
def test_clusters_are_settled(spark, tmp_path, seed):
    draw = random.Random(seed)
    points = [(draw.gauss(3 * (k % 4), 1.0), draw.gauss(k % 3, 1.0)) for k in range(150)] + [(40.0, 0.0)] * 3
    found = settled_clusters(spark.createDataFrame(points, "x double, y double"), ["x", "y"], 6, str(tmp_path / "points")).collect()
    assert len(found) == len(points)
    check_settled(found, 6)


def test_fewer_points_than_clusters(spark, tmp_path):
    points = spark.createDataFrame([(1.0, 5.0), (1.0, 5.0), (2.0, 5.0), (None, 5.0)], "x double, y double")
    scaled = standardised(points, ["x", "y"])
    assert {row.y for row in scaled.collect()} == {0.0} and abs(sum(row.x for row in scaled.collect())) < 1e-9
    found = settled_clusters(scaled, ["x", "y"], 8, str(tmp_path / "few")).collect()
    check_settled(found, 2)
    assert settled_clusters(scaled.where("false"), ["x", "y"], 8, str(tmp_path / "none")).collect() == []
    assert standardised(points.where("false"), ["x", "y"]).collect() == []


def test_companies_with_all_ratios_have_a_cluster(spark, small):
    board = analytics.latest_ratio_board(spark, small)
    found = analytics.company_clusters(spark, small).collect()
    assert sorted(row.company_id for row in found) == sorted(row.company_id for row in board.dropna(subset=board.columns[3:]).collect())
    assert {row.cluster for row in found} == set(range(min(8, len(found)))) and all(row.distance >= 0 for row in found)
