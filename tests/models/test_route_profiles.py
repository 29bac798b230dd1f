from collections import defaultdict

import numpy as np
import pytest

from layover.models.route_profiles import route_profile_clusters
from tests.support.brute_force import group_by_label
from tests.support.results import run_reference_query, collect_sorted_rows
from tests.support.rows import make_bus_row


def get_validated_clusters(spark, data_dir):
    """Validate the clustering against the reports and return profiles, clusters and distances."""
    hourly_counts = defaultdict(lambda: np.zeros(24))
    route_hours_sql = "SELECT service_type, route, hour FROM road_rows WHERE route + 0.0 + hour IS NOT NULL"
    for service, route, hour in run_reference_query(route_hours_sql, data_dir):
        hourly_counts[service, route][hour] += 1
    rows = collect_sorted_rows(route_profile_clusters(spark, data_dir))
    assert [row[:4] for row in rows] == [
        (*route, counts.sum(), counts.argmax())
        for route, counts in hourly_counts.items()
    ]

    profiles = np.array([counts / counts.sum() for counts in hourly_counts.values()])
    clusters, distances = (np.array([row[idx] for row in rows]) for idx in (4, 5))
    centroids = {
        cluster: profiles[clusters == cluster].mean(axis=0) for cluster in set(clusters)
    }
    assigned_distances = np.linalg.norm(
        profiles - [centroids[cluster] for cluster in clusters], axis=1
    )
    min_distances = np.min(
        [
            np.linalg.norm(profiles - centroid, axis=1)
            for centroid in centroids.values()
        ],
        axis=0,
    )
    assert distances == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= min_distances + 1e-9) >= 0.95
    return profiles, clusters, distances


def test_four_clusters_explain_at_least_a_quarter_of_variance(spark, usual_dir):
    profiles, clusters, distances = get_validated_clusters(spark, usual_dir)
    assert set(clusters) == {0, 1, 2, 3}
    assert (distances**2).sum() <= 0.75 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_clusters_edge_case_routes(spark, awkward_dir):
    _, clusters, _ = get_validated_clusters(spark, awkward_dir)
    assert set(clusters) <= {0, 1, 2, 3}


@pytest.mark.parametrize(("routes", "peaks"), [(0, 1), (1, 1), (6, 1), (6, 2), (20, 4)])
def test_routes_with_same_peak_hour_share_a_cluster(spark, data, routes, peaks):
    feed = [
        make_bus_row(route=str(route), time=f"{route % peaks * 5}:30")
        for route in range(routes)
    ]
    actual = collect_sorted_rows(
        route_profile_clusters(spark, data(bus_feed=feed)), "route", "cluster"
    )
    expected = [(route, route % peaks) for route in range(routes)]
    assert group_by_label(actual) == group_by_label(expected)
