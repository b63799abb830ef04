"""Tests for frequency bands, checked against brute-force reference implementations."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings as example_settings
from hypothesis import strategies as st

from routebasket.models.bands import best_maxima
from routebasket.plans import modelling
from tests.support import assert_same_rows, collect_sorted_rows, make_sale, select


def split_into_clusters(points: np.ndarray, maxima) -> list[np.ndarray]:
    return [
        points[(points > low) & (points <= high)]
        for low, high in zip([0, *maxima], maxima)
    ]


def squared_error(points: np.ndarray, maxima) -> float:
    return sum(
        ((cluster - cluster.mean()) ** 2).sum()
        for cluster in split_into_clusters(points, maxima)
    )


def silhouette(points: np.ndarray, maxima) -> float:
    clusters = split_into_clusters(points, maxima)
    scores = []
    for cluster in clusters:
        for point in cluster if len(cluster) > 1 else []:
            intra_dist = ((cluster - point) ** 2).sum() / (len(cluster) - 1)
            nearest_dist = min(
                ((other - point) ** 2).mean()
                for other in clusters
                if other is not cluster
            )
            scores.append((nearest_dist - intra_dist) / max(nearest_dist, intra_dist))
    return sum(scores) / len(points)


def frequencies_by_route(folder: str) -> dict[int, np.ndarray]:
    routes = select(
        folder, "SELECT route, list(frequency) FROM route_pairs GROUP BY route"
    )
    return {route: np.array(frequencies) for route, frequencies in routes}


@for_all(
    st.dictionaries(st.integers(1, 400), st.integers(1, 50), min_size=1, max_size=9),
    st.integers(1, 6),
)
@example_settings(deadline=None, database=None)
def test_clustering_minimizes_squared_error(histogram, k):
    values, weights = map(np.array, zip(*sorted(histogram.items())))
    points = np.repeat(values, weights)
    num_bands = min(k, len(values))
    maxima = best_maxima(values, weights, k)
    min_error = min(
        squared_error(points, [*cuts, values[-1]])
        for cuts in combinations(values[:-1], num_bands - 1)
    )
    assert len(set(maxima)) == num_bands
    assert squared_error(points, maxima) == pytest.approx(min_error, abs=1e-6)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_clusters_cover_all_route_points_and_converge(spark, request, tables):
    folder = request.getfixturevalue(tables)
    actual = defaultdict(list)
    for route, *stats in collect_sorted_rows(
        modelling.frequency_clusters(spark, folder)
    ):
        actual[route].append(tuple(stats))
    routes = frequencies_by_route(folder)
    assert actual.keys() == routes.keys()
    for route, points in routes.items():
        clusters = split_into_clusters(points, [stats[3] for stats in actual[route]])
        assert len(clusters) == min(5, len(set(points))) and sum(
            map(len, clusters)
        ) == len(points)
        assert actual[route] == [
            (n, len(c), c.min(), c.max(), pytest.approx(c.mean()))
            for n, c in enumerate(clusters, 1)
        ]
        for cluster in clusters:
            assert all(
                (abs(cluster - cluster.mean()) <= abs(cluster - other.mean())).all()
                for other in clusters
            )


def test_boundary_frequency_gets_higher_rating_and_fewer_bands_use_top_ratings(
    spark, given
):
    routes = {1: [1, 2, 3], 2: [4, 4], 3: [1, 9, 10, 20, 30, 40]}
    sales = [
        make_sale(sku=sku, days_ago=day, route=route)
        for route, counts in routes.items()
        for sku, count in enumerate(counts)
        for day in range(count)
    ]
    ratings_df = modelling.frequency_ratings(spark, given(sales_extract=sales))
    rows = collect_sorted_rows(ratings_df, "route", "frequency", "rating", "cuts")
    assert [rating for _, _, rating, _ in rows] == [4, 5, 5] + [5, 5] + [
        2,
        2,
        3,
        4,
        5,
        5,
    ]
    assert {route: cuts for route, _, _, cuts in rows} == {
        1: [1, 2],
        2: [],
        3: [1, 10, 20, 30],
    }


def test_every_pair_is_rated(spark, awkward):
    rows = modelling.frequency_ratings(spark, awkward).collect()
    assert_same_rows([row[:4] for row in rows], select(awkward, "FROM route_pairs"))
    assert all(
        row.rating == 5 - sum(cut > row.frequency for cut in row.cuts) for row in rows
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_cost_and_silhouette_match_pairwise_definitions(spark, request, tables):
    folder = request.getfixturevalue(tables)
    routes = frequencies_by_route(folder)
    quality_rows = modelling.frequency_cluster_quality(spark, folder).collect()
    expected_keys = [
        (route, k)
        for route, points in routes.items()
        for k in range(2, min(8, len(set(points))) + 1)
    ]
    assert_same_rows([(row.route, row.k) for row in quality_rows], expected_keys)
    for route, k, maxima, cost, score in quality_rows:
        assert len(maxima) == k
        assert cost == pytest.approx(squared_error(routes[route], maxima))
        assert score == pytest.approx(silhouette(routes[route], maxima))
