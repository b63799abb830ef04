import subprocess
import sys
from collections import defaultdict
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from routebasket import Model
from routebasket.models.als import (
    Trial,
    all_customer_factors,
    fit_block,
    size_blocks,
    train_factors,
)
from routebasket.models.blocks import Block, argsort_descending, halve, solve_halved
from routebasket.models.ranking import rank_products
from routebasket.models.tuning import ParamGrid, _held_out_ranks
from routebasket.plans import modelling
from routebasket.plans.rules import apply_rules
from routebasket.settings import DEFAULTS
from routebasket.sources.storage import materialize
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    make_sale,
    select,
)

SMALL_BLOCK_SETTINGS = DEFAULTS.with_model(block_cells=1000)


def random_ratings(seed: int, num_customers: int, num_skus: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    ratings = rng.integers(1, 6, (num_customers, num_skus)) * (
        rng.random((num_customers, num_skus)) < 0.3
    )
    ratings[:, 0] = ratings[0, :] = 1
    return ratings


def make_ratings_df(spark, ratings_by_route: dict[int, np.ndarray]):
    rows = [
        (route, *map(int, idx), int(r[idx]))
        for route, r in ratings_by_route.items()
        for idx in zip(*r.nonzero())
    ]
    return materialize(
        spark.createDataFrame(
            rows, "route bigint, customer_code bigint, sku bigint, rating int"
        )
    )


def collect_factor_matrices(factors_df) -> dict[tuple, np.ndarray]:
    vectors_by_key = defaultdict(list)
    for route, kind, _, values in collect_sorted_rows(factors_df):
        vectors_by_key[route, kind].append(values)
    return {key: np.array(rows) for key, rows in vectors_by_key.items()}


def reference_als(ratings: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    def solve_factors(rows, fixed):
        penalties = [
            model.regularisation * np.count_nonzero(row) * np.eye(model.factors)
            for row in rows
        ]
        weighted = [fixed.T @ np.diag(1 + row) for row in rows]
        return np.array(
            [
                np.linalg.inv(w @ fixed + p) @ w @ (row > 0)
                for row, w, p in zip(rows, weighted, penalties)
            ]
        )

    sku_factors = Trial("rating", model.factors, model.regularisation).start(
        ratings.shape[1], model.seed
    )
    for _ in range(model.iterations):
        sku_factors = solve_factors(ratings.T, solve_factors(ratings, sku_factors))
    return solve_factors(ratings, sku_factors), sku_factors


@pytest.mark.parametrize(
    "model",
    [Model(), Model(block_cells=1000), Model(block_cells=10, factors=3, iterations=9)],
    ids=["whole groups", "one group split", "all split, some blocks empty"],
)
def test_per_group_factors_match_reference_als(spark, model):
    ratings_by_route = {
        1: random_ratings(1, 40, 12),
        2: random_ratings(2, 5, 4),
        3: np.array([[2]]),
    }
    ratings_df = make_ratings_df(spark, ratings_by_route)
    blocks = size_blocks(ratings_df, "route", model)
    assert (blocks.split is None) == (model == Model())
    trained = collect_factor_matrices(
        train_factors(ratings_df, blocks, "rating", model)
    )
    for route, ratings in ratings_by_route.items():
        customer_factors, sku_factors = reference_als(ratings, model)
        np.testing.assert_allclose(
            trained[route, "customer"], customer_factors, atol=1e-5
        )
        np.testing.assert_allclose(trained[route, "sku"], sku_factors, atol=1e-5)


def make_block(**ratings: np.ndarray) -> Block:
    cells = sum(ratings.values()).nonzero()
    columns = {
        "customer_code": cells[0],
        "sku": cells[1],
        **{name: matrix[cells] for name, matrix in ratings.items()},
    }
    return Block(pa.table(columns), np.unique(cells[1]))


@pytest.mark.parametrize("shape", [(1, 1), (3, 2), (60, 45), (270, 12)])
def test_batched_trials_match_individual_fits_and_reference_als(shape):
    full_ratings = random_ratings(5, *shape)
    ratings = {
        "whole": full_ratings,
        "part": 40 * full_ratings * (random_ratings(6, *shape) > 1),
        "none": 0 * full_ratings,
    }
    block = make_block(**ratings)
    trials = [
        Trial(name, factors, penalty)
        for factors, penalty, name in product((1, 5, 20), (0.1, 1.5), ratings)
    ]
    fitted = fit_block(block, trials, iterations=2, seed=Model().seed)
    assert [trial for trial, _ in fitted] == trials
    for (trial, sku_factors), customer_factors in zip(
        fitted, all_customer_factors(block, fitted), strict=True
    ):
        model = Model(
            factors=trial.factors, regularisation=trial.regularisation, iterations=2
        )
        ((_, unbatched_factors),) = fit_block(
            block, [trial], model.iterations, model.seed
        )
        np.testing.assert_allclose(sku_factors, unbatched_factors, atol=1e-9)
        np.testing.assert_allclose(
            customer_factors,
            trial.customer_factors(ratings[trial.rating], unbatched_factors),
            atol=1e-9,
        )
        if trial.rating == "whole":
            np.testing.assert_allclose(
                sku_factors, reference_als(full_ratings, model)[1], atol=1e-5
            )


def test_grid_search_solves_reduced_systems_for_customers_with_few_purchases(
    monkeypatch,
):
    shapes, original_solve = [], np.linalg.solve
    monkeypatch.setattr(
        np.linalg,
        "solve",
        lambda lhs, rhs: shapes.append(lhs.shape) or original_solve(lhs, rhs),
    )
    block = make_block(
        rating=sum(np.roll(np.eye(10), shift, axis=1) for shift in range(3))
    )
    fit_block(
        block,
        [Trial("rating", 30, penalty) for penalty in ParamGrid().regularisations],
        iterations=1,
        seed=1,
    )
    assert shapes == [(30, 3, 3)] * 2


def test_held_out_ranks_ignore_floating_point_noise_and_break_ties_by_sku():
    rng = np.random.default_rng(7)
    scores = rng.integers(-3, 4, (40, 25)) / 4
    purchase_mask = rng.random((40, 25)) < 0.5
    train_mask = purchase_mask & (rng.random(purchase_mask.shape) < 0.6)
    order = argsort_descending(np.where(train_mask, -np.inf, scores))
    expected = np.nonzero(
        np.take_along_axis(purchase_mask & ~train_mask, order, axis=1)
    )[1]
    noisy_scores = scores + 1e-13 * rng.standard_normal(scores.shape)
    assert (
        _held_out_ranks(noisy_scores, train_mask, purchase_mask).tolist()
        == expected.tolist()
    )


def test_split_group_reuses_one_shuffle_across_iterations(spark):
    ratings_df = make_ratings_df(spark, {1: random_ratings(1, 40, 12)})
    model = SMALL_BLOCK_SETTINGS.model
    plan = get_executed_plan(
        train_factors(
            ratings_df, size_blocks(ratings_df, "route", model), "rating", model
        )
    )
    reused_exchanges = [
        line
        for line in plan.splitlines()
        if "ReusedExchange" in line and "customer_code" in line
    ]
    assert len(reused_exchanges) == model.iterations


def test_objective_matches_mllib_als(spark):
    ratings = random_ratings(3, 30, 15)
    als = ALS(
        userCol="customer_code", itemCol="sku", implicitPrefs=True, maxIter=2, seed=1
    ).setNumBlocks(1)
    fitted = als.fit(make_ratings_df(spark, {1: ratings}))
    customer_factors, sku_factors = (
        np.array([row[1] for row in collect_sorted_rows(df)])
        for df in (fitted.userFactors, fitted.itemFactors)
    )
    np.testing.assert_allclose(
        Trial("rating", 10, 0.1).customer_factors(ratings, sku_factors),
        customer_factors,
        atol=1e-5,
    )


@pytest.mark.parametrize("block_cells", [10**6, 60])
def test_ranks_products_by_dot_product_and_breaks_ties_by_sku(spark, block_cells):
    ratings = random_ratings(4, 8, 6)
    ratings_df = make_ratings_df(spark, {1: ratings})
    rng = np.random.default_rng(0)
    matrices = {
        "customer": rng.integers(-1, 2, (8, 3)) * 1.0,
        "sku": rng.integers(-1, 2, (6, 3)) * 1.0,
    }
    rows = [
        (1, kind, code, values.tolist())
        for kind, matrix in matrices.items()
        for code, values in enumerate(matrix)
    ]
    factors_df = spark.createDataFrame(
        rows[::-1], "route bigint, kind string, code bigint, factors array<float>"
    )
    scores = matrices["customer"] @ matrices["sku"].T
    blocks = size_blocks(ratings_df, "route", Model(block_cells=block_cells))

    def rank_skus(customer, candidate_mask):
        return sorted(
            np.flatnonzero(candidate_mask).tolist(),
            key=lambda sku: (-scores[customer, sku], sku),
        )

    def build_expected_rows(candidate_mask, top_k=None):
        return [
            (1, customer, sku, float(scores[customer, sku]), rank)
            for customer, row in enumerate(candidate_mask)
            for rank, sku in enumerate(rank_skus(customer, row)[:top_k], 1)
        ]

    assert_same_rows(
        rank_products(factors_df, blocks).collect(),
        build_expected_rows(np.ones_like(ratings)),
    )
    assert_same_rows(
        rank_products(factors_df, blocks, seen=ratings_df, top=3).collect(),
        build_expected_rows(ratings == 0, 3),
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_candidates_cover_each_group_and_rank_purchased_skus_higher(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    candidates = modelling.generate_candidates(spark, data_dir).collect()
    expected = select(
        data_dir, "SELECT customer_id, sku, model_group FROM popularity_candidates"
    )
    assert_same_rows([row[:3] for row in candidates], expected)

    purchases = set(
        select(
            data_dir,
            "SELECT customer_id, sku FROM prepare_due_sales WHERE sale_date IS NOT NULL",
        )
    )
    purchase_flags = defaultdict(list)
    for row in sorted(candidates, key=lambda row: (-row.score, row.sku)):
        purchase_flags[row.customer_id].append(row[:2] in purchases)
        assert row.model_rank == len(purchase_flags[row.customer_id]) and np.isfinite(
            row.score
        )
    concordant_pairs = sum(
        flags[idx:].count(False)
        for flags in purchase_flags.values()
        for idx in np.flatnonzero(flags)
    )
    assert concordant_pairs >= 0.85 * sum(
        flags.count(True) * flags.count(False) for flags in purchase_flags.values()
    )


def test_unseen_candidates_are_scored_with_stored_factors(spark, awkward, tmp_path):
    candidates = modelling.unseen_sku_candidates(
        spark, awkward, output=tmp_path
    ).collect()
    stored_factors = {
        row[:3]: row.factors
        for row in spark.read.parquet(f"{tmp_path}/route_factors").collect()
    }
    assert stored_factors == {
        row[:3]: row.factors
        for row in modelling.latent_factors(spark, awkward).collect()
    }
    unseen_pairs_query = """
        SELECT a.route, a.customer_code, b.sku FROM route_pairs a JOIN route_pairs b USING (route)
        EXCEPT SELECT route, customer_code, sku FROM route_pairs"""
    assert_same_rows(
        [row[:3] for row in candidates], select(awkward, unseen_pairs_query)
    )
    for route, customer, sku, score, _ in candidates:
        assert score == pytest.approx(
            np.dot(
                stored_factors[route, "customer", customer],
                stored_factors[route, "sku", sku],
            )
        )


def test_holdout_hits_match_reference_and_beat_random_baseline(spark, sample):
    split_query = """
        SELECT route, customer_code, sku, min(sale_date) <= '2024-04-16' FROM company_lines
        WHERE route IS NOT NULL AND sale_date <= '2024-05-16' GROUP BY ALL"""
    train_skus = defaultdict(set)
    test_skus = defaultdict(set)
    buyer_counts = defaultdict(lambda: defaultdict(int))
    for route, customer, sku, in_training in select(sample, split_query):
        (train_skus if in_training else test_skus)[route, customer].add(sku)
        if in_training:
            buyer_counts[route][sku] += 1
    unseen = {
        (route, customer): sorted(
            buyer_counts[route].keys() - skus,
            key=lambda sku: (-buyer_counts[route][sku], sku),
        )
        for (route, customer), skus in train_skus.items()
    }
    held_out = {
        key: test_skus[key] & set(skus)
        for key, skus in unseen.items()
        if test_skus[key] & set(skus)
    }

    results = {
        row[:2]: row
        for row in modelling.evaluate_ranker_holdout(spark, sample).collect()
    }
    assert results.keys() == held_out.keys()
    for key, row in results.items():
        assert (
            len(set(row.top_skus) & set(unseen[key]))
            == len(row.top_skus)
            == min(5, len(unseen[key]))
        )
        assert row.held_out == len(held_out[key])
        assert row.hits == len(held_out[key] & set(row.top_skus))
        assert row.popularity_hits == len(held_out[key] & set(unseen[key][:5]))
    expected_random_hits = sum(
        row.held_out * len(row.top_skus) / len(unseen[key])
        for key, row in results.items()
    )
    assert sum(row.hits for row in results.values()) >= 1.5 * expected_random_hits


def make_clustered_sales() -> list[dict]:
    """Build sales for four customer clusters. Customer `c` buys its cluster's eight SKUs except SKU `c % 32`."""
    return [
        make_sale(c, sku, 50)
        for c, sku in product(range(64), range(32))
        if sku % 4 == c % 4 and sku != c % 32
    ]


def test_model_recovers_synthetic_clusters_without_holdout_leakage(spark, given):
    def get_top_skus(holdout_sales):
        source = given(sales_extract=make_clustered_sales() + holdout_sales)
        results_df = modelling.evaluate_ranker_holdout(
            spark, source, settings=DEFAULTS.with_model(factors=4)
        )
        return collect_sorted_rows(results_df, "customer_code", "top_skus")

    recommendations = get_top_skus([make_sale(c, c % 32, 5) for c in range(64)])
    assert [skus[0] for _, skus in recommendations] == [c % 32 for c in range(64)]
    assert (
        get_top_skus(
            [make_sale(c, (c + 1) % 32, day) for c in range(64) for day in range(20)]
        )
        == recommendations
    )


def test_tuning_selects_one_factor_per_cluster(spark, given, tmp_path):
    source = given(sales_extract=[*make_clustered_sales(), make_sale(route=2)])
    grid = ParamGrid(factors=(1, 4, 10), regularisations=(0.1,))
    best_params_df = modelling.tune_ranker(spark, source, output=tmp_path, grid=grid)
    assert collect_sorted_rows(best_params_df, "route", "factors", "pairs") == [
        (1, 4, 64 * 7),
        (2, 1, 1),
    ]
    assert (
        best_params_df.filter(
            col("mean_reciprocal_rank") > col("current_reciprocal_rank")
        ).count()
        == 1
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/tuned_settings")
    ) == collect_sorted_rows(best_params_df)


def test_tuning_scores_are_independent_of_block_size(spark, sample, tmp_path):
    def compute_tuning_scores(settings):
        grid = replace(ParamGrid(), factors=(2, 4), regularisations=(0.1,), folds=2)
        modelling.tune_ranker(
            spark, sample, settings=settings, output=tmp_path, grid=grid
        )
        return collect_sorted_rows(spark.read.parquet(f"{tmp_path}/tuning_scores"))

    assert_same_rows(
        compute_tuning_scores(DEFAULTS.with_model(block_cells=5000)),
        compute_tuning_scores(DEFAULTS),
    )


@pytest.mark.parametrize(
    "job",
    [
        modelling.unseen_sku_candidates,
        modelling.evaluate_ranker_holdout,
        modelling.tune_ranker,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).isEmpty()


def test_stored_settings_affect_only_their_route_regardless_of_block_size(
    spark, sample, tmp_path
):
    baseline_df = modelling.generate_candidates(spark, sample)
    route = (
        baseline_df.filter("model_group != 'pool'").agg(F.min("model_group")).first()[0]
    )
    schema = "route bigint, factors int, regularisation double, rating string"
    spark.createDataFrame([(int(route), 4, 0.5, "frequency")], schema).write.parquet(
        f"{tmp_path}/winners"
    )
    tuned_settings = DEFAULTS.with_model(
        factors=4, regularisation=0.5, rating="frequency"
    )
    is_tuned_route = col("model_group") == route
    expected_df = baseline_df.filter(~is_tuned_route).union(
        modelling.generate_candidates(spark, sample, settings=tuned_settings).filter(
            is_tuned_route
        )
    )
    expected_scores = {
        (row.customer_id, row.sku): row.score for row in expected_df.collect()
    }
    for settings in (DEFAULTS, SMALL_BLOCK_SETTINGS):
        tuned_df = modelling.train_with_stored_settings(
            spark, sample, settings=settings, tuned=f"{tmp_path}/winners"
        )
        assert {
            (row.customer_id, row.sku): row.score for row in tuned_df.collect()
        } == pytest.approx(expected_scores, abs=1e-4)
        reported_params_df = tuned_df.select(
            is_tuned_route, "factors", "regularisation", "rating_scheme"
        ).distinct()
        assert set(collect_sorted_rows(reported_params_df)) == {
            (False, 10, 0.1, "bands"),
            (True, 4, 0.5, "frequency"),
        }


def test_solvers_unpickle_without_the_library_installed(tmp_path):
    unpickle_script = "import pickle, sys; sys.modules['routebasket'] = None; pickle.load(sys.stdin.buffer)"
    pickled_solvers = cloudpickle.dumps(
        [fit_block, all_customer_factors, halve, solve_halved]
    )
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickled_solvers,
        cwd=tmp_path,
        check=True,
    )


def test_blocks_receive_solved_factors_with_per_group_settings(spark, monkeypatch):
    ratings_by_route = {2: random_ratings(1, 40, 12), 6: random_ratings(2, 30, 9)}
    model = Model(block_cells=300, iterations=2)
    param_columns = {
        "factors": col("route").cast("int"),
        "regularisation": col("route") / 10,
    }
    ratings_df = make_ratings_df(spark, ratings_by_route).withColumns(param_columns)
    blocks = size_blocks(ratings_df, "route", model, "factors")
    replicated_states, original_copy = [], blocks.copy
    monkeypatch.setattr(
        blocks,
        "copy",
        lambda state: replicated_states.append(state) or original_copy(state),
    )
    trained = collect_factor_matrices(
        train_factors(ratings_df, blocks, "rating", model, tuned=True)
    )
    for route, ratings in ratings_by_route.items():
        _, sku_factors = reference_als(
            ratings, replace(model, factors=route, regularisation=route / 10)
        )
        np.testing.assert_allclose(trained[route, "sku"], sku_factors, atol=1e-5)
    assert {(row.route, len(row[-1])) for row in replicated_states[-1].collect()} == {
        (2, 2),
        (6, 6),
    }
