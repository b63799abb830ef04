"""Per-group cross-validation of the recommender's hyperparameters."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from routebasket.models.als import (
    FittedTrials,
    Trial,
    all_customer_factors,
    fit_groups,
    size_blocks,
)
from routebasket.models.bands import band_thresholds, banded_rating, add_band_rating
from routebasket.models.blocks import Block
from routebasket.operators.partitioning import skew_aware_join
from routebasket.settings import Model, RatingScheme
from routebasket.sources.storage import materialize

SETTING_COLUMNS = ("factors", "regularisation", "rating")


@dataclass(frozen=True)
class ParamGrid:
    """The hyperparameter values for the grid search, and the number of cross-validation folds."""

    factors: tuple[int, ...] = (5, 10, 20, 30)
    regularisations: tuple[float, ...] = (0.1, 0.5, 1.5)
    ratings: tuple[RatingScheme, ...] = ("banded", "frequency")
    folds: int = 3


def _add_fold_ratings(
    pairs: DataFrame, group_col: str, num_folds: int, model: Model
) -> DataFrame:
    """Add ``<scheme>_<fold>`` columns: the rating with that fold held out and bands fitted on the other folds."""
    pairs_with_fold = pairs.withColumn(
        "fold", pmod(xxhash64("customer_code", "sku", lit(model.seed)), lit(num_folds))
    )
    train_filters = {fold: col("fold") != fold for fold in range(num_folds)}
    thresholds_by_fold = (
        band_thresholds(
            pairs_with_fold.filter(is_train), group_col, model.bands
        ).withColumnRenamed("cuts", f"cuts_{fold}")
        for fold, is_train in train_filters.items()
    )
    thresholds = materialize(
        reduce(
            lambda left, right: left.join(right, group_col, "full"), thresholds_by_fold
        )
    )
    ratings = {}
    for fold, is_train in train_filters.items():
        ratings[f"banded_{fold}"] = when(
            is_train, banded_rating(f"cuts_{fold}", model.bands)
        ).otherwise(0)
        ratings[f"frequency_{fold}"] = when(is_train, col("frequency")).otherwise(0)
    return skew_aware_join(pairs_with_fold, thresholds, group_col).withColumns(ratings)


def _held_out_ranks(
    scores: np.ndarray, train_mask: np.ndarray, purchase_mask: np.ndarray
) -> np.ndarray:
    """Return the zero-based ranks of held-out products among those not trained on. Ties keep column order."""
    num_skus = scores.shape[1]
    # Products with the same buyers tie, so round the scores to stop floating-point noise from breaking the tie.
    rounded = np.rint(scores * 1e9).astype(np.int64)
    # Pack score, column index and purchase flag into one integer: sorting values is much faster than a stable argsort.
    sort_keys = rounded * (-2 * num_skus) + (2 * np.arange(num_skus) + purchase_mask)
    sort_keys[train_mask] = np.iinfo(np.int64).max - 1
    sort_keys.sort(axis=1)
    return np.flatnonzero((sort_keys & 1).astype(bool)) % num_skus


def cross_validate(
    pairs: DataFrame, group_col: str, grid: ParamGrid, model: Model
) -> DataFrame:
    """Compute the mean reciprocal rank of held-out products per group and hyperparameter combination.

    Products are ranked among those not trained on, and each materialized pair is held out in exactly one fold.
    The pairs are shuffled once for the whole grid; each block fits all combinations and folds while in memory.
    """
    combinations = list(
        product(grid.factors, grid.regularisations, grid.ratings, range(grid.folds))
    )
    trials = [
        Trial(f"{scheme}_{fold}", factors, regularisation)
        for factors, regularisation, scheme, fold in combinations
    ]

    def evaluate_block(block: Block, _: int, fitted: FittedTrials) -> Mapping:
        train_masks = {
            rating: block.matrix(rating) > 0
            for rating in {trial.rating for trial in trials}
        }
        purchase_mask = reduce(np.logical_or, train_masks.values())
        held_out_counts, reciprocal_ranks = [], []
        for (trial, sku_factors), customer_factors in zip(
            fitted, all_customer_factors(block, fitted), strict=True
        ):
            ranks = _held_out_ranks(
                customer_factors @ sku_factors.T,
                train_masks[trial.rating],
                purchase_mask,
            )
            held_out_counts.append(len(ranks))
            reciprocal_ranks.append((1 / (ranks + 1)).sum())
        factors, regularisations, schemes, _folds = zip(*combinations)
        return {
            "factors": np.int32(factors),
            "regularisation": np.float64(regularisations),
            "rating": schemes,
            "pairs": held_out_counts,
            "reciprocal_ranks": reciprocal_ranks,
        }

    schema = "factors int, regularisation double, rating string, pairs bigint, reciprocal_ranks double"
    blocks = size_blocks(
        pairs, group_col, replace(model, factors=max(grid.factors)), trials=len(trials)
    )
    block_metrics = fit_groups(
        _add_fold_ratings(pairs, group_col, grid.folds, model),
        blocks,
        trials,
        model,
        evaluate_block,
        schema,
    )
    return block_metrics.groupBy(group_col, *SETTING_COLUMNS).agg(
        F.sum("pairs").alias("pairs"),
        (F.sum("reciprocal_ranks") / F.sum("pairs")).alias("mean_reciprocal_rank"),
    )


def best_settings(scores: DataFrame, group_col: str, model: Model) -> DataFrame:
    """Return each group's best settings, and the score of ``model`` if in the grid. Ties go to the simpler model."""
    is_current = (
        (col("factors") == model.factors)
        & (col("regularisation") == model.regularisation)
        & (col("rating") == model.rating)
    )
    group_window = Window.partitionBy(group_col)
    rank_window = group_window.orderBy(
        desc("mean_reciprocal_rank"), "factors", desc("regularisation"), "rating"
    )
    return (
        scores.withColumn(
            "current_reciprocal_rank",
            F.max(when(is_current, col("mean_reciprocal_rank"))).over(group_window),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") == 1)
        .drop("place")
    )


def group_settings(pairs: DataFrame, best_params: DataFrame, model: Model) -> DataFrame:
    """Return each model group's ``factors``, ``regularisation`` and ``rating_scheme`` (bands or frequency).

    ``best_params`` is the per-route output of ``best_settings``. The pooled group and untuned routes default to ``model``.
    """
    grouped_params = best_params.groupBy(
        col("route").cast("string").alias("model_group")
    )
    tuned_params = grouped_params.agg(
        F.min(struct(*SETTING_COLUMNS)).alias("chosen")
    ).select("model_group", "chosen.*")
    groups = (
        pairs.select("model_group").distinct().join(tuned_params, "model_group", "left")
    )
    scheme = (
        when(col("rating") == "frequency", "frequency")
        .otherwise("bands")
        .alias("rating_scheme")
    )
    with_defaults = groups.fillna(
        {name: getattr(model, name) for name in SETTING_COLUMNS}
    )
    return with_defaults.select(
        "model_group",
        col("factors").cast("int"),
        col("regularisation").cast("double"),
        scheme,
    )


def add_tuned_rating(
    pairs: DataFrame, group_params: DataFrame, model: Model
) -> DataFrame:
    """Join materialized ``group_settings`` to materialized pairs and add the ``rating`` for each group's scheme."""
    pairs_with_params = skew_aware_join(
        add_band_rating(pairs, "model_group", model.bands), group_params, "model_group"
    )
    rating = when(col("rating_scheme") == "bands", col("rating")).otherwise(
        col("frequency")
    )
    return pairs_with_params.withColumn("rating", rating)
