"""Train one implicit-feedback ALS recommender per group, for any number of groups of any size.

The model follows Hu, Koren and Volinsky, "Collaborative Filtering for Implicit Feedback Datasets"
(2008), with confidence 1 + rating and, as in MLlib, regularisation proportional to the number of
ratings. MLlib fits one model per call, so thousands of routes would need thousands of sequential jobs,
while a single model over all routes would treat every other route's products as negative feedback.

A group that fits in one block is trained within one task, after a single shuffle. A larger group is partitioned
by customer: in each iteration, every block solves for its customer factors and emits partial normal equations for
the products. Spark sums these, each sum is solved once, and only the resulting factors are sent back to the blocks.
Both paths produce the same model. Multiple trials on one block are fitted in batches (see ``batched``).
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, lit

from routebasket.models.batched import AlsSide
from routebasket.models.blocks import (
    Block,
    with_group_key,
    halve,
    normal_equations,
    solve,
    solve_halved,
    to_lists,
    to_matrix,
)
from routebasket.operators.partitioning import GroupSalting
from routebasket.settings import Model
from routebasket.sources.schemas import to_ddl
from routebasket.sources.storage import materialize

# Checkpoint the state of split groups at this interval to truncate the query plan and lineage.
ITERATIONS_PER_CHECKPOINT = 8
# Approximate size limit of a batch of trials, in array cells across ratings, factors and product equations.
BATCH_CELLS = 1 << 22


class Trial(NamedTuple):
    """The configuration of one model to fit per group. ``rating`` names a ``pairs`` column where 0 means not bought.

    A hyperparameter that varies by group is given as the name of the ``pairs`` column that holds it.
    """

    rating: str
    factors: int | str
    regularisation: float | str

    def setting_columns(self) -> list[str]:
        return [setting for setting in self[1:] if isinstance(setting, str)]

    def of_group(self, rows: pa.Table) -> "Trial":
        """Return this trial with its per-group hyperparameters resolved from the group's rows."""
        return Trial(
            self.rating,
            *(
                rows[setting][0].as_py() if isinstance(setting, str) else setting
                for setting in self[1:]
            ),
        )

    def start(self, skus: int, seed: int) -> np.ndarray:
        return np.random.default_rng(seed).standard_normal(
            (skus, self.factors)
        ) / np.sqrt(self.factors)

    def customer_factors(
        self, ratings: np.ndarray, sku_factors: np.ndarray
    ) -> np.ndarray:
        return solve(normal_equations(ratings, sku_factors, self.regularisation))

    def sku_equations(self, ratings: np.ndarray, sku_factors: np.ndarray) -> np.ndarray:
        return normal_equations(
            ratings.T, self.customer_factors(ratings, sku_factors), self.regularisation
        )


FittedTrials = Sequence[tuple[Trial, np.ndarray]]
# Builds output columns from a block, its index and each trial paired with its final product factors.
ReportFn = Callable[[Block, int, FittedTrials], Mapping]


class _TrialBatch(NamedTuple):
    """Trials of the same rank (number of factors) that are fitted together on one block."""

    trials: Sequence[Trial]
    sku_factors: np.ndarray
    customers: AlsSide
    skus: AlsSide


def _batch_trials(block: Block, fitted: FittedTrials) -> Iterator[_TrialBatch]:
    shape = (len(block.customers), len(block.skus))

    # Consecutive batches that differ only in rank reuse the cached customer and product sides.
    @lru_cache(maxsize=1)
    def build_sides(
        rating_cols: tuple[str, ...], regularisations: tuple[float, ...]
    ) -> tuple[AlsSide, AlsSide]:
        trial_arrays = np.array(
            [block.values(rating) for rating in rating_cols], float
        ), np.array(regularisations)
        return AlsSide(*block.cells, shape, *trial_arrays), AlsSide(
            *block.cells[::-1], shape[::-1], *trial_arrays
        )

    for rank, rank_trials in groupby(fitted, lambda x: x[0].factors):
        # Each rating is stored in several arrays on both the customer and product sides.
        cells_per_trial = 8 * len(block.cells[0]) + rank * (
            len(block.customers) + rank * len(block.skus)
        )
        rank_trials = list(rank_trials)
        batch_size = max(BATCH_CELLS // cells_per_trial, 1)
        for start in range(0, len(rank_trials), batch_size):
            trials, sku_factors = zip(
                *rank_trials[start : start + batch_size], strict=True
            )
            rating_cols, _, regularisations = zip(*trials, strict=True)
            yield _TrialBatch(
                trials,
                np.stack(sku_factors),
                *build_sides(rating_cols, regularisations),
            )


def fit_block(
    block: Block, trials: Sequence[Trial], iterations: int, seed: int
) -> FittedTrials:
    """Fit each trial on a block that contains an entire group, and return it with its final product factors."""
    if len(trials) == 1:
        (trial,) = trials
        ratings = block.matrix(trial.rating)
        sku_factors = trial.start(len(block.skus), seed)
        for _ in range(iterations):
            sku_factors = solve(trial.sku_equations(ratings, sku_factors))
        return [(trial, sku_factors)]
    trial_by_rank = {trial.factors: trial for trial in trials}
    initial_factors = {
        rank: trial.start(len(block.skus), seed)
        for rank, trial in trial_by_rank.items()
    }
    fitted = []
    for batch in _batch_trials(
        block, [(trial, initial_factors[trial.factors]) for trial in trials]
    ):
        sku_factors = batch.sku_factors
        for _ in range(iterations):
            sku_factors = batch.skus.solve(batch.customers.solve(sku_factors))
        fitted += zip(batch.trials, sku_factors, strict=True)
    return fitted


def all_customer_factors(block: Block, fitted: FittedTrials) -> Iterator[np.ndarray]:
    """Yield the block's customer factors for each trial, in order."""
    for batch in _batch_trials(block, fitted):
        yield from batch.customers.solve(batch.sku_factors)


def _all_sku_equations(block: Block, fitted: FittedTrials) -> Iterator[np.ndarray]:
    if len(fitted) == 1:
        ((trial, sku_factors),) = fitted
        yield trial.sku_equations(block.matrix(trial.rating), sku_factors)
        return
    for batch in _batch_trials(block, fitted):
        yield from batch.skus.equations(batch.customers.solve(batch.sku_factors))


def size_blocks(
    pairs: DataFrame,
    group: str,
    model: Model,
    factors_column: str | None = None,
    trials: int = 1,
) -> GroupSalting:
    """Salt large groups so that each block's ratings and customer equations fit within ``model.block_cells``.

    With multiple ``trials`` the equations are built one slice at a time, so the customer factors are counted instead.
    """
    num_customers, num_skus = (
        approx_count_distinct(name, rsd=0.1) for name in ("customer_code", "sku")
    )
    rank = F.max(factors_column) if factors_column else model.factors
    num_cells = num_customers * (num_skus + (rank * rank if trials == 1 else rank))
    return GroupSalting(
        pairs.groupBy(group).agg(num_cells.alias("cells")), group, model.block_cells
    )


def _trial_setting_columns(trials: Sequence[Trial]) -> list[str]:
    return sorted({column for trial in trials for column in trial.setting_columns()})


def fit_groups(
    pairs: DataFrame,
    salting: GroupSalting,
    trials: Sequence[Trial],
    model: Model,
    report_fn: ReportFn,
    report_schema: str,
) -> DataFrame:
    """Fit every trial in every group, and return the group key with the output of ``report_fn`` for each block.

    ``pairs`` has one row per group, ``customer_code`` and ``sku``. ``report_schema`` is the DDL of ``report_fn``'s output.
    """
    group = salting.group
    pairs = pairs.select(
        group,
        "customer_code",
        "sku",
        *sorted({trial.rating for trial in trials}),
        *_trial_setting_columns(trials),
    )
    schema = f"{group} {dict(pairs.dtypes)[group]}, {report_schema}"
    if salting.split is None:
        return _fit_whole_groups(pairs, salting, trials, model, report_fn, schema)
    whole_groups_df = _fit_whole_groups(
        pairs.join(salting.split, group, "left_anti"),
        salting,
        trials,
        model,
        report_fn,
        schema,
    )
    split_groups_df = _fit_split_groups(
        pairs.join(salting.split, group, "left_semi"),
        salting,
        trials,
        model,
        report_fn,
        schema,
    )
    return whole_groups_df.unionByName(split_groups_df)


def _fit_whole_groups(
    pairs: DataFrame,
    salting: GroupSalting,
    trials: Sequence[Trial],
    model: Model,
    report_fn: ReportFn,
    schema: str,
) -> DataFrame:
    group = salting.group
    iterations = model.iterations
    seed = model.seed

    def fit_group(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        block = Block(rows, np.unique(rows["sku"].to_numpy()))
        fitted = fit_block(
            block, [trial.of_group(rows) for trial in trials], iterations, seed
        )
        return with_group_key(group, key[0], report_fn(block, 0, fitted))

    partitioned_df = salting.spread(pairs.withColumn("block", lit(0)), len(trials))
    return partitioned_df.groupBy(group, "block").applyInArrow(fit_group, schema)


def _fit_split_groups(
    pairs: DataFrame,
    salting: GroupSalting,
    trials: Sequence[Trial],
    model: Model,
    report_fn: ReportFn,
    schema: str,
) -> DataFrame:
    """Fit multi-block groups. The state has one row per group and product, with all trials' ``sku_factors`` concatenated."""
    group = salting.group
    seed = model.seed
    setting_cols = _trial_setting_columns(trials)

    def unpack_state(state: pa.Table) -> FittedTrials:
        group_trials = [trial.of_group(state) for trial in trials]
        if "sku_factors" not in state.column_names:
            return [
                (trial, trial.start(state.num_rows, seed)) for trial in group_trials
            ]
        end_offsets = np.cumsum([trial.factors for trial in group_trials])
        return list(
            zip(
                group_trials,
                np.split(to_matrix(state["sku_factors"]), end_offsets[:-1], axis=1),
                strict=True,
            )
        )

    def compute_partial_equations(
        key: tuple[pa.Scalar, ...], rows: pa.Table, state: pa.Table
    ) -> pa.Table:
        state = state.sort_by("sku")
        block = Block(rows, state["sku"].to_numpy())
        partial_equations = [
            halve(equations)
            for equations in _all_sku_equations(block, unpack_state(state))
        ]
        passthrough_cols = {name: state[name] for name in ("sku", *setting_cols)}
        return with_group_key(
            group,
            key[0],
            {**passthrough_cols, "equations": to_lists(np.hstack(partial_equations))},
        )

    def solve_same_settings(sums: pa.Table) -> pa.Table:
        ranks = [trial.of_group(sums).factors for trial in trials]
        end_offsets = np.cumsum([rank * (rank + 3) // 2 for rank in ranks])
        sku_factors = map(
            solve_halved,
            np.split(to_matrix(sums["equations"]), end_offsets[:-1], axis=1),
            ranks,
        )
        return sums.drop_columns("equations").append_column(
            "sku_factors", to_lists(np.hstack(list(sku_factors)))
        )

    def solve_summed_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sums in map(pa.table, batches):
            settings = np.column_stack(
                [np.zeros(len(sums)), *(sums[name].to_numpy() for name in setting_cols)]
            )
            for setting_values in np.unique(settings, axis=0):
                yield from solve_same_settings(
                    sums.filter((settings == setting_values).all(axis=1))
                ).to_batches()

    def report_block(
        key: tuple[pa.Scalar, ...], rows: pa.Table, state: pa.Table
    ) -> pa.Table:
        state = state.sort_by("sku")
        block = Block(rows, state["sku"].to_numpy())
        return with_group_key(
            group, key[0], report_fn(block, key[1].as_py(), unpack_state(state))
        )

    # Every iteration uses this same grouping, so Spark shuffles the pairs once and reuses the exchange.
    pairs_by_block = salting.spread(salting.assign(pairs), len(trials)).groupBy(
        group, "block"
    )

    def apply_to_blocks(
        state_df: DataFrame, func: Callable, output_schema: str
    ) -> DataFrame:
        replicated_df = salting.copy(state_df)
        # The state derives from the pairs, so re-alias its columns to avoid ambiguous references in the cogroup.
        return pairs_by_block.cogroup(
            replicated_df.toDF(*replicated_df.columns).groupBy(group, "block")
        ).applyInArrow(func, output_schema)

    key_cols = [group, "sku", *setting_cols]
    key_types = dict(pairs.select(*key_cols).dtypes)
    equations_schema, state_schema = (
        to_ddl({**key_types, name: "array<double>"})
        for name in ("equations", "sku_factors")
    )
    sum_expr = vector_to_array(Summarizer.sum(array_to_vector("equations"))).alias(
        "equations"
    )
    state_df = pairs.select(*key_cols).distinct()
    for iteration in range(1, model.iterations + 1):
        sums_df = (
            apply_to_blocks(state_df, compute_partial_equations, equations_schema)
            .groupBy(*key_cols)
            .agg(sum_expr)
        )
        state_df = sums_df.mapInArrow(solve_summed_equations, state_schema)
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            state_df = materialize(state_df)
    return apply_to_blocks(state_df, report_block, schema)


def train_factors(
    pairs: DataFrame,
    salting: GroupSalting,
    rating: str,
    model: Model,
    tuned: bool = False,
) -> DataFrame:
    """Train one model per group and return the ``factors`` for each ``kind`` (customer or sku) and ``code``.

    If ``tuned`` is set, each group's ``factors`` and ``regularisation`` are read from ``pairs`` instead of ``model``.
    """
    trial_config = (
        Trial(rating, "factors", "regularisation")
        if tuned
        else Trial(rating, model.factors, model.regularisation)
    )

    def export_factors(block: Block, block_idx: int, fitted: FittedTrials) -> Mapping:
        ((trial, sku_factors),) = fitted
        customer_factors = trial.customer_factors(block.matrix(rating), sku_factors)
        # All blocks of a group hold the same product factors, so only the first emits them.
        num_skus = len(block.skus) if block_idx == 0 else 0
        return {
            "kind": pa.array(
                ["customer"] * len(block.customers) + ["sku"] * num_skus, pa.string()
            ),
            "code": np.concatenate([block.customers, block.skus[:num_skus]]),
            "factors": to_lists(
                np.vstack([customer_factors, sku_factors[:num_skus]]).astype(np.float32)
            ),
        }

    return fit_groups(
        pairs,
        salting,
        [trial_config],
        model,
        export_factors,
        "kind string, code bigint, factors array<float>",
    )
