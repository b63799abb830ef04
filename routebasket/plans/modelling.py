"""Stage two of the daily job, plus jobs that analyse, evaluate and tune the per-route models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit, when

from routebasket.functions.codes import customer_id
from routebasket.models import bands
from routebasket.models.als import size_blocks, train_factors
from routebasket.models.evaluation import holdout_hits
from routebasket.models.ranking import rank_products
from routebasket.models.tuning import (
    ParamGrid,
    best_settings,
    cross_validate,
    group_settings,
    add_tuned_rating,
)
from routebasket.operators.interactions import (
    assign_dense_indexes,
    compute_purchase_frequencies,
    assign_model_groups,
)
from routebasket.operators.partitioning import skew_aware_join, prefilter_by_customers
from routebasket.operators.sales import get_company_lines, filter_not_null
from routebasket.plans.run import PipelineRun
from routebasket.plans.visits import due_customers
from routebasket.session import run_concurrently
from routebasket.settings import DEFAULTS, Settings
from routebasket.sources.inputs import Inputs, Source
from routebasket.sources.storage import materialize, resolve_output_folder
from routebasket.sources.tables import write_table

CANDIDATE_COLUMNS = ("customer_id", "sku", "model_group", "score", "model_rank")


def _write_candidates(run: PipelineRun, pairs: DataFrame) -> None:
    model_settings = run.settings.model
    ratings, blocks = run_concurrently(
        run.spark,
        lambda: bands.add_rating(pairs, "model_group", model_settings),
        lambda: size_blocks(pairs, "model_group", model_settings),
    )
    factors = write_table(
        train_factors(ratings, blocks, "rating", model_settings), run.path("factors")
    )
    candidates = rank_products(factors, blocks).withColumn(
        "customer_id", customer_id(run.settings.scope)
    )
    write_table(candidates.select(*CANDIDATE_COLUMNS), run.path("candidates"))


def train_and_rank(run: PipelineRun) -> None:
    """Train on the model groups written by stage one, and write the run's factors and ranked candidates."""
    run.require_finished("prepare")
    _write_candidates(
        run,
        materialize(
            compute_purchase_frequencies(run.due_sales(), ["model_group"]).drop(
                "last_sale"
            )
        ),
    )


def _load_due_frequencies(inputs: Inputs, settings: Settings) -> DataFrame:
    """Compute the due customers' purchase frequencies by model group, without running the rest of stage one."""
    inputs.require("sales_extract", "visit_plan")
    customer_routes = materialize(
        due_customers(inputs.spark, inputs, settings=settings).select(
            "customer_code", "route"
        )
    )
    sales_lines = prefilter_by_customers(
        get_company_lines(inputs["sales_extract"], settings), customer_routes
    )
    # Pairs with only null sale dates get frequency 0: they count towards a route's SKUs but are excluded from training.
    frequencies = sales_lines.groupBy("customer_code", "sku").agg(
        count_distinct("sale_date").cast("int").alias("frequency")
    )
    pairs = materialize(frequencies.join(customer_routes, "customer_code"))
    model_groups = materialize(
        assign_model_groups(pairs, settings.model.min_route_skus)
    )
    return skew_aware_join(pairs.filter(col("frequency") > 0), model_groups, "route")


def generate_candidates(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Stage two: train a recommender per model group and rank all of the group's products for each customer.

    Reads the model groups that stage one wrote to ``output``, and fails unless that stage completed with
    the same settings. Without ``output``, reads the required columns directly from the sales and the visit plan.
    """
    run = PipelineRun.of(spark, source, settings, output)
    if output:
        run.perform("model", train_and_rank)
    else:
        run.perform(
            "model",
            lambda _: _write_candidates(
                run, _load_due_frequencies(run.inputs, settings)
            ),
        )
    return run.table("candidates")


def _load_route_lines(
    spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    """Load the company's sales lines with a non-null route and sale date, keeping the route of the original sale."""
    return filter_not_null(
        get_company_lines(Inputs.of(spark, source)["sales_extract"], settings),
        "route",
        "sale_date",
    )


def _load_route_frequencies(
    spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    return compute_purchase_frequencies(
        _load_route_lines(spark, source, settings), ["route"]
    ).drop("last_sale")


def frequency_clusters(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster each route's purchase frequencies into bands."""
    return bands.describe_bands(
        _load_route_frequencies(spark, source, settings), "route", settings.model.bands
    )


def frequency_ratings(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert purchase frequencies to ratings, using thresholds fitted per route."""
    return bands.add_band_rating(
        materialize(_load_route_frequencies(spark, source, settings)),
        "route",
        settings.model.bands,
    )


def frequency_cluster_quality(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    fewest: int = 2,
    most: int = 8,
) -> DataFrame:
    """Report each route's clustering error and silhouette score for band counts from ``fewest`` to ``most``."""
    return bands.band_quality(
        _load_route_frequencies(spark, source, settings), "route", fewest, most
    )


def encode_model_ids(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign dense, collision-free indexes to customers and products within each route."""
    return assign_dense_indexes(_load_route_lines(spark, source, settings), "route")


def latent_factors(
    spark: SparkSession, source: Source, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a recommender per route on raw purchase frequency and return the customer and product factors."""
    pairs = materialize(_load_route_frequencies(spark, source, settings))
    return train_factors(
        pairs, size_blocks(pairs, "route", settings.model), "frequency", settings.model
    )


def unseen_sku_candidates(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """For each customer, rank the route's products that the customer has never bought on that route.

    Writes ``route_factors`` and the ``unseen_candidates`` derived from them.
    """
    output_dir = resolve_output_folder(spark, output)
    pairs = materialize(_load_route_frequencies(spark, source, settings))
    blocks = size_blocks(pairs, "route", settings.model)
    factors = write_table(
        train_factors(pairs, blocks, "frequency", settings.model),
        f"{output_dir}/route_factors",
    )
    return write_table(
        rank_products(factors, blocks, seen=pairs), f"{output_dir}/unseen_candidates"
    )


def evaluate_ranker_holdout(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    days: int = 30,
    top: int = 5,
) -> DataFrame:
    """Compare the per-route models with a popularity baseline on first purchases, holding out the last ``days`` days."""
    sale_date = col("sale_date")
    training_date = when(sale_date <= lit(settings.days_ago(days)), sale_date)
    pairs = (
        _load_route_lines(spark, source, settings)
        .filter(sale_date <= lit(settings.run_date))
        .groupBy("route", "customer_code", "sku")
        .agg(count_distinct(training_date).alias("frequency"))
    )
    return holdout_hits(materialize(pairs), "route", settings.model, top)


def tune_ranker(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    grid: ParamGrid | None = None,
) -> DataFrame:
    """Tune each route's number of factors, regularisation and rating scheme by cross-validation.

    Writes the score of every parameter combination to ``tuning_scores`` and the best ones to ``tuned_settings``.
    """
    output_dir = resolve_output_folder(spark, output)
    pairs = materialize(_load_route_frequencies(spark, source, settings))
    scores = write_table(
        cross_validate(pairs, "route", grid or ParamGrid(), settings.model),
        f"{output_dir}/tuning_scores",
    )
    return write_table(
        best_settings(scores, "route", settings.model), f"{output_dir}/tuned_settings"
    )


def train_with_stored_settings(
    spark: SparkSession,
    source: Source,
    *,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    tuned: str | None = None,
) -> DataFrame:
    """Rank tomorrow's candidates with each route's best hyperparameters and write them to ``tuned_candidates``.

    ``tuned`` is the path to ``tuned_settings`` from a previous ``tune_ranker`` run; if omitted, that job runs first.
    ``apply_rules`` and the publishing jobs accept the result as their ``candidates`` input.
    """
    inputs = Inputs.of(spark, source)
    output_dir = resolve_output_folder(spark, output)
    model_settings = settings.model
    pairs = _load_due_frequencies(inputs, settings)
    best_params = (
        spark.read.parquet(str(tuned))
        if tuned
        else tune_ranker(spark, inputs, settings=settings, output=output_dir)
    )
    group_params = write_table(
        group_settings(pairs, best_params, model_settings),
        f"{output_dir}/settings_used",
    )
    ratings = add_tuned_rating(pairs, group_params, model_settings)
    blocks = size_blocks(ratings, "model_group", model_settings, "factors")
    ranked = rank_products(
        materialize(
            train_factors(ratings, blocks, "rating", model_settings, tuned=True)
        ),
        blocks,
    )
    ranked = ranked.withColumn("customer_id", customer_id(settings.scope))
    candidates = write_table(
        ranked.select(*CANDIDATE_COLUMNS), f"{output_dir}/tuned_candidates"
    )
    candidates_with_params = skew_aware_join(candidates, group_params, "model_group")
    return candidates_with_params.select(
        "customer_id", "sku", *group_params.columns, "score", "model_rank"
    )
