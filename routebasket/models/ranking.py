"""Candidate generation from latent factors: rank all of a group's products for each customer."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from routebasket.models.blocks import argsort_descending, with_group_key, to_matrix
from routebasket.operators.partitioning import GroupSalting


def rank_products(
    factors: DataFrame,
    salting: GroupSalting,
    seen: DataFrame | None = None,
    top: int | None = None,
) -> DataFrame:
    """Score and rank a group's products for each of its customers, from materialized ``train_factors`` output.

    Each task receives a bounded block of customers and a copy of the group's product factors. Scoring and
    ranking happen in the same task, so the candidates, which far outnumber the factors, are never shuffled.

    Args:
        seen: pairs to exclude from the ranking. Must be a subset of the model's training pairs.
        top: maximum number of products per customer. Leave unset for candidates passed to the business
            rules, where a low-ranked product can be the only one left in its category.
    """
    group_col = salting.group
    is_customer = col("kind") == "customer"
    customer_factors = salting.assign(
        factors.filter(is_customer).withColumnRenamed("code", "customer_code")
    )
    sku_factors = salting.copy(
        factors.filter(~is_customer).withColumnRenamed("code", "sku")
    )
    block_inputs = customer_factors.unionByName(sku_factors, allowMissingColumns=True)
    if seen is not None:
        excluded_pairs = salting.assign(
            seen.select(group_col, "customer_code", "sku", lit("seen").alias("kind"))
        )
        block_inputs = block_inputs.unionByName(
            excluded_pairs, allowMissingColumns=True
        )

    def rank_block(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("customer_code", "ascending"), ("sku", "ascending")])
        customer_rows, sku_rows, seen_rows = (
            rows.filter(pc.equal(rows["kind"], kind))
            for kind in ("customer", "sku", "seen")
        )
        customer_codes = customer_rows["customer_code"].to_numpy()
        skus = sku_rows["sku"].to_numpy()
        scores = np.zeros((len(customer_codes), len(skus)))
        if len(customer_codes):
            scores = (
                to_matrix(customer_rows["factors"]) @ to_matrix(sku_rows["factors"]).T
            )
        scores[
            customer_codes.searchsorted(seen_rows["customer_code"]),
            skus.searchsorted(seen_rows["sku"]),
        ] = -np.inf
        order = argsort_descending(scores)[:, :top]
        scores = np.take_along_axis(scores, order, axis=1)
        row_idx, rank_idx = np.nonzero(scores > -np.inf)
        ranked = {
            "customer_code": customer_codes[row_idx],
            "sku": skus[order[row_idx, rank_idx]],
            "score": scores[row_idx, rank_idx],
            "model_rank": (rank_idx + 1).astype(np.int32),
        }
        return with_group_key(group_col, key[0], ranked)

    schema = f"{group_col} {dict(factors.dtypes)[group_col]}, customer_code bigint, sku bigint, score double, model_rank int"
    return (
        salting.spread(block_inputs)
        .groupBy(group_col, "block")
        .applyInArrow(rank_block, schema)
    )
