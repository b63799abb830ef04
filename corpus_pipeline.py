"""Five-stage pipeline that converts raw documents to training tokens.

Each stage takes a Spark session, the full output of the previous stage, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns. Null and empty texts
pass every filter and produce no tokens; see each operator for how it handles other edge cases.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from routebasket.llm import bpe
from routebasket.llm.decontamination import remove_contaminated
from routebasket.llm.documents import read_table
from routebasket.llm.jaccard import Similarity, remove_near_duplicates
from routebasket.llm.lines import remove_duplicate_lines
from routebasket.llm.queries import (
    LINE_DEDUP_RULE,
    TOKENIZER_FILE,
    TOXICITY_THRESHOLD,
    training_labels,
)
from routebasket.llm.toxicity import fit_toxicity, remove_toxic
from routebasket.session import build_session
from routebasket.sources.storage import materialize, release_materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return remove_toxic(
        docs, fit_toxicity(docs, training_labels(spark, sf_dir)), TOXICITY_THRESHOLD
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and recompute ``n_chars`` if present. Documents that become empty are kept."""
    deduped_df = remove_duplicate_lines(docs, LINE_DEDUP_RULE)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return remove_near_duplicates(docs, Similarity(words=5, percent=80))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its tokens decode to the original text."""
    return bpe.round_trip(
        docs.select("doc_id", "text"), bpe.Vocabulary.load(TOKENIZER_FILE)
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("result", help="new Parquet folder for the tokens")
    arguments = parser.parse_args()
    run(build_session(), arguments.input).write.parquet(arguments.result)
