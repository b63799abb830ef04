"""Queries that run each operator on a full table with production settings and report per-row metrics and hashes.

Every public function takes a Spark session and a folder containing ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    to_json,
    transform,
)

from routebasket.llm import bpe
from routebasket.llm.decontamination import find_leaks
from routebasket.llm.documents import read_table, text_or_empty
from routebasket.llm.extraction import extract_main_text, fit_labeller
from routebasket.llm.jaccard import Similarity, similarity_classes
from routebasket.llm.lines import LineRule, dedup_lines
from routebasket.llm.repeats import remove_repeated_substrings
from routebasket.llm.search import top_k
from routebasket.llm.secrets import scan_secrets
from routebasket.llm.sharding import assign_shards
from routebasket.llm.toxicity import fit_toxicity, toxicity_score

LINE_DEDUP_RULE = LineRule(min_chars=20, min_documents=3, keep="last")
TOKENIZER_FILE = "byte_bpe_50k.json"
BASE_SECRET_KINDS = ("assign", "access", "hex")
TOXICITY_THRESHOLD = 0.7


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _array_size(array_col: Column | str) -> Column:
    return size(array_col).cast("long")


def _is_held_out() -> Column:
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1, lit(False)
    )


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training labels. A third of the ids, selected by checksum, is held out for evaluation."""
    return read_table(spark, folder, "labels").filter(~_is_held_out())


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component and edge count, using 4-word shingles and 85% similarity."""
    return similarity_classes(
        _read_documents(spark, folder), Similarity(words=4, percent=85)
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each vector whose id is divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return top_k(
        embeddings.filter(col("vec_id") % 100 == 0), embeddings, k=10, scale=1024
    )


def shared_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and dropped line counts, and the SHA-256 of its deduplicated text."""
    return dedup_lines(_read_documents(spark, folder), LINE_DEDUP_RULE).select(
        "doc_id",
        "n_lines",
        _array_size("dropped_lines").alias("n_dropped"),
        sha2("text", 256).alias("kept_sha256"),
    )


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the SHA-256 hashes of its token ids and decoded text."""
    return bpe.round_trip(
        _read_documents(spark, folder), bpe.Vocabulary.load(TOKENIZER_FILE)
    ).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        sha2(btrim(to_json("token_ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return a contamination flag and the ids of the matching benchmark items for each document."""
    item_ids = array_distinct("leaks.item_id")
    return find_leaks(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        _array_size(item_ids).alias("n_items"),
        item_ids.alias("item_ids"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, fit_labeller(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a hash for the three base secret kinds, plus all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scan_secrets(_read_documents(spark, folder)).select(
        "doc_id",
        *(
            _array_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ),
        sha2(format_spans(filter_by_kind(*BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's size, checksum and position in 16 shards whose row counts differ by at most one."""
    text_bytes = text_or_empty().cast("binary")
    entries = _read_documents(spark, folder).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(entries, 16).select(
        *entries.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document byte and span counts for repeats of 200+ bytes, and the SHA-256 of the remaining bytes."""
    return remove_repeated_substrings(
        _read_documents(spark, folder), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    docs = _read_documents(spark, folder)
    score = toxicity_score(
        col("text"), fit_toxicity(docs, training_labels(spark, folder))
    )
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )
