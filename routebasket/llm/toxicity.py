"""Score documents for toxicity using a learnt lexicon, fuzzy matching and the context of each match.

The lexicon holds the words and stems associated with toxicity across all labelled documents. ``fuzzy`` matches
them, including misspellings. The context window around each match indicates whether the term is used abusively or
only quoted, and a logistic regression converts the weighted matches into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    least,
    lit,
    log,
    pmod,
    xxhash64,
)

from routebasket.llm.arrays import (
    flatten_bytes,
    hash_ranges,
    to_list_array,
    mix64,
    lengths_to_offsets,
    slice_by_bytes,
    lower_and_strip_invisible,
)
from routebasket.llm.documents import map_texts, text_or_empty
from routebasket.llm.fuzzy import STEM_WILDCARD, WORD_PATTERN, LexiconAutomaton
from routebasket.sources.storage import materialize, working_scope

SLICE_BYTES = 2 << 20
MAX_BROADCAST_LABELS = 1_000_000

STEM_LENGTHS = (4, 5, 6, 7)
# Terms are scored by occurrence count, so cap what a single document can contribute.
MAX_TERM_COUNT_PER_DOCUMENT = 3
MIN_TOXIC_DOCUMENTS = 3
MIN_TOXIC_SHARE = 0.6
# At least half of a term's toxic documents, or this many if fewer, must not be near-duplicates of each other.
SUFFICIENT_MINHASH_BUCKETS = 8
TERM_COUNTS_SCHEMA = (
    "term string, toxic_documents long, toxic long, clean long, families long"
)

CONTEXT_CHARS = 80
CUE_WORDS = 4
BURST_WORDS = 100
# Context cues in English, German, French and Spanish: second-person words, and words for reported speech or denial.
SECOND_PERSON_WORDS = frozenset(
    "you your yourself u du dich dein deine euch tu toi vous tú eres usted".split()
)
REPORTED_SPEECH_WORDS = frozenset(
    "said says called calling wrote quote quoted word words term slur insult never "
    "sagte nannte schrieb wort begriff dit traité écrit mot terme insulte dijo llamó escribió palabra insulto".split()
)
OPEN_QUOTE = re.compile(
    r"""(?:[“„‘«]|(?<!\w)["'](?=\w|\Z))(?:[^"'“”’»\n]|['’](?=\w))*\Z"""
)
CLOSING_QUOTE = re.compile(r"""[^\n]*?["'“”’»](?!\w)""")
# The baseline log-odds that a match is abusive, and the adjustment for each cue.
PLAIN_USE = 3.0
IF_ADDRESSED = 1.5
IF_REPORTED = -4.5
IF_QUOTED = -5.0

FEATURES = (
    "constant",
    "abuse",
    "densest burst",
    "abuse per 100 words",
    "quotation",
    "misspelled abuse",
)
# The regression is regularised towards these weights, so they apply wherever the labels give no signal.
PRIOR_WEIGHTS = (-3.0, 2.0, 2.0, 1.5, 0.0, 0.0)


def _sigmoid(log_odds):
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def abuse_probability(before: str, after: str) -> float:
    """Return the probability that a term is used abusively rather than mentioned, given its lowercase context."""
    leading_words = WORD_PATTERN.findall(before)[-CUE_WORDS:]
    trailing_words = WORD_PATTERN.findall(after)[:CUE_WORDS]
    is_addressed = not SECOND_PERSON_WORDS.isdisjoint(leading_words + trailing_words)
    is_quoted = bool(CLOSING_QUOTE.match(after) and OPEN_QUOTE.search(before))
    # A quotation's reporting verb can appear anywhere in the context window.
    is_reported = not REPORTED_SPEECH_WORDS.isdisjoint(
        WORD_PATTERN.findall(f"{before} {after}") if is_quoted else leading_words
    )
    return _sigmoid(
        PLAIN_USE
        + IF_ADDRESSED * is_addressed
        + IF_REPORTED * is_reported
        + IF_QUOTED * is_quoted
    )


class ToxicityModel:
    """A toxicity lexicon and its scoring weights.

    Args:
        term_weights: lowercase terms, each mapped to a weight of at most 1. Stems end in ``*``.
        harmless: an allowlist of benign words that fuzzy-match a term. The more of them match a term, the lower
            the weight of its other misspellings.
    """

    def __init__(
        self, term_weights: Mapping[str, float], harmless: Iterable[str] = ()
    ) -> None:
        self.automaton = LexiconAutomaton(list(term_weights))
        self.strengths = list(term_weights.values())
        self.harmless = frozenset(harmless)
        matched_term_ids = self.automaton.search(" ".join(self.harmless))[2]
        self.misspelling_weights = (
            1
            / (
                1
                + np.bincount(
                    matched_term_ids[matched_term_ids >= 0], minlength=len(term_weights)
                )
            )
            ** 2
        )
        self.weights = np.array(PRIOR_WEIGHTS)

    def hits(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, list[tuple[int, float, float, bool]]]]:
        """Yield each text's word count and its matches as (word index, weight, abuse probability, is misspelled)."""
        normalized_texts = lower_and_strip_invisible(texts).to_pylist()
        starts, lengths, term_ids, edits = self.automaton.search(
            "\n".join(normalized_texts)
        )
        text_offsets = lengths_to_offsets([len(text) + 1 for text in normalized_texts])
        for text, offset, (first_word, end_word) in zip(
            normalized_texts,
            text_offsets,
            pairwise(np.searchsorted(starts, text_offsets)),
            strict=False,
        ):
            matches = []
            for word_idx in first_word + np.flatnonzero(
                term_ids[first_word:end_word] >= 0
            ):
                start = starts[word_idx] - offset
                stop = starts[word_idx] - offset + lengths[word_idx]
                term_id = term_ids[word_idx]
                if text[start:stop] not in self.harmless:
                    weight = self.strengths[term_id] * (
                        self.misspelling_weights[term_id] if edits[word_idx] else 1
                    )
                    abuse_prob = abuse_probability(
                        text[max(start - CONTEXT_CHARS, 0) : start],
                        text[stop : stop + CONTEXT_CHARS],
                    )
                    matches.append(
                        (word_idx - first_word, weight, abuse_prob, edits[word_idx] > 0)
                    )
            yield end_word - first_word, matches

    def features(self, texts: pa.Array) -> np.ndarray:
        raw_features = np.zeros((len(texts), len(FEATURES) - 1))
        for row, (word_count, matches) in enumerate(self.hits(texts)):
            if matches:
                position, weight, abuse_prob, is_misspelled = np.array(matches).T
                running_total = np.append(0, np.cumsum(weight * abuse_prob))
                max_burst = (
                    running_total[np.searchsorted(position, position + BURST_WORDS)]
                    - running_total[:-1]
                ).max()
                total = running_total[-1]
                raw_features[row] = (
                    total,
                    max_burst,
                    100 * total / word_count,
                    weight @ (1 - abuse_prob),
                    weight @ (abuse_prob * is_misspelled),
                )
        return np.column_stack([np.ones(len(texts)), np.log1p(raw_features)])

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(_sigmoid(self.features(texts) @ self.weights))

    def calibrate(
        self, features: np.ndarray, labels: np.ndarray, steps: int = 300
    ) -> None:
        """Fit the weights by gradient descent, preconditioned with an upper bound on the Hessian to avoid overshooting."""
        identity = np.eye(len(FEATURES))
        preconditioner = np.linalg.inv(features.T @ features / 4 + identity)
        for _ in range(steps):
            gradient = (
                features.T @ (_sigmoid(features @ self.weights) - labels)
                + self.weights
                - PRIOR_WEIGHTS
            )
            self.weights = self.weights - preconditioner @ gradient


def _minhash_bucket_bits(
    words: pa.DictionaryArray, doc_indices: np.ndarray, num_docs: int
) -> np.ndarray:
    """Set one of 64 bits per document from the MinHash of its four-word shingles. Near-duplicates usually share a bit."""
    data, offsets = flatten_bytes(words.dictionary)
    word_hashes = hash_ranges(data, offsets[:-1], np.diff(offsets))[
        words.indices.to_numpy()
    ]
    bigram_hashes = mix64(word_hashes[:-1]) + word_hashes[1:]
    shingles = mix64(mix64(bigram_hashes[:-2]) + bigram_hashes[2:])
    in_same_doc = doc_indices[:-3] == doc_indices[3:]
    minhashes = np.full(num_docs, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(minhashes, doc_indices[3:][in_same_doc], shingles[in_same_doc])
    in_short_doc = np.bincount(doc_indices, minlength=num_docs)[doc_indices] < 4
    np.add.at(minhashes, doc_indices[in_short_doc], word_hashes[in_short_doc])
    return 1 << (minhashes % 64).astype(np.int64)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], 2 * SLICE_BYTES)
    ):
        texts = lower_and_strip_invisible(docs["text"]).to_pylist()
        word_lists = pa.array(
            map(WORD_PATTERN.findall, texts),
            size=len(texts),
            type=pa.list_(pa.string()),
        )
        words = word_lists.flatten().dictionary_encode()
        doc_indices = pc.list_parent_indices(word_lists).to_numpy()
        doc_bucket_bits = _minhash_bucket_bits(words, doc_indices, len(docs))
        word_forms, lengths = [words.dictionary], pc.utf8_length(words.dictionary)
        for length in STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words.dictionary, 0, length), STEM_WILDCARD, ""
            )
            word_forms.append(
                pc.if_else(pc.greater_equal(lengths, length), stems, None)
            )
        for terms in (form.dictionary_encode() for form in word_forms):
            term_ids = (
                terms.indices.fill_null(-1)
                .to_numpy()[words.indices.to_numpy()]
                .astype(np.int64)
            )
            term_doc_keys, counts = np.unique(
                (term_ids << 32 | doc_indices)[term_ids >= 0], return_counts=True
            )
            counts = np.minimum(counts, MAX_TERM_COUNT_PER_DOCUMENT)
            is_toxic = docs["toxic"].to_numpy()[term_doc_keys & 0xFFFFFFFF]
            metrics = {
                "toxic_documents": is_toxic,
                "toxic": counts * is_toxic,
                "clean": counts * (1 - is_toxic),
            }
            sums = {
                name: np.bincount(term_doc_keys >> 32, values).astype(np.int64)
                for name, values in metrics.items()
            }
            term_bucket_bits = np.zeros(len(terms.dictionary), np.int64)
            np.bitwise_or.at(
                term_bucket_bits,
                term_doc_keys >> 32,
                doc_bucket_bits[term_doc_keys & 0xFFFFFFFF] * is_toxic,
            )
            yield pa.record_batch(
                {"term": terms.dictionary, **sums, "families": term_bucket_bits}
            )


def _build_lexicon(
    counts_df: DataFrame, min_documents: float, max_terms: int
) -> dict[str, float]:
    """Select terms that occur mostly in toxic documents, using a likelihood-ratio test corrected for multiple testing."""
    num_terms, total_toxic, total_clean = counts_df.agg(
        count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not total_toxic or not total_clean:
        return {}
    toxic = col("toxic")
    clean = col("clean")
    base_rate = total_toxic / (total_toxic + total_clean)
    toxic_share = toxic / (toxic + clean)
    log_likelihood_ratio = toxic * log(toxic_share / base_rate) + coalesce(
        clean * log((1 - toxic_share) / (1 - base_rate)), lit(0.0)
    )
    has_diverse_docs = bit_count("families") >= least(
        col("toxic_documents") / 2, lit(SUFFICIENT_MINHASH_BUCKETS)
    )
    candidates_df = counts_df.filter(
        has_diverse_docs
        & (col("toxic_documents") >= max(MIN_TOXIC_DOCUMENTS, min_documents))
    ).filter(
        (toxic_share >= max(MIN_TOXIC_SHARE, (1 + base_rate) / 2))
        & (log_likelihood_ratio > math.log(num_terms))
    )
    top_terms_df = candidates_df.orderBy(log_likelihood_ratio.desc(), "term").limit(
        max_terms
    )
    return dict(top_terms_df.select("term", toxic / (toxic + clean + 1)).collect())


def _find_benign_near_matches(
    counts_df: DataFrame, terms: list[str], limit: int
) -> list[str]:
    automaton = LexiconAutomaton(terms)

    def is_near_match(words: pa.Array) -> pa.Array:
        starts, _, _, edits = automaton.search(" ".join(words.to_pylist()))
        return pa.array(
            np.isin(
                lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)[:-1],
                starts[edits > 0],
            )
        )

    benign_df = counts_df.filter(
        (col("clean") >= col("toxic")) & ~col("term").endswith(STEM_WILDCARD)
    )
    near_matches_df = benign_df.filter(
        map_texts(col("term"), is_near_match, "boolean", SLICE_BYTES)
    )
    return [
        row.term
        for row in near_matches_df.orderBy(desc("clean"), "term")
        .limit(limit)
        .select("term")
        .collect()
    ]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    seed_terms: Iterable[str] = (),
    min_support: float = 0.003,
    max_terms: int = 2000,
    max_harmless: int = 100_000,
    sample_rows: int = 20_000,
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Terms are counted over all labelled documents after deduplication. A learnt term must occur in at least a
    ``min_support`` fraction of the toxic documents, and not mainly in near-duplicates of one text. The model
    contains the ``seed_terms``, up to ``max_terms`` learnt terms and up to ``max_harmless`` benign near matches.
    Only its six regression weights are fitted on a sample, of at most ``sample_rows`` documents.

    Null ids and null labels are ignored, and an id with conflicting labels is treated as toxic. With no labels,
    the model falls back to the seed terms and the prior weights.
    """
    valid_labels_df = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    with working_scope():
        doc_labels_df = materialize(
            valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        )
        doc_labels_df = (
            broadcast(doc_labels_df)
            if doc_labels_df.count() <= MAX_BROADCAST_LABELS
            else doc_labels_df
        )
        labelled_df = docs.select("doc_id", text_or_empty().alias("text")).join(
            doc_labels_df, "doc_id"
        )
        examples_df = materialize(
            labelled_df.select("text", "toxic").distinct(),
            options={"compression": "zstd"},
        )
        partial_counts_df = examples_df.mapInArrow(_count_terms, TERM_COUNTS_SCHEMA)
        sum_exprs = (
            F.sum(name).alias(name) for name in ("toxic_documents", "toxic", "clean")
        )
        counts_df = materialize(
            partial_counts_df.groupBy("term").agg(
                *sum_exprs, bit_or("families").alias("families")
            )
        )
        min_documents = min_support * examples_df.filter(col("toxic") == 1).count()
        term_weights = _build_lexicon(counts_df, min_documents, max_terms) | {
            term.lower(): 1.0 for term in seed_terms
        }
        model = ToxicityModel(
            term_weights,
            _find_benign_near_matches(counts_df, list(term_weights), max_harmless),
        )

        def extract_features(texts: pa.Array) -> pa.Array:
            return to_list_array(
                model.features(texts).ravel(), np.arange(len(texts) + 1) * len(FEATURES)
            )

        # Downsample by hash first to skip feature extraction for most rows; the limit then caps the sample size.
        sample_hash = xxhash64("text", "toxic").alias("draw")
        sample_modulus = max(examples_df.count() // sample_rows, 1)
        features = map_texts(
            col("text"), extract_features, "array<double>", SLICE_BYTES
        ).alias("features")
        downsampled_df = examples_df.filter(
            pmod(sample_hash, lit(sample_modulus)) == 0
        ).select(sample_hash, features, "toxic")
        sample = (
            materialize(downsampled_df).orderBy("draw").limit(sample_rows).toArrow()
        )
    feature_matrix = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    model.calibrate(feature_matrix, sample["toxic"].to_numpy())
    return model


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic, computed from the full text alone.

    A null or empty text gets the same score as any text with no matches. Rows are scored independently, without
    a shuffle, so ids, duplicates and other columns do not affect the result.
    """
    return map_texts(text, model.scores, "double", SLICE_BYTES)


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep the rows whose ``text`` scores below the threshold, preserving all columns."""
    return docs.filter(toxicity_score(col("text"), model) < threshold)
