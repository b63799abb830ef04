"""Extract the main text of web pages with a recurrent block labeller (based on BoilerNet: Leonhardt et al., 2020).

Each page is represented as a sequence of leaf blocks. A block's features are its tag path, its hashed words and a
few layout statistics. A bidirectional LSTM runs over the whole page and labels each block as main text or boilerplate.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, xxhash64

from routebasket.llm import arrays
from routebasket.llm.documents import map_texts
from routebasket.llm.layouts import SyntheticPageGenerator
from routebasket.llm.lstm import BiLstm, Sequences
from routebasket.llm.markup import Block, Element, extract_leaf_blocks

SLICE_BYTES = 1 << 20
WORD_BUCKETS = 128
NUM_LAYOUT_FEATURES = 16
# Class names are compared by prefix, so that "comment" also matches "comments" and "commentlist".
NAME_PREFIX_LENGTH = 6
PAGES_PER_STEP = 24


class _PathHashes(dict):
    """Cache that maps each element to the hashed tags and names on its path from the root."""

    def __missing__(self, element: Element) -> frozenset[int]:
        features = [
            f"<{element.tag}",
            *(name[:NAME_PREFIX_LENGTH] for name in element.names),
        ]
        ancestor_hashes = self[element.parent] if element.parent else frozenset()
        self[element] = ancestor_hashes.union(_hash_feature(name) for name in features)
        return self[element]


def _hash_feature(name: str) -> int:
    return crc32(name.encode())


def _is_within(element: Element, ancestor: Element) -> bool:
    while element.depth > ancestor.depth:
        element = element.parent
    return element is ancestor


def _layout_features(blocks: list[Block]) -> Iterator[tuple[float, ...]]:
    """Yield features for each block's length, link density, DOM position and surrounding text."""
    sibling_chars = Counter()
    plain_chars = Counter()
    link_chars = Counter()
    block_counts = Counter()
    for block in blocks:
        node = block.element.block
        link_length = len(block.text) * block.link_share
        sibling_chars[node.parent] += len(block.text) - link_length
        plain_chars[node.container] += len(block.text) - link_length
        link_chars[node.container] += link_length
        block_counts[node.container] += 1
    total_chars = sibling_chars.total() + 1
    max_sibling_chars = max(sibling_chars.values(), default=0) + 1
    largest_container = max(plain_chars, key=plain_chars.get, default=None)
    h1_container = None
    prev_node = None
    for position, block in enumerate(blocks):
        node = ancestor = block.element.block
        other = prev_node or node
        container = node.container
        while ancestor is not other:
            ancestor, other = (
                (ancestor.parent, other)
                if ancestor.depth >= other.depth
                else (ancestor, other.parent)
            )
        h1_container = container if node.tag == "h1" else h1_container
        yield (
            1.0,
            math.log(len(block.text)) / 2 - 2,
            2 * block.link_share,
            position / len(blocks),
            position + 1 == len(blocks),
            sibling_chars[node.parent] / total_chars,
            sibling_chars[node.parent] / max_sibling_chars,
            plain_chars[container] / total_chars,
            plain_chars[container] / (plain_chars[largest_container] + 1),
            link_chars[container] / (link_chars[container] + plain_chars[container]),
            min(block_counts[container], 8) / 4 - 1,
            math.log1p((prev_node or node).depth - ancestor.depth),
            math.log1p(node.depth - ancestor.depth),
            bool(prev_node) and prev_node.container is container,
            bool(h1_container) and _is_within(node, h1_container),
            _is_within(node, largest_container),
        )
        prev_node = node


def featurize_pages(pages: Sequence[list[Block]]) -> Sequences:
    """Build the labeller's input features for a batch of pages."""
    blocks = [block for page in pages for block in page]
    path_hashes = _PathHashes()
    symbols = [
        (*path_hashes[block.element], _hash_feature(f"in {block.element.block.tag}"))
        for block in blocks
    ]
    data, offsets = arrays.flatten_bytes(
        pc.ascii_lower(pa.array([f"{block.text} " for block in blocks], pa.string()))
    )
    starts, lengths = arrays.find_true_runs(data != 32)
    buckets = (arrays.hash_ranges(data, starts, lengths) % WORD_BUCKETS).astype(
        np.int64
    )
    counts = np.diff(np.searchsorted(starts, offsets))
    bins = np.repeat(np.arange(len(blocks)) * WORD_BUCKETS, counts) + buckets
    freqs = np.bincount(bins, minlength=len(blocks) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    ) / (counts[:, None] + 4)
    layout = np.array(
        [row for page in pages for row in _layout_features(page)]
    ).reshape(-1, NUM_LAYOUT_FEATURES)
    return Sequences(
        lengths=np.array([len(page) for page in pages], np.int64),
        dense=np.hstack([layout, freqs], dtype=np.float32),
        symbols=np.array(
            [symbol for block_symbols in symbols for symbol in block_symbols], np.int64
        ),
        symbol_counts=np.array(
            [len(block_symbols) for block_symbols in symbols], np.int64
        ),
    )


def _labels_from_main_text(blocks: list[Block], main_text: str) -> np.ndarray:
    lines = set(main_text.split("\n"))
    return np.array([block.text in lines for block in blocks], float)


def _weak_labels(blocks: list[Block]) -> np.ndarray:
    """Derive weak labels for an unlabelled page from its markup, using NaN for ambiguous blocks."""
    char_counts = Counter()
    labels = np.full(len(blocks), np.nan)
    for block in blocks:
        char_counts[block.element.container] += len(block.text)
    for position, block in enumerate(blocks):
        path, container = [block.element], block.element.container
        while path[-1].parent:
            path.append(path[-1].parent)
        if any(element.tag in ("nav", "aside", "footer") for element in path):
            labels[position] = 0
        elif (
            container.tag == "article"
            and 2 * char_counts[container] > char_counts.total()
            and block.link_share < 0.5
        ):
            labels[position] = (
                np.nan
                if any(element.names or element.tag == "section" for element in path)
                else 1
            )
    return labels


class BlockLabeller:
    """Main text classifier trained on one (blocks, labels) pair per page."""

    def __init__(
        self, examples: Sequence[tuple[list[Block], np.ndarray]], steps: int, seed: int
    ) -> None:
        # Bucket pages by length, since the longest page in a batch determines the step time.
        sorted_examples = sorted(
            (example for example in examples if example[0]),
            key=lambda example: len(example[0]),
        )
        featurized = [
            (featurize_pages([blocks]), labels) for blocks, labels in sorted_examples
        ]
        buckets = np.array_split(np.arange(len(featurized)), min(4, len(featurized)))
        rng = np.random.default_rng(seed)

        def sample_batch(step: int) -> tuple[Sequences, np.ndarray]:
            batch = [
                featurized[page_idx]
                for page_idx in rng.choice(buckets[step % len(buckets)], PAGES_PER_STEP)
            ]
            return Sequences.join([page for page, _ in batch]), np.concatenate(
                [labels for _, labels in batch]
            )

        symbols = np.concatenate([np.unique(page.symbols) for page, _ in featurized])
        self.network = BiLstm(symbols, NUM_LAYOUT_FEATURES + WORD_BUCKETS, seed=seed)
        self.network.train(map(sample_batch, range(steps)), steps)

    def main_texts(self, html: pa.Array) -> pa.Array:
        pages = [extract_leaf_blocks(page) for page in html.to_pylist()]
        is_main = iter(
            self.network.logits(featurize_pages(pages)) > 0 if any(pages) else ()
        )
        return pa.array(
            [
                "\n".join([block.text for block in page if next(is_main)])
                for page in pages
            ],
            pa.string(),
        )


def fit_labeller(
    pages: DataFrame,
    labelled: DataFrame | None = None,
    *,
    sample_pages: int = 300,
    sample_page_chars: int = 100_000,
    composed_pages: int = 2500,
    steps: int = 600,
    seed: int = 42,
) -> BlockLabeller:
    """Train a block labeller without requiring manual labels.

    The training set combines a weakly labelled sample of ``pages`` (``html``), ``composed_pages`` synthetic pages
    that ``layouts`` generates from that sample's words, and an optional sample of ``labelled`` pages (``html``,
    ``text``). Each sample has at most ``sample_pages`` pages of up to ``sample_page_chars`` characters. Training is
    deterministic and independent of row order.
    """

    def collect_sample(df: DataFrame, *columns: str) -> list:
        eligible = (
            df.select(*columns).dropna().filter(length("html") <= sample_page_chars)
        )
        # Compute the hash cutoff first, so that tasks do not each send their own top-N full pages.
        html_hash = xxhash64("html")
        cutoff = (
            eligible.select(html_hash.alias("draw"))
            .orderBy("draw")
            .limit(sample_pages)
            .agg(F.max("draw"))
            .first()[0]
        )
        return (
            eligible.filter(html_hash <= cutoff)
            .orderBy(html_hash, *columns)
            .limit(sample_pages)
            .collect()
        )

    sampled = [extract_leaf_blocks(html) for (html,) in collect_sample(pages, "html")]
    generator = SyntheticPageGenerator(
        [word for page in sampled for block in page for word in block.text.split()],
        seed,
    )
    ground_truth = [generator.page() for _ in range(composed_pages)] + (
        collect_sample(labelled, "html", "text") if labelled else []
    )
    examples = [(blocks, _weak_labels(blocks)) for blocks in sampled]
    examples += [
        (blocks := extract_leaf_blocks(html), _labels_from_main_text(blocks, text))
        for html, text in ground_truth
    ]
    return BlockLabeller(examples, steps, seed)


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add a ``text`` column with the main text blocks of ``html``, in page order and joined by ``\\n``.

    Pages are never truncated. A page that is null, empty or has no main text produces an empty string. Rows are
    processed independently, without a shuffle, so IDs and duplicates do not affect the result. Other columns pass
    through, but an existing ``text`` column is overwritten.
    """
    return pages.withColumn(
        "text", map_texts(col("html"), labeller.main_texts, "string", SLICE_BYTES)
    )
