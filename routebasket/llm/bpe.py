"""Byte-level BPE tokenizer that encodes each distinct prefix once.

Dropping the last token of a BPE encoding gives the encoding of the remaining bytes (Berglund and van der Merwe,
2023). The only state needed for a prefix is therefore its last token: the unique vocabulary token that is a suffix
of the prefix and is compatible with the preceding token. Each task builds a trie of its distinct words, propagates
these states depth-first, and backtracks from each word's node to recover its tokens.
"""

from __future__ import annotations

import json
import math
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from routebasket.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
)
from routebasket.llm.documents import map_texts, unique_column_name

SLICE_BYTES = 2 << 20
MAX_CACHED_PAIRS = 500_000

# Pre-tokenization pattern that byte-level tokenizers use to split text into words before merging.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Possible UTF-8 lead bytes of a whitespace character.
WHITESPACE_LEAD_BYTES = b" \t\n\v\f\r\xc2\xe1\xe2\xe3"


def _build_byte_decoder() -> dict[int, int]:
    """Map code points from 256 up to the bytes they escape in tokenizer files. Printable bytes are stored as is."""
    escaped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return {256 + index: byte for index, byte in enumerate(escaped_bytes)}


def _build_pretokenizer(text: str) -> Callable[[str], list[str]]:
    """Return a function that splits chunks of ``text`` into words using ``WORD_PATTERN``."""
    if all(unicodedata.category(character) != "Cn" for character in set(text)):
        return regex.compile(WORD_PATTERN).findall
    # Regex engines disagree on recently added Unicode characters, so fall back to the ``tokenizers`` engine.
    reference_splitter = Split(Regex(WORD_PATTERN), "isolated")
    return lambda chunk: [
        word for word, _ in reference_splitter.pre_tokenize_str(chunk)
    ]


class WordTrie:
    """A trie of distinct words, stored in depth-first order.

    Words are sorted by their bytes, and ``forks`` holds the length of each word's longest common prefix with the
    previous word. The bytes after that prefix are the word's new nodes.
    """

    def __init__(self, words: pa.Array) -> None:
        self.order = pc.sort_indices(words).to_numpy()
        self.words = words.take(self.order)
        data, offsets = flatten_bytes(self.words)
        lengths = np.diff(offsets)
        self.forks = np.zeros(len(words), np.int64)
        active_idx, depth = np.arange(1, len(words)), 0
        while len(active_idx := active_idx[lengths[active_idx - 1] > depth]):
            active_idx = active_idx[
                data[offsets[active_idx] + depth]
                == data[offsets[active_idx - 1] + depth]
            ]
            depth += 1
            self.forks[active_idx] = depth

    def branches(self) -> Iterator[tuple[bytes, int]]:
        return zip(self.words.to_pylist(), self.forks.tolist(), strict=True)


class Vocabulary:
    """A byte-level BPE vocabulary, loaded from the JSON format of the ``tokenizers`` library."""

    def __init__(self, config: dict) -> None:
        self._check(config)
        ids = config["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        self.specials = {
            added_token["content"]: added_token["id"]
            for added_token in config["added_tokens"]
        }
        token_bytes = {
            token: symbols.translate(byte_decoder).encode("latin-1")
            for symbols, token in ids.items()
        }
        token_bytes |= {
            token: content.encode() for content, token in self.specials.items()
        }
        self.size = max(token_bytes) + 1
        self.spellings = pa.array(
            [token_bytes.get(token, b"") for token in range(self.size + 1)], pa.binary()
        )
        self.lengths = pc.binary_length(self.spellings).to_pylist()

        # Record each token's merge rank and the pair it is merged from. Single-byte tokens have rank -1.
        self.made_at, self.halves, self.ranks = [-1] * self.size, [None] * self.size, {}
        reachable = {token for symbols, token in ids.items() if len(symbols) == 1}
        for rank, merge in enumerate(config["model"]["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token = ids[first], ids[second], ids[first + second]
            if self.halves[token] or any(
                self.lengths[part] > 1 and not self.halves[part]
                for part in (left, right)
            ):
                raise ValueError(
                    "each token must be made by one merge, after the merges that make its halves"
                )
            if (
                left in reachable
                and right in reachable
                and self.stay_apart(left, right)
            ):
                reachable.add(token)
            (
                self.made_at[token],
                self.halves[token],
                self.ranks[left * self.size + right],
            ) = (rank, (left, right), rank)

        # Map each token prefix to the tokens that are suffixes of it, longest first.
        tokens = {token_bytes[token]: (token,) for token in reachable}
        self.endings = {b"": ()}
        for prefix in sorted(
            {word[: end + 1] for word in tokens for end in range(len(word))}, key=len
        ):
            longest_suffix = next(
                prefix[i:]
                for i in range(1, len(prefix) + 1)
                if prefix[i:] in self.endings
            )
            self.endings[prefix] = tokens.get(prefix, ()) + self.endings[longest_suffix]
        self._verdicts: dict[int, bool] = {}

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> Vocabulary:
        """Load a tokenizer file on the driver. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
        with open(
            os.path.join(directory or os.environ.get("TOKENIZER_DIR", ""), filename),
            encoding="utf-8",
        ) as file:
            return cls(json.load(file))

    @staticmethod
    def _check(config: dict) -> None:
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model.get("type", "BPE"), pre_tokenizer.get("type"))
            != ("BPE", "ByteLevel")
            or config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(model.get(option) for option in unsupported_options)
            or any(
                " " in token["content"]
                or token["lstrip"]
                or token["rstrip"]
                or token["single_word"]
                for token in added_tokens
            )
            or sum(len(symbols) == 1 for symbols in model["vocab"]) != 256
        ):
            raise ValueError("only plain byte-level BPE is supported")

    def stay_apart(self, left: int, right: int) -> bool:
        """Check whether two tokens are compatible, meaning BPE encodes their concatenated bytes as the same pair.

        Undoes their merges in reverse rank order, checking that no merge across the boundary would have taken priority.
        """
        rank_limit = math.inf
        while self.ranks.get(left * self.size + right, math.inf) >= rank_limit:
            if self.made_at[left] > self.made_at[right]:
                rank_limit = self.made_at[left]
                left = self.halves[left][1]
            elif self.made_at[right] >= 0:
                # On equal rank the leftmost merge is applied first, which here is the one across the boundary.
                rank_limit = self.made_at[right] + 1
                right = self.halves[right][0]
            else:
                return True
        return False

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of each word. The words must be distinct."""
        trie = WordTrie(words)
        suffix_tokens = self.endings
        lengths = self.lengths
        size = self.size
        pair_cache = self._verdicts
        special_ids = {
            content.encode(): token for content, token in self.specials.items()
        }
        # State at each depth of the current path: the last token and the start of the longest possible token.
        max_depth = pc.max(pc.binary_length(words)).as_py() or 0
        last_tokens = [0] * (max_depth + 1)
        match_starts = [0] * (max_depth + 1)
        reversed_ids = array("i")
        offsets = array("q", [0])
        for word, common_prefix_len in trie.branches():
            start = match_starts[common_prefix_len]
            for depth in range(common_prefix_len + 1, len(word) + 1):
                while (candidates := suffix_tokens.get(word[start:depth])) is None:
                    start += 1
                for token in candidates:
                    if not (token_start := depth - lengths[token]):
                        break
                    if (
                        is_compatible := pair_cache.get(
                            pair_key := last_tokens[token_start] * size + token
                        )
                    ) is None:
                        if len(pair_cache) > MAX_CACHED_PAIRS:
                            pair_cache.clear()
                        is_compatible = pair_cache[pair_key] = self.stay_apart(
                            last_tokens[token_start], token
                        )
                    if is_compatible:
                        break
                last_tokens[depth], match_starts[depth] = token, start
            if word in special_ids:
                reversed_ids.append(special_ids[word])
            else:
                depth = len(word)
                while depth:
                    reversed_ids.append(token := last_tokens[depth])
                    depth -= lengths[token]
            offsets.append(len(reversed_ids))
        # Reversing the buffer restores the token order within each word but reverses the order of the words.
        encoded = to_list_array(
            np.array(reversed_ids, np.int32)[::-1],
            len(reversed_ids) - np.array(offsets)[::-1],
        )
        return encoded.take(np.argsort(trie.order[::-1]))

    def _split(self, chunks: list[str]) -> pa.Array:
        """Pre-tokenize each chunk into words. Special tokens are extracted first and treated as separate words."""
        joined_text = " ".join(chunks)
        pretokenize = _build_pretokenizer(joined_text)
        special_re = regex.compile(
            r"(\L<contents>)" if self.specials else r"(?!)\L<contents>",
            contents=[*self.specials],
        )

        def pretokenize_with_specials(chunk: str) -> list[str]:
            parts = special_re.split(chunk)
            return [
                word
                for part in parts
                for word in ([part] if part in self.specials else pretokenize(part))
            ]

        split_fn = (
            pretokenize_with_specials if special_re.search(joined_text) else pretokenize
        )
        return pa.array(map(split_fn, chunks), pa.list_(pa.string()), size=len(chunks))

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        # A space always starts a word if the next byte cannot begin whitespace or a special token. Split there
        # first and deduplicate, so that the regex only runs on distinct chunks.
        is_word_byte = np.ones(256, bool)
        is_word_byte[
            [
                *WHITESPACE_LEAD_BYTES,
                *(content.encode()[0] for content in self.specials),
            ]
        ] = False
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == 32) & is_word_byte[data[1:]]
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        chunk_words = self._split(
            [chunk.decode(errors="replace") for chunk in chunks.dictionary.to_pylist()]
        )
        words = chunk_words.flatten().cast(pa.binary()).dictionary_encode()
        chunk_tokens = _concat_lists(
            self.encode_words(words.dictionary).take(words.indices),
            chunk_words.offsets.to_numpy(),
        )
        return _concat_lists(
            chunk_tokens.take(chunks.indices), np.searchsorted(chunk_offsets, offsets)
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        ids = pc.list_flatten(token_ids).fill_null(-1).to_numpy()
        data, offsets = flatten_bytes(
            self.spellings.take(
                np.where((ids >= 0) & (ids < self.size), ids, self.size)
            )
        )
        texts = to_binary_array(
            data,
            offsets[
                lengths_to_offsets(
                    pc.list_value_length(token_ids).fill_null(0).to_numpy()
                )
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def _concat_lists(lists: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate the lists between each pair of consecutive group offsets."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[group_offsets])


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without inserting tokens, truncating or padding.

    Special token strings in the text are encoded as those tokens. Null and empty texts produce no tokens. Rows are
    encoded independently and without a shuffle, so document IDs and duplicates do not affect the result. An existing
    ``token_ids`` column is replaced; all other columns pass through.
    """
    return docs.withColumn(
        "token_ids",
        map_texts(col("text"), vocabulary.encode, "array<int>", SLICE_BYTES),
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a new or replaced ``decoded`` column.

    A null list decodes to an empty string, null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return vocabulary.decode(token_ids)

    return encoded_df.withColumn(
        "decoded", arrow_udf(decode_batch, "string")("token_ids")
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply the equivalent of ``encode`` followed by ``decode`` in a single Python UDF."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = vocabulary.encode(texts)
        return pa.StructArray.from_arrays(
            [token_ids, vocabulary.decode(token_ids)], ["token_ids", "decoded"]
        )

    temp_col = unique_column_name(docs, "both_ways")
    result = map_texts(
        col("text"),
        encode_and_decode,
        "token_ids array<int>, decoded string",
        SLICE_BYTES,
    )
    fields = {name: col(temp_col)[name] for name in ("token_ids", "decoded")}
    return docs.withColumn(temp_col, result).withColumns(fields).drop(temp_col)
