import json
import os
import random
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from routebasket.llm.bpe import Vocabulary, WordTrie, decode, encode, round_trip
from routebasket.llm.queries import TOKENIZER_FILE
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    sorted_rows,
    random_text,
)

TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0　'sa1é😀<\0",
    "  ",
    "'ll",
    "ing",
    "the",
    "<|endoftext|>",
    "<|",
    "....",
    "00",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def expected_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [t or "" for t in texts], add_special_tokens=False
        )
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        max_size=5,
    )
)
def test_encode_matches_reference_and_round_trips(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected_ids(library, texts)
    assert vocabulary.decode(ids).to_pylist() == texts


def test_encode_matches_reference_for_concatenated_tokens_and_unicode(
    vocabulary, library
):
    rng = random.Random(0)
    texts = [
        library.decode(rng.choices(range(50_256), k=3)).replace(" ", "")
        for _ in range(5000)
    ]
    texts += [
        f"a{chr(code_point)}'s"
        for code_point in range(0, sys.maxunicode // 4, 3)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected_ids(
        library, texts
    )


def test_decode_matches_reference_for_arbitrary_ids(vocabulary, library):
    rng = random.Random(1)
    id_lists = [rng.choices([*range(400), 50_256, 60_000], k=6) for _ in range(2000)]
    assert vocabulary.decode(pa.array(id_lists)).to_pylist() == library.decode_batch(
        id_lists, skip_special_tokens=False
    )
    assert vocabulary.decode(pa.array([None, [], [None, -1, 64]])).to_pylist() == [
        "",
        "",
        "a",
    ]


def test_trie_stores_shared_prefixes_once():
    trie = WordTrie(pa.array([b"then", b"a", b"the", b"there", b"to"]))
    assert list(trie.branches()) == [
        (b"a", 0),
        (b"the", 0),
        (b"then", 3),
        (b"there", 3),
        (b"to", 1),
    ]


def test_rejects_unsupported_tokenizer(library):
    with pytest.raises(ValueError, match="only plain byte-level BPE"):
        Vocabulary(json.loads(library.to_str()) | {"normalizer": {"type": "Lowercase"}})


def test_round_trip_handles_edge_case_rows(spark, vocabulary, library):
    rows = [(1, None), (2, ""), (None, "a  <|endoftext|> b"), (3, "x"), (3, "x")]
    rows += [(4, random_text(4, 100_000) + "ab" * 20_000)]
    ids = expected_ids(library, [text for _, text in rows])
    expected = sorted_rows(
        (*row, *CONFLICTING_COLUMNS, token_ids, row[1] or "")
        for row, token_ids in zip(rows, ids, strict=True)
    )
    assert (
        sorted_rows(round_trip(make_documents_df(spark, rows), vocabulary).collect())
        == expected
    )
    assert (
        sorted_rows(
            decode(
                encode(make_documents_df(spark, rows), vocabulary), vocabulary
            ).collect()
        )
        == expected
    )
    assert round_trip(make_documents_df(spark, []), vocabulary).collect() == []
