import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routebasket.llm import cgk
from routebasket.llm.decontamination import (
    ItemIndex,
    LeakRule,
    find_leaks,
    remove_contaminated,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_df,
    sorted_rows,
    random_text,
    perturb_text,
)

BENCHMARK_ITEMS = [
    (i, random_text(("item", i), 25 + i).replace("é", "e").replace("ö", "o"))
    for i in range(30)
]


def make_benchmark_df(spark, items):
    return make_df(spark, items, item_id=pa.int64(), text=pa.string())


def min_edit_distance(pattern: bytes, text: bytes) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_byte in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_byte in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_byte != text_byte),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@settings(max_examples=400, deadline=None)
@given(
    st.text("abc", min_size=1, max_size=80),
    st.text("abc", max_size=90),
    st.integers(0, 30),
)
def test_bounded_edit_distance_matches_reference(pattern, text, max_distance):
    distance = min_edit_distance(pattern.encode(), text.encode())
    assert cgk.bounded_edit_distance(pattern.encode(), text.encode(), max_distance) == (
        distance if distance <= max_distance else None
    )


def test_sampled_walk_keys_match_scalar_reference():
    walk, (data, _) = cgk.SampledWalk(
        32, np.random.default_rng(0)
    ), cgk.normalize_texts(pa.array([random_text(0, 300)]))
    starts = cgk.find_word_starts(data)[:-20]
    for start, key in zip(
        starts, walk.keys(cgk.gather_window_bytes(data, starts)), strict=True
    ):
        pos, expected_key = start, 0
        for weights, advances in zip(walk.weights, walk.moves_on, strict=True):
            if pos < start + walk.reach:
                pos, expected_key = (
                    pos + advances[data[pos]],
                    expected_key + weights[data[pos]],
                )
        assert key == expected_key


def test_index_reaches_target_recall_on_held_out_copies():
    rng, copies = random.Random(0), []
    for i in range(600):
        chars = list(BENCHMARK_ITEMS[i % 30][1])
        for pos in rng.sample(range(len(chars)), len(chars) * 9 // 100):
            chars[pos] = rng.choice(["", "x", "x" + chars[pos]])
        copies.append(f"{random_text(i, 10)} {''.join(chars)} {random_text(-i, 10)}")
    items = pa.table(list(zip(*BENCHMARK_ITEMS, strict=True)), ["item_id", "text"])
    low_recall_index = ItemIndex(items, LeakRule(recall=0.5))
    index = ItemIndex(items, LeakRule())
    leaks = index.leaks(pa.array(copies))
    assert len(low_recall_index.tables) < len(index.tables) and index.recall >= 0.95
    assert len(leaks) >= 0.95 * len(copies) and all(
        item == row % 30 for row, item in leaks
    )


@pytest.mark.parametrize(
    ("plain", "typeset"),
    [(" ", "\xa0"), (" ", " — "), (" ", "”\u2009“"), ("a", "a\xad")],
)
def test_detects_copies_with_unicode_whitespace_and_punctuation(plain, typeset):
    index = ItemIndex(
        pa.table(list(zip(*BENCHMARK_ITEMS, strict=True)), ["item_id", "text"]),
        LeakRule(),
    )
    copies = [
        f"{random_text(item_id, 10)} {text.replace(plain, typeset)}"
        for item_id, text in BENCHMARK_ITEMS
    ]
    assert index.leaks(pa.array(copies)) == {
        (item_id, item_id): (True, 0) for item_id, _ in BENCHMARK_ITEMS
    }


@pytest.mark.parametrize("rule", [LeakRule(), LeakRule(block_bytes=4000)])
def test_detects_copies_and_long_excerpts_but_not_incidental_overlaps(spark, rule):
    words = BENCHMARK_ITEMS[20][1].split()
    passages = [
        *[
            BENCHMARK_ITEMS[0][1],
            BENCHMARK_ITEMS[1][1].upper().replace(" ", "!!\n"),
            perturb_text(BENCHMARK_ITEMS[25][1], 2, 0),
        ],
        *[
            " ".join(words[10:28]),
            " ".join(words[10:17]),
            " ".join(reversed(words)),
            f"{BENCHMARK_ITEMS[3][1]} {BENCHMARK_ITEMS[2][1]}",
        ],
    ]
    rows = [
        (i, f"{random_text(i, 50)} {passage}. {random_text(-i, 50)}")
        for i, passage in enumerate(passages)
    ]
    result = find_leaks(
        make_documents_df(spark, rows), make_benchmark_df(spark, BENCHMARK_ITEMS), rule
    ).collect()
    leaks = [[leak[:2] for leak in row.leaks] for row in sorted(result)]
    assert leaks == [
        [(0, True)],
        [(1, True)],
        [(25, True)],
        [(20, False)],
        [],
        [],
        [(2, True), (3, True)],
    ]


def test_handles_edge_case_rows(spark):
    short_text = "a question of 29 letters only"
    cjk_text = "没有空格的文字也能找到这一道题目"
    items = [
        BENCHMARK_ITEMS[5],
        BENCHMARK_ITEMS[5],
        (None, BENCHMARK_ITEMS[6][1]),
        (1, None),
        (2, ""),
        (3, "yes"),
    ]
    items += [(4, short_text), (7, cjk_text), (8, "z" * 60)]
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "yes ... "),
        (None, "nothing"),
        (4, "z" * 35),
        (5, "z" * 35),
        (9, "same id"),
    ]
    contaminated_rows = [
        (None, BENCHMARK_ITEMS[6][1]),
        (8, f"{random_text(8, 300_000)} {BENCHMARK_ITEMS[5][1]}"),
        (9, short_text),
        (9, short_text),
        (10, f"前{cjk_text}后"),
    ]
    docs_df = make_documents_df(spark, clean_rows + contaminated_rows, 1)
    leaks = [
        (row.doc_id, *leak)
        for row in find_leaks(docs_df, make_benchmark_df(spark, items)).collect()
        for leak in row.leaks
    ]
    expected_pairs = [(None, None), (8, 5), (9, 4), (9, 4), (10, 7)]
    assert sorted_rows(leaks) == sorted_rows(
        (*pair, True, 0) for pair in expected_pairs
    )
    decontaminated_rows = remove_contaminated(
        docs_df, make_benchmark_df(spark, items)
    ).collect()
    assert sorted_rows(decontaminated_rows) == sorted_rows(
        (*row, *CONFLICTING_COLUMNS) for row in clean_rows
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_leaks(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert [
        row.leaks
        for row in find_leaks(
            make_documents_df(spark, BENCHMARK_ITEMS[:1]), make_benchmark_df(spark, [])
        ).collect()
    ] == [[]]
