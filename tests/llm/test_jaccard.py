import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routebasket.llm import jaccard
from routebasket.llm.components import connected_components
from routebasket.llm.documents import split_by_key
from routebasket.llm.jaccard import (
    Similarity,
    remove_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from routebasket.llm.prefixes import compute_signatures
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_df,
    sorted_rows,
    random_text,
    perturb_text,
)


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, min(len(words), 1)))
    }


def brute_force(rows, similarity):
    shingle_sets = [shingles(text, similarity.words) for _, text in rows]
    components, link_counts = [{idx} for idx in range(len(rows))], [0] * len(rows)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and 100 * overlap >= similarity.percent * (
            len(a) + len(b) - overlap
        ):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            merged = components[i] | components[j]
            components = [
                merged if idx in merged else component
                for idx, component in enumerate(components)
            ]
    component_ids = [
        min(
            (rows[idx][0] for idx in component if rows[idx][0] is not None),
            default=None,
        )
        for component in components
    ]
    return sorted_rows(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            component_ids,
            link_counts,
            strict=True,
        )
    )


def make_near_duplicate_corpus():
    """Build a corpus with a large near-duplicate cluster, an edit chain, exact duplicates and unrelated texts sharing a banner."""
    base, banner, chain_text = (
        random_text("base", 120),
        random_text("banner", 50),
        random_text("chain", 150),
    )
    texts = [perturb_text(base, n % 5, n) for n in range(120)]
    texts += [chain_text := perturb_text(chain_text, 1, n) for n in range(30)]
    texts += [f"{banner} {random_text(n, n % 25)}" for n in range(80)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("similarity", "block_sets"), [(Similarity(4, 85), 16), (Similarity(), 256)]
)
def test_classes_and_link_counts_match_brute_force(spark, similarity, block_sets):
    result_df = similarity_classes(
        make_documents_df(spark, make_near_duplicate_corpus()), similarity, block_sets
    )
    assert sorted_rows(result_df.collect()) == brute_force(
        make_near_duplicate_corpus(), similarity
    )


def test_pairs_and_membership_cover_all_similar_pairs(spark):
    pairs_df, membership_df = similar_pairs(
        make_documents_df(spark, make_near_duplicate_corpus()), block_sets=16
    )
    sizes_by_pair = {(row[0], row[1]): row[2:] for row in pairs_df.collect()}
    group_by_doc = dict(membership_df.collect())
    assert len(sizes_by_pair) == pairs_df.count() and all(
        group_by_doc[group_id] == group_id
        for pair in sizes_by_pair
        for group_id in pair
    )
    for (i, a), (j, b) in combinations(
        [(doc_id, shingles(text, 5)) for doc_id, text in make_near_duplicate_corpus()],
        2,
    ):
        expected = (
            (len(a & b), len(a | b)) if 100 * len(a & b) >= 80 * len(a | b) else None
        )
        assert (
            expected
            if group_by_doc[i] == group_by_doc[j]
            else sizes_by_pair.get(tuple(sorted([group_by_doc[i], group_by_doc[j]])))
            == expected
        )


def test_templated_pages_form_one_group_with_no_pairs(spark):
    rows = [
        (i, f"{random_text('head', 60)} {i} {random_text('foot', 60)}")
        for i in range(3000)
    ]
    pairs_df, membership_df = similar_pairs(make_documents_df(spark, rows))
    assert pairs_df.isEmpty() and {row.group_id for row in membership_df.collect()} == {
        0
    }


@settings(max_examples=500, deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 150), st.sampled_from([30, 80, 85, 100]))
def test_similar_sets_always_share_a_signature(seed, overlap, percent):
    rng = np.random.default_rng(seed)
    union_size = 100 * overlap // percent
    tokens = np.sort(rng.integers(0, 2**64, union_size, np.uint64))
    ranks = rng.choice(rng.integers(1, 26, rng.integers(1, 6)), union_size)
    # Worst case: the tokens in the symmetric difference sort first.
    diff_indices = np.argsort(ranks, kind="stable")[: union_size - overlap]
    left_only = rng.random(len(diff_indices)) < rng.random()
    index_sets = (
        np.delete(np.arange(union_size), diff_indices[drop_mask])
        for drop_mask in (left_only, ~left_only)
    )
    assert len(
        np.intersect1d(
            *(
                compute_signatures(tokens[indices], ranks[indices], percent)
                for indices in index_sets
            )
        )
    )


def test_indexes_rare_tokens_individually_and_frequent_tokens_in_pairs():
    tokens = np.sort(np.random.default_rng(0).integers(0, 2**64, 100, np.uint64))
    assert not len(compute_signatures(tokens, np.full(100, 0), 80))
    assert (
        compute_signatures(tokens, np.full(100, 1), 80).tolist() == tokens[:21].tolist()
    )
    pair_signatures = {(a + b) % 2**64 for a, b in combinations(tokens.tolist(), 2)}
    assert (
        set()
        < set(compute_signatures(tokens, np.full(100, 9), 80).tolist())
        <= pair_signatures
    )


def make_edge_case_rows():
    long_text = random_text("long", 200_000)
    words = random_text("edge", 23).split()
    return [
        *[
            (1, None),
            (2, ""),
            (3, " \t\n"),
            (4, "Two Words"),
            (5, "two\x0b\r WORDS "),
            (6, "two words"),
        ],
        *[
            (7, "É a"),
            (8, "é a"),
            (9, long_text),
            (10, long_text + " more"),
            (None, random_text(11, 30)),
            (12, random_text(11, 30)),
        ],
        *[
            (None, random_text(13, 30)),
            (14, random_text(14, 30)),
            (14, random_text(14, 30)),
            (14, random_text(15, 30)),
        ],
        # 17 of 20 shingles is exactly the 85% threshold. The last text has 14 of those 17, which falls below it.
        *[
            (16, " ".join(words)),
            (17, " ".join(words[:20])),
            (18, " ".join(words[:17])),
        ],
    ]


def test_handles_edge_case_rows(spark):
    result = sorted_rows(
        similarity_classes(
            make_documents_df(spark, make_edge_case_rows()), Similarity(4, 85)
        ).collect()
    )
    assert result == brute_force(make_edge_case_rows(), Similarity(4, 85))
    assert {
        (2, 0, 2, 0),
        (5, 1, 4, 1),
        (8, 1, 8, 0),
        (17, 17, 16, 1),
        (18, 14, 18, 0),
    } <= set(result)


def test_keeps_one_full_row_per_component(spark):
    deduped_rows = remove_near_duplicates(
        make_documents_df(spark, make_edge_case_rows()), Similarity(4, 85)
    ).collect()
    expected = [
        row
        for idx, row in enumerate(make_edge_case_rows())
        if idx not in (4, 9, 10, 14, 17)
    ]
    assert sorted_rows(deduped_rows) == sorted_rows(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_unique_documents_skip_verdict_join_when_broadcast_is_disabled(
    spark, no_broadcasts, monkeypatch
):
    join_inputs = []
    original_join = jaccard.with_verdict
    monkeypatch.setattr(
        jaccard,
        "with_verdict",
        lambda *args: join_inputs.append(args[0]) or original_join(*args),
    )
    originals = [
        *((n, random_text(n, 30)) for n in range(300)),
        (None, random_text("no id", 30)),
        (300, random_text("same id", 30)),
    ]
    duplicates = [
        *((300 + n, random_text(n, 30)) for n in range(5)),
        (None, random_text(5, 30)),
    ]
    deduped_df = remove_near_duplicates(
        make_documents_df(spark, originals + duplicates)
    )
    assert sorted_rows(deduped_df.collect()) == sorted_rows(
        (*row, *CONFLICTING_COLUMNS) for row in originals
    )
    assert sum(df.count() for df in join_inputs) < 40


@pytest.mark.parametrize("stored", [[], [None, 7, 7], range(0, 2000, 3)])
def test_split_by_key_preserves_rows_and_has_no_false_negatives(spark, stored):
    rows = [(key, "own") for key in [None, 7, *range(2000)]]
    df = make_df(spark, rows, key=pa.int32(), bitmap_word=pa.string())
    split_dfs = split_by_key(
        df, make_df(spark, [(key,) for key in stored], key=pa.int64()), "key"
    )
    candidate_rows, unmatched_rows = (split_df.collect() for split_df in split_dfs)
    assert sorted_rows(candidate_rows + unmatched_rows) == sorted_rows(rows)
    assert (
        not {row.key for row in unmatched_rows} & set(stored)
        and len(candidate_rows) < len(stored) + 100
    )


def test_empty_input_returns_no_rows(spark):
    assert similarity_classes(make_documents_df(spark, [])).collect() == []


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((199, leaf) for leaf in range(100, 199)),
        (7, 7),
        (500, 500),
    ]
    roots = dict(
        connected_components(
            make_df(spark, edges, a=pa.int64(), b=pa.int64())
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(range(101, 200), 100)
