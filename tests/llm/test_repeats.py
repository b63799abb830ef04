import random
from collections import Counter
from itertools import groupby

import pytest

from routebasket.llm import repeats
from routebasket.llm.repeats import SuffixIndex, remove_repeated_substrings
from tests.llm.support import make_documents_df, sorted_rows, random_text, perturb_text
from tests.support import get_file_mtimes


def brute_force(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        raw[i : i + length] for _, raw in texts for i in range(len(raw) - length + 1)
    )
    for doc_id, raw in texts:
        removed_mask = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            if window_counts[raw[i : i + length]] > 1:
                removed_mask[i : i + length] = b"\1" * length
        runs = [
            list(run)
            for removed, run in groupby(range(len(raw)), removed_mask.__getitem__)
            if removed
        ]
        deduped_bytes = bytes(
            byte for byte, removed in zip(raw, removed_mask, strict=True) if not removed
        )
        yield doc_id, len(raw), [(run[0], run[-1] + 1) for run in runs], deduped_bytes


def collect_rows(df):
    return sorted_rows(
        (r.doc_id, r.n_bytes, [tuple(span) for span in r.spans], r.kept)
        for r in df.collect()
    )


def make_passages():
    rng = random.Random(1)
    shared_passages = [
        random_text(("shared", n), num_words)
        for n, num_words in enumerate((12, 30, 36, 60, 200))
    ]
    texts = [
        f"{random_text(n, 20)} {' '.join(rng.sample(shared_passages, 2))} {random_text(-n, n % 30)}"
        for n in range(60)
    ]
    texts += [perturb_text(shared_passages[-1], n % 5, n) for n in range(15)]
    return list(enumerate(texts))


@pytest.mark.parametrize("batches", [1, 4])
def test_removes_repeated_passages_at_exact_byte_offsets(spark, batches):
    rows = make_passages()
    assert collect_rows(
        remove_repeated_substrings(make_documents_df(spark, rows, 4), 200, batches)
    ) == sorted_rows(brute_force(rows, 200))


@pytest.mark.parametrize("length", [1, 9, 32, 33, 50])
def test_binary_alphabet_matches_brute_force_across_window_lengths(spark, length):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices(["a" * 7, "ab", "b" * 11], k=rng.randint(0, 40))))
        for n in range(25)
    ]
    assert collect_rows(
        remove_repeated_substrings(make_documents_df(spark, rows), length, 2)
    ) == sorted_rows(brute_force(rows, length))


def test_handles_edge_case_rows(spark):
    line = random_text("line", 200).encode("ascii", "ignore").decode()
    long_text = random_text("long", 200_000)
    rows = [
        *[
            (1, None),
            (2, ""),
            (None, random_text(3, 80)),
            (None, random_text(3, 80)),
            (4, random_text(4, 60)),
            (4, random_text(4, 60)),
        ],
        *[
            (5, "x" * 200),
            (6, "y" * 201),
            (7, "z" * 70_000),
            (8, long_text),
            (9, long_text[65_000:66_000] + long_text[-300:]),
        ],
        *[
            (10, f"<{line[:199]}>"),
            (11, f"[{line[:199]}]"),
            (12, f"<{line[300:500]}>"),
            (13, f"[{line[300:500]}]"),
        ],
        # Documents 14 and 15 concatenate to document 16, but a match must not cross document boundaries.
        *[(14, line[600:700]), (15, line[700:800]), (16, line[600:800])],
    ]
    result = collect_rows(remove_repeated_substrings(make_documents_df(spark, rows, 1)))
    assert result == sorted_rows(brute_force(rows, 200))
    spans_by_doc = {doc_id: spans for doc_id, _, spans, _ in result}
    assert [spans_by_doc[n] for n in (5, 6, 10, 12, 16)] == [
        [],
        [(0, 201)],
        [],
        [(1, 201)],
        [],
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []


def test_levels_merge_like_binary_counter_and_hot_prefixes_do_not_affect_results(spark):
    rows = make_passages()[:60]
    index = SuffixIndex(200, crowded_head=3)
    level_counts = []
    for batch in range(5):
        index.add(make_documents_df(spark, rows[batch::5], 2))
        level_counts.append(len(index.levels))
    assert level_counts == [1, 1, 2, 1, 2]
    assert collect_rows(index.deduplicated()) == sorted_rows(brute_force(rows, 200))


@pytest.mark.parametrize("variants_per_chunk", [1, 20])
def test_frequent_passage_does_not_emit_one_row_per_window(
    spark, monkeypatch, variants_per_chunk
):
    captured_dfs = []
    original_revisit = repeats.revisit_chunks
    monkeypatch.setattr(
        repeats,
        "revisit_chunks",
        lambda *args: captured_dfs.append(args[1]) or original_revisit(*args),
    )
    rows = [
        (n, perturb_text(random_text("common", 300), 3, n))
        for n in range(2 * variants_per_chunk)
    ]
    index = SuffixIndex(200, crowded_head=1)
    for batch in range(2):
        index.add(make_documents_df(spark, rows[batch::2], 1))
    assert collect_rows(index.deduplicated()) == sorted_rows(brute_force(rows, 200))
    assert (
        captured_dfs[-1].count()
        <= 60 * len(rows) + 8 * spark.sparkContext.defaultParallelism
    )


def test_loaded_index_accepts_new_batches_without_modifying_saved_files(
    spark, tmp_path
):
    rows, index = make_passages(), SuffixIndex(200)
    index.add(make_documents_df(spark, rows[::2]))
    index.save(f"{tmp_path}/index")
    saved_mtimes = get_file_mtimes(tmp_path)
    loaded_index = SuffixIndex.load(spark, f"{tmp_path}/index")
    loaded_index.add(make_documents_df(spark, rows[1::2]))
    assert len(loaded_index.levels) == 1 and get_file_mtimes(tmp_path) == saved_mtimes
    assert collect_rows(loaded_index.deduplicated()) == sorted_rows(
        brute_force(rows, 200)
    )
