import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import xxhash64

from routebasket.llm.bloom import find_candidate_duplicates
from routebasket.llm.lines import LineRule, dedup_lines, remove_duplicate_lines
from routebasket.sources.storage import materialize
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    sorted_rows,
    random_text,
)


def brute_force(rows, rule):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    select_owner = min if rule.keep == "first" else max
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= rule.min_chars:
                doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        line: select_owner(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= rule.min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keep_mask = [
            owner_by_line.get(normalize(line), doc_id) == doc_id for line in lines
        ]
        deduped_text = "\n".join(
            line for line, keep in zip(lines, keep_mask, strict=True) if keep
        )
        yield doc_id, len(lines), [
            i for i, keep in enumerate(keep_mask) if not keep
        ], deduped_text


def make_corpus():
    rng = random.Random(0)
    lines = [random_text(i, 1 + i % 7) for i in range(150)]
    formatters = [
        str,
        str.upper,
        " {}\t\r".format,
        "\x0b{}\x0c".format,
        "\xa0{}".format,
    ]
    texts = [
        "\n".join(rng.choice(formatters)(line) for line in rng.choices(lines, k=8))
        for _ in range(80)
    ]
    return [
        (n, text + "\nA banner in every third document" * (n % 3 == 0))
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "rule", [LineRule(keep="last"), LineRule(min_chars=0, min_documents=2)]
)
def test_dedup_lines_matches_brute_force(spark, rule):
    result = dedup_lines(make_documents_df(spark, make_corpus()), rule).collect()
    assert sorted_rows(result) == sorted_rows(brute_force(make_corpus(), rule))


def test_dedup_lines_matches_brute_force_when_broadcast_is_disabled(
    spark, no_broadcasts
):
    rows = [*make_corpus(), (None, make_corpus()[3][1])]
    rule = LineRule(max_broadcast_bytes=0)
    assert sorted_rows(
        dedup_lines(make_documents_df(spark, rows), rule).collect()
    ) == sorted_rows(brute_force(rows, rule))


def test_bloom_filter_finds_all_duplicates_with_few_false_positives_via_broadcast_or_join(
    spark,
):
    ids_df = spark.range(100_000).union(spark.range(0, 100_000, 50))
    hashed_df = materialize(ids_df.withColumn("key_hash", xxhash64("id")))
    broadcast_result, join_result = (
        sorted(find_candidate_duplicates(hashed_df, "key_hash", limit).collect())
        for limit in (1 << 20, 0)
    )
    assert broadcast_result == join_result
    assert (
        sum(row.id % 50 == 0 for row in join_result) == 4000 and len(join_result) < 5000
    )


def test_handles_edge_case_rows(spark):
    shared_line, short_line = "é" * 20, "é" * 19
    long_text = "\n".join(
        [*(f"the line with the number {i}" for i in range(60_000)), shared_line]
    )
    rows = [
        (1, f"{shared_line}\n{shared_line}\n{short_line}\n"),
        (2, f"{short_line}\n{shared_line}"),
        (3, shared_line),
        (4, long_text),
        (5, short_line),
    ]
    rows += [
        (6, None),
        (7, ""),
        (None, f"a\n{shared_line}"),
        *[(8, "x" * 30)] * 3,
        (2, f"{shared_line}\nsame id"),
    ]
    result = dedup_lines(make_documents_df(spark, rows)).collect()
    assert sorted_rows(result) == sorted_rows(brute_force(rows, LineRule()))
    assert {(1, rows[0][1]), (2, short_line), (3, ""), (None, "a"), (8, "x" * 30)} <= {
        (r.doc_id, r.text) for r in result
    }
    expected = [
        (row.doc_id, None if row.doc_id == 6 else row.text, *CONFLICTING_COLUMNS)
        for row in result
    ]
    assert sorted_rows(
        remove_duplicate_lines(make_documents_df(spark, rows)).collect()
    ) == sorted_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []
