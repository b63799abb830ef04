"""Tests for the full-table queries and the corpus pipeline, using realistic sample data and injected test cases."""

import html
import os
import re
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from routebasket.llm import queries
from routebasket.llm.jaccard import Similarity
from routebasket.sources.storage import materialize
from tests.llm import test_jaccard, test_lines, test_repeats, test_search, test_secrets
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    sorted_rows,
    random_text,
    perturb_text,
)


def table(data_dir, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=[*columns])
            .to_pydict()
            .values(),
            strict=True,
        )
    )


@pytest.fixture(scope="module")
def docs(sample):
    return table(sample, "documents", "doc_id", "text")


def digest(content) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def assert_result(df, expected_schema: str, expected_rows) -> None:
    assert ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes) == expected_schema
    assert sorted_rows(df.collect()) == sorted_rows(expected_rows)


def test_near_duplicate_classes(spark, sample, docs):
    assert_result(
        queries.near_duplicate_classes(spark, sample),
        "doc_id bigint, n_shingles bigint, component_id bigint, n_links bigint",
        test_jaccard.brute_force(docs, Similarity(4, 85)),
    )


def test_nearest_embeddings(spark, sample):
    vectors = table(sample, "embeddings", "vec_id", "embedding")
    assert_result(
        queries.nearest_embeddings(spark, sample),
        "query_id bigint, rank int, vec_id bigint, score bigint",
        test_search.brute_force(
            [row for row in vectors if row[0] % 100 == 0], vectors, 10
        ),
    )


def test_shared_line_report(spark, sample, docs):
    rows = test_lines.brute_force(docs, queries.LINE_DEDUP_RULE)
    assert_result(
        queries.shared_line_report(spark, sample),
        "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
        [
            (doc_id, n_lines, len(dropped), digest(deduped_text))
            for doc_id, n_lines, dropped, deduped_text in rows
        ],
    )


def test_token_report(spark, sample, docs):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    rows = [
        (doc_id, reference_tokenizer.encode(text, add_special_tokens=False).ids, text)
        for doc_id, text in docs
    ]
    assert_result(
        queries.token_report(spark, sample),
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
        [
            (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
            for doc_id, ids, text in rows
        ],
    )


def test_contamination_report(spark, sample, docs):
    items = table(sample, "benchmark", "item_id", "text")
    rows = [
        (doc_id, sorted(item_id for item_id, item in items if item in text))
        for doc_id, text in docs
    ]
    assert any(item_ids for _, item_ids in rows)
    assert_result(
        queries.contamination_report(spark, sample),
        "doc_id bigint, contaminated boolean, n_items bigint, item_ids array<bigint>",
        [
            (doc_id, bool(item_ids), len(item_ids), item_ids)
            for doc_id, item_ids in rows
        ],
    )


def test_page_texts(spark, sample):
    def extract_article(page: str) -> str:
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = table(sample, "pages", "page_id", "url", "html")
    assert_result(
        queries.page_texts(spark, sample),
        "page_id bigint, url string, text string, n_chars bigint",
        [
            (page_id, url, extract_article(page), len(extract_article(page)))
            for page_id, url, page in pages
        ],
    )


def test_secret_report(spark, sample, docs):
    def summarize_spans(spans):
        kind_counts = Counter(kind for kind, _, _ in spans)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        return (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest(serialized),
            serialized,
        )

    assert_result(
        queries.secret_report(spark, sample),
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
        [
            (doc_id, *summarize_spans(test_secrets.brute_force(text)))
            for doc_id, text in docs
        ],
    )


def test_shard_manifest(spark, sample, docs):
    manifest_df = queries.shard_manifest(spark, sample)
    assert_result(
        manifest_df.drop("shard", "slot"),
        "doc_id bigint, size bigint, text_crc32 bigint, law string, grown_shard int",
        [
            (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
            for doc_id, text in docs
        ],
    )
    expected_slots = [(i % 16, i // 16) for i in range(len(docs))]
    assert_result(
        manifest_df.select("shard", "slot"), "shard int, slot bigint", expected_slots
    )


def test_repeated_passage_report(spark, sample, docs):
    rows = test_repeats.brute_force(docs, 200)
    assert_result(
        queries.repeated_passage_report(spark, sample),
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
        [
            (doc_id, size, size - len(deduped_bytes), len(spans), digest(deduped_bytes))
            for doc_id, size, spans, deduped_bytes in rows
        ],
    )


def test_toxicity_report_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample, docs, tmp_path
):
    labels = dict(table(sample, "labels", "doc_id", "toxic"))
    held_out_ids = {
        doc_id for doc_id, _ in docs if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    rows = queries.toxicity_report(spark, sample).collect()
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 5 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )

    flipped_labels = [
        toxic ^ (doc_id in held_out_ids) for doc_id, toxic in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    expected_schema = "doc_id bigint, held_out boolean, score double, predicted int"
    assert_result(queries.toxicity_report(spark, str(tmp_path)), expected_schema, rows)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.near_duplicate_classes, (0, 7, 0)),
        (queries.shared_line_report, (1, 0, digest(""))),
        (queries.token_report, (0, digest(""), digest(""))),
        (queries.contamination_report, (False, 0, [])),
        (queries.repeated_passage_report, (0, 0, 0, digest(""))),
    ],
)
def test_queries_handle_null_and_empty_text(spark, tmp_path, query, expected):
    pq.write_table(
        pa.table({"doc_id": [7, 7], "text": [None, ""]}), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [random_text("item", 30)]}),
        tmp_path / "benchmark.parquet",
    )
    assert sorted_rows(query(spark, str(tmp_path)).collect()) == [(7, *expected)] * 2


@pytest.fixture
def planted(tmp_path):
    """Write the labels and benchmark tables and return documents with injected test cases.

    Documents 0 to 29 contain a stand-in toxic word; IDs from 200 up exercise the later stages.
    """
    banner = "Subscribe to our newsletter today"
    base = random_text("base", 300)
    item = random_text("item", 30)
    rows = [(i, random_text(i, 40) + " wretchedly" * 2 * (i < 30)) for i in range(200)]
    rows += [(200 + i, f"{banner}\n{random_text((banner, i), 20)}") for i in range(3)]
    rows += [
        (203, base),
        (204, perturb_text(base, 3, 0)),
        (205, rows[50][1]),
        rows[51],
        (206, f"{random_text(206, 60)} {item}"),
    ]
    rows += [
        (207, None),
        (208, ""),
        (None, random_text("nameless", 20)),
        (209, random_text(209, 100_000)),
    ]
    pq.write_table(
        pa.table({"doc_id": range(200), "toxic": [1] * 30 + [0] * 170}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [item]}), tmp_path / "benchmark.parquet"
    )
    return rows


def test_each_stage_removes_only_its_target_cases(spark, planted, tmp_path):
    current_df, dropped_ids_by_stage = (
        make_documents_df(spark, planted).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, current_df = current_df, materialize(
            stage(spark, current_df, str(tmp_path))
        )
        assert current_df.dtypes == previous_df.dtypes
        dropped_ids_by_stage[name] = sorted(
            row.doc_id
            for row in previous_df.select("doc_id")
            .exceptAll(current_df.select("doc_id"))
            .collect()
        )
    assert list(dropped_ids_by_stage.values()) == [
        [*range(30)],
        [],
        [51, 204, 205],
        [206],
    ]
    expected_texts = dict(planted) | {
        doc_id: dict(planted)[doc_id].split("\n")[1] for doc_id in (200, 201)
    }
    for row in current_df.collect():
        assert row[1:] == (
            expected_texts[row.doc_id],
            *CONFLICTING_COLUMNS,
            None if row.text is None else len(row.text),
        )
    tokenized_rows = corpus_pipeline.tokenize(
        spark, current_df, str(tmp_path)
    ).collect()
    assert len(tokenized_rows) == len(planted) - 34 and all(
        row.round_trips for row in tokenized_rows
    )
    assert sorted(row.doc_id for row in tokenized_rows if not row.n_tokens) == [
        207,
        208,
    ]


def test_pipeline_handles_empty_input(spark, planted, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    expected_schema = (
        "doc_id bigint, n_tokens bigint, token_ids array<int>, round_trips boolean"
    )
    assert_result(corpus_pipeline.run(spark, str(tmp_path)), expected_schema, [])
