"""Tests for toxicity filtering. All insults and quotations are synthetic test data."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from routebasket.llm.fuzzy import WORD_PATTERN, LexiconAutomaton, allowed_edits
from routebasket.llm.toxicity import ToxicityModel, fit_toxicity, remove_toxic
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_df,
    sorted_rows,
    random_text,
)

TERMS = ["abc", "abca", "abcab", "bbaac", "abcabcab", "ccabbacab", "cbcb*", "cbcba*"]
NEAR_TERMS = st.tuples(st.sampled_from(TERMS), st.text("abx", max_size=2)).map("".join)
AUTOMATON = LexiconAutomaton(TERMS)


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def edit_distance(a: str, b: str) -> int:
    dp = [[i + j for j in range(len(b) + 1)] for i in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            dp[i][j] = min(
                dp[i - 1][j] + 1,
                dp[i][j - 1] + 1,
                dp[i - 1][j - 1] + (a[i - 1] != b[j - 1]),
            )
            if i > 1 and j > 1 and a[i - 2 : i] == b[j - 2 : j][::-1]:
                dp[i][j] = min(dp[i][j], dp[i - 2][j - 2] + 1)
    return dp[-1][-1]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abcx*", max_size=11) | NEAR_TERMS))
def test_automaton_matches_brute_force_search(tokens):
    text = " ".join(tokens)
    starts, lengths, term_indices, edit_counts = AUTOMATON.search(text)
    assert [
        text[start : start + length]
        for start, length in zip(starts, lengths, strict=True)
    ] == WORD_PATTERN.findall(text)
    for word, term_index, edit_count in zip(
        WORD_PATTERN.findall(text), term_indices, edit_counts, strict=True
    ):
        distances = {
            term: (
                9 * (not word.startswith(term[:-1]))
                if "*" in term
                else edit_distance(word, term)
            )
            for term in TERMS
        }
        matches = {
            term: distance
            for term, distance in distances.items()
            if distance <= allowed_edits(term)
        }
        assert edit_count == min(matches.values(), default=-1) and (
            term_index < 0 or matches[TERMS[term_index]] == edit_count
        )


def test_flags_misspelled_abuse_but_not_quotations():
    model = ToxicityModel({"idiot": 1, "nincompoop": 1, "loser": 1}, harmless=["lower"])
    toxic_texts = [
        "You IDIOT!",
        "what an idoit",
        "you id!ot",
        "such a nincomp00p",
        'He said "hi" and I say: you "big" idiot',
    ]
    benign_texts = [
        'The witness said "you idiot" was all she heard.',
        "Calling someone an idiot is unkind.",
        "The word 'nincompoop' has an unknown origin.",
        "Prices are lower.",
        "",
    ]
    scores = model.scores(pa.array(toxic_texts + benign_texts)).to_pylist()
    assert [score >= 0.7 for score in scores] == [True] * len(toxic_texts) + [
        False
    ] * len(benign_texts)


def test_scoring_ignores_invisible_characters():
    texts = pa.array(
        ["you idiot", "you id\u00adi\u00adot", "you i\u200bd\u200di\ufeffot"]
    )
    plain_score, *obfuscated_scores = (
        ToxicityModel({"idiot": 1}).scores(texts).to_pylist()
    )
    assert plain_score >= 0.7 and obfuscated_scores == [plain_score] * 2


def test_fits_lexicon_on_edge_case_rows_and_scores_full_texts(spark):
    rows = [
        (i, f"{random_text(i, 40)} {'Wretchedly, wretchedly' * (i < 20)}")
        for i in range(150)
    ]
    clean_rows = [
        (200, None),
        (201, ""),
        (None, "fine"),
        (202, random_text(202, 200_000)),
        rows[100],
    ]
    toxic_rows = [
        (None, "wretchedly so"),
        (203, f"{random_text(203, 200_000)} you wretchedly wrethcedly wretchedly"),
        rows[0],
    ]
    labels = [
        *((i, int(i < 20)) for i in range(150)),
        (0, 0),
        (None, 1),
        (200, 0),
        (201, None),
        (999, 1),
    ]
    docs_df = make_documents_df(spark, rows + clean_rows + toxic_rows)
    filtered_rows = remove_toxic(
        docs_df, fit_toxicity(docs_df, make_labels_df(spark, labels))
    ).collect()
    assert sorted_rows(filtered_rows) == sorted_rows(
        (*row, *CONFLICTING_COLUMNS) for row in rows[20:] + clean_rows
    )


def test_lexicon_excludes_terms_specific_to_near_duplicate_toxic_texts(spark):
    rows = [
        (i, f"{random_text(i, 40)} {'wretchedly ' * 2 * (i < 20)}") for i in range(400)
    ]
    rows += [
        (400 + i, f"{random_text('rant', 200)} wretchedly aquarium aquarium {i}")
        for i in range(12)
    ]
    labels = [(doc_id, int("wretchedly" in text)) for doc_id, text in rows]
    terms = fit_toxicity(
        make_documents_df(spark, rows), make_labels_df(spark, labels)
    ).automaton.terms
    assert "wretchedly" in terms and "aquarium" not in terms


def test_falls_back_to_seed_terms_without_labels(spark):
    model = fit_toxicity(
        make_documents_df(spark, []), make_labels_df(spark, []), seed_terms=["Idiot"]
    )
    filtered_df = remove_toxic(
        make_documents_df(spark, [(1, "you idiot"), (2, "you")]), model
    )
    assert [row.doc_id for row in filtered_df.collect()] == [2]
    assert remove_toxic(make_documents_df(spark, []), ToxicityModel({})).collect() == []
