"""Tests for main-text extraction. All pages and reader comments are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routebasket.llm.extraction import featurize_pages, extract_main_text, fit_labeller
from routebasket.llm.layouts import SyntheticPageGenerator
from routebasket.llm.lstm import BiLstm, Sequences
from routebasket.llm.markup import extract_leaf_blocks
from tests.llm.support import make_df, sorted_rows, random_text

TITLE = random_text("title", 6)
FIRST = random_text(1, 70)
SECOND = random_text(2, 4)
THIRD = random_text(3, 50)
OTHER = random_text("other", 25)
LINKS = "".join(f'<li><a href="/{n}">{random_text(n, 2)}</a>' for n in range(5))
BODY = f"<p>{FIRST}<p>{SECOND}</p><p>{THIRD}</p>"
FRAGMENTS = [
    *"<>/=\"' &;x\x1c",
    "<p>",
    "</p>",
    "<li>",
    "<a href>",
    "</a>",
    "<tr>",
    "<!--",
    "<svg>",
]
LAYOUTS = {
    "semantic": f"""<header><h1>{random_text("site", 2)}</h1><nav><ul>{LINKS}</ul></nav></header>
        <main><article><h1>{TITLE}</h1>{BODY}<form><label>{random_text("form", 3)}</label></form></article>
        <section id="comments"><article><p>{OTHER}</p></article><article><p>{OTHER}</p></article></section></main>
        <aside><p>{OTHER}</p></aside><footer>{OTHER}</footer>""",
    "named": f"""<div id="cookieNotice">{OTHER}</div><div class="top-menu"><ul>{LINKS}</ul></div>
        <div class="story"><h2>{TITLE}</h2><p>{FIRST}</p><div class="advertisement">{OTHER}</div><p>{SECOND}</p>
        <p>{THIRD}</p></div><div class="commentlist"><div><p>{random_text("long", 200)}</p></div></div>
        <div id="pageFooter">{OTHER}</div>""",
    "opaque": f"""<div class="x1"><ul>{LINKS}</ul></div><div class="q7">{random_text("offer", 9)}</div>
        <div class="zz"><h1>{TITLE}</h1>{BODY}</div><div class="k3"><div><b>{random_text("name", 2)}</b><p>{OTHER}</p></div>
        <div><b>{random_text("name", 1)}</b><p>{OTHER}</p></div></div><div class="w9">{random_text("end", 8)}</div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td><h1>{TITLE}</h1>{BODY}<td>{random_text("offer", 9)}
        <tr><td>{random_text("end", 8)}</table>""",
    "flat": f"<ul>{LINKS}</ul><h1>{TITLE}</h1>{BODY}<footer>{OTHER}</footer>",
}


def make_pages_df(spark, rows):
    return make_df(
        spark,
        [(*row, "old") for row in rows],
        page_id=pa.int64(),
        html=pa.string(),
        text=pa.string(),
    )


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_labeller(
        make_pages_df(spark, [(1, None), (2, f"<p>{random_text('words', 3000)}")])
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d&nbsp;&amp;lt; &#233;&copy &am<br>e",
            ["a bc d &lt; é© &am", "e"],
        ),
        (
            '<title>t</title><SCRIPT>x="</p>"</script >a<!-- <p>b --><style>p{}</style>c<script>never ended',
            ["ac"],
        ),
        (
            '<a title="a>b" href=x>1 < 2</a><div hidden>no<p>no</div><p style="display: none">no<p>yes',
            ["1 < 2", "yes"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul>d</ul></div></b><td>e<td>f<svg/>g",
            ["a", "b", "c", "d", "e", "fg"],
        ),
        ("<p>&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=["text", "no text", "attributes", "unclosed", "huge reference"],
)
def test_parses_html_into_visible_text_blocks(html, blocks):
    assert [block.text for block in extract_leaf_blocks(html)] == blocks


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_yields_finite_features(fragments):
    blocks = extract_leaf_blocks("".join(fragments))
    assert (
        all(block.text for block in blocks)
        and np.isfinite(featurize_pages([blocks]).dense).all()
    )


def make_toy_problem():
    rng = np.random.default_rng(0)
    network = BiLstm(np.arange(5), 3, width=4, hidden=2)
    network.weights = {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in network.weights.items()
    }
    batch = Sequences(
        np.array([2, 0, 4, 1]),
        rng.normal(size=(7, 3)),
        rng.integers(0, 5, 14),
        np.full(7, 2),
    )
    return network, batch


def test_gradients_match_finite_differences():
    (network, batch), labels = make_toy_problem(), np.array([1, 0, 0, np.nan, 1, 1, 0])
    for name, gradient in network.gradients(batch, labels).items():
        for idx in np.ndindex(gradient.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                network.weights[name][idx] += delta
                losses.append(
                    np.nansum(
                        np.logaddexp(0, logits := network.logits(batch))
                        - labels * logits
                    )
                )
            assert gradient[idx] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_block_features_affect_all_logits_of_same_page_only():
    network, batch = make_toy_problem()
    baseline_logits = network.logits(batch)
    batch.dense[4] += 1
    assert (network.logits(batch) != baseline_logits).tolist() == [
        False,
        False,
        True,
        True,
        True,
        True,
        False,
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(labeller, layout):
    assert labeller.main_texts(pa.array([LAYOUTS[layout]])).to_pylist() == [
        f"{TITLE}\n{FIRST}\n{SECOND}\n{THIRD}"
    ]


def test_held_out_accuracy_on_unseen_vocabulary(labeller):
    generator = SyntheticPageGenerator(random_text("unseen", 500).split(), seed=7)
    html, expected = zip(*(generator.page() for _ in range(200)), strict=True)
    actual = labeller.main_texts(pa.array(html)).to_pylist()
    num_errors = sum(
        len(set(a.split("\n")) ^ set(b.split("\n")))
        for a, b in zip(actual, expected, strict=True)
    )
    assert num_errors < 0.02 * sum(len(extract_leaf_blocks(page)) for page in html)


def test_handles_edge_case_rows(spark, labeller):
    lines = [random_text(i, 1 + i % 40) for i in range(5000)]
    long_html = f"<nav><ul>{LINKS}</ul></nav><article><p>{'<p>'.join(lines)}</article><footer>{OTHER}</footer>"
    duplicate_row = (4, f"<article><p>{FIRST}", FIRST)
    rows = [
        (1, None, ""),
        (2, "", ""),
        (None, "<script>x</script>", ""),
        duplicate_row,
        duplicate_row,
        (5, long_html, "\n".join(lines)),
    ]
    rows += [
        (6, "<div>" * 5000 + FIRST, FIRST),
        (7, FIRST, FIRST),
        (8, f"<nav>{LINKS}</nav><footer>{OTHER}", ""),
    ]
    result_df = extract_main_text(
        make_pages_df(spark, [row[:2] for row in rows]), labeller
    )
    assert sorted_rows(result_df.collect()) == sorted_rows(rows)


def test_trains_on_labelled_pages_only_and_handles_empty_input(spark):
    html = f"<article><p>{FIRST}</article><footer>{OTHER}</footer>"
    labelled_df = make_df(spark, [(html, OTHER)], html=pa.string(), text=pa.string())
    footer_labeller = fit_labeller(
        make_pages_df(spark, []), labelled_df, composed_pages=0, steps=30
    )
    assert footer_labeller.main_texts(pa.array([html])).to_pylist() == [OTHER]
    assert extract_main_text(make_pages_df(spark, []), footer_labeller).collect() == []
