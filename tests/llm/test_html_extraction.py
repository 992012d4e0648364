"""Tests for main text extraction, using synthetic HTML pages."""

import numpy as np
import pytest

from specsift.llm.bilstm import BiLstm
from specsift.llm.html_extraction import (
    extract_main_text,
    extract_batch_texts,
    train_block_labeller,
)
from specsift.llm.page_blocks import MAIN, block_vectors, parse_blocks
from specsift.llm.page_layouts import SyntheticPageGenerator
from tests.comparison import get_physical_plan, collect_sorted
from tests.llm.corpus import WORDS, make_prose, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
FIRST = make_prose(1)
SECOND = make_prose(2)
NOISE = make_prose(3, 20)
ARTICLE_HTML = f"<h1>The title</h1><p>{FIRST}<p>{SECOND}</p>"
ARTICLE_TEXT = f"The title\n{FIRST}\n{SECOND}"
NAV_LINKS_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/a>About us</a><li><a href=/b>Jobs</a></ul>"
)
LAYOUTS = {
    "semantic": f"""<head><title>Site</title><script>x = "</p>"</script><style>p {{}}</style></head>
        <header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>
        <section id=comments><article><p>{NOISE}</article></section></main>
        <aside><p>{NOISE}</aside><form><label>Name</label></form><footer>{NOISE}</footer>""",
    "class names": f"""<body class=has-sidebar><div id=cookieBanner>{NOISE}</div><div class=menu>
        {NAV_LINKS_HTML}</div><div class="post-body">{ARTICLE_HTML}</div><div class=sidebar>{NOISE}</div>""",
    "clutter inside": f"""<article><header><h1>The title</h1><p>By someone</header><p>{FIRST}</p>
        <div class=ad-slot>{NOISE}</div><p hidden>{NOISE}<p>{SECOND}<footer>Tags</footer>""",
    "only clutter declared": f"<nav>{NAV_LINKS_HTML}</nav>{ARTICLE_HTML}<footer>{NOISE}</footer>",
    "nothing declared": f"""<div class=x1>{NAV_LINKS_HTML}</div><div class=x2>{ARTICLE_HTML}</div>
        <div class=x3><h3>More</h3>{NAV_LINKS_HTML}</div><div>&copy; Site. All rights reserved</div>""",
    "a table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td><a>Imprint</a> | <a>Help</a></table>",
    "inside a form": f"<form><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article></form>",
    "layout classes": f"""<div class=content-sidebar-wrap><article class="post comments-open">
        {ARTICLE_HTML}</article><div class=sidebar>{NAV_LINKS_HTML}</div></div>""",
    "title outside": f"<nav>{NAV_LINKS_HTML}</nav><h1>The title</h1><main><p>{FIRST}<p>{SECOND}</main>",
    "bare": ARTICLE_HTML,
}


def make_pages(spark, rows):
    return with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA))


@pytest.fixture(scope="module")
def labeller(spark):
    training_pages = [
        f"<nav>{NAV_LINKS_HTML}</nav><article><p>{make_prose(n)}</article>"
        for n in range(10, 30)
    ]
    return train_block_labeller(
        make_pages(spark, [(1, None, html) for html in [*training_pages * 2, None, ""]])
    )


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p> a \n\t b<b>c</b> <i>d</p><p> </p>e", ["a bc d", "e"]),
        ("&amp;lt; &#x1F600;&eacute; &nosuch; a<br>b", ["&lt; 😀é &nosuch; a b"]),
        (
            "a<!-- <p>x --><svg><title>x</title></svg><noscript><p>x</p></noscript>b",
            ["ab"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul>d</ul></div></b>1 < 2",
            ["a", "b", "c", "d", "1 < 2"],
        ),
        ('<p title="a>b">c<![odd[ x ]]>d<hr>e', ["cd", "e"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["white space", "references", "silent", "unclosed", "odd markup", "deep"],
)
def test_parses_html_into_text_blocks(html, texts):
    assert [block.text for block in parse_blocks(html)] == texts


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layout(labeller, layout):
    assert extract_batch_texts([LAYOUTS[layout]], labeller) == [ARTICLE_TEXT]


def test_preserves_short_blocks_and_links_inside_article(labeller):
    html = f"<article><p>A.{NAV_LINKS_HTML}<table><tr><td>1<td>2</table><pre>x  y</pre></article>"
    assert extract_batch_texts([html], labeller) == [
        "A.\nHome\nAbout us\nJobs\n1\n2\nx y"
    ]


def test_labeller_outperforms_markup_baseline_on_held_out_pages(labeller):
    generator = SyntheticPageGenerator(WORDS, seed=99)
    pages = [generator.page() for _ in range(300)]
    blocks, true_labels = (sum(parts, []) for parts in zip(*pages))
    lengths = np.array([len(labels) for _, labels in pages])
    predictions = labeller.margins(labeller.project(block_vectors(blocks)), lengths) > 0
    markup_baseline = np.array([block.zone == MAIN for block in blocks])
    assert (
        (predictions == true_labels).mean()
        > 0.98
        > 0.9
        > (markup_baseline == true_labels).mean()
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(4, hidden=3)
    lengths = np.array([2, 0, 5, 1])
    features = 30 * rng.normal(size=(8, 4))
    labels = rng.random(8) < 0.5

    def compute_perturbed_loss(name, delta):
        network.parameters[name] += delta
        margins = network.margins(network.project(features), lengths)
        network.parameters[name] -= delta
        return (np.logaddexp(0, margins) - labels * margins).mean()

    for name, gradient in network.gradients(features, lengths, labels).items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        central_diff = (
            compute_perturbed_loss(name, perturbation)
            - compute_perturbed_loss(name, -perturbation)
        ) / 2
        assert central_diff == pytest.approx((gradient * perturbation).sum(), rel=1e-4)


def test_bilstm_learns_labels_that_depend_on_both_sequence_ends():
    def make_example(first, last):
        features = np.zeros((7, 2))
        features[0, 0], features[-1, 1] = first, last
        return features, np.full(7, first + last == 2)

    examples = [make_example(a, b) for a in (-1, 1) for b in (-1, 1)]
    network = BiLstm(2)
    network.fit(examples, updates=200, rate=0.05)
    for features, labels in examples:
        assert (
            (network.margins(network.project(features), np.array([7])) > 0) == labels
        ).all()


def test_edge_case_rows(spark, labeller):
    long_html = f"<nav>{NAV_LINKS_HTML * 500}</nav><article>{ARTICLE_HTML * 1_000}</article><footer>x</footer>"
    rows = [
        (1, "u", None),
        (2, None, ""),
        (3, "u", f"<nav>{NAV_LINKS_HTML}</nav>"),
        (4, "u", long_html),
    ]
    extracted_df = extract_main_text(
        make_pages(spark, rows + [(None, "u", "Just text.")] * 2), labeller
    )
    assert collect_sorted(extracted_df) == [
        *[(None, "u", "Just text.")] * 2,
        *[
            (1, "u", ""),
            (2, None, ""),
            (3, "u", ""),
            (4, "u", "\n".join([ARTICLE_TEXT] * 1_000)),
        ],
    ]
    assert "Exchange" not in get_physical_plan(extracted_df)


def test_empty_input(spark):
    synthetic_only_labeller = train_block_labeller(make_pages(spark, []))
    assert (
        extract_main_text(make_pages(spark, []), synthetic_only_labeller).collect()
        == []
    )
    assert extract_batch_texts([LAYOUTS["semantic"]], synthetic_only_labeller) == [
        ARTICLE_TEXT
    ]
