"""Test main-text extraction: exact marginals, model training and synthetic pages."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from editpulse.llm import queries
from editpulse.llm.extraction import (
    PRIOR_MODEL,
    fit_extractor,
    main_texts,
    with_main_text,
)
from editpulse.llm.tree_model import Forest, TreeModel
from tests.helpers import read_table_rows, collect_sorted_tuples
from tests.llm.corpora import with_conflicting_columns, random_words

PROSE = "This paragraph is long enough to be taken for a part of the article itself."
NOISE = "Readers, sponsors and lawyers also have rather a lot to say on this page. " * 2
BODY = f"<p>{PROSE}</p><p>Yes.<h2>Part</h2><p>{PROSE} <a href=/x>Link</a></p><ul><li>A<li>B</ul>"
ARTICLE = f"Title\n{PROSE}\nYes.\nPart\n{PROSE} Link\nA\nB"
MENU = "<ul>" + "<li><a href=/>Home</a></li>" * 5 + "</ul>"
COMMENT = f"<div><div>Reader</div><p>{NOISE}</p></div>"
LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header><h1>Title
        </h1></header>{BODY}<footer>Tags</footer></article><p>{NOISE}</main>
        <aside>{NOISE}</aside>""",
    "furniture inside": f"""<article><h1>Title</h1><div class="ad-slot">{NOISE}</div>{BODY}
        <form>Send</form><div hidden>No</div>{MENU}
        <section id=comments>{COMMENT * 20}</section></article>""",
    "comments as articles": f"""<article><h1>Title</h1>{BODY}</article>
        <div class=commentList>{f"<article><p>{NOISE * 3}</article>" * 3}</div>""",
    "named blocks": f"""<div class="page has-sidebar"><div class=cookie-notice>Accept</div>
        <div class=post><h1>Title</h1>{BODY}</div><div id=footer>Imprint</div></div>""",
    "named blocks with long comments": f"""<div class="layout with-sidebar"><div class=entry>
        <h1>Title</h1>{BODY}</div><div class=comments>{COMMENT * 9}</div></div>""",
    "nameless blocks": f"""<div><div>{MENU}</div><div>We use cookies.</div><div><h1>Title</h1>{BODY}
        </div><div>{COMMENT * 3}</div><div>All of this is ours.</div></div>""",
    "detached headline": f"<div>{MENU}</div><div><h1>Title</h1><div>{BODY}</div></div>Bye",
    "table": f"<table><tr><td>{MENU}<td><h1>Title</h1>{BODY}<td>Buy now<tr><td>Imprint</table>",
    "one form": f"<form><div>{MENU}</div><div><h1>Title</h1>{BODY}</div></form>",
    "bare": f"<h1>Title</h1>{BODY}",
}


@pytest.fixture(scope="module")
def model(spark, data_dir) -> TreeModel:
    return fit_extractor(
        spark.read.parquet(f"{data_dir}/pages.parquet"), sample_pages=50
    )


def test_message_passing_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 1, 1, 0, 5, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    forest = Forest(parents, depths, rng.normal(size=(7, 2)))
    model = TreeModel(rng.normal(size=(2, 3)), rng.normal(size=(3, 3)))
    node_totals = np.zeros((7, 3))
    transition_totals = np.zeros((3, 3))
    has_parent = depths > 0
    for states in map(np.array, product(range(3), repeat=7)):
        edge_states = states[parents[has_parent]], states[has_parent]
        unary_scores = (forest.features @ model.weights)[range(7), states]
        weight = np.exp(unary_scores.sum() + model.transitions[edge_states].sum())
        node_totals[range(7), states] += weight
        np.add.at(transition_totals, edge_states, weight)
    for actual, expected in zip(
        model.marginals(forest), (node_totals, transition_totals)
    ):
        assert actual == pytest.approx(expected / node_totals[0].sum())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(model, layout):
    assert main_texts(model, [LAYOUTS[layout]]) == [ARTICLE]


def test_training_on_labels_corrects_prior_model_errors(spark):
    def make_labelled_page(rng):
        links = random_words(rng, 4)
        items = "".join(f"<li><a href=/>{link}</a>" for link in links)
        return f"<nav>{MENU}</nav><article><p>{PROSE}<ul>{items}</ul>", "\n".join(
            [PROSE, *links]
        )

    rng = random.Random(0)
    train_df = spark.createDataFrame(
        [make_labelled_page(rng) for _ in range(40)], "html string, wanted string"
    )
    held_out, expected = make_labelled_page(rng)
    assert main_texts(PRIOR_MODEL, [held_out]) == [PROSE]
    assert main_texts(fit_extractor(train_df, label="wanted"), [held_out]) == [expected]


def test_handles_edge_case_pages(spark, model):
    cases = {
        None: "",
        "": "",
        "plain text": "plain text",
        f"<nav>{MENU}</nav><footer>Imprint</footer>": "",
        "<p>a &amp;lt; b&nbsp;&eacute;&#x1F642;": "a &lt; b é🙂",
        "<p>in\n\t<b>bo</b>ld<br>1 < 2": "in bold 1 < 2",
        '<p>a<script>"</p>"</script><!-- <p>no --><style>p{}</style><![x]>b<a href="': "ab",
        "<p>a <span class=ad>no <span>no</span> no</span>b<span hidden>no<p>c": "a b\nc",
        "<div>" * 5000 + "deep": "deep",
        "<article>" + "<p>long</p>" * 20_000: "\n".join(["long"] * 20_000),
    }
    pages_df = with_conflicting_columns(
        spark.createDataFrame(enumerate([*cases, ""]), "n int, html string"), "text"
    )
    assert collect_sorted_tuples(with_main_text(pages_df, model), "n", "text") == list(
        enumerate([*cases.values(), ""])
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <! <![ -- & &# ; = " p div td a h1 svg x 9'.split() + [" "]
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert len(main_texts(PRIOR_MODEL, ["".join(fragments), "&#" + "9" * 5000])) == 2


def test_page_texts_query_returns_exact_article_text(spark, data_dir):
    expected = []
    for row in read_table_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (re.sub("<[^>]*>", "", block) for block in re.split("<p>", article))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert collect_sorted_tuples(queries.page_texts(spark, data_dir)) == sorted(
        expected
    )
