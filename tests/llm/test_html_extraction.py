"""Tests for main-text extraction and its underlying tree model. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from hazelot.llm import queries
from hazelot.llm.html_extraction import (
    extract_texts,
    extract_main_text,
    train_extractor,
)
from hazelot.llm.page_tree import PageTree
from hazelot.llm.tree_model import CONTENT, FRAME, Forest, TreeModel
from tests.llm.corpus import prose, with_clashing_columns
from tests.support import (
    assert_same_rows,
    create_df,
    read_table_rows,
    collect_sorted_rows,
)

FIRST = prose(1, 3)
SECOND = prose(2, 2)
OTHER = prose(3, 2)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\nShort.\n{SECOND}"
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)
COMMENT = f"<article><p>{OTHER}</p></article>"
COMMENTS_SECTION = f'<section id="comments">{COMMENT * 20}</section>'

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside><article><p>{OTHER}</p></article></aside></main><footer>{OTHER}</footer>",
    "class names": f'<div id="topMenu">{MENU}</div><div class="cookie-notice">{OTHER}</div>'
    f'<div class="post">{ARTICLE_HTML}</div><div class="sidebar"><p>{OTHER}</p></div>',
    "bare divs": f"<div>{MENU}</div><div>Buy now</div><div>{ARTICLE_HTML}</div><div>© Example</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "no wrapper": f"<nav>{MENU}</nav>{ARTICLE_HTML}<footer>{OTHER}</footer>",
    "long discussion": f'<article>{ARTICLE_HTML}<section id="comments">{COMMENT * 300}</section></article>',
    "unmarked discussion": f"<main><article>{ARTICLE_HTML}</article><div>{COMMENT * 5}</div></main>",
    "chrome inside": f'<article><header><h1>Title</h1></header><p>{FIRST}</p>{"<div class=ad>Buy</div>" * 30}'
    f"<p>Short.<form>Your mail <button>Send</button></form><p>{SECOND}<div hidden>Gone</div>{MENU}</article>",
    "misleading wrapper": f'<form><div class="has-sidebar"><div>{ARTICLE_HTML}</div><aside>Hello</aside></div></form>',
    "topic classes": f'<nav>{MENU}</nav><div class="post tag-social category-search">{ARTICLE_HTML}</div>{COMMENTS_SECTION}',
    "wrapper beside a long discussion": f'<div class="sidebar-left"><article>{ARTICLE_HTML}</article></div>{COMMENTS_SECTION}',
    "wrapped article without a headline": '<header><h1>Site</h1></header><div class="content-sidebar-wrap">'
    f"<article>{ARTICLE_HTML.replace('h1', 'h2')}</article><aside>{OTHER}</aside></div>",
    "teaser with a headline": f'<div class="related"><article><h1>Other</h1>{OTHER}</article></div><div>{ARTICLE_HTML}</div>',
    "long teaser aside": f"<aside><article><h1>Other</h1>{OTHER * 9}</article></aside><article>{ARTICLE_HTML}</article>",
    "unclosed aside": f"<aside>{MENU}<article>{ARTICLE_HTML}</article>",
    "custom elements": f"<app-root><article>{ARTICLE_HTML}<cookie-banner><p>{OTHER}</cookie-banner></article></app-root>",
    "labelled discussion": f'<article>{ARTICLE_HTML}<div aria-label="Comments">{OTHER}</div><p itemprop="comment">{OTHER}',
    "headed discussion": f"<article>{ARTICLE_HTML}<section><h3>12 Comments</h3>{COMMENT * 12}</section></article>",
    "slashes in tags": f'<article><div class="ad"/><script src="a"/>{ARTICLE_HTML}<script src=//b/>write("<p>No")</script>',
    "split body": f"<div>{MENU}</div><div><h1>Title</h1><div><p>{FIRST}<p>Short.</div><div><p>{SECOND}</div></div>",
    "cut short": f"<title>Tab</title><script>var end = '</p>';</script><!-- <p>No --><article>{ARTICLE_HTML[:-4]}<a hre",
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_extractor(spark.read.parquet(f"{sample_dir}/pages.parquet"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(model, layout):
    assert extract_texts([LAYOUTS[layout]], model) == [ARTICLE_TEXT]


@pytest.mark.parametrize(
    ("markup", "line"),
    [
        ("<p>Before <svg><text>Icon</text></svg> after.</p>", "Before after."),
        (
            "<p>Before <span hidden>gone <span>too</span></span><button>Copy</button> after.</p>",
            "Before after.",
        ),
        (
            '<p>Before <span class="inline-ad">Buy now</span> after.</p>',
            "Before after.",
        ),
        ("<p>Before <span hidden>never closed</p>", "Before"),
        ("<p>Before <button>cut short", "Before"),
        ('<pre>x = 1 <span class="token comment"># one</span></pre>', "x = 1 # one"),
        (
            "<p>Advertisement</p><p>Sponsored runs are popular.</p>",
            "Sponsored runs are popular.",
        ),
        ("<h2>Advertisement</h2>", "Advertisement"),
        (
            "<section><h2>Comments</h2><p>They start with a hash.</section>",
            "Comments\nThey start with a hash.",
        ),
        (
            "<p>Sent <relative-time>today</relative-time> at noon.</p>",
            "Sent today at noon.",
        ),
        ("<p>Last.</p>" + MENU.replace("Section", "<svg></svg>Section"), "Last."),
    ],
)
def test_removes_inline_boilerplate_without_splitting_block(model, markup, line):
    assert extract_texts([f"<article>{ARTICLE_HTML}{markup}"], model) == [
        f"{ARTICLE_TEXT}\n{line}"
    ]


def test_message_passing_matches_brute_force_marginals():
    rng = np.random.default_rng(1)
    initial_model = TreeModel.initial()
    model = TreeModel(
        rng.normal(size=initial_model.ties.shape),
        rng.normal(size=initial_model.weights.shape),
    )
    forest = Forest([PageTree("<nav>a</nav><article><h1>b</h1>c</article>")])
    potentials = model.log_potentials()
    evidence = forest.evidence @ model.weights
    states = np.array(
        [(*states, FRAME) for states in product(range(3), repeat=len(forest.kinds))]
    )
    is_content = states[:, :-1] == CONTENT
    pairwise_scores = potentials[
        forest.kinds, states[:, forest.parents], states[:, :-1]
    ].sum(axis=1)
    weights = np.exp(pairwise_scores + is_content @ evidence)
    assert model.content_marginals(forest) == pytest.approx(
        weights @ is_content / weights.sum()
    )


def test_training_labels_change_content_classification(spark):
    def make_labelled_page(seed):
        links = "\n".join(f"Section {n}" for n in range(5))
        return (
            f"<div>Welcome</div><article><p>{prose(seed, 2)}</p>{MENU}</article>",
            f"{prose(seed, 2)}\n{links}",
        )

    labelled_df = create_df(
        spark,
        "html string, wanted string",
        [
            *map(make_labelled_page, range(20)),
            (make_labelled_page(20)[0], None),
            (None, "x"),
        ],
    )
    source, expected = make_labelled_page(21)
    assert extract_texts([source], TreeModel.initial()) != [expected]
    assert extract_texts([source], train_extractor(labelled_df, "wanted")) == [expected]


def test_handles_edge_case_pages(spark):
    expected_by_source = {
        None: "",
        "": "",
        "<nav>Only a menu</nav>": "",
        f"<article></article>{COMMENTS_SECTION}": "",
        "1 < 2 without tags": "1 < 2 without tags",
        "<p title='a>b'>A&amp;B &lt;p&gt;\n\t&#233;<B>t</B>&eacute;&nbsp; </p></div><p>Twice<p>Twice": (
            "A&B <p> été\nTwice\nTwice"
        ),
        f"<p>&#{'9' * 5000};": "�",
        "<div>" * 3000 + "Deep": "Deep",
        "<article>" + f"<p>{FIRST}" * 5000: "\n".join([FIRST] * 5000),
    }
    sources = [*expected_by_source, *expected_by_source]
    pages = with_clashing_columns(
        create_df(spark, "n bigint, html string", list(enumerate(sources)))
    )
    extracted_df = pages.select("n", extract_main_text("html", train_extractor(pages)))
    assert collect_sorted_rows(extracted_df) == [
        (n, expected_by_source[source]) for n, source in enumerate(sources)
    ]
    assert (
        pages.limit(0)
        .select(extract_main_text("html", train_extractor(pages.limit(0))))
        .collect()
        == []
    )


def test_query_returns_article_text_for_each_page(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append(
            {
                "page_id": page["page_id"],
                "url": page["url"],
                "text": text,
                "n_chars": len(text),
            }
        )
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)
