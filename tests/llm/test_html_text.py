"""Tests for HTML main-text extraction. All pages defined in this file are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from driftloom.llm.boosting import BoostedTrees
from driftloom.llm.dom import Forest, Page, NodeRole
from driftloom.llm.html_text import (
    decode,
    extract_main_text,
    iter_main_texts,
    train_extractor,
)
from driftloom.llm.jobs import page_texts
from driftloom.llm.layouts import generate_example_pages
from tests.helpers import assert_rows

PAGE_SCHEMA = "page_id long, url string, html string"
TITLE = "The harbour reopens after the storm"
FIRST_PARAGRAPH = "Boats returned on Monday, three weeks after the breakwater gave way in a night of gales."
SECOND_PARAGRAPH = "Repairs cost less than feared, the council said, and the ferry will resume in spring."
BOILERPLATE_TEXT = "I have lived here for thirty years and never saw anything like it, what a winter that was."
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "Sport", "Weather")
)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"

UNSEEN_LAYOUTS = [
    f"<header><h1>Coast Post</h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header><main><article>{ARTICLE_HTML}"
    f'</article><section id="comments"><h2>Comments</h2>{f"<article><p>{BOILERPLATE_TEXT}</p></article>" * 12}'
    f"</section></main><aside><p>{BOILERPLATE_TEXT}</p></aside><footer><p>All rights reserved.</p></footer>",
    f'<div id="cookieBanner">We use cookies. <button>OK</button></div><ul>{NAV_LINKS_HTML}</ul>'
    f'<div class="post"><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><div class="ad-slot"><p>{BOILERPLATE_TEXT}</p></div>'
    f"<p>{SECOND_PARAGRAPH}</p><form><p>Get our letter every week</p><input></form></div>"
    f'<div class="userComments"><div><p>{BOILERPLATE_TEXT}</p></div></div>',
    f'<body class="has-sidebar"><form><table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}'
    f'<tr><td class="footer">Coast Post, all rights reserved</table></form>',
    f'<div class="x1"><ul>{NAV_LINKS_HTML}</ul></div><div class="x2">{ARTICLE_HTML}</div>'
    f'<div class="x3">{f"<div><div><a href=/u>reader</a></div><p>{BOILERPLATE_TEXT}</p></div>" * 3}</div>'
    '<div class="x4">Coast Post 2024</div>',
    f"<article><header><h1>{TITLE}</h1></header><section><p>{FIRST_PARAGRAPH}</p></section><aside>{BOILERPLATE_TEXT}"
    f"</aside><section><p>{SECOND_PARAGRAPH}</p></section><footer><a href=/t>Tags</a></footer></article>",
    f"<nav><ul>{NAV_LINKS_HTML}</ul></nav>{ARTICLE_HTML}<footer>Coast Post</footer>",
    ARTICLE_HTML,
]


@pytest.fixture(scope="module")
def model(spark, sample_data):
    return train_extractor(spark.read.parquet(f"{sample_data}/pages.parquet"))


@pytest.mark.parametrize("page", UNSEEN_LAYOUTS, ids=range(len(UNSEEN_LAYOUTS)))
def test_extracts_article_from_handwritten_layouts(model, page):
    assert list(iter_main_texts([page], model)) == [
        f"{TITLE}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    ]


def test_held_out_layouts_are_extracted_accurately(model):
    pages, expected_texts = zip(*generate_example_pages(300, seed=1), strict=True)
    actual, expected = (
        {
            (page_index, line)
            for page_index, text in enumerate(texts)
            for line in text.split("\n")
        }
        for texts in (iter_main_texts(pages, model), expected_texts)
    )
    assert len(actual & expected) > 0.97 * max(len(actual), len(expected))


def test_extracts_article_from_every_sample_page(spark, data_root):
    def extract_article(page_html):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = pq.read_table(data_root / "sf0.1" / "pages.parquet").to_pylist()
    articles = [
        (page["page_id"], page["url"], extract_article(page["html"])) for page in pages
    ]
    assert_rows(
        page_texts(spark, str(data_root / "sf0.1")),
        [(*row, len(row[2])) for row in articles],
    )


def test_splits_blocks_decodes_entities_and_collapses_whitespace():
    page = Page(
        "<title>no</title><script>'</p>'</script><p> a\n <b>b</b>c &amp;&#33;<br>d<p hidden>no"
        '<div>e<span style="display: none">no</span></i><!-- no --><![odd]>f<li>g<li>h</div>i'
    )
    assert list(page.texts.values()) == ["a bc &!", "d", "ef", "g", "h", "i"]


@pytest.mark.parametrize(
    "insert",
    [
        "<button><div>no</div></button>b",
        "<noscript><p>no</p></noscript>b",
        "<svg><g><path/><text>no</text></g></svg>b",
        "<select><option>no<option>no</select>b",
        "<video><source>no</video>b",
        "<glossary-term>b</glossary-term>",
        "<math><mi>b</mi><annotation>no</annotation></math>",
    ],
)
def test_inline_element_does_not_split_block_or_leak_hidden_text(insert):
    for tag in ("p", "li", "div"):
        assert list(Page(f"<{tag}>a {insert} c</{tag}>d").texts.values()) == [
            "a b c",
            "d",
        ]


def test_custom_elements_outside_text_are_blocks():
    page = Page("<site-menu>a</site-menu> <site-story>b</site-story>")
    assert list(page.texts.values()) == ["a", "b"]


def test_decode_returns_highest_scoring_valid_mask():
    forest = Forest.of([Page("<div><p>a</p><p>b<br>c</p><div></div></div>d")])
    elements = np.flatnonzero(forest.role != NodeRole.TEXT)
    valid_masks = [
        mask
        for mask in map(np.array, product([False, True], repeat=len(forest.parent)))
        if mask[forest.parent[mask]].all()
        and set(elements[mask[elements]]) <= set(forest.parent[1:][mask[1:]])
    ]
    for logits in np.random.default_rng(0).normal(0, 2, (200, len(forest.parent))):
        assert (decode(forest, logits) == max(valid_masks, key=logits.dot)).all()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(6000, 4)).astype(np.float32)
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)
    trees = BoostedTrees.fit(features[:4000], labels[:4000])
    assert ((trees.logits(features[4000:]) > 0) == labels[4000:]).mean() > 0.96


def test_extractor_learns_from_custom_labels(table):
    labels = enumerate(f"wanted {i}" for i in range(60))
    rows = [
        (i, None, f"<nav>{text}</nav><article>{ARTICLE_HTML}</article>", text)
        for i, text in labels
    ]
    pages = table(f"{PAGE_SCHEMA}, main string", rows)
    extracted = extract_main_text(
        pages, train_extractor(pages, truth="main", layouts=1)
    )
    assert_rows(extracted.select("text"), [row[3:] for row in rows])


def test_handles_edge_case_pages(table):
    long_html = f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}</article>"
    nested_html = "<div>" * 5000 + f"<article><p>{FIRST_PARAGRAPH}&#{'9' * 5000};"
    rows = [
        (1, None, None),
        (1, None, None),
        (None, "u", ""),
        (2, "u", long_html),
        (3, "u", nested_html),
    ]
    pages = table(PAGE_SCHEMA, rows).selectExpr(
        "*", "'x' AS text", "1 AS n_chars", "2 AS truth"
    )
    texts = ["", "", "", "\n".join([FIRST_PARAGRAPH] * 20_000), f"{FIRST_PARAGRAPH}�"]
    expected = [
        (*row[:2], text, len(text)) for row, text in zip(rows, texts, strict=True)
    ]
    assert_rows(extract_main_text(pages, train_extractor(pages)), expected)
    assert extract_main_text(
        pages.limit(0), train_extractor(pages.limit(0), layouts=5)
    ).isEmpty()
