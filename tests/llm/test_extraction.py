"""Tests for main text extraction. All pages defined here are synthetic."""

from __future__ import annotations

import re
import time
from html import unescape
from itertools import compress, product
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.llm.site_pages import SITES
from tests.support import assert_same_rows, create_df, read_rows
from tickertide.llm.dom import DomForest
from tickertide.llm.extraction import (
    decode_tree,
    extract_main_text,
    fit_extractor,
    extract_page_texts,
)
from tickertide.llm.node_features import NodeTable
from tickertide.llm.queries import page_texts

TITLE = "Harbour bridge reopens"
FIRST = "The bridge reopened on Monday, after a year of repairs. Traffic was light all morning."
SECOND_PARAGRAPH = "Engineers replaced the cables, the deck and the lights. The work cost less than planned."
ARTICLE = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND_PARAGRAPH}</p>"
NAV_LINKS = "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/s'>Sport</a></ul>"
USER_COMMENT = "<p>I drove over it today, and I must say that it was worth the long wait. Well done.</p>"
LAYOUTS = {
    "semantic": f"<header><h1>Daily</h1><nav>{NAV_LINKS}</nav></header><main><article>{ARTICLE}</article>"
    f"<aside>{USER_COMMENT}</aside></main><footer>{USER_COMMENT}</footer>",
    "classes": f"<div id='topMenu'>{NAV_LINKS}</div><div class='cookie-bar'>We use cookies.</div>"
    f"<div class='post-body'>{ARTICLE}</div><div id='comments'>{USER_COMMENT * 6}</div>"
    "<div class='site-footer'>All rights reserved.</div>",
    "bare": f"<div>{NAV_LINKS}</div><div><div>{ARTICLE}</div></div><div><a href='/c'>Contact</a></div>",
    "table": f"<table><tr><td>{NAV_LINKS}<td>{ARTICLE}</table>",
    "interrupted": f"<article><h1>{TITLE}</h1><p>{FIRST}<div class='ad-slot'>{USER_COMMENT}</div>"
    f"<form><label>Your address</label><button>Send</button></form><p>{SECOND_PARAGRAPH}"
    f"<section class='comments'><article>{USER_COMMENT}</article></section></article>",
    "misleading wrapper": f"<form><div class='has-sidebar'><nav>{NAV_LINKS}</nav><article>{ARTICLE}"
    f"</article><div class='sidebar'>{NAV_LINKS}</div></div></form>",
    "nothing else": ARTICLE,
    "a fact as a class": f"<nav>{NAV_LINKS}</nav><div class='post has-comments'>{ARTICLE}</div>",
    "a topic as a class": f"<article class='post tag-social-media'>{ARTICLE}</article>"
    + f"<div class='comment'>{USER_COMMENT}</div>" * 5,
    "a sponsored story": f"<article class='sponsored'>{ARTICLE}</article>"
    f"<div id='comments'>{USER_COMMENT * 5}</div>",
    "inline adverts": f"<article><h1>{TITLE}</h1><ins class='advert'>Buy a boat today.</ins>"
    f"<p>{FIRST[:30]}<span class='ad'>Buy <span>two</span> boats</span>{FIRST[30:]}</p>"
    f"<p>{SECOND_PARAGRAPH[:-1]}<span hidden>, we hope</span>.</p></article>",
    "custom elements": f"<app-root><article>{ARTICLE}<cookie-notice class='cookie'>We use cookies."
    f"</cookie-notice><share-bar><p>Tell your friends.</p></share-bar></article></app-root>",
}


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )


def extract_text_blocks(html: str) -> list[str]:
    return [text for text in DomForest([html]).texts if text]


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(pages(spark, [(1, None, None), (None, None, "")]))


def test_extracts_articles_from_sample_pages(spark, tables):
    expected = []
    for page_id, url, html in read_rows(tables, "pages"):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        texts = (
            " ".join(unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        text = "\n\n".join(filter(None, texts))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_texts(spark, tables), expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert extract_page_texts([LAYOUTS[layout]], model) == [
        f"{TITLE}\n\n{FIRST}\n\n{SECOND_PARAGRAPH}"
    ]


@pytest.mark.parametrize("outer", ["article", "div class='post'"])
@pytest.mark.parametrize(
    "part",
    [
        f"<section id='side-effects'><h2>Side effects</h2>{USER_COMMENT}</section>",
        f"<section id='side-effects'>{USER_COMMENT}</section>",
        f"<h2 id='ad-hoc-repairs'>Ad hoc repairs</h2>{USER_COMMENT}",
        NAV_LINKS,
        f"<h2>Sources</h2>{NAV_LINKS}{USER_COMMENT}",
        "<pre>load = 3 <span class='comment'># in tons</span></pre>",
    ],
)
def test_keeps_article_sections_with_boilerplate_like_names_or_links(
    model, outer, part
):
    html = f"<nav>{NAV_LINKS}</nav><{outer}>{ARTICLE}{part}</{outer.split()[0]}><footer>Daily</footer>"
    fragments = re.split("</?(?:h1|h2|p|li|pre)\\b[^>]*>", ARTICLE + part)
    texts = filter(None, (re.sub("<.*?>", "", fragment) for fragment in fragments))
    assert extract_page_texts([html], model) == ["\n\n".join(texts)]


def test_generalizes_to_most_unseen_site_layouts(model):
    extracted = extract_page_texts([html for html, _ in SITES.values()], model)
    mismatches = [
        name
        for name, text in zip(SITES, extracted, strict=True)
        if text != SITES[name][1]
    ]
    assert all(extracted) and len(mismatches) <= len(SITES) // 4, mismatches


def test_learns_site_specific_class_names_from_crawl_or_labels(spark, model):
    def make_page(class_name, label=""):
        return f"<article>{ARTICLE}<div class='{class_name}' {label}>{USER_COMMENT}</div></article>"

    crawl_rows = [
        (n, None, f"<p class='werbung'>{n}</p><article>{ARTICLE}</article>")
        for n in range(9)
    ]
    labelled_html = "<body data-extraction-label=main>" + make_page(
        "réclame", "data-extraction-label=other"
    )
    labelled_df = pages(spark, [(n, None, labelled_html) for n in range(9)])
    site_model = fit_extractor(pages(spark, crawl_rows), labelled=labelled_df)
    unseen_pages = [make_page("werbung"), make_page("réclame"), make_page("zitat")]
    assert ["I drove" in text for text in extract_page_texts(unseen_pages, model)] == [
        True,
        True,
        True,
    ]
    assert [
        "I drove" in text for text in extract_page_texts(unseen_pages, site_model)
    ] == [False, False, True]


def test_ignores_label_attributes_in_crawled_pages(spark):
    def compute_logits(label):
        html = f"<nav data-extraction-label={label}>{NAV_LINKS}</nav>"
        extractor = fit_extractor(
            pages(spark, [(1, None, html)]), composed_pages=20, nodes_per_page=9
        )
        return extractor.trees.logits(NodeTable(DomForest([html])).features())

    assert np.array_equal(compute_logits("main"), compute_logits("other"))


def test_decode_tree_excludes_block_with_zero_logit():
    assert decode_tree([-1, 0, 0], [False, True, True], [0.0, 1.0, 0.0]) == [
        True,
        True,
        False,
    ]


def test_extracts_text_blocks_from_malformed_html():
    html = (
        "<title>t</title><script>'</p>'</script><!-- <p>no --><P title='a>b'>x &lt; <b>y</b>z<br>"
        "1 < 2&#33;<div>a\n <p hidden>no<p>b</div>c</p></span><h2>d</h3>e<a href='cut"
    )
    assert extract_text_blocks(html) == ["x < yz 1 < 2!", "a", "b", "c", "d", "e"]
    assert extract_text_blocks(f"&#{'9' * 5000};") == ["�"]
    assert extract_text_blocks(f"&#{'0' * 5000}65;&#x{'0' * 5000}42;&#{'0' * 20};") == [
        "AB�"
    ]


def test_decode_tree_finds_optimal_consistent_labelling():
    rng = Random(0)
    for _ in range(200):
        parents = [-1, *(rng.randrange(node) for node in range(1, 8))]
        children = [[n for n in range(8) if parents[n] == node] for node in range(8)]
        is_text = [not child_ids and rng.random() < 0.8 for child_ids in children]
        logits = [rng.gauss(0, 2) for _ in parents]
        consistent_masks = [
            list(mask)
            for mask in product([False, True], repeat=8)
            if all(
                is_text[n] or mask[n] == any(mask[c] for c in children[n])
                for n in range(8)
            )
        ]
        scores = [sum(compress(logits, mask)) for mask in consistent_masks]
        assert (
            decode_tree(parents, is_text, logits)
            == consistent_masks[scores.index(max(scores))]
        )


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "</div><b>",
        "<a b='",
        "<!--",
        "<svg ",
        "<li><ul>x",
        "<i class=ad> ",
        "<a-ad>x",
    ],
)
def test_processes_pathological_html_in_linear_time(model, piece):
    start_time = time.process_time()
    extract_page_texts([piece * 60_000], model)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows(spark, model):
    long_html = f"<nav>{NAV_LINKS}</nav><article>{f'<p>{FIRST}' * 30_000}<p>{SECOND_PARAGRAPH}</article>"
    article_text = f"{TITLE}\n\n{FIRST}\n\n{SECOND_PARAGRAPH}"
    rows = [(1, "u", None), (2, "u", ""), (3, "u", f"<nav>{NAV_LINKS}</nav>")]
    rows += [(None, None, ARTICLE), (None, None, ARTICLE), (4, "u", long_html)]
    assert_same_rows(
        extract_main_text(pages(spark, rows), model),
        [
            (1, "u", ""),
            (2, "u", ""),
            (3, "u", ""),
            (None, None, article_text),
            (None, None, article_text),
        ]
        + [(4, "u", f"{FIRST}\n\n" * 30_000 + SECOND_PARAGRAPH)],
    )


def test_empty_table(spark):
    empty_df = pages(spark, [])
    assert extract_main_text(
        empty_df, fit_extractor(empty_df, composed_pages=20)
    ).isEmpty()
