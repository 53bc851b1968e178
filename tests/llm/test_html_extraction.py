"""Main-text extraction: message passing against enumeration, and made-up pages in layouts that training does not have."""

from itertools import product

import pytest

from tempora.llm.html_extraction import ContentModel, PageTree, extract_main_text, main_text, train
from tempora.llm.html_layouts import labelled_pages

STORY = "The council met on Tuesday to discuss the plans for a new bridge. It will open next year."


@pytest.fixture(scope="module")
def model():
    return train(labelled_pages())


def test_marginals_equal_sums_over_all_labellings():
    model = ContentModel({"a": (0.2, 0.7), "b": (0.6, 0.1)}, [[0.8, 0.2], [0.3, 0.7]], [0.6, 0.4])
    parents, features = [-1, 0, 0, 1, 1, 2], [["a"], ["b"], [], ["a", "b"], ["a"], ["b", "b"]]
    weight, kept = 0.0, [0.0] * 6
    for labels in product((0, 1), repeat=6):
        p = model.root[labels[0]]
        for i, label in enumerate(labels):
            for name in features[i]:
                p *= model.emit[name][label]
            if i:
                p *= model.pass_on[labels[parents[i]]][label]
        weight += p
        kept = [k + p * label for k, label in zip(kept, labels)]
    assert model.marginals(parents, features) == pytest.approx([k / weight for k in kept])


@pytest.mark.parametrize("page", [
    "<div class='top-nav'><a href='/'>Home</a> <a href='/x'>News</a></div><div class='blog-post'><p>{0}</p><p>{0}</p></div>"
    "<div id='comments-section'><p>{0}</p></div><div class='site-footer'>{0}</div>",
    "<header><h2>Site</h2></header><article class='news'><p>{0}<p>{0}</article><aside><p>{0}</p></aside><footer>(c)</footer>",
    "<p>{0}</p>\n<p>{0}",
])
def test_unseen_layouts(model, page):
    assert main_text(f"<html><head><title>t</title></head><body>{page.format(STORY)}", model) == f"{STORY}\n{STORY}"


@pytest.mark.parametrize("start", ["<p>", "", "<span>", "<svg><title>icon</title></svg><p>"])
def test_a_head_without_end_tag_ends_where_content_begins(start):
    head = "<head><meta charset='utf-8'>\n<title>T</title><noscript><img></noscript><script>var a;</script>"
    runs = PageTree(f"{head}{start}{STORY}").runs
    assert runs == PageTree(f"{head}</head><body>{start}{STORY}").runs
    assert "".join(runs[-1][1]) == STORY


def test_a_page_without_head_end_and_body_keeps_its_text(model):
    assert main_text(f"<head><title>T</title><p>{STORY}", model) == STORY


def test_references_scripts_and_white_space(model):
    page = "<article><h1>A&amp;B</h1><p>caf&eacute;\n\t  &#8211; <b>now<br>open<script>var p = '</p>';</script></p><!-- no --></article>"
    assert main_text(page, model) == "A&B\ncafé – now open"


def test_rows_without_text(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<nav><a href='/'>x</a></nav>"), (3, "u", f"<article><p>{STORY}</article>")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    assert [r.text for r in found.orderBy("page_id", "text").collect()] == ["", "", "", STORY]
    assert extract_main_text(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0
