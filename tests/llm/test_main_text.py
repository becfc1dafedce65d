"""Main text of pages: made-up layouts, odd markup and the sample pages."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest

from cliniflow.llm.main_text import Forest, Page, extract_main_text, fit_main_text

LONG = "This is a fairly long sentence of the article, with several words in it. "


@pytest.fixture(scope="module")
def model():
    return fit_main_text()


def test_sample_pages(spark, sf001, model):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    found = {r["page_id"]: r for r in extract_main_text(pages, model).collect()}
    right = 0
    for page in pages.collect():
        inner = re.search(r"<article>(.*)</article>", page["html"], re.S)[1]
        inner = re.sub(r"<[^>]+>", "", re.sub(r"<(?:/?p|br|/?h1)>", " ", inner))
        right += found[page["page_id"]]["text"] == " ".join(html.unescape(inner).split())
        assert found[page["page_id"]]["n_chars"] == len(found[page["page_id"]]["text"])
    assert right >= 0.98 * len(found)


def test_layout_without_landmarks(spark, model):
    page = f"""<html><head><title>T</title></head><body><div id="top-nav"><a href=1>Home</a> <a
        href=2>News</a></div><div class="cookie-notice"><p>We use cookies.</p></div>
        <div class="post-content"><h1>A title&nbsp;here</h1><p>{LONG * 4}</p><p>{LONG}&lt;b&gt;</p>
        <script>document.write("<p>no</p>")</script><p>{LONG * 3}</div>
        <div class="comments"><h3>Comments</h3><div class="comment"><p>{LONG}</p></div></div>
        <div class="footer">Copyright</div></body></html>"""
    rows = extract_main_text(spark.createDataFrame([(1, "u", page)], "page_id long, url string, "
                                                   "html string"), model).collect()
    assert rows[0]["text"] == " ".join(
        f"A title here {LONG * 4} {LONG}<b> {LONG * 3}".split())


def test_odd_pages(spark, model):
    sources = [None, "", "<", "<div", "plain text", "<!-- open", "<p a='<p>x", "</p></p>", "<b>" * 3000,
               "<div>" * 3000 + "x", "<p>" + "long " * 100_000, "<script>", "&#0;&#x110000;&bad;"]
    table = spark.createDataFrame([(i, None, s, "x") for i, s in enumerate(sources)],
                                  "page_id long, url string, html string, text string")
    rows = extract_main_text(table, model).collect()
    assert len(rows) == len(sources) and rows[0]["text"] == ""
    assert extract_main_text(table.limit(0), model).count() == 0


@pytest.mark.parametrize("unseen", [
    "<select>" + "<option>Country" * 300 + "</select>",
    "<select>" + "<optgroup label=x><option>Country" * 300 + "</select>",
    "<svg><g>" + '<path d="M0 0"/>' * 300 + "<text>label</text></g></svg>",
    "<svg><g>" + '<path d="M0 0">' * 300 + "</g></svg>", '<svg class="icon"/>', "<svg><style/></svg>"])
def test_text_after_lists_and_drawings_stays(unseen):
    page = Page(f"<div><p>before {unseen} after</p></div>end")
    assert page.text(np.ones(len(page.tags), bool)) == "before after end"
    assert [page.tags[i] for i, t in page.pieces if i >= 0 and t.strip()] == ["p", "div", "html"]


def test_formulas_are_text_of_their_sentence():
    formula = ("<math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></mrow>"
               "<annotation encoding='tex'>E=mc^2</annotation></semantics></math>")
    page = Page(f"<p>The law {formula} holds.</p>")
    assert page.text(np.ones(len(page.tags), bool)) == "The law E=mc2 holds."
    page = Page("<div><p>before <math>" + "<mspace/>" * 300 + "</math> after</p></div>end")
    assert page.text(np.ones(len(page.tags), bool)) == "before after end"
    assert [page.tags[i] for i, t in page.pieces if i >= 0 and t.strip()] == ["p", "p", "html"]


@pytest.mark.parametrize("inner", ["<b>", "<x-part>", "<b><i>"])
def test_an_end_tag_closes_its_element_at_any_depth(inner):
    page = Page(f"<article>{inner * 300}text</article><footer>foot</footer>")
    assert page.parent[page.tags.index("footer")] == 0


def test_open_cells_and_items_end_with_the_next():
    page = Page("<table>" + "<tr><td>a<td><table><tr><td>b</table>c" * 100 + "</table><ul>"
                + "<li><p>d" * 100 + "</ul>")
    above = {(tag, page.tags[page.parent[i]]) for i, tag in enumerate(page.tags) if i}
    assert above == {("table", "html"), ("tr", "table"), ("td", "tr"), ("table", "td"),
                     ("ul", "html"), ("li", "ul"), ("p", "li")}


def test_choices_never_contradict_each_other():
    r = np.random.default_rng(1)
    page = Page("<div><p>a<b>b</b></p><div><p>c</p><p>d<i>e</i></p></div></div>" * 9)
    forest = Forest([page, page])
    for chosen in forest.decode(r.normal(0, 3, len(forest.tags))):
        for i, own in enumerate(chosen):
            above = []
            while i:
                i = page.parent[i]
                above.append(bool(chosen[i]))
            # Once in the article and then past it, a path does not enter again.
            assert not (own and True in above and not above[0])
