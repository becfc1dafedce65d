"""Main text of web pages, chosen among the nodes of the page's element tree.

Boosted trees judge every element by its subtree's text and link density, its attribute tokens, its
depth and its siblings. The judgements are then decoded together: on the way from the root to any
text, a page enters the article at most once and leaves it at most once, so no ancestor and
descendant contradict each other. The trees are fitted on generated page layouts.
"""

from __future__ import annotations

import html
import random
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliniflow.llm.boosting import BoostedTrees, fit_boosted_trees
from cliniflow.llm.words import text_slices

_TOKEN = re.compile(
    r"<!--|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*+>"
    r"|<[a-zA-Z][^>]*+>")
_ATTRIBUTE = re.compile(r"(?i)\b(class|id|role|aria-label|itemprop)\s*=\s*"
                        r"(\"[^\"]*+\"|'[^']*+'|[^\s\"'>]++)")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
UNSEEN = set("""head title script style noscript template textarea select option button svg
iframe object canvas audio video datalist annotation annotation-xml""".split())
_RAW = set("title script style textarea noscript iframe".split())
INLINE = set("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small
span strike strong sub sup time tt u var wbr img math semantics mi mn mo ms mtext mspace mrow mfrac msqrt mroot
msub msup msubsup munder mover munderover mstyle mpadded mphantom menclose mtable mtr mtd""".split())
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
           "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "optgroup": {"option"}}
#: Elements that an element opened inside them never closes; for rows and cells, only the second.
_SCOPES = UNSEEN | set("""math ul ol dl table body html article section div aside main nav header footer
form""".split())
_TABLE_SCOPES = UNSEEN | {"table"}

#: Words in attributes, by the part of a page that they usually name.
PARTS = {
    "content": """article body content entry main post story text""",
    "menu": """breadcrumb breadcrumbs links menu nav navbar navigation pager pagination tabs toc
               toolbar""",
    "frame": """banner bottom copyright footer foot head header legal masthead top""",
    "side": """aside more popular recommended related side sidebar tags trending widget""",
    "advert": """ad ads advert advertisement adverts promo promotion sponsor sponsored""",
    "notice": """alert consent cookie cookies gdpr message modal notice overlay popup warning""",
    "form": """form login newsletter register search signup subscribe subscription""",
    "reader": """comment comments discussion disqus feedback replies reply respond responses
                 review reviews""",
    "social": """author bio byline date facebook follow meta share sharing social twitter""",
}
_PART_OF = {word: k for k, words in enumerate(PARTS.values()) for word in words.split()}
_TAGS = [{"p"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "dl"}, {"li", "dt", "dd"},
         {"table", "tr", "td", "th", "tbody"}, {"article"}, {"main"}, {"nav"}, {"header"}, {"footer"},
         {"aside"}, {"form", "fieldset", "label"}, {"div", "section"}, {"a"}, {"blockquote", "pre"},
         {"figure", "figcaption"}, {"body", "html"}]
_TAG_OF = {tag: k for k, tags in enumerate(_TAGS) for tag in tags}
#: What entering the article costs, in units of log-likelihood.
ENTRY = 0.5
_LINKED, _PARAGRAPHS = _TAG_OF["a"], _TAG_OF["p"]


class Page:
    """Elements in page order, each after its parent, and the page's pieces of text.

    ``pieces`` holds (element, text); element -1 marks a block boundary.
    """

    def __init__(self, source: str | None):
        self.parent, self.tags, self.attributes = [-1], ["html"], [""]
        self.pieces: list[tuple[int, str]] = []
        self._read(source or "")

    def _read(self, source: str) -> None:
        stack, unseen, at = [0], 0, 0
        # Where in the stack each tag is open, and where the scopes are.
        places: defaultdict[str, list[int]] = defaultdict(list)
        scopes, table_scopes = [0], [0]

        def close(k: int) -> None:
            nonlocal unseen
            for i in stack[k:]:
                unseen -= self.tags[i] in UNSEEN
                places[self.tags[i]].pop()
            del stack[k:]
            for own in (scopes, table_scopes):
                while own[-1] >= k:
                    own.pop()

        while True:
            found = _TOKEN.search(source, at)
            text = source[at:found.start() if found else len(source)]
            if text and not unseen:
                self.pieces.append((stack[-1], html.unescape(text)))
            if not found:
                break
            at = found.end()
            if found[0] == "<!--":
                end = source.find("-->", at)
                at = end + 3 if end >= 0 else len(source)
                continue
            if not found[2]:
                continue
            tag = found[2].lower()
            if tag not in INLINE:
                self.pieces.append((-1, " "))
            if found[1]:
                if places[tag]:
                    close(places[tag][-1])
                continue
            if tag in VOID or tag == "html":
                continue
            if tag not in INLINE:
                scope = (table_scopes if tag in ("td", "th", "tr") else scopes)[-1]
                ended = [places[t][-1] for t in _CLOSES.get(tag, set()) | {"p"}
                         if places[t] and places[t][-1] >= scope]
                if ended:
                    close(min(ended))
            self.parent.append(stack[-1])
            self.tags.append(tag)
            self.attributes.append(found[3])
            # Only drawings and formulas have elements that end in their own tag.
            if found[3].endswith("/") and (tag in ("svg", "math") or places["svg"] or places["math"]):
                continue
            if tag in _RAW:
                end = re.compile(f"</{tag}", re.I).search(source, at)
                at = end.start() if end else len(source)
            for own, tags in ((scopes, _SCOPES), (table_scopes, _TABLE_SCOPES)):
                if tag in tags:
                    own.append(len(stack))
            places[tag].append(len(stack))
            stack.append(len(self.tags) - 1)
            unseen += tag in UNSEEN

    def text(self, chosen: np.ndarray) -> str:
        """The pieces of the chosen elements, white space as single spaces."""
        return " ".join("".join(t for i, t in self.pieces if i < 0 or chosen[i]).split())


class Forest:
    """The elements of several pages in one table; ``levels`` lists them by depth, roots first."""

    def __init__(self, pages: list[Page]):
        sizes = [len(p.tags) for p in pages]
        self.first = np.cumsum([0, *sizes])
        self.page = np.repeat(np.arange(len(pages)), sizes)
        self.parent = np.concatenate([p.parent for p in pages]) + self.first[self.page]
        self.parent[self.first[:-1]] = self.first[:-1]
        self.tags = [t for p in pages for t in p.tags]
        self.attributes = [a for p in pages for a in p.attributes]
        self.pieces = [(first + i, text) for first, p in zip(self.first, pages)
                       for i, text in p.pieces if i >= 0]
        depth = []
        for p in pages:
            own = [0] * len(p.parent)
            for i, parent in enumerate(p.parent[1:], 1):
                own[i] = own[parent] + 1
            depth += own
        self.depth = np.array(depth)
        order = np.argsort(self.depth, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(self.depth))[:-1])

    def features(self) -> np.ndarray:
        """One row per element, about its subtree, its own attributes, its ancestors and siblings."""
        n, parent = len(self.tags), self.parent
        tag = np.array([_TAG_OF.get(t, len(_TAGS)) for t in self.tags])
        at = np.array([i for i, _ in self.pieces], np.int64)
        size = np.bincount(at, [len(t.strip()) for _, t in self.pieces], minlength=n)
        marks = np.bincount(at, [t.count(",") + t.count(".") for _, t in self.pieces], minlength=n)
        parts = np.zeros((n, len(PARTS)))
        for i, attributes in enumerate(self.attributes):
            for _, value in _ATTRIBUTE.findall(attributes) if attributes else ():
                for word in _WORD.findall(value):
                    if (k := _PART_OF.get(word.lower())) is not None:
                        parts[i, k] = 1
        kinds = np.eye(len(_TAGS) + 1)[tag]
        above = np.column_stack([parts, kinds])
        for level in self.levels[1:]:
            above[level] = np.maximum(above[level], above[parent[level]])
        linked = above[:, len(PARTS) + _LINKED] > 0
        fields = np.isin(tag, _TAG_OF["form"])
        below = np.column_stack([size, marks, size * linked, np.ones(n), tag == _PARAGRAPHS,
                                 tag == _LINKED, fields])
        for level in self.levels[:0:-1]:
            np.add.at(below, parent[level], below[level])
        text, marks, links, elements, paragraphs, anchors, fields = below.T
        root = self.first[self.page]
        _, group, alike = np.unique(parent * 64 + tag, return_inverse=True, return_counts=True)
        return np.column_stack([
            np.log1p(text), np.log1p(size), text / elements, links / np.maximum(text, 1),
            marks / np.maximum(text, 1), np.log1p(paragraphs), np.log1p(anchors), np.log1p(fields),
            text / np.maximum(text[root], 1), text / np.maximum(text[parent], 1), self.depth,
            np.bincount(parent, minlength=n)[parent], alike[group], parts, above, kinds])

    def decode(self, logits: np.ndarray) -> list[np.ndarray]:
        """The likeliest consistent choice: per page, which elements' own text is in the article.

        Every path from the root is before, in, then past the article; each part may be empty.
        Each entry costs, so an article is entered at the element that holds all of it.
        """
        yes, no = np.logaddexp(0, -logits), np.logaddexp(0, logits)
        cost, best = np.column_stack([no, yes, no]), np.zeros((len(logits), 3), np.int64)
        for level in reversed(self.levels):
            own = cost[level]
            for above in range(3):
                # The states open to a child of an element in state ``above``.
                change = own[:, above:] + ENTRY * ((above == 0) & (np.arange(above, 3) == 1))
                best[level, above] = above + change.argmin(axis=1)
                if level is not self.levels[0]:
                    np.add.at(cost[:, above], self.parent[level], change.min(axis=1))
        state = np.zeros(len(logits), np.int64)
        for level in self.levels[1:]:
            state[level] = best[level, state[self.parent[level]]]
        return np.split(state == 1, self.first[1:-1])


def _layout(r: random.Random) -> str:
    """A made-up page. ``x-part`` marks where the article starts and stops; features ignore it."""

    def words(lo: int, hi: int) -> str:
        out = ["".join(r.choices("abcdefghilmnoprstu", k=r.randint(1, 9)))
               for _ in range(r.randint(lo, hi))]
        return " ".join(w + r.choices(["", ",", "."], [12, 1, 1])[0] for w in out).capitalize() + "."

    def title(lo: int, hi: int) -> str:
        return words(lo, hi).replace(",", "").rstrip(r.choice(["", ".", "."]))

    def named(*parts: str) -> str:
        if r.random() < 0.2:
            return f' class="c{r.randint(1, 99)}"' if r.random() < 0.5 else ""
        word = r.choice(PARTS[r.choice(parts)].split())
        extra = r.choice(["", "", "-box", " block", "-wrap", "_inner", " col-4"])
        return f' {r.choice(["class", "class", "id"])}="{word}{extra}"'

    def links(n: int) -> str:
        items = [f'<a href="/{k}">{words(1, 4)[:-1]}</a>' for k in range(n)]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if r.random() < 0.7 else (
            r.choice([" | ", " ", ""]).join(items))

    def other(tags: str, parts: tuple[str, ...], inner: str) -> str:
        tag = r.choice(tags.split())
        name = "" if tag not in ("div", "section", "ul", "p") and r.random() < 0.5 else named(*parts)
        return f'<{tag}{name} x-part="other">{inner}</{tag}>'

    def paragraphs(lo: int, hi: int, most: int) -> str:
        return "".join(f"<p>{words(2, most)}</p>" for _ in range(r.randint(lo, hi)))

    def small() -> str:
        return r.choice([
            lambda: other("div div aside p", ("advert",), r.choice([words(3, 30), paragraphs(1, 2, 20)])),
            lambda: other("div div section", ("notice",), paragraphs(1, 2, 30) + "<button>OK</button>"),
            lambda: other("form div", ("form",), f"<p>{words(3, 15)}</p><label>{words(1, 3)}</label>"
                          "<input name=q><button>Go</button>"),
            lambda: other("aside div", ("side",), f"<h3>{title(1, 3)}</h3>" + r.choice(
                [links(r.randint(2, 8)), paragraphs(1, 3, 30)])),
            lambda: other("div p ul", ("social",), r.choice([links(3), words(2, 8)])),
        ])()

    def readers() -> str:
        one = lambda: f"<div{named('reader')}><b>{words(1, 2)}</b>{paragraphs(1, 2, 60)}</div>"
        return other("div section ul", ("reader",), f"<h3>{title(1, 3)}</h3>"
                     + "".join(one() for _ in range(r.randint(1, 6))))

    body = [f"<h1>{title(1, 12)}</h1>"] if r.random() < 0.85 else []
    for _ in range(r.choice([1, 1, 2, 4, 8, 14])):
        body.append(r.choices([
            lambda: f"<p>{words(1, 110)}</p>", lambda: f"<h2>{title(1, 8)}</h2><p>{words(4, 80)}</p>",
            lambda: "<ul>" + "".join(f"<li>{title(2, 20)}</li>" for _ in range(4)) + "</ul>",
            lambda: f"<p><b>{words(2, 20)}<br><p>{words(5, 100)}</p>",
            lambda: f"<blockquote><p>{words(5, 50)}</p></blockquote>",
            lambda: f'<p>{words(3, 30)} <a href="/x">{words(1, 4)}</a> <em>{words(2, 20)}</em></p>',
            lambda: "<table>" + f"<tr><td>{title(1, 6)}</td><td>{title(1, 6)}</td></tr>" * 3 + "</table>",
            lambda: f"<figure><img src=x><figcaption>{title(2, 12)}</figcaption></figure>",
            small], [10, 3, 1, 2, 1, 3, 1, 1, 2])[0]())
    if r.random() < 0.15:
        body.append(readers())
    tag = r.choice("article article main div div div section".split())
    name = "" if tag in ("article", "main") and r.random() < 0.6 else named("content")
    article = f'<{tag}{name} x-part="article">{"".join(body)}</{tag}>'
    above = [other("header div", ("frame",), r.choice([words(1, 6), f"<h1>{title(1, 4)}</h1>"
                                                        + links(4)])) if r.random() < 0.5 else "",
             other("nav nav div ul", ("menu",), links(r.randint(3, 12))) if r.random() < 0.85 else ""]
    above += [small() for _ in range(r.choice([0, 1, 1, 2]))]
    below = [small() for _ in range(r.choice([0, 0, 1, 2]))]
    below += [readers()] if r.random() < 0.35 else []
    below += [other("footer footer div", ("frame",), r.choice([words(3, 30), f"<p>{words(3, 20)}</p>"
                                                                + links(5)]))] if r.random() < 0.85 else []
    r.shuffle(above)
    page = "".join(above) + article + "".join(below)
    if r.random() < 0.4:
        page = f"<div{r.choice([' id=page', ' class=wrapper', ''])}>{page}</div>"
    return f"<html><head><title>{words(2, 6)}</title></head><body>{page}</body></html>"


def fit_main_text(pages: int = 800, seed: int = 7) -> BoostedTrees:
    """Fit the element classifier on generated layouts; takes a few seconds on the driver."""
    r, rows, labels = random.Random(seed), [], []
    for _ in range(pages):
        page = Page(_layout(r))
        inside = [False] * len(page.tags)
        for i, attributes in enumerate(page.attributes):
            inside[i] = ('x-part="article"' in attributes
                         or (inside[page.parent[i]] if i else False) and "x-part" not in attributes)
        rows.append(page)
        labels += inside
    return fit_boosted_trees(Forest(rows).features(), np.array(labels, float), trees=50)


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """The article text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored and every row is kept.
    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by one space in page order. A page without an article, or null, has the empty text.
    """
    model = model or fit_main_text()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources = batch.column(2).to_pylist()
            for i, j in text_slices(sources):
                parsed = [Page(s) for s in sources[i:j]]
                forest = Forest(parsed)
                chosen = forest.decode(model.logits(forest.features()))
                texts = [p.text(own) for p, own in zip(parsed, chosen)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:j], batch.column(1)[i:j], pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())],
                    names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def page_texts_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Main text of every page of ``pages``."""
    return extract_main_text(spark.read.parquet(f"{tables_root}/pages.parquet"))
