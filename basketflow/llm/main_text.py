"""Main text of web pages by boosted trees over DOM nodes.

Every block element of a page gets features of its subtree (text, link and tag
density), its attribute tokens and those of its ancestors, its depth and its
siblings.  Gradient-boosted trees estimate whether it holds main text.  The page is
then decoded as a whole: an element can only be kept inside a kept one, and of all
such choices the likeliest is taken, so no element contradicts its ancestors.

The trees are fitted on pages composed for that purpose: text of at most
``SAMPLE_PAGES`` given pages is set into layouts whose parts are known (menus,
sidebars, notices, adverts, forms, comments and so on).  Every page is extracted.

Text keeps page order; character references are decoded, white space inside a
block becomes one space, and blocks are joined by an empty line.  Null and empty
pages, and pages without main text, give "".
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import escape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions.trees import TreeArrays, tree_arrays

SAMPLE_PAGES = 200      # given pages whose text the training pages are made of, at most
TRAINING_PAGES = 400
BOOSTING = {"maxIter": 12, "maxDepth": 4, "stepSize": 0.3, "seed": 5}

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style template noscript textarea select svg iframe object".split())
BLOCKS = frozenset(
    "html body address article aside blockquote button center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split()) | HIDDEN
# Tags that may come before the body; any other one, and text, ends an open head and begins a body.
HEAD_TAGS = frozenset("html head body frameset title meta link base script style template noscript".split())
# An opening tag on the left ends an open one on the right, unless one of the last group lies between.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
        "td": ("td th", "tr table"), "th": ("td th", "tr table")}


class Page(HTMLParser):
    """Block elements of a page in order, and its text with the element that holds it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.tokens, self.marks = ["#page"], [-1], [frozenset()], [None]
        self.text: list[tuple[int, str | None]] = []   # None: a block begins or ends
        self.links: list[bool] = []
        self.n_tags = [0]
        self.open: list[tuple[str, int]] = [("#page", 0)]
        self.feed(html)
        self.close()

    def _leave(self, tags, barriers=()) -> None:
        """Close the innermost open element among ``tags``, if no barrier comes first."""
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in tags:
                if any(t in BLOCKS for t, _ in self.open[k:]):
                    self.text.append((0, None))
                    self.links.append(False)
                del self.open[k:]
                return
            if self.open[k][0] in barriers:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self._leave({"head"})
        elif tag not in HEAD_TAGS:
            self._begin_body()
        if tag in ENDS:
            self._leave(*[set(x.split()) for x in ENDS[tag]])
        elif tag in BLOCKS:
            self._leave({"p"}, {"button", "td", "th", "table"})
        block = self.open[-1][1]
        self.n_tags[block] += 1
        if tag in BLOCKS and tag not in VOID:
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower())
            self.tags.append(tag)
            self.parents.append(block)
            self.tokens.append(frozenset([f"<{tag}>", *words]))
            self.marks.append(dict(attrs).get("data-main"))
            self.n_tags.append(0)
            block = len(self.tags) - 1
        if tag in BLOCKS or tag == "br":
            self.text.append((block, None if tag in BLOCKS else " "))
            self.links.append(False)
        if tag not in VOID:
            self.open.append((tag, block))

    def _begin_body(self) -> None:
        """Open the body that a page leaves out, unless something else is open."""
        if self.open[-1][0] == "head" or self.tags[self.open[-1][1]] in ("#page", "html"):
            self.handle_starttag("body", [])

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._leave({tag})

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "title":
            return
        if not data.isspace():
            self._begin_body()
        if not any(t in HIDDEN for t, _ in self.open):
            self.text.append((self.open[-1][1], data))
            self.links.append(any(t == "a" for t, _ in self.open))

    def features(self, evidence: dict[str, float]) -> np.ndarray:
        """One row per block element; ``evidence``: log-odds of main text for each token."""
        n = len(self.tags)
        own = np.zeros((n, 5))  # characters, in links, full stops and commas, pieces of text, tags
        own[:, 4] = self.n_tags
        for (node, text), linked in zip(self.text, self.links):
            if text and not text.isspace():
                size = len(text)
                own[node, :4] += size, size * linked, text.count(".") + text.count(","), 1
        depth, children, place = np.zeros(n), np.zeros(n), np.zeros(n)
        said = np.zeros((n, 4))  # tokens' evidence: own sum, least and greatest on the way down, the parent's
        for i in range(1, n):
            up = self.parents[i]
            depth[i], place[i] = depth[up] + 1, children[up]
            children[up] += 1
            values = [evidence.get(t, 0.0) for t in self.tokens[i]]
            said[i] = sum(values), min(said[up, 1], *values), max(said[up, 2], *values), said[up, 0]
        sums = own.copy()
        for i in range(n - 1, 0, -1):
            sums[self.parents[i]] += sums[i]
        parents, chars, alike = np.maximum(self.parents, 0), sums[:, 0], Counter(zip(self.parents, self.tags))
        return np.column_stack([
            said, np.log1p(chars), np.log1p(own[:, 0]), chars / (sums[:, 4] + 1), sums[:, 1] / (chars + 1),
            sums[:, 2] / (chars + 1), chars / (sums[:, 3] + 1), chars / (chars[parents] + 1),
            depth, place, children[parents], [alike[k] for k in zip(self.parents, self.tags)]])

    def labels(self) -> np.ndarray:
        """Whether a marked training page's elements hold main text."""
        main = np.zeros(len(self.tags), bool)
        inside: list[bool] = []
        for up, mark in zip(self.parents, self.marks):
            inside.append(mark == "1" if mark else up >= 0 and inside[up])
        for node, text in self.text:
            main[node] |= bool(text and text.strip()) and inside[node]
        for i in range(len(main) - 1, 0, -1):
            main[self.parents[i]] |= main[i]
        return main

    def decode(self, probability: np.ndarray) -> str:
        """Text of the likeliest set of elements in which each lies inside a kept one."""
        p = np.clip(probability, 1e-6, 1 - 1e-6)
        keep, drop = np.log(p), np.log(1 - p)
        for i in range(len(p) - 1, 0, -1):
            keep[self.parents[i]] += max(keep[i], drop[i])
            drop[self.parents[i]] += drop[i]
        kept = [True]
        for i in range(1, len(p)):
            kept.append(kept[self.parents[i]] and keep[i] > drop[i])
        blocks, block = [], []
        for node, text in [*self.text, (0, None)]:
            if text is None:
                blocks.append(" ".join("".join(block).split()))
                block = []
            elif node and kept[node]:
                block.append(text)
        return "\n\n".join(filter(None, blocks))


# Layout parts of the training pages: elements that are not main text, and those that hold it.
ASIDE_PARTS = {
    "menu": "<nav>|<nav class='navbar'>|<div class='menu'>|<div id='nav'>|<ul class='breadcrumb'>|<div class='navigation'>",
    "header": "<header>|<div id='header'>|<div class='site-header'>|<div class='masthead'>|<header class='topbar'>",
    "footer": "<footer>|<div id='footer'>|<div class='site-footer copyright'>|<footer class='legal'>",
    "sidebar": "<aside>|<div class='sidebar'>|<div id='sidebar'>|<aside class='widget'>|<div class='related'>|<section class='recommended'>",
    "notice": "<div class='cookie-notice'>|<div class='banner'>|<div id='consent'>|<div class='alert notice'>|<div role='dialog'>",
    "advert": "<div class='ad'>|<div class='ads'>|<div class='advert'>|<div class='sponsored'>|<aside class='promo'>|<div class='advertisement'>",
    "form": "<form>|<form class='newsletter'>|<div class='subscribe'>|<form id='search'>|<form class='login'>",
    "comments": "<section class='comments'>|<div id='comments'>|<div class='comment-list'>|<ol class='replies'>|<div class='discussion'>",
    "share": "<div class='share'>|<ul class='social'>|<div class='tags'>",
}
MAIN_PARTS = ("<article>|<main>|<div class='content'>|<div id='content'>|<div class='post-body'>|<div class='article'>|"
              "<section class='entry'>|<div class='story text'>|<div class='main'>|<article class='post'>|<div>")


def compose_page(texts: list[str], rng: np.random.Generator) -> str:
    """A page in a random layout, main text marked ``data-main=1``."""

    def some(limit: int) -> str:
        return escape(str(texts[rng.integers(len(texts))])[:limit].strip() or "text", quote=False)

    def part(choices: str, inner: str, main: int) -> str:
        start = str(rng.choice(choices.split("|")))
        return f"{start[:-1]} data-main='{main}'>{inner}</{re.match('<([a-z]+)', start)[1]}>"

    def aside(kind: str) -> str:
        if kind in ("menu", "share"):
            inner = "".join(f"<li><a href='#'>{some(14)}</a></li>" for _ in range(rng.integers(2, 9)))
            inner = f"<ul>{inner}</ul>" if rng.random() < 0.7 else inner
        elif kind == "comments":
            inner = "".join(part("<article class='comment'>|<div class='comment'>|<li>", f"<p>{some(300)}</p>", 0)
                            for _ in range(rng.integers(1, 5)))
        elif kind == "form":
            inner = f"<label>{some(20)}</label><input name='q'><button>{some(10)}</button><p>{some(80)}</p>"
        else:
            inner = "".join(str(rng.choice([f"<p>{some(200)}</p>", f"<h3>{some(30)}</h3>", some(90),
                                            f"<div><a href='#'>{some(40)}</a></div>"])) for _ in range(rng.integers(1, 4)))
        return part(ASIDE_PARTS[kind], inner, 0)

    def block() -> str:
        kind = rng.integers(12)
        text = some(int(rng.choice([5, 40, 200, 1500])))
        if kind < 6:
            return f"<p>{text}</p>"
        if kind == 6:
            return f"<p><b>{text}<br><p>{some(400)}</p>"
        if kind == 7:
            return f"<h2>{some(50)}</h2><p>{text} <a href='#'>{some(20)}</a> {some(100)}</p>"
        if kind == 8:
            return "<ul>" + "".join(f"<li>{some(90)}</li>" for _ in range(rng.integers(2, 6))) + "</ul>"
        if kind == 9:
            return f"<blockquote><p>{text}</p></blockquote>"
        if kind == 10:
            return f"<table><tr><th>{some(12)}</th><td>{some(30)}</td></tr></table>"
        return f"<div><p>{text}</p></div>"

    blocks = [block() for _ in range(int(np.exp(rng.uniform(0, 4))))]
    title = some(60)
    blocks.insert(0, f"<h1>{title}</h1>" if rng.random() < 0.7 else f"<header><h1>{title}</h1></header>")
    for kind in ("advert", "share", "comments", "form", "sidebar"):
        if rng.random() < 0.15:
            blocks.insert(int(rng.integers(1, len(blocks) + 1)), aside(kind))
    main = part(MAIN_PARTS, "".join(blocks), 1)
    if rng.random() < 0.4:
        main = f"<div class='{rng.choice(['wrapper', 'container', 'page', 'row'])}'>{main}</div>"
    before = [aside(k) for k in ("notice", "header", "menu", "advert", "sidebar") if rng.random() < 0.5]
    after = [aside(k) for k in ("sidebar", "comments", "advert", "form", "footer", "notice") if rng.random() < 0.5]
    return f"<html><head><title>{title}</title></head><body>{''.join(before)}{main}{''.join(after)}</body></html>"


@dataclass
class MainTextModel:
    evidence: dict[str, float]
    trees: TreeArrays

    def extract(self, pages: list[str | None]) -> list[str]:
        parsed = [Page(html or "") for html in pages]
        rows = [page.features(self.evidence) for page in parsed]
        scores = 1 / (1 + np.exp(-2 * self.trees.predict(np.concatenate(rows)))) if rows else np.zeros(0)
        ends = np.cumsum([0] + [len(r) for r in rows])
        return [page.decode(scores[a:b]) for page, a, b in zip(parsed, ends, ends[1:])]


def fit(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> MainTextModel:
    """Fit the trees on composed pages that hold text of a bounded sample of ``pages``."""
    sample = pages.select(id_col, html_col).orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE_PAGES).collect()
    texts = [t.strip() for row in sample for _, t in Page(row[html_col] or "").text if t and t.strip()] or ["text"]
    rng = np.random.default_rng(11)
    parsed = [Page(compose_page(texts, rng)) for _ in range(TRAINING_PAGES)]
    labels = [page.labels() for page in parsed]
    held, missed = Counter(), Counter()
    for page, main in zip(parsed, labels):
        for tokens, kept in zip(page.tokens, main):
            (held if kept else missed).update(tokens)
    evidence = {t: float(np.log((held[t] + 1) / (missed[t] + 1))) for t in held | missed}
    rows = np.concatenate([page.features(evidence) for page in parsed])
    table = pages.sparkSession.createDataFrame(pa.table({"row": pa.array(rows.tolist(), pa.list_(pa.float64())), "label": np.concatenate(labels).astype(float)}))
    model = GBTClassifier(**BOOSTING).fit(table.select(array_to_vector("row").alias("features"), "label"))
    return MainTextModel(evidence, tree_arrays(model))


def main_text(html: Column, model: MainTextModel) -> Column:
    """Main text of each page."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        rows = pages.to_pylist()
        return pa.array([t for at in range(0, len(rows), 100) for t in model.extract(rows[at:at + 100])], pa.string())

    return extract(html)
