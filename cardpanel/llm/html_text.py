"""Main text of web pages: boosted trees judge the nodes, the page's tree reconciles them.

Each node gets features of its subtree (text, links, paragraphs), of its place (depth,
siblings) and of the words in its attributes. Gradient-boosted trees estimate whether
it belongs to the main text. One pass from the leaves to the root then finds the
likeliest choice in which nothing is kept below a node that is dropped.

The trees learn from a bounded sample of the pages themselves: what pages with an
`article` or `main` element put there is main text. Each sample page is also taken
apart and put together anew, with other names and further parts around the article, so
that the model does not hang on the markup of one site.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import escape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages to learn from at most, and rebuilt variants of each.
SAMPLE_PAGES, VARIANTS = 300, 3
TREES, DEPTH, BINS, RATE, LEAST_NODES = 60, 4, 32, 0.2, 20

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
UNSEEN = {"script", "style", "noscript", "template", "head", "title", "iframe", "svg", "object", "textarea", "select", "button"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that a new element of the same set ends.
CLOSING = [{"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"}]
#: Words in attributes that speak for main text and against it.
GOOD_NAMES = set("article articlebody body content entry main post story text".split())
BAD_NAMES = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus "
                "footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
                "promo promoted reactions recommended related replies search share sharing sidebar signup social sponsor sponsored "
                "subscribe subscription tags teaser toolbar widget".split())
BAD_TAGS = {"nav", "footer", "aside", "form", "header", "menu", "dialog"}


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    names: list[str]
    part: str | None
    children: list[int] = field(default_factory=list)
    text: int = 0


class Page(HTMLParser):
    """The element tree of a page and its text in pieces (node, text); a piece None ends a block."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("#page", -1, 0, [], None)]
        self.open, self.pieces = [0], []
        self.feed(html)
        self.close()

    def _end_block(self, tag: str) -> None:
        if tag not in INLINE:
            self.pieces.append((self.open[-1], None))

    def _close(self, tags: set[str], within: set[str]) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            tag = self.nodes[self.open[k]].tag
            if tag in tags:
                self._end_block(tag)
                del self.open[k:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag not in INLINE:
            self._close({"p"}, {"table", "td", "th", "button", "object"})
        for group in CLOSING:
            if tag in group:
                self._close(group, {"ul", "ol", "dl", "table", "select"})
        self._end_block(tag)
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        values = {k: v or "" for k, v in attributes}
        names = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", " ".join(values.get(k, "") for k in ("class", "id", "role"))).lower())
        parent = self.open[-1]
        self.nodes.append(Node(tag, parent, self.nodes[parent].depth + 1, names, values.get("data-part")))
        self.nodes[parent].children.append(len(self.nodes) - 1)
        self.open.append(len(self.nodes) - 1)

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        node = self.open[-1]
        if self.nodes[node].tag not in UNSEEN:
            self.pieces.append((node, data))
            self.nodes[node].text += len(data.split()) and len(" ".join(data.split()))

    def features(self) -> np.ndarray:
        """One row per node."""
        n = len(self.nodes)
        text, links, tags, paragraphs = (np.zeros(n) for _ in range(4))
        for i in range(n - 1, -1, -1):  # children follow their parents
            node = self.nodes[i]
            text[i] += node.text
            tags[i] += 1
            paragraphs[i] += node.tag == "p"
            if node.tag == "a":
                links[i] = text[i]
            if node.parent >= 0:
                for total in (text, links, tags, paragraphs):
                    total[node.parent] += total[i]
        place = np.zeros(n)
        for node in self.nodes:
            place[node.children] = np.arange(len(node.children))
        rows = np.zeros((n, 16))
        for i, node in enumerate(self.nodes):
            siblings = self.nodes[node.parent].children if node.parent >= 0 else [i]
            around = text[node.parent] if node.parent >= 0 else text[i]
            good, bad = (sum(name in names for name in node.names) for names in (GOOD_NAMES, BAD_NAMES))
            rows[i] = (math.log1p(text[i]), text[i] / tags[i], links[i] / max(1, text[i]), math.log1p(paragraphs[i]), math.log1p(tags[i]),
                       node.depth, place[i] / len(siblings), min(len(siblings), 50), text[i] / max(1, around), text[i] / max(1, text[0]),
                       good, bad, node.tag in BAD_TAGS, node.tag in ("article", "main"), node.tag in INLINE, re.fullmatch("h[1-6]|p|li|pre|blockquote|td", node.tag) is not None)
        return rows

    def choose(self, chance: np.ndarray) -> np.ndarray:
        """The likeliest set of kept nodes in which every kept node's parent is kept."""
        chance = np.clip(chance, 1e-6, 1 - 1e-6)
        keep, drop = np.log(chance), np.log(1 - chance)
        for i in range(len(self.nodes) - 1, 0, -1):
            parent = self.nodes[i].parent
            keep[parent] += max(keep[i], drop[i])
            drop[parent] += drop[i]
        kept = keep > drop
        for i in range(1, len(self.nodes)):
            kept[i] &= kept[self.nodes[i].parent]
        return kept

    def blocks(self, kept: np.ndarray) -> str:
        found, current = [], []
        for node, text in [*self.pieces, (0, None)]:
            if text is None:
                block = " ".join("".join(current).split())
                found += [block] if block else []
                current = []
            elif kept[node]:
                current.append(text)
        return "\n\n".join(found)


def _labels(page: Page) -> np.ndarray:
    """Which nodes hold or lie in main text, after marks in `data-part` or else after `article` and `main`."""
    inside = np.zeros(len(page.nodes), bool)
    for i, node in enumerate(page.nodes):
        own = {"main": True, "other": False}.get(node.part)
        if own is None and (node.tag in BAD_TAGS or set(node.names) & BAD_NAMES or node.tag in UNSEEN):
            own = False
        if own is None and node.tag in ("article", "main"):
            own = node.parent < 0 or not _dropped(page, i)
        inside[i] = inside[node.parent] if own is None and node.parent >= 0 else bool(own)
    for i in range(len(page.nodes) - 1, 0, -1):
        inside[page.nodes[i].parent] |= inside[i]
    return inside


def _dropped(page: Page, i: int) -> bool:
    while (i := page.nodes[i].parent) >= 0:
        if page.nodes[i].tag in BAD_TAGS:
            return True
    return False


def _rebuilt(article: str, filler: list[str], rng: random.Random) -> str:
    """A page around an article, with parts of random kinds, names and order."""

    def words(low: int, high: int) -> str:
        text = rng.choice(filler).split() or ["text"]
        at = rng.randrange(len(text))
        return escape(" ".join(text[at:at + rng.randint(low, high)]))

    def part(kind: str) -> str:
        name = rng.choice([kind, f"site-{kind}", f"{kind}-box", f"the {kind}"])
        tag = rng.choice(["div", "section", "aside", *(BAD_TAGS - {"form"})]) if rng.random() < 0.5 else "div"
        if kind in ("menu", "nav", "breadcrumbs", "tags", "share", "related", "header", "footer"):
            items = "".join(f'<li><a href="/x">{words(1, 6)}</a></li>' for _ in range(rng.randint(2, 9)))
            body = f"<ul>{items}</ul>" if rng.random() < 0.7 else f"<p>{words(2, 20)}</p>"
        elif kind in ("comments", "replies"):
            body = "".join(f'<div class="comment"><b>{words(1, 2)}</b><p>{words(4, 60)}</p></div>' for _ in range(rng.randint(1, 6)))
        elif kind in ("newsletter", "login", "search"):
            body = f'<form><p>{words(3, 15)}</p><label>{words(1, 2)}</label><input name="q"><button>{words(1, 2)}</button></form>'
        else:
            body = rng.choice(["{}", "<p>{}</p>"]).format(words(2, 30))
        return f'<{tag} class="{name}" data-part="other">{body}</{tag}>'

    before = ["header", "nav", "menu", "cookie", "ad", "banner", "breadcrumbs", "search", "notice"]
    after = ["sidebar", "comments", "replies", "related", "newsletter", "share", "footer", "ad", "login", "tags"]
    tag = rng.choice(["article", "main", "div", "div", "section"])
    name = rng.choice(["", ' class="content"', ' id="main-content"', ' class="post-body"', ' class="entry"', ' class="story text"'])
    inner = "".join(part(rng.choice(after)) for _ in range(rng.randint(0, 2)) if rng.random() < 0.5)
    body = ("".join(part(k) for k in rng.sample(before, rng.randint(1, 4))) + f'<{tag}{name} data-part="main">{article}{inner}</{tag}>'
            + "".join(part(k) for k in rng.sample(after, rng.randint(1, 4))))
    return f"<html><body>{f'<div>{body}</div>' if rng.random() < 0.4 else body}</body></html>"


class BoostedTrees:
    """Gradient boosting of the logistic loss on binned features; each tree is complete to its depth."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
        self.bias = math.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3))
        self.trees = []
        bins, score = self._bins(x), np.full(len(x), self.bias)
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-score))
            tree, leaf = self._grow(bins, y - chance, chance * (1 - chance))
            self.trees.append(tree)
            score += tree[2][leaf]

    def _bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, "left") for e, c in zip(self.edges, x.T)], 1)

    @staticmethod
    def _grow(bins: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[tuple, np.ndarray]:
        """Split features and bins by node, leaf values, and the leaf of each row."""
        node = np.zeros(len(bins), np.int64)
        features, splits = np.zeros(2 ** DEPTH - 1, np.int64), np.full(2 ** DEPTH - 1, BINS)
        for depth in range(DEPTH):
            n, first = 2 ** depth, 2 ** depth - 1
            best = np.full(n, 1e-6)
            for f in range(bins.shape[1]):
                at = node * BINS + bins[:, f]
                g, h, c = (np.bincount(at, v, n * BINS).reshape(n, BINS).cumsum(1) for v in (gradient, weight, None))
                value = lambda g, h: g * g / (h + 1)
                gain = value(g, h) + value(g[:, -1:] - g, h[:, -1:] - h) - value(g[:, -1:], h[:, -1:])
                gain[(c < LEAST_NODES) | (c[:, -1:] - c < LEAST_NODES)] = 0
                place = gain.argmax(1)
                found = gain[np.arange(n), place]
                better = found > best
                best[better] = found[better]
                features[first:first + n][better], splits[first:first + n][better] = f, place[better]
            node = 2 * node + (bins[np.arange(len(bins)), features[first + node]] > splits[first + node])
        g, h = (np.bincount(node, v, 2 ** DEPTH) for v in (gradient, weight))
        return (features, splits, RATE * g / (h + 1)), node

    def chance(self, x: np.ndarray) -> np.ndarray:
        bins, rows, score = self._bins(x), np.arange(len(x)), np.full(len(x), self.bias)
        for features, splits, values in self.trees:
            node = np.zeros(len(x), np.int64)
            for depth in range(DEPTH):
                at = 2 ** depth - 1 + node
                node = 2 * node + (bins[rows, features[at]] > splits[at])
            score += values[node]
        return 1 / (1 + np.exp(-score))


def fit_extractor(pages: DataFrame, seed: int = 5) -> BoostedTrees | None:
    """Learn from at most SAMPLE_PAGES pages, chosen by a hash of their id; None if none has an article.

    The choice is made among ids and hashes, so only the chosen pages ever reach the driver. Pages
    without an id are not learned from, and repeated ones once.
    """
    marked = pages.where("page_id IS NOT NULL AND html rlike '(?i)<(article|main)[ >]'").select(
        "page_id", F.xxhash64("html").alias("version"), "html")
    order = [F.xxhash64("page_id"), "page_id", "version"]
    chosen = marked.select("page_id", "version").distinct().orderBy(*order).limit(SAMPLE_PAGES)
    rows = (marked.join(F.broadcast(chosen), ["page_id", "version"]).groupBy("page_id", "version")
            .agg(F.min("html").alias("html")).orderBy(*order).collect())
    rng, x, y = random.Random(seed), [], []
    articles = [re.search(r"(?is)<(article|main)\b[^>]*>(.*?)(</\1>|$)", r.html)[2] for r in rows]
    filler = [text for a in articles if (text := " ".join(re.sub(r"<[^>]*>", " ", a).split()))]
    if not filler:
        return None
    for row, article in zip(rows, articles):
        for html in [row.html, *(_rebuilt(article, filler, rng) for _ in range(VARIANTS))]:
            page = Page(html)
            x.append(page.features())
            y.append(_labels(page))
    return BoostedTrees(np.concatenate(x), np.concatenate(y).astype(float))


def extract_text(pages: DataFrame, model: BoostedTrees | None) -> DataFrame:
    """page_id, url and text per row of `pages`.

    Blocks are joined by an empty line, white space inside them is one space. Null and
    empty pages have an empty text; without a model everything visible is main text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                parsed = [Page(html or "") for html in part["html"].to_pylist()]
                features = [p.features() for p in parsed]
                ends = np.cumsum([len(f) for f in features])
                chance = trees.chance(np.concatenate(features)) if trees else np.ones(ends[-1])
                text = [p.blocks(p.choose(c)) for p, c in zip(parsed, np.split(chance, ends[:-1]))]
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(text, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string")
