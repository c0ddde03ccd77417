"""Main text of web pages: boosted trees over DOM nodes and a consistent choice of subtrees."""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from . import boosting
from .arrow_rows import map_batches

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z)?", re.S)
ATTRIBUTE = re.compile(r"\b(?:class|id|role|itemprop|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements without content, without readable content, and those that begin a block of their own.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = set("script style template iframe svg textarea select option object head title".split())
RAW = set("script style template iframe textarea title".split())
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# An opening tag of the key ends an open element of the values, up to the nearest of the last group.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = set("ul ol dl table body div article section main td th".split())
# All that an open head can hold; anything else ends it.
HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
# Drawings and formulas have rules of their own: a slash closes a tag, tags of BREAKS end them, elements of GATES hold HTML.
FOREIGN = {"svg", "math"}
GATES = set("foreignobject desc title mi mo mn ms mtext annotation-xml".split())
BREAKS = set(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p "
    "pre ruby s small span strong strike sub sup table tt u ul var".split())
SLASH_IN_VALUE = re.compile(r"=\s*[^\s\"']*/\Z")
# Words of class, id and role attributes, and tags, that hint at a part of the page.
HINTS = {
    "main": "article articlebody blog body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pagination pager tabs toc",
    "header": "banner brand header logo masthead topbar",
    "footer": "bottom colophon contentinfo copyright footer legal",
    "side": "aside complementary more popular recommended related sidebar teaser trending widget",
    "advert": "ad ads advert advertisement adsense promo promoted promotion sponsor sponsored",
    "notice": "alert alertdialog consent cookie cookies gdpr modal notice notification overlay popup",
    "form": "button form login newsletter search searchbox signup subscribe subscription",
    "comment": "comment comments discussion disqus replies reply respond thread",
    "social": "follow like share sharing social",
}
GROUP = {word: i for i, words in enumerate(HINTS.values()) for word in words.split()}
TAGS = ["p", "div", "section", "ul", "li", "a", "h1", "h2", "table", "form", "span"]


class Page:
    """The element tree of a page as parallel lists, and its text in page order."""

    def __init__(self, source: str):
        self.tag, self.parent, self.hints = ["html"], [-1], [0]
        self.text: list[tuple[int, int, str]] = []  # element, block, characters
        stack, block, at = [0], 0, 0
        foreign = [False]  # whether what an element holds follows the rules of drawings and formulas

        def close(names: set[str], scope: set[str]) -> None:
            for depth in range(len(stack) - 1, 0, -1):
                name = self.tag[stack[depth]]
                if name in names:
                    del stack[depth:]
                    return
                if name in scope:
                    return

        while at < len(source):
            found = MARKUP.search(source, at)
            begin = found.start() if found else len(source)
            if begin > at:
                if self.tag[stack[-1]] == "head" and not source[at:begin].isspace():
                    stack.pop()
                self.text.append((stack[-1], block, source[at:begin]))
            if not found:
                break
            at, name = found.end(), (found[2] or "").lower()
            if not name:
                continue
            block += name in BLOCKS
            if found[1]:
                close({name}, set() if name in BLOCKS else BLOCKS - {"p"})
                continue
            if self.tag[stack[-1]] == "head" and name not in HEAD:
                stack.pop()
            while name in BREAKS and foreign[stack[-1]]:
                stack.pop()
            if name == "br":
                self.text.append((stack[-1], block, "\n"))
            if name in VOID:
                continue
            if name in BLOCKS:
                close({"p"}, BLOCKS - {"p"})
            if name in ENDS:
                close(ENDS[name], SCOPES - ENDS[name])
            self.tag.append(name)
            self.parent.append(stack[-1])
            self.hints.append(self._hints(name, found[3]))
            inside = name in FOREIGN or foreign[stack[-1]]
            foreign.append(inside and name not in GATES)
            if inside and found[3].endswith("/") and not SLASH_IN_VALUE.search(found[3]):
                continue
            if name in RAW:
                end = re.compile(rf"</{re.escape(name)}", re.I).search(source, at)
                at = end.start() if end else len(source)
            stack.append(len(self.tag) - 1)

    @staticmethod
    def _hints(name: str, attributes: str) -> int:
        """A bit for each group of ``HINTS`` that the tag or an attribute word belongs to."""
        bits = 1 << GROUP[name] if name in GROUP and name != "body" else 0
        if attributes:
            for values in ATTRIBUTE.findall(attributes):
                for word in re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", "".join(values)).lower()):
                    bits |= 1 << GROUP[word] if word in GROUP else 0
        return bits

    def features(self) -> np.ndarray:
        """One row per element: text density and links of its subtree, attribute
        words of its own and above, depth and place among its siblings."""
        n = len(self.tag)
        chars, words, stops, links, size, children = ([0] * n for _ in range(6))
        for node, _, text in self.text:
            if self.tag[node] not in UNREAD:
                chars[node] += len(text)
                words[node] += text.count(" ") + 1
                stops[node] += text.count(".") + text.count(",")
        depth, above, place = [0] * n, [0] * n, [0] * n
        for i in range(1, n):
            p = self.parent[i]
            depth[i], above[i], place[i] = depth[p] + 1, above[p] | self.hints[p], children[p]
            children[p] += 1
        for i in range(n - 1, 0, -1):
            p = self.parent[i]
            links[i] = chars[i] if self.tag[i] == "a" else links[i]
            for total in (chars, words, stops, links, size):
                total[p] += total[i]
            size[p] += 1
        c, w, s, a, z, k = (np.array(x, float) for x in (chars, words, stops, links, size, children))
        up = np.maximum(self.parent, 0)
        bits = 1 << np.arange(len(HINTS))
        own, outer = (np.array(x)[:, None] & bits > 0 for x in (self.hints, above))
        tags = np.array(self.tag)[:, None] == np.array(TAGS)
        return np.column_stack([
            np.log1p(c), np.log1p(w), c / (z + 1), a / (c + 1), s / (w + 1), c / (c[up] + 1), c / (c[0] + 1),
            depth, k[up], np.array(place) / np.maximum(1, k[up]), np.log1p(k), own, outer, tags])

    def main_text(self, odds: np.ndarray) -> str:
        """The text of the best consistent choice of elements for these log odds.

        An element that is left out takes all below it along, so no choice
        contradicts another; of all such choices the one with the highest
        likelihood counts. The root always stays.
        """
        n = len(self.tag)
        keep, drop = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
        keep, drop = keep.tolist(), drop.tolist()
        for i in range(n - 1, 0, -1):
            p = self.parent[i]
            if self.tag[i] in UNREAD:
                keep[i] = -np.inf
            keep[p] += max(keep[i], drop[i])
            drop[p] += drop[i]
        stays = [True] * n
        for i in range(1, n):
            stays[i] = stays[self.parent[i]] and keep[i] >= drop[i]
        blocks: dict[int, list[str]] = {}
        for node, block, text in self.text:
            if stays[node]:
                blocks.setdefault(block, []).append(text)
        lines = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
        return "\n".join(line for line in lines if line)


def example_page(rng: random.Random) -> str:
    """A made-up page whose main text is marked by the attribute ``data-main``.

    Parts come in varying order and number. The main part often has no telling tag
    or attribute word, or no element of its own at all, and it may hold lists and
    paragraphs of links, so that a model must weigh all features.
    """

    def words(n: int) -> str:
        return " ".join("x" * rng.randint(1, 9) + rng.choice(["", "", "", "", ",", "."]) for _ in range(n))

    def links(n: int) -> str:
        return "<ul>" + "".join(f"<li><a href='/'>{words(rng.randint(1, 4))}</a></li>" for _ in range(n)) + "</ul>"

    def part(group: str, tag: str, body: str) -> str:
        name = tag if rng.random() < 0.6 else rng.choice(["div", "section"])
        hint = rng.choice(HINTS[group].split())
        telling = name in GROUP and rng.random() < 0.5
        return f"<{name}>{body}</{name}>" if telling else f"<{name} {rng.choice(['class', 'id'])}='{hint}'>{body}</{name}>"

    def paragraphs(n: int, mark: str = "") -> str:
        long = rng.choice([3, 15, 60, 150])
        return "".join(f"<p{mark}>{rng.choice(['', '', '<b>'])}{words(rng.randint(1, long))}</p>" for _ in range(n))

    def some(group: str, tag: str) -> str:
        body = {"menu": links(rng.randint(2, 9)), "comment": paragraphs(rng.randint(1, 6)),
                "form": f"<label>{words(2)}</label><input><button>{words(1)}</button>",
                "side": links(rng.randint(1, 6)) if rng.random() < 0.6 else paragraphs(2)}
        return part(group, tag, body.get(group, words(rng.randint(2, 25)) if rng.random() < 0.6 else paragraphs(1)))

    def outside(chance: float) -> str:
        kinds = [("menu", "nav"), ("header", "header"), ("advert", "div"), ("notice", "div"), ("side", "aside"), ("form", "form"),
                 ("social", "div")]
        return "".join(some(*kind) for kind in rng.sample(kinds, len(kinds)) if rng.random() < chance)

    mark = " data-main"
    heading = f"<h1{mark}>{words(rng.randint(1, 10))}</h1>" if rng.random() < 0.8 else ""
    inner = [paragraphs(1, mark) for _ in range(rng.choice([0, 1, 1, 2, 5, 15]))]
    if rng.random() < 0.2:
        inner.append(f"<ul{mark}>" + "".join(f"<li{mark}>{words(rng.randint(2, 20))}</li>" for _ in range(4)) + "</ul>")
    if rng.random() < 0.2:
        items = "".join(f"<li{mark}><a href='/'>{words(rng.randint(1, 12))}</a></li>" for _ in range(rng.randint(1, 9)))
        inner.append(f"<ul{mark}>{items}</ul>")
    if rng.random() < 0.2:
        inner.append(f"<p{mark}><a href='/'>{words(rng.randint(1, 12))}</a></p>")
    if rng.random() < 0.1:
        inner.append(f"<noscript{mark}>{paragraphs(1, mark)}</noscript>")
    if rng.random() < 0.1:
        cells = "".join(f"<td{mark}>{words(rng.randint(1, 3))}</td>" for _ in range(3))
        inner.append(f"<table{mark}><tr{mark}>{cells}</tr></table>")
    if rng.random() < 0.2:
        inner.append(f"<blockquote{mark}>{paragraphs(1, mark)}</blockquote>")
    if rng.random() < 0.2:
        inner.append(f"<h2{mark}>{words(4)}</h2>" + paragraphs(2, mark))
    if rng.random() < 0.3:
        inner.insert(rng.randint(0, len(inner)), some(*rng.choice([("advert", "div"), ("social", "div"), ("form", "form"), ("side", "aside")])))
    body = heading + "".join(inner) or paragraphs(1, mark)
    frame = rng.random()
    if frame < 0.5:
        body = part("main", "article", body).replace(">", mark + ">", 1)
    elif frame < 0.8:
        name = rng.choice(["", "", " class='page'", " class='wrap'", " id='x1'"])
        body = f"<div{name}{mark}>{body}</div>"
    comments = some("comment", "section") if rng.random() < 0.3 else ""
    for _ in range(rng.choice([0, 0, 1, 2])):
        body = f"<div{mark}>{body}{outside(0.1)}</div>"
    return f"<html><body>{outside(0.4)}{body}{comments}{outside(0.2)}{some('footer', 'footer')}</body></html>"


@lru_cache(1)
def trained(pages: int = 900, seed: int = 5) -> dict:
    """Fit the node model on ``pages`` made-up pages; the same model on every call."""
    rng, rows, labels = random.Random(seed), [], []
    for _ in range(pages):
        source = example_page(rng)
        page = Page(source)
        marked = [" data-main" in m[3] for m in MARKUP.finditer(source) if m[2] and not m[1] and m[2] not in VOID]
        truth = np.array([True, *marked])
        for i in range(len(truth) - 1, 0, -1):  # what holds main text is part of the way to it
            truth[page.parent[i]] |= truth[i]
        inline = [i for i, tag in enumerate(page.tag) if tag in ("a", "b")]
        truth[inline] = truth[[page.parent[i] for i in inline]]
        rows.append(page.features())
        labels.append(truth)
    return boosting.fit(np.concatenate(rows), np.concatenate(labels).astype(float))


def extracted(pages: DataFrame, content: str = "html", batch_pages: int = 64) -> DataFrame:
    """Add ``text``, the main text of each page, replacing a column of that name.

    Menus, headers, footers, sidebars, notices, adverts, forms, reader comments,
    scripts and styles are left out. Character references are decoded, white
    space within a block becomes one space, and blocks follow in page order, one
    a line. Broken or cut-off markup is read as far as it goes. Null and empty
    pages give empty text, an empty table an empty result.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trained())
    rest = [c for c in pages.columns if c not in (content, "text")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, batch_pages):
                part = batch.slice(lo, batch_pages)
                trees = [Page(source or "") for source in part.column(content).to_pylist()]
                odds = boosting.log_odds(shared.value, np.concatenate([tree.features() for tree in trees]))
                ends = np.cumsum([len(tree.tag) for tree in trees])[:-1]
                texts = [tree.main_text(own) for tree, own in zip(trees, np.split(odds, ends))]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), pa.array(texts, pa.string())],
                                                 names=[*rest, "text"])

    kept = [F.col(f"`{c}`") for c in rest]
    schema = StructType([*pages.select(*kept).schema, StructField("text", StringType())])
    return map_batches(pages.select(*kept, F.col(content)), read, schema)
