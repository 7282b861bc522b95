"""The main text of web pages, by a conditional random field over their blocks.

A page is read as a row of leaf blocks: text between the tags that break lines. Each block has
features of its ancestors (tags, and words of their class, id and role) and of its text. A
linear chain over them decides which blocks belong to the article; it is trained on labelled
pages, and Viterbi decoding finds the most likely labels of a whole page.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.texts import slices

INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("script style noscript template title textarea select button svg iframe object".split())
#: Elements that end an open one of the same kind, up to the named containers.
ENDS_ITSELF = {"p": (), "li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table")}
BLOCKS_IN_P = set("article aside div dl footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul blockquote figure".split())

_WORD = re.compile(r"[a-z]+")


class _Reader(HTMLParser):
    """Collects (features of the ancestors, text, characters in links) of every leaf block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[tuple[str, ...], str, int]] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.counts: Counter[str] = Counter()
        self.names: Counter[str] = Counter()
        self.headed = False
        self.text: list[str] = []
        self.linked = self.hidden = self.links = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            names = tuple(self.names)
            above = next((tag for tag, _ in reversed(self.open) if tag not in INLINE), "")
            self.headed |= self.counts["h1"] > 0
            self.blocks.append(((*names, f"parent:{above}", *(("after h1",) if self.headed else ())), text, self.linked))
        self.text, self.linked = [], 0

    def _close(self, at: int) -> None:
        for tag, names in self.open[at:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
            self.counts[tag] -= 1
            for name in names:
                self.names[name] -= 1
                if not self.names[name]:
                    del self.names[name]
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE and tag != "br":
            self.end_block()
            for kind in {tag, "p"} & ENDS_ITSELF.keys() if tag in BLOCKS_IN_P else {tag} & ENDS_ITSELF.keys():
                for at in range(len(self.open) - 1, -1, -1) if self.counts[kind] else ():
                    if self.open[at][0] == kind:
                        self._close(at)
                        break
                    if self.open[at][0] in ENDS_ITSELF[kind]:
                        break
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        words = [w for k, v in attrs if k in ("class", "id", "role") and v for w in _WORD.findall(v.lower())]
        self.open.append((tag, (f"in:{tag}", *(f"named:{w}" for w in words)) if tag not in INLINE else ()))
        self.counts[tag] += 1
        self.names.update(self.open[-1][1])
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag != "br":
            self.end_block()
        for at in range(len(self.open) - 1, -1, -1) if self.counts[tag] else ():
            if self.open[at][0] == tag:
                self._close(at)
                break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            self.linked += len(data) if self.links else 0


def blocks(html: str) -> list[tuple[tuple[str, ...], str]]:
    """The leaf blocks of a page in order, as (features, text)."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    out = []
    for at, (names, text, linked) in enumerate(reader.blocks):
        traits = [f"length:{min(len(text), 4000).bit_length()}", f"links:{min(2 * linked // len(text), 2)}"]
        traits += ["ends a sentence"] if text[-1] in ".!?…\"”" else []
        traits += ["has ©"] if "©" in text else []
        traits += ["first"] if at == 0 else []
        out.append(((*names, *traits), text))
    return out


#: Layouts of the training pages. {h} and {p} stand for headings and paragraphs of the article,
#: {x} for a few words and {s} for a sentence outside it. All their text is made up.
LAYOUTS = (
    "<nav><ul><li><a>{x}</a></li><li><a>{x}</a></li><li><a>{x}</a></li></ul></nav><div class='ad'>{s}</div><article><h1>{h}</h1><p>{p}</p><p>{p}</p><p>{p}</p></article><footer>© {x}</footer>",
    "<header><a>{x}</a><p>{s}</p></header><main><h1>{h}</h1><p>{p}</p><h2>{h}</h2><p>{p}</p><ul><li>{p}</li><li>{p}</li></ul></main><aside><h3>{x}</h3><p>{s}</p></aside><footer><p>{s}</p></footer>",
    "<div id='menu'><a>{x}</a> <a>{x}</a></div><div class='content'><h1>{h}</h1><p>{p}</p><p>{p}</p></div><div class='sidebar'><p>{s}</p><ul><li><a>{x}</a></li></ul></div><div id='footer'>© {s}</div>",
    "<div class='cookie notice'><p>{s}</p></div><header><h2>{x}</h2></header><article><h1>{h}</h1><p>{p}</p><div class='ad'>{s}</div><p>{p}</p><form><label>{x}</label><p>{s}</p></form></article><section class='comments'><h3>{x}</h3><p>{s}</p><p>{s}</p></section><footer>{x}</footer>",
    "<nav class='navbar'><a>{x}</a></nav><article class='post'><header><h1>{h}</h1></header><p>{p}</p><blockquote><p>{p}</p></blockquote><p>{p}</p><aside class='related'><a>{x}</a><a>{x}</a></aside><p>{p}</p></article><div id='comments'><div class='comment'><p>{s}</p></div><div class='comment'><p>{s}</p><p>{s}</p></div></div>",
    "<div role='banner'>{x}</div><div role='navigation'><ul><li><a>{x}</a></li><li>{x}</li></ul></div><div role='main'><h1>{h}</h1><p>{p}</p><table><tr><td>{p}</td><td>{p}</td></tr></table><p>{p}</p></div><div role='complementary'>{s}</div><div role='contentinfo'>{s}</div>",
    "<div class='newsletter signup'><p>{s}</p></div><article><h1>{h}</h1><p>{p}</p><section><h2>{h}</h2><p>{p}</p></section></article><div class='banner advert'><p>{s}</p></div><div class='share social'><a>{x}</a></div><footer><ul><li><a>{x}</a></li></ul></footer>",
    "<div class='top header'>{x}</div><div class='breadcrumb'><a>{x}</a> {x}</div><div class='article body'><h2>{h}</h2>{p}<br>{p}<p>{p}</p></div><div class='popup consent'>{s}</div><div class='promo sponsored'><p>{s}</p></div><div class='login'><form>{s}</form></div>",
    "<h1>{h}</h1><p>{p}</p><p>{p}</p><p>{p}</p><hr><p><a>{x}</a> <a>{x}</a></p>",
    "<p>{p}</p>",
    "<div class='top menu'><a>{x}</a> <a>{x}</a></div><div><h1>{h}</h1><div>{p}</div><div>{p}</div><div>{p}</div><div>{p}</div></div><section class='comments'><h3>{x}</h3><p>{s}</p><p>{s}</p></section><footer>© {x}</footer>",
    "<nav><a>{x}</a></nav><div><div><h1>{h}</h1></div><div>{p}</div><div>{p}</div><h2>{h}</h2><div>{p}</div></div><div class='sidebar'><div>{s}</div></div><div class='footer'>{s}</div>",
)
#: What a part of a layout may be written as instead. Each page draws anew, so that no single tag
#: or name decides alone what an article is.
VARIANTS = (
    (r"<article[^>]*>(.*?)</article>", ("<article>{}</article>", "<div>{}</div>", "<div class='entry text'>{}</div>", "<section class='story'>{}</section>", "<main><article><div>{}</div></article></main>")),
    (r"<div class='content'>(.*?)</div>(?=<div class='sidebar)", ("<div id='content'>{}</div>", "<div>{}</div>", "<div class='page'>{}</div>")),
    (r"<p>(\{p\})</p>", ("<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "<div><p>{}</p></div>", "<section>{}</section>", "<div class='paragraph'>{}</div>")),
    (r"<section class='comments'>(.*?)</section>", ("<section class='comments'>{}</section>", "<section class='discussion'>{}</section>", "<div id='responses'>{}</div>", "<div class='replies thread'>{}</div>", "<aside class='reader feedback'>{}</aside>")),
    (r"<div id='comments'>(.*?)</div></div>", ("<div id='comments'>{}</div></div>", "<section class='discussion'>{}</div></section>", "<ol class='comment list'>{}</div></ol>")),
    (r"<p>(\{s\})</p>", ("<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{}")),
)
#: Stands in front of article text while a page is labelled.
_MARK = "\u2063"


def _varied(layout: str, rng: random.Random) -> str:
    """The layout with its parts written in one of their ways, the same way for all paragraphs."""
    for pattern, ways in VARIANTS:
        way = rng.choice(ways)
        layout = re.sub(pattern, lambda m: way.replace("{}", m[1]), layout)
    return layout


def training_pages(copies: int, seed: int) -> list[list[tuple[tuple[str, ...], bool]]]:
    """Labelled pages: the blocks of filled-in layouts, and whether each is part of the article."""
    rng = random.Random(seed)
    syllables = "an be co da el fi go ha in ka lo mi no or pe ra si ta un ve".split()

    def text(least: int, most: int, end: str) -> str:
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(least, most))) + end

    fill = {
        "h": lambda: _MARK + text(1, 12, rng.choice(["", "."])),
        "p": lambda: _MARK + text(*rng.choice([(1, 4), (5, 30), (30, 300)]), rng.choice([".", ".", "", "?"])),
        "x": lambda: text(1, 3, rng.choice(["", "", "."])),
        "s": lambda: text(3, 40, "."),
    }
    pages = []
    for layout in LAYOUTS * copies:
        html = re.sub(r"\{([hpxs])\}", lambda m: fill[m[1]](), _varied(layout, rng))
        pages.append([(features, _MARK in own) for features, own in blocks(f"<html><body>{html}</body></html>")])
    return pages


def train(pages: list[list[tuple[tuple[str, ...], bool]]], passes: int = 12, penalty: float = 1e-3) -> tuple[dict[str, float], np.ndarray]:
    """Feature weights in favour of the article, and the 2 x 2 table of steps between labels.

    Stochastic gradient ascent on the likelihood of the pages' labels.
    """
    weights: dict[str, float] = {}
    steps = np.zeros((2, 2))
    order = random.Random(0)
    pages = [p for p in pages if p]
    for turn in range(passes):
        rate = 0.3 / (1 + turn)
        order.shuffle(pages)
        for page in pages:
            scores = np.array([[0.0, sum(weights.get(f, 0.0) for f in features)] for features, _ in page])
            labels = np.array([int(label) for _, label in page])
            n = len(page)
            ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
            ahead[0] = scores[0]
            for i in range(1, n):
                ahead[i] = scores[i] + np.logaddexp(ahead[i - 1, 0] + steps[0], ahead[i - 1, 1] + steps[1])
            for i in range(n - 2, -1, -1):
                after = scores[i + 1] + behind[i + 1]
                behind[i] = np.logaddexp(steps[:, 0] + after[0], steps[:, 1] + after[1])
            total = np.logaddexp(*ahead[-1])
            likely = np.exp(ahead + behind - total)[:, 1]
            for (features, _), miss in zip(page, labels - likely, strict=True):
                for f in features:
                    weights[f] = weights.get(f, 0.0) * (1 - rate * penalty) + rate * miss
            for i in range(1, n):
                pair = np.exp(ahead[i - 1][:, None] + steps + scores[i] + behind[i] - total)
                steps = steps - rate * pair
                steps[labels[i - 1], labels[i]] += rate
    return {f: float(w) for f, w in weights.items()}, steps


def main_text(html: str, weights: dict[str, float], steps: np.ndarray) -> str:
    """The blocks of the article on the likeliest path of labels, joined by a space."""
    found = blocks(html)
    (stay, enter), (leave, go_on) = steps.tolist()
    outside, inside, back = 0.0, 0.0, []
    for features, _ in found:
        score = sum([weights.get(f, 0.0) for f in features])
        back.append((inside + leave > outside + stay, inside + go_on >= outside + enter))
        outside, inside = max(outside + stay, inside + leave), max(inside + go_on, outside + enter) + score
    label, kept = inside > outside, []
    for (_, text), came in zip(reversed(found), reversed(back), strict=True):
        if label:
            kept.append(text)
        label = came[label]
    return " ".join(reversed(kept))


def _extracted(weights: dict[str, float], steps: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [main_text(html or "", weights, steps) for html in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return run


def main_texts(pages: DataFrame, copies: int = 25, seed: int = 1) -> DataFrame:
    """page_id, url and text of every page; text is empty if the page has no article.

    The article is kept without menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and reader comments. White space within a block becomes one space, and
    blocks are joined by one space in page order. Null and empty pages have an empty text.
    Repeated rows give repeated results. Further columns of ``pages`` are not read.

    Comments are told from the article by the names of their elements; under a name that no
    training page has, they can stay in the text.

    The field is trained on ``copies`` pages of each layout, filled in anew with ``seed``.
    """
    weights, steps = train(training_pages(copies, seed))
    kept = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return kept.mapInArrow(_extracted(weights, steps), "page_id long, url string, text string")
