"""The main text of web pages by a maximum-scoring run of blocks.

A page is a row of text blocks with tags between them.  Words score what the
elements around them tell: much in an article, less than nothing in a menu.
Tags cost a little each.  One pass finds the neighbouring blocks with the
greatest sum, which are the article from its first to its last block, and what
is foreign to it inside, such as an advert, is left out.  All weights are learned
from a few labelled pages."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketlens.llm.labelled_pages import LAYOUTS
from marketlens.llm.text import slices
from marketlens.sources.tables import read_table

#: A comment, a tag with its name and attributes, or other markup.  What isn't closed reaches to the page's end.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*(?:"|\Z)|=\s*+'[^']*(?:'|\Z)|=)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
MARKS = re.compile(r"""(?:^|[\s"'])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.I)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that start and end a block of text.
BLOCKS = set("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul""".split())
#: Elements without text of their own for a reader; those of ``RAW`` hold no markup, and reach to the page's end if they aren't closed.
RAW = {"script", "style", "title", "textarea"}
SILENT = {x: re.compile(rf"</{x}(?=[\s/>])[^>]*>?", re.I) for x in (*RAW, "noscript", "template", "iframe", "object", "svg", "select", "button")}
#: An element of a group ends the one of its group before it, unless an element of the second set lies between.
SIBLINGS = {x: (group, walls) for group, walls in (({"li"}, {"ul", "ol", "menu", "dir"}), ({"dt", "dd"}, {"dl"}), ({"td", "th"}, {"tr", "table"}), ({"tr"}, {"table"})) for x in group}
#: Elements and names that say nothing about their text, as they go around anything.
PLAIN = set("html body div p tbody tr page site wrapper wrap container inner outer column col row area box block".split())


class Block(NamedTuple):
    """Text between two block tags: the marks of the elements around it, its words outside and inside links, and the tags since the last block."""

    marks: frozenset[str]
    text: str
    words: int
    linked: int
    tags: int


class Marks(dict):
    """(marks of the parent, element, attributes) -> marks, remembering recent ones."""

    def __missing__(self, key: tuple[frozenset[str], str, str]) -> frozenset[str]:
        above, name, attributes = key
        if len(self) > 20_000:
            self.clear()
        own = {part.lower() for value in MARKS.findall(attributes) for part in NAME.findall(value)}
        own = (own | {name}) - PLAIN
        if "article" in above and "header" in own:  # an article's header holds its title, a page's does not
            own = own - {"header"} | {"heading"}
        found = self[key] = above | own
        return found


def page_blocks(page: str, marks: Marks) -> list[Block]:
    """The blocks of text of a page that hold a word, in page order, with character references decoded and single spaces."""
    blocks: list[Block] = []
    pieces: list[str] = []
    around: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    opened: dict[str, int] = {}
    unclosed: set[str] = set()
    links: list[str] = []
    place = tags = 0
    in_link = False

    def end_block() -> None:
        nonlocal tags
        words = "".join(pieces).split()
        if words:
            linked = min(len(words), len(" ".join(links).split()))
            blocks.append(Block(around[-1][1], " ".join(words), len(words) - linked, linked, tags))
            tags = 0
        pieces.clear()
        links.clear()

    def end_element(names: set[str]) -> None:
        while True:
            name, _ = around.pop()
            opened[name] -= 1
            if name in names:
                return

    while place < len(page):
        found = MARKUP.search(page, place)
        text = html.unescape(page[place : found.start() if found else len(page)])
        if text:
            pieces.append(text)
            if in_link:
                links.append(text)
        if not found:
            break
        place = found.end()
        if not found[2]:
            continue
        tags += 1
        name, closing = found[2].lower(), bool(found[1])
        if name in SILENT and not closing and name not in unclosed:
            end = SILENT[name].search(page, place)
            if end or name in RAW:
                place = end.end() if end else len(page)
            else:
                unclosed.add(name)
        elif name == "a":
            in_link = not closing
        elif name == "br":
            pieces.append(" ")
        elif name in BLOCKS:
            end_block()
            if closing:
                if opened.get(name):
                    end_element({name})
                continue
            if around[-1][0] == "p":
                end_element({"p"})
            group, walls = SIBLINGS.get(name, ((), ()))
            if any(opened.get(x) for x in group):
                near = next(x for x, _ in reversed(around) if x in group or x in walls or not x)
                if near in group:
                    end_element(group)
            if name != "hr":
                around.append((name, marks[around[-1][1], name, found[3]]))
                opened[name] = opened.get(name, 0) + 1
    end_block()
    return blocks


class Weights(NamedTuple):
    """What a word scores by the marks around it, what less in a link, the least it can score, and what a tag costs."""

    marks: dict[str, float]
    word: float
    link: float
    least: float
    tag: float

    def of(self, marks: frozenset[str]) -> float:
        return self.word + sum(self.marks.get(x, 0.0) for x in marks)

    def main_blocks(self, blocks: list[Block]) -> list[Block]:
        """The run of blocks with the greatest score, without those in it that are foreign by their marks."""
        known: dict[frozenset[str], float] = {}
        best, region, score, start = 0.0, range(0), 0.0, 0
        for i, block in enumerate(blocks):
            word = known.get(block.marks)
            if word is None:
                word = known[block.marks] = self.of(block.marks)
            score -= self.tag * block.tags
            if score <= 0:
                score, start = 0.0, i
            score += block.words * max(word, self.least) + block.linked * max(word + self.link, self.least)
            if score > best:
                best, region = score, range(start, i + 1)
        return [blocks[i] for i in region if known[blocks[i].marks] > 0]


def learned(layouts: list[str]) -> Weights:
    """Weights from pages in which ``M12`` stands for 12 words of main text and ``O3`` for 3 other ones.

    Words are told apart by logistic regression.  The cost of a tag and the least
    score of a word are those with which the most pages come out whole."""
    known = Marks()
    pages = [page_blocks(re.sub(r"\b([MO])(\d+)\b", lambda x: " ".join([x[1]] * max(1, int(x[2]) // part)), layout), known) for layout in layouts for part in (1, 5, 100)]
    rows = [(block, n, link) for page in pages for block in page for n, link in ((block.words, 0), (block.linked, 1)) if n]
    names = sorted({x for block, _, _ in rows for x in block.marks})
    x = np.array([[1, link, *(name in block.marks for name in names)] for block, _, link in rows], float)
    main = np.array(["M" in block.text for block, _, _ in rows], float)
    weight = np.log1p([n for _, n, _ in rows])
    w = np.zeros(x.shape[1])
    for _ in range(3000):
        w += 0.5 * (x.T @ (weight * (main - 1 / (1 + np.exp(-x @ w)))) / weight.sum() - 1e-4 * w)
    word, link, *rest = w.tolist()
    choices = [Weights(dict(zip(names, rest)), word, link, least, tag) for least in (-2.0, -1.0, -0.5, -0.2, -0.1) for tag in (0.3, 0.1, 0.03, 0.01)]
    return max(choices, key=lambda choice: sum(choice.main_blocks(page) == [x for x in page if "M" in x.text] for page in pages))


def main_texts(pages: DataFrame) -> DataFrame:
    """Per row of ``pages(page_id, url, html)``: ``page_id, url, text, n_chars``.

    ``text`` holds the blocks of the main text in page order, one a line, each with
    decoded character references and single spaces; ``n_chars`` counts its code
    points.  It is empty where the page has no main text, or is null.  Pages are
    read whole, however long, and each by itself, so repeated rows give equal
    texts.  Of equally good regions the first counts.  Other columns are not read."""
    weights = learned(LAYOUTS)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = Marks()
        for batch in slices(batches, "html"):
            texts = ["\n".join(x.text for x in weights.main_blocks(page_blocks(page or "", marks))) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_pydict({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()),
                                              "n_chars": pa.array([len(x) for x in texts], pa.int64())})

    return pages.selectExpr("cast(page_id as long) as page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Every page's article, as text to train on."""
    return main_texts(read_table(spark, base, "pages"))
