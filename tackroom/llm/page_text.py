"""The main text of web pages, by inference on the tree of their elements.

Every element of a page is either content or something around it. What an element looks
like (its tag, the words in its class, id and role) speaks for one or the other, and so does what
it says: how long its text is, whether it is made of links, whether it ends like a sentence. Its
parent speaks too: content sits in content. This is a graphical model on a
tree. Messages passed from the leaves to the root and back give each element's exact
probability of being content. The model's tables are counted from labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A comment, script, style or title that never ends reaches to the end of the page. Quoted values
# may hold '>'; a quote without its partner is taken as it is.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|svg)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|"""
    r"""<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"<]*"|'[^'<]*'|["'])*+)>""",
    re.IGNORECASE | re.DOTALL,
)
HINTS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HINT_WORD = re.compile(r"[a-z]{2,}")
EMPTY_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE_TAGS = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
ENDS_PARAGRAPH = set(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "main menu nav ol p pre section table ul".split()
)
SAME_KIND = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LONG_TEXT = 80  # characters
SENTENCE_ENDS = set(".!?:;…。！？\"'”’»)")
HOLDS_KIND = {"ul", "ol", "menu", "dl", "table", "select"}


class Text(NamedTuple):
    element: int
    block: int
    text: str


@dataclass
class Page:
    """Elements in page order: tag, parent and hint words of each; and the texts."""

    tags: list[str] = field(default_factory=lambda: ["page"])
    parents: list[int] = field(default_factory=lambda: [-1])
    hints: list[list[str]] = field(default_factory=lambda: [[]])
    texts: list[Text] = field(default_factory=list)


def parse(source: str) -> Page:
    """Elements and texts of a page. Missing end tags are filled in where HTML allows them to
    be left out; end tags without a start are ignored, and so is a tag that the page cuts off."""
    page, path, block, at = Page(), [0], 0, 0
    # With a last '>' every tag ends somewhere, so none is searched for in vain.
    for m in MARKUP.finditer(source + ">"):
        if m.start() > at:
            page.texts.append(Text(path[-1], block, source[at : m.start()]))
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br" or (not tag and m[1]):
            page.texts.append(Text(path[-1], block, " "))
        if not tag or tag == "br":
            continue
        if tag not in INLINE_TAGS:
            block += 1
        if m[2]:
            for k in range(len(path) - 1, 0, -1):
                if page.tags[path[k]] == tag:
                    del path[k:]
                    break
            continue
        ends = {"p"} if tag in ENDS_PARAGRAPH else SAME_KIND.get(tag)
        if ends:
            for k in range(len(path) - 1, 0, -1):
                open_tag = page.tags[path[k]]
                if open_tag in ends:
                    del path[k:]
                    break
                if open_tag in HOLDS_KIND or (open_tag in ENDS_PARAGRAPH and tag in ENDS_PARAGRAPH):
                    break
        page.tags.append(tag)
        page.parents.append(path[-1])
        page.hints.append([w for h in HINTS.findall(m[4]) for w in HINT_WORD.findall("".join(h).lower())] if "=" in m[4] else [])
        if tag not in EMPTY_TAGS:
            path.append(len(page.tags) - 1)
    if at < len(source):
        page.texts.append(Text(path[-1], block, source[at:]))
    return page


def _evidence(page: Page) -> list[list[str]]:
    """What speaks for or against each element: its tag, its hints and the text that stands in it
    directly or in inline elements, such as emphasis and links. A div as such says nothing."""
    features = [[*hints] if tag == "div" else [f"<{tag}>", *hints] for tag, hints in zip(page.tags, page.hints)]
    holder, linked = list(range(len(features))), [False] * len(features)
    for k, (tag, parent) in enumerate(zip(page.tags, page.parents)):
        if tag in INLINE_TAGS:
            holder[k], linked[k] = holder[parent], linked[parent] or tag == "a"
    sizes: dict[int, list[int]] = {}
    last: dict[int, str] = {}
    for t in page.texts:
        text = t.text.strip()
        if text:
            size = sizes.setdefault(holder[t.element], [0, 0])
            size[linked[t.element]] += len(text)
            last[holder[t.element]] = text[-1]
    for k, (plain, links) in sizes.items():
        if links > plain:
            features[k].append("text: links")
        else:
            length = "long" if plain >= LONG_TEXT else "short"
            features[k].append(f"text: {length}, {'sentence' if last[k] in SENTENCE_ENDS else 'no sentence'}")
    return features


@dataclass(frozen=True)
class TreeModel:
    """Tables of the model. Label 0 is what surrounds the content, label 1 the content."""

    evidence: dict[str, tuple[float, float]]  # probability of a feature under each label
    child: tuple[tuple[float, float], tuple[float, float]]  # of a child's label, by its parent's

    def content(self, page: Page) -> list[float]:
        """The probability of being content of every element."""
        size = len(page.tags)
        own = []
        for features in _evidence(page):
            log0 = log1 = 0.0
            for f in features:
                if f in self.evidence:
                    a, b = self.evidence[f]
                    log0 += math.log(a)
                    log1 += math.log(b)
            top = max(log0, log1)
            own.append([math.exp(log0 - top), math.exp(log1 - top)])
        (c00, c01), (c10, c11) = self.child
        up = [(1.0, 1.0)] * size
        for k in range(size - 1, 0, -1):  # children come after their parents
            a, b = own[k]
            to0, to1 = c00 * a + c01 * b, c10 * a + c11 * b
            total = to0 + to1
            up[k] = to0 / total, to1 / total
            parent = own[page.parents[k]]
            parent[0] *= up[k][0]
            parent[1] *= up[k][1]
            total = parent[0] + parent[1]
            parent[0] /= total
            parent[1] /= total
        belief = [own[0][1] / sum(own[0])] * size  # the page as a whole may be either
        for k in range(1, size):
            # What the parent believes without this child's own message.
            before = belief[page.parents[k]]
            p0, p1 = (1 - before) / max(up[k][0], 1e-12), before / max(up[k][1], 1e-12)
            a = own[k][0] * (p0 * c00 + p1 * c10)
            b = own[k][1] * (p0 * c01 + p1 * c11)
            belief[k] = b / (a + b)
        return belief


def train(pages: Iterable[tuple[str, str]]) -> TreeModel:
    """Count the model's tables from pages (html, main text).

    The innermost element with all of the main text is content, what is above or beside it is
    not. Inside, an element is content if most of the text below it is in the main text,
    compared block by block; one without text takes its parent's label.
    """
    seen, total = (Counter(), Counter()), [0, 0]
    steps = [[1.0, 1.0], [1.0, 1.0]]
    for source, main in pages:
        page, blocks = parse(source), {" ".join(b.split()) for b in main.split("\n")}
        within, below, above = ([0] * len(page.tags) for _ in range(3))
        whole: dict[int, str] = {}
        for t in page.texts:
            whole[t.block] = whole.get(t.block, "") + t.text
        for t in page.texts:
            size = len(t.text.strip())
            below[t.element] += size
            within[t.element] += size * (" ".join(html.unescape(whole[t.block]).split()) in blocks)
        for k in range(len(below) - 1, 0, -1):
            below[page.parents[k]] += below[k]
            within[page.parents[k]] += within[k]
        for k in range(1, len(below)):
            above[page.parents[k]] |= within[k] == within[0]
        labels = [0] * len(below)
        for k, features in enumerate(_evidence(page)):
            if k:
                labels[k] = int(2 * within[k] > below[k] and not above[k]) if below[k] else labels[page.parents[k]]
                steps[labels[page.parents[k]]][labels[k]] += 1
            total[labels[k]] += 1
            seen[labels[k]].update(set(features))
    evidence = {f: tuple((seen[q][f] + 0.02) / (total[q] + 0.04) for q in (0, 1)) for f in {*seen[0], *seen[1]}}
    return TreeModel(evidence, tuple((a / (a + b), b / (a + b)) for a, b in steps))


def main_text(source: str, model: TreeModel) -> str:
    """The content blocks of a page, one per line, white space within a block made single."""
    page = parse(source)
    belief = model.content(page)
    blocks: dict[int, list[str]] = {}
    for t in page.texts:
        if belief[t.element] >= 0.5:
            blocks.setdefault(t.block, []).append(t.text)
    lines = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """(page_id, url, text) of every page; null, empty and text-free pages have an empty text."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py() or "", model) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")).mapInArrow(rows, "page_id long, url string, text string")
