"""The main text of web pages, by scoring the containers of their paragraphs.

A page is read into a tree of block elements. Every paragraph passes points for its length and
commas to its container, and each container passes half of its own on to the one around it. A
container's points are discounted by the share of its text that is links. The page's article (else
its main element) is kept whole. Without either, the best container is kept, and beside it what
holds headings or paragraphs rather than links.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments never take
part. They are known by their tag or by a whole word of their class, id or role, unless the element
so named holds the page's text itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, declaration or tag. Quoted attributes may hold any character.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|"""
                 r"""<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)""", re.DOTALL)
#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
LEFT_OUT = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "svg", "object", "menu", "dialog"}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr img br".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: What a start tag closes if it is still open.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPHS = {"p", "pre", "blockquote", "li", "td"}
NAMES = re.compile(r"""(?:^|[\s"'])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Words of class names for what stands beside the text.
BESIDE = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer "
             "header masthead menu nav navbar navigation newsletter notice notices popup promo related replies share sharing "
             "sidebar social sponsor sponsored subscribe widget".split())
#: Words that make such a name a state of the page, as in ``has-sidebar`` or ``comments-open``.
STATES = set("has with without no is open closed on off enabled disabled".split())


def stands_beside(attributes: str) -> bool:
    """Whether an element's class, id or role names something beside the text."""
    for found in NAMES.findall(attributes):
        for name in "".join(found).lower().split():
            words = set(re.split(r"[-_]+", name))
            if words & BESIDE and not words & STATES:
                return True
    return False


class Page:
    """A page's block elements, each after its parent, and its blocks: element, tag, text, link characters."""

    def __init__(self, html: str):
        self.parents, self.tags, self.beside = [-1], ["page"], [False]
        self.blocks: list[tuple[int, str, str, int]] = []
        self.read(html)

    def read(self, html: str) -> None:
        stack, still_open, pieces = [0], Counter(), []
        linked = at = 0
        in_link = False

        def close_block() -> None:
            text = " ".join("".join(pieces).split())
            if text:
                self.blocks.append((stack[-1], self.tags[stack[-1]], text, linked))
            pieces.clear()

        def text_until(end: int) -> None:
            nonlocal linked
            if end > at:
                pieces.append(unescape(html[at:end]))
                linked += len(pieces[-1]) * in_link

        def leave() -> str:
            tag = self.tags[stack.pop()]
            still_open[tag] -= 1
            return tag

        while match := TAG.search(html, at):
            text_until(match.start())
            at = match.end()
            end, tag, rest = match[1], (match[2] or "").lower(), match[3] or ""
            if not tag:
                continue
            if tag in INLINE:
                in_link = not end if tag == "a" else in_link
                if tag == "br":
                    pieces.append(" ")
                continue
            close_block()
            linked, in_link = 0, False
            if end:
                if still_open[tag]:
                    while leave() != tag:
                        pass
                continue
            if tag in RAW:
                closing = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(html, at)
                at = closing.end() if closing else len(html)
                continue
            if tag in VOID or rest.endswith("/"):
                continue
            while len(stack) > 1 and (self.tags[stack[-1]] == "p" or self.tags[stack[-1]] in ENDS.get(tag, ())):
                leave()
            self.parents.append(stack[-1])
            self.tags.append(tag)
            self.beside.append(tag in LEFT_OUT or (tag not in ("html", "body", "main") and stands_beside(rest)))
            stack.append(len(self.tags) - 1)
            still_open[tag] += 1
        text_until(len(html))
        close_block()

    def upwards(self, own: list[float], share: float = 1) -> list[float]:
        """``own`` values plus a share of what each element's children have, from the leaves to the root."""
        total = list(own)
        for element in range(len(total) - 1, 0, -1):
            total[self.parents[element]] += share * total[element]
        return total

    def downwards(self, marked: list[bool]) -> list[bool]:
        """Elements that are marked or lie within a marked one."""
        for element in range(1, len(marked)):
            marked[element] = marked[element] or marked[self.parents[element]]
        return marked


def worth(tag: str, text: str) -> float:
    return 0.1 if tag in HEADINGS else 1 + text.count(",") + min(len(text) / 100, 3)


def hidden_elements(page: Page) -> list[bool]:
    """What lies in menus, comments and the like.

    If that is all of the page's articles, or of its paragraphs where it has no article, then the
    names mislead: forms and named elements that hold most of this text don't count.
    """
    hidden = page.downwards(list(page.beside))
    articles = [tag in ("article", "main") and not b for tag, b in zip(page.tags, page.beside)]
    within = page.downwards(list(articles)) if any(articles) else [True] * len(articles)
    own = [0.0] * len(articles)
    for element, tag, text, _ in page.blocks:
        own[element] += worth(tag, text) * (tag in PARAGRAPHS or tag == "div") * within[element]
    if any(o and not h for o, h in zip(own, hidden)):
        return hidden
    named = [b and (tag == "form" or tag not in LEFT_OUT) for b, tag in zip(page.beside, page.tags)]
    held = page.upwards(own)
    most = max((h for h, n in zip(held, named) if n), default=0)
    return page.downwards([b and not (n and 2 * h > most) for b, n, h in zip(page.beside, named, held)])


def extract(html: str | None) -> str:
    """The page's main text: its blocks in order, joined by blank lines; empty if there is none."""
    page = Page(html or "")
    hidden = hidden_elements(page)
    blocks = [b for b in page.blocks if not hidden[b[0]]]
    if not blocks:
        return ""
    size = len(page.tags)
    points, chars, links, prose = ([0.0] * size for _ in range(4))
    for element, tag, text, linked in blocks:
        points[page.parents[element] if tag in HEADINGS | PARAGRAPHS else element] += worth(tag, text)
        chars[element] += len(text)
        links[element] += linked
        prose[element] += len(text) * (tag in HEADINGS or tag in PARAGRAPHS)
    points, chars, links, prose = page.upwards(points, 0.5), *map(page.upwards, (chars, links, prose))
    scores = [p * (1 - n / c) if c else 0.0 for p, n, c in zip(points, links, chars)]
    best = max(range(size), key=scores.__getitem__)

    path = [best]
    while page.parents[path[-1]] >= 0:
        path.append(page.parents[path[-1]])
    for tag in ("article", "main"):
        around = [e for e in reversed(path) if page.tags[e] == tag]
        other = max((e for e in range(size) if page.tags[e] == tag and not hidden[e]), key=scores.__getitem__, default=None)
        if around or (other is not None and 3 * scores[other] > scores[best]):
            whole = around[0] if around else other
            inside = page.downwards([e == whole for e in range(size)])
            return "\n\n".join(text for element, _, text, _ in blocks if inside[element])

    above = set(path[1:])
    kept = [e == best for e in range(size)]
    for element in range(1, size):
        if page.parents[element] in above and element != best:
            kept[element] = element not in above and 2 * links[element] < chars[element] and 2 * prose[element] > chars[element]
        else:
            kept[element] = kept[element] or kept[page.parents[element]]
    return "\n\n".join(text for element, _, text, _ in blocks if kept[element])


def main_texts(pages: DataFrame, keep: list[str], html_col: str = "html") -> DataFrame:
    """Columns ``keep`` of every page and ``text``, its main text (see :func:`extract`).

    Null and empty pages have an empty text; repeated pages and null ids are kept row by row.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([extract(h.as_py()) for h in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*keep, "text"])

    chosen = pages.select(*keep, F.col(html_col).alias("html"))
    return chosen.mapInArrow(read, pages.select(*keep).withColumn("text", F.lit("")).schema)
