"""Main text of web pages, by two passes over their blocks.

The markup is cut into blocks of text. The first pass decides what is clear: blocks
inside menus, footers, adverts and the like are boilerplate, as are blocks full of
links; long blocks with many stop words are content. An article element speaks for
the text in it, so less length or fewer stop words are enough there, unless it is a
card that leads to another page. In the second pass a short block that is still open
takes the label of its nearest decided neighbours, and a heading that of the text
below it.

A class name can mislead: a mark does not count on an element that holds most of the
page's text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.tables import prepare_text_session, read_table

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has he in is it its of on or that the this to was were will with"
    " das dem den der des die ein eine im ist mit nicht sich sie und von zu"
    " au aux ce dans de des du elle en est et il la le les ne pas pour que qui sur un une"
    " al como con del el es lo los las no para por se su y".split()
)
MANY_STOP_WORDS = 0.2
FEW_STOP_WORDS = 0.08
LONG_BLOCK = 140
SHORT_BLOCK = 50
MANY_LINKS = 0.5

# Elements whose content is never text, and elements that hold boilerplate.
_SILENT = {"head", "script", "style", "template", "noscript", "svg", "iframe", "object", "select", "textarea", "title", "button"}
_BOILERPLATE = {"nav", "header", "footer", "aside", "menu", "dialog"}
# Words of a class, id or role that mark boilerplate.
_MARKS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disclaimer"
    " footer header menu modal nav navbar navigation newsletter notice pagination popup promo promoted related search"
    " share sharing sidebar social sponsor sponsored subscribe toolbar widget complementary contentinfo".split()
)
# Those that mark it as part of a longer name too, such as site-footer, and words that turn this round.
_MARKS_IN_NAMES = frozenset(
    "advert advertisement breadcrumb breadcrumbs comment comments consent cookie cookies footer navbar newsletter"
    " pagination promo related sidebar sponsored".split()
)
_NOT_MARKED = {"has", "no", "not", "with", "without"}
_ARTICLE = {"article", "main"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a sibling of the same group closes when their own end tag is left out.
_CLOSED_BY_SIBLING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)",
    re.S,
)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"?|'([^']*+)'?|([^\s>]++)))?")
_NOT_SHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)
_RAW = re.compile(r"script|style|textarea|title|iframe|noscript", re.I)


@dataclass
class Block:
    """A run of text between block-level tags."""

    text: str
    link_characters: int
    boilerplate: bool
    # Number of the innermost article element around the block, 0 outside of any.
    article: int
    heading: bool

    @property
    def linked(self) -> bool:
        return self.link_characters > MANY_LINKS * len(self.text)

    @property
    def stop_words(self) -> float:
        """Share of stop words among the words."""
        words = self.text.lower().split()
        return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words)


def _names_boilerplate(names: str) -> bool:
    """Whether one of the names, split at white space, stands for boilerplate."""
    parts = ({*re.split("[-_]+", name)} for name in names.split())
    return not _MARKS.isdisjoint(names.split()) or any(p & _MARKS_IN_NAMES and not p & _NOT_MARKED for p in parts)


def _marked(rest: str) -> bool:
    """Whether the attributes of a tag name boilerplate or hide the element."""
    if "=" not in rest and "hidden" not in rest.lower():
        return False
    for m in _ATTRIBUTE.finditer(rest):
        name, value = m[1].lower(), unescape(m[2] or m[3] or m[4] or "").lower()
        if name in ("class", "id", "role") and _names_boilerplate(value):
            return True
        if name == "hidden" or name == "aria-hidden" and value.strip() == "true" or name == "style" and _NOT_SHOWN.search(value):
            return True
    return False


def _overrule_marks(blocks: list[Block], marks: list[int], outer: list[int]) -> None:
    """Make blocks boilerplate that are in a marked element, unless it holds most of the page's text.

    ``marks`` has the number of the innermost marked element around each block, 0 for
    none, and ``outer`` that of the next one around each marked element. Text is
    what is not linked and not in a menu or footer; it must read like prose, and a page that
    has an article outside the element is not overruled.
    """
    sizes, prose, articles = [0] * len(outer), [0.0] * len(outer), [0] * len(outer)
    for block, mark in zip(blocks, marks):
        if not block.boilerplate and not block.linked:
            sizes[mark] += len(block.text)
            prose[mark] += len(block.text) * block.stop_words if mark else 0
            articles[mark] += block.article > 0
    for mark in range(len(outer) - 1, 0, -1):
        for sums in (sizes, prose, articles):
            sums[outer[mark]] += sums[mark]
    dropped = [False] * len(outer)
    for mark in range(1, len(outer)):
        most = 2 * sizes[mark] > sizes[0] and articles[mark] == articles[0]
        dropped[mark] = dropped[outer[mark]] or not (most and prose[mark] >= FEW_STOP_WORDS * sizes[mark])
    for block, mark in zip(blocks, marks):
        block.boilerplate = block.boilerplate or dropped[mark]


def split_blocks(html: str) -> list[Block]:
    """Blocks of a page in order, with character references decoded and white space made single."""
    blocks: list[Block] = []
    marks: list[int] = []
    outer = [0]
    parts: list[str] = []
    linked = 0
    # Open elements with what held outside them: silent, boilerplate, article, link, heading, mark.
    stack: list[tuple[str, tuple[bool, bool, int, bool, bool, int]]] = []
    state = (False, False, 0, False, False, 0)
    at = articles = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, min(linked, len(text)), state[1], state[2], state[4] and len(text) < LONG_BLOCK))
            marks.append(state[5])
        parts.clear()
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        if text and not state[0]:
            parts.append(text)
            linked += len(text) if state[3] else 0

    while True:
        tag = _TAG.search(html, at)
        if tag is None:
            take(html[at:])
            break
        take(html[at : tag.start()])
        at = tag.end()
        if tag["name"] is None:
            continue
        name, rest = tag["name"].lower(), tag["rest"]
        if name not in _INLINE:
            close_block()
        if tag["close"]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    state = stack[depth][1]
                    del stack[depth:]
                    break
            continue
        if name in _VOID or rest.endswith("/") and name not in _SILENT:
            continue
        if stack and stack[-1][0] in _CLOSED_BY_SIBLING.get(name, ()):
            state = stack.pop()[1]
        stack.append((name, state))
        silent, boilerplate, article, link, heading, mark = state
        if name in _ARTICLE:
            article = articles = articles + 1
        in_article_header = name == "header" and article
        # A form may be a search box or wrap the whole page.
        if not in_article_header and (name == "form" or name != "body" and _marked(rest)):
            outer.append(mark)
            mark = len(outer) - 1
        state = (
            silent or name in _SILENT,
            boilerplate or not in_article_header and name in _BOILERPLATE,
            article,
            link or name == "a",
            heading or name in _HEADINGS,
            mark,
        )
        if _RAW.fullmatch(name):
            end = re.compile(rf"</{name}", re.I).search(html, at)
            at = end.start() if end else len(html)
    close_block()
    _overrule_marks(blocks, marks, outer)
    return blocks


def _first_pass(block: Block, told_by_words: bool) -> bool | None:
    """True for content, False for boilerplate, None for an open case.

    Missing stop words only count where ``told_by_words``: on pages that have any.
    """
    if block.boilerplate:
        return False
    if block.heading:
        return None
    if block.linked:
        return False
    if block.article:
        return True if len(block.text) >= LONG_BLOCK or block.stop_words >= FEW_STOP_WORDS else None
    if not told_by_words and len(block.text) >= SHORT_BLOCK:
        return True
    if len(block.text) >= LONG_BLOCK:
        return block.stop_words >= FEW_STOP_WORDS
    if len(block.text) >= SHORT_BLOCK and block.stop_words >= MANY_STOP_WORDS:
        return True
    return None


def _cards(blocks: list[Block], decided: list[bool | None]) -> set[int]:
    """Article elements that only announce another page.

    A card's title, or one last line, is a link, and text elsewhere on the page
    is more than twice as long. Where all articles of a page look so, it is a list
    of articles, and they are its text.
    """
    links: dict[int, list[bool]] = {}
    length: dict[int, int] = {0: 0}
    for block, label in zip(blocks, decided):
        if not block.boilerplate:
            links.setdefault(block.article, []).append(block.linked)
            length[block.article] = length.get(block.article, 0) + (len(block.text) if label else 0)
    leading = {a for a, found in links.items() if a and (found[0] or found[-1] and sum(found) == 1)}
    longest = max(n for a, n in length.items() if a not in leading)
    return {a for a in leading if 2 * length[a] < longest}


def _second_pass(blocks: list[Block], decided: list[bool | None]) -> list[bool]:
    """Decide open blocks by their neighbours.

    In an article these are blocks of the same article, marked ones aside, and a block
    is text unless links surround it.
    """
    told = {b.article for b, label in zip(blocks, decided) if label}
    before: list[bool | None] = []
    after: list[bool | None] = []
    for order, found in ((range(len(blocks)), before), (range(len(blocks) - 1, -1, -1), after)):
        # The last label seen in each article; 0 stands for the whole page.
        last: dict[int, bool] = {}
        for i in order:
            found.append(last.get(blocks[i].article))
            if decided[i] is not None:
                last[0] = decided[i]
                if blocks[i].article and not blocks[i].boilerplate:
                    last[blocks[i].article] = decided[i]
    after.reverse()
    labels: list[bool] = []
    below: dict[int, bool] = {}
    for i in range(len(blocks) - 1, -1, -1):
        block, label, near = blocks[i], decided[i], {before[i], after[i]} - {None}
        if label is None and block.heading:
            label = below.get(block.article, False if block.linked else None)
        if label is None and block.article:
            label = near != {False} or block.article not in told
        if label is None:
            # Between two kinds of neighbours, or with none, only a block with stop words counts as text.
            alike = before[i] == after[i] and before[i] is not None
            label = before[i] if alike else any(w in STOP_WORDS for w in block.text.lower().split())
        labels.append(label)
        if not block.boilerplate:
            # Linked headings in a row are a list of links.
            below[block.article] = below[0] = label and not (block.heading and block.linked)
    return labels[::-1]


def main_text(html: str | None) -> str:
    """The article of a page: its content blocks joined by one space."""
    blocks = split_blocks(html or "")
    told_by_words = any(b.stop_words > 0 for b in blocks if not b.boilerplate and not b.linked)
    decided = [_first_pass(b, told_by_words) for b in blocks]
    cards = _cards(blocks, decided)
    decided = [False if b.article in cards else label for b, label in zip(blocks, decided)]
    return " ".join(b.text for b, label in zip(blocks, _second_pass(blocks, decided)) if label)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url`` and ``text``, empty where a page has no article.

    NULL and empty pages have no text. Broken markup is read as far as it goes. Ids
    and addresses may be NULL or repeated; other columns are ignored.
    """
    prepare_text_session(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    sources = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return sources.mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
