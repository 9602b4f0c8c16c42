"""The main text of web pages, by block rules in two passes.

A page is cut into blocks at its block elements.  The first pass labels a
block good or bad from its stop-word density, length and link density, and
leaves short or unclear ones undecided.  The second gives these the label of
the nearest decided block in the same section, good winning ties, but a short
caption goes with a list of links beside it.  Menus, forms, footers, adverts,
comments and the like are bad by their element or class; scripts, styles and
titles are no text at all.

Pages in a language without stop words here are judged by length and links
alone.  A form that holds all there is to read is taken for the page's frame.

Edge cases: a NULL or empty page has an empty text; unclosed tags end with
their section, and an unclosed head with the first tag that can't stand in it;
repeated rows are all returned.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.rows import map_rows
from lakesync.sources.tables import read_table

STOP_WORDS = frozenset(
    "a an and are as at be by for from in is it of on or that the this to was with "
    "au aux avec ce dans de des du elle en est et il la le les par pas pour que qui sur un une "
    "auf das dem den der die ein eine für ich ist mit nicht sich sie und von zu im auch "
    "al como con del el es esta las lo los no para se su por una y".split()
)
UNREAD = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "select", "textarea", "button"}
IN_HEAD = {"title", "meta", "link", "base", "style", "script", "noscript", "template"}
CHROME = {"nav", "footer", "aside", "menu", "dialog", "header"}
SECTIONS = {"article", "main"}
BLOCKS = set(
    "address blockquote body caption center dd div dl dt fieldset figure figcaption h1 h2 h3 h4 h5 h6 hr li ol p pre "
    "section summary details table tbody td tfoot th thead tr ul".split()
) | CHROME | SECTIONS | {"form"}
VOID = {"hr"}
SENTENCE_ENDS = ".!?…。！？:;\"'”’»)"
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Parts of class names: what is no main text, also where it holds an article; what may stand around one; and
# what turns a name into one for the page's layout, such as has-sidebar.
ASIDE_NAMES = re.compile(r"ads?|advert\w*|comments?|disqus|related|sponsor\w*")
CHROME_NAMES = re.compile(
    r"banner|breadcrumbs?|consent|cookies?|footer|header|menu|nav\w*|newsletter|notice|popup|promo\w*|share|sidebar|social|"
    r"subscribe|widget"
)
LAYOUT_NAMES = {"has", "no", "not", "with", "without", "wrap", "wrapper", "layout"}
FIRM_CHROME = {"nav", "footer", "aside"}
SHORT, LONG = 70, 200
LINKS, ALL_LINKS = 0.2, 0.8
FEW_STOPS, MANY_STOPS = 0.15, 0.3
# Below this share of stop words on the whole page, it is in none of their languages.
FOREIGN = 0.05


def chrome_of(tag: str, names: str) -> int:
    """0 for a part of the text, 1 for page furniture, 2 if that holds for articles inside, too."""
    if tag in FIRM_CHROME:
        return 2
    found = int(tag in CHROME)
    for name in names.lower().split():
        parts = re.split("[_-]+", name)
        if not LAYOUT_NAMES.intersection(parts):
            found = max(found, *(2 * bool(ASIDE_NAMES.fullmatch(p)) or bool(CHROME_NAMES.fullmatch(p)) for p in parts))
    return found


class Block(NamedTuple):
    text: str
    linked: int  # characters in links
    chrome: bool
    section: int
    heading: bool
    form: bool


class Blocks(HTMLParser):
    """Collects the blocks of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[Block] = []
        self.open: list[tuple[str, int, int, bool]] = []
        self.parts: list[str] = []
        self.unread = self.link = None
        self.depth = self.linked = self.sections = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            tag, chrome, section, form = self.open[-1] if self.open else ("", 0, 0, False)
            self.found.append(Block(text, self.linked, chrome > 0, section, tag in HEADINGS, form))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if self.unread == "head" and tag not in IN_HEAD:
            self.unread = None
        if self.unread:
            self.depth += tag == self.unread
        elif tag in UNREAD:
            self.unread, self.depth = tag, 1
        elif tag == "a":
            self.link = True
        elif tag == "br":
            self.parts.append(" ")
        elif tag in BLOCKS:
            self.end_block()
            if tag == "p":
                self.leave("p")
            if tag in VOID:
                return
            _, chrome, section, form = self.open[-1] if self.open else ("", 0, 0, False)
            named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            if tag in SECTIONS:
                # An article starts afresh, whatever the page calls the elements around it.
                chrome, form = chrome if chrome == 2 else 0, False
                self.sections += 1
                section = self.sections
            elif tag == "form":
                form = True
            elif tag != "body":
                chrome = max(chrome, chrome_of("" if tag == "header" and section else tag, named))
            self.open.append((tag, chrome, section, form))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in UNREAD:
            self.handle_endtag(tag)

    def leave(self, tag: str) -> None:
        """Close the innermost open ``tag``; a paragraph only within its own parent."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if tag == "p":
                return

    def handle_endtag(self, tag):
        if self.unread:
            self.depth -= tag == self.unread
            if not self.depth:
                self.unread = None
        elif tag == "a":
            self.link = None
        elif tag in BLOCKS:
            self.end_block()
            self.leave(tag)

    def handle_data(self, data):
        if not self.unread:
            self.parts.append(data)
            if self.link:
                self.linked += len(data.strip())


def stop_words_of(text: str) -> tuple[int, int]:
    """How many of a text's words are stop words, and how many words it has."""
    words = re.findall(r"[^\W\d_]+", text.lower())
    return sum(w in STOP_WORDS for w in words), len(words)


def first_label(block: Block, in_list: bool, foreign: bool) -> bool | None:
    """Good (True), bad (False) or undecided (None) from the block and whether it is one of a list of links."""
    size = len(block.text)
    if block.chrome or in_list:
        return False
    # Links don't count against a block with a sentence beside them, nor against the title of an article.
    if block.linked > LINKS * size and size - block.linked < SHORT and not (block.section and block.heading):
        return None if block.section else False
    if size < SHORT:
        return None
    if foreign:
        return True
    stops, words = stop_words_of(block.text)
    density = stops / max(words, 1)
    # Tables and lists may have few stop words: their neighbours decide.
    return True if density >= MANY_STOPS or density >= FEW_STOPS and size > LONG else None


def kept_blocks(blocks: list[Block]) -> list[str]:
    """The texts of the good blocks."""
    counts = [stop_words_of(b.text) for b in blocks if not b.chrome]
    foreign = sum(stops for stops, _ in counts) < FOREIGN * sum(words for _, words in counts)
    linked = [b.linked >= ALL_LINKS * len(b.text) and not b.heading for b in blocks]
    in_list = [
        link and any(linked[j] and blocks[j].section == blocks[i].section for j in (i - 1, i + 1) if 0 <= j < len(blocks))
        for i, link in enumerate(linked)
    ]
    labels = [first_label(b, listed, foreign) for b, listed in zip(blocks, in_list)]
    # Nearest decided block of the same section before and after each block.
    near: list[list[tuple[int, bool]]] = [[] for _ in blocks]
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last: dict[int, int] = {}
        for i in order:
            section, chrome = blocks[i].section, blocks[i].chrome
            if labels[i] is None:
                if section in last:
                    near[i].append((abs(i - last[section]), not labels[last[section]]))
            elif not (chrome and section):
                last[section] = i
    kept = []
    for i, (block, label, around) in enumerate(zip(blocks, labels, near)):
        if label is None:
            caption = len(block.text) < SHORT and block.text[-1] not in SENTENCE_ENDS and not block.heading
            if caption and i + 1 < len(blocks) and in_list[i + 1]:
                continue
            label = not min(around)[1] if around else block.section > 0
        if label:
            kept.append(block.text)
    return kept


def main_text(page: str | None) -> str:
    """The main text of one page, its blocks joined by line breaks."""
    parser = Blocks()
    parser.feed(page or "")
    HTMLParser.close(parser)
    parser.end_block()
    outside = [b for b in parser.found if not b.form]
    return "\n".join(kept_blocks(outside) or kept_blocks(parser.found))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row."""
    texts = map_rows(
        pages.select("page_id", "url", "html"), lambda i, url, page: [(i, url, main_text(page))],
        "page_id long, url string, text string",
    )
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main texts of the ``pages`` table."""
    return extract_pages(read_table(spark, folder, "pages"))
