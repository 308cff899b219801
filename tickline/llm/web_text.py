"""The main text of web pages, without the boilerplate around it."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickline.llm.text import Texts, with_columns

#: Very common words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset(
    """
    a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this to was we were which will with you
    aber als am an auch auf aus bei das dem den der des die du ein eine einem einen einer er es für hat ich im in ist mit nach nicht oder sich sie sind so um und von vor war wie wird zu zum zur über
    au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour qu que qui sa se ses son sont sur un une vous été être
    al como con de del el ella en entre es esta este fue ha la las lo los más no o para pero por que se sin son su sus también un una y ya
    anche che ci con da dal dei del della di e gli ha i il in la le nel non per più si sono su un una
    ao as com da do dos e em foi mais mas na no não nos o os ou para pela por que se seu sua são um uma
    aan als bij dat de die dit door een en er het hij ik in is met naar niet of om ook op te tot uit van voor was werd wordt zijn ze
    """.split()
)

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    """
    address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup
    hr html legend li main menu nav ol option p pre search section summary table tbody td tfoot th thead title tr ul
    """.split()
)
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed frame hr img input link meta param source track wbr".split())
#: Elements whose text is never part of an article.
NOT_MAIN = frozenset(
    """
    applet aside audio button canvas datalist dialog fieldset footer form iframe input map math menu nav noembed noframes noscript object script search select style svg template
    textarea title video
    """.split()
)
#: Words in class, id or role that name such parts of a page.
PART_NAMES = frozenset(
    """
    ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disclaimer disqus footer form gdpr
    login masthead menu modal nav navbar navigation newsletter notice pager pagination paywall popup promo promotion recommended related replies respond search share sharing sidebar signup
    skip social sponsor sponsored subscribe toolbar widget
    """.split()
)
#: Names of the head of a whole page, in place of a header element.
PAGE_HEADS = frozenset("header site-header page-top top-bar topbar".split())
#: With these a name tells what a page has or lacks, as in "no-sidebar".
NEGATIONS = frozenset("has is no not with without".split())

#: A block of so many words is judged by itself, a shorter one by its neighbours.
LONG = 12
#: Running text has at least this share of stop words.
STOP_SHARE = 0.2
#: Blocks with more than this share of their characters in links are boilerplate.
LINK_SHARE = 0.5

CONTENT, BOILERPLATE, OPEN = 1, -1, 0
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
_WORDS = re.compile(r"[^\W\d_]+")


class Block(NamedTuple):
    text: str
    linked: int
    main: int
    heading: bool


def _set_apart(attributes: list[tuple[str, str | None]], within: bool) -> bool:
    """Whether an element's attributes say that it is hidden or not part of the article; ``within`` tells if it stands in one."""
    for name, value in attributes:
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if name in ("class", "id", "role"):
            for one in (value or "").split():
                parts = [x.lower() for x in _NAME_PARTS.findall(one)]
                if parts and NEGATIONS.isdisjoint(parts) and not PART_NAMES.isdisjoint((parts[0], parts[-1])):
                    return True
                if not within and one.lower() in PAGE_HEADS:
                    return True
    return False


class PageBlocks(HTMLParser):
    """Cuts a page into blocks of text, without those in parts set apart from the article.

    Elements left open end with the one around them, and a paragraph ends
    where the next block begins, as in browsers.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.stack: list[tuple[str, bool, bool, int]] = []  # tag, whether it sets its text apart, whether it is a link, the main part around it
        self.open: Counter[str] = Counter()
        self.apart = self.links = self.linked = 0
        self.main = self.mains = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip sections like <![CDATA[ up to the next >, as browsers do; the base class refuses unknown ones."""
        return self.rawdata.find(">", i) + 1 or -1

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append(Block(text, self.linked, self.main, any(self.open[h] for h in HEADINGS)))
        self.text.clear()
        self.linked = 0

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            for unclosed in ("p", "title"):
                self.handle_endtag(unclosed)
            self.end_block()
        if tag == "br":
            self.text.append(" ")
        if tag in EMPTY:
            return
        names = {value for name, value in attributes if name == "role"}
        main = tag in ("article", "main") or "main" in names
        apart = tag in NOT_MAIN or (tag == "header" and not self.main) or (tag not in ("html", "body", "main") and _set_apart(attributes, self.main > 0))
        link = tag == "a" and any(name == "href" for name, _ in attributes)
        self.stack.append((tag, apart, link, self.main))
        self.open[tag] += 1
        self.apart += apart
        self.links += link
        if main and not self.main and not self.apart:
            self.main = self.mains = self.mains + 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS and (self.open[tag] or tag != "title"):
            self.end_block()
        while self.open[tag]:
            ended, apart, link, self.main = self.stack.pop()
            self.open[ended] -= 1
            self.apart -= apart
            self.links -= link
            if ended == tag:
                break

    def handle_data(self, data: str) -> None:
        if self.apart:
            return
        self.text.append(data)
        if self.links:
            self.linked += len("".join(data.split()))


def page_blocks(html: str) -> list[Block]:
    parser = PageBlocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def first_pass(block: Block) -> int:
    """Judge a block by its links, its length and its share of stop words."""
    if block.linked > LINK_SHARE * len("".join(block.text.split())):
        return BOILERPLATE
    words = _WORDS.findall(block.text.lower())
    if len(words) < LONG:
        return OPEN
    if sum(w in STOP_WORDS for w in words) >= STOP_SHARE * len(words):
        return CONTENT
    return OPEN if block.main else BOILERPLATE


def _decided_before(labels: list[int], blocks: list[Block]) -> list[tuple[int, int]]:
    """The label of the nearest decided block before each one and its distance.

    The border of a main part counts as content to the blocks within, the
    border of the page as boilerplate.
    """
    found, label, away, part = [], BOILERPLATE, 0, 0
    for now, block in zip(labels, blocks, strict=True):
        if block.main != part:
            label, away, part = CONTENT if block.main else BOILERPLATE, 0, block.main
        away += 1
        found.append((label, away))
        if now != OPEN:
            label, away = now, 0
    return found


def second_pass(labels: list[int], blocks: list[Block]) -> list[int]:
    """Give each block that is still open the label of its nearest decided neighbours.

    A heading goes with what follows it.  For others, if the two sides
    differ, the nearer one counts; at the same distance, the block is content
    within a main part only.
    """
    before = _decided_before(labels, blocks)
    after = _decided_before(labels[::-1], blocks[::-1])[::-1]
    out = []
    for label, block, (a, far_a), (b, far_b) in zip(labels, blocks, before, after, strict=True):
        if label == OPEN:
            label = b if block.heading else a if a == b or far_a < far_b else b if far_b < far_a else CONTENT if block.main else BOILERPLATE
        out.append(label)
    return out


def main_text(html: str) -> str:
    """The blocks of a page that are content, one a line."""
    blocks = page_blocks(html)
    if any(b.main for b in blocks):
        blocks = [b for b in blocks if b.main]
    labels = second_pass([first_pass(b) for b in blocks], blocks)
    return "\n".join(b.text for b, label in zip(blocks, labels, strict=True) if label == CONTENT)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the column ``html`` by text, the main text of the whole page, and n_chars, its length in code points.

    Parts of the page that its markup sets apart go first: menus, headers,
    footers, sidebars, notices, adverts, forms, comments and hidden text.
    The blocks of text that remain are judged in two passes.  The first one
    decides by the share of a block's characters in links, and for long
    blocks by their share of stop words.  Blocks still open,
    most of them short, then take the label of their nearest decided
    neighbours.  Where a page marks its main part (article, main), only
    blocks in it can be content, and a text without stop words, such as one
    in another language, stays.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line breaks.  A null, empty or plainly
    textless page has an empty text.  Other columns stay as they are, but for
    any called text or n_chars; repeated rows stay.
    """

    def extracted(piece: Texts) -> list:
        texts = [main_text(x or "") for x in piece.rows.column(piece.rows.schema.get_field_index("text")).to_pylist()]
        return [pa.array(texts, pa.string()), np.array([len(x) for x in texts], np.int64)]

    keep = [c for c in pages.columns if c not in (html, "text", "n_chars")]
    return with_columns(pages.select(*keep, pages[html].alias("text")), extracted, "text string, n_chars long", keep=keep)


def page_text_report(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_text(spark.read.parquet(f"{root}/pages.parquet")).select("page_id", "url", "text", "n_chars")
