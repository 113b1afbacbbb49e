"""Main text of web pages, from flat text blocks and a small decision tree.

A page is cut into blocks of text at its block-level tags. Each block is described by its
number of words and share of linked words, those of its neighbours, and whether the markup
around it names an article or page furniture. A decision tree trained on a small labelled
table decides which blocks belong to the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|svg|textarea|select|title|object)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>"
    r"|<[!?/][^>]*+>|(?P<text>[^<]++|<)", re.I | re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Tags that stand inside a line of text and do not end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
# Tags that hold blocks; what they are named tells what the blocks are.
HOLDERS = frozenset("article aside body details dialog div dl fieldset figure footer form header main menu nav ol section table ul".split())
FURNITURE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Words in class, id or role that mark menus, notices, adverts and comments.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr header "
    "login masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# These also name content, as in "share-price": they mark only what is named for them in the end.
AMBIGUOUS_NAMES = frozenset("banner header login notice promo related replies reply search share social widget".split())
# Words that may follow, and words that tell what else the page has, as in "has-sidebar".
PLACE_NAMES = frozenset("area bar block bottom box buttons container content form inner item items left links list main panel posts right section "
                        "slot top unit wrap wrapper".split())
LAYOUT_NAMES = frozenset("has hide is no show with without".split())
MOST = 0.6  # the share of a page's words that no menu, notice or sidebar holds

# Blocks judged by hand: words, linked share, the same of the block before and after, named as
# page furniture, named as an article, and whether the block belongs to the main text.
LABELLED_BLOCKS = (
    (1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0), (2, 1.0, 1, 1.0, 3, 1.0, 1, 0, 0), (9, 0.0, 2, 1.0, 12, 0.0, 1, 0, 0),
    (14, 0.0, 60, 0.0, 0, 0.0, 1, 0, 0), (45, 0.0, 3, 1.0, 80, 0.0, 1, 0, 0), (30, 0.1, 90, 0.0, 25, 0.0, 1, 0, 0),
    (120, 0.0, 70, 0.0, 40, 0.0, 1, 0, 0), (25, 0.0, 50, 0.0, 18, 0.0, 1, 1, 0), (8, 0.0, 40, 0.0, 60, 0.0, 1, 1, 0),
    (70, 0.0, 90, 0.0, 33, 0.0, 1, 1, 0), (3, 1.0, 55, 0.0, 4, 1.0, 1, 1, 0), (6, 0.5, 7, 0.4, 0, 0.0, 1, 0, 0),
    (8, 0.0, 10, 0.0, 90, 0.0, 0, 1, 1), (1, 0.0, 70, 0.0, 40, 0.0, 0, 1, 1), (3, 0.0, 2, 1.0, 4, 0.0, 0, 1, 1),
    (60, 0.0, 8, 0.0, 75, 0.0, 0, 1, 1), (200, 0.05, 60, 0.0, 12, 0.0, 0, 1, 1), (25, 0.6, 50, 0.0, 60, 0.0, 0, 1, 1),
    (2, 1.0, 45, 0.0, 80, 0.0, 0, 1, 1), (5, 0.0, 0, 0.0, 0, 0.0, 0, 1, 1), (12, 0.0, 14, 0.0, 9, 0.0, 0, 1, 1),
    (1, 0.0, 24, 0.0, 5, 0.0, 0, 1, 1), (2, 0.0, 1, 0.0, 3, 1.0, 0, 1, 1), (4, 0.0, 110, 0.0, 1, 0.0, 0, 1, 1),
    (3, 1.0, 2, 1.0, 4, 1.0, 0, 1, 1), (1, 1.0, 0, 0.0, 6, 0.0, 0, 1, 1), (6, 0.3, 5, 0.2, 0, 0.0, 0, 1, 1),
    (7, 0.0, 3, 0.0, 2, 0.0, 0, 1, 1), (9, 0.8, 12, 0.9, 11, 1.0, 0, 1, 1), (3, 0.0, 6, 0.5, 30, 0.6, 0, 1, 1),
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 0, 0), (4, 1.0, 3, 1.0, 2, 1.0, 0, 0, 0), (20, 0.9, 2, 1.0, 15, 0.8, 0, 0, 0),
    (40, 0.7, 6, 1.0, 30, 0.9, 0, 0, 0), (5, 0.0, 3, 1.0, 4, 1.0, 0, 0, 0), (7, 0.0, 4, 0.5, 0, 0.0, 0, 0, 0),
    (4, 0.0, 6, 0.0, 5, 0.0, 0, 0, 0), (6, 0.5, 80, 0.0, 3, 1.0, 0, 0, 0), (1, 1.0, 1, 1.0, 4, 0.0, 0, 0, 0),
    (2, 1.0, 70, 0.0, 0, 0.0, 0, 0, 0), (3, 1.0, 2, 1.0, 90, 0.0, 0, 0, 0), (1, 1.0, 60, 0.0, 65, 0.0, 0, 0, 0),
    (90, 0.0, 5, 0.0, 70, 0.0, 0, 0, 1), (35, 0.0, 80, 0.0, 50, 0.0, 0, 0, 1), (22, 0.1, 60, 0.0, 0, 0.0, 0, 0, 1),
    (150, 0.2, 3, 1.0, 4, 1.0, 0, 0, 1), (6, 0.0, 2, 1.0, 85, 0.0, 0, 0, 1), (9, 0.0, 70, 0.0, 65, 0.0, 0, 0, 1),
    (18, 0.0, 30, 0.0, 40, 0.0, 0, 0, 1), (28, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (4, 0.0, 95, 0.0, 60, 0.0, 0, 0, 1),
)


class Split(NamedTuple):
    feature: int
    limit: float
    below: "Split | bool"
    above: "Split | bool"


def train_tree(rows: Sequence[tuple], depth: int = 6) -> Split | bool:
    """A decision tree over rows whose last value is the class, split where the classes mix least."""
    kept = sum(r[-1] for r in rows)
    if not depth or kept in (0, len(rows)):
        return 2 * kept >= len(rows)

    def mixed(part: list[tuple]) -> float:
        share = sum(r[-1] for r in part) / len(part)
        return len(part) * share * (1 - share)

    best = None
    for feature in range(len(rows[0]) - 1):
        values = sorted({r[feature] for r in rows})
        for a, b in zip(values, values[1:]):
            limit = (a + b) / 2
            below, above = [r for r in rows if r[feature] <= limit], [r for r in rows if r[feature] > limit]
            if best is None or mixed(below) + mixed(above) < best[0] - 1e-12:
                best = mixed(below) + mixed(above), feature, limit, below, above
    if best is None:
        return 2 * kept >= len(rows)
    return Split(best[1], best[2], train_tree(best[3], depth - 1), train_tree(best[4], depth - 1))


def decide(tree: Split | bool, row: Sequence[float]) -> bool:
    while isinstance(tree, Split):
        tree = tree.below if row[tree.feature] <= tree.limit else tree.above
    return tree


class Block(NamedTuple):
    text: str
    words: int
    linked: float
    furniture: bool
    article: bool


def _names_furniture(name: str) -> bool:
    """Whether one word of a class, id or role, such as ``cookie-notice``, names page furniture."""
    parts = [p for p in re.split(r"[^a-z]+", name.lower()) if p]
    if not LAYOUT_NAMES.isdisjoint(parts):
        return False
    if not (FURNITURE_NAMES - AMBIGUOUS_NAMES).isdisjoint(parts):
        return True
    while parts and parts[-1] in PLACE_NAMES:
        parts.pop()
    return bool(parts) and parts[-1] in AMBIGUOUS_NAMES


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether a tag opens page furniture; an article's own header belongs to the article."""
    if tag in FURNITURE_TAGS and not (tag == "header" and in_article):
        return True
    if tag in ("article", "body", "main") or not attributes:  # their names tell of the page's layout
        return False
    names = (name for found in NAMED.findall(attributes) for value in found for name in value.split())
    return any(_names_furniture(name) and not (in_article and name.lower().endswith("header")) for name in names)


class Holder(NamedTuple):
    """A tag that holds blocks, with the number of the one around it."""

    tag: str
    around: int
    furniture: bool
    article: bool


def _true_furniture(holders: list[Holder], words: list[int], in_articles: list[int]) -> list[bool]:
    """Which holders are page furniture or lie in some.

    One that holds most of the page's words, and all of those in articles, is the page itself
    whatever its name, such as a form around everything. The counts are those of each holder's own blocks.
    """
    for k in range(len(holders) - 1, 0, -1):  # inner holders come later
        words[holders[k].around] += words[k]
        in_articles[holders[k].around] += in_articles[k]
    found = [False] * len(holders)
    for k, holder in enumerate(holders[1:], 1):
        whole_page = words[k] >= MOST * words[0] and in_articles[k] == in_articles[0]
        found[k] = found[holder.around] or (holder.furniture and not whole_page)
    return found


def text_blocks(page: str) -> list[Block]:
    """The blocks of text of a page in order, with character references decoded and white space made single."""
    found: list[tuple[str, int, float, bool, int]] = []  # text, words, linked share, named as furniture itself, holder
    holders = [Holder("", 0, False, False)]
    open_ = [0]
    pieces: list[tuple[str, bool]] = []
    linked = own_furniture = in_head = False

    def close() -> None:
        if pieces:
            words = html.unescape("".join(p for p, _ in pieces)).split()
            if words and not in_head:
                links = sum(len(html.unescape(p).split()) for p, link in pieces if link)
                found.append((" ".join(words), len(words), min(1.0, links / len(words)), own_furniture, open_[-1]))
            pieces.clear()

    for token in TOKEN.finditer(page):
        if (text := token["text"]) is not None:
            pieces.append((text, linked))
            continue
        tag = (token["tag"] or "").lower()
        if tag in INLINE:
            if tag == "a":
                linked = not token["end"]
            continue
        if not tag:
            if token["raw"]:
                pieces.append((" ", False))
            continue
        close()
        linked, own_furniture = False, False
        if tag == "head":
            in_head = not token["end"]
        elif tag in HOLDERS:
            in_head = False
            if not token["end"]:
                article = holders[open_[-1]].article or tag in ("article", "main")
                holders.append(Holder(tag, open_[-1], _is_furniture(tag, token["attributes"], article), article))
                open_.append(len(holders) - 1)
            elif any(tag == holders[k].tag for k in open_):
                while holders[open_.pop()].tag != tag:
                    pass
        elif not token["end"]:
            own_furniture = _is_furniture(tag, token["attributes"], holders[open_[-1]].article)
    close()
    words, in_articles = [0] * len(holders), [0] * len(holders)
    for _, n, _, own, k in found:
        words[k] += n
        in_articles[k] += n * holders[k].article
    furniture = _true_furniture(holders, words, in_articles)
    return [Block(text, n, share, own or furniture[k], holders[k].article) for text, n, share, own, k in found]


def main_text(page: str | None, tree: Split | bool) -> str:
    """The article of a page, its blocks joined by single spaces; empty if there is none."""
    blocks = text_blocks(page or "")
    edge = Block("", 0, 0.0, False, False)
    return " ".join(
        b.text for before, b, after in zip([edge, *blocks], blocks, [*blocks[1:], edge])
        if decide(tree, (b.words, b.linked, before.words, before.linked, after.words, after.linked, b.furniture, b.article)))


def extract_text(pages: DataFrame, labelled_blocks: Sequence[tuple] = LABELLED_BLOCKS) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html), from the whole page.

    A null or empty page has an empty text.
    """
    tree = train_tree(labelled_blocks)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), tree) for page in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                   pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
