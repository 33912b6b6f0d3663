"""Main text of web pages, with each site's own template removed.

Two kinds of rules drop what is not the article. The page's markup names some of
it: navigation, headers, footers, adverts, forms, comments and the like. The rest
of a site's template gives itself away by repetition: every subtree that is left is
hashed, the hashes are counted per host over all pages, and a subtree that recurs on
a good share of its host's pages is deleted wherever it stands there. Inside an
article it must recur on most pages, and an article that would lose most of its text
is a copy and stays whole.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.session import materialize
from keyloom.sources.tables import read_table

# A template's parts stand on at least this many pages of a host, and on this share of them.
MIN_PAGES, MIN_SHARE, MIN_ARTICLE_SHARE = 3, 0.2, 0.5
WHOLE_PAGE = 0

# A quotation mark opens a value only right after the equals sign; elsewhere it is a character like any other.
VALUE = r"""=\s*+(?:"[^"]*"|'[^']*'|[^\s>]*+)"""
TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:{VALUE}|[^>=])*+)(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")

# Elements by what the HTML standard says about their content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TEXT = frozenset("script style textarea title xmp iframe noembed noframes".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary "
    "table tbody td tfoot th thead tr ul".split())
COUNTED = BLOCKS - frozenset("html head body".split())
ENDS_PARAGRAPH = BLOCKS - frozenset("td th tr tbody thead tfoot body html head".split())
# An element of the first kind ends open elements of the second, up to the nearest holder.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}

# What a page says is not its article: by element, by role, and by the words of class and id.
DROPPED = frozenset("head nav header footer aside form script style noscript template svg math button select textarea iframe "
                    "object canvas audio video dialog menu".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
DROPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs "
    "header footer masthead sidebar aside widget cookie cookies consent gdpr notice notices banner popup modal newsletter "
    "subscribe signup login comment comments disqus replies respond share sharing social related recommended pagination pager".split())
# Comments and adverts can outweigh a short story, so these words are always believed.
CERTAIN_WORDS = frozenset("ad ads advert adverts advertisement advertising comment comments disqus replies respond".split())
LAYOUT_WORDS = frozenset("has with no is".split())
ARTICLE = frozenset(["article", "main"])
WORD = re.compile(r"[a-z]+")


class _Node:
    __slots__ = ("tag", "dropped", "article", "inside", "parts", "number")

    def __init__(self, tag: str, dropped: int, article: str, inside: bool, number: int) -> None:
        self.tag, self.dropped, self.article, self.inside, self.number = tag, dropped, article, inside, number
        self.parts: list[str] = []


# Why an element is dropped: what it is, or only how its classes call it.
KEPT, FIRMLY, BY_NAME = 0, -1, 1


def _is_dropped(tag: str, attributes: str, in_article: bool) -> int:
    # Inside an article, a header holds its headline.
    if tag in DROPPED and not (tag == "header" and in_article):
        return FIRMLY
    if "=" not in attributes and "hidden" not in attributes:
        return KEPT
    found = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in ATTRIBUTE.finditer(attributes)}
    if found.get("role") in DROPPED_ROLES or found.get("aria-hidden") == "true" or re.search(r"(?:^|\s)hidden(?:\s|=|$)", attributes):
        return FIRMLY
    if tag in ("html", "body") or tag in ARTICLE:  # their classes name the page's layout or the article's topic
        return KEPT
    listed = DROPPED_WORDS - {"header"} if in_article else DROPPED_WORDS
    for name in f"{found.get('class', '')} {found.get('id', '')}".split():
        words = WORD.findall(name)  # cookie-bar and site_footer, but not has-sidebar
        if words and words[0] not in LAYOUT_WORDS and (words[0] in listed or words[-1] in listed):
            return FIRMLY if CERTAIN_WORDS & {words[0], words[-1]} else BY_NAME
    return KEPT


def parse_page(page: str, misnamed: frozenset[int] = frozenset()) -> tuple[list[tuple[str, list[int], str]], set[int]]:
    """The text blocks that a page's markup does not drop, and the hashes of its block subtrees.

    A block is (text, hashes of the subtrees around it, the outermost ``article`` or
    ``main`` it lies in or an empty string), in page order. Blocks in an article have
    only the hashes of subtrees inside it, which are odd; all others are even. What the
    markup drops is in no hash. Tolerates unclosed, stray and cut-off tags.

    On a page without an article, an element that only its classes call a menu, a promotion or the
    like stays if it holds more than half of the text; the page is then read again with its number in ``misnamed``.
    """
    root = _Node("", KEPT, "", False, 0)
    lost: dict[int, int] = {}
    stack, nodes = [root], 1
    blocks: list[tuple[str, list[int], str]] = []
    hashes: dict[int, int] = {}
    pending: list[str] = []

    def flush() -> None:
        text = " ".join("".join(pending).split())
        pending.clear()
        if text:
            top = stack[-1]
            around = [node.number for node in stack[1:] if node.tag in COUNTED and node.inside == bool(top.article)]
            blocks.append((text, around, top.article))

    def close(depth: int) -> None:
        while len(stack) > depth:
            node = stack[-1]
            if node.tag in BLOCKS and not node.dropped:
                flush()
            stack.pop()
            if not node.dropped and node.inside == bool(node.article):
                digest = xxhash.xxh64_intdigest(f"{node.tag}\0{''.join(node.parts)}".encode("utf-8", "replace"))
                if node.tag in COUNTED:
                    hashes[node.number] = (digest >> 1 << 1 | node.inside) - (1 << 63)
                stack[-1].parts.append(f"<{digest:x}>")

    def add_text(text: str) -> None:
        top = stack[-1]
        if not top.dropped:
            top.parts.append(text)
            pending.append(html.unescape(text))
        elif top.dropped > 0:
            lost[top.dropped] = lost.get(top.dropped, 0) + len("".join(text.split()))

    at, size = 0, len(page)
    while at < size:
        token = TOKEN.search(page, at)
        if not token:
            add_text(page[at:])
            break
        if token.start() > at:
            add_text(page[at:token.start()])
        at, tag = token.end(), (token[2] or "").lower()
        if not tag:
            continue
        if token[1]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
            if depth:
                close(depth)
            elif tag in BLOCKS and not stack[-1].dropped:
                flush()
            continue
        if tag in ENDS_PARAGRAPH:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == "p" or stack[k].tag in ("td", "th", "li", "div", "article")), 0)
            if depth and stack[depth].tag == "p":
                close(depth)
        ended, holders = IMPLIED_ENDS.get(tag, ((), ()))
        if ended:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag in ended or stack[k].tag in holders), 0)
            if depth and stack[depth].tag in ended:
                close(depth)
        top = stack[-1]
        if tag in BLOCKS and not top.dropped:
            flush()
        if tag in VOID:
            if tag == "br" and not top.dropped:
                pending.append(" ")
            continue
        dropped = _is_dropped(tag, token[3], top.article) if top.dropped != FIRMLY else FIRMLY
        if dropped == BY_NAME:
            dropped = KEPT if nodes in misnamed else nodes
        if dropped != FIRMLY:
            dropped = top.dropped or dropped
        article = "" if dropped else top.article or (tag if tag in ARTICLE else "")
        stack.append(_Node(tag, dropped, article, bool(top.article), nodes))
        nodes += 1
        if tag in RAW_TEXT:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(page, at)
            text = page[at:end.start() if end else size]
            if not dropped:
                stack[-1].parts.append(text)
                if tag == "title":
                    pending.append(text)
            at = end.start() if end else size
    close(1)
    flush()
    kept = sum(len("".join(text.split())) for text, *_ in blocks)
    wrong = {node for node, size in lost.items() if 2 * size > kept + sum(lost.values())}
    if wrong and not any(article for *_, article in blocks):
        return parse_page(page, misnamed | wrong)
    return [(text, [hashes[n] for n in around], article) for text, around, article in blocks], set(hashes.values())


def main_text(page: str | None, template: frozenset[int] = frozenset()) -> str:
    """The main text of a page: its blocks, joined by blank lines, without the subtrees in ``template``.

    Only text in ``<main>`` and in articles counts if there is any in ``<main>``, or if
    articles hold at least half of the page's; a smaller article is a teaser beside the story. An
    article of which the template would delete more than half stays whole. A null page
    is empty.
    """
    def in_article(some: list[tuple[str, list[int], str]]) -> int:
        return sum(len(text) for text, _, article in some if article)

    found = parse_page(page or "")[0]
    blocks = [block for block in found if template.isdisjoint(block[1])]
    if 2 * in_article(blocks) < in_article(found):
        blocks = [block for block in found if block[2] or template.isdisjoint(block[1])]
    marked = any(article == "main" for *_, article in blocks) or 2 * in_article(blocks) >= sum(len(text) for text, *_ in blocks)
    return "\n\n".join(text for text, _, article in blocks if article or not marked)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; empty if there is none."""
    host = F.regexp_extract(url, "^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE,
                   min_article_share: float = MIN_ARTICLE_SHARE) -> DataFrame:
    """For each ``host`` the hashes of the subtrees that recur on it (``template``); hosts without any are left out.

    A subtree recurs if at least ``min_pages`` different pages of the host hold it, and
    at least ``min_share`` of them (inside articles ``min_article_share``): on a large site
    a few near copies of a story are no template. Pages with the same text count once,
    whatever the markup drops. A host's list stays short, since each entry takes up its
    share of the pages.
    """
    def subtrees(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            parsed = [parse_page(page.as_py() or "") for page in part.column("html")]
            texts = [xxhash.xxh64_intdigest("\0".join(text for text, *_ in blocks).encode("utf-8", "replace")) - (1 << 63) for blocks, _ in parsed]
            found = [[WHOLE_PAGE, *sorted(hashes)] for _, hashes in parsed]
            yield pa.RecordBatch.from_arrays([part.column("host"), pa.array(texts, pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                                             names=["host", "page", "subtrees"])

    rows = pages.select(url_host(F.col("url")).alias("host"), "html")
    rows = rows.mapInArrow(subtrees, "host string, page bigint, subtrees array<bigint>").distinct()
    counts = materialize(rows.select("host", F.explode("subtrees").alias("subtree")).groupBy("host", "subtree").count()
                         .filter(F.col("count") >= min_pages), "subtrees")
    sizes = counts.filter(F.col("subtree") == WHOLE_PAGE).select("host", F.col("count").alias("pages"))
    share = F.when(F.col("subtree").bitwiseAND(1) == 1, min_article_share).otherwise(min_share)
    recurring = counts.filter(F.col("subtree") != WHOLE_PAGE).join(sizes, "host").filter(F.col("count") >= share * F.col("pages"))
    return recurring.groupBy("host").agg(F.collect_list("subtree").alias("template"))


def extract_main_text(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).

    ``pages`` has ``page_id``, ``url`` and ``html``. Null or empty pages give an empty
    text; pages without a url share one nameless host; repeated rows are extracted
    each for itself; other columns are ignored.
    """
    def texts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [main_text(page.as_py(), frozenset(template.as_py() or ())) for page, template in zip(part.column("html"), part.column("template"))]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    templates = materialize(site_templates(pages, min_pages, min_share), "templates")
    return (pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host")).join(templates, "host", "left")
            .select("page_id", "url", "html", "template").mapInArrow(texts, "page_id bigint, url string, text string, n_chars bigint"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of the ``pages`` table, one row per page."""
    return extract_main_text(read_table(spark, tables_dir, "pages", ["page_id", "url", "html"]))
