"""Extract the main text of web pages by scoring the tree of page elements.

Every paragraph passes points for its length and its commas to the elements around it. An
element's score is discounted by the share of its text that is links. The article around the
best element, or else the widest element without side content, is the main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.session import ship_package

#: Elements whose text never belongs to an article.
LEFT_OUT = frozenset("nav header footer aside form script style noscript template iframe object svg canvas button select textarea menu dialog head title".split())

#: Elements that hold the article whatever their names say.
PAGE = frozenset({"html", "body", "article", "main"})

#: Elements without content, which have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements whose content is text up to their own end tag.
RAW = frozenset("script style textarea title noscript iframe".split())

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "html body article section main div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption blockquote pre figure figcaption address hr fieldset details summary".split()
) | LEFT_OUT

#: An element that a start tag ends, and the elements beyond which it does not look for it.
ENDS = {
    **{k: ({"p"}, frozenset({"button"})) for k in BLOCKS - {"td", "th", "tr", "li", "dt", "dd"}},
    "li": ({"li", "p"}, frozenset({"ul", "ol"})),
    **{k: ({"dt", "dd", "p"}, frozenset({"dl"})) for k in ("dt", "dd")},
    **{k: ({"td", "th", "p"}, frozenset({"tr", "table"})) for k in ("td", "th")},
    "tr": ({"tr", "td", "th", "p"}, frozenset({"table"})),
}

#: Words in an element's class, id or role that mark what surrounds an article.
BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|popup|modal|menu|nav|navbar|navigation|breadcrumbs?|sidebar|aside|footer|header|masthead"
    r"|comments?|replies|disqus|share|social|related|recommended|newsletter|subscribe|signup|login|search|widget|toolbar|pagination|pager|complementary|contentinfo)(?=$|[\s_-])",
    re.I,
)

#: Names of what readers write below an article, which may be longer than the article.
REPLIES = re.compile(r"(?:^|\s)(?:comments?\b(?!-(?:open|closed|enabled|disabled|on|off)\b)|replies|disqus)", re.I)

#: Elements that hold one piece of text. One such is side content only if all of its names say so.
TEXTS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th blockquote pre figcaption span b i em strong a".split())

VALUE = r"(?:\"[^\"]*\"|'[^']*'|[^\s>]*)"
TAG = re.compile(rf"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[\s/]++|[^\s/>=]++(?:\s*+=\s*+{VALUE})?+|=)*+)(?:>|$)", re.S)
ATTRIBUTE = re.compile(rf"([^\s/>=]++)(?:\s*+=\s*+({VALUE}))?+")

#: Points an element that names itself the article starts with, in paragraph points.
NAMED = {"article": 25.0, "main": 10.0}


class Element:
    """An element of the page: its children are elements and pieces of text."""

    __slots__ = ("tag", "parent", "children", "beside", "marks", "score", "length", "linked")

    def __init__(self, tag: str, parent: Element | None, beside: bool = False, marks: str = ""):
        self.tag, self.parent, self.beside, self.marks = tag, parent, beside, marks
        self.children: list[Element | str] = []
        self.score, self.length, self.linked = NAMED.get(tag, 0.0), 0, 0


def attributes(tag: str) -> dict[str, str]:
    """The attributes of a start tag by lower-case name; the first of equal names counts."""
    found: dict[str, str] = {}
    for name, value in ATTRIBUTE.findall(tag):
        found.setdefault(name.lower(), value[1:-1] if value[:1] in ("'", '"') and value[-1:] == value[:1] else value)
    return found


def marks_side(tag: str, marks: str) -> bool:
    """Whether an element's class, id and role say that it is no part of an article."""
    if tag in TEXTS:
        return bool(marks.strip()) and all(map(BESIDE.search, marks.split()))
    return bool(BESIDE.search(marks))


def parse(page: str) -> tuple[Element, list[Element]]:
    """The page's root, and all elements with parents before children."""
    root = here = Element("html", None)
    elements, at, end = [root], 0, len(page)
    still_open = Counter({"html": 1})  # elements from the root down to the current one, by tag

    def close(last: Element) -> Element:
        """End all elements down to ``last``; returns the one around it."""
        node = here
        while node is not last:
            still_open[node.tag] -= 1
            node = node.parent
        still_open[last.tag] -= 1
        return last.parent

    while at < end:
        tag = TAG.search(page, at)
        if tag is None:
            here.children.append(page[at:])
            break
        if tag.start() > at:
            here.children.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            node = here
            while still_open[name] and node.tag != name:
                node = node.parent
            if node.tag == name and node.parent is not None:
                here = close(node)
            continue
        if name in ENDS:
            ended, within = ENDS[name]
            node, last = here, None
            while any(still_open[t] for t in ended) and node.parent is not None and node.tag not in within:
                if node.tag in ended:
                    last = node
                elif node.tag in BLOCKS:
                    break
                node = node.parent
            if last is not None:
                here = close(last)
        own = attributes(tag[3]) if tag[3] else {}
        marks = " ".join(own[k] for k in ("class", "id", "role") if own.get(k))
        beside = name in LEFT_OUT or "hidden" in own and name not in PAGE
        named = not beside and name not in PAGE and marks_side(name, marks)
        node = Element(name, here, beside or bool(named), marks if named else "")
        here.children.append(node)
        elements.append(node)
        if name in RAW:
            finish = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = finish.end() if finish else end
        elif name not in VOID and not tag[3].endswith("/"):
            here = node
            still_open[name] += 1
    keep_wrappers(elements)
    return root, elements


def keep_wrappers(elements: list[Element]) -> None:
    """Take elements that hold the article for part of the page, whatever their names say.

    Names such as ``no-sidebar`` or ``header-fixed`` describe the page around the article. An
    element holds it if it has the main element, an article with a quarter of the page's text
    or half of that text. Links, and what readers wrote, do not count.
    """
    total, counted, own = 0, {}, {}
    for e in elements:
        counted[id(e)] = (e.parent is None or counted[id(e.parent)]) and e.tag != "a" and not (e.beside and (not e.marks or REPLIES.search(e.marks)))
        own[id(e)] = sum(len(c.strip()) for c in e.children if isinstance(c, str)) if counted[id(e)] else 0
        total += own[id(e)]
    main, article = set(), {}
    for e in reversed(elements):
        text, longest = own[id(e)], article.get(id(e), 0)
        if e.tag == "article":
            longest = max(longest, text)
        if e.marks and (id(e) in main or counted[id(e)] and text and (2 * text >= total or 4 * longest >= total)):
            e.beside = False
        if e.parent is not None and not e.beside:
            own[id(e.parent)] += text
            article[id(e.parent)] = max(article.get(id(e.parent), 0), longest)
            if e.tag == "main" or id(e) in main:
                main.add(id(e.parent))


def blocks(top: Element) -> list[str]:
    """The texts of the blocks below an element, in page order, without what lies beside them."""
    found, current, waiting = [], [], [top]

    def close() -> None:
        text = " ".join(html.unescape("".join(current)).split())
        if text:
            found.append(text)
        current.clear()

    while waiting:
        item = waiting.pop()
        if item is None:
            close()
        elif isinstance(item, str):
            current.append(item)
        elif item.beside and item is not top:
            if item.tag in BLOCKS:
                close()
        elif item.tag in BLOCKS:
            close()
            waiting += [None, *reversed(item.children)]
        elif item.tag == "br":
            current.append(" ")
        else:
            waiting.extend(reversed(item.children))
    close()
    return found


def whole_text(best: Element) -> Element:
    """The element that holds the whole text which ``best`` is a part of.

    That is the outermost article or main element around it. Without one, it is the first
    element around it where side content or lists of links begin; those links are left out.
    """
    top, node = None, best
    while node is not None:
        top, node = node if node.tag in NAMED else top, node.parent
    if top is not None:
        return top
    links = lambda c: 2 * c.linked > c.length
    top = best
    while top.parent is not None:
        others = [c for c in top.parent.children if isinstance(c, Element) and c is not top]
        top = top.parent
        if any(c.beside and c.tag not in RAW and c.tag not in ("head", "template") or c.tag in BLOCKS and links(c) for c in others):
            in_text = any(isinstance(c, str) and c.strip() for c in top.children)
            for c in others:
                c.beside = c.beside or links(c) and (c.tag in BLOCKS or not in_text)
            break
    return top


def main_element(root: Element, elements: list[Element]) -> Element:
    """The element that holds the page's main text."""
    shown = {id(root)}
    for e in elements[1:]:
        if id(e.parent) in shown and not e.beside:
            shown.add(id(e))
    inside = [e for e in elements if id(e) in shown]
    for e in reversed(inside):
        own = "".join(c for c in e.children if isinstance(c, str))
        size = len(own.strip())
        e.length += size
        if e.tag == "a":
            e.linked = e.length
        if e.parent is not None:
            e.parent.length += e.length
            e.parent.linked += e.linked
        text = e if e.tag in BLOCKS else e.parent
        if size and text is not None:
            points = 1 + own.count(",") + min(size / 100, 3)
            around, share = (text.parent if text.tag == "p" and text.parent is not None else text), 1.0
            while around is not None and share > 0.2:
                around.score += points * share
                around, share = around.parent, share / 2
    value = lambda e: e.score * (1 - e.linked / max(e.length, 1))
    holders = [e for e in inside if e.tag in BLOCKS and e.tag != "p" and e.length]
    return whole_text(max(holders, key=value)) if holders else root


def main_text(page: str | None) -> str:
    """The blocks of a page's main text, joined by line breaks; empty if there is none."""
    if not page:
        return ""
    root, elements = parse(page)
    return "\n".join(blocks(main_element(root, elements)))


def extracted(spark: SparkSession, page: Column) -> Column:
    """The main text of the HTML in ``page``; null pages give an empty text."""
    ship_package(spark)

    @F.arrow_udf("string")
    def column(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return column(page)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text`` and ``n_chars``, its length in characters.

    Every row is kept, repeated ones too; null and empty pages and pages without text get
    an empty text. Columns of these two names that are already there are replaced.
    """
    found = pages.withColumn("text", extracted(pages.sparkSession, F.col(html)))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
