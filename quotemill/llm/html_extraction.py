"""Extract the main text of web pages by scoring their DOM trees.

Each text block is scored by length and comma count, and its score is propagated to its ancestor containers. A
container's score is discounted by its link density. The highest-scoring container is kept, along with siblings that
appear to be part of the same content. Pages are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HTML tags grouped by their role in extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header html main nav section td".split()
)
_LIST_TAGS = frozenset("dl menu ol table ul".split())
_PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd details dt figcaption figure hr li p pre summary th tr".split()
)
_BLOCK_TAGS = _HEADING_TAGS | _CONTAINER_TAGS | _LIST_TAGS | _PARAGRAPH_TAGS
_NON_TEXT_TAGS = frozenset(
    "audio button canvas dialog iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside footer form header menu nav".split())
# Open blocks that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Words in a class, id or role attribute that identify an element as boilerplate or main content.
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget
    """.split())
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6)
_CONTENT_BONUS = 1.5
_OUTSIDE_ARTICLE_DISCOUNT = 0.1
_SIBLING_SCORE_RATIO = 0.2
_MENU_LINK_DENSITY = 0.5
_FULL_SENTENCE_CHARS = 25

_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TRUNCATED_TAG = re.compile(r"<(?:[/!a-zA-Z][^<>]*+)?\Z")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with each page's main content, ``text``, and its length, ``n_chars``.

    Menus, page headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are removed.
    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line.
    A page that is null, empty or has no main content produces an empty string; malformed or very long markup is parsed
    in full. All rows and other columns are preserved, but existing ``text`` and ``n_chars`` columns are overwritten.
    Ties between containers go to the first in document order. Empty input produces no rows.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_page_text((page.as_py() or b"").decode(errors="replace"))
                for page in html_batch
            ],
            pa.string(),
        )

    extracted = pages.withColumn(
        "text",
        F.arrow_udf(extract_batch, "string")(
            F.col("html").cast("string").cast("binary")
        ),
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long")).drop("html")


def extract_page_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = _Page(html)
    _drop_boilerplate(page.elements)
    _score_elements(page)
    best = max(page.elements, key=lambda element: element.score)
    if not best.score:
        return ""
    content_elements = _expand_to_siblings(best)
    for element in page.elements:
        if element.parent in content_elements and not element.is_menu():
            content_elements.add(element)
    return "\n\n".join(
        text
        for element, text, _ in page.blocks
        if element in content_elements and not element.dropped
    )


@dataclass(eq=False)
class _Element:
    """A DOM node. ``chars`` and ``link_chars`` count the text in its whole subtree, excluding dropped elements."""

    tag: str
    parent: _Element | None = None
    names: frozenset[str] = frozenset()
    children: list[_Element] = field(default_factory=list)
    # The nearest enclosing block, container and article. Each may be the element itself.
    block: _Element | None = None
    container: _Element | None = None
    article: _Element | None = None
    in_link: bool = False
    dropped: bool = False
    holds_title: bool = False
    chars: int = 0
    link_chars: int = 0
    score: float = 0.0

    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    def is_menu(self) -> bool:
        return (
            self.tag in _CONTAINER_TAGS or self.tag in _LIST_TAGS
        ) and self.link_density() > _MENU_LINK_DENSITY

    def looks_like_chrome(self) -> bool:
        return self.tag in _BOILERPLATE_TAGS or (
            self.tag not in ("html", "body", "main")
            and bool(self.names & _BOILERPLATE_WORDS)
        )


class _Page(HTMLParser):
    """Parses a page into ``elements``, parents first, and text ``blocks`` as (element, text, link_chars) tuples."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self._current = root = _Element("")
        root.block = root.container = root
        self.elements: list[_Element] = [root]
        self.blocks: list[tuple[_Element, str, int]] = []
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_chars = 0
        # Browsers treat "<![" as the start of a comment, but HTMLParser may raise on it.
        self.feed(_TRUNCATED_TAG.sub("", html).replace("<![", "<! ["))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (open_block := self._current.block.tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.handle_endtag(open_block)
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._open(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            element = self._current
            if element.tag in _BLOCK_TAGS:
                self._end_block()
            self._open_tags[element.tag] -= 1
            self._current = element.parent
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._current.dropped:
            self._texts.append(data)
            self._link_chars += len(data.strip()) if self._current.in_link else 0

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._current
        labels = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        element = _Element(
            tag, parent, frozenset(map(str.lower, _NAME_WORD.findall(labels)))
        )
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.container = element if tag in _CONTAINER_TAGS else parent.container
        element.article = element if tag in ("article", "main") else parent.article
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element.holds_title = tag in ("h1", "main")
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        is_inline_boilerplate = tag not in _BLOCK_TAGS and element.looks_like_chrome()
        element.dropped = (
            parent.dropped
            or tag in _NON_TEXT_TAGS
            or is_hidden
            or is_inline_boilerplate
        )
        parent.children.append(element)
        self.elements.append(element)
        self._open_tags[tag] += 1
        self._current = element

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            block = self._current.block
            link_chars = min(self._link_chars, len(text))
            block.chars += len(text)
            block.link_chars += link_chars
            self.blocks.append((block, text, link_chars))
        self._texts, self._link_chars = [], 0


def _drop_boilerplate(elements: list[_Element]) -> None:
    """Mark boilerplate elements as dropped and aggregate the remaining character counts up the tree.

    Two kinds of element are kept even if they look like boilerplate: a header containing an article's title, and a
    wrapper containing the title and most of the page's text, such as ``<div class="has-sidebar">``.
    """
    page_chars = sum(element.chars for element in elements)
    subtree_chars = {element: element.chars for element in elements}
    for element in reversed(elements[1:]):
        parent = element.parent
        is_wrapper = (
            element.tag in ("article", "div", "form", "section")
            and 2 * subtree_chars[element] > page_chars
        )
        if element.looks_like_chrome() and not (
            element.holds_title and (is_wrapper or parent.article)
        ):
            element.dropped = True
        subtree_chars[parent] += subtree_chars[element]
        if not element.dropped:
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.holds_title |= element.holds_title
    for element in elements[1:]:
        element.dropped |= element.parent.dropped


def _score_elements(page: _Page) -> None:
    for element, text, link_chars in page.blocks:
        n_commas = text.count(",") + text.count("，")
        block_score = (
            min(len(text) / _FULL_SENTENCE_CHARS, 1)
            + min(len(text) / 100, 3)
            + n_commas
        )
        container = None if element.dropped else element.container
        for weight in _ANCESTOR_WEIGHTS:
            if container:
                container.score += weight * block_score * (1 - link_chars / len(text))
                container = container.parent and container.parent.container
    candidates = [element for element in page.elements if element.score]
    has_article = any(element.article for element in candidates)
    for element in candidates:
        element.score *= 1 - element.link_density()
        if element.article is element or element.names & _CONTENT_WORDS:
            element.score *= _CONTENT_BONUS
        if has_article and not element.article:
            element.score *= _OUTSIDE_ARTICLE_DISCOUNT


def _expand_to_siblings(best: _Element) -> set[_Element]:
    """Expand the best container to its enclosing article and wrappers, and return it with its related siblings."""
    threshold = _SIBLING_SCORE_RATIO * best.score
    if best.article and best.article.tag == "article":
        best = best.article
    # Standalone paragraphs next to an explicit <article> or <main> element are not part of the article.
    is_explicit_article = best.article is best
    while best.parent and best.parent.chars == best.chars:
        best = best.parent
        is_explicit_article |= best.article is best

    def should_include(sibling: _Element) -> bool:
        is_similar = bool(best.names) and (sibling.tag, sibling.names) == (
            best.tag,
            best.names,
        )
        is_standalone_text = (
            sibling.container is not sibling or sibling.holds_title
        ) and not is_explicit_article
        is_prose = sibling.link_density() <= _MENU_LINK_DENSITY
        return is_prose and (
            sibling.score >= threshold or is_similar or is_standalone_text
        )

    return {best, *filter(should_include, best.parent.children if best.parent else ())}
