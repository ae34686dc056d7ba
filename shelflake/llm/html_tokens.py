"""Tokenization of a web page into a flat list of tags and text runs, each with two features used for scoring."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Used to truncate numeric references: eight digits already exceed the Unicode range, and int() rejects thousands.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# HTML elements grouped by role.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_KINDS = {
    **dict.fromkeys("p pre blockquote".split(), "paragraph"),
    **dict.fromkeys("h1 h2 h3 h4 h5 h6".split(), "heading"),
    **dict.fromkeys("li dt dd th caption figcaption summary".split(), "item"),
    **dict.fromkeys("ul ol dl figure details thead tbody tfoot br hr".split(), "item"),
    **dict.fromkeys(
        "html head body main article section div center address table tr td".split(),
        "layout",
    ),
    **dict.fromkeys(
        "nav header footer aside form fieldset menu dialog hgroup".split(), "layout"
    ),
}
_ENDED_BY_SIBLING = frozenset("li dt dd td th tr option".split())
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog button select label svg template".split()
)
# Keywords in a class, id or role that indicate boilerplate, and qualifiers that cancel a match (e.g. "has-sidebar").
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo banner
    nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager topbar header masthead footer foot
    contentinfo sidebar side aside complementary widget related recommended share sharing social newsletter subscribe
    signup login search cookie cookies consent gdpr notice popup modal dialog comment comments reply replies""".split()
)
_QUALIFIERS = frozenset("has with without no tag category".split())
# Keywords that identify a header as part of the article rather than boilerplate.
_ARTICLE_NAMES = frozenset("article entry post story".split())


class Token(NamedTuple):
    """A tag, or the text between two tags.

    ``kind`` and ``place`` are the scoring features. ``size`` is 1 for a tag and the word count for text. ``breaks``
    is true at a block boundary, and ``marked`` is true if the page's markup labels the token as article content.
    """

    kind: str
    place: str
    size: int
    text: str
    breaks: bool
    marked: bool


@dataclass(eq=False)
class _Element:
    name: str
    parent: "_Element | None" = None
    kind: str = "layout"
    in_article: bool = False
    in_link: bool = False
    is_furniture: bool = False
    in_frame: bool = False
    words: int = 0
    prose: int = 0
    has_title: bool = False


def tag_kind(name: str) -> str:
    """Classify a tag as paragraph, heading, item, layout or inline."""
    return _BLOCK_KINDS.get(name, "inline")


def _is_boilerplate(name: str, attributes: str, in_article: bool) -> bool:
    markers = {name} & _BOILERPLATE_TAGS
    for key, value in _ATTRIBUTE.findall(attributes):
        key = key.lower()
        if key == "hidden" or key == "style" and _HIDING_STYLE.search(value):
            return True
        if key in ("class", "role") or key == "id" and tag_kind(name) != "heading":
            for identifier in value.split():
                parts = {part.lower() for part in _NAME_PART.findall(identifier)}
                markers |= set() if parts & _QUALIFIERS else parts & _BOILERPLATE_NAMES
                in_article |= bool(parts & _ARTICLE_NAMES)
    return name not in ("html", "body", "main") and bool(
        markers - {"header"} if in_article else markers
    )


def _iter_parse_events(
    page: str, root: _Element
) -> Iterator[tuple[str, _Element, str]]:
    """Yield ("open" | "close" | "text", element, text) events, including close events for implied end tags."""
    current, depths, offset = root, Counter(), 0

    def close_element(name: str) -> Iterator[tuple[str, _Element, str]]:
        nonlocal current
        while depths[name]:
            closed, current = current, current.parent
            depths[closed.name] -= 1
            yield "close", closed, ""
            if closed.name == name:
                break

    for match in _MARKUP.finditer(page):
        if match.start() > offset:
            yield "text", current, page[offset : match.start()]
        offset = match.end()
        _, closing, name, attributes = match.groups()
        if not name:
            continue
        name = name.lower()
        if closing:
            yield from close_element(name)
            continue
        if name in _BLOCK_KINDS and name != "br":
            yield from close_element("p")
        if name == "a" or name == current.name and name in _ENDED_BY_SIBLING:
            yield from close_element(name)
        element = _Element(
            name,
            current,
            _BLOCK_KINDS.get(name, current.kind),
            current.in_article or name in ("article", "main"),
            current.in_link or name == "a" and "href" in attributes.lower(),
            _is_boilerplate(name, attributes, current.in_article),
        )
        yield "open", element, ""
        if (
            name not in _VOID
            and not attributes.endswith((" /", '"/', "'/"))
            and attributes != "/"
        ):
            current = element
            depths[name] += 1
    yield "text", current, page[offset:]


def _propagate_boilerplate(elements: list[_Element]) -> None:
    """Propagate the boilerplate flag to descendants.

    Elements that wrap the title and most of the page's words, as some forms do, are exempt.
    """
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.words += element.words
        element.parent.has_title |= element.has_title or element.name in ("h1", "main")
    for element in descendants:
        is_wrapper = element.has_title and 2 * element.words > root.words
        element.is_furniture = (
            element.parent.is_furniture or element.is_furniture and not is_wrapper
        )
    for element in reversed(descendants):
        element.prose = 0 if element.is_furniture or element.in_link else element.prose
        element.parent.prose += element.prose


def _find_article_container(elements: list[_Element]) -> _Element:
    """Return the likely article container: an ``<article>``, or the title's nearest ancestor with enough body text.

    An article's paragraphs are siblings, while comments and teasers each have their own container. The minimum body
    size is therefore relative to both the container with the most paragraph text and the whole page.
    """
    root, words_by_parent = elements[0], Counter()
    for element in elements[1:]:
        words_by_parent[element.parent] += (
            element.prose if tag_kind(element.name) == "paragraph" else 0
        )
    headings = [
        element
        for element in elements
        if tag_kind(element.name) == "heading" and element.prose
    ]
    title = ancestor = min(
        headings,
        key=lambda heading: (heading.name, -heading.parent.prose),
        default=root,
    )
    ancestors = []
    while ancestor := ancestor.parent:
        ancestors.append(ancestor)
    min_body_words = max(max(words_by_parent.values(), default=0) / 2, root.prose / 5)
    articles = [
        element
        for element in elements
        if element.name == "article" and 2 * element.prose > root.prose
    ]
    titled_articles = [
        element
        for element in ancestors
        if element.name == "article" and element.has_title
    ]
    return [
        *titled_articles,
        *articles,
        *(node for node in ancestors if node.prose - title.prose >= min_body_words),
        root,
    ][0]


def tokenize_page(page: str) -> list[Token]:
    """Tokenize a page in linear time, tolerating malformed markup.

    Comments, scripts and styles are skipped. Each boilerplate element, such as a menu or ad, collapses to a single
    ``tag:furniture`` token so that it does not split the surrounding article. Any other tag's kind is its name, and
    words inherit the kind of their block. A token's place is inside or outside the likely article container, or
    unknown if no container is found.
    """
    root = _Element("")
    events = list(_iter_parse_events(page, root))
    sizes = [len(text.split()) for _, _, text in events]
    elements = [root, *(element for event, element, _ in events if event == "open")]
    for (_, element, _), size in zip(events, sizes):
        element.prose = element.words = element.words + size
    _propagate_boilerplate(elements)
    container = _find_article_container(elements)
    container.in_frame = True
    for element in elements[1:]:
        element.in_frame |= element.parent.in_frame

    tokens = []
    for (event, element, text), size in zip(events, sizes):
        if element.is_furniture and (event != "open" or element.parent.is_furniture):
            continue
        inside = element.in_frame and (event == "text" or element is not container)
        place = (
            "unknown"
            if container.name in ("", "html", "body")
            else "inside" if inside else "outside"
        )
        is_boundary = event != "text" and element.name in _BLOCK_KINDS
        if event == "text":
            kind = (
                "word:link"
                if element.in_link and element.kind in ("item", "layout")
                else f"word:{element.kind}"
            )
            text = html.unescape(_LONG_REFERENCE.sub(r"&#\1", text))
        else:
            size = 1
            kind = (
                "tag:furniture"
                if element.is_furniture
                else f"tag:{element.name if is_boundary else 'inline'}"
            )
        tokens.append(
            Token(
                kind,
                f"place:{place}",
                size,
                text,
                is_boundary,
                inside and container.name == "article",
            )
        )
    return tokens
