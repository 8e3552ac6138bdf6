"""Parse HTML into lines of text annotated with markup context for boilerplate removal."""

import re
from collections import Counter, defaultdict
from collections.abc import Mapping
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags by category.
_INLINE_TAGS = _name_set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr"
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_HIDDEN_TAGS = _name_set(
    "audio canvas iframe noembed noframes noscript object script style svg template title video"
)
_BOILERPLATE_TAGS = _name_set(
    "aside button dialog footer header label menu nav option select textarea"
)
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_PROSE_TAGS = _HEADING_TAGS | _name_set(
    "blockquote caption dd dt figcaption li p pre td th"
)
_SIBLING_CLOSED_TAGS = _name_set("dd dt li option td th tr")

# ARIA roles that indicate boilerplate.
_BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search"
)

# Keywords in class names and ids that indicate, in order: ads and comments, site boilerplate, containers
# with arbitrary content, article content, and layout only.
_AD_AND_COMMENT_WORDS = _name_set(
    "ad ads advert adverts advertisement comment comments promo replies sponsored"
)
_BOILERPLATE_WORDS = _AD_AND_COMMENT_WORDS | _name_set(
    "advertising banner breadcrumb breadcrumbs consent cookie cookies footer gdpr header masthead menu modal nav navbar"
    " navigation newsletter notice pager pagination popup related reply share sharing signup social sponsor subscribe"
    " toolbar"
)
_SIDEBAR_WORDS = _name_set("sidebar widget")
_ARTICLE_WORDS = _name_set("article content entry main post story")
_LAYOUT_WORDS = _name_set(
    "area banner bar block body bottom box container inline inner left list page reader right section site slot top"
    " user wrap wrapper"
)

# Classes such as "has-sidebar" or "tag-social" are modifiers and do not identify the element's role.
_MODIFIER_WORDS = _name_set("category has no tag with without")

# Lines with a link density above this threshold are treated as menu items.
_MENU_LINK_DENSITY = 0.8


class Zone(IntEnum):
    """Confidence, based on the markup, that a line belongs to the article."""

    FURNITURE = -1
    UNMARKED = 0
    HINTED = 1
    MAIN = 2
    ARTICLE = 3


class Line(NamedTuple):
    """The text of a block element, or a segment of it between line breaks.

    ``prose`` is the tag of the enclosing paragraph, heading, list item or cell, if any. ``box`` is the index of
    the enclosing container that is likely boilerplate but may wrap the article, such as a form, or 0 if none.
    """

    text: str
    zone: Zone
    prose: str
    link_share: float
    box: int


class _ElementContext(NamedTuple):
    """Parser state inside an open element."""

    tag: str = ""
    block: str = ""
    zone: Zone = Zone.UNMARKED
    unseen: bool = False
    box: int = 0
    prose: str = ""
    link: bool = False


def _tokenize_class_and_id(attributes: dict[str, str | None]) -> list[set[str]]:
    """Split each class name and the id into lowercase tokens, skipping names that contain a modifier."""
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
    token_sets = (
        {token.lower() for token in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)}
        for name in names
    )
    return [tokens for tokens in token_sets if not tokens & _MODIFIER_WORDS]


def _matches_keywords(token_sets: list[set[str]], keywords: frozenset[str]) -> bool:
    """Check for a name made of keywords and optional layout words: "comment-list" but not "comments-on-the-proof"."""
    return any(
        tokens & keywords and tokens - keywords <= _LAYOUT_WORDS
        for tokens in token_sets
    )


def _classify_element(
    parent: _ElementContext,
    element_index: int,
    tag: str,
    attributes: dict[str, str | None],
) -> tuple[Zone, int]:
    """Return an element's zone and box. In an article, a class or id marks boilerplate only for ads and comments."""
    # Ignore classes on root elements because they describe the whole page.
    token_sets = (
        _tokenize_class_and_id(attributes)
        if attributes and tag not in ("html", "body")
        else []
    )
    role = attributes.get("role")
    is_article = (
        tag == "article"
        or role == "article"
        or attributes.get("itemprop") == "articleBody"
    )
    in_article = is_article or parent.zone == Zone.ARTICLE
    if tag == "main" or role == "main":
        return max(parent.zone, Zone.MAIN), 0
    is_explicit_boilerplate = tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES
    if (
        is_explicit_boilerplate
        or parent.zone == Zone.FURNITURE
        or _matches_keywords(
            token_sets, _AD_AND_COMMENT_WORDS if in_article else _BOILERPLATE_WORDS
        )
    ):
        return Zone.FURNITURE, 0
    if tag == "form":
        return parent.zone, element_index
    if in_article:
        return Zone.ARTICLE, parent.box
    if (
        _matches_keywords(token_sets, _ARTICLE_WORDS)
        and tag not in _INLINE_TAGS
        and tag not in _PROSE_TAGS
    ):
        return max(parent.zone, Zone.HINTED), parent.box
    is_likely_boilerplate = any(
        tokens & _BOILERPLATE_WORDS or tokens & _SIDEBAR_WORDS for tokens in token_sets
    )
    return parent.zone, element_index if is_likely_boilerplate else parent.box


def _enter(
    parent: _ElementContext,
    element_index: int,
    tag: str,
    attributes: dict[str, str | None],
) -> _ElementContext:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    is_hidden = (
        parent.unseen
        or tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or "display:none" in style
    )
    zone, box = _classify_element(parent, element_index, tag, attributes)
    block_tag = parent.block if tag in _INLINE_TAGS else tag
    prose_tag = tag if tag in _PROSE_TAGS else parent.prose
    return _ElementContext(
        tag, block_tag, zone, is_hidden, box, prose_tag, parent.link or tag == "a"
    )


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self._elements = 0
        self._open = [_ElementContext()]
        self._open_tags = Counter()
        self._parts: dict[tuple[Zone, int], list[tuple[str, _ElementContext]]] = (
            defaultdict(list)
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS:
            self.end_line()
            if tag not in _VOID_TAGS:
                self._close_implied(tag)
        if tag not in _VOID_TAGS:
            parent = self._open[-1]
            if (
                tag == "h1"
                and parent.tag == "header"
                and self._open[-2].zone == Zone.ARTICLE
            ):
                parent = self._open[-2]
            self._elements += 1
            self._open.append(_enter(parent, self._elements, tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS:
            self.end_line()
        # An inline end tag never closes a block element.
        while self._open_tags[tag] and (
            tag not in _INLINE_TAGS or self._open[-1].tag in _INLINE_TAGS
        ):
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not (context := self._open[-1]).unseen:
            self._parts[context.zone, context.box].append((data, context))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        # Browsers parse "<![" as the start of a comment, whereas the base class fails on most such sections.
        return self.parse_bogus_comment(i)

    def end_line(self) -> None:
        for fragments in self._parts.values():
            if text := " ".join("".join(data for data, _ in fragments).split()):
                link_chars = sum(
                    len("".join(data.split()))
                    for data, context in fragments
                    if context.link
                )
                first_context = next(
                    context for data, context in fragments if data.strip()
                )
                link_density = link_chars / (len(text) - text.count(" "))
                self.lines.append(
                    Line(
                        text,
                        first_context.zone,
                        first_context.prose,
                        link_density,
                        first_context.box,
                    )
                )
        self._parts.clear()

    def _close_implied(self, tag: str) -> None:
        """Apply implied end tags: a block closes an open paragraph, and an item or cell closes its previous sibling."""
        block_tag = self._open[-1].block
        if (block_tag == "p" and tag not in ("button", "label")) or (
            block_tag == tag and tag in _SIBLING_CLOSED_TAGS
        ):
            self.handle_endtag(block_tag)


def extract_visible_lines(html: str) -> list[Line]:
    """Return all visible lines of a page, with character references decoded. Accepts malformed HTML."""
    parser = _LineParser()
    # Strip any incomplete trailing tag from a truncated download so it does not leak into the text.
    head, bracket, tail = html.rpartition(">")
    parser.feed(head + bracket + re.split(r"<[/!A-Za-z]", tail, maxsplit=1)[0])
    parser.close()
    parser.end_line()
    return parser.lines


def _find_headline(lines: Mapping[int, Line]) -> Line | None:
    """Return the first highest-level heading, preferring one outside likely boilerplate containers."""
    headings = (line for line in lines.values() if line.prose in _HEADING_TAGS)
    return min(headings, key=lambda line: (line.prose, line.box > 0), default=None)


def _drop_sidebars(lines: dict[int, Line]) -> dict[int, Line]:
    """Drop likely boilerplate containers, except for one that wraps the article.

    A container is the wrapper if it holds the page's ``h1`` and at least one other line. If there are no
    paragraphs outside the containers, a lower-level headline or explicit article markup is sufficient.
    """
    no_outside_paragraphs = not any(
        line.prose == "p" and not line.box for line in lines.values()
    )
    article_marker = _find_headline(lines) or next(
        (line for line in lines.values() if line.zone == Zone.ARTICLE), None
    )
    wrapper_index = (
        article_marker.box
        if article_marker and (no_outside_paragraphs or article_marker.prose == "h1")
        else 0
    )
    if (
        sum(line.box == wrapper_index for line in lines.values()) < 2
        and not no_outside_paragraphs
    ):
        wrapper_index = 0
    content_lines = {
        line_no: line
        for line_no, line in lines.items()
        if line.box in (0, wrapper_index)
    }
    return content_lines | {
        line_no: line._replace(zone=max(line.zone, Zone.HINTED))
        for line_no, line in content_lines.items()
        if line.box
    }


def select_article_lines(lines: Mapping[int, Line]) -> dict[int, Line]:
    """Select the article's lines, keyed by line number, based on markup. Text length is not considered.

    Drops boilerplate and link-heavy lines outside the article's prose, then selects the highest-confidence
    zone that contains either every paragraph or some paragraphs plus the headline, which excludes teasers.
    """

    def is_menu(line: Line) -> bool:
        return (
            line.link_share > _MENU_LINK_DENSITY
            and line.prose != "h1"
            and not (line.prose and line.zone >= Zone.MAIN)
        )

    lines = _drop_sidebars(
        {
            line_no: line
            for line_no, line in lines.items()
            if line.zone > Zone.FURNITURE and not is_menu(line)
        }
    )
    headline = _find_headline(lines)
    for zone in (Zone.ARTICLE, Zone.MAIN, Zone.HINTED):
        zone_lines = {
            line_no: line for line_no, line in lines.items() if line.zone >= zone
        }
        has_headline_and_body = headline and {headline.prose, "p"} <= {
            line.prose for line in zone_lines.values()
        }
        has_all_paragraphs = all(
            line.prose != "p"
            for line_no, line in lines.items()
            if line_no not in zone_lines
        )
        if zone_lines and (
            zone == Zone.MAIN or has_headline_and_body or has_all_paragraphs
        ):
            return zone_lines
    return lines
