"""Parse a possibly malformed HTML page into text blocks annotated with their DOM position."""

import re
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from kerbside.llm.html_tags import TagParser

# Page zones derived from markup: boilerplate (FURNITURE), article content, or unmarked.
FURNITURE = "furniture"
ARTICLE = "article"
UNMARKED = "unmarked"

_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = _HEADINGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
_SECTION_TAGS = {"div", "section", "td"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BOILERPLATE_NAMES = set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog discussion foot footer gdpr header login masthead menu menubar modal
    nav navbar navigation newsletter notice pager pagination popup promo recommended related replies
    reply respond responses search share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar topnav trending widget""".split()
)
_ARTICLE_NAMES = {"article", "content", "entry", "main", "post", "story"}
_TAG_ZONES = dict.fromkeys(_BOILERPLATE_TAGS, FURNITURE) | dict.fromkeys(
    _ARTICLE_NAMES, ARTICLE
)
# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _BLOCK_TAGS),
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names with these prefixes describe the page's features or topic, not the element's role.
_MODIFIER = re.compile(r"(has|no|with|without|tag|category)[-_]")
# Headings that start a non-article section of the page.
_BOILERPLATE_HEADING = re.compile(
    r"(\d+ |readers?'? )?(comments?|replies|responses)\W*\d*\W*|leave a (comment|reply)"
    r"|(related|more) (articles|posts|stories)",
    re.IGNORECASE,
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# int() rejects strings with thousands of digits; eight digits already exceed the Unicode range.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_SPACES = re.compile("  +")

# Score multiplier, applied once for the title's subtree and once for the article zone.
_HINT_WEIGHT = 3


class Block(NamedTuple):
    """
    ``in_core`` is true if the block is inside the element with the most non-link text. ``parent``
    is the index of the block's parent element, and ``steps`` is the tree distance, in edges, from
    the previous block.
    """

    text: str
    tag: str
    link_chars: int
    zone: str
    in_core: bool
    parent: int
    steps: int


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    number: int
    parent: "_Element | None" = None
    depth: int = 0
    names: str = ""
    zone: str = UNMARKED
    unseen: bool = False
    linked: bool = False
    block: "_Element | None" = None
    prose: int = 0
    has_title: bool = False
    in_core: bool = False


class _TextRun(NamedTuple):
    text: str
    link_chars: int
    block: _Element
    steps: int


class _BlockParser(TagParser):
    def __init__(self):
        super().__init__()
        root = _Element("", 0)
        root.block = root.parent = root
        self.elements, self.runs = [root], []
        self._top = root
        self._open: dict[str, list[_Element]] = defaultdict(list)
        self._parts = []
        self._link_chars = 0
        self._after_break = False
        self._last_depth = self._shallowest = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br" and not self._top.unseen:
            if self._after_break:
                self._end_run()
            self._parts.append(" ")
            self._after_break = True
        if tag in _BLOCK_TAGS and not (
            self._top.unseen and self._top.block is not self._top
        ):
            self._end_run()
            if self._top.block.tag == "p" or self._top.block.tag in _HEADINGS:
                self._close(self._top.block)
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            to_close = self._innermost(tags_to_close)
            if to_close.depth and to_close.depth > self._innermost(scope_tags).depth:
                self._close(to_close)
        if tag not in _VOID_TAGS:
            self._push(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        element = self._top
        if element.tag != tag:
            element = self._innermost(_HEADINGS if tag in _HEADINGS else [tag])
        if element.depth and (
            element.block is element
            or element.unseen
            or element.depth > self._top.block.depth
        ):
            self._close(element)

    def handle_data(self, data: str) -> None:
        if not self._top.unseen:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._top.linked:
                self._link_chars += len(data.strip())

    def parse_html_declaration(self, pos: int) -> int:
        # Browsers parse a marked section as a comment; the base class may raise an error instead.
        if self.rawdata.startswith("<![", pos):
            return self.parse_bogus_comment(pos)
        return super().parse_html_declaration(pos)

    def close(self) -> None:
        super().close()
        self._end_run()

    def _innermost(self, tags) -> _Element:
        innermost = self.elements[0]
        for tag in tags:
            if (stack := self._open.get(tag)) and stack[-1].depth > innermost.depth:
                innermost = stack[-1]
        return innermost

    def _push(self, tag: str, attrs: list) -> None:
        parent = self._top
        element = _Element(tag, len(self.elements), parent, parent.depth + 1)
        element.zone = _TAG_ZONES.get(tag, UNMARKED)
        element.linked = parent.linked
        element.unseen = parent.unseen or tag in _INVISIBLE_TAGS
        if attrs:
            _apply_attributes(element, dict(attrs))
        starts_block = tag in _BLOCK_TAGS and not parent.unseen
        element.block = element if starts_block else parent.block
        self.elements.append(element)
        self._open[tag].append(element)
        self._top = element

    def _close(self, element: _Element) -> None:
        if element.depth <= self._top.block.depth:
            self._end_run()
        while self._top is not element.parent:
            self._top = self._open[self._top.tag].pop().parent
        if self._top.depth < self._shallowest:
            self._shallowest = self._top.depth

    def _end_run(self) -> None:
        if not self._parts:
            return
        text = "".join(self._parts)
        block = self._top.block
        if text and not text.isspace():
            text = _collapse_white_space(text)
            distance = (
                self._last_depth + block.depth - 2 * min(self._shallowest, block.depth)
            )
            self.runs.append(
                _TextRun(text, min(self._link_chars, len(text)), block, distance)
            )
            self._last_depth = self._shallowest = block.depth
        self._parts, self._link_chars, self._after_break = [], 0, False


def _collapse_white_space(text: str) -> str:
    # Literal searches are several times faster than matching a character class at every position.
    for char in "\t\n\v\f\r":
        if char in text:
            text = text.replace(char, " ")
    return _SPACES.sub(" ", text).strip(" ")


def _apply_attributes(element: _Element, attrs: dict) -> None:
    if not attrs.keys().isdisjoint(_NAMING_ATTRIBUTES):
        element.names = " ".join(filter(None, map(attrs.get, _NAMING_ATTRIBUTES)))
        element.zone = _own_zone(element.tag, element.names)
    if element.tag == "a" and "href" in attrs:
        element.linked = True
    if (
        "hidden" in attrs
        or (attrs.get("style") and _HIDING_STYLE.search(attrs["style"]))
        or (element.zone == FURNITURE and element.tag in ("a", "span", "ins"))
    ):
        element.unseen = True


def _own_zone(tag: str, names: str) -> str:
    if tag in ("html", "body"):
        return UNMARKED
    role_names = (name for name in names.split() if not _MODIFIER.match(name))
    tokens = {
        token.lower() for name in role_names for token in _NAME_PART.findall(name)
    }
    if tag in _BOILERPLATE_TAGS or (tag != "main" and tokens & _BOILERPLATE_NAMES):
        return FURNITURE
    return ARTICLE if tag in _ARTICLE_NAMES or tokens & _ARTICLE_NAMES else UNMARKED


def parse_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(
        _OVERLONG_CHAR_REFERENCE.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    parser.close()
    _propagate_zones(parser.elements, parser.runs)
    _mark_core_content(parser.elements, parser.runs)
    return [
        Block(
            text,
            block.tag,
            link_chars,
            block.zone,
            block.in_core,
            block.parent.number,
            distance,
        )
        for text, link_chars, block, distance in parser.runs
    ]


def _propagate_zones(elements: list[_Element], runs: list[_TextRun]) -> None:
    """Propagate zones to descendants.

    Boilerplate takes precedence, except for page wrappers and headings in the article's header.
    """
    visited = set()
    for text, link_chars, block, _ in runs:
        block.prose += len(text) - link_chars
        block.has_title |= block.tag == "h1"
        starts_section = block.tag in _HEADINGS and block.parent not in visited
        if (
            starts_section
            and block.parent.tag in _SECTION_TAGS
            and _BOILERPLATE_HEADING.fullmatch(text)
        ):
            block.parent.zone = FURNITURE
        while block not in visited:
            visited.add(block)
            block = block.parent
    for element in elements[:0:-1]:
        element.parent.prose += element.prose
        element.parent.has_title |= element.has_title or element.tag == "main"

    article_headers = set()
    for element in elements[1:]:
        parent = element.parent
        if element.zone == FURNITURE and element.has_title:
            may_be_wrapper = (
                element.tag == "form" or element.tag not in _BOILERPLATE_TAGS
            )
            if may_be_wrapper and 2 * element.prose > elements[0].prose:
                element.zone = UNMARKED
            elif (
                parent.zone == ARTICLE and "header" in f"{element.tag} {element.names}"
            ):
                article_headers.add(element)
        if parent in article_headers:
            article_headers.add(element)
        if element in article_headers and element.tag in _HEADINGS:
            element.zone = ARTICLE
        elif parent.zone == FURNITURE or element.zone == UNMARKED:
            element.zone = parent.zone


def _find_title_subtree(
    elements: list[_Element], runs: list[_TextRun]
) -> set[_Element]:
    """Return the smallest subtree containing the first ``<h1>`` and some other non-link text."""
    title = next((run.block for run in runs if run.block.tag == "h1"), None)
    if title is None:
        return set()
    subtree_root = title
    while subtree_root.depth and subtree_root.prose <= title.prose:
        subtree_root = subtree_root.parent
    subtree = {subtree_root}
    for element in elements[subtree_root.number :]:
        if element.parent in subtree:
            subtree.add(element)
    return subtree


def _mark_core_content(elements: list[_Element], runs: list[_TextRun]) -> None:
    """Set ``in_core`` on the container with the most non-link text and the rest of its article."""
    runs, scores = [run for run in runs if run.block.zone != FURNITURE], defaultdict(
        int
    )
    for text, link_chars, block, distance in runs:
        container = block if distance == 0 else block.parent.block
        scores[container] += len(text) - link_chars
        scores[container.parent.block] += (len(text) - link_chars) / 3
    if not scores:
        return
    title_subtree = _find_title_subtree(elements, runs)
    core = max(
        scores,
        key=lambda x: scores[x]
        * _HINT_WEIGHT ** ((x in title_subtree) + (x.zone == ARTICLE)),
    )
    ancestor = core
    while ancestor.depth and ancestor.tag != "article":
        ancestor = ancestor.parent
    core = ancestor if ancestor.depth else core

    include_siblings = core.tag == "section" or (
        core.tag != "article" and bool(core.names)
    )
    for element in elements:
        is_sibling = element.parent is core.parent
        matches_core = is_sibling and (element.tag, element.names) == (
            core.tag,
            core.names,
        )
        element.in_core = (
            element is core
            or (matches_core and include_siblings)
            or element.parent.in_core
        )
