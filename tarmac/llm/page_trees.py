"""Parse possibly malformed HTML into a tree of block elements whose leaves are text blocks."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser

Shape = IntEnum("Shape", "TEXT HEADLINE PARAGRAPH ITEM CONTAINER", start=0)

# An element's category, based on its tag, class, id or role. HINT is an ambiguous name that may indicate boilerplate.
# ANCHOR is an ambiguous name used as the id of a heading or section, where it often just repeats the topic.
Mark = IntEnum(
    "Mark", "NONE ARTICLE MAIN CONTENT HEADER SUBHEADING ANCHOR HINT CLUTTER", start=0
)

# Elements that delimit a text block.
_TAG_SHAPES = {
    "h1": Shape.HEADLINE,
    **dict.fromkeys("blockquote h2 h3 h4 h5 h6 p pre".split(), Shape.PARAGRAPH),
    **dict.fromkeys(
        "caption dd dt figcaption legend li summary td th".split(), Shape.ITEM
    ),
    **dict.fromkeys(
        """address article aside center details dialog div dl fieldset figure footer form header hgroup main menu nav
        ol section table tbody tfoot thead tr ul""".split(),
        Shape.CONTAINER,
    ),
}

# Elements whose content is not body text, and void elements, which have no content.
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps elements with an optional end tag to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _TAG_SHAPES.keys(),
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# HTML tags and ARIA roles intended for content outside the main text.
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)

# Class and id tokens that indicate boilerplate, and ambiguous ones that may mean something else, as in "market-share".
BOILERPLATE_NAMES = set(
    """advert advertisement adverts breadcrumb breadcrumbs comments disqus footer nav navbar newsletter pagination popup
    sidebar sponsored subscribe""".split()
)
AMBIGUOUS_NAMES = set(
    """ad ads alert aside banner comment consent cookie cookies dialog discussion form menu modal navigation notice
    promo related replies reply share social sponsor widget""".split()
)
_ADVERT_NAMES = set("ad ads advert advertisement adverts promo sponsored".split())
_HEADER_NAMES = {"header", "masthead"}
_CONTENT_NAMES = {"article", "content", "entry", "main", "post", "story"}

_SUBHEADINGS = {"h2", "h3"}
_ANCHORED_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6", "section"}
_LANDMARKS = {"article": Mark.ARTICLE, "main": Mark.MAIN}

# Modifier classes describe an element's topic or surrounding layout rather than the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)-\S*")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+?(?=(?:bar|box|list)?(?![a-z]))|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class PageTree(HTMLParser):
    """A parsed page, with its nodes in document order starting at the root.

    ``nodes`` holds each node's parent, depth, shape, mark, character count and link character count. ``blocks`` holds
    the text of each leaf, with character references decoded and whitespace collapsed to single spaces.
    """

    def __init__(self, html: str):
        super().__init__()
        self.nodes = [(0, 0, Shape.CONTAINER, Mark.NONE, 0, 0)]
        self.blocks: list[str] = []
        # Stack of open elements: (tag, node that owns its text, whether that text is extracted).
        self._open = [("", 0, True)]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self.feed(html)
        self.close()
        self._end_block()

    @property
    def depth(self) -> int:
        return max(depth for _, depth, *_ in self.nodes)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self._end_block()
            return
        if tag in ("html", "head", "body"):
            return
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1][0], ()):
            self.handle_endtag(self._open[-1][0])

        attributes = dict(attrs)
        _, node, parent_visible = self._open[-1]
        hidden = (
            tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        mark = _classify_element(tag, attributes)
        # An inline element gets its own node only if it is between blocks and is marked as possible boilerplate.
        is_standalone = (
            mark >= Mark.HINT
            and not self._parts
            and self.nodes[node][2] is Shape.CONTAINER
        )
        # Skip adverts inside a text block, since creating a node for them would split the block.
        if mark is Mark.CLUTTER and not (is_standalone or tag in _TAG_SHAPES):
            hidden = hidden or any(
                not _ADVERT_NAMES.isdisjoint(name_tokens)
                for name_tokens in _tokenize_attribute(attributes.get("class"))
            )
        if parent_visible and not hidden and (tag in _TAG_SHAPES or is_standalone):
            self._end_block()
            node = self._add(_TAG_SHAPES.get(tag, Shape.CONTAINER), mark)
        elif not (hidden or tag == "a" or self._open_tags[tag]):
            return
        self._open.append((tag, node, parent_visible and not hidden))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            if self._open[-1][1] != self._open[-2][1]:
                self._end_block()
            closed_tag, *_ = self._open.pop()
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if self._open[-1][2] and (self._parts or not data.isspace()):
            self._parts.append(data)
            if self._open_tags["a"]:
                self._linked += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The standard parser fails on unknown keywords."""
        return self.parse_bogus_comment(i)

    def _add(
        self, shape: Shape, mark: Mark, num_chars: int = 0, num_link_chars: int = 0
    ) -> int:
        parent = self._open[-1][1]
        self.nodes.append(
            (parent, self.nodes[parent][1] + 1, shape, mark, num_chars, num_link_chars)
        )
        return len(self.nodes) - 1

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(text)
                self._add(
                    Shape.TEXT, Mark.NONE, len(text), min(self._linked, len(text))
                )
            self._parts, self._linked = [], 0


def _tokenize_attribute(attribute: str | None) -> list[set[str]]:
    """Return the set of lowercase tokens for each name in a class or id attribute."""
    names = _MODIFIER_CLASS_PATTERN.sub("", attribute).split() if attribute else ()
    return [set(map(str.lower, _NAME_PART_PATTERN.findall(name))) for name in names]


def _classify_element(tag: str, attributes: dict) -> Mark:
    role = attributes.get("role")
    classes = _tokenize_attribute(attributes.get("class"))
    ids = _tokenize_attribute(attributes.get("id"))
    tokens = {tag}.union(*classes, *ids)
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or not BOILERPLATE_NAMES.isdisjoint(tokens)
    ):
        return Mark.CLUTTER
    landmark = _LANDMARKS.get(tag) or _LANDMARKS.get(role)
    if not AMBIGUOUS_NAMES.isdisjoint(tokens):
        if tag in _ANCHORED_TAGS and all(map(AMBIGUOUS_NAMES.isdisjoint, classes)):
            return Mark.ANCHOR
        return (
            Mark.CLUTTER
            if any(
                name_tokens and name_tokens <= AMBIGUOUS_NAMES
                for name_tokens in classes + ids
            )
            else Mark.HINT
        )
    if not _HEADER_NAMES.isdisjoint(tokens):
        return Mark.HEADER
    if tag in _SUBHEADINGS:
        return Mark.SUBHEADING
    return landmark or (
        Mark.NONE if _CONTENT_NAMES.isdisjoint(tokens) else Mark.CONTENT
    )
