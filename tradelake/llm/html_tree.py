"""A lenient HTML tree builder implementing the HTML standard's implied-tag rules that affect text layout."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import pairwise


def names(text: str) -> frozenset[str]:
    """Split a whitespace-separated string into a set of names."""
    return frozenset(text.split())


# Element categories from the HTML standard.
VOID_TAGS = names(
    "area base basefont br col embed frame hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = names(
    "iframe noembed noframes noscript script style textarea title xmp"
)
HEADING_TAGS = names("h1 h2 h3 h4 h5 h6")
BLOCK_TAGS = HEADING_TAGS | names(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li listing main menu nav ol p pre search section summary table ul xmp"
)
CELL_TAGS = names("td th")
ROW_GROUP_TAGS = names("tbody tfoot thead")
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | names("caption col colgroup tr")
FOREIGN_TAGS = names("math svg")
FORMATTING_TAGS = names("a b big code em font i nobr s small strike strong tt u")
# As in the standard, skip repairing a misnested element that contains more than this many open elements.
MAX_MISNESTING_DEPTH = 8

# Scope boundaries: an open element can be closed only if none of these is open inside it.
SCOPE = names("applet caption marquee object table td template th")
TABLE_SCOPE = names("table template")
PARAGRAPH_SCOPE = SCOPE | {"button"}
ITEM_SCOPE = SCOPE | names("dl menu ol ul")
INLINE_SCOPE = SCOPE | BLOCK_TAGS

# Maps a start tag to the open elements it implicitly closes and the scope in which it closes them.
IMPLIED_END_TAGS = {
    "li": (names("li"), ITEM_SCOPE),
    "a": (names("a"), INLINE_SCOPE),
    "button": (names("button"), SCOPE),
    "option": (names("option"), names("select")),
    "optgroup": (names("optgroup option"), names("select")),
    "tr": (CELL_TAGS | names("caption colgroup tr"), TABLE_SCOPE),
    **dict.fromkeys(names("dd dt"), (names("dd dt"), ITEM_SCOPE)),
    **dict.fromkeys(names("rp rt"), (names("rp rt"), names("ruby"))),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | names("caption colgroup"), TABLE_SCOPE)),
    **dict.fromkeys(
        ROW_GROUP_TAGS | names("caption colgroup"), (TABLE_PART_TAGS, TABLE_SCOPE)
    ),
}

# Matches a comment, tag or declaration. An unterminated one consumes the rest of the input to avoid rescanning.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        |(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
        |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_LONG_NUMERIC_ENTITY = re.compile(r"&#([0-9]{8,})")


@dataclass
class Element:
    """An HTML element with its attributes and child nodes (elements or text)."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


def _unescape_entities(text: str) -> str:
    """Decode HTML entities. Decimal ones are truncated to eight digits, enough to detect an invalid code point."""
    if "&#" in text:
        text = _LONG_NUMERIC_ENTITY.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:8]}", text
        )
    return unescape(text)


def _tokenize(markup: str) -> Iterator[str | re.Match]:
    """Yield text and tag tokens, skipping comments and declarations."""
    pos = 0
    while match := _MARKUP.search(markup, pos):
        if match.start() > pos:
            yield _unescape_entities(markup[pos : match.start()])
        pos = match.end()
        if match["tag"]:
            yield match
            tag = match["tag"].lower()
            if (
                tag in RAW_TEXT_TAGS
                and not match["end"]
                and not match["attributes"].endswith("/")
            ):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(markup, pos)
                content = markup[
                    pos : (pos := end_match.start() if end_match else len(markup))
                ]
                yield (
                    _unescape_entities(content)
                    if tag in ("textarea", "title")
                    else content
                )
    if pos < len(markup):
        yield _unescape_entities(markup[pos:])


class Page:
    """A parsed HTML page: the ``body`` tree, plus ``titles`` and ``styles`` collected from the whole document.

    ``html``, ``head`` and ``body`` tags are implied. All content is added to the body, where head
    elements are hidden based on their tag.
    """

    def __init__(self, markup: str):
        self.body = Element("body")
        self.titles = []
        self.styles = []
        self._open = [self.body]
        self._depths: dict[str, list[int]] = defaultdict(list)
        markup = (
            markup.removeprefix("\N{BYTE ORDER MARK}")
            .replace("\r\n", "\n")
            .replace("\r", "\n")
            .replace("\0", "")
        )
        for token in _tokenize(markup):
            if isinstance(token, str):
                self._open[-1].children.append(token)
            elif (tag := token["tag"].lower()) in ("html", "head", "body"):
                continue
            elif token["end"] and tag != "br":
                self._end(tag)
            else:
                self._start(tag, token["attributes"])

    def _depth(self, tags: Iterable[str]) -> int:
        """Return the stack depth of the innermost open element matching ``tags``, or 0 if none is open."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _push(self, element: Element) -> None:
        self._open[-1].children.append(element)
        self._depths[element.tag].append(len(self._open))
        self._open.append(element)

    def _pop_to(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _close(self, tags: Iterable[str], scope: frozenset[str]) -> bool:
        """Close the innermost matching element and its descendants if it is in scope. Return whether it was closed."""
        depth = self._depth(tags)
        if is_in_scope := depth > 0 and (
            depth == len(self._open) - 1 or depth >= self._depth(scope)
        ):
            self._pop_to(depth)
        return is_in_scope

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in TABLE_PART_TAGS and not self._depth(TABLE_SCOPE):
            return
        while tag in IMPLIED_END_TAGS and self._close(*IMPLIED_END_TAGS[tag]):
            pass
        if tag in BLOCK_TAGS:
            self._close(("p",), PARAGRAPH_SCOPE)
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._close(HEADING_TAGS, SCOPE)
        if tag in TABLE_PART_TAGS:
            self._pop_to(self._depth(TABLE_SCOPE | TABLE_PART_TAGS) + 1)
            if tag in CELL_TAGS and self._open[-1].tag != "tr":
                self._push(Element("tr"))

        pairs = reversed(_ATTRIBUTE.findall(raw_attributes))
        self._push(
            element := Element(
                tag,
                {
                    name.lower(): _unescape_entities("".join(value))
                    for name, *value in pairs
                },
            )
        )
        is_self_closing = raw_attributes.endswith("/") and (
            tag in RAW_TEXT_TAGS or self._depth(FOREIGN_TAGS)
        )
        if tag in VOID_TAGS or is_self_closing:
            self._pop_to(len(self._open) - 1)
        elif tag == "style":
            self.styles.append(element)
        elif tag == "title" and not self._depth(FOREIGN_TAGS):
            self.titles.append(element)

    def _end(self, tag: str) -> None:
        if tag == "p":
            if not self._close(("p",), PARAGRAPH_SCOPE):
                self._open[-1].children.append(Element("p"))
        elif tag == "template":
            self._close((tag,), frozenset())
        elif tag in TABLE_PART_TAGS or tag == "table":
            self._close((tag,), TABLE_SCOPE)
        elif tag in INLINE_SCOPE or tag in (
            "button",
            "select",
            "audio",
            "canvas",
            "video",
        ):
            self._close(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,),
                ITEM_SCOPE if tag == "li" else SCOPE,
            )
        elif not self._close((tag,), INLINE_SCOPE) and tag in FORMATTING_TAGS:
            self._end_around_blocks(tag)

    def _end_around_blocks(self, tag: str) -> None:
        """Close a misnested formatting element containing open blocks: ``<b><p>x</b>y`` becomes ``<p><b>x</b>y``."""
        depth = self._depth((tag,))
        if (
            depth <= self._depth(SCOPE)
            or len(self._open) - 1 - depth > MAX_MISNESTING_DEPTH
        ):
            return
        attributes = self._open[depth].attributes
        blocks = [
            parent.children.pop()
            for parent, child in pairwise(self._open[depth:])
            if child.tag in BLOCK_TAGS
        ]
        self._pop_to(depth)
        for block in blocks:
            block.children = [Element(tag, attributes, block.children)]
            self._push(block)
