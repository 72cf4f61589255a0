"""An HTML parser implementing the browser tree construction rules that affect text extraction."""

from __future__ import annotations

import html
import re
from collections.abc import Container, Iterator
from copy import copy
from itertools import pairwise


def _tag_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories, based on the parsing and rendering sections of the HTML standard.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("dir menu ol ul")
PREFORMATTED = _tag_set("listing plaintext pre textarea xmp")
PARAGRAPHS = (
    HEADINGS | LISTS | PREFORMATTED | _tag_set("blockquote dl figure hr p table")
)
BLOCKS = PARAGRAPHS | _tag_set(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header "
    "hgroup legend li main nav optgroup option search section summary"
)
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("tbody tfoot thead")
_FORMATTING = _tag_set("a b big code em font i nobr s small strike strong tt u")
_VOID_TAGS = _tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT = _tag_set(
    "iframe noembed noframes noscript plaintext script style textarea title xmp"
)
_HIDDEN_TAGS = (_RAW_TEXT - PREFORMATTED) | _tag_set(
    "audio canvas datalist rp svg template video"
)
_IGNORED_TAGS = _tag_set("body colgroup head html")

# Maps each table part to its allowed parent tags.
_TABLE_PARTS = {
    **dict.fromkeys(ROW_GROUPS | {"caption"}, {"table"}),
    "tr": ROW_GROUPS | {"table"},
    **dict.fromkeys(CELLS, ROW_GROUPS | {"table", "tr"}),
}
_SCOPE = CELLS | _tag_set("button caption object select table template")
_STRUCTURE = BLOCKS.union(_SCOPE, _TABLE_PARTS)
_ITEM_SCOPE = _STRUCTURE - _tag_set("address div p")
# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_ENDS = {
    "li": ({"li"}, _ITEM_SCOPE),
    "button": ({"button"}, _SCOPE),
    "table": ({"table"}, _SCOPE),
    "option": ({"option"}, _STRUCTURE),
    "optgroup": ({"optgroup"}, _SCOPE),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _ITEM_SCOPE)),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, _STRUCTURE)),
    **dict.fromkeys(HEADINGS, (HEADINGS, _STRUCTURE)),
}
# Elements beyond this depth become siblings instead of children, as in browsers. No text is lost.
_MAX_DEPTH = 128

# Matches a comment, tag or declaration. Unterminated markup extends to the end of the page.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"?|'[^']*'?|\S*))?""")
_OVERLONG_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT
}


class Element:
    """An HTML element with its attributes, inline style, and child elements or text nodes."""

    def __init__(self, tag: str, attribute_text: str = ""):
        self.tag = tag
        self.children: list[Element | str] = []
        attribute_pairs = reversed(_ATTRIBUTE.findall(attribute_text))
        self.attributes = {
            name.lower(): value.strip("\"'") for name, value in attribute_pairs
        }
        self.style = {}
        if "style" in self.attributes:
            declarations = (
                self.attributes["style"].lower().replace("!important", "").split(";")
            )
            self.style = {
                k.strip(): v.strip()
                for k, _, v in (d.partition(":") for d in declarations)
            }

    def number(self, attribute: str, default: int) -> int:
        digits = re.match(r"\s*-?\d{1,9}", self.attributes.get(attribute, ""), re.ASCII)
        return int(digits[0]) if digits else default

    def is_displayed(self) -> bool:
        return not (
            self.tag in _HIDDEN_TAGS
            or "hidden" in self.attributes
            or self.style.get("display") == "none"
            or (self.tag == "dialog" and "open" not in self.attributes)
        )

    def displayed_children(self) -> list[Element | str]:
        displayed = [c for c in self.children if isinstance(c, str) or c.is_displayed()]
        if self.tag == "details" and "open" not in self.attributes:
            return [
                c for c in displayed if isinstance(c, Element) and c.tag == "summary"
            ][:1]
        return displayed


def parse(page: str) -> Element:
    """Parse any string into an element tree, inferring missing tags and ignoring stray ones."""
    builder = _TreeBuilder()
    for token_type, value, attribute_text in _tokenize(page):
        if token_type == "text":
            builder.append(value)
        elif token_type == "end":
            builder.end(value)
        elif value not in _IGNORED_TAGS:
            builder.start(value, attribute_text)
    return builder.root


def _decode_entities(text: str) -> str:
    return html.unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _tokenize(page: str) -> Iterator[tuple[str, str, str]]:
    page = (
        page.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    pos = 0
    while markup := _MARKUP.search(page, pos):
        if markup.start() > pos:
            yield "text", _decode_entities(page[pos : markup.start()]), ""
        pos = markup.end()
        if markup[2]:
            tag = markup[2].lower()
            yield "end" if markup[1] else "start", tag, markup[3]
            if tag in _RAW_TEXT and not markup[1]:
                raw_text = page[
                    pos : _RAW_TEXT_END_PATTERNS[tag].search(page, pos).start()
                ]
                yield "text", (
                    _decode_entities(raw_text) if tag == "textarea" else raw_text
                ), ""
                pos += len(raw_text)
    yield "text", _decode_entities(page[pos:]), ""


class _TreeBuilder:
    """Builds the element tree by applying start and end tags to a stack of open elements."""

    def __init__(self) -> None:
        self.root = Element("body")
        self._open = [self.root]

    def append(self, node: Element | str) -> None:
        self._open[-1].children.append(node)

    def start(self, tag: str, attribute_text: str = "") -> None:
        if tag in _TABLE_PARTS:
            depth = self._find(_TABLE_PARTS[tag], {"template"})
            if not depth:
                self.append(" ")
                return
            del self._open[depth + 1 :]
            if tag in CELLS and self._open[-1].tag != "tr":
                self.start("tr")
        elif tag == "a":
            self._end_formatting(tag)
        elif tag in _IMPLIED_ENDS:
            self._close(*_IMPLIED_ENDS[tag])
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE)
        del self._open[_MAX_DEPTH:]
        element = Element(tag, attribute_text)
        self.append(element)
        if tag not in _VOID_TAGS and not (
            tag == "svg" and attribute_text.endswith("/")
        ):
            self._open.append(element)

    def end(self, tag: str) -> None:
        if tag == "table" or tag in _TABLE_PARTS:
            self._close({tag}, {"table", "template"})
        elif tag in _HIDDEN_TAGS:
            self._close({tag}, ())
        elif tag in _FORMATTING:
            self._end_formatting(tag)
        elif tag == "li":
            self._close({tag}, _SCOPE | LISTS)
        elif tag in HEADINGS:
            self._close(HEADINGS, _SCOPE)
        else:
            was_open = self._close({tag}, _SCOPE if tag in _STRUCTURE else _STRUCTURE)
            if not was_open and tag in ("br", "p"):
                self.append(Element(tag))

    def _end_formatting(self, tag: str) -> None:
        """Close a formatting element and reparent any blocks still open inside it.

        Each block's existing content is wrapped in a clone of the formatting element.
        """
        depth = self._find({tag}, _SCOPE)
        if not depth:
            return
        closed_elements = self._open[depth:]
        del self._open[depth:]
        blocks = [
            parent.children.pop()
            for parent, child in pairwise(closed_elements)
            if child.tag in BLOCKS
        ]
        for block in blocks:
            clone = copy(closed_elements[0])
            clone.children, block.children = block.children, [clone]
            self.append(block)
            self._open.append(block)

    def _find(self, tags: Container[str], boundary_tags: Container[str]) -> int:
        """Return the depth of the innermost open element in `tags`, or 0 if none is in scope.

        The search moves outward and stops at the first element in `boundary_tags`.
        """
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                return depth
            if self._open[depth].tag in boundary_tags:
                break
        return 0

    def _close(self, tags: Container[str], boundary_tags: Container[str]) -> bool:
        depth = self._find(tags, boundary_tags)
        if depth:
            del self._open[depth:]
        return depth > 0
