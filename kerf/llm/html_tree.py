"""A lenient HTML parser that builds an element tree and infers omitted optional tags."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape


def _tags(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
VOID_TAGS = _tags(
    "area base br col embed hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = _tags(
    "iframe noembed noframes noscript script style textarea title xmp"
)
HEADING_TAGS = _tags("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tags("dir menu ol ul")
CELL_TAGS = _tags("td th")
ROW_GROUP_TAGS = _tags("tbody tfoot thead")
TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | _tags("table tr")
TABLE_PART_TAGS = ROW_GROUP_TAGS | CELL_TAGS | _tags("caption tr")
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | _tags(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure"
        " footer form header hgroup hr legend li listing main nav p pre search section summary table xmp"
    )
)
SCOPE_TAGS = CELL_TAGS | _tags("button caption object table template")
TABLE_SCOPE_TAGS = _tags("table template")
LIST_ITEM_SCOPE_TAGS = SCOPE_TAGS | (BLOCK_TAGS - _tags("address div p"))

# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search).
IMPLIED_END_TAGS = {
    "li": (_tags("li"), LIST_ITEM_SCOPE_TAGS),
    "a": (_tags("a"), SCOPE_TAGS | BLOCK_TAGS),
    "option": (_tags("option"), SCOPE_TAGS),
    "tr": (_tags("caption tr"), TABLE_SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), (_tags("dd dt"), LIST_ITEM_SCOPE_TAGS)),
    **dict.fromkeys(("rp", "rt"), (_tags("rp rt"), SCOPE_TAGS)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | _tags("caption"), TABLE_SCOPE_TAGS)),
    **dict.fromkeys(
        ROW_GROUP_TAGS | _tags("caption"),
        (ROW_GROUP_TAGS | _tags("caption"), TABLE_SCOPE_TAGS),
    ),
}

MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{64,};?")

# As in browsers, elements nested deeper than this become siblings. Their text is kept.
MAX_DEPTH = 128


@dataclass
class Element:
    """An HTML element whose children are elements or text nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


def parse(html: str) -> Element:
    """Parse HTML and return the root element. Accepts any string, including malformed markup."""
    builder, position = _TreeBuilder(), 0
    while markup := MARKUP_PATTERN.search(html, position):
        builder.text(html[position : markup.start()])
        position, (slash, name, attributes) = markup.end(), markup.groups()
        if name and slash:
            builder.end(name.lower())
        elif name:
            builder.start(name.lower(), attributes)
            if end_pattern := RAW_TEXT_END_PATTERNS.get(builder.open[-1].tag):
                start = position
                position = end_pattern.search(html, position).start()
                builder.text(html[start:position])
    builder.text(html[position:])
    return builder.open[0]


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Element("body")]

    def text(self, text: str) -> None:
        if "&" in text:
            text = unescape(OVERLONG_CHARREF_PATTERN.sub("\ufffd", text))
        if text and not (self.open[-1].tag in TABLE_STRUCTURE_TAGS and text.isspace()):
            self._insert(text)

    def start(self, tag: str, raw_attrs: str) -> None:
        attributes = {
            name.lower(): "".join(value)
            for name, *value in ATTRIBUTE_PATTERN.findall(raw_attrs)[::-1]
        }
        if tag in ("html", "body"):
            self.open[0].attributes |= attributes
            return
        if tag in ("head", "colgroup") or (
            tag in TABLE_PART_TAGS and not self._find({"table"}, TABLE_SCOPE_TAGS)
        ):
            return
        if tag in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close({"p"}, SCOPE_TAGS)
        if tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS:
            self.open.pop()
        if tag == "table":
            self._close({"table"}, SCOPE_TAGS)

        element = Element(tag, attributes)
        if tag in TABLE_PART_TAGS:
            self._reach_table_level(tag)
            self.open[-1].children.append(element)
        else:
            del self.open[MAX_DEPTH:]
            self._insert(element)
        self.open.append(element)
        if tag in VOID_TAGS or (
            raw_attrs.endswith("/") and self._find({"math", "svg"}, SCOPE_TAGS)
        ):
            self.open.pop()

    def end(self, tag: str) -> None:
        if tag == "br" or (tag == "p" and not self._find({"p"}, SCOPE_TAGS)):
            self.start(tag, "")
        if tag == "template":
            self._close({tag}, frozenset())
        elif tag in TABLE_PART_TAGS or tag == "table":
            self._close({tag}, TABLE_SCOPE_TAGS)
        elif tag in BLOCK_TAGS or tag in SCOPE_TAGS:
            self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, SCOPE_TAGS)
        elif depth := self._find({tag}, SCOPE_TAGS):
            # Close a misnested inline element, but leave the block elements inside it open.
            self.open[depth:] = [
                element for element in self.open[depth:] if element.tag in BLOCK_TAGS
            ]

    def _reach_table_level(self, tag: str) -> None:
        """Pop back to the nearest table, row group or row, and insert any implied `tbody` and `tr`."""
        del self.open[self._find(TABLE_STRUCTURE_TAGS, TABLE_SCOPE_TAGS) + 1 :]
        for implied_tag, parent_tags, required in (
            ("tbody", {"table"}, tag == "tr"),
            ("tr", ROW_GROUP_TAGS, False),
        ):
            if (required or tag in CELL_TAGS) and self.open[-1].tag in parent_tags:
                self.open[-1].children.append(element := Element(implied_tag))
                self.open.append(element)

    def _insert(self, node: Element | str) -> None:
        if self.open[-1].tag not in TABLE_STRUCTURE_TAGS:
            self.open[-1].children.append(node)
        else:
            # Table content outside any cell is rendered before the table (foster parenting).
            self.open[self._find({"table"}, frozenset())].children.append(node)

    def _find(self, tags: frozenset[str] | set[str], scope_tags: frozenset[str]) -> int:
        """Return the depth of the innermost open element in `tags`, or 0 if none is in scope."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in scope_tags:
                break
        return 0

    def _close(
        self, tags: frozenset[str] | set[str], scope_tags: frozenset[str]
    ) -> None:
        if depth := self._find(tags, scope_tags):
            del self.open[depth:]
