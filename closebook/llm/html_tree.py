"""Parse HTML into a tree of visible elements, inserting implied tags where they are omitted."""

from __future__ import annotations

import re
from collections.abc import Collection
from html import unescape

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset(["td", "th"])
ROW_GROUP_TAGS = frozenset(["thead", "tbody", "tfoot"])
PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
BLOCK_TAGS = HEADING_TAGS.union(
    LIST_TAGS,
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main nav p pre search section summary
    table xmp""".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_HIDDEN_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video""".split()
)
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
# Scope boundaries: an explicit or implied end tag cannot close elements outside these.
_SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}
_TABLE_SCOPE_TAGS = frozenset(["table", "template"])
# Maps a start tag to (tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    "dd": ({"dd", "dt"}, _SCOPE_TAGS | {"dl"}),
    "dt": ({"dd", "dt"}, _SCOPE_TAGS | {"dl"}),
    "option": ({"option"}, _SCOPE_TAGS | {"select"}),
    "optgroup": ({"optgroup"}, _SCOPE_TAGS | {"select"}),
    "rp": ({"rp", "rt"}, _SCOPE_TAGS | {"ruby"}),
    "rt": ({"rp", "rt"}, _SCOPE_TAGS | {"ruby"}),
    "a": ({"a"}, _SCOPE_TAGS | BLOCK_TAGS),
    "button": ({"button"}, _SCOPE_TAGS),
}
# As in browsers, elements nested deeper than this become siblings. Their text is preserved.
_MAX_DEPTH = 120

_MARKUP = re.compile(
    r"""<(?:(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_STYLE_RULE = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]+)"
)
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*")


class Element:
    """An HTML element and its computed visibility.

    `shown` is true if the element is part of the layout, and `legible` is true if CSS `visibility`
    allows its own text to be displayed.
    """

    def __init__(
        self, tag: str, attributes: dict[str, str], parent: Element | None = None
    ):
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []
        self.style = dict(_STYLE_RULE.findall(attributes.get("style", "").lower()))
        self.folded = tag == "details" and "open" not in attributes
        self.shown = parent is None or (
            parent.shown
            and (tag == "summary" or not parent.folded)
            and tag not in _HIDDEN_TAGS
            and "hidden" not in attributes
            and self.style.get("display") != "none"
            and (tag != "dialog" or "open" in attributes)
        )
        parent_visible = parent is None or parent.legible
        visibility = self.style.get("visibility")
        self.legible = visibility == "visible" or (
            parent_visible and visibility not in ("hidden", "collapse")
        )


def parse_visible_tree(html: str) -> Element:
    """Parse a page and return its body, omitting elements and text a browser would not display."""
    builder = _TreeBuilder()
    html = html.replace("\r\n", "\n").replace("\0", "").removeprefix("\ufeff")
    pos = 0
    while markup := _MARKUP.search(html, pos):
        builder.add_text(html[pos : markup.start()])
        pos = markup.end()
        closing_slash, tag, attributes = markup.groups()
        if tag and closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
            if raw_text_end := _RAW_TEXT_ENDS.get(tag.lower()):
                start = pos
                pos = raw_text_end.search(html, pos).start()
                builder.add_text(html[start:pos])
    builder.add_text(html[pos:])
    return builder.open[0]


class _TreeBuilder:
    """Builds the element tree using a stack of open elements.

    `html`, `head` and `body` tags need no elements of their own, since head content is never shown.
    """

    def __init__(self) -> None:
        self.open = [Element("body", {})]

    def add_text(self, text: str) -> None:
        if not text or (self.open[-1].tag in _TABLE_STRUCTURE_TAGS and text.isspace()):
            return
        parent, index = self._insertion_point()
        if parent.shown and parent.legible and not parent.folded:
            if parent.tag in PREFORMATTED_TAGS and not parent.children:
                text = text.removeprefix("\n")
            if "&" in text:
                text = unescape(_LONG_REFERENCE.sub(r"&#0\1", text))
            parent.children.insert(index, text)

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("html", "head", "body", "colgroup"):
            return
        if tag in _TABLE_PART_TAGS and not self._enter_table_for(tag):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(["p"], _SCOPE_TAGS)
        if tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS:
            self.open.pop()
        if tag == "table" and self.open[-1].tag in _TABLE_STRUCTURE_TAGS:
            self._close(["table"], _TABLE_SCOPE_TAGS)

        attribute_matches = reversed(_ATTRIBUTE.findall(attributes))
        self._push(
            tag, {name.lower(): "".join(value) for name, *value in attribute_matches}
        )
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and self._find(["svg", "math"], BLOCK_TAGS)
        ):
            self.open.pop()

    def end(self, tag: str) -> None:
        if tag == self.open[-1].tag and len(self.open) > 1:
            self.open.pop()
        elif tag == "br" or (tag == "p" and not self._find(["p"], _SCOPE_TAGS)):
            self._push(tag, {})
            self.open.pop()
        elif tag in _TABLE_PART_TAGS or tag in _TABLE_SCOPE_TAGS:
            self._close([tag], _TABLE_SCOPE_TAGS if tag != "template" else ())
        elif tag in BLOCK_TAGS or tag in _SCOPE_TAGS or tag in _HIDDEN_TAGS:
            self._close(
                HEADING_TAGS if tag in HEADING_TAGS else [tag],
                _IMPLIED_END_TAGS.get(tag, (0, _SCOPE_TAGS))[1],
            )
        elif depth := self._find([tag], _SCOPE_TAGS):
            # A misnested inline end tag does not close the block elements nested inside it.
            self.open[depth:] = [
                inner for inner in self.open[depth:] if inner.tag in BLOCK_TAGS
            ]

    def _enter_table_for(self, tag: str) -> bool:
        """Close elements and insert implied parents so that `tag` can be opened.

        Returns False outside a table, where the tag is ignored.
        """
        table_depth = self._find(["table"], _TABLE_SCOPE_TAGS)
        if not table_depth:
            return False
        ancestor_tags = ["tbody", "tr"][
            : 2 if tag in CELL_TAGS else 1 if tag == "tr" else 0
        ]
        for depth, implied_tag in enumerate(ancestor_tags, table_depth + 1):
            if (
                depth >= len(self.open)
                or self.open[depth].tag not in _TABLE_STRUCTURE_TAGS
            ):
                del self.open[depth:]
                self._push(implied_tag, {})
        del self.open[table_depth + 1 + len(ancestor_tags) :]
        return True

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _TABLE_PART_TAGS:
            parent = self.open[-1]
            index = len(self.open[-1].children)
        else:
            if len(self.open) > _MAX_DEPTH + 1:
                hidden_elements = [] if self.open[-1].shown else [self.open[-1]]
                self.open[_MAX_DEPTH:] = hidden_elements
            parent, index = self._insertion_point()
        element = Element(tag, attributes, parent)
        if element.shown:
            parent.children.insert(index, element)
        self.open.append(element)

    def _insertion_point(self) -> tuple[Element, int]:
        """Return the parent and child index at which to insert the next node.

        Content inside a table but outside any cell is inserted before the table (foster parenting).
        """
        current = self.open[-1]
        if current.tag in _TABLE_STRUCTURE_TAGS and (
            table_depth := self._find(["table"], ())
        ):
            parent = self.open[table_depth - 1]
            return parent, len(parent.children) - self.open[table_depth].shown
        return current, len(current.children)

    def _find(self, tags: Collection[str], boundary_tags: Collection[str]) -> int:
        """Return the depth of the innermost open element in `tags`, or 0 if none is in scope."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.open[depth].tag
            if tag in tags:
                return depth
            if tag in boundary_tags:
                break
        return 0

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> None:
        if depth := self._find(tags, boundary_tags):
            del self.open[depth:]
