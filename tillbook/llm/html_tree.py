"""Parse real-world, possibly malformed HTML into a tree of its visible content."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element categories, based on the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")

# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, BLOCK_TAGS),
}


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element whose children are elements or text nodes."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None" = field(repr=False)
    children: list["Element | str"] = field(default_factory=list, repr=False)


def parse(html: str) -> list[Element]:
    """Parse any string as HTML and return its elements in document order, starting with the body.

    Non-content elements such as scripts, styles and controls are skipped, and character references
    are decoded.
    """
    builder = _TreeBuilder()
    # HTMLParser can raise on `<![` and on overlong character references. Treat them as browsers do:
    # as a comment and an invalid character, respectively.
    builder.feed(
        _OVERLONG_CHARREF_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", html.replace("<![", "<!-[")
        )
    )
    builder.close()
    return builder.elements


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body", {}, None)]
        self._open = [self.elements[0]]
        self._depths: dict[str, list[int]] = {}
        self._unseen = 0

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in BLOCK_TAGS and not self._unseen:
            self._end("p")
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if (depth := self._innermost(tags_to_close)) and depth > self._innermost(
                scope_tags
            ):
                self._close_from(depth)
        element = Element(tag, dict(attributes), self._open[-1])
        if not self._unseen and tag not in _NON_CONTENT_TAGS:
            element.parent.children.append(element)
            self.elements.append(element)
        if tag not in _VOID_TAGS:
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(element)
            self._unseen += tag in _NON_CONTENT_TAGS

    def handle_endtag(self, tag: str) -> None:
        self._end(tag)

    def handle_data(self, text: str) -> None:
        if not self._unseen:
            self._open[-1].children.append(text)

    def _end(self, tag: str) -> None:
        if depths := self._depths.get(tag):
            self._close_from(depths[-1])

    def _innermost(self, tags: set[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag = self._open.pop().tag
            self._depths[tag].pop()
            self._unseen -= tag in _NON_CONTENT_TAGS
