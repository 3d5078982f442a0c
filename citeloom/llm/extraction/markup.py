"""A lenient, single-pass HTML parser that produces flat lists of elements and text blocks."""

import re
from dataclasses import dataclass, field
from html import unescape

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s>])(.*?)(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?
      | <[!?][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_LINE_BREAK = "\N{LINE SEPARATOR}"
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")

# From the HTML standard: void elements, inline elements, and the open elements that certain start tags
# implicitly close.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark nobr q s samp"
    " small span strike strong sub sup svg time tt u var wbr".split()
)
_IMPLIED_END_TAGS = {
    "body": {"head"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}


@dataclass(eq=False)
class Element:
    """An HTML element. ``holder`` is the element itself if block-level, otherwise its nearest block-level ancestor."""

    tag: str
    attributes: str
    parent: "Element | None"
    holder: "Element | None" = None
    in_link: bool = False


@dataclass
class Markup:
    """A parsed page: its ``title``, ``elements`` in document order, and ``blocks`` of (text, element) pairs."""

    title: str = ""
    elements: list[Element] = field(default_factory=list)
    blocks: list[list[tuple[str, Element]]] = field(default_factory=lambda: [[]])
    _open: list[Element] = field(default_factory=list)
    _open_tags: dict[str, int] = field(default_factory=dict)

    @classmethod
    def read(cls, html: str) -> "Markup":
        """Parse any string as HTML in linear time. Unmatched end tags are ignored."""
        page, offset = cls(), 0
        page._push("", "")
        for match in _MARKUP_PATTERN.finditer(html):
            if match.start() > offset:
                page.blocks[-1].append(
                    (_decode_char_refs(html[offset : match.start()]), page._open[-1])
                )
            offset = match.end()
            raw_tag, raw_text, is_end_tag, tag, attributes = match.groups()
            if raw_tag and raw_tag.lower() == "title":
                page.title = page.title or " ".join(
                    _decode_char_refs(raw_text.partition(">")[2]).split()
                )
            elif is_end_tag:
                page._end(tag.lower())
            elif tag:
                page._start(tag.lower(), attributes)
        page.blocks[-1].append((_decode_char_refs(html[offset:]), page._open[-1]))
        return page

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._break_line()
        elif tag not in _INLINE_TAGS and not self._open_tags.get("svg"):
            self._break_block()
            while (block_tag := self._open[-1].holder.tag) in (
                "p",
                "head",
            ) or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(block_tag)
        if (
            tag not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            self._push(tag, attributes)

    def _push(self, tag: str, attributes: str) -> None:
        parent = self._open[-1] if self._open else None
        element = Element(
            tag,
            attributes,
            parent,
            in_link=tag == "a" or bool(parent and parent.in_link),
        )
        element.holder = parent.holder if tag in _INLINE_TAGS else element
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] = self._open_tags.get(tag, 0) + 1

    def _end(self, tag: str) -> None:
        is_inline = tag in _INLINE_TAGS and tag != "svg"
        if tag not in _INLINE_TAGS and not self._open_tags.get("svg"):
            self._break_block()
        while self._open_tags.get(tag) and not (
            is_inline and self._open[-1].tag not in _INLINE_TAGS
        ):
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _break_line(self) -> None:
        """Treat a single line break as whitespace, and end the block after two consecutive breaks."""
        previous_fragments = (
            text
            for text, _ in reversed(self.blocks[-1])
            if text == _LINE_BREAK or text.strip()
        )
        if next(previous_fragments, None) == _LINE_BREAK:
            self._break_block()
        self.blocks[-1].append((_LINE_BREAK, self._open[-1]))

    def _break_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])


def _decode_char_refs(text: str) -> str:
    """Decode character references, first truncating oversized numeric ones that Python would fail to parse."""
    return (
        unescape(_OVERSIZED_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )
