"""Parse HTML into text blocks and the regions that group them or carry markup signals."""

import html
import re
from collections import Counter
from typing import NamedTuple

from zonecast.llm.html_marks import (
    ContentSignal,
    BoilerplateSignal,
    parse_attributes,
    detect_signals,
)

# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that group blocks.
CONTAINER_TAGS = frozenset("article div main section td".split())
# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is neither parsed as markup nor extracted as text.
RAW_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# Maps each block tag with an optional end tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "tr": {"tr", "tbody", "tfoot"},
    "thead": {"tbody", "tfoot"},
    "tbody": {"tbody", "tfoot"},
    "tfoot": {"tbody"},
}

# Every alternative can also end at end of input, so malformed markup is scanned only once.
_MARKUP = re.compile(
    r"""<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*)
          (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <!--(?:-?>|.*?(?:--!?>|\Z))
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
# A trailing slash in an unquoted value, as in `src=/a/b/`, does not make the tag self-closing.
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/\Z""")
_LONG_NUMERIC_CHAR_REF = re.compile(r"&#([0-9]{9,})")


class Block(NamedTuple):
    """A paragraph, heading, list item or table cell, with whitespace collapsed.

    `heading` is the heading level, or 0. `region` is the index of the innermost enclosing region.
    """

    text: str
    link_density: float
    heading: int
    region: int


class Region(NamedTuple):
    """An element that groups `blocks` or has a boilerplate (`doubt`) or content (`claim`) signal.

    `parent` is the index of the enclosing region, which always comes earlier. Region 0 is the page.
    """

    parent: int
    blocks: range
    is_container: bool = True
    doubt: BoilerplateSignal | None = None
    claim: ContentSignal | None = None


class Page(NamedTuple):
    """The non-empty blocks and the regions of a parsed page, both in document order."""

    blocks: list[Block]
    regions: list[Region]


class _OpenElement(NamedTuple):
    """An open element and its inherited state, such as the tag of its enclosing `block`.

    `inset` is true inside an inline element that is not part of the running text, like a button.
    """

    tag: str = ""
    block: str = ""
    link: bool = False
    heading: int = 0
    region: int = 0
    in_code: bool = False
    inset: bool = False


def parse_page(page_html: str) -> Page:
    """Parse HTML into blocks and regions, tolerating any malformed markup."""
    parser = _BlockParser()
    pos = 0
    unclosed_tags = set()
    while markup := _MARKUP.search(page_html, pos):
        parser.read(page_html[pos : markup.start()])
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["end"]:
            parser.close(tag)
        elif tag and tag not in _RAW_END:
            parser.open(tag, markup["attributes"])
        elif tag and not _SELF_CLOSING.search(markup["attributes"]):
            pos = _RAW_END[tag].search(page_html, pos).start()
        elif tag in {"script", "style"} - unclosed_tags:
            # Browsers ignore self-closing syntax on these tags; honour it only if no end tag follows.
            if (end := _RAW_END[tag].search(page_html, pos).start()) < len(page_html):
                pos = end
            else:
                unclosed_tags.add(tag)
    parser.read(page_html[pos:])
    return parser.finish()


class _BlockParser:
    def __init__(self):
        self._blocks: list[Block] = []
        self._regions = [Region(0, range(0))]
        self._stack = [_OpenElement()]
        self._open = Counter()
        self._pieces: list[tuple[str, _OpenElement]] = []
        self._after_break = False

    def read(self, raw_text: str) -> None:
        if raw_text:
            self._pieces.append((_decode_char_refs(raw_text), self._stack[-1]))
            self._after_break &= raw_text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS or tag == "br" and self._after_break:
            self._end_block()
        if tag == "br":
            self.read(" ")
            self._after_break = True
        if tag == self._stack[-1].tag == "a":
            self.close("a")
        while tag in IMPLICITLY_CLOSED_BY.get(self._stack[-1].block, ()):
            self.close(self._stack[-1].block)
        if tag not in VOID_TAGS and not _SELF_CLOSING.search(attributes):
            self._push(tag, parse_attributes(attributes))

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        while self._open[tag] and self._pop() != tag:
            pass

    def finish(self) -> Page:
        self._end_block()
        while len(self._stack) > 1:
            self._pop()
        self._end_region(0)
        return Page(self._blocks, self._regions)

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._stack[-1]
        is_block = tag in BLOCK_TAGS
        boilerplate_signal, content_signal = detect_signals(
            tag, attributes, parent.in_code
        )
        region_idx = parent.region
        if boilerplate_signal or content_signal or tag in CONTAINER_TAGS:
            region_idx = len(self._regions)
            block_range = range(len(self._blocks), 0)
            self._regions.append(
                Region(
                    parent.region,
                    block_range,
                    is_block,
                    boilerplate_signal,
                    content_signal,
                )
            )
        self._stack.append(
            _OpenElement(
                tag,
                block=tag if is_block else parent.block,
                link=parent.link or tag == "a" and "href" in attributes,
                heading=int(tag[1]) if tag in HEADINGS else parent.heading,
                region=region_idx,
                in_code=parent.in_code or tag in ("pre", "code"),
                inset=not is_block
                and (
                    parent.inset
                    or boilerplate_signal not in (None, BoilerplateSignal.HINT)
                ),
            )
        )
        self._open[tag] += 1

    def _pop(self) -> str:
        element = self._stack.pop()
        self._open[element.tag] -= 1
        if element.region != self._stack[-1].region:
            self._end_region(element.region)
        return element.tag

    def _end_region(self, region_idx: int) -> None:
        """Finalise a region's block range, including the pending block an inline element ends in."""
        region = self._regions[region_idx]
        has_pending_block = bool(self._pieces and self._pieces[-1][0].strip())
        end = len(self._blocks) + has_pending_block
        self._regions[region_idx] = region._replace(
            blocks=range(region.blocks.start, end)
        )

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if any(not element.inset and text.strip() for text, element in fragments):
            fragments = [
                (text, element) for text, element in fragments if not element.inset
            ]
        non_blank = [
            (length, element)
            for text, element in fragments
            if (length := len(text.strip()))
        ]
        if non_blank:
            text = " ".join("".join(text for text, _ in fragments).split())
            first_element = non_blank[0][1]
            link_density = sum(n for n, e in non_blank if e.link) / sum(
                n for n, _ in non_blank
            )
            self._blocks.append(
                Block(text, link_density, first_element.heading, first_element.region)
            )


def _decode_char_refs(raw_text: str) -> str:
    """Decode HTML character references.

    Long decimal references are truncated to eight significant digits, which is enough to tell
    whether they are outside the Unicode range.
    """
    if "&" not in raw_text:
        return raw_text
    return html.unescape(
        _LONG_NUMERIC_CHAR_REF.sub(
            lambda m: "&#" + (m[1].lstrip("0")[:8] or "0"), raw_text
        )
    )
