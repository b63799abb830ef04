"""Parse possibly malformed HTML into leaf blocks of visible text, each with its enclosing elements."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

# HTML tag categories.
CONTAINER_TAGS = frozenset(
    "article aside details dialog div fieldset footer form header main nav section td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address blockquote body br caption center dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr html legend "
    "li menu ol p pre summary table tbody tfoot th thead tr ul".split()
)
UNSTACKED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "button iframe noscript object script select style svg template textarea title".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to an open paragraph.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}
# As in browsers, elements that are nested deeper than this become siblings.
MAX_DEPTH = 200

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_END_TAGS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE) for tag in NON_TEXT_TAGS
}


class Element:
    """An HTML element. ``names`` holds the lowercased words of its class, id, role and itemprop attributes."""

    def __init__(self, parent: Element | None, tag: str, attributes: str = "") -> None:
        matches = _ATTRIBUTE.findall(attributes) if attributes else ()
        attrs = {name.lower(): "".join(value) for name, *value in matches}
        name_text = " ".join(
            attrs[name] for name in ("class", "id", "role", "itemprop") if name in attrs
        )
        self.parent = parent
        self.tag = tag
        self.names = [word.lower() for word in _NAME_WORD.findall(name_text)]
        self.depth = parent.depth + 1 if parent else 0
        self.is_link = "href" in attrs or bool(parent and parent.is_link)
        has_hidden_attr = (
            "hidden" in attrs
            or "style" in attrs
            and _INVISIBLE_STYLE.search(attrs["style"])
        )
        self.is_hidden = bool(has_hidden_attr or parent and parent.is_hidden)
        self.block = self if tag in BLOCK_TAGS else parent.block
        self.container = (
            self if tag in CONTAINER_TAGS or not parent else parent.container
        )


@dataclass
class Block:
    """The text between two block-level tags, the outermost element directly containing it, and its link density."""

    text: str
    element: Element
    link_share: float


def _tokenize(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding text, is end tag, tag name, attributes)`` for each tag."""
    position, unclosed_tags = 0, set()
    while match := _MARKUP.search(html, position):
        text = html[position : match.start()]
        position = match.end()
        is_end = bool(match[1])
        tag = (match[2] or "").lower()
        if (
            tag in NON_TEXT_TAGS
            and not is_end
            and tag not in unclosed_tags
            and not match[3].endswith("/")
        ):
            if end_match := _END_TAGS[tag].search(html, position):
                position = end_match.end()
            elif tag in ("script", "style"):
                position = len(html)
            else:
                unclosed_tags.add(tag)
        yield text, is_end, "" if tag in NON_TEXT_TAGS else tag, match[3]
    yield html[position:], True, "html", ""


def _handle_end_tag(current: Element, tag: str) -> Element:
    element = current
    # An inline end tag other than </a> cannot close an element outside its enclosing block.
    while (
        element.parent
        and element.tag != tag
        and (tag in BLOCK_TAGS or element.tag not in BLOCK_TAGS or tag == "a")
    ):
        element = element.parent
    return element.parent if element.tag == tag and element.parent else current


def _handle_start_tag(current: Element, tag: str, attributes: str) -> Element:
    while tag in BLOCK_TAGS and (
        current.block.tag == "p"
        or current.block.tag in IMPLICITLY_CLOSED_BY.get(tag, ())
    ):
        current = current.block.parent
    return Element(
        current if current.depth < MAX_DEPTH else current.parent, tag, attributes
    )


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return a page's blocks in document order, with character references decoded and whitespace collapsed.

    Comments, scripts, styles, the title, form controls and hidden elements are skipped.
    """
    blocks, fragments, current = [], [], Element(None, "body")
    for text, is_end, tag, attributes in _tokenize(html):
        if text and not current.is_hidden:
            fragments.append((_safe_unescape(text), current))
        if fragments and tag in BLOCK_TAGS:
            if visible := [
                (len(fragment), element)
                for fragment, element in fragments
                if fragment.strip()
            ]:
                outermost = min(
                    (element for _, element in visible),
                    key=lambda element: element.depth,
                )
                link_density = sum(
                    size for size, element in visible if element.is_link
                ) / sum(size for size, _ in visible)
                blocks.append(
                    Block(
                        " ".join(
                            "".join(fragment for fragment, _ in fragments).split()
                        ),
                        outermost,
                        link_density,
                    )
                )
            fragments = []
        if tag and tag not in UNSTACKED_TAGS:
            current = (
                _handle_end_tag(current, tag)
                if is_end
                else _handle_start_tag(current, tag, attributes)
            )
    return blocks


def _safe_unescape(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits, which are not valid code points anyway.
        return unescape(re.sub(r"&#\d{100,};?", "�", text))
