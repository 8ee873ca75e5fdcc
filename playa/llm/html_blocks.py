"""Split an HTML page into leaf blocks: the runs of text between block-level tags, each with its DOM element."""

import html
import re
from collections import defaultdict
from typing import NamedTuple

# Layout containers, and the block-level elements that structure the text inside them.
_LAYOUT = frozenset(
    "address article aside body button center details dialog div fieldset footer form header html label legend main "
    "menu nav section select svg".split()
)
_TEXT_BLOCKS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol option p pre summary table tbody "
    "td tfoot th thead tr ul".split()
)
_BLOCKS = _LAYOUT | _TEXT_BLOCKS
_BREAKS = _BLOCKS | {"br", "hr"}
_VOID = frozenset(
    "area base br col embed head hr img input link meta param source track wbr".split()
)
# Elements whose content is never rendered as text, mapped to the regex for their end tag.
_NON_RENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style template textarea title".split()
}
# The open elements that each start tag implicitly closes. Block-level tags close a paragraph by default.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
    "option": ("option",),
}
# Keywords in an element's tag, class, id and role that hint at its purpose. The first matching hint takes precedence.
HINT_WORDS = {
    "comment": "comment comments commentlist discussion disqus replies reply respond responses",
    "advert": "ad ads adsbygoogle advert adverts advertisement advertising banner promo sponsor sponsored",
    "notice": "alert alertdialog consent cookie cookies dialog gdpr modal notice notification overlay paywall popup",
    "form": "button form login newsletter search select signup subscribe",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip svg toolbar topbar",
    "aside": "aside complementary popular rail recommended related share sharing side sidebar social tags widget",
    "footer": "colophon contentinfo copyright foot footer legal",
    "header": "header logo masthead",
    "content": "article content entry main post story",
}
_HINT_BY_WORD = {
    word: hint for hint, words in HINT_WORDS.items() for word in words.split()
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element:
    """A DOM node with the context inherited from its ancestors.

    ``block`` and ``container`` are the nearest block-level and layout elements, including the node itself.
    ``ancestry`` holds the block-level tags and hints on the path from the root, and ``hint`` is the innermost hint.
    """

    __slots__ = ("tag", "parent", "is_open", "block", "container", "ancestry", "hint")

    def __init__(self, tag: str, attributes: str, parent: "Element | None"):
        self.tag = tag
        self.parent = parent
        self.is_open = True
        self.block = self if tag in _BLOCKS else parent.block
        self.container = self if tag in _LAYOUT else parent.container
        self.ancestry, self.hint = (
            (parent.ancestry, parent.hint) if parent else (frozenset(), "none")
        )
        if tag in _BLOCKS and tag not in ("html", "body"):
            self.ancestry |= {tag}
        if (
            (attributes or tag in _HINT_BY_WORD)
            and tag not in ("html", "body")
            and (hints := _extract_hints(tag, attributes))
        ):
            self.ancestry |= {f"hint:{hint}" for hint in hints}
            self.hint = hints[0]


class Block(NamedTuple):
    """A leaf text block. ``element`` is the innermost element that contains all of ``text``."""

    text: str
    link_chars: int
    element: Element


def extract_leaf_blocks(page: str) -> list[Block]:
    """Return the leaf blocks in document order, with character references decoded and whitespace collapsed.

    Missing end tags are inferred as a browser would in the common cases, and unmatched end tags are ignored.
    """
    tree, position = _Tree(), 0
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            tree.add_text(page[position : markup.start()])
        position = markup.end()
        is_end_tag = markup[1]
        tag = (markup[2] or "").lower()
        attributes = markup[3]
        if tag in _BREAKS:
            tree.end_block()
        if is_end_tag:
            tree.close(tag)
        elif tag in _NON_RENDERED_END_PATTERNS and not attributes.endswith("/"):
            position = _NON_RENDERED_END_PATTERNS[tag].search(page, position).start()
        elif tag and tag not in _VOID and not (attributes.endswith("/") and tag != "a"):
            tree.open(tag, attributes)
    tree.add_text(page[position:])
    tree.end_block()
    return tree.blocks


class _Tree:
    """Parser state: the open elements and the buffered text of the current block."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._current = Element("html", "", None)
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._pieces = []
        self._link_chars = 0
        self._holder = None

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.close(tag)
        while tag in _BLOCKS and self._current.block.tag in _IMPLIED_END_TAGS.get(
            tag, ("p",)
        ):
            self.close(self._current.block.tag)
        self._current = Element(tag, attributes, self._current)
        self._open[tag].append(self._current)

    def close(self, tag: str) -> None:
        if (tag_stack := self._open[tag]) and (
            tag in _BLOCKS or tag_stack[-1].block is self._current.block
        ):
            target = tag_stack[-1]
            while target.is_open:
                self._open[self._current.tag].pop().is_open = False
                self._current = self._current.parent

    def add_text(self, text: str) -> None:
        self._pieces.append(text := html.unescape(text))
        if stripped := text.strip():
            self._link_chars += len(stripped) if self._open["a"] else 0
            self._holder = self._holder or self._current
            while not self._holder.is_open:
                self._holder = self._holder.parent

    def end_block(self) -> None:
        if self._holder:
            self.blocks.append(
                Block(
                    " ".join("".join(self._pieces).split()),
                    self._link_chars,
                    self._holder,
                )
            )
        self._pieces, self._link_chars, self._holder = [], 0, None


def _extract_hints(tag: str, attributes: str) -> list[str]:
    attr_values = {
        name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in attr_values or _HIDDEN_STYLE.search(attr_values.get("style", "")):
        return ["hidden"]
    names = " ".join(
        (
            tag,
            attr_values.get("class", ""),
            attr_values.get("id", ""),
            attr_values.get("role", ""),
        )
    )
    matched_hints = {
        _HINT_BY_WORD.get(word.lower()) for word in _NAME_WORD.findall(names)
    }
    return [hint for hint in HINT_WORDS if hint in matched_hints]
