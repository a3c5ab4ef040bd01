"""Parse a web page into a sequence of leaf blocks, each with its path of enclosing elements."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Tags that start a new text block, grouped by the flag that represents them in a path.
BLOCK_TAGS = {
    "article": "article",
    "main": "main",
    "nav": "nav menu",
    "header": "header",
    "footer": "footer address",
    "aside": "aside",
    "form": "form fieldset legend search",
    "dialog": "dialog",
    "section": "section details hgroup",
    "div": "div center",
    "p": "p",
    "h1": "h1",
    "heading": "h2 h3 h4 h5 h6 summary",
    "list": "ul ol dl",
    "item": "li dt dd",
    "quote": "blockquote pre",
    "figure": "figure figcaption caption",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
    "page": "html head body hr",
}

# Keywords in class, id and role attributes that indicate an element's purpose.
HINT_WORDS = {
    "content": "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination tags",
    "masthead": "banner brand header logo masthead topbar",
    "colophon": "colophon contentinfo copyright foot footer imprint legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads advert advertisement promo promotion sponsor sponsored",
    "prompt": "form login newsletter search share signup social subscribe",
    "comments": "comment comments discussion replies reply respond responses",
}

# Elements without content, and elements whose content is not rendered as body text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Open elements that a start tag implicitly closes. Any block tag also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

# A path is stored as an integer bitmask of these flags.
FLAGS = {
    name: 1 << bit for bit, name in enumerate([*BLOCK_TAGS, *HINT_WORDS, "a", "label"])
}
HIDDEN_FLAG = 1 << len(FLAGS)


def flag_mask(names: str) -> int:
    """Return the bitmask for the space-separated flag ``names``."""
    return sum(FLAGS[name] for name in names.split())


BOILERPLATE_MASK = flag_mask("nav header footer aside form dialog") | flag_mask(
    " ".join(HINT_WORDS)
)
BOILERPLATE_MASK ^= FLAGS["content"]
_LANDMARK_MASK = BOILERPLATE_MASK | flag_mask("article main content")

_TAG_FLAGS = {
    tag: FLAGS[name] for name, tags in BLOCK_TAGS.items() for tag in tags.split()
}
_INLINE_FLAGS = {
    "a": FLAGS["a"],
    "label": FLAGS["label"],
    **dict.fromkeys(HIDDEN_TAGS, HIDDEN_FLAG),
}
_WORD_FLAGS = {
    word: FLAGS[name] for name, words in HINT_WORDS.items() for word in words.split()
}

# Each alternative can also terminate at end of input, so malformed markup is never rescanned.
_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*>?(.*?)(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,}")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Names that are not hints: generated names, modifiers (e.g. has-*) and taxonomy terms (e.g. tag-*).
_IGNORED_HINT = re.compile(
    r"\b(?:category|has|no|tag|with)[-_]\S*|\b[a-z]*\d+[a-z]\w*", re.IGNORECASE
)


class Element:
    """An HTML element with flags for itself (``own``), its ``path`` and its nearest ``landmark``.

    Elements have the same ``signature`` if their paths have the same tags and classes.
    """

    __slots__ = (
        "tag",
        "parent",
        "box",
        "depth",
        "own",
        "path",
        "landmark",
        "signature",
    )

    def __init__(self, tag: str, parent: "Element | None", flags: int, signature: int):
        self.tag = tag
        self.parent = parent
        self.own = flags
        self.signature = signature
        self.box = self
        self.depth = 0
        self.path = flags
        self.landmark = flags & _LANDMARK_MASK
        if parent:
            self.box = self if tag in _TAG_FLAGS else parent.box
            self.depth = parent.depth + (self.box is self)
            self.path |= parent.path
            self.landmark = self.landmark or parent.landmark


class Block(NamedTuple):
    """Text between two block boundaries, with the flags common to all of its text nodes.

    ``box`` is the innermost enclosing block element, and ``fork`` is the depth of the lowest
    block-level ancestor shared with the previous block.
    """

    text: str
    path: int
    link_share: float
    box: Element
    fork: int


class Page:
    """A page parsed into its ``title`` and ``blocks``. Parsing tolerates any malformed markup.

    Character references are decoded and whitespace is collapsed. One ``<br>`` becomes a space, and
    two in a row end the block. Scripts, styles, comments, controls and hidden elements are skipped.
    """

    def __init__(self, html: str):
        self.title = ""
        self.blocks: list[Block] = []
        self._current = Element("", None, 0, 0)
        self._open_tags: Counter[str] = Counter()
        self._signatures: dict[tuple[int, str, str], int] = {}
        self._leaves: list[tuple[str, int]] = []
        self._fork, self._after_break = 0, False

        parts = iter(_MARKUP.split(_OVERLONG_REFERENCE.sub("&#65533", html)))
        self._add_text(next(parts))
        for raw_tag, raw_text, slash, tag, attributes, text in zip(
            *[parts] * 6, strict=True
        ):
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            elif raw_tag and raw_tag.lower() == "title":
                self.title = self.title or " ".join(unescape(raw_text).split())
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._current.path & HIDDEN_FLAG:
            self._leaves.append((unescape(text), self._current.path))
            self._after_break &= text.isspace()

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _TAG_FLAGS:
            self._end_block()
            while self._current.box.tag in IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close(self._current.box.tag)
        elif tag == "br":
            if self._after_break:
                self._end_block()
            self._add_text(" ")
            self._after_break = True
        if tag in VOID_TAGS or tag in HIDDEN_TAGS and attributes.endswith("/"):
            return
        tag_flag = _TAG_FLAGS.get(tag) or _INLINE_FLAGS.get(tag, 0)
        hint_flags, classes = (
            _parse_attributes(attributes)
            if attributes and tag_flag != FLAGS["page"]
            else (0, "")
        )
        signature_key = self._current.signature, tag, classes
        signature = self._signatures.setdefault(
            signature_key, len(self._signatures) + 1
        )
        self._current = Element(tag, self._current, tag_flag | hint_flags, signature)
        self._open_tags[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if tag in _TAG_FLAGS:
            self._end_block()
        if self._open_tags[tag]:
            self._close(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost element with this ``tag`` and all of its open descendants."""
        closed_tag = None
        while closed_tag != tag:
            if self._leaves and self._current.box is self._current:
                self._end_block()
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open_tags[closed_tag] -= 1
        self._fork = min(self._fork, self._current.depth)

    def _end_block(self) -> None:
        if not self._leaves:
            return
        leaves, self._leaves = self._leaves, []
        if text := " ".join("".join(leaf for leaf, _ in leaves).split()):
            common_flags = -1
            link_chars = 0
            box = self._current.box
            for leaf, path in leaves:
                if leaf and not leaf.isspace():
                    common_flags &= path
                    link_chars += len(leaf) if path & FLAGS["a"] else 0
            self.blocks.append(
                Block(
                    text, common_flags, min(1, link_chars / len(text)), box, self._fork
                )
            )
            self._fork = box.depth


def _parse_attributes(attributes: str) -> tuple[int, str]:
    """Return the flags derived from an element's attributes, and its ``class`` value."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    flags = (
        HIDDEN_FLAG
        if "hidden" in values or _INVISIBLE_STYLE.search(values.get("style", ""))
        else 0
    )
    names = " ".join(values.get(key, "") for key in ("class", "id", "role"))
    for word in _NAME_WORD.findall(_IGNORED_HINT.sub(" ", names)):
        flags |= _WORD_FLAGS.get(word.lower(), 0)
    return flags, values.get("class", "")
