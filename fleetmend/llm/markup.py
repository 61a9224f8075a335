"""Tokenizes an HTML page, recording each token's position in the DOM tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Elements whose content is code or is otherwise not rendered as page text.
RAW_TAGS = "script style noscript template textarea title iframe svg".split()
# Elements that contain text directly, and containers that group other elements.
TEXT_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 pre blockquote ul ol li dl dt dd figure figcaption".split()
)
GROUP_TAGS = set(
    "main article section div table thead tbody tfoot tr td th caption center details summary "
    "address hgroup".split()
)
# Tags, and keywords in a class, id or role, that indicate boilerplate around an article.
BOILERPLATE_TAGS = set(
    "nav header footer aside form menu dialog button select label".split()
)
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation "
    "newsletter notice popup promo related share sidebar social sponsor sponsored subscribe".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the directly enclosing elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_BLOCK_TAGS = TEXT_TAGS | GROUP_TAGS | BOILERPLATE_TAGS
_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
        | (?P<raw>{"|".join(RAW_TAGS)})(?=[\s>])[^<>]*+(?<!/)>(?P<content>.*?)(?:</(?P=raw)\s*>|\Z)
        | (?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
        | [!?][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_HIDDEN_PATTERN = re.compile(
    r"""^[^"']*(?:(?:"[^"]*"|'[^']*')[^"']*)*?\shidden\b|display\s*:\s*none"""
)
# Names such as "has-sidebar" or "tag-cookies" describe the page and do not indicate boilerplate.
_MODIFIER_WORDS = {"has", "with", "no", "tag", "category"}

OPEN, CLOSE, TEXT = range(3)


@dataclass(eq=False)
class DomNode:
    """A DOM tree node, shared by pages parsed together. ``furniture`` flags it as boilerplate."""

    tag: str = ""
    parent: DomNode | None = None
    furniture: bool = False
    children: dict[tuple[str, str, bool], DomNode] = field(default_factory=dict)

    def child(self, tag: str, name: str, is_boilerplate: bool) -> DomNode:
        """Get or create a child node. An article's ``h1`` ignores its header's boilerplate flag."""
        if (tag, name, is_boilerplate) not in self.children:
            in_article = self.tag == "header" and self.parent.tag == "article"
            inherited = (
                self.parent.furniture if tag == "h1" and in_article else self.furniture
            )
            self.children[tag, name, is_boilerplate] = DomNode(
                tag, self, is_boilerplate or inherited
            )
        return self.children[tag, name, is_boilerplate]

    def path(self) -> list[DomNode]:
        """Return the nodes from the root down to this node."""
        nodes = [self]
        while nodes[-1].parent:
            nodes.append(nodes[-1].parent)
        return nodes[::-1]


class Token(NamedTuple):
    """The start or end of a block-level element, or a text run between two such boundaries."""

    kind: int
    place: DomNode
    text: str = ""
    link_chars: int = 0


class Page:
    """A tokenized page. Like a browser, it ignores unmatched end tags and closes open elements."""

    def __init__(self, html: str, root: DomNode):
        self.title = ""
        self.tokens = [Token(OPEN, root)]
        self._place, self._open = root, Counter()
        self._run: list[str] = []
        self._link_chars, self._in_link = 0, False
        pos = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[pos : markup.start()])
            pos = markup.end()
            if markup["end"]:
                self._end(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"].lower())
            elif markup["raw"] and markup["raw"].lower() == "title":
                self.title = markup["content"]
        self._add_text(html[pos:])
        while self._place:
            self._close()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or attributes.endswith(('"/', "'/", " /")):
            if tag in ("br", "hr"):
                self._end_run()
            return
        self._in_link |= tag == "a"
        name, is_boilerplate = (
            _parse_attributes(attributes) if attributes else ("", False)
        )
        if tag in _BLOCK_TAGS:
            while self._place.tag == "p" or self._place.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close()
        elif tag in ("html", "head", "body") or not (is_boilerplate or self._open[tag]):
            return
        self._end_run()
        self._place = self._place.child(
            tag, name, is_boilerplate or tag in BOILERPLATE_TAGS
        )
        self._open[tag] += 1
        self.tokens.append(Token(OPEN, self._place))

    def _end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag in _BLOCK_TAGS:
            self._end_run()
        target_depth = self._open[tag] - 1
        while self._open[tag] > max(target_depth, 0):
            self._close()

    def _close(self) -> None:
        self._end_run()
        self.tokens.append(Token(CLOSE, self._place))
        self._open[self._place.tag] -= 1
        self._place, self._in_link = self._place.parent, False

    def _add_text(self, text: str) -> None:
        if text:
            self._run.append(unescape(text))
            self._link_chars += len(text) * self._in_link

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self.tokens.append(
                    Token(TEXT, self._place, text, min(self._link_chars, len(text)))
                )
            self._run, self._link_chars = [], 0


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's first class, id or role (no digits) and a hidden-or-boilerplate flag."""
    names = [
        re.findall("[a-z]+", name)
        for name in " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes)).split()
    ]
    names = [words for words in names if words and words[0] not in _MODIFIER_WORDS]
    is_boilerplate = any(BOILERPLATE_WORDS.intersection(words) for words in names)
    return "-".join(names[0]) if names else "", is_boilerplate or bool(
        _HIDDEN_PATTERN.search(attributes)
    )
