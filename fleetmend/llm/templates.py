"""Infers the template that pages were generated from, using equivalence classes of their tokens.

Tokens whose occurrence counts match on every page come from the same template fragment and form an
equivalence class. A class is valid if its tokens always appear in the same order and its
occurrences nest with those of all other classes. The valid classes make up the template, and the
gaps between their tokens are the slots that hold page-specific content.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from fleetmend.llm.markup import TEXT, Page, DomNode, Token

# A class must appear on this fraction of the pages. Static text must also appear on a minimum
# number of distinct pages, or duplicates of one article would be mistaken for a template. That
# minimum doubles for text with no element of its own, as articles may share a paragraph by chance.
MIN_SUPPORT = 0.2
MIN_DISTINCT_PAGES = 3


@dataclass(eq=False)
class TokenClass:
    """Ordered tokens that share an occurrence vector, and the number of pages that contain them."""

    tokens: list[Token]
    support: int

    def parts(self) -> list[TokenClass]:
        """Split this class by DOM branch into smaller classes to try if it is invalid."""
        paths = [token.place.path() for token in self.tokens]
        for steps in zip_longest(*paths):
            if len(set(steps)) > 1:
                branches = defaultdict(list)
                for step, token in zip(steps, self.tokens):
                    branches[step].append(token)
                with_markup = filter(_has_markup, branches.values())
                return [TokenClass(tokens, self.support) for tokens in with_markup]
        return []


# A slot is identified by a class and the number of its tokens that precede the gap.
Slot = tuple[TokenClass | None, int]


class _InvalidClassError(Exception):
    """Raised with a class whose tokens are out of order or overlap a class with no less support."""


@dataclass(frozen=True)
class Template:
    """The DOM elements that belong to the template, and each page's text by slot."""

    places: frozenset[DomNode]
    fillings: list[list[tuple[Slot, Token]]]

    @classmethod
    def deduce(cls, pages: Sequence[Page]) -> Template:
        """Infer the template by nesting classes and splitting invalid ones until all pages match."""
        classes = set(find_equivalence_classes(pages))
        class_by_token = {
            token: token_class
            for token_class in classes
            for token in token_class.tokens
        }
        while True:
            slot_contents, changed = [], False
            for page in pages:
                try:
                    slot_contents.append(
                        list(_assign_text_to_slots(page, class_by_token))
                    )
                except _InvalidClassError as exc:
                    (token_class,), changed = exc.args, True
                    for token in token_class.tokens:
                        del class_by_token[token]
                    class_by_token |= {
                        token: part
                        for part in token_class.parts()
                        for token in part.tokens
                    }
            if not changed:
                nodes = frozenset(
                    token.place for token in class_by_token if token.kind != TEXT
                )
                return cls(nodes, slot_contents)


def find_equivalence_classes(pages: Sequence[Page]) -> Iterator[TokenClass]:
    """Yield the frequent groups of tokens that share an occurrence vector and include markup."""
    vectors: dict[Token, list[tuple[int, int]]] = defaultdict(list)
    for page_idx, page in enumerate(pages):
        for token, count in Counter(page.tokens).items():
            vectors[token].append((page_idx, count))
    tokens_by_vector: dict[tuple, list[Token]] = defaultdict(list)
    for token, vector in vectors.items():
        if len(vector) >= max(2, MIN_SUPPORT * len(pages)):
            tokens_by_vector[tuple(vector)].append(token)
    signatures = [_page_signature(page) for page in pages]
    for vector, tokens in tokens_by_vector.items():
        n_distinct_pages = len({signatures[page_idx] for page_idx, _ in vector})
        if n_distinct_pages < MIN_DISTINCT_PAGES:
            tokens = [token for token in tokens if token.kind != TEXT]
        elif n_distinct_pages < 2 * MIN_DISTINCT_PAGES:
            markup_nodes = {token.place for token in tokens if token.kind != TEXT}
            tokens = [token for token in tokens if token.place in markup_nodes]
        if _has_markup(tokens):
            yield TokenClass(tokens, len(vector))


def _has_markup(tokens: list[Token]) -> bool:
    return any(token.kind != TEXT for token in tokens)


def _page_signature(page: Page) -> tuple[str, ...]:
    """Return a page's deduplication key: its title plus its headings, or its text if it has none."""
    texts = [
        token
        for token in page.tokens
        if token.kind == TEXT and not token.place.furniture
    ]
    headings = [token for token in texts if token.place.tag in ("h1", "h2")]
    return page.title, *(token.text for token in headings or texts)


def _assign_text_to_slots(
    page: Page, class_by_token: dict[Token, TokenClass]
) -> Iterator[tuple[Slot, Token]]:
    """Traverse the nested classes and yield each non-template text token with its slot."""
    stack: list[Slot] = [(None, 0)]
    for token in page.tokens:
        token_class = class_by_token.get(token)
        if token_class is None:
            if token.kind == TEXT:
                yield stack[-1], token
            continue
        if token == token_class.tokens[0]:
            stack.append((token_class, 0))
        # Static text may appear in an element of an inner class, such as one of many paragraphs.
        depth = (
            -2 if token.kind == TEXT and stack[-1][0] not in (token_class, None) else -1
        )
        current, n_matched = stack[depth]
        if current is not token_class:
            invalid = (
                current
                if current and current.support < token_class.support
                else token_class
            )
            raise _InvalidClassError(invalid)
        if token != token_class.tokens[n_matched]:
            raise _InvalidClassError(token_class)
        stack[depth] = token_class, n_matched + 1
        if n_matched + 1 == len(token_class.tokens):
            del stack[depth]
