"""Extract article text from web pages by removing each site's template."""

from collections import Counter
from collections.abc import Sequence
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmend.llm.frames import text_or_empty
from fleetmend.llm.markup import GROUP_TAGS, OPEN, Page, DomNode, Token
from fleetmend.llm.templates import Template
from fleetmend.operators.joins import join_lookup
from fleetmend.sources.scratch import materialize

_HOST = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]{1,255})"

# Fall back to a shuffle join when more than this many hosts need multiple cohorts.
MAX_BROADCAST_HOSTS = 1_000_000

_BYTES_PER_ROW = 256
_MIN_COHORT_PAGES = 16

# Fractions of an element's text. The search descends into a child above _DOMINANT unless the
# element's own paragraphs exceed _SUBSTANTIAL. An <article> only needs _SUBSTANTIAL of the page.
_DOMINANT, _SUBSTANTIAL = 0.6, 0.2


def extract_articles(pages: DataFrame, cohort_bytes: int = 2**20) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's ``html``.

    Each host's pages are hash-partitioned into cohorts of about ``cohort_bytes`` or a dozen pages,
    whichever is larger, so large hosts are spread across many tasks. Each cohort infers the
    template from all of its pages. The text is the article's blocks in document order, joined by
    single spaces, with character references decoded and whitespace collapsed.

    A null or empty page yields an empty string. A page whose URL has no host, or that is its host's
    only page, is processed without a template. Duplicate rows are kept; other columns are ignored.
    """
    rows = pages.select(
        F.col("page_id").cast("long"),
        "url",
        text_or_empty("html").alias("html"),
        F.nullif(F.regexp_extract(F.lower("url"), _HOST, 1), F.lit("")).alias("host"),
    )
    cohorts_by_size = F.ceil(
        F.sum(F.octet_length("html") + _BYTES_PER_ROW) / cohort_bytes
    )
    large_hosts = materialize(
        rows.groupBy("host")
        .agg(
            F.least(cohorts_by_size, F.ceil(F.count("*") / _MIN_COHORT_PAGES)).alias(
                "cohorts"
            )
        )
        .filter("cohorts > 1")
    )
    if large_hosts.count() <= MAX_BROADCAST_HOSTS:
        large_hosts = F.broadcast(large_hosts)
    row_hash = F.xxhash64("page_id", "url", "html")
    cohort = F.when(F.isnull("host"), row_hash).otherwise(F.pmod(row_hash, "cohorts"))
    return (
        join_lookup(rows, large_hosts, ["host"], "left")
        .select("page_id", "url", "html", "host", cohort.alias("cohort"))
        .groupBy("host", "cohort")
        .applyInArrow(_extract_cohort, "page_id long, url string, text string")
    )


def extract_site_articles(htmls: Sequence[str]) -> list[str]:
    """Return the main text of each page, given pages from the same site.

    Text in the template's slots is dropped if it is marked as boilerplate or its slot is mostly
    links. The article is the element that contains most of the remaining text. Text lengths of
    template elements are averaged across pages, so a short article next to a long advert is still
    found.
    """
    root = DomNode()
    pages = [Page(html, root) for html in htmls]
    template = Template.deduce(pages)
    contents = _remove_boilerplate(template)
    lengths_by_page = [
        _subtree_text_lengths(page, content) for page, content in zip(pages, contents)
    ]
    total_lengths, page_counts = Counter(), Counter()
    for lengths in lengths_by_page:
        total_lengths.update(lengths)
        page_counts.update(lengths.keys())
    texts = []
    for page, content, lengths in zip(pages, contents, lengths_by_page):
        lengths.update(
            {
                node: total_lengths[node] / page_counts[node]
                for node in template.places & set(lengths)
            }
        )
        texts.append(
            " ".join(
                _extract_article_blocks(
                    page, content, _find_article_node(page, lengths)
                )
            )
        )
    return texts


def _extract_cohort(pages: pa.Table) -> pa.Table:
    htmls = pages["html"].to_pylist()
    distinct_htmls = sorted(set(htmls))
    text_by_html = dict(zip(distinct_htmls, extract_site_articles(distinct_htmls)))
    texts = pa.array([text_by_html[html] for html in htmls], pa.string())
    return pages.select(["page_id", "url"]).append_column("text", texts)


def _remove_boilerplate(template: Template) -> list[list[Token]]:
    """Return each page's slot text tokens, excluding boilerplate elements and link lists."""
    excess_link_chars = Counter()
    for slot_tokens in template.fillings:
        for slot, token in slot_tokens:
            if token.place.tag not in ("h1", "p"):
                excess_link_chars[slot, token.place] += 2 * token.link_chars - len(
                    token.text
                )
    return [
        [
            t
            for slot, t in slot_tokens
            if not t.place.furniture and excess_link_chars[slot, t.place] <= 0
        ]
        for slot_tokens in template.fillings
    ]


def _subtree_text_lengths(page: Page, content: list[Token]) -> dict[DomNode, float]:
    """Count the content characters in the subtree of each of the page's DOM nodes."""
    lengths = {token.place: 0.0 for token in page.tokens}
    for token in content:
        lengths[token.place] += len(token.text)
    for node in reversed(lengths):
        if node.parent:
            lengths[node.parent] += lengths[node]
    return lengths


def _find_article_node(page: Page, lengths: dict[DomNode, float]) -> DomNode:
    """Return an ``<article>`` with enough text, or else the container holding most of the text."""
    node = page.tokens[0].place
    article = max(
        (n for n in lengths if n.tag == "article"), key=lengths.get, default=None
    )
    if article and lengths[article] > _SUBSTANTIAL * lengths[node]:
        return article
    occurrences = Counter(token.place for token in page.tokens if token.kind == OPEN)
    while True:
        children = [
            n for n in node.children.values() if n in lengths and n.tag in GROUP_TAGS
        ]
        largest = max(children, key=lengths.get, default=None)
        own_text_length = lengths[node] - sum(lengths[child] for child in children)
        if (
            largest is None
            or occurrences[largest] > 1
            or lengths[largest] <= _DOMINANT * lengths[node]
        ):
            return node
        if node.parent and own_text_length > _SUBSTANTIAL * lengths[node]:
            return node
        node = largest


def _extract_article_blocks(
    page: Page, content: list[Token], article: DomNode
) -> list[str]:
    """Return the article's text blocks, prepending the preceding headline if it has none."""
    article_nodes, headline = {article}, []
    for token in page.tokens:
        if token.kind == OPEN and token.place.parent in article_nodes:
            article_nodes.add(token.place)
    article_tokens = [token for token in content if token.place in article_nodes]
    if all(token.place.tag != "h1" for token in article_tokens):
        preceding_tokens = set(
            takewhile(lambda token: token.place is not article, page.tokens)
        )
        headline = [
            token
            for token in content
            if token.place.tag == "h1" and token in preceding_tokens
        ][-1:]
    return [token.text for token in headline + article_tokens]
