"""Tests for extracting articles from site templates. All pages are synthetic."""

import re
from html import unescape
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetmend.llm import queries
from fleetmend.llm.extraction import extract_site_articles, extract_articles
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, make_dataframe

PAGE_SCHEMA = "page_id long, url string, html string"


def make_non_semantic_page(seed, paragraphs=4):
    """Return a page with no semantic layout tags or class names, and its article text."""
    rng = Random(seed)
    title, *body = [
        generate_text(rng, 5),
        *(generate_text(rng, 40) for _ in range(paragraphs)),
    ]
    boilerplate = ["<p>Reprints need our written permission.</p>"]
    signup_banner = '<div class="z">Sign up for our letter.</div>' * (seed % 2)
    advert = f'<div class="y">{generate_text(rng, 30)}</div>'
    content = "".join([f"<p>{block}</p>" for block in body] + boilerplate)
    article = f'<div class="x n{seed}"><h1>{title}</h1><div>{content}{signup_banner}</div></div>'
    parts = [advert, article] if seed % 3 else [article, advert]
    html = f'<div class="w">{generate_text(Random(0), 400, "de")}</div>{"".join(parts)}<div>The end</div>'
    return html, " ".join([title, *body])


def test_detects_template_without_semantic_markup():
    htmls, articles = zip(
        *(make_non_semantic_page(seed, paragraphs=seed % 6) for seed in range(1, 13))
    )
    assert extract_site_articles(htmls) == list(articles)


def test_duplicate_articles_are_not_treated_as_boilerplate():
    html, _ = make_non_semantic_page(1)
    copies = [f"<article>{html}</article><div>seen {i} times</div>" for i in range(5)]
    assert (
        extract_site_articles(copies)
        == 5 * extract_site_articles(copies[:1])
        != 5 * [""]
    )


def test_keeps_line_shared_by_only_some_articles():
    page_blocks = [
        [f"Story {i}", *["All rights reserved."] * (i % 2)] for i in range(10)
    ]
    htmls = [f"<article><p>{'<p>'.join(blocks)}</article>" for blocks in page_blocks]
    assert extract_site_articles(htmls) == list(map(" ".join, page_blocks))


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain &lt;b&gt; &amp;amp; 1 < 2&#33;", "plain <b> &amp; 1 < 2!"),
        ("<P>a\n <B>b</B>c<br>d&nbsp; e<p>f</div></p>g", "a bc d e f g"),
        (
            '<script>s = "</p><p>no"</script><!-- <p>no --><p title="a > b">yes<style>no',
            "yes",
        ),
        (
            "<header>no</header><article><header><h1>a</h1>no</header>b<footer>no</footer>",
            "a b",
        ),
        (
            '<p>a</p><div id="comments"><article>no no no</article></div><form>no</form>',
            "a",
        ),
        (
            '<div class="has-sidebar">a <span class="ad"><span>no</span>no</span> b</div>',
            "a b",
        ),
        (
            '<p>see <a href="/">this</a></p><ul><li><a>no</a><li><a>no</a></ul>',
            "see this",
        ),
        (
            '<p class="not hidden">a</p><p hidden>no</p><p style="display: none">no</p>',
            "a",
        ),
        (
            "<article><p>a<table><tr><td>b<td>c<tr><td>d</table><li>e</article>no",
            "a b c d e",
        ),
        ("<div>" * 3000 + "deep", "deep"),
    ],
    ids=range(10),
)
def test_single_page_extraction_uses_markup(html, text):
    assert extract_site_articles([html]) == [text]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                "<div> </div> <p> </p> <li> <h1> <header> <br> a b <".split()
            )
        ),
        max_size=6,
    )
)
def test_malformed_html_returns_one_text_per_page(pages):
    assert len(extract_site_articles(list(map("".join, pages)))) == len(pages)


def test_splits_large_host_and_keeps_edge_case_rows(spark):
    pages = [
        (i, f"https://Big.example:80/{i}", *make_non_semantic_page(i))
        for i in range(90)
    ]
    long_text = generate_text(Random(1), 100_000)
    pages += [
        pages[0],
        (None, "//other.example", f"<p>{long_text}", long_text),
        (91, None, "<p>a", "a"),
    ]
    pages += [(92, "https://big.example/", None, ""), (93, "no url", "", "")]
    pages_df = make_dataframe(
        spark, PAGE_SCHEMA, [page[:3] for page in pages]
    ).withColumn("host", F.lit(0))
    result = extract_articles(pages_df, cohort_bytes=100_000).collect()
    assert_same_rows(result, [(page_id, url, text) for page_id, url, _, text in pages])


def test_empty_input_returns_no_articles(spark):
    assert extract_articles(make_dataframe(spark, PAGE_SCHEMA, [])).collect() == []


def test_sample_page_extraction_matches_article_elements(spark, sample_folder):
    expected = []
    for page in queries.read_table(spark, sample_folder, "pages").collect():
        article = re.sub(
            "</?b>", "", page.html.split("<article>")[1].split("</article>")[0]
        )
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(queries.page_articles(spark, sample_folder).collect(), expected)
