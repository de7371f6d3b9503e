"""Test minimum cuts against exhaustive search, and main text extraction on synthetic pages."""

from __future__ import annotations

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from batchlens.llm import queries
from batchlens.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_weights,
    extract_page_text,
)
from batchlens.llm.min_cut import find_min_cut_source_side
from batchlens.llm.tables import read_table
from tests.llm.corpus import generate_text, read_table_rows, table
from tests.support import assert_same_rows

FIRST, SECOND, OTHER = (f"{generate_text(seed, 40)}." for seed in range(3))
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "World news", "About us")
)

PAGES = {
    "semantic markup": (
        f"""<title>Site</title><header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav>
        <div id="cookieNotice"><p>{OTHER}</div><main><article><header><h1>Title</h1></header>
        <p>{FIRST}<div class="ad-slot">{OTHER}</div><p>Yes<p>{SECOND}</article>
        <section class="comments"><article><p>{OTHER}</article><form><p>{OTHER}</form></section>
        </main><aside><p>{OTHER}</aside><div>{OTHER}</div><footer>&copy; {OTHER}</footer>""",
        f"Title\n{FIRST}\nYes\n{SECOND}",
    ),
    "no telling markup": (
        f"""<div><ul>{LINKS}<li>Log in</ul></div><div><div>{FIRST}</div><div>Yes</div>
        <div>{SECOND}</div></div><div><ul>{LINKS}</ul><div>&copy; 2020 Site</div></div>""",
        f"{FIRST}\nYes\n{SECOND}",
    ),
    "references, spaces and inline tags": (
        """<article><p> A &amp;amp; b\n\t&lt;c&gt; &#233;&#x4e2d; <b>bo</b>ld<br>line
        <a href=/>link</a> <span class="ad">Buy</span><span hidden>No</span>
        <script>"</p>"</script><!-- no --> end.""",
        "A &amp; b <c> é中 bold line link end.",
    ),
    "lists and tables": (
        f"""<body class="sidebar"><div class="has-sidebar"><article><p>{FIRST}
        <ul><li>One<li>Two</ul><table><tr><td>1<td>2</table><ul>{LINKS}</ul></article>""",
        f"{FIRST}\nOne\nTwo\n1\n2",
    ),
    "a wrapper named after the sidebar": (
        f"""<div class="content-sidebar-wrap"><article class="post comments-open"><h1>Title</h1>
        <p>{FIRST}<div id="respond"><p>{OTHER}</div></article><div class="sidebar"><p>{OTHER}""",
        f"Title\n{FIRST}",
    ),
    "a titled teaser before the article": (
        f"""<div class="related"><article><h1>Teaser</h1><p>{OTHER}</article></div>
        <article><h1>Title</h1><p>{FIRST}</article>""",
        f"Title\n{FIRST}",
    ),
    "headings with anchors": (
        f"""<article><h2 id="related-work">Related work</h2><p>{FIRST}
        <h2><span id="Social_life">Social life</span></h2><p>{SECOND}<h2 id="comments">Comments""",
        f"Related work\n{FIRST}\nSocial life\n{SECOND}",
    ),
    "a coloured listing": (
        f"""<article><p>{FIRST}<pre><code>x = 1 <span class="token comment"># one</span></code>
        </pre><p>{SECOND} <code>x<div class="ad">{OTHER}</div></article>""",
        f"{FIRST}\nx = 1 # one\n{SECOND} x",
    ),
    "unshown blocks inside a paragraph": (
        f"""<article><p>{FIRST} <noscript><p>{OTHER}</p></noscript><button><div>{OTHER}</div>
        </button><template><ul><li>{OTHER}</ul></template> {SECOND}</p></article>""",
        f"{FIRST} {SECOND}",
    ),
    "blocks in an advert inside a paragraph": (
        f"""<article><p>{FIRST} <span class="sponsored"><div>{OTHER}</div></span>
        <span hidden><div>{OTHER}</div></span> {SECOND}</p></article>""",
        f"{FIRST} {SECOND}",
    ),
    "an advert that is never closed": (
        f"""<article><p>{FIRST} <span class="ad">Buy<p>{SECOND}
        <ul><li>One<span hidden>No<li>Two</ul></article>""",
        f"{FIRST}\n{SECOND}\nOne\nTwo",
    ),
    "breaks that only an end tag makes": (
        f"<article><div>{FIRST}</br>{SECOND}</p>{FIRST}</div></article>",
        f"{FIRST} {SECOND}\n{FIRST}",
    ),
    "a tiny article": (
        f"<nav>{LINKS}</nav><article><h1>A</h1><p>A</article><footer>B",
        "A\nA",
    ),
    "a page inside a form": (
        f"<form><p>{OTHER}<article><p>{FIRST}</article></form>",
        FIRST,
    ),
    "plain text": (FIRST, FIRST),
    "only boilerplate": (f"<nav>{LINKS}</nav><footer>{OTHER}</footer>", ""),
    "tags that never end": (f"<p>{FIRST} &amp" + "<a " * 50_000, f"{FIRST} &"),
    "broken markup": (
        f"</div></p><![oops]><article><p>{FIRST}</b></article><a href=",
        FIRST,
    ),
}

CAPACITY = st.integers(0, 9)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(CAPACITY, CAPACITY), min_size=6, max_size=6),
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5), CAPACITY), max_size=10),
)
def test_min_cut_matches_exhaustive_search(terminals, edges):
    def compute_cost(labels) -> tuple[int, int]:
        unary_cost = sum(
            capacities[label] for capacities, label in zip(terminals, labels)
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    assert compute_cost(find_min_cut_source_side(*zip(*terminals), edges)) == min(
        map(compute_cost, product([0, 1], repeat=6))
    )


@pytest.fixture(scope="module")
def fitted(spark, medium_dir) -> list[float]:
    return fit_block_weights(read_table(spark, medium_dir, "pages"), max_pages=100)


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(name, fitted):
    page, expected = PAGES[name]
    assert fitted != [*PRIOR_WEIGHTS.values()]
    assert extract_page_text(page) == expected
    assert extract_page_text(page, fitted) == expected


def test_classifies_ambiguous_block_using_adjacent_blocks():
    assert extract_page_text("<div>Yes</div>") == ""
    assert "\nYes\n" in extract_page_text(
        f"<div>{FIRST}</div><div>Yes</div><div>{SECOND}</div>"
    )


def test_handles_edge_case_rows(spark):
    long_page = "<article>" + f"<p>{FIRST}" * 20_000
    nested_page = "<div>" * 20_000 + FIRST
    rows = [(1, None, None), (1, None, None), (2, "u", "")]
    rows += [(None, "u", nested_page), (3, "", long_page)]
    texts = ["", "", "", FIRST, "\n".join([FIRST] * 20_000)]
    pages_df = table(spark, rows, "pages")
    expected = [(page_id, url, text) for (page_id, url, _), text in zip(rows, texts)]
    assert_same_rows(extract_main_text(pages_df, fit_block_weights(pages_df)), expected)


def test_page_texts_query_extracts_sample_articles(spark, medium_dir):
    expected = []
    for page_id, url, page in read_table_rows(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, medium_dir), expected)
