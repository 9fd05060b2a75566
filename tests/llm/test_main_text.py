"""Tests for main text extraction across page layouts. All pages are synthetic."""

import html
import math
import random
import re
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dispense_recon.llm import main_text as extraction
from dispense_recon.llm.html_tree import parse_page
from dispense_recon.llm.main_text import (
    composite_density,
    extract_main_text,
    extract_page_text,
    measure_densities,
)
from dispense_recon.llm.queries import page_main_texts
from tests.comparing import to_sorted_rows
from tests.llm.corpus import (
    sort_rows,
    get_physical_plan,
    make_unique_text,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"

BLOCKS = [
    "The title of it all",
    make_unique_text(1, 60),
    "Yes.",
    make_unique_text(2, 150),
    make_unique_text(3, 40),
    make_unique_text(4, 70),
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
FIRST, SECOND = (
    "".join(f"<p>{text}</p>" for text in half) for half in (BLOCKS[1:4], BLOCKS[4:])
)
ARTICLE = TITLE + FIRST + SECOND
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>Section {n}</a></li>" for n in range(8))
    + "</ul>"
)
ASIDE = f"<p>{make_unique_text(5, 12)}</p>"
SHORT_COMMENTS = (
    f"<div><a href='/u'>Reader</a> <a href='/r'>Reply</a><p>{make_unique_text(6, 15)}</p></div>"
    * 3
)
LONG_COMMENTS = f"<div><p>{make_unique_text(7, 400)}</p></div>" * 4

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{ARTICLE}"
    f"</article><aside>{ASIDE}</aside></main><form>{ASIDE}<input></form><footer>{ASIDE}</footer>",
    "named boxes": f"<div id=cookieNotice>{ASIDE}</div><div class='page has-sidebar'><div>{ARTICLE}"
    f"</div><div class=sidebar>{ASIDE}</div></div><section id=comments>{LONG_COMMENTS}</section>",
    "nameless boxes": f"<div>{LINKS}</div><div>{ASIDE}</div><div><div>{ARTICLE}</div>"
    f"<div>{ASIDE}{LINKS}</div></div><div>{SHORT_COMMENTS}</div><div>All rights reserved</div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>{ASIDE}<tr><td>All rights reserved</table>",
    "sections": f"<div>{LINKS}</div><div>{TITLE}<section>{FIRST}</section>"
    f"<section>{SECOND}</section></div><div>{ASIDE}</div>",
    "split by an advert": f"<div>{LINKS}</div><div class=x>{TITLE}{FIRST}</div><div class=y>"
    f"{ASIDE}</div><div class=x>{SECOND}</div>",
    "interrupted": f"<div>{LINKS}</div><article><header>{TITLE}</header><div>{FIRST}"
    f"<div class=ad-slot>{ASIDE}</div>{LINKS}<script>let p = '<p>no</p>'</script>{SECOND}</div>"
    f"<p hidden>{make_unique_text(8, 9)}</p><footer>{ASIDE}</footer></article>",
    "line breaks": f"<div>{LINKS}</div><div>{'<br><br>'.join(BLOCKS)}</div><div>Imprint</div>",
    "a box per paragraph": f"<div>{LINKS}</div><div><div>{'</div><div>'.join(BLOCKS)}</div></div>",
    "wrapped in a form": f"<form><div>{LINKS}</div><div>{ARTICLE}</div><button>Go</button></form>",
    "open tags": f"<head><title>Site</title><body><nav>{LINKS}</nav></i></div><div>{TITLE}"
    + "".join(f"<p><b>{text}" for text in BLOCKS[1:]),
    "bare": ARTICLE,
    "named sections": f"{LINKS}<article>{TITLE}<section id=related-work>{FIRST}</section>"
    f"<section id=discussion>{SECOND}</section></article>",
    "a named heading": f"{LINKS}<div><h2 class=section-header>{BLOCKS[0]}</h2>{FIRST}{SECOND}",
    "a body that can be shared": f"{LINKS}<article>{TITLE}"
    f"<div class='entry-content share-enabled'>{FIRST}{SECOND}</div></article>",
    "open for comments": f"{LINKS}<article class='post comments-open'><h2>{BLOCKS[0]}</h2>"
    f"{FIRST}{SECOND}</article>",
    "a named link": f"<article>{ARTICLE.replace('w2x7 ', '<a class=social-link href=/>w2x7</a> ')}",
    "a longer discussion": f"{LINKS}<article>{ARTICLE}</article><div id=discussion>{LONG_COMMENTS}</div>",
    "a longer nameless thread": f"{LINKS}<article>{ARTICLE}</article><div>{LONG_COMMENTS}</div>",
    "comments as articles": f"{LINKS}<article>{ARTICLE}<section id=comments><article>{LONG_COMMENTS}",
    "comments inside": f"{LINKS}<article>{ARTICLE}<div class=comment-list>{LONG_COMMENTS}</div></article>",
    "a short second column": f"<div>{LINKS}</div><div><div class=left>{TITLE}{FIRST}</div></div>"
    f"<div>{LINKS}</div><div><div class=right>{SECOND}</div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n") == BLOCKS


def test_density_matches_published_formula_and_decreases_with_links():
    base = math.log(90 / 75 * 15 + 0.25 * 90 + math.e)
    expected = 90 / 6 * math.log(90 / 15 * 6 / 2) / math.log(base)
    assert composite_density(90, 6, 15, 2, 0.25) == pytest.approx(expected)
    assert composite_density(90, 6, 90, 6, 0.25) == 0 < expected
    assert expected < composite_density(90, 6, 0, 0, 0.25)


def test_densities_best_subtree_and_threshold_match_recursive_reference():
    rng = random.Random(8)

    def make_random_html(depth: int) -> str:
        tag = rng.choice(["div", "div", "p", "a"] if depth else ["p", "a"])
        if tag == "div":
            return f"<div>{''.join(make_random_html(depth - 1) for _ in range(rng.randint(1, 4)))}</div>"
        return f"<{tag} href='/'>{'x' * rng.randint(1, 400)}</{tag}>"

    def get_node_counts(node) -> tuple[int, int, int, int]:
        descendants = [*node.iter()][1:]
        link_chars = sum(len(link.text) for link in node.iter("a"))
        link_count = sum(element.tag == "a" for element in descendants)
        return len("".join(node.itertext())), len(descendants), link_chars, link_count

    def iter_densities(node, link_ratio: float, min_density: float = math.inf):
        density = composite_density(*get_node_counts(node), link_ratio)
        density_sum = sum(
            composite_density(*get_node_counts(child), link_ratio) for child in node
        )
        yield density, density_sum, min(min_density, density), list(node.iter("p"))
        for child in node:
            yield from iter_densities(child, link_ratio, min(min_density, density))

    for _ in range(60):
        page = f"<body>{make_random_html(4)}{make_random_html(4)}{make_random_html(4)}</body>"
        body = ElementTree.fromstring(page)
        expected = list(
            iter_densities(body, get_node_counts(body)[2] / get_node_counts(body)[0])
        )
        _, max_density_sum, threshold, paragraphs = max(
            expected, key=lambda node: node[1]
        )
        actual = measure_densities(parse_page(page).elements)
        assert list(actual.density.values()) == pytest.approx(
            [node[0] for node in expected]
        )
        assert (actual.sums[actual.best], actual.threshold) == pytest.approx(
            (max_density_sum, threshold)
        )
        dense_texts = (
            paragraph.text
            for paragraph in paragraphs
            if len(paragraph.text) > threshold
        )
        assert set(dense_texts) <= set(extract_page_text(page).split("\n"))


@pytest.mark.parametrize(
    "layout", ["semantic tags", "named boxes", "nameless boxes", "table"]
)
def test_extraction_requires_density_scoring(monkeypatch, layout):
    monkeypatch.setattr(extraction, "composite_density", lambda *counts: 1.0)
    teasers = "<div>" + "<div>More</div>" * 9 + "</div>"
    page = LAYOUTS[layout].replace("h1>", "h2>") + teasers
    assert extract_page_text(page).split("\n") != BLOCKS
    monkeypatch.undo()
    assert extract_page_text(page).split("\n") == BLOCKS


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<p> a&amp;b\n\t&lt;c&gt; &#233;<i>t</i>&#xE9; <a href=x>d</a>&nbsp;e </p><p> </p><p>f"
    assert extract_page_text(page) == "a&b <c> été d e\nf"


def test_link_only_page_returns_empty_text():
    assert extract_page_text(f"<div>{LINKS}</div>") == ""


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a\thref> </a> <div> </div> <td> <tr> <li> <nav> <h1> <article> <main> <svg/>"
            " <script> </script> </body> <br/> <![ <![x]> <!-- <? < > &# &#x110000; &#xD800; a \x00"
            " <select> <form>".split(" ")
        ),
        max_size=30,
    )
)
def test_arbitrary_markup_returns_trimmed_blocks(fragments):
    text = extract_page_text("".join(fragments))
    assert all(block == block.strip() != "" for block in text.split("\n")) or text == ""
    text.encode()


def test_edge_case_pages_return_one_row_each_without_shuffle(spark):
    long_text = make_unique_text(9, 200_000)
    cases = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (2, "u", "", ""),
        (None, "v", "<nav>menu</nav>", ""),
        (3, "w", "<div>" * 20_000 + "deep \U0001f9e4", "deep \U0001f9e4"),
        (4, "x", f"<p>{long_text}<p>end", f"{long_text}\nend"),
    ]
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [case[:3] for case in cases])
    )
    result_df = extract_main_text(pages_df)
    assert get_physical_plan(result_df).count(
        "_main_texts"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    assert to_sorted_rows(result_df) == sort_rows(
        (*case[:2], case[3], len(case[3])) for case in cases
    )
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).collect() == []


def test_query_returns_article_text_of_sample_pages(spark, medium_sample):
    expected = []
    for page_id, _, page in to_sorted_rows(
        spark.read.parquet(f"{medium_sample}/pages.parquet")
    ):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (" ".join(html.unescape(fragment).split()) for fragment in fragments)
        expected.append((page_id, "\n".join(filter(None, blocks))))
    assert (
        to_sorted_rows(page_main_texts(spark, medium_sample), "page_id", "text")
        == expected
    )
