"""Extract the main text of web pages using composite text density.

Based on Sun, Song and Liao, "DOM based content extraction via text density" (2011).

1. Compute each element's *density*: characters per tag, penalized by its proportion of links.
2. Compute its *density sum*: the total density of its children.
3. Select the container with the largest sum as the best candidate. The minimum density on its
   path to the body is the *threshold* for including other elements.

Plain-text ads and comments are as dense as prose, so blocks whose markup identifies them as
boilerplate are counted as link text. A match only lowers density; it does not itself drop a block.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispense_recon.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    compute_subtree_counts,
    parse_page,
)
from dispense_recon.llm.tasks import apply_to_texts

# Tags and class, id or role names (matched in full) that identify a block as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_NAME_PATTERN_TEMPLATE = (
    "(?:(?:main|page|reader|site|top|user)[-_]?)?(?:{})s?"
    "(?:[-_]?(?:area|banner|bar|box|button|container|link|list|notice|post|section|slot)s?)?"
)
_BOILERPLATE_NAMES = (
    "ad advert advertisement comment cookie newsletter promo share sponsored".split()
)
# These only indicate boilerplate outside an article; inside one, they may label real content.
_OUTER_BOILERPLATE_NAMES = (
    "alert banner breadcrumb complementary consent contentinfo copyright dialog discussion footer"
    " header masthead menu modal nav navigation notice pagination popup related replies sidebar"
    " signup social subscribe toolbar widget"
).split()
_IN_ARTICLE_NAME_PATTERN = re.compile(
    _NAME_PATTERN_TEMPLATE.format("|".join(_BOILERPLATE_NAMES)), re.IGNORECASE
)
_OUTSIDE_ARTICLE_NAME_PATTERN = re.compile(
    _NAME_PATTERN_TEMPLATE.format(
        "|".join(_BOILERPLATE_NAMES + _OUTER_BOILERPLATE_NAMES)
    ),
    re.IGNORECASE,
)


class Densities(NamedTuple):
    """Per-element densities and density sums, with the page's best container and threshold."""

    density: dict[Element, float]
    sums: dict[Element, float]
    best: Element
    threshold: float


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from `html`, returning `page_id`, `url`, `text` and `n_chars` per row.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with a newline. A line break ends a block. Null, empty or content-free pages
    yield an empty string. Pages are parsed in full, even if long, deeply nested or malformed. Rows
    are processed independently, so there is no shuffle and duplicates are preserved. Null ids and
    URLs pass through, and other columns are ignored. Ties for the best subtree go to the first.
    """
    text = apply_to_texts(_main_texts, "string", F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def extract_page_text(html: str) -> str:
    """Return the main text of a single HTML page."""
    page = parse_page(html)
    content = _find_content_elements(page.elements)
    text_runs = (run for is_text, run in groupby(page.texts, bool) if is_text)
    blocks = (
        "".join(text for element, text in run if element in content)
        for run in text_runs
    )
    return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, penalized by the proportion of link characters and link tags."""
    if not chars:
        return 0.0
    non_link_chars = max(chars - link_chars, 1)
    tags = max(tags, 1)
    link_chars = max(link_chars, 1)
    link_tags = max(link_tags, 1)
    base = math.log(
        chars / non_link_chars * link_chars + page_link_ratio * chars + math.e
    )
    return chars / tags * math.log(chars / link_chars * tags / link_tags, base)


def measure_densities(elements: list[Element]) -> Densities:
    """Compute density metrics for a page. An element's direct text counts as an extra child."""
    link_ratio = elements[0].link_chars / max(elements[0].chars, 1)
    density, sums = {}, {}
    for element in elements:
        counts = element.chars, element.tags, element.link_chars, element.link_tags
        density[element] = composite_density(*counts, link_ratio)
        sums[element] = composite_density(
            element.own_chars, 0, element.own_link_chars, 0, link_ratio
        )
        if element.parent:
            sums[element.parent] += density[element]
    best = max(
        (element for element in elements if element.tag in CONTAINER_TAGS), key=sums.get
    )
    return Densities(
        density, sums, best, min(map(density.get, _iter_self_and_ancestors(best)))
    )


def _main_texts(pages: pa.Array) -> list[str]:
    return [extract_page_text(html or "") for html in pages.to_pylist()]


def _find_content_elements(elements: list[Element]) -> set[Element]:
    """Return the elements whose direct text is part of the main content.

    Short blocks such as headings would fail any threshold, so within the selected subtrees it only
    applies to link-heavy blocks. These are dropped unless they or a descendant exceed it.
    """
    _mark_boilerplate(elements)
    metrics = measure_densities(elements)
    is_dense = {
        element: metrics.density[element] > metrics.threshold for element in elements
    }
    for element in reversed(elements[1:]):
        is_dense[element.parent] |= is_dense[element]
    roots = _select_content_subtrees(elements, metrics)
    content = set()
    for element in elements:
        if element in roots or element.parent in content:
            if is_dense[element] or not _is_link_block(element):
                content.add(element)
    return content


def _select_content_subtrees(
    elements: list[Element], metrics: Densities
) -> set[Element]:
    """Return the content roots: an article, or the best container and its continuations.

    Candidates must be *reachable* from the body without dropping below the threshold. If the
    article containing the page's headline is reachable, it takes priority, and a larger density sum
    elsewhere is assumed to be reader comments. On pages without articles, another container counts
    as a continuation if it has multiple reachable child blocks or is at least as dense as the best.
    """
    density, _, best, threshold = metrics
    reachable, dense_block_counts = {None}, Counter()
    for element in elements:
        if element.parent in reachable and density[element] >= threshold:
            reachable.add(element)
            dense_block_counts[element.parent] += element.tag in BLOCK_TAGS

    headlines = (
        element for element in elements if element.tag == "h1" and not element.furniture
    )
    for article in (
        next((headline.article for headline in headlines), None),
        best.article,
    ):
        if article and article in reachable:
            return {article}
    roots = {
        best,
        *(element for element in elements if _is_continuation(element, best)),
    }
    for element in reachable.difference([None], _iter_self_and_ancestors(best)):
        is_prose = dense_block_counts[element] > 1 or density[element] >= density[best]
        if element.tag in CONTAINER_TAGS and is_prose:
            roots.add(element)
    return roots


def _is_continuation(element: Element, best: Element) -> bool:
    """Return whether an element is a sibling heading, paragraph or matching section of `best`."""
    if element.parent is not best.parent or best.tag in ("body", "main"):
        return False
    css_class = best.attributes.get("class")
    is_similar = (
        element.tag == best.tag and element.attributes.get("class") == css_class
    )
    is_title_or_prose = element.tag == "h1" or (
        element.tag in PROSE_TAGS and best.parent.tag != "body"
    )
    return is_title_or_prose or (
        is_similar and (best.tag == "section" or bool(css_class))
    )


def _is_link_block(element: Element) -> bool:
    is_container = element.tag in CONTAINER_TAGS or element.tag in ("ol", "table", "ul")
    is_link_list = (
        is_container
        and element.link_tags > 1
        and 2 * element.link_chars > element.chars
    )
    return element.furniture or is_link_list


def _mark_boilerplate(elements: list[Element]) -> None:
    """Flag menus, headers, footers, ads, forms and comments so that they count as link text.

    Some pages wrap all their content in a form or a misleadingly named container. An element is
    exempt if it contains a `main` or `h1` and either is in an article or holds most of the text.
    """
    landmark_ancestors: set[Element] = set()
    for landmark in (element for element in elements if element.tag in ("main", "h1")):
        for ancestor in _iter_self_and_ancestors(landmark):
            if ancestor in landmark_ancestors:
                break
            landmark_ancestors.add(ancestor)
    for element in elements[1:]:
        is_wrapper = element in landmark_ancestors and (
            element.article or 2 * element.chars > elements[0].chars
        )
        element.furniture = element.parent.furniture or (
            not is_wrapper and _has_boilerplate_name(element)
        )
    compute_subtree_counts(elements)


def _has_boilerplate_name(element: Element) -> bool:
    if element.tag in _BOILERPLATE_TAGS or (
        element.tag == "header" and not element.article
    ):
        return True
    if element.tag not in BLOCK_TAGS or element.tag in HEADING_TAGS:
        return False
    names = " ".join(
        filter(None, map(element.attributes.get, ("class", "id", "role")))
    ).split()
    return any(
        map(
            (
                _IN_ARTICLE_NAME_PATTERN
                if element.article
                else _OUTSIDE_ARTICLE_NAME_PATTERN
            ).fullmatch,
            names,
        )
    )


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
