"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Each element's density is its characters per tag, penalized by its share of links. The element with the highest
sum of child densities is the main content block. The minimum density on the path from the body to that block is
the threshold for keeping the blocks around and inside it. Boilerplate counts toward tag totals but not text length,
and is never output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from staygrid.llm.arrays import struct_array
from staygrid.llm.dom import HEADINGS, Element, TextRun, parse_page
from staygrid.llm.furniture import element_signature, find_boilerplate, is_article
from staygrid.llm.texts import with_text_fields

_PARAGRAPH_TAGS = HEADINGS | {"p", "pre"}
_TABLE_TAGS = frozenset("table tbody td th thead tr".split())
_PROSE_TAGS = (
    _PARAGRAPH_TAGS
    | _TABLE_TAGS
    | frozenset("blockquote dd dl dt figure li ol ul".split())
)
# Score multiplier for the block that the headline introduces, so that a short article outranks a long notice.
_HEADLINE_BONUS = 3


@dataclass
class ElementStats:
    """Character, tag and link counts for an element's subtree, and the densities derived from them."""

    characters: int = 0
    link_characters: int = 0
    tags: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def composite_density(stats: ElementStats, body: ElementStats) -> float:
    """Return characters per tag, scaled by a log factor that grows as links get rarer relative to the whole page."""
    if stats.characters == stats.link_characters:
        return 0.0
    tags = max(stats.tags, 1)
    link_penalty = (
        stats.characters
        / (stats.characters - stats.link_characters)
        * stats.link_characters
    )
    base = math.log(
        link_penalty
        + max(body.link_characters, 1) / body.characters * stats.characters
        + math.e
    )
    text_to_link_ratio = (
        stats.characters / max(stats.link_characters, 1) * tags / max(stats.links, 1)
    )
    return stats.characters / tags * math.log(1 + text_to_link_ratio, max(base, 2))


def _path_to_body(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent


def compute_element_stats(
    elements: list[Element], runs: list[TextRun]
) -> dict[Element, ElementStats]:
    """Compute the stats of each element. Text directly inside a container counts as an implicit child paragraph."""
    stats = {element: ElementStats() for element in elements}
    implicit_paragraphs: dict[tuple[Element, int], ElementStats] = {}
    for element, line, text in runs:
        targets = [stats[element]]
        if element.block.tag not in _PARAGRAPH_TAGS:
            targets.append(
                implicit_paragraphs.setdefault((element.block, line), ElementStats())
            )
        for target in targets:
            target.characters += (size := len(text.strip()))
            target.link_characters += size if element.in_link else 0

    for element in elements[:0:-1]:
        element_stats = stats[element]
        parent_stats = stats[element.parent]
        parent_stats.characters += element_stats.characters
        parent_stats.link_characters += element_stats.link_characters
        parent_stats.tags += element_stats.tags + 1
        parent_stats.links += element_stats.links + element.is_link

    body_stats = stats[elements[0]]
    for element, element_stats in stats.items():
        element_stats.density = composite_density(element_stats, body_stats)
        if element.parent is not None and element.block is element:
            stats[element.parent.block].density_sum += element_stats.density
    for (block, _), line in implicit_paragraphs.items():
        stats[block].density_sum += composite_density(line, body_stats)
    return stats


def _find_headline_block(
    elements: list[Element], stats: dict[Element, ElementStats]
) -> Element | None:
    """Return the last ``h1``'s container or the block after the heading, whichever has the higher density sum."""
    headings = [
        element
        for element in elements
        if element.tag == "h1" and stats[element].density
    ]
    for element, parent in pairwise(_path_to_body(headings[-1] if headings else None)):
        next_siblings = [
            child
            for child in parent.children[parent.children.index(element) + 1 :]
            if stats[child].density
        ]
        if next_siblings:
            return (
                max(parent, next_siblings[0], key=lambda node: stats[node].density_sum)
                if parent.parent
                else None
            )
    return None


def _find_main_content(
    elements: list[Element], stats: dict[Element, ElementStats]
) -> Element:
    """Return the element with the highest density sum, or an ancestor or descendant marked up as an article."""
    scores = {element: stats[element].density_sum for element in reversed(elements)}
    if headline_block := _find_headline_block(elements, stats):
        scores[headline_block] *= _HEADLINE_BONUS
    main_block = max(filter(scores.get, scores), key=scores.get, default=elements[0])
    enclosing_articles = [
        element for element in _path_to_body(main_block) if is_article(element)
    ]
    if enclosing_articles:
        return enclosing_articles[-1]

    def count_non_link_chars(element: Element) -> int:
        return stats[element].characters - stats[element].link_characters

    start = elements.index(main_block)
    subtree = elements[start : start + stats[main_block].tags + 1]
    article = max(
        filter(is_article, subtree), key=count_non_link_chars, default=main_block
    )
    has_headline = any(child.tag == "h1" for child in article.children)
    return (
        article
        if count_non_link_chars(article) * (10 if has_headline else 2)
        >= count_non_link_chars(main_block)
        else main_block
    )


def _find_continuation_blocks(
    main_block: Element, stats: dict[Element, ElementStats], threshold: float
) -> Iterator[Element]:
    """Yield siblings of the main block or its ancestors that continue it: prose, and dense blocks with similar markup."""
    is_layout_cell = main_block.tag == "td" and len(main_block.children) > 1
    prose_tags = (
        _PROSE_TAGS
        if main_block.tag in _PROSE_TAGS and not is_layout_cell
        else _PROSE_TAGS - _TABLE_TAGS | {"table"}
    )
    for level, (element, parent) in enumerate(pairwise(_path_to_body(main_block))):
        is_near = parent.parent is not None and (
            level == 0 or {main_block.tag, element.tag} <= prose_tags
        )
        for sibling in parent.children:
            sibling_stats = stats[sibling]
            if sibling is element or not sibling_stats.density:
                continue
            is_dense = sibling_stats.density >= threshold
            is_large = 2 * sibling_stats.density_sum >= stats[main_block].density_sum
            if sibling.tag in prose_tags or sibling.tag == element.tag == "section":
                is_continuation = is_near or (is_dense and level == 0)
            else:
                is_similar = element_signature(sibling) == element_signature(element)
                is_continuation = is_similar and (
                    (is_dense and is_large)
                    or (is_near and "class" in element.attributes)
                )
            if is_continuation:
                yield sibling


def _find_body_after_lead(
    article: Element, stats: dict[Element, ElementStats]
) -> Element | None:
    """Return the block after an article element if it has more paragraphs and text, making the article just the lead."""

    def count_paragraphs(element: Element) -> int:
        return sum(
            child.tag == "p" and stats[child].density > 0 for child in element.children
        )

    siblings = article.parent.children if article.parent else [article]
    next_block = next(
        (
            node
            for node in siblings[siblings.index(article) + 1 :]
            if stats[node].density
        ),
        article,
    )
    is_longer = (
        stats[next_block].characters - stats[next_block].link_characters
        > stats[article].characters
    )
    return (
        next_block
        if is_longer
        and count_paragraphs(next_block) > max(count_paragraphs(article), 1)
        else None
    )


def _is_noise(element: Element, stats: ElementStats, threshold: float) -> bool:
    """Return whether a block is a list or container of mostly link text, with density at or below the threshold."""
    if (
        element.block is not element
        or element.tag in _PROSE_TAGS - {"ul", "ol"}
        or not stats.links
    ):
        return False
    return stats.link_characters > stats.characters / 2 and stats.density <= threshold


def _find_headline(
    elements: list[Element], main_block: Element, stats: dict[Element, ElementStats]
) -> list[Element]:
    """Return the last ``h1`` before the main block, or that heading's article, unless the block has its own ``h1``."""
    start = elements.index(main_block)
    heading_indices = (
        idx
        for idx, element in enumerate(elements)
        if element.tag == "h1" and stats[element].density
    )
    last_idx = max(
        (idx for idx in heading_indices if idx <= start + stats[main_block].tags),
        default=start,
    )
    if last_idx >= start:
        return []
    return [
        next(filter(is_article, _path_to_body(elements[last_idx])), elements[last_idx])
    ]


def main_text(html: str | None) -> str:
    """Return the main text of a page, with one line per block and whitespace collapsed."""
    elements, runs = parse_page(html or "")
    boilerplate = find_boilerplate(elements, runs)
    runs = [run for run in runs if run.element not in boilerplate]
    stats = compute_element_stats(elements, runs)
    main_block = _find_main_content(elements, stats)
    threshold = min(stats[element].density for element in _path_to_body(main_block))

    content = {main_block, *_find_headline(elements, main_block, stats)}
    if not is_article(main_block):
        content.update(_find_continuation_blocks(main_block, stats, threshold))
    elif article_body := _find_body_after_lead(main_block, stats):
        content.update(
            [article_body, *_find_continuation_blocks(article_body, stats, threshold)]
        )
    for element in elements:
        if element.parent in content and not _is_noise(
            element, stats[element], threshold
        ):
            content.add(element)
    content_runs = (run for run in runs if run.element in content)
    lines = (
        " ".join("".join(run.text for run in line).split())
        for _, line in groupby(content_runs, lambda run: run.line)
    )
    return "\n".join(filter(None, lines))


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's main content, without menus, ads, notices, comments, scripts or markup.

    Pages are parsed in full regardless of length or nesting depth, and malformed markup is repaired. A page that is
    null, empty or has no content gives an empty string. Ties in density sum go to the last element. Rows are
    processed independently, so duplicate rows get the same text. An existing ``text`` column is replaced. Empty
    input gives empty output.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return struct_array(
            text=pa.array(map(main_text, batch.to_pylist()), pa.string())
        )

    return with_text_fields(pages, html, extract_batch, "text string")
