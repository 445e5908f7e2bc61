"""Detect page boilerplate, such as navigation, ads and comments, from HTML markup."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

from staygrid.llm.dom import Element, TextRun

_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select textarea".split()
)
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog discussion disqus footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related replies reply share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MAX_LABEL_LENGTH = 60


def is_article(element: Element) -> bool:
    """Return whether the element is marked up as an article."""
    return (
        element.tag == "article" or element.attributes.get("itemprop") == "articleBody"
    )


def element_signature(element: Element) -> tuple:
    """Return a grouping key for repeated blocks: the tag, the class and the alphabetic parts of the id."""
    return (
        element.tag,
        element.attributes.get("class"),
        *_NAME_PART.findall(element.attributes.get("id", "")),
    )


def _has_boilerplate_markup(element: Element, in_content: bool) -> bool:
    attributes = element.attributes
    names = (
        " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        if attributes
        else ""
    )
    words = {part.lower() for part in _NAME_PART.findall(names)}
    return bool(
        element.tag in _BOILERPLATE_TAGS
        or words & _BOILERPLATE_KEYWORDS
        or ((element.tag == "header" or names.split() == ["header"]) and not in_content)
        or "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _find_threads(
    parent: Element, char_counts: dict[Element, int]
) -> Iterator[list[Element]]:
    """Find groups of similar siblings that each have a short label or link followed by text, like comments or teasers."""

    def is_thread_entry(entry: Element) -> bool:
        first, *rest = [
            child for child in entry.children if child.is_link or char_counts[child]
        ] or [entry]
        starts_prose = first.tag in ("h1", "h2", "h3") or (
            first.tag == "p" and not first.attributes
        )
        return (
            char_counts[first] <= _MAX_LABEL_LENGTH
            and not starts_prose
            and any(node.block is node for node in rest)
        )

    by_signature = defaultdict(list)
    for child in parent.children:
        if child.tag in ("div", "article") or (child.tag == "li" and child.attributes):
            by_signature[element_signature(child)].append(child)
    return (
        entries
        for entries in by_signature.values()
        if len(entries) > 1 and all(map(is_thread_entry, entries))
    )


def find_boilerplate(elements: list[Element], runs: list[TextRun]) -> set[Element]:
    """Return the elements inside boilerplate markup, inside a comment thread, or outside a ``main`` that has text.

    An element that contains the marked-up content, or the headline and most of the text, is treated as a page wrapper
    regardless of its own markup. On a page with no headline, a thread with nearly all the text is treated as content.
    """
    char_counts = dict.fromkeys(elements, 0)
    with_headline = set()
    content_wrappers = set()
    for run in runs:
        char_counts[run.element] += 0 if run.element.in_link else len(run.text.strip())
    for element in elements[:0:-1]:
        char_counts[element.parent] += char_counts[element]
        if element in with_headline or element.tag in ("h1", "main"):
            with_headline.update((element, element.parent))
        if (
            element in content_wrappers
            or element.tag == "main"
            or (element in with_headline and is_article(element))
        ):
            content_wrappers.update((element, element.parent))
    has_main = any(
        element.tag == "main" and char_counts[element] for element in elements
    )

    boilerplate = set()
    in_main = set()
    in_article = set()
    total = char_counts[elements[0]]
    for element in elements[1:]:
        if element.parent in in_main or element.tag == "main":
            in_main.add(element)
        if element.parent in in_article or is_article(element):
            in_article.add(element)
        for entries in (
            _find_threads(element, char_counts) if len(element.children) > 1 else ()
        ):
            thread_chars = sum(map(char_counts.get, entries))
            is_outside_content = (
                with_headline.isdisjoint(entries)
                if with_headline
                else thread_chars < 0.95 * total
            )
            if is_outside_content and (
                element not in in_article or is_article(entries[0])
            ):
                is_thread_wrapper = (
                    element not in with_headline
                    and char_counts[element] - thread_chars <= _MAX_LABEL_LENGTH
                )
                boilerplate.update([element] if is_thread_wrapper else entries)

        wraps_page = element in content_wrappers or (
            element in with_headline
            and 2 * char_counts[element] > total + _MAX_LABEL_LENGTH
        )
        is_marked_boilerplate = not wraps_page and _has_boilerplate_markup(
            element, element in in_main or element in in_article
        )
        is_outside_main = (
            has_main and element not in in_main and element.block not in with_headline
        )
        if element.parent in boilerplate or is_marked_boilerplate or is_outside_main:
            boilerplate.add(element)
    return boilerplate
