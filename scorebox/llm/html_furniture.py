"""Detect the boilerplate around an article from its markup, falling back on structural heuristics.

Tag ratios alone cannot distinguish user comments or sidebar text from the article, since all three are prose.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np

from scorebox.llm.html_lines import CONTAINERS, HEADINGS, Element, Line

# Weight applied to text that is probably not part of the article.
_BOILERPLATE_WEIGHT = 0.1
# Link density at which a line counts as a menu item, unless it is a paragraph or a heading.
_MENU_SHARE = 0.7
_PROSE_TAGS = HEADINGS | {"p"}
# Minimum number of menu items in a sidebar, and the minimum fraction of its lines they make up.
_LEAST_ENTRIES, _SIDEBAR_SHARE = 3, 0.25
# Maximum length of a comment's byline, and maximum line count of a standalone comment.
_BYLINE_CHARS, _LONE_COMMENT_LINES = 60, 3
_BYLINE_BLOCKS = frozenset("div p h4 h5 h6 header".split())
# Lines longer than this are treated as paragraphs rather than taglines.
_PARAGRAPH_CHARS = 100


def find_headlines(lines: list[Line]) -> np.ndarray:
    """Return a mask of candidate headline lines.

    A fully linked ``<h1>`` is usually the site name. If there is no other ``<h1>``, use the first ``<h1>`` or
    ``<h2>`` that directly precedes a paragraph.
    """
    is_h1 = np.array([line.block == "h1" for line in lines])
    if (unlinked := is_h1 & [line.linked < len(line.text) for line in lines]).any():
        return unlinked
    for index, (line, next_line) in enumerate(pairwise(lines)):
        if (
            line.block in ("h1", "h2")
            and len(next_line.text) - next_line.linked > _PARAGRAPH_CHARS
        ):
            return np.arange(len(lines)) == index
    return is_h1


def line_weights(
    lines: list[Line], elements: list[Element], is_headline: np.ndarray
) -> np.ndarray:
    """Return each line's weight for content detection. Boilerplate has weight 0 and is always dropped."""
    n_lines = len(lines)
    unlinked_chars = np.array([len(line.text) - line.linked for line in lines])
    is_menu = np.array(
        [
            line.linked >= _MENU_SHARE * len(line.text)
            and line.block not in _PROSE_TAGS
            for line in lines
        ]
    )
    count_headlines = totals(is_headline)
    is_content = ~is_menu & ~_coverage_mask(
        _marked_boilerplate(elements, unlinked_chars, count_headlines), n_lines
    )
    # An <article> containing the headline is the strongest signal, so skip the structural heuristics inside it.
    articles = [
        element
        for element in elements
        if element.tag == "article" and count_headlines(element)
    ]
    outside_article = ~_coverage_mask(articles, n_lines)

    from_headline = np.arange(n_lines) >= (is_headline & is_content).argmax()
    lead_index = np.append(
        from_headline & is_content & ~is_headline & (unlinked_chars > _BYLINE_CHARS),
        True,
    ).argmax()
    is_content &= ~(
        outside_article
        & _coverage_mask(_find_comment_threads(elements, lines, lead_index), n_lines)
    )
    is_content &= ~(
        outside_article & _inline_ad_mask(lines, unlinked_chars * is_content)
    )
    is_main = _coverage_mask(
        articles or [element for element in elements if element.article], n_lines
    )
    is_aside = outside_article & (
        ~from_headline
        | _coverage_mask(_find_sidebars(elements, is_menu, lead_index), n_lines)
    )
    return (
        is_content
        * np.where(is_main, 1, _BOILERPLATE_WEIGHT)
        * np.where(is_aside, _BOILERPLATE_WEIGHT, 1)
    )


def totals(values: Sequence[float]) -> Callable[[Element], float]:
    """Return a function that sums the per-line ``values`` over an element."""
    prefix_sums = [0, *np.cumsum(values).tolist()]
    return lambda element: prefix_sums[element.end] - prefix_sums[element.first]


def _marked_boilerplate(
    elements: list[Element], unlinked_chars: np.ndarray, count_headlines: Callable
) -> list[Element]:
    """Return the elements marked as boilerplate, excluding page wrappers regardless of their name.

    A wrapper contains the headline and either most of the page's text or more text than all unmarked lines combined.
    """
    marked = [element for element in elements if element.furniture]
    unmarked_chars = unlinked_chars[~_coverage_mask(marked, len(unlinked_chars))].sum()
    count_chars = totals(unlinked_chars)
    threshold = min(unlinked_chars.sum() / 2, max(unmarked_chars, _PARAGRAPH_CHARS))
    return [
        e
        for e in marked
        if not (
            e.tag in CONTAINERS and count_chars(e) > threshold and count_headlines(e)
        )
    ]


def _find_comment_threads(
    elements: list[Element], lines: list[Line], lead_index: int
) -> Iterator[Element]:
    """Yield elements after the lead paragraph that contain only an optional heading and similar posts with bylines.

    Callout boxes inside the article have the same structure, but the article text resumes after them.
    """
    post_groups = defaultdict(list)
    for element in elements:
        if (
            element.tag in ("div", "article")
            and element.first > lead_index
            and element.end - element.first > 1
        ):
            first_line = lines[element.first]
            if (
                first_line.block in _BYLINE_BLOCKS
                and len(first_line.text) <= _BYLINE_CHARS
            ):
                post_groups[element.holder, element.kind, first_line.block].append(
                    element
                )
    for (thread, _, _), posts in post_groups.items():
        n_lines = sum(post.end - post.first for post in posts)
        has_title = thread.first < posts[0].first and lines[
            thread.first
        ].block in HEADINGS - {"h1"}
        has_only_posts = (
            thread.first > lead_index
            and has_title + n_lines == thread.end - thread.first
        )
        article_resumes = (
            thread.end < len(lines)
            and lines[thread.end].holder is lines[thread.first - 1].holder
        )
        if (
            has_only_posts
            and not article_resumes
            and (len(posts) > 1 or n_lines <= _LONE_COMMENT_LINES)
        ):
            yield thread


def _inline_ad_mask(lines: list[Line], char_counts: np.ndarray) -> np.ndarray:
    """Return a mask of likely inline ads: single-line ``<div>`` elements with a link, placed among paragraphs."""
    paragraph_chars = defaultdict(int)
    for line, n_chars in zip(lines, char_counts.tolist()):
        paragraph_chars[line.holder] += n_chars * (line.block == "p")

    def is_inline_ad(line: Line) -> bool:
        container = line.holder
        is_standalone = line.block == "div" and container.end - container.first == 1
        return (
            is_standalone
            and line.linked > 0
            and paragraph_chars[container.holder] > len(line.text)
        )

    return np.array([is_inline_ad(line) for line in lines])


def _find_sidebars(
    elements: list[Element], is_menu: np.ndarray, lead_index: int
) -> list[Element]:
    """Return the elements that have a high density of menu items and do not contain the lead paragraph."""
    count_items = totals(is_menu)
    candidates = (
        e
        for e in elements
        if count_items(e) >= max(_LEAST_ENTRIES, _SIDEBAR_SHARE * (e.end - e.first))
    )
    return [
        element
        for element in candidates
        if not element.first <= lead_index < element.end
    ]


def _coverage_mask(elements: Iterable[Element], n_lines: int) -> np.ndarray:
    """Return a mask of the lines covered by any of the elements."""
    deltas = np.zeros(n_lines + 1, int)
    for element in elements:
        deltas[element.first] += 1
        deltas[element.end] -= 1
    return np.cumsum(deltas[:-1]) > 0
