"""Extract the main text of web pages using tag ratios (based on Weninger, Hsu and Han, WWW 2010).

Each line is scored by its text-to-tag ratio, down-weighted if it looks like boilerplate (:mod:`.html_furniture`).
The ratios are smoothed with a Gaussian kernel, and 2-means clustering finds the threshold between dense and sparse
lines. The dense lines determine the content region, which is extended to their enclosing element so that headings
and short paragraphs are preserved.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scorebox.llm.html_furniture import find_headlines, line_weights, totals
from scorebox.llm.html_lines import CONTAINERS, Element, Line, parse_page
from scorebox.llm.tasks import annotate

# Fraction of the dense text a region must exceed: for any element, an <article>, and an element with the headline.
_PLAIN_SHARE = 0.7
_ARTICLE_SHARE = 0.5
_TITLED_SHARE = 0.25


def extract_text(
    pages: DataFrame, html_col: str = "html", sigma: float = 1.0
) -> DataFrame:
    """Add each page's main ``text`` and its length in code points, ``n_chars``, without a shuffle.

    ``sigma`` is the smoothing bandwidth, in lines. Pages are never truncated; a page that is null, empty or has no
    article yields an empty string. Duplicate rows and all other columns are preserved, including nulls, but
    existing columns with the output names are replaced.
    """

    def extract_batch(sources: pa.Array) -> tuple[list[str], list[int]]:
        texts = [extract_main_text(source, sigma) for source in sources.to_pylist()]
        return texts, [len(text) for text in texts]

    return annotate(pages, html_col, "text string, n_chars long", extract_batch)


def extract_main_text(html: str, sigma: float = 1.0) -> str:
    """Return the article text, one block per line, with character references decoded and whitespace collapsed."""
    lines, elements = parse_page(html)
    if not lines:
        return ""
    is_headline = find_headlines(lines)
    weights = line_weights(lines, elements, is_headline)
    if not (is_content := weights > 0).any():
        return ""
    weighted_chars = weights * [max(len(line.text) - line.linked, 1) for line in lines]
    ratios = smooth(weighted_chars / [max(line.tags, 1) for line in lines], sigma)
    scores = np.log1p(ratios / ratios.max() * 100) * is_content
    region = _find_content_region(
        elements,
        lines,
        weighted_chars * (scores >= dense_threshold(scores)),
        is_content,
        is_headline & is_content,
    )
    return "\n".join(
        line.text for line, keep in zip(lines[region], is_content[region]) if keep
    )


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth the values with a Gaussian kernel."""
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def dense_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in the optimal 2-means split of the values.

    A zero is appended so that a page containing only content is not split in half.
    """
    sorted_values = np.sort(np.append(values, 0.0))
    sums = np.cumsum(sorted_values)
    n_below = np.arange(1, len(sorted_values))
    n_above = len(sorted_values) - n_below
    between_variance = (
        n_below
        * n_above
        * ((sums[-1] - sums[:-1]) / n_above - sums[:-1] / n_below) ** 2
    )
    return sorted_values[between_variance.argmax() + 1]


def _find_content_region(
    elements: list[Element],
    lines: list[Line],
    dense: np.ndarray,
    is_content: np.ndarray,
    is_headline: np.ndarray,
) -> slice:
    """Return the line range of the innermost element with enough dense text, plus any headline directly before it."""
    text_share, body_share, count_headlines = map(
        totals, (dense / dense.sum(), dense * ~is_headline / dense.sum(), is_headline)
    )
    containers = [element for element in elements if element.tag in CONTAINERS]
    articles = [
        e for e in containers if e.tag == "article" and text_share(e) > _ARTICLE_SHARE
    ]
    if articles:
        return slice(articles[-1].first, articles[-1].end)

    titled = [
        e for e in containers if count_headlines(e) and body_share(e) > _TITLED_SHARE
    ]
    outer = max(reversed(titled), key=count_headlines, default=containers[0])
    inner = [e for e in containers if outer.first <= e.first < e.end - 1 < outer.end]
    # An element is only part of the article if dense text continues in others of the same kind, e.g. later sections.
    kind_counts = Counter(
        e.kind for e in inner if e.kind != "div" and body_share(e) > 0
    )
    best = [
        outer,
        *(
            e
            for e in inner
            if body_share(e) > _PLAIN_SHARE * body_share(outer)
            and kind_counts[e.kind] < 2
        ),
    ][-1]
    # Trim leading and trailing sparse lines unless they are marked up as text.
    text_indices = np.flatnonzero(
        (dense > 0) | [line.block not in CONTAINERS for line in lines]
    )
    text_indices = text_indices[
        (text_indices >= best.first) & (text_indices < best.end)
    ]
    preceding = np.flatnonzero(is_content[: text_indices[0]])[-1:]
    return slice(
        preceding[0] if is_headline[preceding].any() else text_indices[0],
        text_indices[-1] + 1,
    )
