"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, "CETR", WWW 2010).

Each line's text-to-tag ratio is smoothed over its neighbours, and the smoothed ratios are split into a
dense and a sparse cluster. The dense lines determine the content regions. Regions are whole elements, so an
article's headings and short paragraphs are retained despite their low ratios.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.arrays import lengths_to_offsets
from claimflow.llm.columns import utf8
from claimflow.llm.html_lines import CONTAINERS, HEADINGS, Element, Line, parse_lines
from claimflow.llm.resources import limit_arrow_batches

SMOOTHING_LINES = 1.0

_LINK_DENSITY_THRESHOLD = 0.7
_HEADLINE_WINDOW = 4
# Score multiplier for text near the headline, so that long comments do not outweigh a short article.
_HEADLINE_WEIGHT = 8


def extract_main_text(
    pages: DataFrame,
    html_column: str = "html",
    output_column: str = "text",
    smoothing: float = SMOOTHING_LINES,
) -> DataFrame:
    """Add each page's article text as `output_column`, replacing any existing column of that name.

    Menus, page headers and footers, sidebars, notices, adverts, forms, scripts and reader comments are
    removed. Character references are decoded, whitespace within a block is collapsed, and blocks are separated
    by a blank line. A single `<br>` becomes a space and two in a row end a block. `smoothing` is the standard
    deviation of the Gaussian kernel, in lines.

    Null or empty pages, and pages without an article, produce an empty string. Malformed and truncated markup
    is parsed on a best-effort basis, with no length or depth limit. Pages are processed independently with no
    shuffle, so duplicate rows are preserved and empty input produces empty output.
    """
    if smoothing <= 0:
        raise ValueError("the smoothing must be positive")
    limit_arrow_batches(pages.sparkSession)

    @F.arrow_udf("string")
    def extract_batch(bodies: pa.Array) -> pa.Array:
        texts = (
            main_text(body.decode(errors="replace"), smoothing)
            for body in bodies.to_pylist()
        )
        return pa.array(texts, pa.string())

    return pages.withColumn(output_column, extract_batch(utf8(html_column)))


def main_text(html: str, smoothing: float = SMOOTHING_LINES) -> str:
    """Extract the article text from a single page."""
    lines, elements = parse_lines(html)
    if not lines:
        return ""
    page = _Page(lines, elements)
    semantic_regions = page.declared_regions()
    if semantic_regions:
        page.eligible &= page.covered_by(semantic_regions)
    if not page.eligible.any():
        return ""
    ratios = np.log1p(
        page.eligible * page.prose / np.maximum([line.tags for line in lines], 1)
    )
    smoothed = gaussian_smooth(ratios, smoothing)
    threshold = min(cluster_threshold(smoothed), smoothed[page.eligible].max())
    is_dense = page.eligible & (smoothed >= threshold)
    if semantic_regions:
        prefix_sums = lengths_to_offsets(is_dense | page.is_headline)
        is_content = page.covered_by(
            region
            for region in semantic_regions
            if _sum_over_element(prefix_sums, region)
        )
    else:
        is_content = page.densest_regions(is_dense, ratios >= threshold)
    return "\n\n".join(
        lines[index].text for index in np.flatnonzero(is_content & page.eligible)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the boundary between two k-means clusters, with the sparse cluster's centroid fixed at 0."""
    threshold = 0.0
    while (midpoint := values[values >= threshold].mean() / 2) > threshold:
        threshold = midpoint
    return threshold


class _Page:
    """Per-line feature arrays for a page. `eligible` is true for lines not classified as boilerplate."""

    def __init__(self, lines: list[Line], elements: list[Element]):
        self.lines, self.elements = lines, elements
        self.is_heading = np.array([line.element.tag in HEADINGS for line in lines])
        self.is_headline = np.array([line.element.tag == "h1" for line in lines])
        char_counts = np.array([len(line.text) for line in lines])
        self.prose = char_counts - np.array([line.link_chars for line in lines])
        self.eligible = ~self.covered_by(
            element for element in elements if element.furniture
        )
        self.eligible &= ~self.covered_by(self._confirmed_suspects()) & ~self._is_menu(
            char_counts
        )
        self.is_headline &= self.eligible

    def covered_by(self, elements: Iterable[Element]) -> np.ndarray:
        depth_deltas = [0] * (len(self.lines) + 1)
        for element in elements:
            depth_deltas[element.first] += 1
            depth_deltas[element.end] -= 1
        return np.cumsum(depth_deltas[:-1]) > 0

    def declared_regions(self) -> list[Element]:
        """Return the `article` elements that are not just teasers, falling back to the `main` element."""
        cum_chars = lengths_to_offsets(self.prose * self.eligible)
        cum_headlines = lengths_to_offsets(self.is_headline)
        articles = [element for element in self.elements if element.tag == "article"]
        return (
            [
                article
                for article in articles
                if _sum_over_element(cum_headlines, article)
            ]
            or [
                article
                for article in articles
                if 4 * _sum_over_element(cum_chars, article) > cum_chars[-1]
            ]
            or [
                element
                for element in self.elements
                if element.is_main and _sum_over_element(cum_chars, element)
            ]
        )

    def densest_regions(
        self, is_dense: np.ndarray, is_dense_unsmoothed: np.ndarray
    ) -> np.ndarray:
        """Return a line mask for the container with the most dense text, its peers and the headline just above."""
        containers = self._homes(least_lines=2)
        dense_chars = Counter()
        for index in np.flatnonzero(is_dense):
            dense_chars[containers[self.lines[index].element]] += self.prose[index]
        best, regions, is_title = self._heaviest(dense_chars, containers)
        is_content = self.covered_by(regions)
        if self._is_frame(best) or not self.eligible[best.end - 1]:
            is_content &= self._core(best, is_dense & is_dense_unsmoothed)
        first = is_content.argmax()
        window_start = max(first - _HEADLINE_WINDOW, 0)
        if not is_title[first] and len(
            title_offsets := np.flatnonzero(
                (is_title | self.is_headline)[window_start:first]
            )
        ):
            is_content[window_start + title_offsets[-1] : first] = True
        return is_content

    def _heaviest(
        self, dense_chars: Counter, containers: dict[Element, Element]
    ) -> tuple[Element, list[Element], np.ndarray]:
        """Return the top-scoring container, all of the article's containers and a mask of candidate title lines.

        Falls back to `h2` titles for pages where the only `h1` is the site name.
        """
        for level in ("h1", "h2"):
            is_title = self.eligible & np.array(
                [line.element.tag == level for line in self.lines]
            )
            titles = (self.lines[index].element for index in np.flatnonzero(is_title))
            with_title = {
                containers[title]
                for title in titles
                if title.parent is containers[title]
                or not self._is_frame(containers[title])
            }
            nested = {
                region
                for region in dense_chars
                if containers.get(region.parent) in with_title
                and not self._is_frame(region.parent)
            }
            boosted = with_title | nested
            scores = {
                region: n_chars * (_HEADLINE_WEIGHT if region in boosted else 1)
                for region, n_chars in dense_chars.items()
            }
            if (best := max(scores, key=scores.get)) in boosted:
                break
        regions = [
            region
            for region in dense_chars
            if region is best or _are_peers(region, best) or {region, best} <= nested
        ]
        return best, regions, is_title

    def _is_frame(self, element: Element) -> bool:
        """Return whether an element spans the whole page or starts with boilerplate."""
        return (
            element.end - element.first == len(self.lines)
            or not self.eligible[element.first]
        )

    def _core(self, region: Element, is_dense: np.ndarray) -> np.ndarray:
        """Return a line mask that trims the surrounding boilerplate from a region.

        The mask spans the first to the last eligible line directly contained in the region. If the region
        directly contains no lines other than headings, its dense lines count as well.
        """
        containers = self._homes(least_lines=1)
        is_direct = np.array(
            [containers[line.element] is region for line in self.lines]
        )
        candidates = (
            is_direct if (is_direct & ~self.is_heading).any() else is_direct | is_dense
        )
        candidates = np.flatnonzero(
            candidates & self.eligible & self.covered_by([region])
        )
        indices = np.arange(len(self.lines))
        return (
            (candidates[0] <= indices) & (indices <= candidates[-1])
            if len(candidates)
            else self.eligible
        )

    def _homes(self, least_lines: int) -> dict[Element, Element]:
        """Map each element to its nearest container with at least `least_lines` lines, which may be itself.

        Only top-level `section` elements count as containers.
        """
        containers = {self.elements[0]: self.elements[0]}
        for element in self.elements[1:]:
            is_subsection = element.tag == "section" and element.parent.tag not in (
                "page",
                "html",
                "body",
            )
            is_container = (
                element.tag in CONTAINERS
                and not is_subsection
                and element.end - element.first >= least_lines
            )
            containers[element] = (
                element if is_container else containers[element.parent]
            )
        return containers

    def _confirmed_suspects(self) -> list[Element]:
        """Return the suspected boilerplate elements, excluding content wrappers.

        A wrapper contains most of the text and all headlines, or is a form spanning a whole page that has a heading.
        """
        cum_chars = lengths_to_offsets(self.prose * self.eligible)
        cum_headlines = lengths_to_offsets(self.is_headline & self.eligible)

        def is_wrapper(element: Element) -> bool:
            if (
                element.tag == "form"
                and element.end - element.first == len(self.lines)
                and self.is_heading.any()
            ):
                return True
            return (
                0 < _sum_over_element(cum_headlines, element) == cum_headlines[-1]
                and 2 * _sum_over_element(cum_chars, element) > cum_chars[-1]
            )

        return [
            element
            for element in self.elements
            if element.suspect and not is_wrapper(element)
        ]

    def _is_menu(self, char_counts: np.ndarray) -> np.ndarray:
        """Flag lines with high link density, except headlines and isolated single-link headings or paragraphs."""
        is_link_dense = (
            (self.prose < (1 - _LINK_DENSITY_THRESHOLD) * char_counts)
            & self.eligible
            & ~self.is_headline
        )
        is_adjacent = np.concatenate([[False], is_link_dense[:-1]]) | np.concatenate(
            [is_link_dense[1:], [False]]
        )
        is_isolated = (
            np.array(
                [
                    line.links <= 1 and line.element.tag not in CONTAINERS
                    for line in self.lines
                ]
            )
            & ~is_adjacent
        )
        return is_link_dense & ~is_isolated


def _sum_over_element(prefix_sums: np.ndarray, element: Element) -> int:
    """Sum a per-line value over an element's lines using prefix sums."""
    return prefix_sums[element.end] - prefix_sums[element.first]


def _are_peers(left: Element, right: Element) -> bool:
    """Return whether two containers share a tag and non-empty class, indicating they belong to the same article."""
    return bool(left.style_class) and (left.tag, left.style_class) == (
        right.tag,
        right.style_class,
    )
