"""Extract the main text of web pages using composite text density (Sun, Song and Liao 2011).

Article content has many characters per tag and little link text. Each element is scored by this
density, and the article is the subtree whose children have the largest density sum. The minimum
density on the path from the body to that subtree is the threshold for other parts of the page.
"""

import math
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.llm.corpus import sanitize_text
from doorstep.llm.page_tree import BLOCK_TAGS, HEADINGS, Element, Page

_PROSE_TAGS = HEADINGS | {"p"}
_TEXT_BLOCK_TAGS = _PROSE_TAGS | set(
    "blockquote dd dl li ol pre table tbody tr ul".split()
)

# Factor by which a container must outscore the text under the page title, keyed by paragraph count.
_LEAD_OVER_TITLE = {0: 10, 1: 3}

Scores = dict[Element, float]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main ``text`` of each row's ``html`` and its length ``n_chars``, without a shuffle.

    The text has one block per line, with character references decoded and whitespace collapsed.
    It is empty if the page is null or has no content. Pages are never truncated. Rows are processed
    independently, so duplicate rows, nulls in other columns and empty DataFrames pass through.
    Existing ``text`` and ``n_chars`` columns are overwritten.
    """

    @F.arrow_udf("string")
    def main_text_udf(batch: pa.Array) -> pa.Array:
        return pa.array([main_text(html.as_py()) for html in batch], pa.string())

    extracted = pages.withColumn("text", main_text_udf(sanitize_text("html")))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def main_text(html: str) -> str:
    """Return the article text of a page, one block per line in document order."""
    page = Page.parse(html)
    content = _find_content_elements(page)
    blocks = (
        " ".join(
            "".join(text for element, text in fragments if element in content).split()
        )
        for is_text, fragments in groupby(page.pieces, bool)
        if is_text
    )
    return "\n".join(filter(None, blocks))


def composite_density(element: Element, body: Element) -> float:
    """Compute characters per tag, weighted up where link density is low relative to the page."""
    if not element.chars:
        return 0.0
    tags = max(element.tags, 1)
    link_chars = max(element.link_chars, 1)
    link_weight = (
        element.chars / max(element.chars - element.link_chars, 1) * link_chars
    )
    log_base = math.log(
        link_weight + body.link_chars / body.chars * element.chars + math.e
    )
    inverse_link_ratio = element.chars / link_chars * tags / max(element.links, 1)
    return element.chars / tags * math.log(inverse_link_ratio, log_base)


def _find_content_elements(page: Page) -> set[Element]:
    """Return the elements whose direct text belongs to the article."""
    elements = _remove_boilerplate(page)
    density = {element: composite_density(element, elements[0]) for element in elements}
    root = _find_article_root(elements, _compute_density_sums(elements, density))
    threshold = min(density[element] for element in _path(root))
    content = set()
    preamble = _find_containers_before_title(elements) - {root}
    for element in elements:
        is_dense = density[element] >= threshold
        in_article = (
            element is root
            or element.parent in content
            or _is_related_sibling(element, root, is_dense)
        )
        if (
            in_article
            and element not in preamble
            and not _is_link_list(element, is_dense)
        ):
            content.add(element)
    return content


def _remove_boilerplate(page: Page) -> list[Element]:
    """Return the visible elements outside menus, ads and other boilerplate, in document order.

    Forms and containers flagged as boilerplate can also wrap the article, so they are retained if
    they contain the title and either hold most of the text or are an ``article`` or ``main``.
    """
    body = page.elements[0]
    retained = {body: None}
    for element in page.elements[1:]:
        is_large = 2 * element.chars > body.chars or element.tag in ("article", "main")
        is_candidate = not element.furniture or (element.has_title and is_large)
        if is_candidate and element.parent in retained and not element.unread:
            retained[element] = None
    return list(retained)


def _compute_density_sums(elements: list[Element], density: Scores) -> Scores:
    """Sum the child densities of each container, counting its inline text as one child."""
    body, *descendants = elements
    containers = [
        node for node in descendants if node.has_blocks or node.tag in BLOCK_TAGS
    ]
    density_sums = dict.fromkeys([body, *containers], 0.0)
    for node in containers:
        density_sums[node.parent] += density[node]
    for node in density_sums:
        density_sums[node] += (
            density[node] * max(node.tags, 1) * node.inline_chars / max(node.chars, 1)
        )
    return density_sums


def _find_article_root(elements: list[Element], scores: Scores) -> Element:
    """Return the container with the largest density sum, or the enclosing text it is a part of.

    Paragraphs under the page title are preferred over a long list of containers, such as reader
    comments, and over a single paragraph, such as a notice.
    """
    best = max(scores, key=scores.get)
    paragraph_counts = Counter(
        element.parent for element in elements if element.tag == "p"
    )
    is_mostly_inline = 2 * best.inline_chars > best.chars
    if (
        not (best.has_title or is_mostly_inline)
        and paragraph_counts[best] in _LEAD_OVER_TITLE
    ):
        ancestors, title_scores = set(_path(best)), {}
        for node in scores:
            if node.parent in title_scores or (
                node.has_title and node not in ancestors
            ):
                title_scores[node] = scores[node] * (node in paragraph_counts)
        if (
            _LEAD_OVER_TITLE[paragraph_counts[best]]
            * max(title_scores.values(), default=0)
            > scores[best]
        ):
            best = max(title_scores, key=title_scores.get)

    article = next(
        (element for element in _path(best) if element.tag == "article"), None
    )
    container = next(
        element for element in _path(best) if element.tag not in _TEXT_BLOCK_TAGS
    )
    has_prose = any(
        node.parent is container and node.tag in _PROSE_TAGS for node in elements
    )
    return article or (container if has_prose else best)


def _find_containers_before_title(elements: list[Element]) -> set[Element]:
    """Return the top-level containers that precede the page title, such as notices."""
    top_level = [element for element in elements if element.parent is elements[0]]
    title_index = next(
        (i for i, element in enumerate(top_level) if element.has_title), 0
    )
    return {
        node
        for node in top_level[:title_index]
        if node.tag == "div" and node.has_blocks
    }


def _is_related_sibling(element: Element, root: Element, is_dense: bool) -> bool:
    """Check whether a sibling of the article root is its title or a similar dense container."""
    if element.parent is not root.parent or root.tag == "article":
        return False
    if element.has_title:
        return not root.has_title and not element.links
    matches_root = (element.tag, element.names) == (root.tag, root.names)
    return is_dense and matches_root and bool(root.names or root.tag == "section")


def _is_link_list(element: Element, is_dense: bool) -> bool:
    """Check whether a block is nearly all links, or mostly links and below the density threshold."""
    is_link_heavy = element.link_chars > (0.8 if is_dense else 0.5) * element.chars
    return is_link_heavy and element.tag in BLOCK_TAGS and element.tag not in HEADINGS


def _path(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
