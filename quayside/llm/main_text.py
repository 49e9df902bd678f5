"""Extract article text from web pages by scoring their element trees.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors
with decreasing weight. A container's score is discounted by its link density. The top-scoring
container is selected, along with any siblings that appear to belong to the same article.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from quayside.llm.documents import text_or_empty
from quayside.llm.page_tree import HEADINGS, PARAGRAPHS, Block, Element, parse_page

# Fraction of a paragraph's score added to its container, the container's parent, and so on.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CHARS_PER_POINT = 100
_MAX_LENGTH_POINTS = 3
_FULL_PARAGRAPH_CHARS = 25
_ARTICLE_FACTOR = 2
_SIBLING_SCORE_RATIO = 0.2
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.75

# Tags that hold part of an article, never the whole article.
_ARTICLE_PART_TAGS = PARAGRAPHS | set(
    "blockquote dl figure header hgroup ol table tbody tr ul".split()
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with ``text``: the article's blocks, separated by blank lines.

    Produces one row per input row, without a shuffle. Other columns pass through, except that an
    existing ``text`` column is overwritten. A page that is null, empty or has no article yields an
    empty string. Malformed HTML is parsed on a best-effort basis. Ties go to the first container.
    """
    return pages.withColumn("text", _main_text_column(text_or_empty("html"))).drop(
        "html"
    )


def main_text(html: str) -> str:
    """Extract the article text from a single page."""
    elements, blocks = parse_page(html.removeprefix("\ufeff"))
    blocks = _remove_boilerplate(elements, blocks)
    text_chars = _subtree_totals(
        elements, ((block.element, len(block.text)) for block in blocks)
    )
    link_chars = _subtree_totals(
        elements, ((block.element, block.link_chars) for block in blocks)
    )
    link_densities = {
        element: link_chars[element] / total for element, total in text_chars.items()
    }
    scores = {
        element: raw_score * (1 - link_densities[element])
        for element, raw_score in _score_containers(blocks).items()
        if link_densities[element] < 1
    }
    if not scores:
        return ""

    article_root = _find_article_root(max(scores, key=scores.get), text_chars)
    selected = {
        article_root,
        *_select_content_siblings(article_root, scores, link_densities),
    }
    link_lists = _find_link_lists(elements, link_densities)
    for element in elements:
        if element.parent in selected and element not in link_lists:
            selected.add(element)
    return "\n\n".join(block.text for block in blocks if block.element in selected)


def _main_text_column(html: Column) -> Column:
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(page.as_py()) for page in pages), pa.string(), size=len(pages)
        )

    return arrow_udf(extract, "string")(html)


def _remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Remove blocks that the markup identifies as boilerplate, such as menus, ads and comments.

    Elements that wrap the page's main content are exempt, and headings in an article's own header
    are kept.
    """
    text_chars = _subtree_totals(
        elements, ((block.element, len(block.text)) for block in blocks)
    )
    prose_chars = _subtree_totals(
        elements,
        (
            (b.element, len(b.text) - b.link_chars)
            for b in blocks
            if b.element.tag not in HEADINGS
        ),
    )
    main_counts = _subtree_totals(
        elements, ((e, 1) for e in elements if e.tag == "main")
    )
    h1_counts = _subtree_totals(elements, ((e, 1) for e in elements if e.tag == "h1"))

    dropped, headers, in_article = set(), set(), set()
    for element in (element for element in elements if text_chars[element]):
        if element.tag in ("article", "main") or element.parent in in_article:
            in_article.add(element)
        has_most_content = (
            h1_counts[element] and 2 * prose_chars[element] > prose_chars[elements[0]]
        )
        wraps_page = main_counts[element] or (
            has_most_content and element.tag != "header"
        )
        if element.parent in dropped:
            dropped.add(element)
        elif element.is_furniture and not wraps_page:
            is_header = element in in_article and (
                element.tag == "header" or h1_counts[element]
            )
            (headers if is_header else dropped).add(element)
        elif element.parent in headers and element.tag not in HEADINGS:
            headers.add(element)
    return [b for b in blocks if b.element not in dropped and b.element not in headers]


def _score_containers(blocks: list[Block]) -> Counter[Element]:
    """Return each container's total score, in the order the containers are first scored."""
    scores = Counter()
    for block in blocks:
        element, length = block.element, len(block.text)
        block_score = (
            min(length / _FULL_PARAGRAPH_CHARS, 1)
            + min(length / _CHARS_PER_POINT, _MAX_LENGTH_POINTS)
            + sum(map(block.text.count, ",，、،"))
        )
        container = element.parent if element.tag in PARAGRAPHS else element
        for weight, ancestor in zip(_ANCESTOR_WEIGHTS, _self_and_ancestors(container)):
            factor = _ARTICLE_FACTOR if ancestor.tag == "article" else 1
            scores[ancestor] += block_score * weight * factor
    return scores


def _find_article_root(candidate: Element, text_chars: Counter[Element]) -> Element:
    """Walk up from a list, section or wrapper to the element that contains the whole article."""
    for ancestor in islice(_self_and_ancestors(candidate), len(_ANCESTOR_WEIGHTS)):
        if ancestor.tag == "article":
            return ancestor
    while candidate.parent and candidate.tag != "main":
        if (
            candidate.tag not in _ARTICLE_PART_TAGS
            and text_chars[candidate.parent] > text_chars[candidate]
        ):
            break
        candidate = candidate.parent
    return candidate


def _select_content_siblings(
    root: Element, scores: dict[Element, float], link_densities: dict[Element, float]
) -> Iterator[Element]:
    """Yield the article root's high-scoring siblings, plus sibling prose if it is non-semantic."""
    has_semantic_tag = root.tag in ("article", "main")
    min_score = _SIBLING_SCORE_RATIO * max(scores.values())
    for sibling, link_density in link_densities.items():
        if sibling.parent is root.parent and link_density < _PROSE_LINK_DENSITY:
            meets_threshold = scores.get(sibling, 0) >= min_score
            if has_semantic_tag:
                is_content = sibling.tag == "h1" or (
                    sibling.tag == root.tag and meets_threshold
                )
            else:
                is_content = (
                    meets_threshold
                    or sibling.tag in _ARTICLE_PART_TAGS
                    or sibling.tag == root.tag != "div"
                )
            if is_content:
                yield sibling


def _find_link_lists(
    elements: list[Element], link_densities: dict[Element, float]
) -> set[Element]:
    """Find containers with high link density: menus that the markup does not identify as such."""
    return {
        element
        for element in elements
        if element.tag in ("div", "ol", "section", "ul")
        and link_densities.get(element, 0) > _MENU_LINK_DENSITY
    }


def _subtree_totals(
    elements: list[Element], counts: Iterable[tuple[Element, int]]
) -> Counter[Element]:
    totals = Counter()
    for element, count in counts:
        totals[element] += count
    for element in reversed(elements):
        if element in totals and element.parent:
            totals[element.parent] += totals[element]
    return totals


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
