"""Per-page features for a site's style tree: layouts, text hashes and weights derived from the markup."""

from collections import Counter
from collections.abc import Sequence

from xxhash import xxh64_intdigest

from tillbook.llm.page_outline import Block, Outline

PROFILE_SCHEMA = """struct<
    content: long,
    layouts: array<struct<node: long, layout: long>>,
    leaves: array<struct<
        node: long, ancestors: array<long>, texts: array<long>, n_chars: long, weight: double, is_article: boolean>>>"""

# Importance multipliers for text in boilerplate such as a menu, and for text outside the page's article.
BOILERPLATE_WEIGHT = 0.01
_OUTSIDE_WEIGHT = 0.1


def build_profile(outline: Outline) -> tuple:
    """Build a page's `PROFILE_SCHEMA` row. Leaves are nodes with text; `content` is a hash for deduplicating pages."""
    wrapper = _find_content_wrapper(outline.blocks)
    blocks_by_node: dict[int, list[Block]] = {}
    for block in outline.blocks:
        blocks_by_node.setdefault(block.element.node, []).append(block)
    candidates = [
        block for block in outline.blocks if block.element.furniture in (None, wrapper)
    ]
    article, body_path = _find_article(candidates)
    # A page's only h1 is weighted as part of the article, even if it is outside the article node.
    headings = [block.element.node for block in candidates if block.element.tag == "h1"]

    content_hash = outline.elements[0].node
    leaves = []
    for node, blocks in blocks_by_node.items():
        element, n_chars = blocks[0].element, sum(len(block.text) for block in blocks)
        is_boilerplate = element.furniture not in (None, wrapper)
        is_in_article = (
            article is None
            or article in (*element.ancestors, node)
            and element.article in (None, article)
        )
        is_title = element.tag == "h1" and element.ancestors == body_path
        is_article = (
            (element.is_article_prose or is_title)
            and is_in_article
            and not is_boilerplate
        )
        link_density = (
            0 if is_article else sum(block.n_link_chars for block in blocks) / n_chars
        )
        weight = (1 if is_in_article or [node] == headings else _OUTSIDE_WEIGHT) * (
            1 - link_density**2
        )
        weight = (
            BOILERPLATE_WEIGHT if is_boilerplate else max(weight, BOILERPLATE_WEIGHT)
        )
        # Strip digits so that lines differing only in a date or a counter get the same hash.
        text_hashes = {
            _hash(block.text.encode().translate(None, b"0123456789"))
            for block in blocks
        }
        leaves.append(
            (node, element.ancestors, sorted(text_hashes), n_chars, weight, is_article)
        )
        if weight > _OUTSIDE_WEIGHT:
            content_hash = _hash(
                "".join(block.text for block in blocks).encode(), content_hash
            )
    layouts = {
        (element.node, _hash(repr(element.children).encode()))
        for element in outline.elements
    }
    return content_hash, list(layouts), leaves


def _find_content_wrapper(blocks: Sequence[Block]) -> int | None:
    """Find a node misclassified as boilerplate: one that contains the main heading and most of the text."""
    sizes = Counter()
    for block in blocks:
        sizes[block.element.furniture] += len(block.text) - block.n_link_chars
    nodes_by_tag = {
        tag: {block.element.furniture for block in blocks if block.element.tag == tag}
        for tag in ("h1", "p")
    }
    if None in nodes_by_tag["h1"]:
        return None
    return next(
        (
            node
            for node in nodes_by_tag["h1"] & nodes_by_tag["p"]
            if 2 * sizes[node] > sizes.total()
        ),
        None,
    )


def _find_article(blocks: Sequence[Block]) -> tuple[int | None, tuple[int, ...]]:
    """Return the article node, if the markup identifies one, and the ancestor path with the most paragraph text.

    Prefers the `article` element with the main heading, then the one with the most text. Falls back to the `main`
    element, then to the lowest common ancestor of the body paragraphs and the main heading.
    """
    article_sizes = Counter()
    paragraph_sizes = Counter()
    for element, text, _ in blocks:
        article_sizes[element.article] += len(text)
        paragraph_sizes[element.ancestors] += len(text) * (element.tag == "p")
    headings = [block.element for block in blocks if block.element.tag == "h1"]
    titled_articles = {heading.article for heading in headings} - {None}
    body_path = max(+paragraph_sizes, key=paragraph_sizes.get, default=())
    common_ancestors = [
        node
        for node in body_path
        if any(node in heading.ancestors for heading in headings)
    ]
    candidates = [
        max(
            article_sizes,
            key=lambda node: (node in titled_articles, article_sizes[node]),
            default=None,
        ),
        *[block.element.main for block in blocks],
        *common_ancestors[-1:],
    ]
    return next(filter(None, candidates), None), body_path


def _hash(data: bytes, seed: int = 0) -> int:
    return xxh64_intdigest(data, seed) >> 1
