"""Extract the main content of web pages using composite text density.

Articles have many characters per tag and few links; menus and teasers have the opposite. Following Sun, Song
and Liao, "DOM Based Content Extraction via Text Density" (2011), each node is assigned a link-adjusted density,
and the node with the highest sum of child densities (the peak) is the starting point for extraction. The
minimum density on its path to the body is the threshold: denser subtrees are searched for additional content,
and link lists below the threshold are dropped.

Density cannot distinguish a cookie notice or user comment from an article paragraph, so elements whose markup
identifies them as boilerplate are removed first.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from wardledger.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    TEXT_NODE_TAG,
    Node,
    parse_html,
)
from wardledger.llm.rows import text_or_empty
from wardledger.llm.tasks import make_batched_udf

# Elements and ARIA roles that are never part of an article.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Common class and id keywords for boilerplate, articles and generic layout containers, respectively.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright discussion foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo related replies reply respond responses share sharing side sidebar signup social
    sponsor sponsored subscribe topbar widget""".split()
)
ARTICLE_KEYWORDS = frozenset("article entry post story".split())
LAYOUT_KEYWORDS = frozenset(
    "area bar block bottom box container left list main page reader right section site top user wrap wrapper".split()
)
# Classes with these prefixes (e.g. `has-sidebar`) describe the page rather than the element.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_LIST_TAGS = frozenset("dl ol table ul".split())
_PARAGRAPH_TAGS = frozenset("blockquote dd dt li p pre".split())
_NAME_TOKEN_PATTERN = re.compile("[a-z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True)
class NodeStats:
    """Statistics for a node's subtree. `peak` is the element in the subtree with the highest `density_sum`."""

    peak: Node
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    has_headline: bool = False
    has_main: bool = False
    density: float = 0.0
    density_sum: float = 0.0

    @property
    def plain_chars(self) -> int:
        """Number of characters outside links."""
        return self.chars - self.link_chars


def compute_composite_density(node: NodeStats, body: NodeStats) -> float:
    """Compute characters per tag, penalized for links. As in the paper, zero denominators are treated as 1."""
    if not node.chars:
        return 0.0
    n_tags = max(node.tags, 1)
    page_link_ratio = max(body.link_chars, 1) / body.chars
    link_weight = (
        node.chars / max(node.plain_chars, 1) * node.link_chars
        + page_link_ratio * node.chars
    )
    text_weight = node.chars / max(node.link_chars, 1) * n_tags / max(node.links, 1)
    return node.chars / n_tags * math.log(text_weight, math.log(link_weight + math.e))


def _compute_node_counts(body: Node) -> dict[Node, NodeStats]:
    """Compute character, tag and link counts for every node. Children precede their parents in the result."""
    measures = {}
    for node in reversed(list(body.subtree())):
        stats = measures[node] = NodeStats(
            node, has_headline=node.tag == "h1", has_main=node.tag == "main"
        )
        if node.tag == TEXT_NODE_TAG:
            stats.chars = len(node.source.strip())
        for child in node.children:
            child_stats = measures[child]
            stats.chars += child_stats.chars
            stats.link_chars += child_stats.link_chars
            stats.tags += child_stats.tags + (child.tag != TEXT_NODE_TAG)
            stats.links += child_stats.links + (child.tag == "a")
            stats.has_headline |= child_stats.has_headline
            stats.has_main |= child_stats.has_main
        if node.tag == "a" and "href" in node.source.lower():
            stats.link_chars = stats.chars
    return measures


def compute_densities(body: Node) -> dict[Node, NodeStats]:
    """Compute each node's counts, density, density sum and peak. Peak ties go to the outermost, then first, node."""
    measures = _compute_node_counts(body)
    for node, stats in measures.items():
        stats.density = compute_composite_density(stats, measures[body])
        if node.children:
            stats.density_sum = sum(
                [measures[child].density for child in node.children]
            )
            peaks = [node, *[measures[child].peak for child in node.children]]
            stats.peak = max(peaks, key=lambda peak: measures[peak].density_sum)
    return measures


def _has_boilerplate_name(attributes: dict[str, str], in_article: bool) -> bool:
    class_names = [
        name
        for name in attributes.get("class", "").split()
        if not name.startswith(_MODIFIER_PREFIXES)
    ]
    tokens = set(_NAME_TOKEN_PATTERN.findall(" ".join(class_names)))
    # IDs are often generated from headings, so only use those made up entirely of boilerplate or layout keywords.
    id_tokens = set(_NAME_TOKEN_PATTERN.findall(attributes.get("id", "")))
    if id_tokens - LAYOUT_KEYWORDS <= BOILERPLATE_KEYWORDS:
        tokens |= id_tokens
    if in_article or tokens & ARTICLE_KEYWORDS:
        tokens.discard("header")
    return bool(tokens & BOILERPLATE_KEYWORDS)


def _remove_boilerplate(body: Node) -> None:
    counts = _compute_node_counts(body)
    article_nodes: set[Node] = set()

    def is_boilerplate(node: Node) -> bool:
        if node.tag in BOILERPLATE_TAGS or (
            node.tag == "header" and node.parent not in article_nodes
        ):
            return True
        if node.tag == TEXT_NODE_TAG or not (node.source or node.tag == "form"):
            return False
        attributes = node.attributes()
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        ):
            return True
        if attributes.get("role") in BOILERPLATE_ROLES:
            return True
        stats = counts[node]
        is_page_wrapper = stats.has_main or (
            stats.has_headline and 2 * stats.plain_chars > counts[body].plain_chars
        )
        matches_keyword = node.tag in BLOCK_TAGS and _has_boilerplate_name(
            attributes, node.parent in article_nodes
        )
        return not is_page_wrapper and (
            matches_keyword
            or node.tag == "form"
            or attributes.get("aria-hidden") == "true"
        )

    for node in body.subtree():
        if node.children:
            if node.tag in ("article", "main") or node.parent in article_nodes:
                article_nodes.add(node)
            # Replace a removed block with a placeholder so the text on either side stays separate.
            node.children = [
                (
                    Node(
                        "hr" if child.tag in BLOCK_TAGS else TEXT_NODE_TAG, parent=node
                    )
                    if is_boilerplate(child)
                    else child
                )
                for child in node.children
            ]


def _find_article_container(peak: Node, measures: dict[Node, NodeStats]) -> Node:
    """Find the article container for `peak`: broader than one long paragraph or list, narrower than the page layout."""
    articles = [node for node in peak.path() if node.tag == "article"]
    if articles:
        return next(
            (node for node in articles if measures[node].has_headline), articles[0]
        )

    def has_direct_content(node: Node) -> bool:
        return any(
            child.tag in ("h1", "p") and measures[child].plain_chars
            for child in node.children
        )

    container, *ancestors = [
        node for node in peak.path() if node.tag in _CONTAINER_TAGS
    ]
    for ancestor in ancestors[:-1]:
        if measures[container].has_headline or not (
            has_direct_content(ancestor) or ancestor.tag == "main"
        ):
            break
        container = ancestor

    total_chars = measures[container].plain_chars
    while container.tag != "article":
        candidates = [
            child
            for child in container.children
            if child.tag in _CONTAINER_TAGS
            and (child.tag in ("article", "main") or measures[child].has_headline)
            and (
                3 * measures[child].plain_chars >= total_chars
                or (child.tag == "article" and measures[child].has_headline)
            )
        ]
        if len(candidates) != 1 or (
            has_direct_content(container)
            and candidates[0].tag not in ("article", "main")
        ):
            break
        container = candidates[0]
    return container


def _iter_dense_blocks(
    body: Node, main: Node, measures: dict[Node, NodeStats], threshold: float
) -> Iterator[Node]:
    """Yield content nodes outside `main` from subtrees that meet the density threshold, regardless of tag or class.

    Unlabeled notices, replies and teasers are as dense as article text. To exclude them, text outside paragraphs
    and paragraph containers with a linked name or heading must reach half the peak's density sum, unless they
    are styled like `main`.
    """
    main_path = set(main.path())
    main_class = main.attributes().get("class")
    is_distinctive = main.tag == "section" or main_class is not None
    min_density_sum = measures[measures[body].peak].density_sum / 2

    def is_byline(node: Node) -> bool:
        return (node.tag == "a" or node.tag in HEADING_TAGS) and measures[
            node
        ].link_chars > measures[node].plain_chars

    stack = [body]
    while stack:
        node = stack.pop()
        stats = measures[node]
        if node is main:
            continue
        if node not in main_path:
            if stats.density < threshold or not stats.plain_chars:
                continue
            meets_min_sum = measures[stats.peak].density_sum >= min_density_sum
            if (
                node.tag == main.tag
                and node.attributes().get("class") == main_class
                and (is_distinctive or meets_min_sum)
            ):
                yield node
                continue
            if any(
                child.tag == "p" and measures[child].plain_chars
                for child in node.children
            ):
                if meets_min_sum or not any(map(is_byline, node.children)):
                    yield node
                continue
            if node.tag in _PARAGRAPH_TAGS or node.tag == "article":
                yield node
                continue
        inline_children = [
            child
            for child in node.children
            if child.tag not in BLOCK_TAGS and child not in main_path
        ]
        if sum(measures[child].density for child in inline_children) > min_density_sum:
            yield from inline_children
        stack += node.children


def _find_content_regions(
    body: Node, measures: dict[Node, NodeStats], threshold: float
) -> set[Node]:
    """Find the subtrees that make up the article: the main container, additional content blocks and the headline."""
    main = _find_article_container(measures[body].peak, measures)
    regions = {main, *_iter_dense_blocks(body, main, measures, threshold)}
    # Subheadings and short paragraphs have low density, so include them when they lie between content regions.
    for parent in {region.parent for region in regions} - {None}:
        indices = [i for i, child in enumerate(parent.children) if child in regions]
        siblings = [
            child
            for child in parent.children[indices[0] : indices[-1]]
            if measures[child].plain_chars
        ]
        regions.update(
            child
            for child in siblings
            if child.tag in _PARAGRAPH_TAGS or child.tag in HEADING_TAGS
        )
    if not any(measures[region].has_headline for region in regions):
        headlines = []
        for node in body.subtree():
            if node is main:
                break
            if node.tag == "h1" and measures[node].plain_chars:
                headlines = [node]
        regions.update(headlines)
    return regions


def _is_link_list(node: Node, stats: NodeStats, threshold: float) -> bool:
    is_group = node.tag in _LIST_TAGS or (
        node.tag in _CONTAINER_TAGS and node.tag != "td"
    )
    if not is_group or stats.has_headline or stats.link_chars <= stats.plain_chars:
        return False
    return stats.density < threshold or not stats.plain_chars


def _iter_text_blocks(
    body: Node, regions: set[Node], measures: dict[Node, NodeStats], threshold: float
) -> Iterator[str]:
    """Yield the raw text of each block in `regions`. A single `<br>` becomes a space; two in a row end the block."""
    stack: list[tuple[Node | None, bool]] = [(body, False)]
    parts, after_break = [], False
    while stack:
        node, in_region = stack.pop()
        if node is None or node.tag in BLOCK_TAGS or (node.tag == "br" and after_break):
            yield "".join(parts)
            parts = []
        if node is None:
            continue
        in_region = in_region or node in regions
        if node.tag == TEXT_NODE_TAG and in_region:
            parts.append(node.source)
            after_break = after_break and not measures[node].chars
        elif node.tag == "br":
            parts.append(" ")
            after_break = True
        elif not (in_region and _is_link_list(node, measures[node], threshold)):
            if node.tag in BLOCK_TAGS:
                stack.append((None, in_region))
            stack += [(child, in_region) for child in reversed(node.children)]


def main_text(html: str) -> str:
    """Extract a page's article text as blocks in document order, whitespace-collapsed and separated by blank lines."""
    body = parse_html(html)
    _remove_boilerplate(body)
    measures = compute_densities(body)
    threshold = min(measures[node].density for node in measures[body].peak.path())
    blocks = _iter_text_blocks(
        body, _find_content_regions(body, measures, threshold), measures, threshold
    )
    return "\n\n".join(" ".join(words) for block in blocks if (words := block.split()))


def _extract_main_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array(map(main_text, pages.to_pylist()), pa.string())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace `text` by applying `main_text` to each row's full `html`.

    The result is empty for null or empty pages and for pages containing only boilerplate and links. There is no
    limit on page length or nesting depth, and malformed markup is handled as in a browser. Rows are processed
    independently, without a shuffle.
    """
    extract_udf = make_batched_udf(
        pages.sparkSession, _extract_main_text_batch, "string"
    )
    return pages.withColumn("text", extract_udf(make_valid_utf8(text_or_empty("html"))))
