"""Extract the main text of web pages, using a minimum cut to remove boilerplate.

The blocks of a page are the nodes of a flow network. A linear classifier's log-odds connect each
block to the source (content) or the sink (boilerplate), and smoothness edges connect it to its
neighbours on the page and in the element tree. The minimum cut is the labelling that minimizes both
costs together, so a two-word paragraph is kept with its article and a long advert is dropped with
its sidebar.
"""

import math
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit

from tripmill.llm import page_blocks
from tripmill.llm.page_blocks import (
    BOILERPLATE,
    CONTENT,
    HEADER,
    HEADING_TAGS,
    Block,
    Element,
)
from tripmill.llm.tasks import Batches, map_batches, to_utf8_bytes
from tripmill.operators.sizing import repartition_if_small

# Body text elements. Their characters count towards the enclosing container.
TEXT_TAGS = HEADING_TAGS | set("blockquote dd dl dt li ol p pre ul".split())
MAX_TREE_DISTANCE = 6
# The lead is the first paragraph, or block of at least LEAD_CHARS characters, after a title.
# Its container's score is multiplied by LEAD_FACTOR.
LEAD_CHARS, LEAD_FACTOR = 80, 3

FEATURE_NAMES = (
    "bias",
    "log_length",
    "sentence_end",
    "link_share",
    "title",
    "in_main_container",
    "beside_article",
    "in_named_content",
    "in_boilerplate",
)


@dataclass(frozen=True)
class BlockWeights:
    """Feature weights for a block's log-odds of being content, and smoothness edge costs.

    The defaults are hand-tuned. `block_weights` fits them to pages with known article text.
    """

    bias: float = -5.5
    log_length: float = 0.7
    sentence_end: float = 0.3
    link_share: float = -3.5
    title: float = 5.0
    in_main_container: float = 5.0
    beside_article: float = -4.0
    in_named_content: float = 0.5
    in_boilerplate: float = -25.0
    neighbours: float = 1.5
    siblings: float = 0.75

    def of_features(self) -> list[float]:
        """Return the feature weights in `FEATURE_NAMES` order."""
        return [getattr(self, name) for name in FEATURE_NAMES]


def extract_main_text(
    pages: DataFrame, weights: BlockWeights = BlockWeights()
) -> DataFrame:
    """Extract the article of each page (`page_id`, `url`, `html`) as `text` and length `n_chars`.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. Returns one row per input row, including duplicates, with id
    and url unchanged. Null, blank and boilerplate-only pages yield an empty string, and a block
    whose costs tie is dropped. Pages are parsed in full and other columns are ignored.
    """
    inputs = pages.select("page_id", "url", to_utf8_bytes("html"))
    schema = inputs.drop("html").withColumn("text", lit("")).schema
    extracted = map_batches(
        repartition_if_small(inputs), partial(_extract_text_batches, weights), schema
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def extract_page_text(html: str, weights: BlockWeights = BlockWeights()) -> str:
    """Extract the article text of a single page."""
    elements, blocks = page_blocks.parse_html(html)
    coefficients = weights.of_features()
    log_odds = [
        sum(map(mul, coefficients, features))
        for features in compute_block_features(elements, blocks)
    ]
    content_mask = minimum_cut(log_odds, _build_smoothness_edges(blocks, weights))
    return "\n".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


def minimum_cut(
    terminals: Sequence[float], edges: Iterable[tuple[int, int, float]]
) -> list[bool]:
    """Return a mask of the source side of the minimum cut, choosing the smallest side on ties.

    A positive terminal capacity is an edge from the source and a negative one is an edge to the
    sink. Flow is sent along shortest augmenting paths. Once a node can no longer reach the sink,
    neither can the nodes it reaches, so all are assigned to the source side and not searched again.
    """
    supply = list(terminals)
    residual = [defaultdict(float) for _ in supply]
    for u, v, capacity in edges:
        residual[u][v] += capacity
        residual[v][u] += capacity
    on_source_side = [False] * len(supply)
    for start in range(len(supply)):
        while supply[start] > 0 and not on_source_side[start]:
            predecessors = {start: start}
            queue = deque([start])
            while queue and supply[queue[0]] >= 0:
                node = queue.popleft()
                for v, capacity in residual[node].items():
                    if capacity > 0 and v not in predecessors and not on_source_side[v]:
                        predecessors[v] = node
                        queue.append(v)
            if queue:
                _augment_path(supply, residual, predecessors, queue[0])
            else:
                for node in predecessors:
                    on_source_side[node] = True
    return on_source_side


def _augment_path(
    supply: list[float], residual: list[dict], predecessors: dict, end: int
) -> None:
    path, start = [], end
    while predecessors[start] != start:
        path.append((predecessors[start], start))
        start = predecessors[start]
    flow = min(supply[start], -supply[end], *(residual[u][v] for u, v in path))
    supply[start] -= flow
    supply[end] += flow
    for u, v in path:
        residual[u][v] -= flow
        residual[v][u] += flow


def _extract_text_batches(weights: BlockWeights, batches: Batches) -> Batches:
    for batch in batches:
        pages = (html.as_py().decode(errors="replace") for html in batch["html"])
        texts = [extract_page_text(page, weights) for page in pages]
        yield batch.drop_columns("html").append_column(
            "text", pa.array(texts, pa.string())
        )


def compute_block_features(
    elements: list[Element], blocks: list[Block]
) -> list[tuple[float, ...]]:
    """Return each block's feature vector in `FEATURE_NAMES` order."""

    def collect_subtrees(roots: Iterable[Element]) -> set[Element]:
        collected = set(roots)
        collected.update(element for element in elements if element.parent in collected)
        return collected

    non_wrappers = [
        element for element in elements if not _wraps_article(element, elements[0])
    ]
    boilerplate = collect_subtrees(
        element for element in non_wrappers if element.role == BOILERPLATE
    )
    headers = collect_subtrees(
        element for element in non_wrappers if element.role == HEADER
    )
    candidates = [e for e in elements if e not in boilerplate and e.plain_chars]
    named_content = collect_subtrees(
        element for element in candidates if element.role == CONTENT
    )
    articles = collect_subtrees(_find_main_articles(candidates))
    # Keep only the headings of an article's own header. The site header is all boilerplate.
    boilerplate |= {e for e in headers if e.tag not in HEADING_TAGS}
    densest = collect_subtrees(
        _find_densest_containers(
            [block for block in blocks if block.element not in boilerplate]
        )
    )
    boilerplate |= headers - named_content - articles - densest
    return [
        (
            1,
            math.log(len(block.text)),
            block.text[-1] in ".!?。",
            block.link_share,
            block.element.tag == "h1",
            block.element in articles or block.element in densest,
            bool(articles) and block.element not in articles,
            block.element in named_content,
            block.element in boilerplate,
        )
        for block in blocks
    ]


def _wraps_article(element: Element, root: Element) -> bool:
    """Check whether an element has the title and is too large to be boilerplate despite its name."""
    is_large = element.tag == "article" or element.plain_chars > root.plain_chars / 2
    return element.holds_title and is_large


def _find_main_articles(elements: list[Element]) -> list[Element]:
    """Return the article elements containing the title, falling back to those with the most text."""
    articles = [element for element in elements if element.tag == "article"]
    if titled_articles := [article for article in articles if article.holds_title]:
        return titled_articles
    max_chars = max(
        (e.plain_chars for e in elements if e.tag in ("article", "p")), default=0
    )
    return [article for article in articles if article.plain_chars > max_chars / 2]


def _find_densest_containers(blocks: list[Block]) -> list[Element]:
    """Return the container with the most body text, plus its siblings with the same markup."""
    scores = defaultdict(float)
    lead_containers = set()
    after_title = False
    for block in blocks:
        container = _find_container(block.element)
        plain_chars = len(block.text) * (1 - block.link_share)
        scores[container] += plain_chars
        if container.parent:
            scores[container.parent] += plain_chars / 2
        if block.element.tag == "h1":
            after_title = True
        elif after_title and (plain_chars >= LEAD_CHARS or block.element.tag == "p"):
            lead_containers.add(container)
            after_title = False
    if not scores:
        return []
    best = max(
        scores,
        key=lambda element: scores[element]
        * LEAD_FACTOR ** (element in lead_containers),
    )
    if not (best.names or best.tag == "section"):
        return [best]
    return [
        e
        for e in scores
        if (e.parent, e.tag, e.names) == (best.parent, best.tag, best.names)
    ]


def _find_container(element: Element) -> Element:
    """Return the nearest enclosing element that is not a text element or a single-block wrapper."""
    for _ in range(MAX_TREE_DISTANCE):
        is_wrapper = (
            element.tag == "div" and element.blocks == 1 and element.role != CONTENT
        )
        if not (
            element.tag in TEXT_TAGS
            or is_wrapper
            and element.parent.tag not in ("html", "body")
        ):
            break
        element = element.parent
    return element


def _build_smoothness_edges(
    blocks: list[Block], weights: BlockWeights
) -> Iterator[tuple[int, int, float]]:
    """Yield edges between consecutive blocks on the page and between consecutive siblings."""
    last_child = {}
    for index, block in enumerate(blocks):
        if index:
            distance = _tree_distance(blocks[index - 1].element, block.element)
            yield index - 1, index, weights.neighbours / 2 ** max(0, distance - 2)
        sibling = last_child.get(block.element.parent, index - 1)
        if sibling < index - 1:
            yield sibling, index, weights.siblings
        last_child[block.element.parent] = index


def _tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right and distance < MAX_TREE_DISTANCE:
        left, right = (
            (left.parent, right) if left.depth > right.depth else (left, right.parent)
        )
        distance += 1
    return distance
