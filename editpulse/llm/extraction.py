"""Main text extraction from web pages using a graphical model over the DOM tree.

Each node is classified as an article wrapper, content or boilerplate. Parent-child potentials
propagate states down and evidence up, so a two-word paragraph in an article is kept while a long
one in the comments is dropped. A text node is kept if its marginal for content exceeds 0.5.

The model is trained on a bounded sample of labelled pages. Missing labels are derived from
``<article>`` or ``<main>`` markup where available. Each example is augmented with a copy that has
its markup hints removed, so the model also learns to classify from the tree structure alone.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.llm.dom import TEXT_NODE, Node, parse_page
from editpulse.llm.tasks import make_batch_udf, sanitize_text
from editpulse.llm.tree_model import Forest, TreeModel

WRAPPER, CONTENT, BOILERPLATE = range(3)

# Initial weights for training: the log potentials for wrapper, content and boilerplate.
PRIOR_WEIGHTS = {
    "any": (-4, 0, 0),
    "is_text": (-8, 0, 0),
    "text_length": (0, 0.2, 0),
    "link_density": (0, -1.5, 0),
    "in_link_list": (0, -4, 0),
    "in_furniture": (0, -6, 6),
    "in_headline": (0, 6, 0),
    "above_core": (8, 0, 0),
    "in_marked_core": (0, 3, 0),
    "beside_marked_core": (0, -3, 0),
    "in_dense_core": (0, 2, 0),
    "beside_dense_core": (0, -1, 0),
}
PRIOR_TRANSITIONS = ((0, -2, 0), (-10, 0, -3), (-10, -10, 0))
PRIOR_MODEL = TreeModel(
    np.array([*PRIOR_WEIGHTS.values()], float), np.array(PRIOR_TRANSITIONS, float)
)

_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_MIN_LIST_LINKS = 3
_DOMINANT_SHARE = 0.8


class PageLayout:
    """Per-node layout features of a page's DOM tree.

    The core is the likely article root: the landmark with the most prose or, as a fallback, the
    container with the most depth-weighted prose. Prose is text outside links and boilerplate.
    """

    def __init__(self, nodes: Sequence[Node]) -> None:
        self.nodes = nodes
        self._parents = [node.parent for node in nodes]
        self._chars = self.totals([len(node.text) for node in nodes])
        self._link_chars = self.totals([node.link_chars for node in nodes])
        self.in_furniture = self._furniture()
        prose_chars = [
            len(node.text) - node.link_chars for node in nodes
        ] * ~self.in_furniture
        self._prose = self.totals(prose_chars.tolist())
        self.marked_core = self._marked_core()
        self.core = self.marked_core or self._dense_core(prose_chars.tolist())

    def forest(self) -> Forest:
        """Build a single-tree forest with the features listed in ``PRIOR_WEIGHTS``."""
        is_text = np.array([node.tag == TEXT_NODE for node in self.nodes])
        link_density = self._link_chars / np.maximum(self._chars, 1)
        is_list = self.totals(is_text.tolist()) >= _MIN_LIST_LINKS
        is_link_list = is_list & (link_density > _DOMINANT_SHARE)
        in_core = self.below([self.core])
        headlines = self._headline(in_core)
        is_ancestor = np.zeros(len(self.nodes), bool)
        for index in (self.core, *headlines):
            is_ancestor[list(self.ancestors(index))] = True
        outside_core = ~in_core & ~is_ancestor
        has_marked_core = bool(self.marked_core)
        features = {
            "any": np.ones(len(self.nodes)),
            "is_text": is_text,
            "text_length": is_text
            * np.minimum(np.log1p(self._chars) / math.log(500), 1),
            "link_density": link_density * ~is_ancestor,
            "in_link_list": self.below(np.flatnonzero(is_link_list & ~is_ancestor)),
            "in_furniture": self.in_furniture,
            "in_headline": self.below(headlines),
            "above_core": is_ancestor,
            "in_marked_core": in_core * has_marked_core,
            "beside_marked_core": outside_core * has_marked_core,
            "in_dense_core": in_core * (not has_marked_core),
            "beside_dense_core": outside_core * (not has_marked_core),
        }
        return Forest(
            np.array(self._parents),
            np.array([node.depth for node in self.nodes]),
            np.array([features[name] for name in PRIOR_WEIGHTS], float).T,
        )

    def totals(self, values: list[float], decay: float = 1) -> np.ndarray:
        """Sum ``values`` over each node's subtree, scaling by ``decay`` per level."""
        totals, parents = list(values), self._parents
        for index in range(len(totals) - 1, 0, -1):
            totals[parents[index]] += totals[index] * decay
        return np.array(totals)

    def below(self, indices: Sequence[int]) -> np.ndarray:
        """Return a boolean mask of the nodes at ``indices`` and their descendants."""
        if not len(indices):
            return np.zeros(len(self.nodes), bool)
        mask = [False] * len(self.nodes)
        for index in indices:
            mask[index] = True
        for index, parent in enumerate(self._parents):
            mask[index] |= mask[parent]
        return np.array(mask)

    def ancestors(self, index: int) -> Iterator[int]:
        while index:
            index = self._parents[index]
            yield index

    def _furniture(self) -> np.ndarray:
        """Return a boolean mask of the nodes in boilerplate subtrees.

        Wrappers of the headline and most text are exempt, even with a class like ``has-sidebar``.
        """
        title_counts = self.totals([node.tag in ("h1", "main") for node in self.nodes])
        non_link_chars = self._chars - self._link_chars
        is_wrapper = (title_counts > 0) & (2 * non_link_chars > non_link_chars[0])
        return self.below(
            np.flatnonzero([node.is_furniture for node in self.nodes] & ~is_wrapper)
        )

    def _marked_core(self) -> int | None:
        """Return the innermost landmark containing over half of the largest landmark's prose."""
        landmark_prose = self._prose * [node.is_landmark for node in self.nodes]
        if not landmark_prose.any():
            return None
        is_candidate = self.below([landmark_prose.argmax()]) & (
            2 * landmark_prose > landmark_prose.max()
        )
        return int(np.flatnonzero(is_candidate)[-1])

    def _dense_core(self, prose_chars: list[int]) -> int:
        direct_prose = [0] * len(self.nodes)
        containers = list(range(len(self.nodes)))
        for index, node in enumerate(self.nodes):
            is_paragraph = (
                node.tag == TEXT_NODE and prose_chars[index] == self._prose[node.parent]
            )
            if node.tag not in _CONTAINER_TAGS:
                containers[index] = containers[node.parent]
            # Treat a container with a single text node as a paragraph of its enclosing container.
            owner_index = self._parents[node.parent] if is_paragraph else index
            direct_prose[containers[owner_index]] += prose_chars[index]
        scores = self.totals(direct_prose, decay=0.5)
        for index, node in enumerate(self.nodes):
            if (
                node.tag == "h1"
                and direct_prose[containers[index]] > self._prose[index] > 0
            ):
                scores[containers[index]] += 3 * direct_prose[containers[index]]
        return int(scores.argmax())

    def _headline(self, in_core: np.ndarray) -> list[int]:
        """Find the last ``h1`` before the core, unless the core already contains one."""
        h1_indices = np.flatnonzero(
            [node.tag == "h1" for node in self.nodes] & (self._prose > 0)
        )
        return (
            []
            if in_core[h1_indices].any()
            else h1_indices[h1_indices < self.core][-1:].tolist()
        )


def fit_extractor(
    pages: DataFrame,
    html: str = "html",
    label: str | None = None,
    sample_pages: int = 200,
    max_page_bytes: int = 1 << 18,
) -> TreeModel:
    """Train on at most ``sample_pages`` distinct pages of at most ``max_page_bytes`` each.

    The ``label`` column holds a page's main text, one block per line. If it is null or not given,
    labels are derived from the page's markup where possible. Returns the prior model if no page
    can be labelled.
    """
    n_pages = max(pages.count(), 1)
    sample = (
        pages.select(
            sanitize_text(html), F.col(label) if label else F.lit(None).cast("string")
        )
        .toDF("html", "label")
        .filter(f"pmod(xxhash64(html), {n_pages}) < {2 * sample_pages}")
        .filter(
            f"greatest(octet_length(html), octet_length(label)) <= {max_page_bytes}"
        )
        .distinct()
        .orderBy(F.xxhash64("html", "label"))
        .take(sample_pages)
    )
    examples = [
        example
        for page in sample
        for example in _build_training_examples(page.html, page.label)
    ]
    if not examples:
        return PRIOR_MODEL
    forests, states = zip(*examples)
    return PRIOR_MODEL.trained(Forest.joined(forests), np.concatenate(states))


def with_main_text(pages: DataFrame, model: TreeModel, html: str = "html") -> DataFrame:
    """Add a ``text`` column with all of each page's content blocks, in order, one per line.

    Character references are decoded and whitespace within a block is collapsed to a single space.
    The text is empty for pages that are null, empty or have no content. All rows are preserved,
    including duplicates, and no shuffle is required.
    """
    extract_udf = make_batch_udf(
        pages.sparkSession, partial(main_texts, model), "string"
    )
    return pages.withColumn("text", extract_udf(sanitize_text(html)))


def main_texts(model: TreeModel, pages: Sequence[str]) -> list[str]:
    """Extract each page's main text, running message passing on the batch as a single forest."""
    trees = [parse_page(page) for page in pages]
    marginals, _ = model.marginals(
        Forest.joined([PageLayout(nodes).forest() for nodes in trees])
    )
    is_content = iter((marginals[:, CONTENT] > 0.5).tolist())
    return [
        "\n".join(
            node.text for node, keep in zip(nodes, is_content) if keep and node.text
        )
        for nodes in trees
    ]


def _build_training_examples(
    html: str, main_text: str | None
) -> Iterator[tuple[Forest, np.ndarray]]:
    """Yield a page's features and target node states, both with and without markup hints."""
    layout = PageLayout(parse_page(html))
    if main_text is not None:
        blocks = set(main_text.split("\n")) - {""}
        is_content = [node.text in blocks for node in layout.nodes]
    elif layout.marked_core:
        in_article = layout.below([layout.marked_core]) & ~layout.in_furniture
        is_content = (
            in_article & [node.tag == TEXT_NODE for node in layout.nodes]
        ).tolist()
    else:
        return
    content_counts = layout.totals(is_content)
    states = np.where(content_counts > 0, CONTENT, BOILERPLATE)
    if content_counts[0]:
        states[
            list(
                layout.ancestors(
                    np.flatnonzero(content_counts == content_counts[0])[-1]
                )
            )
        ] = WRAPPER
    yield layout.forest(), states
    unmarked_nodes = [
        replace(node, is_landmark=False, is_furniture=False) for node in layout.nodes
    ]
    yield PageLayout(unmarked_nodes).forest(), states
