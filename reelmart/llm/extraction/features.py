"""Array representation of a batch of DOM trees, and per-node feature extraction."""

from collections.abc import Sequence

import numpy as np

from reelmart.llm.core.arrays import sizes_to_offsets, list_parent_indices, sum_per_list
from reelmart.llm.extraction.dom import CUE_BITS, parse_page

_BOILERPLATE_CUES = (
    "navigation",
    "footer",
    "aside",
    "form",
    "named_boilerplate",
    "named_comments",
)
# Text weight is shifted down by this many bits per enclosing boilerplate element, up to two.
_DISCOUNT_BITS = 6
_THREAD_DISCOUNT_BITS = 3

Cues = dict[str, np.ndarray]


class Forest:
    """The DOM nodes of a batch of pages, flattened into arrays with a shared index.

    A root's ``parent`` is -1, and its ``container`` is the root itself.
    """

    def __init__(self, pages: Sequence[str]):
        trees = [parse_page(html) for html in pages]
        nodes = [node for tree in trees for node in tree]
        sizes = [len(tree) for tree in trees]
        self.page = list_parent_indices(sizes)
        offsets = sizes_to_offsets(sizes)
        self.number, self.root = np.arange(len(nodes)), offsets[self.page + 1] - 1
        self.texts = [node.text for node in nodes]
        fields = [
            (
                n.parent,
                n.first,
                n.height,
                n.cues,
                len(n.text),
                n.link_chars,
                hash(n.shape),
            )
            for n in nodes
        ]
        (
            parent,
            first,
            self.height,
            self.cues,
            self.chars,
            self.link_chars,
            self.shape,
        ) = (
            np.array(fields, np.int64).reshape(-1, 7).T
        )
        self.parent = np.where(parent < 0, -1, parent + offsets[self.page])
        self.container = np.where(parent < 0, self.number, self.parent)
        self.first = first + offsets[self.page]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum integer values over each node and its descendants."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[1:] - prefix_sums[self.first]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum integer values over each node and its ancestors."""
        start_sums = sum_per_list(self.first, values.astype(np.int64), len(values))
        return np.cumsum(start_sums) - sizes_to_offsets(values)[:-1]

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the top-scoring node of its page, taking the first on ties."""
        return np.lexsort((-self.number, scores, self.page))[self.root]

    def holds(self, nodes: np.ndarray) -> np.ndarray:
        """Return whether each node's subtree contains the corresponding entry of ``nodes``."""
        return (self.first <= nodes) & (nodes <= self.number)


def compute_node_features(forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix (one row per node) and each node's own share of its page's text.

    Besides cues and densities, the features encode a node's position relative to the page's
    headline and its main container, the element that most directly contains the most prose.
    """
    cues = {name: forest.cues & bit != 0 for name, bit in CUE_BITS.items()}
    is_leaf = forest.height == 0
    parent = forest.container
    own_prose = forest.chars - forest.link_chars
    chars, prose, block_counts = map(forest.below, (forest.chars, own_prose, is_leaf))
    prose_share = prose / np.maximum(prose[forest.root], 1)

    # A form or "with-sidebar" container that wraps the whole article is layout, not boilerplate.
    has_top_heading = forest.below(cues["headline"]) > 0
    is_marked = cues["article"] | cues["main"] | cues["named_content"]
    is_wrapper_form = cues["form"] & (
        has_top_heading | (forest.below(is_marked) > 0) | (prose > 1000)
    )
    is_layout = (prose_share > 0.6) & (
        is_wrapper_form | has_top_heading & (prose > 300)
    )
    for name in (*_BOILERPLATE_CUES, "header"):
        cues[name] &= ~is_layout
    in_marked = forest.above(is_marked) > 0
    is_boilerplate = np.any([cues[name] for name in _BOILERPLATE_CUES], axis=0) | (
        cues["header"] & ~in_marked
    )
    boilerplate_depth = np.minimum(forest.above(is_boilerplate), 2)
    weight = own_prose << _DISCOUNT_BITS * (2 - boilerplate_depth)
    clean_prose = forest.below(own_prose * (boilerplate_depth == 0))

    is_thread = _is_discussion_thread(forest, cues, block_counts) & ~has_top_heading
    in_thread = forest.above(is_thread) > 0
    headline = _find_headline(forest, cues, own_prose * (boilerplate_depth == 0))
    has_headline = headline >= 0
    main_node = _find_main_container(
        forest, weight >> _THREAD_DISCOUNT_BITS * in_thread, cues, in_marked, headline
    )
    contains_main = forest.holds(main_node)
    contains_headline = forest.holds(headline) & has_headline
    in_main = (forest.first[main_node] <= forest.number) & (forest.number < main_node)
    is_common_ancestor = contains_main & contains_headline
    in_story = (
        forest.above(is_common_ancestor & (forest.below(is_common_ancestor) == 1)) > 0
    )
    in_article = forest.above(cues["article"] & contains_main) > 0
    is_similar_sibling = (parent == parent[main_node]) & (
        forest.shape == forest.shape[main_node]
    )
    is_beside_main = ~contains_main & ~in_main & contains_main[parent]

    link_density = 1 - prose / chars
    is_non_content = is_boilerplate | cues["named_meta"] | cues["control"]
    is_plain = ~is_non_content & (link_density < 0.5)
    is_prose_tag = cues["paragraph"] | cues["heading"] | cues["quote"]
    features = [
        *cues.values(),
        *(
            np.ones_like(is_leaf),
            is_leaf,
            forest.parent < 0,
            is_boilerplate,
            boilerplate_depth > 0,
            in_marked,
        ),
        *(
            link_density,
            link_density > 0.5,
            prose_share,
            clean_prose > 0,
            np.log1p(clean_prose) / 8,
        ),
        np.log1p(prose / block_counts) / 6,
        *(
            forest.below(cues[name]) / block_counts
            for name in ("sentence", "notice", "attribution")
        ),
        *(
            contains_main,
            contains_headline,
            in_main,
            in_story,
            in_article,
            is_beside_main,
            is_plain,
        ),
        *(is_thread, in_thread, is_thread & ~contains_main),
        contains_headline & cues["headline"][headline],
        contains_main & (clean_prose > 0),
        contains_main & (clean_prose[main_node] > 0) & (link_density[main_node] < 0.5),
        contains_main & in_marked[main_node] & (boilerplate_depth[main_node] == 0),
        is_plain & contains_headline[parent] & (forest.first == headline + 1),
        contains_main & ~has_headline & ~in_marked & (clean_prose < 200),
        is_beside_main & (forest.number > main_node),
        is_beside_main & has_headline & (forest.number < headline),
        is_plain & in_main,
        is_plain & in_story,
        is_plain & in_article,
        is_plain & is_similar_sibling & (in_story | in_marked),
        is_plain & is_similar_sibling & cues["has_class"] & ~contains_main,
        is_prose_tag
        & ~is_non_content
        & ~cues["box"]
        & (in_main | in_story | in_article),
        ~contains_main
        & ~is_leaf
        & (forest.below(cues["attribution"]) * 5 >= block_counts),
    ]
    return np.column_stack(features), forest.chars / chars[forest.root]


def _is_discussion_thread(
    forest: Forest, cues: Cues, block_counts: np.ndarray
) -> np.ndarray:
    """Flag nodes that look like threads: entries in separate containers or under author names."""
    is_entry = (
        (block_counts == 2)
        & (forest.chars[forest.first] < 60)
        & ~cues["heading"][forest.first]
    )
    is_link = (forest.height == 0) & (forest.chars == forest.link_chars)
    is_entry |= cues["article"] | cues["attribution"] | is_link
    entry_counts = sum_per_list(
        forest.container, (is_entry & ~cues["table"]).astype(int), len(block_counts)
    )
    return (entry_counts >= 2) & (
        entry_counts >= 0.4 * np.bincount(forest.container, minlength=len(block_counts))
    )


def _find_headline(forest: Forest, cues: Cues, prose: np.ndarray) -> np.ndarray:
    """For each node, return the index of its page's headline.

    Prefers a long top-level heading, especially one repeated in the title. Falls back to the first
    ``h2``, then to -1.
    """
    priority = 2 * cues["headline"] + 3 * (
        cues["in_title"] & (cues["headline"] | cues["heading"])
    )
    scores = 2 * priority * prose + (cues["title_like"] & (prose > 0))
    best = forest.best_of_page(scores)
    return np.where(scores[best] > 0, best, -1)


def _find_main_container(
    forest: Forest,
    weight: np.ndarray,
    cues: Cues,
    in_marked: np.ndarray,
    headline: np.ndarray,
) -> np.ndarray:
    """For each node, return the index of its page's main content container.

    Each block adds its weight to its container and half as much to that container's parent.
    Containers score higher if they are marked as content or closely follow the headline.
    """
    parent = forest.container
    container = np.where(
        cues["box"] | cues["article"] | cues["main"], forest.number, parent
    )
    scores = sum_per_list(container, 2 * weight, len(container)) + sum_per_list(
        parent[container], weight, len(container)
    )
    text_offsets = sizes_to_offsets(weight >> 2 * _DISCOUNT_BITS)
    follows_headline = (0 <= headline) & (headline <= forest.number)
    distance = text_offsets[forest.first] - text_offsets[headline + 1]
    proximity = follows_headline * (1 + (distance < 250) + 5 * (distance < 50))
    return forest.best_of_page(scores * (1 + in_marked) * (1 + proximity))
