"""DOM node features for content extraction: markup, subtree, sibling and position features."""

import numpy as np

from driftloom.llm.dom import CONTENT, FRAME, INSERT, TALK, Forest, NodeRole

# Weights used to select a page's core element: for boilerplate text, and for elements with a title.
MARKED_WEIGHT = 0.02
TITLED_WEIGHT = 3

Features = dict[str, np.ndarray]


def node_features(forest: Forest) -> np.ndarray:
    """Return a feature matrix with one row per node."""
    context = _TreeContext(forest)
    features = context.markup() | context.density() | context.place()
    return np.stack(list(features.values()), axis=1, dtype=np.float32)


class _TreeContext:
    """Subtree totals and related elements for every node; missing elements default to the root.

    Attributes:
        element: The node itself or, for a text run, its parent element.
        container: The nearest element that groups several blocks.
        article: The nearest ``article`` element.
        main: The nearest element whose tag or attributes indicate main content.
        mark: The nearest element whose tag or attributes indicate boilerplate.
        core: The page's article or container with the most non-link text of its own.
        fork: The lowest common ancestor of the node and the core.
    """

    def __init__(self, forest: Forest) -> None:
        self.forest = forest
        subtree_sum = forest.subtree_sum
        nearest = forest.nearest
        role, root = forest.role, forest.root
        self.number = np.arange(len(role))
        self.chars = subtree_sum(forest.chars)
        self.linked = subtree_sum(forest.link_chars)
        self.size = subtree_sum(np.ones(len(role)))
        self.runs = subtree_sum(role == NodeRole.TEXT)
        self.titles = subtree_sum(role == NodeRole.TITLE)
        self.paragraphs = subtree_sum(role == NodeRole.PARAGRAPH)
        self.share = (self.chars - self.linked) / np.maximum(
            self.chars - self.linked, 1
        )[root]

        self.element = np.where(role == NodeRole.TEXT, forest.parent, self.number)
        # A BOX with one text run acts as a paragraph; a table cell with paragraphs, as a container.
        is_box = (role == NodeRole.BOX) & (self.size > 2)
        is_cell = (role == NodeRole.TABLE) & (self.paragraphs + self.titles > 0)
        self.container = nearest(is_box | is_cell | (role >= NodeRole.MAIN))
        self.article = nearest(role == NodeRole.ARTICLE)
        is_main = np.isin(role, [NodeRole.MAIN, NodeRole.ARTICLE]) | (
            forest.cues == CONTENT
        )
        self.main = nearest(is_main)
        self.mains = subtree_sum(is_main)

        # A BOX or FORM containing the title and most of the text is a wrapper, regardless of hints.
        contains_article = (self.titles > 0) & ((self.share > 0.5) | (self.mains > 0))
        is_wrapper = contains_article | (self.chars == self.chars[root])
        self.is_part = ~is_wrapper | np.isin(role, [NodeRole.HEADER, NodeRole.CLUTTER])
        self.mark = nearest(forest.is_marked & self.is_part)

        weighted_chars = (forest.chars - forest.link_chars) * np.where(
            self.mark == root, 1, MARKED_WEIGHT
        )
        candidate = np.where(self.article == root, self.container, self.article)
        scores = np.bincount(candidate, weighted_chars, len(role)) * np.where(
            self.titles, TITLED_WEIGHT, 1
        )
        self.core = np.lexsort((-scores, root))[root]
        self.holds_core = subtree_sum(self.core == self.number) > 0
        self.fork = nearest(self.holds_core)

    def markup(self) -> Features:
        """Return features of the node's tag and of its ancestors' tags and attribute hints."""
        forest = self.forest
        root = self.forest.root
        mark = self.mark
        main = self.main
        features = {
            f"is {role.name}": forest.role[self.element] == role for role in NodeRole
        }
        features["is TEXT"] = forest.role == NodeRole.TEXT
        masks = {
            f"cue {hint}": forest.cues & hint > 0
            for hint in (CONTENT, FRAME, INSERT, TALK)
        }
        masks |= {
            role.name: forest.role == role
            for role in (NodeRole.HEADER, NodeRole.FORM, NodeRole.CLUTTER)
        }
        for name, mask in masks.items():
            features[f"under {name}"] = forest.nearest(mask & self.is_part) != root
        for name, node in {"article": self.article, "main": main}.items():
            features[f"under {name}"] = node != root
            features[f"unmarked in the core's {name}"] = (
                node > mark
            ) & self.holds_core[node]
        return features | {
            "marks on the page": forest.subtree_sum(mark == self.number)[root],
            "mains on the page": self.mains[root],
            "titles in main": self.titles[main] * (main != root),
            "is marked itself": mark == self.element,
            "share of mark": np.where(mark == root, 2, self.share[mark]),
            "titles in mark": self.titles[mark],
            "mains in mark": self.mains[mark],
            "mark below main": forest.depth[mark] - forest.depth[main],
        }

    def density(self) -> Features:
        """Return text, link and sibling statistics for the node's element and container."""
        forest = self.forest
        parent = self.forest.parent
        container = self.container
        parent_role_key = parent * len(NodeRole) + forest.role
        link_density = self.linked / np.maximum(self.chars, 1)
        stats = {
            "characters": self.chars,
            "link density": link_density,
            "share of the page": self.share,
            "characters per node": self.chars / self.size,
            "runs": self.runs,
            "titles": self.titles,
            "siblings": np.bincount(parent)[parent],
            "like siblings": np.bincount(parent_role_key)[parent_role_key],
        }
        is_heading = np.isin(forest.role[parent], [NodeRole.TITLE, NodeRole.HEADING])
        is_link = (forest.role == NodeRole.TEXT) & (forest.link_chars == forest.chars)
        return {
            **{
                f"element {name}": values[self.element]
                for name, values in stats.items()
            },
            **{
                f"container {name}": values[container] for name, values in stats.items()
            },
            "container paragraphs": self.paragraphs[container],
            "container links": forest.subtree_sum(is_link)[container],
            "container headings": forest.subtree_sum(is_heading)[container],
            "container linked headings": forest.subtree_sum(is_link & is_heading)[
                container
            ],
            "container containers": forest.subtree_sum(container == self.number)[
                container
            ],
            "outer share": self.share[parent[container]],
            "outer titles": self.titles[parent[container]],
            "parent link density": link_density[parent[self.element]],
            "own characters": forest.chars,
            "only links": self.linked == self.chars,
        }

    def place(self) -> Features:
        """Return features of the node's position in the page and relative to the core element."""
        forest = self.forest
        depth = self.forest.depth
        core = self.core
        common_ancestor = self.fork
        return {
            "depth": depth,
            "position": (self.number - forest.root) / self.size[forest.root],
            "side of the core": np.sign(self.number - core),
            "holds the core": self.holds_core,
            "in the core": common_ancestor == core,
            "directly in the core": self.container == core,
            "beside the core": self.container == forest.parent[core],
            "in the core's main": self.main == self.main[core],
            "steps from the fork": depth[self.container] - depth[common_ancestor],
            "steps from the fork to the core": depth[core] - depth[common_ancestor],
            "marked above the fork": self.holds_core[self.mark],
            "marked below the fork": self.mark > common_ancestor,
            "marked within the core": (self.mark > common_ancestor)
            & (common_ancestor == core),
            "runs under the fork": self.runs[common_ancestor],
        }
