"""Main text extraction from web pages, using boosted trees to classify DOM nodes.

The model predicts whether each node contains any article text. Independent predictions can be
inconsistent: a well-formed paragraph looks like main text even inside a comment thread that is
classified as boilerplate. Decoding therefore finds the most likely selection in which every
selected node has a selected parent, and every selected element has a selected child.
"""

from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftloom.llm.boosting import BoostedTrees
from driftloom.llm.dom import Forest, Page, NodeRole
from driftloom.llm.dom_features import node_features
from driftloom.llm.layouts import generate_example_pages
from driftloom.llm.texts import Columns, bounded_sample, map_blocks, text_or_empty

NODES_PER_BATCH = 8192
TRAINING_NODES_PER_PAGE = 300

Examples = tuple[np.ndarray, np.ndarray]


def train_extractor(
    pages: DataFrame,
    truth: str | None = None,
    sample_pages: int = 200,
    layouts: int = 1000,
) -> BoostedTrees:
    """Fit the node classifier on at most ``sample_pages`` pages and ``layouts`` synthetic examples.

    ``truth`` optionally names a column with each page's ground-truth main text, one block per line.
    Without it, labels are derived from the markup of sampled pages with exactly one ``article``
    element. Those pages are used both as is and with semantic tags and class names stripped, so
    the model also learns the corpus's layouts from structure alone. Each sampled page contributes
    at most ``TRAINING_NODES_PER_PAGE`` nodes.
    """

    def label_batch(batch: pa.RecordBatch) -> Columns:
        result = {"features": [], "labels": []}
        for row in batch.to_pylist():
            page = Page(row["html"])
            features, labels = (
                _label_from_ground_truth(page, row["truth"])
                if truth
                else _label_from_markup(page)
            )
            sample_indices = np.random.default_rng(0).permutation(len(labels))[
                :TRAINING_NODES_PER_PAGE
            ]
            result["features"].append(features[sample_indices].tobytes())
            result["labels"].append(labels[sample_indices].tobytes())
        return result

    columns = [
        text_or_empty("html"),
        *([text_or_empty(truth).alias("truth")] if truth else []),
    ]
    sample_df = bounded_sample(pages.select("page_id", *columns), sample_pages)
    labelled_df = map_blocks(
        sample_df, label_batch, "features binary, labels binary", column="html"
    )
    examples = [
        _label_from_ground_truth(Page(html), text)
        for html, text in generate_example_pages(max(layouts, 1))
    ]
    n_features = examples[0][0].shape[1]
    examples += [
        (
            np.frombuffer(features, np.float32).reshape(-1, n_features),
            np.frombuffer(labels, bool),
        )
        for features, labels in sorted(labelled_df.collect())
    ]
    return BoostedTrees.fit(*map(np.concatenate, zip(*examples, strict=True)))


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its ``n_chars`` for every row.

    The text has one line per block, in page order, with character references decoded and
    whitespace collapsed. Null, empty or contentless HTML yields an empty string. Malformed markup
    is parsed on a best-effort basis, with no limit on page size or depth. No shuffle is required.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = list(iter_main_texts(batch["html"].to_pylist(), model))
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    key_cols = F.col("page_id").cast("long"), F.col("url").cast("string")
    html_df = pages.select(*key_cols, text_or_empty("html"))
    texts_df = map_blocks(
        html_df, extract_batch, "page_id long, url string, text string", column="html"
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def iter_main_texts(htmls: Iterable[str], model: BoostedTrees) -> Iterator[str]:
    """Yield the main text of each page, classifying nodes in multi-page batches."""
    for batch in _batch_pages(map(Page, htmls)):
        forest = Forest.of(batch)
        is_selected = decode(forest, model.logits(node_features(forest))).tolist()
        for page, root in zip(
            batch, np.flatnonzero(forest.depth == 0).tolist(), strict=True
        ):
            yield "\n".join(
                text for node, text in page.texts.items() if is_selected[root + node]
            )


def decode(forest: Forest, logits: np.ndarray) -> np.ndarray:
    """Return a mask of the consistent node selection with the highest total log-odds.

    A bottom-up pass computes the maximum gain from selecting each node: its own log-odds plus the
    positive gains of its children, or the gain of its best child if none is positive. A top-down
    pass then recovers the selection.
    """
    gain, parent = logits.astype(float), forest.parent
    child_gain_sum = np.zeros(len(gain))
    max_child_gain = np.where(forest.role == NodeRole.TEXT, 0, -np.inf)
    for level in reversed(forest.levels):
        gain[level] += child_gain_sum[level] + np.minimum(max_child_gain[level], 0)
        np.add.at(child_gain_sum, parent[level], np.maximum(gain[level], 0))
        np.maximum.at(max_child_gain, parent[level], gain[level])

    is_selected = (forest.depth == 0) & (
        gain + child_gain_sum + np.minimum(max_child_gain, 0) > 0
    )
    for level in forest.levels:
        is_candidate = (gain[level] > 0) | (
            gain[level] == max_child_gain[parent[level]]
        )
        is_selected[level] = is_selected[parent[level]] & is_candidate
    return is_selected


def _batch_pages(pages: Iterable[Page]) -> Iterator[list[Page]]:
    batch, n_nodes = [], 0
    for page in pages:
        batch.append(page)
        n_nodes += len(page.nodes)
        if n_nodes >= NODES_PER_BATCH:
            yield batch
            batch, n_nodes = [], 0
    if batch:
        yield batch


def _label_from_ground_truth(page: Page, main_text: str) -> Examples:
    forest = Forest.of([page])
    blocks = set(main_text.split("\n"))
    is_main = np.array(
        [page.texts.get(node) in blocks for node in range(len(page.nodes))]
    )
    return node_features(forest), forest.subtree_sum(is_main) > 0


def _label_from_markup(page: Page) -> Examples:
    """Label the text of the page's only article as main text, excluding marked boilerplate."""
    forest = Forest.of([page])
    is_article = forest.role == NodeRole.ARTICLE
    is_headline = forest.subtree_sum(forest.role == NodeRole.TITLE) > 0
    nearest_boilerplate = forest.nearest(forest.is_marked & ~is_headline & ~is_article)
    labels = (
        forest.subtree_sum(
            (forest.nearest(is_article) > nearest_boilerplate) & (forest.chars > 0)
        )
        > 0
    )

    generic_roles = np.where(forest.role >= NodeRole.MAIN, NodeRole.BOX, forest.role)
    stripped_forest = replace(
        forest, role=generic_roles, cues=np.zeros_like(forest.cues)
    )
    features = np.concatenate([node_features(forest), node_features(stripped_forest)])
    # Once stripped, boilerplate inside the article is indistinguishable from a paragraph.
    has_inline_boilerplate = (
        (forest.nearest(is_article) > 0) & (forest.chars > 0) & ~labels
    ).any()
    n_examples = len(labels) * (
        0 if is_article.sum() != 1 else 1 if has_inline_boilerplate else 2
    )
    return features[:n_examples], np.tile(labels, 2)[:n_examples]
