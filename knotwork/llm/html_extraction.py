"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A logistic classifier gives each block the log-odds that it is content. The cost of each label
becomes the block's capacity to the source or the sink. Edges between blocks that are consecutive
or close in the DOM tree penalise differing labels, so a short line inside an article is kept and
a long teaser inside a menu is dropped. A maximum flow then finds the minimum-cost labelling of
the whole page. Extraction runs in a single pass without a shuffle.

Tags, names and positions are only used as features, with weights learned from pages whose main
text is known. Crawls rarely include such labels, so `generate_synthetic_pages` provides training
data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.llm.columns import text_or_empty
from knotwork.llm.kernels.html_blocks import parse_page
from knotwork.llm.kernels.min_cut import solve_min_cut
from knotwork.llm.kernels.page_designs import designed_page
from knotwork.llm.kernels.page_layout import FEATURES, LINK_TYPES, Layout
from knotwork.llm.samples import bounded_sample
from knotwork.llm.tasks import limit_arrow_batch_size

# L2 regularisation, so that no single feature dominates. Link weights are penalised more because
# training uses the true labels of neighbouring blocks, which overstates their predictive power.
_WEIGHT_DECAY, _TIE_DECAY = 1e-5, 1e-2
_NEWTON_STEPS = 25

# Capacities are quantised to integer multiples of this unit, so that the max flow is exact.
_CAPACITY_UNIT = 0.05


@dataclass(frozen=True)
class BlockClassifier:
    """A model that labels page blocks as content or boilerplate.

    ``weights`` has one weight for each of `knotwork.llm.kernels.page_layout.FEATURES`.
    ``smoothness`` has the log-odds penalty for differing labels for each of `LINK_TYPES`.
    """

    weights: tuple[float, ...]
    smoothness: tuple[float, ...]

    def label(self, layout: Layout) -> list[bool]:
        """Return whether each block of a page is content under the minimum-cost labelling."""
        terminals = [
            _capacity(sum(map(mul, self.weights, row))) for row in layout.features
        ]
        capacities = [_capacity(cost) for cost in self.smoothness]
        return solve_min_cut(
            terminals,
            ((a, b, capacities[link_type]) for a, b, link_type in layout.ties()),
        )

    def main_text(self, html: str) -> str:
        """Return the content blocks of a page in document order, joined by single spaces."""
        layout, parts, omit_space = Layout(html), [], True
        for block, is_content in zip(layout.blocks, self.label(layout)):
            omit_space &= block.is_glued
            if is_content:
                parts.append(
                    block.text if omit_space or not parts else f" {block.text}"
                )
                omit_space = True
        return "".join(parts)


def generate_synthetic_pages(spark: SparkSession, n_pages: int = 1_000) -> DataFrame:
    """Generate ``(page_id, html, text)`` rows of pages with random layouts and known main text."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            htmls, texts = zip(*map(designed_page, batch["id"].to_pylist()))
            yield pa.record_batch(
                {"page_id": batch["id"], "html": htmls, "text": texts}
            )

    return spark.range(n_pages).mapInArrow(
        generate_batches, "page_id bigint, html string, text string"
    )


def train_block_classifier(
    examples: DataFrame, max_pages: int = 1_000
) -> BlockClassifier:
    """Train on at most ``max_pages`` rows of ``(page_id, html, text)``, sampled by ``page_id``.

    A block is labelled as content if its text occurs in ``text``, the page's ground-truth main
    text. Nulls are treated as empty strings. If there are no blocks, all weights are zero and
    nothing is classified as content.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = zip(batch["html"].to_pylist(), batch["text"].to_pylist())
            rows = [
                row for html, text in pages for row in label_blocks(Layout(html), text)
            ]
            yield pa.record_batch({"example": pa.array(rows, pa.list_(pa.float64()))})

    limit_arrow_batch_size(examples.sparkSession)
    text_cols = [text_or_empty(name).alias(name) for name in ("html", "text")]
    sample = bounded_sample(
        examples.select("page_id", *text_cols), max_pages, "page_id"
    )
    blocks = sample.mapInArrow(featurize, "example array<double>")
    example_counts = sorted(blocks.groupBy("example").count().collect())
    rows = np.array([example for example, _ in example_counts]).reshape(
        -1, len(FEATURES) + len(LINK_TYPES) + 1
    )
    return fit_block_classifier(rows, np.array([count for _, count in example_counts]))


def label_blocks(layout: Layout, main_text: str) -> list[tuple[float, ...]]:
    """Return each block's features, neighbour votes per link type, and label (1 for content)."""
    ground_truth = f" {' '.join(main_text.split())} "
    labels = [float(f" {block.text} " in ground_truth) for block in layout.blocks]
    votes = [[0.0] * len(LINK_TYPES) for _ in labels]
    for a, b, link_type in layout.ties():
        votes[a][link_type] += 2 * labels[b] - 1
        votes[b][link_type] += 2 * labels[a] - 1
    return [
        (*features, *vote, label)
        for features, vote, label in zip(layout.features, votes, labels)
    ]


def fit_block_classifier(rows: np.ndarray, counts: np.ndarray) -> BlockClassifier:
    """Fit a logistic regression to `label_blocks` rows, weighted by ``counts``.

    Uses damped Newton steps starting from zero. The weights of the neighbour votes become the
    link penalties, which amounts to maximising the pseudo-likelihood (Besag 1975).
    """
    features = rows[:, :-1]
    labels = rows[:, -1]
    sample_weights = counts / counts.sum()
    weights = np.zeros(features.shape[1])
    decay = np.repeat([_WEIGHT_DECAY, _TIE_DECAY], [len(FEATURES), len(LINK_TYPES)])
    for _ in range(_NEWTON_STEPS):
        predicted = 0.5 + 0.5 * np.tanh(0.5 * features @ weights)
        gradient = (
            features.T @ (sample_weights * (predicted - labels)) + decay * weights
        )
        hessian = features.T * (sample_weights * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + np.diag(decay), gradient)
        weights -= step / max(1.0, np.abs(features @ step).max(initial=0) / 8)
    feature_weights, link_weights = np.split(weights, [len(FEATURES)])
    return BlockClassifier(
        tuple(feature_weights.tolist()), tuple(link_weights.clip(min=0).tolist())
    )


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier, output_col: str = "text"
) -> DataFrame:
    """Add the main text of the full ``html`` as a column, replacing any of the same name.

    Character references are decoded and whitespace is collapsed to single spaces. The result is
    an empty string for pages that are null, empty or have no content. A block whose two labels
    have equal cost is treated as boilerplate. Rows are processed independently, including
    duplicates, and all other columns are preserved.
    """

    @F.arrow_udf("string")
    def main_text(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [classifier.main_text(html.as_py()) for html in htmls], pa.string()
        )

    limit_arrow_batch_size(pages.sparkSession)
    return pages.withColumn(output_col, main_text(text_or_empty("html")))


def extract_visible_text(pages: DataFrame, output_col: str = "text") -> DataFrame:
    """Like `extract_main_text`, but keep all blocks, including boilerplate, one per line."""

    @F.arrow_udf("string")
    def visible_text(htmls: pa.Array) -> pa.Array:
        parsed = (parse_page(html.as_py()).blocks for html in htmls)
        return pa.array(
            ["\n".join(block.text for block in blocks) for blocks in parsed],
            pa.string(),
        )

    limit_arrow_batch_size(pages.sparkSession)
    return pages.withColumn(output_col, visible_text(text_or_empty("html")))


def _capacity(log_odds: float) -> int:
    return round(log_odds / _CAPACITY_UNIT)
