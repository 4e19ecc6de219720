"""Linear SVM training by accelerated, distributed dual coordinate ascent (following Ma et al., 2017).

A label's loss is the mean hinge loss over the examples plus ``penalty`` times the sum of its squared weights,
including the bias. Each example has one dual variable per label, updated only by the example's block, and the weights
are the sum of all blocks' contributions. The dual objective is a lower bound on the optimal loss, so the duality gap
gives a stopping criterion with a guaranteed bound on suboptimality.
"""

import logging
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentrec.batches import lengths_to_offsets, matrix_to_list_array, sum_per_list
from contentrec.models.blocks import Block, TermBlocks
from contentrec.models.descent import passes_over
from contentrec.models.linear import BIAS
from contentrec.session import prompt_shuffle_cleanup
from contentrec.sources.scratch import Workspace, materialize

PENALTY = 0.005
TOLERANCE = 0.045

_MAX_ITERATIONS = 300
_LOSS_EPSILON = 0.0015
_EXAMPLES_PER_STEP = 32
# Multiples of a power of two sum exactly in any order, so identical texts get identical margins.
_WEIGHT_STEP = 2.0**-40

_log = logging.getLogger(__name__)


def _dual_ascent_step(
    block: Block, sums: np.ndarray, labels: Sequence[str], scale: float, number: int
) -> np.ndarray:
    """Update the block's dual variables and return its contribution to the weights: ``scale`` times their signed sum."""
    state = block.memory
    rng = np.random.default_rng([number, block.number])
    if not number:
        has_label = np.array(
            [
                [label in doc_labels for label in labels]
                for doc_labels in block.documents["labels"].to_pylist()
            ]
        )
        state |= {
            "signs": 2.0 * has_label - 1,
            "duals": np.zeros((2, *has_label.shape)),
            "holders": sums[:, :1].copy(),
        }
        sums = state["weights"] = np.zeros((len(sums), len(labels)))
    signs, (prev_duals, curr_duals), blocks_per_term = (
        state["signs"],
        state["duals"],
        state["holders"],
    )
    hinge = (1 - signs * block.sums(sums)).clip(0)
    state["report"] = np.hstack(
        [
            metric.sum(axis=0)
            for metric in (hinge, curr_duals, sums**2 / blocks_per_term)
        ]
    )

    momentum = max(number - 1, 0) / (number + 2)
    weights = sums + momentum * (sums - state["weights"])
    duals = curr_duals + momentum * (curr_duals - prev_duals)
    # Every block containing a term may update its weight by as much, so scale local updates by the term's block count.
    update_scale = scale * blocks_per_term[block.words]
    offsets = lengths_to_offsets(block.lengths)
    curvature = sum_per_list(update_scale[:, 0], block.lengths)
    for _ in range(passes_over(len(duals) / _EXAMPLES_PER_STEP, 1)):
        for example in rng.permutation(len(duals)):
            term_slice = slice(offsets[example], offsets[example + 1])
            slack = 1 - signs[example] * weights[block.words[term_slice]].sum(axis=0)
            delta = (
                np.minimum(
                    np.maximum(duals[example] + slack / curvature[example], 0), 1
                )
                - duals[example]
            )
            duals[example] += delta
            weights[block.words[term_slice]] += update_scale[term_slice] * (
                delta * signs[example]
            )
    state |= {"weights": sums, "duals": (curr_duals, duals)}
    contributions = (
        np.repeat(dual_coefs, block.lengths) for dual_coefs in (scale * duals * signs).T
    )
    return np.column_stack(
        [
            np.bincount(block.words, contribution, len(block.keys))
            for contribution in contributions
        ]
    )


def _run_until_converged(
    blocks: TermBlocks, labels: Sequence[str], penalty: float, tolerance: float
) -> None:
    ascent_step = partial(
        _dual_ascent_step, labels=labels, scale=0.5 / penalty / blocks.documents
    )
    for iteration in range(_MAX_ITERATIONS):
        blocks.advance(partial(ascent_step, number=iteration), len(labels))
        hinge, duals, squared_norms = blocks.reports().reshape(3, -1)
        loss = hinge / blocks.documents + penalty * squared_norms
        lower_bound = duals / blocks.documents - penalty * squared_norms
        if (loss <= (1 + tolerance) * lower_bound + _LOSS_EPSILON).all():
            _log.info(
                "after %d rounds the losses are %s, and cannot fall below %s",
                iteration,
                loss,
                lower_bound,
            )
            return
    raise RuntimeError(
        f"after {_MAX_ITERATIONS} rounds the losses {loss} are still too far above their bounds {lower_bound}"
    )


def _weights(block: Block, _: np.ndarray) -> pa.Table:
    """Return the weights from the start of the last iteration, which its reported loss was computed on."""
    return pa.table(
        {"term": block.terms, "weights": matrix_to_list_array(block.memory["weights"])}
    ).filter(block.is_first)


def fit_margins(
    examples: DataFrame,
    labels: Sequence[str],
    penalty: float = PENALTY,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Fit one classifier per label on ``doc_id``, ``terms`` and ``labels``, returning ``(class_label, term, weight)``.

    Each loss is at most ``1 + tolerance`` times the optimum, plus 0.0015. Zero-weight terms are dropped,
    but every label has a bias unless there are no examples.
    """
    words = F.array_append(F.array_distinct("terms"), BIAS).alias("words")
    with Workspace(examples.sparkSession) as workspace, prompt_shuffle_cleanup(
        examples.sparkSession
    ):
        blocks = TermBlocks(
            workspace.table(examples.select("doc_id", words, "labels")), workspace
        )
        if blocks.documents:
            _run_until_converged(blocks, labels, penalty, tolerance)
        by_term = blocks.once_per_term(
            blocks.results(_weights, "term string, weights array<double>")
        )
        exploded = by_term.select(
            "term", F.explode(F.map_from_arrays(F.lit(list(labels)), "weights"))
        )
        weights = exploded.select(
            "key", "term", F.rint(F.col("value") / _WEIGHT_STEP) * _WEIGHT_STEP
        )
        return materialize(
            weights.toDF("class_label", "term", "weight").filter(
                f"weight <> 0 OR term = '{BIAS}'"
            )
        )
