"""A conditional random field on page trees, with exact inference by sum-product message passing.

Each node's state is *frame* (a wrapper around content), *content* or *chrome* (boilerplate). A pairwise potential
links it to its parent's state, and the node's features give a unary score for content. The upward pass scores a
container using all its descendants; the downward pass lets a short line inherit its article's classification.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from hazelot.llm.batches import sizes_to_offsets
from hazelot.llm.page_tree import EVIDENCE, KINDS, PageTree

FRAME, CONTENT, CHROME = range(3)

_LOG_ZERO = -40.0

# Initial log-odds of (frame, content, chrome) per node kind, given a frame parent and given a content parent.
_INITIAL_TIES = {
    "element": ((-2, -8, 0), (_LOG_ZERO, 0, -8)),
    "content_hint": ((-1, -5, 0), (_LOG_ZERO, 0, -10)),
    "chrome_hint": ((-20, -20, 0), (_LOG_ZERO, -10, 0)),
    "link_list": ((-12, -14, 0), (_LOG_ZERO, -3, 0)),
    "text": ((_LOG_ZERO, -8, 0), (_LOG_ZERO, 0, -10)),
    "notice": ((_LOG_ZERO, -14, 0), (_LOG_ZERO, -3, 0)),
}
_INITIAL_WEIGHTS = {
    "landmark": 24,
    "around_landmark": -16,
    "core": 12,
    "around_core": -5,
    "headline": 4,
    "prose": 12,
    "stray_prose": 0,
    "links": -4,
}


class Forest:
    """The nodes of multiple pages in flat arrays, grouped by depth to vectorize computation over each level."""

    def __init__(self, pages: Sequence[PageTree]) -> None:
        self.offsets = sizes_to_offsets([len(page.nodes) for page in pages])
        nodes = [node for page in pages for node in page.nodes]
        self.texts = [node.text for node in nodes]
        self.kinds = np.array([KINDS.index(node.kind) for node in nodes])
        self.evidence = np.concatenate([page.evidence() for page in pages])
        parents, depths = np.array([(node.parent, node.depth) for node in nodes]).T
        # All roots share a virtual parent at the last index, whose state is fixed to frame.
        self.parents = np.where(
            parents < 0,
            len(nodes),
            parents + np.repeat(self.offsets[:-1], np.diff(self.offsets)),
        )
        self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )


@dataclass(frozen=True, eq=False)
class TreeModel:
    """CRF parameters: transition log-odds ``ties[kind, parent_state, state]`` and feature ``weights`` for content."""

    ties: np.ndarray
    weights: np.ndarray

    @classmethod
    def initial(cls) -> "TreeModel":
        """Return the untrained model, in which all descendants of a chrome node are chrome."""
        transitions = [
            (*_INITIAL_TIES[kind], (_LOG_ZERO, _LOG_ZERO, 0)) for kind in KINDS
        ]
        return cls(
            np.array(transitions, float),
            np.array([_INITIAL_WEIGHTS[name] for name in EVIDENCE], float),
        )

    def content_marginals(self, forest: Forest) -> np.ndarray:
        """Return each node's probability of being content."""
        return self.edge_marginals(forest)[:, :, CONTENT].sum(axis=1)

    def edge_marginals(
        self, forest: Forest, content_bias: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return the joint (parent state, state) probabilities per node, adding ``content_bias`` to content scores."""
        potentials = self.log_potentials()
        beliefs = np.zeros((len(forest.kinds) + 1, 3))
        beliefs[:-1, CONTENT] = forest.evidence @ self.weights + content_bias
        edge_probs = np.empty((len(forest.kinds), 3, 3))
        for level in reversed(forest.levels):
            scores = potentials[forest.kinds[level]] + beliefs[level, None, :]
            upward_messages = np.logaddexp.reduce(scores, axis=2)
            edge_probs[level] = np.exp(scores - upward_messages[:, :, None])
            np.add.at(beliefs, forest.parents[level], upward_messages)

        marginals = np.zeros_like(beliefs)
        marginals[-1, FRAME] = 1
        for level in forest.levels:
            edge_probs[level] *= marginals[forest.parents[level], :, None]
            marginals[level] = edge_probs[level].sum(axis=1)
        return edge_probs

    def log_potentials(self) -> np.ndarray:
        """Normalize the transitions so that nodes without evidence, however many, do not affect their parent."""
        return self.ties - np.logaddexp.reduce(self.ties, axis=2, keepdims=True)


def fit_tree_model(
    forest: Forest, labels: np.ndarray, steps: int = 25, prior_variance: float = 4.0
) -> TreeModel:
    """Maximize the likelihood of ``labels`` (1 for content, -1 for non-content, 0 for unlabelled) with AdaGrad.

    The gradient is the expected feature counts given the labels minus the unconditioned ones. A Gaussian
    prior keeps parameters that the examples do not constrain close to their initial values.
    """
    initial_model = model = TreeModel.initial()
    kind_one_hot = np.eye(len(KINDS))[forest.kinds]
    squared_grad_sums = [1e-3, 1e-3]
    for _ in range(steps):
        marginal_diff = model.edge_marginals(
            forest, 200.0 * labels
        ) - model.edge_marginals(forest)
        diff_by_kind = np.tensordot(kind_one_hot, marginal_diff, axes=(0, 0))
        grads = [
            diff_by_kind
            - diff_by_kind.sum(axis=2, keepdims=True) * np.exp(model.log_potentials()),
            marginal_diff[:, :, CONTENT].sum(axis=1) @ forest.evidence,
        ]
        grads[0] -= (model.ties - initial_model.ties) / prior_variance
        grads[1] -= (model.weights - initial_model.weights) / prior_variance
        squared_grad_sums = [
            acc + grad**2 for acc, grad in zip(squared_grad_sums, grads, strict=True)
        ]
        ties_step, weights_step = (
            2 * grad / np.sqrt(acc)
            for acc, grad in zip(squared_grad_sums, grads, strict=True)
        )
        model = TreeModel(model.ties + ties_step, model.weights + weights_step)
    return model
