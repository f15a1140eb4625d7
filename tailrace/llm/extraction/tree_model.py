"""A tree-structured conditional random field with exact sum-product inference."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from tailrace.llm.extraction.features import NUM_FEATURES, ForestFeatures, subtree_sums
from tailrace.llm.learning import minimize

# A wrapper is an ancestor of the article. Unlike boilerplate, it may contain content nodes.
BOILERPLATE, CONTENT, WRAPPER = range(3)
NUM_STATES = 3
_EDGE_SHAPE = (2, NUM_STATES, NUM_STATES)


@dataclass(frozen=True)
class TreeCRF:
    """Log-potentials for nodes (state, feature) and edges (is_text, parent state, child state)."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    @classmethod
    def untrained(cls) -> TreeCRF:
        return cls(
            np.zeros((NUM_STATES, NUM_FEATURES), np.float32), np.zeros(_EDGE_SHAPE)
        )

    def marginals(self, features: ForestFeatures) -> np.ndarray:
        """Return the marginal state probabilities of each node."""
        return sum_product(
            features, _node_scores(features, self.node_weights), self.edge_weights
        )[0]


def sum_product(
    features: ForestFeatures, node_scores: np.ndarray, edge_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return node marginals, parent-child joint marginals and the log partition function.

    Runs an upward and then a downward pass, one level at a time across all trees. Roots have no
    parent, so their joint marginals are zero.
    """
    potentials = np.exp(edge_scores)[features.is_text.astype(np.intp)]
    subtree_scores = node_scores.copy()
    conditionals = np.zeros_like(potentials)
    for nodes in reversed(features.levels[1:]):
        scores = subtree_scores[nodes]
        max_scores = scores.max(axis=1, keepdims=True)
        terms = potentials[nodes] * np.exp(scores - max_scores)[:, None, :]
        messages = terms @ np.ones(NUM_STATES)
        conditionals[nodes] = terms / messages[:, :, None]
        flat_idx = features.parent[nodes, None] * NUM_STATES + np.arange(NUM_STATES)
        np.add.at(
            subtree_scores.ravel(),
            flat_idx.ravel(),
            (np.log(messages) + max_scores).ravel(),
        )

    roots = features.levels[0]
    log_z = np.logaddexp.reduce(subtree_scores[roots], axis=1, keepdims=True)
    marginals = np.empty_like(subtree_scores)
    marginals[roots] = np.exp(subtree_scores[roots] - log_z)
    # The downward message is the parent's belief divided by the child's upward message.
    # ``conditionals`` already includes that division.
    for nodes in features.levels[1:]:
        beliefs = marginals[features.parent[nodes]]
        marginals[nodes] = np.einsum("np,npc->nc", beliefs, conditionals[nodes])
    return marginals, marginals[features.parent][:, :, None] * conditionals, log_z.sum()


def label_node_states(features: ForestFeatures, is_content: np.ndarray) -> np.ndarray:
    """Label all nodes from the content leaves. The article is their smallest enclosing element."""
    leaf_counts = subtree_sums(is_content, features.parent, features.levels)
    states = np.where(leaf_counts > 0, CONTENT, BOILERPLATE)
    has_all_content = (leaf_counts > 0) & (
        leaf_counts == leaf_counts[features.levels[0]][features.page]
    )
    states[features.parent[has_all_content & ~features.is_text]] = WRAPPER
    states[features.levels[0]] = WRAPPER
    return states


def fit_tree_crf(
    features: ForestFeatures, states: np.ndarray, penalty: float, steps: int
) -> TreeCRF:
    """Fit by maximum conditional likelihood. The gradient is expected minus observed counts."""
    active_ids, remapped_ids = np.unique(features.feature, return_inverse=True)
    features = replace(features, feature=remapped_ids)
    observed = np.eye(NUM_STATES)[states]
    children = np.flatnonzero(features.parent != np.arange(len(states)))
    observed_edges = np.zeros(_EDGE_SHAPE)
    edges = (
        features.is_text[children].astype(np.intp),
        states[features.parent[children]],
        states[children],
    )
    np.add.at(observed_edges, edges, 1)

    def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        node_params, edge_params = np.split(parameters, [NUM_STATES * len(active_ids)])
        return node_params.reshape(NUM_STATES, -1), edge_params.reshape(_EDGE_SHAPE)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        node_weights, edge_weights = unpack(parameters)
        scores = _node_scores(features, node_weights)
        marginals, joint, log_z = sum_product(features, scores, edge_weights)
        loss = log_z - (scores * observed).sum() - (edge_weights * observed_edges).sum()
        residuals = np.ascontiguousarray((marginals - observed).T)
        grad_nodes = [
            np.bincount(features.feature, residual[features.node])
            for residual in residuals
        ]
        grad_edges = (
            np.tensordot(np.stack([~features.is_text, features.is_text]), joint, 1)
            - observed_edges
        )
        gradient = np.append(grad_nodes, grad_edges) + penalty * parameters
        return loss + penalty / 2 * parameters @ parameters, gradient

    model = TreeCRF.untrained()
    x0 = np.zeros(NUM_STATES * len(active_ids) + observed_edges.size)
    model.node_weights[:, active_ids], model.edge_weights[:] = unpack(
        minimize(objective, x0, steps)
    )
    return model


def _node_scores(features: ForestFeatures, node_weights: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.bincount(features.node, w[features.feature]) for w in node_weights]
    )
