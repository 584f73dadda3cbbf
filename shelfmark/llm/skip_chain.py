"""Inference and training for a skip-chain conditional random field, using loopy belief propagation.

Adjacent words form chains, and *skip edges* connect distant words (Sutton and McCallum, 2004).
All edges of one kind share a table of potentials. A node's incoming messages are averaged per edge kind,
so that hundreds of uninformative mentions of a word cannot outweigh a single informative one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A fixed iteration count keeps a document's labels independent of the other documents in its graph.
SWEEPS = 10
DAMPING = 0.25

TRAINING_STEPS = 100
LEARNING_RATE = 0.3
MOMENTUM = 0.8
PRIOR_VARIANCE = 4.0


@dataclass(frozen=True)
class Graph:
    """A graph with one column of ``features`` per node, and a ``left`` node, ``right`` node and ``kind`` per edge."""

    features: np.ndarray
    left: np.ndarray
    right: np.ndarray
    kind: np.ndarray


@dataclass(frozen=True)
class ConditionalRandomField:
    """Log potentials, indexed by (label, feature) for nodes and by (left label, right label, kind) for edges."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def beliefs(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Estimate the label marginals per node and the pairwise marginals per edge with loopy sum-product."""
        node_weights = self.node_weights.astype(np.float32)
        node_scores = sum(
            node_weights.take(features, axis=1) for features in graph.features
        )
        connected_nodes, senders = np.unique(
            np.append(graph.left, graph.right), return_inverse=True
        )
        num_edges = len(graph.kind)
        # Message i goes from left to right along edge i, and message i + num_edges is its reverse.
        receivers = np.roll(senders, num_edges)
        forward = np.exp(self.edge_weights, dtype=np.float32).take(graph.kind, axis=2)
        potentials = np.concatenate([forward, forward.swapaxes(0, 1)], axis=2)
        message_groups = receivers * self.edge_weights.shape[2] + np.tile(graph.kind, 2)
        message_weights = 1 / np.bincount(message_groups)[message_groups].astype(
            np.float32
        )
        connected_scores = node_scores.take(connected_nodes, axis=1)

        def compute_log_beliefs(messages: np.ndarray) -> np.ndarray:
            incoming = [
                np.bincount(receivers, label_messages, len(connected_nodes))
                for label_messages in messages
            ]
            return connected_scores + np.array(incoming, np.float32)

        def compute_cavity_beliefs(messages: np.ndarray) -> np.ndarray:
            return _softmax(
                compute_log_beliefs(messages).take(senders, axis=1)
                - np.roll(messages, num_edges, axis=1)
            )

        messages = np.zeros((len(node_scores), 2 * num_edges), np.float32)
        for _ in range(SWEEPS):
            new_messages = np.log(
                np.einsum("ae,abe->be", compute_cavity_beliefs(messages), potentials)
            )
            messages = (
                DAMPING * messages + (1 - DAMPING) * message_weights * new_messages
            )

        cavity_beliefs = compute_cavity_beliefs(messages)
        edge_beliefs = (
            cavity_beliefs[:, None, :num_edges]
            * forward
            * cavity_beliefs[None, :, num_edges:]
        )
        node_scores[:, connected_nodes] = compute_log_beliefs(messages)
        return _softmax(node_scores), edge_beliefs / edge_beliefs.sum(axis=(0, 1))

    def labels(self, graph: Graph) -> np.ndarray:
        """Predict the most likely label for each node. Ties go to the lowest label."""
        return self.beliefs(graph)[0].argmax(axis=0)


def train(
    graph: Graph,
    labels: np.ndarray,
    num_labels: int,
    num_features: int,
    num_edge_kinds: int,
) -> ConditionalRandomField:
    """Maximize the conditional likelihood of ``labels`` with Adam, using beliefs in place of exact marginals."""
    model = ConditionalRandomField(
        np.zeros((num_labels, num_features)),
        np.zeros((num_labels, num_labels, num_edge_kinds)),
    )
    node_targets = np.eye(num_labels)[:, labels]
    edge_targets = (
        node_targets[:, None, graph.left] * node_targets[None, :, graph.right]
    )
    params = (model.node_weights, model.edge_weights)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in params] for _ in range(2)
    )
    for learning_rate in np.linspace(LEARNING_RATE, 0, TRAINING_STEPS, endpoint=False):
        node_beliefs, edge_beliefs = model.beliefs(graph)
        node_gradient = [
            sum(
                np.bincount(features, errors, num_features)
                for features in graph.features
            )
            for errors in node_targets - node_beliefs
        ]
        edge_gradient = (edge_targets - edge_beliefs) @ np.eye(num_edge_kinds)[
            graph.kind
        ]
        for weights, m, v, data_gradient in zip(
            params,
            first_moments,
            second_moments,
            (np.array(node_gradient), edge_gradient),
        ):
            gradient = data_gradient - weights / PRIOR_VARIANCE
            m += (1 - MOMENTUM) * (gradient - m)
            v += (1 - MOMENTUM) * (gradient**2 - v)
            weights += learning_rate * m / np.sqrt(v + 1e-4)
    return model


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
