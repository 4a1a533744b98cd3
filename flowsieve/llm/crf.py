"""Batched forward-backward inference for linear-chain conditional random fields.

Based on Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001).
"""

import numpy as np


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, sequence_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities at each position and the expected transition counts.

    ``emissions`` holds the scores of the concatenated sequences, with shape (n_labels, n_positions), and
    ``transitions[a, b]`` scores a transition from label a to label b. To process all sequences together, columns are
    packed in time-major order, longest sequence first, so that each time step operates on one contiguous slice.
    """
    if not len(sequence_starts):
        return emissions.copy(), np.zeros_like(transitions)
    lengths = np.diff(sequence_starts, append=emissions.shape[1])
    sorted_starts = sequence_starts[np.argsort(-lengths, kind="stable")]
    batch_sizes = (len(lengths) - np.cumsum(np.bincount(lengths))[:-1]).tolist()
    order = np.concatenate(
        [sorted_starts[:count] + t for t, count in enumerate(batch_sizes)]
    )
    offsets = np.cumsum([0, *batch_sizes]).tolist()
    steps = [
        (
            slice(offsets[t - 1], offsets[t - 1] + batch_sizes[t]),
            slice(offsets[t], offsets[t + 1]),
        )
        for t in range(1, len(batch_sizes))
    ]

    exp_emissions = np.exp(emissions - emissions.max(axis=0)).take(order, axis=1)
    exp_transitions = np.exp(transitions)
    forward = exp_emissions / exp_emissions.sum(axis=0)
    backward = np.ones_like(exp_emissions)
    for previous, current in steps:
        unnormalized = (exp_transitions.T @ forward[:, previous]) * exp_emissions[
            :, current
        ]
        normalizer = unnormalized.sum(axis=0)
        forward[:, current] = unnormalized / normalizer
        exp_emissions[:, current] /= normalizer
    transition_weights = np.zeros_like(exp_transitions)
    for previous, current in reversed(steps):
        weighted_backward = exp_emissions[:, current] * backward[:, current]
        backward[:, previous] = exp_transitions @ weighted_backward
        transition_weights += forward[:, previous] @ weighted_backward.T

    marginals = np.empty_like(forward)
    marginals[:, order] = forward * backward
    return marginals, transition_weights * exp_transitions
