"""Exchange clustering of a bigram matrix (Kneser and Ney, 1993; Martin, Liermann and Ney, 1998)."""

from __future__ import annotations

import numpy as np


def exchange_classes(
    bigrams: np.ndarray, classes: int, tolerance: float = 1e-4
) -> np.ndarray:
    """Assign each unit to a class, where `bigrams[u, v]` counts how often unit v follows unit u.

    Each unit in turn moves to the class that maximises the likelihood of a class-based bigram
    model, so the likelihood never decreases. Iteration stops when a pass gains at most
    `tolerance` nats per token.
    """
    frequency = bigrams.sum(axis=1)
    frequency_order = np.argsort(-frequency, kind="stable")
    class_of = np.argsort(frequency_order) % classes
    transitions = class_bigrams(bigrams, class_of, classes)
    while True:
        total_gain = sum(
            _reassign_unit(unit, bigrams, class_of, transitions)
            for unit in frequency_order
            if frequency[unit]
        )
        if total_gain <= tolerance * frequency.sum():
            return class_of


def class_bigrams(
    bigrams: np.ndarray, class_of: np.ndarray, classes: int
) -> np.ndarray:
    """Aggregate unit bigram counts into class-to-class transition counts."""
    membership = np.eye(classes)[class_of]
    return membership.T @ bigrams @ membership


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the training log-likelihood, in nats."""
    joint_term, row_term, column_term = (
        _n_log_n_delta(0, counts).sum()
        for counts in (transitions, transitions.sum(axis=1), transitions.sum(axis=0))
    )
    return joint_term - row_term - column_term


def best_classes(
    neighbour_counts: np.ndarray, class_of: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the highest-gain class for each word, holding all other assignments fixed.

    Each row of `neighbour_counts` holds a word's successor class counts, then its predecessor
    class counts. The two directions are scored independently although they overlap in a few
    cells of `transitions`, so the gains are close approximations.
    """
    stacked_counts = np.vstack([transitions.T, transitions])
    class_totals = transitions.sum(axis=0)
    words, columns = np.nonzero(neighbour_counts)
    counts = neighbour_counts[words, columns]
    frequency = neighbour_counts[:, : len(transitions)].sum(axis=1)

    # Most words share the same few small counts, so score each distinct count only once.
    unique_frequencies, frequency_indices = np.unique(frequency, return_inverse=True)
    gains = (-2 * _n_log_n_delta(class_totals, unique_frequencies[:, None]))[
        frequency_indices
    ]
    unique_keys, key_indices = np.unique(
        counts * len(stacked_counts) + columns, return_inverse=True
    )
    deltas = _n_log_n_delta(
        stacked_counts[unique_keys % len(stacked_counts)],
        unique_keys[:, None] // len(stacked_counts),
    )
    num_nonzero = np.bincount(words, minlength=len(neighbour_counts))
    offsets = np.cumsum(num_nonzero) - num_nonzero
    for size in np.unique(num_nonzero[num_nonzero > 0]):
        word_batch = np.flatnonzero(num_nonzero == size)
        gains[word_batch] += deltas[
            key_indices[offsets[word_batch] + np.arange(size)[:, None]]
        ].sum(axis=0)

    current_deltas = _n_log_n_delta(
        stacked_counts[columns, class_of[words]] - counts, counts
    )
    current_gains = np.bincount(words, current_deltas, len(neighbour_counts))
    current_gains = current_gains - 2 * _n_log_n_delta(
        class_totals[class_of] - frequency, frequency
    )
    gains[np.arange(len(gains)), class_of] = current_gains
    return np.where(gains.max(axis=1) > current_gains, gains.argmax(axis=1), class_of)


def _reassign_unit(
    unit: int, bigrams: np.ndarray, class_of: np.ndarray, transitions: np.ndarray
) -> float:
    """Move a unit to its best class and return the gain. Mutates `class_of` and `transitions`."""
    old_class = class_of[unit]
    self_count = bigrams[unit, unit]
    out_counts = np.bincount(class_of, bigrams[unit], len(transitions))
    in_counts = np.bincount(class_of, bigrams[:, unit], len(transitions))
    out_counts[old_class] -= self_count
    in_counts[old_class] -= self_count

    def update_counts(class_id: int, sign: int) -> None:
        transitions[class_id] += sign * out_counts
        transitions[:, class_id] += sign * in_counts
        transitions[class_id, class_id] += sign * self_count

    update_counts(old_class, -1)
    out_deltas = _n_log_n_delta(transitions, out_counts)
    in_deltas = _n_log_n_delta(transitions, in_counts[:, None])
    gains = (
        out_deltas.sum(axis=1)
        - out_deltas.diagonal()
        + in_deltas.sum(axis=0)
        - in_deltas.diagonal()
        + _n_log_n_delta(transitions.diagonal(), out_counts + in_counts + self_count)
        - _n_log_n_delta(
            transitions.sum(axis=1) + in_counts, out_counts.sum() + self_count
        )
        - _n_log_n_delta(
            transitions.sum(axis=0) + out_counts, in_counts.sum() + self_count
        )
    )
    class_of[unit] = new_class = (
        int(gains.argmax()) if gains.max() > gains[old_class] else old_class
    )
    update_counts(new_class, 1)
    return gains[new_class] - gains[old_class]


def _n_log_n_delta(
    counts: np.ndarray | float, increment: np.ndarray | float
) -> np.ndarray:
    """Return the change in n log n when `increment` is added to each count."""
    new_counts = counts + increment
    return new_counts * np.log(np.maximum(new_counts, 1)) - counts * np.log(
        np.maximum(counts, 1)
    )
