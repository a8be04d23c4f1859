"""Batched forward-backward inference for a linear-chain conditional random field.

The sequences are concatenated, and the ``first`` mask marks the start of each. Scores have one row
per label and one column per position.
"""

import numpy as np

_CHUNK_LENGTH = 64
_TOLERANCE = 1e-5


class Posterior:
    """Posterior distribution over label sequences, given emission and transition scores."""

    def __init__(
        self, scores: np.ndarray, transitions: np.ndarray, first: np.ndarray
    ) -> None:
        emissions = np.exp(scores - scores.max(axis=0), dtype=np.float32)
        self._moves = np.exp(transitions - transitions.max(), dtype=np.float32)
        self._first = first
        last = np.roll(first, -1)
        backward_messages = _compute_forward_messages(
            emissions[:, ::-1], self._moves.T, last[::-1]
        )[:, ::-1]
        self._forward = (
            _compute_forward_messages(emissions, self._moves, first) * emissions
        )
        self._backward = backward_messages * emissions
        joint = self._forward * backward_messages
        self.marginals = joint / joint.sum(axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        forward = self._forward[:, :-1]
        backward = self._backward[:, 1:]
        weight = ~self._first[1:] / (forward * (self._moves @ backward)).sum(axis=0)
        return self._moves * ((forward * weight) @ backward.T)


def _compute_forward_messages(
    emissions: np.ndarray, transitions: np.ndarray, first: np.ndarray
) -> np.ndarray:
    """Compute the normalised forward message into each position, excluding its own emission.

    Positions are split into short chunks that are processed in parallel. A chunk is recomputed
    whenever its incoming message changes, so the result matches a single sequential pass, and a
    long sequence is as fast as many short ones.
    """
    num_labels, num_positions = emissions.shape
    num_chunks = -(-num_positions // _CHUNK_LENGTH)
    uniform = np.float32(1 / num_labels)
    padding = (0, num_chunks * _CHUNK_LENGTH - num_positions)
    emissions = np.pad(emissions, ((0, 0), padding), constant_values=1).reshape(
        num_labels, num_chunks, _CHUNK_LENGTH
    )
    first = np.pad(first, padding).reshape(num_chunks, _CHUNK_LENGTH)
    messages = np.empty_like(emissions)
    incoming_messages = np.full((num_labels, num_chunks + 1), uniform)
    stale_chunks = np.arange(num_chunks)
    while len(stale_chunks):
        steps = np.ascontiguousarray(emissions[:, stale_chunks].transpose(2, 0, 1))
        message = incoming_messages[:, stale_chunks]
        for step, is_start in zip(steps, first[stale_chunks].T, strict=True):
            message[:, is_start] = uniform
            next_message = transitions.T @ (message * step)
            step[:] = message
            message = next_message / next_message.sum(axis=0)
        messages[:, stale_chunks] = steps.transpose(1, 2, 0)
        next_chunks = stale_chunks + 1
        changed = (
            np.abs(message - incoming_messages[:, next_chunks]) > _TOLERANCE * message
        ).any(axis=0)
        incoming_messages[:, next_chunks] = message
        stale_chunks = next_chunks[changed & (next_chunks < num_chunks)]
    return messages.reshape(num_labels, -1)[:, :num_positions]
