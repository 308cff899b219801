"""Best label sequences of many sequences at once."""

from __future__ import annotations

import numpy as np


def viterbi(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The labels with the highest sum of scores and transitions, for each sequence.

    ``scores`` has a row for each element and a column for each label;
    ``first`` has where each sequence begins (one more than sequences);
    ``transitions[a, b]`` is added when b follows a.  All sequences advance
    together, so the number of steps is the length of the longest.  Ties go
    to the lower label.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = first[:-1][order], lengths[order]
    labels = np.zeros(len(scores), np.int64)
    if not len(scores):
        return labels
    back = np.zeros(scores.shape, np.int16)
    active = np.searchsorted(-lengths, -np.arange(int(lengths[0]) + 1), side="left")
    best = np.zeros((len(order), scores.shape[1]))
    for step in range(int(lengths[0])):
        n = active[step]
        at = starts[:n] + step
        if step:
            paths = best[:n, :, None] + transitions
            back[at] = chosen = paths.argmax(1)
            best[:n] = np.take_along_axis(paths, chosen[:, None, :], 1)[:, 0]
        best[:n] += scores[at]
    now = best.argmax(1)
    for step in range(int(lengths[0]) - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        labels[at] = now[:n]
        now[:n] = back[at, now[:n]]
    return labels
