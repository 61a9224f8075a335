"""Viterbi decoding of a label sequence with a constant penalty for each label change."""

import numpy as np

_STEPS_PER_BATCH = 512


def decode_spans(scores: np.ndarray, penalty: float) -> list[tuple[int, int, int]]:
    """Return the Viterbi path through ``scores[label, step]`` as ``(start, end, label)`` spans.

    The score of the best path ending in a label is that label's cumulative score plus
    ``best_gain``: the largest gain so far from switching to it from the best path at any step. Ties
    are broken in favor of longer spans, then the lower label.
    """
    n_labels, n_steps = scores.shape
    totals = np.zeros((n_labels, n_steps + 1))
    np.cumsum(scores, axis=1, dtype=np.float64, out=totals[:, 1:])
    best_gain = np.zeros_like(totals)
    for start in range(0, n_steps, _STEPS_PER_BATCH):
        steps = slice(start, start + _STEPS_PER_BATCH + 1)
        best_gain[:, steps] = _solve_recurrence(
            totals[:, steps], best_gain[:, start, None], penalty
        )

    spans, end = [], n_steps
    while end:
        label = int((totals[:, end] + best_gain[:, end - 1]).argmax())
        start = int(np.searchsorted(best_gain[label, :end], best_gain[label, end - 1]))
        if spans and spans[-1][2] == label:
            end = spans.pop()[1]
        spans.append((start, end, label))
        end = start
    return spans[::-1]


def _solve_recurrence(
    totals: np.ndarray, best_gain: np.ndarray, penalty: float
) -> np.ndarray:
    """Solve the recurrence for a batch of steps. Each iteration allows one more label change."""
    for _ in range(totals.shape[1]):
        gains = (totals + best_gain).max(axis=0) - penalty - totals
        if (gains <= best_gain).all():
            break
        best_gain = np.maximum.accumulate(np.maximum(gains, best_gain), axis=1)
    return best_gain
