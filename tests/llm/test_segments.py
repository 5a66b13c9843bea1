"""Maximal-scoring segments against their recursive definition."""

import numpy as np

from drydock.llm.toxicity import maximal_segments


def best_then_both_sides(scores: np.ndarray, start: int = 0) -> list[tuple[int, int]]:
    """The contiguous part with the highest sum, and the same on either side of it."""
    sums = [(scores[a:b].sum(), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    best, a, b = max(sums, default=(0, 0, 0))
    if best <= 0:
        return []
    return best_then_both_sides(scores[:a], start) + [(start + a, start + b)] + best_then_both_sides(scores[b:], start + b)


def test_segments_equal_their_definition():
    rng = np.random.default_rng(3)
    for size in [0, 1, 2, *rng.integers(3, 28, 150)]:
        scores = rng.normal(-0.2, 1, size)
        assert [(a, b) for a, b, _ in maximal_segments(scores)] == best_then_both_sides(scores)


def test_long_texts_with_many_segments_take_one_scan():
    # Every hit begins lower than all before it, so there is nothing to join however far one looks back.
    scores = np.tile([1.0, -1.5], 500_000)
    assert len(maximal_segments(scores)) == 500_000
    assert len(maximal_segments(-scores[::-1])) == 1
