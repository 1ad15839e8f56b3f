"""Leading eigenpairs of a symmetric matrix by spectrum slicing."""

from __future__ import annotations

import numpy as np


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``.

    ``matrix - shift * I`` is factored as L D L' with symmetric pivoting.  By
    Sylvester's law of inertia, D has as many positive eigenvalues as it.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        i = int(diagonal.argmax())
        a, b = np.unravel_index(np.abs(rest).argmax(), rest.shape)
        largest = abs(rest[a, b])
        if largest == 0:
            break
        # A pivot of one row where the diagonal is large enough to keep the factors small, else of two.
        pivot = [i] if diagonal[i] >= 0.64 * largest else [a, b]
        block = rest[np.ix_(pivot, pivot)]
        above += int(block[0, 0] > 0) if len(pivot) == 1 else 1  # a block of two has one of each sign
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(block, side.T)
        rest = (rest + rest.T) / 2
    return above


def _refine(matrix: np.ndarray, shift: float, found: np.ndarray, seed: int) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the eigenvalue nearest ``shift``, at right angles to ``found``."""
    size = len(matrix)
    noise = np.finfo(float).eps * max(np.abs(matrix).max(), np.finfo(float).tiny) * size
    vector = np.random.default_rng(seed).standard_normal(size)
    value, best, steps = shift, np.inf, 0
    while True:
        vector = vector - found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        if steps >= 3:  # the first steps keep the shift, so that the start turns to the nearest eigenvalue
            value = float(vector @ matrix @ vector)
            error = np.linalg.norm(matrix @ vector - value * vector)
            if error <= noise or error >= best:
                return value, vector
            if steps >= 5:
                best = error
        try:
            vector = np.linalg.solve(matrix - value * np.eye(size), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (value + noise) * np.eye(size), vector)
        vector /= np.abs(vector).max()
        steps += 1


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues in falling order, and their unit eigenvectors as rows.

    Counts of the eigenvalues above a shift halve an interval until it holds one
    eigenvalue alone, or equal ones that double precision can't part.  Rayleigh
    quotient iteration finds the pair, and the counts prove its number.
    """
    size = len(matrix)
    k = min(k, size)
    reach = np.abs(matrix).sum(axis=1).max(initial=0.0)
    if reach == 0:
        return np.zeros(k), np.eye(size)[:k]
    least = 8 * size * np.finfo(float).eps * max(reach, np.finfo(float).tiny)
    values, vectors = np.zeros(0), np.zeros((0, size))
    while len(values) < k:
        number = len(values) + 1
        low, high = -reach - least, (values[-1] + least if len(values) else reach + least)
        at_low, at_high = size, count_above(matrix, high)
        while True:
            alone = at_low - at_high == 1
            if alone:
                value, vector = _refine(matrix, (low + high) / 2, vectors, number)
                # A start halfway between two eigenvalues can lead to the wrong one; then the halving goes on.
                if count_above(matrix, value + least) < number <= count_above(matrix, value - least):
                    break
            if high - low <= least:
                value, vector = _refine(matrix, (low + high) / 2, vectors, number)
                break
            middle = (low + high) / 2
            above = count_above(matrix, middle)
            if above >= number:
                low, at_low = middle, above
            else:
                high, at_high = middle, above
        if not count_above(matrix, value + least) < number <= count_above(matrix, value - least):
            raise ArithmeticError(f"eigenvalue {number} could not be told from its neighbours")
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors
