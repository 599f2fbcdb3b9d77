"""Leading eigenpairs of a symmetric matrix that is only known by its products.

Block Jacobi-Davidson: a search space is kept together with its image. Its best approximations
(Rayleigh-Ritz) are corrected by solving, for each, a projected equation with a few steps of
MINRES, and the corrections widen the space. Converged pairs are locked: all further work is
kept orthogonal to them. All vectors of a step share one product.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

#: Products spent on one correction; more make it better but cost as many passes over the data.
INNER_STEPS = 4
#: The search space is cut back to its best half at this many times the wanted pairs.
WIDEST = 8


class Eigenpairs(NamedTuple):
    """``values`` from large to small and their unit ``vectors``, one a column."""

    values: np.ndarray
    vectors: np.ndarray


def _orthonormal(block: np.ndarray, *against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to the given orthonormal ones."""
    for _ in range(2):  # the second pass removes what rounding left
        for basis in against:
            block = block - basis @ (basis.T @ block)
        length = np.linalg.norm(block, axis=0)
        block = block[:, length > 1e-12 * max(length.max(initial=0), 1e-300)]
        block = block / np.linalg.norm(block, axis=0)
        left, size, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, size > 1e-10]
    return block


def _corrections(
    product: Callable[[np.ndarray], np.ndarray], values: np.ndarray, residuals: np.ndarray, fixed: np.ndarray, steps: int
) -> np.ndarray:
    """MINRES for (I - FF')(A - value I)(I - FF') t = -residual, for all pairs at once."""

    def project(x: np.ndarray) -> np.ndarray:
        return x - fixed @ (fixed.T @ x)

    v = project(-residuals)
    beta = np.linalg.norm(v, axis=0)
    eta, v = beta.copy(), v / np.maximum(beta, 1e-300)
    before, solution = np.zeros_like(v), np.zeros_like(v)
    w, w_before = np.zeros_like(v), np.zeros_like(v)
    cos, cos_before = np.ones_like(beta), np.ones_like(beta)
    sin, sin_before = np.zeros_like(beta), np.zeros_like(beta)
    link = np.zeros_like(beta)
    floor = 1e-12 * np.maximum(np.abs(values).max(), 1e-300)
    for _ in range(steps):
        image = project(product(v) - values * v)
        alpha = np.sum(v * image, axis=0)
        following = image - alpha * v - link * before
        next_link = np.linalg.norm(following, axis=0)
        delta = cos * alpha - cos_before * sin * link
        first = np.hypot(delta, next_link)
        second = sin * alpha + cos_before * cos * link
        third = sin_before * link
        alive = first > floor  # else the equation is solved, and the step would only add noise
        first = np.where(alive, first, 1)
        cos_before, sin_before = cos, sin
        cos, sin = np.where(alive, delta / first, 1), np.where(alive, next_link / first, 0)
        w, w_before = np.where(alive, (v - third * w_before - second * w) / first, 0), w
        solution += cos * eta * w
        eta = np.where(alive, -sin * eta, 0)
        before, v = v, np.where(next_link > floor, following / np.maximum(next_link, 1e-300), 0)
        link = next_link
    return project(solution)


def leading(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, most: int = 200) -> Eigenpairs:
    """The ``wanted`` largest eigenpairs of a positive semidefinite matrix of ``size`` rows.

    ``product`` multiplies the matrix by a block of columns. A pair is done when its residual is
    what rounding in such a product makes of the largest eigenvalue. Raises if ``most`` rounds
    do not bring every pair there.
    """
    precision = max(size, 64) * np.finfo(float).eps
    wanted = min(wanted, size)
    start = np.random.Generator(np.random.PCG64(7)).normal(size=(size, min(size, 2 * wanted)))
    space = _orthonormal(start)
    images = product(space)
    locked, known = np.zeros((size, 0)), np.zeros(0)
    scale = 0.0
    for _ in range(most):
        inner = space.T @ images
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        order = np.argsort(-values)
        values, turn = values[order], turn[:, order]
        space, images = space @ turn, images @ turn
        scale = max(scale, values[0] if len(values) else 0, known.max(initial=0))
        residuals = images - values * space
        left = wanted - len(known)
        good = np.linalg.norm(residuals[:, :left], axis=0) <= precision * scale
        done = len(good) if good.all() else int(np.argmin(good))  # the leading ones only, so none is skipped
        if done:
            locked, known = np.hstack([locked, space[:, :done]]), np.append(known, values[:done])
            space, images, values, residuals = space[:, done:], images[:, done:], values[done:], residuals[:, done:]
            left -= done
        if not left:
            order = np.argsort(-known)
            return Eigenpairs(known[order], locked[:, order])
        if space.shape[1] > WIDEST * wanted:
            space, images = space[:, : WIDEST * wanted // 2], images[:, : WIDEST * wanted // 2]
        open_pairs = slice(0, left)
        fixed = np.hstack([locked, space[:, open_pairs]])
        room = size - locked.shape[1] - space.shape[1]
        if room > 0:
            steps = _corrections(product, values[open_pairs], residuals[:, open_pairs], fixed, INNER_STEPS)
            more = _orthonormal(steps, locked, space)[:, :room]
        else:  # the space is everything: only rounding is left, and fresh images remove it
            more = space[:, :0]
            space = _orthonormal(space, locked)
            images = product(space)
        space, images = np.hstack([space, more]), np.hstack([images, product(more)]) if more.shape[1] else images
    raise ArithmeticError(f"eigenpairs beyond the first {len(known)} did not converge")
