"""Ranking within tasks, where a round's contestants are ranked once for each of many draws."""

import numpy as np

# Up to this size, comparing whole rows of draws is several times faster than one small sort per draw.
_SMALL_GROUP_SIZE = 64


def places(key: np.ndarray) -> np.ndarray:
    """Positions from 0 by ascending key along the last axis but one; of equal keys the earlier comes first."""
    size = key.shape[-2]
    if size > _SMALL_GROUP_SIZE:
        return key.argsort(axis=-2, kind="stable").argsort(axis=-2)
    found = np.empty(key.shape, np.uint8)
    found[:] = np.arange(size, dtype=np.uint8)[:, None]
    # All pairs of rows that lie equally far apart are compared at once; a pair out of order trades one position.
    for gap in range(1, size):
        behind = (key[..., :-gap, :] > key[..., gap:, :]).view(np.uint8)
        found[..., :-gap, :] += behind
        found[..., gap:, :] -= behind
    return found
