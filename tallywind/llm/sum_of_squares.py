"""Online bin packing with the sum-of-squares algorithm (Csirik et al., 2006)."""

from collections import defaultdict

import numpy as np


class SumOfSquaresPacker:
    """Packs items one at a time into fixed-capacity windows (bins).

    ``levels[h]`` counts the partially filled windows containing ``h`` tokens. Each item is placed
    to minimize the sum of the squared counts, which tends to keep gaps of every size available.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.levels = np.zeros(capacity + 1, np.int64)
        self.windows = 0
        self._at_level: dict[int, list[int]] = defaultdict(list)

    def place(self, size: int) -> int:
        """Assign an item to a window and return the window id. Ties go to the fuller window."""
        if not 0 < size <= self.capacity:
            raise ValueError(f"an item of size {size} does not fit a window")
        level = self._best_level(size)
        if level:
            self.levels[level] -= 1
            window_id = self._at_level[level].pop()
        else:
            window_id, self.windows = self.windows, self.windows + 1
        if level + size < self.capacity:
            self.levels[level + size] += 1
            self._at_level[level + size].append(window_id)
        return window_id

    def _best_level(self, size: int) -> int:
        candidates = np.append(
            np.flatnonzero(self.levels[: self.capacity - size + 1])[::-1], 0
        )
        # Changing a count from n to n ± 1 changes the sum by 1 ± 2n; empty and full windows are excluded.
        source_delta = np.where(candidates > 0, 1 - 2 * self.levels[candidates], 0)
        target_delta = np.where(
            candidates + size < self.capacity, 1 + 2 * self.levels[candidates + size], 0
        )
        return int(candidates[np.argmin(source_delta + target_delta)])
