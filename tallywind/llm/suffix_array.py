"""Suffix sorting within a single task.

``iter_sorted_suffix_buckets`` follows Kärkkäinen, "Fast BWT in small space by blockwise suffix
sorting" (2007). Only a sample of the suffixes is ranked globally. The rest are sorted one bucket at
a time on at most ``PERIOD`` bytes; remaining ties are broken by comparing two sample ranks.
"""

from collections.abc import Iterator

import numpy as np

from tallywind.llm.arrays import group_start_mask, windows

# A difference cover: every residue modulo the period is the difference of two of its members.
PERIOD = 32
DIFFERENCE_COVER = np.array([0, 1, 2, 3, 7, 11, 19])

_IS_SAMPLED = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
# For each pair of residues, the smallest offset that moves both to sampled positions.
_OFFSET_TO_SAMPLE = (_IS_SAMPLED[:, None, :] & _IS_SAMPLED[None, :, :]).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


class Ordering:
    """An incremental multi-key sort in which each additional key only breaks remaining ties."""

    def __init__(self, items: np.ndarray, keys: np.ndarray):
        order = np.argsort(keys)
        self.items = items[order]
        self.heads = group_start_mask(keys[order])

    def tied(self) -> np.ndarray:
        """Return the indices of all items that are tied with another item."""
        return np.flatnonzero(~(self.heads & np.append(self.heads[1:], True)))

    def refine(self, indices: np.ndarray, keys: np.ndarray) -> None:
        """Sort and split groups by an additional key. ``indices`` must cover whole groups."""
        is_group_start = self.heads[indices]
        splits = group_start_mask(keys) & ~is_group_start
        if not splits.any():
            return
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[splits]] = True
        to_sort = np.flatnonzero(needs_sort[group_ids])
        by_key = to_sort[np.argsort(keys[to_sort])]
        order = by_key[
            np.sort(group_ids[by_key] << 32 | np.arange(len(to_sort))) & 0xFFFFFFFF
        ]
        self.items[indices[to_sort]] = self.items[indices[order]]
        self.heads[indices[to_sort]] |= group_start_mask(keys[order])

    def ranks(self) -> np.ndarray:
        """Return the 1-based dense rank of each item, indexed by item (0, 1, 2 and so on)."""
        ranks = np.empty(len(self.items), np.int32)
        ranks[self.items] = np.cumsum(self.heads)
        return ranks

    def double(self, prefix_length: int, target_length: int) -> None:
        """Extend the sorted prefix from ``prefix_length`` to ``target_length`` by prefix doubling."""
        while prefix_length < target_length and len(tied_indices := self.tied()):
            step = min(prefix_length, target_length - prefix_length)
            ranks = np.append(self.ranks(), np.zeros(step, np.int32))
            self.refine(tied_indices, ranks[self.items[tied_indices] + step])
            prefix_length += step


def build_token_suffix_array(tokens: np.ndarray, depth: int) -> Ordering:
    """Build the suffix array of an integer sequence, grouped by the first ``depth`` tokens."""
    suffixes = Ordering(np.arange(len(tokens)), tokens)
    suffixes.double(1, depth)
    return suffixes


def iter_sorted_suffix_buckets(
    text: np.ndarray, starts: np.ndarray, depth: int, bucket_size: int = 2**15
) -> Iterator[np.ndarray]:
    """Yield buckets of the suffixes at ``starts``, sorted by their first ``depth`` bytes.

    The text is treated as zero-padded. Suffixes with the same first eight bytes share a bucket.
    """
    if not len(starts):
        return
    n_periods = len(text) // PERIOD + 2
    words = windows(np.pad(text, (0, (n_periods + 1) * PERIOD - len(text))), ">u8")
    ranks = _sample_ranks(words, n_periods, depth)
    prefixes = words[starts].astype(np.uint64)
    splitters = np.sort(prefixes[:: max(bucket_size // 64, 1)])[64::64]
    bucket_ids = np.searchsorted(splitters, prefixes).astype(
        np.min_scalar_type(len(splitters))
    )
    ends = np.cumsum(np.bincount(bucket_ids))
    for suffixes in np.split(starts[np.argsort(bucket_ids, kind="stable")], ends[:-1]):
        if len(suffixes):
            bucket = _sort_by_prefix(words, suffixes)
            bucket.items = suffixes[bucket.items]
            _break_long_ties(bucket, ranks)
            yield bucket.items


def _sort_by_prefix(words: np.ndarray, starts: np.ndarray) -> Ordering:
    """Sort the indices of ``starts`` by the first ``PERIOD`` bytes of each suffix."""
    ordering = Ordering(np.arange(len(starts)), words[starts].astype(np.uint64))
    for offset in range(8, PERIOD, 8):
        tied_indices = ordering.tied()
        ordering.refine(
            tied_indices,
            words[offset:][starts[ordering.items[tied_indices]]].astype(np.uint64),
        )
    return ordering


def _sample_ranks(words: np.ndarray, n_periods: int, depth: int) -> np.ndarray:
    sample = _sort_by_prefix(
        words, np.add.outer(np.arange(n_periods) * PERIOD, DIFFERENCE_COVER).ravel()
    )
    sample.double(len(DIFFERENCE_COVER), len(DIFFERENCE_COVER) * -(-depth // PERIOD))
    return sample.ranks()


def _break_long_ties(bucket: Ordering, ranks: np.ndarray) -> None:
    """Quicksort all tied groups at once, using each group's middle suffix as the pivot."""

    def get_rank(positions: np.ndarray) -> np.ndarray:
        return ranks[
            positions // PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[positions & PERIOD - 1]
        ]

    while len(tied_indices := bucket.tied()):
        suffixes = bucket.items[tied_indices]
        group_starts = np.flatnonzero(bucket.heads[tied_indices])
        sizes = np.diff(group_starts, append=len(tied_indices))
        pivots = np.repeat(suffixes[group_starts + sizes // 2], sizes)
        offsets = _OFFSET_TO_SAMPLE[suffixes & PERIOD - 1, pivots & PERIOD - 1]
        comparisons = np.sign(get_rank(suffixes + offsets) - get_rank(pivots + offsets))
        partition_ids = np.repeat(3 * group_starts + 1, sizes) + comparisons
        order = np.argsort(partition_ids, kind="stable")
        bucket.items[tied_indices] = suffixes[order]
        bucket.heads[tied_indices] = group_start_mask(partition_ids[order]) | (
            comparisons[order] == 0
        )
