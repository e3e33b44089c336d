"""Count the distinct pages containing each token n-gram, within a shard or across shards.

A suffix array finds a shard's distinct n-grams. Their 64-bit digests and counts are partitioned
into buckets and summed across shards, and each shard receives the totals greater than one.

Most n-grams occur on a single page, and their digests would be larger than the pages themselves.
Shards therefore first compare *fingerprints* (the ``marks`` column), the leading bits of their
digests. An n-gram that occurs on one page of a shard, and whose fingerprint is in no other shard,
has a global count of one and does not need to be shuffled.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywind.llm.arrays import group_start_mask
from tallywind.llm.packed import pack_numbers, pack_steps, unpack_numbers, unpack_steps
from tallywind.llm.suffix_array import build_token_suffix_array


class NgramCounts(NamedTuple):
    """A start offset and page count per distinct n-gram; ``at`` maps token offsets to n-gram ids."""

    starts: np.ndarray
    counts: np.ndarray
    at: np.ndarray


def count_ngrams(
    tokens: np.ndarray, page_ids: np.ndarray, ngram_size: int
) -> NgramCounts:
    """Find the distinct n-grams of ``ngram_size`` tokens and count the pages containing each."""
    suffixes = build_token_suffix_array(tokens, ngram_size)
    ngram_ids = np.cumsum(suffixes.heads) - 1
    occurrences = np.sort(ngram_ids << 32 | page_ids[suffixes.items])
    counts = np.bincount(occurrences[group_start_mask(occurrences)] >> 32)
    return NgramCounts(suffixes.items[suffixes.heads], counts, suffixes.ranks() - 1)


def hash_ngrams(token_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each token, wrapping around at the end."""
    digests = np.zeros(len(token_hashes), np.uint64)
    wrapped = np.resize(token_hashes, len(digests) + ngram_size)
    for offset in range(ngram_size):
        digests ^= wrapped[offset : offset + len(digests)]
        digests *= np.uint64(0x9E3779B97F4A7C15)
        digests ^= digests >> 32
    return digests


def bucket_fingerprints(
    digests: np.ndarray, n_bits: int, n_buckets: int
) -> dict[str, pa.Array]:
    """Pack the distinct ``n_bits``-bit fingerprints into one row per non-empty ``bucket``."""
    fingerprints = np.sort(digests >> 64 - n_bits)
    fingerprints = fingerprints[group_start_mask(fingerprints)]
    bucket_ids, offsets = _bucket_offsets(fingerprints << 64 - n_bits, n_buckets)
    return {
        "bucket": bucket_ids,
        "marks": _pack_chunks(pack_steps, np.split(fingerprints, offsets)[1:]),
    }


def shared_marks(bucket: pa.Table) -> pa.Table:
    """Filter each row's ``marks`` to those also in another row of the bucket; drop empty rows."""
    chunks = [unpack_steps(chunk) for chunk in bucket["marks"].to_pylist()]
    fingerprints = np.concatenate(chunks)
    slots = (fingerprints - fingerprints.min()).view(np.int64)
    row_counts = np.zeros(slots.max() + 1, np.uint8)
    slots_by_row = np.split(slots, np.cumsum([len(chunk) for chunk in chunks])[:-1])
    for row_slots in slots_by_row:
        row_counts[row_slots] = np.minimum(row_counts[row_slots] + 1, 2)
    shared = [
        chunk[row_counts[row_slots] > 1]
        for chunk, row_slots in zip(chunks, slots_by_row, strict=True)
    ]
    rows = bucket.drop_columns("marks").filter([len(chunk) > 0 for chunk in shared])
    return rows.append_column("marks", _pack_chunks(pack_steps, filter(len, shared)))


def has_shared_fingerprint(
    digests: np.ndarray, n_bits: int, shared: pa.Table
) -> np.ndarray:
    """Return whether each digest's fingerprint is in the ``shared_marks`` output for its shard."""
    return (
        _find_indices(
            digests >> 64 - n_bits, _unpack_chunks(unpack_steps, shared["marks"])
        )
        >= 0
    )


def bucket_counts(
    digests: np.ndarray, counts: np.ndarray, n_buckets: int
) -> dict[str, pa.Array]:
    """Pack the ``digests`` and their ``counts`` into one row per non-empty ``bucket``."""
    order = np.argsort(digests)
    bucket_ids, offsets = _bucket_offsets(digests[order], n_buckets)
    return {"bucket": bucket_ids} | _pack_counts(digests[order], counts[order], offsets)


def add_counts(bucket: pa.Table) -> pa.Table:
    """Replace each row's ``counts`` with bucket-wide totals, keeping only totals greater than one.

    Rows with the same non-null ``copies_of`` come from duplicates of one page and are counted once.
    """
    chunks = [unpack_steps(chunk) for chunk in bucket["digests"].to_pylist()]
    rows = np.repeat(np.arange(len(chunks)), [len(chunk) for chunk in chunks])
    digests, ngram_ids = np.unique(np.concatenate(chunks), return_inverse=True)
    original_ids = bucket["copies_of"].combine_chunks().dictionary_encode().indices
    original_ids = original_ids.fill_null(-1).to_numpy()[rows]
    is_duplicate = original_ids >= 0
    counts = _unpack_chunks(unpack_numbers, bucket["counts"])
    totals = np.bincount(ngram_ids, counts * ~is_duplicate).astype(np.int64)
    np.add.at(
        totals,
        np.unique(ngram_ids[is_duplicate] << 32 | original_ids[is_duplicate]) >> 32,
        1,
    )
    is_repeated = totals[ngram_ids] > 1
    rows = rows[is_repeated]
    ngram_ids = ngram_ids[is_repeated]
    offsets = np.flatnonzero(group_start_mask(rows))
    keys = bucket.drop_columns(["digests", "counts"]).take(rows[offsets])
    packed = _pack_counts(digests[ngram_ids], totals[ngram_ids], offsets)
    return pa.table({name: keys[name] for name in keys.column_names} | packed)


def lookup_total_counts(digests: np.ndarray, totals: pa.Table) -> np.ndarray:
    """Look up each digest's page count in its shard's ``add_counts`` output, defaulting to one."""
    counts = np.append(
        _unpack_chunks(unpack_numbers, totals["counts"]).astype(np.int64), 1
    )
    return counts[
        _find_indices(digests, _unpack_chunks(unpack_steps, totals["digests"]))
    ]


def _find_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.index_in(values, pa.array(value_set)).fill_null(-1).to_numpy()


def _bucket_offsets(digests: np.ndarray, n_buckets: int) -> tuple[pa.Array, np.ndarray]:
    """Return the id and start offset of each non-empty bucket, given sorted digests."""
    bucket_ids = (digests >> 32) * np.uint64(n_buckets) >> 32
    offsets = np.flatnonzero(group_start_mask(bucket_ids))
    return pa.array(bucket_ids[offsets], pa.int64()), offsets


def _pack_counts(
    digests: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    return {
        "digests": _pack_chunks(pack_steps, np.split(digests, offsets)[1:]),
        "counts": _pack_chunks(pack_numbers, np.split(counts, offsets)[1:]),
    }


def _pack_chunks(
    pack: Callable[[np.ndarray], bytes], chunks: Iterable[np.ndarray]
) -> pa.Array:
    return pa.array(map(pack, chunks), pa.binary())


def _unpack_chunks(
    unpack: Callable[[bytes], np.ndarray], chunks: pa.ChunkedArray
) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *map(unpack, chunks.to_pylist())])
