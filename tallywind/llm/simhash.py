"""Near-duplicate detection with SimHash (Charikar, 2002), using bit-plane comparisons.

Only distinct fingerprints are searched, so exact duplicates add no comparisons. As in Manku et al.
(2007), the bits are split into ``max_distance + key_blocks`` blocks: two fingerprints within
``max_distance`` match on at least ``key_blocks`` blocks, and so share a bucket in at least one
table. Each task compares fingerprints within buckets and emits a spanning forest, not every edge.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallywind.llm.arrays import group_start_mask
from tallywind.llm.bit_planes import find_pairs_within_radius, unpack_bits
from tallywind.llm.components import connected_components, union_edges
from tallywind.llm.corpus import (
    deduplicate_by_id,
    settle,
    texts_by_id,
    exclude_documents,
)
from tallywind.llm.tiles import (
    LEFT,
    RIGHT,
    WITHIN,
    assign_tiles,
    split_hot_keys,
    count_equal_pairs,
    count_large_groups,
)
from tallywind.llm.workers import (
    Batches,
    split_batches_by_bytes,
    map_batches,
    rebatch_by_key,
)
from tallywind.operators.joins import lookup, union_all

SEED = 42
BATCH_BYTES = 8 * 2**20
SHINGLES_PER_BATCH = 2**15


def compute_simhash(text: bytes, shingle_words: int = 4) -> int:
    """Compute a UTF-8 text's SimHash: the bitwise majority of its word shingles' XXH64 hashes.

    A-Z are lowercased, words are split on ASCII whitespace, repeated shingles count each time and
    tied bits are 0. A text shorter than a shingle forms one shingle; one with no words returns 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += unpack_bits(chunk).sum(axis=0, dtype=np.uint16)
        n_shingles += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").tobytes(), "little"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key_blocks: int = 2,
    tile_rows: int = 4096,
) -> DataFrame:
    """Cluster documents transitively by fingerprints within Hamming distance ``max_distance``.

    Returns ``doc_id``, the ``fingerprint`` as a signed long, and the cluster's minimum id as
    ``component_id``. Null, empty and blank texts have fingerprint 0 and are matched like any other;
    long texts are hashed in full. Rows with a null id are dropped, and rows with the same id are
    treated as one document.

    ``key_blocks`` and ``tile_rows`` only affect partitioning; see ``find_spanning_edges``.
    """
    fingerprints = settle(
        map_batches(
            texts_by_id(docs).withColumn("text", F.col("text").cast("binary")),
            partial(_fingerprint_batches, shingle_words=shingle_words),
            "doc_id long, fingerprint long",
        )
    )
    nodes = settle(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    edges = find_spanning_edges(nodes, max_distance, key_blocks, tile_rows)
    components = settle(connected_components(edges))
    min_ids = settle(components.groupBy("component").agg(F.min("node").alias("least")))
    labels = nodes.join(
        lookup(components, min_ids, ["component"]), "node", "left"
    ).select("fingerprint", F.coalesce("least", "node").alias("component_id"))
    return lookup(fingerprints, labels, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row, with all columns, for the minimum id in each ``find_near_duplicates`` cluster."""
    clusters = find_near_duplicates(docs, shingle_words, max_distance)
    return exclude_documents(
        deduplicate_by_id(docs), clusters.filter("doc_id != component_id")
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, key_blocks: int, tile_rows: int
) -> DataFrame:
    """Return ``node`` pairs ``a``, ``b`` that span each component of the near-duplicate graph.

    Increasing ``key_blocks`` gives more tables with smaller buckets: at distance 4, two give 15
    tables of 21-bit keys. A bucket that is still hot, due to similar texts or corpus size, is split
    using ``finer_masks``. Buckets with more than ``tile_rows`` rows are spread across tasks.
    """
    keys = [
        F.xxhash64(F.lit(table_id), F.col("fingerprint").bitwiseAND(mask))
        for table_id, mask in enumerate(
            _key_masks(max_distance + key_blocks, key_blocks)
        )
    ]
    entries = fingerprints.select(
        "node", "fingerprint", F.explode(F.array(*keys)).alias("key")
    )
    entries = entries.withColumn("is_indexed", F.lit(True))
    sizes = count_large_groups(entries, over=tile_rows)
    with_sizes = lookup(entries, sizes, ["key"], "left").fillna(
        {"indexed": 1, "others": 0}
    )
    make_plan = partial(finer_masks, max_distance=max_distance)
    regular_df, hot_dfs = split_hot_keys(
        with_sizes, sizes, "fingerprint", make_plan, _rekey_by_masks, tile_rows
    )
    tiles = assign_tiles(union_all([regular_df, *hot_dfs]), F.col("node"), tile_rows)
    return map_batches(
        tiles.drop("is_indexed")
        .repartition("tile")
        .sortWithinPartitions("tile", "side"),
        partial(_build_spanning_forests, radius=max_distance),
        "a long, b long",
    )


def finer_masks(sample: list[int], max_distance: int) -> list[int]:
    """Return disjoint bit masks that separate most sampled fingerprints, or none if too similar.

    There are ``max_distance + 1`` masks, so near-duplicate fingerprints match under at least one.
    Bits are assigned greedily to balance collision entropy across the masks.
    """
    fingerprints = np.array(sample, np.int64)
    bit_frequencies = unpack_bits(fingerprints).mean(axis=0)
    bit_entropies = -np.log(bit_frequencies**2 + (1 - bit_frequencies) ** 2)
    masks = np.zeros(max_distance + 1, np.int64)
    mask_entropies = np.zeros(max_distance + 1)
    for bit in np.argsort(-bit_entropies, kind="stable"):
        mask_index = mask_entropies.argmin()
        masks[mask_index] |= np.int64(1) << bit
        mask_entropies[mask_index] += bit_entropies[bit]
    remaining_pairs = sum(
        count_equal_pairs((fingerprints & mask).tolist()) for mask in masks
    )
    return masks.tolist() if 2 * remaining_pairs < comb(len(sample), 2) else []


def _rekey_by_masks(entries: DataFrame) -> DataFrame:
    masked = F.col("fingerprint").bitwiseAND(F.col("mask"))
    return entries.withColumn("mask", F.explode("plan")).withColumn(
        "key", F.xxhash64("key", "mask", masked)
    )


def _key_masks(n_blocks: int, key_blocks: int) -> list[int]:
    # Interleave blocks to spread a bucket's non-key bits across planes, so comparisons exit early.
    masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    keys = np.array(
        [sum(subset) for subset in combinations(masks, key_blocks)], np.uint64
    )
    return keys.view(np.int64).tolist()


def _fingerprint_batches(
    batches: Batches, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
        fingerprints = [
            compute_simhash(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        signed = np.array(fingerprints, np.uint64).view(np.int64)
        yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": signed})


def _build_spanning_forests(batches: Batches, radius: int) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        sides = batch["side"].to_numpy()
        is_tile_start = group_start_mask(batch["tile"].to_numpy())
        tile_starts = np.flatnonzero(is_tile_start)
        tile_indices = np.cumsum(is_tile_start) - 1
        ends = np.append(tile_starts[1:], len(batch))[tile_indices]
        right_starts = ends - np.add.reduceat(sides == RIGHT, tile_starts)[tile_indices]
        next_row = np.arange(len(batch)) + 1
        starts = np.select(
            [sides == WITHIN, sides == LEFT], [next_row, right_starts], ends
        )
        nodes, node_indices = np.unique(batch["node"].to_numpy(), return_inverse=True)
        roots = np.arange(len(nodes))
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        for left, right in find_pairs_within_radius(fingerprints, starts, ends, radius):
            union_edges(roots, node_indices[left], node_indices[right])
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch({"a": nodes[roots[non_roots]], "b": nodes[non_roots]})
