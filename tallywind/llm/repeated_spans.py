"""Exact substring deduplication: remove long substrings that occur earlier in the corpus.

A *window* is the ``min_bytes`` bytes at a position, and its *anchor* (minimizer) is the minimum
hash of the n-grams inside it. Equal windows have equal anchors, so the corpus's suffixes can be
partitioned by anchor and each partition sorted independently. Adjacent windows usually share an
anchor and are shuffled together as one *run*, which keeps shuffle size close to the text size.

1. Count the runs per anchor. If an anchor has only one run, its windows are unique.
2. Repartition the bytes of all other runs by anchor.
3. Group equal windows with a blockwise suffix sort and record the first occurrence of each.
4. Remove every window that is neither unique nor a first occurrence from its document.

Hashes are used only for partitioning. Window equality is checked on the actual bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallywind.llm.arrays import (
    byte_view,
    expand_counts,
    group_start_mask,
    find_true_runs,
    windows,
)
from tallywind.llm.corpus import settle, texts_by_id
from tallywind.llm.suffix_array import iter_sorted_suffix_buckets
from tallywind.llm.workers import Batches, split_batches_by_bytes, map_batches

BATCH_BYTES = 4 * 2**20
HASH_BATCH_SIZE = 2**15
MAX_HOT_ANCHORS = 2**20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 100, skew_threshold: int = 2**16
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document; the
    occurrences may overlap. Texts are encoded as UTF-8, and matches never cross documents.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and exclusive ``end``,
    in bytes) and the ``kept`` bytes, which may be invalid UTF-8 if a span splits a character.
    Nothing is removed from null, empty or short texts, and long texts are searched in full. Rows
    with a null id are dropped, and rows with the same id are treated as one document.

    An anchor with more than ``skew_threshold`` runs is split by hashing the full content of its
    windows. This reduces skew and does not change the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts = texts_by_id(docs).withColumn("text", F.col("text").cast("binary"))
    unique_runs, hot_anchors = _count_anchors(texts, min_bytes, skew_threshold)
    texts_with_runs = texts.join(unique_runs.hint("shuffle_hash"), "doc_id", "left")
    candidate_runs = map_batches(
        texts_with_runs,
        partial(_emit_candidate_runs, width=min_bytes, crowded=hot_anchors),
        "anchor long, doc_id long, start long, text binary",
    )
    first_occurrences = map_batches(
        candidate_runs.repartition("anchor").sortWithinPartitions(
            "anchor", "doc_id", "start"
        ),
        partial(_find_first_occurrences, width=min_bytes),
        "doc_id long, run long",
    )
    first_runs_by_doc = first_occurrences.groupBy("doc_id").agg(
        F.collect_list("run").alias("earliest")
    )
    runs_to_keep = F.flatten(F.array_compact(F.array("fresh", "earliest"))).alias(
        "fresh"
    )
    annotated = texts_with_runs.join(
        first_runs_by_doc.hint("shuffle_hash"), "doc_id", "left"
    )
    return map_batches(
        annotated.select("doc_id", "text", runs_to_keep),
        partial(_remove_spans, width=min_bytes),
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def _count_anchors(
    texts: DataFrame, width: int, skew_threshold: int
) -> tuple[DataFrame, Broadcast]:
    """Return each document's unique-anchor runs (``fresh``) and a broadcast of the hottest anchors."""
    runs = map_batches(
        texts,
        partial(_emit_anchor_runs, width=width),
        "anchor long, doc_id long, run long",
    )
    is_unique = F.col("n") == 1
    is_hot = F.col("n") > max(skew_threshold, 1)
    anchor_stats = settle(
        runs.groupBy("anchor")
        .agg(
            F.count("*").alias("n"),
            F.min("doc_id").alias("doc_id"),
            F.min("run").alias("run"),
        )
        .filter(is_unique | is_hot)
        .select(
            F.when(is_unique, F.col("doc_id")).otherwise(F.col("anchor")).alias("id"),
            "n",
            "run",
        )
        .repartition("id")
        .groupBy("id", "n")
        .agg(F.collect_list("run").alias("fresh"))
    )
    hot_anchors = (
        anchor_stats.filter(is_hot).orderBy(F.desc("n"), "id").limit(MAX_HOT_ANCHORS)
    )
    (anchors,) = hot_anchors.agg(F.collect_list("id")).first()
    return (
        anchor_stats.filter(is_unique).select(F.col("id").alias("doc_id"), "fresh"),
        texts.sparkSession.sparkContext.broadcast(np.array(anchors, np.int64)),
    )


def _encode_runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Pack each run into one integer: start offset in the high 32 bits, window count in the low 32."""
    return starts << 32 | counts


def _uncovered_window_ranges(
    runs: pa.ListScalar, n_windows: int
) -> list[tuple[int, int]]:
    """Return the half-open ranges of a document's windows that are not covered by any run."""
    packed = np.sort(runs.values.to_numpy()) if runs.is_valid else np.empty(0, np.int64)
    starts = np.concatenate([[0], (packed >> 32) + (packed & 0xFFFFFFFF)])
    ends = np.concatenate([packed >> 32, [n_windows]])
    is_gap = starts < ends
    return list(zip(starts[is_gap].tolist(), ends[is_gap].tolist(), strict=True))


def _compute_anchors(text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of every window and a mask of the windows that start a new run."""
    hashes = windows(text, "<u8") * HASH_MULTIPLIER
    ngram_size = 8
    while 2 * ngram_size <= width // 3:
        hashes ^= hashes >> 29
        hashes = hashes[:-ngram_size] * HASH_MULTIPLIER + hashes[ngram_size:]
        ngram_size = 2 * ngram_size
    min_hashes = hashes
    covered = 1
    n_ngrams = width - ngram_size + 1
    while covered < n_ngrams:
        step = min(covered, n_ngrams - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    # End a run where its anchor recurs, so that no run contains the same window twice.
    return min_hashes.view(np.int64), group_start_mask(min_hashes) | (
        min_hashes == hashes[n_ngrams - 1 :]
    )


def _find_anchor_runs(texts: pa.Array, width: int) -> np.ndarray:
    """Return a (4, n_runs) array of each run's text index, start offset, window count and anchor."""
    data, bounds = byte_view(texts)
    run_chunks = [np.empty((4, 0), np.int64)]
    for base in range(0, len(data) - width + 1, HASH_BATCH_SIZE):
        anchors, is_run_start = _compute_anchors(
            data[base : base + HASH_BATCH_SIZE + width - 1], width
        )
        stop = base + len(anchors)
        is_run_start[bounds[slice(*np.searchsorted(bounds, [base, stop]))] - base] = (
            True
        )
        starts = base + np.flatnonzero(is_run_start)
        rows = np.searchsorted(bounds, starts, "right") - 1
        counts = (
            np.minimum(np.append(starts[1:], stop), bounds[rows + 1] - width + 1)
            - starts
        )
        runs = np.stack([rows, starts - bounds[rows], counts, anchors[starts - base]])
        run_chunks.append(runs[:, counts > 0])
    return np.concatenate(run_chunks, axis=1)


def _emit_anchor_runs(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
        rows, starts, counts, anchors = _find_anchor_runs(batch["text"], width)
        yield pa.record_batch(
            {
                "anchor": anchors,
                "doc_id": batch["doc_id"].take(rows),
                "run": _encode_runs(starts, counts),
            }
        )


def _emit_candidate_segments(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    """Yield bounded-length text segments for the windows not covered by unique runs."""
    for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
        segments = [
            (
                doc_id,
                start,
                text[start : min(start + HASH_BATCH_SIZE, gap_end) + width - 1],
            )
            for doc_id, text, unique_runs in zip(
                batch["doc_id"].to_pylist(),
                batch["text"].to_pylist(),
                batch["fresh"],
                strict=True,
            )
            for gap_start, gap_end in _uncovered_window_ranges(
                unique_runs, len(text) - width + 1
            )
            for start in range(gap_start, gap_end, HASH_BATCH_SIZE)
        ]
        if segments:
            columns = map(list, zip(*sorted(segments), strict=True))
            yield pa.record_batch(list(columns), ["doc_id", "start", "text"])


def _emit_candidate_runs(
    batches: Batches, width: int, crowded: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes of each possibly repeated run, keeping only its first occurrence per batch."""
    for batch in split_batches_by_bytes(
        _emit_candidate_segments(batches, width), "text", BATCH_BYTES // 4
    ):
        rows, starts, counts, anchors = _find_anchor_runs(batch["text"], width)
        is_hot = np.isin(anchors, crowded.value)
        run_ids, offsets = expand_counts(np.where(is_hot, counts, 1))
        rows = rows[run_ids]
        starts = starts[run_ids] + offsets
        anchors = anchors[run_ids]
        is_split = is_hot[run_ids]
        ends = starts + np.where(is_split, 1, counts[run_ids]) + width - 1
        texts = batch["text"].to_pylist()
        first_index_by_text = {}
        locations = zip(rows.tolist(), starts.tolist(), ends.tolist(), strict=True)
        for index, (row, start, end) in enumerate(locations):
            first_index_by_text.setdefault(texts[row][start:end], index)
        first_indices = np.fromiter(first_index_by_text.values(), np.int64)
        for index in first_indices[is_split[first_indices]]:
            anchors[index] = (
                xxh3_64_intdigest(texts[rows[index]][starts[index] : ends[index]]) >> 1
            )
        yield pa.record_batch(
            {
                "anchor": anchors[first_indices],
                "doc_id": batch["doc_id"].take(rows[first_indices]),
                "start": batch["start"].to_numpy()[rows[first_indices]]
                + starts[first_indices],
                "text": pa.array(list(first_index_by_text), pa.binary()),
            }
        )


def _find_first_occurrences(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    """Yield the first occurrence of each window, given runs sorted by anchor and then position.

    The last anchor of a batch may continue in the next, so its runs that contain a first
    occurrence are carried over and sorted again with that batch.
    """
    carryover = []
    for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
        candidates = pa.concat_batches([*carryover, batch])
        text, bounds = byte_view(candidates["text"])
        window_rows, offsets = expand_counts(np.diff(bounds) - width + 1)
        is_first = np.zeros(len(text), bool)
        for suffixes in iter_sorted_suffix_buckets(
            text, bounds[window_rows] + offsets, width
        ):
            group_starts = np.flatnonzero(
                group_start_mask(windows(text, f"S{width}")[suffixes])
            )
            is_first[np.minimum.reduceat(suffixes, group_starts)] = True
        starts, ends = find_true_runs(is_first)
        rows = np.searchsorted(bounds, starts, "right") - 1
        runs = _encode_runs(
            candidates["start"].to_numpy()[rows] + starts - bounds[rows], ends - starts
        )
        is_new = rows >= len(candidates) - len(batch)
        yield pa.record_batch(
            {"doc_id": candidates["doc_id"].take(rows[is_new]), "run": runs[is_new]}
        )
        anchors = candidates["anchor"].to_numpy()
        carryover = [candidates.take(np.unique(rows[anchors[rows] == anchors[-1]]))]


def _remove_spans(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
        sizes, spans, deduped_texts = [], [], []
        for text, runs_to_keep in zip(
            batch["text"].to_pylist(), batch["fresh"], strict=True
        ):
            bounds = []
            for start, end in _uncovered_window_ranges(
                runs_to_keep, len(text) - width + 1
            ):
                if bounds and start <= bounds[-1]:
                    bounds[-1] = end + width - 1
                else:
                    bounds += [start, end + width - 1]
            ranges_to_keep = zip(
                [0, *bounds[1::2]], [*bounds[::2], len(text)], strict=True
            )
            sizes.append(len(text))
            spans.append(list(zip(bounds[::2], bounds[1::2], strict=True)))
            deduped_texts.append(
                b"".join(text[start:end] for start, end in ranges_to_keep)
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": sizes,
                "spans": pa.array(spans, SPANS_ARROW_TYPE),
                "kept": pa.array(deduped_texts, pa.binary()),
            }
        )
