"""Exact text deduplication, using a cuckoo-filter index on the map and reduce sides of a shuffle.

Each map task caches recently seen texts. A duplicate of a cached text carries only the id of its
*leader* (the first occurrence), so even a text making up a third of the corpus is shuffled once per
task. Leaders are then partitioned by digest. The reduce-side index holds one digest bucket at a
time and is cleared between buckets.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywind.llm.corpus import (
    deduplicate_by_id,
    settle,
    texts_by_id,
    exclude_documents,
)
from tallywind.llm.cuckoo import ContentIndex
from tallywind.llm.workers import Batches, split_batches_by_bytes, map_batches

BATCH_BYTES = 8 * 2**20
BUCKET_PREFIX_BYTES = 2


def find_exact_duplicates(
    docs: DataFrame, verify_text: bool = True, live_bytes: int = 32 * 2**20
) -> DataFrame:
    """Group documents with identical text after ASCII lower-casing; mark the largest id as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised text's
    ``text_sha256`` for every document. Null and empty texts are equal, and long texts are not
    truncated. Rows with a null id are dropped, and the rest are deduplicated by id.

    With ``verify_text=False``, only digests are compared and no text is shuffled. ``live_bytes``
    limits the cache size of each map task and does not affect the result.
    """
    # Sort so each leader has the largest id among its duplicates and retries are deterministic.
    texts = texts_by_id(docs).sortWithinPartitions(F.desc("doc_id"))
    with_leaders = map_batches(
        texts.withColumn("text", F.col("text").cast("binary")),
        partial(_assign_leader_ids, verify_text=verify_text, live_bytes=live_bytes),
        "doc_id long, digest binary, leader_id long, content binary",
    )
    is_leader = F.col("doc_id") == F.col("leader_id")
    partition_key = F.when(is_leader, F.xxhash64("digest")).otherwise(F.col("doc_id"))
    bucket = F.substring("digest", 1, BUCKET_PREFIX_BYTES)
    members = settle(
        map_batches(
            with_leaders.repartition(partition_key).sortWithinPartitions(
                bucket, F.desc("doc_id")
            ),
            _assign_keep_ids,
            "doc_id long, digest binary, leader_id long, keep_id long",
        )
    )
    leaders = (
        members.groupBy("leader_id")
        .agg(F.max("keep_id").alias("keep_id"), F.count("*").alias("n"))
        .withColumn("group_size", F.sum("n").over(Window.partitionBy("keep_id")))
    )
    return (
        members.drop("keep_id")
        .join(leaders.hint("shuffle_hash"), "leader_id")
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id") == F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_duplicates(docs: DataFrame, verify_text: bool = True) -> DataFrame:
    """Return one row, with all columns, for each document that ``find_exact_duplicates`` keeps."""
    return exclude_documents(
        deduplicate_by_id(docs),
        find_exact_duplicates(docs, verify_text).filter("NOT kept"),
    )


def _assign_leader_ids(
    batches: Batches, verify_text: bool, live_bytes: int
) -> Iterator[pa.RecordBatch]:
    index = ContentIndex()
    for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
        digests, leader_ids, contents = [], [], []
        for doc_id, text in zip(*batch.to_pydict().values(), strict=True):
            text = text.lower()
            digest = sha256(text).digest()
            content = text if verify_text else b""
            leader_id = index.claim(digest, content, doc_id)
            digests.append(digest)
            leader_ids.append(leader_id)
            contents.append(content if leader_id == doc_id else None)
            if index.bytes_held > live_bytes:
                index.shrink(live_bytes // 2)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": digests,
                "leader_id": leader_ids,
                "content": pa.array(contents, pa.binary()),
            }
        )


def _assign_keep_ids(batches: Batches) -> Iterator[pa.RecordBatch]:
    index, bucket = ContentIndex(), None
    for batch in split_batches_by_bytes(batches, "content", BATCH_BYTES):
        keep_ids = []
        for doc_id, digest, leader_id, content in zip(
            *batch.to_pydict().values(), strict=True
        ):
            if digest[:BUCKET_PREFIX_BYTES] != bucket:
                index.shrink(0)
                bucket = digest[:BUCKET_PREFIX_BYTES]
            keep_ids.append(
                index.claim(digest, content, doc_id) if leader_id == doc_id else None
            )
        yield batch.drop_columns("content").append_column(
            "keep_id", pa.array(keep_ids, pa.int64())
        )
