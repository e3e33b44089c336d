"""Pack tokenized documents into fixed-length training sequences.

Documents are hash-partitioned by id into shards of bounded size, which also mixes their sources.
Each shard is tokenized and packed independently using sum-of-squares bin packing, so the result
does not depend on row order or the number of tasks.
"""

from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywind.llm.corpus import texts_by_id
from tallywind.llm.sum_of_squares import SumOfSquaresPacker
from tallywind.llm.tokens import encoder_for
from tallywind.llm.workers import split_batches_by_bytes, map_groups

BATCH_BYTES = 4 * 2**20
# Per-row overhead used when sizing shards, so that empty documents are also distributed.
ROW_BYTES = 64

PIECES_DDL = """
    doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary
"""


class Piece(NamedTuple):
    """A contiguous token range. ``document`` is the document's index within its shard."""

    document: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    min_gap: int | None = 16,
    shard_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Pack each document's tokens, followed by ``end_id``, into sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``sequence_id`` and contiguous ``offset`` in that sequence, and its ``ids``
    as little-endian 32-bit integers. A long document fills whole sequences, and its remainder is
    packed like a short document. After a shard is packed, gaps of at least ``min_gap`` tokens are
    filled by splitting the emptiest sequences. If ``min_gap`` is None, documents that fit in one
    sequence are never split.

    Null or empty text produces only ``end_id``. Rows with a null id are dropped, and rows sharing
    an id are treated as one document. ``tokenizer_file`` only needs to exist on the driver.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = texts_by_id(docs)
    (total_bytes,) = texts.agg(
        F.sum(F.octet_length("text").cast("long") + ROW_BYTES)
    ).first()
    num_shards = (total_bytes or 0) // shard_bytes + 1
    num_tasks = min(
        num_shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    sharded = texts.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), F.lit(num_shards)).cast("int")
    )
    pack_fn = partial(
        _pack_shard,
        tokenizer=docs.sparkSession.sparkContext.broadcast(tokenizer_json),
        end_id=end_id,
        capacity=capacity,
        min_gap=min_gap,
    )
    return map_groups(
        sharded.repartitionById(num_tasks, "shard"), ["shard"], pack_fn, PIECES_DDL
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return ``ids`` padded to ``capacity`` and the piece ``lengths`` for each ``sequence_id``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded = F.rpad(ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id", padded.alias("ids"), F.col("pieces.length").alias("lengths")
        )
    )


def plan_sequences(
    doc_lengths: list[int], capacity: int, min_gap: int | None
) -> list[list[Piece]]:
    """Bin-pack documents of the given lengths in input order and return each sequence's pieces."""
    packer = SumOfSquaresPacker(capacity)
    sequences = []
    for doc_idx, doc_length in enumerate(doc_lengths):
        for start in range(0, doc_length, capacity):
            piece = Piece(doc_idx, start, min(capacity, doc_length - start))
            sequence_idx = packer.place(piece.length)
            if sequence_idx == len(sequences):
                sequences.append([])
            sequences[sequence_idx].append(piece)
    if min_gap is not None:
        _fill_gaps(sequences, capacity, max(min_gap, 1))
    return [pieces for pieces in sequences if pieces]


def _fill_gaps(sequences: list[list[Piece]], capacity: int, min_gap: int) -> None:
    def get_gap(pieces: list[Piece]) -> int:
        return capacity - sum(piece.length for piece in pieces)

    underfilled = sorted(
        (pieces for pieces in sequences if get_gap(pieces) >= min_gap), key=get_gap
    )
    for idx, target in enumerate(underfilled):
        gap = get_gap(target)
        while gap >= min_gap and len(underfilled) > idx + 1:
            source = underfilled[-1]
            doc_idx, start, length = source.pop()
            target.append(Piece(doc_idx, start, min(length, gap)))
            if length > gap:
                source.append(Piece(doc_idx, start + gap, length - gap))
            if not source:
                underfilled.pop()
            gap -= length


def _pack_shard(
    shard: pa.Table,
    tokenizer: Broadcast,
    end_id: int,
    capacity: int,
    min_gap: int | None,
) -> pa.Table:
    shard = shard.sort_by("doc_id")
    encoder, end_bytes, encoded_docs = (
        encoder_for(tokenizer.value),
        end_id.to_bytes(4, "little"),
        [],
    )
    for batch in split_batches_by_bytes(shard.to_batches(), "text", BATCH_BYTES):
        ids, bounds = encoder.encode(batch["text"])
        encoded_docs += [
            tokens.astype("<u4").tobytes() + end_bytes
            for tokens in np.split(ids, bounds[1:-1])
        ]
        pa.default_memory_pool().release_unused()
    doc_lengths = [len(doc) // 4 for doc in encoded_docs]
    doc_ids, rows = shard["doc_id"].to_pylist(), []
    sequences = plan_sequences(doc_lengths, capacity, min_gap)
    for sequence_id, pieces in enumerate(sequences, shard["shard"][0].as_py() << 32):
        offset = 0
        for doc_idx, start, length in pieces:
            ids = encoded_docs[doc_idx][4 * start : 4 * (start + length)]
            doc_fields = doc_ids[doc_idx], start, length, doc_lengths[doc_idx]
            rows.append((*doc_fields, sequence_id, offset, ids))
            offset += length
    column_names = [field.split()[0] for field in PIECES_DDL.split(",")]
    return pa.table(
        [pa.array(column) for column in zip(*rows, strict=True)], column_names
    )
