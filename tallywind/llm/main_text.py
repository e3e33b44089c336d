"""Extract the main text of web pages by removing content repeated across a host's pages.

The tags and words of a host's pages are concatenated into a token stream, and a suffix array gives
the number of distinct pages containing each n-gram. A block mostly covered by repeated n-grams is
boilerplate. Repetition cannot detect reader comments, rotating ads or the menu of a single-page
host, so the remaining blocks are then filtered using markup hints.

Large hosts are hash-partitioned into shards of about ``shard_pages`` pages and ``shard_bytes``
bytes. Each shard has its own suffix array, but counts are summed across shards and all thresholds
apply to the host totals. The extracted text is therefore independent of how a host is sharded.
"""

import pickle
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_hexdigest

from tallywind.llm.corpus import TEXT_WRITE_OPTIONS, null_to_empty, settle, settled
from tallywind.llm.markup import MAIN, Block, Container, page_blocks
from tallywind.llm.packed import compress, decompress
from tallywind.llm.run_counts import (
    add_counts,
    count_ngrams,
    bucket_counts,
    bucket_fingerprints,
    has_shared_fingerprint,
    hash_ngrams,
    shared_marks,
    lookup_total_counts,
)
from tallywind.llm.workers import (
    Batches,
    split_batches_by_bytes,
    map_batches,
    map_groups,
)
from tallywind.operators.joins import lookup, union_all

HOST_PATTERN = r"^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)"
MIN_TEMPLATE_PAGES = 5
BATCH_BYTES = 4 * 2**20
LARGE_HOST_PASSES = 4

SHARD_KEYS = ("host", "copies_of", "shard")
BUCKET_DDL = "host string, copies_of string, shard long, bucket long"
# ``full_text`` also includes the body's template text, and is null if ``template_chars`` is 0.
EXTRACTED_DDL = (
    "page_id long, url string, host string, text string, full_text string, "
    "repeated_chars long, declared_chars long, template_chars long, own_chars long"
)

# Block regions: in the article body, around the body, or outside the article.
BODY, AROUND, OUTSIDE = range(3)


def extract_main_text(
    pages: DataFrame,
    min_tokens: int = 8,
    repeat_share: float = 0.05,
    template_share: float = 0.9,
    shard_pages: int = 256,
    shard_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each ``page_id, url, html`` row.

    A block outside the article body is removed if it is covered by n-grams of ``min_tokens`` tokens
    that occur on at least two distinct pages and at least ``repeat_share`` of the host's pages.
    Articles can quote each other, so ``template_share`` applies within the body. Remaining blocks
    are joined with a space. ``repeated_chars`` counts the characters removed as repeated, and
    ``declared_chars`` those additionally removed based on markup.

    Null or empty HTML yields empty text, and long pages are not truncated. Pages without a URL are
    treated as one host. Duplicate pages and rows are counted once, and each keeps its text.
    ``shard_pages`` and ``shard_bytes`` affect only partitioning, not the result.
    """
    host = F.lower(F.regexp_extract(null_to_empty("url"), HOST_PATTERN, 1)).alias(
        "host"
    )
    html = null_to_empty("html").alias("html")
    rows = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), html, host
    )
    rows = rows.withColumn("bytes", F.octet_length("html"))
    shard_load = F.greatest(F.count("*") / shard_pages, F.sum("bytes") / shard_bytes)
    # Buckets store no page content, so each can hold the n-grams of several shards.
    bucket_load = F.greatest(shard_load / 16, F.sum("bytes") / shard_bytes / 2)
    host_sizes = rows.groupBy("host").agg(
        F.ceil(shard_load).alias("shards"),
        F.ceil(bucket_load).alias("buckets"),
        # At least two fingerprint values per byte of a host keeps n-gram collisions rare.
        (F.ceil(F.log2(F.sum("bytes") + 1)) + 1).alias("mark_bits"),
    )
    large_hosts = settle(host_sizes.filter("shards > 1"))
    shares = repeat_share, template_share
    small_results = map_groups(
        lookup(rows, large_hosts, ["host"], "left_anti"),
        ["host"],
        partial(_extract_host, min_tokens=min_tokens, shares=shares),
        f"{EXTRACTED_DDL}, is_one_article boolean",
    )
    extracted = union_all(
        [
            small_results,
            *_extract_large_hosts(rows, large_hosts, shard_load, min_tokens, shares),
        ]
    )
    # If a host's bodies are mostly template text, they are versions of one article, so restore it.
    restored_chars = F.when(F.col("is_one_article"), F.col("template_chars")).otherwise(
        0
    )
    return extracted.select(
        "page_id",
        "url",
        F.when(restored_chars > 0, F.col("full_text"))
        .otherwise(F.col("text"))
        .alias("text"),
        (F.col("repeated_chars") - restored_chars).alias("repeated_chars"),
        "declared_chars",
    )


def _extract_large_hosts(
    rows: DataFrame,
    hosts: DataFrame,
    shard_load: Column,
    min_tokens: int,
    shares: tuple[float, float],
) -> Iterator[DataFrame]:
    """Yield the extracted pages of ``hosts`` in several passes to limit digest disk usage.

    A host with more than one pass's share of the ``shards`` gets a dedicated pass. Each page is
    parsed once and stays materialized until its pass ends.
    """
    (total_shards,) = hosts.agg(F.sum("shards")).first()
    if not total_shards:
        return
    host_hash = F.xxhash64("host")
    pass_col = F.when(
        F.col("shards") * LARGE_HOST_PASSES > total_shards, host_hash
    ).otherwise(F.pmod(host_hash, F.lit(LARGE_HOST_PASSES)))
    hosts = hosts.withColumn("turn", pass_col)
    passes = hosts.groupBy("turn").agg(F.sum("shards").alias("shards")).collect()
    for pass_id, num_shards in sorted(passes, key=lambda row: -row.shards):
        pass_pages = lookup(
            rows, hosts.filter(F.col("turn") == pass_id).drop("turn"), ["host"]
        )
        with settled(_parse_pages(pass_pages)) as parsed:
            extracted = _extract_sharded_pages(
                _assign_shards(parsed, shard_load), num_shards, min_tokens, shares
            )
        yield extracted


def _assign_shards(parsed: DataFrame, shard_load: Column) -> DataFrame:
    """Add ``SHARD_KEYS`` to parsed pages, co-locating duplicates so they are counted once.

    A duplicate group with a high ``shard_load`` would skew its shard, so it is split across
    dedicated shards with its content digest in ``copies_of``.
    """
    content_loads = settle(
        parsed.groupBy("host", "content").agg(shard_load.alias("load"))
    )
    hot_keys = content_loads.filter("load > 0.25").select(
        "host", "content", F.ceil("load").alias("parts")
    )
    distinct_counts = content_loads.groupBy("host").agg(
        F.count_if(F.col("content") != "").alias("distinct")
    )
    with_counts = lookup(parsed, settle(distinct_counts), ["host"])
    is_hot_key = F.isnotnull("parts")
    content_shard = F.pmod(F.xxhash64("content"), "shards")
    return lookup(with_counts, settle(hot_keys), ["host", "content"], "left").select(
        *("page_id", "url", "host", "buckets", "mark_bits", "distinct", "blocks"),
        F.when(is_hot_key, F.col("content")).alias("copies_of"),
        F.when(is_hot_key, F.pmod("draw", "parts"))
        .otherwise(content_shard)
        .alias("shard"),
    )


def _extract_sharded_pages(
    pages: DataFrame, num_shards: int, min_tokens: int, shares: tuple[float, float]
) -> DataFrame:
    """Sum n-gram counts across each host's shards and extract the main text using the totals."""
    # Parsed pages are expensive to process per byte. By default, Spark would coalesce them into
    # too few tasks.
    num_tasks = max(
        min(pages.sparkSession.sparkContext.defaultParallelism, num_shards),
        num_shards // 16,
    )
    # Using fewer partitions than the session setting would trigger another shuffle for extraction.
    num_partitions = max(
        num_tasks, int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = pages.repartition(num_partitions, *SHARD_KEYS)

    def map_buckets(df: DataFrame, func: Callable[[pa.Table], pa.Table]) -> DataFrame:
        keys = ["host", "bucket"]
        return map_groups(
            df.repartition(num_tasks, *keys), keys, func, df.schema.toDDL()
        )

    def cogroup_shards(
        df: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        cogrouped = partitioned.groupBy(*SHARD_KEYS).cogroup(df.groupBy(*SHARD_KEYS))
        return cogrouped.applyInArrow(
            lambda shard, stats: func(shard, stats, min_tokens), schema
        )

    fingerprint_fn = partial(_fingerprint_shard, min_tokens=min_tokens)
    fingerprints = map_groups(
        partitioned, SHARD_KEYS, fingerprint_fn, f"{BUCKET_DDL}, marks binary"
    )
    shared = map_buckets(fingerprints, shared_marks)
    counts = cogroup_shards(
        shared, _count_shard_ngrams, f"{BUCKET_DDL}, digests binary, counts binary"
    )
    extract_fn = partial(_extract_shard, shares=shares)
    extracted = settle(
        cogroup_shards(map_buckets(counts, add_counts), extract_fn, EXTRACTED_DDL),
        **TEXT_WRITE_OPTIONS,
    )
    is_one_article = (F.sum("template_chars") > F.sum("own_chars")).alias(
        "is_one_article"
    )
    return lookup(
        extracted, settle(extracted.groupBy("host").agg(is_one_article)), ["host"]
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with a row hash (``draw``), a ``content`` digest and parsed ``blocks``."""
    rows = pages.withColumn("draw", F.xxhash64("page_id", "url", "html"))
    schema = f"{rows.drop('html').schema.toDDL()}, content string, blocks binary"
    return map_batches(rows, _parse_batches, schema)


def _parse_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "html", BATCH_BYTES):
        digests, serialized = [], []
        for blocks in map(page_blocks, batch["html"].to_pylist()):
            digests.append(_content_digest(blocks))
            serialized.append(compress(pickle.dumps(blocks)))
        output = batch.drop_columns("html").append_column(
            "content", pa.array(digests, pa.string())
        )
        yield output.append_column("blocks", pa.array(serialized, pa.binary()))


def _deserialize_blocks(shard: pa.Table) -> list[list[Block]]:
    return [pickle.loads(decompress(blocks)) for blocks in shard["blocks"].to_pylist()]


def _content_digest(blocks: list[Block]) -> str:
    """Hash the non-boilerplate text for deduplication; return an empty string if there is none."""
    text = "\n".join(block.text for block in blocks if not block.is_furniture)
    return text and xxh3_128_hexdigest(text.encode())


def shared_ngram_page_counts(
    tokens: np.ndarray, page_ids: np.ndarray, min_tokens: int
) -> np.ndarray:
    """Return, for each token, the highest distinct page count of any n-gram covering it."""
    ngrams = count_ngrams(tokens, page_ids, min_tokens)
    return _max_covering_count(ngrams.counts[ngrams.at], min_tokens)


def _max_covering_count(start_counts: np.ndarray, min_tokens: int) -> np.ndarray:
    max_counts = start_counts.copy()
    for shift in range(1, min_tokens):
        np.maximum(max_counts[shift:], start_counts[:-shift], out=max_counts[shift:])
    return max_counts


class _TokenStream:
    """Page tags and words encoded as ``tokens``, with each token's deduplicated page index."""

    def __init__(self, pages: list[list[Block]]):
        page_by_digest = {}
        segments = []
        owners = []
        self._is_text = []
        for page_idx, blocks in enumerate(pages):
            stream = [
                segment
                for block in blocks
                for segment in (block.tags_before, block.text)
            ]
            # Block text has no newlines, so no repeated n-gram can span the end-of-page sentinel.
            segments += [*stream, f"\n{page_idx}"]
            owners += [page_by_digest.setdefault(_content_digest(blocks), page_idx)] * (
                len(stream) + 1
            )
            self._is_text += [False, True] * len(blocks) + [False]
        split = pc.split_pattern(pa.array(segments, pa.large_string()), " ")
        words = split.flatten().dictionary_encode()
        self._words = words.dictionary
        self._bounds = split.offsets.to_numpy()
        self._part_of = np.repeat(np.arange(len(segments)), np.diff(self._bounds))
        self._ends = np.cumsum([0, *map(len, pages)])
        self.tokens, self.owners = (
            words.indices.to_numpy(),
            np.array(owners)[self._part_of],
        )
        self.distinct_pages = len(page_by_digest.keys() - {""})

    def digests(self, min_tokens: int) -> np.ndarray:
        """Return the digest of the n-gram starting at each token."""
        hashes = map(
            xxh3_64_intdigest, self._words.cast(pa.large_binary()).to_numpy(False)
        )
        return hash_ngrams(np.fromiter(hashes, np.uint64)[self.tokens], min_tokens)

    def is_within(self, min_tokens: int) -> np.ndarray:
        """Return whether the n-gram starting at each token stays within one page."""
        is_page_end = pc.starts_with(self._words, "\n").to_numpy(zero_copy_only=False)[
            self.tokens
        ]
        return ~_max_covering_count(is_page_end[::-1].copy(), min_tokens)[::-1]

    def spreads(self, page_counts: np.ndarray) -> list[list[int]]:
        """Return each block's median of the per-token ``page_counts``, grouped by page."""
        midpoints = (self._bounds[:-1] + self._bounds[1:] - 1) // 2
        medians = np.sort(self._part_of << 32 | page_counts)[midpoints] & 0xFFFFFFFF
        block_freqs = medians[self._is_text].tolist()
        return [block_freqs[start:end] for start, end in pairwise(self._ends)]


def _classify_regions(blocks: list[Block], block_freqs: list[int]) -> list[int]:
    """Classify each block of a page as ``BODY``, ``AROUND`` or ``OUTSIDE``.

    The body is the article declared in the markup, falling back to the container with the most
    page-specific text.
    """
    content = {idx: block for idx, block in enumerate(blocks) if not block.is_furniture}
    headlines = {
        idx: block.container for idx, block in content.items() if block.is_headline
    }
    scores = Counter()
    for idx, block in content.items():
        scores[block.container] += (
            0 if block.is_links else len(block.text) / block_freqs[idx]
        )
    articles = {container.article for container in headlines.values()} - {0}
    if (
        not articles
        and scores
        and max(scores, key=scores.get) not in headlines.values()
    ):
        articles = {container.article for container in scores} - {0}

    if articles or not scores:
        body = {
            idx for idx, block in content.items() if block.container.article in articles
        }
        around = set()
    else:
        best = max(
            scores, key=lambda container: (container.zone == MAIN, scores[container])
        )
        body, around = _infer_article_blocks(blocks, best, headlines)
    regions = dict.fromkeys([*around, *headlines], AROUND) | dict.fromkeys(body, BODY)
    return [
        regions.get(idx, OUTSIDE) if idx in content else OUTSIDE
        for idx in range(len(blocks))
    ]


def _infer_article_blocks(
    blocks: list[Block], body: Container, headlines: Iterable[int]
) -> tuple[range, list[int]]:
    """Return the indices of the body blocks and of all candidate article blocks.

    The article starts at the headline and ends at the last container with the body's layout.
    """
    body_indices = [idx for idx, block in enumerate(blocks) if block.container == body]
    first = max((idx for idx in headlines if idx <= body_indices[0]), default=0)
    last = max(
        idx for idx, block in enumerate(blocks) if block.container.layout == body.layout
    )
    while last + 1 < len(blocks) and blocks[last + 1].shared_depth >= body.depth:
        last += 1
    around = [
        idx
        for idx in range(first, last + 1)
        if not blocks[idx].is_links and blocks[idx].container.zone >= body.zone
    ]
    return range(body_indices[0], body_indices[-1] + 1), around


def _extract_host(
    host: pa.Table, min_tokens: int, shares: tuple[float, float]
) -> pa.Table:
    parsed = [page_blocks(html) for html in host["html"].to_pylist()]
    stream = _TokenStream(parsed)
    block_freqs = stream.spreads(
        shared_ngram_page_counts(stream.tokens, stream.owners, min_tokens)
    )
    extracted = _remove_boilerplate(
        host, parsed, block_freqs, stream.distinct_pages, shares
    )
    template_chars, own_chars = (
        pc.sum(extracted[name]).as_py() for name in ("template_chars", "own_chars")
    )
    return extracted.append_column(
        "is_one_article", pa.repeat(template_chars > own_chars, len(extracted))
    )


def _fingerprint_shard(shard: pa.Table, min_tokens: int) -> pa.Table:
    stream = _TokenStream(_deserialize_blocks(shard))
    digests = stream.digests(min_tokens)[stream.is_within(min_tokens)]
    num_bits, num_buckets = (
        shard[name][0].as_py() for name in ("mark_bits", "buckets")
    )
    return _with_shard_keys(shard, bucket_fingerprints(digests, num_bits, num_buckets))


def _count_shard_ngrams(shard: pa.Table, shared: pa.Table, min_tokens: int) -> pa.Table:
    """Count n-grams that repeat within a shard or share a fingerprint with another shard."""
    stream = _TokenStream(_deserialize_blocks(shard))
    starts, counts, _ = count_ngrams(stream.tokens, stream.owners, min_tokens)
    digests = stream.digests(min_tokens)[starts]
    num_bits, num_buckets = (
        shard[name][0].as_py() for name in ("mark_bits", "buckets")
    )
    may_repeat = (counts > 1) | has_shared_fingerprint(digests, num_bits, shared)
    emit_mask = may_repeat & stream.is_within(min_tokens)[starts]
    return _with_shard_keys(
        shard, bucket_counts(digests[emit_mask], counts[emit_mask], num_buckets)
    )


def _with_shard_keys(shard: pa.Table, columns: dict[str, pa.Array]) -> pa.Table:
    keys = {
        name: pa.repeat(shard[name][0], len(columns["bucket"])) for name in SHARD_KEYS
    }
    return pa.table(keys | columns)


def _extract_shard(
    shard: pa.Table, totals: pa.Table, min_tokens: int, shares: tuple[float, float]
) -> pa.Table:
    """Extract the main text of a shard's pages using the host-level n-gram ``totals``."""
    parsed = _deserialize_blocks(shard)
    stream = _TokenStream(parsed)
    counts = lookup_total_counts(stream.digests(min_tokens), totals)
    block_freqs = stream.spreads(_max_covering_count(counts, min_tokens))
    return _remove_boilerplate(
        shard, parsed, block_freqs, shard["distinct"][0].as_py(), shares
    )


def _remove_boilerplate(
    rows: pa.Table,
    parsed: list[list[Block]],
    block_freqs: list[list[int]],
    distinct_pages: int,
    shares: tuple[float, float],
) -> pa.Table:
    repeat_threshold = max(shares[0] * distinct_pages, 2)
    template_threshold = max(shares[1] * distinct_pages, MIN_TEMPLATE_PAGES)
    results = []
    for blocks, freqs in zip(parsed, block_freqs, strict=True):
        main_parts = []
        full_parts = []
        repeated_chars = 0
        declared_chars = 0
        template_chars = 0
        own_chars = 0
        regions = _classify_regions(blocks, freqs)
        for block, freq, region in zip(blocks, freqs, regions, strict=True):
            if region == BODY and freq >= template_threshold:
                template_chars += len(block.text)
                full_parts.append(block.text)
            elif region != BODY and freq >= repeat_threshold:
                repeated_chars += len(block.text)
            elif region == OUTSIDE:
                declared_chars += len(block.text)
            else:
                own_chars += len(block.text) * (region == BODY)
                main_parts.append(block.text)
                full_parts.append(block.text)
        full_text = " ".join(full_parts) if template_chars else None
        results.append(
            (
                " ".join(main_parts),
                full_text,
                repeated_chars + template_chars,
                declared_chars,
                template_chars,
                own_chars,
            )
        )
    texts, full_texts, *counts = zip(*results, strict=True)
    columns = [rows["page_id"], rows["url"], rows["host"]]
    columns += [
        pa.array(texts),
        pa.array(full_texts, pa.string()),
        *map(pa.array, counts),
    ]
    return pa.table(columns, [column.split()[0] for column in EXTRACTED_DDL.split(",")])
