"""Benchmark contamination detection by MinHash containment, using built-in Spark functions.

The Jaccard similarity of a short item and a long document is near zero, so fixed-size sketches
cannot detect containment. Instead, items are partitioned by size, and each partition has its own
sketch length and hash ceiling. An item's sketch holds its smallest shingle hashes. A document's
sketch holds all of its hashes up to the highest ceiling among the partitions it is large enough
to match, so it grows with the document.

A sketch is longer than the number of shingles a match may be missing, so there are no false
negatives. The few candidate pairs with enough sketch overlap are verified on the actual shingles.

Common shingles (the ``stock`` column), such as an instruction that prefixes every item, are
excluded from the sketches. Otherwise, any document containing them would join to all those items.
"""

from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallywind.llm.corpus import (
    deduplicate_by_id,
    null_to_empty,
    settle,
    texts_by_id,
    exclude_documents,
)
from tallywind.operators.joins import fits_broadcast, lookup

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Sketch hits a candidate usually needs. More than one, so a common phrase alone is not enough.
EXTRA_SKETCH_HASHES = 3
# A shingle is common if it occurs in more items than this. Affects performance, never results.
COMMON_SHINGLE_THRESHOLD = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Find document-item pairs sharing at least ``min_containment`` of the item's distinct shingles.

    ``benchmark`` has ``item_id`` and ``text``. Returns ``doc_id``, ``item_id``, ``item_shingles``,
    ``shared_shingles`` and ``containment``. Text is tokenized into lower-cased alphanumeric words,
    so punctuation and whitespace are ignored. An item shorter than one shingle must occur in full.

    Null texts and texts without words never match, and long texts are not truncated. Documents
    with a null id are dropped, and the rest are deduplicated by id. Duplicate item rows count once;
    distinct items with the same id or a null id are matched separately.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    texts = texts_by_id(docs)
    items = settle(_sketch_items(benchmark, shingle_words, min_containment))
    candidates = settle(_find_candidates(texts, items))
    shared_counts = _shared_shingles(texts, items, candidates)
    return shared_counts.filter("shared >= needed").select(
        "doc_id",
        "item_id",
        F.col("size").cast("long").alias("item_shingles"),
        F.col("shared").alias("shared_shingles"),
        (F.col("shared") / F.col("size")).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Drop documents flagged by ``find_contamination``; return one row per id with all columns."""
    contaminated = find_contamination(docs, benchmark, shingle_words, min_containment)
    return exclude_documents(deduplicate_by_id(docs), contaminated)


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0).alias("words")


def _shingle_starts(width: Column | int) -> Column:
    last = F.size("words") - width
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(
        F.array().cast("array<int>")
    )


def _shingles(width: Column) -> Column:
    return F.transform(
        _shingle_starts(width),
        lambda start: F.array_join(F.slice("words", start + 1, width), " "),
    )


def _hash_shingle(words: Column, start: Column | int, width: int) -> Column:
    """Hash ``width`` words from ``start``. Out-of-range words are null, which the hash ignores."""
    return F.xxhash64(*(F.get(words, start + offset) for offset in range(width)))


def _sketch_items(
    benchmark: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Compute each item's ``shingles``, minimum overlap (``needed``) and MinHash ``sketch``."""

    def min_overlap(size: Column) -> Column:
        return F.greatest(F.ceil(size * min_containment - 1e-9), F.lit(1))

    # Partition upper bounds are powers of two. Sketches are sized for the largest possible item.
    max_size = F.pow(2, "partition")
    sketch_length = (max_size - min_overlap(max_size) + EXTRA_SKETCH_HASHES).cast("int")
    hashes = F.transform(
        "shingles",
        lambda shingle: _hash_shingle(F.split(shingle, " "), 0, shingle_words),
    )
    items = settle(
        benchmark.select("item_id", null_to_empty("text").alias("text"))
        .distinct()
        .select(
            "item_id",
            F.md5(F.to_json(F.struct("item_id", "text"))).alias("item"),
            _words(),
        )
        .withColumn("width", F.least(F.size("words"), F.lit(shingle_words)))
        .filter("width > 0")
        .withColumn("shingles", F.array_distinct(_shingles(F.col("width"))))
        .withColumn("size", F.size("shingles"))
        .withColumn("needed", min_overlap(F.col("size")))
        .withColumn("partition", F.ceil(F.log2("size")))
        .withColumn("hashes", F.sort_array(hashes))
        .drop("words")
    )
    # Pad a sketch with common hashes only if common shingles alone could produce a match.
    min_length = (F.col("size") - F.col("needed") + 1).cast("int")
    length = F.least(sketch_length, F.greatest(F.size("own"), min_length))
    return (
        items.join(_common_shingle_hashes(items), "item", "left")
        .withColumn("stock", F.coalesce("stock", F.array()))
        .withColumn("own", F.array_except("hashes", "stock"))
        .withColumn("sketch", F.slice(F.concat("own", "stock"), 1, length))
        .drop("hashes", "own", "stock")
    )


def _common_shingle_hashes(items: DataFrame) -> DataFrame:
    """Collect common shingle hashes into ``stock``, rarest first, per ``item`` that has any."""
    hashes = items.select("item", F.explode(F.array_distinct("hashes")).alias("hash"))
    common = (
        hashes.groupBy("hash").count().filter(F.col("count") > COMMON_SHINGLE_THRESHOLD)
    )
    by_count = F.sort_array(F.collect_list(F.struct("count", "hash")))
    return (
        lookup(hashes, common, ["hash"])
        .groupBy("item")
        .agg(by_count["hash"].alias("stock"))
    )


def _find_candidates(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Return, per ``doc_id``, the ``items`` with enough sketch hits to be a possible match."""
    min_hits = F.size("sketch") - (F.col("size") - F.col("needed"))
    index = items.select(
        "item", min_hits.alias("min_hits"), F.posexplode("sketch")
    ).toDF("item", "min_hits", "rank", "hash")
    partitions = (
        items.groupBy("width", "partition")
        .agg(
            F.min("needed").alias("needed"),
            F.max(F.array_max("sketch")).alias("ceiling"),
        )
        .collect()
    )
    sketches = [
        _sketch_document(width, list(group))
        for width, group in groupby(
            sorted(partitions), key=lambda partition: partition.width
        )
    ]
    hashes = F.concat(F.array().cast("array<long>"), *sketches)
    probes = texts.select("doc_id", _words()).select(
        "doc_id", F.explode(hashes).alias("hash")
    )
    return (
        probes.join(F.broadcast(index) if fits_broadcast(index) else index, "hash")
        .groupBy("doc_id", "item", "min_hits")
        .agg(F.count_distinct("rank").alias("hits"))
        .filter("hits >= min_hits")
        .groupBy("doc_id")
        .agg(F.collect_list("item").alias("items"))
    )


def _shared_shingles(
    texts: DataFrame, items: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Count the exact number of ``shared`` shingles for each candidate pair.

    Each document is scanned once for the shingles of all its candidate items.
    """
    pairs = lookup(
        candidates.select("doc_id", F.explode("items").alias("item")), items, ["item"]
    )
    item_shingles = pairs.withColumn("shingle", F.explode("shingles"))
    targets = item_shingles.groupBy("doc_id", "width").agg(
        F.collect_set("shingle").alias("wanted")
    )
    intersection = F.array_intersect(_shingles(F.col("width")), "wanted")
    matched_shingles = (
        lookup(texts, candidates.select("doc_id"), ["doc_id"], "left_semi")
        .join(targets, "doc_id")
        .select("doc_id", "width", "wanted", _words())
        .select("doc_id", F.explode(intersection).alias("shingle"))
    )
    return (
        item_shingles.join(matched_shingles, ["doc_id", "shingle"], "left_semi")
        .groupBy("doc_id", "item", "item_id", "size", "needed")
        .agg(F.count("*").alias("shared"))
    )


def _sketch_document(width: int, partitions: list[Row]) -> Column:
    """Return a document's shingle hashes up to the highest ceiling of partitions it can match."""
    hashes = F.transform(
        _shingle_starts(width),
        lambda start: _hash_shingle(F.col("words"), start, width),
    )

    def filter_hashes(ceiling: int) -> Column:
        return F.filter(hashes, lambda value: value <= ceiling)

    sketch = F.array().cast("array<long>")
    for partition in sorted(partitions, key=lambda partition: partition.ceiling):
        is_large_enough = F.size("words") - width + 1 >= partition.needed
        sketch = F.when(is_large_enough, filter_hashes(partition.ceiling)).otherwise(
            sketch
        )
    return sketch
