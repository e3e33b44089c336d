"""Queries that apply each text operator to the tables in a corpus directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywind.llm.chat import expand_conversations
from tallywind.llm.corpus import read_table
from tallywind.llm.decontamination import find_contamination
from tallywind.llm.exact_dedup import find_exact_duplicates
from tallywind.llm.language import LanguageModel, fit_language_model, identify_language
from tallywind.llm.main_text import extract_main_text
from tallywind.llm.packing import pack_documents
from tallywind.llm.repeated_spans import remove_repeated_spans
from tallywind.llm.secret_scan import PATTERN_KINDS, find_secrets
from tallywind.llm.simhash import find_near_duplicates

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def repeated_span_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Summarize each document's repeated spans (100+ bytes) and hash the remaining text."""
    return remove_repeated_spans(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's main text, its length and the removed character counts by reason."""
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extract_main_text(read_table(spark, corpus_dir, "pages")).select(
        "page_id", "url", "text", n_chars, "repeated_chars", "declared_chars"
    )


def chat_examples(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return one training example per assistant turn, with its loss mask."""
    return expand_conversations(read_table(spark, corpus_dir, "conversations"))


def exact_copy_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, corpus_dir, "documents"))


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return pairs where a document has at least 80% of a benchmark item's five-word shingles."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def secret_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's secret counts by pattern, a digest of those spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return find_secrets(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout split used to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_on_training_split(docs: DataFrame) -> LanguageModel:
    """Fit a model on the labels of documents that have an id and are not held out."""
    return fit_language_model(docs.filter(~is_held_out()))


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out of training."""
    docs = read_table(spark, corpus_dir, "documents")
    return identify_language(docs, fit_on_training_split(docs)).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "byte_share"
    )


def near_copy_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, corpus_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the word tokenizer in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(docs, path, END_OF_DOCUMENT_ID)


def packing_layout(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's checksum and position in the 2,048-token sequences."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_for_training(
        read_table(spark, corpus_dir, "documents"), tokenizer_dir
    ).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
