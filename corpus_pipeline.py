"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the corpus directory. All but the last
return the retained rows with all their columns. The first stage filters each row independently and
drops texts that are null, empty or contain no letters. Later stages drop rows with a null id and
deduplicate by id. Texts are never truncated, and empty input produces an empty result.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tallywind.llm.corpus import read_table, settle
from tallywind.llm.decontamination import drop_contaminated
from tallywind.llm.exact_dedup import drop_exact_duplicates
from tallywind.llm.language import filter_by_language
from tallywind.llm.queries import fit_on_training_split, pack_for_training
from tallywind.llm.simhash import drop_near_duplicates
from tallywind.sources.tables import write_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely than not in one of the corpus's labelled languages."""
    return filter_by_language(docs, fit_on_training_split(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the smallest id in each connected component."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning chunks with their token ids and sequence positions."""
    return pack_for_training(docs)


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written as Parquet and read back. It is stored under the stage name in
    ``output_dir`` if given, and otherwise in the cluster's shared scratch directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        docs = (
            write_table(result, posixpath.join(output_dir, name))
            if output_dir
            else settle(result)
        )
    return docs
