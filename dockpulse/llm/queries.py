"""Corpus queries that run each operator with its production settings on a directory of tables.

Each query returns one row per document, with long texts replaced by hashes so that runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.llm.decontamination import flag_contaminated
from dockpulse.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from dockpulse.llm.line_dedup import drop_common_lines
from dockpulse.llm.mixing import Mixture, build_cyclic_weights, plan_mix
from dockpulse.llm.quality import assess_quality
from dockpulse.llm.scratch import stored
from dockpulse.llm.sharding import assign_shards, build_group_edges, measure_texts
from dockpulse.llm.simhash import find_near_duplicate_groups
from dockpulse.llm.substring_dedup import remove_repeated_spans
from dockpulse.llm.token_files import read_token_files, write_token_files
from dockpulse.sources.tables import table_path
from dockpulse.storage import create_temp_dir

LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
N_SHARDS = 16


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def held_out() -> Column:
    """Return a predicate for the 25% holdout split that is excluded from language model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_default_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a language identification model on the labelled documents outside the holdout split."""
    return fit_language_model(
        docs.filter(~held_out()), tokenizer_file(LANGUAGE_VOCABULARY)
    )


def build_default_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture with cyclic source weights 3, 1, 2, a budget of 150% of the corpus and at most two epochs."""
    return Mixture(build_cyclic_weights(docs, [3.0, 1.0, 2.0]), scale=1.5, max_epochs=2)


def export_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write token files to ``folder`` (default: a temporary directory) and read them back as a document index."""
    folder = folder or create_temp_dir(docs.sparkSession, "tokens")
    write_token_files(docs, folder, tokenizer_file(TOKENIZER), END_ID)
    tokenized_docs = read_token_files(docs.sparkSession, folder)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in three or more documents, and return line counts and a hash of the remaining text."""
    cleaned = drop_common_lines(
        read_corpus_table(spark, data_dir), min_documents=3, min_length=20
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it is in the holdout split."""
    docs = read_corpus_table(spark, data_dir)
    predictions = identify_languages(docs, fit_default_language_model(docs))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is an inlier for its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assessed = assess_quality(read_corpus_table(spark, data_dir))
    return assessed.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset and length in the token files, with a checksum of its token ids."""
    return export_tokens(read_corpus_table(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of similar byte size, co-locating exact duplicates."""
    doc_stats = stored(measure_texts(read_corpus_table(spark, data_dir)))
    assigned = assign_shards(
        doc_stats.drop("digest"), build_group_edges(doc_stats, "digest"), N_SHARDS
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 20 or more words seen earlier, and return word counts and a hash of the remaining text."""
    cleaned = remove_repeated_spans(read_corpus_table(spark, data_dir), k=20)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated by the ``benchmark`` table, with the amount of overlap and the matching items."""
    return flag_contaminated(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ``doc_id`` in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), shingle_words=3, radius=3
    )
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mixture samples from each document."""
    docs = read_corpus_table(spark, data_dir)
    return plan_mix(docs, build_default_mixture(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
