"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, source mixing and tokenisation.

``spark-submit corpus_pipeline.py --tables tables/ --output corpus/`` writes each stage's table and the token files.
"""

import argparse
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.llm.decontamination import drop_contaminated
from dockpulse.llm.language_id import filter_by_language
from dockpulse.llm.mixing import mix_sources
from dockpulse.llm.queries import (
    export_tokens,
    read_corpus_table,
    fit_default_language_model,
    build_default_mixture,
)
from dockpulse.llm.scratch import write_parquet
from dockpulse.llm.simhash import drop_near_duplicates
from dockpulse.session import build_session
from dockpulse.storage import require_empty, create_temp_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows confidently classified as one of the labelled languages; a row's own ``lang`` may be null.

    Drops texts that are null or contain no letters, and all rows if none is labelled. Duplicates are preserved.
    """
    return filter_by_language(
        docs.select(DOCUMENT_COLUMNS), fit_default_language_model(docs)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Texts without words form one cluster."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, radius=3
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps the ``benchmark`` table. Keep all others, including null texts and duplicates."""
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share. Rows without words are dropped."""
    mixed = mix_sources(docs.select(DOCUMENT_COLUMNS), build_default_mixture(docs))
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and return the index. Null text yields only the EOS id."""
    return export_tokens(docs, folder)


# Every stage ignores extra columns and returns an empty result for empty input.
STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on the ``documents`` table, each reading the previous stage's output, and return the last table.

    Writes the tables and the ``tokens`` directory to ``output_dir``, which must be empty (default: a temp directory).
    """
    output_dir = output_dir or create_temp_dir(spark, "pipeline")
    require_empty(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage_fn = (
            functools.partial(stage, folder=f"{output_dir}/tokens")
            if stage is encode
            else stage
        )
        docs = write_parquet(stage_fn(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--output", required=True, help="empty folder for the results")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.tables, options.output)
