"""CLI commands for the corpus operators: ``python -m dockpulse.llm COMMAND --help``."""

from argparse import Namespace

from pyspark.sql import SparkSession

from dockpulse.cli.options import Commands, optional_arg, required_arg
from dockpulse.llm import chat_format, language_id, mixing, sharding
from dockpulse.llm.decontamination import SpacedSeeds, drop_contaminated
from dockpulse.llm.line_dedup import drop_common_lines
from dockpulse.llm.quality import QualityRules, drop_low_quality
from dockpulse.llm.scratch import stored
from dockpulse.llm.simhash import drop_near_duplicates
from dockpulse.llm.substring_dedup import remove_repeated_spans
from dockpulse.llm.token_files import write_token_files

COMMANDS = Commands()

_DOCUMENTS_OPTION = required_arg("--documents", "Parquet table with doc_id and text")
_OUTPUT_OPTION = required_arg("--output", "new folder for the result")


@COMMANDS.taking(
    _DOCUMENTS_OPTION,
    _OUTPUT_OPTION,
    optional_arg("--min-documents", "that make a line common", type=int, default=3),
)
def dedup_lines(spark: SparkSession, options: Namespace) -> None:
    """Remove lines that appear in many documents."""
    drop_common_lines(
        spark.read.parquet(options.documents), options.min_documents
    ).write.parquet(options.output)


@COMMANDS.taking(
    _DOCUMENTS_OPTION,
    _OUTPUT_OPTION,
    optional_arg("--min-words", "of a repeated passage", type=int, default=20),
)
def dedup_passages(spark: SparkSession, options: Namespace) -> None:
    """Remove duplicate passages, keeping the first occurrence in the corpus."""
    remove_repeated_spans(
        spark.read.parquet(options.documents), options.min_words
    ).write.parquet(options.output)


@COMMANDS.taking(
    _DOCUMENTS_OPTION,
    _OUTPUT_OPTION,
    optional_arg(
        "--radius", "bits in which near copies may differ", type=int, default=3
    ),
)
def dedup_documents(spark: SparkSession, options: Namespace) -> None:
    """Keep one document from each cluster of near-duplicates."""
    drop_near_duplicates(
        spark.read.parquet(options.documents), radius=options.radius
    ).write.parquet(options.output)


@COMMANDS.taking(
    _DOCUMENTS_OPTION,
    _OUTPUT_OPTION,
    required_arg(
        "--labelled", "Parquet table with doc_id, text and lang to learn from"
    ),
    required_arg("--vocabulary", "tiktoken rank file"),
    optional_arg(
        "--keep", "the wanted languages; by default all that are labelled", nargs="+"
    ),
)
def filter_languages(spark: SparkSession, options: Namespace) -> None:
    """Keep documents confidently classified as one of the target languages."""
    model = language_id.fit_language_model(
        spark.read.parquet(options.labelled), options.vocabulary
    )
    language_id.filter_by_language(
        spark.read.parquet(options.documents), model, options.keep
    ).write.parquet(options.output)


@COMMANDS.taking(
    _DOCUMENTS_OPTION,
    _OUTPUT_OPTION,
    optional_arg(
        "--confidence",
        "share of ordinary texts to keep",
        type=float,
        default=QualityRules.confidence,
    ),
)
def filter_quality(spark: SparkSession, options: Namespace) -> None:
    """Drop documents that are quality outliers for their lang and source."""
    rules = QualityRules(confidence=options.confidence)
    drop_low_quality(spark.read.parquet(options.documents), rules).write.parquet(
        options.output
    )


@COMMANDS.taking(
    _DOCUMENTS_OPTION,
    _OUTPUT_OPTION,
    required_arg("--benchmark", "Parquet table with item_id and text"),
    optional_arg(
        "--window", "words of an overlap", type=int, default=SpacedSeeds.window
    ),
    optional_arg(
        "--substitutions",
        "words of those that may differ",
        type=int,
        default=SpacedSeeds.substitutions,
    ),
)
def decontaminate(spark: SparkSession, options: Namespace) -> None:
    """Drop documents that overlap with a benchmark."""
    docs_df = spark.read.parquet(options.documents)
    benchmark_df = spark.read.parquet(options.benchmark)
    drop_contaminated(
        docs_df, benchmark_df, SpacedSeeds(options.window, options.substitutions)
    ).write.parquet(options.output)


@COMMANDS.taking(
    _DOCUMENTS_OPTION,
    _OUTPUT_OPTION,
    required_arg("--weights", "CSV file of source and weight, with a header"),
    optional_arg(
        "--scale",
        "size of the mix, relative to the corpus",
        type=float,
        default=mixing.Mixture.scale,
    ),
    optional_arg(
        "--max-epochs",
        "how often a source may be read",
        type=float,
        default=mixing.Mixture.max_epochs,
    ),
)
def mix(spark: SparkSession, options: Namespace) -> None:
    """Upsample or downsample each source to its target share of the word count."""
    weights_df = spark.read.csv(
        options.weights,
        schema="source string, weight double",
        header=True,
        mode="FAILFAST",
    )
    mixture = mixing.Mixture(weights_df, options.scale, options.max_epochs)
    mixing.mix_sources(spark.read.parquet(options.documents), mixture).write.parquet(
        options.output
    )


@COMMANDS.taking(
    _DOCUMENTS_OPTION,
    _OUTPUT_OPTION,
    required_arg("--shards", "number of shards", type=int),
    optional_arg(
        "--links",
        "Parquet table of ids a and b to keep together; by default those of equal texts",
    ),
)
def shard(spark: SparkSession, options: Namespace) -> None:
    """Assign each document a shard and a slot, balancing shard sizes and keeping linked documents together."""
    items_df = stored(sharding.measure_texts(spark.read.parquet(options.documents)))
    edges_df = (
        spark.read.parquet(options.links)
        if options.links
        else sharding.build_group_edges(items_df, "digest")
    )
    sharding.assign_shards(
        items_df.drop("digest"), edges_df, options.shards
    ).write.parquet(options.output)


@COMMANDS.taking(
    _DOCUMENTS_OPTION,
    _OUTPUT_OPTION,
    required_arg("--tokenizer", "file of the tokenizers library"),
    required_arg("--end-id", "id to append to every document", type=int),
)
def write_tokens(spark: SparkSession, options: Namespace) -> None:
    """Write the corpus as entropy-coded token ids."""
    write_token_files(
        spark.read.parquet(options.documents),
        options.output,
        options.tokenizer,
        options.end_id,
    )


@COMMANDS.taking(
    required_arg(
        "--turns", "Parquet table with conv_id, turn, role, and parts or text"
    ),
    _OUTPUT_OPTION,
)
def format_chats(spark: SparkSession, options: Namespace) -> None:
    """Render conversations as training text with loss masks and attachment lists."""
    turns_df = spark.read.parquet(options.turns)
    normalised_df = (
        turns_df
        if "parts" in turns_df.columns
        else chat_format.wrap_text_turns(turns_df)
    )
    chat_format.format_chats(normalised_df).write.parquet(options.output)
