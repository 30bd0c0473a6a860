"""Store a corpus as entropy-coded token ids, ordered by ``doc_id``, and read it back in parallel.

A token folder holds three Parquet tables, so Spark's commit protocol handles task failures on any file system:

* ``frequencies``: the frequency table shared by all frames, with columns ``token_id`` and ``frequency``.
* ``frames``: chunks of whole documents, with their ``doc_ids`` and ``lengths``, the ``part`` (one per file), the
  ``offset`` of their first token within that part, and the ``frame`` itself in :mod:`dockpulse.llm.rans` format.
* ``parts``: the ``start`` offset of each part in the global token stream. Written last, it marks the folder complete.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dockpulse.llm.batches import (
    ddl_to_arrow_schema,
    from_buffers,
    to_buffers,
    slice_by_size,
    map_texts,
    lengths_to_offsets,
    ship_library,
)
from dockpulse.llm.rans import CorruptFrameError, FrequencyTable
from dockpulse.llm.scratch import workspace, write_parquet
from dockpulse.llm.text import DOCUMENT_KEY, select_keyed_texts, total
from dockpulse.llm.tokenising import encoder_for
from dockpulse.operators.joins import lookup_join
from dockpulse.storage import require_empty

_FREQUENCIES_SCHEMA = "token_id long, frequency long"
_FRAMES_SCHEMA = (
    "part int, offset long, doc_ids array<long>, lengths array<long>, frame binary"
)
_PARTS_SCHEMA = "part int, start long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

_FRAME_TOKENS = 2 << 20
# Frames are large and already compressed. Small row groups limit the batch size on read.
_FRAME_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = 1 << 27,
) -> None:
    """Tokenise each text, append ``end_id``, and write the result to ``folder``, which must be empty or not exist.

    Token frequencies are counted over all documents. ``tokenizer_path`` is a ``tokenizers`` file on the machine that
    submits the job. Every row is written, including duplicates. A null or empty text is encoded as just ``end_id``.
    Null ids sort first, and texts with the same id are ordered by hash. Other columns are ignored. Empty input
    produces a folder that reads back as an empty DataFrame.
    """
    spark = docs.sparkSession
    require_empty(spark, folder)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    id_dtype = np.min_scalar_type(vocab_size - 1)

    with workspace(spark) as store:
        # A unique row id lets range partitioning split any number of identical rows across partitions.
        tokenised = _tokenise(docs, definition, end_id, id_dtype).withColumn(
            "serial", F.monotonically_increasing_id()
        )
        tokenised = store(tokenised)
        counts = _count_ids(tokenised, vocab_size, id_dtype)
        freq_table = FrequencyTable.from_counts(counts)
        sort_keys = [*DOCUMENT_KEY, "serial"]
        n_files = _choose_file_count(spark, int(counts.sum()), tokens_per_file)
        sorted_docs = tokenised.repartitionByRange(
            n_files, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        frames = write_parquet(
            _encode_frames(sorted_docs, freq_table, id_dtype),
            f"{folder}/frames",
            **_FRAME_OPTIONS,
        )

    frequencies = pa.table(
        {
            "token_id": np.arange(vocab_size),
            "frequency": freq_table.frequencies.astype(np.int64),
        }
    )
    write_parquet(
        spark.createDataFrame(frequencies).coalesce(1), f"{folder}/frequencies"
    )
    part_sizes = frames.groupBy("part").agg(
        F.sum(total(F.col("lengths"))).alias("size")
    )
    start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    write_parquet(part_sizes.select("part", start.alias("start")), f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers. A corrupt frame fails the job.
    """
    frequencies = (
        spark.read.schema(_FREQUENCIES_SCHEMA)
        .parquet(f"{folder}/frequencies")
        .toArrow()
        .sort_by("token_id")
    )
    freq_table_bc = spark.sparkContext.broadcast(
        FrequencyTable(frequencies["frequency"].to_numpy())
    )
    schema = ddl_to_arrow_schema(_DOCUMENTS_SCHEMA)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for frame_start, doc_ids, lengths, frame in zip(
                *batch.columns, strict=True
            ):
                ids = freq_table_bc.value.decode(frame.as_py())
                offsets = lengths_to_offsets(lengths.values.to_numpy())
                if len(ids) != offsets[-1]:
                    raise CorruptFrameError(
                        "the frame and its documents differ in length"
                    )
                doc_starts = frame_start.as_py() + offsets[:-1]
                encoded = from_buffers(ids.astype("<u4", copy=False), 4 * offsets)
                yield pa.record_batch(
                    [doc_ids.values, doc_starts, lengths.values, encoded], schema=schema
                )

    ship_library(spark)
    frames = spark.read.schema(_FRAMES_SCHEMA).parquet(f"{folder}/frames")
    joined = lookup_join(
        frames, spark.read.schema(_PARTS_SCHEMA).parquet(f"{folder}/parts"), ["part"]
    )
    return joined.selectExpr(
        "start + offset AS first", "doc_ids", "lengths", "frame"
    ).mapInArrow(decode_partition, _DOCUMENTS_SCHEMA)


def _choose_file_count(spark: SparkSession, n_tokens: int, tokens_per_file: int) -> int:
    """Choose enough files to respect ``tokens_per_file``, or up to one per shuffle partition if each fills a frame."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        n_tokens // tokens_per_file + 1,
        min(n_tokens // _FRAME_TOKENS, shuffle_partitions),
    )


def _tokenise(
    docs: DataFrame, definition: str, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    definition_bc = docs.sparkSession.sparkContext.broadcast(definition)

    def tokenise_batch(batch: pa.RecordBatch) -> list:
        ids, offsets = encoder_for(definition_bc.value).encode(batch["text"])
        terminated_ids = np.insert(
            ids.astype(id_dtype, copy=False), offsets[1:], end_id
        )
        encoded = from_buffers(
            terminated_ids, (offsets + np.arange(len(offsets))) * id_dtype.itemsize
        )
        return [batch["doc_id"], batch["text_hash"], encoded]

    texts = select_keyed_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    return map_texts(
        texts,
        tokenise_batch,
        "doc_id long, text_hash long, ids binary",
        slice_bytes=4 << 20,
    )


def _count_ids(tokenised: DataFrame, vocab_size: int, id_dtype: np.dtype) -> np.ndarray:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            ids = to_buffers(batch["ids"])[0].view(id_dtype)
            for start in range(0, len(ids), _FRAME_TOKENS):
                counts += np.bincount(
                    ids[start : start + _FRAME_TOKENS], minlength=vocab_size
                )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "frequency": counts[counts > 0]}
        )

    totals = (
        tokenised.select("ids")
        .mapInArrow(count_tokens, _FREQUENCIES_SCHEMA)
        .groupBy("token_id")
        .sum("frequency")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _encode_frames(
    sorted_docs: DataFrame, freq_table: FrequencyTable, id_dtype: np.dtype
) -> DataFrame:
    freq_table_bc = sorted_docs.sparkSession.sparkContext.broadcast(freq_table)
    schema = ddl_to_arrow_schema(_FRAMES_SCHEMA)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for chunk in _split_batches(batches, _FRAME_TOKENS * id_dtype.itemsize):
            data, offsets = to_buffers(chunk["ids"])
            ids = data.view(id_dtype)
            lengths = np.diff(offsets) // id_dtype.itemsize
            row = [
                chunk["part"][0].as_py(),
                offset,
                chunk["doc_id"].to_pylist(),
                lengths,
                freq_table_bc.value.encode(ids),
            ]
            yield pa.record_batch([[value] for value in row], schema=schema)
            offset += len(ids)

    return sorted_docs.select(
        F.spark_partition_id().alias("part"), "doc_id", "ids"
    ).mapInArrow(encode_partition, _FRAMES_SCHEMA)


def _split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in slice_by_size(
            np.diff(to_buffers(batch["ids"])[1]), max_bytes
        ):
            yield batch.slice(start, end - start)
