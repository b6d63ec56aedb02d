"""Store a corpus as a single stream of token ids, encoded as directly addressable codes (DACs).

Directory layout::

    tokens/00003-<attempt>.dac   one file per document id range, containing a sequence of segments
    index/                       Parquet, one row per segment: file location, stream position and documents

Each task attempt writes its own file, and only attempts that Spark committed are added to the index, so failed
or retried tasks are safe. The index is written last. The directory must be accessible to all executors through
``pyarrow.fs``: a shared mount, HDFS or an object store.
"""

import json
import math
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    lit,
    spark_partition_id,
    when,
)

from reeltally.llm.addressable_codes import SegmentReader, encode_segment
from reeltally.llm.batches import Ragged, iter_bounded_batches, lengths_to_offsets
from reeltally.llm.columns import select_id_and_text
from reeltally.llm.tokenizing import TokenizerSpec
from reeltally.sources.files import SharedFolder
from reeltally.sources.scratch import materialize

DOCUMENTS_PER_FILE = 100_000
SEGMENT_BYTES = 4 << 20

_SEGMENT_SCHEMA = "shard INT, file STRING, offset BIGINT, tokens BIGINT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>"
_POSITIONS_PER_BUCKET = 1 << 20


def write_token_files(
    documents_df: DataFrame,
    folder: str,
    tokenizer: TokenizerSpec,
    end_id: int,
    documents_per_file: int = DOCUMENTS_PER_FILE,
    segment_bytes: int = SEGMENT_BYTES,
) -> None:
    """Tokenize each document in full and write its token ids followed by ``end_id``, in ascending ``doc_id`` order.

    ``folder`` must be an absolute path or URI with no existing index. Each segment covers ``segment_bytes`` of text.
    Null or empty text is written as just ``end_id``. Null document ids sort first, and rows with the same id are all
    written, ordered by text. Empty input produces an empty index.
    """
    spark = documents_df.sparkSession
    texts_df = select_id_and_text(documents_df)
    if SharedFolder(spark, folder).count("index/_SUCCESS"):
        raise FileExistsError(f"{folder} already holds token files")
    sorted_df = _partition_by_id_range(
        texts_df, _compute_id_bounds(texts_df, documents_per_file)
    ).sortWithinPartitions("doc_id", "text")
    write_partition = partial(
        _write_shard,
        folder=folder,
        tokenizer=tokenizer,
        end_id=end_id,
        segment_bytes=segment_bytes,
    )
    _with_segment_starts(
        materialize(sorted_df.mapInArrow(write_partition, _SEGMENT_SCHEMA))
    ).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its stream position), ``n_tokens`` and ``token_ids``.

    The token ids include the end-of-document id and are packed as little-endian unsigned 32-bit integers.
    """
    index_df = spark.read.parquet(f"{folder}/index")
    num_shards = (index_df.agg(F.max("shard")).first()[0] or 0) + 1
    schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, token_ids BINARY"
    return index_df.repartition(num_shards).mapInArrow(
        partial(_read_documents, folder=folder), schema
    )


def read_tokens_at(positions_df: DataFrame, folder: str) -> DataFrame:
    """Look up the ``token_id`` at each distinct stream ``position`` without decoding the surrounding tokens.

    Null and out-of-range positions are dropped.
    """
    buckets_expr = f"sequence(start DIV {_POSITIONS_PER_BUCKET}, (start + tokens) DIV {_POSITIONS_PER_BUCKET})"
    index_df = positions_df.sparkSession.read.parquet(f"{folder}/index")
    segments_df = index_df.selectExpr(
        "file", "offset", "start", "tokens", f"explode({buckets_expr}) AS bucket"
    )
    requested_df = positions_df.selectExpr(
        "bigint(position)", f"position DIV {_POSITIONS_PER_BUCKET} AS bucket"
    ).distinct()
    matched_df = requested_df.join(segments_df, "bucket").filter(
        "position >= start AND position < start + tokens"
    )
    read_partition = partial(_read_positions, folder=folder)
    return matched_df.sortWithinPartitions("position").mapInArrow(
        read_partition, "position BIGINT, token_id BIGINT"
    )


def _compute_id_bounds(texts_df: DataFrame, documents_per_file: int) -> list[int]:
    """Return the lower ``doc_id`` bound of every file except the first. Only the id column is scanned."""
    ids_df = texts_df.select("doc_id").filter("doc_id IS NOT NULL")
    num_files = max(
        math.ceil(ids_df.count() / documents_per_file),
        texts_df.sparkSession.sparkContext.defaultParallelism,
    )
    min_ids_df = (
        ids_df.repartitionByRange(num_files, "doc_id")
        .groupBy(spark_partition_id())
        .agg(F.min("doc_id"))
    )
    return sorted(min_id for _, min_id in min_ids_df.collect())[1:]


def _partition_by_id_range(texts_df: DataFrame, bounds: list[int]) -> DataFrame:
    """Repartition into one partition per id range, using binary search over ``bounds``.

    ``repartitionByRange`` would read all the text twice because of its sampling pass.
    """
    bounds_array = from_json(lit(json.dumps(bounds)), "array<bigint>")

    def binary_search_step(shard: Column, step: Column) -> Column:
        return when(
            get(bounds_array, shard + step - 1) <= col("doc_id"), shard + step
        ).otherwise(shard)

    steps = lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)])
    sharded_df = texts_df.withColumn(
        "shard", aggregate(steps, lit(0), binary_search_step)
    )
    return sharded_df.repartitionById(len(bounds) + 1, "shard").drop("shard")


def _with_segment_starts(segments_df: DataFrame) -> DataFrame:
    """Add each segment's start position in the stream. The only unpartitioned window covers one row per file."""

    def sum_preceding_tokens(window: Window):
        return F.sum("tokens").over(window) - col("tokens")

    shard_totals_df = segments_df.groupBy("shard").agg(F.sum("tokens").alias("tokens"))
    shard_starts_df = shard_totals_df.select(
        "shard", sum_preceding_tokens(Window.orderBy("shard")).alias("start")
    )
    start_in_shard = sum_preceding_tokens(Window.partitionBy("shard").orderBy("offset"))
    return segments_df.join(shard_starts_df, "shard").withColumn(
        "start", col("start") + start_in_shard
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer: TokenizerSpec,
    end_id: int,
    segment_bytes: int,
) -> Iterator[pa.RecordBatch]:
    segment_batches = iter_bounded_batches(batches, "text", segment_bytes)
    if (batch := next(segment_batches, None)) is None:
        return
    encode = tokenizer.encoder()
    shard = TaskContext.get().partitionId()
    fs, root = FileSystem.from_uri(folder)
    relative_path = f"tokens/{shard:05d}-{uuid.uuid4().hex}.dac"
    fs.create_dir(f"{root}/tokens")
    with fs.open_output_stream(f"{root}/{relative_path}") as file:
        for batch in chain([batch], segment_batches):
            token_ids, offset = encode(batch["text"]), file.tell()
            stream = np.insert(token_ids.values, token_ids.offsets[1:], end_id)
            file.write(encode_segment(stream))
            yield pa.record_batch(
                {
                    "shard": pa.array([shard], pa.int32()),
                    "file": [relative_path],
                    "offset": [offset],
                    "tokens": [len(stream)],
                    "doc_ids": pa.array(
                        [batch["doc_id"].to_pylist()], pa.list_(pa.int64())
                    ),
                    "lengths": [token_ids.lengths + 1],
                }
            )


def _read_documents(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(folder)
    for batch in batches:
        for row in batch.to_struct_array():
            segment = row.as_py()
            with fs.open_input_file(f"{root}/{segment['file']}") as file:
                stream = SegmentReader(file.read_at, segment["offset"]).read(
                    0, segment["tokens"]
                )
            token_ids = Ragged(stream, lengths_to_offsets(np.array(segment["lengths"])))
            yield pa.record_batch(
                {
                    "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                    "start": segment["start"] + token_ids.offsets[:-1],
                    "n_tokens": token_ids.lengths,
                    "token_ids": token_ids.to_binary(),
                }
            )


def _read_positions(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(folder)
    for batch in batches:
        token_ids = []
        for (relative_path, offset), rows in groupby(
            batch.to_pylist(), itemgetter("file", "offset")
        ):
            with fs.open_input_file(f"{root}/{relative_path}") as file:
                reader = SegmentReader(file.read_at, offset)
                token_ids += [reader[row["position"] - row["start"]] for row in rows]
        yield pa.record_batch(
            {"position": batch["position"], "token_id": pa.array(token_ids, pa.int64())}
        )
