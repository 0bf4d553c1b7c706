"""Store token ids in compact binary files as Stream VByte-encoded frequency ranks (Lemire, Kurz and Rupp 2018).

A directory holds shards named ``<start offset>.tokens``, which sort in document order, and ``_index.json``,
which is written last and lists the ids by descending frequency. All integers are little-endian. The shard layout is:

    header     "VLT1", document count (u32), token count (u64), global offset of the first token (u64)
    documents  per document: doc_id (i64), token count (i64)
    control    two bits per token, low bits first: rank byte length minus one; padded to four tokens with rank 0
    data       the rank bytes

The 256 most frequent ids therefore take 1.25 bytes each, and decoding never inspects a data byte to locate the next.
"""

import json
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelake.llm.arrays import lengths_to_offsets, pack, find_run_offsets, unpack
from venuelake.llm.tasks import (
    Batches,
    map_batches,
    map_slices,
    slice_batches,
    transient_shuffles,
)
from venuelake.llm.tokenizing import TOKEN_ID_DTYPE, ByteLevelTokenizer
from venuelake.sources.files import Folder, generate_unique_name
from venuelake.sources.workspace import scratch_folder, store

SHARD_TOKENS = 1 << 23
INDEX_FILE = "_index.json"
MAGIC = b"VLT1"
HEADER_FORMAT = "<4sIQQ"

# Ranks are encoded in blocks of this size (a multiple of four) so that intermediate arrays fit in the CPU cache.
_BLOCK_TOKENS = 1 << 16
# For each control byte, a mask of the stored bytes among the 16 bytes of its four ranks.
_STORED_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None, None] >> 2 * np.arange(4)[:, None]) & 3
).reshape(256, 16)
_DATA_BYTE_COUNTS = _STORED_BYTE_MASKS.sum(axis=1)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize all documents, append ``end_id`` to each, and write them to a new directory in ``doc_id`` order.

    A null or empty text is written as just ``end_id``. Rows with a null ``doc_id`` cannot be ordered and are dropped.
    Rows with duplicate ids are all written, ordered by text. A document is never split across shards, regardless of
    its length. Frequency ties are broken by ascending token id.

    Tasks write each shard to a temporary file through pyarrow's file systems, then rename it. Shard names and contents
    are determined by a materialized table, so task retries are idempotent.
    """
    spark = docs.sparkSession
    target = Folder(docs.sparkSession, path)
    if target.last("*"):
        raise FileExistsError(f"{path} is not empty")
    tokenizer = ByteLevelTokenizer.broadcast(spark, tokenizer_path)
    # Stage the ids in a table until they are ranked, using the smallest dtype that fits the vocabulary.
    id_dtype = np.min_scalar_type(max(tokenizer.value.greatest_id, end_id))
    with scratch_folder(spark) as staging_dir:
        with transient_shuffles(spark):
            tokenized = store(
                _tokenize_in_order(docs, tokenizer, end_id, id_dtype), staging_dir
            )
        ranked_ids = _ids_by_frequency(tokenized, id_dtype)
        shard_stats = _write_shards(
            _add_start_offsets(tokenized),
            id_dtype,
            target.uri(),
            ranked_ids,
            shard_tokens,
        )
        totals = shard_stats.agg(
            F.count("*").alias("shards"),
            *(F.sum(name).alias(name) for name in shard_stats.columns),
        )
        index = totals.fillna(0).first().asDict() | {
            "end_id": end_id,
            "ranked_ids": ranked_ids,
        }
    target.create_text(INDEX_FILE, json.dumps(index))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a fully written directory as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers. Raises ``ValueError`` if the shard count or
    total size does not match the index, for example after an interrupted copy.
    """
    index = json.loads(Folder(spark, path).read_text(INDEX_FILE))
    ranked_ids = np.array(index["ranked_ids"], TOKEN_ID_DTYPE)
    expected = (index["shards"], index["bytes"])
    files = spark.read.format("binaryFile").load(path, pathGlobFilter="*.tokens")
    actual = tuple(files.agg(F.count("*"), F.zeroifnull(F.sum("length"))).first())
    if actual != expected:
        raise ValueError(
            f"the shards and bytes in {path} are {actual}, but its index lists {expected}"
        )

    def decode_partition(batches: Batches) -> Batches:
        contents = (
            content.as_buffer() for batch in batches for content in batch["content"]
        )
        return slice_batches(
            (decode_shard(content, ranked_ids) for content in contents), "ids"
        )

    return map_batches(
        files.select("content"),
        decode_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def encode_ranks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit integers as Stream VByte control bytes and data bytes."""
    ranks = np.pad(ranks.astype("<u4", copy=False), (0, -len(ranks) % 4))
    extra_bytes = sum((ranks >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(extra_bytes[i::4] << 2 * i for i in range(4))
    return (
        control,
        ranks.view(np.uint8)[_STORED_BYTE_MASKS.take(control, axis=0).ravel()],
    )


def decode_ranks(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` ranks. One table lookup per control byte scatters the data bytes of four ranks."""
    decoded = np.zeros(16 * len(control), np.uint8)
    decoded[_STORED_BYTE_MASKS.take(control, axis=0).ravel()] = data
    return decoded.view("<u4")[:count]


def decode_shard(content: bytes | pa.Buffer, ranked_ids: np.ndarray) -> pa.RecordBatch:
    """Decode one shard into a batch of documents. Training jobs can call this without Spark."""
    magic, n_docs, n_tokens, start = struct.unpack_from(HEADER_FORMAT, content)
    if magic != MAGIC:
        raise ValueError("not a shard of token ids")
    body = np.frombuffer(content, np.uint8, offset=struct.calcsize(HEADER_FORMAT))
    doc_table, control, data = np.split(
        body, np.cumsum([16 * n_docs, (n_tokens + 3) // 4])
    )
    doc_ids, lengths = doc_table.view("<i8").reshape(-1, 2).T
    ids = np.empty(n_tokens, TOKEN_ID_DTYPE)
    offsets = lengths_to_offsets(lengths)
    for block, block_control in zip(
        _blocks(ids, _BLOCK_TOKENS), _blocks(control, _BLOCK_TOKENS // 4)
    ):
        block_data, data = np.split(data, [_DATA_BYTE_COUNTS.take(block_control).sum()])
        block[:] = ranked_ids.take(decode_ranks(block_control, block_data, len(block)))
    columns = {
        "doc_id": doc_ids,
        "start": start + offsets[:-1],
        "n_tokens": lengths,
        "ids": pack(ids, offsets),
    }
    return pa.record_batch(columns)


def _blocks(values: np.ndarray, size: int) -> list[np.ndarray]:
    return np.split(values, range(size, len(values), size))


def _tokenize_in_order(
    docs: DataFrame, tokenizer: Broadcast, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Sort the documents, then tokenize them. ``before`` is the token offset within partition ``part``.

    Sorting comes first because the range partitioner's sampling pass would otherwise run tokenization twice.
    """

    def tokenize_partition(batches: Batches) -> Batches:
        token_offset = 0
        for batch in slice_batches(batches, "text"):
            ids, offsets = tokenizer.value.encode(batch["text"], end_id)
            counts = {
                "before": token_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            packed_ids = pack(ids.astype(id_dtype), offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": batch["part"],
                    **counts,
                    "ids": packed_ids,
                }
            )
            token_offset += offsets[-1]

    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    schema = "doc_id long, part int, before long, n_tokens long, ids binary"
    return map_batches(
        sorted_texts.withColumn("part", F.spark_partition_id()),
        tokenize_partition,
        schema,
    )


def _ids_by_frequency(tokenized: DataFrame, id_dtype: np.dtype) -> list[int]:
    """Return the distinct token ids by descending frequency. The collected result is bounded by the vocabulary size."""

    def count_tokens(batch: pa.RecordBatch) -> dict:
        counts = np.bincount(unpack(batch["ids"], id_dtype)[0])
        return {"id": np.flatnonzero(counts), "count": counts[counts > 0]}

    counts = (
        map_slices(tokenized.select("ids"), "ids", count_tokens, "id long, count long")
        .groupBy("id")
        .sum("count")
    )
    return [
        token_id
        for token_id, _ in sorted(counts.collect(), key=lambda row: (-row[1], row[0]))
    ]


def _add_start_offsets(tokenized: DataFrame) -> DataFrame:
    part_sizes = tokenized.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # The unpartitioned window is safe: it sees one row per sort partition, regardless of data size.
    part_offsets = part_sizes.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("shift"),
    )
    joined = tokenized.join(F.broadcast(part_offsets), "part")
    return joined.select(
        "doc_id", (F.col("shift") + F.col("before")).alias("start"), "n_tokens", "ids"
    )


def _write_shards(
    df: DataFrame,
    id_dtype: np.dtype,
    uri: str,
    ranked_ids: list[int],
    shard_tokens: int,
) -> DataFrame:
    id_to_rank = np.zeros(max(ranked_ids, default=0) + 1, TOKEN_ID_DTYPE)
    id_to_rank[ranked_ids] = np.arange(len(ranked_ids))

    def write_partition(batches: Batches) -> Batches:
        fs, output_dir = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
        fs.create_dir(output_dir)
        for shard in _iter_contiguous_shards(
            slice_batches(batches, "ids", shard_tokens * id_dtype.itemsize // 4),
            shard_tokens,
        ):
            ids, _ = unpack(shard["ids"], id_dtype)
            control, data = zip(
                *(
                    encode_ranks(id_to_rank.take(block))
                    for block in _blocks(ids, _BLOCK_TOKENS)
                )
            )
            start = shard["start"][0].as_py()
            doc_table = np.stack([shard["doc_id"], shard["n_tokens"]], axis=1)
            header = struct.pack(HEADER_FORMAT, MAGIC, len(doc_table), len(ids), start)
            temp_path = f"{output_dir}/{generate_unique_name('_unfinished')}"
            with fs.open_output_stream(temp_path) as stream:
                bytes_written = sum(
                    map(
                        stream.write, (header, doc_table.astype("<i8"), *control, *data)
                    )
                )
            fs.move(temp_path, f"{output_dir}/{start:020}.tokens")
            yield pa.record_batch(
                {
                    "documents": [len(doc_table)],
                    "tokens": [len(ids)],
                    "bytes": [bytes_written],
                }
            )

    return map_batches(df, write_partition, "documents long, tokens long, bytes long")


def _iter_contiguous_shards(
    batches: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.Table]:
    """Buffer contiguous documents and yield a shard at each offset gap or once ``shard_tokens`` is reached."""
    buffer, shard_start, shard_end = [], 0, 0
    for batch in batches:
        starts = batch["start"].to_numpy()
        offsets = lengths_to_offsets(batch["n_tokens"].to_numpy())
        run_offsets = find_run_offsets(starts - offsets[:-1])
        for run_start, run_end in zip(run_offsets[:-1], run_offsets[1:]):
            if buffer and (
                starts[run_start] != shard_end
                or shard_end - shard_start >= shard_tokens
            ):
                yield pa.Table.from_batches(buffer)
                buffer = []
            shard_start = shard_start if buffer else starts[run_start]
            buffer.append(batch.slice(run_start, run_end - run_start))
            shard_end = starts[run_start] + offsets[run_end] - offsets[run_start]
    if buffer:
        yield pa.Table.from_batches(buffer)
