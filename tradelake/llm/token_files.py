"""Read and write shard files of token ids, bit-packed to the minimum width for the vocabulary.

A store is a folder containing ``shards/*.tok`` and the Parquet table ``manifest``, which lists the shards in
order with their starting token offsets. A store is only complete once its manifest exists. Each shard has the
following layout, in little-endian 64-bit words:

=========  ===========================================================================================
header     ``MAGIC``, bits per token id, block count, document count
blocks     token offsets of the blocks, then their byte offsets; both include a final end offset
documents  token offsets of the documents, with a final end offset; document ids; id validity flags
payload    the blocks: frames of 64 ids in ``bits`` words, LSB first, with the last frame zero-padded
=========  ===========================================================================================
"""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.llm.batches import (
    to_binary_array,
    to_list_array,
    bounded_slices,
    lengths_to_offsets,
    slice_by_size,
)
from tradelake.llm.tokenizing import TextEncoder
from tradelake.sources import storage

MAGIC = b"TOKBITS1"
HEADER = "<8s3q"
HEADER_BYTES = struct.calcsize(HEADER)
IDS_PER_FRAME = 64
IDS_PER_BLOCK = 2**17
IDS_PER_SHARD = 2**24
IDS_PER_READ = 2**20
# Larger batches contain more repeated words, which are only encoded once.
ENCODE_BATCH_BYTES = 20 * 1024 * 1024
MANIFEST_SCHEMA = "file string, n_documents bigint, n_tokens bigint, start bigint"


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to represent every id in the vocabulary."""
    return max((vocabulary_size - 1).bit_length(), 1)


def pack_ids(token_ids: np.ndarray, bit_width: int) -> bytes:
    """Bit-pack token ids into frames of 64, vectorized across frames."""
    frames = (
        np.pad(token_ids, (0, -len(token_ids) % IDS_PER_FRAME))
        .astype(np.uint64)
        .reshape(-1, IDS_PER_FRAME)
    )
    words = np.zeros((len(frames), bit_width), "<u8")
    for slot in range(IDS_PER_FRAME):
        word, shift = divmod(slot * bit_width, 64)
        words[:, word] |= frames[:, slot] << shift
        if shift + bit_width > 64:
            words[:, word + 1] |= frames[:, slot] >> 64 - shift
    return words.tobytes()


def unpack_ids(data: bytes, bit_width: int) -> np.ndarray:
    """Unpack token ids from whole frames, including any padding."""
    words = np.frombuffer(data, "<u8").reshape(-1, bit_width)
    frames = np.empty((len(words), IDS_PER_FRAME), "<u4")
    for slot in range(IDS_PER_FRAME):
        word, shift = divmod(slot * bit_width, 64)
        token_ids = words[:, word] >> shift
        frames[:, slot] = (
            token_ids | words[:, word + 1] << 64 - shift
            if shift + bit_width > 64
            else token_ids
        )
    return frames.ravel() & 2**bit_width - 1


class ShardReader:
    """Random-access reader for an open shard file, usable in Spark tasks and training data loaders."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        magic, self.bits, num_blocks, num_documents = struct.unpack(
            HEADER, file.read_at(HEADER_BYTES, 0)
        )
        if magic != MAGIC:
            raise ValueError("this is not a token shard")
        section_ends = np.cumsum(
            [
                num_blocks + 1,
                num_blocks + 1,
                num_documents + 1,
                num_documents,
                num_documents,
            ]
        )
        index = np.split(
            np.frombuffer(file.read_at(8 * section_ends[-1], HEADER_BYTES), "<i8"),
            section_ends[:-1],
        )
        (
            self._block_starts,
            self._block_offsets,
            self.document_starts,
            doc_ids,
            has_id,
        ) = index
        self.document_ids = pa.array(doc_ids, mask=has_id == 0)
        if file.size() != self._block_offsets[-1]:
            raise ValueError("this token shard has been cut off or added to")

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at shard positions ``[start, stop)``, reading only the frames that contain them."""
        chunks = [np.empty(0, "<u4")]
        while start < min(stop, self._block_starts[-1]):
            block = np.searchsorted(self._block_starts, start, "right") - 1
            count = min(stop, self._block_starts[block + 1]) - start
            frame, first_slot = divmod(start - self._block_starts[block], IDS_PER_FRAME)
            frame_bytes = 8 * self.bits
            num_frames = -(-(first_slot + count) // IDS_PER_FRAME)
            data = self._file.read_at(
                num_frames * frame_bytes,
                self._block_offsets[block] + frame * frame_bytes,
            )
            chunks.append(unpack_ids(data, self.bits)[first_slot : first_slot + count])
            start += count
        return np.concatenate(chunks)

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the given zero-based index in the shard."""
        return self.tokens(*self.document_starts[index : index + 2])


@dataclass(frozen=True)
class _EncodedBatch:
    """A batch of tokenized, bit-packed documents."""

    ids: pa.Array
    lengths: np.ndarray
    block_lengths: list[int]
    blocks: list[bytes]


def _encode_batch(
    documents: pa.RecordBatch, encoder: TextEncoder, eos_id: int
) -> _EncodedBatch:
    tokens, offsets = encoder.encode(documents["text"])
    tokens, bit_width = np.insert(tokens, offsets[1:], eos_id), required_bit_width(
        encoder.vocabulary_size
    )
    blocks = [
        tokens[start : start + IDS_PER_BLOCK]
        for start in range(0, len(tokens), IDS_PER_BLOCK)
    ]
    # Copy the document ids so they don't keep the whole text batch in memory.
    doc_ids = pa.concat_arrays([documents["id"]])
    return _EncodedBatch(
        doc_ids,
        np.diff(offsets) + 1,
        [len(block) for block in blocks],
        [pack_ids(block, bit_width) for block in blocks],
    )


def _group_into_shards(
    batches: Iterator[_EncodedBatch], shard_ids: int
) -> Iterator[list[_EncodedBatch]]:
    shard, num_tokens = [], 0
    for batch in batches:
        shard.append(batch)
        if (num_tokens := num_tokens + batch.lengths.sum()) >= shard_ids:
            yield shard
            shard, num_tokens = [], 0
    if shard:
        yield shard


def _write_shard(path: str, batches: list[_EncodedBatch], bit_width: int) -> dict:
    doc_ids = pa.concat_arrays([batch.ids for batch in batches])
    blocks = [block for batch in batches for block in batch.blocks]
    doc_starts = lengths_to_offsets(
        np.concatenate([batch.lengths for batch in batches])
    )
    payload_offset = HEADER_BYTES + 8 * (2 * len(blocks) + 3 * len(doc_ids) + 3)
    index = [
        lengths_to_offsets(
            [length for batch in batches for length in batch.block_lengths]
        ),
        lengths_to_offsets([len(block) for block in blocks]) + payload_offset,
        doc_starts,
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_valid().to_numpy(zero_copy_only=False),
    ]
    header = struct.pack(HEADER, MAGIC, bit_width, len(blocks), len(doc_ids))
    storage.write_bytes(
        path, [header, np.concatenate(index).astype("<i8").tobytes(), *blocks]
    )
    return {"n_documents": len(doc_ids), "n_tokens": int(doc_starts[-1])}


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoder: TextEncoder,
    eos_id: int,
    key_col: str = "doc_id",
    text_col: str = "text",
    shard_ids: int = IDS_PER_SHARD,
) -> DataFrame:
    """Tokenize documents into a new store, sorted by ascending integer key, and return its manifest.

    ``eos_id`` is appended to every document, so null or empty text yields only that id. Null keys sort first.
    Rows with duplicate keys are all written, ordered by text hash. Fails if the folder already contains a store.

    The data is shuffled once, to range-partition it by key. A task starts a new shard after reaching ``shard_ids``
    tokens. Shards are written atomically, and a retried task writes the same content under the same file name.
    """
    spark = documents.sparkSession
    folder = storage.qualify_path(spark, folder)
    if not 0 <= eos_id < encoder.vocabulary_size:
        raise ValueError(f"the end id {eos_id} is not in the vocabulary")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        max_bytes = min(ENCODE_BATCH_BYTES, 2 * shard_ids)
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_size(batch["text"], max_bytes)
        )
        for shard_index, shard_batches in enumerate(
            _group_into_shards(
                (_encode_batch(chunk, encoder, eos_id) for chunk in chunks), shard_ids
            )
        ):
            file_name = f"{TaskContext.get().partitionId():07d}-{shard_index:05d}.tok"
            shard_stats = _write_shard(
                f"{folder}/shards/{file_name}",
                shard_batches,
                required_bit_width(encoder.vocabulary_size),
            )
            yield pa.RecordBatch.from_pylist([{"file": file_name, **shard_stats}])

    df = documents.select(
        F.col(key_col).cast("bigint").alias("id"),
        F.make_valid_utf8(text_col).alias("text"),
    )
    # Use the source partition id as a tiebreaker, so large groups of identical rows can span partitions.
    df = df.withColumn("origin", F.spark_partition_id())
    sort_keys = ["id", F.xxhash64("text")]
    sorted_df = df.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    shards = sorted_df.mapInArrow(
        write_partition, "file string, n_documents bigint, n_tokens bigint"
    )
    cumulative_window = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, 0)
    manifest = shards.withColumn(
        "start", F.sum("n_tokens").over(cumulative_window) - F.col("n_tokens")
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a store's manifest: ``file``, ``n_documents``, ``n_tokens`` and ``start`` (global token offset) per shard."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read a store's documents: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array or, if ``as_bytes`` is set, a binary value of little-endian unsigned 32-bit integers.
    """
    folder = storage.qualify_path(spark, folder)

    def read_documents(
        shard: ShardReader, shard_start: int
    ) -> Iterator[pa.RecordBatch]:
        for doc_slice in bounded_slices(np.diff(shard.document_starts), IDS_PER_READ):
            doc_starts = shard.document_starts[doc_slice.start : doc_slice.stop + 1]
            token_ids = shard.tokens(doc_starts[0], doc_starts[-1])
            offsets = doc_starts - doc_starts[0]
            if as_bytes:
                doc_tokens = to_binary_array(token_ids, 4 * offsets).cast(pa.binary())
            else:
                doc_tokens = to_list_array(token_ids.view("<i4"), offsets)
            columns = [
                shard.document_ids[doc_slice],
                doc_starts[:-1] + shard_start,
                np.diff(doc_starts),
                doc_tokens,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "token_ids"])

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with storage.open_file(f"{folder}/shards/{entry['file']}") as file:
                yield from read_documents(ShardReader(file), entry["start"])

    # An explicit partition count stops Spark from coalescing the partitions of the small manifest.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if as_bytes else 'array<int>'}"
    return (
        read_manifest(spark, folder)
        .repartitionByRange(num_partitions, "start")
        .mapInArrow(read_partition, schema)
    )
