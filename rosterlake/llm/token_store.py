"""On-disk token id storage, compressed per document to allow random access.

Short documents compress poorly on their own, so all documents share a zstandard dictionary. Directory layout::

    dictionary.zstd     trained on the token id arrays of a sample of documents
    shard-000000.bin    MAGIC, the dictionary's SHA-256, then one checksummed frame per document, ordered by doc_id
    index/              Parquet: doc_id, shard, offset, size, start, n_tokens
    manifest.json       token id dtype, end token id, and dictionary and tokenizer hashes; written last

Frames hold little-endian unsigned token ids: 16-bit if the vocabulary fits, otherwise 32-bit.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, octet_length

from rosterlake.llm.corpus import (
    doc_id,
    valid_utf8_text,
    sample_by_id,
    materialize_with_shuffle_cleanup,
)
from rosterlake.llm.tokenizer import BATCH_BYTES, Encoder, broadcast_encoder_factory
from rosterlake.llm.words import lengths_to_offsets, chunk_by_bytes, to_binary_array
from rosterlake.sources.files import Folder, parquet_writer
from rosterlake.sources.scratch import scratch_scope

MAGIC = b"RLTOKZ01"

SHARD_TEXT_BYTES = 128 * 2**20
DICTIONARY_BYTES = 110 * 2**10

# The dictionary targets short documents, so it is trained only on texts up to this size.
SHORT_TEXT_BYTES = 8 * 2**10

_INDEX_SCHEMA = (
    "doc_id long, shard long, offset long, size long, start long, n_tokens long"
)
_TOKENS_PER_READ = 2**20


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    *,
    dictionary_documents: int = 2_000,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenize each text, append ``end_id``, and write a token store to the new or empty directory ``path``.

    The dictionary is trained on at most ``dictionary_documents`` short texts. Each task commits its completed shard
    by renaming it, and retries write identical bytes, so the write tolerates executor loss.

    Null or empty text is stored as just ``end_id``. Duplicate rows are kept; rows with the same id are ordered by
    text, and null ids sort first. Empty input produces a valid empty store.
    """
    spark = documents.sparkSession
    folder = Folder(documents.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    texts = documents.select(doc_id(), valid_utf8_text())
    encoder_factory = broadcast_encoder_factory(spark, tokenizer_path)
    id_type = (
        "<u2" if max(encoder_factory().vocabulary_size - 1, end_id) < 2**16 else "<u4"
    )

    def serialize_texts(encoder: Encoder, batch: pa.Array) -> Iterator[bytes]:
        for row_slice in chunk_by_bytes(batch, BATCH_BYTES - SHORT_TEXT_BYTES):
            ids, offsets = encoder.ids(batch[row_slice])
            terminated_ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
            yield from to_binary_array(
                terminated_ids, offsets + np.arange(len(offsets))
            ).to_pylist()

    text_bytes = octet_length("text")
    total_bytes, n_short_texts = documents.agg(
        F.sum(text_bytes), count_if(text_bytes <= SHORT_TEXT_BYTES)
    ).first()
    sample = sample_by_id(
        documents.filter(text_bytes <= SHORT_TEXT_BYTES),
        n_short_texts,
        dictionary_documents,
    )
    sample_texts = sample.select(valid_utf8_text()).toArrow()["text"].combine_chunks()
    dictionary = _train_dictionary(
        list(serialize_texts(encoder_factory(), sample_texts))
    )
    (folder / "dictionary.zstd").write_bytes(dictionary)

    # Round the shard count up to a multiple of the core count so no core idles during the last wave of tasks.
    n_cores = spark.sparkContext.defaultParallelism
    n_shards = n_cores * max(
        math.ceil((total_bytes or 0) / shard_text_bytes / n_cores), 1
    )
    sorted_texts = texts.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    write_shard = _make_shard_writer(
        folder.arrow_address(),
        dictionary,
        encoder_factory,
        serialize_texts,
        np.dtype(id_type).itemsize,
    )
    with scratch_scope():
        parquet_writer(
            _with_global_offsets(
                materialize_with_shuffle_cleanup(
                    sorted_texts.mapInArrow(write_shard, _INDEX_SCHEMA)
                )
            )
        ).save((folder / "index").path)

    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "dictionary_sha256": sha256(dictionary).hexdigest(),
        "tokenizer_sha256": sha256(Path(tokenizer_path).read_bytes()).hexdigest(),
    }
    (folder / "manifest.json").write_bytes(json.dumps(manifest, indent=2).encode())


def read_token_store(
    spark: SparkSession, path: str, predicate: Column | None = None
) -> DataFrame:
    """Read stored documents, optionally filtering the index by ``predicate`` so only matching frames are read.

    Columns: ``doc_id``; ``start``, the document's global token offset; and ``ids``, including the end token, as
    little-endian unsigned 32-bit integers. A mismatched dictionary or corrupt frame raises an error.
    """
    folder = Folder(spark, path)
    manifest = json.loads((folder / "manifest.json").read_bytes())
    dictionary = (folder / "dictionary.zstd").read_bytes()
    if sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"the dictionary of {path} is not the one that its manifest names"
        )
    store_uri = folder.arrow_address()
    header = _build_header(dictionary)
    id_type = np.dtype(manifest["id_type"])

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(store_uri)
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for entries in chain.from_iterable(map(_group_adjacent_frames, batches)):
            name, offsets = (
                _shard_name(entries["shard"][0].as_py()),
                lengths_to_offsets(entries["size"].to_numpy()).tolist(),
            )
            with file_system.open_input_file(f"{base_path}/{name}") as shard:
                if shard.read(len(header)) != header:
                    raise ValueError(
                        f"{name} was not written with the dictionary of its store"
                    )
                frames = shard.read_at(offsets[-1], entries["offset"][0].as_py())
            payloads = [
                decompressor.decompress(frames[start:end])
                for start, end in pairwise(offsets)
            ]
            ids = np.frombuffer(b"".join(payloads), id_type).astype("<u4")
            id_offsets = (
                lengths_to_offsets([len(payload) for payload in payloads])
                // id_type.itemsize
            )
            yield entries.select(["doc_id", "start"]).append_column(
                "ids", to_binary_array(ids, id_offsets)
            )

    index = spark.read.schema(_INDEX_SCHEMA).parquet((folder / "index").path)
    return (index if predicate is None else index.filter(predicate)).mapInArrow(
        read_frames, "doc_id long, start long, ids binary"
    )


def _build_header(dictionary: bytes) -> bytes:
    return MAGIC + sha256(dictionary).digest()


def _shard_name(shard_id: int) -> str:
    return f"shard-{shard_id:06d}.bin"


def _train_dictionary(samples: list[bytes]) -> bytes:
    """Train a zstandard dictionary, falling back to a raw-content dictionary if there is too little sample data."""
    if sum(map(len, samples)) < 2 * DICTIONARY_BYTES or len(samples) < 32:
        return (bytes(8) + b"".join(samples))[:DICTIONARY_BYTES]
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=6).as_bytes()


def _make_shard_writer(
    store_uri: str,
    dictionary: bytes,
    encoder_factory: Callable[[], Encoder],
    serialize_texts: Callable[[Encoder, pa.Array], Iterator[bytes]],
    bytes_per_id: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a function that writes a partition as a shard and yields index rows with a shard-relative ``start``."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_system, base_path = FileSystem.from_uri(store_uri)
        shard_id = TaskContext.get().partitionId()
        temp_path = f"{base_path}/_unpublished_{uuid.uuid4().hex}"
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        encoder, token_offset = encoder_factory(), 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as shard:
            byte_offset = shard.write(_build_header(dictionary))
            for batch in chain([first_batch], batches):
                entries = []
                for payload in serialize_texts(encoder, batch["text"]):
                    size, n_tokens = (
                        shard.write(compressor.compress(payload)),
                        len(payload) // bytes_per_id,
                    )
                    entries.append(
                        (shard_id, byte_offset, size, token_offset, n_tokens)
                    )
                    byte_offset, token_offset = (
                        byte_offset + size,
                        token_offset + n_tokens,
                    )
                columns = dict(
                    zip(["shard", "offset", "size", "start", "n_tokens"], zip(*entries))
                )
                yield pa.record_batch({"doc_id": batch["doc_id"], **columns})
        file_system.move(temp_path, f"{base_path}/{_shard_name(shard_id)}")

    return write_shard


def _with_global_offsets(index: DataFrame) -> DataFrame:
    """Convert ``start`` from a shard-relative to a global token offset. The window sees only one row per shard."""
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shard_offset = F.sum("total").over(Window.orderBy("shard")) - col("total")
    joined = index.join(
        materialize_with_shuffle_cleanup(
            totals.select("shard", shard_offset.alias("earlier"))
        ),
        "shard",
    )
    global_index = joined.withColumn("start", col("start") + col("earlier")).select(
        *index.columns
    )
    return global_index.sortWithinPartitions("shard", "offset")


def _group_adjacent_frames(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index rows into contiguous ranges that can each be fetched from one shard in a single bounded read."""
    shard, offset, size, n_tokens = (
        index[name].to_numpy() for name in ("shard", "offset", "size", "n_tokens")
    )
    has_gap = (np.diff(shard) != 0) | (np.diff(offset) != size[:-1])
    split_points = (
        np.flatnonzero(
            has_gap | (np.diff(np.cumsum(n_tokens) // _TOKENS_PER_READ) != 0)
        )
        + 1
    )
    return (
        index[start:end]
        for start, end in pairwise([0, *split_points.tolist(), len(index)])
        if end > start
    )
