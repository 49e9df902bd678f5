"""Write a corpus as binary shards of token ids for training, and read them back.

A directory holds the shards, in the ``token_shard`` format, and ``manifest.parquet``, which lists
them in order. Each task attempt writes to a unique file name, and only committed attempts appear
in the manifest, so failed or retried tasks cannot corrupt the output. Tasks stream the files
through Arrow, so the directory must be on a mounted disk, HDFS, S3, GCS or Azure.
"""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, spark_partition_id, xxhash64

from quayside.llm.batches import to_list_array, sizes_to_offsets, ranges, slice_batches
from quayside.llm.documents import select_texts
from quayside.llm.token_shard import ShardReader, ShardWriter
from quayside.llm.tokenizer import Tokenizer
from quayside.sources import files
from quayside.workspace import shuffle_tasks

SHARD_TEXT_BYTES = 128 * 2**20

_MANIFEST = "manifest.parquet"
_ROW_BYTES = 64
_MAX_CACHED_WORDS = 2**19
_MAX_CACHED_WORD_LENGTH = 32


def write_token_files(
    docs: DataFrame,
    tokenizer: Tokenizer,
    output_dir: str,
    eos_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Encode each text, append ``eos_id``, and write the token ids in ascending ``doc_id`` order.

    Returns the manifest: each ``file`` with its ``shard`` number, ``n_docs``, ``n_tokens``, and
    ``start``, its global token offset. ``output_dir`` must not already contain a manifest. A null
    or empty text produces only the EOS token. Rows with duplicate ids are all written, ordered by
    text hash. Rows with a null id cannot be ordered and are dropped.
    """
    spark = docs.sparkSession
    output_dir = files.qualify_path(spark, output_dir)
    id_bytes = 2 if max(tokenizer.size - 1, eos_id) < 2**16 else 4

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches)
        if (first := next(slices, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        encoder = _CachingEncoder(tokenizer, eos_id)
        name = f"shard-{shard_id:06d}-{uuid.uuid4().hex[:12]}.tokens"
        file_system, path = _resolve_filesystem(output_dir)
        file_system.create_dir(path)
        with file_system.open_output_stream(f"{path}/{name}") as stream:
            writer = ShardWriter(stream, id_bytes)
            for batch in chain([first], slices):
                writer.add(batch["doc_id"].to_numpy(), *encoder.encode(batch["text"]))
            writer.finish()
        entry = {
            "file": name,
            "shard": shard_id,
            "n_docs": writer.n_docs,
            "n_tokens": writer.n_tokens,
        }
        yield pa.RecordBatch.from_pylist([entry])

    texts = _sort_into_shards(
        select_texts(docs).dropna(subset="doc_id"), shard_text_bytes
    )
    shards = texts.mapInArrow(
        write_shard, "file string, shard long, n_docs long, n_tokens long"
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards.withColumn("start", start_offset).write.parquet(f"{output_dir}/{_MANIFEST}")
    return spark.read.parquet(f"{output_dir}/{_MANIFEST}")


def read_token_files(
    spark: SparkSession,
    input_dir: str,
    convert: Callable[[np.ndarray, np.ndarray], pa.Array] | None = None,
    column_ddl: str = "ids array<int>",
) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per document.

    To avoid loading the token ids into Spark, pass ``convert`` to map each batch's token ids and
    document offsets to a replacement for ``ids``, with the name and type given by ``column_ddl``.
    """
    input_dir = files.qualify_path(spark, input_dir)
    convert = convert or (
        lambda ids, offsets: to_list_array(ids.astype(np.int32), offsets)
    )

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_filesystem(input_dir)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{path}/{entry['file']}") as source:
                for doc_ids, offsets, token_ids in ShardReader(source):
                    starts, converted = entry["start"] + offsets[:-1], convert(
                        token_ids, offsets - offsets[0]
                    )
                    names = ["doc_id", "start", "n_tokens", column_ddl.split()[0]]
                    yield pa.record_batch(
                        [doc_ids, starts, np.diff(offsets), converted], names
                    )

    manifest = spark.read.parquet(f"{input_dir}/{_MANIFEST}")
    repartitioned = manifest.repartitionByRange(shuffle_tasks(spark), "shard")
    return repartitioned.mapInArrow(
        read_shards, f"doc_id long, start long, n_tokens long, {column_ddl}"
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))


def _sort_into_shards(texts: DataFrame, shard_text_bytes: int) -> DataFrame:
    """Range-partition and sort the texts, with one partition per output shard."""
    total_bytes = texts.select(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 1
    sort_keys = "doc_id", xxhash64("text")
    # Salt with the input partition id, which spreads exact duplicates and is stable across retries.
    return (
        texts.withColumn("origin", spark_partition_id())
        .repartitionByRange(
            math.ceil(total_bytes / shard_text_bytes), *sort_keys, "origin"
        )
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )


class _CachingEncoder:
    """Encodes whole texts using a bounded cache of token ids per pre-token."""

    def __init__(self, tokenizer: Tokenizer, eos_id: int) -> None:
        self._tokenizer, self._end_id = tokenizer, eos_id
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count per text and the flattened token ids, both including EOS."""
        words = self._tokenizer.split(texts)
        packed = self._packed_ids(
            words.distinct.to_numpy(zero_copy_only=False).tolist()
        )
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        token_counts = lengths[words.codes]
        gather_indices = ranges(sizes_to_offsets(lengths)[words.codes], token_counts)
        offsets = sizes_to_offsets(token_counts)[words.bounds]
        token_ids = np.frombuffer(b"".join(packed), np.int32)[gather_indices]
        return np.diff(offsets) + 1, np.insert(token_ids, offsets[1:], self._end_id)

    def _packed_ids(self, words: list[str]) -> list[bytes]:
        packed = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        encoded = self._tokenizer.encode([words[index] for index in cache_misses])
        ids = encoded.values.to_numpy().tobytes()
        offsets = (4 * encoded.offsets.to_numpy()).tolist()
        for index, start, end in zip(cache_misses, offsets, offsets[1:]):
            packed[index] = ids[start:end]
        for index in cache_misses[: _MAX_CACHED_WORDS - len(self._known)]:
            if len(words[index]) <= _MAX_CACHED_WORD_LENGTH:
                self._known[words[index]] = packed[index]
        return packed
