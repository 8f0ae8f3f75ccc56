"""Store a tokenised corpus as one compressed wavelet matrix per shard, which can be decoded or searched in place.

A shard file is a single checksummed zstd frame with this little-endian layout:

    magic, 8 bytes | counts of tokens, planes, documents and alphabet, int64 each | the bit-planes
    | doc_id, int64 each | tokens per document, int64 each | alphabet, uint32 each | doc_id null mask, 1 byte each

The folder's manifest lists each ``file`` with its ``start`` offset in the corpus, ``n_tokens`` and ``n_documents``.
"""

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    exists,
    lit,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)

from tagtide.llm import files
from tagtide.llm.arrays import lengths_to_offsets, to_lists
from tagtide.llm.encoding import shared_encoder
from tagtide.llm.relations import with_offsets
from tagtide.llm.tasks import (
    BATCH_BYTES,
    Batches,
    Columns,
    map_partitions,
    split_text_batches,
)
from tagtide.llm.wavelet import WaveletMatrix, plane_bytes
from tagtide.session import materialize

_MAGIC = b"TTWAVE01"
_HEADER = struct.Struct("<8s4q")
_LOCATE_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class Shard:
    """Complete documents stored consecutively in a wavelet matrix. Document ``i`` has ``lengths[i]`` tokens."""

    doc_ids: pa.Array
    lengths: np.ndarray
    matrix: WaveletMatrix

    def save(self, location: str) -> None:
        matrix = self.matrix
        parts = [
            _HEADER.pack(
                _MAGIC,
                matrix.length,
                len(matrix.packed),
                len(self.lengths),
                len(matrix.alphabet),
            ),
            matrix.packed.tobytes(),
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.lengths.astype("<i8"),
            matrix.alphabet.astype("<u4"),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
        ]
        with files.create(location) as file:
            file.write(
                zstandard.ZstdCompressor(level=1, write_checksum=True).compress(
                    b"".join(parts)
                )
            )

    @classmethod
    def load(cls, location: str) -> "Shard":
        with files.open_file(location) as file:
            reader = pa.BufferReader(zstandard.decompress(file.read()))
        magic, n_tokens, n_planes, n_documents, n_symbols = _HEADER.unpack(
            reader.read(_HEADER.size)
        )
        if magic != _MAGIC:
            raise ValueError(f"{location} is not a token shard")

        def read_array(count: int, dtype: str) -> np.ndarray:
            return np.frombuffer(reader.read(count * np.dtype(dtype).itemsize), dtype)

        packed = read_array(n_planes * plane_bytes(n_tokens), "u1").reshape(
            n_planes, plane_bytes(n_tokens)
        )
        doc_ids = read_array(n_documents, "<i8")
        lengths = read_array(n_documents, "<i8")
        alphabet = read_array(n_symbols, "<u4")
        return cls(
            pa.array(doc_ids, mask=read_array(n_documents, "?")),
            lengths,
            WaveletMatrix(n_tokens, alphabet, packed),
        )


@dataclass(frozen=True)
class TokenShards:
    """A reader for :func:`write_token_shards` output. Positions are token offsets from the start of the corpus."""

    spark: SparkSession
    folder: str

    def documents(self, with_ids: bool = True) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, optionally, ``ids``.

        The checksum is computed over uint32 values.
        """
        schema = (
            "doc_id long, start long, n_tokens long, ids_crc32 long"
            + ", ids array<int>" * with_ids
        )
        return self._each_shard(partial(_read_shard_documents, with_ids), schema)

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token`` at each in-range ``position``, reading only the shards that contain one."""
        unique_positions = np.unique(np.array(positions, np.int64))
        start = col("start")
        end = col("start") + col("n_tokens")
        contains_position = exists(
            lit(unique_positions),
            lambda position: (position >= start) & (position < end),
        )
        return self._each_shard(
            partial(_tokens_at, unique_positions),
            "position long, token int",
            contains_position,
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the occurrence count ``n`` of each ``token``."""
        shard_counts = self._each_shard(
            partial(_count_tokens, sorted(set(tokens))), "token int, n long"
        )
        return shard_counts.groupBy("token").agg(F.sum("n").alias("n"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and its ``offset`` within that document."""
        return self._each_shard(
            partial(_find_occurrences, token), "position long, doc_id long, offset long"
        )

    def _each_shard(
        self,
        work: Callable[[Shard, int], Iterable[Columns]],
        schema: str,
        predicate="true",
    ) -> DataFrame:
        entries = (
            files.read_manifest(self.spark, self.folder)
            .filter(predicate)
            .select("location", "start")
        )
        return map_partitions(
            files.distribute_files(entries), partial(_map_shard_files, work), schema
        )


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 2**22,
) -> TokenShards:
    """Tokenise each text, append ``end_id``, and write the ids to a new folder in ascending ``doc_id`` order.

    ``tokenizer_path`` is a Hugging Face tokenizers JSON file on the submitting machine. A shard is closed once it
    reaches ``shard_tokens``. Documents are never split across shards, so a very long text produces a larger shard.

    Null or empty text encodes to just the end id. Null ids sort last, and ties on id are broken by a hash of the
    text. Duplicate rows are preserved. Empty input produces a folder with no shards. Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = files.require_unused_folder(spark, folder)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    # Duplicate rows can go in any order. The input partition id splits them up and is stable across task retries.
    sort_keys = [asc_nulls_last("doc_id"), col("tie"), col("origin")]
    texts = (
        documents.select(col("doc_id").cast("long"), col("text").cast("string"))
        .withColumns({"tie": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", make_valid_utf8("text").alias("text"))
    )
    shard_files = map_partitions(
        texts,
        partial(_write_partition, folder, definition, end_id, shard_tokens),
        "file string, n_tokens long, n_documents long",
    )
    files.write_manifest(
        with_offsets(materialize(shard_files), [], ["file"], col("n_tokens"), "start"),
        folder,
    )
    return TokenShards(spark, folder)


def _write_partition(
    folder: str, definition: Broadcast, end_id: int, shard_tokens: int, batches: Batches
):
    for shard_index, shard in enumerate(
        _build_shards(definition.value, end_id, shard_tokens, batches)
    ):
        name = files.unique_file_name(
            f"tokens-{TaskContext.get().partitionId():08d}-{shard_index:06d}",
            ".wavelet",
        )
        shard.save(f"{folder}/{name}")
        yield [name], [shard.matrix.length], [len(shard.lengths)]


def _build_shards(
    definition: str, end_id: int, shard_tokens: int, batches: Batches
) -> Iterator[Shard]:
    encoder, doc_ids, lengths, tokens = shared_encoder(definition), [], [], []

    def build_shard() -> Shard:
        return Shard(
            pa.concat_arrays(doc_ids),
            np.concatenate(lengths),
            WaveletMatrix.of(np.concatenate(tokens)),
        )

    for batch in split_text_batches(batches, min(shard_tokens, BATCH_BYTES)):
        ids, offsets = encoder.encode(batch["text"])
        doc_ids.append(batch["doc_id"])
        lengths.append(np.diff(offsets) + 1)
        tokens.append(
            np.insert(
                ids.astype(np.result_type(ids, np.min_scalar_type(end_id))),
                offsets[1:],
                end_id,
            )
        )
        if sum(map(len, tokens)) >= shard_tokens:
            yield build_shard()
            doc_ids, lengths, tokens = [], [], []
    if tokens:
        yield build_shard()


def _map_shard_files(work: Callable[[Shard, int], Iterable[Columns]], batches: Batches):
    for batch in batches:
        for entry in batch.to_pylist():
            yield from work(Shard.load(entry["location"]), entry["start"])


def _read_shard_documents(with_ids: bool, shard: Shard, start: int):
    tokens = shard.matrix.tokens()
    offsets = lengths_to_offsets(shard.lengths)
    checksums = [
        zlib.crc32(tokens[doc_start:doc_end])
        for doc_start, doc_end in zip(offsets, offsets[1:])
    ]
    ids = [to_lists(tokens.view("<i4"), offsets)] if with_ids else []
    yield shard.doc_ids, start + offsets[:-1], shard.lengths, checksums, *ids


def _tokens_at(positions: np.ndarray, shard: Shard, start: int):
    matched_positions = positions[
        (positions >= start) & (positions < start + shard.matrix.length)
    ]
    yield matched_positions, shard.matrix.access(matched_positions - start)


def _count_tokens(tokens: list[int], shard: Shard, start: int):
    yield tokens, [shard.matrix.count(token) for token in tokens]


def _find_occurrences(token: int, shard: Shard, start: int):
    offsets = lengths_to_offsets(shard.lengths)
    for batch_start in range(0, shard.matrix.count(token), _LOCATE_BATCH_SIZE):
        positions = shard.matrix.occurrences(
            token, slice(batch_start, batch_start + _LOCATE_BATCH_SIZE)
        )
        doc_indices = np.searchsorted(offsets, positions, "right") - 1
        yield start + positions, shard.doc_ids.take(doc_indices), positions - offsets[
            doc_indices
        ]
