"""On-disk token id storage, compressed per document with a shared zstandard dictionary.

Short documents compress poorly on their own, so the dictionary is trained on the corpus's token id
arrays. Any document can then be read with a single seek. A store contains:

- `dictionary.zstd`;
- `tokens/*.bin`: the magic bytes, the dictionary's SHA-256, and one zstandard frame per document
  in ascending id order. A frame holds little-endian 16-bit ids, or 32-bit ids if required;
- `index/`: Parquet rows with each document's file, byte offset, size and token offset;
- `manifest.json`: the id dtype, the dictionary hash and each file's starting token offset. It is
  written last, so a store without it is incomplete.

Each task attempt writes its own file, which only becomes part of the store once Spark commits the
index. A lost executor leaves at most an orphaned file.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain, groupby, pairwise
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwatch.files import resolve_arrow_path, create_file, open_file
from syncwatch.llm.batches import (
    Batches,
    lengths_to_offsets,
    chunks,
    map_batches,
    split_batches_by_bytes,
)
from syncwatch.llm.frames import (
    broadcast_model,
    hash_sample,
    array_lookup,
    default_num_partitions,
)
from syncwatch.llm.tokenizing import TOKENIZING_SLICE_BYTES, TextEncoder
from syncwatch.schemas import to_ddl

MAGIC = b"SWTOKEN1"
SHORT_TEXT_BYTES = 16_384
READ_TOKENS = 1 << 20

INDEX_COLUMNS = {
    "doc_id": "bigint",
    "part": "int",
    "file": "string",
    "offset": "bigint",
    "n_bytes": "bigint",
    "file_start": "bigint",
    "n_tokens": "bigint",
}
DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "start": "bigint",
    "n_tokens": "bigint",
    "ids": "binary",
}


def _serialize_token_ids(
    encoder: TextEncoder, texts: pa.Array, id_type: str
) -> list[bytes]:
    ids, offsets = encoder.encode(texts)
    ids = ids.astype(id_type)
    return [ids[start:stop].tobytes() for start, stop in pairwise(offsets)]


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    """Train a zstandard dictionary, falling back to the raw samples if there are too few."""
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


@dataclass(frozen=True)
class TokenStore:
    """A directory of token ids, at a URI accessible to both Spark and Arrow on every executor."""

    path: str
    id_type: str
    dictionary: bytes
    part_starts: tuple[int, ...] = ()

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        encoder: TextEncoder,
        *,
        level: int = 3,
        dictionary_bytes: int = 112_640,
        training_documents: int = 2000,
    ) -> "TokenStore":
        """Tokenize each text in full and write a new store, with one file per `doc_id` range.

        A null or empty text is stored as just the end token. Every row is stored: duplicate ids
        are ordered by text hash, and null ids sort last. Other columns are ignored. Empty input
        produces an empty store.

        Args:
            training_documents: Number of documents to sample by hash. The short ones are
                collected to the driver and used to train the dictionary.

        Raises:
            FileExistsError: The directory is not empty.
        """
        file_system, directory = resolve_arrow_path(path)
        if file_system.get_file_info(FileSelector(directory, allow_not_found=True)):
            raise FileExistsError(f"{path} is not empty")
        spark = docs.sparkSession
        docs = docs.select(F.col("doc_id").cast("long"), "text")
        id_type = "<u2" if encoder.id_count <= 1 << 16 else "<u4"
        encoder_bc = broadcast_model(spark, encoder)

        sample = hash_sample(docs, ["doc_id", "text"], training_documents)
        short_docs = (
            sample.filter(F.octet_length("text") <= SHORT_TEXT_BYTES)
            .toArrow()
            .sort_by("text")
        )
        arrays = _serialize_token_ids(
            encoder, short_docs["text"].combine_chunks(), id_type
        )
        store = cls(path, id_type, _train_dictionary(arrays, dictionary_bytes))
        with create_file(f"{path}/dictionary.zstd") as file:
            file.write(store.dictionary)

        order = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
        sorted_docs = docs.repartitionByRange(
            default_num_partitions(spark), *order
        ).sortWithinPartitions(*order)
        index = map_batches(
            sorted_docs,
            lambda batches: store._write_file(batches, encoder_bc.value, level),
            to_ddl(INDEX_COLUMNS),
        )
        index.write.parquet(f"{path}/index")
        store._write_manifest(spark)
        return cls.open(path)

    @classmethod
    def open(cls, path: str) -> "TokenStore":
        """Open a completed store. Raises ValueError if its dictionary and manifest do not match."""
        with open_file(f"{path}/manifest.json") as file:
            manifest = json.loads(file.read())
        with open_file(f"{path}/dictionary.zstd") as file:
            dictionary = file.read()
        if sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(f"the dictionary of {path} does not match its manifest")
        return cls(
            path, manifest["id_type"], dictionary, tuple(manifest["part_starts"])
        )

    def index(self, spark: SparkSession) -> DataFrame:
        """Return one row per document. Files are sorted by `doc_id`, so filters on it skip most."""
        return spark.read.schema(to_ddl(INDEX_COLUMNS)).parquet(f"{self.path}/index")

    def read(self, entries: DataFrame) -> DataFrame:
        """Read the documents for the given index rows, fetching and decompressing only their bytes.

        Returns `doc_id`, `start` (the document's global token offset), `n_tokens` and `ids`
        (packed little-endian unsigned 32-bit integers).
        """
        with_start = entries.withColumn(
            "start", array_lookup(self.part_starts, "part") + F.col("file_start")
        )
        # Repartition explicitly: index rows expand about 100x, so Spark would misjudge task sizes.
        partition_keys = [F.col("part"), F.floor(F.col("file_start") / READ_TOKENS)]
        partitioned = with_start.repartition(
            default_num_partitions(entries.sparkSession), *partition_keys
        )
        return map_batches(
            partitioned.sortWithinPartitions("start"),
            self._read_entries,
            to_ddl(DOCUMENT_COLUMNS),
        )

    def _header(self) -> bytes:
        return MAGIC + sha256(self.dictionary).digest()

    def _write_file(
        self, batches: Batches, encoder: TextEncoder, level: int
    ) -> Batches:
        slices = split_batches_by_bytes(batches, TOKENIZING_SLICE_BYTES)
        if (first_batch := next(slices, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"{partition_id:06d}-{uuid4().hex}.bin"
        tokens_written = 0
        dictionary = zstandard.ZstdCompressionDict(self.dictionary)
        compressor = zstandard.ZstdCompressor(
            level, dictionary, write_checksum=True, write_dict_id=False
        )
        with create_file(f"{self.path}/tokens/{file_name}") as file:
            file.write(self._header())
            for batch in chain([first_batch], slices):
                arrays = _serialize_token_ids(encoder, batch["text"], self.id_type)
                frames = [compressor.compress(array) for array in arrays]
                token_counts = (
                    np.array([*map(len, arrays)]) // np.dtype(self.id_type).itemsize
                )
                frame_sizes = np.array([*map(len, frames)])
                entries = {
                    "doc_id": batch["doc_id"],
                    "part": np.full(len(batch), partition_id, np.int32),
                    "file": [file_name] * len(batch),
                    "offset": file.tell() + lengths_to_offsets(frame_sizes)[:-1],
                    "n_bytes": frame_sizes,
                    "file_start": tokens_written
                    + lengths_to_offsets(token_counts)[:-1],
                    "n_tokens": token_counts,
                }
                file.write(b"".join(frames))
                tokens_written += token_counts.sum()
                yield pa.record_batch(entries)

    def _write_manifest(self, spark: SparkSession) -> None:
        tokens_by_part = dict(
            self.index(spark).groupBy("part").sum("n_tokens").collect()
        )
        part_sizes = [
            tokens_by_part.get(part, 0)
            for part in range(max(tokens_by_part, default=0) + 1)
        ]
        manifest = {
            "id_type": self.id_type,
            "dictionary_sha256": sha256(self.dictionary).hexdigest(),
            "part_starts": lengths_to_offsets(part_sizes).tolist(),
        }
        with create_file(f"{self.path}/manifest.json") as file:
            file.write(json.dumps(manifest).encode())

    def _frames(self, entries: list[dict]) -> Iterator[bytes]:
        """Yield each entry's compressed frame, coalescing contiguous frames into a single read."""
        for name, file_entries in groupby(entries, itemgetter("file")):
            offsets, sizes = np.array(
                [(row["offset"], row["n_bytes"]) for row in file_entries]
            ).T
            run_starts = np.flatnonzero(offsets[1:] != (offsets + sizes)[:-1]) + 1
            with open_file(f"{self.path}/tokens/{name}") as file:
                if file.read(len(self._header())) != self._header():
                    raise ValueError(
                        f"{name} was not written with the dictionary of {self.path}"
                    )
                for run_start, run_stop in pairwise([0, *run_starts, len(sizes)]):
                    frame_offsets = lengths_to_offsets(sizes[run_start:run_stop])
                    data = file.read_at(int(frame_offsets[-1]), int(offsets[run_start]))
                    yield from (
                        data[start:end] for start, end in pairwise(frame_offsets)
                    )

    def _read_entries(self, batches: Batches) -> Batches:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        for batch in batches:
            for start, stop in chunks(batch["n_tokens"].to_numpy(), READ_TOKENS):
                entries = batch[start:stop]
                frames = self._frames(
                    entries.select(["file", "offset", "n_bytes"]).to_pylist()
                )
                arrays = (
                    np.frombuffer(decompressor.decompress(f), self.id_type)
                    for f in frames
                )
                ids = pa.array([array.astype("<u4").tobytes() for array in arrays])
                yield entries.select(["doc_id", "start", "n_tokens"]).append_column(
                    "ids", ids
                )
