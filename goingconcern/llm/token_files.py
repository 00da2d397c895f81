"""Read and write compressed token id files with random access to individual documents.

Files use the Zstandard seekable format, with one frame of little-endian token ids per document.
Each file's metadata lists its document ids and lengths. The manifest records each file's document
id range and global token offset.
"""

import math
from collections.abc import Collection, Iterator
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from goingconcern.llm import files, frames
from goingconcern.llm.arrays import segment_offsets, slices_by_size
from goingconcern.llm.seekable import FrameReader, FrameWriter
from goingconcern.llm.texts import Bytes, text_slices
from goingconcern.llm.word_cache import BATCH_BYTES, WordCache
from goingconcern.session import get_parallelism, distribute_package

_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_MANIFEST_INT_COLUMNS = (
    "task",
    "number",
    "id_bytes",
    "min_id",
    "max_id",
    "n_documents",
    "n_tokens",
)
_MANIFEST_SCHEMA = pa.schema(
    [("file", pa.string()), *((name, pa.int64()) for name in _MANIFEST_INT_COLUMNS)]
)
_BATCH_TOKENS = 1 << 20
_WORDS_PER_CALL = 128


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    by_word: bool = False,
    file_bytes: int = 256 << 20,
    level: int = 1,
) -> DataFrame:
    """Tokenize full texts, append ``end_id``, write them sorted by id, and return the manifest.

    A null or empty text is encoded as ``end_id`` alone. Every row is written: duplicate ids are
    ordered by text hash, and null ids sort last. Token ids use two bytes if the vocabulary fits,
    otherwise four. ``output_dir`` must be a new directory that all tasks can access.

    ``by_word`` encodes each distinct word once and is several times faster. The output is identical
    if the tokenizer splits before whitespace and after letters, and adds no prefix.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    output_dir = files.qualified(spark, output_dir)
    broadcast_definition = spark.sparkContext.broadcast(files.read_text(tokenizer_path))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_cached_encoder(broadcast_definition.value, end_id, by_word)
        partition_id = TaskContext.get().partitionId()
        shards = files.split_by_file_size(
            encoder.documents(batches), lambda doc: len(doc[1]), file_bytes
        )
        for shard_index, shard in enumerate(shards):
            name, stream = files.create_file(
                output_dir, f"tokens-{partition_id:06d}-{shard_index:04d}", ".zst"
            )
            with stream:
                stats = _write_file(
                    FrameWriter(stream, level), shard, encoder.id_type.itemsize
                )
            row = {"file": name, "task": partition_id, "number": shard_index, **stats}
            yield pa.RecordBatch.from_pylist([row], _MANIFEST_SCHEMA)

    texts = docs.select(
        frames.id_column(docs, id_col).alias("doc_id"),
        frames.text_column(docs, text_col).alias("text"),
    )
    total_bytes = frames.total(texts, F.octet_length("text"))
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    manifest = (
        texts.repartitionByRange(
            max(get_parallelism(spark), math.ceil(total_bytes / file_bytes)), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_partition,
            "file string, "
            + ", ".join(f"{name} long" for name in _MANIFEST_INT_COLUMNS),
        )
    )
    token_offset = F.sum("n_tokens").over(Window.orderBy("task", "number")) - F.col(
        "n_tokens"
    )
    return files.commit_manifest(manifest.withColumn("start", token_offset), output_dir)


def read_token_files(
    spark: SparkSession, input_dir: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all documents, or only ``doc_ids``, as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the total token count of all preceding documents. ``ids`` holds little-endian
    unsigned 32-bit integers, ready for ``numpy.frombuffer``.

    Files are pruned by their id range, and only the requested frames are fetched.
    A frame checksum mismatch fails the read.
    """
    distribute_package(spark)
    requested_ids = (
        None if doc_ids is None else np.unique(np.array(list(doc_ids), np.int64))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in frames.iter_rows(batches):
            if requested_ids is None or _may_contain_ids(entry, requested_ids):
                yield from _read_file(entry, requested_ids)

    manifest = files.repartition_by_file(files.read_manifest(spark, input_dir))
    return manifest.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class Encoder:
    """Tokenizes texts and serializes their token ids to bytes."""

    def __init__(self, definition: str, end_id: int, by_word: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_token_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self._end = np.array(end_id, self.id_type).tobytes()
        special_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if by_word and " " in "".join(special_tokens):
            raise ValueError(
                "A tokenizer whose added tokens hold spaces can't encode by word"
            )
        self._cache = WordCache(self._encode_words, special_tokens) if by_word else None

    def documents(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, bytes]]:
        """Yield the ``doc_id`` and encoded ``text`` of each row."""
        for batch in batches:
            for chunk in text_slices(batch["text"], BATCH_BYTES):
                doc_ids = batch["doc_id"][chunk].to_pylist()
                yield from zip(doc_ids, self.encode(batch["text"][chunk]), strict=True)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's serialized token ids with ``end_id`` appended."""
        if self._cache is None:
            return [self._encode_text(text.as_py()) + self._end for text in texts]
        distinct_encodings, word_indices, text_offsets = self._cache.look_up(texts)
        encoded_words = Bytes.of(
            pa.array(distinct_encodings, pa.large_binary()).take(word_indices)
        )
        encoded_texts = Bytes(
            encoded_words.data, encoded_words.bounds[text_offsets]
        ).to_arrow()
        return [ids + self._end for ids in encoded_texts.to_pylist()]

    def _encode_text(self, text: str) -> bytes:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return np.array(encoding.ids, self.id_type).tobytes()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words, batching the space-prefixed alphabetic ones to halve their cost."""
        alpha_words = [word for word in words if word[0] == " " and word[1:].isalpha()]
        encoded = {}
        for batch_start in range(0, len(alpha_words), _WORDS_PER_CALL):
            batch = alpha_words[batch_start : batch_start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode("".join(batch), add_special_tokens=False)
            ids = np.array(encoding.ids, self.id_type).tobytes()
            starts = [start for start, _ in encoding.offsets]
            offsets = (
                np.searchsorted(starts, segment_offsets([*map(len, batch)]))
                * self.id_type.itemsize
            )
            encoded.update(
                zip(
                    batch,
                    (ids[a:b] for a, b in pairwise(offsets.tolist())),
                    strict=True,
                )
            )
        return [encoded.get(word) or self._encode_text(word) for word in words]


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str, end_id: int, by_word: bool) -> Encoder:
    """Return an encoder cached per worker, so that its tasks share one word cache."""
    return Encoder(definition, end_id, by_word)


def _write_file(
    writer: FrameWriter, documents: Iterator[tuple[int | None, bytes]], id_bytes: int
) -> dict:
    def write_frames() -> Iterator[tuple]:
        for doc_id, ids in documents:
            writer.add(ids)
            yield doc_id or 0, doc_id is not None, len(ids) // id_bytes

    metadata = np.fromiter(write_frames(), _DOCUMENT_DTYPE)
    writer.finish(metadata.tobytes())
    doc_ids = metadata["doc_id"][metadata["has_id"]]
    return {
        "id_bytes": id_bytes,
        "min_id": doc_ids[0] if len(doc_ids) else None,
        "max_id": doc_ids[-1] if len(doc_ids) else None,
        "n_documents": len(metadata),
        "n_tokens": metadata["n_tokens"].sum(),
    }


def _may_contain_ids(entry: dict, requested_ids: np.ndarray) -> bool:
    if entry["min_id"] is None:
        return False
    return requested_ids.searchsorted(entry["min_id"]) < requested_ids.searchsorted(
        entry["max_id"], "right"
    )


def _read_file(
    entry: dict, requested_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    with files.open_file(entry["path"]) as file:
        reader = FrameReader(file)
        metadata = np.frombuffer(reader.note(), _DOCUMENT_DTYPE)
        token_offsets = entry["start"] + segment_offsets(metadata["n_tokens"])
        frame_indices = np.arange(len(metadata))
        if requested_ids is not None:
            frame_indices = frame_indices[
                metadata["has_id"] & np.isin(metadata["doc_id"], requested_ids)
            ]
        payloads = reader.frames(frame_indices)
        for chunk in slices_by_size(metadata["n_tokens"][frame_indices], _BATCH_TOKENS):
            rows = frame_indices[chunk]
            ids = np.frombuffer(
                b"".join(islice(payloads, len(rows))), f"<u{entry['id_bytes']}"
            )
            uint32_ids = Bytes(
                ids.astype("<u4").view(np.uint8),
                4 * segment_offsets(metadata["n_tokens"][rows]),
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        metadata["doc_id"][rows], mask=~metadata["has_id"][rows]
                    ),
                    "start": token_offsets[rows],
                    "n_tokens": metadata["n_tokens"][rows],
                    "ids": uint32_ids.to_arrow(),
                }
            )
