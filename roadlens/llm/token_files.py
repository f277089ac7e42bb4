"""Token ids in files from which single documents can be read.

A file is a row of zstandard frames, one for each document, then a frame with
the directory (keys and numbers of ids), then a seek table in zstandard's
public seekable format: sizes and a checksum for every frame.  Any zstandard
tool can unpack the whole file; :func:`read` unpacks only the documents asked
for.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from roadlens.llm import tables, token_ids

#: Magic numbers of a frame that readers skip and of a seek table; the flag says that it has checksums.
SKIPPED, SEEK_TABLE, CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
DIRECTORY = np.dtype([("key", "<i8"), ("is_null", "u1"), ("n_ids", "<i8")])


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


@dataclass
class TokenFile:
    """A file being written; ids take two bytes each where all of a document's fit."""

    path: str
    keys: list[tuple[int, bool, int]] = field(default_factory=list)
    frames: list[tuple[int, int, int]] = field(default_factory=list)
    size: int = 0

    def __post_init__(self) -> None:
        system, place = FileSystem.from_uri(self.path)
        system.create_dir(place.rpartition("/")[0], recursive=True)
        self.out = system.open_output_stream(place, compression=None)
        self.pack = zstandard.ZstdCompressor(level=3).compress

    def _frame(self, data: bytes) -> None:
        packed = self.pack(data)
        self.out.write(packed)
        self.size += len(packed)
        self.frames.append((len(packed), len(data), _checksum(data)))

    def add(self, key: int | None, ids: np.ndarray) -> None:
        self._frame(ids.astype("<u2" if len(ids) and ids.max() < 1 << 16 else "<u4").tobytes())
        self.keys.append((key or 0, key is None, len(ids)))

    def close(self) -> tuple[str, int, int]:
        self._frame(np.array(self.keys, DIRECTORY).tobytes())
        table = np.array(self.frames, ENTRY).tobytes()
        self.out.write(np.array([SKIPPED, len(table) + 9], "<u4").tobytes() + table)
        self.out.write(np.uint32(len(self.frames)).tobytes() + bytes([CHECKSUMS]) + np.uint32(SEEK_TABLE).tobytes())
        self.out.close()
        return self.path, len(self.keys), sum(n for *_, n in self.keys)


def read_file(path: str, only: set[int] | None = None) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Key, ids of the file's earlier documents, and ids (32-bit) of each document, or of ``only`` those keys."""
    system, place = FileSystem.from_uri(path)
    unpack = zstandard.ZstdDecompressor().decompress
    with system.open_input_file(place) as file:

        def frame(at: int, entry: np.void) -> bytes:
            file.seek(at)
            data = unpack(file.read(int(entry["packed"])), max_output_size=int(entry["size"]))
            if _checksum(data) != entry["checksum"]:
                raise ValueError(f"{path}: the frame at byte {at} is damaged")
            return data

        end = file.size()
        file.seek(end - 9)
        footer = file.read(9)
        if int.from_bytes(footer[5:], "little") != SEEK_TABLE:
            raise ValueError(f"{path} has no seek table")
        n = int.from_bytes(footer[:4], "little")
        file.seek(end - 9 - n * ENTRY.itemsize)
        entries = np.frombuffer(file.read(n * ENTRY.itemsize), ENTRY)
        at = np.concatenate([[0], np.cumsum(entries["packed"], dtype=np.int64)]).tolist()
        directory = np.frombuffer(frame(at[n - 1], entries[-1]), DIRECTORY)
        before = 0
        for i, (key, is_null, n_ids) in enumerate(directory.tolist()):
            if only is None or (not is_null and key in only):
                width = entries["size"][i] // max(n_ids, 1)
                yield None if is_null else key, before, np.frombuffer(frame(at[i], entries[i]), f"<u{width or 4}").astype("<u4")
            before += n_ids


def write(df: DataFrame, folder: str, key: str = "doc_id", ids: str = "ids", file_bytes: int = 256 << 20,
          encode: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter) -> DataFrame:
    """Write packed ids in the order of ``df``'s partitions and rows; returns the list of files.

    Where ``ids`` is a column of texts, ``encode`` makes their ids in the same
    task.

    The list has ``path``, ``part`` and ``place`` (the files' order),
    ``n_documents``, ``n_ids`` and ``ids_before`` (in earlier files).  Each
    attempt of a task writes files of its own, and only those of the attempt
    that succeeded are listed.  Null keys are kept; null ids count as none; an
    empty table makes no files.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done, file = TaskContext.get().partitionId(), [], None
        for batch in encode(batches):
            for one, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                file = file or TokenFile(f"{folder}/{part:06d}-{len(done):04d}-{uuid.uuid4().hex}.zst")
                file.add(one, np.frombuffer(packed.as_buffer(), "<u4") if packed.is_valid else np.zeros(0, "<u4"))
                if file.size >= file_bytes:
                    done.append(file.close())
                    file = None
        if file:
            done.append(file.close())
        if done:
            path, n_documents, n_ids = map(list, zip(*done))
            yield pa.RecordBatch.from_arrays(
                [pa.array(path), pa.array([part] * len(done)), pa.array(range(len(done)), pa.int64()),
                 pa.array(n_documents), pa.array(n_ids)], names=["path", "part", "place", "n_documents", "n_ids"])

    made = df.select(F.col(key).cast("long"), ids).mapInArrow(
        run, "path string, part long, place long, n_documents long, n_ids long")
    earlier = Window.orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)  # one short row for each file
    return tables.keep(made, "token-files").withColumn("ids_before", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))


def read(files: DataFrame, only: list[int] | None = None, key: str = "doc_id") -> DataFrame:
    """Documents of the listed files: the key, ``start`` (ids of all documents before it) and packed ``ids``.

    With ``only``, just the documents with those keys are unpacked.
    """
    wanted = None if only is None else set(only)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows, size = [], 0
                for one, start, ids in read_file(path, wanted):
                    rows.append((one, before + start, ids.tobytes()))
                    size += ids.nbytes
                    if size >= 1 << 20:
                        yield _rows(rows, key)
                        rows, size = [], 0
                if rows:
                    yield _rows(rows, key)

    tasks = max(1, files.count())
    return files.select("path", "ids_before").repartition(tasks).mapInArrow(run, f"`{key}` long, start long, ids binary")


def _rows(rows: list[tuple[int | None, int, bytes]], key: str) -> pa.RecordBatch:
    keys, start, ids = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(start), pa.array(ids)], names=[key, "start", "ids"])


def document_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents in order of doc_id, read the files back and describe what they hold."""
    documents = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    in_order = documents.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encode = token_ids.batch_encoder(token_ids.tokenizer_file("word_bpe_49k.json"), end_id=2)
    files = write(in_order, tables.new_folder(spark, "tokens"), ids="text", encode=encode)
    return read(files).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                              F.crc32("ids").alias("ids_crc32"))
