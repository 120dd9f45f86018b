"""Token ids in Arrow files of equal-length sequences.

Documents are sorted by id, encoded, closed with an end id and laid end to end.
Each output task writes two Arrow files: ``<part>.arrow`` holds the ids cut into
fixed-size lists with a mask that is false on the padding of the last one, and
``<part>.docs.arrow`` says where each document lies.  Every record batch but
the last holds the same number of sequences, so sequence ``i`` is row
``i % BATCH_ROWS`` of batch ``i // BATCH_ROWS`` and is read from the mapped file
without copying or decoding.

Null text is an empty document: only its end id is written.  Rows that share a
doc_id are all written, in the order of their texts; a null doc_id sorts first.
An empty table gives no files and no rows.
"""

from __future__ import annotations

import os
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paycast.llm.remembered import RememberedIds
from paycast.llm.text import slices
from paycast.sources.tables import read_table
from paycast.workspace import fresh_dir

SEQUENCE_IDS = 2048
BATCH_ROWS = 128
END_ID = 2

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_ALNUM = np.zeros(256, bool)
_ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
# First bytes of the characters that may be white space beyond ASCII.
_WIDE_SPACE = np.zeros(256, bool)
_WIDE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Positions in UTF-8 bytes where GPT-2's splitting rule always starts a new piece.

    These are: a space or line feed between two characters that are not white
    space, what follows such a line feed, and a comma or full stop after a
    letter or digit.  Where the neighbouring character isn't surely of that
    kind, there is no cut.
    """
    padded = np.concatenate([np.full(3, 0x20, np.uint8), data, np.full(1, 0x20, np.uint8)])
    at = np.flatnonzero((data == 0x20) | (data == 0x0A) | (data == 0x2C) | (data == 0x2E))
    third, second, before, here, after = (padded[at + k] for k in range(5))
    mark = (here == 0x2C) | (here == 0x2E)
    accented = (second == 0xC3) & (before != 0x97) & (before != 0xB7)
    word_before = _ALNUM[before] | accented
    solid = (before < 0x80) | accented | ~(_WIDE_SPACE[second] | _WIDE_SPACE[third])
    alone = ~_SPACE[before] & solid & ~_SPACE[after] & ~_WIDE_SPACE[after]
    return np.concatenate([at[np.where(mark, word_before, alone)], at[alone & (here == 0x0A)] + 1])


class PiecewiseEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece once.

    The tokenizer encodes the pieces of its splitting rule one by one, so a text
    cut where that rule always splits has the same ids as the whole.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = RememberedIds(self._encode)

    def _encode(self, pieces: list[str]) -> Iterator[list[int]]:
        return (e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts end to end, and the number of ids of each text."""
        texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        starts = np.zeros(len(data) + 1, bool)
        starts[bounds] = starts[safe_cuts(data)] = True
        # A special token's text has an id of its own, so it must reach the tokenizer in one piece.
        text = data.tobytes() if self.special else b""
        for token in self.special:
            at = text.find(token.encode())
            while at >= 0:
                starts[at + 1:at + len(token.encode())] = False
                at = text.find(token.encode(), at + 1)
        starts[bounds] = True
        cuts = np.flatnonzero(starts)
        ids, ends = self.known.of_segments(data, cuts)
        return ids, np.diff(ends[np.searchsorted(cuts, bounds)])


@lru_cache(maxsize=1)
def encoder_for(tokenizer_file: str) -> PiecewiseEncoder:
    """The encoder of this worker process, kept from task to task with the words it remembers, up to their limit."""
    return PiecewiseEncoder(tokenizer_file)


class SequenceWriter:
    """Writes ids as Arrow record batches of fixed-size lists with masks."""

    def __init__(self, sink, id_type: np.dtype, length: int):
        self.length, self.id_type = length, id_type
        self.rest = np.empty(0, id_type)
        lists = [pa.list_(pa.from_numpy_dtype(id_type), length), pa.list_(pa.bool_(), length)]
        self.schema = pa.schema(list(zip(["ids", "mask"], lists, strict=True)))
        self.file = pa.ipc.new_file(sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        full = self.length * BATCH_ROWS
        ids = np.concatenate([self.rest, ids.astype(self.id_type)])
        cut = len(ids) // full * full
        for at in range(0, cut, full):
            self._write(ids[at:at + full], full)
        self.rest = ids[cut:]

    def _write(self, ids: np.ndarray, count: int) -> None:
        values = [pa.array(ids), pa.array(np.arange(len(ids)) < count)]
        self.file.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(v, self.length) for v in values], schema=self.schema))

    def close(self) -> None:
        if len(self.rest):
            count = len(self.rest)
            self._write(np.pad(self.rest, (0, -count % self.length)), count)
        self.file.close()


def _open_folder(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else "file://" + folder)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, *, length: int = SEQUENCE_IDS,
                      end_id: int = END_ID) -> list[tuple[str, int]]:
    """Write the documents' ids under ``folder``, a new folder all executors reach; return (file, ids in it) in order.

    A task writes under a name of its own and renames at the end, so a task
    that runs again leaves one whole file.  The driver gets one row per file.
    """
    parts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    parts = parts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = total = None
        for batch in slices(batches, size=8 << 20):
            if encoder is None:
                encoder = encoder_for(tokenizer_file)
                kind = np.dtype(np.uint16 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else np.uint32)
                store, root = _open_folder(folder)
                store.create_dir(root)
                name = f"part-{TaskContext.get().partitionId():06d}"
                own = posixpath.join(root, f".{name}-{uuid.uuid4().hex}")
                sinks = [store.open_output_stream(own + end) for end in (".arrow", ".docs.arrow")]
                ids_file = SequenceWriter(sinks[0], kind, length)
                schema = pa.schema([("doc_id", batch.schema.field("doc_id").type), ("start", pa.int64()), ("n_ids", pa.int64())])
                docs_file = pa.ipc.new_file(sinks[1], schema)
                total = 0
            ids, counts = encoder.encode(batch.column("text"))
            ids_file.add(np.insert(ids, np.cumsum(counts), end_id))
            counts = counts + 1
            starts = total + np.cumsum(counts) - counts
            docs_file.write_batch(pa.record_batch([batch.column("doc_id"), pa.array(starts), pa.array(counts)], schema=schema))
            total += int(counts.sum())
        if encoder is not None:
            ids_file.close()
            docs_file.close()
            for sink, end in zip(sinks, (".arrow", ".docs.arrow"), strict=True):
                sink.close()
                store.move(own + end, posixpath.join(root, name + end))
            yield pa.record_batch({"name": [name], "n_ids": [total]})

    return sorted(tuple(r) for r in parts.mapInArrow(write, "name string, n_ids long").collect())


class TokenFile:
    """Random access to one written part; ``sequence`` and ``ids`` are views of the mapped file where the store allows it."""

    def __init__(self, folder: str, name: str):
        store, root = _open_folder(folder)
        opened = (lambda p: pa.memory_map(p)) if isinstance(store, pafs.LocalFileSystem) else store.open_input_file
        self.sequences = pa.ipc.open_file(opened(posixpath.join(root, name + ".arrow")))
        self.docs = pa.ipc.open_file(opened(posixpath.join(root, name + ".docs.arrow")))
        self.length = self.sequences.schema.field("ids").type.list_size

    def sequence(self, index: int) -> tuple[np.ndarray, pa.Array]:
        """The ids and the mask of one sequence."""
        row = self.sequences.get_batch(index // BATCH_ROWS).slice(index % BATCH_ROWS, 1)
        return row.column("ids").flatten().to_numpy(), row.column("mask").flatten()

    def ids(self, start: int, count: int) -> Iterator[np.ndarray]:
        """Ids ``start`` to ``start + count``, a piece for each record batch they lie in."""
        full = self.length * BATCH_ROWS
        while count > 0:
            piece = self.sequences.get_batch(start // full).column("ids").flatten().to_numpy()[start % full:][:count]
            yield piece
            start, count = start + len(piece), count - len(piece)


def read_token_files(spark: SparkSession, folder: str, files: list[tuple[str, int]], id_type: str = "bigint") -> DataFrame:
    """Per document, from the files alone: doc_id, start (ids before it in all files), n_tokens, ids_crc32.

    ``ids_crc32`` is the checksum of its ids as little-endian 32-bit integers.
    """
    rows, before = [], 0
    for name, count in files:
        rows.append((name, before))
        before += count
    listed = spark.createDataFrame(rows, "name string, before long").repartition(max(1, len(rows)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, before in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                file = TokenFile(folder, name)
                for i in range(file.docs.num_record_batches):
                    docs = file.docs.get_batch(i)
                    sums = []
                    for start, count in zip(docs["start"].to_pylist(), docs["n_ids"].to_pylist(), strict=True):
                        crc = 0
                        for piece in file.ids(start, count):
                            crc = zlib.crc32(piece.astype("<u4"), crc)
                        sums.append(crc)
                    yield pa.record_batch({"doc_id": docs["doc_id"], "start": pc.add(docs["start"], before),
                                           "n_tokens": docs["n_ids"], "ids_crc32": pa.array(sums, pa.int64())})

    return listed.mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files under the session's shared folder and list them as read back."""
    docs = read_table(spark, data_dir, "documents")
    folder = fresh_dir(spark, "token-files")
    files = write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder)
    return read_token_files(spark, folder, files, docs.schema["doc_id"].dataType.simpleString())
