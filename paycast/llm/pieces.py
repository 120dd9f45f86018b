"""SentencePiece encoding and decoding, with the work on a common word beginning done once.

Text is cut where no piece of the vocabulary could reach across, which gives
words with their leading mark.  The distinct ones are sorted, so that the walk
from one to the next is a depth-first walk through their trie.  At every node the
forward state holds the last piece of the best segmentation up to there, found
from the states before it; words with a common beginning share those states.

For a byte-pair vocabulary, a segmentation is the library's own exactly if no two
neighbouring pieces would have been merged differently.  So the transition from
one piece to the next is either free or forbidden, and one segmentation remains.

Null text is encoded like empty text, to no ids.  Characters outside the
vocabulary become byte pieces.  Decoding gives back the text; only the mark
U+2581 itself comes back as a space, as in the library.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paycast.llm.remembered import RememberedIds, gather
from paycast.llm.text import slices
from paycast.sources.tables import read_table

MARK = "▁"
SLICE = 2 << 20
# Words, and pairs of pieces, that a worker process remembers before it starts anew.
REMEMBERED = 200_000

_TEXT = pa.large_string()


class PieceEncoder:
    """Encodes and decodes with the vocabulary of a SentencePiece byte-pair model file."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in ids]
        self.bytes_from = next(i for i in ids if model.is_byte(i))
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.scores = {pieces[i]: model.get_score(i) for i in plain}
        self.ids = {pieces[i]: i for i in plain}
        self.endings = {p[i:] for p in self.ids for i in range(len(p))}
        content = [b""] * len(pieces)
        joined = np.zeros((256, 256), bool)
        for i in plain:
            content[i] = pieces[i].replace(MARK, " ").encode()
            data = np.frombuffer(content[i], np.uint8)
            joined[data[:-1], data[1:]] = True
        for value in range(256):
            content[self.bytes_from + value] = bytes([value])
        # Neighbouring bytes between which some piece may run on; bytes inside a character are never parted.
        joined[:, 0x80:0xC0] = True
        self.joined = joined
        self.content = np.frombuffer(b"".join(content), np.uint8)
        self.sizes = np.array([len(c) for c in content])
        self.begin = np.cumsum(self.sizes) - self.sizes
        self.known = RememberedIds(lambda words: self._walk([w.replace(" ", MARK) for w in words]), REMEMBERED)
        # Whether two pieces may follow each other, by both their ids; whether a piece may begin a word, by its own.
        self.free: dict[int, bool] = {}

    def _merged(self, parts: list[str]) -> list[str]:
        """The parts after merging neighbours into pieces, best score first, as long as any can be."""
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _may_follow(self, left: str, piece: str) -> bool:
        """Whether merging the characters of both ends in exactly these two; ``left`` is empty at the start of a word."""
        key = (self.ids.get(left, len(self.sizes)) + 1 if left else 0) << 32 | self.ids[piece]
        allowed = self.free.get(key)
        if allowed is None:
            allowed = self.free[key] = self._merged([*left, *piece]) == ([left, piece] if left else [piece])
        return allowed

    def _walk(self, words: list[str]) -> Iterator[list[int]]:
        """The ids of each of the sorted words."""
        last: list[str] = [""]
        before, endings, ids = "", self.endings, self.ids
        for word in words:
            shared = 0
            for a, b in zip(word, before, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                start = end - 1
                while start and word[start - 1:end] in endings:
                    start -= 1
                while start < end - 1:
                    piece = word[start:end]
                    if piece in ids and self._may_follow(last[start], piece):
                        break
                    start += 1
                last.append(word[start:end])
            out: list[int] = []
            end = len(word)
            while end:
                piece = last[end]
                number = ids.get(piece)
                out.extend([number] if number is not None else [self.bytes_from + b for b in reversed(piece.encode())])
                end -= len(piece)
            yield out[::-1]
            before = word

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """The ids of each text."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(_TEXT), ""), MARK, " ")
        start = pc.if_else(pc.equal(texts, pa.scalar("", _TEXT)), pa.scalar("", _TEXT), pa.scalar(" ", _TEXT))
        texts = pc.binary_join_element_wise(start, texts, pa.scalar("", _TEXT))
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = ~self.joined[data[:-1], data[1:]]
        cut[bounds] = True
        cuts = np.flatnonzero(cut) if len(data) else np.zeros(1, np.int64)
        if len(self.free) > REMEMBERED:
            self.free.clear()
        ids, ends = self.known.of_segments(data, cuts)
        return pa.LargeListArray.from_arrays(pa.array(ends[np.searchsorted(cuts, bounds)]), pa.array(ids))

    def decode(self, lists: pa.Array) -> pa.Array:
        """The text of each list of ids."""
        ids = lists.flatten().to_numpy()
        offsets = np.asarray(lists.offsets) - lists.offsets[0].as_py()
        data, ends = gather(self.content, self.begin[ids], self.sizes[ids])
        bounds = ends[offsets]
        texts = pa.LargeStringArray.from_buffers(len(lists), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))
        return pc.replace_substring_regex(texts, r"\A ", "")


@lru_cache(maxsize=1)
def encoder_for(model_file: str) -> PieceEncoder:
    """The encoder of this worker process, whose vocabulary is kept from task to task."""
    return PieceEncoder(model_file)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """The documents' rows with ``piece_ids`` appended."""
    docs = docs.drop("piece_ids")
    plain = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(model_file)
        for batch in slices(batches, size=SLICE):
            ids = encoder.encode(batch.column("text")).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "piece_ids"])
        encoder.known.forget()
        encoder.free.clear()

    return docs.mapInArrow(encode, f"{plain}, piece_ids array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """The rows with ``decoded``, the text of their ``piece_ids``, appended; null ids give null."""
    encoded = encoded.drop("decoded")
    plain = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = part.column("piece_ids")
                texts = encoder_for(model_file).decode(pc.fill_null(ids, []) if ids.null_count else ids)
                texts = pc.if_else(pc.is_null(ids), pa.scalar(None, _TEXT), texts).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(decode, f"{plain}, decoded string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's piece ids, and whether they decode to its text."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decode_pieces(encode_pieces(docs, model_file), model_file)
    same = F.col("decoded") == F.replace(F.coalesce("text", F.lit("")), F.lit(MARK), F.lit(" "))
    return found.select("doc_id", "piece_ids", F.size("piece_ids").cast("long").alias("n_pieces"), same.alias("round_trip"))
