"""Subword ids of texts, with the source bytes that every piece stands for, and back.

A text is normalised first: from each position the longest entry of the model's
compiled character map replaces what it matches, and the offset of the source byte is
kept beside every byte written. Pieces are stretches of the normalised text, so those
offsets give each piece's span in the original UTF-8 text, whatever was normalised.

Pieces never run on from a word into the white space after it, so a long text is
segmented in short stretches, which takes half the time. The segmentation itself is
the sentencepiece library's.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from claustro.llm.corpus import table
from claustro.llm.hashing import text_slices

#: The model file within the folder that TOKENIZER_DIR names.
MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: A thousand characters and on to the end of a word that a space and more text follow, or the rest.
_STRETCH = re.compile(f"(?s).{{1000}}.*?[^ {SPACE}](?= .)|.+")


def message_fields(data: bytes) -> list[tuple[int, int | bytes]]:
    """The fields of a protocol-buffer message: number, and an integer or bytes."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = data[at]
            value, shift, at = value | (byte & 127) << shift, shift + 7, at + 1
            if byte < 128:
                return value, at

    found, at = [], 0
    while at < len(data):
        key, at = varint(at)
        if key & 7 == 0:
            value, at = varint(at)
        else:
            size, at = varint(at) if key & 7 == 2 else ({1: 8, 5: 4}[key & 7], at)
            value, at = data[at:at + size], at + size
        found.append((key >> 3, value))
    return found


class CharacterMap:
    """A compiled character map: a double-array trie of byte strings, and their replacements."""

    def __init__(self, blob: bytes):
        size = struct.unpack("<I", blob[:4])[0] if blob else 0
        self.units = np.frombuffer(blob[4:4 + size], np.uint32).tolist() if blob else []
        self.texts = blob[4 + size:]
        self.first = np.array([bool(self.longest(bytes([b]), 0, True)) for b in range(256)])

    def longest(self, data: bytes, at: int, started: bool = False) -> tuple[int, bytes] | bool | None:
        """Length and replacement of the longest entry at a position; with `started`, whether any begins so."""
        if not self.units:
            return None
        offset = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        node, best = offset(self.units[0]), None
        for end in range(at, len(data)):
            node ^= data[end]
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != data[end]:
                break
            if started:
                return True
            node ^= offset(unit)
            if unit >> 8 & 1:
                value = self.units[node] & 0x7FFFFFFF
                best = end + 1 - at, self.texts[value:self.texts.index(b"\0", value)]
        return best

    def apply(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised bytes, and for each the offset of its source byte; a last entry is the source's length."""
        view = np.frombuffer(data, np.uint8)
        out, sources, done = [], [], 0
        for at in np.flatnonzero(self.first[view]).tolist():
            if at >= done and (found := self.longest(data, at)):
                length, text = found
                out += [data[done:at], text]
                sources += [np.arange(done, at), np.full(len(text), at)]
                done = at + length
        return b"".join([*out, data[done:]]), np.concatenate([*sources, np.arange(done, len(data) + 1)])


class PieceEncoder:
    """Encodes texts by one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = dict(message_fields(next((v for k, v in message_fields(model) if k == 3), b"")))
        self.map = CharacterMap(spec.get(2, b""))
        self.prefix, self.trim = bool(spec.get(3, 1)), bool(spec.get(4, 1))
        count = self.library.get_piece_size()
        pieces = [self.library.id_to_piece(i) for i in range(count)]
        self.sizes = np.array([1 if self.library.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)])
        #: Words are apart only if no piece holds white space after something else.
        self.apart = self.prefix and not self.trim and not any(SPACE in p.lstrip(SPACE) for p in pieces) and not self.map.units

    def ids(self, texts: list[str]) -> list[list[int]]:
        """The ids of every text, segmented in stretches that begin at a word."""
        if not self.apart:
            return self.library.encode(texts, num_threads=1)
        # The library puts a space before every stretch, which stands for the one taken away here.
        cut = [[m.group()[m.start() > 0:] for m in _STRETCH.finditer(text)] for text in texts]
        found = iter(self.library.encode([x for stretches in cut for x in stretches], num_threads=1))
        return [list(chain.from_iterable(islice(found, len(stretches)))) for stretches in cut]

    def spans(self, text: str, ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Where the source bytes of every piece begin and end."""
        data, source = self.map.apply(text.encode())
        blank = np.frombuffer(data, np.uint8) == 32
        keep = np.ones(len(blank), bool)
        if self.trim and len(blank):
            keep = ~(blank & np.append(True, blank[:-1]))
            last = np.flatnonzero(~blank)
            keep[last[-1] + 1 if len(last) else 0:] = False
        widths = np.where(blank, len(SPACE.encode()), 1)[keep]
        edges = np.append(np.repeat(source[:-1][keep], widths), source[-1])
        if self.prefix and len(widths):
            edges = np.append(np.full(len(SPACE.encode()), edges[0]), edges)
        ends = np.cumsum(self.sizes[ids]) if ids else np.zeros(0, np.int64)
        if len(ends) and ends[-1] != len(edges) - 1:
            raise ValueError("the pieces do not cover the normalised text")
        return edges[np.append(0, ends[:-1])] if len(ends) else ends, edges[ends]


def model_bytes(path: str | None = None) -> bytes:
    """The model file, read where the job starts; it goes to the tasks with their code (half a megabyte)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """The rows of docs with ids and ends: every piece's id, and where the source bytes it stands for end.

    A piece's bytes begin where those of the piece before it end, the first one's at 0.
    Null text gives empty lists, as empty text does. Columns of docs with one of the two names are replaced.
    """
    new = ["ids", "ends"]
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in new], F.col(text_col).alias("__text"))
    schema = kept.drop("__text").schema.add("ids", ArrayType(IntegerType())).add("ends", ArrayType(IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in text_slices(batches, "__text"):
            texts = [t or "" for t in batch.column("__text").to_pylist()]
            rows = [(ids, encoder.spans(text, ids)[1]) for text, ids in zip(texts, encoder.ids(texts))]
            lists = [pa.array([r[k] for r in rows], pa.list_(pa.int32())) for k in range(2)]
            names = [n for n in batch.schema.names if n != "__text"]
            yield pa.RecordBatch.from_arrays([batch.column(batch.schema.get_field_index(n)) for n in names] + lists, names + new)

    return kept.mapInArrow(run, schema)


def _round_trip(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        names = list(map(str, range(len(encoder.sizes))))
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        for batch in text_slices(batches, "text"):
            rows = []
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for text, ids in zip(texts, encoder.ids(texts)):
                begins, ends = encoder.spans(text, ids)
                rows.append((len(ids), digest(",".join(map(names.__getitem__, ids))), digest(encoder.library.decode(ids)),
                             int((ends - begins).sum())))
            kinds = [pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "covered_bytes"])

    return run


def encoded_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """For every document, the number of its pieces, digests of their ids and of the text decoded from them, and the source bytes covered."""
    return table(spark, data_dir, "documents").select("doc_id", "text").mapInArrow(
        _round_trip(model_bytes(model_path)),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, covered_bytes long")
