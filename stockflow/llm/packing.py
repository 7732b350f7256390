"""Documents packed into token sequences of one length by best-fit decreasing.

Texts become token ids with an end-of-document id.  A document longer than a sequence
is first cut into full windows; what is left over is placed, longest first, into the
open sequence with the least room that still takes it.  A segment tree over the possible
amounts of room finds that sequence in a few steps.  Pieces are dealt by hash into
groups of a bounded size that are packed apart from each other, so packing spreads over
the cluster and only costs one partly filled sequence or so per group.
"""

from __future__ import annotations

import os
import struct
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stockflow.storage import read_table

PUNCTUATION = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and c != ord("'"))
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: Byte-level vocabularies write printable bytes as themselves, the rest as characters from 256 on.
BYTE_NAMES = dict(zip([b for b in range(256) if b not in _PRINTED], map(chr, range(256, 512))))


class TextEncoder:
    """Token ids of texts, remembering the ids of every blank-separated chunk.

    Made for byte-level BPE that lower-cases, drops white space and never joins text across
    it, or letters with punctuation: a text's ids are then those of its chunks in order,
    and a chunk of letters and punctuation marks is two pieces.  Any other chunk goes
    through the whole tokenizer.  At most ``remember`` chunks are kept.
    """

    def __init__(self, path: str, remember: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {"": b""}
        self.remember = remember

    def _piece(self, text: str) -> bytes:
        ids = self.pieces.get(text)
        if ids is None:
            named = text.encode().decode("latin-1").translate(BYTE_NAMES)
            tokens = self.tokenizer.model.tokenize(named)
            ids = self.pieces[text] = struct.pack(f"<{len(tokens)}i", *[t.id for t in tokens])
        return ids

    def _chunk(self, chunk: str) -> bytes:
        lower = chunk.lower()
        letters = lower.rstrip(PUNCTUATION)
        plain = lower.isascii() or ("\u03c2" not in lower and "\u0130" not in chunk
                                    and unicodedata.is_normalized("NFC", chunk))
        if plain and (letters.isalpha() or not letters) and "<|" not in chunk:
            return self._piece(letters) + self._piece(lower[len(letters):])
        ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}i", *ids)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text."""
        if len(self.known) > self.remember:
            self.known.clear()
            self.pieces = {"": b""}
        for text in texts:
            chunks = text.replace("\n", " ").split(" ")
            try:
                yield b"".join(map(self.known.__getitem__, chunks))
            except KeyError:
                for chunk in chunks:
                    if chunk not in self.known:
                        self.known[chunk] = self._chunk(chunk)
                yield b"".join(map(self.known.__getitem__, chunks))


_encoders: dict[str, TextEncoder] = {}


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1,
                 with_ids: bool = False) -> DataFrame:
    """Cut every document's ids into windows of ``length``; the last may be shorter.

    Columns: doc_id, start, length, ids_crc32, doc_tokens and, if asked for, ``ids`` (the
    little-endian 32-bit ids).  A null or empty text has the end id alone.
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    kinds = [pa.int64()] * 5

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, TextEncoder(tokenizer))
        end = np.array([end_id], "<i4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 256):
                few = batch.slice(at, 256)
                rows, data = [], []
                texts = [t or "" for t in few.column(1).to_pylist()]
                for doc, ids in zip(few.column(0).to_pylist(), encoder.encode(texts)):
                    ids += end
                    for i in range(0, len(ids), 4 * length):
                        piece = ids[i:i + 4 * length]
                        rows.append((doc, i // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                        if with_ids:
                            data.append(piece)
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                if with_ids:
                    columns.append(pa.array(data, pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=[*names, "ids"][:len(columns)])

    schema = ", ".join(f"{n} bigint" for n in names) + (", ids binary" if with_ids else "")
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, schema)


class RoomTree:
    """Open sequences by room left; finds the least room of at least a given size."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.count = [0] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(most + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        if room:
            self.open[room].append(sequence)
            self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Room and number of the tightest sequence that takes ``need``, or None."""
        node = need + self.size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        self._add(room, -1)
        return room, self.open[room].pop()


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset of each length, longest first into the tightest room."""
    tree, used = RoomTree(capacity), 0
    sequences, offsets = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        found = tree.take(lengths[i])
        if found is None:
            found = capacity, used
            used += 1
        room, sequences[i] = found
        offsets[i] = capacity - room
        tree.put(room - lengths[i], sequences[i])
    return sequences, offsets


def pack_pieces(pieces: DataFrame, groups: int, length: int = 2048) -> DataFrame:
    """Add ``sequence_id`` (unique over all groups) and ``offset`` to every piece."""
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start", "ids_crc32"], ignore_index=True)
        sequences, offsets = best_fit(rows["length"].tolist(), length)
        rows["sequence_id"] = rows["piece_group"] * (1 << 32) + np.array(sequences, "int64")
        rows["offset"] = np.array(offsets, "int64")
        return rows.drop(columns="piece_group")

    group = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups).cast("bigint"))
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()),
                         StructField("offset", LongType())])
    return (pieces.withColumn("piece_group", group).groupBy("piece_group")
            .applyInPandas(pack, schema))


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1,
                   group_rows: int = 2048, with_ids: bool = False) -> DataFrame:
    """Pack all documents; about ``group_rows`` of them share a group.

    Padding fills each sequence up to ``length``.  An empty table gives an empty result.
    """
    groups = -(-docs.count() // group_rows) or 1
    return pack_pieces(token_pieces(docs, tokenizer, length, end_id, with_ids), groups, length)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens, one row per piece."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, sf_dir, "documents"), path)
