"""Byte-level BPE encoding and decoding.

A text is split by the tokenizer's pattern and each piece is encoded on its own. All
tokens that occur in a piece are found by one Aho-Corasick pass over its bytes, which
are mapped to Latin-1 characters because the automaton reads text. The encoder walks
from left to right, takes the longest token at each place and steps back when two
neighbours could not both survive the merges. That test depends on the two tokens alone
and is remembered, and a place that led nowhere is never entered again, so the work is
linear in the piece and the result is exactly the one that the merges give.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.common import slices

#: How the tokenizers of this family split a text before any merge.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A worker remembers the ids of the last one to two times this many pieces, up to a length.
KNOWN_PIECES = 250_000
KNOWN_LENGTH = 64


class BytePairEncoder:
    """Encodes and decodes with the ranks of one vocabulary; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.matcher = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.matcher.add_word(token.decode("latin-1"), (rank, len(token)))
        self.matcher.make_automaton()
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.older_pieces: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if len(self.pieces) > KNOWN_PIECES:
            self.older_pieces, self.pieces = self.pieces, {}
        known = self.pieces
        out = []
        for piece in self.split(text):
            ids = known.get(piece)
            if ids is None:
                ids = self.older_pieces.get(piece)
                if ids is None:
                    found = self.encode_piece(piece.encode())
                    ids = struct.pack(f"<{len(found)}I", *found)
                if len(piece) <= KNOWN_LENGTH:
                    known[piece] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        text = piece.decode("latin-1")
        longest = [rank for _, (rank, _) in self.matcher.iter_long(text)]
        if all(map(self.compatible, longest, longest[1:])):
            return longest
        size = len(piece)
        choices: list[list[tuple[int, int]]] = [[] for _ in piece]
        for last, (rank, length) in self.matcher.iter(text):
            choices[last - length + 1].append((rank, last + 1))
        open_at = bytearray(b"\x01") * (size + 1)
        path: list[tuple[int, int]] = []
        at, previous = 0, -1
        while at < size:
            here = choices[at]
            while here:
                rank, end = here.pop()
                if open_at[end] and (previous < 0 or self.compatible(previous, rank)):
                    path.append((rank, at))
                    at, previous = end, rank
                    break
            else:
                open_at[at] = 0
                at = path.pop()[1]
                previous = path[-1][0] if path else -1
        return [rank for rank, _ in path]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives exactly these two tokens."""
        answer = self.neighbours.get((left, right))
        if answer is None:
            if len(self.neighbours) > 4 * KNOWN_PIECES:
                self.neighbours.clear()
            parts = merged(self.tokens[left] + self.tokens[right], self.ranks)
            answer = parts == [self.tokens[left], self.tokens[right]]
            self.neighbours[left, right] = answer
        return answer


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Merge neighbours, lowest rank first and leftmost among equals, until none is left."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    none = len(ranks)
    pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while pairs and (lowest := min(pairs)) < none:
        i = pairs.index(lowest)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
    return parts


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


def load_ranks(spark: SparkSession, path: str) -> Broadcast:
    """Send a rank file to the executors; its size is that of the vocabulary."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=2)
def _encoder(content: bytes) -> BytePairEncoder:
    return BytePairEncoder(parse_ranks(content))


def encode_texts(
    df: DataFrame, ranks: Broadcast, id_col: str = "doc_id", text_col: str = "text", decode: bool = False
) -> DataFrame:
    """``(id_col, token_ids)`` per row, ids packed as little-endian unsigned 32-bit integers.

    With ``decode``, a column ``decoded`` holds the bytes that the ids stand for, which shows the
    round trip without a second pass. A null text counts as empty and gives empty ids; a null id
    stays null; repeated rows give repeated results. Strings that name special tokens are
    ordinary text. Other columns are not read.
    """
    names = [id_col, "token_ids", "decoded"][: 2 + decode]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value)
        for rows in slices(batches):
            ids = [encoder.encode(text or "") for text in rows.column(1).to_pylist()]
            columns = [rows.column(0), pa.array(ids, pa.binary())]
            if decode:
                columns.append(pa.array(list(map(encoder.decode, ids)), pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = df.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, token_ids binary" + ", decoded binary" * decode
    return df.select(id_col, text_col).mapInArrow(encode, schema)


def decode_ids(df: DataFrame, ranks: Broadcast, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """``(id_col, token_ids, decoded)`` per row: the packed ids and the bytes they stand for.

    Null ids count as empty. An id outside the vocabulary is an error.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value)
        for rows in slices(batches):
            texts = [encoder.decode(ids or b"") for ids in rows.column(1).to_pylist()]
            columns = [rows.column(0), rows.column(1), pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "token_ids", "decoded"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, ids_col).mapInArrow(decode, f"`{id_col}` {kind}, token_ids binary, decoded binary")
