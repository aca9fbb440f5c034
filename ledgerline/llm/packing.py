"""Packing of examples into training sequences under several limits at once."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.tables import map_slices

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = (
    "sequence_id bigint, offset bigint, doc_id bigint, start bigint, length bigint, "
    "doc_tokens bigint, loss_tokens bigint, tokens binary"
)


def byte_level_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer file as an encoder that gives the same ids, several times faster.

    The file writes each byte as a printable character: printable Latin-1 bytes
    as themselves, the others from U+0100 on.
    """
    spec = json.loads(tokenizer_json)
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    to_byte = {chr(b): b for b in plain}
    to_byte |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(to_byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Ids of texts by the fast encoder, or by the tokenizers library where a very long run of spaces is too much for it."""

    def __init__(self, tokenizer_json: str):
        self.file, self.fast, self.slow = tokenizer_json, byte_level_encoding(tokenizer_json), None

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            self.slow = self.slow or Tokenizer.from_str(self.file)
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)


class Packer:
    """Fills one sequence after another from a window of waiting pieces.

    A piece is a vector (tokens, 1 segment, loss tokens), each as a share of
    its limit. The next piece of a sequence is the one that fits and has the
    largest dot product with the room that is left, so that pieces go where
    they use what is plentiful.
    """

    def __init__(self, limits: tuple[int, int, int], window: int):
        self.limits, self.window = np.array(limits, float), window
        self.sizes, self.pieces, self.n = np.zeros((2 * window, 3)), [None] * (2 * window), 0

    def add(self, piece: tuple, size: tuple[int, int, int]) -> Iterator[list[tuple]]:
        self.sizes[self.n], self.pieces[self.n] = np.array(size) / self.limits, piece
        self.n += 1
        if self.n == len(self.pieces):
            yield from self.sequences(self.window)

    def sequences(self, keep: int = 0) -> Iterator[list[tuple]]:
        """Full sequences until no more than ``keep`` pieces wait."""
        while self.n > keep:
            room, chosen = np.ones(3), []
            while True:
                sizes = self.sizes[: self.n]
                fits = (sizes <= room + 1e-9).all(1)
                if not fits.any():
                    break
                best = int(np.where(fits, sizes @ room, -1).argmax())
                chosen.append(self.pieces[best])
                room = room - sizes[best]
                self.n -= 1
                self.sizes[best], self.pieces[best] = self.sizes[self.n], self.pieces[self.n]
                self.pieces[self.n] = None
            yield chosen


def pack_examples(
    examples: DataFrame,
    tokenizer_json: str,
    max_tokens: int = 1024,
    max_segments: int = 64,
    max_loss_tokens: int | None = None,
    end_id: int = 0,
    prompt: str | None = None,
    window: int = 512,
) -> DataFrame:
    """Tokenize ``examples`` (doc_id, text) and pack all of them into sequences.

    An example is the ids of its text and then ``end_id``; special tokens
    written out in a text are encoded as such. A column named by ``prompt``
    goes before the text and bears no loss. An example beyond a limit is cut
    into pieces that reach it; every id lies in exactly one piece. A null text
    is empty, a null doc_id is kept, repeated rows are packed each, and an
    empty table gives no sequence. Other columns are ignored.

    Returns a row per piece: its sequence and offset there, the example's
    doc_id, the piece's place in the example, and ``tokens``, its ids as
    unsigned little-endian 32-bit numbers, ready to be joined by offset.

    Every partition packs its own rows as they stream by, holding a window of
    waiting pieces. Nothing is shuffled, so there are no keys to be skewed,
    and a lost task is repeated alone. Only a partition's last sequences are
    padded more than the others.
    """
    limits = (max_tokens, max_segments, max_loss_tokens or max_tokens)
    vocabulary = examples.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = pa.schema(
        [(n, pa.int64()) for n in SCHEMA.replace(" bigint", "").split(", ")[:-1]] + [("tokens", pa.binary())]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        packer = Packer(limits, window)
        sequence, rows, held = TaskContext.get().partitionId() << 33, [], 0

        def placed(pieces: list[tuple]) -> None:
            nonlocal sequence, held
            offset = 0
            for doc_id, start, ids, total, loss in pieces:
                rows.append((sequence, offset, doc_id, start, len(ids) // 4, total, loss, ids))
                offset += len(ids) // 4
            held += offset
            sequence += 1

        def flushed() -> pa.RecordBatch:
            nonlocal held
            out = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows.clear()
            held = 0
            return out

        for batch in batches:
            for doc_id, before, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = [encoder.ids(text or ""), np.array([end_id])]
                if before:
                    ids.insert(0, encoder.ids(before))
                free = len(ids[0]) if before else 0
                ids = np.concatenate(ids).astype("<u4")
                start = 0
                while start < len(ids):
                    end = min(start + limits[0], max(start, free) + limits[2], len(ids))
                    loss = end - min(max(start, free), end)
                    piece = (doc_id, start, ids[start:end].tobytes(), len(ids), loss)
                    if end - start == limits[0]:
                        placed([piece])
                    else:
                        for full in packer.add(piece, (end - start, 1, loss)):
                            placed(full)
                    start = end
                if held > 1 << 20:
                    yield flushed()
        for full in packer.sequences():
            placed(full)
        if rows:
            yield flushed()

    before = F.col(prompt).cast("string") if prompt else F.lit(None).cast("string")
    return examples.select("doc_id", before.alias("prompt"), "text").transform(map_slices, pack, SCHEMA)
