"""Byte-level BPE encoding and decoding that encodes text shared between documents once.

Texts are cut into chunks where a rolling hash of the last bytes meets a condition, so equal
passages are cut alike wherever they stand. A task encodes each distinct chunk once and reuses its
ids. Encoding chunks apart is right only if no token crosses the joint, so each joint is checked:
the words around it are encoded together and apart, and as long as both differ, the two chunks are
merged and encoded again.

The vocabulary and its special tokens come from a tokenizer file of the `tokenizers` library with a
byte-level BPE model; ids equal that library's own.

Defined results: a null text counts as an empty one, with no ids; repeated rows are encoded alike;
a text without a place to cut is one chunk; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlode.llm.words import mix, slices

#: How byte-level BPE splits a text into words before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that the rolling hash sees, and the part of possible places where it cuts.
WINDOW, CUT_ONE_IN = 16, 128
#: Bytes of chunks whose ids a task remembers; when they are full, it starts again.
REMEMBERED = 12 << 20
BYTE_HASH = mix(np.arange(256, dtype=np.uint64)) >> np.uint64(16)


def _byte_of_symbol() -> dict[str, int]:
    """Tokenizer files write each byte as one visible character: itself, or one from code point 256 on."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


def load_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """The vocabulary of a byte-level BPE tokenizer file; ids are in the order of its merges."""
    spec = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    symbol = _byte_of_symbol()
    ranks = {bytes(symbol[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def cut_places(text: np.ndarray) -> np.ndarray:
    """Where chunks end: before a space between two ASCII letters, if the hash of the bytes before it says so."""
    if len(text) <= WINDOW:
        return np.zeros(0, dtype=np.int64)
    letter = ((text | 32) >= 97) & ((text | 32) <= 122)
    places = np.flatnonzero((text[1:-1] == 32) & letter[:-2] & letter[2:]) + 1
    places = places[places >= WINDOW]
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(BYTE_HASH[text])])
    rolling = total[places] - total[places - WINDOW]
    return places[mix(rolling) % np.uint64(CUT_ONE_IN) == 0]


class ChunkEncoder:
    """Encodes texts by chunks and remembers what it has encoded."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.encoding = encoding
        self.special = set(encoding.special_tokens_set)
        self.chunks: dict[bytes, tuple[bytes, bytes]] = {}
        self.joints: dict[tuple[bytes, bytes], bool] = {}
        self.size = 0

    def _ids(self, text: bytes) -> list[int]:
        return self.encoding.encode(text.decode(), allowed_special=self.special)

    def _chunk(self, chunk: bytes) -> tuple[bytes, bytes]:
        """The ids of a chunk as little-endian 32-bit numbers, and the bytes that they decode to."""
        if (known := self.chunks.get(chunk)) is None:
            ids = self._ids(chunk)
            decoded = self.encoding.decode_bytes(ids)
            known = np.array(ids, dtype="<u4").tobytes(), chunk if decoded == chunk else decoded
            self.size += len(chunk) + sum(map(len, known))
            if self.size > REMEMBERED:
                self.chunks, self.joints, self.size = {}, {}, 0
            self.chunks[chunk] = known
        return known

    def _agrees(self, left: bytes, right: bytes) -> bool:
        """Whether the words at a joint get the same ids together as apart."""
        around = left[left.rfind(b" ", 0, -1) + 1 :], right[: right.find(b" ", 1) if b" " in right[1:] else len(right)]
        if (known := self.joints.get(around)) is None:
            known = self.joints[around] = self._ids(around[0] + around[1]) == self._ids(around[0]) + self._ids(around[1])
        return known

    def encode(self, text: bytes) -> tuple[bytes, bytes]:
        """`(ids, decoded)` of a whole text."""
        places = [0, *cut_places(np.frombuffer(text, dtype=np.uint8)).tolist(), len(text)]
        chunks: list[bytes] = []
        for start, end in zip(places, places[1:], strict=False):
            chunk = text[start:end]
            while chunks and not self._agrees(chunks[-1], chunk):
                chunk = chunks.pop() + chunk
            chunks.append(chunk)
        parts = [self._chunk(c) for c in chunks]
        return b"".join(p[0] for p in parts), b"".join(p[1] for p in parts)


def encode_texts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """`(doc_id, ids, decoded)`: the ids as little-endian 32-bit numbers, and the decoded text."""
    return _encoded(docs, tokenizer_json, "ids binary, decoded string", lambda ids, text: (ids, text))


def token_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """`(doc_id, n_tokens, ids_sha256, decoded_sha256)`, one row for each document."""

    def digest(ids: bytes, text: str) -> tuple[int, str, str]:
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    return _encoded(docs, tokenizer_json, "n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def _encoded(docs: DataFrame, tokenizer_json: str, schema: str, row) -> DataFrame:
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # This Python worker may still hold memory of an earlier task.
        pa.default_memory_pool().release_unused()
        encoder = None
        for batch in batches:
            for part in slices(batch):
                encoder = encoder or ChunkEncoder(load_encoding(spec.value))
                results = []
                for text in part.column("text"):
                    ids, decoded = encoder.encode((text.as_py() or "").encode())
                    results.append(row(ids, decoded.decode("utf-8", "replace")))
                columns = [part.column("doc_id"), *(pa.array(c) for c in zip(*results, strict=True))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *(c.split()[0] for c in schema.split(", "))])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, {schema}")
