"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split into pre-tokens by a pattern. A pre-token that is itself in the
vocabulary is resolved by a minimal perfect hash: a few bytes per entry and one
comparison. Any other is merged from its bytes, of the adjacent pairs that the vocabulary
knows the lowest rank and then the leftmost first. Short pre-tokens of one length are
merged side by side, as rows of an array; for a long one a heap holds the pairs, over a
linked list of the parts. The ids of pre-tokens are remembered per task, up to a bound.

The vocabulary has a fixed size and travels to each Python worker once.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from salesflow.llm.text import lengths, read_documents, small_batches

# How the vocabulary's texts are split: English contractions, then letters, digits or
# other signs with the space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 100_000
# Bytes of the texts that a task encodes at once, about.
ENCODED_BYTES = 1_000_000
# Pre-tokens of more bytes are merged one by one.
SHORT = 32
# Above every rank.
NO_PAIR = 2 ** 31 - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of lines ``base64 rank``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


class PerfectHash:
    """A minimal perfect hash from byte strings to numbers, with the strings kept for comparison.

    Keys fall into small buckets; from the largest bucket on, each gets the first
    seed that sends its keys to free slots. A lookup reads one seed and one slot.
    """

    def __init__(self, ranks: dict[bytes, int]):
        n = max(1, len(ranks))
        self.n, self.buckets = n, n // 3 + 1
        groups: dict[int, list[tuple[int, bytes]]] = {}
        for key in ranks:
            h = xxhash.xxh3_64_intdigest(key)
            groups.setdefault(h % self.buckets, []).append((h, key))
        self.seeds = np.zeros(self.buckets, np.uint64)
        self.keys: list[bytes | None] = [None] * n
        self.values = np.zeros(n, np.int64)
        for bucket, members in sorted(groups.items(), key=lambda g: (-len(g[1]), g[0])):
            seed = 1
            while True:
                slots = [self._slot(h, seed) for h, _ in members]
                if len(set(slots)) == len(slots) and all(self.keys[s] is None for s in slots):
                    break
                seed += 1
            self.seeds[bucket] = seed
            for slot, (_, key) in zip(slots, members):
                self.keys[slot], self.values[slot] = key, ranks[key]

    def _slot(self, h: int, seed: int) -> int:
        return ((h ^ (seed * 0x9E3779B97F4A7C15)) * 0xD6E8FEB86659FD93 >> 32 & 0xFFFFFFFF) % self.n

    def find(self, keys: list[bytes]) -> np.ndarray:
        """The number of each key, or -1."""
        h = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
        seeds = self.seeds[h % np.uint64(self.buckets)]
        slots = ((h ^ (seeds * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)) % np.uint64(self.n)
        same = np.fromiter(map(eq, map(self.keys.__getitem__, slots.tolist()), keys), bool, len(keys))
        return np.where(same, self.values[slots], -1)


class BytePairCodec:
    """Encodes and decodes with the ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, remembered: int = REMEMBERED):
        self.ranks, self.whole = ranks, PerfectHash(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        # The packed ids of pre-tokens.
        self.pattern, self.remembered, self.memory = regex.compile(pattern), remembered, {}
        self.bytes = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int64)
        # Parts that are not in the vocabulary have no number to merge them by.
        self.short = SHORT if self.bytes.min() >= 0 else 0
        halves = [(ranks[first] << 32 | ranks[second], rank) for token, rank in ranks.items() for cut in range(1, len(token))
                  if (first := token[:cut]) in ranks and (second := token[cut:]) in ranks]
        # Ends with a pair that no tokens make.
        pairs, merged = np.array([*halves, (2 ** 63 - 1, NO_PAIR)], np.int64).T
        order = np.argsort(pairs)
        self.pairs, self.merged = pairs[order], merged[order]

    def merge(self, piece: bytes) -> list[int]:
        """The ids of ``piece`` after all merges, lowest rank first and leftmost among equals."""
        ranks, n = self.ranks, len(piece)
        ends = list(range(1, n + 1))  # where the part that starts here ends; 0: merged into another
        before = list(range(-1, n))
        heap = [(ranks[pair], i, i + 2) for i in range(n - 1) if (pair := piece[i:i + 2]) in ranks]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            # A pair is stale once either of its parts has been merged.
            if not middle or middle >= n or middle == end or ends[middle] != end:
                continue
            ends[start], ends[middle] = end, 0
            if end < n:
                before[end] = start
                if (rank := ranks.get(piece[start:ends[end]])) is not None:
                    heappush(heap, (rank, start, ends[end]))
            if start and (rank := ranks.get(piece[before[start]:end])) is not None:
                heappush(heap, (rank, before[start], end))
        ids, start = [], 0
        while start < n:
            ids.append(ranks[piece[start:ends[start]]])
            start = ends[start]
        return ids

    def merged_ranks(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids as one token, NO_PAIR if it is none; below 0 there is no id."""
        pairs = first << 32 | second
        at = np.searchsorted(self.pairs, pairs)
        return np.where((self.pairs[at] == pairs) & (second >= 0), self.merged[at], NO_PAIR)

    def merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of pieces of the same length, merged as ``merge`` does."""
        n = len(pieces[0])
        parts = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)].reshape(-1, n)
        after = np.full((len(parts), 1), -1)
        ranks = self.merged_ranks(parts, np.hstack([parts[:, 1:], after]))
        done, rows, columns = np.empty_like(parts), np.arange(len(parts)), np.arange(n)
        while len(rows):
            at = ranks.argmin(1)
            low = ranks[np.arange(len(rows)), at]
            more = low < NO_PAIR
            done[rows[~more]] = parts[~more]
            rows, at, low = rows[more], at[more], low[more]
            # The merged token takes the place of the first part; what follows the second moves up.
            source = np.minimum(columns + (columns > at[:, None]), n - 1)
            parts, ranks = (np.take_along_axis(x[more], source, 1) for x in (parts, ranks))
            parts[:, -1], ranks[:, -1] = -1, NO_PAIR
            each = np.arange(len(rows))
            parts[each, at] = low
            ranks[each, at] = self.merged_ranks(low, parts[each, np.minimum(at + 1, n - 1)])
            each, at, low = each[at > 0], at[at > 0], low[at > 0]
            ranks[each, at - 1] = self.merged_ranks(parts[each, at - 1], low)
        ids, ends = done[done >= 0].astype(np.int32).tobytes(), 4 * np.cumsum((done >= 0).sum(1))
        return [ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def learn(self, words: list[str]) -> None:
        """Remembers the ids of new pre-tokens."""
        pieces = [word.encode() for word in words]
        whole = self.whole.find(pieces)
        sizes = np.where(whole >= 0, 0, np.fromiter(map(len, pieces), np.int64, len(pieces)))
        order = np.argsort(sizes, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
            if not len(at):
                continue
            same = [pieces[i] for i in at.tolist()]
            if not sizes[at[0]]:
                ids = [rank.tobytes() for rank in whole[at].astype(np.int32)]
            elif sizes[at[0]] <= self.short:
                ids = self.merge_short(same)
            else:
                ids = [array("i", self.merge(piece)).tobytes() for piece in same]
            self.memory.update(zip([words[i] for i in at.tolist()], ids))

    def encode_all(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text, packed as 32-bit integers."""
        found = [self.pattern.findall(text) for text in texts]
        if len(self.memory) > self.remembered:
            self.memory.clear()
        new = list(set(chain.from_iterable(found)).difference(self.memory))
        self.learn(new)
        ids = [b"".join(map(self.memory.__getitem__, words)) for words in found]
        for word in new:
            if len(word) >= 64:
                del self.memory[word]
        return ids

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_all([text])[0], np.int32).tolist()

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"memory": {}}


def encode_texts(df: DataFrame, codec: BytePairCodec, text_col: str = "text", ids_col: str = "token_ids",
                 keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``df`` (default: all) and ``ids_col``, the ids of the text.

    Whole texts are encoded, special tokens as ordinary text. A null or empty text has
    no ids. A column of ``df`` that is called ``ids_col`` is replaced.
    """
    spread = df.sparkSession.sparkContext.broadcast(codec)
    rest = [c for c in (df.columns if keep is None else keep) if c != ids_col]
    # A text that is kept is sent once.
    sent = text_col in rest and dict(df.dtypes)[text_col] == "string"
    at = rest.index(text_col) if sent else len(rest)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, at, ENCODED_BYTES):
            ids = spread.value.encode_all(text.as_py() or "" for text in batch.column(at))
            ends = np.cumsum([0, *map(len, ids)]) // 4
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(rest)], lists], names=[*rest, ids_col])

    rows = df.select(*[F.col(f"`{c}`") for c in rest], *([] if sent else [F.col(f"`{text_col}`").cast("string").alias("_text")]))
    schema = StructType([*rows.schema.fields[:len(rest)], StructField(ids_col, ArrayType(IntegerType()))])
    return rows.mapInArrow(encode, schema)


def decode_ids(df: DataFrame, codec: BytePairCodec, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``df`` with ``bytes_col``, the bytes that the ids stand for; empty for null or no ids.

    Ids that the vocabulary lacks are an error. A single id may stand for a part of a
    character, so the result is binary; for the ids of a text it is its UTF-8.
    """
    spread = df.sparkSession.sparkContext.broadcast(codec)
    rest = [c for c in df.columns if c != bytes_col]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = spread.value.tokens
        tokens = pa.array([known.get(rank) for rank in range(max(known, default=-1) + 1)], pa.binary())
        for batch in small_batches(batches, len(rest), ENCODED_BYTES):
            ids = batch.column(len(rest))
            # The bytes of all ids in one piece, cut where a text ends.
            found = tokens.take(ids.flatten())
            if found.null_count:
                raise KeyError("an id is not in the vocabulary")
            ends = np.append(0, np.cumsum(pc.binary_length(found).to_numpy(), dtype=np.int32))[np.append(0, np.cumsum(lengths(ids)))]
            texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int32)), found.buffers()[2] or pa.py_buffer(b"")])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*rest, bytes_col])

    rows = df.select(*[F.col(f"`{c}`") for c in rest], F.col(f"`{ids_col}`").alias("_ids"))
    return rows.mapInArrow(decode, StructType([*rows.schema.fields[:-1], StructField(bytes_col, BinaryType())]))


def open_codec(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> BytePairCodec:
    """The codec of a rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return BytePairCodec(read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], name)))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    codec = open_codec()
    encoded = encode_texts(read_documents(spark, data_dir), codec, keep=["doc_id"])
    decoded = decode_ids(encoded, codec)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
