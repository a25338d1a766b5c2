"""Byte-level BPE: texts to token ids by a file of ranked tokens, and back."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.tables import identified, table

RANKS = "byte_bpe_multi_50k.tiktoken"
#: Where texts are cut before their bytes are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 600_000  # whose ids a task remembers
CHARACTERS_AT_ONCE = 1 << 20


class RankQueue:
    """Places of possible merges by rank.

    Each rank has a bucket of places. A bitmap has a bit for each bucket that isn't empty,
    and a second one a bit for each word of the first that isn't zero, so the lowest rank is
    found by two searches for a lowest set bit, whatever the number of ranks and places.
    """

    def __init__(self, ranks: int):
        self._shift = (max(ranks, 1).bit_length() + 1) // 2
        self._words = [0] * ((ranks >> self._shift) + 1)
        self._summary = 0
        self.buckets: dict[int, list[int]] = {}

    def __bool__(self) -> bool:
        return self._summary != 0

    def open(self, rank: int, places: list[int]) -> None:
        """Give a rank that has no bucket one with these places. More can be appended to ``buckets``."""
        self.buckets[rank] = places
        word = rank >> self._shift
        self._words[word] |= 1 << (rank - (word << self._shift))
        self._summary |= 1 << word

    def pop(self) -> tuple[int, list[int]]:
        """The lowest rank and all its places, from left to right."""
        word = (self._summary & -self._summary).bit_length() - 1
        bits = self._words[word]
        lowest = bits & -bits
        self._words[word] = bits ^ lowest
        if bits == lowest:
            self._summary ^= 1 << word
        rank = (word << self._shift) + lowest.bit_length() - 1
        return rank, sorted(self.buckets.pop(rank))


class ByteBpe:
    """Encoder and decoder for a vocabulary that gives every token's bytes a rank, its id.

    Ids are kept as little-endian unsigned 32-bit integers in bytes.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._bytes = np.array([ranks.get(bytes([b]), -1) for b in range(256)])
        self._pairs = np.full(1 << 16, -1)
        for token, rank in ranks.items():
            if len(token) == 2:
                self._pairs[int.from_bytes(token)] = rank
        self._split = regex.compile(PATTERN)
        self._between_words = regex.compile(r"(?<=\S) (?=\S)")  # the split pattern always cuts before such a space
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text. What the split pattern matches is encoded piece by piece."""
        ids: list[list[bytes]] = [[] for _ in texts]
        for group in self._groups(texts):
            split = [self._split.findall(part) for _, part in group]
            if len(self._known) > CACHED_PIECES:
                self._known.clear()
            self._learn(set(chain.from_iterable(split)).difference(self._known))
            for (text, _), pieces in zip(group, split, strict=True):
                ids[text].append(b"".join(map(self._known.__getitem__, pieces)))
        return list(map(b"".join, ids))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _groups(self, texts: list[str]) -> Iterator[list[tuple[int, str]]]:
        """Numbers and parts of the texts, some at a time. Long texts are parted between words."""
        group, size = [], 0
        for number, text in enumerate(texts):
            at = 0
            while at < len(text):
                cut = self._between_words.search(text, at + CHARACTERS_AT_ONCE)
                end = cut.start() if cut else len(text)
                group.append((number, text[at:end]))
                size, at = size + end - at, end
                if size >= CHARACTERS_AT_ONCE:
                    yield group
                    group, size = [], 0
        yield group

    def _learn(self, pieces: Iterable[str]) -> None:
        parted = []
        for piece in pieces:
            data = piece.encode()
            rank = self._ranks.get(data)
            if rank is None:
                parted.append((piece, data))
            else:
                self._known[piece] = rank.to_bytes(4, "little")
        if parted:
            names, data = zip(*parted, strict=True)
            self._known.update(zip(names, self.merge(data), strict=True))

    def merge(self, pieces: tuple[bytes, ...]) -> list[bytes]:
        """The ids of each piece: neighbours of the lowest rank are joined, from the left, until none can be.

        All pieces share one queue. The parts of a piece form a linked list over the places
        where they begin. An entry of the queue is stale, and skipped, when the part that
        begins at its place has since got another neighbour.
        """
        data, ranks, queue = b"".join(pieces), self._ranks, RankQueue(max(self._tokens) + 1)
        n = len(data)
        starts = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
        first = bytearray(n + 1)  # marks where pieces begin
        np.frombuffer(first, np.uint8)[starts] = 1
        codes = np.frombuffer(data, np.uint8).astype(np.int64)
        pairs = np.append(self._pairs[codes[:-1] * 256 + codes[1:]], -1)
        pairs[starts[1:] - 1] = -1
        places = np.flatnonzero(pairs >= 0)
        places = places[np.argsort(pairs[places], kind="stable")]
        changes = np.flatnonzero(np.diff(pairs[places])) + 1
        for bucket in np.split(places, changes) if len(places) else []:
            queue.open(int(pairs[bucket[0]]), bucket.tolist())

        ids, joined = self._bytes[codes].tolist(), pairs.tolist()  # of each part, and of it with its neighbour
        after, before, buckets = list(range(1, n + 1)), list(range(-1, n)), queue.buckets
        while queue:
            rank, places = queue.pop()
            for done, i in enumerate(places, 1):
                if joined[i] != rank:
                    continue
                gone = after[i]
                end = after[i] = after[gone]
                before[end] = i
                ids[i], ids[gone] = rank, -1
                joined[i] = joined[gone] = -1
                lowest = rank
                if not first[end]:
                    new = ranks.get(data[i:after[end]])
                    if new is not None:
                        joined[i] = new
                        lowest = min(lowest, new)
                        if new in buckets:
                            buckets[new].append(i)
                        else:
                            queue.open(new, [i])
                if not first[i]:
                    left = before[i]
                    new = joined[left] = ranks.get(data[left:end], -1)
                    if new >= 0:
                        lowest = min(lowest, new)
                        if new in buckets:
                            buckets[new].append(left)
                        else:
                            queue.open(new, [left])
                if lowest < rank and done < len(places):  # that one comes first
                    queue.open(rank, places[done:])
                    break
        left = np.array(ids)
        kept = np.concatenate([[0], np.cumsum(left >= 0)])[starts] * 4
        packed = left[left >= 0].astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip(kept[:-1].tolist(), kept[1:].tolist(), strict=True)]


def read_ranks(data: bytes) -> dict[bytes, int]:
    """The tokens of a rank file: a line for each, its bytes in base 64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


def encode_bytes(docs: DataFrame, ranks_file: str) -> DataFrame:
    """The token ids of every text, and the bytes that they decode to.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers one
    after the other, as training jobs map them from files) and ``decoded``. Texts are
    encoded whole and without special tokens. Null and empty texts have no ids; repeated
    rows give equal rows; rows without a ``doc_id`` are left out; no rows give no rows.
    ``ranks_file`` is read once, where the job is started.
    """
    with open(ranks_file, "rb") as file:
        data = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(read_ranks(data.value))
        for batch in batches:
            for part in range(0, len(batch), 128):
                rows = batch.slice(part, 128)
                ids = bpe.encode([t or "" for t in rows.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array(list(map(bpe.decode, ids)), pa.binary())], ["doc_id", "n_tokens", "ids", "decoded"])

    return (identified(docs, "text").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(encode, "doc_id long, n_tokens long, ids binary, decoded binary"))


def document_byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of the stored documents, with digests of their ids and decoded texts."""
    tokens = encode_bytes(table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    return tokens.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
