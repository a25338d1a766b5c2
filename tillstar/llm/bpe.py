"""Encoding of texts with a byte-pair vocabulary, and decoding back to its pieces."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tillstar.llm.tables import identified, table

CACHED_PIECES = 300_000  # white-space separated pieces whose ids a task remembers
VOCABULARY = "word_bpe_49k.json"


class BoundarySplitBpe:
    """Encoder and decoder for a tokenizer file with a word-end byte-pair vocabulary.

    A pair of neighbouring bytes that no vocabulary token contains can never be merged
    across, so a word is certain to be cut there. Words are divided at all such places,
    each new fragment is encoded once and on its own, and the ids follow each other. Ids
    are kept as little-endian 32-bit integers in bytes.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, self._end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self._last = Tokenizer(BPE(vocab, merges, end_of_word_suffix=self._end))  # ends a word
        self._inner = Tokenizer(BPE(vocab, merges))
        self._inside = {token[i:i + 2] for token in (t.removesuffix(self._end) for t in vocab)
                        for i in range(len(token) - 1)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._tokens = {i: t for t, i in (vocab | special).items()}
        self._special = {f" {t}": _packed([i]) for t, i in special.items()}  # no piece of a text has a space
        self._special_text = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self._word = regex.compile(next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                                        if p["type"] == "Split"))
        self._normalizer = Tokenizer.from_str(definition).normalizer
        self._symbol = _byte_symbols()
        self._pieces, self._words = dict(self._special), {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. The vocabulary's special strings count as their own tokens."""
        split = [self._split(text) for text in texts]
        new = {piece for pieces in split for piece in pieces if piece not in self._pieces}
        if new and len(self._pieces) > CACHED_PIECES:
            self._pieces, self._words = dict(self._special), {}
            new = {piece for pieces in split for piece in pieces} - self._pieces.keys()
        self._learn(new)
        return [b"".join(map(self._pieces.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, separated by spaces, as the file defines no other decoder."""
        return " ".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _split(self, text: str) -> list[str]:
        """The normalised text in white-space separated pieces, special strings marked by a space."""
        pieces: list[str] = []
        at = 0
        for special in self._special_text.finditer(text) if "<" in text else ():
            pieces += self._normalized(text[at:special.start()])
            pieces.append(f" {special[0]}")
            at = special.end()
        return pieces + self._normalized(text[at:]) if at else self._normalized(text)

    def _normalized(self, text: str) -> list[str]:
        if text.isascii() and not any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return text.lower().split()  # all that it does to ASCII; split() also cuts at these four
        return self._normalizer.normalize_str(text).split(" ")

    def _learn(self, pieces: set[str]) -> None:
        words = {p: [p] if p.isalpha() else self._word.findall(p) for p in pieces}
        cut = {w: self._cut(w) for w in set(chain.from_iterable(words.values())) if w not in self._words}
        inner = self._encode_fragments(self._inner, {f for fragments in cut.values() for f in fragments[:-1]})
        last = self._encode_fragments(self._last, {fragments[-1] for fragments in cut.values()})
        for word, fragments in cut.items():
            self._words[word] = b"".join(inner[f] for f in fragments[:-1]) + last[fragments[-1]]
        for piece, parts in words.items():
            self._pieces[piece] = b"".join(map(self._words.__getitem__, parts))

    def _cut(self, word: str) -> list[str]:
        """The word's byte symbols, cut between all neighbours that no token contains."""
        symbols = "".join(map(self._symbol.__getitem__, word.encode()))
        if self._inside.issuperset(map(add, symbols, symbols[1:])):
            return [symbols]
        cuts = [i for i in range(1, len(symbols)) if symbols[i - 1:i + 1] not in self._inside]
        return [symbols[a:b] for a, b in zip([0, *cuts], [*cuts, len(symbols)], strict=True)]

    @staticmethod
    def _encode_fragments(model: Tokenizer, fragments: set[str]) -> dict[str, bytes]:
        if not fragments:
            return {}
        order = list(fragments)
        encoding = model.encode(order, is_pretokenized=True, add_special_tokens=False)
        ids = _packed(encoding.ids)
        ends = (4 * np.searchsorted(encoding.word_ids, range(len(order) + 1))).tolist()
        return {f: ids[a:b] for f, a, b in zip(order, ends[:-1], ends[1:], strict=True)}


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes, in order, for the
    characters from U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The token ids of every text, and the text that they decode to.

    Returns ``doc_id``, ``ids`` (array of int) and ``decoded``. Null and empty texts have
    no ids. Each row is encoded whole and by itself; repeated rows give equal rows; rows
    without a ``doc_id`` are left out. ``tokenizer_file`` is read once, where the job is
    started.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = BoundarySplitBpe(definition.value)
        for batch in batches:
            for part in range(0, len(batch), 128):
                rows = batch.slice(part, 128)
                ids = bpe.encode([t or "" for t in rows.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([np.frombuffer(i, "<i4") for i in ids], pa.list_(pa.int32())),
                     pa.array(list(map(bpe.decode, ids)), pa.string())], ["doc_id", "ids", "decoded"])

    return (identified(docs, "text").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(encode, "doc_id long, ids array<int>, decoded string"))


def token_digests(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of each document.

    ``tokenizer_file`` defaults to the 49k-word vocabulary in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            values = lists.values.to_numpy(zero_copy_only=False).astype("<u4")
            offsets = lists.offsets.to_pylist()
            spans = list(zip(offsets[:-1], offsets[1:], strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([b - a for a, b in spans], pa.int64()),
                 pa.array([hashlib.sha256(values[a:b].tobytes()).hexdigest() for a, b in spans]),
                 pa.array([hashlib.sha256(t.encode()).hexdigest() for t in batch.column(2).to_pylist()])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return encode_texts(docs, file).mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of the stored documents."""
    return token_digests(table(spark, root, "documents"))
