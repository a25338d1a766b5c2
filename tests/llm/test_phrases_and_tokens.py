"""Collocations, resampling and byte-level tokens against plain versions, on odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
import tiktoken

from tests.conftest import assert_same_rows
from tillstar.llm import byte_bpe, collocations, importance

# Made up for the tests.
NAMES = ["port", "of", "New", "york", "the", "old", "harbour", "é", "日本", "a"]
ODD = [(None, "en", "has no id"), (1, None, None), (2, "en", ""), (3, "en", " \t\n.,"), (4, "en", "x " * 30_000)]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["en", "en", "d+ é\t", None]),
             "".join(rng.choice(NAMES) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(rng.randint(1, 60))))
            for i in range(10, 150)]
    rows += [*ODD, rows[3], rows[3]]
    # Columns whose names the jobs use themselves.
    return spark.createDataFrame(rows, "doc_id long, lang string, text string").selectExpr(
        "*", "1 AS n", "2 AS words", "3 AS rank", "4 AS phrase", "5 AS ids", "6 AS score", "7 AS w1").repartition(3).cache()


def _plain_collocations(rows, max_words, min_count, top):
    counts, totals = Counter(), Counter()
    for r in rows:
        lang = "und" if r["lang"] is None else r["lang"]
        text = re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, max_words + 1):
                counts.update((lang, tuple(words[i:i + n])) for i in range(len(words) - n + 1))
    found = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= min_count}
    out = []
    for lang in totals:
        kept = []
        for (own, p), a in found.items():
            around = [b for (o, q), b in found.items() if o == own and len(q) > len(p)
                      and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if own != lang or any(100 * b >= 50 * a for b in around):
                continue
            score, _, left, right = min((1_000_000 * a * a // (counts[lang, p[:k]] * counts[lang, p[k:]]), k,
                                         counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        out += [{"lang": lang, "rank": i + 1, "phrase": p.decode(), "a": -a, "l": x, "r": y, "n": totals[lang], "score": -s}
                for i, (s, a, p, x, y) in enumerate(sorted(kept)[:top])]
    return out


@pytest.mark.parametrize(("max_words", "top"), [(2, 2000), (3, 2000), (4, 7)])
def test_collocations_equal_plain_counts(docs, max_words, top):
    expected = _plain_collocations(docs.collect(), max_words, 10, top)
    assert len(expected) > 10
    assert_same_rows(collocations.collocations(docs, max_words=max_words, top=top, salts=3), expected)


def test_collocations_of_nothing(docs):
    assert collocations.collocations(docs.where("doc_id < 4")).count() == 0
    assert collocations.collocations(docs.where("doc_id > 1000")).count() == 0


def _plain_sample(rows, target, pairs, percent):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        more = [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)] if pairs else []
        return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + more]

    source = Counter(b for r in rows for b in features(r["text"])[1])
    wanted = Counter(b for t in target for b in features(t)[1])
    more_s, more_t = source.total() + 10_000, wanted.total() + 10_000
    scored = []
    for r in rows:
        n, found = features(r["text"])
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * more_s / ((source[b] + 1) * more_t))) for b in found)
        h = int(hashlib.sha256(f"2024:{r['doc_id']}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append({"doc_id": r["doc_id"], "n_features": len(found), "weight": weight, "score": weight + noise,
                       "long": n >= 20, "rank": None})
    order = sorted((s for s in scored if s["long"]), key=lambda s: (-s["score"], s["doc_id"]))
    for i, s in enumerate(order[:percent * len(order) // 100]):
        s["rank"] = i + 1
    return scored


@pytest.mark.parametrize("pairs", [False, True])
@pytest.mark.parametrize("head", [0, 3, 50_000])
def test_sample_equals_plain_weights(spark, docs, pairs, head):
    target = ["New York, the port of new york", None, "", "日本 a"]
    rows = [r for r in docs.collect() if r["doc_id"] is not None]
    got = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, pairs=pairs, head=head)
    assert_same_rows(got, _plain_sample(rows, target, pairs, 30))


def test_sample_of_or_towards_nothing(docs):
    nothing = docs.where("doc_id > 1000")
    assert importance.resample(nothing, docs).count() == 0
    assert importance.resample(docs, nothing).where("rank IS NOT NULL").count() > 5


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS)


@pytest.fixture(scope="module")
def library(ranks_file):
    with open(ranks_file, "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    return ranks, tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_byte_tokens_equal_the_library(spark, docs, library, ranks_file):
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect() if r["doc_id"] is not None}
    got = byte_bpe.encode_bytes(docs, ranks_file).collect()
    assert {r["doc_id"] for r in got} == texts.keys() and len(got) == len(texts) + 2
    for r in got:
        ids = library[1].encode_ordinary(texts[r["doc_id"]])
        assert bytes(r["ids"]) == b"".join(i.to_bytes(4, "little") for i in ids) and r["n_tokens"] == len(ids)
        assert bytes(r["decoded"]).decode() == texts[r["doc_id"]]
    assert byte_bpe.encode_bytes(docs.where("doc_id > 1000"), ranks_file).count() == 0


def test_merges_equal_the_library_on_any_characters(library):
    """Random strings over all of Unicode, long runs and pieces without a cut."""
    ranks, encoding = library
    own, rng = byte_bpe.ByteBpe(ranks), random.Random(3)
    letters = [chr(c) for c in range(0x3000) if not chr(c).isspace()]
    texts = ["a" * 5000, "ab" * 3001, "=-" * 999 + " " * 333, "".join(rng.choices("aeinrst", k=20_000)), "It's\x1cwe'll\u0085x   y​z  "]
    texts += ["".join(rng.choices(letters, k=200)) for _ in range(50)]
    texts += [" x" + "".join(map(chr, range(c, c + 64))) + " y" for c in range(0, 0xD800, 64)]
    texts += ["word, and  " * 200_000, "", "x" * 1_200_000]  # longer than what is taken at once
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert ids == b"".join(i.to_bytes(4, "little") for i in encoding.encode_ordinary(text)), text[:50]
        assert own.decode(ids).decode() == text


def test_queue_gives_ranks_in_order():
    queue, rng = byte_bpe.RankQueue(50_000), random.Random(5)
    entries = [(rng.randrange(50_000), i) for i in range(3000)]
    entries += [(7, 5000), (7, 4000), (49_999, 1), (0, 1)]
    for rank, place in entries:
        if rank in queue.buckets:
            queue.buckets[rank].append(place)
        else:
            queue.open(rank, [place])
    got = []
    while queue:
        rank, places = queue.pop()
        got += [(rank, place) for place in places]
    assert got == sorted(entries)
