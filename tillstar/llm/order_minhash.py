"""Fingerprints of texts that tell how much of them is alike, and in the same order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.session import materialize

_PLACE_BITS = 24  # a packed value holds 40 bits of a hash above the place in the text
_PLACE = (1 << _PLACE_BITS) - 1
_HASH = (1 << (64 - _PLACE_BITS)) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _packed(hash_: Column, place: Column) -> Column:
    return hash_.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place.bitwiseAND(F.lit(_PLACE)).cast("long"))


def _numbered(kmers: Column) -> Column:
    """Hashes of (k-mer, how many equal ones precede it), from packed k-mers in ascending order.

    Equal k-mers are neighbours there, in the order of the text, so each run of them is
    numbered from 0.
    """
    size = F.size(kmers)
    starts = F.filter(F.sequence(F.lit(0), size - 1), lambda i: (i == 0) | (
        F.shiftright(F.get(kmers, i - 1), _PLACE_BITS) != F.shiftright(F.get(kmers, i), _PLACE_BITS)))
    numbers = _let(starts, lambda at: F.flatten(F.zip_with(
        at, F.slice(F.concat(at, F.array(size)), 2, F.size(at)), lambda a, b: F.sequence(F.lit(0), b - a - 1))))
    return F.zip_with(kmers, numbers, lambda x, n: _packed(F.xxhash64(F.shiftright(x, _PLACE_BITS), n), x))


def order_minhash(text: Column, k: int = 2, bin_bits: int = 6, picks: int = 2) -> Column:
    """A text's Order MinHash signature: an array of at most ``2 ** bin_bits`` integers.

    The text is taken in pieces (words, the very long ones cut), and each run of ``k``
    pieces is numbered among its equals and hashed. One hash deals the numbered k-mers
    into bins; from each bin the ``picks`` smallest are taken, put back into the order of
    the text and hashed together. So an entry only survives an edit that leaves its
    k-mers and their order alone. An entry holds its bin above 18 bits of that hash.
    Equal texts have equal signatures; null and empty texts have an empty one.
    """
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S{1,16}"), F.lit(0))

    def kmers(words: Column) -> Column:
        single = out = F.transform(words, lambda w: F.xxhash64(w))
        for j in range(1, k):
            out = F.zip_with(out, F.slice(single, j + 1, F.size(words)), lambda a, b: F.xxhash64(a, b))
        return F.sort_array(F.transform(out, _packed))

    def bin_of(x: Column) -> Column:
        return F.shiftrightunsigned(x, 64 - bin_bits)

    def smallest(ordered: Column) -> Column:
        return F.filter(ordered, lambda x, i: (i < picks) | (bin_of(F.get(ordered, i - picks)) != bin_of(x)))

    def entry(chosen: Column, i: Column) -> Column:
        own_bin = bin_of(F.get(chosen, i))
        members = F.filter(F.slice(chosen, i + 1, picks), lambda x: bin_of(x) == own_bin)
        in_text_order = F.sort_array(F.transform(members, lambda x: F.shiftleft(
            x.bitwiseAND(F.lit(_PLACE)), 64 - _PLACE_BITS).bitwiseOR(F.shiftrightunsigned(x, _PLACE_BITS))))
        together = F.xxhash64(F.transform(in_text_order, lambda x: x.bitwiseAND(F.lit(_HASH))))
        return (F.shiftleft(own_bin, 18) + together.bitwiseAND(F.lit((1 << 18) - 1))).cast("int")

    def signature(chosen: Column) -> Column:
        heads = F.filter(F.sequence(F.lit(0), F.size(chosen) - 1), lambda i: (i == 0) | (
            bin_of(F.get(chosen, i - 1)) != bin_of(F.get(chosen, i))))
        return F.transform(heads, lambda i: entry(chosen, i))

    empty = F.array().cast("array<int>")
    return _let(pieces, lambda words: F.when(F.size(words) == 0, empty).otherwise(
        _let(kmers(words), lambda ordered: _let(F.sort_array(_numbered(ordered)), lambda numbered: _let(
            smallest(numbered), signature)))))


def likeness(a: Column, b: Column) -> Column:
    """The share of bins, of those filled in either signature, whose entries agree; 1 for two empty ones."""
    bins = F.array_distinct(F.transform(F.concat(a, b), lambda x: F.shiftright(x, 18)))
    return F.when(F.size(bins) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(bins))


def as_text(signature: Column) -> Column:
    """A signature as one string of hexadecimal digits, six for each entry."""
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.hex(x), 6, "0")), "")


def compare_edits(texts: DataFrame) -> DataFrame:
    """Fingerprint texts and their edited versions, and compare each text with both its neighbours.

    ``texts`` has ``doc_id``, ``text``, ``edited`` (the edited text) and ``next_id`` (the
    document to compare with); other columns don't matter. Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``. Null texts count as empty; a missing next document
    is alike to nothing. Rows without a ``doc_id`` are left out.
    """
    prints = materialize(texts.where("doc_id IS NOT NULL").select(
        "doc_id", "next_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")).cast("binary"), 256).alias("edited_sha256"),
        order_minhash(F.col("text")).alias("own"), order_minhash(F.col("edited")).alias("changed")))
    following = prints.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("next_id"), F.col("own").alias("other"))
    return prints.join(following, "next_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        F.coalesce(likeness(F.col("own"), F.col("other")), F.lit(0.0)).alias("near_next"))
