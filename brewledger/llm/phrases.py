"""Word collocations by SON partitioning.

The texts are dealt into a few shards. A phrase that occurs ``least`` times in all occurs at least
``least / shards`` times in some shard, so each shard is mined completely at that lower support, and
the phrases frequent in any shard are the only candidates. A second pass over all texts counts
the candidates exactly. Mining passes 64-bit hashes instead of phrases between tasks; phrases of equal
hash can only add candidates, as the second pass counts the words themselves.

The candidates travel as a filter of hashed bits whose size grows with their number up to ``FILTER_BITS``. A full
filter lets more phrases through to the exact count, which costs time and never changes a result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: The filter has 16 bits for each candidate, and at most 2 to the power of this (64 MB).
FILTER_BITS = 29
_PAGE = 16
#: Bytes of text whose words are in memory together.
BYTES = 1 << 21
#: Words that a task remembers.
REMEMBERED = 500_000
#: Ends of pieces become line feeds, tabs become spaces, A-Z become lower case.
_PLAIN = bytes.maketrans(b".,;:!?\x0b\x0c\x0d\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n" * 9 + b" abcdefghijklmnopqrstuvwxyz")
_WORDS = re.compile(rb"[^ \n]+|\n").findall


class _Hashes(dict):
    """Word to a hash of 64 bits."""

    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh64_intdigest(word)
        if len(self) < REMEMBERED:
            self[word] = found
        return found


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """Words of ``(lang, text)`` rows by language, ends of pieces as line feeds, few at a time.

    A long text is parted at the ends of its pieces, which no phrase crosses.
    """
    texts: dict[str, list[bytes]] = {}
    for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
        texts.setdefault(lang, []).append(text.encode().translate(_PLAIN))
    for lang, plain in texts.items():
        joined, at = b"\n".join(plain) + b"\n", 0
        while at < len(joined):
            end = joined.rfind(b"\n", at, at + BYTES) + 1 or joined.index(b"\n", at) + 1
            yield lang, _WORDS(joined[at:end])
            at = end


def _numbered(words: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Each word's place in the list of distinct words, and that list. It starts with the line feed."""
    number = {w: i for i, w in enumerate(dict.fromkeys(chain([b"\n"], words)))}
    return np.fromiter(map(number.__getitem__, words), np.int64, len(words)), list(number)


def _phrases(lang: str, words: np.ndarray, distinct: list[bytes], longest: int,
             hashes: _Hashes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length from 2 words on: where phrases start, and their hashes."""
    each = np.fromiter(map(hashes.__getitem__, distinct), np.uint64, len(distinct))[words]
    inside = words > 0
    mixed = each ^ np.uint64(xxhash.xxh64_intdigest(lang))
    whole = inside.copy()
    for length in range(2, longest + 1):
        more = len(words) - length + 1
        if more <= 0:
            return
        mixed = mixed[:more] * np.uint64(0x9E3779B97F4A7C15) + each[length - 1:]
        mixed ^= mixed >> np.uint64(29)
        whole = whole[:more] & inside[length - 1:]
        yield length, np.flatnonzero(whole), mixed[whole]


def _mine(texts: DataFrame, longest: int, support: int) -> DataFrame:
    """Hashes of all phrases that occur ``support`` times or more in ``texts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch in batches:
            for lang, words in _blocks(batch):
                for _, _, found in _phrases(lang, *_numbered(words), longest, hashes):
                    phrase, n = np.unique(found, return_counts=True)
                    yield pa.record_batch({"phrase": phrase.view(np.int64), "n": n})
    counts = texts.mapInArrow(run, "phrase bigint, n bigint")
    return counts.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= support).select("phrase")


def _filter(candidates: DataFrame) -> tuple[int, np.ndarray]:
    """The number of bits as a power of two, and the filter: the first bits of each hash name the bit that it sets."""
    power = min(FILTER_BITS, max(_PAGE, (16 * candidates.count()).bit_length()))

    def page(key: tuple, rows: pa.Table) -> pa.Table:
        bits = np.zeros(1 << _PAGE, bool)
        bits[rows.column("bit").to_numpy()] = True
        return pa.table({"page": pa.array([key[0].as_py()], pa.int64()), "bits": [np.packbits(bits).tobytes()]})
    bit = F.shiftrightunsigned("phrase", 64 - power)
    # At most 65,536 rows for a page, and at most 64 MB of pages.
    pages = (candidates.select(F.shiftright(bit, _PAGE).alias("page"), bit.bitwiseAND((1 << _PAGE) - 1).alias("bit")).distinct()
             .groupBy("page").applyInArrow(page, "page bigint, bits binary"))
    bits = np.zeros((1 << power - _PAGE, 1 << _PAGE - 3), np.uint8)
    for row in pages.toLocalIterator():
        bits[row.page] = np.frombuffer(row.bits, np.uint8)
    return power, bits.ravel()


def _count(texts: DataFrame, longest: int, candidates: DataFrame) -> DataFrame:
    """``(lang, phrase, words, f)``: exact counts of all words, and of at least all candidates."""
    power, bits = _filter(candidates)
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, known = _Hashes(), shared.value
        for batch in batches:
            for lang, words in _blocks(batch):
                ids, distinct = _numbered(words)
                texts_of = pa.array(distinct, pa.string())
                for length, starts, keys in chain([(1, np.flatnonzero(ids), None)], _phrases(lang, ids, distinct, longest, hashes)):
                    if keys is not None:
                        bit = keys >> np.uint64(64 - power)
                        starts = starts[(known[bit >> np.uint64(3)] >> (7 - (bit & np.uint64(7))).astype(np.uint8)) & 1 > 0]
                    # Words are compared by their numbers in this block, one column for each place of the phrase.
                    places = [str(place) for place in range(length)]
                    found = (pa.table([ids[starts + place] for place in range(length)], places)
                             .group_by(places, use_threads=False).aggregate([([], "count_all")]).combine_chunks())
                    phrases = pc.binary_join_element_wise(*[texts_of.take(found[p]) for p in places], " ")
                    yield from pa.table({"lang": pa.repeat(lang, len(found)), "phrase": phrases,
                                         "words": pa.repeat(pa.scalar(length, pa.int32()), len(found)),
                                         "f": found["count_all"]}).to_batches()
    counts = texts.mapInArrow(run, "lang string, phrase string, words int, f bigint")
    return counts.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f"))


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10, shards: int = 4) -> DataFrame:
    """``(lang, phrase, words, f)``: every word, and every phrase of 2 to ``longest`` words that occurs ``least`` times
    or more in its language, with its exact count in ``docs(doc_id, lang, text)``."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(shards))
    support = -(-least // shards)
    mined = [stored(_mine(texts.where(shard == i), longest, support)) for i in range(shards)]
    candidates = mined[0]
    for more in mined[1:]:
        candidates = candidates.union(more)
    return stored(_count(texts, longest, candidates.distinct()).where((F.col("words") == 1) | (F.col("f") >= least)))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, shards: int = 4, contained: int = 50,
                 top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases whose words occur together most often for how often they occur at all.

    A-Z count as a-z; phrases do not cross ``. , ; : ! ?`` or line ends. Cutting a phrase of count a in two
    parts of counts l and r scores a million times a²/(l r), rounded down; the lowest-scoring cut counts, the first
    among equals. Phrases drop out if a longer one that holds them has ``contained`` percent of their count.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.
    NULL texts hold nothing, NULL languages are ``und``, repeated rows count each.
    """
    counts = phrase_counts(docs, longest, least, shards)
    wide = "decimal(38,0)"
    part = F.expr("""transform(sequence(1, words - 1), k -> struct(k,
                     array_join(slice(split(phrase, ' '), 1, k), ' ') AS first,
                     array_join(slice(split(phrase, ' '), k + 1, words - k), ' ') AS rest))""")
    phrases = counts.where("words > 1")
    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"), F.inline(part))
    sides = cuts.select("lang", "phrase", "a", "k", F.explode(F.array(
        F.struct(F.lit(True).alias("is_first"), F.col("first").alias("part")),
        F.struct(F.lit(False).alias("is_first"), F.col("rest").alias("part")))).alias("side")).select("*", "side.*").drop("side")
    found = sides.join(counts.select("lang", F.col("phrase").alias("part"), "f"), ["lang", "part"])
    by_cut = found.groupBy("lang", "phrase", "a", "k").agg(F.max(F.when(F.col("is_first"), F.col("f"))).alias("l"),
                                                           F.max(F.when(~F.col("is_first"), F.col("f"))).alias("r"))
    score = F.expr(f"(CAST(1000000 AS {wide}) * CAST(a AS {wide}) * CAST(a AS {wide})) div (CAST(l AS {wide}) * CAST(r AS {wide}))")
    scored = (by_cut.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    inner = F.expr("""flatten(transform(sequence(2, words - 1), size ->
                      transform(sequence(1, words - size + 1), at -> array_join(slice(split(phrase, ' '), at, size), ' '))))""")
    longer = (phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    kept = (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * contained)))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # The first of every part of a language are enough to find the first of all.
    parts = F.pmod(F.xxhash64("phrase"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    some = (kept.withColumn("place", F.row_number().over(Window.partitionBy("lang", parts).orderBy(*best)))
            .where(F.col("place") <= top).drop("place"))
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    n = counts.where("words = 1").groupBy("lang").agg(F.sum("f").alias("n"))
    return ranked.join(n, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n",
                                         F.col("score").cast("bigint").alias("score"))
