"""Language-model scores: a Katz backoff model of word pairs and words.

Counts cover every training token and are kept in tables that grow with the corpus. Low counts are
discounted by Good-Turing estimates. What a context loses goes to the words that have no pair
with it, in proportion to their own probability and with a weight that makes each context's
distribution sum to 1.

A token's log probability is its pair's, or else the context's backoff weight plus the word's own. As
every text follows an end and closes with one, its contexts are its tokens. So its score is a sum
of figures of single words, once it is known which pairs occur in training, and how often. Every task
holds the most frequent words and pairs, whose number is bounded. All pairs of a training text are known, so it needs
no more than their counts, and a filter tells those that occur nowhere else from rare ones that repeat. All other
rare words and pairs are joined from the tables; for other texts, pairs come with what each adds to backing off.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

#: So many words and pairs, at most, are frequent: every task holds their figures.
WORDS, PAIRS = 1 << 18, 1 << 22
#: Counts up to this are discounted.
LOW = 5
#: Bits of the filters that spare look-ups and shuffles of most pairs that have no match.
FILTER_BITS = 27
_PAGE = 15
#: Texts whose tokens are in memory together.
_TEXTS = 1000


def _tokens(text: str | None) -> list[bytes]:
    """A-Z lower-cased, words between ASCII white space, and an end, which is the empty word."""
    return [*(text or "").encode().lower().split(), b""]


def _hash(word: bytes) -> int:
    """A negative number of 61 bits, which leaves two for how a text uses the word."""
    return ~(xxhash.xxh64_intdigest(word) >> 3)


def discounts(of_counts: list[int]) -> np.ndarray:
    """The share of itself that a count of 0 to ``LOW`` keeps, given how many items have counts 1 to ``LOW + 1``.

    Katz's form of the Good-Turing estimate. Where too few items make it senseless (outside
    0 to 1), half an occurrence is taken off instead.
    """
    n = np.array([0, *of_counts], dtype=float)
    r = np.arange(1, LOW + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        common = (LOW + 1) * n[LOW + 1] / n[1]
        found = ((r + 1) * n[r + 1] / n[r] / r - common) / (1 - common)
    return np.concatenate(([0.0], np.where((found > 0) & (found < 1), found, (r - 0.5) / r)))


def _few(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), _TEXTS):
            yield batch.iloc[at:at + _TEXTS]


class _Ids(dict):
    """Word to its id: its place among the frequent words, or else its hash, which is negative."""

    def __init__(self, frequent: np.ndarray):
        self.places = {key: at for at, key in enumerate(frequent.tolist())}

    def __missing__(self, word: bytes) -> int:
        key = _hash(word)
        found = self.places.get(key, key)
        if len(self) < 1_000_000:
            self[word] = found
        return found

    def of(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """All texts' token ids in one array, and how many each text has."""
        lists = [_tokens(t) for t in texts]
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        return np.fromiter(map(self.__getitem__, chain.from_iterable(lists)), np.int64, sizes.sum()), sizes


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A hash of 63 bits for each pair of ids; never negative, unlike the hashes of words."""
    mixed = before.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + word.view(np.uint64)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(factor)
    return ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(1)).view(np.int64)


def _low_counts(table: DataFrame) -> list[int]:
    return list(table.agg(*[F.count_if(F.col("n") == r) for r in range(1, LOW + 2)]).first())


def _kept(n: Column, low: np.ndarray) -> Column:
    """What discounting leaves of a count."""
    return n * F.get(F.lit([*map(float, low), 1.0]), F.least(n, F.lit(LOW + 1)).cast("int"))


def _with(rows: DataFrame, by_id: DataFrame, column: str) -> DataFrame:
    """``rows`` joined to ``by_id`` on a column of word ids.

    Frequent words, of which there are at most ``WORDS``, are broadcast: only rows of rare words are shuffled.
    """
    return (rows.join(F.broadcast(by_id.where(F.col(column) >= 0)), column)
            .unionByName(rows.join(by_id.where(F.col(column) < 0), column)))


def _least(counts: DataFrame, most: int) -> int:
    """The smallest power of two that at most ``most`` rows of ``counts(n)`` reach."""
    sizes = counts.groupBy(F.length(F.bin("n")).alias("digits")).agg(F.count(F.lit(1)).alias("rows")).collect()  # at most 63
    least, rows = 1 << 62, 0
    for size in sorted(sizes, reverse=True):
        rows += size["rows"]
        if rows > most:
            break
        least = 1 << (size["digits"] - 1)
    return least


class Model(NamedTuple):
    """Counts and probabilities; all logarithms are decimal.

    ``words(word, n, chance, weight)`` goes by word ids and has each word's own probability and its backoff weight as a
    context; ``pairs(before, word, n)`` by two of them. ``low`` is what discounting leaves of pairs' low counts.
    ``frequent`` holds the hashes of frequent words, whose places are their ids. ``unseen`` is the probability of
    words outside the training texts.
    """

    tokens: int
    types: int
    unseen: float
    frequent: np.ndarray
    low: np.ndarray
    words: DataFrame
    pairs: DataFrame

    def more(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` with what each adds to backing off."""
        context = self.words.select(F.col("word").alias("before"), F.col("n").alias("contexts"), "weight")
        chance = F.log10(_kept(F.col("n"), self.low) / (F.col("contexts") + 1))
        return (_with(_with(pairs, self.words.select("word", "chance"), "word"), context, "before")
                .withColumn("more", chance - F.col("weight") - F.col("chance")).drop("chance", "contexts", "weight"))


def train(docs: DataFrame, frequent_words: int = WORDS) -> Model:
    """The model of all texts of ``docs(text)``; ``frequent_words`` bounds memory and changes no probability."""
    spark = docs.sparkSession

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter()
            for text in batch["text"]:
                seen.update(_tokens(text))
            yield pd.DataFrame({"word": [_hash(w) for w in seen], "n": list(seen.values())}, dtype="int64")

    texts = docs.select("text")
    counts = stored(texts.mapInPandas(count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")))
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    low = discounts(_low_counts(counts))
    lost = counts.where(F.col("n") <= LOW).groupBy("n").agg(F.count(F.lit(1)).alias("types")).collect()
    unseen = float((1 + sum(r["types"] * r["n"] * (1 - low[r["n"]]) for r in lost)) / (tokens + 1))
    is_frequent = F.col("n") >= _least(counts, frequent_words)
    most = counts.where(is_frequent).orderBy("word").toArrow()  # at most ``frequent_words`` rows
    frequent = most["word"].to_numpy()
    by_place = spark.createDataFrame(pa.table({"word": pa.array(range(len(most)), pa.int64()), "n": most["n"]}))
    words = by_place.unionByName(counts.where(~is_frequent)).withColumn("chance", F.log10(_kept(F.col("n"), low) / (tokens + 1)))

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = _Ids(frequent)
        for batch in _few(batches):
            word, _ = ids.of(batch["text"])
            before = np.roll(word, 1)  # a text's first word follows the end of the one before it
            _, at, n = np.unique(_pair_keys(before, word), return_index=True, return_counts=True)
            yield pd.DataFrame({"before": before[at], "word": word[at], "n": n})

    pairs = stored(texts.mapInPandas(count_pairs, "before bigint, word bigint, n bigint").groupBy("before", "word").agg(F.sum("n").alias("n")))
    pair_low = discounts(_low_counts(pairs))
    sums = (_with(pairs, words.select("word", "chance"), "word").groupBy("before")
            .agg(F.sum(_kept(F.col("n"), pair_low)).alias("kept"), F.sum(F.pow(F.lit(10.0), "chance")).alias("alone")))
    # Every training token is the context of the next one, or of the next text's first one.
    words = stored(words.join(sums.withColumnRenamed("before", "word"), "word").select(
        "word", "n", "chance", F.log10((1 - F.col("kept") / (F.col("n") + 1)) / (1 - F.col("alone"))).alias("weight")))
    return Model(tokens, types, unseen, frequent, pair_low, words, pairs)


def _keyed(pairs: DataFrame, wanted: Broadcast | None = None) -> DataFrame:
    """``pairs(before, word, n)`` with the hash of both ids as ``key``; only those that a filter may hold, if one is given."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = _pair_keys(batch["before"].to_numpy(), batch["word"].to_numpy())
            batch = batch.append_column("key", pa.array(key))
            yield batch if wanted is None else batch.filter(pa.array(_held(wanted.value, key)))
    return pairs.mapInArrow(run, "before bigint, word bigint, n bigint, key bigint")


def _counts_of(pairs: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The count of each pair by sorted ``keys``, or 0. In order, neighbours are looked up close to each other, which is much faster."""
    order = np.argsort(pairs)
    ordered = pairs[order]
    at = np.searchsorted(keys, ordered)
    found = np.empty(len(pairs), np.int64)
    found[order] = np.where(keys[at] == ordered, counts[at], 0)
    return found


def _held(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether a filter may hold each key: false is certain."""
    bit = keys & ((1 << FILTER_BITS) - 1)
    return ((bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1).astype(bool)


def _filter(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit set for each of ``keys(key)``: most other keys find theirs unset."""
    place = F.col("key").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    bits = keys.select(F.shiftright(place, _PAGE).cast("int").alias("page"), place.bitwiseAND(F.lit((1 << _PAGE) - 1)).alias("bit"))
    # Dealt by page first: whole pages from every task would be more to shuffle than the bits that are set.
    pages = bits.repartition("page").groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits"))
    out = np.zeros((1 << (FILTER_BITS - _PAGE), 1 << (_PAGE - 3)), np.uint8)
    for row in pages.collect():  # at most all pages, which is the size of the bitmap
        out[row["page"]] = np.frombuffer(row["bits"], np.uint8)
    return out.reshape(-1)


def score(docs: DataFrame, held_out: Column, frequent_words: int = WORDS, frequent_pairs: int = PAIRS) -> DataFrame:
    """Scores of all whole texts of ``docs(doc_id, text)`` by a model of the rows where ``held_out`` is false.

    Where it is NULL, as for a missing id, the row counts as false. Returns for each row ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-one estimates of single words) and ``score``, both the sum of
    the tokens' decimal log probabilities. NULL texts count as empty. Words outside the training texts
    share one probability. The bounds on frequent words and pairs change memory and shuffles, not results.
    """
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    model = train(rows.where(~F.col("held_out")), frequent_words)
    total, log_unseen, share = model.tokens + model.types + 1, float(np.log10(model.unseen)), np.append(model.low, 1.0)
    of_frequent = model.words.where("word >= 0").orderBy("word").toArrow()
    least = _least(model.pairs, frequent_pairs)
    most = _keyed(model.pairs.where(F.col("n") >= least)).select("key", "n").toArrow()  # at most ``frequent_pairs`` rows
    # A last entry that nothing matches spares the case of empty arrays.
    keys, of_pair = np.append(most["key"].to_numpy(), np.iinfo(np.int64).max), np.append(most["n"].to_numpy(), 0)
    del most
    of_pair = of_pair[np.argsort(keys)]
    keys.sort()
    rare, rare_words = model.pairs.where(F.col("n") < least), model.words.where("word < 0")
    repeated = _keyed(rare.where("n > 1")).select("key").unionByName(rare_words.where("n > 1").select(F.col("word").alias("key")))
    shared = docs.sparkSession.sparkContext.broadcast((
        model.frequent, *[np.append(of_frequent[c].to_numpy(), 0) for c in ("n", "chance", "weight")],
        keys, of_pair, _filter(repeated)))
    del keys, of_pair

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent, counts, chance, weight, keys, of_pair, repeated = shared.value
        chance = np.append(chance[:-1], log_unseen)
        contexts = np.log10(counts + 1)
        ids = _Ids(frequent)
        for batch in _few(batches):
            word, sizes = ids.of(batch["text"])
            first = np.cumsum(sizes) - sizes
            row = np.repeat(np.arange(len(batch)), sizes)
            trained = ~batch["held_out"].to_numpy(bool)[row]
            place = np.maximum(word, -1)
            before = np.roll(place, 1)  # a text's first word follows the end of the one before it
            pair = _pair_keys(np.roll(word, 1), word)
            times = _counts_of(pair, keys, of_pair)
            ask_pair = (times == 0) & (~trained | _held(repeated, pair))
            seen = trained | (times > 0)
            followed = np.roll(seen, -1)  # whether the pair that a word begins is known
            followed[first + sizes - 1] = seen[first]
            # A word that occurs once has its count as its only figure, as both of its pairs are known.
            once = (word < 0) & trained & ~_held(repeated, word)
            n = np.where(once, 1, counts[place])
            # Other rare words and, outside the training texts, rare pairs count as unseen here, and rare pairs of training
            # texts as occurring once; what the tables know of them is added later.
            times = np.maximum(times, 1)
            scores = (np.where(seen, np.log10(times * share[np.minimum(times, LOW + 1)]) - contexts[before], weight[before] + chance[place])
                      - np.where(once, np.log10(2), 0.0))
            rare = (word < 0) & ~once
            of_row = np.concatenate((row[rare], row[ask_pair]))
            order = np.argsort(of_row, kind="stable")
            ask = np.concatenate(((word * 4 + seen * 2 + followed)[rare], pair[ask_pair]))[order]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].array, "held_out": batch["held_out"].array, "n_tokens": sizes,
                "n_known": np.add.reduceat((n > 0).astype(np.int64), first),
                "base_score": np.add.reduceat(np.log10((n + 1) / total), first),
                "score": np.add.reduceat(scores, first),
                "ask": np.split(ask, np.cumsum(np.bincount(of_row, minlength=len(batch)))[:-1])})

    first = stored(rows.withColumn("doc_id", F.col("doc_id").cast("bigint")).mapInPandas(
        partial, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double, ask array<bigint>")
        .withColumn("row", F.monotonically_increasing_id()))
    shared.destroy()
    asks = first.select("row", "held_out", F.explode("ask").alias("key"))
    known = [F.lit(0).alias("known"), F.lit(0.0).alias("base")]
    of_trained = (asks.where("key >= 0 AND NOT held_out").select("row", "key").join(_keyed(rare.where("n > 1")).select("key", "n"), "key")
                  .select("row", *known, F.log10(_kept(F.col("n"), model.low) / float(model.low[1])).alias("more")))
    of_others = asks.where("key >= 0 AND held_out").select("row", "key")
    wanted = docs.sparkSession.sparkContext.broadcast(_filter(of_others))
    matched = stored(of_others.join(_keyed(rare, wanted), "key").drop("key"))
    wanted.destroy()
    count = F.log10(F.col("n") + 1)
    of_words = (asks.where("key < 0").select("row", F.shiftright("key", 2).alias("word"), F.col("key").bitwiseAND(F.lit(3)).alias("use"))
                .join(rare_words, "word").select(
                    "row", F.lit(1).alias("known"), count.alias("base"),
                    (F.when(F.col("use") < 2, F.col("chance") - log_unseen).otherwise(0.0)
                     + F.when(F.col("use") % 2 == 0, F.col("weight")).otherwise(-count)).alias("more")))
    found = (of_words.unionByName(of_trained).unionByName(model.more(matched).select("row", *known, "more")).groupBy("row")
             .agg(*[F.sum(c).alias(c) for c in ("known", "base", "more")]))
    add = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return first.drop("ask").join(found, "row", "left").select(
        "doc_id", "held_out", "n_tokens", add("n_known", "known"), F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        add("base_score", "base"), add("score", "more"))
