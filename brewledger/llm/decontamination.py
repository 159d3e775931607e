"""Benchmark items inside training documents, found by MinHash containment search.

An item's sketch is its smallest shingle hashes, as many as its size needs for certainty: an item of ``n`` shingles with at most ``n - ceil(t * n)`` missing
from a document shares at least one of its ``n - ceil(t * n) + 1`` smallest hashes with it,
however long the document is. Only document shingles whose hash is small enough for some sketch
take part in the search, and every candidate is confirmed by exact shingle containment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column, width: Column | int, of) -> Column:
    """``of(position)`` for the start of each run of ``width`` words, positions counted from 1."""
    last = F.size(words) - width + 1
    return F.when(last >= 1, F.transform(F.sequence(F.lit(1), last), of)).otherwise(F.array())


def _hashes(words: Column, width: int) -> Column:
    return _shingles(words, width, lambda i: F.xxhash64(*[F.get(words, i + (k - 1)) for k in range(width)]))


def _texts(words: Column, width: Column) -> Column:
    return F.array_distinct(_shingles(words, width, lambda i: F.array_join(F.slice(words, i, width), " ")))


def contained_items(docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Each document of ``docs(doc_id, text)`` with each item of ``items(item_id, text)`` that it contains.

    Returns distinct rows of ``doc_id``, ``text_key`` (a 64-bit hash of the document's text), ``item_id``,
    ``n_shingles`` (the item's distinct ones) and ``containment``, the share of them in the
    document, at least ``threshold``. Case, white space and punctuation do not matter. An item
    shorter than a shingle is looked for as a whole; NULL and empty texts contain nothing and are
    contained in nothing. Repeated items and documents give one row each.
    """
    words = items.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    sized = words.withColumn("width", F.least(F.lit(shingle_words), F.size("words")))
    sized = stored(sized.withColumn("shingles", _texts(F.col("words"), F.col("width")))
                   .withColumn("n_shingles", F.size("shingles")))
    widths = sorted(r["width"] for r in sized.select("width").distinct().collect())  # 1 to shingle_words
    ids = docs.select("doc_id", F.xxhash64("text").alias("text_key"), _words(F.col("text")).alias("words"))
    found = None
    for width in widths:
        own = sized.where(F.col("width") == width)
        hashed = own.withColumn("hashes", F.sort_array(F.array_distinct(_hashes(F.col("words"), width))))
        # A sketch is as long as its item's size needs; the largest hash of all sketches limits the search.
        needed = F.col("n_shingles") - F.ceil(F.col("n_shingles") * threshold - 1e-9).cast("int") + 1
        sketches = stored(hashed.select("item_id", "words", needed.alias("needed"), "hashes")
                          .select("item_id", F.xxhash64("words").alias("item_key"), F.explode(F.slice("hashes", F.lit(1), F.col("needed"))).alias("hash")))
        limit = sketches.agg(F.max("hash")).first()[0]
        small = F.filter(_hashes(F.col("words"), width), lambda h: h <= limit)
        probes = ids.select("doc_id", "text_key", F.explode(small).alias("hash"))
        met = probes.join(sketches, "hash").select("doc_id", "text_key", "item_id", "item_key").distinct()
        found = met if found is None else found.unionByName(met)
    if found is None:
        return docs.limit(0).select(F.col("doc_id"), F.xxhash64("text").alias("text_key")).join(
            items.limit(0).select("item_id", F.lit(0).alias("n_shingles"), F.lit(0.0).alias("containment")))
    found = stored(found)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    few = (texts.join(found.select(F.col("text_key").alias("k")).distinct(), F.col("text_key") == F.col("k"), "left_semi")
           .groupBy("text_key").agg(F.first("text").alias("text")).select("text_key", _words(F.col("text")).alias("doc_words")))
    pairs = (found.join(few, "text_key")
             .join(sized.select(F.xxhash64("words").alias("item_key"), "width", "shingles", "n_shingles")
                   .dropDuplicates(["item_key"]), "item_key"))
    shared = F.size(F.array_intersect(_texts(F.col("doc_words"), F.col("width")), "shingles"))
    return (pairs.select("doc_id", "text_key", "item_id", "n_shingles", (shared / F.col("n_shingles")).alias("containment"))
            .where(F.col("containment") >= threshold - 1e-9).distinct())


def drop_contaminated(docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the documents that contain an item; rows and columns are otherwise kept."""
    leaks = contained_items(docs, items, shingle_words, threshold).select(F.col("text_key").alias("_leak")).distinct()
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["_leak"], "left_anti")
