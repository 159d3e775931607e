"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A document's fingerprint is the bitwise majority of its shingles' hashes. To find all
fingerprints within a few bits of each other, every fingerprint is masked by a family of
structured bit masks: bit ``i`` gets a vector ``m(i)`` over two elements with ``radius + 1``
places, and the mask of a vector ``v`` keeps the bits whose ``m(i)`` has an odd inner product
with ``v``. For any ``radius`` differing bits some ``v`` other than zero is orthogonal to all of
their vectors, so its mask hides every difference: each pair within the radius meets
in at least one table, with certainty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import stored, unused

BITS = 64
#: Fingerprints of one table that one task compares with each other; fuller buckets are split by more masks.
BUCKET_ROWS = 2048
_BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of a text as a signed integer (0 without words).

    A-Z are lower-cased, words are split at ASCII white space, shingles are hashed with
    XXH64 (seed 42), and a bit is set if more than half of the hashes set it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle_words, 0)
    spans = zip(starts[:last + 1].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), dtype=">u8", count=last + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), _BLOCK):
        octets = hashes[at:at + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def covering_masks(radius: int, turn: int = 0) -> list[int]:
    """Signed 64-bit masks such that any ``radius`` bits are all hidden by one of them.

    ``turn`` gives the bits other vectors, for masks that split what earlier ones left together.
    """
    vectors = (1 << (radius + 1)) - 1
    order = np.random.default_rng(turn).permutation(BITS) if turn else np.arange(BITS)
    m = [1 + int(k) % vectors for k in order]
    masks = [sum(1 << i for i in range(BITS) if (m[i] & v).bit_count() % 2) for v in range(1, vectors + 1)]
    return [x - (1 << BITS) if x >> (BITS - 1) else x for x in masks]


def _bucket_links(radius: int):
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = [], []
            for bucket in batch["fingerprints"]:
                prints = np.sort(np.asarray(bucket, dtype=np.int64))
                close = np.bitwise_count(prints.view(np.uint64)[:, None] ^ prints.view(np.uint64)[None, :]) <= radius
                # Links that join what is not joined yet: those of a spanning forest of the bucket.
                root = np.arange(len(prints))
                for i in range(len(prints)):
                    near = np.unique(root[:i + 1][close[i, :i + 1]])
                    if len(near) > 1:
                        a += [prints[i]] * (len(near) - 1)
                        b += [prints[:i][close[i, :i] & (root[:i] == r)][0] for r in near if r != root[i]]
                        root[:i + 1][np.isin(root[:i + 1], near)] = near[0]
            yield pd.DataFrame({"a": np.array(a, dtype=np.int64), "b": np.array(b, dtype=np.int64)})
    return links


def close_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all of ``fingerprints(fingerprint)`` within ``radius`` bits.

    The links span every group: two fingerprints within the radius are joined directly or
    through others. Buckets over ``BUCKET_ROWS`` are split by a further family of masks,
    which loses no pair because the guarantee holds for each family by itself.
    """
    rows = fingerprints.select("fingerprint", F.lit(0).cast("bigint").alias("mask"))
    found, turn = None, 0
    while True:
        masks = F.array(*[F.lit(m).cast("bigint") for m in covering_masks(radius, turn)])
        rows = (rows.select("fingerprint", F.explode(masks).alias("more"), "mask")
                .select("fingerprint", F.col("mask").bitwiseOR(F.col("more")).alias("mask"))
                .withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask"))))
        if turn:
            rows = rows.distinct()
        shared = stored(rows.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
        met = (rows.join(shared.where(F.col("n") <= BUCKET_ROWS), ["mask", "bits"])
               .groupBy("mask", "bits").agg(F.collect_list("fingerprint").alias("fingerprints"))
               .select("fingerprints").mapInPandas(_bucket_links(radius), "a bigint, b bigint"))
        found = met if found is None else found.unionByName(met)
        full = shared.where(F.col("n") > BUCKET_ROWS)
        if full.isEmpty():
            return found.distinct()
        rows = stored(rows.join(full.drop("n"), ["mask", "bits"], "left_semi").select("fingerprint", "mask"))
        turn += 1


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One row per document of ``docs(doc_id, text)`` with its fingerprint and its group.

    Returns ``doc_id``, ``text_key`` (a 64-bit hash of the text), ``fingerprint`` (signed 64-bit),
    ``component_id``, the smallest ``doc_id`` that is reachable over links of at most
    ``radius`` differing bits, and ``group_key``, the group's smallest fingerprint. NULL and empty texts have fingerprint 0 and are linked like any
    other; equal fingerprints always share a component; rows with a NULL ``doc_id`` take part
    and never name a component unless all its ids are NULL. An empty table gives no rows.
    """
    fingerprint = F.pandas_udf(lambda texts: texts.map(lambda t: simhash(t, shingle_words)).astype("int64"), "bigint")
    prints = stored(docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                                fingerprint(F.coalesce("text", F.lit(""))).alias("fingerprint")))
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(close_fingerprints(classes, radius))
    named = stored(classes.join(groups, classes.fingerprint == groups.node, "left")
                   .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (prints.join(named.join(smallest, "component"), "fingerprint")
            .select("doc_id", "text_key", "fingerprint", "component_id", F.col("component").alias("group_key")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    All columns are kept. Of repeated rows with equal id and text one stays.
    """
    marked = near_duplicates(docs, shingle_words, radius)
    kept = (marked.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("group_key", "component_id").agg(F.min("text_key").alias("text_key")))
    key = unused(docs, "text_key_of_row")
    keyed = docs.withColumn(key, F.xxhash64("text"))
    same = keyed["doc_id"].eqNullSafe(kept["component_id"]) & (keyed[key] == kept["text_key"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", key]).select(*docs.columns)
