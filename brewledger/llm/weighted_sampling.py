"""Document fingerprints by consistent weighted sampling.

Every word of a text counts with its frequency as weight ``S``. For each place of the fingerprint a
word draws, from hashes of itself alone, gamma variates ``r`` and ``c`` of shape 2 and a uniform ``u``.
They fix the word's level ``t = floor(ln S / r + u)`` and its rank ``ln c - r (t - u + 1)``; the word
of lowest rank is the place's sample. Two texts have the same sample, word and level, with a
probability equal to the generalised Jaccard similarity of their weights: the sum of the
smaller weights over the sum of the larger ones. Every place draws on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.ids import assign_dense_ids
from .storage import stored

#: Places of a fingerprint: a similarity is known to about half of 1 / sqrt(PLACES).
PLACES = 48
#: Places that are drawn in one row.
GROUP = 3
#: Ids whose documents are sorted together to find each one's successor, and how many such ranges hold the rows without an id.
ID_RANGE, NULL_RANGES = 500, 1 << 20
_GAP = r"[\x20\x09-\x0D]+"
_SAMPLE = (1 << 24) - 1


def _uniform(bits: Column) -> Column:
    """A number above 0 and below 1 from 28 bits."""
    return (bits.bitwiseAND(F.lit((1 << 28) - 1)) + 0.5) * 2.0 ** -28


def _gamma(hashed: Column) -> Column:
    """A gamma variate of shape 2: the sum of two exponential ones."""
    return -F.log(_uniform(hashed) * _uniform(F.shiftright(hashed, 28)))


def samples(words: DataFrame, keys: list[str], counts: list[str], places: int = PLACES) -> DataFrame:
    """Fingerprints of weighted texts: an array of ``places`` samples by key for each column of ``counts``.

    ``words`` has a row for each key and word, with the word's hash in ``word`` and its number of
    occurrences in each column of ``counts``; 0 or NULL: not in that text. Texts without
    words get NULL samples. The fingerprint columns are named as the counts.
    """
    # A row for each group of places keeps the generated code short enough to be compiled.
    turns = words.withColumn("_g", F.explode(F.sequence(F.lit(0), F.lit(-(-places // GROUP) - 1))))
    place = lambda k: F.col("_g") * GROUP + k
    drawn = turns.select("*", *[F.xxhash64("word", -1 - place(k)).alias(f"_h{k}") for k in range(GROUP)]).select(
        *keys, "_g", "word", *counts, *[c for k in range(GROUP) for c in (
            _gamma(F.col(f"_h{k}")).alias(f"_r{k}"), _uniform(F.shiftrightunsigned(f"_h{k}", 36)).alias(f"_u{k}"),
            F.log(_gamma(F.xxhash64("word", place(k)))).alias(f"_c{k}"))])
    drawn = drawn.select("*", *[
        F.floor(F.log(F.when(F.col(c) > 0, F.col(c))) / F.col(f"_r{k}") + F.col(f"_u{k}")).alias(f"_t{k}_{c}") for k in range(GROUP) for c in counts])

    def lowest(c: str, k: int) -> Column:
        t = F.col(f"_t{k}_{c}")
        rank = F.col(f"_c{k}") - F.col(f"_r{k}") * (t - F.col(f"_u{k}") + 1)
        return F.min(F.shiftleft((rank * 2.0 ** 28).cast("bigint"), 24).bitwiseOR(
            F.col("word").bitwiseXOR(t).bitwiseAND(F.lit(_SAMPLE)))).alias(f"{c}_{k}")

    found = drawn.groupBy(*keys, "_g").agg(*[lowest(c, k) for k in range(GROUP) for c in counts])
    parts = {c: F.array(*[F.col(f"{c}_{k}").bitwiseAND(F.lit(_SAMPLE)) for k in range(GROUP)]) for c in counts}
    return found.groupBy(*keys).agg(*[F.slice(F.flatten(F.transform(
        F.sort_array(F.collect_list(F.struct("_g", part.alias("part")))), lambda x: x["part"])), 1, places).alias(c)
        for c, part in parts.items()])


def likeness(a: Column, b: Column) -> Column:
    """The share of places in which two fingerprints agree, 0 to 1; texts without words agree only with each other."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), lambda equal: equal)) / F.size(a)
    return F.coalesce(same, F.lit(0.0))


def _hex(sample: Column) -> Column:
    """A fingerprint as text: six hexadecimal digits for each place, dashes where there is no word."""
    return F.array_join(F.transform(sample, lambda x: F.coalesce(F.lpad(F.lower(F.hex(x)), 6, "0"), F.lit("------"))), "")


def edited_likeness(docs: DataFrame, share: int = 4, places: int = PLACES) -> DataFrame:
    """How the fingerprints of ``docs(doc_id, text)`` answer to an edit, and to another document.

    The edited text has its last ``1/share`` of code points (rounded down) replaced by the first as many,
    or all, of the next document by ascending ``doc_id``; after the last comes the first. Returns for each row
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``, the likeness to the edited text and to the next document. NULL texts count as
    empty, rows of equal id are ordered by their texts, and those without an id come first, in a fixed order.
    """
    ranges = F.coalesce(F.floor(docs["doc_id"] / ID_RANGE), F.pmod(F.xxhash64("text"), F.lit(NULL_RANGES)) - (1 << 62))
    rows = docs.select(ranges.alias("range"), F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    # A range's last document is followed by the first one of the next range: that one joins both.
    firsts = rows.groupBy("range").agg(F.min("doc_id").alias("first_id"))
    # As many ranges as documents, if ids are sparse: numbered by a distributed sort, not by a window over all.
    numbered = assign_dense_ids(firsts, ["range"], 0, "number")
    last = F.lit(numbered.count())
    follower = F.when(F.col("number") == last, 1).otherwise(F.col("number") + 1)
    # Stored, so that its true size decides how it is joined: while it is small no text is shuffled for it.
    before = stored(numbered.select(F.col("range").alias("own"), "first_id", "number")
                    .join(numbered.select(F.col("range").alias("before"), follower.alias("number")), "number").drop("number"))
    border = rows.join(before, (F.col("range") == F.col("own")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
    ordered = Window.partitionBy("range").orderBy("border", "doc_id", "text")
    both = (rows.withColumn("border", F.lit(False))
            .unionByName(border.select(F.col("before").alias("range"), "doc_id", "text", F.lit(True).alias("border")))
            .select("*", F.row_number().over(ordered).alias("place"), F.lead("text").over(ordered).alias("next_text")))
    cut = F.floor(F.char_length("text") / share).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.char_length("text") - cut), F.substring(F.col("next_text"), F.lit(1), cut))
    both = both.select("range", "place", "border", "doc_id", "text", edited.alias("edited"))

    texts = F.array(F.struct(F.lit(1).alias("own"), F.col("text").alias("t")), F.struct(F.lit(0).alias("own"), F.coalesce("edited", F.lit("")).alias("t")))
    word = F.explode(F.split(F.lower("x.t"), _GAP)).alias("word")
    words = (both.select("range", "place", F.explode(texts).alias("x")).select("range", "place", F.col("x.own").alias("own"), word)
             .select("range", "place", F.xxhash64("word").alias("word"), "own", (F.col("word") != "").cast("int").alias("one"))
             .groupBy("range", "place", "word").agg(F.sum(F.col("one") * F.col("own")).alias("fingerprint"),
                                                    F.sum(F.col("one") * (1 - F.col("own"))).alias("edited_fingerprint")))
    prints = samples(words, ["range", "place"], ["fingerprint", "edited_fingerprint"], places)
    facts = both.select("range", "place", "border", "doc_id", F.char_length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    following = F.lead("fingerprint").over(Window.partitionBy("range").orderBy("place"))
    return (facts.join(prints.withColumn("next", following), ["range", "place"]).where(~F.col("border")).select(
        "doc_id", "n_chars", "edited_sha256", _hex(F.col("fingerprint")).alias("fingerprint"),
        _hex(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next")).alias("near_next")))
