"""Personal data: fixed patterns, extended by bootstrapped contextual extraction.

What the patterns find with certainty are the seeds. The words beside them are lexical patterns;
these and the possible identifiers that stand beside the same words form a graph. Scores pass
over it in turns: a pattern is as reliable as the instances it selects, an instance as its
best patterns. Instances that no fixed pattern knows, but that reliable patterns select and
that pass a looser check of that kind, are personal data too: numbers written in another way, say,
or an e-mail address in words.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .storage import stored, unused

#: Kinds in the order in which spans are listed, with their patterns. A run of characters is tried from its
#: start only and matched as a whole, so that a long run costs no more than its length.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_AT = r"(?:\x20(?:at|AT)\x20|\x20?[\[({](?:at|AT)[\])}]\x20?|@)"
_DOT = r"(?:\x20(?:dot|DOT)\x20|\x20?[\[({](?:dot|DOT)[\])}]\x20?|\.)"
#: An e-mail address in words or without a domain's ending; plain "at" needs a dot after it.
_WRITTEN = (rf"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?![A-Za-z0-9.-])|{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++)")
#: What may be an identifier: such an address, digits in groups, or else any token with a digit.
_TOKEN = (rf"(?<!\S)(?:{_WRITTEN}|[(]?+[0-9](?:[\x20()./-]*+[0-9])++(?=[.,;:!?)\]]*+(?:\s|$))|[^\s0-9]*+[0-9]\S*+)")
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = list(PATTERNS)


class Bootstrap(NamedTuple):
    """How far seeds reach: turns of scoring, distinct seeds that a pattern needs, and the score that convinces."""

    turns: int = 3
    support: int = 5
    score: float = 0.9


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """True if the digits' checksum holds: from the right, every second digit counts double."""
    parts = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        (c.cast("int") * 2) % 10 + F.floor(c.cast("int") / 5)))
    return F.aggregate(parts, F.lit(0).cast("bigint"), lambda total, x: total + x) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    digits = _digits(value)
    return (F.when(kind == "ip", value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
            .when(kind == "card", F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False))
            .when(kind == "phone", F.length(digits).between(8, 15)).otherwise(True))


def _matches(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """A row for each match with its position in code points and the words beside it.

    A text is its matches and the gaps between them, so positions are running sums of lengths.
    """
    def cut(kind: str, pattern: str) -> Column:
        found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        return F.when(F.size(found) > 0, F.struct(
            F.lit(kind).alias("kind"), F.split("text", pattern, -1).alias("gaps"), found.alias("found")))

    parts = (docs.select("text_key", F.explode(F.array_compact(F.array(*[cut(k, p) for k, p in patterns.items()]))).alias("m"))
             .select("text_key", "m.kind", "m.gaps", F.posexplode("m.found").alias("at", "value")))
    before, after = F.get("gaps", F.col("at")), F.get("gaps", F.col("at") + 1)
    rows = parts.select(
        "text_key", "kind", "at", "value", F.char_length(before).alias("gap"), F.char_length("value").alias("size"),
        F.lower(F.substring_index(F.rtrim(before), " ", -1)).alias("left"),
        F.lower(F.substring_index(F.ltrim(after), " ", 1)).alias("right")).dropDuplicates(["text_key", "kind", "at"])  # copies of a text
    so_far = Window.partitionBy("text_key", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
            .select("text_key", "kind", "value", (F.col("end") - F.col("size")).alias("start"), "end", "left", "right"))


def _plausible(kind: Column, value: Column) -> Column:
    """A looser check than the fixed patterns': whether a value may be of a kind if its context says so."""
    digits, address = F.length(_digits(value)), value.rlike(rf"^{_WRITTEN}")
    return (F.when(kind == "email", address).when(address, False)
            .when(kind == "ip", value.rlike(r"^[0-9A-Fa-f]*(?:[.:][0-9A-Fa-f]*){3,}$"))
            .when(kind == "card", digits.between(12, 19)).otherwise(digits.between(7, 15)))


def _discovered(seeds: DataFrame, tokens: DataFrame, how: Bootstrap) -> DataFrame:
    """Spans of ``tokens`` that the seeds' contexts select, as ``(text_key, kind, start, end)``."""
    other = seeds.select("text_key", F.col("start").alias("s"), F.col("end").alias("e"))
    same = tokens["text_key"] == other["text_key"]
    free = tokens.join(other, same & (tokens["start"] < other["e"]) & (other["s"] < tokens["end"]), "left_anti")

    def contexts(rows: DataFrame, *more: str) -> DataFrame:
        sides = F.array(*[F.concat(F.lit(side), F.col(side)) for side in ("left", "right")])
        return (rows.withColumn("pattern", F.explode(sides))
                .where(~F.col("pattern").isin("left", "right")).select("value", "pattern", *more).distinct())

    known = contexts(seeds, "kind")
    supported = known.groupBy("pattern", "kind").agg(F.count_distinct("value").alias("n")).where(F.col("n") >= how.support).drop("n")
    unknown = contexts(free).join(supported, "pattern")
    edges = stored(known.join(supported, ["pattern", "kind"]).select("pattern", "kind", "value", F.lit(True).alias("seed"))
                   .unionByName(unknown.select("pattern", "kind", "value", F.lit(False).alias("seed"))))
    scores = edges.select("kind", "value", F.col("seed").cast("double").alias("score")).distinct()
    for _ in range(how.turns):
        # Only accepted values speak for a pattern, all others with it speak against it, and none speaks for itself.
        voices = edges.join(scores, ["kind", "value"]).withColumn(
            "voice", F.when(F.col("score") >= how.score, F.col("score")).otherwise(0.0))
        trust = voices.groupBy("pattern", "kind").agg(F.sum("voice").alias("sum"), F.count(F.lit(1)).alias("n"))
        others = F.max(F.try_divide(F.col("sum") - F.col("voice"), F.col("n") - 1))
        scores = stored(voices.join(trust, ["pattern", "kind"]).groupBy("kind", "value").agg(
            F.when(F.max("seed"), F.lit(1.0)).when(_plausible(F.col("kind"), F.col("value")), others).otherwise(0.0).alias("score")))
    chosen = (scores.where(F.col("score") >= how.score)
              .join(edges.where(~F.col("seed")), ["kind", "value"])
              .groupBy("value").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind")))
    return free.drop("kind").join(chosen, "value").select("text_key", "kind", "start", "end")


def personal_spans(docs: DataFrame, how: Bootstrap = Bootstrap()) -> DataFrame:
    """Every span of personal data in each distinct text of ``docs(text)``.

    Returns ``text_key`` (the text's 64-bit hash), ``kind``, ``start``, ``end`` (code points, end
    exclusive) and ``base``, true for spans of the fixed patterns, which always stay. NULL and
    empty texts have none. Equal texts are searched once and share their spans.
    """
    texts = docs.where("text is not null").select(F.xxhash64("text").alias("text_key"), "text")
    found = _matches(texts, PATTERNS | {"token": _TOKEN})
    found = stored(found.where((F.col("kind") == "token") | _valid(F.col("kind"), F.col("value"))))
    seeds, tokens = found.where("kind <> 'token'"), found.where("kind = 'token'")
    more = _discovered(seeds, tokens, how)
    return (seeds.select("text_key", "kind", "start", "end", F.lit(True).alias("base"))
            .unionByName(more.select("text_key", "kind", "start", "end", F.lit(False).alias("base"))))


def _listed(rows: Column) -> Column:
    """Spans as ``kind:start:end``, by kind in the order of ``KINDS`` and then by start, joined by commas."""
    place = F.array(*[F.lit(k) for k in KINDS])
    ordered = F.sort_array(F.transform(rows, lambda s: F.struct(F.array_position(place, s["kind"]).alias("k"), s["start"], s["end"], s["kind"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_lists(docs: DataFrame, how: Bootstrap = Bootstrap()) -> DataFrame:
    """For each row of ``docs(doc_id, text)``: counts of base spans by kind, all spans, and a digest of the base ones."""
    spans = personal_spans(docs, how)
    one = F.struct("kind", "start", "end")
    lists = spans.groupBy("text_key").agg(
        *[F.count_if(F.col("base") & (F.col("kind") == k)).alias(f"n_{k}") for k in KINDS],
        _listed(F.collect_list(F.when(F.col("base"), one))).alias("base"), _listed(F.collect_list(one)).alias("spans"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key")).join(lists, "text_key", "left")
    return rows.select("doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("bigint").alias(f"n_{k}") for k in KINDS],
                       F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))


def redact(docs: DataFrame, how: Bootstrap = Bootstrap()) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets; a column ``n_chars`` follows the text.

    Every row and column stays, repeated rows too; NULL and empty texts stay as they are.
    """
    found, key = unused(docs, "spans"), unused(docs, "text_key")
    spans = personal_spans(docs, how).groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias(found))
    rows = docs.join(spans.withColumnRenamed("text_key", key), F.xxhash64(docs["text"]) == F.col(key), "left")
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(docs["text"], (done["at"] + 1).cast("int"), F.greatest(s["start"] - done["at"], F.lit(0)).cast("int"))
        mark = F.when(s["start"] >= done["at"], F.concat(gap, F.lit("["), s["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.array_append(done["parts"], mark).alias("parts"))

    def finish(done: Column) -> Column:
        rest = F.substring(docs["text"], (done["at"] + 1).cast("int"), F.char_length(docs["text"]))
        return F.concat(F.array_join(done["parts"], ""), rest)

    text = F.when(F.col(found).isNull(), docs["text"]).otherwise(F.aggregate(found, start, step, finish))
    out = rows.select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns])
    return out.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in docs.columns else out
