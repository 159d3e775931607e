"""Secrets: fixed patterns, extended by a battery of randomness tests.

Long tokens that no pattern explains are tested for being random in the encoding that their
characters suggest: a chi-squared test of uniform use of the alphabet, a runs test and a serial
correlation test. Random tokens pass with evenly spread p-values while ordinary ones pile up near 0, so
the histogram of all p-values tells, for each encoding and class of lengths, which part of the
tokens above a threshold is not random. The threshold keeps that false-discovery rate low;
short tokens, for which the tests say little, need a stricter one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

KINDS = ["assign", "access", "hex"]
_PATTERNS = {
    "assign": re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    "access": re.compile(r"(AKIA[A-Z0-9]+)"),
    "hex": re.compile(r"([0-9a-f]{24,})"),
}
_LEAST = {"assign": 6, "access": 20, "hex": 24}
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])")
#: Encodings from the narrowest alphabet to the widest.
_ENCODINGS = [("hex", "0123456789abcdef"), ("hex", "0123456789ABCDEF"), ("base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
              ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
              ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_")]
#: Share of tokens above the threshold that may not be random; steps of the histogram of p-values.
FALSE_SHARE, STEPS = 0.05, 50


def encoding(token: str) -> tuple[str, np.ndarray] | None:
    """The narrowest encoding of a token with its symbols' values; None without both a letter and a digit."""
    token = token.rstrip("=")
    if not re.search("[0-9]", token) or not re.search("[A-Za-z]", token):
        return None
    for name, alphabet in _ENCODINGS:
        values = np.array([alphabet.find(c) for c in token])
        if (values >= 0).all():
            return name, values / len(alphabet)
    return None


def randomness(values: np.ndarray) -> float:
    """The p-value of a sequence in [0, 1) being uniform and independent: thrice the least of three tests'."""
    n = len(values)
    two_sided = lambda z: math.erfc(abs(z) / math.sqrt(2))
    cells = 4 if n < 40 else 8
    chi = ((np.bincount((values * cells).astype(int), minlength=cells) - n / cells) ** 2).sum() * cells / n
    k = cells - 1  # Wilson and Hilferty's normal form of the chi-squared distribution
    uniform = 0.5 * math.erfc(((chi / k) ** (1 / 3) - 1 + 2 / (9 * k)) / math.sqrt(2 / (9 * k)) / math.sqrt(2))
    high = values >= 0.5
    a, b = int(high.sum()), int(n - high.sum())
    if not a or not b:
        return 0.0
    mean = 1 + 2 * a * b / n
    runs = 1 + int((high[1:] != high[:-1]).sum())
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    centred = values - values.mean()
    serial = float((centred[1:] * centred[:-1]).sum() / max((centred ** 2).sum(), 1e-12))
    return min(1.0, 3 * min(uniform, two_sided((runs - mean) / spread), two_sided((serial + 1 / n) * math.sqrt(n))))


def scan(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, str, float]]]:
    """Spans ``(start, end, kind)`` of the patterns, and tested tokens ``(start, end, class, p-value)`` beside them."""
    spans = [(m.start(), m.end(), k) for k, name in enumerate(KINDS) for m in _PATTERNS[name].finditer(text)
             if len(m.group(1)) >= _LEAST[name]]
    tested = []
    for m in _TOKEN.finditer(text):
        if (found := encoding(m.group())) and not any(a < m.end() and m.start() < b for a, b, _ in spans):
            length = min(int(math.log2(len(found[1]) / 20) * 2), 8)
            tested.append((m.start(), m.end(), f"{found[0]}-{length}", randomness(found[1])))
    return sorted(spans), tested


def _thresholds(tested: DataFrame) -> dict[str, float]:
    """For each class of tokens the least p-value above which few enough are not random.

    Of random tokens as many have p-values above one half as below; from these their number
    above any threshold follows, and what exceeds it is not random.
    """
    step = F.least(F.floor(F.col("p") * STEPS), F.lit(STEPS - 1)).cast("int")
    counts = tested.groupBy("group", step.alias("step")).count().collect()  # at most STEPS rows for each class
    out = {}
    for group in {r["group"] for r in counts}:
        n = np.zeros(STEPS)
        for r in counts:
            if r["group"] == group:
                n[r["step"]] = r["count"]
        random = n[STEPS // 2:].sum() / (STEPS - STEPS // 2)
        above = np.cumsum(n[::-1])[::-1]
        expected = random * (STEPS - np.arange(STEPS))
        good = (above > 0) & (above - expected <= FALSE_SHARE * above)
        good[0] = False  # p-values near 0 are never taken for random
        if random and good.any():
            out[group] = float(np.argmax(good)) / STEPS
    return out


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _count(spans: str, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def secret_spans(docs: DataFrame) -> DataFrame:
    """For each row of ``docs(doc_id, text)``: counts of the patterns' spans, a digest of them, and all spans.

    Spans are in code points, end exclusive, by start and then kind. Tokens that the tests find
    are listed as ``hex`` or, in wider encodings, as ``access``. NULL and empty texts have none.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [scan(t or "") for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "base": [[{"start": a, "end": b, "kind": k} for a, b, k in spans] for spans, _ in found],
                "tested": [[{"start": a, "end": b, "group": g, "p": p} for a, b, g, p in more] for _, more in found]})

    spans = "array<struct<start: int, kind: int, end: int>>"
    ids = F.col("doc_id").cast("bigint").cast("string").alias("doc_id")  # pandas rounds large numbers beside NULLs
    found = stored(docs.select(ids, "text").mapInPandas(
        run, f"doc_id string, base {spans}, tested array<struct<start: int, end: int, group: string, p: double>>"))
    least = _thresholds(found.select(F.inline("tested")))
    limits = F.create_map(*[F.lit(x) for pair in least.items() for x in pair]) if least else F.lit(None).cast("map<string, double>")
    chosen = F.transform(F.filter("tested", lambda t: F.coalesce(t["p"] >= F.try_element_at(limits, t["group"]), F.lit(False))),
                         lambda t: F.struct(t["start"], F.when(t["group"].startswith("hex"), 2).otherwise(1).alias("kind"), t["end"]))
    return found.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), *[_count("base", k).alias(f"n_{name}") for k, name in enumerate(KINDS)],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.concat(F.col("base"), chosen.cast(spans))).alias("spans"))
