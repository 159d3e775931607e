"""Byte-level byte-pair encoding and decoding with recursive DuckDB queries in each partition.

Spark splits the texts into pieces; each task encodes its distinct pieces only. A recursive
query holds a row for each token of each piece: it joins neighbours to the merge table,
contracts every piece's pairs of lowest rank from the left and goes on until no pair can merge.
Decoding joins token ids to their bytes and concatenates them in order of position.

All places of the lowest pair merge in one round. That equals merging them one by one, as in a
vocabulary that was built by merging, every token arises from tokens of lower rank: a new token
never makes a pair that ranks below it. So an unbroken run of any length takes at most a round
for each rank that occurs in it.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: White space by Unicode, which Java's \s does not cover.
_SPACE = r"\t-\r\x20\x85\xA0  -     　"
#: The rank files' split pattern: words, numbers, contractions, other signs, white space. Words come
#: first as they are most frequent; no two kinds but the last two of each group start alike.
PIECES = (r" ?\p{L}++| ?\p{N}++|'(?:[stmd]|re|ve|ll)| ?[^" + _SPACE + r"\p{L}\p{N}]++"
          r"|[" + _SPACE + r"]+(?![^" + _SPACE + r"])|[" + _SPACE + r"]+")
#: Pieces that one recursive query encodes, and tokens that one query decodes.
PIECES_A_QUERY, TOKENS_A_QUERY = 20_000, 250_000
#: Distinct pieces whose ids a task remembers; with more, it starts afresh.
REMEMBERED = 200_000

#: Rows of all rounds that one recursive query may hold; with more left to merge, the next one starts from its last round.
ROWS_A_QUERY = 4_000_000
#: Longer pieces, in bytes, are parted first where no token goes on.
LONG = 64

ENCODE_SQL = """
WITH RECURSIVE step AS (
    SELECT place, size, token, 0 AS round FROM octets
    UNION ALL
    (WITH pairs AS (
        SELECT a.place, b.place AS second, a.size + b.size AS size, m.token
        FROM step a JOIN step b ON b.place = a.place + a.size JOIN merges m ON m.pair = (a.token << 32) + b.token),
    best AS (SELECT place >> 32 AS piece, min(token) AS token FROM pairs GROUP BY 1),
    lowest AS (
        SELECT pairs.*, row_number() OVER w AS number, lag(second) OVER w IS DISTINCT FROM place AS free
        FROM pairs JOIN best ON piece = place >> 32 AND best.token = pairs.token WINDOW w AS (ORDER BY place)),
    chained AS (SELECT *, number - max(CASE WHEN free THEN number END) OVER (ORDER BY place) AS link FROM lowest),
    touched AS (
        SELECT place, size, token FROM chained WHERE link % 2 = 0
        UNION ALL SELECT second, 0, 0 FROM chained WHERE link % 2 = 0)
    SELECT s.place, coalesce(t.size, s.size), coalesce(t.token, s.token), s.round + 1
    FROM step s JOIN best ON piece = s.place >> 32 LEFT JOIN touched t ON t.place = s.place
    WHERE s.round < $rounds AND t.size IS DISTINCT FROM 0)
), last AS (SELECT place >> 32 AS piece, max(round) AS round FROM step GROUP BY 1)
SELECT place, size, token, step.round FROM step JOIN last ON piece = place >> 32 AND last.round = step.round
ORDER BY place
"""

DECODE_SQL = """
SELECT row, string_agg(signs, '' ORDER BY place) AS signs
FROM tokens JOIN vocabulary USING (token) GROUP BY row ORDER BY row
"""


class Vocabulary(NamedTuple):
    """Byte strings by token id, and the pairs of tokens that merge into a token."""

    tokens: dict[int, bytes]
    pairs: np.ndarray
    merged: np.ndarray


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """A rank file: a line for each token with its bytes in base64 and its rank, which is its id.

    ``path`` defaults to the multilingual file in the folder that TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    found = [((ranks[t[:k]] << 32) + ranks[t[k:]], i) for t, i in ranks.items()
             for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
    pairs, merged = np.array(found, dtype=np.int64).reshape(-1, 2).T
    return Vocabulary({i: t for t, i in ranks.items()}, pairs, merged)


def _beginnings(tokens: Iterable[bytes]) -> dict[bytes, bool]:
    """Every beginning of two or more bytes of a token, and whether it is a token itself."""
    found = {t[:k]: False for t in tokens for k in range(2, len(t))}
    return found | {t: True for t in tokens if len(t) > 1}


def _parts(piece: bytes, beginnings: dict[bytes, bool]) -> list[bytes]:
    """A piece cut wherever no token could stand across: its parts merge on their own."""
    cuts, reach = [0], 1
    for at in range(len(piece)):
        if at >= reach:
            cuts.append(at)
        end = at + 2
        while end <= len(piece) and (whole := beginnings.get(piece[at:end])) is not None:
            reach = max(reach, end) if whole else reach
            end += 1
    return [piece[a:b] for a, b in zip(cuts, [*cuts[1:], len(piece)])]


def _encoder(vocabulary: Vocabulary) -> Callable[[list[str]], list[np.ndarray]]:
    con = duckdb.connect(config={"threads": 1})
    con.register("given", pa.table({"pair": vocabulary.pairs, "token": vocabulary.merged}))
    con.execute("CREATE TABLE merges AS SELECT * FROM given")
    beginnings = _beginnings(vocabulary.tokens.values())
    of_octet = np.zeros(256, dtype=np.int64)
    for i, t in vocabulary.tokens.items():
        if len(t) == 1:
            of_octet[t[0]] = i

    def encode(pieces: list[str]) -> list[np.ndarray]:
        out: list[np.ndarray] = []
        for at in range(0, len(pieces), PIECES_A_QUERY):
            parts = [[o] if len(o) <= LONG else _parts(o, beginnings) for o in map(str.encode, pieces[at:at + PIECES_A_QUERY])]
            owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
            octets = [o for p in parts for o in p]
            sizes = np.array([len(o) for o in octets])
            first = np.repeat(np.cumsum(sizes) - sizes, sizes)
            place = (np.repeat(np.arange(len(octets)), sizes) << 32) + np.arange(sizes.sum()) - first
            rows = pa.table({"place": place, "size": np.ones(len(place), np.int64),
                             "token": of_octet[np.frombuffer(b"".join(octets), np.uint8)]})
            rounds = taken = 0
            while taken == rounds:
                con.register("octets", rows)
                rounds = max(1, ROWS_A_QUERY // len(rows))
                rows = con.sql(ENCODE_SQL, params={"rounds": rounds}).to_arrow_table()
                taken = pc.max(rows["round"]).as_py()
            counts = np.bincount(owner[rows["place"].to_numpy() >> 32], minlength=len(parts))
            out += np.split(rows["token"].to_numpy().astype(np.int32), np.cumsum(counts)[:-1])
        return out
    return encode


def encode_batches(vocabulary: Vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``(doc_id, pieces)`` to ``(doc_id, ids)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(vocabulary)
        number: dict[str, int] = {}
        none = flat, start, size = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            # Sliced, so that what is held besides the batch stays small whatever its texts' lengths.
            for few in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)):
                if len(number) > REMEMBERED:
                    number, (flat, start, size) = {}, none
                lists = few.column(1)
                coded = lists.flatten().dictionary_encode()
                pieces = coded.dictionary.to_pylist()
                if new := [p for p in pieces if p not in number]:
                    number.update(zip(new, range(len(number), len(number) + len(new))))
                    ids = encode(new)
                    lengths = np.array([len(i) for i in ids])
                    start = np.concatenate((start, len(flat) + np.cumsum(lengths) - lengths))
                    size, flat = np.concatenate((size, lengths)), np.concatenate((flat, *ids))
                known = np.array([number[p] for p in pieces], dtype=np.int64)[coded.indices.to_numpy()]
                sizes, ends = size[known], np.concatenate(([0], np.cumsum(size[known])))
                ids = flat[np.repeat(start[known] - ends[:-1], sizes) + np.arange(ends[-1])]
                offsets = ends[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
                yield pa.record_batch({"doc_id": few.column(0), "ids": pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))})
    return run


def decode_batches(vocabulary: Vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``(doc_id, ids)`` to ``(doc_id, ids, octets)``. Ids without an entry add no bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        con = duckdb.connect(config={"threads": 1})
        # A character for each byte: DuckDB concatenates strings, and Latin-1 turns them back into bytes.
        con.register("given", pa.table({"token": pa.array(vocabulary.tokens, pa.int32()),
                                        "signs": [t.decode("latin-1") for t in vocabulary.tokens.values()]}))
        con.execute("CREATE TABLE vocabulary AS SELECT * FROM given")
        for batch in batches:
            lists = batch.column(1)
            offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            ids = lists.flatten().to_numpy()
            octets = [b""] * len(lists)
            at = 0
            while at < len(lists):
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + TOKENS_A_QUERY, "right")) - 1)
                rows = np.repeat(np.arange(at, to), np.diff(offsets[at:to + 1]))
                con.register("tokens", pa.table({"row": rows, "place": np.arange(len(rows)),
                                                 "token": ids[offsets[at]:offsets[to]]}))
                for row, signs in con.execute(DECODE_SQL).fetchall():
                    octets[row] = signs.encode("latin-1")
                at = to
            yield pa.record_batch({"doc_id": batch.column(0), "ids": lists, "octets": pa.array(octets, pa.binary())})
    return run


def _pieces(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"),
                       F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(PIECES), F.lit(0)).alias("pieces"))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs(doc_id, text)``: the whole text's token ids.

    NULL and empty texts have no ids. Strings that look like special tokens are ordinary text.
    """
    return _pieces(docs).mapInArrow(encode_batches(vocabulary), "doc_id bigint, ids array<int>")


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``(doc_id, ids, octets)`` for every row of ``tokens(doc_id, ids)``: the bytes its ids stand for."""
    return (tokens.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
            .mapInArrow(decode_batches(vocabulary), "doc_id bigint, ids array<int>, octets binary"))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``decode`` of ``encode``: ``(doc_id, ids, octets)`` for every row of ``docs(doc_id, text)``.

    Both run in one pass, so each task needs the memory of one Python process instead of two.
    """
    encoded, decoded = encode_batches(vocabulary), decode_batches(vocabulary)
    return _pieces(docs).mapInArrow(lambda batches: decoded(encoded(batches)), "doc_id bigint, ids array<int>, octets binary")


def round_trip_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Digests that show what encoding and decoding every whole text gives.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256`` (of the bytes that the ids decode to). Both steps run in
    one pass of each task, so ids and texts do not travel between processes.
    """
    encoded, decoded = encode_batches(vocabulary), decode_batches(vocabulary)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in decoded(encoded(batches)):
            offsets = batch.column(1).offsets.to_numpy()
            ids = batch.column(1).values.to_numpy().astype("<u4")
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_tokens": pa.array(np.diff(offsets), pa.int64()),
                "ids_sha256": [hashlib.sha256(ids[a:b]).hexdigest() for a, b in zip(offsets, offsets[1:])],
                "decoded_sha256": [hashlib.sha256(o).hexdigest() for o in batch.column(2).to_pylist()]})

    return _pieces(docs).mapInArrow(digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
