"""SentencePiece encoding by merges, and decoding.

A merge-type vocabulary gives each piece a score. A text starts as single characters; an agenda
holds its adjacent pairs that form a piece, best score first and leftmost first among equals. Taking
the top pair joins it and adds the pairs that the new symbol forms with its neighbours, until the
agenda is empty. Time and memory grow nearly in proportion to a text's length, unbroken runs included.

Spark deals the texts; each Arrow batch is also encoded by the sentencepiece library, and each row
says whether both agree.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import add
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from sentencepiece import SentencePieceProcessor

#: Stands for a space in pieces.
SPACE = "▁"
#: Words whose ids a task remembers, and their greatest length in characters.
REMEMBERED, WORD = 1_000_000, 64
#: Texts whose ids are in memory together.
TEXTS = 500


class Model(NamedTuple):
    """A model file, its mergeable pieces by place in the order of falling score (shifted by 32 bits) and
    by id, the ids of single bytes and that of unknown signs."""

    file: bytes
    ranks: dict[str, int]
    ids: dict[str, int]
    octets: list[int]
    unknown: int


def read_model(path: str | None = None) -> Model:
    """A sentencepiece model of merge type; by default that of the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        content = file.read()
    library = SentencePieceProcessor(model_proto=content)
    every = range(library.get_piece_size())
    ids = {library.id_to_piece(i): i for i in every
           if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))}
    scores = {piece: library.get_score(i) for piece, i in ids.items()}
    places = {score: place for place, score in enumerate(sorted(set(scores.values()), reverse=True))}
    return Model(content, {piece: places[score] << 32 for piece, score in scores.items()}, ids,
                 [i for i in every if library.is_byte(i)], library.unk_id())


def merge(text: str, model: Model) -> list[int]:
    """The ids of a normalised text."""
    rank, symbols, end = model.ranks.get, list(text), len(text)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    # Rank and place of each pair in one number: the least is the best-scoring, leftmost pair.
    agenda = [r + i for i, r in enumerate(map(rank, map(add, symbols, symbols[1:]))) if r is not None]
    heapify(agenda)
    while agenda:
        top = heappop(agenda)
        left = top & 0xFFFFFFFF
        right = after[left]
        if right == end or not symbols[left]:
            continue
        joined = symbols[left] + symbols[right]
        # The pair may have grown since, and then it has an entry of its own.
        if rank(joined, -1) + left != top:
            continue
        symbols[left], symbols[right] = joined, ""
        after[left] = following = after[right]
        if following < end:
            before[following] = left
            longer = rank(joined + symbols[following])
            if longer is not None:
                heappush(agenda, longer + left)
        previous = before[left]
        if previous >= 0:
            longer = rank(symbols[previous] + joined)
            if longer is not None:
                heappush(agenda, longer + previous)
    ids: list[int] = []
    for symbol in filter(None, symbols):
        found = model.ids.get(symbol)
        if found is not None:
            ids.append(found)
        elif model.octets:
            ids.extend([model.octets[b] for b in symbol.encode()])
        elif ids[-1:] != [model.unknown]:
            ids.append(model.unknown)
    return ids


class _Words(dict):
    """Part of a text to its ids; short parts are remembered. Tuples of numbers spare the garbage collector."""

    def __init__(self, model: Model):
        self.model = model

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = tuple(merge(word, self.model))
        if len(word) <= WORD and len(self) < REMEMBERED:
            self[word] = ids
        return ids


def parts_pattern(pieces: Iterable[str]) -> str:
    """Matches the parts of a text that no piece goes beyond: runs of characters that pieces join, after any spaces.

    The whole text is one part if some piece has a space after another character.
    """
    groups: dict[str, set[str]] = {}
    for piece in pieces:
        if re.search(f"[^{SPACE}]{SPACE}", piece):
            return "(?s).+"
        signs = set(piece) - {SPACE}
        if len(piece) > 1 and signs:
            whole = signs.union(*[groups[c] for c in signs if c in groups])
            groups.update(dict.fromkeys(whole, whole))
    largest = sorted({id(g): sorted(g) for g in groups.values()}.values(), key=len, reverse=True)
    return "|".join([f"{SPACE}*[{re.escape(''.join(g))}]+" for g in largest] + [f"{SPACE}+", "(?s:.)"])


class Encoder:
    """Encodes whole texts part by part, so that a frequent word is merged once a task."""

    def __init__(self, model: Model):
        self.library = SentencePieceProcessor(model_proto=model.file)
        self.words = _Words(model)
        # Neighbouring unknown signs give one id together, so they stay in one part.
        self.parts = re.compile(parts_pattern(model.ids) if model.octets else "(?s).+").findall

    def __call__(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.words.__getitem__, self.parts(self.library.normalize(text)))))


def _map(docs: DataFrame, column: str, start: Callable[[], Callable[[list], list[tuple]]], schema: str) -> DataFrame:
    """A row for each row of ``docs``; ``start()`` is called once in each task and gives the function for some values."""
    def batches(given: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = start()
        for batch in given:
            for few in (batch.slice(at, TEXTS) for at in range(0, batch.num_rows, TEXTS)):
                columns = map(pa.array, zip(*run(few.column(1).to_pylist())), types)
                yield pa.RecordBatch.from_arrays([few.column(0), *columns], names=["doc_id", *names])

    fields = T.StructType.fromDDL(schema).fields
    names, types = [f.name for f in fields], [to_arrow_type(f.dataType) for f in fields]
    return docs.select(F.col("doc_id").cast("bigint"), column).mapInArrow(batches, f"doc_id bigint, {schema}")


def encode(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, ids, as_library)`` for every row of ``docs(doc_id, text)``, without begin and end ids.

    ``as_library`` tells whether the sentencepiece library gives the same ids. NULL and empty texts have
    no ids; repeated rows are encoded each; strings that look like special pieces are ordinary text.
    """
    def start():
        encoder = Encoder(model)

        def run(texts: list[str | None]) -> list[tuple]:
            return [(ids := encoder(t or ""), ids == encoder.library.encode(t or "")) for t in texts]
        return run
    return _map(docs, "text", start, "ids array<int>, as_library boolean")


def decode(tokens: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, text)`` for every row of ``tokens(doc_id, ids)``; NULL ids give an empty text."""
    def start():
        library = SentencePieceProcessor(model_proto=model.file)
        return lambda lists: [(library.decode(ids or []),) for ids in lists]
    return _map(tokens, "ids", start, "text string")


def round_trip_digests(docs: DataFrame, model: Model) -> DataFrame:
    """Digests that show what encoding and decoding every whole text gives.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids, joined by commas),
    ``decoded_sha256`` (of the text that the library decodes from them) and ``as_library``.
    """
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def start():
        encoder = Encoder(model)
        decimal = list(map(str, range(encoder.library.get_piece_size())))

        def run(texts: list[str | None]) -> list[tuple]:
            return [(len(ids := encoder(t or "")), digest(",".join(map(decimal.__getitem__, ids))), digest(encoder.library.decode(ids)),
                     ids == encoder.library.encode(t or "")) for t in texts]
        return run
    return _map(docs, "text", start, "n_tokens bigint, ids_sha256 string, decoded_sha256 string, as_library boolean")
