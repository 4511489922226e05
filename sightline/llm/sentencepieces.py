"""SentencePiece encoding and decoding of whole documents with a given BPE model.

No piece reaches across a space, so a text is a sequence of independent words. The
distinct words of a batch form a lattice: every substring up to the longest piece is an
edge if the piece table has it. Edges are found by one equi-join of hashes. A fold over
all words at once then joins, in each word, the neighbours whose edge scores best, until
no edge is left. That is how BPE models are defined; the highest total score, as for
unigram models, would give other ids.

Documents are encoded where they are read, without a shuffle. Characters without a
piece become byte pieces. Decoding restores every text, but for the model's own space mark, which
comes back as a space. Null texts have null
ids, empty texts have none. Repeated rows are encoded each on their own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from sightline.llm.tables import read

SPACE = "▁"
MODEL_NAME = "piece_bpe_32k.model"
REMEMBERED_WORDS = 200_000
CHUNK_CHARS = 500_000
_NONE = np.int64(1 << 40)


@dataclass
class Pieces:
    """A model's piece table."""

    pieces: list[str]
    scores: np.ndarray
    plain: np.ndarray  # not a control, unknown or byte piece
    unknown: int
    memory: dict[str, bytes] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        ids = np.flatnonzero(self.plain)
        texts = [self.pieces[i] for i in ids]
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", t) for t in texts):
            raise ValueError("pieces that reach across spaces or lines are not supported")
        self.longest = max(map(len, texts))
        starts = np.cumsum([0, *map(len, texts)])
        sums, powers = _sums("".join(texts))
        self.index = pd.Index(_hashes(sums, powers, starts[:-1], starts[1:]))
        self.ids = ids
        # equal scores share a rank: then the leftmost pair is joined first
        self.ranks = np.unique(-self.scores[ids], return_inverse=True)[1].astype(np.int64)
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if re.fullmatch("<0x[0-9A-F]{2}>", p)}
        self.content = [
            bytes([int(p[3:5], 16)]) if i in self.bytes.values() else p.replace(SPACE, " ").encode() if self.plain[i] else b""
            for i, p in enumerate(self.pieces)
        ]

    def __reduce__(self) -> tuple:
        return Pieces, (self.pieces, self.scores, self.plain, self.unknown)


def load_pieces(model: str | None = None) -> Pieces:
    """The piece table of a model file, by default the one in ``$TOKENIZER_DIR``."""
    from sentencepiece import SentencePieceProcessor

    found = SentencePieceProcessor(model_file=model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME))
    ids = range(found.vocab_size())
    special = [found.is_control(i) or found.is_unknown(i) or found.is_byte(i) or found.is_unused(i) for i in ids]
    return Pieces(
        [found.id_to_piece(i) for i in ids], np.array([found.get_score(i) for i in ids]), ~np.array(special), found.unk_id()
    )


_BASE = 0x9E3779B97F4A7C15


def _sums(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of a polynomial over the code points, and the powers of its base's inverse."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.full(len(codes) + 1, base, dtype=np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return np.concatenate([[np.uint64(0)], np.cumsum(codes * tables[0][:-1])]), tables[1]


def _hashes(sums: np.ndarray, powers: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    x = (sums[ends] - sums[starts]) * powers[starts] + (ends - starts).astype(np.uint64)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def encode_words(words: list[str], table: Pieces) -> list[bytes]:
    """Each word's piece ids as int32 bytes."""
    text = "".join(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    word = np.repeat(np.arange(len(words)), lengths)
    room = bounds[word + 1] - np.arange(len(text))
    sums, powers = _sums(text)
    edges = np.full((len(text), table.longest + 1), -1, dtype=np.int32)  # row of the piece table by start and length
    for n in range(1, table.longest + 1):
        start = np.flatnonzero(room >= n)
        edges[start, n] = table.index.get_indexer(_hashes(sums, powers, start, start + n))
    start, size, word = np.arange(len(text)), np.ones(len(text), dtype=np.int64), word.copy()
    finished: list[tuple[np.ndarray, ...]] = []
    while len(start):
        joined = np.minimum(size[:-1] + size[1:], table.longest + 1)
        fits = (word[:-1] == word[1:]) & (joined <= table.longest)
        edge = np.where(fits, edges[start[:-1], np.where(fits, joined, 0)], -1)
        order = np.append(np.where(edge >= 0, table.ranks[edge], _NONE), _NONE) * len(start) + np.arange(len(start))
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        best = np.minimum.reduceat(order, first)
        going = best < _NONE * len(start)
        left = best[going] % len(start)
        alive = np.repeat(going, np.diff(np.append(first, len(start))))
        finished.append((word[~alive], start[~alive], size[~alive]))
        size[left] += size[left + 1]
        alive[left + 1] = False
        start, size, word = start[alive], size[alive], word[alive]
    word, start, size = (np.concatenate(x) for x in zip(*finished, strict=True)) if finished else (word, start, size)
    edge = edges[start, size]
    ids = np.where(edge >= 0, table.ids[edge], -1).astype(np.int32)
    order = np.argsort(start, kind="stable")
    word, start, ids = word[order], start[order], ids[order]
    cuts = np.searchsorted(word, np.arange(len(words) + 1))
    out = [ids[a:b].tobytes() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
    for i in np.unique(word[ids < 0]).tolist():  # characters without a piece
        parts: list[int] = []
        for at, piece in zip(start[cuts[i] : cuts[i + 1]].tolist(), ids[cuts[i] : cuts[i + 1]].tolist(), strict=True):
            raw = [] if piece >= 0 else text[at].encode("utf-8", "replace")
            parts += [piece] if piece >= 0 else [table.bytes.get(b, table.unknown) for b in raw]
        out[i] = np.array(parts, dtype=np.int32).tobytes()
    return out


_WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


def encode_texts(texts: list[str], table: Pieces) -> list[np.ndarray]:
    """Piece ids per text. Frequent words are remembered between calls, up to a fixed number."""
    split = [_WORDS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
    memory = table.memory
    new = list(set().union(*split).difference(memory))
    known = memory | dict(zip(new, encode_words(new, table), strict=True)) if new else memory
    ids = [np.frombuffer(b"".join(map(known.__getitem__, words)), dtype=np.int32) for words in split]
    memory.update((w, known[w]) for w in new[: max(0, REMEMBERED_WORDS - len(memory))])
    return ids


def encode(docs: DataFrame, table: Pieces, *columns: str) -> DataFrame:
    """``doc_id``, ``text`` and the given other ``columns`` of ``docs``, which hold no nulls, with ``token_ids``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chars = batch["text"].str.len().fillna(0).cumsum() // CHUNK_CHARS
            for _, part in batch.groupby(chars, sort=False):
                ids = iter(encode_texts([t for t in part["text"] if t is not None], table))
                yield part.assign(token_ids=[None if t is None else next(ids) for t in part["text"]])

    rows = docs.select(F.col("doc_id").cast("string"), "text", *columns)
    return rows.mapInPandas(run, StructType([*rows.schema, StructField("token_ids", ArrayType(IntegerType()))]))


def decode(encoded: DataFrame, table: Pieces) -> DataFrame:
    """``encoded`` with ``decoded``: the texts that ``token_ids`` stand for."""
    content = table.content

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        # the space before the first word is the model's own
        return pd.Series([None if x is None else b"".join([content[i] for i in x.tolist()])[1:].decode("utf-8", "replace") for x in ids])

    return encoded.withColumn("decoded", text("token_ids"))


def encoded_documents(docs: DataFrame, *columns: str, model: str | None = None) -> DataFrame:
    """``doc_id``, the given ``columns``, ``n_tokens, token_ids, restored`` (the ids decode to the text) per document."""
    table = load_pieces(model)
    return decode(encode(docs, table, *columns), table).select(
        F.col("doc_id").cast("long"),
        *columns,
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.col("decoded").eqNullSafe(F.col("text")).alias("restored"),
    )


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document."""
    return encoded_documents(read(spark, root, "documents", "doc_id", "text"))
