"""Documents drawn by their likeness to a target collection of texts.

Runs of one to three words are hashed into a fixed number of buckets by their
CRC-32. A bucket that is more frequent in the target than in the documents gains,
a rarer one loses; a document's weight is the sum over its runs. Random noise on
the weights turns "take the highest" into sampling by importance.

Each text is scanned once. It leaves the CRC of everything before and up to each
word; the CRC of any run follows from two of these, since the part before the run
can be shifted past it in GF(2) and cancelled.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.stages import materialise
from ridgeline.operators.keys import dense_surrogate_key

BUCKETS = 10_000
MAX_WORDS = 3

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz"
#: Per byte: digits, letters (as lower case) and all bytes of non-ASCII characters stay, the rest separates words.
_NORMAL = bytes(b if b >= 128 or b in _KEPT else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def _shift_tables() -> np.ndarray:
    """``[level, n, k, v]``: the CRC register with byte ``v`` at place ``k``, moved on by ``n * 64**level`` zero bytes."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = (step >> 1) ^ np.where(step & 1, np.uint32(0xEDB88320), np.uint32(0))
    start = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    tables = np.empty((6, 64, 4, 256), np.uint32)
    move = lambda c: (c >> np.uint32(8)) ^ step[c & 255]
    for level in range(len(tables)):
        tables[level, 0] = start
        for n in range(1, 64):
            tables[level, n] = move(tables[level, n - 1])
        move = lambda c, level=level: _moved(tables[level, 1], _moved(tables[level, 63], c))
    return tables


def _moved(table: np.ndarray, c: np.ndarray) -> np.ndarray:
    return table[0][c & 255] ^ table[1][(c >> 8) & 255] ^ table[2][(c >> 16) & 255] ^ table[3][c >> 24]


_SHIFT = _shift_tables()


def shifted(crc: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Each CRC's share in the CRC of its text followed by ``n`` more bytes."""
    for table in _SHIFT:
        d = n & 63
        crc = (
            table[d, 0, crc & 255] ^ table[d, 1, (crc >> 8) & 255] ^ table[d, 2, (crc >> 16) & 255] ^ table[d, 3, crc >> 24]
        )
        n = n >> 6
        if not n.any():
            break
    return crc


def run_crcs(text: str | None) -> tuple[int, np.ndarray]:
    """Number of words, and the CRC-32 of every run of one to three words joined by a space."""
    words = (text or "").encode("utf-8", "replace").translate(_NORMAL).split()
    if not words:
        return 0, np.empty(0, np.uint32)
    # The running CRC after "a", "a ", "a b", "a b ", ...
    pieces = [b" "] * (2 * len(words) - 1)
    pieces[::2] = words
    running = np.fromiter(accumulate(pieces, lambda crc, piece: zlib.crc32(piece, crc), initial=0), np.uint32, len(pieces) + 1)
    before, after = running[::2], running[1::2]
    size = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(size + 1) - 1
    start = end - size
    orders = range(min(MAX_WORDS, len(words)))
    first = np.concatenate([np.arange(len(words) - n) for n in orders])
    last = np.concatenate([np.arange(n, len(words)) for n in orders])
    return len(words), after[last] ^ shifted(before[first], end[last] - start[first])


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            counts += np.bincount(run_crcs(text)[1] % BUCKETS, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pd.DataFrame({"bucket": used, "n": counts[used]})


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many runs of all texts fall in each bucket; only these 10,000 sums leave the cluster."""
    counted = texts.select(F.col(text_col).alias("text")).mapInPandas(_count, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares in target and source, rounded down."""
    s_all, t_all = float(source.sum()), float(target.sum())
    ratio = [(t + 1.0) * (s_all + BUCKETS) / ((s + 1.0) * (t_all + BUCKETS)) for s, t in zip(source.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def _weigh(gains: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                n_words, crcs = run_crcs(text)
                rows.append((n_words, len(crcs), int(gains[crcs % BUCKETS].sum())))
            out = pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], index=batch.index)
            yield pd.concat([batch["doc_id"], out], axis=1)

    return run


def resample_towards(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Draw ``percent`` of the documents, preferring those that read like ``target``'s texts.

    Returns a row per document: ``doc_id``, ``n_features`` (its word runs),
    ``weight``, ``score`` (weight plus noise fixed by ``seed`` and the id) and
    ``rank``, 1 for the highest score; null if the document is not drawn. Ties
    go to the smaller id. Only documents of ``min_words`` words or more can be
    drawn, and the share is taken of these.

    Null and wordless texts have no features and weigh 0. Rows that repeat an id
    are ranked each for itself; a null id counts as an empty one in the noise.
    An empty target has even shares in all buckets.
    """
    given = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    gains = bucket_gains(bucket_counts(given), bucket_counts(target))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    # Stored, since range partitioning reads the scores twice.
    scored = materialise(
        given.mapInPandas(_weigh(gains), "doc_id long, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
        .withColumn("short", F.col("n_words") < min_words)
        .withColumn("descending", -F.col("score"))
    )
    drawn = scored.where("not short").count() * percent // 100
    placed = dense_surrogate_key(scored, ["short", "descending", "doc_id"], "place")
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
