"""Collocations: phrases of up to four words that occur more often than their parts suggest.

Most runs of words are unique and would only fill the shuffle. So words are counted
first, and those that are frequent in a language get a number. The texts are stored once
as these numbers. A longer run is then counted only if both runs inside it that are one
word shorter are frequent, since it cannot occur more often than they do. The words take
their place again in the few phrases that are left.

Each task holds the hashes of all frequent words, 16 bytes each.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ridgeline.llm.hashing import mix
from ridgeline.llm.slots import in_slots, slot_bits
from ridgeline.llm.stages import materialise

MAX_WORDS = 4
#: Scores are millionths, and the larger part's count weighs half.
SCALE = 2_000_000

#: A-Z become a-z, tabs spaces, and all marks and line ends that part a text full stops.
_NORMAL = bytes(46 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Bytes of text that are counted together; a longer text is taken alone.
_CHUNK = 1 << 21


def _chunks(batch: pd.DataFrame) -> Iterator[tuple[str, list[bytes]]]:
    """``(lang, words)`` for texts of one language at a time; full stops end the pieces."""
    for lang, texts in batch.groupby("lang")["text"]:
        held, size = [], 0
        for text in texts:
            held.append((text or b"").translate(_NORMAL).replace(b".", b" . "))
            size += len(held[-1])
            if size > _CHUNK:
                yield lang, [*b" . ".join(held).split(), b"."]
                held, size = [], 0
        yield lang, [*b" . ".join(held).split(), b"."]


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each word occurs; a null word stands for all words of the language."""
    for batch in batches:
        for lang, words in _chunks(batch):
            counts = Counter(words)
            del counts[b"."]
            yield pd.DataFrame(
                {"lang": lang, "word": [None, *(w.decode() for w in counts)], "n": [counts.total(), *counts.values()]}
            )


def _hashes(lang: str, words: Iterable[bytes]) -> np.ndarray:
    seed = xxhash.xxh3_64_intdigest(lang.encode())
    return np.frombuffer(b"".join(xxhash.xxh3_128_digest(w, seed) for w in words), "S16")


def _numbers(lang: str, words: Iterable[bytes], frequent: np.ndarray) -> np.ndarray:
    """The places of the words in the sorted hashes ``frequent``, which begin with an empty one; 0 for other words."""
    hashes = _hashes(lang, words)
    at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
    return np.where(frequent[at] == hashes, at, 0)


def _of_words(function, returns: str):
    """A column function of ``lang`` and ``word`` from one that takes a language and its words."""

    @F.pandas_udf(returns)
    def column(langs: pd.Series, words: pd.Series) -> pd.Series:
        parts = [pd.Series(function(lang, [w.encode() for w in of_lang]), of_lang.index) for lang, of_lang in words.groupby(langs)]
        return pd.concat(parts).reindex(words.index) if parts else pd.Series([], dtype=object)

    return column


def _slot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(mix(a.view(np.uint64)) + b.view(np.uint64))


@F.pandas_udf(LongType())
def _slot_key(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(_slot(a.to_numpy(np.int64), b.to_numpy(np.int64)).view(np.int64))


def _as_numbers(frequent):
    """Texts as packed 32-bit numbers of their words; one 0 stands for any rare words and ends of pieces in a row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, words in _chunks(batch):
                places = defaultdict(count().__next__)
                at = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
                numbers = _numbers(lang, places, frequent.value)[at].astype(np.uint32)
                needed = np.append(True, (numbers[1:] > 0) | (numbers[:-1] > 0))
                yield pd.DataFrame({"numbers": [zlib.compress(numbers[needed].tobytes(), 1)]})

    return run


def _runs(numbers: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``size`` words from the places ``at`` on: their first two words in one number, the next two in another."""
    w = [numbers[at + i] if i < size else np.zeros(len(at), np.int64) for i in range(MAX_WORDS)]
    return w[0] << 32 | w[1], w[2] << 32 | w[3]


def _count_runs(size: int, shorter):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for packed in (p for batch in batches for p in batch["numbers"]):
            numbers = np.append(np.frombuffer(zlib.decompress(packed), np.uint32).astype(np.int64), [0] * MAX_WORDS)
            at = np.flatnonzero(numbers)
            for i in range(1, size):
                at = at[numbers[at + i] > 0]
            if shorter:
                for step in (0, 1):
                    at = at[in_slots(shorter.value, _slot(*_runs(numbers, at + step, size - 1)))]
            a, b = _runs(numbers, at, size)
            ranks = [np.unique(x, return_inverse=True)[1] for x in (a, b)]
            _, first, n = np.unique(ranks[0] << 32 | ranks[1], return_index=True, return_counts=True)
            yield pd.DataFrame({"a": a[first], "b": b[first], "n": n})

    return run


def count_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = 30) -> DataFrame:
    """Frequent phrases of one to four words: ``lang``, ``words`` (an array), ``f`` and ``n``.

    ``f`` counts the phrase in its language, overlaps included, and ``n`` all
    words of the language. Phrases don't reach across ``.,;:!?`` and line ends.
    """
    given = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    share = docs.sparkSession.sparkContext.broadcast
    counted = materialise(
        given.mapInPandas(_count_words, "lang string, word string, n long")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("f"))
        .where(F.col("word").isNull() | (F.col("f") >= min_count))
    )
    totals = counted.where("word is null").select("lang", F.col("f").alias("n"))
    words = counted.where("word is not null")

    hashes = words.select(_of_words(lambda *of: _hashes(*of).tolist(), "binary")("lang", "word").alias("hash")).toArrow()["hash"]
    frequent = share(np.sort(np.array([b"", *hashes.to_pylist()], "S16")))
    number = _of_words(lambda *of: _numbers(*of, frequent.value), "long")
    numbered = words.select("lang", "word", number("lang", "word").alias("number"))

    coded = materialise(given.mapInPandas(_as_numbers(frequent), "numbers binary"))
    runs, shorter = [], None
    for size in range(2, MAX_WORDS + 1):
        counts = coded.mapInPandas(_count_runs(size, shorter), "a long, b long, n long")
        runs.append(materialise(counts.groupBy("a", "b").agg(F.sum("n").alias("f")).where(F.col("f") >= min_count)))
        shorter = share(slot_bits(runs[-1].select(_slot_key("a", "b").alias("key")), "key"))
    low = (1 << 32) - 1
    parts = [part for c in ("a", "b") for part in (F.shiftright(c, 32), F.col(c).bitwiseAND(low))]
    spelled = (
        reduce(DataFrame.unionAll, runs)
        .select("a", "b", "f", F.posexplode(F.array(*parts)).alias("at", "number"))
        .join(numbered, "number")
        .groupBy("a", "b", "f", "lang")
        .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
        .select("lang", F.col("words.word").alias("words"), "f")
    )
    return words.select("lang", F.array("word").alias("words"), "f").unionAll(spelled).join(totals, "lang")


def collocations(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = 30, inside_percent: int = 80
) -> DataFrame:
    """Phrases of two to four words with the score of their weakest cut.

    Returns ``lang`` (``und`` for null), ``phrase``, its count ``a``, the counts
    ``l`` and ``r`` of the two parts at the cut that scores lowest, all words
    ``n`` of the language, and ``score``, 2,000,000 a / (l + r) rounded down. Of
    cuts with the same score, the first counts.

    A phrase is left out if a longer one that holds it occurs at least
    ``inside_percent`` percent as often. A-Z count as a-z. Null and empty texts
    have no words; a corpus without frequent phrases gives no rows.
    """
    phrases = materialise(
        count_phrases(docs, lang_col, text_col, min_count).withColumn("phrase", F.array_join("words", " ")).withColumn("size", F.size("words"))
    )
    parts = phrases.select("lang", "phrase", "f")
    candidates = phrases.where("size > 1")
    join = lambda start, length: F.array_join(F.slice("words", start, length), " ")

    inside = [
        F.when((F.col("size") >= start + size - 1) & (F.col("size") > size), join(start, size))
        for size in range(2, MAX_WORDS)
        for start in range(1, MAX_WORDS - size + 2)
    ]
    covered = (
        candidates.where("size > 2")
        .select("lang", F.explode(F.array_compact(F.array(*inside))).alias("phrase"), "f")
        .groupBy("lang", "phrase")
        .agg(F.max("f").alias("longest_f"))
    )
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    kept = candidates.join(covered, ["lang", "phrase"], "left").where(
        F.col("longest_f").isNull() | (exact("longest_f") * 100 < exact("f") * inside_percent)
    )
    cuts = (
        kept.select("lang", "phrase", "words", "size", F.col("f").alias("a"), "n", F.explode(F.expr("sequence(1, size - 1)")).alias("cut"))
        .withColumn("left", join(F.lit(1), F.col("cut")))
        .withColumn("right", join(F.col("cut") + 1, F.col("size") - F.col("cut")))
        .join(parts.toDF("lang", "left", "l"), ["lang", "left"])
        .join(parts.toDF("lang", "right", "r"), ["lang", "right"])
        .withColumn("score", F.expr(f"CAST(a AS DECIMAL(20,0)) * {SCALE} DIV (CAST(l AS DECIMAL(20,0)) + r)"))
    )
    weakest = F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    return (
        cuts.groupBy("lang", "phrase", "a", "n")
        .agg(weakest)
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )
