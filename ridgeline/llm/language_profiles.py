"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. The vector of three letters is
the product of their vectors, rotated by their places; a text is the sum over
its letter triples. A language's prototype is the sum over texts known to be in
it, and a text gets the language whose prototype has the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.hashing import mix

DIMENSIONS = 1024
#: Letter triples whose vectors a task remembers (1 KB each); beyond it, they are made anew.
REMEMBERED = 100_000
_NO_LETTER = regex.compile(r"\P{L}+")


class Profiles:
    """Makes text vectors; remembers the vectors of recent letter triples."""

    def __init__(self):
        self._rows: dict[int, int] = {}
        self._vectors = np.empty((0, DIMENSIONS), np.int8)

    @staticmethod
    def _letters(codes: np.ndarray) -> np.ndarray:
        """Random vectors that depend on the letter alone, so every machine makes the same."""
        words = np.arange(DIMENSIONS // 64, dtype=np.uint64)
        bits = mix(codes.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + mix(words + np.uint64(1)))
        return np.unpackbits(bits.astype("<u8").view(np.uint8), axis=1).astype(np.int8) * 2 - 1

    def _bind(self, triples: np.ndarray) -> np.ndarray:
        a, b, c = (self._letters(triples >> s & 0x1FFFFF) for s in (42, 21, 0))
        return np.roll(a, 2, axis=1) * np.roll(b, 1, axis=1) * c

    def vector(self, text: str | None) -> np.ndarray | None:
        """Unit vector of a text; None if it has no letter."""
        letters = _NO_LETTER.sub(" ", text or "").lower().strip()
        if not letters:
            return None
        codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        triples, counts = np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:], return_counts=True)
        keys = triples.tolist()
        if new := [k for k in keys if k not in self._rows]:
            if len(self._rows) + len(new) > REMEMBERED:
                self._rows, self._vectors, new = {}, self._vectors[:0], keys
            self._rows.update(zip(new, range(len(self._rows), len(self._rows) + len(new)), strict=True))
            self._vectors = np.concatenate([self._vectors, self._bind(np.array(new, np.int64))])
        total = counts.astype(np.float32) @ self._vectors[[self._rows[k] for k in keys]].astype(np.float32)
        return total / max(float(np.linalg.norm(total)), 1e-9)


def learn_prototypes(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", per_language: int = 2000) -> dict[str, np.ndarray]:
    """One unit vector per language, from about ``per_language`` texts of each.

    The texts are picked by a hash of the text, in proportion to how many
    different ones a language has; copies of a text count once. Null languages
    and texts without a letter teach nothing.
    What reaches the driver is one vector per language.
    """
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    key = F.xxhash64("text")
    sizes = known.select("lang", key.alias("key")).distinct().groupBy("lang").count()
    share = key.bitwiseAND(0xFFFFFF) / F.lit(float(1 << 24))
    picked = known.join(F.broadcast(sizes), "lang").where(share * F.col("count") < per_language).dropDuplicates(["lang", "text"])

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiles, sums = Profiles(), {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                if (v := profiles.vector(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + v
        if sums:
            yield pd.DataFrame({"lang": list(sums), "total": [v.astype(float) for v in sums.values()]})

    rows = (
        picked.select("lang", "text")
        .mapInPandas(bundle, "lang string, total array<double>")
        .select("lang", F.posexplode("total").alias("i", "x"))
        .groupBy("lang", "i")
        .agg(F.sum("x").alias("x"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("i", "x"))).alias("v"))
        .selectExpr("lang", "v.x AS v")
        .collect()
    )
    return {r.lang: np.array(r.v, np.float32) / max(float(np.linalg.norm(r.v)), 1e-9) for r in rows}


def predict_language(text: Column | str, prototypes: dict[str, np.ndarray]) -> Column:
    """Struct of ``lang``, the nearest prototype's, and ``score``, its cosine cut to 0 to 1.

    Of equally near prototypes, the first by name counts.
    ``und`` with score 0 for null, for a text without a letter, and if no
    language was learned.
    """
    langs = sorted(prototypes)
    matrix = np.stack([prototypes[x] for x in langs]) if langs else None

    @F.pandas_udf("lang string, score double")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        profiles = Profiles()
        for texts in parts:
            rows = []
            for text in texts:
                v = profiles.vector(text) if langs else None
                cosines = None if v is None else matrix @ v
                best = None if v is None else int(cosines.argmax())
                rows.append(("und", 0.0) if v is None else (langs[best], float(np.clip(cosines[best], 0, 1))))
            yield pd.DataFrame(rows, columns=["lang", "score"])

    return predict(text)
