"""Test items that stand in training documents, also edited or paraphrased.

Short word runs of the test items are looked up in every document. Runs that are
rare for their item count as seeds; documents with enough seeds of one item are
aligned with it by the Smith-Waterman method, which scores the best local match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.hashing import SPACE, window_hashes, word_hashes
from ridgeline.llm.slots import only_listed
from ridgeline.llm.stages import materialise

SEED_WORDS = 3
#: Share of an item's words that may be edited before its seeds can be too few.
EDITS = 0.25
#: A seed may be so many times as frequent as its item's median run.
RARE = 4
#: Slots of the filter that documents are tested against before runs are shuffled.
SLOTS = 1 << 22


def alignment_score(text: np.ndarray, item: np.ndarray) -> tuple[float, int]:
    """Best local alignment of two word sequences, and the text position after it.

    A matching word counts 1; a different, missing or added word costs 1. The
    sum is divided by the item's length, so a whole copy scores 1.
    """
    columns = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        fresh = np.maximum(row - 1, 0)
        fresh[1:] = np.maximum(fresh[1:], row[:-1] + np.where(text == word, 1, -1))
        # Words added in the text: each one after the best start costs 1.
        row = np.maximum.accumulate(fresh + columns) - columns
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best / len(item), end


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for item_id, text in zip(batch["item_id"], batch["text"], strict=True):
            runs = window_hashes(word_hashes(text), SEED_WORDS)
            yield pd.DataFrame({"item_id": item_id, "run": runs.view(np.int64), "item_at": np.arange(len(runs)), "n_runs": len(runs)})


def _hits(slots):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        taken = np.unpackbits(np.frombuffer(slots.value, np.uint8)).astype(bool)
        for batch in batches:
            if batch.empty:
                continue
            found = []
            for text in batch["text"]:
                runs = window_hashes(word_hashes(text), SEED_WORDS)
                at = np.flatnonzero(taken[(runs & np.uint64(SLOTS - 1)).astype(np.int64)])
                found.append((runs[at], at))
            runs, places = zip(*found, strict=True)
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(at) for at in places])
            yield pd.DataFrame({"doc_id": ids, "run": np.concatenate(runs).view(np.int64), "at": np.concatenate(places)})

    return run


def _aligned(min_score: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, item_id, starts, text, item_text in zip(
                *(batch[c] for c in ("doc_id", "item_id", "starts", "text", "item_text")), strict=True
            ):
                words, item = word_hashes(text), word_hashes(item_text)
                slack = int(len(item) * EDITS) + 1
                best, end = 0.0, 0
                # Seeds whose surroundings overlap are aligned as one stretch.
                starts = np.sort(np.asarray(starts))
                for part in np.split(starts, np.flatnonzero(np.diff(starts) > len(item) + 2 * slack) + 1):
                    low = max(0, int(part[0]) - slack)
                    score, at = alignment_score(words[low : int(part[-1]) + len(item) + slack], item)
                    if score > best:
                        best, end = score, low + at
                if best >= min_score:
                    rows.append((doc_id, item_id, best, end))
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "end_word"])

    return run


def _short_texts(df: DataFrame) -> DataFrame:
    """``df`` with ``words`` instead of ``text``, for texts with at least one word but too few for a seed."""
    word, space = f"[^{SPACE}]++", f"[{SPACE}]"
    short = f"^{space}*+{word}(?:{space}++{word}){{0,{SEED_WORDS - 2}}}+{space}*+\\z"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.filter(F.split(F.translate("text", upper, upper.lower()), f"{space}+"), lambda w: w != "")
    return df.where(F.col("text").rlike(short)).withColumn("words", words).drop("text")


def benchmark_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Pairs of a document and a test item that it contains, exactly or edited.

    ``items`` has ``item_id`` and ``text``. Returns ``doc_id``, ``item_id``,
    ``score`` (1 for a whole copy; each edited word costs about 2 of the item's
    words) and ``end_word``, the document's word after the passage.

    Case of A-Z and white space make no difference. Null and empty texts match
    nothing; rows without an id take no part. Items of fewer than three words
    stand in many texts by chance, so they match only documents that consist of
    them. Rows that repeat an id are taken as parts of one document or item. Of
    passages in a text with the same score, the first one counts.
    """
    spark = docs.sparkSession
    given = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    tests = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null").distinct()
    runs = materialise(tests.mapInPandas(_runs, "item_id long, run long, item_at long, n_runs long"))
    # The filter has a fixed size; a larger benchmark only lets more runs through it.
    slots = np.zeros(SLOTS, bool)
    slots[[r.slot for r in runs.select(F.col("run").bitwiseAND(SLOTS - 1).alias("slot")).distinct().toLocalIterator()]] = True
    taken = spark.sparkContext.broadcast(np.packbits(slots).tobytes())
    known = runs.select("run").distinct()
    hits = materialise(given.mapInPandas(_hits(taken), "doc_id long, run long, at long").join(known, "run"))

    counted = runs.join(hits.groupBy("run").agg(F.count("*").alias("n")), "run")
    usual = counted.groupBy("item_id").agg(F.percentile("n", F.lit(0.5)).alias("usual"))
    rare = counted.join(usual, "item_id").where(F.col("n") <= RARE * F.col("usual"))
    # An edited word spoils three runs at most, and runs that aren't rare are missing too.
    needed = rare.groupBy("item_id").agg(
        F.greatest(F.lit(1), F.count("*") - F.ceil(SEED_WORDS * EDITS * (F.max("n_runs") + SEED_WORDS - 1))).alias("needed")
    )
    candidates = materialise(
        hits.join(rare.select("run", "item_id", "item_at"), "run")
        .groupBy("doc_id", "item_id")
        .agg(F.count_distinct("item_at").alias("seeds"), F.collect_set(F.col("at") - F.col("item_at")).alias("starts"))
        .join(needed, "item_id")
        .where("seeds >= needed")
        .select("doc_id", "item_id", "starts")
    )
    aligned = (
        candidates.join(tests.withColumnRenamed("text", "item_text"), "item_id")
        .join(only_listed(given, "doc_id", candidates), "doc_id")
        .mapInPandas(_aligned(min_score), "doc_id long, item_id long, score double, end_word long")
    )
    whole = (
        _short_texts(given)
        .join(_short_texts(tests), "words")
        .select("doc_id", "item_id", F.lit(1.0).alias("score"), F.size("words").cast("long").alias("end_word"))
    )
    return (
        aligned.union(whole)
        .groupBy("doc_id", "item_id")
        .agg(F.max_by(F.struct("score", "end_word"), F.struct("score", "end_word")).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )
