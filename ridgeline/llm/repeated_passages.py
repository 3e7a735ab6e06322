"""Passages that several documents share, found with a sparse suffix array.

Only the suffixes that start at content-selected positions are kept: those whose
first words have the smallest hash of their surroundings. Two documents that
share a long passage select the same positions in it. The suffixes are sorted by
the hashes of their next words, so that those with the longest common start are
neighbours, and the match of two neighbours is extended left and right over the
texts. What stands around the shared words but not in the neighbour is then
looked up in all other documents by the hashes of whole windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.hashing import SPACE, sliding, window_hashes, word_hashes
from ridgeline.llm.slots import in_slots, only_listed, slot_bits
from ridgeline.llm.stages import materialise

_WORD = re.compile(f"[^{SPACE}]+")


def selected_suffixes(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the kept suffixes, and the hashes of their first and their next ``min_words // 2`` words.

    Every run of ``min_words`` words holds at least one of them with all its
    first words, and selects it by those words alone. The second hash is 0 where
    the text ends before.
    """
    head = min_words // 2
    hashes = window_hashes(words, head)
    width = min_words - head + 1
    if len(hashes) < width:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    smallest = sliding(hashes, width, np.minimum)
    # A position is selected if it is the smallest of any window around it.
    edge = np.zeros(width - 1, np.uint64)
    chosen = hashes == sliding(np.r_[edge, smallest, edge], width, np.maximum)
    # Of a word repeated over and over, the first two positions are enough.
    same = hashes[1:] == hashes[:-1]
    chosen[2:] &= ~(same[1:] & same[:-1])
    at = np.flatnonzero(chosen)
    return at, hashes[at], np.r_[hashes[head:], np.zeros(head, np.uint64)][at]


def _heads(min_words: int):
    """How often each head stands in a batch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            heads = [selected_suffixes(word_hashes(text), min_words)[1] for text in batch["text"]]
            keys, n = np.unique(np.concatenate([np.empty(0, np.uint64), *heads]), return_counts=True)
            yield pd.DataFrame({"head": keys.view(np.int64), "n": n})

    return run


def _suffixes(min_words: int, repeated):
    """The kept suffixes whose head may stand in several places."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            parts = [selected_suffixes(word_hashes(text), min_words) for text in batch["text"]]
            at, head, following = map(np.concatenate, zip(*parts, strict=True))
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(p[0]) for p in parts])
            rows = pd.DataFrame({"head": head.view(np.int64), "following": following.view(np.int64), "doc_id": ids, "at": at})
            yield rows[in_slots(repeated.value, head)]

    return run


def neighbours(head: np.ndarray, following: np.ndarray, doc: np.ndarray, at: np.ndarray) -> pd.DataFrame:
    """Pair each of the sorted suffixes with the nearest one before it that is in another document.

    The later document of a pair is ``doc_id``. ``crowded`` tells that more than
    two suffixes have this head, so that others may share what the neighbour
    lacks; then a suffix without a neighbour in an earlier document is listed too,
    with a negative ``other_at``. At both ends of the rows, where more may follow
    in another task, heads count as crowded.
    """
    i = np.arange(len(head))
    new = np.r_[True, (head[1:] != head[:-1]) | (following[1:] != following[:-1]) | (doc[1:] != doc[:-1])]
    start = np.maximum.accumulate(np.where(new, i, 0))
    # Of several places in the neighbour, its first.
    before = start[np.maximum(start - 1, 0)]
    paired = (start > 0) & (head[before] == head) & (doc[before] != doc)
    padded = np.r_[head[:1], head[:1], head, head[-1:], head[-1:]]
    crowded = (padded[:-4] == head) | ((padded[1:-3] == head) & (padded[3:-1] == head)) | (padded[4:] == head)

    later = paired & (doc > doc[before])
    turned = paired & ~later
    alone = crowded & ~later
    join = lambda *parts: np.concatenate(parts)
    return pd.DataFrame(
        {
            "doc_id": join(doc[later], doc[before[turned]], doc[alone]),
            "at": join(at[later], at[before[turned]], at[alone]),
            "other": join(doc[before[later]], doc[turned], doc[alone]),
            "other_at": join(at[before[later]], at[turned], np.full(alone.sum(), -1)),
            "crowded": join(crowded[later], crowded[turned], crowded[alone]),
        }
    )


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    # One task's share of the sorted suffixes, four numbers each.
    rows = [b for b in batches if len(b)]
    if rows:
        yield neighbours(*(np.concatenate([b[c].to_numpy() for b in rows]) for c in ("head", "following", "doc_id", "at")))


def _with_first(places: DataFrame, key: str) -> DataFrame:
    """Add to each of ``places(key, doc_id, at)`` the first that has its key, if several documents have it.

    Places in that first document itself are left out.
    """
    first = (
        places.groupBy(key)
        .agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last"))
        .where("first.doc_id < last")
        .select(key, F.col("first.doc_id").alias("other"), F.col("first.at").alias("other_at"))
    )
    # Stored, so that the join can split the rows of a key that a third of all documents share.
    return places.join(materialise(first), key).where("doc_id > other")


def common_runs(a: np.ndarray, b: np.ndarray, shift: int, min_words: int) -> list[tuple[int, int]]:
    """``(start, length)`` in ``a`` of the maximal runs with ``a[i] == b[i - shift]``."""
    start, stop = max(0, shift), min(len(a), len(b) + shift)
    if stop - start < min_words:
        return []
    equal = a[start:stop] == b[start - shift : stop - shift]
    turns = np.flatnonzero(np.diff(np.r_[False, equal, False].astype(np.int8)))
    return [(int(s) + start, int(e - s)) for s, e in turns.reshape(-1, 2) if e - s >= min_words]


def shared_runs(a: np.ndarray, b: np.ndarray, places: list[tuple[int, int]], min_words: int) -> list[tuple[int, int, int]]:
    """Extend common heads, given by their ``(start in a, start in b)``, to runs ``(start in a, length, start in b)``.

    A head inside a run that is already found is not extended again.
    """
    runs, tried, end = [], set(), 0
    for at, other_at in sorted(places):
        if at - other_at not in tried and at + min_words // 2 > end:
            tried.add(at - other_at)
            found = common_runs(a, b, at - other_at, min_words)
            runs += [(s, n, s - at + other_at) for s, n in found]
            end = max([end, *(s + n for s, n in found if s <= at < s + n)])
    return runs


def _extend(min_words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, other, places, text, other_text in zip(
                *(batch[c] for c in ("doc_id", "other", "places", "text", "other_text")), strict=True
            ):
                a = word_hashes(text)
                pairs = [(p["at"], p["other_at"]) for p in places if p["other_at"] >= 0]
                passages = shared_runs(a, word_hashes(other_text), pairs, min_words) if pairs else []
                at, windows = unmatched_windows(a, passages, [p["at"] for p in places if p["crowded"]], min_words)
                if passages or len(at):
                    chars = np.array([m.span() for m in _WORD.finditer(text)])
                    listed = [dict(zip(PASSAGE, (s, n, o, int(chars[s, 0]), int(chars[s + n - 1, 1])), strict=True)) for s, n, o in passages]
                    rows.append((doc, other, listed, windows.view(np.int64), at, chars[at, 0], chars[at + min_words - 1, 1]))
            out = pd.DataFrame(rows, columns=["doc_id", "other_id", "passages", "window", "at", "first_char", "end_char"])
            yield out.astype(dict.fromkeys(out.columns[2:], object))

    return run


def _join_windows(min_words: int):
    """Overlapping windows with the same distance to their copies are one passage."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for hits in batch["hits"]:
                passages = []
                for shift, at, first_char, end_char in sorted((h["shift"], h["at"], h["first_char"], h["end_char"]) for h in hits):
                    last = passages[-1] if passages else None
                    if last and last["first_word"] - last["other_word"] == shift and at <= last["first_word"] + last["n_words"]:
                        last |= {"n_words": at + min_words - last["first_word"], "end_char": end_char}
                    else:
                        passages.append(dict(zip(PASSAGE, (at, min_words, at - shift, first_char, end_char), strict=True)))
                out.append(passages)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "other_id": batch["other"], "passages": pd.Series(out, batch.index, object)})

    return run


def unmatched_windows(
    words: np.ndarray, runs: list[tuple[int, int, int]], heads: list[int], min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows that hold one of the ``heads``, given by their starts, but are in no run."""
    if not heads:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes, head = window_hashes(words, min_words), min_words // 2
    near, matched = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    # A word repeated over and over gives the same head again at the next places.
    firsts = window_hashes(words, head)
    turns = np.r_[np.flatnonzero(firsts[1:] != firsts[:-1]), len(firsts) - 1]
    for at, last in zip(heads, turns[np.searchsorted(turns, heads)].tolist(), strict=True):
        near[max(0, at + head - min_words) : last + 1] = True
    for start, length, _ in runs:
        matched[start : start + length - min_words + 1] = True
    at = np.flatnonzero(near & ~matched)
    return at, hashes[at]


#: What is known of a passage, all whole numbers.
PASSAGE = ("first_word", "n_words", "other_word", "first_char", "end_char")
_PASSAGES = f"passages array<struct<{', '.join(f'{c}: long' for c in PASSAGE)}>>"


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """Passages of ``min_words`` words or more that also stand in a document of smaller id.

    Returns one row per pair of documents, ``doc_id`` and ``other_id``, with their
    ``passages``: where each starts in ``doc_id`` and in the other, in words, its
    length in words, and its range ``[first_char, end_char)`` in the text of
    ``doc_id``. The document with the
    smallest id is a passage's first home; every later one is listed.
    Case of A-Z and the kind of white space make no difference.

    Every word of a passage is in a listed one, but not every pair of documents
    that share it is listed: a passage is looked up in the neighbour in the
    sorted suffixes, and the windows of ``min_words`` words that this one lacks
    in the first document that has them.

    Null and short texts have no passages. Rows without an id take no part,
    and repetition within one document is not reported.
    """
    given = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    # Most heads stand in one place only; they are left out before anything is sorted.
    counts = given.mapInPandas(_heads(min_words), "head long, n long").groupBy("head").agg(F.sum("n").alias("n"))
    repeated = docs.sparkSession.sparkContext.broadcast(slot_bits(counts.where("n > 1"), "head"))
    # Stored, since sorting reads it twice.
    suffixes = materialise(given.mapInPandas(_suffixes(min_words, repeated), "head long, following long, doc_id long, at long"))

    # The order goes down to single suffixes, so a head of very many documents spans several tasks.
    order = ["head", "following", "doc_id", "at"]
    pairs = materialise(
        suffixes.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInPandas(_neighbours, "doc_id long, at long, other long, other_at long, crowded boolean")
        .groupBy("doc_id", "other")
        .agg(F.collect_set(F.struct("at", "other_at", "crowded")).alias("places"))
    )
    texts = only_listed(given, "doc_id", pairs)
    compared = pairs.where("doc_id <> other")
    others = only_listed(given, "doc_id", compared, "other").select(F.col("doc_id").alias("other"), F.col("text").alias("other_text"))
    with_texts = (
        compared.join(texts, "doc_id")
        .join(others, "other")
        .select("doc_id", "other", "places", "text", "other_text")
        .union(pairs.where("doc_id = other").join(texts, "doc_id").select("doc_id", "other", "places", "text", F.lit(None).cast("string")))
    )
    found = materialise(
        with_texts.mapInPandas(
            _extend(min_words),
            f"doc_id long, other_id long, {_PASSAGES}, window array<long>, at array<int>, first_char array<int>, end_char array<int>",
        )
    )
    windows = found.select("doc_id", F.explode(F.arrays_zip("window", "at", "first_char", "end_char")).alias("w")).select("doc_id", "w.*")
    elsewhere = (
        _with_first(windows, "window")
        .groupBy("doc_id", "other")
        .agg(F.collect_set(F.struct((F.col("at") - F.col("other_at")).alias("shift"), "at", "first_char", "end_char")).alias("hits"))
        .mapInPandas(_join_windows(min_words), f"doc_id long, other_id long, {_PASSAGES}")
    )
    return (
        found.where(F.size("passages") > 0)
        .select("doc_id", "other_id", "passages")
        .union(elsewhere)
        .groupBy("doc_id", "other_id")
        .agg(F.array_sort(F.flatten(F.collect_list("passages"))).alias("passages"))
    )


def cut_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the listed passages; what stands around a cut is joined by a space."""

    # Columns of docs may have any name, so the added ones get a free one.
    free = "_" * (1 + max(map(len, docs.columns)))
    cuts = passages.groupBy(F.col("doc_id").alias(f"{free}id")).agg(F.flatten(F.collect_list("passages")).alias(f"{free}cuts"))

    @F.pandas_udf("string")
    def cut(text: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([None if r is None else _without(t, r) for t, r in zip(text, ranges, strict=True)], dtype=object)

    # Only texts with a cut are sent to Python.
    text = F.when(F.col(f"{free}cuts").isNotNull(), F.col(text_col))
    joined = docs.join(cuts, F.col(id_col) == F.col(f"{free}id"), "left")
    return joined.withColumn(text_col, F.coalesce(cut(text, f"{free}cuts"), text_col)).select(*[f"`{c}`" for c in docs.columns])


def _without(text: str, ranges) -> str:
    parts, at = [], 0
    for r in sorted(ranges, key=lambda r: (r["first_char"], r["end_char"])):
        parts.append(text[at : max(at, r["first_char"])].strip(" \t\r\f\v"))
        at = max(at, r["end_char"])
    parts.append(text[at:].strip(" \t\r\f\v"))
    return " ".join(p for p in parts if p)
