"""Byte-pair encoding and decoding over an index of pair occurrences.

All distinct words of a block of texts are encoded together. An index maps each
mergeable pair of tokens to every place where it stands. The pair of lowest rank
is merged at all its places at once, the pairs beside them are entered in the
index, and the next rank follows.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of text that share one index; bounds memory however large a batch is.
BLOCK_CHARS = 16_000_000

#: Unicode white space, which separates words and is dropped.
_BLANK = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = regex.compile(rf"\n|'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_BLANK}\p{{L}}\p{{N}}]+")


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(other)) for b in range(256)]


class WordEncoder:
    """Vocabulary and merges of a lower-case word tokenizer file with ``</w>`` word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pieces = {i: t for t, i in (vocab | self.special).items()}
        spelled = [f"{pieces.get(i, '')} ".encode() for i in range(max(pieces) + 1)]
        #: Every token's piece and a space, in UTF-8, and the bounds of each.
        self.letters = np.frombuffer(b"".join(spelled), np.uint8)
        self.letter_bounds = np.cumsum([0, *map(len, spelled)])
        self._special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self._first = np.array([vocab[c] for c in _byte_letters()], np.int64)
        self._last = np.array([vocab[c + "</w>"] for c in _byte_letters()], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self._size = len(spelled)
        self._left, self._right, self._made = (np.array(x, np.int64) for x in zip(*((vocab[a], vocab[b], vocab[a + b]) for a, b in pairs), strict=True))
        if len(set(self._made.tolist())) < len(pairs):
            raise ValueError("two merges make one token, so ranks can't be applied in one ascending pass")
        keys = self._left * self._size + self._right
        self._rank_of = np.argsort(keys)
        self._keys = keys[self._rank_of]

    def split_runs(self, runs: list[str]) -> tuple[list[str], np.ndarray]:
        """Words of texts without line breaks, normalised and in order, and where each text ends."""
        joined = "".join(r + "\n" for r in runs)
        found, at = [], 0
        for m in self._special.finditer(joined):
            found += [*_plain_words(joined[at : m.start()]), m[0]]
            at = m.end()
        found += _plain_words(joined[at:])
        breaks = np.fromiter((w == "\n" for w in found), bool, len(found))
        return [w for w in found if w != "\n"], np.cumsum(~breaks)[breaks]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 where the vocabulary has no merge."""
        keys = left * self._size + right
        found = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[found] == keys, self._rank_of[found], -1)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after the other, and where each word ends among them."""
        if not words:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        raw = [w.encode() for w in words]
        ends = np.cumsum([len(r) for r in raw])
        data = np.frombuffer(b"".join(raw), np.uint8)
        token = self._first[data]
        token[ends - 1] = self._last[data[ends - 1]]
        # A special token is a whole word and stays as it is.
        for i in [i for i, w in enumerate(words) if w in self.special]:
            token[ends[i] - len(raw[i]) : ends[i]] = -1
            token[ends[i] - 1] = self.special[words[i]]
        places = np.arange(len(token))
        after, before = places + 1, places - 1
        after[ends - 1] = -1
        before[np.r_[0, ends[:-1]]] = -1
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(at: np.ndarray) -> None:
            """Add the pairs that start at these places to the lists of their ranks."""
            rank = self._ranks(token[at], token[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            starts = np.flatnonzero(np.diff(rank, prepend=-1))
            for r, a, b in zip(rank[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(at)]):
                if r not in index:
                    index[r] = []
                    heapq.heappush(active, r)
                index[r].append(at[a:b])

        enter(places[after >= 0])
        while active:
            r = heapq.heappop(active)
            at = _distinct(np.concatenate(index.pop(r)))
            left, right = self._left[r], self._right[r]
            at = at[(token[at] == left) & (after[at] >= 0)]
            at = at[token[after[at]] == right]
            if left == right:
                at = _apart(at, after)
            if not len(at):
                continue
            gone = after[at]
            token[at], token[gone] = self._made[r], -1
            follower = after[gone]
            after[at] = follower
            has = follower >= 0
            before[follower[has]] = at[has]
            front = before[at]
            enter(_distinct(np.concatenate([at[has], front[front >= 0]])))
        kept = token >= 0
        return token[kept], np.cumsum(kept)[ends - 1]


def _plain_words(text: str) -> list[str]:
    # One letter at a time, so a sigma at a word's end has no form of its own.
    return _WORD.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())


def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of the places of a doubled token, every second one in each run, from the left."""
    keep, taken = [], -1
    for p in at.tolist():
        if p != taken:
            keep.append(p)
            taken = int(after[p])
    return np.array(keep, np.int64)


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _blocks(texts: pd.Series) -> Iterator[slice]:
    """Slices of about BLOCK_CHARS characters; a longer text is a block of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= BLOCK_CHARS:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def encode_texts(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", digests_only: bool = False
) -> DataFrame:
    """Encode every text and decode the result again.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``token_ids``,
    ``decoded`` (the tokens' pieces, separated by spaces), and the SHA-256 of
    the ids as little-endian 32-bit integers and of the decoded text. With
    ``digests_only``, the ids and the decoded text are left out. Null counts as
    an empty text, which has no tokens. ``vocabulary`` is a tokenizer file that
    every executor can open.
    """
    columns = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["token_ids", "decoded"] * (not digests_only)
    types = {"doc_id": "long", "n_tokens": "long", "token_ids": "array<int>", "decoded": "string"}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            for part in _blocks(batch["text"]):
                yield _encoded(encoder, batch[part], columns)

    given = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return given.mapInPandas(run, ", ".join(f"{c} {types.get(c, 'string')}" for c in columns))


def _encoded(encoder: WordEncoder, batch: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    # No word spans a space, so each distinct run between spaces is looked at once.
    parts = pc.split_pattern(pa.array([(t or "").replace("\n", " ") for t in batch["text"]], pa.string()), " ")
    runs = parts.flatten().dictionary_encode()
    where, bounds = runs.indices.to_numpy(), parts.offsets.to_numpy()
    words, run_ends = encoder.split_runs(runs.dictionary.to_pylist())
    distinct = pa.array(words, pa.string()).dictionary_encode()
    tokens, ends = encoder.encode(distinct.dictionary.to_pylist())
    tokens, word_bounds = _gather(tokens, np.r_[0, ends], distinct.indices.to_numpy())
    run_bounds = word_bounds[np.r_[0, run_ends]]
    rows = []
    for i, doc_id in enumerate(batch["doc_id"]):
        ids = _gather(tokens, run_bounds, where[bounds[i] : bounds[i + 1]])[0].astype("<u4")
        decoded = _gather(encoder.letters, encoder.letter_bounds, ids)[0][:-1].tobytes()
        row = [doc_id, len(ids), sha256(ids.tobytes()).hexdigest(), sha256(decoded).hexdigest()]
        rows.append(row if len(columns) == 4 else [*row, ids.astype(np.int32), decoded.decode()])
    return pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})


def _gather(values: np.ndarray, bounds: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches ``bounds[p]`` to ``bounds[p + 1]`` of ``values`` one after the other, and their bounds."""
    starts = bounds[picks]
    out = np.zeros(len(picks) + 1, np.int64)
    np.cumsum(bounds[picks + 1] - starts, out=out[1:])
    return values[np.repeat(starts - out[:-1], np.diff(out)) + np.arange(out[-1])], out


def _distinct(places: np.ndarray) -> np.ndarray:
    places = np.sort(places)
    return places[np.diff(places, prepend=-1) > 0]
