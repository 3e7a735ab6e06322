"""Token totals for every context limit from one histogram of encoded lengths."""

from __future__ import annotations

import base64
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: How the rank files' tokenizers cut a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


#: White space too long for the tokenizer's own search; all of it but the last character is one piece.
_LONG_SPACE = regex.compile(r"\s{10000,}")


@lru_cache(maxsize=2)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _length(encoding, text: str | None) -> int:
    """Tokens of a text, long white space counted apart."""
    count, at = 0, 0
    for m in _LONG_SPACE.finditer(text or ""):
        end = m.end() - (m.end() < len(text))
        count += len(encoding.encode_ordinary(text[at : m.start()])) + len(encoding._encode_single_piece(text[m.start() : end]))
        at = end
    return count + len(encoding.encode_ordinary((text or "")[at:]))


def token_count(text: Column | str, rank_file: str) -> Column:
    """Tokens of a text under a ``.tiktoken`` rank file that every executor can open; 0 for null."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encoding = _encoding(rank_file)
        return texts.map(lambda t: _length(encoding, t)).astype("int64")

    return count(text)


def length_histogram(lengths: DataFrame, length_col: str = "n_tokens") -> DataFrame:
    """One row per distinct length ``n_tokens``, with what a context of that length holds.

    ``n_docs`` documents have this length and ``docs_up_to`` this or a shorter
    one, which is the share ``quantile`` of all. ``truncated_tokens`` is the
    corpus total if every document is cut to this length, ``tokens_lost`` what
    the cut takes, and ``total_tokens`` the total without one. Null lengths are
    left out; no rows give no rows.
    """
    counts = lengths.where(F.col(length_col).isNotNull()).groupBy(F.col(length_col).cast("long").alias("n_tokens")).agg(F.count("*").alias("n_docs"))
    # One row per distinct length, so the table can't outgrow the longest text.
    everything = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    up_to = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    tokens = F.col("n_tokens") * F.col("n_docs")
    return (
        counts.withColumn("docs_up_to", F.sum("n_docs").over(up_to))
        .withColumn("_docs", F.sum("n_docs").over(everything))
        .withColumn("_tokens_up_to", F.sum(tokens).over(up_to))
        .withColumn("total_tokens", F.sum(tokens).over(everything))
        .withColumn("truncated_tokens", F.col("_tokens_up_to") + F.col("n_tokens") * (F.col("_docs") - F.col("docs_up_to")))
        .select(
            "n_tokens",
            "n_docs",
            "docs_up_to",
            (F.col("docs_up_to") / F.col("_docs")).alias("quantile"),
            "truncated_tokens",
            (F.col("total_tokens") - F.col("truncated_tokens")).alias("tokens_lost"),
            "total_tokens",
        )
    )
