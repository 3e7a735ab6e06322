"""URL filter: explicit rules first, then naive Bayes over the words in a URL.

Host names run words together. Each host part is split into its most probable
words under a unigram model (Viterbi); a multinomial naive Bayes model that has
learned from the URLs with a rule then judges the others by the words of host
and path.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longest word looked for inside a host name.
LONGEST_WORD = 20
#: Size of the naive Bayes model; words are hashed into so many features.
FEATURES = 1 << 16
#: The pages of a host are dealt over so many keys when they get its words.
SPREAD = 32


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host and all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty without a ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def word_counts(text: DataFrame) -> DataFrame:
    """``(word, n)`` over the single string column of ``text``, in lower case."""
    words = F.explode(F.split(F.lower(F.col(text.columns[0])), r"[^\p{L}\p{N}]+")).alias("word")
    return text.select(words).where("word <> ''").groupBy("word").agg(F.count("*").alias("n"))


def segment(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most probable split of ``name`` into words; unknown stretches cost more per letter."""
    best = [(0.0, 0)] + [(-math.inf, 0)] * len(name)
    for end in range(1, len(name) + 1):
        for start in range(max(0, end - LONGEST_WORD), end):
            word = name[start:end]
            # An unknown word is ten times rarer with each letter.
            p = math.log(counts[word] / total) if word in counts else -math.log(total) - 2.3 * len(word)
            best[end] = max(best[end], (best[start][0] + p, start))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def segment_names(names: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(name, words)`` for each distinct ``name``.

    Only the words that occur inside a name are brought to it, by a join, so
    the lexicon may be of any size.
    """
    total = lexicon.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
    starts = F.sequence(F.lit(1), F.length("name"))
    lengths = F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name")))
    parts = F.array_distinct(F.flatten(F.transform(starts, lambda s: F.transform(lengths, lambda n: F.substring("name", s, n)))))
    names = names.where("name <> ''").select("name").distinct()

    @F.pandas_udf("array<string>")
    def split(name: pd.Series, known: pd.Series, total: pd.Series) -> pd.Series:
        return pd.Series(
            [segment(x, {w["word"]: w["n"] for w in k if w["word"]}, t + 1) for x, k, t in zip(name, known, total, strict=True)]
        )

    return (
        names.select("name", F.explode(parts).alias("word"))
        .join(lexicon, "word", "left")
        .groupBy("name")
        .agg(F.collect_list(F.when(F.col("n").isNotNull(), F.struct("word", "n"))).alias("known"))
        .join(F.broadcast(total))
        .select("name", split("name", "known", "total").alias("words"))
    )


def judge_urls(pages: DataFrame, rules: list[Rule], lexicon: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every URL.

    Returns one row per input row: ``page_id``, ``host``, ``path``, the longest
    fitting ``rule`` (null if none fits) and the ``verdict``, the rule's or else
    the model's. ``lexicon`` has ``word`` and ``n``, its count. The model learns
    from all URLs that have a rule; with verdicts of one kind only, it gives that
    one, and with none it allows. URLs that both verdicts fit equally well are
    allowed, and of equally probable splits of a host name the one with the
    shorter last word counts. Null URLs and those without ``://`` have an
    empty host and path.
    """
    given = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    host, path = url_parts(F.col("url"))
    urls = given.select("page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    ruled = urls.withColumn("by_rule", rule_for(F.col("host"), F.col("path"), rules))
    verdicts = sorted(r[0] for r in ruled.where("by_rule is not null").select("by_rule.verdict").distinct().collect())
    out = ["page_id", "host", "path", F.col("by_rule.rule").alias("rule")]
    if len(verdicts) < 2:
        return ruled.select(*out, F.coalesce("by_rule.verdict", F.lit(verdicts[0] if verdicts else "allow")).alias("verdict"))

    hosts = ruled.select("host").distinct()
    names = hosts.select("host", F.posexplode(F.split("host", r"[^\p{L}\p{N}]+")).alias("i", "name"))
    words = segment_names(names, lexicon)
    host_words = (
        names.join(words, "name")
        .groupBy("host")
        .agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("i", "words"))), lambda x: x["words"])).alias("host_words"))
    )
    # Numbers in paths count as one word, whatever they are.
    path_words = F.filter(F.split(F.regexp_replace(F.lower("path"), r"\d+", "0"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    tokens = F.concat(
        F.transform(F.coalesce("host_words", F.array().cast("array<string>")), lambda w: F.concat(F.lit("host "), w)),
        F.transform(path_words, lambda w: F.concat(F.lit("path "), w)),
    )
    # A single host may have a third of all pages.
    spread = host_words.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    dealt = ruled.withColumn("part", F.pmod(F.xxhash64("page_id", "path"), F.lit(SPREAD)).cast("int"))
    featured = HashingTF(inputCol="tokens", outputCol="features", numFeatures=FEATURES).transform(
        dealt.join(spread, ["host", "part"], "left").withColumn("tokens", tokens)
    )
    label = F.when(F.col("by_rule.verdict") == verdicts[1], 1.0).otherwise(0.0)
    model = NaiveBayes(modelType="multinomial").fit(featured.where("by_rule is not null").select("features", label.alias("label")))
    chosen = F.when(F.col("prediction") == 1.0, verdicts[1]).otherwise(verdicts[0])
    return model.transform(featured).select(*out, F.coalesce("by_rule.verdict", chosen).alias("verdict"))
