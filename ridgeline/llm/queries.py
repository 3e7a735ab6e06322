"""The corpus operators applied to the tables of one folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.benchmark_leaks import benchmark_leaks
from ridgeline.llm.chat_snapshots import maximal_conversations
from ridgeline.llm.importance_resampling import resample_towards
from ridgeline.llm.language_profiles import learn_prototypes, predict_language
from ridgeline.llm.main_text import extract_main_text, extract_visible_text
from ridgeline.llm.near_duplicates import near_duplicates
from ridgeline.llm.pair_merging import encode_texts
from ridgeline.llm.phrases import collocations
from ridgeline.llm.quality_rules import apply_quality_rules
from ridgeline.llm.repeated_passages import repeated_passages
from ridgeline.llm.secret_scan import FORMS, find_secrets
from ridgeline.llm.stages import materialise
from ridgeline.llm.token_lengths import length_histogram, token_count
from ridgeline.llm.url_filter import Rule, judge_urls, word_counts

#: Sites whose pages are always or never taken; the longest fitting rule counts.
URL_RULES = [
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of the quality rules for every document."""
    return apply_quality_rules(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "quality.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate group, by two-word shingles at 80 percent."""
    groups = near_duplicates(_table(spark, folder, "documents"), shingle_words=2, percent=80)
    return groups.selectExpr("doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return repeated_passages(_table(spark, folder, "documents"), min_words=50)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its tokens and of their decoding.

    The tokenizer files are read from the folder in ``TOKENIZER_DIR``.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_texts(_table(spark, folder, "documents"), vocabulary, digests_only=True)


def leaked_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain an item of the benchmark, exactly or edited."""
    return benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", extract_main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from learning."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", "text", "lang", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)).alias("held_out")
    )
    prototypes = learn_prototypes(docs.where("not held_out"))
    predicted = docs.select("doc_id", "held_out", predict_language("text", prototypes).alias("p"))
    return predicted.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL; words are counted in the visible text of all pages."""
    pages = _table(spark, folder, "pages")
    lexicon = materialise(word_counts(pages.select(extract_visible_text("html"))))
    return judge_urls(pages, URL_RULES, lexicon)


def tokens_per_context(spark: SparkSession, folder: str) -> DataFrame:
    """What each context limit holds of the documents, in byte-level tokens.

    The tokenizer files are read from the folder in ``TOKENIZER_DIR``.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return length_histogram(_table(spark, folder, "documents").select(token_count("text", ranks).alias("n_tokens")))


def chat_training_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Rendered conversations that no longer log continues."""
    return maximal_conversations(_table(spark, folder, "conversations"))


def top_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language that stick together most."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = collocations(_table(spark, folder, "documents")).withColumn("rank", F.row_number().over(best)).where("rank <= 2000")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, with counts and a digest of those told by their form."""
    found = _table(spark, folder, "documents").select("doc_id", find_secrets("text").alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    by_form = F.filter("found", lambda s: s.kind.isin(*FORMS))
    return found.select(
        "doc_id", *map(count, FORMS), F.sha2(listed(by_form), 256).alias("base_sha256"), listed("found").alias("spans")
    )


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Five percent of the documents, drawn by their likeness to the benchmark's texts."""
    return resample_towards(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
