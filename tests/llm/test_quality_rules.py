import re
from collections import Counter

from ridgeline.llm.quality_rules import apply_quality_rules

# Texts are made up for the tests.
PROSE = "The cat sat on the mat and looked at the rain for a while before it went to sleep in the old chair."
TEXTS = [
    None,
    "",
    " \t\n\r ",
    "one two three",
    PROSE,
    PROSE + "\n" + PROSE,
    "a b c d e f a b c d e f g h",
    "x " * 40,
    "naïve café \U0001f600 # * $ % & | < > the end of the line\n\nthe end\nthe end\n \nthe end",
    "AMAZING!! OFFER!! FOR!! YOU!! AND!! THE!! WHOLE!! FAMILY!! TODAY!! ONLY!! HERE!!",
    "alpha | beta | gamma | delta | epsilon | zeta | eta | theta | iota | kappa | lambda",
    "word " * 3 + "z" * 200_000,
]


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(covered),
        len(words) < 10 or 100 * len(covered) > 20 * len(words),
    )


def test_counts_equal_a_plain_count_over_the_text(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = apply_quality_rules(docs).select("doc_id", "quality.*").collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == expected(TEXTS[r.doc_id]), TEXTS[r.doc_id]


def test_prose_is_kept_and_junk_is_not(spark):
    docs = spark.createDataFrame([(i, TEXTS[i], "x") for i in (0, 1, 4, 7, 9, 10)], "doc_id long, text string, quality string")
    kept = {r.doc_id: r.quality.kept for r in apply_quality_rules(docs).collect()}
    assert kept == {0: False, 1: False, 4: True, 7: False, 9: False, 10: False}


def test_no_rows(spark):
    assert apply_quality_rules(spark.createDataFrame([], "text string")).count() == 0
