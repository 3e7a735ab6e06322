"""Text quality rules: a threshold table compiled into one projection.

Every measure is a built-in column expression, so the rules run inside the scan
without user functions or a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words, as a character class.
SPACE = r"\x20\x09-\x0D"
WINDOW = 5
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that was for with as are be this have from at by it on not or an "
    "der die das und zu den mit von ist nicht ein eine dem im als auf für sich des auch es "
    "le la les des et un une du est que qui dans pour pas sur par au avec plus ce en ne "
    "el los las del y que por una con para su se lo al como no de o a"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes if ``low <= measure <= high``; a missing bound always holds."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


#: Ratios are per word, but for repeated lines, which are per line with a word.
RULES = (
    Rule("too_short", "n_words", low=10),
    Rule("odd_word_length", "mean_word_chars", low=2, high=16),
    Rule("symbols", "symbol_ratio", high=0.1),
    Rule("exclamations", "exclamation_ratio", high=0.3),
    Rule("no_stop_words", "stop_word_ratio", low=0.02),
    Rule("stutters", "stutter_ratio", high=0.3),
    Rule("repeated_lines", "dup_line_ratio", high=0.5),
)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it occurs."""
    return F.transform(F.array(value), use)[0]


def _count(text: Column, character: str) -> Column:
    """How many characters of ``text`` match the character class ``character``."""
    return F.regexp_count(text, F.lit(character)).cast("long")


def _repeat_words(words: Column) -> Column:
    """Words inside a window of five words that occurs twice or more in the text."""
    n = F.size(words)

    windows = F.transform(F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(*[words[i + k] for k in range(WINDOW)]))

    def covered(starts: Column) -> Column:
        # Each start covers the words up to the next start, five at most.
        return F.aggregate(
            F.transform(
                starts,
                lambda s, i: F.when(i + 1 < F.size(starts), F.least(F.lit(WINDOW), F.get(starts, i + 1) - s)).otherwise(
                    F.lit(WINDOW)
                ),
            ),
            F.lit(0),
            lambda a, b: a + b,
        )

    def repeated_starts(found: Column) -> Column:
        """Start positions of windows whose hash stands beside an equal one once sorted."""
        pairs = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(
            pairs,
            lambda p: F.sort_array(
                F.transform(
                    F.filter(
                        F.transform(
                            p,
                            lambda x, i: F.struct(
                                x["i"].alias("i"),
                                (
                                    F.coalesce(F.get(p, i - 1)["h"] == x["h"], F.lit(False))
                                    | F.coalesce(F.get(p, i + 1)["h"] == x["h"], F.lit(False))
                                ).alias("again"),
                            ),
                        ),
                        lambda x: x["again"],
                    ),
                    lambda x: x["i"],
                )
            ),
        )

    def count(found: Column) -> Column:
        # Most texts repeat nothing; the cheap distinct count tells.
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(
            _let(repeated_starts(found), covered)
        )

    return F.when(n < WINDOW, F.lit(0)).otherwise(_let(windows, count)).cast("long")


def text_measures(text: Column) -> Column:
    """A struct of counts over the whole text; zeros for null.

    Words are runs of characters other than ASCII white space. ``word_chars``
    counts their code points, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` lines with a word that equal an earlier line, and
    ``n_repeat_words`` words inside a five-word window found twice or more.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda s: s.rlike(f"[^{SPACE}]"))
    return _let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            (F.length(text) - _count(text, f"[{SPACE}]")).alias("word_chars"),
            _count(text, f"[{SYMBOLS}]").alias("n_symbols"),
            _count(text, "!").alias("n_exclamations"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
            _let(
                lines,
                lambda s: F.struct(
                    F.size(s).cast("long").alias("n"),
                    (F.size(s) - F.size(F.array_distinct(s))).cast("long").alias("dup"),
                ),
            ).alias("lines"),
            F.size(F.filter(w, lambda x, i: (i > 0) & (x == F.get(w, i - 1)))).cast("long").alias("n_stutters"),
            _repeat_words(w).alias("n_repeat_words"),
        ),
    )


def apply_quality_rules(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with a struct column ``quality``: counts, ``failed`` rule names and two verdicts.

    ``base_failed`` holds for texts of fewer than ten words and for texts with
    more than 20 repeated words in a hundred. ``kept`` is true if the base
    holds and no rule fails. Null and empty texts have zero counts and are not
    kept. An input column named ``quality`` is replaced.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "quality"]
    # One expression, so a filter on the verdict measures each text once: Spark
    # moves the filter below a projection and repeats there what it refers to.
    return docs.select(*columns, _let(text_measures(F.col(text_col)), lambda m: _verdict(m, rules)).alias("quality"))


def keep_good_texts(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` without those that fail a rule; its columns may have any name."""
    return docs.where(_let(text_measures(F.col(text_col)), lambda m: _verdict(m, rules))["kept"])


def _verdict(m: Column, rules: tuple[Rule, ...]) -> Column:
    """The ``quality`` struct of a text with the measures ``m``."""

    def ratio(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    n_words = m["n_words"]
    measures = {
        "n_words": n_words,
        "mean_word_chars": ratio(m["word_chars"], n_words),
        "symbol_ratio": ratio(m["n_symbols"], n_words),
        "exclamation_ratio": ratio(m["n_exclamations"], n_words),
        # One is added, so that a short text without stop words can pass.
        "stop_word_ratio": ratio(m["n_stop_words"] + 1, n_words),
        "stutter_ratio": ratio(m["n_stutters"], n_words),
        "dup_line_ratio": ratio(m["lines"]["dup"], m["lines"]["n"]),
    }
    breaks = []
    for rule in rules:
        value, broken = measures[rule.measure], F.lit(False)
        if rule.low is not None:
            broken = broken | (value < rule.low)
        if rule.high is not None:
            broken = broken | (value > rule.high)
        breaks.append(F.when(broken, F.lit(rule.name)))
    base_failed = (n_words < 10) | (100 * m["n_repeat_words"] > 20 * n_words)
    failed = F.array_compact(F.array(*breaks)) if breaks else F.array().cast("array<string>")
    return F.struct(
        n_words.alias("n_words"),
        m["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"),
        m["lines"]["dup"].alias("n_dup_lines"),
        m["n_repeat_words"].alias("n_repeat_words"),
        failed.alias("failed"),
        base_failed.alias("base_failed"),
        (~base_failed & (F.size(failed) == 0)).alias("kept"),
    )
