import random
import re
from collections import Counter, defaultdict

from ridgeline.llm.phrases import collocations, count_phrases


def plainly(docs, min_count, percent):
    """Every phrase counted by itself, every cut and every longer phrase tried."""
    f, n = defaultdict(Counter), Counter()
    for text, lang in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    rows = set()
    for lang, counts in f.items():
        often = {p: a for p, a in counts.items() if a >= min_count}
        for p, a in often.items():
            within = lambda q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
            if len(p) > 1 and not any(100 * b >= percent * a for q, b in often.items() if within(q)):
                cuts = [(2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                rows.add((lang, " ".join(p), a, counts[p[:k]], counts[p[k:]], n[lang], score))
    return rows


def test_phrases_equal_plain_counts(spark):
    rng = random.Random(8)
    words = [*"abcdefgh", "É", "é", "New", "YORK", "\x00", "\xa0", "x\x1cy"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r"]
    docs = [("".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randrange(80))), rng.choice(["en", "fr", None])) for _ in range(150)]
    docs += [("the big red house " * 9, "en")] * 5 + [(None, "en"), ("", None), (" .,", "de"), ("go " * 20_000, "de")]
    df = spark.createDataFrame([(t, g, 1) for t, g in docs], "text string, lang string, n int").repartition(5)
    for min_count, percent in ((5, 80), (30, 80), (2, 50)):
        got = [tuple(r) for r in collocations(df, min_count=min_count, inside_percent=percent).collect()]
        assert len(got) == len(set(got))
        assert set(got) == plainly(docs, min_count, percent)
    assert collocations(df.limit(0)).count() == 0


def test_no_words_are_shuffled_with_longer_runs(spark, monkeypatch):
    """Only single words may be sent as text; longer runs, which are many, go as numbers."""
    schemas, given = [], type(spark.range(1)).mapInPandas
    monkeypatch.setattr(type(spark.range(1)), "mapInPandas", lambda df, f, schema, *a: schemas.append(schema) or given(df, f, schema, *a))
    df = spark.createDataFrame([("the big red house", "en")] * 30, "text string, lang string")
    found = {(" ".join(r.words), r.f, r.n) for r in count_phrases(df).collect()}
    words = "the big red house".split()
    assert found == {(" ".join(words[i:j]), 30, 120) for i in range(4) for j in range(i + 1, 5)}
    assert max(schema.count("string") for schema in schemas) == 2
