import hashlib
import math
import random
import re
import zlib
from collections import Counter

from ridgeline.llm.importance_resampling import resample_towards, run_crcs

TEXTS = [
    None, "", " .,-", "One", "one TWO", "a1 b2-c3_d4", "été  x \U0001f600é", "x" * 70_000 + " y z", "w " * 3000, "\x00a\x7fb\x80c Ünder"
]


def runs(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_every_run_has_the_crc_of_its_own_text():
    rng = random.Random(1)
    for text in [*TEXTS, *("".join(rng.choices("abC é\n-", k=200)) for _ in range(50))]:
        words, expected = runs(text)
        n, crcs = run_crcs(text)
        assert n == len(words)
        assert crcs.tolist() == [zlib.crc32(r.encode()) for r in expected]


def plainly(docs, target, percent):
    count = lambda texts: Counter(zlib.crc32(r.encode()) % 10000 for t in texts for r in runs(t)[1])
    s, t = count(text for _, text in docs), count(target)
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    rows = []
    for i, text in docs:
        words, features = runs(text)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(zlib.crc32(r.encode()) % 10000) for r in features)
        rows.append((i, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words)))
    order = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    ranks = {id(r): k for k, r in enumerate(order[: len(order) * percent // 100], 1)}
    return Counter((*r[:4], ranks.get(id(r))) for r in rows)


def test_draw_equals_a_plain_one(spark):
    rng = random.Random(2)
    docs = list(enumerate(TEXTS)) + [(i, " ".join(f"w{rng.randrange(300)}" for _ in range(rng.randrange(60)))) for i in range(20, 320)]
    docs += [docs[-1], (7, docs[-2][1]), (None, docs[-3][1])]
    target = [" ".join(f"w{rng.randrange(40)}" for _ in range(30)) for _ in range(20)] + [None]
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, weight string")
    aims = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (5, 40):
        assert Counter(map(tuple, resample_towards(df, aims, percent=percent).collect())) == plainly(docs, target, percent)
    assert resample_towards(df.limit(0), aims).count() == 0
    assert Counter(map(tuple, resample_towards(df, aims.limit(0)).collect())) == plainly(docs, [], 5)
