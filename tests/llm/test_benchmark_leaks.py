import random

import numpy as np

from ridgeline.llm.benchmark_leaks import alignment_score, benchmark_leaks

COMMON = "the of and to in is that it".split()


def made_up(rng, n):
    return [rng.choice(COMMON) if rng.random() < 0.5 else f"w{rng.randrange(4000)}" for _ in range(n)]


def plain_score(text, item):
    """The alignment table, cell by cell."""
    h = [[0] * (len(text) + 1) for _ in range(len(item) + 1)]
    for i, x in enumerate(item, 1):
        for j, y in enumerate(text, 1):
            h[i][j] = max(0, h[i - 1][j - 1] + (1 if x == y else -1), h[i - 1][j] - 1, h[i][j - 1] - 1)
    return max(map(max, h)) / len(item)


def test_score_equals_the_plain_table():
    rng = np.random.default_rng(1)
    for _ in range(100):
        text, item = rng.integers(0, 5, rng.integers(1, 30)), rng.integers(0, 5, rng.integers(1, 20))
        assert alignment_score(text, item)[0] == plain_score(text.tolist(), item.tolist())


def test_copies_and_edited_copies_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(4)
    items = [made_up(rng, rng.randint(15, 60)) for _ in range(20)]
    docs, want = [(0, None), (1, ""), (None, " ".join(items[0])), (2, "the of and")], set()
    for i in range(3, 203):
        d = made_up(rng, rng.randint(0, 400))
        if i % 2:
            # One item leaks into many documents; the others into a few.
            k = 0 if i % 3 else rng.randrange(len(items))
            copy = list(items[k])
            for at in rng.sample(range(len(copy)), len(copy) // 10 * (i % 4 == 1)):
                copy[at] = f"edit{rng.randrange(99)}"
            at = rng.randint(0, len(d))
            d[at:at] = copy
            want.add((i, k))
        docs.append((i, " ".join(d).upper()))
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, run int")
    tests = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)] + [(99, None), (None, "a b c d"), (98, "the")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(df, tests).collect()} == want
    # Items of one or two words match whole texts only.
    short = [(1, "The"), (2, " the\n"), (3, "the end"), (4, "THE\tEND\n\n"), (5, "the end of"), (6, " "), (7, None), (8, "th\u00e9"), (9, "an end")]
    few = spark.createDataFrame([(1, "the"), (2, "The end"), (3, ""), (4, None)], "item_id long, text string")
    found = benchmark_leaks(spark.createDataFrame(short, "doc_id long, text string"), few)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 1.0, 1), (2, 1, 1.0, 1), (3, 2, 1.0, 2), (4, 2, 1.0, 2)]
    assert benchmark_leaks(df.limit(0), tests).count() == 0
    assert benchmark_leaks(df, tests.limit(0)).count() == 0
