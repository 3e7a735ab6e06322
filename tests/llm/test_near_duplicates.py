import random

import numpy as np

from ridgeline.llm.near_duplicates import BUCKETS, ROWS_PER_BAND, band_keys, near_duplicates, shingle_set, sketch


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def brute_force(docs, n):
    """Smallest id reachable over links of similarity 0.8, all pairs compared."""
    sets = {i: shingles(t, n) for i, t in docs}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b) and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def made_up_corpus(seed):
    """Random words: loose documents, exact copies, and chains of small edits."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    docs = [[rng.choice(words) for _ in range(rng.randint(1, 120))] for _ in range(40)]
    for _ in range(160):
        d = list(rng.choice(docs))
        for _ in range(rng.randint(0, 5)):
            d[rng.randrange(len(d))] = rng.choice(words)
        docs.append(d)
    rng.shuffle(docs)
    return [(i, " ".join(d)) for i, d in enumerate(docs)]


def test_groups_equal_those_of_all_pairs(spark):
    docs = made_up_corpus(5) + [(1000, None), (1001, ""), (1002, " \n"), (1003, "One"), (1004, "one\t"), (1005, "x " * 50_000)]
    for n in (2, 5):
        want = brute_force(docs, n)
        got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), shingle_words=n).collect()
        assert {r.doc_id: r.component_id for r in got} == want
        assert {r.doc_id: r.n_shingles for r in got} == {i: len(shingles(t, n)) for i, t in docs}


def test_links_between_texts_of_one_template(spark):
    """Most texts are nearly, but not quite, similar enough, so bands hold many groups."""
    rng = random.Random(11)
    template = [f"t{i}" for i in range(200)]
    docs = []
    for i in range(150):
        text = list(template)
        for k in rng.sample(range(200), 13):
            text[k] = f"own{i}x{k}"
        docs.append((2 * i, " ".join(text)))
        if i % 3 == 0:
            text[rng.randrange(200)] = "edited"
            docs.append((2 * i + 1, " ".join(text)))
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in got} == brute_force(docs, 2)


def test_pair_that_shares_few_bands_with_many_other_texts(spark):
    """Two alike texts meet only in bands that lie apart, each among other texts."""
    rng = random.Random(2)
    same = [f"s{i}" for i in range(400)]
    keys = lambda words: band_keys(sketch(shingle_set(" ".join(words), 1)))
    while True:
        a, b = ([*same, *(f"{x}{rng.random()}" for _ in range(50))] for x in "ab")
        shared = np.flatnonzero(keys(a) == keys(b))
        apart = {int(j - i) % 32 for i in shared for j in shared}
        if 2 <= len(shared) <= 7 and not apart & {1, 5, 11}:
            break
    bucket = {w: int(shingle_set(w, 1)[0]) for w in same}
    docs = [(0, " ".join(a)), (1, " ".join(b))]
    for band in shared:
        first = [min((h, w) for w, h in bucket.items() if h * BUCKETS >> 64 == k)[1] for k in range(band * ROWS_PER_BAND, (band + 1) * ROWS_PER_BAND)]
        docs += [(len(docs) + i, " ".join([*first, *(f"o{band}x{i}x{k}" for k in range(4))])) for i in range(40)]
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), shingle_words=1).collect()
    assert {r.doc_id: r.component_id for r in got} == brute_force(docs, 1)


def test_repeated_and_missing_ids_and_clashing_columns(spark):
    text, other = "one two three four five six seven", "a wholly different line of words here"
    rows = [(7, text, 1), (7, text, 1), (7, other, 1), (None, text, 2), (None, None, 2), (3, other, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node int")
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()), key=str)
    assert got == sorted([(7, 3, 7), (7, 3, 7), (7, 3, 3), (None, 3, 7), (None, 0, None), (3, 3, 3)], key=str)


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
