import random

import numpy as np

from ridgeline.llm.repeated_passages import cut_passages, neighbours, repeated_passages


def made_up_corpus(seed):
    """Random words with long shared passages, some in many documents."""
    rng = random.Random(seed)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passages = [words(rng.randint(40, 130)) for _ in range(12)]
    docs = []
    for i in range(150):
        d = words(rng.randint(0, 100))
        for _ in range(rng.randint(0, 2)):
            d += (passages[0] if i % 3 == 0 else rng.choice(passages)) + words(rng.randint(0, 100))
        docs.append((i, " ".join(d)))
    return docs


def covered_by_brute_force(docs, n):
    """Word positions inside an n-word run that a document of smaller id has as well."""
    seen, out = set(), {}
    for i, text in docs:
        w = text.split()
        runs = [tuple(w[k : k + n]) for k in range(len(w) - n + 1)]
        if hit := {p for k, r in enumerate(runs) if r in seen for p in range(k, k + n)}:
            out[i] = hit
        seen.update(runs)
    return out


def test_every_later_copy_of_a_long_passage_is_found(spark):
    docs = made_up_corpus(3)
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(7)
    found, texts = {}, dict(docs)
    for r in repeated_passages(df).selectExpr("doc_id", "other_id", "inline(passages)").collect():
        assert r.other_id < r.doc_id and r.n_words >= 50
        a, b = texts[r.doc_id].split(), texts[r.other_id].split()
        assert a[r.first_word : r.first_word + r.n_words] == b[r.other_word : r.other_word + r.n_words]
        assert texts[r.doc_id][r.first_char : r.end_char].split() == a[r.first_word : r.first_word + r.n_words]
        found.setdefault(r.doc_id, set()).update(range(r.first_word, r.first_word + r.n_words))
    assert found == covered_by_brute_force(docs, 50)


def found_words(passages):
    """Word positions inside the passages, by document."""
    found = {}
    for r in passages.selectExpr("doc_id", "inline(passages)").collect():
        found.setdefault(r.doc_id, set()).update(range(r.first_word, r.first_word + r.n_words))
    return found


def test_passages_that_the_first_copy_lacks(spark):
    """Copies with many edits, so that most passages are whole in a few of them only."""
    rng = random.Random(7)
    original = [f"w{i}" for i in range(400)]
    docs = [(i, " ".join(f"e{i}x{k}" if rng.random() < 0.05 else w for k, w in enumerate(original))) for i in range(80)]
    # The first document has the shared words twice, each time in other surroundings.
    head, a, b = ([f"{x}{i}" for i in range(30)] for x in "hab")
    docs += [(100, " ".join([*head, *a, *head, *b])), (101, " ".join(["new", *head, *b])), (102, " ".join([*head, *a]))]
    # One and two words over and over, in runs of different lengths.
    docs += [(110 + i, " ".join([f"d{i}", *w * n])) for i, (w, n) in enumerate([(["la"], 60), (["la"], 130), (["tick", "tock"], 40), (["tick", "tock"], 90)])]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert found_words(repeated_passages(df)) == covered_by_brute_force(docs, 50)


def test_cutting_leaves_one_copy_and_all_other_text(spark):
    shared = " ".join(f"s{i}" for i in range(60))
    rows = [(1, f"before {shared} after", "a"), (2, f"some\n{shared.upper()}\nmore", "b"), (3, shared, None), (4, None, "c"), (None, shared, "d"), (5, "", "e"), (6, "To " * 400, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, head string")
    got = cut_passages(docs, repeated_passages(docs))
    assert got.columns == docs.columns
    assert {(r.doc_id, r.head): r.text for r in got.collect()} == {
        (1, "a"): rows[0][1], (2, "b"): "some\n \nmore", (3, None): "", (4, "c"): None, (None, "d"): shared, (5, "e"): "", (6, "f"): "To " * 400
    }


def test_no_rows(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_neighbours_in_the_sorted_suffixes():
    # Head 5 stands in two documents, head 7 in three, first with other next words.
    rows = [(1, 0, 9, 0), (5, 1, 3, 40), (5, 1, 8, 10), (6, 0, 2, 0), (7, 1, 6, 5), (7, 2, 4, 1), (7, 2, 4, 90), (7, 2, 5, 2), (8, 0, 1, 1), (9, 0, 1, 7), (9, 0, 2, 3)]
    got = neighbours(*np.array(rows).T).query("doc_id > 2 and doc_id != 9")
    assert sorted(map(tuple, got.to_numpy().tolist())) == [
        (4, 1, 4, -1, True), (4, 90, 4, -1, True), (5, 2, 4, 1, True), (6, 5, 4, 1, True), (6, 5, 4, 90, True), (6, 5, 6, -1, True), (8, 10, 3, 40, False)
    ]
