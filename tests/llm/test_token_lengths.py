import os

import tiktoken

from ridgeline.llm.token_lengths import _encoding, length_histogram, token_count

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_every_limit_equals_a_count_over_all_lengths(spark):
    lengths = [0, 0, 3, 3, 3, 7, 20_000, 1, 7]
    df = spark.createDataFrame([(n, 1) for n in [*lengths, None]], "n_tokens long, n_docs int")
    rows = length_histogram(df).collect()
    assert [r.n_tokens for r in rows] == sorted(set(lengths))
    for r in rows:
        cut = sum(min(n, r.n_tokens) for n in lengths)
        assert (r.n_docs, r.docs_up_to) == (lengths.count(r.n_tokens), sum(n <= r.n_tokens for n in lengths))
        assert (r.truncated_tokens, r.tokens_lost, r.total_tokens) == (cut, sum(lengths) - cut, sum(lengths))
        assert r.quantile == r.docs_up_to / len(lengths)
    assert length_histogram(df.limit(0)).count() == 0


def test_token_counts(spark):
    texts = [None, "", "One text.", "été \U0001f600", "a b " * 20_000, "a" + "\n" * 20_000 + " b", " " * 20_000]
    assert isinstance(_encoding(RANKS), tiktoken.Encoding)
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string").orderBy("i")
    got = [r[0] for r in df.select(token_count("text", RANKS)).collect()]
    assert got == [len(_encoding(RANKS).encode_ordinary(t or "")) for t in texts]


def test_very_long_white_space(spark):
    df = spark.createDataFrame([(" " * 1_000_000,), ("\n" * 1_000_000 + "end",)], "text string")
    assert all(r[0] > 0 for r in df.select(token_count("text", RANKS)).collect())
