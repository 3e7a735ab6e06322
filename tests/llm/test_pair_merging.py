import os
import random

from tokenizers import Tokenizer

from ridgeline.llm.pair_merging import encode_texts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_and_decoding_equal_the_tokenizers_library(spark):
    rng = random.Random(2)
    letters = "aaabcdeeeilnorst'AEIΣσİßéñ0159 \n\t\x1c　.,!-<|>́\U0001f600中"
    texts = [None, "", " ", "aaaaaaaa aaa", "<|startoftext|>Hi<|ENDOFTEXT|><|endoftext|> it's", "the theatre " * 30_000]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 300))) for _ in range(400)]
    library = Tokenizer.from_file(VOCABULARY)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, decoded int")
    rows = encode_texts(docs, VOCABULARY).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.token_ids == want and r.n_tokens == len(want)
        assert r.decoded == library.decode(want, skip_special_tokens=False)


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "one"), (1, "one"), (1, "one")], "doc_id long, text string")
    assert [r.n_tokens for r in encode_texts(docs, VOCABULARY, digests_only=True).collect()] == [1, 1, 1]
    assert encode_texts(docs.limit(0), VOCABULARY).count() == 0
