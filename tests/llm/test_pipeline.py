import random

import corpus_pipeline

# Texts are made up for the test.
STOPS = "the of and to in is that it for with".split()


def test_each_stage_takes_out_its_share_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(8)
    text = lambda n: [rng.choice(STOPS) if i % 3 == 0 else f"word{rng.randrange(9**6)}" for i in range(n)]
    clean = [text(80) for _ in range(30)]
    item, passage = text(30), text(70)
    docs = [" ".join(t) for t in clean]
    docs += ["!! ".join(text(40)), None, "", " ".join(clean[3][:-1])]
    docs += [" ".join(text(50) + item), " ".join(text(60) + passage), " ".join(passage + text(60))]
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(docs)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    out = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, folder).collect()}
    assert out.keys() == {*range(30), 35, 36}
    assert out[36] < out[35]
