import os

import numpy as np
from pyspark.sql import functions as F

from ridgeline.llm.language_profiles import learn_prototypes, predict_language


def test_held_out_texts_get_their_language(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    prototypes = learn_prototypes(docs.where(~held_out), per_language=100)
    rows = docs.where(held_out).select("lang", predict_language("text", prototypes).alias("p")).collect()
    assert sum(r.lang == r.p.lang for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r.p.score <= 1 for r in rows)


def test_texts_without_letters_and_empty_tables(spark):
    texts = [None, "", "123 _ !?", "½ ² ① Ⅷ", "ab", "a" * 300_000]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, lang string, score int")
    for known in (docs, docs.limit(0), docs.withColumn("lang", F.lit(None).cast("string"))):
        prototypes = learn_prototypes(known)
        got = [r.p.lang for r in docs.select(predict_language("text", prototypes).alias("p")).collect()]
        assert got == ["und"] * 4 + (["x"] * 2 if prototypes else ["und"] * 2)


def test_copies_of_a_text_teach_once(spark):
    rows = [("en", "the sun and the moon"), ("en", "rain in the evening"), ("de", "der Mond und die Sonne")]
    once = spark.createDataFrame(rows, "lang string, text string")
    often = spark.createDataFrame(rows + rows[:1] * 500, "lang string, text string")
    # With 502 rows and two texts, a bound of 10 still takes both.
    few, many = learn_prototypes(once), learn_prototypes(often, per_language=10)
    assert few.keys() == many.keys() == {"de", "en"}
    assert all(np.allclose(few[x], many[x], atol=1e-6) for x in few)
