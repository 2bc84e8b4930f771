import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    # Invented words; the address belongs to a reserved domain.
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choices("aeioulmnrst", k=rng.randrange(2, 9))) for _ in range(n))
    texts = [prose(90) for _ in range(30)]
    passage = prose(20)
    texts += [texts[3] + " end", "too short", None, prose(60) + " " + passage + " " + prose(60), prose(80) + " write to someone@mail.example"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long, kept string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns, name
    left = {r.doc_id: r for r in docs.collect()}
    assert set(left) == {*range(30), 33, 34}
    assert passage not in left[33].text and left[33].n_chars == len(left[33].text)
    assert left[34].text.endswith("write to <EMAIL>") and left[0].text == texts[0]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(left)
