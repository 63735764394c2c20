import corpus_pipeline

# Made-up texts for the tests.
PROSE = [" ".join(f"{a}{b}" for b in ("ing", "ed", "ly", "er", "ness", "ful", "less", "ment") for a in words.split())
         for words in ("walk talk paint colour garden", "river stone cloud window paper", "north light music letter season",
                       "table bottle candle mirror basket")]


def test_decisions_take_effect_and_columns_stay(spark, scratch):
    item = " ".join(f"question{i}" for i in range(20))
    rows = [(1, PROSE[0]), (2, PROSE[0].upper().lower()), (3, PROSE[1] + " " + item), (4, PROSE[2] + " mail a@b.example now"),
            (5, None), (6, "*** $$$ " * 60), (7, PROSE[3]), (7, PROSE[3])]
    docs = spark.createDataFrame([(i, t, None, "row", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    assert left == [[1, 2, 3, 4, 7, 7], [1, 3, 4, 7], [1, 4, 7], [1, 4, 7]]
    texts = {r.doc_id: r for r in docs.collect()}
    assert texts[4].text.endswith(" mail <email> now") and texts[4].n_chars == len(texts[4].text)
    got = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r.doc_id for r in got) == [1, 4, 7] and all(r.restored for r in got)


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
