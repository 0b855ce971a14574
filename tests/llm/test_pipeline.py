"""The corpus pipeline on small made-up documents."""

import corpus_pipeline

WORDS = "the ship of stone was seen from that hill by a man who had never been to sea and said nothing".split()


def _text(seed):
    return " ".join(WORDS[(seed * 7 + i * i * (seed % 5 + 1)) % len(WORDS)] for i in range(200))


def test_each_stage_drops_what_it_should(spark, scratch, tokenizers):
    passage = "quartz vow jolts a black fox while nymphs beg for mud"
    texts = {1: _text(1), 2: _text(1), 3: _text(2), 4: f"{_text(2)} end", 5: f"{_text(3)} {passage} {_text(4)}", 6: "  ", 7: None, 8: _text(6)}
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in texts.items()], "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        left.append({r.doc_id for r in docs.collect()})
    assert left == [{1, 2, 3, 4, 5, 8}, {2, 3, 4, 5, 8}, {2, 3, 5, 8}, {2, 3, 8}]
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == {2, 3, 8}
