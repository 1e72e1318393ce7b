"""The corpus pipeline over built rows."""

import random

import corpus_pipeline
from lendlake.llm.common import saved


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    draw = random.Random(8)
    words = ["".join(draw.choices("bcdfglmnprst", k=2)) + draw.choice("aeiou") for _ in range(2000)]
    prose = lambda n: " ".join(draw.choices(words, k=n)) + "."
    leak, passage, clean = prose(40), prose(60), [prose(120) for _ in range(12)]
    texts = [*clean, clean[0], clean[1] + " " + prose(3), "### $$$ " * 60, None, "", f"{prose(80)} {leak} {prose(80)}", f"{prose(99)} {passage}", f"{prose(99)} {passage}"]
    rows = [(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)] + [(0, clean[0], "en", None, 1), (None, prose(90), None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality string, n_chars long")
    folder = str(tmp_path)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = saved(stage(spark, docs, folder), "stage")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == before.columns
        assert stage(spark, before.limit(0), folder).count() == 0
    left = {r.doc_id: r for r in docs.collect()}
    assert docs.count() == len(left)
    assert {*range(12), 18, 19, None} <= left.keys() and not {12, 14, 15, 16, 17} & left.keys()
    assert left[18].text.endswith(passage) and passage not in left[19].text and left[19].n_chars == len(left[19].text)
    assert len(left[3].ids) > 100


def test_a_leak_takes_only_its_own_text(spark, tmp_path):
    draw = random.Random(11)
    words = ["".join(draw.choices("bcdfglmnprst", k=3)) + draw.choice("aeiou") for _ in range(2000)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    leak, clean = prose(30), [prose(90) for _ in range(4)]
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, clean[0]), (None, f"{clean[1]} {leak}"), (None, clean[1]), (7, clean[2]), (7, f"{leak} {clean[3]}"), (8, None)]
    left = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert {tuple(r) for r in left.collect()} == {rows[0], rows[2], rows[3], rows[5]}
