"""Documents without an id, texts that share one, and sources of a few words."""

from marketlens.llm import mixing


def test_small_sources_stay_in_the_mix(spark):
    rows = [(i, "big", "w " * 500) for i in range(40)] + [(100, "small", "just two"), (101, None, "one")]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    taken = {r.source: (r.words, r.target) for r in mixing.plan_mix(df).groupBy("source", "target").agg({"taken": "sum"})
             .withColumnRenamed("sum(taken)", "words").collect()}
    assert all(words > 0 and abs(words - target) <= max(1, 0.02 * target) for words, target in taken.values())


def test_mix_of_shared_and_missing_ids(spark):
    rows = [(None, "a", "x y z"), (None, "a", "x y z"), (1, "a", "p q r"), (1, "a", "s t u"), (2, "b", None)]
    df = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, source string, text string, passes int")
    mixed = mixing.mix_documents(df, share=1.0).collect()
    assert sorted(w for r in mixed for w in r.text.split()) == sorted("x y z x y z p q r s t u".split())
    assert {r.passes for r in mixed} == {7}
