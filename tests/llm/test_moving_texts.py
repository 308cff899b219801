"""Texts and blocks stay where they are while few rows decide about them."""


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dropping_near_copies_moves_no_text(spark):
    from tickline.llm import shingle_join

    words = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(1, words), (2, f"{words} more"), (3, "another text"), (None, None)], "doc_id long, text string")
    kept = shingle_join.keep_representatives(docs)
    assert "SortMergeJoin" not in _plan(kept)
    assert {r.doc_id for r in kept.collect()} == {1, 3, None} and kept.count() == 3


def test_blocks_of_a_mix_do_not_go_through_the_driver(spark):
    from tickline.llm import mixing

    docs = spark.createDataFrame([(k, "a b c " * 50, "ab"[k % 2]) for k in range(20)], "doc_id long, text string, source string")
    joins = [line for line in _plan(mixing.words_taken(docs)).splitlines() if "Join" in line and "block#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
