"""Tasks hold little at a time, however alike their texts are."""

import tracemalloc

import numpy as np
import pyarrow as pa


def test_links_of_near_copies_are_counted_not_kept(monkeypatch):
    from tickline.llm import shingle_join

    monkeypatch.setattr(shingle_join, "HITS", 20_000)
    n, common = 600, np.arange(20, dtype=np.uint64)
    sets = [np.append(common, np.uint64(100 + k)).tobytes() for k in range(n)]
    group = pa.RecordBatch.from_pydict({"region": [1] * n, "own": [True] * n, "set_id": list(range(n)), "copies": [1] * n, "shingles": sets})
    tracemalloc.start()
    found = pa.Table.from_batches(shingle_join._links(80)(iter([group])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 << 20
    totals = found.group_by("a").aggregate([("links", "sum")])
    assert totals.num_rows == n and set(totals["links_sum"].to_pylist()) == {n - 1}
    assert len({min(e) for e in zip(found["a"].to_pylist(), found["b"].to_pylist(), strict=True) if e[0] != e[1]}) == 1


def test_benchmark_passages_are_cut_in_one_python_pass(spark):
    from tickline.llm import decontamination

    passage, around = " ".join(f"é{k}" for k in range(13)), " ".join(f"wörd{k}" for k in range(300))
    rows = [(1, f"{around} {passage}. Ünd {around}"), (2, f"{passage} {around}"), (3, f"{around} {passage}"), (4, around), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = decontamination.decontaminate(docs, spark.createDataFrame([("a", passage)], "item_id string, text string"))
    assert clean._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    want = [(1, f"{around} . Ünd {around}"), (2, f" {around}"), (3, f"{around} "), (4, around), (5, None)]
    assert sorted(map(tuple, clean.collect())) == want
