"""The blocks of a mix hold the words that its counts promise."""

from collections import Counter

from tickline.llm.mixing import mixed_blocks, words_taken


def test_blocks_hold_the_words_counted(spark):
    """Every word names its document, so a mix can be counted from its blocks."""
    sizes = {k: (k * 37) % 90 for k in range(120)} | {500: 4000}
    rows = [(k, " \t".join(f"d{k}w{i}" for i in range(n)), "abc"[k % 3] if k % 7 else None) for k, n in sizes.items()]
    rows += [(900, None, "a"), (901, "  \n", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    blocks = mixed_blocks(docs, block_words=16, shard_blocks=50, seed=5).collect()
    taken = {r.doc_id: r.taken for r in words_taken(docs, block_words=16, seed=5).collect()}
    words = Counter(w for b in blocks for w in b.text.split(" "))
    held = Counter()
    for word, n in words.items():
        held[int(word[1:].partition("w")[0])] += n
    assert {k: held[k] for k in taken} == taken and sum(taken.values()) > 0
    assert max(words.values()) <= 3 and all(b.n_words == len(b.text.split(" ")) <= 16 for b in blocks)
    assert len({b.shard for b in blocks}) > 3
    assert len({(b.source_no, b.lap, b.slot) for b in blocks}) == len(blocks)


def test_no_documents_give_no_blocks(spark):
    assert mixed_blocks(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
