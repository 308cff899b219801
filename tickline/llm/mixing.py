"""Mix document sources to target weights, block by block.

The words of each source are packed end to end into blocks of fixed length.
A mix draws blocks: each of a source's slots maps through a pseudorandom
permutation of that source's block numbers and picks its output shard on its
own, so that the sources' counts within a shard are multinomial.  A source
that is wanted more than once over is passed through again in another order.
Everything is DataFrame operations, and every draw is a hash of ``seed``, so
reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline.session import materialize

WEIGHTS = (1, 2, 3)
MOST_PASSES = 3
BLOCK_WORDS = 128
GROUP_DOCUMENTS = 2000
SHARD_BLOCKS = 4096
#: Multipliers for permutations: primes, so that each permutes any number of blocks but its own multiples.
_PRIMES = (15485863, 32452843, 49979687, 67867967)


def word_count(text: str = "text") -> Column:
    """Words between ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """How many words a mix should take from each source.

    Sources in code point order, null last, weigh ``weights`` in turn and
    share the words of all.  No source gives more than ``most_passes`` times
    its own; what is left over goes to the others by weight.  With sources in
    order of how soon they reach that limit, a unit of weight is worth what
    the limited sources leave, over the weight of the rest.

    ``sized`` has source and size.  Returns source, source_no (from 1),
    source_size and target.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    soonest = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    whole = soonest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = most_passes * F.col("source_size")
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    share = F.col("unit") * F.col("weight")
    return (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(order).cast("long"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int")))
        .withColumn("unit", left / F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("unit", F.first(F.when(share <= limit, F.col("unit")), ignorenulls=True).over(whole))
        .select("source", "source_no", "source_size", F.least(limit.cast("double"), share).alias("target"))
    )


def _permuted(number: Column, count: Column, *seed: Column) -> Column:
    """The ``number``-th of ``count`` block numbers in a pseudorandom order that depends on ``seed``."""
    draw = F.xxhash64(*seed)
    prime = F.element_at(F.array(*map(F.lit, _PRIMES)), (F.pmod(draw, F.lit(len(_PRIMES))) + 1).cast("int")).cast("long")
    multiplier = F.when(F.pmod(count, prime) == 0, F.lit(1)).otherwise(prime)
    return F.pmod(F.pmod(number * multiplier, count) + F.pmod(F.shiftright(draw, 3), count), count)


def _numbers(most: Column, step: int = 1 << 16) -> tuple[Column, Column]:
    """Two sequences, for one explode after the other, whose sum counts from 0 to ``most`` - 1 without a long array."""
    outer = F.sequence(F.lit(0).cast("long"), most - 1, F.lit(step).cast("long"))
    inner = F.sequence(F.col("base"), F.least(F.col("base") + step, most) - 1)
    return outer, inner


def mix_blocks(targets: DataFrame, *, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 0) -> DataFrame:
    """The blocks that a mix takes: source_no, lap, slot, block, words (from the block's start), shard.

    Whole laps take every block of a source; the last, partial lap takes
    blocks in the permutation's order until the target is met, the final one
    in part.  The short block at a source's end comes last in every lap.
    A source without words has no blocks.  The number of shards follows the
    mix's size, about ``shard_blocks`` blocks each.
    """
    size, wanted = F.col("source_size"), F.col("wanted")
    everything = F.sum("target").over(Window.partitionBy())
    laps = (
        targets.withColumn("shards", F.greatest(F.lit(1), F.ceil(everything / (block_words * shard_blocks))).cast("long"))
        .withColumn("wanted", F.round("target").cast("long"))
        .where((size > 0) & (wanted > 0))
        .withColumn("lap", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((wanted - 1) / size).cast("long"))))
        .withColumn("wanted", F.least(size, wanted - F.col("lap") * size))
        .withColumn("full", F.floor(size / block_words).cast("long"))
        .withColumn("slots", F.ceil(wanted / block_words).cast("long"))
    )
    outer, inner = _numbers(F.col("slots"))
    slots = laps.withColumn("base", F.explode(outer)).repartition("source_no", "lap", "base").withColumn("slot", F.explode(inner))
    drawn = _permuted(F.col("slot"), F.greatest("full", F.lit(1)), F.lit(seed), F.col("source_no"), F.col("lap"))
    return slots.select(
        "source_no", "lap", "slot",
        F.when(F.col("slot") >= F.col("full"), F.col("slot")).otherwise(drawn).alias("block"),
        F.least(F.lit(block_words).cast("long"), wanted - F.col("slot") * block_words).alias("words"),
        F.pmod(F.xxhash64(F.lit(seed + 1), "source_no", "lap", "slot"), F.col("shards")).alias("shard"),
    )


def pack(sized: DataFrame, *, seed: int = 0) -> DataFrame:
    """Lay the documents of each source (source_no, doc_id, size) end to end in pseudorandom order and add each one's first word as start.

    Running sums go over groups of documents first and then within each
    group, so that no source is summed up in one task.
    """
    groups = F.greatest(F.lit(1), F.ceil(F.lit(sized.count()) / GROUP_DOCUMENTS)).cast("long")
    grouped = sized.withColumn("pack_group", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), groups))
    sums = grouped.groupBy("source_no", "pack_group").agg(F.sum("size").alias("group_size"))
    before = Window.partitionBy("source_no").orderBy("pack_group").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source_no", "pack_group", F.coalesce(F.sum("group_size").over(before), F.lit(0)).alias("group_start"))
    inside = Window.partitionBy("source_no", "pack_group").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = grouped.join(sums, ["source_no", "pack_group"])
    return placed.withColumn("start", F.col("group_start") + F.coalesce(F.sum("size").over(inside), F.lit(0))).drop("pack_group", "group_start")


def _placed(sized: DataFrame, weights: tuple[int, ...], most_passes: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Targets of the sources, and the documents (doc_id, source, size and any others) laid end to end in theirs."""
    sized = materialize(sized)
    targets = materialize(source_targets(sized, weights, most_passes))
    known = targets.withColumnRenamed("source", "known_source")
    return targets, materialize(pack(sized.join(known, F.col("source").eqNullSafe(F.col("known_source"))).drop("source", "known_source"), seed=seed))


def _blocks_of(block_words: int) -> Column:
    """Numbers of the blocks that a placed document reaches into."""
    first, last = F.col("start"), F.col("start") + F.col("size") - 1
    return F.sequence(F.floor(first / block_words).cast("long"), F.floor(last / block_words).cast("long"))


def mixed_blocks(docs: DataFrame, *, weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 0) -> DataFrame:
    """The mix itself: every block that it takes, with its words, under the shard that drew it.

    ``docs`` has doc_id, text and source.  Returns shard, source_no, lap,
    slot, n_words and text, the block's words with one space between them.
    Each document is cut at block borders once and then joined to the drawn
    blocks by number.  The words taken are those that :func:`words_taken`
    counts; null and blank texts have none.  To write shards, partition by
    ``shard``.
    """
    targets, placed = _placed(docs.select("doc_id", "source", "text", word_count().alias("size")), weights, most_passes, seed)

    def cut(words: Column) -> Column:
        def piece(block: Column) -> Column:
            begin = F.greatest(F.lit(0), block * block_words - F.col("start"))
            end = F.least(F.col("size"), (block + 1) * block_words - F.col("start"))
            inside = F.slice(words, (begin + 1).cast("int"), (end - begin).cast("int"))
            return F.struct(block.alias("block"), (F.col("start") + begin).alias("at"), inside.alias("words_here"))

        return F.transform(_blocks_of(block_words), piece)

    # an array of one array binds the words once, however many blocks a text reaches into
    once = F.transform(F.array(F.regexp_extract_all("text", F.lit(r"([^\x20\x09-\x0D]+)"))), cut)
    pieces = placed.where("size > 0").select("source_no", F.inline(F.flatten(once)))
    packed = pieces.groupBy("source_no", "block").agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("at", "words_here"))), lambda p: p["words_here"])).alias("packed"))
    drawn = mix_blocks(targets, block_words=block_words, shard_blocks=shard_blocks, seed=seed).hint("merge").join(packed, ["source_no", "block"])
    taken = F.slice("packed", 1, F.col("words").cast("int"))
    return drawn.select("shard", "source_no", "lap", "slot", F.size(taken).cast("long").alias("n_words"), F.array_join(taken, " ").alias("text"))


def words_taken(docs: DataFrame, *, weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """How many words a mix takes from each document, repeats counted.

    ``docs`` has doc_id, text and source.  Returns one row per row of
    ``docs``: doc_id, size, source_size, target (its source's) and taken, at
    most ``most_passes`` times the size.  A null source is a source of its
    own; documents without words are never taken.
    """
    targets, placed = _placed(docs.select("doc_id", "source", word_count().alias("size")), weights, most_passes, seed)
    end = F.col("start") + F.col("size")
    in_blocks = placed.where("size > 0").withColumn("block", F.explode(_blocks_of(block_words)))
    border = F.col("block") * block_words
    shared = F.greatest(F.lit(0), F.least(end, border + F.col("words")) - F.greatest(F.col("start"), border))
    blocks = mix_blocks(targets, block_words=block_words, seed=seed)
    # Spark takes the blocks for as few as the sources they are counted from, and would send them all through the driver
    taken = in_blocks.join(blocks.hint("merge"), ["source_no", "block"]).groupBy("source_no", "start").agg(F.sum(shared).alias("taken"))
    sized_only = F.when(F.col("size") > 0, F.col("taken"))  # a document without words shares its start with the next
    return placed.join(taken, ["source_no", "start"], "left").select("doc_id", "size", "source_size", "target", F.coalesce(sized_only, F.lit(0)).cast("long").alias("taken"))


def mix_documents(docs: DataFrame, *, seed: int = 0) -> DataFrame:
    """Repeat or leave out whole documents so that their sources meet the target weights.

    Each document appears as often as the mix takes its words; a remainder
    counts as one more copy with that probability, decided by a hash.
    Returns the columns of ``docs``.  Rows that share a doc_id share the count.
    """
    taken = words_taken(docs, seed=seed).groupBy("doc_id").agg((F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).alias("times"))
    chance = F.pmod(F.xxhash64(F.lit(seed + 2), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    copies = taken.select(F.col("doc_id").alias("mixed_id"), F.floor(F.col("times") + chance).cast("int").alias("mix_copies")).where("mix_copies > 0")
    joined = docs.join(copies, docs["doc_id"].eqNullSafe(copies["mixed_id"]))
    return joined.withColumn("mix_copies", F.explode(F.sequence(F.lit(1), "mix_copies"))).select(*[docs[c] for c in docs.columns])


def mixing_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words the target mix takes from every document."""
    return words_taken(spark.read.parquet(f"{root}/documents.parquet"))
