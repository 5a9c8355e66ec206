"""Mix sources to target weights with a low-discrepancy schedule.

The words of each source, its documents in shuffled order, are cut into blocks of equal
length. The mix is a sequence of slots, one block each. Slot i takes the point
frac(i * golden ratio), which falls into one source's interval of the cumulative weights;
successive points spread evenly, so every stretch of the mix is close to the weights.
The r-th slot of a source takes its r-th block, starting over when all were taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.llm.common import running_start, word_count, written

GOLDEN = 0.6180339887498949
BUCKETS = 1024
SLOTS_PER_BUCKET = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has ``source`` and ``size`` (a document's words). Sources in code-point order,
    null last, weigh ``weights`` in turn and share ``share`` times all words. No target
    exceeds ``most`` times its source's words; what is cut off goes to the others by weight,
    again until none is above. With L the common level of words per unit of weight, each
    target is the smaller of its limit and L times its weight, so one sort by limit per
    weight finds L. The table has one row per source.
    """
    everything = Window.partitionBy()
    by_limit = Window.orderBy("_ratio", "source_no")
    level = ((share * F.sum("source_size").over(everything)
              - F.coalesce(F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1))
            .withColumn("_limit", F.col("source_size") * most)
            .withColumn("_ratio", F.col("_limit") / F.col("weight"))
            .withColumn("_level", level)
            .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_ratio"), F.col("_level"))).over(everything))
            .withColumn("target", F.least("_limit", F.coalesce(F.col("_level") * F.col("weight"), F.col("_limit"))))
            .drop("_limit", "_ratio", "_level"))


def _slots(sources: DataFrame) -> DataFrame:
    """One row per slot: slot, source_no and rank, the number of earlier slots of the source.

    The points give a source its share of slots up to a few. Slots beyond what its target
    needs are left out, and missing ones close the schedule.
    """
    spark = sources.sparkSession
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    sources = (sources.filter("slots > 0")
               .withColumn("_low", F.coalesce(F.sum("slots").over(before), F.lit(0))))
    total, n_sources = sources.agg(F.coalesce(F.sum("slots"), F.lit(0)), F.count("*")).first()
    if not total:
        return spark.range(0).select(F.col("id").alias("slot"), F.col("id").cast("int").alias("source_no"),
                                     F.col("id").alias("rank"))
    # An interval is listed in every cell of a grid that it touches: an equi-join finds a point's source.
    cells = F.lit(n_sources)
    cell = lambda x: F.floor(x * cells / F.lit(total))
    intervals = sources.select(
        "source_no", "slots", "_low", (F.col("_low") + F.col("slots")).alias("_high"),
        F.explode(F.sequence(cell(F.col("_low")), cell(F.col("_low") + F.col("slots")))).alias("_cell"))
    golden = F.col("id") * F.lit(GOLDEN)
    points = (spark.range(total)
              .select(F.col("id").alias("slot"), ((golden - F.floor(golden)) * total).alias("_point"))
              .withColumn("_cell", cell(F.col("_point"))))
    ranked = running_start(
        points.join(intervals, "_cell").filter("_point >= _low and _point < _high")
        .select("slot", "source_no", "slots", F.floor(F.col("slot") / SLOTS_PER_BUCKET).alias("_bucket")),
        ["source_no"], "_bucket", [F.col("slot")], F.lit(1), "rank")
    got = ranked.groupBy("source_no").agg(F.count("*").alias("_got"))
    missing = (sources.join(got, "source_no", "left").withColumn("_got", F.coalesce("_got", F.lit(0)))
               .filter("_got < slots")
               .select("source_no", F.explode(F.sequence("_got", F.col("slots") - 1)).alias("rank"))
               .select((F.col("rank") + total).alias("slot"), "source_no", "rank"))
    return ranked.filter("rank < slots").select("slot", "source_no", "rank").unionByName(missing)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                block_words: int = 1024, seed: int = 0) -> DataFrame:
    """The mix as pieces of documents in training order, and the documents it leaves out.

    Returns doc_id, size, source_size, target, start (the document's first word in its
    source's shuffled order), slot, pass (0 for the first time), first_word and n_words.
    Each source gives exactly its rounded target. A document that is not taken, or has no
    words (null text included), has one row with a null slot and no words. A null source
    is a source of its own; rows that repeat a doc_id count as documents of their own.
    """
    sized = written(docs.select("doc_id", "source", word_count().alias("size")), "mix-sizes")
    sources = (written(source_targets(sized, weights, share, most), "mix-sources")
               .withColumn("_quota", F.round("target").cast("long"))
               .withColumn("_blocks", F.ceil(F.col("source_size") / block_words))
               .withColumn("slots", F.when(F.col("source_size") > 0,
                           F.floor(F.col("_quota") / F.col("source_size")) * F.col("_blocks")
                           + F.ceil(F.col("_quota") % F.col("source_size") / block_words)).otherwise(0).cast("long")))
    named = sources.select(F.col("source").alias("_source"), "source_no", "source_size", "target", "_quota", "_blocks")
    placed = running_start(
        sized.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")
        .withColumn("_hash", F.xxhash64("doc_id", F.lit(seed)))
        .withColumn("_bucket", F.pmod("_hash", F.lit(BUCKETS))),
        ["source_no"], "_bucket", [F.col("_hash"), F.col("doc_id"), F.col("size")], F.col("size"), "start")
    end = F.col("start") + F.col("size")
    blocks = F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))
    pieces = (placed.withColumn("_block", F.explode_outer(F.when(F.col("size") > 0, blocks)))
              .withColumn("_from", F.greatest("start", F.col("_block") * block_words))
              .withColumn("_to", F.least(end, (F.col("_block") + 1) * block_words)))
    slots = (_slots(sources).join(sources.select("source_no", "_blocks"), "source_no")
             .select("source_no", "slot", (F.col("rank") % F.col("_blocks")).alias("_block"),
                     F.floor(F.col("rank") / F.col("_blocks")).alias("pass")))
    left = F.col("_quota") - F.col("pass") * F.col("source_size") - F.col("_from")
    taken = F.greatest(F.lit(0), F.least(left, F.col("_to") - F.col("_from")))
    return (pieces.join(slots, ["source_no", "_block"], "left")
            .select("doc_id", "size", "source_size", "target", "source_no", "start", "slot", "pass",
                    (F.col("_from") - F.col("start")).alias("first_word"),
                    F.when(F.col("slot").isNull(), 0).otherwise(taken).cast("long").alias("n_words")))


def taken_words(mix: DataFrame) -> DataFrame:
    """Words that the mix takes of each document, repeats counted."""
    whole = ["doc_id", "size", "source_size", "target"]
    return (mix.filter("size > 0").groupBy(*whole, "source_no", "start").agg(F.sum("n_words").alias("taken"))
            .select(*whole, "taken")
            .unionByName(mix.filter("size = 0").select(*whole, F.lit(0).cast("long").alias("taken"))))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, whole, once for each time that the mix takes their first word.

    Documents of a source above its target are left out in part, those of a source below
    it repeat. Documents without words have none to take and are left out. Columns stay as
    they are. doc_id is taken as the key; rows without one stay or repeat together.
    """
    times = (mix_sources(docs, **options).filter("first_word = 0 and n_words > 0")
             .groupBy(F.col("doc_id").alias("_id")).agg(F.countDistinct("pass").alias("_times")))
    # The document's own columns travel in one struct, where no name can clash.
    return (docs.select(F.struct("*").alias("_row")).join(times, F.col("_row.doc_id").eqNullSafe(F.col("_id")))
            .select("_row", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("_row.*"))
