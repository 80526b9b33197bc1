"""Mixing sources to target weights over fixed-length token blocks, in DataFrame expressions only.

The words of a source form one long stream, document after document, cut into blocks of ``BLOCK_WORDS``. A source's
target decides how many output slots it gets; the last one takes only the words still missing. Each slot falls on a
pseudorandom output shard, so the number of slots a source has in the shards is a multinomial draw while its total is
exact. The mix says for each document which shards its words go to. Slot ``k`` of a source takes the block at
position ``k`` of a pseudorandom permutation of the source's blocks; after all blocks are used, a new permutation
starts. Slots and blocks meet in a join on the block's index.

Blocks and documents grow with the corpus, so their joins are never broadcast, however small they look once compressed. No
source needs one task: documents are laid out in ``2 ** BUCKET_BITS`` hash ranges whose sizes are summed up first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarmail.llm.storage import written

BLOCK_WORDS = 64
BUCKET_BITS = 10
MOST_REPEATS = 3
STEP = 4096         # slots generated by one row
PRIME = (1 << 61) - 1   # larger than the number of blocks of a source, so it generates a permutation of their indexes

WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """``sizes`` (_source, source_size) with ``target``: words each source should give.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3, and so on. Targets add up to all words. None exceeds
    ``MOST_REPEATS`` times its source; what is cut off is shared out again by weight. The table has one row per source.
    """
    everything = Window.partitionBy(F.lit(0))
    ranked = (sizes.withColumn("_weight", (F.row_number().over(everything.orderBy("_source")) - 1) % 3 + 1)
              .withColumn("_cap", F.col("source_size") * F.lit(float(MOST_REPEATS)))
              .withColumn("_full_at", F.col("_cap") / F.col("_weight")))
    # Raising all shares together, sources reach their caps in the order of cap / weight.
    later = everything.orderBy("_full_at", "_source")
    capped = F.coalesce(F.sum("_cap").over(later.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - capped) / F.sum("_weight").over(later.rowsBetween(0, Window.unboundedFollowing))
    return (ranked.withColumn("_level", level)
            .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_source", "_level")))
                        .over(everything)["_level"])
            .withColumn("target", F.least("_cap", F.col("_weight") * F.col("_level")))
            .select("_source", "source_size", "target"))


def _laid_out(docs: DataFrame) -> DataFrame:
    """``docs`` with _source and _offset: the document's first word in the stream of its source."""
    # Sorted by code point with nulls last: a leading "0" for names, "1" for null.
    rows = (docs.withColumn("_source", F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")))
            .withColumn("_order", F.xxhash64("doc_id", "size"))
            .withColumn("_bucket", F.shiftrightunsigned("_order", 64 - BUCKET_BITS)))
    sizes = rows.groupBy("_source", "_bucket").agg(F.sum("size").alias("_n"))
    before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("_source", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inner = (Window.partitionBy("_source", "_bucket").orderBy("_order", "doc_id", "size")
             .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("_inner", F.coalesce(F.sum("size").over(inner), F.lit(0))).join(sizes, ["_source", "_bucket"])
            .withColumn("_offset", F.col("_before") + F.col("_inner")).drop("_bucket", "_order", "_before", "_inner"))


def output_slots(targets: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """(_source, _block, _slot, shard, _words) for every block of the mix; ``_words`` counts those taken from its start."""
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    # Whole turns take every block; what is left of the target takes blocks up to a last, partial one.
    turns = F.least(F.floor(F.round(F.col("target")) / F.col("source_size")), F.lit(MOST_REPEATS))
    left = F.greatest(F.round(F.col("target")).cast("long") - turns * F.col("source_size"), F.lit(0))
    slots = turns * blocks + F.when(turns < MOST_REPEATS, F.ceil(left / BLOCK_WORDS)).otherwise(0)
    spans = (targets.where("source_size > 0")
             .select("_source", blocks.alias("_blocks"), slots.alias("_slots"), (left - (slots - turns * blocks - 1) * BLOCK_WORDS).alias("_last"),
                     (left > 0).alias("_partial")).where("_slots > 0")
             .withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_slots") - 1, F.lit(STEP).cast("long")))))
    numbered = (spans.repartition("_source", "_from")
                .withColumn("_slot", F.explode(F.sequence("_from", F.least(F.col("_from") + STEP, "_slots") - 1))))
    turn = F.expr("_slot div _blocks")
    # Two multiplicative steps with shifts that depend on the source and the turn; products pass 64 bits.
    shift = [F.pmod(F.xxhash64(F.lit(seed + i), "_source", turn), F.col("_blocks")) for i in range(2)]
    index = F.col("_slot") % F.col("_blocks")
    step = (F.lit(PRIME) % F.col("_blocks")).cast("decimal(18,0)")
    for s in shift:
        index = ((index.cast("decimal(18,0)") * step + s) % F.col("_blocks")).cast("long")
    last = F.col("_partial") & (F.col("_slot") == F.col("_slots") - 1)
    return numbered.select("_source", index.alias("_block"), "_slot",
                           F.pmod(F.xxhash64(F.lit(seed + 2), "_source", "_slot"), F.lit(shards)).cast("int").alias("shard"),
                           F.when(last, F.col("_last")).otherwise(BLOCK_WORDS).alias("_words"))


def mix_sources(docs: DataFrame, shards: int = 40, seed: int = 17) -> DataFrame:
    """``docs`` (with doc_id, source and size, its number of words) with source_size, target, taken and pieces.

    ``pieces`` lists the parts of the document that lie in one block each: first word, number of words, how often the
    mix takes them (at most ``MOST_REPEATS`` times) and the output shard of each time; ``taken`` adds up their words. A null source is a source of its own;
    documents without words are kept with nothing taken; repeated rows are laid out one after the other. Input columns
    with the names of the new ones are replaced.
    """
    docs = docs.drop("source_size", "target", "taken", "pieces")
    rows = _laid_out(docs)
    targets = source_targets(rows.groupBy("_source").agg(F.sum("size").alias("source_size")))
    whole = F.col("_words") == BLOCK_WORDS
    uses = (output_slots(targets, shards, seed).groupBy("_source", "_block")
            .agg(F.sort_array(F.collect_list(F.when(whole, F.col("shard")))).alias("shards"),      # a few at most
                 F.coalesce(F.max(F.when(~whole, F.col("_words"))), F.lit(0)).alias("_more"),
                 F.max(F.when(~whole, F.col("shard"))).alias("_more_in")))
    last = F.expr(f"(_offset + size - 1) div {BLOCK_WORDS}")
    parts = (rows.where("size > 0").select("_source", "_offset", "size")
             .withColumn("_block", F.explode(F.sequence(F.expr(f"_offset div {BLOCK_WORDS}"), last)))
             .withColumn("start", F.greatest(F.col("_block") * BLOCK_WORDS - F.col("_offset"), F.lit(0)))
             .withColumn("n", F.least((F.col("_block") + 1) * BLOCK_WORDS - F.col("_offset"), "size") - F.col("start")))
    # A block that is taken in part once more adds to its first words only.
    before = F.greatest(F.col("_offset") - F.col("_block") * BLOCK_WORDS, F.lit(0))
    more = F.greatest(F.least(F.col("_more") - before, F.col("n")), F.lit(0))
    cut = F.array(F.struct("start", more.alias("n"), F.array_append("shards", F.col("_more_in")).alias("shards")),
                  F.struct((F.col("start") + more).alias("start"), (F.col("n") - more).alias("n"), "shards"))
    taken = (parts.join(uses.hint("merge"), ["_source", "_block"]).select("_source", "_offset", F.explode(cut).alias("part"))
             .select("_source", "_offset", "part.*", F.size("part.shards").cast("long").alias("times")).where("n > 0 and times > 0").groupBy("_source", "_offset")
             .agg(F.sum(F.col("n") * F.col("times")).alias("taken"),
                  F.sort_array(F.collect_list(F.struct("start", "n", "times", "shards"))).alias("pieces"))
             .withColumn("_filled", F.lit(True)))
    return (rows.withColumn("_filled", F.col("size") > 0).join(taken.hint("merge"), ["_source", "_offset", "_filled"], "left")
            .join(F.broadcast(targets), "_source")      # one row per source
            .withColumn("taken", F.coalesce("taken", F.lit(0))).drop("_source", "_offset", "_filled"))


def mixed_documents(docs: DataFrame, shards: int = 40, seed: int = 17) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``: a document's text holds the words taken from it, and a
    document that is taken repeatedly has a row for each time. A document taken whole keeps its text as it is.

    Null and empty texts have no words to take and are left out; repeated rows are taken one by one. A column ``n_chars``
    is counted anew."""
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(f"({WORDS})"), 1)
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    mixed = mix_sources(written(docs.withColumn("size", size), "sized_documents"), shards, seed)
    turns = mixed.where("taken > 0").withColumn("_turn", F.explode(F.sequence(F.lit(1), F.array_max("pieces.times").cast("int"))))
    now = turns.withColumn("_now", F.filter("pieces", lambda p: p["times"] >= F.col("_turn")))
    held = F.aggregate("_now", F.lit(0).cast("long"), lambda total, p: total + p["n"])
    cut = F.array_join(F.flatten(F.transform("_now", lambda p: F.slice(words, (p["start"] + 1).cast("int"), p["n"].cast("int")))), " ")
    text = F.when(held == F.col("size"), F.col("text")).otherwise(cut)
    out = now.withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast("long"))
    return out.select(*docs.columns)
