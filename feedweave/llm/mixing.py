"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling.

The documents of a source are dealt into blocks in a random order. With weight
w, block i of a source is released at slot floor(i / w) and is due before slot
ceil((i + 1) / w). Filling each slot with the released block of the earliest
deadline keeps every source less than one block from its target at each slot.

Weights are whole slots of a cycle so long that rounding them stays far below one
block. The slots are planned in stretches, side by side: how many blocks each
source has had before a stretch follows from the weights. The work is done by
DataFrame operations alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedweave.llm import small

CYCLE = 1 << 32
#: Slots that are planned together.
STRETCH = 1000
#: Share of the mix for all sources without a weight together.
UNWEIGHTED = 0.001
BLOCK = 64
#: Documents that one task ranks together.
GROUP = 2_000


def smoothed_weights(docs: DataFrame, smoothing: float = 0.7) -> DataFrame:
    """(source, weight) with weight = number of documents ** smoothing, which lifts small sources."""
    return docs.groupBy(_source().alias("source")).agg(F.pow(F.count("*"), F.lit(smoothing)).alias("weight"))


def cycle_slots(weights: DataFrame, cycle: int = CYCLE) -> DataFrame:
    """(source, slots): the weights as whole slots of a cycle, by largest remainder.

    Every source gets one slot at least. Sources whose weight is null, zero or
    negative share the part `UNWEIGHTED` of the others' weight. With more sources than
    slots, the cycle has one slot for each.
    """
    every, spare = Window.partitionBy(), F.greatest(F.lit(cycle) - F.count("*").over(Window.partitionBy()), F.lit(0))
    given = F.when(F.col("weight") > 0, F.col("weight"))
    least = F.try_divide(
        F.coalesce(F.sum(given).over(every) * UNWEIGHTED, F.lit(1.0)), F.count("*").over(every) - F.count(given).over(every))
    weights = weights.select("source", F.when(given.isNull(), least).otherwise(given).alias("weight"))
    exact = weights.select("source", spare.alias("spare"), (F.col("weight") / F.sum("weight").over(every) * spare).alias("exact"))
    by_remainder = Window.orderBy(F.desc(F.col("exact") - F.floor("exact")), "source")
    extra = F.row_number().over(by_remainder) <= F.col("spare") - F.sum(F.floor("exact")).over(every)
    return exact.select("source", (1 + F.floor("exact") + extra.cast("long")).alias("slots"))


def planned_slots(sources: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """(source, block, slot) until the last of the `blocks` of each source (source, slots, blocks) is placed.

    A fold over the slots of a stretch counts the blocks that each source has had and
    takes, of the released blocks, the one due first; ties go to the first source by name.

    The counts before slot t need no earlier stretch. Blocks due by then are placed. Of
    each source at most one more is released, and those due first are placed, as far as
    there is room: from each release on, only so many as the slots up to t leave free.
    """
    whole = sources.agg(
        F.sort_array(F.collect_list(F.struct("source", "slots"))).alias("s"), F.sum("slots").alias("total"),
        F.max(F.struct((F.col("blocks") / F.col("slots")).alias("x"), "blocks", "slots")).alias("last"))
    starts = whole.where("total > 0").select("s", "total", F.explode(F.expr(
        f"sequence(0L, (last.blocks * total + last.slots - 1) div last.slots, {stretch}L)")).alias("t")).repartition("t")
    due = starts.withColumn("due", F.expr("transform(s, x -> t * x.slots div total)"))
    begun = due.withColumn("begun", F.expr("""
        sort_array(filter(transform(s, (x, i) -> struct(
            due[i] * total div x.slots as release, ((due[i] + 1) * total + x.slots - 1) div x.slots as deadline, i as i)),
          b -> b.release < t), false)"""))
    early = begun.withColumn("early", F.expr("""
        aggregate(
          concat(begun, array(struct(0L as release, cast(null as bigint) as deadline, -1 as i))),
          cast(array() as array<struct<deadline: bigint, i: int>>),
          (kept, b) -> slice(
            array_sort(if(b.i < 0, kept, concat(kept, array(struct(b.deadline as deadline, b.i as i))))), 1,
            cast(greatest(0L, t - b.release - aggregate(sequence(0, size(s) - 1), 0L, (n, j) ->
              n + greatest(0L, due[j] - (b.release * s[j].slots + total - 1) div total))) as int))).i"""))
    order = early.select("s", "t", F.posexplode(F.expr(f"""
        aggregate(
          sequence(t, t + {stretch - 1}),
          named_struct('turns', transform(due, (n, i) -> if(array_contains(early, i), n + 1, n)),
                       'order', cast(array() as array<struct<i: int, block: bigint>>)),
          (state, slot) -> transform(
            array(array_min(transform(
              filter(sequence(0, size(s) - 1), i -> state.turns[i] * total div s[i].slots <= slot),
              i -> struct(((state.turns[i] + 1) * total + s[i].slots - 1) div s[i].slots, i))).i),
            first -> named_struct(
              'turns', transform(state.turns, (n, i) -> if(i = first, n + 1, n)),
              'order', concat(state.order, array(struct(first as i, state.turns[first] as block)))))[0],
          state -> state.order)
    """)).alias("place", "taken"))
    return order.select(F.expr("s[taken.i].source").alias("source"), "taken.block", (F.col("t") + F.col("place")).alias("slot"))


def mix(docs: DataFrame, weights: DataFrame | None = None, cycle: int = CYCLE, block: int = BLOCK, seed: int = 0) -> DataFrame:
    """`docs` with a column `mix`: struct(source, block, release, deadline, slot, seat).

    Ordered by (slot, seat) the rows are the mix. Every row keeps its place,
    also when a source runs out: its later slots stay empty and the others go on
    in proportion. Null sources count as ''. `weights` has (source, weight); a
    source that it lacks has no weight. Repeated rows each get a seat. A
    column named `mix` is replaced, and names that begin with `_mix` are used within.
    """
    sizes = docs.groupBy(_source().alias("source")).agg(F.count("*").alias("docs"))
    weights = smoothed_weights(docs) if weights is None else weights
    slots = cycle_slots(sizes.join(weights, "source", "left"), cycle)
    sources = small.sized(sizes.join(slots, "source"), "mix-sources")
    blocks = sources.select("source", "slots", F.ceil(F.col("docs") / block).alias("blocks"))
    plan = small.sized(planned_slots(blocks).join(F.broadcast(blocks.select("source", "blocks")), "source").where(
        "block < blocks").drop("blocks"), "mix-slots")

    share = F.xxhash64(F.lit(seed), "doc_id") / 2.0**64 + 0.5
    count = F.ceil(F.col("docs") / GROUP)
    total = F.sum("slots").over(Window.partitionBy())
    dealt = docs.withColumn("_mix_source", _source()).join(sources.select(
        F.col("source").alias("_mix_source"), count.alias("_mix_count"), F.col("slots").alias("_mix_slots"),
        total.alias("_mix_total")), "_mix_source"
    ).withColumn("_mix_group", F.least(F.floor(share * F.col("_mix_count")), F.col("_mix_count") - 1))
    groups = ["_mix_source", "_mix_group"]
    earlier = F.sum("n").over(Window.partitionBy("_mix_source").orderBy("_mix_group")) - F.col("n")
    before = small.sized(
        dealt.groupBy(groups).agg(F.count("*").alias("n")).select(*groups, earlier.alias("_mix_before")), "mix-groups")
    rank = F.row_number().over(Window.partitionBy(groups).orderBy(share, "doc_id")) - 1 + F.col("_mix_before")
    placed = dealt.join(before, groups).withColumn("_mix_rank", rank).withColumn("_mix_block", F.expr(f"_mix_rank div {block}"))
    mixed = placed.join(plan.select(
        F.col("source").alias("_mix_source"), F.col("block").alias("_mix_block"), F.col("slot").alias("_mix_slot"),
    ), ["_mix_source", "_mix_block"])
    return mixed.select(*[c for c in docs.columns if c != "mix"], F.expr(f"""struct(
        _mix_source as source,
        _mix_block as block,
        _mix_block * _mix_total div _mix_slots as release,
        ((_mix_block + 1) * _mix_total + _mix_slots - 1) div _mix_slots as deadline,
        _mix_slot as slot,
        _mix_rank % {block} as seat)""").alias("mix"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix of all sources: doc_id, source, block, release, deadline, slot, seat."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source")
    return mix(docs).select("doc_id", "mix.*")


def _source() -> Column:
    return F.coalesce("source", F.lit(""))
