"""Mixing sources to target weights by capped water-filling.

Every source has a weight. The mix is as large as the corpus; each source gets
its weight's share of it, but at most ``max_epochs`` times its own size. What a
capped source cannot take goes to the others by weight, until none is above its
cap. The shares are then taken as whole repetitions of the source plus one
seeded sample of its documents.

Only DataFrame functions are used. Document texts are never shuffled: the
decision for a document follows from a small table with one row per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiclass.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
# Documents of a source are ordered by a 64-bit hash; its top 12 bits name the slice.
SLICE_SHIFT = 52
PLAN = "_mixing_plan"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(doc_id: Column, seed: int) -> Column:
    """Place of a document in its source's seeded order."""
    return F.xxhash64(F.lit(seed), doc_id)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """``source, source_size, target`` from ``source, size`` rows.

    Sources in code point order, null last, take the weights in turn. With caps
    sorted by cap / weight, the level of the fill is the largest one that does
    not exceed the cap ratio at its own place.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    table = totals.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn))
    table = table.withColumn("cap", F.lit(float(max_epochs)) * F.col("source_size"))
    table = table.withColumn("ratio", F.col("cap") / F.col("weight"))
    everything = Window.partitionBy()
    before = Window.orderBy("ratio", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy("ratio", F.col("source").isNull(), "source").rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    table = table.withColumn("level", level)
    table = table.withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything))
    # Without a feasible level every source is at its cap.
    target = F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return table.select("source", "source_size", target.alias("target"))


def mixing_plan(sizes: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """One row per source: size, target, whole repetitions and where its sample ends.

    ``sizes`` has ``source, size, place``. The sample of a source is the start
    of its seeded order. Sizes are summed per slice of that order first, so only
    the slice in which the sample ends is ever sorted.
    """
    targets = source_targets(sizes, weights, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (targets.withColumn("whole", whole)
               .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    slices = sizes.groupBy("source", F.shiftright("place", SLICE_SHIFT).alias("slice")).agg(F.sum("size").alias("size"))
    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    slices = slices.withColumn("until", F.sum("size").over(running)).withColumnRenamed("source", "slice_source")
    plan = targets.join(slices, F.col("source").eqNullSafe(F.col("slice_source"))
                        & (F.col("until") >= F.col("rest")) & (F.col("until") - F.col("size") < F.col("rest")), "left")
    plan = plan.select("source", "source_size", "target", "whole", "slice",
                       (F.col("rest") - F.col("until") + F.col("size")).alias("within"))
    ends = sizes.withColumn("place_slice", F.shiftright("place", SLICE_SHIFT)).withColumnRenamed("source", "doc_source")
    last = plan.select("source", "slice", "within").where("slice is not null")
    ends = ends.join(last, F.col("source").eqNullSafe(F.col("doc_source")) & (F.col("slice") == F.col("place_slice")))
    ends = ends.groupBy("source", "within", "place").agg(F.sum("size").alias("size"))
    order = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    ends = ends.withColumn("middle", F.sum("size").over(order) - F.col("size") / 2)
    ends = (ends.where(F.col("middle") <= F.col("within")).groupBy(F.col("source").alias("end_source"))
            .agg(F.max("place").alias("last_place")))
    return (plan.join(ends, F.col("source").eqNullSafe(F.col("end_source")), "left")
            .select("source", "source_size", "target", "whole", "slice", "last_place"))


def with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan of each document's source as one column, so that no other column can clash.

    The plan is stored first: Spark then knows how small it is and sends it to the
    documents instead of shuffling their texts.
    """
    plan = stored(plan, "mixing-plan").select(F.struct("*").alias(PLAN))
    return docs.join(plan, docs["source"].eqNullSafe(F.col(f"{PLAN}.source")))


def repeats(place: Column) -> Column:
    """How often a document at this place of its source's order is to be read."""
    slice_, end = F.shiftright(place, SLICE_SHIFT), F.col(f"{PLAN}.slice")
    sampled = (slice_ < end) | ((slice_ == end) & (place <= F.col(f"{PLAN}.last_place")))
    return (F.col(f"{PLAN}.whole") + F.coalesce(sampled, F.lit(False)).cast("int")).cast("long")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3,
                seed: int = 17) -> DataFrame:
    """``doc_id, source, size, source_size, target, repeats, taken`` for every document.

    Null and empty texts have size 0 and follow their source. Null is a source
    of its own. Rows that repeat a ``doc_id`` are taken or left together. An
    empty table gives an empty result. Other columns do not matter.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               draw(F.col("doc_id"), seed).alias("place")), "document-sizes")
    mixed = with_plan(sizes, mixing_plan(sizes, weights, max_epochs)).withColumn("repeats", repeats(F.col("place")))
    return mixed.select("doc_id", "source", "size", f"{PLAN}.source_size", f"{PLAN}.target", "repeats",
                        (F.col("size") * F.col("repeats")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3,
                    seed: int = 17) -> DataFrame:
    """The documents that the mix takes, with ``repeats``, how often each is to be read.

    All their columns stay as they are; only one named ``repeats`` is replaced.
    """
    sizes = stored(docs.select("source", word_count(F.col("text")).alias("size"),
                               draw(F.col("doc_id"), seed).alias("place")), "document-sizes")
    mixed = with_plan(docs, mixing_plan(sizes, weights, max_epochs))
    return mixed.withColumn("repeats", repeats(draw(F.col("doc_id"), seed))).where("repeats > 0").drop(PLAN)
