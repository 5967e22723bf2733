"""Mix sources to target weights by capped water-filling.

Every source should give its weight's share of all words, but none may be
repeated more than a set number of times.  Sources that would be are held at that
limit, and what they leave over goes to the others by weight, until it fits.
Documents are taken whole: as many full rounds as the target allows, and a drawn
part of the source once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diskpulse.session import checkpoint_root, scratch_dir
from diskpulse.sources.tables import store

EPOCHS = 3
#: Draws of the last, partial round that each source chooses from.
DRAWS = 32

#: Columns that :func:`repeats` adds.
ADDED = ("source_size", "target", "repeats")

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text, runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Columns source and weight: sources by code point, null last, weigh 1, 2, 3, 1, 2, ..."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    return docs.select("source").distinct().select("source", weight.cast("double").alias("weight"))


def water_fill(sources: DataFrame, epochs: int = EPOCHS) -> DataFrame:
    """Add ``target`` to one row a source with its ``source_size`` and ``weight``.

    Targets are in proportion to the weights but at most ``epochs`` times the
    source's size, and sum up to all sizes.  Sorted by the level at which each
    source fills up, the level of the rest follows from running sums; so no loop
    is needed.  Sources of no weight or size get nothing.
    """
    # One row a source: the running sums fit into one task.
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source"))
    before, after = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    cap = F.when(F.col("weight") > 0, F.col("source_size") * F.lit(float(epochs))).otherwise(0.0)
    ranked = sources.withColumn("cap", cap).withColumn("total", F.sum("source_size").over(Window.partitionBy()))
    open_ = ranked.where("cap > 0").withColumn(
        "level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    )
    level = F.max(F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level"))).over(Window.partitionBy())
    targets = open_.select("source", F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap"))).alias("target"))
    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    return (
        sources.alias("s").join(targets.alias("t"), same, "left").select("s.*", F.coalesce("t.target", F.lit(0.0)).alias("target"))
    )


def _drawn(seed: int, draw: Column | int) -> Column:
    """A number from 0 to 1 for each document and draw."""
    draw = draw if isinstance(draw, Column) else F.lit(draw)
    return F.pmod(F.xxhash64("doc_id", draw, F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)


def plan_mix(docs: DataFrame, weights: DataFrame, epochs: int = EPOCHS, seed: int = 0) -> DataFrame:
    """One row a source: source_size, target, full rounds, the part of one more, and its draw.

    ``docs`` has doc_id, source and size.  The part is drawn by a hash of the id; of
    DRAWS such draws each source takes the one whose words come nearest its target.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    same = F.col("z.source").eqNullSafe(F.col("w.source"))
    joined = sizes.alias("z").join(weights.alias("w"), same, "left").select("z.*", F.coalesce("w.weight", F.lit(0.0)).alias("weight"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    planned = water_fill(joined, epochs).withColumn("rounds", F.floor(rate).cast("int")).withColumn("part", rate - F.col("rounds"))
    planned = planned.checkpoint()
    same = F.col("d.source").eqNullSafe(F.col("p.source"))
    by_source = docs.alias("d").join(planned.select("source", "part").alias("p"), same).select("d.doc_id", "d.size", "p.*")
    taken = [F.sum(F.when(_drawn(seed, k) < F.col("part"), F.col("size")).otherwise(0)).alias(f"draw_{k}") for k in range(DRAWS)]
    totals = by_source.groupBy("source").agg(F.first("part").alias("own_part"), F.sum("size").alias("all"), *taken)
    off = [F.struct(F.abs(F.col(f"draw_{k}") - F.col("own_part") * F.col("all")).alias("off"), F.lit(k).alias("draw")) for k in range(DRAWS)]
    best = totals.select("source", F.array_min(F.array(*off))["draw"].alias("draw"))
    same = F.col("p.source").eqNullSafe(F.col("b.source"))
    return planned.alias("p").join(best.alias("b"), same).select("p.*", "b.draw").checkpoint()


def repeats(docs: DataFrame, weights: DataFrame, epochs: int = EPOCHS, seed: int = 0) -> DataFrame:
    """``docs`` (doc_id, source, text, ...) with source_size, target and ``repeats``, how often to take it.

    Sizes are in words.  The same seed gives the same mix however the rows are
    dealt out.  Columns of ``docs`` with the names of the new ones are replaced.  Sources without a weight are left out of the mix (0 repeats), a null
    source is one like any other, and documents without words cost nothing.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    plan = plan_mix(sized, weights, epochs, seed)
    columns = ["source_size", "target", "rounds", "part", "draw"]
    plan = plan.select(F.col("source").alias("mix_source"), *[F.col(c).alias(f"mix_{c}") for c in columns])
    # One row a source.  As a stored table Spark knows its size, so texts stay where they are.
    plan = store(plan, scratch_dir(docs.sparkSession, "source-mix") + "/plan")
    docs = docs.select("doc_id", "source", "text", *[c for c in docs.columns if c not in ("doc_id", "source", "text", *ADDED, *plan.columns)])
    joined = docs.join(plan, F.col("source").eqNullSafe(F.col("mix_source")), "left")
    once_more = (_drawn(seed, F.col("mix_draw")) < F.col("mix_part")).cast("int")
    return joined.select(
        *docs.columns,
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_rounds") + once_more).alias("repeats"),
    )
