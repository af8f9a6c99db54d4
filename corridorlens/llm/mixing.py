"""Mixing sources to target weights: whole epochs, then a quality-weighted sample up to the word budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corridorlens.llm.common import WORD, broadcast_if_small, documents, unused_name
from corridorlens.plans.common import materialize

#: No source is repeated more often than this.
MAX_EPOCHS = 3

#: Sources weigh 1, 2, 3, 1, 2, 3, ... in code point order, a null source last.
WEIGHTS = (1, 2, 3)

#: Places of a draw are numbers of three base-256 digits.
DIGITS = 3

SEED = 7


def word_count(text: Column) -> Column:
    """Number of words of a text (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def text_quality(text: Column) -> Column:
    """Quality weight from 0.1 to 1: the share of a text's characters that are no marks, digits or capitals."""
    odd = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789#*$%&|<>!_=+~^@{}[]\\/", ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - odd / F.nullif(F.length(text), F.lit(0))), F.lit(0.1))


def draw_place(quality: Column, *key: Column) -> Column:
    """A document's place in its source's draw, from 0 to 2**24 - 1; low places are taken first.

    Weighted sampling without replacement takes the smallest of the exponential
    keys ``-ln(u) / quality``. ``u`` comes from a hash of ``key``, so reruns agree.
    Places are spaced evenly in the key's logarithm, where no quality makes any
    place crowded: the fullest holds about a millionth of a source.
    """
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(SEED), *key), 11) + 0.5) / F.lit(2.0**53)
    span = (F.log2(-F.log(u) / quality) + 54) / 70
    return F.greatest(F.lit(0), F.least(F.lit(2 ** (8 * DIGITS) - 1), F.floor(span * 2 ** (8 * DIGITS)))).cast("int")


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size in words, place in the draw) of every row."""
    place = draw_place(text_quality(F.col("text")), F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.col("text")))
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place.alias("place"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target): the words wanted of each source.

    The total of all sizes is shared by weight. A share beyond ``MAX_EPOCHS``
    times the source is cut there and the excess shared among the others by
    weight, until none is above. That is: one level for all, ``target = min(level *
    weight, cap)``, found by going through the sources in the order in which they
    reach their caps. Works on one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS)))
    weighed = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source",
        "source_size",
        (F.col("source_size") * MAX_EPOCHS).cast("double").alias("cap"),
        F.get(F.array(*map(F.lit, WEIGHTS)), turn.cast("int")).cast("double").alias("weight"),
    )
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source"))
    before, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(rest))
    # A level that takes too few or too many sources as full comes out too low, so the highest is the right one.
    target = F.least(F.col("cap"), F.max("level").over(Window.partitionBy()) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def draw_plan(spark: SparkSession, sizes: DataFrame) -> DataFrame:
    """``source_targets`` with the whole ``epochs`` of each source, and who is taken once more.

    That is who stands at places up to ``cut``, the last one at which the running
    total of sizes, in order of place, stays within the rest of the budget, and at
    place ``filler``, whose size comes nearest to what is left then. The cut is found
    digit by digit: each pass adds up sizes per source and next digit (at most 256
    sums a source, pre-aggregated), never ordering the documents of a source in one
    task.
    """
    targets = materialize(spark, source_targets(sizes), "targets")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    budget = F.greatest(F.lit(0.0), F.col("target") - F.col("epochs") * F.col("source_size"))
    plan = targets.withColumn("epochs", epochs.cast("int")).withColumn("left", budget).withColumn("prefix", F.lit(0))
    for level in range(DIGITS):
        shift = 8 * (DIGITS - 1 - level)
        named = plan.select(F.col("source").alias("of"), "prefix", "left")
        within = sizes.join(broadcast_if_small(named, F.length("of") * 4 + 64), sizes["source"].eqNullSafe(named["of"]))
        within = within.where(F.shiftright("place", shift + 8) == F.col("prefix"))
        sums = within.groupBy("of", F.shiftright("place", shift).alias("digit")).agg(F.sum("size").alias("sum"), F.first("left").alias("left"))
        upto = F.sum("sum").over(Window.partitionBy("of").orderBy("digit"))
        reached = sums.withColumn("upto", upto).where(F.col("upto") - F.col("sum") <= F.col("left"))
        last = reached.groupBy("of").agg(F.max(F.struct("digit", "sum", "upto")).alias("last"))
        joined = plan.join(last, plan["source"].eqNullSafe(last["of"]), "left")
        rest = F.col("left") - F.coalesce(F.col("last.upto") - F.col("last.sum"), F.lit(0))
        prefix = F.coalesce("last.digit", F.shiftleft("prefix", 8))
        if level == DIGITS - 1:  # the place reached last is taken only if it fits
            fits = F.coalesce(F.col("last.sum") <= rest, F.lit(False))
            prefix = prefix - F.when(fits, 0).otherwise(1)
            rest = rest - F.when(fits, F.col("last.sum")).otherwise(0)
        plan = joined.select("source", "source_size", "target", "epochs", rest.alias("left"), prefix.alias("prefix"))
        plan = materialize(spark, plan, "draw")
    named = plan.select(F.col("source").alias("of"), "prefix", "left")
    others = sizes.join(broadcast_if_small(named, F.length("of") * 4 + 64), sizes["source"].eqNullSafe(named["of"]))
    gap = F.abs(F.col("size") - F.col("left"))
    others = others.where((F.col("place") > F.col("prefix")) & (gap < F.col("left")))
    fillers = others.groupBy("of").agg(F.min(F.struct(gap.alias("gap"), "place"))["place"].alias("filler"))
    filled = plan.join(fillers, plan["source"].eqNullSafe(fillers["of"]), "left")
    filled = filled.select("source", "source_size", "target", "epochs", F.col("prefix").alias("cut"), F.coalesce("filler", F.lit(-1)).alias("filler"))
    return materialize(spark, filled, "plan")


def _copies(plan: Column, place: Column) -> Column:
    """How often a document is taken, given its source's row of ``draw_plan``."""
    return plan["epochs"] + F.when((place <= plan["cut"]) | (place == plan["filler"]), 1).otherwise(0)


def mixed_sizes(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every row: the words the mix takes of it, repeats counted.

    All documents of a source are taken ``floor(target / source_size)`` times;
    the rest of the target is drawn by quality. A null text has no words. Rows that
    repeat share one fate; rows without an id are told apart by their texts. An
    empty table gives no rows; other columns are ignored.
    """
    sizes = materialize(spark, measured(docs), "sizes")
    plan = draw_plan(spark, sizes)
    named = plan.select(F.struct(F.col("source").alias("of"), "source_size", "target", "epochs", "cut", "filler").alias("plan"))
    named = broadcast_if_small(named, F.length("plan.of") * 4 + 64)
    taken = F.col("size") * _copies(F.col("plan"), F.col("place"))
    return sizes.join(named, sizes["source"].eqNullSafe(named["plan"]["of"])).select(
        "doc_id", "size", "plan.source_size", "plan.target", taken.alias("taken"), "source"
    )


def mix(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with every row as often as the mix takes it (maybe not at all); same columns."""
    sizes = materialize(spark, measured(docs), "sizes")
    plan = draw_plan(spark, sizes).select(F.struct(F.col("source").alias("of"), "epochs", "cut", "filler").alias("plan"))
    plan = broadcast_if_small(plan, F.length("plan.of") * 4 + 64)
    place, held = unused_name(docs, "place"), unused_name(docs, "plan")
    plan = plan.withColumnRenamed("plan", held)
    quality = text_quality(docs["text"])
    marked = docs.withColumn(place, draw_place(quality, docs["doc_id"], F.when(docs["doc_id"].isNull(), docs["text"])))
    joined = marked.join(plan, marked["source"].eqNullSafe(plan[held]["of"]))
    return joined.withColumn(place, F.explode(F.array_repeat(F.lit(0), _copies(F.col(held), F.col(place))))).select(*[joined[c] for c in docs.columns])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of the whole ``documents`` table."""
    return mixed_sizes(spark, documents(spark, folder))
