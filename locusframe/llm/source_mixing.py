"""Mixing sources to target weights, with repeats and a weighted draw of the rest.

Each source gets a share of the wanted words by its weight, but never more than
``most`` times what it has; what it cannot give is shared among the others by
the same weights.  A source whose target is above its size is taken whole as
often as it fits, and the rest is drawn: each document gets an exponential key
``-ln(u) / weight`` (Efraimidis and Spirakis), where ``u`` follows from its id,
and documents are taken by rising key until the source's budget is full.

The draw does not sort a source in one task.  Keys are counted in steps, the
steps of a source are summed up, and only the keys and sizes of the one step in
which the budget runs out are put in order, in ranges.  That gives each source the
last key that it draws, which every document is then held against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from locusframe.llm.common import WORD, read_table, stored
from locusframe.operators.ordering import number_rows

#: Steps in which the keys of a source are counted.
STEPS = 1 << 14


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """A weight from 0.1 to 1: the share of letters and blanks, which junk lacks."""
    odd = F.length(F.regexp_replace(text, r"[\p{L}\s.,]+", ""))
    return F.greatest(F.lit(0.1), 1 - F.coalesce(F.try_divide(odd, F.length(text)), F.lit(0.0)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``sizes(source, source_size)`` with ``target``, the words to take of each source.

    Sources in order have the given weights in turn.
    Filled sources leave the sharing one after another, by rising size over
    weight, so running sums say where it ends and no loop is needed.
    """
    turn = (F.row_number().over(Window.orderBy("source")) - 1) % len(weights)
    rows = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    everything = Window.partitionBy(F.lit(0))
    # Filled before this one: all with less size for their weight.
    before = Window.orderBy(F.col("source_size") / F.col("_weight"), "source").rowsBetween(
        Window.unboundedPreceding, -1
    )
    filled, used = F.sum("source_size").over(before), F.sum("_weight").over(before)
    left = share * F.sum("source_size").over(everything) - most * F.coalesce(filled, F.lit(0))
    rows = rows.withColumn("_level", left / (F.sum("_weight").over(everything) - F.coalesce(used, F.lit(0.0))))
    # The level at which sharing stops is that of the first source that it does not fill.
    open_ = F.col("_level") * F.col("_weight") < most * F.col("source_size")
    rows = rows.withColumn("_stop", F.min(F.when(open_, F.struct(F.col("source_size") / F.col("_weight"), "source", "_level"))).over(everything)["_level"])
    target = F.least(most * F.col("source_size"), F.coalesce("_stop", "_level") * F.col("_weight"))
    return rows.select("source", "source_size", target.cast("double").alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2,
    quality: Column | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    steps: int = STEPS,
    seed: int = 0,
) -> DataFrame:
    """``(row, size, source_size, target, copies)`` for every row of ``docs``.

    ``row`` is the row as it was, ``size`` counts its words, ``share`` is what the
    mix takes of all words, and ``copies`` says how often it takes the document.
    The last document drawn from a source goes in if that brings the source
    nearer to its target.  ``quality`` weighs documents in the draw, by default
    :func:`text_quality`.

    A null source is a source.  Documents without words are taken as often as
    their source is taken whole.  Rows that repeat an id are documents of their
    own; those that repeat id and text are drawn together.  The same rows and ``seed`` always give the same mix.
    """
    content = F.col(text).cast("string")
    uniform = (F.pmod(F.xxhash64(F.col(doc_id), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weight = F.greatest(F.coalesce(text_quality(content) if quality is None else quality, F.lit(0.0)), F.lit(1e-6))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.struct(F.col(source).isNull().alias("none"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("name")).alias("source"),
        word_count(content).alias("size"),
        (-F.log(uniform) / weight).alias("key"),
        F.xxhash64(F.col(text)).alias("tie"),
    )
    # 1 - exp(-key) rises with the key and is spread over 0 to 1.
    rows = rows.withColumn("step", F.floor((1 - F.exp(-F.col("key"))) * steps).cast("int"))

    counted = stored(rows.groupBy("source", "step").agg(F.sum("size").alias("words")), "mix-steps")
    targets = source_targets(counted.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    targets = targets.withColumn("whole", whole).withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
    running = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    ends = counted.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0))).join(targets, "source")
    ends = ends.filter((F.col("before") < F.col("budget")) & (F.col("before") + F.col("words") >= F.col("budget")))
    ends = ends.select("source", F.col("step").alias("last"), "before", "words", "budget")
    # Words that all sources before this one have in their last steps; one row for each source.
    earlier = Window.orderBy("source").rowsBetween(Window.unboundedPreceding, -1)
    ends = stored(ends.withColumn("others", F.coalesce(F.sum("words").over(earlier), F.lit(0))), "mix-ends")

    at_end = rows.join(ends.select("source", F.col("last").alias("step")), ["source", "step"]).groupBy("source", "key", "tie").agg(F.sum("size").alias("size"))
    at_end = number_rows(at_end, [F.col("source"), F.col("key"), F.col("tie")], weight="size", running_col="until").join(ends, "source")
    until = F.col("before") + F.col("until") - F.col("others")
    # With this document the source is at most as far over its budget as it is under without it.
    cuts = at_end.filter(2 * until - F.col("size") <= 2 * F.col("budget")).groupBy("source").agg(F.max(F.struct("key", "tie")).alias("cut"))
    plan = targets.join(ends.select("source", "last"), "source", "left").join(cuts, "source", "left")
    joined = rows.join(stored(plan, "mix-plan"), "source")
    at_cut = (F.col("step") == F.col("last")) & (F.struct("key", "tie") <= F.col("cut"))
    joined = joined.withColumn("drawn", F.coalesce((F.col("step") < F.col("last")) | at_cut, F.lit(False)))
    copies = (F.col("whole") + F.col("drawn").cast("int")).cast("int").alias("copies")
    return joined.select("row", "size", "source_size", "target", copies)


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as :func:`mix_sources` takes it."""
    mix = mix_sources(docs, **options).filter("copies > 0")
    return mix.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes of each document: weights 5, 2, 1 in turn, 150% of all words."""
    mix = mix_sources(read_table(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.5, most=2)
    return mix.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"))
