"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a budget of words: its weight's share of the total, at most
``MOST_EPOCHS`` times what it holds, with the excess shared out again by
weight. A budget of 2.3 times a source means two complete epochs and then a
sample of 0.3. The sample is an Efraimidis-Spirakis draw: each document gets an
exponential key divided by its quality weight, and documents are taken in key
order until their prefix sum of words reaches the rest of the budget.

Keys come from a hash of the document, so reruns agree. A source is cut into
key ranges, whose totals place each range's prefix sums; only the range in which
the budget ends is cut again, and sorted once it is small. What remains of the draw is
one row per source, with the last key taken, and applying it to documents needs
no shuffle by document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiermart.llm.storage import stored
from tiermart.llm.text import word_count
from tiermart.operators.joins import has_at_most

MOST_EPOCHS = 3
WEIGHTS = (5.0, 2.0, 1.0)
SORTED = 100_000  # documents of one source that a task may sort; a larger range is cut again
BROADCAST_SOURCES = 100_000  # rows of the plan that may be sent to every task


def cleanliness(text: Column) -> Column:
    """A quality weight in (0, 1]: lower the more mark-up symbols a text holds per word."""
    symbols = F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0))
    return F.lit(1.0) / (F.lit(1.0) + symbols / F.greatest(word_count(text), F.lit(1)))


def draw(key: Column, text: Column, source: Column, quality: Column | None = None) -> Column:
    """A struct of a document's ``source``, ``size`` in words and sampling key ``at``.

    ``quality`` weights must be positive.
    """
    mixed = F.shiftrightunsigned(F.xxhash64(key, text), 11).cast("double")
    uniform = (mixed + 0.5) / float(1 << 53)
    weight = cleanliness(text) if quality is None else quality
    return F.struct(
        source.alias("source"), word_count(text).alias("size"), (-F.log(uniform) / weight).alias("at")
    )


def budgets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_EPOCHS) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, NULL last, take ``weights`` in turn,
    repeating. Whatever a source can't take goes to the others by weight. That
    ends with all uncapped sources at one common amount per unit of weight,
    which is found from running sums over the sources ordered by the amount at
    which each is full.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    full = F.col("source_size") * F.lit(float(most)) / F.col("weight")
    everything = Window.partitionBy()
    earlier = Window.orderBy(full, F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - before(F.col("source_size") * float(most))) / (
        F.sum("weight").over(everything) - before(F.col("weight"))
    )
    # The first source that isn't full at its level fixes the level of all later ones.
    leveled = weighed.withColumn("level", level).withColumn(
        "level", F.min_by("level", F.when(full >= F.col("level"), F.struct(full, F.col("source")))).over(everything)
    )
    most_words = F.col("source_size") * float(most)
    return leveled.select(
        "source", "source_size", F.coalesce(F.least(most_words, F.col("level") * F.col("weight")), most_words).alias("target")
    )


def mix_plan(drawn: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_EPOCHS) -> DataFrame:
    """One row per source: its budget, complete epochs and the last sampling key taken.

    ``drawn`` has the columns of ``draw`` for all documents. Returns
    ``mix_source``, ``source_size``, ``target``, ``epochs`` and ``last`` (NULL
    if nothing is taken beyond the epochs). A document belongs to the sample if
    the budget reaches its middle.
    """
    sizes = drawn.groupBy("source").agg(F.sum("size").alias("source_size"))
    shares = stored(
        budgets(sizes, weights, most).select(
            F.col("source").alias("mix_source"), "source_size", "target",
            F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))).otherwise(0).cast("int").alias("epochs"),
        ),
        "mix-shares",
    )
    # Keys of any size as whole numbers in the same order; their high bits cut a source into ranges.
    ranked = drawn.withColumn("rank", F.floor((F.log(F.greatest("at", F.lit(1e-300))) + 800) * float(1 << 43)))
    same = F.col("source").eqNullSafe(F.col("mix_source"))
    ends = shares.select(
        "mix_source", (F.col("target") - F.col("epochs") * F.col("source_size")).alias("rest"),
        F.lit(0).cast("long").alias("start"), F.lit(None).cast("double").alias("before"), F.lit(0).cast("long").alias("end"),
    )
    inside = lambda shift: ranked.join(_sent(ends), same & (F.shiftright("rank", shift) == F.col("end")))
    earlier = Window.partitionBy("mix_source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    last_shift = 62
    for shift in (42, 30, 18, 6):
        # Only the range in which a source's budget ends is looked at more closely.
        ranges = inside(last_shift).groupBy("mix_source", F.shiftright("rank", shift).alias("piece")).agg(
            F.first("rest").alias("rest"), F.first("start").alias("start"), F.first("before").alias("before"),
            F.sum("size").alias("words"), F.max("at").alias("highest"), F.count(F.lit(1)).alias("n"),
        )
        placed = ranges.withColumn("start", F.col("start") + F.coalesce(F.sum("words").over(earlier), F.lit(0))).withColumn(
            "before", F.coalesce(F.max("highest").over(earlier), F.col("before"))
        )
        reached = placed.filter((F.col("words") > 0) & (F.col("rest") <= F.col("start") + F.col("words")))
        first = F.min(F.struct("piece", "rest", "start", "before", "n")).alias("end")
        ends = stored(reached.groupBy("mix_source").agg(first).select("mix_source", "end.*").withColumnRenamed("piece", "end"), "mix-ends")
        last_shift = shift
        if (ends.agg(F.max("n")).first()[0] or 0) <= SORTED:
            break
    so_far = Window.partitionBy("mix_source").orderBy("at", "size").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("start") + F.coalesce(F.sum("size").over(so_far), F.lit(0)) + F.col("size") / 2
    taken = inside(last_shift).withColumn("middle", middle).filter("middle <= rest").groupBy("mix_source").agg(F.max("at").alias("in_range"))
    # Without a document taken from its last range, a sample ends with the range before.
    lasts = ends.select(F.col("mix_source").alias("source"), "before").join(taken, same, "left").select(
        "source", F.coalesce("in_range", "before").alias("last")
    )
    plan = stored(shares.join(lasts, same, "left").drop("source"), "mix-plan")
    return _sent(plan)


def _sent(plan: DataFrame) -> DataFrame:
    """Rows per source, broadcast unless there are very many: a source that holds most documents then needs no shuffle."""
    return F.broadcast(plan) if has_at_most(plan, BROADCAST_SOURCES) else plan


def copies(at: Column) -> Column:
    """How often the mix takes a document with sampling key ``at``, next to its source's plan columns."""
    return F.col("epochs") + F.when(at <= F.col("last"), 1).otherwise(0)


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, quality: Column | None = None) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it, columns unchanged.

    ``docs`` has ``doc_id``, ``text`` and ``source``. NULL sources form one
    source. Texts without words have no weight in any budget; they follow the
    epochs and the sample like others. Identical rows are taken alike. No row
    appears more than ``MOST_EPOCHS`` times, and an empty table stays empty.
    """
    drawn = draw(F.col("doc_id"), F.col("text"), F.col("source"), quality)
    plan = mix_plan(stored(docs.select(drawn.alias("d")).select("d.*"), "mix-keys"), weights)
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"), drawn.alias("d"))
    chosen = rows.join(plan, F.col("d.source").eqNullSafe(F.col("mix_source")))
    times = copies(F.col("d.at"))
    repeated = chosen.filter(times > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), times)))
    return repeated.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document, next to its source's size and target in words."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    drawn = draw(F.col("doc_id"), F.col("text"), F.col("source"))
    keyed = stored(docs.select("doc_id", drawn.alias("d")).select("doc_id", "d.*"), "mix-keys")
    plan = mix_plan(keyed.drop("doc_id"))
    return keyed.join(plan, F.col("source").eqNullSafe(F.col("mix_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies(F.col("at"))).cast("long").alias("taken"), "source"
    )
