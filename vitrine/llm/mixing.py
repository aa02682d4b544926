"""Mix sources to target weights by weighted sampling without replacement.

Every document gets an exponential key scaled by its quality weight (Efraimidis and Spirakis): the
smallest keys of a source are a weighted sample of it, of whatever size. A source whose target
exceeds its size first repeats all its documents in complete epochs; the rest of its target is
filled in key order until the words taken reach it.

A source can hold any share of all rows, so its keys are cut into ranges: word counts are summed
per range, and only rows of one range are ever sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.text import n_words
from vitrine.session import stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
RANGE_ROWS = 20_000


def plainness(text: Column) -> Column:
    """Quality weight between 0 and 1: the fewer symbols per character, the higher."""
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>]"))
    return 1 / (1 + 20 * symbols / F.greatest(F.char_length(text), F.lit(1)))


def sampling_key(doc_id: Column, text: Column, weight: Column, seed: int) -> Column:
    """An exponential variate with rate ``weight``, fixed by the row's content and ``seed``.

    Rows equal in id and text share a key, and with it one fate.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / F.greatest(F.coalesce(weight, F.lit(0.0)), F.lit(1e-6))


def key_range(key: Column, ranges: int) -> Column:
    """Which of ``ranges`` a sampling key falls into, in key order.

    Among rows of weight w, up to 1, no range holds more than 4/w * exp(w - 2) times its even share,
    which is 1.5 for a weight of 1 and 6 for 0.1, however many ranges there are.
    """
    return F.floor(key / (1 + key) * ranges)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per source its words and its target; ``sizes`` holds ``source`` and ``size``.

    Sources in code point order, NULL last, take the weights in turn and share all words by them.
    A target stops at ``max_epochs`` times its source; what is over goes to the other sources by
    weight, again until no target is above its limit. The windows see one row per source.
    """
    every = Window.partitionBy()
    named = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(turn, (F.row_number().over(named) - 1) % len(weights)))
        .withColumn("limit", max_epochs * F.col("source_size").cast("double"))
        # Words per unit of weight at which a source reaches its limit: the lowest fill first.
        .withColumn("full_at", F.col("limit") / F.col("weight"))
    )
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(every)
    level = lambda used, weight: (total - F.coalesce(used, F.lit(0.0))) / F.nullif(
        F.sum("weight").over(every) - F.coalesce(weight, F.lit(0.0)), F.lit(0.0)
    )
    sources = sources.withColumn(
        "full", F.col("full_at") <= level(F.sum("limit").over(before), F.sum("weight").over(before))
    )
    only_full = lambda c: F.sum(F.when(F.col("full"), F.col(c))).over(every)
    share = F.col("weight") * level(only_full("limit"), only_full("weight"))
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.least(F.col("limit"), share))
    return sources.select("source", "source_size", target.alias("target"))


def mix_plan(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per source its size, target, complete ``epochs`` and the largest key taken once more.

    ``sizes`` has a row per document: ``source``, ``size`` in words and sampling ``key``.
    """
    targets = source_targets(sizes, weights, max_epochs)
    epochs = F.least(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(max_epochs))
    targets = targets.withColumn("epochs", F.coalesce(epochs, F.lit(0)).cast("int"))
    targets = stored(targets.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-targets")
    ranged = sizes.withColumn("range", key_range(F.col("key"), max(1, sizes.count() // RANGE_ROWS)))
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col("source").alias("s"), F.col("range").alias("r"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")
    )
    starts = starts.join(targets, F.col("s").eqNullSafe(F.col("source"))).select("s", "r", "start", "rest").where("start < rest")
    open_rows = ranged.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
    running = Window.partitionBy("source", "range").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    # A document is taken while at least half of it still fits, which lands nearest the target.
    fits = F.col("start") + F.sum("size").over(running) - F.col("size") / 2 <= F.col("rest")
    last = open_rows.withColumn("fits", fits).where("fits").groupBy("s").agg(F.max("key").alias("last_key"))
    joined = targets.join(last, F.col("source").eqNullSafe(F.col("s")), "left")
    return stored(joined.select("source", "source_size", "target", "epochs", "last_key"), "mix-plan")


def _planned(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with their source's plan and ``copies``, how often the mix takes each."""
    plan = plan.withColumnRenamed("source", "plan_source")
    joined = rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source")), "left").drop("plan_source")
    again = F.when(F.col("key") <= F.col("last_key"), 1).otherwise(0)
    return joined.withColumn("copies", F.col("epochs") + again)


def document_sizes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 11) -> DataFrame:
    """``row`` (the input's columns), ``source``, ``size`` in words and sampling ``key``."""
    key = sampling_key(docs[doc_id], docs[text], plainness(docs[text]), seed)
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    return docs.select(row, docs[source].alias("source"), n_words(docs[text]).alias("size"), key.alias("key"))


def mix_counts(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``sizes`` with each document's source size, target and ``taken`` words, repeats counted."""
    mixed = _planned(sizes, mix_plan(sizes, weights, max_epochs))
    return mixed.withColumn("taken", F.col("size") * F.col("copies"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, **columns) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it.

    Documents without words add nothing to a mix; they are kept as often as their source has
    complete epochs. An empty table stays empty.
    """
    sizes = document_sizes(docs, **columns)
    plan = mix_plan(stored(sizes.drop("row"), "mix-sizes"), weights, max_epochs)
    mixed = _planned(sizes, plan).where("copies > 0")
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
