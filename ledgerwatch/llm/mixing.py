"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a target number of words. Complete epochs over the source come first; the
rest is filled with documents in ascending order of an exponential key divided by the
document's quality weight (Efraimidis and Spirakis, 2006). Documents longer than what is still
missing are passed over; when no other is left, one of them closes the gap if that comes closer to
the target. Keys depend on the document alone, so reruns agree.

Where the target is reached is found without sorting a source in one task: keys fall into a fixed
number of cells, the totals of the cells are summed up, the cell in which the target is passed is
cut into cells again, and only one of those is sorted. This is repeated from each document that
does not fit. The list of sources, not of documents, is held by the driver.

Missing and empty texts have no words and are never repeated into the mix; a missing source is
a source of its own; rows that repeat both id and text are taken together or not at all.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.exact_dedup import WHITE_SPACE
from ledgerwatch.llm.tables import whole_text
from ledgerwatch.sources.tables import stored

MOST_EPOCHS = 3
CELLS = 4096
LARGEST_KEY = 200.0  # keys above it, from very low weights, share a cell at first


def word_count(text: Column) -> Column:
    """The number of words between ASCII white space."""
    return F.char_length(F.translate(F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x"), WHITE_SPACE, "")).cast("long")


def prose_quality(text: Column, words: Column) -> Column:
    """A default quality weight between 0.2 and 1: texts whose mean word length is far from
    that of prose (lists of codes, run-together text, single letters) come later."""
    mean = F.char_length(text) / F.greatest(words, F.lit(1))
    return F.greatest(F.lit(0.2), 1 - F.abs(mean - 6.5) / 10)


def cycled_weights(sources: list[str | None]) -> list[float]:
    """Weights 1, 2, 3, repeating over the sources in order."""
    return [1.0 + i % 3 for i in range(len(sources))]


def share_out(total: float, sizes: list[int], weights: list[float], most_epochs: int = MOST_EPOCHS) -> list[float]:
    """Targets in proportion to the weights, none above ``most_epochs`` times its source's
    size; what a full source leaves is shared out again among the others."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        left = total - sum(targets[i] for i in range(len(sizes)) if i not in open_)
        unit = left / sum(weights[i] for i in open_)
        for i in open_:
            targets[i] = unit * weights[i]
        full = {i for i in open_ if targets[i] > most_epochs * sizes[i]}
        for i in full:
            targets[i] = float(most_epochs * sizes[i])
        if not full:
            break
        open_ -= full
    return targets


def _sized(docs: DataFrame, seed: int, quality: Callable[[Column, Column], Column]) -> DataFrame:
    """The documents with a column ``_mix``: source, size and key."""
    text = whole_text()
    words = docs.withColumn("_mix", F.struct(word_count(text).alias("size")))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5) / float(1 << 52)
    key = -F.log(uniform) / quality(text, F.col("_mix.size"))
    return words.withColumn("_mix", F.struct(
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("name"), F.col("source").isNull().alias("unnamed"),
        F.col("_mix.size").alias("size"), key.alias("key")))


def _fill(sizes: DataFrame, open_: list[tuple]) -> list[Row]:
    """For sources (name, unnamed, after, most, rest): the first key after ``after`` at which the
    documents of at most ``most`` words pass ``rest`` words, missing if they never do, and their words before it."""
    source = ["name", "unnamed"]
    goals = sizes.sparkSession.createDataFrame(open_, "name string, unnamed boolean, after double, most double, rest double")
    fit = sizes.join(F.broadcast(goals), source).filter("key > after AND size <= most")
    inside = fit.withColumns({"low": F.lit(0.0), "high": F.lit(LARGEST_KEY), "before": F.lit(0)})
    upto = F.col("before") + F.sum("size").over(Window.partitionBy(*source).orderBy("cell"))
    for _ in range(2):
        cell = F.floor((F.col("key") - F.col("low")) / F.greatest(F.col("high") - F.col("low"), F.lit(1e-300)) * CELLS)
        cells = (inside.groupBy(*source, F.least(cell, F.lit(CELLS)).alias("cell"))
                 .agg(F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high"),
                      F.first("before").alias("before"), F.first("rest").alias("rest")))
        border = (cells.withColumn("upto", upto).filter("upto > rest AND upto - size <= rest")
                  .select(*source, "low", "high", (F.col("upto") - F.col("size")).alias("before")))
        inside = fit.join(F.broadcast(border), source).filter("key BETWEEN low AND high")
    reached = F.col("before") + F.sum("size").over(Window.partitionBy(*source).orderBy("key"))
    stops = (inside.withColumn("reached", reached).groupBy(*source)
             .agg(F.min(F.when(F.col("reached") > F.col("rest"), F.col("key"))).alias("stop"),
                  F.coalesce(F.max(F.when(F.col("reached") <= F.col("rest"), F.col("reached"))), F.first("before")).alias("taken")))
    return stops.collect()  # one row a source


def _plan(sizes: DataFrame, weigh: Callable[[list[str | None]], list[float]]) -> DataFrame:
    """For each source its size, target, complete epochs, and what the fractional epoch takes:
    ranges of keys with the most words of a document there, and the key that fills the gap."""
    spark, source = sizes.sparkSession, ["name", "unnamed"]
    totals = sizes.groupBy(*source).agg(F.sum("size").alias("size")).collect()  # one row a source
    totals.sort(key=lambda r: (r["unnamed"], r["name"]))
    targets = share_out(sum(r["size"] for r in totals), [r["size"] for r in totals],
                        weigh([None if r["unnamed"] else r["name"] for r in totals]))
    goals, open_, ranges, gaps = [], [], {}, {}
    for r, target in zip(totals, targets, strict=True):
        epochs = min(MOST_EPOCHS, int(target // r["size"])) if r["size"] else 0
        goals.append((r["name"], r["unnamed"], r["size"], target, epochs))
        rest = target - epochs * r["size"]
        ranges[r["name"], r["unnamed"]], gaps[r["name"], r["unnamed"]] = [], rest
        if rest >= 1:
            open_.append((r["name"], r["unnamed"], -1.0, float("inf"), rest))
    sizes = sizes.filter("size > 0")
    while open_:
        stops = {(r["name"], r["unnamed"]): r for r in _fill(sizes, open_)}
        still = []
        for name, unnamed, after, most, rest in open_:
            stop = stops.get((name, unnamed))
            ranges[name, unnamed].append((after, stop["stop"] if stop else float("inf"), most))
            if stop:
                gaps[name, unnamed] = left = rest - stop["taken"]
                if left >= 1:
                    still.append((name, unnamed, stop["stop"], left, left))
        ended = [o[:4] for o in open_ if o[:2] not in stops]
        if ended:  # all that fit are taken
            last = spark.createDataFrame(ended, "name string, unnamed boolean, after double, most double")
            for r in (sizes.join(F.broadcast(last), source).filter("key > after AND size <= most")
                      .groupBy(*source).agg(F.sum("size").alias("taken")).collect()):  # one row a source
                gaps[r["name"], r["unnamed"]] -= r["taken"]
        open_ = still
    rows = [(*g, ranges[g[:2]], gaps[g[:2]]) for g in goals]
    plan = spark.createDataFrame(rows, "name string, unnamed boolean, source_size long, target double, epochs int, "
                                       "ranges array<struct<after: double, stop: double, most: double>>, gap double")
    off = F.abs(F.col("size") - F.col("gap"))
    fillers = (sizes.join(F.broadcast(plan), source).filter((off < F.col("gap")) & ~_taken("ranges", "key", "size"))
               .groupBy(*source, "key", "gap").agg(F.sum("size").alias("size"))  # repeated rows are taken together
               .filter(off < F.col("gap")).groupBy(*source).agg(F.min(F.struct(off, "key")).getField("key").alias("filler")))
    return stored(plan.join(fillers, source, "left").drop("gap"), "mix-plan")


def _taken(ranges: str, key: str, size: str) -> Column:
    return F.exists(ranges, lambda r: (F.col(key) > r["after"]) & (F.col(key) < r["stop"]) & (F.col(size) <= r["most"]))


def mix(docs: DataFrame, weigh: Callable[[list[str | None]], list[float]] = cycled_weights,
        quality: Callable[[Column, Column], Column] = prose_quality, seed: int = 0) -> DataFrame:
    """The documents with a column ``_mix``: ``size`` in words, ``source_size``, ``target`` and
    ``copies``, how often the mix takes the document.

    ``weigh`` gives the weights of the sources, which come in code point order, a missing one
    last; ``quality`` gives a positive weight from a text and its number of words.
    """
    sized = _sized(docs, seed, quality)
    plan = _plan(stored(sized.select("_mix.*"), "mix-sizes"), weigh)
    plan = plan.select(F.struct(*plan.columns).alias("_plan"))
    more = _taken("_plan.ranges", "_mix.key", "_mix.size") | F.coalesce(F.col("_mix.key") == F.col("_plan.filler"), F.lit(False))
    copies = F.col("_plan.epochs") + more.cast("int")
    same = (F.col("_mix.name") == F.col("_plan.name")) & (F.col("_mix.unnamed") == F.col("_plan.unnamed"))
    return (sized.join(F.broadcast(plan), same)
            .withColumn("_mix", F.struct("_mix.size", "_plan.source_size", "_plan.target",
                                         F.when(F.col("_mix.size") > 0, copies).otherwise(0).alias("copies")))
            .drop("_plan"))
