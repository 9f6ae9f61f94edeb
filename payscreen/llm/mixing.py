"""Mixing of sources to target weights by repeating documents.

The words of each source are totalled, the mix's words are shared out by
weight, and a source's rate is its target over its size. A document appears
floor(rate) times, plus once more with the rate's fraction as probability.

The extra copy is drawn from a hash, so reruns agree. Documents of a source are
dealt by hash into strata of a few hundred, and within one the draws share a
seed and follow the order of size: each document still has exactly the
fraction as its chance, but every stratum takes close to its share of words,
also where few long documents hold most of a source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from payscreen.session import stored

WEIGHTS = (3, 1, 2)
STRATUM = 512


def words(text: str) -> F.Column:
    """Number of runs of characters that are not ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """source, documents, source_size and target of each source of ``sized``.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words. No target exceeds ``most`` times its source's
    size; what is over goes to the others by weight. Filling in order of size
    to weight gives that in one pass: once the ratio of what is left to the
    weights left is below a source's own limit, all later ones take it too.
    """
    if not 0 <= share <= most:
        raise ValueError("share must lie between 0 and most")
    per_source = sized.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    # One row per source from here on, so these windows see few rows.
    ranked = per_source.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") - 1) % len(weights) + 1)
    limit = F.col("source_size") * F.lit(float(most))
    ranked = ranked.withColumn("weight", weight).withColumn("limit", limit)
    order = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(onward)
    filled = ranked.withColumn("level", level)
    free = F.col("level") * F.col("weight") < F.col("limit")
    common = F.min(F.when(free, F.struct(F.col("limit") / F.col("weight"), F.col("rank"), F.col("level")))).over(everything)["level"]
    target = F.least("limit", F.coalesce(common * F.col("weight"), F.col("limit")))
    return filled.select("source", "documents", "source_size", target.alias("target"))


def mix(docs: DataFrame, seed: int = 0, **shares) -> DataFrame:
    """``docs`` with size, source_size, target and copies.

    ``copies`` says how often the mix holds the document, 0 included. Nulls in
    ``source`` form a source of their own, null or empty texts have size 0.
    Columns of ``docs`` with the names of results are replaced. Keyword
    arguments go to source_targets().
    """
    made = ("size", "source_size", "target", "copies")
    kept = [c for c in docs.columns if c.lower() not in made]
    sized = docs.select(*kept, words("text").alias("size"))
    targets = stored(source_targets(sized.select("source", "size"), **shares), "source-targets")
    joined = sized.select(F.struct(*kept).alias("doc"), "source", "size", F.xxhash64("doc_id", "text").alias("drawn")).join(
        targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    fraction = F.col("rate") - F.floor("rate")
    strata = F.ceil(F.col("documents") / STRATUM)
    joined = joined.withColumn("rate", rate).withColumn("stratum", F.pmod("drawn", strata))
    start = F.pmod(F.xxhash64("source", "stratum", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    rank = F.row_number().over(Window.partitionBy("source", "stratum").orderBy("size", "drawn"))
    extra = F.floor(rank * fraction + start) - F.floor((rank - 1) * fraction + start)
    return joined.withColumn("copies", (F.floor("rate") + extra).cast("long")).select(
        *[F.col("doc")[c].alias(c) for c in kept], *made
    )


def repeat(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of each document of mix(), as many rows as it has copies."""
    taken = mixed.filter("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*columns)
