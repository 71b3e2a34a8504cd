"""Mix sources to target weights by Poisson replication, with DataFrame operations only.

Every document is repeated as often as a Poisson distribution says whose mean is
the rate of its source. The draw inverts the distribution at a hash of the
document, so a rerun gives the same rows on any cluster, and each document is
decided on its own. The copies are then dealt out in random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.lines import bind
from tickwise.llm.store import read_documents, stored

#: Larger means are drawn as the sum of several draws, which keeps tables short.
LARGEST_MEAN = 32


def chances(mean: Column) -> Column:
    """How likely a Poisson draw is at most 0, 1, 2 and so on."""
    steps = F.sequence(F.lit(1), F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int"))
    start = F.struct(F.exp(-mean).alias("chance"), F.array(F.exp(-mean)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        chance = state["chance"] * mean / k
        return F.struct(chance.alias("chance"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + chance)).alias("sums"))

    return F.aggregate(steps, start, add, lambda state: state["sums"])


def source_rates(docs: DataFrame, weights: dict[str, float] | None, temperature: float, source: str) -> DataFrame:
    """For every source the mean number of copies of its documents."""
    counts = docs.groupBy(F.col(source).alias("of_source")).agg(F.count("*").alias("n"))
    if weights is None:
        weight = F.pow(F.col("n").cast("double"), F.lit(temperature))
    else:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.create_map().cast("map<string,double>")
        weight = F.coalesce(F.when(F.col("of_source").isNotNull(), F.try_element_at(given, F.coalesce("of_source", F.lit("")))), F.lit(0.0)).cast("double")
    counts = stored(counts.withColumn("weight", weight), "source_sizes")
    total = counts.agg(F.sum("n").alias("rows"), F.sum("weight").alias("weights"))
    rate = F.coalesce(F.try_divide(F.col("weight") * F.col("rows"), F.col("weights") * F.col("n")), F.lit(0.0))
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN).cast("int"))
    rates = counts.crossJoin(total).withColumn("rate", rate).withColumn("draws", draws)
    return stored(rates.select("of_source", "draws", bind(F.col("rate") / F.col("draws"), chances).alias("chances")), "source_rates")


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5, seed: int = 0, source: str = "source") -> DataFrame:
    """Repeat and drop documents so that sources have their target shares of about as many rows.

    ``weights`` gives the share of each source, in any unit; sources it lacks
    (and the null source) get none. Without it a source weighs its number of
    documents to the power ``temperature``: 1 keeps the shares, 0 makes them
    equal, and a null source counts as one more. Returns all columns of
    ``docs`` and copy, the number of the copy from 1 (replacing a column of that
    name), in random order. Equal rows get equal numbers of copies.
    """
    rates = source_rates(docs, weights, temperature, source)
    names = [c for c in docs.columns if c != "copy"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(source).alias("in_source"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))
    at = lambda k: F.pmod(F.xxhash64("draw", k), F.lit(1 << 53)) / F.lit(2.0 ** 53)
    copies = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), lambda n, k: n + bind(at(k), lambda u: F.size(F.filter("chances", lambda c: c <= u))))
    drawn = rows.join(rates, F.expr("in_source <=> of_source")).withColumn("copies", copies).where("copies > 0")
    spread = drawn.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"), "draw").withColumn("place", F.xxhash64("draw", "copy"))
    return spread.repartition("place").sortWithinPartitions("place").select(*[F.col("row")[c].alias(c) for c in names], "copy")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents with large sources thinned out and small ones repeated."""
    return mix_sources(read_documents(spark, sf_dir))
