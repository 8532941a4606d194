"""Mix sources to target weights, by column expressions alone.

Each source's documents are dealt into blocks of about ``BLOCK_DOCS``, or more where that would give over
``MOST_BLOCKS``; so the plan of all blocks stays small enough to broadcast.  A source's target becomes
whole passes over its blocks, a run of further blocks in permuted order, and documents of one last
block that fill what is left.  A splitting tree then shares all these blocks among output shards:
each node draws how many blocks of each source go to its left half from the multivariate
hypergeometric distribution, as if all blocks had been shuffled, down to single shards.  A shard
takes its quotas as disjoint ranges of the permuted blocks and shuffles its own documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.quality_rules import words_of
from quayside.llm.storage import stored

BLOCK_DOCS = 64
MOST_BLOCKS = 1 << 16
WEIGHTS = (3, 1, 2)


def _uniform(*parts: Column | str) -> Column:
    """A number in [0, 1) that depends on the given values alone."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 40)) / float(1 << 40)


def _key() -> Column:
    """Equal for repeated rows, which then are taken equally often."""
    return F.xxhash64("doc_id", "source", "text")


def sized(docs: DataFrame) -> DataFrame:
    """A content key, doc_id, source and number of words of every row; kept as a table."""
    size = F.size(words_of(F.col("text"))).cast("long")
    return stored(docs.select(_key().alias("key"), F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size")), "mixing-sizes")


def set_targets(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row per source: its number, size, documents and target.

    Sources in the order of their code points, null last, take the weights in turn and share
    ``share`` of all words.  No target exceeds ``most`` times its source; filling the sources in the order
    in which they reach that limit gives the level that all others share by weight.
    """
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    numbered = sources.withColumn("number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod("number", F.lit(len(weights)))).cast("double")
    limits = numbered.withColumn("weight", weight).withColumn("limit", F.lit(most) * F.col("source_size"))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    left = lambda total, used: total - F.coalesce(F.sum(used).over(before), F.lit(0.0))
    open_ = limits.withColumn("level", left(share * F.sum("source_size").over(everything), "limit") / left(F.sum("weight").over(everything), "weight"))
    full = F.col("limit") <= F.col("level") * F.col("weight")
    level = F.max(F.when(~full, F.col("level"))).over(everything)  # the first open source has the highest
    return open_.withColumn("target", F.when(full, F.col("limit")).otherwise(level * F.col("weight"))).select("source", "number", "source_size", "docs", "target")


def _log_factorial(n: Column) -> Column:
    """Natural logarithm of n!: exact products for small n, Stirling's series beyond."""
    x = n.cast("double")
    small = F.array(*(F.log(F.lit(float(p))) for p in _factorials(16)))
    series = x * F.log(x) - x + 0.5 * F.log(2 * 3.141592653589793 * x) + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(n < 16, F.get(small, n.cast("int"))).otherwise(series)


def _factorials(n: int) -> list[int]:
    out = [1]
    for i in range(1, n):
        out.append(out[-1] * i)
    return out


def hypergeometric(population: Column, successes: Column, draws: Column, uniform: Column) -> Column:
    """How many successes are among the draws: the distribution's inverse at ``uniform``.

    Only values within 12 standard deviations of the mean are tried; the rest has a chance below 1e-30.
    """
    mean = draws * successes / F.greatest(population, F.lit(1))
    reach = 12 * F.sqrt(F.greatest(mean, F.lit(0.0))) + 12
    low = F.greatest(F.lit(0), draws + successes - population, F.floor(mean - reach)).cast("long")
    high = F.least(successes, draws, F.ceil(mean + reach)).cast("long")
    choose = lambda n, k: _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    chance = lambda k: F.exp(choose(successes, k) + choose(population - successes, draws - k) - choose(population, draws))
    start = F.struct(F.lit(0.0).alias("sum"), low.alias("value"))
    step = lambda a, k: F.when(a["sum"] <= uniform, F.struct((a["sum"] + chance(k)).alias("sum"), k.alias("value"))).otherwise(a)
    return F.when(low >= high, low).otherwise(F.aggregate(F.sequence(low, F.greatest(low, high)), start, step, lambda a: a["value"]))


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Share blocks among 2 ** levels shards: from one row (array ``counts`` by source) to a row per shard."""
    nodes = quotas.select(F.lit(0).cast("long").alias("shard"), "counts")
    for level in range(levels):
        total = F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)
        halves = nodes.select("shard", "counts", total.alias("total"), F.floor(total / 2 + _uniform(F.lit(seed), F.lit(level), "shard") * (total % 2)).cast("long").alias("draws"))
        start = F.struct(F.col("total").alias("population"), F.col("draws").alias("draws"), F.array().cast("array<bigint>").alias("taken"))

        def draw(state: Column, i: Column) -> Column:
            own = F.get("counts", i)
            got = hypergeometric(state["population"], own, state["draws"], _uniform(F.lit(seed), F.lit(level), "shard", i))
            # The drawn number is needed three times: an array of one keeps it from being drawn again.
            return F.get(F.transform(F.array(got), lambda x: F.struct((state["population"] - own).alias("population"), (state["draws"] - x).alias("draws"), F.concat(state["taken"], F.array(x)).alias("taken"))), F.lit(0))

        left = F.aggregate(F.sequence(F.lit(0), F.size("counts") - 1), start, draw, lambda s: s["taken"])
        both = halves.select("shard", "counts", left.alias("left"))
        children = F.array(
            F.struct((F.col("shard") * 2).alias("shard"), F.col("left").alias("counts")),
            F.struct((F.col("shard") * 2 + 1).alias("shard"), F.zip_with("counts", "left", lambda a, b: a - b).alias("counts")),
        )
        nodes = both.select(F.inline(children))
        if level % 4 == 3:
            nodes = stored(nodes.repartition("shard") if level > 8 else nodes, "mixing-tree")
    return nodes


@dataclass
class Mix:
    """``rows``: every input row with ``taken`` and the ``shards`` of its copies; ``sources``: targets; ``plan``: a row per block."""

    rows: DataFrame
    sources: DataFrame
    plan: DataFrame
    deal: Callable[[DataFrame], DataFrame]


def _small(table: DataFrame, rows: int) -> DataFrame:
    """Broadcast a table of few rows; leave a larger one to the optimiser."""
    return F.broadcast(table) if rows <= 2 * MOST_BLOCKS else table


def _with_shards(dealt: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``shards``, one entry per copy, to rows with their key, source number and block."""
    joined = dealt.join(plan, ["number", "block"], "left")
    here = (F.col("extra") != 2) | F.array_contains("filled", F.col("key"))
    shards = F.transform(F.filter("homes", lambda h: (h["copy"] < F.col("passes")) | here), lambda h: h["shard"])
    return joined.withColumn("shards", F.coalesce(shards, F.array().cast("array<bigint>")))


def _fill(docs: Column, room: Column) -> Column:
    """Keys of the (size, key) pairs, largest first, that fill the room; one more if that comes nearer."""
    start = F.struct(room.alias("room"), F.array().cast("array<bigint>").alias("keys"), F.lit(None).cast("struct<size:bigint,key:bigint>").alias("left"))
    fits = lambda a, d: F.struct((a["room"] - d["size"]).alias("room"), F.concat(a["keys"], F.array(d["key"])).alias("keys"), a["left"].alias("left"))
    waits = lambda a, d: F.struct(a["room"].alias("room"), a["keys"].alias("keys"), d.alias("left"))
    end = lambda a: F.when(a["left"]["size"] < 2 * a["room"], F.concat(a["keys"], F.array(a["left"]["key"]))).otherwise(a["keys"])
    return F.aggregate(docs, start, lambda a, d: F.when(d["size"] <= a["room"], fits(a, d)).otherwise(waits(a, d)), end)


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, shard_words: int = 4_000_000, seed: int = 11) -> Mix:
    """Decide how often each document is taken and into which output shards its copies go.

    Takes doc_id, source and text, and ignores other columns.  A null source is a source, null texts
    have no words, and repeated rows are all taken equally often.  Reruns give the same mix.
    """
    rows = sized(docs)
    sources = stored(set_targets(rows, weights), "mixing-sources")
    n_sources, n_docs = sources.agg(F.count(F.lit(1)), F.coalesce(F.sum("docs"), F.lit(0))).first()
    block_docs = max(BLOCK_DOCS, -(-n_docs // MOST_BLOCKS))
    named = _small(sources.select(F.col("source").alias("label"), "number", "source_size", "target", F.ceil(F.col("docs") / block_docs).alias("n_blocks")), n_sources)

    def deal(frame: DataFrame) -> DataFrame:
        """Each row, by its source and key, with its source's number and targets, and its block."""
        joined = frame.join(named, F.col("source").eqNullSafe(F.col("label"))).drop("label")
        return joined.withColumn("block", F.pmod(F.xxhash64("key", F.lit(seed)), F.col("n_blocks"))).drop("n_blocks")

    dealt = deal(rows)
    blocks = dealt.groupBy("number", "block").agg(F.sum("size").alias("words"), F.first("source_size").alias("all"), F.first("target").alias("target"))
    run = Window.partitionBy("number").orderBy("block")
    passes = F.when(F.col("all") > 0, F.floor(F.col("target") / F.col("all") + 1e-9)).otherwise(1)
    planned = blocks.select(
        "number", "block", passes.cast("long").alias("passes"),
        (F.col("target") - passes * F.col("all") - F.coalesce(F.sum("words").over(run.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("room"), "words",
        (F.row_number().over(run) - 1).alias("place"), F.count(F.lit(1)).over(Window.partitionBy("number")).alias("n_blocks"),
    )
    extra = F.when(F.col("room") >= F.col("words"), 1).when(F.col("room") > 0, 2).otherwise(0)  # 2: in part
    planned = stored(planned.withColumn("extra", extra), "mixing-blocks")

    last = _small(planned.where("extra = 2").select("number", "block", "room"), n_sources)  # one block of a source at most
    once = dealt.join(last, ["number", "block"]).groupBy("number", "block", "key").agg(F.sum("size").alias("size"), F.first("room").alias("room"))
    inside = once.groupBy("number", "block").agg(F.sort_array(F.collect_list(F.struct("size", "key")), asc=False).alias("docs"), F.first("room").alias("room"))
    filled = inside.select("number", "block", _fill(F.col("docs"), F.col("room")).alias("filled"))

    units = planned.select("number", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("passes"))).alias("copy"), "passes", "extra", "place", "n_blocks").where("copy < passes OR extra > 0")
    units = units.select("number", "block", (F.col("copy") * F.col("n_blocks") + F.col("place")).alias("unit"), "copy")
    counts = units.groupBy("number").count()
    known = {r["number"]: r["count"] for r in counts.collect()}
    total = planned.agg(F.sum(F.col("words") * (F.col("passes") + (F.col("extra") == 1).cast("int")))).first()[0] or 0
    levels = max(0, (int(total) // shard_words).bit_length())
    start = docs.sparkSession.range(1).select(F.array(*(F.lit(known.get(i, 0)).cast("long") for i in range(max(known, default=0) + 1))).alias("counts"))
    quotas = split_quotas(start, levels, seed).select("shard", F.posexplode("counts").alias("number", "quota")).where("quota > 0")
    until = F.sum("quota").over(Window.partitionBy("number").orderBy("shard"))
    ranges = quotas.withColumn("until", until).select("number", "shard", F.explode(F.sequence(F.col("until") - F.col("quota"), F.col("until") - 1)).alias("unit"))
    # The units in permuted order are numbered without gaps, so each shard's range holds its quota.
    ordered = units.withColumn("unit", (F.row_number().over(Window.partitionBy("number").orderBy("unit")) - 1).cast("long"))
    homes = ordered.join(ranges, ["number", "unit"]).groupBy("number", "block").agg(F.array_sort(F.collect_list(F.struct("copy", "shard"))).alias("homes"))
    plan = stored(planned.join(homes, ["number", "block"]).join(filled, ["number", "block"], "left").select("number", "block", "passes", "extra", "homes", "filled"), "mixing-plan")
    plan = _small(plan, n_sources + MOST_BLOCKS)
    taken = _with_shards(dealt, plan).select("key", "doc_id", "source", "size", "source_size", "target", "shards")
    return Mix(taken.withColumn("taken", F.col("size") * F.size("shards")), sources, plan, deal)


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The mix itself: each row as often as it is taken, clustered by shard and shuffled within it.

    The texts meet the broadcast plan where they are read, and are shuffled once, to their shards.
    """
    found = mix(docs, weights)
    whole = docs.select(F.struct("*").alias("row"), _key().alias("key"), F.col("source").cast("string").alias("source"))
    copies = _with_shards(found.deal(whole), found.plan).select("row", "key", F.posexplode("shards").alias("copy", "shard"))
    return copies.repartition("shard").sortWithinPartitions("shard", F.xxhash64("key", "copy")).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    rows = mix(spark.read.parquet(f"{data_dir}/documents.parquet")).rows
    return rows.select("doc_id", "size", F.col("source_size"), "target", "taken", "shards")
