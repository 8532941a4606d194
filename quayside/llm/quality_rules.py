"""Quality rules as a short-circuit cascade of column expressions.

Every rule is timed on a sample, where the texts it rejects are counted too.  The rules then run in one
CASE expression, those first that reject most per second of what is left, and a text that one
rule rejects costs the others nothing.  The order never changes the verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.storage import stored

SPACES = r"[ \t-\r]+"


@dataclass(frozen=True)
class Rule:
    """``rejects`` is an SQL condition over text, words and the measures of ``measure``."""

    name: str
    rejects: str


RULES = (
    Rule("symbols", "10 * n_symbols > 3 * n_words"),
    Rule("repeated lines", "2 * n_dup_lines > size(split(text, '\\n'))"),
    Rule("word length", "word_chars < 2 * n_words OR word_chars > 25 * n_words"),
    Rule("shouting", r"5 * regexp_count(text, '!!') > n_words"),
    Rule("few different words", "10 * size(array_distinct(words)) < n_words"),
    Rule("no letters", r"NOT text RLIKE '\\p{L}{2}'"),
)


def words_of(text: Column) -> Column:
    """The words of a text; none if it is null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, text and words of every row with the base measures.

    Repeated words are found from sorted window hashes: a window repeats if its neighbour in
    that order is equal, and each repeated window adds the words that the one before it left out.
    """
    words = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), words_of(F.col("text")).alias("words"))
    triple = lambda i: F.xxhash64(*(F.get("words", (i + k).cast("int")) for k in range(3)))
    counted = words.select(
        "*",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
        F.when(F.size("words") > 3, F.transform(F.sequence(F.lit(0), F.size("words") - 3), triple)).otherwise(F.array().cast("array<bigint>")).alias("windows"),
    )
    placed = counted.select(
        "doc_id", "text", "words", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(
            F.size("windows") > F.size(F.array_distinct("windows")),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ).alias("placed"),
    )
    equal = lambda x, j: F.coalesce(F.get("placed", j)["h"] == x["h"], F.lit(False))
    repeated = placed.withColumn("placed", F.sort_array(F.transform(F.filter("placed", lambda x, i: equal(x, i - 1) | equal(x, i + 1)), lambda x: x["i"])))
    gained = F.transform("placed", lambda at, i: F.least(F.lit(3), at - F.coalesce(F.get("placed", i - 1), F.lit(-3))))
    total = F.aggregate(gained, F.lit(0).cast("long"), lambda a, x: a + x)
    return repeated.withColumn("n_repeat_words", F.coalesce(total, F.lit(0))).drop("placed")


def best_order(costs: dict[str, float], groups: list[tuple[frozenset[str], int]]) -> list[str]:
    """Names of the rules, each next one with the most rejected texts per cost among those that all before it let pass.

    ``groups`` holds sets of rules and how many texts exactly these reject.
    """
    order, left = [], sorted(costs)
    while left:
        passed = [(failed, n) for failed, n in groups if not failed & set(order)]
        order.append(max(left, key=lambda name: (sum(n for failed, n in passed if name in failed) / costs[name], -costs[name])))
        left.remove(order[-1])
    return order


def rule_cost(sample: DataFrame, rejects: str, repeats: int = 20) -> float:
    """Seconds to test the sample ``repeats`` times; the second of two runs counts, as its code is compiled."""
    work = sample.withColumn("again", F.explode(F.sequence(F.lit(1), F.lit(repeats)))).agg(F.count_if(F.expr(rejects)))
    work.collect()
    began = time.perf_counter()
    work.collect()
    return time.perf_counter() - began


def order_rules(sample: DataFrame, rules: tuple[Rule, ...] = RULES) -> list[Rule]:
    """The rules in the order of the cascade, from their costs and rejections on a measured sample.

    What a rule that rejects nothing takes is the job's own time, and is no cost of a rule.
    """
    idle = rule_cost(sample, "again < 0")
    costs = {rule.name: max(1e-3, rule_cost(sample, rule.rejects) - idle) for rule in rules}
    verdicts = sample.groupBy(*(F.coalesce(F.expr(r.rejects), F.lit(False)).alias(f"r{i}") for i, r in enumerate(rules))).count()
    groups = [(frozenset(r.name for r, failed in zip(rules, row) if failed), row[-1]) for row in verdicts.collect()]
    named = {rule.name: rule for rule in rules}
    return [named[name] for name in best_order(costs, groups)]


def sample_of(docs: DataFrame, size: int = 1000) -> DataFrame:
    """About ``size`` measured rows, kept for timing the rules."""
    return stored(measure(docs.sample(min(1.0, size / max(1, docs.count())), seed=7)), "rule-sample")


def apply_rules(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Measures of every row, and whether the base limits and then the rules let it pass.

    Takes doc_id and text, and ignores other columns.  Null and empty texts have no words and fail.
    Repeated rows each get their own.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    verdict = F.when(failed, False)
    for rule in rules:
        verdict = verdict.when(F.expr(rule.rejects), False)
    return measure(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), verdict.otherwise(True).alias("kept")
    )


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return apply_rules(docs, order_rules(sample_of(docs)))
