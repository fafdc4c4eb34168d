"""Rule-based quality filtering with a ledger of failures.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one failure bit per rule; policies, their versions and ablations are then
plain bit operations on it and never read the texts again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.words import let, words
from marketframe.sources.storage import fresh_path, write_table

WINDOW = 5

#: Name of every rule and when a document with measurements ``m`` fails it.  A
#: rule's bit is its place here, so rules are only ever added at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 10,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"],
    "many_symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 10 * m["n_dup_lines"] > 3 * m["n_lines"],
    "odd_word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 25 * m["n_words"]),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules that reject a document."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_windows"))
STANDARD = Policy("standard", 1, tuple(RULES))


def _repeated_words(tokens: Column) -> Column:
    """Words standing in a window of five that occurs twice or more in the text."""
    hashed = F.transform(
        F.when(F.size(tokens) >= WINDOW, F.sequence(F.lit(0), F.size(tokens) - WINDOW)).otherwise(F.array().cast("array<int>")),
        lambda at: F.struct(F.xxhash64(*[F.get(tokens, at + i) for i in range(WINDOW)]).alias("hash"), at.alias("at")),
    )
    twice = lambda ordered: F.filter(
        F.transform(
            ordered,
            lambda one, i: F.when(
                (one["hash"] == F.get(ordered, i - 1)["hash"]) | (one["hash"] == F.get(ordered, i + 1)["hash"]), one["at"]
            ),
        ),
        lambda at: at.isNotNull(),
    )
    covered = F.aggregate(
        F.sort_array(let(F.sort_array(hashed), twice)),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda seen, at: F.struct(
            (at + WINDOW).alias("end"), (seen["total"] + at + WINDOW - F.greatest(seen["end"], at)).alias("total")
        ),
    )
    return covered["total"]


def _measures(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    n_symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    return let(
        words(text),
        lambda tokens: let(
            lines,
            lambda full: F.struct(
                F.size(tokens).cast("long").alias("n_words"),
                F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
                n_symbols.cast("long").alias("n_symbols"),
                F.size(full).cast("long").alias("n_lines"),
                (F.size(full) - F.size(F.array_distinct(full))).cast("long").alias("n_dup_lines"),
                _repeated_words(tokens).cast("long").alias("n_repeat_words"),
            ),
        ),
    )


def _failed(m: Column) -> Column:
    bits = [F.when(rule(m), F.lit(1 << i)).otherwise(0).cast("long") for i, rule in enumerate(RULES.values())]
    return reduce(lambda one, other: one.bitwiseOR(other), bits)


def ledger(text: Column) -> Column:
    """A struct of the measurements and ``failed`` for one text.

    Bit i of ``failed`` is set if the text fails rule i of ``RULES``.  A null
    text counts as empty.  The struct is one expression that measures the text
    once, also where Spark moves a filter on it in front of other steps.
    """
    whole = _measures(F.coalesce(text, F.lit("")))
    return let(whole, lambda m: F.struct(*[m[name].alias(name) for name in MEASURES], _failed(m).alias("failed")))


def passes(policy: Policy, failed: Column) -> Column:
    return failed.bitwiseAND(F.lit(policy.mask)) == 0


def ablations(failures: DataFrame, policy: Policy) -> DataFrame:
    """For every rule of ``policy``: documents failing it, and failing it alone.

    ``failures`` has the column ``failed``.  ``n_only`` is how many more
    documents the policy would keep without the rule.  The rows are first
    counted by failure bits, of which there are few.
    """
    masks = failures.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("failed")).count()
    bits = F.create_map(*[x for rule in policy.rules for x in (F.lit(rule), F.lit(1 << list(RULES).index(rule)).cast("long"))])
    return (
        masks.select("failed", "count", F.explode(bits).alias("rule", "bit"))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_only"),
        )
    )


def write_ledger(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Measures all documents and stores the ledger: ``doc_id``, the measurements and ``failed``.

    Any policy, version or ablation can be computed from it later.
    """
    measured = docs.select("doc_id", ledger(F.col("text")).alias("ledger")).select("doc_id", "ledger.*")
    return write_table(measured, path or fresh_path(docs.sparkSession, "quality_ledger"))


def verdicts(stored: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """What ``policy`` decides on each row of a stored ledger.

    Returns ``doc_id``, the measurements, ``base_failed``, ``kept``, the failure
    bits and the name and version of the policy.
    """
    failed = F.col("failed")
    return stored.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes(BASE, failed)).alias("base_failed"),
        (passes(BASE, failed) & passes(policy, failed)).alias("kept"),
        failed.alias("failed_rules"),
        F.lit(f"{policy.name} {policy.version}").alias("policy"),
    )


def quality_report(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Measurements and verdict of every document, one row per row of ``docs``."""
    return verdicts(write_ledger(docs), policy)


def keep_good(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The documents that pass ``policy``, with the columns of ``docs``."""
    return docs.where(passes(policy, ledger(F.col("text"))["failed"]))


def quality_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measurements and verdicts of all documents under the standard policy."""
    return quality_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))
