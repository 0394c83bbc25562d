"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps what was measured and one bit for each
rule that failed, so a new policy, which is only a choice of rules, or the question what a rule is
worth, needs no second look at the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm.common import BLANK_RUN, column, free_name, let, read_corpus_table, words

SYMBOLS = "[#*$%&|<>]"

MEASUREMENTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_upper",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
]


class Rule(NamedTuple):
    name: str
    fails: Callable[[], Column]


#: A rule's place in this list is its bit in the ledger: add new rules at the end.
RULES = [
    Rule("too_few_words", lambda: F.col("n_words") < 50),
    Rule("repeated_phrases", lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    Rule("symbols", lambda: 10 * F.col("n_symbols") > F.col("n_words")),
    Rule("word_length", lambda: ~F.col("word_chars").between(3 * F.col("n_words"), 10 * F.col("n_words"))),
    Rule("repeated_lines", lambda: 2 * F.col("n_dup_lines") > F.col("n_lines")),
    Rule("capitals", lambda: 10 * F.col("n_upper") > 3 * F.col("word_chars")),
]

#: The rules that each version of the policy applies.
POLICIES = {
    1: ["too_few_words", "repeated_phrases"],
    2: ["too_few_words", "repeated_phrases", "symbols", "word_length", "repeated_lines", "capitals"],
}


def policy_mask(version: int) -> int:
    """The bits of the rules that a policy version applies."""
    return sum(1 << i for i, rule in enumerate(RULES) if rule.name in POLICIES[version])


def repeated_phrase_words(text_words: Column, length: int = 3) -> Column:
    """How many words stand in a phrase of ``length`` words that occurs at least twice among
    ``text_words``, its first occurrence included. Phrases may overlap.

    Phrases are compared by 64-bit hash within one text. Sorting brings equal ones together, so the
    work grows with the text's length and not with its square.
    """

    def covered(starts: Column) -> Column:
        # Each phrase covers its words up to where the next repeated phrase begins.
        reach = F.transform(
            starts, lambda p, i: F.coalesce(F.least(F.get(starts, i + 1) - p, F.lit(length)), F.lit(length))
        )
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated_starts(phrases: Column) -> Column:
        ordered = F.array_sort(F.transform(phrases, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            marked = F.transform(
                s,
                lambda x, k: F.when(
                    (x["h"] == F.get(s, k + 1)["h"]) | ((k > 0) & (x["h"] == F.get(s, F.greatest(k - 1, F.lit(0)))["h"])),
                    x["i"],
                ),
            )
            return F.array_sort(F.array_compact(marked))

        return let(ordered, starts)

    def phrase_hashes(w: Column) -> Column:
        n = F.size(w) - (length - 1)
        firsts = F.slice(w, F.lit(1), F.greatest(n, F.lit(0)))
        return F.transform(firsts, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, length)]))

    def count(phrases: Column) -> Column:
        return F.when(F.size(F.array_distinct(phrases)) == F.size(phrases), F.lit(0).cast("long")).otherwise(
            let(repeated_starts(phrases), covered)
        )

    return let(let(text_words, phrase_hashes), count)


def text_measurements(text: Column) -> Column:
    """What the rules need to know of a text, as one struct of ``MEASUREMENTS``."""
    filled = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(filled, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\x0c\r"))) > 0)

    def gather(w: Column) -> Column:
        return let(
            lines,
            lambda with_word: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.regexp_replace(filled, BLANK_RUN, "")).cast("long").alias("word_chars"),
                F.regexp_count(filled, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                F.regexp_count(filled, F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
                F.size(with_word).cast("long").alias("n_lines"),
                (F.size(with_word) - F.size(F.array_distinct(with_word))).cast("long").alias("n_dup_lines"),
                repeated_phrase_words(w).alias("n_repeat_words"),
            ),
        )

    return let(words(text), gather)


def with_ledger(docs: DataFrame) -> DataFrame:
    """Adds the measurements, and ``failed_rules`` with the bit of each rule that a document fails.

    A missing text counts as an empty one: no words, so it fails the rule on length. Columns of
    ``docs`` that have a ledger column's name are replaced. Repeated rows are judged alike.
    """
    ledger_columns = {c.lower() for c in [*MEASUREMENTS, "failed_rules"]}
    held = docs.drop(*[c for c in docs.columns if c.lower() in ledger_columns])
    measured = free_name(held, "_measured")
    fields = [F.col(measured)[c].alias(c) for c in MEASUREMENTS]
    failed = F.lit(0).cast("long")
    for bit, rule in enumerate(RULES):
        failed = failed.bitwiseOR(F.when(rule.fails(), F.lit(1 << bit)).otherwise(0).cast("long"))
    return (
        held.withColumn(measured, text_measurements(F.col("text")))
        .select(*[column(c) for c in held.columns], *fields)
        .withColumn("failed_rules", failed)
    )


def passes(version: int) -> Column:
    """Whether a ledger row passes a policy version."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(version)).cast("long")) == 0


def rule_ablation(ledger: DataFrame, version: int) -> DataFrame:
    """What each rule of a policy does: ``rejected`` documents that fail it, and ``rejected_alone``,
    those that would pass the policy without it. Counts documents by failure bits first, so the rest
    works on one row for each combination of failures."""
    mask = policy_mask(version)
    combinations = (
        ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask).cast("long")).alias("bits"))
        .agg(F.count("*").alias("n"))
    )
    rules = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit")) for i, r in enumerate(RULES) if mask >> i & 1])
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return (
        combinations.select("bits", "n", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("rejected"),
            F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("rejected_alone"),
        )
    )


def keep_good_documents(docs: DataFrame, version: int = 2) -> DataFrame:
    """The documents that pass a policy version, with their own columns only."""
    failed = free_name(docs, "_passes")
    judged = with_ledger(docs.withColumn(failed, F.struct(*[column(c) for c in docs.columns])))
    return judged.where(passes(version)).select(F.col(f"{failed}.*"))


def document_quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of all documents: measurements, whether one of the two base rules fails
    (``base_failed``), and whether the current policy keeps the document."""
    ledger = with_ledger(read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", *MEASUREMENTS, "failed_rules", (~passes(1)).alias("base_failed"), passes(2).alias("kept")
    )
