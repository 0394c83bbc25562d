"""Removal of line passages that occurred earlier in the corpus.

A passage is three consecutive lines. Every document is read as overlapping three-line windows; a
window whose lines were seen before, in an earlier document or further up in the same one, is a
repeat, and the lines it covers go. Overlapping repeats are merged, so a long copied passage goes as
a whole while a single line that merely recurs, such as a greeting, stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm.common import column, free_name, let, read_corpus_table, row_key

WINDOW = 3


def filled_lines(text: Column) -> Column:
    """The lines of a text that hold a word, as structs of their number ``at`` and the ``line``."""
    numbered = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"), lambda line, i: F.struct(i.alias("at"), line.alias("line"))
    )
    return F.filter(numbered, lambda x: F.length(F.btrim(x["line"], F.lit(" \t\x0b\x0c\r"))) > 0)


def window_hashes(text: Column, size: int = WINDOW) -> Column:
    """One 128-bit hash for each window of ``size`` filled lines, as a struct of two longs. A text with
    fewer filled lines is one window; a text without any has none."""

    def hashes(lines: Column) -> Column:
        starts = F.slice(lines, F.lit(1), F.greatest(F.size(lines) - (size - 1), F.least(F.size(lines), F.lit(1))))

        def window(first: Column, i: Column) -> Column:
            held = [first["line"], *[F.get(lines, i + k)["line"] for k in range(1, size)]]
            return F.struct(F.xxhash64(*held).alias("h1"), F.xxhash64(F.lit(size), *held).alias("h2"))

        return F.transform(starts, window)

    return let(filled_lines(text), hashes)


def window_count(text: Column, size: int = WINDOW) -> Column:
    """How many windows ``window_hashes`` finds in a text."""
    filled = F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r][^\n]*")), F.lit(0))
    return F.greatest(filled - (size - 1), F.least(filled, F.lit(1)))


def new_windows(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """For each document that holds anything new, its ``row`` key and the numbers ``starts`` of the windows
    that did not occur before. Documents count in the order of ``doc_id``, those without one first.

    Windows are counted where they lie before they meet, so a passage that every document has costs no more
    than one row per task.
    """
    # The key goes into the list of windows. Beside it, Spark would hash the whole text again for each one.
    windows = let(
        row_key(),
        lambda row: F.transform(
            window_hashes(F.col("text"), size),
            lambda h, i: F.struct(h["h1"].alias("h1"), h["h2"].alias("h2"), F.struct(row.alias("row"), i.alias("start")).alias("place")),
        ),
    )
    firsts = docs.select(F.inline(windows)).groupBy("h1", "h2").agg(F.min("place").alias("first"))
    return firsts.groupBy("first.row").agg(F.collect_list("first.start").alias("starts"))


def without_windows(text: Column, starts: Column, size: int = WINDOW) -> Column:
    """``text`` without the lines that the windows at ``starts`` cover. Blank lines between them stay,
    unless no other line is left: then the text is empty."""

    def rebuilt(lines: Column) -> Column:
        covered = F.array_distinct(F.flatten(F.transform(starts, lambda s: F.sequence(s, s + (size - 1)))))

        def kept(filled: Column) -> Column:
            gone = F.array_compact(F.transform(covered, lambda i: F.get(filled, i)["at"]))
            return let(
                gone,
                lambda numbers: F.when(F.size(numbers) == F.size(filled), F.lit("")).otherwise(
                    F.array_join(
                        F.transform(
                            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers),
                            lambda i: F.get(lines, i),
                        ),
                        "\n",
                    )
                ),
            )

        return let(filled_lines(text), kept)

    return let(F.split(text, "\n"), rebuilt)


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW, removed: str | None = None) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; the first occurrence of each stays.

    All rows stay, a document that held nothing new with an empty text. With ``removed``, a column of
    that name, which replaces any there, tells how many lines with words went. Missing and blank texts pass unchanged. Rows equal
    in id and text are copies of one document and all stay alike.
    """
    row, other, starts = (free_name(docs, c) for c in ("_row", "_other", "_starts"))
    fresh = new_windows(docs, size).select(F.col("row").alias(other), F.col("starts").alias(starts))
    seen = F.when(F.col(starts).isNull(), F.array().cast("array<int>")).otherwise(F.col(starts))
    # The windows that are not new, or NULL where all are.
    repeats = let(
        window_count(F.col("text"), size),
        lambda n: F.when(n > F.size(seen), F.array_except(F.sequence(F.lit(0), n - 1), seen)),
    )
    joined = docs.withColumn(row, row_key()).join(fresh, F.col(row) == F.col(other), "left").withColumn(starts, repeats)
    cut = F.when(F.col(starts).isNull(), F.col("text")).otherwise(without_windows(F.col("text"), F.col(starts), size))
    columns = [cut.alias(c) if c == "text" else column(c) for c in docs.columns]
    if removed is None:
        return joined.select(*columns)
    kept = free_name(docs, "_kept")
    lost = F.size(filled_lines(F.col("text"))) - F.size(filled_lines(F.col(kept)))
    columns = [F.col(kept).alias(c) if c == "text" else column(c) for c in docs.columns if c.lower() != removed.lower()]
    return joined.withColumn(kept, cut).select(*columns, F.when(F.col(starts).isNull(), 0).otherwise(lost).alias(removed))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the passages of three or more lines removed that occurred earlier, and the
    number of lines removed."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, removed="removed_lines")
