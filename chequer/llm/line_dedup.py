"""Delete runs of lines that repeat an earlier place of the corpus.

Lines are winnowed: of every two neighbouring lines the one with the smaller
hash is a fingerprint, and so is every long line. Any run of two or more lines
that stands in two places therefore has a fingerprint in both. Where a
fingerprint occurs more than once, its match is extended to the line before and
the line after, pair by pair. Each pair is traced to its first occurrence, and
the lines of all later ones are deleted. A repeated run consists of such pairs,
so it is found whole, whatever stands around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chequer.llm.storage import saved

LONG_LINE_CHARS = 200
LONG_LINE_WORDS = 50


def _fingerprints(lines: Column) -> Column:
    """A document's fingerprints, each with the runs that it stands for: the
    pairs with a neighbouring line in which its hash is the smaller one (of
    equal ones the first), and itself if it is long. A run has a ``mark``, its
    hash, and the numbers of its first and last line."""

    def run(mark: Column, start: Column, end: Column) -> Column:
        return F.struct(mark.alias("mark"), start["number"].alias("start"), end["number"].alias("end"))

    def fingerprint(line: Column, i: Column) -> Column:
        before, after = F.get(lines, i - 1), F.get(lines, i + 1)
        runs = F.array(
            F.when(line["hash"] < before["hash"], run(F.xxhash64(before["hash"], line["hash"]), before, line)),
            F.when(line["hash"] <= after["hash"], run(F.xxhash64(line["hash"], after["hash"]), line, after)),
            F.when(line["long"], run(line["hash"], line, line)),
        )
        return F.struct(line["hash"].alias("fingerprint"), F.array_compact(runs).alias("runs"))

    return F.filter(F.transform(lines, fingerprint), lambda found: F.size(found["runs"]) > 0)


def repeated_lines(docs: DataFrame, long_line: int = LONG_LINE_CHARS, long_words: int = LONG_LINE_WORDS) -> DataFrame:
    """Lines to delete from each document row of ``docs`` (``doc_id``, ``text``):
    ``doc_id``, ``n_lines`` (blank ones aside) and ``repeated``, the numbers
    (from 0, blank ones included) of lines in a repeated run.

    Lines are parted by line feeds, and carriage returns at their ends don't
    count. Blank lines are not compared and stay. An occurrence is earlier by document id (null first), then by place. All runs
    of two or more lines that stand somewhere earlier are deleted, and so are
    single lines of at least ``long_line`` characters or more than
    ``long_words`` words that do. Of equal lines the earliest is never deleted.
    A null or empty text has no lines.
    """
    every = F.transform(
        F.split(F.coalesce("text", F.lit("")), "\n"),
        lambda line, i: F.struct(
            i.alias("number"),
            F.xxhash64(F.rtrim(line, F.lit("\r"))).alias("hash"),
            (
                (F.length(line) >= long_line)
                | ((F.length(line) > 2 * long_words) & (F.regexp_count(line, F.lit(r"\S+")) > long_words))
            ).alias("long"),
            (F.trim(line, F.lit(" \r")) != "").alias("filled"),
        ),
    )
    lined = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", every.alias("every"))
    lined = saved(
        lined.select("row", "doc_id", F.filter("every", lambda line: line["filled"]).alias("lines")), "document-lines"
    )
    fingerprints = lined.select("row", "doc_id", F.inline(_fingerprints(F.col("lines"))))
    shared = fingerprints.groupBy("fingerprint").count().where("count > 1").select("fingerprint")
    marks = fingerprints.join(shared, "fingerprint").select("row", "doc_id", F.inline("runs"))
    first = marks.groupBy("mark").agg(F.min(F.struct("doc_id", "row", "start")).alias("first"), F.count("*").alias("times"))
    first = first.where("times > 1").select("mark", F.col("first.row").alias("source"), F.col("first.start").alias("origin"))
    later = marks.join(first, "mark").where("row <> source or start <> origin")
    numbers = F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.array("start", "end")))))
    deleted = later.groupBy("row").agg(numbers.alias("numbers"))
    return lined.select("row", "doc_id", F.size("lines").alias("n_lines")).join(deleted, "row", "left").select(
        "doc_id", "n_lines", F.coalesce("numbers", F.array().cast("array<int>")).alias("repeated")
    )


def without_lines(text: Column, numbers: Column) -> Column:
    """The text without the lines of these numbers."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(numbers, i)), "\n")
