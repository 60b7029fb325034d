"""Rule dictionary and word-list files, read line by line.

A rule line is ``raw=replacement``. One trailing carriage return is removed,
the line is split at every ``=`` with trailing empty pieces dropped, and a line
is a rule when at least two pieces remain; anything after a second ``=`` is
ignored. Nothing is trimmed, an empty raw is allowed and case matters. When a
raw repeats, the line with the highest line number wins. Bad lines go to a
reject output and do not stop the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchwire.functions.text import EDGE_CHARACTERS


def _rule_pieces(line: Column) -> Column:
    no_cr = F.regexp_replace(line, "\r\\z", "")
    return F.split(F.regexp_replace(no_cr, "=+\\z", ""), "=", -1)


def with_rule_parts(lines: DataFrame) -> DataFrame:
    pieces = _rule_pieces(F.col("line"))
    return lines.withColumn("_pieces", pieces).withColumn("_valid", F.size("_pieces") >= 2)


def rule_table(lines: DataFrame) -> DataFrame:
    """``(raw, replacement)``, one row per distinct raw of the valid lines."""
    parsed = with_rule_parts(lines).where("_valid").select(
        "line_no",
        F.element_at("_pieces", 1).alias("raw"),
        F.element_at("_pieces", 2).alias("replacement"),
    )
    return parsed.groupBy("raw").agg(F.max_by("replacement", "line_no").alias("replacement"))


def rule_rejects(lines: DataFrame) -> DataFrame:
    """The lines that are not rules, as stored."""
    return with_rule_parts(lines).where(~F.col("_valid")).select("line_no", "line")


def word_list(lines: DataFrame) -> DataFrame:
    """Distinct words of a one-word-per-line file; edge control characters and
    spaces are removed, blank lines dropped, case kept."""
    word = F.btrim(F.col("line"), F.lit(EDGE_CHARACTERS))
    return lines.select(word.alias("word")).where(F.col("word") != "").distinct()
