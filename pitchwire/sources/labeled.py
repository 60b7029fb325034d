"""Labelled training lines: ``id,label,text`` with no quoting rules.

Each line is split at every comma: piece 1 (0-based) is the label and piece 2
the text, so a text ends at its next comma and quotes stay. The label, with
edge white space removed, must read as a decimal number. Lines with fewer than
three pieces or an empty text are rejected with reason ``fields``; lines whose
label is not a number (the header among them) with reason ``label``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchwire.functions.text import EDGE_CHARACTERS

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def with_label_parts(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """Lines with ``label``, ``text`` and the reject ``reason`` (null when
    valid). ``quoted=True`` reads each line as CSV instead, so a quoted text
    may hold commas."""
    if quoted:
        fields = F.from_csv(F.col("line"), "f0 string, f1 string, f2 string", {"mode": "PERMISSIVE"})
        pieces = F.when(fields["f2"].isNotNull(), F.array(fields["f0"], fields["f1"], fields["f2"])).otherwise(
            F.array(fields["f0"]))
    else:
        pieces = F.split(F.col("line"), ",", -1)
    label_text = F.btrim(F.try_element_at(pieces, F.lit(2)), F.lit(EDGE_CHARACTERS))
    text = F.try_element_at(pieces, F.lit(3))
    reason = (
        F.when((F.size(pieces) < 3) | (text == ""), F.lit("fields"))
        .when(~label_text.rlike(_DECIMAL), F.lit("label"))
    )
    return lines.select(
        "line_no",
        "line",
        F.when(reason.isNull(), label_text.cast("double")).alias("label"),
        text.alias("text"),
        reason.alias("reason"),
    )


def parse_labeled(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """``(line_no, label, text)`` of the valid lines, text uncleaned."""
    return with_label_parts(lines, quoted).where(F.col("reason").isNull()).select("line_no", "label", "text")


def labeled_rejects(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """The lines that are not training examples, with the reason."""
    return with_label_parts(lines, quoted).where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
