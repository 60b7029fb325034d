"""Decoding of the published message stream into typed post records.

A message value is one JSON object in the post model. Posts and bare comments
share the stream; a bare comment decodes as a record with null lists. Values
that are null, empty, not exactly one JSON object, or whose ``comments`` or
``topics`` are present but not lists of objects and of strings are rejected:
they go to a reject output with their stream position and raw value, never
silently lost. The same functions serve a batch DataFrame and a streaming one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchwire.schemas import MESSAGE

RECORD_FIELDS = [f.name for f in MESSAGE.fields]
POSITION = ["msg_partition", "msg_offset"]

# Topics are read as variants, since a string column would take any scalar.
_RECORD = T.StructType([
    T.StructField(f.name, T.ArrayType(T.VariantType()) if f.name == "topics" else f.dataType) for f in MESSAGE.fields
])
_FRAMED = T.StructType([T.StructField("items", T.ArrayType(_RECORD)), T.StructField("_corrupt_record", T.StringType())])
_STRICT = {
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(2**31 - 1), "maxNumLen": str(2**31 - 1),
}
# A number where the record has a string; quoted before parsing, it keeps its text (1.50 stays 1.50).
_NUMBER_AS_TEXT = r'("(?:id|src|title|body|type)"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}])'


def with_decoded(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``rec`` (the parsed struct) and ``decodes`` (whether the value is a
    well-formed post record) to a frame of raw messages.

    The parser stops at the end of the first value, so the value is framed by
    two marks in a list: text after it would break the list or lengthen it. The
    marks carry the value's hash, which the value itself cannot imitate. The
    one-row ``inline`` keeps the optimizer from parsing again for every use.
    """
    value = F.col(value_col)
    mark = F.concat(F.lit('{"id":"'), F.hex(F.xxhash64(value)), F.lit('"}'))
    exact = F.regexp_replace(value, _NUMBER_AS_TEXT, '$1"$2"')
    framed = F.concat(F.lit('{"items":['), mark, F.lit(","), exact, F.lit(","), mark, F.lit("]}"))
    read = messages.select(
        "*", F.inline(F.array(F.struct(F.from_json(framed, _FRAMED, _STRICT).alias("_read"), F.hex(F.xxhash64(value)).alias("_mark"))))
    )
    items, rec = F.col("_read.items"), F.get("_read.items", F.lit(1))
    decodes = (
        F.col("_read._corrupt_record").isNull()
        & (F.size(items) == 3)
        & (F.get(items, F.lit(0))["id"] == F.col("_mark"))
        & (F.get(items, F.lit(2))["id"] == F.col("_mark"))
        & rec.isNotNull()
        & F.coalesce(F.forall(rec["topics"], lambda t: t.isNull() | F.schema_of_variant(t).isin("STRING", "VOID")), F.lit(True))
        & F.coalesce(F.forall(rec["comments"], lambda c: c.isNotNull()), F.lit(True))
    )
    topics = F.transform(rec["topics"], lambda t: F.try_variant_get(t, "$", "string"))
    fields = [(topics if name == "topics" else rec[name]).alias(name) for name in RECORD_FIELDS]
    return read.select(
        *[F.col(f"`{c}`") for c in messages.columns], F.struct(*fields).alias("rec"), F.coalesce(decodes, F.lit(False)).alias("decodes")
    )


def decoded_messages(messages: DataFrame, keep: tuple[str, ...] = ("msg_partition", "msg_offset", "ts")) -> DataFrame:
    """Typed records of the messages that decode; stream columns in ``keep`` are copied.
    Null and empty values are left out by the scan."""
    return (
        with_decoded(messages.where("value <> ''"))
        .where("decodes")
        .select(*keep, *[F.col(f"rec.{name}").alias(name) for name in RECORD_FIELDS])
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that do not decode, with their position and raw value as stored."""
    return (
        with_decoded(messages)
        .where(~F.col("decodes"))
        .select("msg_partition", "msg_offset", "ts", "value")
    )
