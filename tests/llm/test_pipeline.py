"""What the pipeline leaves on disk."""

import os
from pitchwire.llm import corpus


def shuffle_setting(spark):
    return spark.conf.get(corpus.FREE_SHUFFLES, "false")


def test_rows_in_files_are_numbered_by_their_place(spark, tmp_path):
    for part in range(3):
        spark.createDataFrame([(None, f"text {part}")] * 4, "doc_id long, text string").coalesce(1).write.parquet(str(tmp_path / f"part={part}"))
    docs = spark.read.parquet(str(tmp_path))
    rows = corpus.numbered(docs, "placed-rows", in_files=True)
    found = sorted((r["row_id"], r["record"]["part"]) for r in rows.collect())
    assert found == [((part << 33) + place, part) for part in range(3) for place in range(4)]
    assert rows.select("record.*").schema == docs.schema


def test_queries_free_their_shuffle_files(spark):
    seen = []
    with corpus.freed_shuffles(spark):
        seen.append(shuffle_setting(spark))
    assert seen == ["true"]
