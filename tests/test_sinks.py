from pyspark.sql import functions as F

from pitchwire.operators import archive
from pitchwire.plans import archive as plans
from pitchwire.sources.messages import decoded_messages
from pitchwire.sources.sinks import write_messages
from pitchwire.sources.tables import read_lines

from conftest import rows


def test_messages_round_trip_through_text_files(spark, sf01, tmp_path):
    out = str(tmp_path / "outbox")
    msgs = archive.encode_posts(plans.stored(spark, sf01))
    write_messages(msgs, "text", path=out)
    lines = read_lines(spark, out)
    assert lines.count() == msgs.count()
    back = decoded_messages(
        lines.select(F.lit(0).alias("msg_partition"), F.col("line_no").alias("msg_offset"),
                     F.current_timestamp().alias("ts"), F.col("line").alias("value")),
        keep=(),
    ).select("id", "comments", "topics")
    assert rows(back.select("id", F.size("comments"), F.size("topics"))) == rows(
        plans.stored(spark, sf01).select("id", F.size("comments"), F.size("topics")))
