"""Publishing encoded messages to a stream sink or a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_messages(messages: DataFrame, fmt: str = "kafka", **options: str) -> None:
    """Write ``(id, value)`` messages unkeyed: to Kafka (``topic`` and
    ``kafka.bootstrap.servers`` options) or, with ``fmt="text"`` and a
    ``path`` option, as one JSON line per message."""
    rows = messages.select("value")
    if fmt == "text":
        path = options.pop("path")
        rows.write.mode("append").options(**options).text(path)
    else:
        rows.write.format(fmt).options(**options).save()


def stream_messages(messages: DataFrame, checkpoint: str, fmt: str = "kafka", **options: str):
    """Streaming counterpart of :func:`write_messages`; returns the query."""
    writer = messages.select("value").writeStream.format(fmt).option("checkpointLocation", checkpoint)
    return writer.options(**options).start()
