import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from pitchwire.operators.windows import running_total

from conftest import rows


def test_blocked_running_total_equals_plain_window(spark):
    rng = random.Random(7)
    # one hot key holding most rows, plus a long tail of small keys
    data = [("hot", t, rng.randint(0, 9)) for t in range(0, 400, 1)]
    data += [(f"k{k}", t, rng.randint(0, 9)) for k in range(20) for t in rng.sample(range(400), 5)]
    df = spark.createDataFrame(data, "key string, tick long, v long")
    blocked = running_total(df, ["key"], "tick", "v", block=16)
    plain = df.withColumn(
        "total", F.sum("v").over(Window.partitionBy("key").orderBy("tick").rowsBetween(Window.unboundedPreceding, 0))
    )
    assert rows(blocked.select("key", "tick", "v", "total")) == rows(plain)
