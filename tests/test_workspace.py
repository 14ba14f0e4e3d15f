"""What steps leave behind on the disks."""

import time
from pathlib import Path

from pyspark.sql import functions as F

from marquee.sources.workspace import FREE_SHUFFLES, stored


def shuffle_files(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {file for folder in blocks.localDirsString() for file in Path(folder).rglob("shuffle_*")}


def test_written_steps_free_their_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(FREE_SHUFFLES)
    counts = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    for _ in range(50):
        if not (left := shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left and spark.conf.get(FREE_SHUFFLES) == setting
    assert counts.agg(F.sum("count")).first()[0] == 1000
