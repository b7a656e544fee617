"""How much travels between tasks while the friendship graph is worked through in rounds."""

import glob
import json
import os
import subprocess
import sys

from quarry.plans import friends

JOB = """
import sys
from pyspark.sql import SparkSession
from quarry.plans import friends
job, tables, scratch = sys.argv[1:]
conf = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", "spark.eventLog.enabled": "true", "spark.eventLog.dir": f"file://{scratch}", "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false", "spark.checkpoint.dir": f"{scratch}/kept", "spark.sql.shuffle.partitions": "4",
        "spark.sql.autoBroadcastJoinThreshold": "-1"}
spark = SparkSession.builder.master("local[4]").config(map=conf).getOrCreate()
getattr(friends, job)(spark, tables).write.format("noop").mode("overwrite").save()
spark.stop()
"""


def shuffled_rows(job, tables_dir, scratch):
    """Rows that all tasks of ``job`` wrote for others, as Spark's event log has it."""
    subprocess.run([sys.executable, "-c", JOB, job, tables_dir, scratch], check=True, timeout=300)
    rows = 0
    for path in glob.glob(os.path.join(scratch, "*")):
        if os.path.isfile(path):
            with open(path) as log:
                ends = (json.loads(line) for line in log if '"SparkListenerTaskEnd"' in line)
                rows += sum(e["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Records Written"] for e in ends if e.get("Task Metrics"))
    return rows


def test_only_lowered_users_tell_their_friends(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "sf0.1")
    links = 2 * friends.friend_pairs(spark, tables_dir).count()
    assert shuffled_rows("friend_cores_job", tables_dir, scratch) < 20 * links


def test_ranks_travel_to_whole_lists(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "sf0.1")
    links = friends.friend_edges(spark, tables_dir).count()
    assert shuffled_rows("friend_influence_job", tables_dir, scratch) < 25 * links
