"""What a reliable checkpoint leaves behind, in a session of its own."""

import os
import subprocess
import sys
import tempfile

from tests.conftest import ROOT

SCRIPT = """
import sys, time
from pathlib import Path
from pyspark.sql import functions as F
from cropscope.session import REMOVE_SHUFFLES, build_session, reliable_checkpoint

folder = sys.argv[1]
conf = {"spark.local.dir": f"{folder}/local", "spark.checkpoint.dir": f"{folder}/kept"}
spark = build_session("local[2]", **conf)
grouped = spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count()
stored = reliable_checkpoint(grouped)
until = time.time() + 30
while (left := list(Path(folder, "local").rglob("shuffle_*.data"))) and time.time() < until:
    time.sleep(0.2)
assert not left, left
assert stored.count() == 100 and grouped.agg(F.sum("count")).first()[0] == 10_000
assert spark.conf.get(REMOVE_SHUFFLES) == "false"
"""


def test_checkpoint_leaves_no_shuffle_files():
    folder = tempfile.mkdtemp(prefix="cropscope-test-")
    env = os.environ | {"PYTHONPATH": os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])}
    env = {k: v for k, v in env.items() if k not in ("PYSPARK_GATEWAY_PORT", "PYSPARK_GATEWAY_SECRET", "SPARK_LOCAL_DIRS")}
    done = subprocess.run([sys.executable, "-c", SCRIPT, folder], env=env, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr[-2000:]
