"""Check that the operators run when this package is importable only on the driver."""

import os
import subprocess
import sys
from pathlib import Path

import tarmac
from tests.conftest import FAST_STARTUP_JVM_OPTIONS

SUBMIT_SCRIPT = """
import sys
from importlib.util import find_spec

root, folder, java_options = sys.argv[1:]
sys.path.insert(0, root)
from tarmac.catalog import entry_points
from tarmac.session import build_session, concurrently

spark = build_session("local[4]", {"spark.sql.shuffle.partitions": "2", "spark.driver.extraJavaOptions": java_options})
assert spark.sparkContext.range(1, numSlices=1).map(lambda _: find_spec("tarmac") is None).first()
without_python = {"exact_duplicates", "quality_verdicts", "shard_documents", "write_manifest", "verify_manifest"}
queries = [query for name, query in entry_points(["llm"]).items() if name not in without_python]
assert all(concurrently(spark, *(lambda query=query: query(spark.newSession(), folder).toArrow() for query in queries)))
"""


def test_operators_run_without_package_on_executors(tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    command = [
        sys.executable,
        "-c",
        SUBMIT_SCRIPT,
        str(Path(tarmac.__file__).parents[1]),
        folder,
        FAST_STARTUP_JVM_OPTIONS,
    ]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    process = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=900
    )
    assert process.returncode == 0, process.stderr[-3000:]
