"""Checkpoint folder resolution, in a separate process whose Spark has no defaults."""

import os
import subprocess
import sys
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SNIPPET = textwrap.dedent(
    """
    import sys
    sys.path.insert(0, {repo!r})
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
    from formcast.session import materialize
    try:
        materialize(spark.range(3))
    except ValueError as error:
        print("ERROR", error)
    """
)


def test_unset_checkpoint_folder_is_an_error(tmp_path):
    conf_dir = tmp_path / "conf"
    conf_dir.mkdir()
    out = subprocess.run(
        [sys.executable, "-c", SNIPPET.format(repo=REPO)], cwd=tmp_path, env=dict(os.environ, SPARK_CONF_DIR=str(conf_dir)),
        capture_output=True, text=True, timeout=300,
    )
    assert "ERROR set spark.checkpoint.dir" in out.stdout, out.stderr[-2000:]
