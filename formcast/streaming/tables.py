"""State tables kept as a sequence of versions.

Every batch adds a folder with the rows of the keys that it replaces; nothing that is
already stored is rewritten or removed. A folder counts once Spark has marked it as
complete, so a job that stops while writing leaves the table as it was, and the repeated
batch writes its rows again. Reading keeps each key's rows from its newest response. Now
and then a batch stores the whole current state, from which later reads start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.session import materialize

# After this many versions, the next one holds the whole state.
VERSIONS_PER_STATE = 20


def _complete_versions(spark: SparkSession, table: str) -> list[str]:
    """Names of the complete versions since the last whole state, oldest first."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(table)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(root):
        return []
    marks = files.globStatus(hadoop.Path(f"{table}/*/_SUCCESS"))
    names = sorted(mark.getPath().getParent().getName() for mark in marks)
    whole = [i for i, name in enumerate(names) if name.endswith("-whole")]
    return names[whole[-1] if whole else 0 :]


def read_state(spark: SparkSession, table: str, schema, key: str, version: list[str]) -> DataFrame:
    """Each ``key``'s rows from its newest response, the one with the greatest ``version`` columns."""
    names = _complete_versions(spark, table)
    if not names:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*[f"{table}/{name}" for name in names])
    newest = rows.groupBy(F.col(key).alias("_key")).agg(F.max(F.struct(*version)).alias("_newest"))
    return rows.join(newest, (F.col(key) == F.col("_key")) & (F.struct(*version) == F.col("_newest"))).drop("_key", "_newest")


def add_version(rows: DataFrame, table: str, key: str, version: list[str]) -> None:
    """Add ``rows``, all rows of each key that they hold, as the table's next version."""
    spark = rows.sparkSession
    names = _complete_versions(spark, table)
    number = int(names[-1].split("-")[0]) + 1 if names else 0
    if len(names) < VERSIONS_PER_STATE:
        rows.write.mode("overwrite").parquet(f"{table}/{number:08d}-part")
        return
    rows = materialize(rows)
    others = read_state(spark, table, rows.schema, key, version).join(rows.select(key).distinct(), key, "left_anti")
    others.unionByName(rows).write.mode("overwrite").parquet(f"{table}/{number:08d}-whole")


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite exactly the partitions present in ``df``; others are untouched."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).parquet(path)
