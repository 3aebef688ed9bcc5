"""Where written tables go, and writing them.

Jobs that persist a table write it under the shared folder the cluster names
in ``spark.checkpoint.dir`` unless the caller gives a target.  That folder is
reachable from every executor, so a table written there survives the loss of
any one of them.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.partition("[")[0] == "local":
        # One process is driver and executor: any folder of this machine is shared.
        folder = tempfile.mkdtemp(prefix="tillroll-")
        spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    return folder


# Bumped whenever the layout of written tables or stream state changes, so
# that a new layout never reads state written by an older one.
LAYOUT_VERSION = 5


def default_target(spark: SparkSession, table: str, source) -> str:
    """A per-source folder for ``table`` under the shared folder.

    The source path or database and the layout version are part of the name,
    so outputs derived from different inputs or written in another layout
    never mix.  DataFrames have no lasting name: jobs on them need a target.
    """
    database = getattr(source, "database", None)
    name = str(source) if isinstance(source, (str, os.PathLike)) else source.root or (database and f"database {database}")
    if not name:
        raise ValueError(f"{table}: name a target folder when the tables are given as DataFrames")
    tag = hashlib.sha1(name.encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "tillroll", f"layout{LAYOUT_VERSION}", table, tag)


def write_table(df: DataFrame, path: str, partition_by=(), mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet; the commit protocol publishes files only when the job succeeds."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint()`` at the shared folder if the context has none yet."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = shared_dir(spark)
    sc.setCheckpointDir(folder)
    return folder
