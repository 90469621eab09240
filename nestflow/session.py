"""Where jobs keep their intermediate and output tables.

Two locations matter:

* the checkpoint folder, used to cut lineage (``DataFrame.checkpoint``) where a
  result must be materialised once so that later steps see one fixed copy;
* the table folder, where the documents table, staged tables, reject tables and
  stream outputs are written.

On a cluster both must live on shared storage.  The checkpoint folder is read
from the session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
Only a ``local[...]`` session without one gets a private temporary folder, since
there the local disk *is* the shared storage.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

TABLES_DIR_CONF = "spark.nestflow.tables.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ...) before running jobs that cut lineage"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="nestflow-checkpoint-"))
    return sc.getCheckpointDir()


def tables_dir(spark: SparkSession) -> str:
    """Root folder for tables written by the jobs.

    ``spark.nestflow.tables.dir`` wins; otherwise a ``nestflow`` folder under the
    session's warehouse folder, the place Spark itself writes managed tables.
    """
    configured = spark.conf.get(TABLES_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/nestflow"


def table_path(spark: SparkSession, name: str, source_dir: str | None = None) -> str:
    """Where a job keeps a table; tables made from different source folders lie apart."""
    if source_dir is not None:
        name = f"{name}-{hashlib.sha1(source_dir.rstrip('/').encode()).hexdigest()[:12]}"
    return f"{tables_dir(spark)}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, in whatever file system it names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for one run of one step."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/nestflow-{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh scratch folder for a build that writes its result elsewhere; removed when the block ends."""
    path = scratch_path(spark, name)
    try:
        yield path
    finally:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
