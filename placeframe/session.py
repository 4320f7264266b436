"""Session helpers: shared folders and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a dimension side may have before it is broadcast.
# Catalog, style and file tables are far below it; beyond it the join shuffles.
BROADCAST_MAX_ROWS = 2_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs stage intermediate tables there so lineage is cut on storage every
    executor can reach. The setting is read from the session, never invented.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        # Unset: fall back to the shared table storage and record it on the session.
        path = f"{warehouse_root(spark)}/_checkpoints"
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def warehouse_root(spark: SparkSession) -> str:
    """Folder where managed tables and exports live (``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches ``pattern`` (a path or glob), by metadata only."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(hpath)
    return found is not None and len(found) > 0


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (through Hadoop's file system API)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


class WorkFolder:
    """A fresh folder below the checkpoint root for the intermediate tables of one job."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = scratch_path(spark, name)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written and read back, which cuts its lineage on shared storage."""
        df.write.parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def remove(self, name: str | None = None) -> None:
        """Delete one stored table, or the whole folder."""
        remove_own_folder(self.spark, f"{self.path}/{name}" if name else self.path)


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows.

    Above the bound the plain DataFrame is returned, so the join shuffles (and
    AQE may still switch strategies at runtime from measured sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable on executors (once per SparkContext).

    Jobs that run Python on executors (``mapInPandas``, ``mapInArrow``,
    ``applyInPandas``) pickle functions by module reference, so executors need
    the package itself. Where it is not installed on the cluster, it is zipped
    in memory, written to the shared checkpoint folder and added with
    ``addPyFile``, which every executor fetches.
    """
    import hashlib
    import io
    import os
    import zipfile

    pkg = os.path.abspath(package_dir or os.path.dirname(os.path.abspath(__file__)))
    sc = spark.sparkContext
    shipped = getattr(sc, "_shipped_packages", set())
    if pkg in shipped:
        return
    root = os.path.dirname(pkg)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for d, _dirs, files in sorted(os.walk(pkg)):
            for f in sorted(files):
                if f.endswith((".py", ".sql")):
                    full = os.path.join(d, f)
                    zf.write(full, os.path.relpath(full, root))
    data = buf.getvalue()
    digest = hashlib.sha1(data).hexdigest()[:16]
    path = f"{checkpoint_root(spark)}/_packages/{digest}/{os.path.basename(pkg)}.zip"
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        out = fs.create(hpath, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
    sc.addPyFile(path)
    shipped.add(pkg)
    sc._shipped_packages = shipped
