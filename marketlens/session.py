"""Session settings and shared-storage locations the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings every job relies on.

    * The session time zone is UTC: every timestamp here is a UTC instant.
    * Whole-stage code generation gives up on a stage whose generated method
      exceeds 8000 bytes of bytecode, the size above which the JVM does not
      JIT-compile a method.  The JSON-heavy intake stages otherwise run as
      interpreted bytecode, about twice as slow as the per-operator path.
    * Of a key that a nested JSON object repeats, the last value counts, as at
      the top level of a message."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Shared folder for written tables and stream checkpoints.

    It is the folder named by ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a fresh folder of its own."""
    path = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="marketlens-")
    spark.conf.set(CHECKPOINT_DIR_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    The checkpoint keeps the plan's partitioning and ordering, so later
    joins and aggregates on the same keys read it without a new shuffle, and
    a lost executor re-reads it instead of recomputing its inputs."""
    spark = df.sparkSession
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, for plans that use it several times."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast ``df`` only when its row count is known to be within ``max_rows``.

    Used for reference data such as the symbol allowlist; beyond the bound the
    join falls back to Spark's own planning (shuffle join or AQE's runtime
    broadcast by measured size)."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Executor-side Python (Arrow batch functions, stateful stream operators)
    refers to functions of this package.  Where the package is not installed
    on the executors, a zip of it is written once per application to the
    shared folder and added with ``addPyFile``."""
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    target = run_dir(spark, "pyfiles")
    local = target.replace("file://", "", 1) if target.startswith("file://") else target
    os.makedirs(local, exist_ok=True)
    path = os.path.join(local, "marketlens.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(path)
    _SHIPPED.add(app)
