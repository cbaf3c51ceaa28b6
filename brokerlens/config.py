"""Where jobs read their tables and write their datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.brokerlens.output.dir"


def table_path(base_dir: str, name: str) -> str:
    """Path of a Parquet table ``name`` inside a folder of tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session; fails when the session names
    none, since a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir on the session "
            f"or {OUTPUT_DIR_CONF} for job outputs"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: the session's shared folder, set only when unset."""
    if not spark.sparkContext.getCheckpointDir():
        try:
            root = checkpoint_root(spark)
        except RuntimeError:
            root = output_root(spark)
        spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession, output_dir: str | None = None) -> str:
    """Root folder for job outputs.

    In order: the argument, the session setting ``spark.brokerlens.output.dir``, the
    shared checkpoint folder, and the session's warehouse folder (shared storage on a
    cluster, like the checkpoint folder).
    """
    if output_dir:
        return output_dir.rstrip("/")
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    try:
        return f"{checkpoint_root(spark)}/brokerlens"
    except RuntimeError:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise
        return f"{warehouse.rstrip('/')}/brokerlens"


def job_dir(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    return f"{output_root(spark, output_dir)}/{job}"


_SHIPPED: set = set()


def ship_package(spark: SparkSession, package) -> None:
    """Make a Python package importable on the executors (once per session).

    Python tasks unpickle functions by module name, so the package that defines them
    must be on the executors' path; it is zipped on the driver and added with
    ``addPyFile``, which copies it to every executor.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = (sc.applicationId, package.__name__)
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(package.__file__))
    parent = os.path.dirname(root)
    target = os.path.join(tempfile.mkdtemp(prefix="pkg-"), f"{package.__name__}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, parent))
    sc.addPyFile(target)
    _SHIPPED.add(key)
