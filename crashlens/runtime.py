"""Where jobs put the files they write when the caller gives no explicit path.

On a cluster every executor must see these folders, so they live under the shared folder
the cluster names in ``spark.checkpoint.dir`` (or under ``crashlens.output.dir`` when that
is set). Nothing here falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "crashlens.output.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint folder, or ``None`` when none is configured."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def output_root(spark: SparkSession) -> str:
    """Base folder for job outputs: ``crashlens.output.dir``, else the checkpoint folder."""
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        ckpt = checkpoint_dir(spark)
        if not ckpt:
            raise ValueError(
                f"no shared output folder: set {OUTPUT_DIR_CONF} or spark.checkpoint.dir on the session"
            )
        base = ckpt.rstrip("/") + "/crashlens-output"
    return base.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under :func:`output_root`, unique to this run."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex}"


def job_output_dir(spark: SparkSession, name: str) -> str:
    """The fixed folder path of a named job under :func:`output_root`; reruns replace it."""
    return f"{output_root(spark)}/{name}"


def make_folder(spark: SparkSession, path: str) -> None:
    """Make the folder ``path`` if there is none, so that a table without files yet can be read."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself earlier in the same run.

    Never pass a path that came from a caller, a setting or the data.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files in a written folder (hidden and marker files left out)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile()]
    return sorted(n for n in names if not n.startswith(("_", ".")))
