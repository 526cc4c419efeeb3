"""Where jobs keep checkpoints and outputs, and how they write them idempotently.

Every folder a job creates lives under the shared folder that the cluster
names in `spark.checkpoint.dir` (or a folder the caller passes). Writes made
from `foreachBatch` are keyed by batch id, so a micro-batch replayed after a
failure rewrites the same folder instead of adding rows twice.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    Only a session running in local mode, where no folder is shared with other
    machines, gets a fresh temporary folder when none is set.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder, or pass an output folder to the job")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str, folder: str | None = None) -> str:
    """A fresh folder for one run of `job`: `<folder or shared folder>/<job>-<unique id>`."""
    base = (folder or shared_folder(spark)).rstrip("/")
    return f"{base}/{job}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists, so that a stream can start on it."""
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def list_versions(spark: SparkSession, root: str, prefix: str = "v=") -> list[int]:
    """Committed versions under `root`: subfolders `<prefix><n>` that hold a `_SUCCESS` marker."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    versions = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                versions.append(int(name[len(prefix):]))
    return sorted(versions)


def numbered_folders(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """The numbers n of the subfolders `<prefix><n>` of `root`, finished or not."""
    fs, hpath = _fs(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return sorted(int(name[len(prefix):]) for name in names if name.startswith(prefix))


def move_only_part(spark: SparkSession, folder: str, path: str) -> None:
    """Give the single part file that a job wrote to `folder` a place and name of its own."""
    fs, source = _fs(spark, folder)
    (part,) = [s.getPath() for s in fs.listStatus(source) if s.getPath().getName().startswith("part-")]
    target = _fs(spark, path)[1]
    fs.mkdirs(target.getParent())
    fs.rename(part, target)


def set_modified(spark: SparkSession, path: str, milliseconds: int) -> None:
    """Date a file, in milliseconds since 1970."""
    fs, hpath = _fs(spark, path)
    fs.setTimes(hpath, milliseconds, -1)


def date_in_order(spark: SparkSession, root: str, prefix: str = "v=") -> None:
    """Date the files of the versions under `root` a second apart, in version order."""
    fs, hpath = _fs(spark, root)
    latest = fs.getFileStatus(hpath).getModificationTime()
    versions = list_versions(spark, root, prefix) or sorted(
        int(s.getPath().getName()[len(prefix):]) for s in fs.listStatus(hpath) if s.getPath().getName().startswith(prefix)
    )
    for place, version in enumerate(reversed(versions)):
        for status in fs.listStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{prefix}{version}")):
            fs.setTimes(status.getPath(), latest - 1000 * place, -1)


def write_version(df: DataFrame, root: str, version: int, prefix: str = "v=") -> str:
    """Write `df` as version `version` of the table at `root`; a rerun of the same version replaces it."""
    path = f"{root.rstrip('/')}/{prefix}{version}"
    df.write.mode("overwrite").parquet(path)
    return path


def read_version(spark: SparkSession, root: str, version: int, schema, prefix: str = "v=") -> DataFrame:
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{prefix}{version}")


def latest_before(spark: SparkSession, root: str, version: int, prefix: str = "v=") -> int | None:
    """The greatest committed version strictly below `version`, or None."""
    older = [v for v in list_versions(spark, root, prefix) if v < version]
    return older[-1] if older else None


def read_latest(spark: SparkSession, root: str, schema, prefix: str = "v=") -> DataFrame:
    """The newest committed version of a versioned table (empty when none)."""
    versions = list_versions(spark, root, prefix)
    if not versions:
        return spark.createDataFrame([], schema)
    return read_version(spark, root, versions[-1], schema, prefix)
