"""Named Parquet tables kept as immutable, versioned folders.

Plain Parquet has no transaction log, so every replacement of a table is
written to a new version folder and becomes visible only once Spark's job
commit has written the folder's ``_SUCCESS`` marker. That gives the load jobs
what they need without a table format:

* a failed write leaves the previous version in place (replace-after-success);
* a job may replace a table it is reading (it reads version n, writes n+1);
* a rerun can see which tagged steps already committed and skip them.

Appends add files to the newest version folder; Spark's file commit protocol
makes each append visible all at once. Tables live under a root folder on
shared storage; :func:`shared_folder` derives one from the session's
``spark.checkpoint.dir`` so that every executor sees the same files.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_SUCCESS"


def shared_base(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, where ``DataFrame.checkpoint`` then writes too.

    It comes from ``spark.checkpoint.dir`` or the checkpoint folder set on the
    context. Only a local session without either gets a private temporary
    folder; a cluster session must name one.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        base = tempfile.mkdtemp(prefix="tessera-")
    ensure_checkpoint_dir(spark, base)
    return base


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the cluster's shared checkpoint folder."""
    return f"{shared_base(spark).rstrip('/')}/tessera/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, base: str | None = None) -> None:
    """Make ``DataFrame.checkpoint`` write below the shared checkpoint folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    base = base or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        sc.setCheckpointDir(base)


class TableStore:
    """A folder of named tables, each a sequence of committed version folders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    # -- file-system helpers -------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, hpath

    def _exists(self, path: str) -> bool:
        fs, hpath = self._fs_path(path)
        return bool(fs.exists(hpath))

    def _children(self, path: str) -> list[str]:
        fs, hpath = self._fs_path(path)
        if not fs.exists(hpath):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())

    # -- versions ------------------------------------------------------------
    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Committed version folder names of ``name``, oldest first."""
        base = self.table_path(name)
        return [v for v in self._children(base)
                if not v.startswith(("_", ".")) and self._exists(f"{base}/{v}/{_MARKER}")]

    def latest(self, name: str) -> str | None:
        found = self.versions(name)
        return found[-1] if found else None

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def has_tag(self, name: str, tag: str) -> bool:
        return any(v.split("-", 1)[-1] == tag for v in self.versions(name))

    def version_path(self, name: str, version: str | None = None) -> str:
        version = version or self.latest(name)
        if version is None:
            raise FileNotFoundError(f"table {name!r} has no committed version in {self.root}")
        return f"{self.table_path(name)}/{version}"

    def files_for(self, name: str, file_bytes: int = 128 << 20) -> int:
        """How many files of about ``file_bytes`` the newest version of ``name`` fills."""
        fs, hpath = self._fs_path(self.version_path(name))
        return max(1, -(-int(fs.getContentSummary(hpath).getLength()) // file_bytes))

    def read(self, name: str, version: str | None = None) -> DataFrame:
        return self.spark.read.parquet(self.version_path(name, version))

    def read_tagged(self, name: str, tag: str) -> DataFrame:
        matches = [v for v in self.versions(name) if v.split("-", 1)[-1] == tag]
        if not matches:
            raise FileNotFoundError(f"table {name!r} has no version tagged {tag!r}")
        return self.read(name, matches[-1])

    def _next_version(self, name: str, tag: str | None) -> str:
        taken = [v for v in self._children(self.table_path(name)) if not v.startswith(("_", "."))]
        seq = 1 + max((int(v.split("-", 1)[0]) for v in taken if v.split("-", 1)[0].isdigit()),
                      default=0)
        return f"{seq:06d}-{tag}" if tag else f"{seq:06d}"

    # -- writes --------------------------------------------------------------
    def replace(self, df: DataFrame, name: str, tag: str | None = None,
                partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next version of ``name``; returns the version."""
        version = self._next_version(name, tag)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.table_path(name)}/{version}")
        self._written.add(self.version_path(name, version))
        return version

    def remove_superseded(self, name: str, keep: Collection[str | None] = ()) -> list[str]:
        """Remove the older versions of ``name`` that this store wrote, but for the folders in ``keep``."""
        old = [self.version_path(name, v) for v in self.versions(name)[:-1]]
        gone = [folder for folder in old if folder in self._written and folder not in keep]
        for folder in gone:
            fs, hpath = self._fs_path(folder)
            fs.delete(hpath, True)
            self._written.discard(folder)
        return gone

    def append(self, df: DataFrame, name: str, tag: str | None = None) -> str:
        """Add the rows of ``df`` to the newest version (creating the first)."""
        version = self.latest(name)
        if version is None:
            return self.replace(df, name, tag)
        df.write.mode("append").parquet(self.version_path(name, version))
        return version

