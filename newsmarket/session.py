"""Session helpers: table loading and the shared scratch folder.

Jobs that write intermediate tables, model stores or streaming checkpoints put
them under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder must be shared storage on a cluster.  Only when the setting is absent
and Spark runs in local mode does a fresh folder under the system temporary
directory stand in for it.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def stream_table(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """Open ``<root>/<name>.parquet`` as a file stream.

    A glob pattern lets the file source accept a table stored as a single
    file as well as a folder of files landing over time.
    """
    path = os.path.join(root, f"{name}.parque[t]")
    return spark.readStream.schema(schema).parquet(path)


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch folder, creating a local one only in local mode."""
    base = _configured_dir(spark)
    if base:
        return base
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "so that checkpoints and intermediate tables survive executor loss"
        )
    base = tempfile.mkdtemp(prefix="newsmarket-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the scratch root for one run.

    A path without a scheme lies in the cluster's default file system.
    """
    return f"{scratch_root(spark).rstrip('/')}/newsmarket/{purpose}-{uuid.uuid4().hex}"


_PASSING: list[list[str]] = []  # folders staged in each open ``passing_tables`` block


def stage(df: DataFrame, purpose: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared scratch root and read it back.

    Used where one expensive input feeds several branches of a plan, so it
    is computed once, and to cut the lineage there.  A ``lasting`` table outlives
    the :func:`passing_tables` block that it is written in.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    blocks = _PASSING[:-1] if lasting else _PASSING
    if blocks:
        blocks[-1].append(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables staged in this block when it ends.

    Whatever leaves the block must not read them: stage it as ``lasting``.
    """
    _PASSING.append([])
    try:
        yield
    finally:
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in _PASSING.pop():
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint under the shared folder."""
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    On a cluster the package must be installed on every node or passed with
    ``--py-files``; a missing package is reported rather than shipped from the
    driver's local disk.  In local mode (for example a notebook run from a
    source checkout) a zip of the package is written to this run's scratch
    folder and added with ``addPyFile``.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        return
    app = sc.applicationId
    if app in _SHIPPED:
        return
    try:
        probe = sc.parallelize([0], 1).map(lambda _: __import__("importlib").util.find_spec("newsmarket") is not None)
        if probe.collect()[0]:
            _SHIPPED.add(app)
            return
    except Exception:
        pass
    import shutil

    if not sc.master.startswith("local"):
        raise RuntimeError(
            "newsmarket is not importable on the executors; install it on every "
            "node or pass it with --py-files"
        )
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    local = scratch_path(spark, "package").removeprefix("file:").replace("//", "/")
    os.makedirs(local)
    archive = shutil.make_archive(os.path.join(local, f"newsmarket_{app}"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="newsmarket")
    sc.addPyFile(archive)
    _SHIPPED.add(app)
