"""Session helpers: where jobs keep durable intermediate data.

Jobs that cut lineage, keep streaming state or write reports need a folder that every
executor can reach.  On a cluster that is ``spark.checkpoint.dir`` (shared storage).  When the
session names none, a local session creates a fresh folder once; any other stops with an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output of this session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get(_CONF_KEY, None)
        if not root:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            root = tempfile.mkdtemp(prefix="kestrel-work-")
            spark.conf.set(_CONF_KEY, root)
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root for one run of ``name``."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"


def local_path(uri: str) -> str | None:
    """The local file-system path of ``uri``, or None when it names another file system."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    if "://" in uri or uri.split("/", 1)[0].endswith(":"):
        return None
    return uri


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete ``path`` recursively; callers pass only folders they created in this run."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Python UDFs of the package are pickled by reference, so workers import it; on a cluster
    they may not have it installed.  The package is zipped under the work root and added
    with ``addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_kestrel_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = local_path(fresh_dir(spark, "pyfiles"))
    if target is None:
        # The archive only has to exist on the driver; addPyFile serves it to executors.
        target = tempfile.mkdtemp(prefix="kestrel-pyfiles-")
    os.makedirs(target, exist_ok=True)
    archive = os.path.join(target, "kestrel.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    sc._kestrel_shipped = True
