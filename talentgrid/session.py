"""Session helpers: a tuned local session and the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, ANSI arithmetic and AQE so
# shuffle partition counts and skewed joins are re-planned at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Aim shuffle partitions and scan splits at about 256 MB: with AQE
    # coalescing, a large spark.sql.shuffle.partitions then costs nothing on
    # small stages and keeps every reducer within memory on large ones.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "talentgrid",
                shuffle_partitions: int | None = None,
                extra_conf: dict | None = None) -> SparkSession:
    """Return (or create) a SparkSession with the package defaults.

    On a cluster the master and resources come from ``spark-submit``; pass
    ``master`` only for local runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, written tables and stream state.

    It is read from ``spark.checkpoint.dir`` (the cluster's shared folder).
    Only when the setting is absent and Spark runs in this one process, as
    in local tests, a fresh scratch folder is made and used for the rest of
    the application (also as the context's RDD checkpoint folder). A cluster
    needs the setting: its machines do not see each other's folders.
    """
    app = spark.sparkContext.applicationId
    if app in _ROOTS:
        return _ROOTS[app]
    root = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not re.match(r"local($|\[)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="talentgrid-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    _ROOTS[app] = root.rstrip("/")
    return _ROOTS[app]


# Version of the on-disk layout of written tables, models and stream state.
# A change of layout takes a new folder, so state left by an older layout is
# never read back as if it were current.
STORAGE_LAYOUT = "layout-4"


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path for this package's tables, models and stream state under the
    shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "talentgrid", STORAGE_LAYOUT, *parts)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for pandas UDFs).

    When the package is not installed on executors, it is zipped once per
    application and added with ``addPyFile``; Spark then distributes it.
    """
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="talentgrid-pyfiles-")
    archive = os.path.join(out_dir, "talentgrid.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
