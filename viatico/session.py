"""Session settings and the shared folder that jobs write their tables under."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins at run time
# (broadcasting a side only when its measured size is under the threshold, splitting
# skewed partitions) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The integration joins twice on the country; without this a hot country is not split there.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "viatico",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir`` when set, else the SQL warehouse folder.
    By default the latter is a folder of the driver's machine, which other machines do not
    see, so on a cluster one of the two must be set.
    """
    conf = spark.sparkContext.getConf()
    root = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local") and not conf.get("spark.sql.warehouse.dir", None):
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


class Workspace:
    """Where one deployment keeps its staged tables, snapshots, quarantine and checkpoints.

    ``root`` is a shared folder; ``database`` is the catalog database that the
    published tables are registered in.
    """

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    @classmethod
    def for_sources(cls, spark: SparkSession, source_dir: str) -> "Workspace":
        """A workspace of its own for the raw tables under ``source_dir``."""
        tail = re.sub(r"[^0-9A-Za-z]+", "_", source_dir.rstrip("/").rsplit("/", 1)[-1]).strip("_")
        digest = hashlib.sha1(source_dir.encode("utf-8")).hexdigest()[:8]
        slug = f"{tail or 'src'}_{digest}".lower()
        return cls(spark, f"{shared_root(spark)}/viatico/{slug}", f"viatico_{slug}")
