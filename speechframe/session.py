"""Session helpers: building a session, shared work folders and shipping the package.

Jobs that write (snapshots, run logs, model files, stream sinks and checkpoints) put
their output under the shared checkpoint folder the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent and Spark runs in local
mode does the library pick a local folder itself.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_LOCK = threading.Lock()
_SHIPPED: set[str] = set()


def build_session(
    master: str = "local[*]",
    app_name: str = "speechframe",
    shuffle_partitions: int = 8,
    extra: dict | None = None,
) -> SparkSession:
    """A session configured the way the library expects (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.codegen.maxFields", "512")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "2048")
        # Streams that remember all ids keep them on disk rather than on the heap.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this SparkContext, creating a local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    with _LOCK:
        current = sc.getCheckpointDir()
        if current:
            return current
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="speechframe-ckpt-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/work/{name}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, name: str, folder: str) -> str:
    """The same folder for ``name`` and the tables in ``folder`` whenever it is asked for.

    Stores that grow over several runs lie here: in the folder that ``spark.speechframe.store``
    names, else in that of ``spark.checkpoint.dir``. With neither set, they last as long as the
    application.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.speechframe.store", None) or conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    tables = hashlib.md5(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/store/{tables}/{name}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably in the checkpoint folder and return the re-read frame."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_together(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """The results of steps that don't need each other, run at the same time.

    Each step's jobs take the cores that the others leave idle.
    """
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPool(len(steps)) as pool:
        return pool.map(lambda target: target(), targets)


def ship_package(spark: SparkSession) -> None:
    """Make ``speechframe`` importable in Python workers, whatever their working directory."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    with _LOCK:
        if key in _SHIPPED:
            return
        package_dir = os.path.dirname(os.path.abspath(__file__))
        parent = os.path.dirname(package_dir)
        archive = os.path.join(tempfile.mkdtemp(prefix="speechframe-py-"), "speechframe.zip")
        with zipfile.ZipFile(archive, "w") as zf:
            for folder, _dirs, files in os.walk(package_dir):
                if "__pycache__" in folder:
                    continue
                for fname in files:
                    if fname.endswith((".py", ".sql")):
                        full = os.path.join(folder, fname)
                        zf.write(full, os.path.relpath(full, parent))
        sc.addPyFile(archive)
        _SHIPPED.add(key)
