"""Session helpers: building a session, checkpointing iterative plans.

Iterative operators (level-wise mining, BFS, label propagation, component
search, cluster merging) grow their logical plan with every round. They cut
the lineage with ``DataFrame.checkpoint()`` into the shared folder that the
cluster names in ``spark.checkpoint.dir``. Only a local-mode session without
that setting gets a scratch folder of its own, since there the local disk is
the whole cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def build_session(app_name: str = "quarry", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Session with adaptive execution on and the web UI off.

    ``driver_memory`` sizes the driver JVM; in local mode that JVM also runs
    every task, so it is the memory the jobs get. It only takes effect when
    this call starts the JVM.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # Loops checkpoint every round: drop a round's files once no
               # frame refers to them any more.
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext has a checkpoint folder and return it.

    Order: a folder already set on the context, then ``spark.checkpoint.dir``
    from the session. A local-mode session with neither gets a fresh scratch
    folder; any other session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="quarry-ckpt-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "set spark.checkpoint.dir to a shared folder: iterative operators "
        "checkpoint their state there")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the checkpoint folder and return the result.

    A reliable checkpoint survives the loss of an executor; the plan of the
    returned frame starts from the saved rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder under the shared checkpoint folder; it goes when the session ends."""
    path = f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    system.mkdirs(folder.getParent())
    system.deleteOnExit(folder)
    return path


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps then start from stored columns instead of computing them
    again, and a lost executor costs only its own tasks. A checkpoint of the same rows takes several
    times the room. The folder is new for each call and goes when the session ends.
    """
    path = new_folder(df.sparkSession, "staged")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables of a loop, written under the checkpoint folder and deleted when the ``with`` block ends.

    A table read back has the size of its files. A checkpointed frame keeps the estimate of
    the plan behind it, and over many rounds of joins these estimates multiply
    until planning takes longer than the work. What outlives the block goes through :func:`cut_lineage`.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{ensure_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
        self.written = 0

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{self.written}"
        self.written += 1
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def measure(self, df: DataFrame, *metrics: Column) -> tuple[DataFrame, dict]:
        """As ``store``, with aggregates of the rows taken in the same job."""
        seen = Observation()
        return self.store(df.observe(seen, *metrics)), seen.get


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# Small frames (thresholds per group, range offsets, relabelling maps) are
# broadcast only when a count proves them this small.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    Larger frames are returned as they are and join by shuffle.
    """
    from pyspark.sql import functions as F

    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
