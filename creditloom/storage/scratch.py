"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from creditloom.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one.

    Spark's own checkpoints, which its tree ensembles take as they grow, are sent there as well.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="creditloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder in shared storage that is deleted when its scope or the application exits."""
    return _new_folder(spark, _scope.get()).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created within the block when it exits."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint. It also enables column pruning downstream and
    gives the planner accurate size statistics for choosing a join strategy.
    """
    return _write_and_reload(frame, create_scratch_folder(frame.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the scratch tables it created."""
    folder = create_scratch_folder(spark)
    with scratch_scope():
        return _write_and_reload(build_fn(), folder)


class IterationState:
    """Loop state stored as a scratch table. Each iteration deletes the previous state.

    The final state is kept until the scope in which the loop started exits.
    """

    def __init__(self) -> None:
        self._scope = _scope.get()
        self._folder: files.TemporaryFolder | None = None

    def advance(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame``, which may read the previous state, then delete that state."""
        previous_folder, self._folder = self._folder, _new_folder(
            frame.sparkSession, self._scope
        )
        state_df = _write_and_reload(frame, self._folder.path)
        if previous_folder:
            previous_folder.release()
        return state_df


def _new_folder(spark: SparkSession, scope: ExitStack | None) -> files.TemporaryFolder:
    folder = files.TemporaryFolder(spark, get_shared_folder(spark))
    if scope is not None:
        scope.callback(folder.release)
    return folder


def _write_and_reload(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.parquet(f"{folder}/rows")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/rows")
