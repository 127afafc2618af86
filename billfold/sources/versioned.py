"""Versioned outputs: each run writes to new folders and never replaces earlier ones.

An output of table ``NAME`` in run ``RUN`` lives at ``ROOT/NAME_RUN``.  One run id,
by default the start time in epoch milliseconds, names every output of a run.

Writes are staged: the data goes to ``ROOT/_attempts/NAME_RUN-<random>`` and the
finished folder is renamed to its final name, so a final folder is always complete.
A rerun with the same run id finds completed outputs and can skip them; a crashed
attempt leaves only its staging folder behind, which a later attempt ignores.

Where renaming a folder copies its files one by one, as in object stores, a stopped run can
leave a final folder half-filled.  Such a folder lacks the ``_SUCCESS`` file that Spark writes
last.  A rerun moves it to ``ROOT/_attempts`` and writes the output anew.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def new_run_id() -> str:
    """Epoch milliseconds at the call."""
    return str(int(time.time() * 1000))


def versioned_path(root: str, name: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{name}_{run_id}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when the output folder ``path`` holds the file that Spark writes last."""
    return path_exists(spark, f"{path}/_SUCCESS")


def versions(spark: SparkSession, root: str, name: str) -> list[int]:
    """The numbers N of the folders ``ROOT/NAME_N``, ascending."""
    fs, hpath = _fs(spark, f"{root.rstrip('/')}/{name}_*")
    found = [s.getPath().getName().rpartition("_")[2] for s in fs.globStatus(hpath) or []]
    return sorted(int(n) for n in found if n.isdigit())


def write_versioned(
    spark: SparkSession,
    root: str,
    name: str,
    run_id: str,
    write: Callable[[str], None],
    skip_existing: bool = False,
) -> tuple[str, bool]:
    """Run ``write(staging_path)`` and publish the result at ``ROOT/NAME_RUN``.

    Returns ``(final_path, written)``.  If the final folder already exists the call
    raises ``FileExistsError`` (the earlier output stays intact).  With ``skip_existing``
    a complete folder is kept, with ``written=False``, and an incomplete one is replaced.
    """
    final = versioned_path(root, name, run_id)
    staging = f"{root.rstrip('/')}/_attempts/{name}_{run_id}-{uuid.uuid4().hex}"
    if path_exists(spark, final):
        if not skip_existing:
            raise FileExistsError(f"output {final} already exists")
        if is_complete(spark, final):
            return final, False
        fs, half = _fs(spark, final)
        fs.mkdirs(_fs(spark, f"{root.rstrip('/')}/_attempts")[1])
        if not fs.rename(half, _fs(spark, f"{staging}-incomplete")[1]):
            raise OSError(f"could not set the incomplete output {final} aside")
    write(staging)
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, final)
    if fs.exists(dst):
        raise FileExistsError(f"output {final} appeared during the write")
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {staging} as {final}")
    return final, True
