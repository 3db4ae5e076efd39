"""Where jobs keep the tables they write when the caller names no folder.

On a cluster that is the shared folder named by `spark.checkpoint.dir`, never
a machine-local temporary folder.  Each job writes under
`<checkpoint dir>/fitledger/<job>/<input id>`.  The input id covers the input
folder.  For batch jobs it also covers a fingerprint of this library's own code
and each table file's size and modification time, so output written by other
code is never resumed, and a rerun over unchanged input resumes the earlier
run's output.  Streams leave both out: new files are picked up from the
checkpoint, and a change of code emits nothing twice.
"""

from __future__ import annotations

import functools
import hashlib
from pathlib import Path

from pyspark.sql import SparkSession

from fitledger import schema
from fitledger.sources.snapshots import file_stamp


#: Raised only when a stream's state can't be read by new code; it then starts afresh.
STREAM_VERSION = "1"


def shared_dir(spark: SparkSession) -> str:
    """The session's spark.checkpoint.dir, the folder every executor can reach."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an output folder explicitly")
    return path.rstrip("/")


@functools.cache
def code_fingerprint() -> str:
    """A hash of this library's Python sources: changes whenever its code does."""
    package = Path(__file__).resolve().parents[1]
    digest = hashlib.sha1()
    for path in sorted(package.rglob("*.py")):
        digest.update(str(path.relative_to(package)).encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()[:16]


def job_dir(spark: SparkSession, job: str, input_root: str, stream: bool = False) -> str:
    """Default output folder of `job` over `input_root` (see the module docstring)."""
    root = input_root.rstrip("/")
    parts = [root, STREAM_VERSION]
    if not stream:
        parts = [root, code_fingerprint(), *(f"{t}:{file_stamp(spark, f'{root}/{t}.parquet')}" for t in schema.TABLE_ORDER)]
    digest = hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/fitledger/{job}/{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point `SparkContext.checkpoint` at the shared folder and return it."""
    path = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path
