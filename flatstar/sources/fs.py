"""Small file-system helpers over Hadoop's FileSystem, so that the same code
works on local disks, HDFS and object stores.

Only paths a job created itself in the same run are ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``; atomic on HDFS and local disks."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if not fs.rename(s, d):
        raise RuntimeError(f"could not move {src} to {dst}")


def move_new(spark: SparkSession, src: str, dst: str) -> None:
    """Move the file ``src`` to ``dst`` in one step; an existing ``dst`` is an error."""
    gateway, jvm = spark.sparkContext._gateway, spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop.fs
    target = hadoop.Path(dst)
    context = hadoop.FileContext.getFileContext(_fs(spark, dst)[0].makeQualified(target).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(_fs(spark, src)[0].makeQualified(hadoop.Path(src)), context.makeQualified(target),
                   gateway.new_array(getattr(hadoop, "Options$Rename"), 0))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text as a new file."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """A text written by :func:`write_text`."""
    fs, p = _fs(spark, path)
    opened = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(opened, "UTF-8")
    finally:
        opened.close()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def set_modified(spark: SparkSession, path: str, epoch_ms: int) -> None:
    """Give a file this modification time."""
    fs, p = _fs(spark, path)
    fs.setTimes(p, epoch_ms, -1)


def move_stamped(spark: SparkSession, moves: list[tuple[str, str, int]]) -> None:
    """Move files of one file system, each given as (from, to, modification time)."""
    if not moves:
        return
    fs, _ = _fs(spark, moves[0][0])
    # Looked up once: finding a class takes far longer than moving a file.
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for src, dst, epoch_ms in moves:
        target = path(dst)
        if not fs.rename(path(src), target):
            raise RuntimeError(f"could not move {src} to {dst}")
        fs.setTimes(target, epoch_ms, -1)


def delete_own(spark: SparkSession, path: str) -> None:
    """Recursively delete a path this run created (staging output)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def sibling(path: str, tag: str) -> str:
    """A fresh hidden path next to ``path`` on the same file system, so that
    a finished write can be moved into place with a rename."""
    path = path.rstrip("/")
    parent, _, name = path.rpartition("/")
    return f"{parent}/.{name}.{tag}-{uuid.uuid4().hex[:12]}"


def list_files(spark: SparkSession, path: str, suffix: str = ".parquet") -> list[str]:
    """Data files below ``path`` (recursively), for layout checks."""
    fs, p = _fs(spark, path)
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        name = it.next().getPath().toString()
        if name.endswith(suffix):
            out.append(name)
    return sorted(out)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``."""
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``."""
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def total_bytes(spark: SparkSession, paths: list[str], per_file_limit: int = 1000) -> int:
    """Bytes of the files ``paths``: each file's length for up to
    ``per_file_limit`` files, else one listing per folder holding them."""
    if len(paths) <= per_file_limit:
        total = 0
        for path in paths:
            fs, p = _fs(spark, path)
            total += int(fs.getFileStatus(p).getLen())
        return total
    folders = sorted({p.rstrip("/").rpartition("/")[0] or p for p in paths})
    total = 0
    for folder in folders:
        fs, p = _fs(spark, folder)
        total += int(fs.getContentSummary(p).getLength())
    return total
