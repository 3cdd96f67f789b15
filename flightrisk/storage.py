"""Small file-system helpers over the Hadoop FileSystem of the session.

They work for any path Spark can write (local, HDFS, object stores), so layer
versions and commit markers behave the same on a laptop and on a cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file; used as a commit marker once a layer is complete."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_whole(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that readers see either whole or not at all."""
    folder, name = path.rsplit("/", 1)
    write_marker(spark, f"{folder}/.{name}", text)
    fs, hidden = _fs_and_path(spark, f"{folder}/.{name}")
    if not fs.rename(hidden, _fs_and_path(spark, path)[1]):
        raise OSError(f"could not publish {path}")


def delete_folder(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def read_marker(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(name, size, modification time) of the files directly under ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        if st.isDirectory():
            out += [(f"{st.getPath().getName()}/{n}", size, mtime)
                    for n, size, mtime in list_files(spark, str(st.getPath()))]
        else:
            out.append((st.getPath().getName(), int(st.getLen()), int(st.getModificationTime())))
    return sorted(out)
