"""Small file-system operations on any Hadoop-compatible storage (local
disk, HDFS, object stores), through the session's Hadoop configuration."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """(Path, FileSystem) for a path string."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (replacing one that exists)."""
    p, fs = hadoop_path(spark, path)
    fs.create(p, True).close()


def committed_children(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``folder`` starting with ``prefix`` whose
    write committed (they hold a ``_SUCCESS`` marker)."""
    p, fs = hadoop_path(spark, folder)
    if not fs.exists(p):
        return []
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return sorted(
        st.getPath().getName()
        for st in fs.listStatus(p)
        if st.getPath().getName().startswith(prefix) and fs.exists(jvm_path(st.getPath(), "_SUCCESS"))
    )


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created itself (staging output)."""
    p, fs = hadoop_path(spark, path)
    fs.delete(p, True)


def rename_replacing(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` onto ``target`` atomically, replacing an existing
    target file (a single rename; readers see the old or the new file)."""
    jvm = spark.sparkContext._jvm
    src = jvm.org.apache.hadoop.fs.Path(source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(src, dst, opts)


def list_files(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Full paths of the files in ``folder`` whose names start with ``prefix``."""
    p, fs = hadoop_path(spark, folder)
    return sorted(st.getPath().toString() for st in fs.listStatus(p) if st.getPath().getName().startswith(prefix))


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths of the files and folders that match a pattern."""
    p, fs = hadoop_path(spark, pattern)
    return sorted(st.getPath().toString() for st in fs.globStatus(p) or [])


def write_text(spark: SparkSession, path: str, text: str) -> None:
    p, fs = hadoop_path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
