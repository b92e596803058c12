"""Writers.  Every writer replaces its target; ``max_files`` bounds the file
count with ``coalesce`` (no extra shuffle, order kept), otherwise all tasks
write in parallel."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Both ways of a CSV hand-off: a quote inside a text is doubled, backslashes are
# ordinary characters and surrounding blanks are kept.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _narrow(df: DataFrame, max_files: int | None) -> DataFrame:
    return df.coalesce(int(max_files)) if max_files else df


def write_csv(df: DataFrame, path: str, max_files: int | None = None) -> None:
    """Replace ``path`` with CSV files that carry a header line.

    Text is written exactly: null is an empty field, empty text is ``""``.
    """
    _narrow(df, max_files).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_json(df: DataFrame, path: str, max_files: int | None = None) -> None:
    """Replace ``path`` with JSON lines (null fields are omitted)."""
    _narrow(df, max_files).write.mode("overwrite").json(path)


def write_parquet(df: DataFrame, path: str, max_files: int | None = None,
                  partition_by: list[str] | None = None,
                  dynamic_partitions: bool = False) -> None:
    """Write Parquet.  With ``dynamic_partitions`` only the partitions present
    in ``df`` are replaced; other partitions of the table stay."""
    writer = _narrow(df, max_files).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_sorted_csv(df: DataFrame, path: str) -> None:
    """CSV of an ordered result: each file is sorted, and so are the files by name."""
    write_csv(df, path)


def beside(path: str, purpose: str, name: str | None = None) -> str:
    """A folder next to ``path`` that readers of their parent skip.

    Spark passes over names that start with ``_`` only if they hold no ``=``,
    so the one in ``end_date=2024-03-31`` is replaced.
    """
    parent, _, leaf = path.rstrip("/").rpartition("/")
    return f"{parent}/_{purpose}-{leaf.replace('=', '-')}-{name or uuid.uuid4().hex}"


class FileSystem:
    """Thin access to the Hadoop file system of a path (HDFS, S3, local)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(conf)

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self._p(src), self._p(dst)))

    def delete_own(self, path: str) -> bool:
        """Remove a folder this run created itself (scratch data), recursively."""
        return bool(self._fs.delete(self._p(path), True))

    def mkdirs(self, path: str) -> bool:
        return bool(self._fs.mkdirs(self._p(path)))

    def touch(self, path: str, text: str = "") -> None:
        out = self._fs.create(self._p(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._p(path))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()


def replace_folder(spark: SparkSession, staging: str, final_path: str) -> None:
    """Move a finished ``staging`` folder to ``final_path`` as a whole.

    What was there before is kept beside it under a name that starts with
    ``_replaced-``, which table readers skip.
    """
    fs = FileSystem(spark, final_path)
    fs.mkdirs(final_path.rstrip("/").rpartition("/")[0])
    # A folder left in place would take the new one in as a subfolder.
    if fs.exists(final_path) and not fs.rename(final_path, beside(final_path, "replaced")):
        raise OSError(f"could not move the old {final_path} aside")
    if not fs.rename(staging, final_path):
        raise OSError(f"could not publish {staging} as {final_path}")


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its success marker exists)."""
    return FileSystem(spark, path).exists(f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def publish(spark: SparkSession, write, final_path: str) -> bool:
    """Write through ``write(staging_path)`` and move the result into place.

    The output becomes visible under ``final_path`` only once complete: the
    data is written to a fresh staging folder beside it, then renamed (an
    atomic metadata operation on HDFS and local file systems).  An existing
    complete output is left untouched and ``False`` is returned, which makes
    reruns after a stop resume where they left off.
    """
    fs = FileSystem(spark, final_path)
    final_path = final_path.rstrip("/")
    if fs.exists(f"{final_path}/{SUCCESS_MARKER}"):
        return False
    staging = beside(final_path, "staging")
    write(staging)
    fs.mkdirs(final_path.rpartition("/")[0])
    # an incomplete earlier attempt: keep it aside under a unique name
    if fs.exists(final_path) and not fs.rename(final_path, beside(final_path, "incomplete")):
        raise OSError(f"could not move the incomplete {final_path} aside")
    if not fs.rename(staging, final_path):
        raise OSError(f"could not publish {staging} as {final_path}")
    return True
