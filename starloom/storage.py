"""Small file-system helpers over Hadoop's FileSystem API.

They work on any storage Spark can write to (local, HDFS, object stores),
because they go through the session's Hadoop configuration rather than the
local disk of the machine running Python.

Parquet tables cannot be changed in place, and Spark refuses to overwrite a
table it is reading.  Tables that change from run to run are therefore kept
as commit deltas: a run writes only the rows its commits add, under its own
folder (``<table>/run=<id>/commit=0``), each row with its commit's ``number``, then one marker per commit
(``_commits/000007``, naming the run) that makes that commit visible.  Earlier versions
wrote a folder per commit (``commit=7``) without numbers; these are read too.
Readers take the deltas of marked commits only, so a job that dies mid-write
leaves the previous state in force, and no run ever overwrites another's files.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the fully qualified URI Spark reports for files under it."""
    fs, hpath = _fs(spark, path)
    return fs.makeQualified(hpath).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def commits(spark: SparkSession, root: str) -> list[tuple[int, dict]]:
    """Committed commit numbers under ``root`` with the payload of each marker, ascending."""
    out = []
    for path in list_files(spark, f"{root}/_commits"):
        name = path.rsplit("/", 1)[-1]
        if name.isdigit():
            out.append((int(name), json.loads(read_text(spark, path))))
    return sorted(out)


def write_deltas(df: DataFrame, root: str, table: str, run: str) -> None:
    """Write the rows a run's commits add to a table; ``commit`` holds each row's commit number.

    Each run writes under its own folder, so a run never overwrites files it
    did not make; a commit's rows stay invisible until its marker names the run.
    All commits of a run share their files, so many small ones cost no more than one.
    """
    df.withColumnRenamed("commit", "number").write.mode("overwrite").parquet(f"{root}/{table}/run={run}/commit=0")


def read_run(spark: SparkSession, root: str, table: str, schema, run: str) -> DataFrame:
    """The rows that ``write_deltas`` wrote in one run, committed or not, with their ``commit`` number."""
    full = T.StructType([*schema.fields, T.StructField("number", T.IntegerType())])
    return spark.read.schema(full).parquet(f"{root}/{table}/run={run}/commit=0").withColumnRenamed("number", "commit")


def _ranges(done: list[tuple[int, dict]]) -> list[tuple[str, int, int]]:
    """Runs with the first and last number of each unbroken row of commits that they made."""
    out: list[tuple[str, int, int]] = []
    for number, run in sorted((n, m["run"]) for n, m in done):
        if out and out[-1][0] == run and out[-1][2] == number - 1:
            out[-1] = (run, out[-1][1], number)
        else:
            out.append((run, number, number))
    return out


def read_deltas(spark: SparkSession, root: str, table: str, schema, done: list[tuple[int, dict]]) -> DataFrame:
    """The committed deltas of a table, with their ``commit`` number (empty if none)."""
    number = T.StructField("commit", T.IntegerType())
    if not done or not exists(spark, f"{root}/{table}"):
        return spark.createDataFrame([], T.StructType([*schema.fields, number]))
    full = T.StructType([*schema.fields, T.StructField("number", T.IntegerType()), T.StructField("run", T.StringType()), number])
    ranges = _ranges(done)
    # A flat test over folder names leaves out runs without a commit, however many there were.
    rows = spark.read.schema(full).parquet(f"{root}/{table}").where(F.col("run").isin(list({r[0] for r in ranges})))
    rows = rows.withColumn("commit", F.coalesce("number", "commit")).drop("number")
    marked = F.broadcast(spark.createDataFrame(ranges, "_run string, _first int, _last int"))
    return rows.join(marked, (F.col("run") == F.col("_run")) & F.col("commit").between(F.col("_first"), F.col("_last")), "left_semi").drop("run")


def mark_commit(spark: SparkSession, root: str, commit: int, payload: dict) -> None:
    """Make commit ``commit`` visible; ``payload`` must name the ``run`` that wrote it."""
    write_text(spark, f"{root}/_commits/{commit:06d}", json.dumps(payload))


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Full paths of the files under ``path``, at any depth, ending in ``suffix``."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        p = it.next().getPath().toString()
        if p.endswith(suffix):
            out.append(p)
    return sorted(out)


def matching_files(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths of the files that a glob pattern names."""
    fs, hpath = _fs(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(hpath) or [] if status.isFile())


def relative_files(spark: SparkSession, root: str, suffix: str = "") -> set[str]:
    """Paths, relative to ``root``, of the files that ``list_files`` finds."""
    prefix = qualified(spark, root).rstrip("/") + "/"
    return {path.removeprefix(prefix) for path in list_files(spark, root, suffix)}


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker or log file (overwriting it)."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def copy_file(spark: SparkSession, src: str, dst: str) -> None:
    """Copy one file, creating parent folders; ``dst`` appears only once it is whole, and the source stays."""
    jvm = spark.sparkContext._jvm
    src_fs, src_path = _fs(spark, src)
    dst_fs, dst_path = _fs(spark, dst)
    jvm.org.apache.hadoop.fs.FileUtil.copy(
        src_fs, src_path, dst_fs, dst_path.suffix(".copying"), False, True, spark.sparkContext._jsc.hadoopConfiguration()
    )
    if not dst_fs.rename(dst_path.suffix(".copying"), dst_path):
        raise OSError(f"cannot store {dst}")


def _edges(spark: SparkSession, path: str) -> tuple[bytes, bytes]:
    """The first three bytes of a file and its last one."""
    fs, hpath = _fs(spark, path)
    size = fs.getFileStatus(hpath).getLen()
    stream = fs.open(hpath)
    try:
        first = bytes(stream.read() for _ in range(min(3, size)))
        stream.seek(max(0, size - 1))
        return first, bytes([stream.read()]) if size else b""
    finally:
        stream.close()


def copy_files(spark: SparkSession, root: str, names: set[str], target: str) -> None:
    """Copy files byte by byte to ``target`` under the paths that they have below ``root``.

    Executors read and write the contents piece by piece, so a file may be
    larger than their memory; this process only looks at a few bytes of each file and
    renames the copies into place, so a file appears once it is whole.  The text
    writer ends each piece with a separator, so a file is cut at the byte that it
    ends with, and files with the same last byte are copied together.
    """
    if not names:
        return
    root, target = root.rstrip("/"), target.rstrip("/")
    staging = f"{target}/_copies-{uuid.uuid4().hex}"
    fs, _ = _fs(spark, root)
    address = lambda name: fs.makeQualified(_fs(spark, f"{root}/{name}")[1]).toUri().toString()  # as Spark reports it for each row
    by_key = {hashlib.sha256(address(name).encode()).hexdigest(): name for name in names}
    by_last: dict[bytes, list[str]] = {}
    for name in sorted(names):
        first, last = _edges(spark, f"{root}/{name}")
        # Spark's text reader leaves out a byte order mark.
        if b"" < last < b"\x80" and first != b"\xef\xbb\xbf":
            by_last.setdefault(last, []).append(f"{root}/{name}")
    for last, paths in by_last.items():
        pieces = (spark.read.option("lineSep", last.decode()).option("recursiveFileLookup", True).text(paths)
                  .select("value", F.sha2(F.input_file_name(), 256).alias("key"),
                          F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place")))
        in_order = pieces.repartition("key").sortWithinPartitions("key", "block", "place").select("key", "value")
        (in_order.write.option("lineSep", last.decode()).option("maxRecordsPerFile", 0)
         .partitionBy("key").text(f"{staging}/last={last.hex()}"))
    fs, base = _fs(spark, target)
    for part in list_files(spark, staging, ".txt"):
        name = by_key.pop(part.rsplit("/key=", 1)[1].split("/", 1)[0])
        place = base.suffix(f"/{name}")
        fs.mkdirs(place.getParent())
        if not fs.rename(_fs(spark, part)[1], place):
            raise OSError(f"cannot store {place}")
    fs.delete(_fs(spark, staging)[1], True)
    for name in by_key.values():  # empty files, those with a byte order mark, and those that end in no plain character
        copy_file(spark, f"{root}/{name}", f"{target}/{name}")
