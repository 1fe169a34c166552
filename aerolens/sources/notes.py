"""Small JSON notes kept beside tables; a reader sees the old note or the new one, never half of it."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _place(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_note(spark: SparkSession, path: str) -> dict | None:
    """The note at ``path``, or None where there is none."""
    hpath, fs = _place(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, value: dict) -> None:
    """Replaces the note at ``path`` in one step: it is written under another name first."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    draft, fs = _place(spark, f"{path}.{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(bytearray(json.dumps(value).encode()))
    stream.close()
    hpath = fs.makeQualified(hadoop.Path(path))
    how = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    how[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(hpath.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(draft), hpath, how)
