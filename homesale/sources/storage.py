"""Small files and folders in any storage that Spark can write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _hadoop(spark: SparkSession, path: str):
    """(Hadoop's classes, its settings, the path as one of its objects)."""
    context = spark.sparkContext
    hadoop = context._jvm.org.apache.hadoop.fs
    return hadoop, context._jsc.hadoopConfiguration(), hadoop.Path(path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small text file, or None if there is no such file."""
    _, settings, place = _hadoop(spark, path)
    store = place.getFileSystem(settings)
    if not store.exists(place):
        return None
    with_lines = store.open(place)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(with_lines, "UTF-8")
    finally:
        with_lines.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file under another name, then give it its own: readers see the old or the new text."""
    hadoop, settings, place = _hadoop(spark, path)
    draft = hadoop.Path(f"{path}.{uuid.uuid4().hex}")
    out = draft.getFileSystem(settings).create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(place.toUri(), settings).rename(draft, place, overwrite)


def remove_folder(spark: SparkSession, path: str) -> None:
    _, settings, place = _hadoop(spark, path)
    place.getFileSystem(settings).delete(place, True)
