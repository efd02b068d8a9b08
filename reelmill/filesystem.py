"""Hadoop file system helpers for operations that Spark's readers and writers don't provide."""

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

PARALLEL_READS = 32


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def plain_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entries whose names contain only word characters and dashes, fetching all names in one JVM call."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = _java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return re.findall(r"/([\w-]+)[,}](?=\w+:/|$)", listing)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def input_files(df: DataFrame) -> DataFrame:
    """Return the input file URIs of ``df`` in a ``value`` column, without transferring them out of the JVM."""
    spark = df.sparkSession
    file_uris = _java_class(
        spark, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(df._jdf.inputFiles())
    string_encoder = _java_class(spark, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(file_uris, string_encoder).toDF(), spark
    )


def read_first_lines(df: DataFrame) -> Iterator[tuple[str, str]]:
    """Yield the ``_metadata.file_path`` and first non-empty line of each input file that has one, sorted by path.

    A Spark scan can't stop early within each file, so the files are opened concurrently on the driver. Compression,
    line endings and byte order marks are handled the same way as in Spark's text reader.
    """
    spark = df.sparkSession
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    uri_class = _java_class(spark, "java.net.URI")
    path_class = _java_class(spark, "org.apache.hadoop.fs.Path")
    open_stream = _java_class(
        spark, "org.apache.spark.sql.execution.datasources.CodecStreams"
    ).createInputStream
    stream_reader = _java_class(spark, "java.io.InputStreamReader")
    buffered_reader = _java_class(spark, "java.io.BufferedReader")

    def read_first_line(uri: str) -> str | None:
        path = path_class(uri_class(uri))
        try:
            with closing(
                buffered_reader(stream_reader(open_stream(hadoop_conf, path), "UTF-8"))
            ) as reader:
                lines = iter(reader.readLine, None)
                return next(lines, "").removeprefix("\ufeff") or next(
                    filter(None, lines), None
                )
        except Py4JJavaError as error:
            # Zero-byte files can't be decompressed, and Spark scans skip them.
            if (
                _should_ignore_error(spark, error)
                or path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() == 0
            ):
                return None
            error.add_note(f"while reading {uri}")
            raise

    file_uris = sorted(
        re.sub(r"^([^:/]+):///", r"\1:/", uri) for uri in df.inputFiles()
    )
    with ThreadPoolExecutor(PARALLEL_READS) as pool:
        for batch in batched(file_uris, PARALLEL_READS):
            yield from (
                (uri, line)
                for uri, line in zip(batch, pool.map(read_first_line, batch))
                if line
            )


def _should_ignore_error(spark: SparkSession, error: Py4JJavaError) -> bool:
    """Return whether the session is configured to skip files that raise this error."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    is_missing = (
        error.java_exception.getClass().getName() == "java.io.FileNotFoundException"
    )
    return (
        sql_conf.ignoreMissingFiles() if is_missing else sql_conf.ignoreCorruptFiles()
    )


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create a zero-byte file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()
