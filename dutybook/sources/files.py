"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Sequence

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with the scheme and authority that Spark would use."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, jvm_path = hadoop_path(spark, directory)
    if not fs.exists(jvm_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jvm_path))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, jvm_path = hadoop_path(spark, path)
    if not fs.exists(jvm_path):
        raise FileNotFoundError(path)
    return fs.getContentSummary(jvm_path).getLength()


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the paths, sizes and modification times of all data files under ``paths``.

    Spark lists the files, in parallel if there are many, without opening them.
    """
    for path in paths:
        if not exists(spark, path):
            raise FileNotFoundError(path)
    files_df = spark.read.load(
        sorted(set(paths)), "binaryFile", recursiveFileLookup=True
    )
    digest_expr = "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    return files_df.selectExpr(digest_expr).first()[0]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, source_path = hadoop_path(spark, source)
    _, target_path = hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a small file, which must not already exist."""
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.create(jvm_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()
