"""File utilities built on the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system accessible to the session. ``str()`` returns its path."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._text = str(path)

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self._text.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._text.rstrip("/").rpartition("/")[2]

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self._text)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def names(self, pattern: str = "*") -> list[str]:
        """List the names in this directory that match a glob pattern. A missing directory is treated as empty."""
        fs, path = (self / pattern).hadoop()
        return [status.getPath().getName() for status in fs.globStatus(path) or []]

    def file_count(self) -> int:
        fs, path = self.hadoop()
        return fs.getContentSummary(path).getFileCount()

    def read_text(self) -> str:
        fs, path = self.hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically by writing a temporary file and renaming it."""
        fs, path = self.hadoop()
        temp_path = path.suffix(".draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, path):
            raise OSError(f"could not create {self}")

    def fingerprint(self) -> str:
        """Return a digest of the path, size and modification time of this file, or of all files in this directory.

        File contents are not read and Spark aggregates the digest, so this scales to any number of files.
        """
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self._text)
        )
        count, digest = files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
        return f"{count}:{digest}"
