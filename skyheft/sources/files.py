"""File listing and small text file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, regexp_extract, xxhash64

DAY_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"


class Folder:
    """A folder that may not exist yet. Its contents are never overwritten or deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def glob(self) -> str:
        """The path with glob metacharacters escaped."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def holds(self, name: str) -> bool:
        """Return whether this folder contains a file or subfolder with the given name."""
        fs, hadoop_path = self._locate(f"{self.path}/{name}")
        return fs.exists(hadoop_path)

    def is_file(self) -> bool:
        """Return whether the path is a single file, which can be the case for a small table."""
        fs, hadoop_path = self._locate(self.path)
        return fs.isFile(hadoop_path)

    def is_empty(self) -> bool:
        """Return whether the path does not exist or is a folder with no visible entries."""
        return not self.is_file() and not self.find("[^_.]*")

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this folder."""
        fs, hadoop_path = self._locate(f"{self.glob}/{pattern}")
        depth = pattern.count("/") + 1
        paths = (
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def fingerprints(self, partition_pattern: str = "()") -> dict[str, str]:
        """Hash the paths, sizes and modification times of all visible files under this path.

        Returns one digest per distinct value that the regex ``partition_pattern`` captures from the paths.
        Spark only lists the files; it does not read their contents.
        """
        if self.is_empty():
            return {}
        files_df = self.spark.read.load(
            self.glob, format="binaryFile", recursiveFileLookup=True
        )
        digest = F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
        return dict(
            files_df.groupBy(regexp_extract("path", partition_pattern, 1))
            .agg(digest)
            .collect()
        )

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        fs, hadoop_path = self._locate(f"{self.path}/{name}")
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        fs, hadoop_path = self._locate(f"{self.path}/{name}")
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Write a small JSON file, failing if it already exists."""
        self.write_text(name, json.dumps(content, indent=1))

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        return json.loads(self.read_text(name))
