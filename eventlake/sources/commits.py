"""A numbered log of commits that makes written folders part of a dataset in one step.

Writers first write files that nobody reads yet, then add an entry that names them. An entry
is one small file; of several writers that want the same number, one gets it and the others
look at its entry and try the next. A job that breaks off before its entry leaves the dataset
as it was. The store must refuse to rename onto an existing file, as HDFS does.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` with ``text``, complete at once; False if it exists already."""
    jvm = spark._jvm
    target, draft = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}")
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    try:
        if fs.resolvePath(draft).toUri().getScheme() != "file":
            return fs.rename(draft, target)
        # A local rename would replace the file; a link doesn't.
        files = jvm.java.nio.file.Files
        local = [jvm.java.io.File(fs.resolvePath(draft).toUri().getPath()).toPath()]
        local.append(local[0].resolveSibling(target.getName()))
        if files.exists(local[1], spark.sparkContext._gateway.new_array(jvm.java.nio.file.LinkOption, 0)):
            return False
        try:
            files.createLink(local[1], local[0])
        except Exception as error:
            if "FileAlreadyExistsException" not in str(error):
                raise
            return False
        return True
    finally:
        if fs.exists(draft):
            fs.delete(draft, False)


class CommitLog:
    """The entries below ``path``, each a dict, numbered from 0."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _file(self, number: int) -> str:
        return f"{self.path}/{number:012d}.json"

    def count(self) -> int:
        """How many entries there are."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        fs = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(folder):
            return 0
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        return 1 + max((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()), default=-1)

    def read(self, number: int) -> dict:
        file = self.spark._jvm.org.apache.hadoop.fs.Path(self._file(number))
        stream = file.getFileSystem(self.spark._jsc.hadoopConfiguration()).open(file)
        try:
            return json.loads(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()

    def entries(self) -> list[dict]:
        return [self.read(n) for n in range(self.count())]

    def last(self) -> dict | None:
        count = self.count()
        return self.read(count - 1) if count else None

    def append(self, make: Callable[[dict | None], dict]) -> dict:
        """Add the entry that ``make`` returns for the last one; asks again if another writer was faster."""
        while True:
            count = self.count()
            entry = make(self.read(count - 1) if count else None)
            if _create_once(self.spark, self._file(count), json.dumps(entry)):
                return entry
