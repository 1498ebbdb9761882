"""A serving store kept as files in a shared folder, for trial runs without a real one.

:class:`FolderStore` takes the same calls as a Redis-style client.  Every pipeline adds one
file of JSON lines, so many tasks can write at once, and Spark reads the contents back.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_WRITE = "at long, key string, field string, value string, gone boolean"


class FolderStore:
    """A client of the store in ``folder``, a path or URI that all executors share."""

    def __init__(self, folder: str) -> None:
        self.files, self.root = fs.FileSystem.from_uri(folder)

    def pipeline(self) -> _Pipeline:
        return _Pipeline(self)

    def sscan_iter(self, key: str) -> Iterator[str]:
        """The members of set ``key``, some more than once."""
        for info in self.files.get_file_info(fs.FileSelector(f"{self.root}/sets", allow_not_found=True)):
            with self.files.open_input_stream(info.path) as lines:
                writes = map(json.loads, lines.read().decode().splitlines())
                yield from (write["field"] for write in writes if write["key"] == key)


class _Pipeline:
    def __init__(self, store: FolderStore) -> None:
        self.store = store
        self.writes: dict[str, list[dict]] = {"sets": [], "hashes": []}

    def sadd(self, key: str, member: str) -> None:
        self.writes["sets"].append({"key": key, "field": member})

    def hset(self, key: str, field: str, value: object) -> None:
        self.writes["hashes"].append({"key": key, "field": field, "value": str(value)})

    def hdel(self, key: str, field: str) -> None:
        self.writes["hashes"].append({"key": key, "field": field, "gone": True})

    def execute(self) -> None:
        at = time.time_ns()
        for kind, writes in self.writes.items():
            if not writes:
                continue
            self.store.files.create_dir(f"{self.store.root}/{kind}")
            name = f"{self.store.root}/{kind}/{at:020d}-{uuid.uuid4().hex}.json"
            with self.store.files.open_output_stream(name) as out:
                out.write("".join(json.dumps({"at": at, **write}) + "\n" for write in writes).encode())
            writes.clear()


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """What the store holds: (key, field, value), with a null value for the members of sets.

    The latest write of a field counts, by the clocks of the executors.
    """
    writes = spark.read.schema(_WRITE).option("recursiveFileLookup", True).json(folder)
    newest = writes.groupBy("key", "field").agg(F.max_by(F.struct("value", "gone"), "at").alias("last"))
    return newest.where("last.gone is null").select("key", "field", "last.value")
