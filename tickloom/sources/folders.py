"""Directory listing, moves and small text file I/O on any Hadoop-compatible file system."""

import copy
import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        """Return a handle to the subdirectory `name`."""
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def has(self, name: str = "") -> bool:
        """Check whether the entry `name` exists, defaulting to the directory itself."""
        return self._files.exists(self._at(name))

    def names(self) -> list[str]:
        """Return sorted entry names, skipping `_` and `.` prefixes as Parquet readers do."""
        statuses = self._files.listStatus(self._at("")) if self.has() else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read the file `name` as UTF-8 text."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically write `text` to the file `name`, which must not already exist."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, f"{self.path}/{name}")

    def move(self, name: str, target: str) -> None:
        """Move the entry `name` to the path `target`, which must not already exist."""
        target_path = self._to_path(target)
        if self._files.exists(target_path):
            raise FileExistsError(target)
        if not (
            self._files.mkdirs(target_path.getParent())
            and self._files.rename(self._at(name), target_path)
        ):
            raise OSError(f"Could not move {self.path}/{name} to {target}")

    def merge_into(self, target: "Folder") -> None:
        """Move non-hidden entries into `target`, recursively merging common subdirectories."""
        for name in self.names():
            if target.has(name):
                self.child(name).merge_into(target.child(name))
            else:
                self.move(name, f"{target.path}/{name}")

    def discard(self, name: str) -> None:
        """Recursively delete the entry `name`. The caller must have created it in this run."""
        self._files.delete(self._at(name), True)

    def _at(self, name: str) -> Any:
        return self._to_path(f"{self.path}/{name}")


class RecoveryMarker:
    """A marker file recording in-progress work so the next run can recover after a crash."""

    def __init__(self, folder: Folder, name: str):
        self._folder = folder
        self._name = name
        self._is_own = False

    def post(self, content: Any) -> None:
        """Write `content` to the marker file as JSON. The marker must not already exist."""
        self._folder.create_text(self._name, json.dumps(content))
        self._is_own = True

    def read(self) -> Any:
        """Return the parsed marker content, or None if the marker does not exist."""
        exists = self._folder.has(self._name)
        return json.loads(self._folder.read_text(self._name)) if exists else None

    def withdraw(self) -> None:
        """Clear the marker. One left by an earlier run is archived as a record of the failure."""
        if self._is_own:
            self._folder.discard(self._name)
        else:
            self._folder.move(
                self._name, f"{self._folder.path}/_settled-{uuid.uuid4().hex}"
            )
        self._is_own = False
