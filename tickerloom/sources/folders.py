"""Write-audit-publish support for immutable, versioned output with atomic commits.

A job writes to a new data directory (a "part"), then publishes a small JSON manifest listing the
current ones. If it fails before publishing, the previous version stays current. Earlier manifests
serve as restore points. This module never deletes data; retention is left to the storage owner.
"""

import json
import logging
import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


class HadoopPath:
    """File operations missing from the PySpark API, for any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def child_names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def files(self) -> list[tuple[str, int, int]]:
        """List (path, size, modification time in ms) for the non-hidden files at this file path, directory or glob."""
        matches = self._files.globStatus(self._path)
        if matches is None:
            raise FileNotFoundError(f"{self._path.toString()} does not exist.")
        statuses = (
            status
            for match in matches
            for status in self._files.listStatus(match.getPath())
            if status.isFile()
        )
        entries = [
            (status.getPath().toString(), status.getLen(), status.getModificationTime())
            for status in statuses
        ]
        return [
            entry
            for entry in entries
            if not entry[0].rpartition("/")[2].startswith(("_", "."))
        ]

    def read_text(self) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file, which must not exist yet."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: "HadoopPath") -> None:
        """Rename the file to `target`, which must not exist yet."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(
                f"Another writer has created {target._path.toString()}."
            )


class VersionedFolder:
    """The directory `name` under `root`, versioned by numbered manifests. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.root = root
        self.name = name
        self.version = self._last_version()
        self.manifest = self.manifest_at(self.version) if self.version else {}

    def new_part(self) -> str:
        """Generate a unique path for a new data directory, relative to the root."""
        return f"{self.name}/data-{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"

    def parts(self) -> list[str]:
        """List all data directories, including unpublished ones."""
        return [
            f"{self.name}/{child}"
            for child in self._file("").child_names()
            if child.startswith("data-")
        ]

    def path(self, part: str) -> str:
        """Return the full path of a data directory."""
        return f"{self.root}/{part}"

    def manifest_at(self, version: int) -> dict:
        """Read the manifest for `version`. Versions start at 1."""
        return json.loads(self._manifest_file(version).read_text())

    def publish(self, manifest: dict) -> None:
        """Commit `manifest` as the next version."""
        temp_file = self._file(f"draft-{uuid.uuid4().hex}.json")
        temp_file.write_text(json.dumps(manifest, indent=2))
        temp_file.rename(self._manifest_file(self.version + 1))
        self.version += 1
        self.manifest = manifest
        log.info("Published version %d of %s in %s", self.version, self.name, self.root)

    def _last_version(self) -> int:
        """Find the latest version by exponential search, as streaming creates too many manifests to list per batch."""
        upper = 1
        while self._manifest_file(upper).exists():
            upper *= 2
        return bisect_left(
            range(1, upper),
            True,
            upper // 2,
            key=lambda n: not self._manifest_file(n).exists(),
        )

    def _manifest_file(self, version: int) -> HadoopPath:
        return self._file(f"versions/{version:08d}.json")

    def _file(self, relative_path: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/{self.name}/{relative_path}")


def get_referenced_parts(manifest: dict) -> set[str]:
    """Return the data directories, as named by `new_part`, that the manifest references directly or by a subpath."""
    paths = (
        path for value in manifest.values() if isinstance(value, list) for path in value
    )
    return {"/".join(path.split("/")[:2]) for path in paths}
