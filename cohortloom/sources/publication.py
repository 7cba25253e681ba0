"""Durable commit records that mark outputs as published.

An output is a group of files with a common prefix, such as ``chr1.qced``. Its commit record
``<prefix>.json`` is invalidated before any write and marked finished afterwards, so an interrupted
run leaves either a complete output or one that readers reject. Each attempt writes its tables to a
new directory, which the record references. Tables are stored outside the published directories, so
those never contain a stale table even though data from earlier runs is never deleted.
"""

import posixpath
import uuid
from collections.abc import Mapping
from typing import Any

from cohortloom.errors import NotPublishedError
from cohortloom.sources import files


def new_table_path() -> str:
    """Return a unique path for a Parquet table, relative to the output root."""
    return f"tables/{uuid.uuid4().hex}"


class Output:
    """A published dataset, identified by its path without a file extension."""

    def __init__(self, prefix: str) -> None:
        self.prefix = files.qualified(prefix)
        self.folder, self.name = posixpath.split(self.prefix)
        self.root = posixpath.dirname(self.folder)
        self._record_path = f"{self.prefix}.json"

    @classmethod
    def sets_in(cls, directory: str) -> list["Output"]:
        """List the genotype datasets with a commit record in ``directory``, finished or not."""
        names = (info.base_name for info in files.list_data_files(directory))
        record_names = (name for name in names if name.endswith(".qced.json"))
        return [
            cls(f"{directory}/{name.removesuffix('.json')}") for name in record_names
        ]

    def file(self, name: str) -> str:
        """Return the root-relative path of a file in this output's directory."""
        return f"{posixpath.basename(self.folder)}/{name}"

    def files_by_ending(self, *extensions: str) -> dict[str, str]:
        return {
            extension: self.file(f"{self.name}.{extension}") for extension in extensions
        }

    def withdraw(self) -> None:
        files.write_json(self._record_path, {"finished": False})

    def finish(
        self, contents: Mapping[str, str], fingerprint: str | None, **metadata: Any
    ) -> None:
        """Mark the output as published. ``contents`` maps each role to a root-relative path."""
        record = {
            "finished": True,
            "fingerprint": fingerprint,
            "contents": dict(contents),
            **metadata,
        }
        files.write_json(self._record_path, record)

    def record(self) -> dict[str, Any]:
        """Return the commit record, raising if the output is unpublished or a file is missing."""
        record = (
            files.read_json(self._record_path) if files.size(self._record_path) else {}
        )
        if not record.get("finished"):
            raise NotPublishedError(f"{self.prefix} has not been published")
        for relative_path in record["contents"].values():
            if not files.exists(f"{self.root}/{relative_path}"):
                raise NotPublishedError(f"{self.prefix} has lost {relative_path}")
        return record

    def path(self, role: str) -> str | None:
        """Return the path of the published file or table for ``role``, or None if there is none."""
        relative_path = self.record()["contents"].get(role)
        return relative_path and f"{self.root}/{relative_path}"

    def is_current(self, fingerprint: str | None) -> bool:
        """Return whether the output is published with this fingerprint of parameters and inputs."""
        try:
            return (
                fingerprint is not None and self.record()["fingerprint"] == fingerprint
            )
        except NotPublishedError:
            return False
