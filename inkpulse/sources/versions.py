"""Versions of the lake: which folders hold the snapshot of each table.

Every landed snapshot has a folder of its own, such as ``users/users/run=<id>``,
and counts only once a record under ``<root>/_versions`` names it. Records are
numbered, written last and never changed; the latest whole one is the current
version. So a job stopped at any point leaves the version before it as it was,
several tables change at the same instant, and no folder has to be moved for
it, which also suits object stores.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from inkpulse.sources import storage

RECORDS = "_versions"


@dataclass(frozen=True)
class LakeVersion:
    """Folders (relative to the lake's root) of every table at one time, and what the writer noted."""

    number: int
    tables: dict[str, list[str]]
    note: dict = field(default_factory=dict)
    #: Greatest version number given out so far.
    highest: int = 0


def _records(spark: SparkSession, root: str) -> list[str]:
    return storage.list_names(spark, f"{root}/{RECORDS}")


def _read(spark: SparkSession, root: str, name: str) -> LakeVersion | None:
    """One record, or None when a stop cut it short."""
    try:
        return LakeVersion(**json.loads(storage.read_text(spark, f"{root}/{RECORDS}/{name}") or ""))
    except ValueError:
        return None


def current_version(spark: SparkSession, root: str) -> LakeVersion | None:
    """What readers see now; None in a lake without snapshots."""
    found = (_read(spark, root, name) for name in reversed(_records(spark, root)))
    return next((version for version in found if version), None)


def all_versions(spark: SparkSession, root: str) -> dict[int, LakeVersion]:
    """Every version by its number."""
    found = (_read(spark, root, name) for name in _records(spark, root))
    return {version.number: version for version in found if version}


def _append(spark: SparkSession, root: str, following) -> LakeVersion:
    """Write the record that follows the current one; start again if someone else was faster."""
    while True:
        names = _records(spark, root)
        version = following(current_version(spark, root))
        number = int(names[-1].split(".")[0]) + 1 if names else 1
        if storage.write_new_text(spark, f"{root}/{RECORDS}/{number:010d}.json", json.dumps(asdict(version))):
            return version


def commit(spark: SparkSession, root: str, tables: dict[str, list[str]], note: dict | None = None) -> LakeVersion:
    """Publish new folders of some tables together; all other tables stay as they are."""

    def following(last: LakeVersion | None) -> LakeVersion:
        number = last.highest + 1 if last else 1
        return LakeVersion(number, (last.tables if last else {}) | tables, note or {}, number)

    return _append(spark, root, following)


def restore(spark: SparkSession, root: str, number: int) -> LakeVersion:
    """Make an earlier version current again, as long as none of its folders has left the lake."""
    wanted = all_versions(spark, root)[number]
    for path in (path for paths in wanted.tables.values() for path in paths):
        if not storage.exists(spark, f"{root}/{path}"):
            raise FileNotFoundError(f"version {number} is no longer whole: {path} has left the lake")
    return _append(spark, root, lambda last: LakeVersion(number, wanted.tables, wanted.note, last.highest))


def replaced_folders(spark: SparkSession, root: str, tables: list[str]) -> list[str]:
    """Folders of these tables that the current version does not name, left by replaced or stopped runs."""
    named = current_version(spark, root).tables
    return [
        f"{table}/{name}" for table in tables for name in storage.list_names(spark, f"{root}/{table}")
        if f"{table}/{name}" not in named.get(table, ())
    ]


def retire(spark: SparkSession, root: str, tables: list[str]) -> None:
    """Move folders that the current version does not name out of the lake, to ``<root>-retired``.

    They are not deleted: how long they are kept is for the lake's operator to
    say. A reader still at work on one of them fails and has to read again, and
    so does a second refresh of the same table at the same time.
    """
    for folder in replaced_folders(spark, root, tables):
        storage.rename(spark, f"{root}/{folder}", f"{root.rstrip('/')}-retired/{folder}")
