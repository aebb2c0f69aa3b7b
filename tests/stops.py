"""Letting a job die at a chosen change of the file system."""

from __future__ import annotations

import pytest

from inkpulse.sources import lake as lake_files
from inkpulse.sources import storage

STEPS = ["write_new_text", "rename"]


class Stopped(Exception):
    pass


def stop_at(monkeypatch, step: int, half_written: bool = False) -> list[str]:
    """Let the job die at its nth change of the file system; returns the changes made before."""
    made: list[str] = []

    def watched(name, change):
        def run(spark, path, *rest):
            if len(made) == step:
                if half_written and name == "write_new_text":
                    change(spark, path, rest[0][:len(rest[0]) // 2])
                raise Stopped(name)
            made.append(name)
            return change(spark, path, *rest)
        return run

    for name in STEPS:
        monkeypatch.setattr(storage, name, watched(name, getattr(storage, name)))
    write = lake_files.write_ndjson
    monkeypatch.setattr(lake_files, "write_ndjson", lambda df, path, **options: watched("data", lambda *_: write(df, path, **options))(None, path))
    return made
