"""Tables that are replaced while others read them.

A published table is a folder of parts and a small file that lists the parts of its present edition.
New parts are written beside the old ones, and readers turn to them when that file is replaced,
which is one step. A write that breaks off changes nothing for them. An edition can share parts
with the one before, so a table that only grows is never written anew. Parts of earlier editions stay
until their owner removes them.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from homesale.sources.storage import read_text, replace_text

PRESENT = "_edition.json"


@dataclass(frozen=True)
class Edition:
    """The parts of a table that readers see, and what its publisher noted about them."""

    parts: tuple[str, ...] = ()
    notes: dict = field(default_factory=dict)


def present(spark: SparkSession, path: str) -> Edition | None:
    """The edition that readers of ``path`` find now; None if none was published there."""
    text = read_text(spark, os.path.join(path, PRESENT))
    if text is None:
        return None
    listed = json.loads(text)
    return Edition(tuple(listed["parts"]), listed["notes"])


def new_part(path: str) -> str:
    """A folder for a part that isn't published yet."""
    return os.path.join(path, f"part-{uuid.uuid4().hex}")


def publish(spark: SparkSession, path: str, edition: Edition) -> None:
    """Show ``edition`` to all readers from now on; its parts are folders under ``path``."""
    parts = [os.path.relpath(p, path) if p.startswith(path) else p for p in edition.parts]
    replace_text(spark, os.path.join(path, PRESENT), json.dumps({"parts": parts, "notes": edition.notes}))
