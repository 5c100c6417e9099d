"""What the incremental job has stored in a work folder, and what it was built from.

Every processed dump has an entry with its ``version``, a digest of the dump's content and of its
``origin``, the version of the dump before it.  A dump that arrives late or corrected therefore
gives all later dumps another version than the one in their entry, and shows that they are outdated;
redoing a dump that did not change leaves the later ones as they are.

The entries are one small JSON document.  Two copies are written in turn, each with a running
number, so that a run that stops while it writes one leaves the other.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import SparkSession

from fleetlens.plans.io import path_exists, slot_name


def version_of(dump_key: str, content: str, origin: str) -> str:
    """The version of a dump with this content, processed behind ``origin``."""
    return hashlib.sha256("\n".join((origin, dump_key, content)).encode()).hexdigest()[:32]


class Ledger:
    """The entries below ``work_dir`` by slot: read once, then kept current by this run."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self._spark, self._root = spark, f"{work_dir}/ledger"
        self._content = {"number": 0, "dumps": {}, "bases": {}}
        if path_exists(spark, self._root):
            for row in spark.read.text(self._root, wholetext=True).collect():
                try:
                    copy = json.loads(row["value"])
                except ValueError:  # a run stopped while it wrote this copy
                    continue
                self._content = max(self._content, copy, key=lambda c: c["number"])
        self.dumps: dict[str, dict] = self._content["dumps"]
        self.bases: dict[str, str] = self._content["bases"]

    def newest(self, before: str | None = None, with_pings: bool = False) -> str | None:
        """The newest processed slot, older than the dump ``before`` if given."""
        limit = slot_name(before) if before else None
        slots = (s for s, entry in self.dumps.items() if entry["pings"] or not with_pings)
        return max((s for s in slots if limit is None or s < limit), default=None)

    def newest_base(self, before: str | None = None) -> str:
        """The newest slot after which the whole state was stored, if still up to date; "" for the first state."""
        limit = slot_name(before) if before else None
        current = (s for s, version in self.bases.items() if self.dumps.get(s, {}).get("version") == version)
        return max((s for s in current if limit is None or s < limit), default="")

    def save(self) -> None:
        self._content["number"] += 1
        context = self._spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(f"{self._root}/{self._content['number'] % 2}.json")
        out = path.getFileSystem(context._jsc.hadoopConfiguration()).create(path, True)
        out.write(json.dumps(self._content).encode())
        out.close()
