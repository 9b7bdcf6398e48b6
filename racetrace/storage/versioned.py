"""Versioned tables with atomic writes.

Every write goes to a new numbered folder and is committed when that folder is marked ready. Readers
never see a partial write, a failed job leaves the table unchanged, and nothing is renamed or deleted, which
also suits object stores. A table supports only one writer at a time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from racetrace.functions.expressions import join_column_names
from racetrace.operators.skew import hash_join
from racetrace.schemas import select_fields
from racetrace.session import run_concurrently
from racetrace.storage import folders
from racetrace.storage.formats import PARQUET, FileFormat

INITIAL = "initial"
FULL = "full"
APPEND = "append"
UPSERT = "upsert"
REPLACE_KEYS = "keys"

MAX_PENDING_CHANGES = 16

# Capture groups: version number, kind, first version number covered (optional) and tag (optional).
VERSION_FOLDER_PATTERN = re.compile(r"(\d{8})-([a-z]+)(?:\.(\d{8}))?(?:-(.+))?")


@dataclass(frozen=True)
class Version:
    """Metadata for a single write.

    Attributes:
        since: the first version number it covers. Equal to ``number`` unless it compacts earlier versions.
        tag: an idempotency key, such as a micro-batch ID, that prevents the same write from being applied twice.
    """

    number: int
    kind: str
    since: int
    tag: str | None
    folder: str


class VersionStore:
    """Manages the numbered version folders under a root path."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def current(self, before: float = math.inf) -> list[Version]:
        """Return the versions in the current snapshot, or the snapshot preceding version ``before``, oldest first."""
        snapshot = []
        for version in reversed(self._all()):
            if version.number < before and folders.is_ready(self.spark, version.folder):
                snapshot.append(version)
                before = version.since
                if version.kind == FULL:
                    break
        return snapshot[::-1]

    def is_ready(self) -> bool:
        """Return whether any version other than the empty initial one has been committed."""
        return any(version.kind != INITIAL for version in self.current())

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return any(
            v.tag == tag and folders.is_ready(self.spark, v.folder) for v in self._all()
        )

    def obsolete(self) -> list[str]:
        """Return the older folders that are not part of the current snapshot, which a retention job may delete."""
        active_numbers = {version.number for version in self.current()}
        return [
            v.folder
            for v in self._all()
            if v.number not in active_numbers
            and v.number < max(active_numbers, default=0)
        ]

    def worth_merging(self) -> list[Version]:
        """Return the versions to compact, if any, once there are more than ``MAX_PENDING_CHANGES``.

        Selects the first version that is no larger than all later versions combined, and everything after it.
        A row is therefore rewritten only together with at least as much newer data, which keeps write
        amplification logarithmic. A large version is not rewritten while only small changes follow it.
        """
        snapshot = self.current()
        if len(snapshot) <= MAX_PENDING_CHANGES:
            return []
        sizes = [folders.size(self.spark, version.folder) for version in snapshot]
        return next(
            (
                snapshot[n:]
                for n in range(len(sizes) - 1)
                if sizes[n] <= sum(sizes[n + 1 :])
            ),
            [],
        )

    @contextmanager
    def writing(
        self, kind: str = FULL, tag: str | None = None, since: int | None = None
    ) -> Iterator[str]:
        """Yield a new version folder, and commit it by marking it ready if the block succeeds."""
        number = max((version.number for version in self._all()), default=0) + 1
        folder = (
            f"{self.root}/{number:08d}-{kind}"
            + (f".{since:08d}" if since else "")
            + (f"-{tag}" if tag else "")
        )
        yield folder
        folders.mark_ready(self.spark, folder)

    def _all(self) -> list[Version]:
        matches = filter(
            None,
            map(
                VERSION_FOLDER_PATTERN.fullmatch,
                folders.list_children(self.spark, self.root),
            ),
        )
        return [
            Version(int(m[1]), m[2], int(m[3] or m[1]), m[4], f"{self.root}/{m[0]}")
            for m in matches
        ]


def resolve_layer_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the folders of the snapshot as of a ``REPLACE_KEYS`` version folder, or ``[folder]`` for any other."""
    root, _, name = folder.rstrip("/").rpartition("/")
    match = VERSION_FOLDER_PATTERN.fullmatch(name)
    if match is None or match[2] != REPLACE_KEYS:
        return [folder]
    return [
        version.folder
        for version in VersionStore(spark, root).current(before=int(match[1]) + 1)
    ]


def merge_layers(
    layers: Sequence[tuple[DataFrame, DataFrame | None]], key: Sequence[str]
) -> DataFrame:
    """Union the layers, dropping rows that a later layer supersedes.

    Layers are ordered oldest first. Each is a pair of its rows and the keys, if any, it deletes from earlier layers.
    """
    key_struct = f"struct({join_column_names(key)})"
    deletes_by_layer = [
        (n, keys) for n, (_, keys) in enumerate(layers) if n > 0 and keys is not None
    ]
    if not deletes_by_layer:
        return reduce(DataFrame.union, (rows for rows, _ in layers))
    all_rows = reduce(
        DataFrame.union,
        (
            rows.selectExpr("*", f"{n} AS _written")
            for n, (rows, _) in enumerate(layers)
        ),
    )
    tombstones = reduce(
        DataFrame.union,
        (
            keys.selectExpr(f"{key_struct} AS _key", f"{n} AS _replaced")
            for n, keys in deletes_by_layer
        ),
    )
    is_replaced = expr(f"{key_struct} = _key AND _written < _replaced")
    return hash_join(all_rows, tombstones, is_replaced, "left_anti").drop("_written")


class VersionedTable:
    """A merge-on-read table that supports overwrites, appends and updates by ``key``.

    An update by key writes only the new rows, and reads filter out superseded rows with an anti join. Beyond
    ``MAX_PENDING_CHANGES`` versions, small recent versions are compacted to keep reads cheap. Compacted files are
    sorted by ``layout``, which defaults to the key, so that filters on those columns can skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
        layout: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.key = tuple(key)
        self.versions = VersionStore(spark, root)
        self._format = file_format
        self._layout = tuple(layout or key)

    def is_ready(self) -> bool:
        """Return whether data has been published, as opposed to the table only having been created."""
        return self.versions.is_ready()

    def create_if_absent(self) -> None:
        """Create an empty table with the schema if the table does not exist."""
        if not self.versions.current():
            self._write(INITIAL, self._format.read(self.spark, self.schema))

    def replace(self, rows: DataFrame, tag: str | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._write(FULL, rows, tag)

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        """Append ``rows`` to the table."""
        self._write(APPEND, rows, tag)

    def upsert(self, rows: DataFrame, tag: str | None = None) -> None:
        """Insert ``rows``, usually one per key, replacing any existing rows with the same keys."""
        self._write(UPSERT, rows, tag)

    def replace_keys(
        self, keys: DataFrame, rows: DataFrame, tag: str | None = None
    ) -> None:
        """Delete all rows matching ``keys`` and insert ``rows``, which may contain any number of rows per key."""
        self._write(REPLACE_KEYS, rows, tag, keys)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._combined(self.versions.current())

    def read_without(self, tags: Sequence[str]) -> DataFrame:
        """Like :meth:`read`, but skip versions with these tags, which the caller knows to be fully superseded."""
        return self._combined(
            [version for version in self.versions.current() if version.tag not in tags]
        )

    def _combined(self, versions: Sequence[Version]) -> DataFrame:
        if not any(version.kind in (UPSERT, REPLACE_KEYS) for version in versions[1:]):
            return self._rows(*versions)
        return merge_layers(
            [(self._rows(version), self._keys(version)) for version in versions],
            self.key,
        )

    def _rows(self, *versions: Version) -> DataFrame:
        return self._format.read(
            self.spark, self.schema, *(f"{version.folder}/rows" for version in versions)
        )

    def _keys(self, version: Version) -> DataFrame | None:
        if version.kind == REPLACE_KEYS:
            return PARQUET.read(
                self.spark,
                select_fields(self.schema, *self.key),
                f"{version.folder}/keys",
            )
        return self._rows(version).select(*self.key) if version.kind == UPSERT else None

    def _write(
        self,
        kind: str,
        rows: DataFrame,
        tag: str | None = None,
        keys: DataFrame | None = None,
    ) -> None:
        if kind in (UPSERT, REPLACE_KEYS) and not self.key:
            raise ValueError(f"{self.versions.root} has no key to change rows by")
        if tag is not None and self.versions.has(tag):
            return
        with self.versions.writing(kind, tag) as folder:
            self._fill(folder, rows, keys)
        if kind != FULL and (versions_to_compact := self.versions.worth_merging()):
            self._merge(versions_to_compact)

    def _merge(self, versions: Sequence[Version]) -> None:
        rows = self._combined(versions)
        kind = APPEND
        keys = None
        if versions[0] == self.versions.current()[0]:
            kind = FULL
        elif tombstones := [
            version_keys
            for version_keys in map(self._keys, versions)
            if version_keys is not None
        ]:
            kind = REPLACE_KEYS
            keys = reduce(DataFrame.union, tombstones).distinct()
        with self.versions.writing(kind, since=versions[0].since) as folder:
            self._fill(
                folder,
                rows.orderBy(*self._layout) if self._layout else rows.hint("rebalance"),
                keys,
            )

    def _fill(self, folder: str, rows: DataFrame, keys: DataFrame | None) -> None:
        writes = [
            partial(
                self._format.write, rows.select(*self.schema.names), f"{folder}/rows"
            )
        ]
        if keys is not None:
            writes.append(
                partial(PARQUET.write, keys.select(*self.key), f"{folder}/keys")
            )
        run_concurrently(self.spark, writes)
