"""Versioned tables with atomic commits.

Spark's overwrite mode deletes the old files before it writes the new ones, so a failed job leaves no
table at all. Here each write goes to a new folder and becomes visible once a small manifest file references it.
Nothing is ever deleted; ``Table.superseded_folders`` lists what a retention job may remove. A table supports one
writer at a time.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from shelfrank.sources import files

_PARTITIONED_BY = "partitioned_by"


class CommitMarker(NamedTuple):
    """Idempotency key for a unit of work, such as a load or micro-batch. A table commits each marker only once."""

    writer: str
    number: int = 0


@dataclass
class _Version:
    number: int = 0
    schema: dict | None = None
    parts: dict[str, dict] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)

    def has(self, marker: CommitMarker | None) -> bool:
        return marker is not None and self.marks.get(marker.writer, -1) >= marker.number


class Table:
    """A table at ``path``, made of parts: folders of data files, each with writer-supplied metadata (``note``)."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        options: dict | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._format = file_format
        self._options = options or {}
        self._last_seen = 0

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._current().number > 0

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._current().number

    def has(self, marker: CommitMarker) -> bool:
        """Return whether ``marker`` has already been committed."""
        return self._current().has(marker)

    def marks(self) -> dict[str, int]:
        """Return the last committed marker number for each writer."""
        return self._current().marks

    def next_mark(self, writer: str) -> CommitMarker:
        """Return the next uncommitted marker for ``writer``."""
        return CommitMarker(writer, self.marks().get(writer, -1) + 1)

    def notes(self) -> list[dict]:
        """Return the metadata of the current parts, oldest first."""
        return list(self._current().parts.values())

    def folders(self) -> list[str]:
        """Return the data folders of the current version."""
        return [self._folder(part) for part in self._current().parts]

    def superseded_folders(self) -> list[str]:
        """Return the folders of replaced or uncommitted writes. They can be deleted once no job uses them."""
        active_parts = {part.partition("/")[0] for part in self._current().parts}
        all_parts = files.list_names(self.spark, f"{self.path}/data")
        return [self._folder(part) for part in all_parts if part not in active_parts]

    def read(
        self, note_filter: Callable[[dict], bool] = lambda note: True
    ) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        current = self._existing()
        return self._rows_of(
            current, [part for part, note in current.parts.items() if note_filter(note)]
        )

    def written_since(self, version: int) -> DataFrame:
        """Return the current rows that were written after ``version``."""
        current = self._existing()
        previous_parts = self._at(version).parts
        return self._rows_of(
            current, [part for part in current.parts if part not in previous_parts]
        )

    def only_grew_since(self, version: int) -> bool:
        """Return whether all changes since ``version`` were append-only."""
        return (
            0 < version <= self.version()
            and self._at(version).parts.keys() <= self._current().parts.keys()
        )

    def replace(
        self, df: DataFrame, note: dict | None = None, *, by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored data. ``by`` is an optional partition column."""
        self._commit(self._current(), self._new_part(df, note, by), df.schema, None)
        return self.read()

    def append(
        self,
        df: DataFrame,
        marker: CommitMarker | None = None,
        *,
        note: dict | None = None,
        by: str | None = None,
    ) -> None:
        """Append ``df`` as a new part."""
        current = self._current()
        if not current.has(marker):
            self._commit(
                current, current.parts | self._new_part(df, note, by), df.schema, marker
            )

    def replace_partitions(
        self,
        df: DataFrame,
        partition_expr: Column,
        values: Sequence[str],
        marker: CommitMarker | None = None,
    ) -> None:
        """Overwrite the partitions in ``values``, plus any others that ``partition_expr`` assigns a row to."""
        current = self._current()
        if current.has(marker):
            return
        folder = self._write(df.withColumn("part", partition_expr), ["part"])
        new_values = [
            name.removeprefix("part=") for name in self._partitions_in(folder)
        ]
        retained = {
            part: note
            for part, note in current.parts.items()
            if note["value"] not in {*values, *new_values}
        }
        added = {f"{folder}/part={value}": {"value": value} for value in new_values}
        self._commit(current, retained | added, df.schema, marker)

    def _new_part(
        self, df: DataFrame, note: dict | None, by: str | None
    ) -> dict[str, dict]:
        """Write a part. An empty partitioned write creates no files, so rewrite it unpartitioned to keep the schema."""
        if by and self._partitions_in(part := self._write(df, [by])):
            return {part: {**(note or {}), _PARTITIONED_BY: by}}
        return {self._write(df): note or {}}

    def _partitions_in(self, part: str) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self._folder(part))
            if "=" in name
        ]

    def _rows_of(self, version: _Version, parts: list[str]) -> DataFrame:
        if not any(_PARTITIONED_BY in version.parts[part] for part in parts):
            return self._scan(parts, version.schema)
        # Spark's partition discovery supports only one base path per read.
        df = reduce(
            DataFrame.unionByName,
            (self._scan([part], version.schema) for part in parts),
        )
        return df.select([column["name"] for column in version.schema["fields"]])

    def _folder(self, part: str) -> str:
        return f"{self.path}/data/{part}"

    def _current(self) -> _Version:
        self._last_seen = self._newest_after(self._last_seen)
        return self._at(self._last_seen)

    def _at(self, number: int) -> _Version:
        return (
            _Version(**json.loads(files.read_text(self.spark, self._pointer(number))))
            if number
            else _Version()
        )

    def _newest_after(self, number: int) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no full listing is needed."""
        step = 1
        while files.exists(self.spark, self._pointer(number + step)):
            number, step = number + step, 2 * step
        return number if step == 1 else self._newest_after(number)

    def _pointer(self, number: int) -> str:
        return f"{self.path}/versions/{number:012d}.json"

    def _existing(self) -> _Version:
        current = self._current()
        if not current.number:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return current

    def _scan(self, parts: Iterable[str], schema_json: dict) -> DataFrame:
        folders = [self._folder(part) for part in parts]
        schema = StructType.fromJson(schema_json)
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.load(folders, self._format, schema, **self._options)

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        part = uuid4().hex
        df.write.save(
            self._folder(part),
            self._format,
            partitionBy=list(partition_by),
            **self._options,
        )
        return part

    def _commit(
        self,
        previous: _Version,
        parts: dict,
        schema: StructType,
        marker: CommitMarker | None,
    ) -> None:
        markers = previous.marks | ({marker.writer: marker.number} if marker else {})
        version = _Version(previous.number + 1, schema.jsonValue(), parts, markers)
        files.create_text(
            self.spark, self._pointer(version.number), json.dumps(asdict(version))
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per key.

    An upsert writes only the changed rows. Reads deduplicate by key, preferring the greatest
    ``newest_by`` if given, then the latest write. Every ``PARTS_PER_MERGE`` parts of one generation are compacted
    into one part of the next, so a key has few stored rows and no upsert has to rewrite the table. Files are sorted
    by key, so Parquet statistics let a lookup of a few keys skip most of the data.
    """

    PARTS_PER_MERGE = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        newest_by: str | None = None,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self._precedence = (
            f"{newest_by} DESC, _written DESC" if newest_by else "_written DESC"
        )

    def read(
        self,
        among: DataFrame | None = None,
        where: Column | str = "true",
        version: int = 0,
    ) -> DataFrame:
        """Return the latest row for each key, optionally as of an earlier ``version``.

        ``among`` holds the key values to look up. ``where`` is a predicate on key columns, pushed down to the scan.
        """
        snapshot = self._at(version) if version else self._existing()
        df = self._scan(snapshot.parts, snapshot.schema).filter(where)
        if among is not None:
            df = df.join(among.distinct(), among.columns, "semi")
        return (self._winners(df) if len(snapshot.parts) > 1 else df).drop("_written")

    def upsert(self, df: DataFrame, marker: CommitMarker | None = None) -> None:
        """Insert or update the rows of ``df``, which must have unique keys."""
        current = self._current()
        if current.has(marker):
            return
        df = df.withColumn("_written", lit(current.number + 1))
        parts = {**current.parts, self._write(df): {"generation": 0}}
        generation = 0
        while (
            len(parts_to_compact := self._of_generation(parts, generation))
            >= self.PARTS_PER_MERGE
        ):
            compacted_part = self._write(
                self._winners(self._scan(parts_to_compact, df.schema.jsonValue()))
            )
            generation += 1
            parts = {
                part: note
                for part, note in parts.items()
                if part not in parts_to_compact
            }
            parts[compacted_part] = {"generation": generation}
        self._commit(current, parts, df.schema, marker)

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        return super()._write(df.sortWithinPartitions(self.keys), partition_by)

    @staticmethod
    def _of_generation(parts: dict[str, dict], generation: int) -> list[str]:
        return [
            part
            for part, note in parts.items()
            if note.get("generation", 0) == generation
        ]

    def _winners(self, df: DataFrame) -> DataFrame:
        row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {self._precedence})"
        return (
            df.withColumn("_place", expr(row_number_sql))
            .filter("_place = 1")
            .drop("_place")
        )
