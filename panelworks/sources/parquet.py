"""A versioned Parquet table with atomic commits.

Spark's ``overwrite`` deletes before it writes, so a failed load leaves nothing to read. Here each
load is staged in a new folder under ``data/``, then committed by a numbered manifest under ``versions/``
that lists the table's folders. Readers use the latest manifest; committed data is never deleted.

A table may be partitioned by day. Its manifest then lists one folder per load and day, so reads can
prune partitions, and rewriting some partitions leaves the others untouched.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelworks.files import FileSystem
from panelworks.operators.joins import skew_aware_join
from panelworks.workspace import (
    Records,
    Saved,
    save,
    save_records,
    create_small_dataframe,
)

_MANIFEST_FILE = "manifest.json"
# Partition values are days since the Unix epoch, which can represent any date and need no escaping.
_PARTITION_COLUMN = "epoch_day"

Transform = Callable[[DataFrame], DataFrame]


class ConcurrentWriteError(RuntimeError):
    """Another writer committed to the table while a rewrite was in progress."""


@dataclass(frozen=True)
class TableVersion:
    """A committed snapshot of a table. Version 0 is the table before its first write."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    rows_written: int = 0
    batch_id: int = -1
    schema: dict | None = None
    # Number of writes merged into each compacted folder.
    writes: dict[str, int] = field(default_factory=dict)

    def holding(self, days: Collection[int] | None) -> list[str]:
        """Return the folders that may contain rows for ``days``, or all folders if ``days`` is None."""
        return [
            folder
            for folder in self.folders
            if days is None
            or _parse_partition_day(folder) is None
            or _parse_partition_day(folder) in days
        ]

    @property
    def has_days(self) -> bool:
        return any(_parse_partition_day(folder) is not None for folder in self.folders)


def epoch_day(day: date) -> int:
    return (day - date(1970, 1, 1)).days


def collect_epoch_days(day: Column) -> Column:
    """Aggregate the distinct dates as epoch days. The result size is bounded by the date range."""
    return F.collect_set(F.unix_date(day))


class ParquetTable:
    """A versioned table at ``path``. ``schema`` applies until the first write; then the stored schema is used.

    If ``day``, a non-null date expression, is given, writes through this instance are partitioned by it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        day: Column | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._declared = schema
        self._day = day
        self._files = FileSystem(spark, self.path)
        self._newest = TableVersion()

    @property
    def schema(self) -> StructType | None:
        stored_schema = (self._newest if self._newest.number else self.current()).schema
        return StructType.fromJson(stored_schema) if stored_schema else self._declared

    def current(self) -> TableVersion:
        """Return the latest version. Manifests are listed only if the cached version is missing or superseded."""
        cached_number = self._newest.number
        if not self._files.exists(self._manifest(cached_number)) or self._files.exists(
            self._manifest(cached_number + 1)
        ):
            latest_manifest = self._files.last_match(
                f"{self.path}/versions", f"[0-9]*/{_MANIFEST_FILE}"
            )
            self._newest = (
                self.version(int(latest_manifest.split("/")[-2]))
                if latest_manifest
                else TableVersion()
            )
        return self._newest

    def version(self, number: int) -> TableVersion:
        return TableVersion(**json.loads(self._files.read_text(self._manifest(number))))

    def read(
        self, version: TableVersion | None = None, days: Collection[int] | None = None
    ) -> DataFrame:
        """Read the snapshot at ``version``, by default the latest. Later writes don't affect the result.

        If ``days`` is given, other partitions are pruned. Unpartitioned folders are always read in full.
        """
        return self._read((version or self.current()).holding(days))

    def adopt(self, location: str, day_folders: dict[date, str] | None = None) -> None:
        """Register existing Parquet files as the first version of a new table with a declared schema.

        If they are partitioned by day, pass each day's subfolder. The files are never copied or modified,
        so they must remain in place for as long as a version references them.
        """
        root = self._files.qualify(location)
        folders = [
            f"{root}/{name}#{_PARTITION_COLUMN}={epoch_day(day)}"
            for day, name in (day_folders or {}).items()
        ]
        self._claim(
            TableVersion(1, folders or [root], schema=self._declared.jsonValue())
        )

    def stage(self, df: DataFrame) -> Saved:
        """Write ``df`` to a new folder that is invisible to readers until committed."""
        if self._day is None:
            return save(df, f"{self.path}/data")
        partitioned_df = df.withColumn(_PARTITION_COLUMN, F.unix_date(self._day)).hint(
            "rebalance", _PARTITION_COLUMN
        )
        saved = save(
            partitioned_df,
            f"{self.path}/data",
            partition_by=_PARTITION_COLUMN,
            days=F.collect_set(_PARTITION_COLUMN),
        )
        return Saved(self.spark, saved.folder, df.schema, saved.rows, saved.metrics)

    def publish(
        self, staged: Saved, append: bool = False, batch_id: int | None = None
    ) -> None:
        """Commit staged data, either overwriting the table or appending to it.

        Streams pass ``batch_id`` for idempotency: a batch replayed after a restart is discarded.
        """
        while True:
            base = self.current()
            if batch_id is not None and batch_id <= base.batch_id:
                staged.discard()
                if batch_id < base.batch_id:
                    raise RuntimeError(
                        f"{self.path} is ahead of the stream's saved progress, which may have been lost"
                    )
                return
            if self._commit(base, staged, [] if append else base.folders, batch_id):
                return

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        self.publish(self.stage(df), batch_id=batch_id)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        self.publish(self.stage(df), append=True, batch_id=batch_id)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Idempotently append rows whose ``keys`` are not yet in the table, using null-safe comparison."""
        if not self.current().number:
            self._rewrite(TableVersion(), df, [])
            return
        join_key = F.struct(*keys).alias("_key")
        source_df = df.select("*", join_key)
        self.rewrite(
            lambda target_df: skew_aware_join(
                source_df, target_df.select(join_key), "_key", "left_anti"
            ).drop("_key"),
            append=True,
        )

    def append_records(self, records: Records) -> None:
        """Append a few metadata records, such as run events, to a table with a known schema."""
        self.publish(
            save_records(self.spark, records, self.schema, f"{self.path}/data"),
            append=True,
        )

    def rewrite(
        self,
        transform: Transform,
        append: bool = False,
        days: Collection[int] | None = None,
        base: TableVersion | None = None,
    ) -> DataFrame:
        """Apply ``transform`` to ``base``, by default the latest version, and commit. Fails on a concurrent write.

        With ``days``, the transform receives and replaces only what ``read`` returns for them. Returns the new
        rows read back from storage, plus the untouched rows unless appending. Extra columns added by
        ``transform``, such as a merge outcome, appear in the result but are not added to the table schema.
        """
        base = base or self.current()
        input_folders = base.holding(days)
        written_df = self._rewrite(
            base, transform(self._read(input_folders)), [] if append else input_folders
        ).frame
        retained_folders = (
            [] if append else _exclude_folders(base.folders, input_folders)
        )
        return (
            written_df.unionByName(
                self._read(retained_folders), allowMissingColumns=True
            )
            if retained_folders
            else written_df
        )

    def compact(self, max_folders: int, transform: Transform = lambda df: df) -> None:
        """Merge the newest folders of the table, or of each day partition, if it has more than ``max_folders``.

        A folder is merged only once the newer ones contain as many writes as it does, so write amplification
        is roughly logarithmic. On a commit conflict, compaction is deferred to the next call.
        """
        base = self.current()
        folders_by_day = defaultdict(list)
        for folder in base.folders:
            folders_by_day[_parse_partition_day(folder)].append(folder)
        folders_to_merge, writes = [], {}
        for day, folders in folders_by_day.items():
            if len(folders) > max_folders:
                write_counts = [base.writes.get(folder, 1) for folder in folders]
                start = next(
                    (
                        i
                        for i in range(max_folders)
                        if write_counts[i] <= sum(write_counts[i + 1 :])
                    ),
                    max_folders - 1,
                )
                folders_to_merge += folders[start:]
                writes[day] = sum(write_counts[start:])
        if folders_to_merge:
            staged = self.stage(transform(self._read(folders_to_merge)))
            if not self._commit(base, staged, folders_to_merge, writes=writes):
                staged.discard()

    def expirable(self, keep_versions: int) -> list[str]:
        """Return the paths not needed by the latest ``keep_versions`` versions, in a safe deletion order.

        Folders referenced by a retained version, external files and uncommitted loads are never included.
        """
        if keep_versions < 1:
            raise ValueError("the newest version must be kept")
        latest_number = self.current().number
        manifests = self._files.matches(
            f"{self.path}/versions", f"[0-9]*/{_MANIFEST_FILE}"
        )
        versions = [
            self.version(int(manifest.split("/")[-2])) for manifest in manifests
        ]
        expired = [
            version
            for version in versions
            if version.number <= latest_number - keep_versions
        ]

        def get_managed_folders(table_versions: list[TableVersion]) -> set[str]:
            return {
                folder
                for version in table_versions
                for folder in version.folders
                if not _is_external_folder(folder)
            }

        unreferenced = sorted(
            get_managed_folders(expired) - get_managed_folders(versions[len(expired) :])
        )
        return [
            *map(self._location, unreferenced),
            *(self._version_folder(version.number) for version in expired),
        ]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        schema = self.schema
        if schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        if not folders:
            return create_small_dataframe(self.spark, [], schema)
        # External files may have a different partition layout, and a single scan can't mix layouts.
        path_groups = [
            list(map(self._location, group))
            for _, group in groupby(
                sorted(folders, key=_is_external_folder), _is_external_folder
            )
        ]
        columns = [f"`{name}`" for name in schema.names]
        scans = [
            self.spark.read.schema(schema).parquet(*paths).select(columns)
            for paths in path_groups
        ]
        return reduce(DataFrame.union, scans)

    def _rewrite(
        self, base: TableVersion, df: DataFrame, replaced_folders: Sequence[str]
    ) -> Saved:
        staged = self.stage(df)
        if not self._commit(base, staged, replaced_folders):
            staged.discard()
            raise ConcurrentWriteError(
                f"{self.path} changed after version {base.number}; run again"
            )
        return staged

    def _commit(
        self,
        base: TableVersion,
        staged: Saved,
        replaced_folders: Sequence[str],
        batch_id: int | None = None,
        writes: dict[int | None, int] | None = None,
    ) -> bool:
        name = staged.folder.rpartition("/")[2]
        added_folders = (
            [
                f"{name}/{_PARTITION_COLUMN}={day}"
                for day in sorted(staged.metrics["days"])
            ]
            if staged.metrics
            else [name]
        )
        retained_folders = _exclude_folders(base.folders, replaced_folders)
        version = TableVersion(
            number=base.number + 1,
            folders=retained_folders + added_folders,
            rows_written=staged.rows,
            batch_id=base.batch_id if batch_id is None else batch_id,
            schema=base.schema or (self._declared or staged.schema).jsonValue(),
            writes={
                folder: base.writes[folder]
                for folder in retained_folders
                if folder in base.writes
            }
            | {
                folder: writes.get(_parse_partition_day(folder), 1)
                for folder in added_folders
                if writes
            },
        )
        return self._claim(version)

    def _claim(self, version: TableVersion) -> bool:
        committed = self._files.claim(
            self._version_folder(version.number),
            _MANIFEST_FILE,
            json.dumps(asdict(version)),
        )
        if committed:
            self._newest = version
        return committed

    def _location(self, folder: str) -> str:
        """Resolve a folder's path. Managed folders are relative, so the table can be moved; external ones are URIs."""
        return (
            folder.partition(f"#{_PARTITION_COLUMN}=")[0]
            if _is_external_folder(folder)
            else f"{self.path}/data/{folder}"
        )

    def _version_folder(self, number: int) -> str:
        return f"{self.path}/versions/{number:012d}"

    def _manifest(self, number: int) -> str:
        return f"{self._version_folder(number)}/{_MANIFEST_FILE}"


def _is_external_folder(folder: str) -> bool:
    return ":" in folder


def _parse_partition_day(folder: str) -> int | None:
    _, marker, day = folder.rpartition(
        f"{'#' if _is_external_folder(folder) else '/'}{_PARTITION_COLUMN}="
    )
    return int(day) if marker else None


def _exclude_folders(
    folders: Sequence[str], folders_to_exclude: Sequence[str]
) -> list[str]:
    excluded = set(folders_to_exclude)
    return [folder for folder in folders if folder not in excluded]
