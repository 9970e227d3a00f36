"""The drop folder (landing zone) where branches deliver their daily files."""

import re
import sys
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count
from posixpath import dirname, join, relpath
from threading import Lock
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardhouse.sources.filesystem import HadoopPath

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Input files are named <kind>_DDMMYYYY.<extension>. Archiving appends ARCHIVE_SUFFIX.
TRANSACTIONS = "transactions"
TERMINALS = "terminals"
BLACKLIST = "passport_blacklist"
EXTENSIONS = {TRANSACTIONS: "txt", TERMINALS: "xlsx", BLACKLIST: "xlsx"}
ARCHIVE_SUFFIX = ".blackup"

_FILE_NAME_EXPR = "substring_index(file_path, '/', -1)"
_FILE_URI_EXPR = "_metadata.file_path AS file_uri"
_LINE_COLUMNS = (_FILE_URI_EXPR, "_metadata.file_block_start AS split_start", "line")
_TEXT_READ_OPTIONS = {"format": "text", "schema": "line string", "lineSep": "\n"}
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_LOCK = Lock()
_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "length": pa.int64(),
        "modified": pa.int64(),
    }
)


def classify_files(files: DataFrame) -> DataFrame:
    """Add ``kind``, ``batch_date`` and ``status``, derived from the file name in ``file_path``.

    The status is ``pending``, ``bad_date``, ``archived`` or ``ignored``.
    """
    kind_cases = " ".join(
        f"WHEN startswith({_FILE_NAME_EXPR}, '{kind}_') AND endswith(file_path, '.{extension}') THEN '{kind}'"
        for kind, extension in EXTENSIONS.items()
    )
    status_expr = f"""CASE
        WHEN batch_date IS NOT NULL THEN 'pending'
        WHEN kind IS NOT NULL THEN 'bad_date'
        WHEN endswith(file_path, '{ARCHIVE_SUFFIX}') THEN 'archived'
        ELSE 'ignored'
    END"""
    parsed = files.withColumns(
        {
            "kind": F.expr(f"CASE {kind_cases} END"),
            "batch_date": F.coalesce(*map(_parse_file_date, EXTENSIONS)),
        }
    )
    return parsed.withColumn("status", F.expr(status_expr))


def filter_pending(df: DataFrame, kind: str) -> DataFrame:
    """Keep rows whose ``file_path`` is a pending file of this kind, and add ``batch_date``."""
    return df.withColumn("batch_date", _parse_file_date(kind)).where(
        "batch_date IS NOT NULL"
    )


def _parse_file_date(kind: str) -> Column:
    """Parse the date from a file name; null if it is invalid or the name does not match ``kind``."""
    pattern = rf"\A{kind}_(\d\d)(\d\d)(?!0000)(\d{{4}})\.{EXTENSIONS[kind]}\z"
    file_name = F.regexp_extract(F.expr(_FILE_NAME_EXPR), pattern, 0)
    return F.regexp_replace(file_name, pattern, "$3-$2-$1").try_cast("date")


def file_location() -> Column:
    """Convert ``file_uri`` to the ``location`` format used by ``DropFolder.files``."""
    # Escape "+" first: it is literal in a URI path, but url_decode treats it as a space.
    return F.expr(
        "url_decode(replace(regexp_replace(file_uri, '^[^:]*:/*', ''), '+', '%2B'))"
    )


def hidden_folder() -> Column:
    """Extract the path of the innermost folder in ``file_path`` that Spark skips as hidden."""
    return F.regexp_extract(
        "file_path", r"(?s)\A((?:.*/)?(?:[_.][^/]*|[^/]*\._COPYING_))/", 1
    )


@dataclass(frozen=True)
class DropFolder:
    """A drop folder with arbitrarily named and nested subfolders. File paths are relative to it.

    Attributes:
        archive_path: Destination for loaded files, on the same file system. By default, files
            are archived in place.
    """

    spark: SparkSession
    path: str
    archive_path: str | None = None

    def files(self) -> DataFrame:
        """List and classify all files, with their ``location``, ``length`` and ``modified`` time.

        The listing runs in custom tasks because Spark's own omits empty files and hidden folders.
        """
        root_entry = self.spark.sql("SELECT '' AS file_path, true AS is_folder")
        list_entries = partial(_list_entries, self.uri)
        schema = from_arrow_schema(_LISTING_SCHEMA)
        top_level = root_entry.mapInArrow(partial(list_entries, False), schema)
        files = (
            self._spread(top_level)
            .mapInArrow(partial(list_entries, True), schema)
            .drop("is_folder")
        )
        return classify_files(
            files.withColumn("location", F.concat(F.lit(self._prefix), "file_path"))
        )

    def describe(self, files: DataFrame) -> DataFrame:
        """Add the columns of ``DropFolder.files`` for each ``file_uri``, with null size and mtime."""
        relative_path = F.substr(file_location(), F.lit(len(self._prefix) + 1))
        null_stats = dict.fromkeys(("length", "modified"), F.lit(None).cast("long"))
        return classify_files(
            files.withColumns(
                {"location": file_location(), "file_path": relative_path, **null_stats}
            )
        )

    def workbooks(self, kind: str, scan_targets: Collection[Row]) -> DataFrame:
        """Read the ``location`` and ``content`` of non-empty workbooks of the given kind.

        Args:
            scan_targets: The ``batch_date`` and ``hidden_folder`` of the files that must be read.
                The result may include other files too.
        """
        workbooks = self._read(kind, scan_targets, format="binaryFile").selectExpr(
            _FILE_URI_EXPR, "content"
        )
        return workbooks.select(file_location().alias("location"), "content")

    def transaction_lines(self, scan_targets: Collection[Row]) -> DataFrame:
        """Read each ``line`` of the transaction files in ``scan_targets``, with its ``file_uri``.

        Large files are split across tasks. ``split_start`` is the byte offset of the input split.
        """
        return self._read(TRANSACTIONS, scan_targets, **_TEXT_READ_OPTIONS).selectExpr(
            *_LINE_COLUMNS
        )

    def transaction_stream(self) -> DataFrame:
        """Read ``transaction_lines`` as a stream, excluding files in hidden folders."""
        options = _file_filter_options(TRANSACTIONS, ["????????"]) | _TEXT_READ_OPTIONS
        return self.spark.readStream.load(
            _escape_glob(self.path), **options
        ).selectExpr(*_LINE_COLUMNS)

    def archive(self, files: DataFrame) -> None:
        """Rename the listed files so they are no longer pending. Idempotent.

        Files whose size or modification time changed since the listing are left for the next load.
        """
        move_files = partial(
            _archive_files,
            self.uri,
            HadoopPath(self.spark, self.archive_path or self.path).uri,
        )
        foreach_arrow_partition(
            self._spread(files.select("file_path", "length", "modified")), move_files
        )

    @property
    def uri(self) -> str:
        return HadoopPath(self.spark, self.path).uri.rstrip("/")

    @property
    def _prefix(self) -> str:
        return self.uri.partition(":")[2].lstrip("/") + "/"

    def _spread(self, files: DataFrame) -> DataFrame:
        return files.repartition(
            self.spark.sparkContext.defaultParallelism, "file_path"
        )

    def _read(
        self, kind: str, scan_targets: Collection[Row], **options: str
    ) -> DataFrame:
        """Read matching files, passing hidden folders as explicit paths so Spark scans them."""
        folders = sorted(
            {join(self.path, target.hidden_folder) for target in scan_targets}
        )
        existing_folders = [
            folder for folder in folders if HadoopPath(self.spark, folder).exists()
        ]
        date_patterns = {
            f"{target.batch_date:%d%m}{target.batch_date.year:04}"
            for target in scan_targets
        }
        paths = [_escape_glob(folder) for folder in existing_folders or [self.path]]
        # Cap parallelism: Spark's default of one task per folder costs more than the listing itself.
        with _LISTING_LOCK:
            original_parallelism = self.spark.conf.get(_LISTING_PARALLELISM_CONF)
            self.spark.conf.set(
                _LISTING_PARALLELISM_CONF, self.spark.sparkContext.defaultParallelism
            )
            try:
                return self.spark.read.load(
                    paths,
                    **_file_filter_options(kind, sorted(date_patterns)),
                    **options,
                )
            finally:
                self.spark.conf.set(_LISTING_PARALLELISM_CONF, original_parallelism)


def _file_filter_options(kind: str, date_patterns: list[str]) -> dict[str, str | bool]:
    name_glob = f"{kind}_{{{','.join(date_patterns)}}}.{EXTENSIONS[kind]}"
    return {"recursiveFileLookup": True, "pathGlobFilter": name_glob}


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path, as tasks have no JVM access."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def foreach_arrow_partition(
    df: DataFrame, action: Callable[[Iterator[pa.RecordBatch]], None]
) -> None:
    """Run ``action`` on each partition's Arrow batches.

    Unlike ``foreachPartition``, this reuses Spark SQL's Python workers.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        action(batches)
        return iter(())

    df.mapInArrow(process_partition, df.schema).write.format("noop").mode(
        "append"
    ).save()


def _list_entries(
    uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each folder into its direct children, or into all nested files if ``recursive``."""
    filesystem, root = resolve_filesystem(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        entries = [entry]
        if entry["is_folder"]:
            selector = fs.FileSelector(
                join(root, entry["file_path"]), recursive=recursive
            )
            entries = [
                {
                    "file_path": relpath(info.path, root),
                    "is_folder": not info.is_file,
                    "length": info.size,
                    "modified": info.mtime_ns,
                }
                for info in filesystem.get_file_info(selector)
                if info.is_file
                or (info.type == fs.FileType.Directory and not recursive)
            ]
        yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)


def _archive_files(
    drop_uri: str, archive_uri: str, batches: Iterator[pa.RecordBatch]
) -> None:
    """Move each unchanged file to an unused archive path, so earlier copies are not overwritten."""
    filesystem, drop_root = resolve_filesystem(drop_uri)
    _, archive_root = resolve_filesystem(archive_uri)
    for row in (Row(**entry) for batch in batches for entry in batch.to_pylist()):
        info = filesystem.get_file_info(join(drop_root, row.file_path))
        if info.is_file and (info.size, info.mtime_ns) == (row.length, row.modified):
            copy_suffixes = chain([""], (f".{number}" for number in count(2)))
            candidates = (
                join(archive_root, f"{row.file_path}{suffix}{ARCHIVE_SUFFIX}")
                for suffix in copy_suffixes
            )
            target = next(
                path
                for path in candidates
                if not filesystem.get_file_info(path).is_file
            )
            filesystem.create_dir(dirname(target))
            filesystem.move(info.path, target)
