"""Rebuild a drop folder from tables of text lines and binary workbooks."""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from posixpath import dirname, join
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from cardhouse.sources.drop import (
    DropFolder,
    foreach_arrow_partition,
    resolve_filesystem,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def lines_to_chunks(lines: DataFrame) -> DataFrame:
    """Convert numbered lines to chunks for ``unpack_files``."""
    return lines.selectExpr(
        "file_path", "line_no AS position", r"CAST(line || '\n' AS BINARY) AS piece"
    )


def workbooks_to_chunks(workbooks: DataFrame) -> DataFrame:
    """Convert each workbook to a single chunk for ``unpack_files``."""
    return workbooks.selectExpr("file_path", "1L AS position", "content AS piece")


def unpack_files(chunks: DataFrame, drop: DropFolder) -> None:
    """Write files from chunks with a ``file_path``, 1-based ``position`` and binary ``piece``.

    If a text file is missing line 1, a blank line is written so no record is treated as the header.
    Paths that would escape the drop folder raise an error.
    """
    sorted_chunks = chunks.repartition("file_path").sortWithinPartitions(
        "file_path", "position"
    )
    foreach_arrow_partition(sorted_chunks, partial(_write, drop.uri))


def _write(uri: str, batches: Iterator[pa.RecordBatch]) -> None:
    """Stream each file to a temporary path and then rename it, so task retries are idempotent."""
    filesystem, root = resolve_filesystem(uri)
    for file_path, chunks in groupby(
        _merge_consecutive_chunks(batches), key=itemgetter(0)
    ):
        if not {"", ".", ".."}.isdisjoint(file_path.split("/")):
            raise ValueError(f"Not a path inside the drop: {file_path!r}")
        path = join(root, file_path)
        temp_path = join(dirname(path), f".{uuid4().hex}")
        filesystem.create_dir(dirname(path))
        with filesystem.open_output_stream(temp_path, compression=None) as file:
            for index, (_, position, content) in enumerate(chunks):
                if index == 0 and position > 1:
                    file.write(b"\n")
                file.write(content)
        filesystem.move(temp_path, path)


def _merge_consecutive_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, pa.Buffer]]:
    """Yield (path, first position, bytes) for each file's consecutive chunks within a batch."""
    for batch in batches:
        path_runs = pc.run_end_encode(batch["file_path"])
        chunks = batch["piece"].cast(pa.large_binary())
        _, offsets, content = chunks.buffers()
        offsets = np.frombuffer(offsets, np.int64)[chunks.offset :]
        start = 0
        for path, end in zip(
            path_runs.values.to_pylist(), path_runs.run_ends.to_pylist()
        ):
            yield path, batch["position"][start].as_py(), content[
                offsets[start] : offsets[end]
            ]
            start = end
