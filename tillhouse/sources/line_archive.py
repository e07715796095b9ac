"""Restore files from a line archive.

A line archive is a table with the columns ``file_name``, ``line_no`` and ``line_text``. Deliveries arrive in this
format, and malformed files are quarantined in it so that they can be restored, fixed and redelivered.
"""

import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordering import with_group_totals
from tillhouse.sources.files import Location

LINES_PER_BLOCK = 8_192

# File name characters that are percent-encoded on disk, because they would allow path traversal or make Spark
# treat the file as hidden, reject its path, try to decompress it or mistake it for a partition.
_RESERVED = re.compile(
    r"[%:=\x00-\x1f]|(?<![^/])[_./]|/\Z|\.(?=(?i:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd|_COPYING_)(?![^/]))"
)
# Unlike a named function, this is pickled by value, so executors do not need the package installed.
_escape_file_name = partial(_RESERVED.sub, lambda match: f"%{ord(match[0]):02X}")


def restore_files(lines: DataFrame, folder: str) -> None:
    """Write each archived file under ``folder`` in UTF-8, with its lines in order and LF-terminated.

    Unless ``folder`` is on a local or mounted disk, each file is written to its own subfolder, named after it.
    """
    location = Location(lines.sparkSession, folder)
    location.make_folder()
    if not (local_folder := location.local_path()):
        _write_in_subfolders(lines, folder)
        return
    marker_path = os.path.join(local_folder, f"_shared-{uuid4().hex}")
    os.mkdir(marker_path)
    try:
        _write_in_parts(lines, local_folder, marker_path)
    finally:
        os.rmdir(marker_path)


def _write_in_parts(lines: DataFrame, folder: str, marker_path: str) -> None:
    """Write chunks of each file in parallel to a file system mounted on every executor.

    Each chunk is written at a fixed byte offset, so task retries are idempotent. A task fails if it cannot see
    ``marker_path``, since it would otherwise write to a disk that is not shared.
    """
    line_size = F.expr("octet_length(line_text) + 1")
    totals_df = with_group_totals(
        lines,
        line_size,
        "file_name",
        F.expr(f"line_no div {LINES_PER_BLOCK}"),
        ["line_no"],
    )
    offsets_df = totals_df.withColumnsRenamed(
        {"running_total": "end", "group_total": "file_size"}
    )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not os.path.exists(marker_path):
            raise OSError(f"{folder} is not shared with this executor")
        for batch in filter(len, batches):
            is_same_file = pc.equal(batch["file_name"][1:], batch["file_name"][:-1])
            is_contiguous = pc.and_(
                is_same_file, pc.equal(batch["start"][1:], batch["end"][:-1])
            )
            chunk_boundaries = np.flatnonzero(pc.invert(is_contiguous)) + 1
            for start, end in pairwise([0, *chunk_boundaries, len(batch)]):
                first_row = batch.slice(start, 1).to_pylist()[0]
                encoded_lines = (
                    batch["line_text"][start:end].cast(pa.large_binary()).to_pylist()
                )
                path = os.path.join(folder, _escape_file_name(first_row["file_name"]))
                os.makedirs(os.path.dirname(path), exist_ok=True)
                with open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as file:
                    file.truncate(first_row["file_size"])
                    file.seek(first_row["start"])
                    file.write(b"\n".join([*encoded_lines, b""]))
        yield from ()

    offsets_df.withColumn("start", F.col("end") - line_size).mapInArrow(
        write_batches, "file_name string"
    ).collect()


def _write_in_subfolders(lines: DataFrame, folder: str) -> None:
    """Write each file to its own partition folder from one task; HDFS and object stores allow one writer per file."""
    # The hyphen prefix prevents an empty file name from being treated as a null partition value.
    prefixed_df = lines.selectExpr("'-' || file_name AS file", "line_no", "line_text")
    sorted_df = (
        prefixed_df.repartition("file")
        .sortWithinPartitions("file", "line_no")
        .drop("line_no")
    )
    sorted_df.write.mode("append").partitionBy("file").option(
        "maxRecordsPerFile", 0
    ).text(folder, compression="none")
