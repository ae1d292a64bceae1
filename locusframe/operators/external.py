"""Running a user's command (such as a transcript assembler) on every shard.

Input is the table of per-shard SAM lines made by
:func:`locusframe.sources.sam_text.shard_sam_lines`: partition ``i`` holds
shard ``i``, header first, records in coordinate order.  Each task writes
its shard's lines to the command's standard input as they arrive, while it
turns every line the command prints into a row ``(shard_id, line_no, line)``,
numbered from 1 in output order.  The shard is neither held in memory nor
copied to disk.  The command starts in an empty folder of its own, which is
removed when it ends.

The command runs through ``/bin/sh``.  ``{shard}`` in it is replaced by the
shard id, so outputs that number genes from 1 in every shard can still be
told apart.  A command that exits with a non-zero status fails the task with
the end of its standard error; Spark then retries the task, so the command
must be safe to run twice.  Shards with a header but no record are skipped,
as an assembler has nothing to assemble there.

Only this step runs Python on the executors, once per shard; the lines pass
through Arrow batches, never a Python list of the whole shard.
"""

from __future__ import annotations

import subprocess
import tempfile
import threading
from collections.abc import Iterator
from itertools import chain
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from locusframe.session import ship_package

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("shard_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
# Rows per Arrow batch handed back to Spark.
BATCH_ROWS = 8192
# Characters of standard error quoted in the error of a failed command.
STDERR_TAIL = 4000


class CommandFailed(RuntimeError):
    """The per-shard command exited with a non-zero status."""


def _emit(shard: int, lines: list[str], first_no: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            pa.array([shard] * len(lines), pa.int64()),
            pa.array(range(first_no, first_no + len(lines)), pa.int64()),
            pa.array(lines, pa.string()),
        ],
        names=["shard_id", "line_no", "line"],
    )


class _Lines:
    """The lines of a partition as ``(shard, line)``, with a look at the next one."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        self.rows = (
            row for b in batches for row in zip(b.column("shard_id").to_pylist(), b.column("line").to_pylist())
        )
        self.next = next(self.rows, None)

    def of_shard(self, shard: int) -> Iterator[str]:
        while self.next is not None and self.next[0] == shard:
            line = self.next[1]
            self.next = next(self.rows, None)
            yield line


def _feed(stdin: IO[bytes], lines: Iterator[str], failed: list[BaseException]) -> None:
    """Write all lines to the command; one that stops reading early still gets its shard skipped."""
    try:
        try:
            with stdin:
                for line in lines:
                    stdin.write(line.encode() + b"\n")
        except BrokenPipeError:
            for _ in lines:
                pass
    except BaseException as error:  # raised again by the task's own thread
        failed.append(error)


def _run_one(command: str, shard: int, lines: Iterator[str]) -> Iterator[pa.RecordBatch]:
    with tempfile.TemporaryFile() as stderr, tempfile.TemporaryDirectory(prefix="locusframe-pipe-") as workdir:
        proc = subprocess.Popen(
            command.replace("{shard}", str(shard)),
            shell=True,
            stdin=subprocess.PIPE,
            stdout=subprocess.PIPE,
            stderr=stderr,
            cwd=workdir,
        )
        failed: list[BaseException] = []
        feeder = threading.Thread(target=_feed, args=(proc.stdin, lines, failed), daemon=True)
        feeder.start()
        line_no = 1
        pending: list[str] = []
        for raw in proc.stdout:
            pending.append(raw.decode("utf-8", errors="replace").rstrip("\r\n"))
            if len(pending) >= BATCH_ROWS:
                yield _emit(shard, pending, line_no)
                line_no += len(pending)
                pending = []
        status = proc.wait()
        feeder.join()
        if failed:
            raise failed[0]
        if status != 0:
            stderr.seek(0)
            tail = stderr.read()[-STDERR_TAIL:].decode("utf-8", errors="replace")
            raise CommandFailed(f"command failed on shard {shard} with status {status}: {tail}")
    if pending:
        yield _emit(shard, pending, line_no)


def _pipe_partition(command: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _Lines(batches)
        while rows.next is not None:
            shard = rows.next[0]
            lines = rows.of_shard(shard)
            header = []
            for line in lines:
                header.append(line)
                if not line.startswith("@"):
                    yield from _run_one(command, int(shard), chain(header, lines))
                    break

    return run


def pipe_shards(shard_lines: DataFrame, command: str) -> DataFrame:
    """Every line the command prints for each shard: ``(shard_id, line_no, line)``.

    ``shard_lines(shard_id, line_no, line)`` must hold each shard in one
    partition with its lines in order, as ``shard_sam_lines`` lays them out;
    no further sort or shuffle is added here.
    """
    if not command or not command.strip():
        raise ValueError("command must not be empty")
    ship_package(shard_lines.sparkSession)
    return shard_lines.select("shard_id", "line").mapInArrow(_pipe_partition(command), OUTPUT_SCHEMA)
