"""Records of CSV files whose quoted fields may hold line breaks, read in parts.

A line break ends a record only outside quotes, and whether a part of a large
file starts within a quoted field depends on all the text before it.  So one
pass notes per part what its quotes do, for both cases; from these few rows
follows how each part starts, and a second pass cuts the parts into records.  A
record that crosses into the next part belongs to the part it starts in.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

PART = ("file", "start", "length")
_TO_CLOSING_QUOTE = re.compile(r'[^"]*(?:""[^"]*)*')


class HeaderError(ValueError):
    """A file's header doesn't name the expected columns in their order."""


@dataclass
class _Part:
    """How a part of a file starts, and what completes its last record."""

    inside: bool
    windows_lines: bool
    rest: str | None = None


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted field is open at the end of ``line``, given whether one
    was at its start.  Only a quote that begins a field opens one."""
    at = 0
    while True:
        if not inside:
            if not line.startswith('"', at):
                at = line.find(',"', at) + 1
                if at == 0:
                    return False
            at += 1
        at = _TO_CLOSING_QUOTE.match(line, at).end()
        if at == len(line):
            return True
        at = line.find(",", at) + 1
        if at == 0:
            return False
        inside = False


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.Array]]:
    """Lines in their order, as (part, lines of that part)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        file = batch.column("file").dictionary_encode().indices.to_numpy(zero_copy_only=False)
        start = batch.column("start").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(file) != 0) | (np.diff(start) != 0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
            yield tuple(batch.column(c)[a].as_py() for c in PART), batch.column("value").slice(a, b - a)


def _quote_effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per part: whether a field is open at its end if none was at its start, the
    same if one was, and whether its first line ends in a carriage return."""
    found: dict[tuple, tuple[bool, bool, bool]] = {}
    for part, lines in _stretches(batches):
        closed, opened, windows = found.get(part) or (False, True, lines[0].as_py().endswith("\r"))
        for line in lines.filter(pc.match_substring(lines, '"')).to_pylist():
            closed, opened = ends_inside(line, closed), ends_inside(line, opened)
        found[part] = closed, opened, windows
    rows = [dict(zip((*PART, "closed", "opened", "windows"), (*k, *v), strict=True)) for k, v in found.items()]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _heads(inside: set[tuple]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For parts that start within a field: the text up to the end of that record."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heads: dict[tuple, list[str]] = {}
        ended: set[tuple] = set()
        for part, lines in _stretches(batches):
            if part not in inside or part in ended:
                continue
            for line in lines.to_pylist():
                heads.setdefault(part, []).append(line)
                if not ends_inside(line, True):
                    ended.add(part)
                    break
        rows = [{**dict(zip(PART, k, strict=True)), "head": "\n".join(v), "ended": k in ended} for k, v in heads.items()]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    return read


def _parts(lines: DataFrame) -> dict[tuple, _Part]:
    """How every part starts.  One small row per part reaches this process, and
    the text of a record only where it crosses from one part into the next."""
    schema = "file string, start long, length long"
    effects = lines.mapInArrow(_quote_effects, f"{schema}, closed boolean, opened boolean, windows boolean")
    parts: dict[tuple, _Part] = {}
    file, inside, windows = None, False, False
    for r in sorted(effects.collect(), key=lambda r: (r.file, r.start)):
        if r.file != file:
            file, inside, windows = r.file, False, r.windows
        parts[r.file, r.start, r.length] = _Part(inside, windows)
        inside = r.opened if inside else r.closed
    crossed = {k for k, p in parts.items() if p.inside}
    if crossed:
        rows = lines.mapInArrow(_heads(crossed), f"{schema}, head string, ended boolean").collect()
        heads = {(r.file, r.start, r.length): r for r in rows}
        rest = None
        for k in reversed(parts):
            parts[k].rest = rest
            head = heads.get(k)
            rest = None if head is None else head.head if head.ended or rest is None else f"{head.head}\n{rest}"
    return parts


def _records(
    parts: dict[tuple, _Part], columns: Sequence[str]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut lines into records without headers and empty lines."""

    def check(header: str, file: str) -> None:
        names = next(csv.reader([header.removeprefix("\ufeff")]))
        if [n.lower() for n in names] != [c.lower() for c in columns]:
            raise HeaderError(f"{file} has the columns {names}, not {list(columns)}")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = how = None
        inside = foreign = headed = False
        pending: list[str] = []

        def ready(records: list[str]) -> pa.RecordBatch:
            if how.windows_lines:
                records = [r.replace("\r\n", "\n").removesuffix("\r") for r in records]
            return pa.RecordBatch.from_arrays([pa.array([r for r in records if r], pa.string())], ["record"])

        def last() -> Iterator[pa.RecordBatch]:
            if pending and not foreign:
                yield ready(["\n".join(pending if how.rest is None else [*pending, how.rest])])

        for at, lines in _stretches(batches):
            if at != part:
                yield from last()
                if at not in parts:
                    raise RuntimeError("the files were split in another way than before; read them again")
                part, how, pending = at, parts[at], []
                inside = foreign = how.inside
                headed = at[1] > 0
            quoted = pc.match_substring(lines, '"')
            if headed and not inside and not how.windows_lines and not pc.any(quoted).as_py():
                yield pa.RecordBatch.from_arrays([lines.filter(pc.not_equal(lines, "")).cast(pa.string())], ["record"])
                continue
            whole = []
            for line, has_quote in zip(lines.to_pylist(), quoted.to_pylist(), strict=True):
                inside = ends_inside(line, inside) if has_quote else inside
                if inside or pending:
                    pending.append(line)
                    if inside:
                        continue
                    line, pending = "\n".join(pending), []
                if foreign:
                    foreign = False
                elif headed:
                    whole.append(line)
                elif line.strip("\r"):
                    check(line.rstrip("\r"), at[0])
                    headed = True
            yield ready(whole)
        if part:
            yield from last()

    return read


def csv_records(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """One row per record of the CSV files below ``path``, as text.

    Reading fails with :class:`HeaderError` at a file whose header doesn't name
    ``columns``.  The quotes are looked at when this is called."""
    lines = spark.read.options(lineSep="\n", recursiveFileLookup=True).text(path).selectExpr(
        "value", "_metadata.file_path AS file", "_metadata.file_block_start AS start",
        "_metadata.file_block_length AS length",
    )
    return lines.mapInArrow(_records(_parts(lines), columns), "record string")
