"""Periodic runs of words: passages that say the same few words over and over.

A run is a stretch of words in which every word equals the one ``period`` words before,
long enough to hold its period four times. Each of its words therefore occurs at least
four times in it. So a text is split at every word that is too rare to belong to any run,
and each piece again by the counts within itself, until nothing more falls out. Prose
falls apart completely; what survives is scanned for equal words at each distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

# A run has at least this many words, and holds its period at least this many times.
SHORTEST = 6
REPEATS = 4
RUN = StructType([StructField(c, LongType()) for c in ("start", "length", "period")])


def surviving_segments(codes: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of ``codes`` in which every code occurs at least ``REPEATS`` times, as start and end.

    Every run lies within one of them.
    """
    found, at = [], np.arange(len(codes))
    while len(at):
        starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        lengths = np.diff(starts, append=len(at))
        segment = np.repeat(np.arange(len(starts)), lengths)
        _, place, counts = np.unique(segment * (codes.max() + 1) + codes[at], return_inverse=True, return_counts=True)
        frequent = counts[place] >= REPEATS
        stable = np.logical_and.reduceat(frequent, starts)
        found += [(int(at[s]), int(at[s] + n)) for s, n in zip(starts[stable], lengths[stable]) if n >= SHORTEST]
        at = at[frequent & ~(stable | (lengths < SHORTEST))[segment]]
    return found


def periodic_runs(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of the runs in ``codes``, by start and then period.

    Runs are as long as their period allows and are listed with their smallest period.
    A run of period q covers three multiples of q that are each followed by themselves q
    places on, so a distance is looked at closely only where that happens outside the
    runs of smaller periods.
    """
    runs: dict[tuple[int, int], int] = {}
    starts, reach = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for period in range(1, len(codes) // REPEATS + 1):
        marks = codes[::period]
        same = marks[1:] == marks[:-1]
        at = np.flatnonzero(same[:-2] & same[1:-1] & same[2:]) * period
        if len(at) and runs:
            # Inside a run of a smaller period there is nothing new to find.
            last = np.searchsorted(starts, at, side="right") - 1
            at = at[(last < 0) | (reach[last] <= at + 3 * period)]
        if not len(at):
            continue
        equal = np.concatenate([[False], codes[period:] == codes[:-period], [False]])
        edges = np.flatnonzero(equal[1:] != equal[:-1])
        known = len(runs)
        for start, end in zip(edges[::2].tolist(), (edges[1::2] + period).tolist()):
            if end - start >= max(SHORTEST, REPEATS * period):
                runs.setdefault((start, end), period)
        if len(runs) > known:
            ordered = np.array(sorted(runs))
            starts, reach = ordered[:, 0], np.maximum.accumulate(ordered[:, 1])
    return sorted(((s, e - s, q) for (s, e), q in runs.items()), key=lambda r: (r[0], r[2]))


def text_runs(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text and its words without their repetitions, joined by spaces."""
    words = (text or "").encode().split()
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    runs = sorted(((a + start, n, q) for a, b in surviving_segments(codes) for start, n, q in periodic_runs(codes[a:b])),
                  key=lambda r: (r[0], r[2]))
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return runs, b" ".join(words).decode()


def find_runs(df: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``df`` (default: all) with ``runs`` and ``collapsed``.

    ``runs`` lists the periodic runs of the whole text, by start and then period, counting
    words from 0. ``collapsed`` is the text's words joined by single spaces, without any
    that a run holds after its first period. A null text, or one without words, has no runs
    and an empty ``collapsed``. Columns of ``df`` with these names are replaced; rows that
    repeat are treated alike.
    """
    rest = [c for c in (df.columns if keep is None else keep) if c not in ("runs", "collapsed")]
    rows = df.select(*[F.col(f"`{c}`") for c in rest], F.col(f"`{text_col}`").cast("string").alias("_text"))
    schema = StructType([*rows.schema.fields[:-1], StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])
    kind = pa.list_(pa.struct([(c, pa.int64()) for c in RUN.names]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_runs(t.as_py()) for t in batch.column(len(rest))]
            runs = pa.array([[dict(zip(RUN.names, r)) for r in runs] for runs, _ in found], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], runs, pa.array([c for _, c in found], pa.string())],
                                             names=[*rest, "runs", "collapsed"])

    return rows.mapInArrow(find, schema)
