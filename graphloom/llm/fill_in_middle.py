"""Rearranges texts so that a model learns to fill in a missing middle.

A text is cut at two line boundaries into prefix, middle and suffix, and the
middle moves to the end behind markers that tell the parts apart. Which lines
are cut, and in which order the parts are written, follows from a hash of the
document's key, so that every run gives the same result.

The boundaries of a text are kept as a compressed set: one container for every
65,536 bytes, stored as positions, as a bitmap or as runs, whichever is
smallest. Running totals find the container that holds the boundary asked for,
and a search inside it finds the place. Even a text of many million lines takes
at most 8 KB of boundaries for every 64 KB of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes that one container covers.
SPAN = 1 << 16
NEWLINE = 10
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class Positions:
    """A few members, as sorted positions."""

    def __init__(self, members: np.ndarray):
        self.members = members.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.members[rank])


class Runs:
    """Members that mostly follow one another, as the start and the length of each run."""

    def __init__(self, members: np.ndarray):
        first = np.flatnonzero(np.diff(members, prepend=-2) != 1)
        self.starts = members[first].astype(np.uint16)
        self.before = first.astype(np.uint16)

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.starts[run]) + rank - int(self.before[run])


class Bitmap:
    """Many scattered members, as one bit for every possible position."""

    def __init__(self, members: np.ndarray):
        bits = np.zeros(SPAN, bool)
        bits[members] = True
        self.bits = np.packbits(bits)

    def select(self, rank: int) -> int:
        totals = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)
        byte = int(np.searchsorted(totals, rank, "right"))
        left = rank - int(totals[byte - 1] if byte else 0)
        return byte * 8 + int(np.flatnonzero(np.unpackbits(self.bits[byte : byte + 1]))[left])


def container(members: np.ndarray) -> Positions | Runs | Bitmap:
    """The smallest container for sorted positions below ``SPAN``."""
    runs = 1 + np.count_nonzero(np.diff(members) != 1)
    sizes = {Positions: 2 * len(members), Runs: 4 * runs, Bitmap: SPAN // 8}
    return min(sizes, key=sizes.get)(members)


class LineEnds:
    """The last byte of every line of a text in UTF-8; line breaks belong to their line."""

    def __init__(self, data: np.ndarray):
        self.keys, self.totals, self.containers = [], [0], []
        for start in range(0, len(data), SPAN):
            block = data[start : start + SPAN]
            ends = np.flatnonzero(block == NEWLINE)
            if start + SPAN >= len(data) and block[-1] != NEWLINE:
                ends = np.append(ends, len(block) - 1)
            if len(ends):
                self.keys.append(start)
                self.totals.append(self.totals[-1] + len(ends))
                self.containers.append(container(ends))

    def __len__(self) -> int:
        return self.totals[-1]

    def cut_after(self, lines: int) -> int:
        """The offset behind the first ``lines`` lines."""
        if lines == 0:
            return 0
        at = int(np.searchsorted(self.totals, lines, "left")) - 1
        return self.keys[at] + self.containers[at].select(lines - 1 - self.totals[at]) + 1


def characters(data: np.ndarray) -> int:
    """Code points of a piece of UTF-8: every byte that does not continue another."""
    return int(np.count_nonzero((data & 0xC0) != 0x80))


@dataclass(frozen=True)
class Shares:
    """Percent of texts that are rearranged, and percent of those that begin with the suffix."""

    rearranged: int = 100
    suffix_first: int = 50


RESULT = pa.struct([
    ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string()),
])


def rearrange(text: bytes, draws: tuple[int, int, int, int], shares: Shares) -> dict:
    """One text with its middle moved to the end; ``draws`` are four even random numbers."""
    data = np.frombuffer(text, np.uint8)
    ends = LineEnds(data)
    first, second, form, order = draws
    plain = {"n": len(ends), "form": "plain", "prefix_chars": None, "middle_chars": None, "output": text}
    if not text or form % 100 >= shares.rearranged or any(m.encode() in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return plain
    a, b = (ends.cut_after(k) for k in sorted((first % (len(ends) + 1), second % (len(ends) + 1))))
    prefix = PREFIX.encode() + text[:a]
    suffix = SUFFIX.encode() + text[b:]
    suffix_first = order % 100 < shares.suffix_first
    parts = (suffix, prefix) if suffix_first else (prefix, suffix)
    return {
        "n": len(ends),
        "form": "spm" if suffix_first else "psm",
        "prefix_chars": characters(data[:a]),
        "middle_chars": characters(data[a:b]),
        "output": b"".join([*parts, MIDDLE.encode(), text[a:b]]),
    }


def draws(key: Column, seed: int) -> list[Column]:
    """Four random 32-bit numbers that depend on the key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int, shares: Shares = Shares(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``. Empty and null texts and texts that hold a marker stay
    plain, with null lengths. Every row stays; rows with equal keys are cut by
    the same draws, and null keys count as empty. Columns of the names above are
    replaced.
    """

    def convert(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, *numbers in batches:
            rows = zip(texts.cast(pa.binary()), *(n.to_pylist() for n in numbers), strict=True)
            yield pa.array((rearrange(t.as_py() or b"", tuple(d), shares) for t, *d in rows), RESULT)

    convert.__annotations__ = {"batches": Iterator[tuple[pa.Array, ...]], "return": Iterator[pa.Array]}
    result = F.arrow_udf(convert, "n long, form string, prefix_chars long, middle_chars long, output string")
    made = docs.withColumn("_made", result(F.col(text), *draws(F.col(key), seed)))
    return made.withColumns({f.name: F.col("_made")[f.name] for f in RESULT}).drop("_made")


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` rearranged, rebuilt from its output and form."""
    body = F.substring(output, len(PREFIX) + 1, 2**31 - 1)
    outer, middle = F.substring_index(body, MIDDLE, 1), F.substring_index(body, MIDDLE, -1)

    def joined(marker: str, prefix: int, suffix: int) -> Column:
        return F.concat(F.substring_index(outer, marker, prefix), middle, F.substring_index(outer, marker, suffix))

    return F.when(form == "psm", joined(SUFFIX, 1, -1)).when(form == "spm", joined(PREFIX, -1, 1)).otherwise(output)
