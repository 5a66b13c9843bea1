"""Fill-in-the-middle: documents cut in three and put in another order, kept as piece tables.

A piece is a stretch of an immutable buffer: the document's UTF-8 text or the
one that holds the sentinels.  Cutting splits a piece, an arrangement permutes
pieces, and neither touches a buffer.  Hashes stream over the pieces; only the
finished output is ever copied.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Piece(NamedTuple):
    buffer: bytes
    start: int
    end: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        """The piece's first ``at`` bytes and the rest; either may be empty."""
        middle = self.start + at
        return Piece(self.buffer, self.start, middle), Piece(self.buffer, middle, self.end)


PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SENTINELS = PREFIX + SUFFIX + MIDDLE
# Each form's order of prefix (0), middle (1) and suffix (2), with the sentinel before each.
FORMS = {"psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)), "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1))}


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each after its sentinel."""
    out = []
    for mark, part in FORMS[form]:
        at = SENTINELS.index(mark)
        out += [Piece(SENTINELS, at, at + len(mark)), parts[part]]
    return out


def restore(output: bytes, form: str) -> list[Piece]:
    """The pieces of an output that make up the original text, in its order."""
    if form == "plain":
        return [Piece(output, 0, len(output))]
    starts = [output.index(mark) for mark, _ in FORMS[form]]
    found = {part: Piece(output, start + len(mark), end)
             for (mark, part), start, end in zip(FORMS[form], starts, [*starts[1:], len(output)])}
    return [found[part] for part in range(3)]


def sha256(pieces: list[Piece]) -> str:
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(memoryview(piece.buffer)[piece.start:piece.end])
    return digest.hexdigest()


def render(pieces: list[Piece]) -> bytes:
    return b"".join(memoryview(piece.buffer)[piece.start:piece.end] for piece in pieces)


def transform(text: bytes, draw: str, percent: int, spm_percent: int) -> tuple[int, str, list[Piece]]:
    """One document's number of lines, its form, and the pieces of its output.

    ``draw`` begins with 32 hexadecimal digits: four random numbers, for the
    two cuts between lines, for whether to cut at all, and for the form.
    """
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    if text and not text.endswith(b"\n"):
        ends = np.append(ends, len(text))
    whole, n = Piece(text, 0, len(text)), len(ends)
    h1, h2, h3, h4 = (int(draw[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark, _ in FORMS["psm"]) or h3 % 100 >= percent:
        return n, "plain", [whole]
    a, b = (int(ends[lines - 1]) if lines else 0 for lines in sorted((h1 % (n + 1), h2 % (n + 1))))
    prefix, rest = whole.cut(a)
    form = "spm" if h4 % 100 < spm_percent else "psm"
    return n, form, arrange([prefix, *rest.cut(b - a)], form)


def characters(piece: Piece) -> int:
    """Code points of a piece of UTF-8: all bytes but those that continue one."""
    data = np.frombuffer(piece.buffer, np.uint8)[piece.start:piece.end]
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def fill_in_middle(docs: DataFrame, seed: int, percent: int = 100, spm_percent: int = 50, key: str = "doc_id",
                   text: str = "text", with_text: bool = False) -> DataFrame:
    """Every document transformed for fill-in-the-middle training, one row each.

    A text is cut twice between lines, at places drawn from ``seed`` and its
    key, and becomes ``<P>`` prefix ``<S>`` suffix ``<M>`` middle ('psm') or ``<S>``
    suffix ``<P>`` prefix ``<M>`` middle ('spm', ``spm_percent`` of them).  It stays as
    it is ('plain') if it is empty or null, holds a sentinel, or is not among
    the ``percent`` drawn.

    Returns ``key``, the number of lines ``n``, ``form``, ``prefix_chars`` and
    ``middle_chars`` (null for 'plain'), the SHA-256 of the output and that of the
    text rebuilt from it, and with ``with_text`` the ``output`` itself.  Rows that
    repeat a key are transformed alike.  Other columns don't come along.
    """
    fields = [pa.field("key", pa.string()), pa.field("n", pa.int64()), pa.field("form", pa.string()),
              pa.field("prefix_chars", pa.int64()), pa.field("middle_chars", pa.int64()),
              pa.field("output_sha256", pa.string()), pa.field("restored_sha256", pa.string())]
    fields += [pa.field("output", pa.string())] if with_text else []

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for name, value in zip(batch.column(0), batch.column(1)):
                draw = hashlib.sha256(f"{seed}:{name.as_py()}".encode()).hexdigest()
                data = value.as_buffer().to_pybytes() if value.is_valid else b""
                n, form, pieces = transform(data, draw, percent, spm_percent)
                output = render(pieces)
                restored = restore(output, form)
                lengths = (None, None) if form == "plain" else (characters(restored[0]), characters(restored[1]))
                row = (name.as_py(), n, form, *lengths, sha256(pieces), sha256(restored))
                out.append((*row, output.decode()) if with_text else row)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), fields)], schema=pa.schema(fields))

    types = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in fields)
    done = docs.select(F.col(key).cast("string"), F.col(text)).mapInArrow(rows, types)
    return done.withColumn("key", F.col("key").cast(docs.schema[key].dataType)).withColumnRenamed("key", key)
