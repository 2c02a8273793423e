"""Pack documents into training sequences with bounded-space best-fit bin packing.

Each task keeps a fixed number of windows open. A piece goes into the window with the tightest fit; if it fits in
none, the fullest is closed. Windows still open at the end are repacked with those of other tasks, a bounded number
at a time. Only the token ids in these leftover windows are shuffled, never the document text.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelmill.llm.texts import text_or_empty
from reelmill.llm.tokenizing import ID_TYPE, BroadcastTokenizer
from reelmill.sources.workspace import materialize_with_metrics

PIECE_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
    ]
    + [("ids", pa.binary()), ("is_leftover", pa.bool_())]
)
SEQUENCE_BITS = 32
ROWS_PER_BATCH = 1024


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def part(self, start: int, stop: int) -> "Piece":
        return self._replace(
            start=self.start + start,
            ids=self.ids[start * ID_TYPE.itemsize : stop * ID_TYPE.itemsize],
        )


@dataclass
class ContextWindow:
    room: int
    pieces: list[Piece] = field(default_factory=list)
    is_leftover: bool = False

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= piece.length

    def fill_from(self, piece: Piece) -> Piece:
        """Add the longest prefix of ``piece`` that fits and return the remainder."""
        prefix_length = min(self.room, piece.length)
        self.add(piece.part(0, prefix_length))
        return piece.part(prefix_length, piece.length)


@dataclass(frozen=True)
class Packer:
    """Best-fit packer that splits a piece to fill any window that would close with over ``max_padding`` free tokens.

    Each merge repacks the leftovers of ``merged_at_once`` tasks; only its last sequence may exceed the padding limit.
    """

    capacity: int = 2048
    open_windows: int = 64
    max_padding: int = 16
    merged_at_once: int = 8

    def __post_init__(self) -> None:
        if (
            self.capacity < 1
            or self.open_windows < 1
            or self.max_padding < 0
            or self.merged_at_once < 2
        ):
            raise ValueError(f"cannot pack with {self}")

    def pack(self, pieces: Iterable[Piece], is_last: bool) -> Iterator[ContextWindow]:
        """Yield windows as they close. Unless ``is_last``, those still open at the end are yielded as leftovers."""
        windows: list[ContextWindow] = []
        for piece in pieces:
            for start in range(0, piece.length, self.capacity):
                yield from self._place(
                    piece.part(start, start + self.capacity), windows
                )
        if is_last:
            yield from self._drain(windows)
        else:
            yield from (
                ContextWindow(window.room, window.pieces, is_leftover=True)
                for window in windows
            )

    def _place(
        self, piece: Piece, windows: list[ContextWindow]
    ) -> Iterator[ContextWindow]:
        """Place ``piece`` by best fit and yield any windows that close, keeping ``windows`` sorted fullest first."""
        by_free_space = attrgetter("room")
        if (
            len(windows) == self.open_windows
            and windows[-1].room < piece.length < self.capacity
        ):
            fullest = windows.pop(0)
            if fullest.room > self.max_padding:
                piece = fullest.fill_from(piece)
            yield fullest
        best_fit_index = bisect_left(windows, piece.length, key=by_free_space)
        window = (
            windows.pop(best_fit_index)
            if best_fit_index < len(windows)
            else ContextWindow(self.capacity)
        )
        window.add(piece)
        if window.room:
            insort(windows, window, key=by_free_space)
        else:
            yield window

    def _drain(self, windows: list[ContextWindow]) -> Iterator[ContextWindow]:
        """Close all windows, filling the fullest with pieces from the emptiest."""
        while windows:
            fullest = windows.pop(0)
            while windows and fullest.room > self.max_padding:
                emptiest = windows[-1]
                piece = emptiest.pieces.pop()
                emptiest.room += piece.length
                if (remainder := fullest.fill_from(piece)).length:
                    emptiest.add(remainder)
                elif not emptiest.pieces:
                    windows.pop()
            yield fullest


def _rows(windows: Iterable[ContextWindow], packer_no: int) -> Iterator[tuple]:
    for sequence_id, window in enumerate(windows, packer_no << SEQUENCE_BITS):
        offset = 0
        for piece in window.pieces:
            doc_id, start, doc_tokens, ids = piece
            yield doc_id, start, piece.length, doc_tokens, sequence_id, offset, ids, window.is_leftover
            offset += piece.length


def _to_record_batches(
    windows: Iterable[ContextWindow], packer_no: int
) -> Iterator[pa.RecordBatch]:
    rows = _rows(windows, packer_no)
    while batch_rows := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*batch_rows)], schema=PIECE_SCHEMA
        )


def _repack_leftovers(
    leftovers: DataFrame, packer: Packer, n_packers: int
) -> DataFrame:
    """Repack the leftovers of ``n_packers`` tasks, longest piece first. New packer numbers start at ``n_packers``."""

    def repack(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [
                ("length", "descending"),
                ("sequence_id", "ascending"),
                ("offset", "ascending"),
            ]
        )
        pieces = map(Piece, *(group[name].to_pylist() for name in Piece._fields))
        return pa.Table.from_batches(
            _to_record_batches(packer.pack(pieces, is_last=True), key[0].as_py()),
            PIECE_SCHEMA,
        )

    merge_group = F.shiftright("sequence_id", SEQUENCE_BITS) % math.ceil(
        n_packers / packer.merged_at_once
    )
    assigned = leftovers.withColumn("packer_no", n_packers + merge_group)
    return assigned.groupBy("packer_no").applyInArrow(
        repack, from_arrow_schema(PIECE_SCHEMA)
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, packer: Packer = Packer()
) -> DataFrame:
    """Tokenize and pack ``docs`` into (doc_id, start, length, doc_tokens, sequence_id, offset, ids), one row per piece.

    A document is encoded as the token ids of its ``text`` followed by ``end_id``; null or empty text gives only
    ``end_id``. Each token appears in exactly one piece, as four little-endian bytes of ``ids``. A sequence's pieces are
    contiguous from offset 0, but sequence ids have gaps. Every input row is a separate document, including duplicates
    and rows with a null doc_id. Other columns are ignored, and empty input produces empty output.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path, end_id)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            Piece(doc_id, 0, len(ids), ids.tobytes())
            for doc_id, ids in tokenizer.documents(batches)
        )
        return _to_record_batches(
            packer.pack(pieces, is_last=False), TaskContext.get().partitionId()
        )

    pieces, metrics = materialize_with_metrics(
        docs.select("doc_id", text_or_empty()).mapInArrow(
            pack_partition, from_arrow_schema(PIECE_SCHEMA)
        ),
        last_packer=F.zeroifnull(F.max(F.shiftright("sequence_id", SEQUENCE_BITS))),
    )
    repacked = _repack_leftovers(
        pieces.where("is_leftover"), packer, metrics["last_packer"] + 1
    )
    return pieces.where(~F.col("is_leftover")).union(repacked).drop("is_leftover")
