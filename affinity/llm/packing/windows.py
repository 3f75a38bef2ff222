"""Bounded-space best-fit bin packing (Csirik and Johnson, 2001) of document pieces within a single task."""

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple

ID_BYTES = 4


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids from offset ``start``, stored as little-endian 32-bit integers."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: memoryview

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // ID_BYTES

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        head = self.ids[: length * ID_BYTES]
        tail = self.ids[length * ID_BYTES :]
        return self._replace(ids=head), self._replace(
            start=self.start + length, ids=tail
        )


@dataclass
class Window:
    """A sequence that is being filled."""

    free: int
    pieces: list[Piece]

    def add(self, piece: Piece) -> "Window":
        """Append a copy of the piece, since a view would keep its entire source block in memory."""
        self.pieces.append(piece._replace(ids=memoryview(bytes(piece.ids))))
        self.free -= piece.length
        return self


class OpenWindows:
    """A best-fit packer holding up to ``max_open`` windows of ``capacity`` tokens, sorted fullest first."""

    def __init__(self, capacity: int, max_open: int, max_padding: int) -> None:
        self._capacity = capacity
        self._max_open = max_open
        self._max_padding = max_padding
        self.windows: list[Window] = []

    def place(self, piece: Piece) -> Iterator[Window]:
        """Pack a piece and yield any windows that are closed as a result.

        A long piece is first split into full windows. The remainder goes into the fullest window with enough space,
        or into a new one. If ``max_open`` prevents opening a window, the fullest is evicted. It is first filled from
        the start of the piece if its padding would otherwise exceed ``max_padding``.
        """
        by_free_space = attrgetter("free")
        while piece.length >= self._capacity:
            head, piece = piece.split(self._capacity)
            yield Window(0, [head])
        while piece.length:
            best_index = bisect_left(self.windows, piece.length, key=by_free_space)
            if best_index < len(self.windows) or len(self.windows) < self._max_open:
                window = (
                    self.windows.pop(best_index)
                    if best_index < len(self.windows)
                    else Window(self._capacity, [])
                )
                if window.add(piece).free:
                    insort(self.windows, window, key=by_free_space)
                else:
                    yield window
                return
            fullest = self.windows.pop(0)
            if fullest.free > self._max_padding:
                head, piece = piece.split(fullest.free)
                fullest.add(head)
            yield fullest

    def drain(self) -> Iterator[Window]:
        """Flush all windows, repeatedly repacking the emptiest into the others until at most one remains."""
        while len(self.windows) > 1:
            emptiest = self.windows.pop()
            self._max_open = len(self.windows)
            for piece in emptiest.pieces:
                yield from self.place(piece)
        if self.windows:
            yield self.windows.pop()
