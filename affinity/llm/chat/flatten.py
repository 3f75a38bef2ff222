"""Visitor that flattens typed message parts into a single string."""

import math
from dataclasses import dataclass
from typing import NamedTuple

from affinity.llm.chat.parts import Audio, Document, Image, Part, Text
from affinity.llm.chat.template import ChatTemplate


@dataclass(frozen=True)
class MediaCosts:
    """Token costs of media placeholders. Null, non-positive or implausibly large sizes fall back to the defaults."""

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256
    default_side: int = 448
    default_seconds: float = 30.0
    default_pages: int = 1


class Attachment(NamedTuple):
    """Metadata for the media placeholder at ``offset``."""

    kind: str
    uri: str | None
    offset: int
    tokens: int


class TurnFlattener:
    """Concatenates turns into a single string. Offsets are in code points and spans are end-exclusive."""

    def __init__(self, template: ChatTemplate, costs: MediaCosts) -> None:
        self._template, self._costs = template, costs
        self._pieces: list[str] = []
        self._length = 0
        self._is_learned = False
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[Attachment] = []
        self.plain_texts: list[str] = []
        self.special_tokens = 0

    @property
    def text(self) -> str:
        """The formatted text written so far."""
        return "".join(self._pieces)

    def add_turn(self, role: str, parts: list[Part], is_learned: bool) -> None:
        """Append a turn. If ``is_learned``, its text parts count towards the loss; markers and placeholders don't."""
        self._is_learned = is_learned
        self._write(self._template.turn_start, special_tokens=1)
        self._write_plain(role)
        self._write(self._template.role_end, special_tokens=1)
        for part in parts:
            part.accept(self)
        self._write(self._template.turn_end, special_tokens=1)

    def visit_text(self, part: Text) -> None:
        start = self._length
        self._write_plain(part.text)
        if self._is_learned and part.text:
            self.loss_spans.append((start, self._length))

    def visit_image(self, part: Image) -> None:
        sides = (
            _size_or_default(side, self._costs.default_side)
            for side in (part.width, part.height)
        )
        n_patches = math.prod(
            math.ceil(side / self._costs.patch_pixels) for side in sides
        )
        self._attach("image", part.uri, self._template.image, n_patches)

    def visit_audio(self, part: Audio) -> None:
        n_frames = math.ceil(
            _size_or_default(part.seconds, self._costs.default_seconds)
            * self._costs.tokens_per_second
        )
        self._attach("audio", part.uri, self._template.audio, n_frames)

    def visit_document(self, part: Document) -> None:
        n_tokens = (
            _size_or_default(part.pages, self._costs.default_pages)
            * self._costs.tokens_per_page
        )
        self._attach("document", part.uri, self._template.document, n_tokens)

    def _attach(
        self, kind: str, uri: str | None, placeholder: str, n_tokens: int
    ) -> None:
        self.attachments.append(Attachment(kind, uri, self._length, n_tokens))
        self._write(placeholder, n_tokens)

    def _write_plain(self, text: str) -> None:
        self.plain_texts.append(self._template.escape(text))
        self._write(self.plain_texts[-1], special_tokens=0)

    def _write(self, text: str, special_tokens: int) -> None:
        self._pieces.append(text)
        self._length += len(text)
        self.special_tokens += special_tokens


def _size_or_default(value: float | None, default: float) -> float:
    return value if value is not None and 0 < value < 2**24 else default
