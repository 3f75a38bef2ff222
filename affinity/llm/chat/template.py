"""Chat template markers and escaping of control tokens in message content."""

import re
from dataclasses import dataclass
from functools import cached_property

ESCAPE = "\\"

# Control tokens from common chat formats. These are also escaped, since a tokenizer may treat them as special tokens.
COMMON_CONTROL_TOKENS = (
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and media placeholders. A turn is ``turn_start``, role, ``role_end``, content, ``turn_end``."""

    turn_start: str = "<s>"
    role_end: str = "<|says|>"
    turn_end: str = "</s>"
    image: str = "<|image|>"
    audio: str = "<|audio|>"
    document: str = "<|document|>"
    reserved: tuple[str, ...] = COMMON_CONTROL_TOKENS

    def __post_init__(self) -> None:
        if any(len(token) < 2 or ESCAPE in token for token in self.controls):
            raise ValueError(
                "a control string needs at least two characters, and none may be a backslash"
            )
        overlaps = (
            other[offset:].startswith(marker) or marker.startswith(other[offset:])
            for other in self.markers
            for marker in self.markers
            for offset in range(other == marker, len(other))
        )
        if len(set(self.markers)) < len(self.markers) or any(overlaps):
            raise ValueError(
                "no marker may begin inside another: turns could not be read back"
            )

    @property
    def markers(self) -> tuple[str, ...]:
        """The delimiters and placeholders emitted by this template."""
        return (
            self.turn_start,
            self.role_end,
            self.turn_end,
            self.image,
            self.audio,
            self.document,
        )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control tokens (markers and reserved tokens). These never appear in escaped text."""
        return self.markers + self.reserved

    def escape(self, text: str) -> str:
        """Double every backslash, then insert a backslash after the first character of each control token."""
        return self._control_starts.sub(
            lambda match: match[0] + ESCAPE, text.replace(ESCAPE, 2 * ESCAPE)
        )

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape`."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def read_turns(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text into ``(role, content)`` pairs. Attachments remain as placeholders."""
        turns = (
            turn.removeprefix(self.turn_start)
            for turn in formatted.split(self.turn_end)[:-1]
        )
        return [tuple(map(self.unescape, turn.split(self.role_end))) for turn in turns]

    @cached_property
    def _control_starts(self) -> re.Pattern:
        return re.compile(
            "|".join(
                f"{re.escape(token[0])}(?={re.escape(token[1:])})"
                for token in self.controls
            )
        )
