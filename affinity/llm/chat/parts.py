"""Typed content parts of a chat message."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql.functions import lit, struct

PART_FIELDS = {
    "kind": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
"""Schema of a part struct. ``kind`` (text, image, audio or document) determines which other fields apply."""


class PartVisitor(Protocol):
    """Visitor interface with one method per part type."""

    def visit_text(self, part: "Text") -> None: ...

    def visit_image(self, part: "Image") -> None: ...

    def visit_audio(self, part: "Audio") -> None: ...

    def visit_document(self, part: "Document") -> None: ...


@dataclass(frozen=True)
class Text:
    """A plain text part."""

    text: str

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    """An image attachment, with optional dimensions in pixels."""

    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    """An audio attachment, with an optional duration."""

    uri: str | None
    seconds: float | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    """A file attachment other than an image or audio, with an optional page count."""

    uri: str | None
    pages: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document


def make_part(kind: str, **fields: Column) -> Column:
    """Build a part struct, e.g. ``make_part("image", uri=col("photo"))``. Omitted fields are null."""
    if unknown := fields.keys() - PART_FIELDS.keys():
        raise ValueError(f"a part has no field {sorted(unknown)}")
    values = {"kind": lit(kind), **fields}
    return struct(
        *(
            values.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def parse_parts(structs: list[dict | None] | None) -> list[Part]:
    """Parse a message's part structs into typed parts.

    Null parts are skipped. A null kind is treated as text and an unknown kind as a document. Adjacent text parts are
    merged so that a control token cannot bypass escaping by being split across parts.
    """
    parts: list[Part] = []
    for fields in filter(None, structs or []):
        match fields.get("kind"):
            case "text" | None:
                previous_text = (
                    parts.pop().text if parts and isinstance(parts[-1], Text) else ""
                )
                parts.append(Text(previous_text + (fields.get("text") or "")))
            case "image":
                parts.append(
                    Image(fields.get("uri"), fields.get("width"), fields.get("height"))
                )
            case "audio":
                parts.append(Audio(fields.get("uri"), fields.get("seconds")))
            case _:
                parts.append(Document(fields.get("uri"), fields.get("pages")))
    return parts
