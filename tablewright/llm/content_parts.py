"""Typed content parts of a chat message, and visitors that convert them to Spark expressions."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, ceil, lit, struct, when

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "bigint",
    "height": "bigint",
    "seconds": "double",
    "pages": "bigint",
}
ATTACHMENT_TYPES = ("image", "audio", "document")


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct of the given type. Omitted ``PART_FIELDS`` are null."""
    values = {"type": part_type, **fields}
    return struct(
        *[lit(values.get(n)).cast(t).alias(n) for n, t in PART_FIELDS.items()]
    )


def text_parts(text: Column) -> Column:
    """Build the parts array for a text-only message."""
    return array(content_part("text", text=text))


class PartVisitor(ABC):
    """A visitor with one expression per part type. Null or unknown parts are treated as text."""

    def visit(self, part: Column) -> Column:
        """Return an expression that dispatches on the part's type."""
        return (
            when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column:
        """Visit a text part with a ``text`` field."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """Visit an image part with a ``uri``, and a ``width`` and ``height`` in pixels."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """Visit an audio part with a ``uri`` and a duration in ``seconds``."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """Visit a document part with a ``uri`` and a page count in ``pages``."""


@dataclass(frozen=True)
class PartTokenCounter(PartVisitor):
    """Counts the tokens that a model's encoder substitutes for a part's placeholder.

    A missing, non-positive or implausibly large measure defaults to one patch, second or page.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        return lit(0)

    def image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            _sanitize_measure(part[dim] / self.patch_pixels)
            for dim in ("width", "height")
        )
        return patch_cols * patch_rows

    def audio(self, part: Column) -> Column:
        return _sanitize_measure(part["seconds"]) * self.tokens_per_second

    def document(self, part: Column) -> Column:
        return _sanitize_measure(part["pages"]) * self.tokens_per_page


def _sanitize_measure(measure: Column) -> Column:
    return when((measure > 0) & (measure < 1e6), ceil(measure)).otherwise(1)
