"""Column expressions that inspect and embed image bytes without decoding pixels."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_MIME = "image/jpeg"

# The (magic bytes, trailer) of a complete file, by format.
SIGNATURES = {
    "jpeg": (bytes.fromhex("FFD8FF"), bytes.fromhex("FFD9")),
    "png": (bytes.fromhex("89504E470D0A1A0A"), bytes.fromhex("49454E44AE426082")),
}

# JPEG markers: start of frame (SOF), standalone (no length field) and terminal (no frame header follows).
_SOF_MARKERS = sorted(set(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC})
_STANDALONE_MARKERS = [0x01, *range(0xD0, 0xD9)]
_TERMINAL_MARKERS = [0x00, 0xD9, 0xDA]


def mime_type(declared_mime: Column) -> Column:
    """Return the MIME type used to embed an image, defaulting to ``DEFAULT_MIME``."""
    return F.coalesce(declared_mime, F.lit(DEFAULT_MIME))


def data_uri(mime: Column, content: Column) -> Column:
    """Encode bytes as a ``data:`` URI, removing the line breaks that Spark adds to base64, which URIs do not allow."""
    return F.concat(
        F.lit("data:"),
        mime,
        F.lit(";base64,"),
        F.replace(F.base64(content), F.lit("\r\n")),
    )


def base64_length(n_bytes: Column) -> Column:
    """Return the padded base64 length of ``n_bytes`` bytes."""
    return F.ceil(n_bytes / 3) * 4


def image_format(content: Column) -> Column:
    """Detect the format from the magic bytes: ``jpeg``, ``png`` or ``other``."""
    matches = (
        F.when(F.substring(content, 1, len(magic)) == magic, name)
        for name, (magic, _) in SIGNATURES.items()
    )
    return F.coalesce(*matches, F.lit("other"))


def is_complete(content: Column, detected_format: Column) -> Column:
    """Check that the file ends with its format's trailer, meaning that it is not truncated."""
    trailer_checks = (
        F.when(
            detected_format == name,
            F.substring(content, -len(trailer), len(trailer)) == trailer,
        )
        for name, (_, trailer) in SIGNATURES.items()
    )
    return F.coalesce(*trailer_checks, F.lit(False))


def _read_big_endian(content: Column, pos: Column | int, n_bytes: int) -> Column:
    """Read a big-endian integer at a 1-based position."""
    return F.conv(F.hex(F.substring(content, pos, n_bytes)), 16, 10).cast("long")


def _find_sof_position(content: Column) -> Column:
    """Return the position of a JPEG's first SOF marker, or null. The scan signals a match by negating the position."""

    def next_segment(pos: Column) -> Column:
        marker = _read_big_endian(content, pos, 2) - 0xFF00
        return (
            F.when(
                (F.length(content) < pos + 8)
                | (marker < 0)
                | marker.isin(_TERMINAL_MARKERS),
                None,
            )
            .when(marker.isin(_SOF_MARKERS), -pos)
            .when(marker == 0xFF, pos + 1)
            .when(marker.isin(_STANDALONE_MARKERS), pos + 2)
            .otherwise(pos + 2 + _read_big_endian(content, pos + 2, 2).cast("int"))
        )

    # F.aggregate cannot exit early. Three nested loops of cube-root length allow one step per byte, while leaving
    # few iterations to run once the scan is done.
    iterations = F.sequence(F.lit(0), F.ceil(F.cbrt(F.length(content))))

    def loop(step: Callable[[Column], Column]) -> Callable[[Column], Column]:
        return lambda start: F.aggregate(
            iterations, start, lambda pos, _: F.when(pos > 0, step(pos)).otherwise(pos)
        )

    return -loop(loop(loop(next_segment)))(F.lit(3))


def image_dimensions(content: Column, detected_format: Column) -> Column:
    """Return ``[width, height]`` from a PNG or JPEG header."""

    def read_sof_size(pos: Column) -> Column:
        return F.array(
            _read_big_endian(content, pos + 7, 2), _read_big_endian(content, pos + 5, 2)
        )

    has_header = (
        (detected_format == "png")
        & (F.substring(content, 13, 4) == b"IHDR")
        & (F.length(content) >= 24)
    )
    png_size = F.when(
        has_header,
        F.array(_read_big_endian(content, 17, 4), _read_big_endian(content, 21, 4)),
    )
    return png_size.when(
        detected_format == "jpeg",
        F.transform(F.array(_find_sof_position(content)), read_sof_size)[0],
    )
