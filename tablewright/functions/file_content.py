"""File type detection based on content rather than file name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.delimited import split_lines

# Magic bytes for each image format.
IMAGE_SIGNATURES = {
    b"\x89PNG\r\n\x1a\n": "PNG",
    b"\xff\xd8\xff": "JPEG",
    b"GIF87a": "GIF",
    b"GIF89a": "GIF",
    b"BM": "BMP",
}
DELIMITERS = (",", ";", "\t")


def _has_bytes_at(content: Column, expected: bytes, offset: int = 0) -> Column:
    return F.substring(content, offset + 1, len(expected)) == F.lit(expected)


def image_format(content: Column) -> Column:
    """Detect PNG, JPEG, GIF or BMP from the magic bytes, even for a corrupt image. Return null otherwise."""
    return F.coalesce(
        *(
            F.when(_has_bytes_at(content, magic), name)
            for magic, name in IMAGE_SIGNATURES.items()
        )
    )


def has_image_trailer(content: Column) -> Column:
    """Check that an image has its format's end marker, since decoders tolerate truncated files."""
    format_name = image_format(content)
    last_scan = F.substring_index(F.decode(content, "ISO-8859-1"), "\xff\xda", -1)
    return (
        F.when(format_name == "PNG", F.contains(content, F.lit(b"IEND\xaeB`\x82")))
        .when(format_name == "JPEG", last_scan.contains("\xff\xd9"))
        .when(format_name == "GIF", F.contains(content, F.lit(b"\x00;")))
        .otherwise(format_name.isNotNull())
    )


def _is_delimited(text: Column) -> Column:
    lines = F.array_remove(split_lines(text), "")

    def count_per_line(delimiter: Column) -> Column:
        return F.transform(
            lines,
            lambda line: F.octet_length(line)
            - F.octet_length(F.replace(line, delimiter)),
        )

    candidates = F.filter(
        F.lit(list(DELIMITERS)), lambda delimiter: text.contains(delimiter)
    )
    return F.exists(
        F.transform(candidates, count_per_line),
        lambda n: (F.size(n) > 1) & (F.array_min(n) == F.array_max(n)),
    )


def file_type(content: Column) -> Column:
    """Classify content as image, audio, video, csv or txt, or ``nothing`` for empty, HTML and other binary files.

    Text is classified as csv when it has multiple non-empty lines that all have the same count of one delimiter.
    """
    text = content.cast("string")
    is_binary = ~F.is_valid_utf8(text) | F.contains(content, F.lit(b"\x00"))
    return (
        F.when(image_format(content).isNotNull(), "image")
        .when(
            _has_bytes_at(content, b"ID3")
            | (_has_bytes_at(content, b"RIFF") & _has_bytes_at(content, b"WAVE", 8)),
            "audio",
        )
        .when(_has_bytes_at(content, b"ftyp", 4), "video")
        .when(
            (F.length(content) == 0)
            | is_binary
            | text.rlike(r"(?i)^\s*+<(?:!doctype )?html"),
            "nothing",
        )
        .when(_is_delimited(text), "csv")
        .otherwise("txt")
    )
