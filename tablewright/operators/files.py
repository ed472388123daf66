"""File metadata extraction from a DataFrame with ``file_name``, ``created_at`` and ``file_bytes`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.file_content import file_type, image_format
from tablewright.functions.media_headers import parse_audio_header, parse_image_header
from tablewright.functions.temporal import format_timestamp

BYTES_PER_MB = 1 << 20


def describe_files(files: DataFrame) -> DataFrame:
    """Return each file's content type, size and creation time."""
    size_bytes = F.length("file_bytes").cast("bigint")
    return files.select(
        "file_name",
        file_type(F.col("file_bytes")).alias("file_type"),
        size_bytes.alias("size_bytes"),
        F.bround(size_bytes / BYTES_PER_MB, 1).alias("size_mb"),
        format_timestamp(F.col("created_at")).alias("created"),
    )


def describe_media(files: DataFrame) -> DataFrame:
    """Return one row per file with its type, size and any image or audio header metadata."""
    content = F.col("file_bytes")
    metadata = files.select(
        "file_name",
        file_type(content).alias("file_type"),
        F.length(content).cast("bigint").alias("size_bytes"),
        "created_at",
        image_format(content).alias("image_format"),
        parse_image_header(content).alias("image"),
        parse_audio_header(content).alias("audio"),
    )
    return metadata.select("*", "image.*", "audio.*").drop("image", "audio")


def describe_images(files: DataFrame) -> DataFrame:
    """Return each image's format, dimensions and colour mode. Header fields are null if the header is corrupt."""
    images = files.withColumn("image_format", image_format(F.col("file_bytes"))).filter(
        "image_format IS NOT NULL"
    )
    return images.withColumn("header", parse_image_header(F.col("file_bytes"))).select(
        "file_name", "image_format", "header.*"
    )
