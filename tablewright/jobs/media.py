"""Jobs for cataloguing media files and preprocessing images."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs import datasets
from tablewright.operators.files import describe_images
from tablewright.sources.file_tables import read_files
from tablewright.workflows import media


def file_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Catalogue the files in ``files_dir`` or the media table by detected type, size and age."""
    source = files_dir or datasets.table(spark, data_dir, "media_files")
    return media.catalog_files(
        spark, source, datasets.resolve_output_dir(spark, output_dir, "file_catalog")
    )


def file_metadata_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Return one record per file in ``files_dir`` or the media table, with its image or audio metadata."""
    source = files_dir or datasets.table(spark, data_dir, "media_files")
    return media.catalog_metadata(
        spark,
        source,
        datasets.resolve_output_dir(spark, output_dir, "file_metadata_catalog"),
    )


def image_metadata(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Return the format, size and colour mode of every image, regardless of file extension."""
    return describe_images(
        read_files(spark, files_dir or datasets.table(spark, data_dir, "media_files"))
    )


def image_square_resize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, size: int = 255
) -> DataFrame:
    """Pad each image in the manifest to a square, resize it for training and return its processing status."""
    manifest, files = (
        datasets.table(spark, data_dir, name)
        for name in ("image_manifest", "media_files")
    )
    output_path = datasets.resolve_output_dir(spark, output_dir, "image_square_resize")
    geometry_columns = ["side", "pad_left", "pad_top"]
    channel_columns = ["mean_red", "mean_green", "mean_blue", "mean_alpha"]
    resized = media.resize_images(spark, manifest, files, output_path, size)
    return resized.select(
        "split", "file_name", "status", "out_name", *geometry_columns, *channel_columns
    )


def image_tensors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Convert each labelled image to grayscale tensors, with and without random shear, zoom and flip augmentation."""
    manifest, files = (
        datasets.table(spark, data_dir, name)
        for name in ("image_manifest", "media_files")
    )
    output_path = datasets.resolve_output_dir(spark, output_dir, "image_tensors")
    return media.build_tensors(spark, manifest, files, output_path, size, seed)
