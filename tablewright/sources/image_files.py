"""Decode images stored in a folder or in a table's binary column.

Spark decodes PNG, JPEG, GIF and BMP in the JVM, but only from files. Folders are therefore read in place,
while images in a table are first staged to the shared folder by the tasks.
"""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.file_content import has_image_trailer, image_format
from tablewright.plans.storage import materialize, new_scratch_path
from tablewright.sources.file_tables import read_non_empty_files
from tablewright.sources.folders import (
    get_task_filesystem,
    qualify_path,
    temporary_subfolder,
)
from tablewright.sources.png import (
    ALWAYS_CONVERTED_FORMATS,
    GRAY_8BIT,
    convert_gray_to_colour,
)

IMAGES_PER_TASK = 500
IMAGES_PER_LISTING = 2_000_000

ImageProcessor = Callable[[DataFrame], DataFrame]


def image_id(name: Column | str = "file_name") -> Column:
    """Return the SHA-256 hash of the file name, so that names from the data are never used as paths."""
    return F.sha2(name, 256).alias("image_id")


def _read_decoded_images(spark: SparkSession, folder: str, count: int) -> DataFrame:
    images = (
        spark.read.format("image")
        .options(dropInvalid=True, recursiveFileLookup=True)
        .load(folder)
    )
    # Spark estimates at least 4 MB per file, so without coalescing each task would get only a few small images.
    return images.coalesce(
        max(count // IMAGES_PER_TASK, spark.sparkContext.defaultParallelism)
    )


def _split_into_batches(files: DataFrame, max_total_files: int) -> list[DataFrame]:
    """Split files into batches that each fit in one listing. Multiple batches are partitioned on disk to avoid rescans."""
    num_batches = math.ceil(max_total_files / IMAGES_PER_LISTING)
    if num_batches <= 1:
        return [files]
    path = new_scratch_path(files.sparkSession)
    batched_df = files.withColumn("wave", F.spark_partition_id() % num_batches)
    batched_df.write.partitionBy("wave").mode("append").parquet(path)
    staged_df = files.sparkSession.read.schema(batched_df.schema).parquet(path)
    return [
        staged_df.filter(F.col("wave") == batch_id) for batch_id in range(num_batches)
    ]


def process_images(files: DataFrame, process: ImageProcessor) -> DataFrame:
    """Apply ``process`` to the ``image_id`` and decoded ``image`` of every complete image in a table.

    Decoded pixels are passed directly to ``process``; only its results are persisted. Spark keeps each read's file
    listing in memory, so large inputs are processed in batches, and staged files are deleted after each batch.
    """
    spark = files.sparkSession
    staging_root = qualify_path(spark, new_scratch_path(spark))
    results_path = new_scratch_path(spark)
    for batch_df in _split_into_batches(
        files.filter(has_image_trailer(F.col("file_bytes"))), files.count()
    ):
        with temporary_subfolder(spark, staging_root) as folder:
            count = _stage_files(batch_df, folder)
            id_col = F.substring_index("image.origin", "/", -1).alias("image_id")
            processed_df = process(
                _read_decoded_images(spark, folder, count).select(id_col, "image")
            )
            processed_df.write.mode("append").parquet(results_path)
    return spark.read.schema(processed_df.schema).parquet(results_path)


def process_image_folder(
    spark: SparkSession, folder: str, process: ImageProcessor
) -> DataFrame:
    """Like ``process_images``, but read a folder recursively. Only PNGs that need ``convert_gray_to_colour`` are copied."""
    root = qualify_path(spark, folder)
    files = read_non_empty_files(spark, folder)
    content = F.col("file_bytes")
    pixel_format = F.substring(content, 25, 2)
    is_unsupported = pixel_format.isin(*ALWAYS_CONVERTED_FORMATS) | (
        (pixel_format == GRAY_8BIT) & F.contains(content, F.lit(b"tRNS"))
    )
    needs_conversion = (image_format(content) == "PNG") & is_unsupported
    complete_df = materialize(
        files.filter(has_image_trailer(content)).select(
            image_id(), needs_conversion.alias("widened")
        )
    )

    # The image data source reports each file path as a percent-encoded URI.
    path = F.regexp_replace(
        F.url_decode(F.replace("image.origin", F.lit("+"), F.lit("%2B"))),
        r"^(\w+):///",
        "$1:/",
    )
    images = _read_decoded_images(spark, root, complete_df.count()).select(
        image_id(F.substr(path, F.lit(len(root) + 2))), "image"
    )
    results = materialize(process(images)).join(
        complete_df.filter("NOT widened"), "image_id", "left_semi"
    )
    if complete_df.filter("widened").isEmpty():
        return results
    return results.unionByName(process_images(files.filter(needs_conversion), process))


def _stage_files(files: DataFrame, root: str) -> int:
    """Write each partition's files to a separate subfolder and return the total file count."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_path = f"{root}/{TaskContext.get().partitionId()}"
        count = 0
        fs, folder = get_task_filesystem(partition_path)
        fs.create_dir(folder)
        for batch in batches:
            count += batch.num_rows
            for name, content in zip(batch["image_id"], batch["file_bytes"]):
                with fs.open_output_stream(f"{folder}/{name}") as file:
                    file.write(convert_gray_to_colour(content.as_py()))
        yield pa.record_batch({"count": [count]})

    counts_df = files.select(image_id(), "file_bytes").mapInArrow(
        write_partition, "count bigint"
    )
    return counts_df.agg(F.sum("count")).first()[0] or 0
