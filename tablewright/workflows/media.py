"""Catalog mixed file types and preprocess images from a directory or a DataFrame of files."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.models.centroids import fit_centroids
from tablewright.operators.encode import index_in
from tablewright.operators.files import describe_files, describe_media
from tablewright.operators.images import augment, gray_tensors, square_resize
from tablewright.operators.rows import union_with_source
from tablewright.operators.sampling import IS_TRAIN, SPLIT
from tablewright.plans.parallel import ensure_min_partitions, run_concurrently
from tablewright.plans.storage import materialize
from tablewright.reporting import report
from tablewright.sources.file_tables import read_files, read_non_empty_files
from tablewright.sources.folders import claim_output_path, require_outputs_absent
from tablewright.sources.image_files import (
    ImageProcessor,
    image_id,
    process_image_folder,
    process_images,
)
from tablewright.sources.tables import read_table_or_empty


def catalog_files(
    spark: SparkSession, source: DataFrame | str, output_dir: str
) -> DataFrame:
    """Overwrite ``<output_dir>/catalog`` with one row per file, each with a unique ID, and return it."""
    file_info_df = describe_files(read_files(spark, source))
    catalog_df = file_info_df.select(
        (F.monotonically_increasing_id() + 1).alias("catalog_id"), "*"
    )
    path = claim_output_path(spark, output_dir, "catalog")
    catalog_df.write.mode("overwrite").parquet(path)
    return read_table_or_empty(spark, path, catalog_df.schema)


def catalog_metadata(
    spark: SparkSession, source: DataFrame | str, output_dir: str
) -> DataFrame:
    """Write one ``describe_media`` record per file to the new table ``<output_dir>/metadata``, and return it."""
    require_outputs_absent(spark, output_dir, "metadata")
    metadata_df = describe_media(read_files(spark, source))
    metadata_df.write.parquet(f"{output_dir}/metadata")
    return read_table_or_empty(spark, f"{output_dir}/metadata", metadata_df.schema)


def _process_manifest_images(
    manifest_df: DataFrame,
    source: DataFrame | str,
    processor: ImageProcessor,
    output_dir: str,
) -> DataFrame:
    """Return each manifest row with its ``status`` and, for readable images, the ``processor`` output.

    Each image is decoded once even if it is listed multiple times, and only the results are shuffled. Missing
    and unreadable files are counted in the report and listed in ``<output_dir>/skipped``.
    """
    files_df = read_files(manifest_df.sparkSession, source)
    if isinstance(source, str):
        processed_df = process_image_folder(manifest_df.sparkSession, source, processor)
    else:
        processed_df = process_images(
            files_df.join(
                manifest_df.select("file_name").distinct(), "file_name", "left_semi"
            ),
            processor,
        )
    status = (
        F.when(F.col("decoded"), "ok")
        .when(F.col("exists"), "unreadable")
        .otherwise("absent")
    )
    result_df = (
        manifest_df.join(
            files_df.select("file_name", F.lit(True).alias("exists")),
            "file_name",
            "left",
        )
        .select("*", image_id())
        .join(processed_df.withColumn("decoded", F.lit(True)), "image_id", "left")
        .withColumn("status", status)
        .drop("image_id", "exists", "decoded")
    )
    skipped_df = result_df.filter("status != 'ok'").select(
        *manifest_df.columns, "status"
    )
    status_counts, _ = run_concurrently(
        files_df.sparkSession,
        result_df.groupBy("status").count().collect,
        lambda: skipped_df.write.json(f"{output_dir}/skipped"),
    )
    report("images", **{"ok": 0, "absent": 0, "unreadable": 0} | dict(status_counts))
    return result_df


def resize_images(
    spark: SparkSession,
    manifest_df: DataFrame,
    source: DataFrame | str,
    output_dir: str,
    size: int = 255,
) -> DataFrame:
    """Apply ``square_resize`` to every image that the manifest lists by ``split`` and ``file_name``.

    Writes the PNGs and their ``out_name`` to ``<output_dir>/images``, partitioned by split.
    Returns one row per listed image, including missing and unreadable ones.
    """
    entries_df = manifest_df.select("split", "file_name").distinct()
    resized_df = _process_manifest_images(
        entries_df, source, partial(square_resize, size=size), output_dir
    )
    is_ok = F.col("status") == "ok"
    result_df = resized_df.withColumn(
        "out_name", F.when(is_ok, F.regexp_replace("file_name", r"\.jpg\z", ".png"))
    )
    valid_df = result_df.filter(is_ok).select("split", "file_name", "out_name", "png")
    valid_df.write.partitionBy("split").parquet(f"{output_dir}/images")
    return result_df.drop("png")


def build_tensors(
    spark: SparkSession,
    manifest_df: DataFrame,
    source: DataFrame | str,
    output_dir: str,
    size: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Build a grayscale tensor and an augmented copy for each readable image that has a ``category``."""
    key_cols = ["split", "file_name", "category"]
    entries_df = manifest_df.select(*key_cols).filter("category IS NOT NULL").distinct()
    tensors_df = _process_manifest_images(
        entries_df, source, partial(gray_tensors, size=size), output_dir
    )
    return augment(
        ensure_min_partitions(
            tensors_df.filter("status = 'ok'").select(*key_cols, "pixels")
        ),
        key_cols,
        seed=seed,
    )


def classify_image_folders(
    spark: SparkSession,
    train_dir: str,
    test_dir: str,
    classes: Sequence[str],
    size: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Train on the images in ``<train_dir>/<class>``, then score them and the images in ``<test_dir>/<class>``.

    An image's ``label`` is the index of its folder name in ``classes``. Other folders and invalid or truncated
    images are skipped. A nearest-centroid classifier is fitted on grayscale tensors, using each training image
    and a copy augmented with a random shear, zoom and flip. Reports train and test accuracy.
    """

    def load_tensors(folder: str) -> DataFrame:
        paths_df = read_non_empty_files(spark, folder).select(
            image_id(), F.col("file_name").alias("path")
        )
        return paths_df.join(
            process_image_folder(spark, folder, partial(gray_tensors, size=size)),
            "image_id",
        )

    return _classify(
        union_with_source(
            {"train": load_tensors(train_dir), "test": load_tensors(test_dir)}, SPLIT
        ),
        classes,
        size,
        seed,
    )


def classify_image_files(
    files_df: DataFrame, classes: Sequence[str], size: int = 64, seed: int = 0
) -> DataFrame:
    """Classify files named ``train/<class>/...`` and ``test/<class>/...``, as in ``classify_image_folders``."""
    split, path = (
        F.regexp_extract("file_name", r"(?s)^(train|test)/(.*)", group)
        for group in (1, 2)
    )
    class_files_df = files_df.filter(F.substring_index(path, "/", 1).isin(*classes))
    paths_df = class_files_df.select(image_id(), split.alias(SPLIT), path.alias("path"))
    return _classify(
        paths_df.join(
            process_images(class_files_df, partial(gray_tensors, size=size)), "image_id"
        ),
        classes,
        size,
        seed,
    )


def _classify(
    tensors_df: DataFrame, classes: Sequence[str], size: int, seed: int
) -> DataFrame:
    class_name, file_name = (
        F.regexp_extract("path", r"(?s)^([^/]*)/(.*)", group) for group in (1, 2)
    )
    images_df = tensors_df.select(
        SPLIT, class_name.alias("class_name"), file_name.alias("file_name"), "pixels"
    )
    labelled_df = images_df.withColumn("label", index_in(classes, "class_name")).filter(
        "label IS NOT NULL"
    )
    train_df = augment(
        labelled_df.filter(IS_TRAIN), ["class_name", "file_name"], seed=seed
    )
    examples_df = train_df.select(
        "label", F.explode(F.array("pixels", "augmented")).alias("pixels")
    )
    model = fit_centroids(examples_df, "pixels", size**2, "label", len(classes))

    mean_gray = (
        F.aggregate("pixels", F.lit(0.0), lambda acc, pixel: acc + pixel) / size**2
    )
    output_cols = (
        SPLIT,
        "class_name",
        "file_name",
        "label",
        mean_gray.alias("mean_gray"),
        "prediction",
    )
    scored_df = materialize(model.transform(labelled_df).select(*output_cols))
    report(
        "image accuracy",
        **dict(
            scored_df.groupBy(SPLIT)
            .agg(F.expr("avg(INT(prediction = label))"))
            .collect()
        ),
    )
    return scored_df
