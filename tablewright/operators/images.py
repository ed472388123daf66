"""Preprocessing and augmentation of decoded images.

The preprocessing operators take a DataFrame with an ``image`` column from Spark's image data source,
replace that column with their results and pass the other columns through.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tablewright.functions.expressions import number
from tablewright.functions.randomness import uniform
from tablewright.plans.blocks import from_matrix, to_matrix
from tablewright.sources.png import encode_rgba

MIN_SQUARE_SIDE = 256
# The luma weights of red, green and blue in ITU-R BT.601.
LUMA_WEIGHTS = (0.299, 0.587, 0.114)

_SQUARE_IMAGE_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("side", "pad_left", "pad_top")]
    + [
        (f"mean_{channel}", pa.float64())
        for channel in ("red", "green", "blue", "alpha")
    ]
    + [("png", pa.binary())]
)


def _iter_rgba_images(images: pa.Array) -> Iterator[np.ndarray]:
    """Yield each image as a (height, width, 4) RGBA array. Spark stores grayscale, BGR or BGRA."""
    for image in images:
        height, width, channels = (
            image[name].as_py() for name in ("height", "width", "nChannels")
        )
        raw_pixels = np.frombuffer(image["data"].as_buffer(), np.uint8).reshape(
            height, width, channels
        )
        rgba = np.empty((height, width, 4), np.uint8)
        rgba[..., :3] = raw_pixels[..., 2::-1]
        rgba[..., 3] = raw_pixels[..., 3] if channels == 4 else 255
        yield rgba


def _resize_rows(
    pixels: np.ndarray, padding: int, side: int, size: int
) -> tuple[slice, np.ndarray]:
    """Resize the first axis by area averaging, treating it as zero-padded to length ``side``.

    Returns the slice of output rows that the image covers, and their values.
    """
    covered = slice(
        padding * size // side, math.ceil((padding + len(pixels)) * size / side)
    )
    edges = np.clip(
        np.arange(covered.start, covered.stop + 1) * side / size - padding,
        0,
        len(pixels),
    )
    resized = np.zeros((len(edges) - 1, *pixels.shape[1:]), np.float32)
    for offset in range(math.ceil(side / size) + 1):
        source_idx = edges[:-1].astype(int) + offset
        overlap = (
            np.minimum(source_idx + 1, edges[1:]) - np.maximum(source_idx, edges[:-1])
        ).clip(min=0)
        resized += (
            pixels.take(source_idx, axis=0, mode="clip")
            * np.float32(overlap * size / side)[:, None, None]
        )
    return covered, resized


def _pad_and_resize(rgba: np.ndarray, size: int) -> dict:
    height, width, _ = rgba.shape
    side = max(MIN_SQUARE_SIDE, width, height)
    pad_left = (side - width) // 2
    pad_top = (side - height) // 2

    # Premultiply by alpha before averaging, so that the transparent padding does not darken the colours.
    premultiplied = rgba.astype(np.float32)
    premultiplied[..., :3] *= premultiplied[..., 3:] / 255
    rows, row_resized = _resize_rows(premultiplied, pad_top, side, size)
    columns, resized = _resize_rows(
        np.ascontiguousarray(row_resized.swapaxes(0, 1)), pad_left, side, size
    )
    channel_means = resized.sum(axis=0, dtype=np.float64).sum(axis=0) / size**2

    resized[..., :3] *= 255 / np.maximum(resized[..., 3:], 1e-3)
    square = np.zeros((size, size, 4), np.uint8)
    square[rows, columns] = resized.round().clip(0, 255).swapaxes(0, 1)
    return dict(
        zip(
            _SQUARE_IMAGE_TYPE.names,
            (side, pad_left, pad_top, *channel_means, encode_rgba(square)),
        )
    )


def square_resize(images: DataFrame, size: int = 255) -> DataFrame:
    """Centre each image on a transparent square at least 256 pixels wide, then resize it to ``size``.

    Adds the padded square's side length and padding, the result as an RGBA ``png`` and its
    per-channel means. The colour means are weighted by alpha.
    """

    @F.arrow_udf(from_arrow_type(_SQUARE_IMAGE_TYPE))
    def resize_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_pad_and_resize(rgba, size) for rgba in _iter_rgba_images(batch)],
            _SQUARE_IMAGE_TYPE,
        )

    return (
        images.withColumn("image", resize_batch("image"))
        .select("*", "image.*")
        .drop("image")
    )


def gray_tensors(images: DataFrame, size: int = 64) -> DataFrame:
    """Convert each image to ``pixels``, a row-major array of grayscale values in [0, 1].

    Images are resized to ``size`` by ``size`` with nearest-neighbour sampling.
    """

    def to_tensor(rgba: np.ndarray) -> np.ndarray:
        rows, columns = (
            (2 * np.arange(size) + 1) * length // (2 * size)
            for length in rgba.shape[:2]
        )
        return (
            (rgba[np.ix_(rows, columns)][..., :3] @ LUMA_WEIGHTS / 255)
            .astype(np.float32)
            .ravel()
        )

    @F.arrow_udf("array<float>")
    def convert_batch(batch: pa.Array) -> pa.Array:
        return from_matrix(
            np.array([to_tensor(rgba) for rgba in _iter_rgba_images(batch)])
        )

    return images.withColumn("pixels", convert_batch("image")).drop("image")


def _warp_affine(
    pixels: np.ndarray, shear: float, zoom: float, flipped: bool
) -> np.ndarray:
    size = round(len(pixels) ** 0.5)
    centre, angle = (size - 1) / 2, np.radians(shear)
    y_offset, x_offset = (np.indices((size, size)) - centre) / zoom
    rows = np.clip(centre + y_offset * np.cos(angle), 0, size - 1)
    columns = np.clip(centre + x_offset - y_offset * np.sin(angle), 0, size - 1)

    source = np.pad(pixels.reshape(size, size), (0, 1), mode="edge")
    top = rows.astype(int)
    left = columns.astype(int)
    y_frac = rows % 1
    x_frac = columns % 1
    above, below = (
        source[row, left] * (1 - x_frac) + source[row, left + 1] * x_frac
        for row in (top, top + 1)
    )
    warped = above * (1 - y_frac) + below * y_frac
    return (warped[:, ::-1] if flipped else warped).astype(np.float32).ravel()


def augment(
    tensors: DataFrame,
    key: Sequence[str],
    max_shear: float = 0.15,
    max_zoom: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Sample a reproducible ``shear`` (in degrees), ``zoom`` and ``flipped`` per key, and add ``augmented``.

    The square image in ``pixels`` is sheared and zoomed about its centre, with edge padding.
    """

    @F.arrow_udf("array<float>")
    def warp_batch(
        pixels: pa.Array, shear: pa.Array, zoom: pa.Array, flipped: pa.Array
    ) -> pa.Array:
        warp_args = zip(
            to_matrix(pixels), shear.to_pylist(), zoom.to_pylist(), flipped.to_pylist()
        )
        return from_matrix(np.array([_warp_affine(*args) for args in warp_args]))

    params_df = tensors.selectExpr(
        "*",
        f"(2 * {uniform(key, seed, 'shear')} - 1) * {number(max_shear)} AS shear",
        f"1 + (2 * {uniform(key, seed, 'zoom')} - 1) * {number(max_zoom)} AS zoom",
        f"{uniform(key, seed, 'mirror')} < 0.5 AS flipped",
    )
    return params_df.withColumn(
        "augmented", warp_batch("pixels", "shear", "zoom", "flipped")
    )
