"""Minimal PNG encoding for the image jobs. Decoding is handled by Spark."""

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
GRAY, RGB, GRAY_ALPHA, RGBA = 0, 2, 4, 6
# Bit depth and colour type, in IHDR byte order.
ALWAYS_CONVERTED_FORMATS = (
    bytes([8, GRAY_ALPHA]),
    bytes([16, GRAY_ALPHA]),
    bytes([16, GRAY]),
)
GRAY_8BIT = bytes([8, GRAY])

# (start column, start row, column step, row step) for each of the seven Adam7 interlacing passes.
_ADAM7 = (
    (0, 0, 8, 8),
    (4, 0, 8, 8),
    (0, 4, 4, 8),
    (2, 0, 4, 4),
    (0, 2, 2, 4),
    (1, 0, 2, 2),
    (0, 1, 1, 2),
)


def _build_png(
    width: int,
    height: int,
    bit_depth: int,
    colour_type: int,
    interlaced: int,
    scanlines: bytes,
    *ancillary_chunks: bytes,
) -> bytes:
    header = struct.pack(
        ">4sIIBBBBB", b"IHDR", width, height, bit_depth, colour_type, 0, 0, interlaced
    )
    chunks = (header, *ancillary_chunks, b"IDAT" + zlib.compress(scanlines, 3), b"IEND")
    return SIGNATURE + b"".join(
        struct.pack(">I", len(c) - 4) + c + struct.pack(">I", zlib.crc32(c))
        for c in chunks
    )


def encode_rgba(pixels: np.ndarray) -> bytes:
    """Encode an RGBA byte array of shape (height, width, 4) as a PNG."""
    height, width, _ = pixels.shape
    return _build_png(
        width,
        height,
        8,
        RGBA,
        0,
        np.pad(pixels.reshape(height, -1), ((0, 0), (1, 0))).tobytes(),
    )


def convert_gray_to_colour(data: bytes) -> bytes:
    """Convert a grayscale PNG with transparency or 16-bit depth to RGB(A). Return any other file unchanged.

    Spark's image data source drops grayscale alpha and keeps only the low byte of 16-bit grayscale samples.
    PNG filters operate per channel, so the gray bytes can be replicated without decoding the pixels.
    """
    pixel_format = data[24:26]
    if not data.startswith(SIGNATURE) or not (
        pixel_format in ALWAYS_CONVERTED_FORMATS
        or pixel_format == GRAY_8BIT
        and b"tRNS" in data
    ):
        return data
    try:
        width, height, bit_depth, colour_type, _, _, interlaced = struct.unpack_from(
            ">IIBBBBB", data, 16
        )
        offset, idat_payloads, trns_chunks = len(SIGNATURE), [], []
        while (chunk_header := struct.unpack_from(">I4s", data, offset))[1] != b"IEND":
            idat_payloads += [data[offset + 8 : offset + 8 + chunk_header[0]]] * (
                chunk_header[1] == b"IDAT"
            )
            trns_chunks += [b"tRNS" + data[offset + 8 : offset + 10] * 3] * (
                chunk_header == (2, b"tRNS") and colour_type == GRAY
            )
            offset += chunk_header[0] + 12
        stream, converted_passes = (
            np.frombuffer(zlib.decompress(b"".join(idat_payloads)), np.uint8),
            [],
        )
        channels = [0, 0, 0, 1] if colour_type == GRAY_ALPHA else [0, 0, 0]
        for left, top, col_step, row_step in _ADAM7 if interlaced else [(0, 0, 1, 1)]:
            shape = (
                len(range(top, height, row_step)),
                len(range(left, width, col_step)),
                channels[-1] + 1,
                bit_depth // 8,
            )
            if all(shape):
                size = np.prod(shape) + shape[0]
                scanlines, stream = stream[:size].reshape(shape[0], -1), stream[size:]
                samples = (
                    scanlines[:, 1:]
                    .reshape(shape)[:, :, channels]
                    .reshape(shape[0], -1)
                )
                converted_passes.append(
                    np.hstack([scanlines[:, :1], samples]).tobytes()
                )
    except (struct.error, zlib.error, ValueError):
        return data
    return _build_png(
        width,
        height,
        bit_depth,
        colour_type + RGB,
        interlaced,
        b"".join(converted_passes),
        *trns_chunks,
    )
