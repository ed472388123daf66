"""Basic PNG and BMP encoding and decoding helpers, independent of the library under test."""

import struct
import zlib

import numpy as np

COLOUR_TYPES = {1: 0, 2: 4, 3: 2, 4: 6}


def png(
    samples: np.ndarray, interlaced: bool = False, *ancillary_chunks: bytes
) -> bytes:
    """Encode a (height, width, channels) array as an 8- or 16-bit PNG, using the Sub filter on every scanline."""
    height, width, channels = samples.shape
    raw = samples.astype(samples.dtype.newbyteorder(">")).view(np.uint8)
    passes = [
        raw[::8, ::8],
        raw[::8, 4::8],
        raw[4::8, ::4],
        raw[::4, 2::4],
        raw[2::4, ::2],
        raw[::2, 1::2],
        raw[1::2],
    ]
    rows = [
        row
        for subimage in (passes if interlaced else [raw])
        for row in subimage
        if row.size
    ]
    scanlines = b"".join(
        b"\1" + np.diff(row, axis=0, prepend=np.uint8(0)).tobytes() for row in rows
    )
    header = struct.pack(
        ">IIBBBBB",
        width,
        height,
        8 * samples.itemsize,
        COLOUR_TYPES[channels],
        0,
        0,
        interlaced,
    )
    chunks = [
        b"IHDR" + header,
        *ancillary_chunks,
        b"IDAT" + zlib.compress(scanlines),
        b"IEND",
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        (len(c) - 4).to_bytes(4) + c + zlib.crc32(c).to_bytes(4) for c in chunks
    )


def encode_bmp(rgb: np.ndarray) -> bytes:
    height, width, _ = rgb.shape
    body = b"".join(row[:, ::-1].tobytes() + bytes(-3 * width % 4) for row in rgb[::-1])
    return (
        b"BM"
        + struct.pack("<IIIIiiHH24x", 54 + len(body), 0, 54, 40, width, height, 1, 24)
        + body
    )


def read_png(data: bytes) -> np.ndarray:
    """Decode an 8-bit, non-interlaced PNG to RGBA pixels."""
    chunks, offset = {}, 8
    while offset < len(data):
        size, chunk_type = struct.unpack_from(">I4s", data, offset)
        chunks[chunk_type] = (
            chunks.get(chunk_type, b"") + data[offset + 8 : offset + 8 + size]
        )
        offset += size + 12
    width, height, _, colour_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, -1
    )
    padded = np.pad(
        scanlines[:, 1:].reshape(height, width, -1).astype(int),
        ((1, 0), (1, 0), (0, 0)),
    )
    # A pixel depends on those to its left and above it, so each anti-diagonal can be unfiltered in one step.
    for diagonal in range(2, height + width + 1):
        y = np.arange(max(1, diagonal - width), min(height, diagonal - 1) + 1)
        x = diagonal - y
        left, up, upper_left = neighbours = np.array(
            [padded[y, x - 1], padded[y - 1, x], padded[y - 1, x - 1]]
        )
        paeth = np.choose(
            np.abs(left + up - upper_left - neighbours).argmin(axis=0), neighbours
        )
        padded[y, x] = (
            padded[y, x]
            + np.choose(scanlines[y - 1, :1], [0, left, up, (left + up) // 2, paeth])
        ) % 256
    samples = padded[1:, 1:]
    if colour_type == 3:
        samples = np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[
            samples[..., 0]
        ]
    with_alpha = np.dstack([samples, np.full((height, width), 255)])
    return with_alpha[..., [0, 0, 0, 1] if samples.shape[2] < 3 else [0, 1, 2, 3]]


def read_with_java(spark, data: bytes) -> np.ndarray:
    """Decode a JPEG, GIF or BMP to RGBA pixels with Java ImageIO, bypassing Spark's image data source."""
    jvm = spark._jvm
    image = jvm.javax.imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(data))
    image_class = jvm.java.awt.image.BufferedImage
    if image.getType() in (image_class.TYPE_BYTE_INDEXED, image_class.TYPE_BYTE_BINARY):
        image = image.getColorModel().convertToIntDiscrete(image.getRaster(), True)
    png_stream = jvm.java.io.ByteArrayOutputStream()
    jvm.javax.imageio.ImageIO.write(image, "png", png_stream)
    return read_png(bytes(png_stream.toByteArray()))
