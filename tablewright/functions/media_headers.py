"""Image and audio header parsing using Spark's built-in functions.

If any field is truncated or invalid, the whole result is null.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.expressions import bind
from tablewright.functions.file_content import image_format

# Colour modes by PNG colour type and by number of JPEG components.
_PNG_MODES = {0: "L", 2: "RGB", 3: "P", 4: "LA", 6: "RGBA"}
_JPEG_MODES = {1: "L", 3: "RGB", 4: "CMYK"}
# JPEG start-of-frame markers, standalone markers (no length field), and markers that end the headers.
_JPEG_SOF_MARKERS = sorted(set(range(0xFFC0, 0xFFD0)) - {0xFFC4, 0xFFC8, 0xFFCC})
_JPEG_STANDALONE_MARKERS = [0xFF01, *range(0xFFD0, 0xFFD9)]
_JPEG_STOP_MARKERS = [0xFFD9, 0xFFDA]
# MPEG-1 audio sample rates by index, and the sample rate divisor for each version code.
_MPEG_SAMPLE_RATES = {0: 44100, 1: 48000, 2: 32000}
_MPEG_DIVISORS = {0: 4, 2: 2, 3: 1}
_MAX_INT32 = 2**31 - 1


def _read_bytes(data: Column, offset: Column | int, size: int) -> Column:
    start = F.lit(offset).cast("long")
    return F.when(
        start + size <= F.length(data), data.substr(start.cast("int") + 1, F.lit(size))
    )


def _read_big_endian(data: Column, offset: Column | int, size: int) -> Column:
    return F.conv(F.hex(_read_bytes(data, offset, size)), 16, 10).cast("long")


def _read_little_endian(data: Column, offset: Column | int, size: int) -> Column:
    swapped = F.regexp_replace(
        F.hex(_read_bytes(data, offset, size)), "(..)" * size, "$4$3$2$1"[-2 * size :]
    )
    return F.conv(swapped, 16, 10).cast("long")


def _lookup_code(code: Column, mapping: dict) -> Column:
    return F.get(
        F.lit([mapping.get(key) for key in range(max(mapping) + 1)]), code.cast("int")
    )


def _scan_records(
    start: int, max_steps: Column, advance: Callable[[Column], Column]
) -> Column:
    """Scan consecutive records until ``advance`` returns null, and return the final offset."""
    # A negated offset marks the scan as finished, so the remaining iterations short-circuit.
    final_offset = F.aggregate(
        F.array_repeat(F.lit(True), max_steps.cast("int")),
        F.lit(start).cast("long"),
        lambda offset, _: F.when(offset < 0, offset).otherwise(
            F.coalesce(advance(offset), -offset)
        ),
    )
    return F.abs(final_offset)


def _image_struct(width: Column, height: Column, mode: Column) -> Column:
    return F.struct(
        width.alias("width"), height.alias("height"), mode.alias("colour_mode")
    )


def _parse_png_header(data: Column) -> Column:
    mode = F.when(
        _read_bytes(data, 12, 4) == b"IHDR",
        _lookup_code(_read_big_endian(data, 25, 1), _PNG_MODES),
    )
    return _image_struct(
        _read_big_endian(data, 16, 4), _read_big_endian(data, 20, 4), mode
    )


def _parse_gif_header(data: Column) -> Column:
    return _image_struct(
        _read_little_endian(data, 6, 2), _read_little_endian(data, 8, 2), F.lit("P")
    )


def _parse_bmp_header(data: Column) -> Column:
    def infer_mode(bit_depth: Column) -> Column:
        has_masks = header_size.isin(56, 108, 124) & bit_depth.isin(16, 32)
        mask_mode = _lookup_code(
            F.signum(_read_little_endian(data, 66, 4)), {0: "RGB", 1: "RGBA"}
        )
        return (
            F.when(bit_depth.isin(1, 2, 4, 8), "P")
            .when(has_masks, mask_mode)
            .when(bit_depth.isin(16, 24, 32), "RGB")
        )

    header_size = _read_little_endian(data, 14, 4)
    height = _read_little_endian(data, 22, 4)
    core_header = _image_struct(
        _read_little_endian(data, 18, 2),
        _read_little_endian(data, 20, 2),
        infer_mode(_read_little_endian(data, 24, 2)),
    )
    # A negative height indicates a top-down bitmap.
    info_header = _image_struct(
        _read_little_endian(data, 18, 4),
        F.least(height, 2**32 - height),
        infer_mode(_read_little_endian(data, 28, 2)),
    )
    return F.when(header_size == 12, core_header).when(
        header_size.isin(40, 52, 56, 64, 108, 124), info_header
    )


def _parse_jpeg_header(data: Column) -> Column:
    def skip_segment(offset: Column) -> Column:
        marker = _read_big_endian(data, offset, 2)
        has_length = (marker >= 0xFF00) & ~marker.isin(
            _JPEG_SOF_MARKERS + _JPEG_STOP_MARKERS
        )
        fixed_size = F.when(marker == 0xFFFF, 1).when(
            marker.isin(_JPEG_STANDALONE_MARKERS), 2
        )
        return offset + fixed_size.when(
            has_length, 2 + _read_big_endian(data, offset + 2, 2)
        )

    def parse_frame(offset: Column) -> Column:
        mode = F.when(
            _read_big_endian(data, offset, 2).isin(_JPEG_SOF_MARKERS),
            _lookup_code(_read_big_endian(data, offset + 9, 1), _JPEG_MODES),
        )
        return _image_struct(
            _read_big_endian(data, offset + 7, 2),
            _read_big_endian(data, offset + 5, 2),
            mode,
        )

    max_markers = F.regexp_count(F.decode(data, "ISO-8859-1"), F.lit("\xff"))
    return bind(_scan_records(2, max_markers, skip_segment), parse_frame)


def parse_image_header(data: Column) -> Column:
    """Extract ``width``, ``height`` and ``colour_mode`` from a PNG, JPEG, GIF or BMP header."""

    def validate_header(header: Column) -> Column:
        has_valid_size = header["width"].between(1, _MAX_INT32) & header[
            "height"
        ].between(1, _MAX_INT32)
        typed_header = header.cast(
            "struct<width: int, height: int, colour_mode: string>"
        )
        return F.when(has_valid_size & header["colour_mode"].isNotNull(), typed_header)

    parsers = {
        "PNG": _parse_png_header,
        "JPEG": _parse_jpeg_header,
        "GIF": _parse_gif_header,
        "BMP": _parse_bmp_header,
    }
    return bind(
        F.coalesce(
            *(
                F.when(image_format(data) == name, parse(data))
                for name, parse in parsers.items()
            )
        ),
        validate_header,
    )


def _audio_struct(sample_rate: Column, channels: Column) -> Column:
    fields = F.struct(
        sample_rate.cast("int").alias("sample_rate"),
        channels.cast("int").alias("channels"),
    )
    return F.when(sample_rate.between(1, _MAX_INT32) & (channels > 0), fields)


def _parse_wave_header(data: Column) -> Column:
    def skip_chunk(offset: Column) -> Column:
        size = _read_little_endian(data, offset + 4, 4)
        return F.when(
            _read_bytes(data, offset, 4) != b"fmt ", offset + 8 + size + size % 2
        )

    def parse_fmt_chunk(offset: Column) -> Column:
        is_fmt_chunk = (_read_bytes(data, offset, 4) == b"fmt ") & (
            _read_little_endian(data, offset + 4, 4) >= 8
        )
        return F.when(
            is_fmt_chunk,
            _audio_struct(
                _read_little_endian(data, offset + 12, 4),
                _read_little_endian(data, offset + 10, 2),
            ),
        )

    max_offset = F.length(data) - F.length(
        F.substring_index(F.decode(data, "ISO-8859-1"), "fmt ", -1)
    )
    return bind(_scan_records(12, max_offset / 8, skip_chunk), parse_fmt_chunk)


def _parse_id3_mpeg_header(data: Column) -> Column:
    def parse_frame(header: Column) -> Column:
        def read_bits(lowest_bit: int, num_bits: int) -> Column:
            return F.shiftright(header, lowest_bit) % (1 << num_bits)

        sample_rate = _lookup_code(read_bits(10, 2), _MPEG_SAMPLE_RATES) / _lookup_code(
            read_bits(19, 2), _MPEG_DIVISORS
        )
        has_sync = read_bits(21, 11) == 0x7FF
        has_layer = read_bits(17, 2) != 0
        has_bit_rate = read_bits(12, 4) != 15
        return F.when(
            has_sync & has_layer & has_bit_rate,
            _audio_struct(sample_rate, F.when(read_bits(6, 2) == 3, 1).otherwise(2)),
        )

    # The ID3 tag size is a synchsafe integer (seven bits per byte) that excludes the header and optional footer.
    tag_size = sum(_read_big_endian(data, 9 - i, 1) % 128 * 128**i for i in range(4))
    footer_size = F.shiftright(_read_big_endian(data, 5, 1), 4) % 2 * 10
    return bind(_read_big_endian(data, 10 + tag_size + footer_size, 4), parse_frame)


def parse_audio_header(data: Column) -> Column:
    """Extract ``sample_rate`` (Hz) and ``channels`` from a WAVE file or MPEG audio with a leading ID3 tag."""
    is_wave = (_read_bytes(data, 0, 4) == b"RIFF") & (
        _read_bytes(data, 8, 4) == b"WAVE"
    )
    return F.when(_read_bytes(data, 0, 3) == b"ID3", _parse_id3_mpeg_header(data)).when(
        is_wave, _parse_wave_header(data)
    )
