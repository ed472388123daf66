"""The corrupt files in this module are synthetic test data."""

import numpy as np
import pytest

from tablewright.operators.files import describe_files, describe_images, describe_media
from tablewright.operators.images import augment
from tablewright.sources import image_files
from tablewright.workflows.media import (
    build_tensors,
    catalog_files,
    classify_image_folders,
    resize_images,
)
from tests.helpers import to_pandas, rows, values
from tests.pictures import encode_bmp, png, read_png

RGB = np.random.default_rng(5).integers(0, 256, (5, 7, 3), np.uint8)
JPEG_HEADER = (
    b"\xff\xd8\xff\xe1\x00\x06\xff\xc0ab\xff\xff\xc2\x00\x14\x08\x00\x05\x00\x07\x04"
)


@pytest.fixture
def files(frame):
    schema = "file_name string, created_at timestamp_ntz, file_bytes binary"
    return lambda contents: frame(
        schema, [(name, None, data) for name, data in contents.items()]
    )


def test_detects_file_type_from_content(files):
    expected = {
        b"BM cut": "image",
        b"RIFF\0\0\0\0WAVE": "audio",
        b"ID3": "audio",
        b"\0\0\0\0ftyp": "video",
        b"": "nothing",
        b"a,b\n1,\xff": "nothing",
        b"a\0": "nothing",
        b"\n <!DocType HTML>": "nothing",
        b"a;b,c\r\n\r\n1;2\r\n": "csv",
        b"a\tb\n1\t2": "csv",
        b"a,b\n": "txt",
        b"a,b\n" * 50_000 + b"the last line": "txt",
    }
    metadata_df = describe_files(
        files({str(i): data for i, data in enumerate(expected)})
    )
    assert values(metadata_df, "file_type") == list(expected.values())


def test_image_metadata_tolerates_corrupt_pixels_but_not_truncated_headers(files):
    contents = [png(RGB[..., :2])[:40], png(RGB)[:20], JPEG_HEADER, JPEG_HEADER[:-1]]
    contents += [encode_bmp(RGB), b"BMW" * 20, b"GIF87a\7\0\5\0", b"x"]
    assert rows(
        describe_images(files({str(i): data for i, data in enumerate(contents)})).drop(
            "file_name"
        )
    ) == [
        ("PNG", 7, 5, "LA"),
        ("PNG", None, None, None),
        ("JPEG", 7, 5, "CMYK"),
        ("JPEG", None, None, None),
        ("BMP", 7, 5, "RGB"),
        ("BMP", None, None, None),
        ("GIF", 7, 5, "P"),
    ]


def test_parses_audio_headers(files):
    wav_header = (
        b"RIFF\0\0\0\0WAVELIST\5\0\0\0fmt x\0fmt \x10\0\0\0\1\0\2\0\x22\x56\0\0"
    )
    id3_tag = b"ID3\4\0\0\0\0\1\2" + bytes(130)
    expected = {
        wav_header: (22050, 2),
        id3_tag + b"\xff\xfb\x94\xc0": (48000, 1),
        id3_tag + b"\xff\xe3\x18\x00": (8000, 2),
    }
    corrupt_headers = [
        wav_header[:-1],
        wav_header[:16] + b"\xff" * 4 + wav_header[20:],
        id3_tag + b"\xff\xfb\x9c\xc0",
        id3_tag + b"\xff\xfb",
        b"ID3",
    ]
    metadata_df = describe_media(
        files({str(i): data for i, data in enumerate([*expected, *corrupt_headers])})
    )
    assert rows(metadata_df, "sample_rate", "channels") == [
        *expected.values(),
        *[(None, None)] * 5,
    ]


def test_resize_preserves_grayscale_trns_transparency(spark, frame, files, tmp_path):
    pixels = np.repeat(np.array([10, 200], np.uint8), 128 * 256).reshape(256, 256, 1)
    manifest_df = frame("split string, file_name string", [("test", "a")])
    result_df = resize_images(
        spark,
        manifest_df,
        files({"a": png(pixels, False, b"tRNS\0\x0a")}),
        str(tmp_path),
    )
    assert rows(result_df, "mean_alpha", "mean_red") == [
        pytest.approx((127.5, 100), abs=0.01)
    ]


def test_classifies_images_directly_from_class_folders(spark, tmp_path, reports):
    dark, light = RGB // 4, 255 - RGB // 4
    contents = {
        "tr ain/dark/a+b %20한.txt": png(dark),
        "tr ain/light/deeper/b": encode_bmp(light),
        "tr ain/light/cut": png(light)[:-12],
        "tr ain/other/c": png(light),
        "test/light/gray and alpha": png(light[..., :2]),
        "test/dark/misfiled": png(light),
        "test/dark/text": b"hello",
    }
    for name, data in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(data)
    result_df = classify_image_folders(
        spark, f"{tmp_path}/tr ain", f"{tmp_path}/test", ["light", "dark"], size=8
    )
    assert sorted(rows(result_df, "split", "file_name", "label", "prediction")) == [
        ("test", "gray and alpha", 0, 0),
        ("test", "misfiled", 1, 0),
        ("train", "a+b %20한.txt", 1, 1),
        ("train", "deeper/b", 0, 0),
    ]
    assert reports["image accuracy"] == [{"train": 1, "test": 0.5}]


def test_catalog_includes_empty_files(spark, tmp_path):
    (tmp_path / "in box" / "inner").mkdir(parents=True)
    for name, data in {
        "한 글%20.txt": png(RGB),
        "inner/empty": b"",
        "large": b"x" * 2**18,
    }.items():
        (tmp_path / "in box" / name).write_bytes(data)
    for _ in range(2):
        catalog_df = catalog_files(
            spark, str(tmp_path / "in box"), str(tmp_path / "out")
        )
    assert sorted(rows(catalog_df, "file_name", "file_type", "size_mb")) == [
        ("inner/empty", "nothing", 0),
        ("large", "txt", 0.2),
        ("한 글%20.txt", "image", 0),
    ]


def test_resize_centers_images_on_transparent_square(
    spark, frame, files, tmp_path, monkeypatch
):
    monkeypatch.setattr(image_files, "IMAGES_PER_LISTING", 3)
    contents = {
        "../a.jpg.jpg": encode_bmp(RGB),
        "gray and alpha": png(np.full((128, 512, 2), [200, 51], np.uint8)),
        "deep gray": png(np.full((256, 256, 1), 0x8040, np.uint16)),
        "cut": png(RGB)[:-12],
        "garbled": png(RGB)[:45] + b"?" * 20 + png(RGB)[65:],
        "cut bitmap": encode_bmp(RGB)[:-30],
        "text": b"hello",
    }
    manifest_df = frame(
        "split string, file_name string",
        [("train", name) for name in [*contents, "gone", "gone"]],
    )
    result_pdf = to_pandas(
        resize_images(spark, manifest_df, files(contents), str(tmp_path), size=256),
        "file_name",
    )
    assert result_pdf.status.value_counts().to_dict() == {
        "unreadable": 4,
        "ok": 3,
        "absent": 1,
    }
    gray_alpha_stats = result_pdf.loc[
        "gray and alpha", ["side", "pad_top", "mean_red", "mean_alpha"]
    ]
    assert list(gray_alpha_stats) == pytest.approx([512, 192, 10, 12.75])
    assert result_pdf.mean_blue["deep gray"] == pytest.approx(128, abs=1)

    expected = np.zeros((256, 256, 4))
    expected[125:130, 124:131] = np.dstack([RGB, np.full((5, 7), 255)])
    output_pngs = dict(
        rows(spark.read.parquet(f"{tmp_path}/images/split=train"), "out_name", "png")
    )
    np.testing.assert_array_equal(read_png(output_pngs["../a.jpg.png"]), expected)


@pytest.mark.parametrize("interlaced", [False, True])
def test_resize_preserves_grayscale_alpha_pixels(
    spark, frame, files, tmp_path, interlaced
):
    pixels = RGB[:, :3, :2] | 1
    manifest_df = frame("split string, file_name string", [("test", "a")])
    resize_images(
        spark,
        manifest_df,
        files({"a": png(pixels, interlaced)}),
        str(tmp_path),
        size=256,
    )
    (output_png,) = values(spark.read.parquet(f"{tmp_path}/images"), "png")
    np.testing.assert_array_equal(
        read_png(output_png)[125:130, 126:129], pixels[..., [0, 0, 0, 1]]
    )


def test_builds_no_tensors_when_no_image_is_readable(
    spark, frame, files, tmp_path, reports
):
    manifest_df = frame(
        "split string, file_name string, category int",
        [("train", "text", 1), ("train", "gone", 0)],
    )
    assert (
        rows(
            build_tensors(spark, manifest_df, files({"text": b"hello"}), str(tmp_path))
        )
        == []
    )
    skipped_df = spark.read.json(f"{tmp_path}/skipped")
    assert dict(rows(skipped_df, "file_name", "status")) == {
        "text": "unreadable",
        "gone": "absent",
    }
    assert reports["images"] == [{"ok": 0, "absent": 1, "unreadable": 1}]


def test_augmentation_zooms_and_flips_gradient_image(frame):
    gradient = np.tile(np.arange(16) / 15, 16).tolist()
    tensors_df = frame("id int, pixels array<float>", [(i, gradient) for i in range(8)])
    for row in to_pandas(augment(tensors_df, ["id"])).itertuples():
        scanline = np.clip(7.5 + (np.arange(16) - 7.5) / row.zoom, 0, 15) / 15
        np.testing.assert_allclose(
            row.augmented,
            np.tile(scanline[::-1] if row.flipped else scanline, 16),
            atol=0.002,
        )
