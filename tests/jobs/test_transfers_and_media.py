import io
import json
import math
import wave

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from tablewright.jobs import media, transfers
from tests.helpers import load, to_pandas
from tests.pictures import read_png, read_with_java


def test_json_export_round_trips(spark, data_dir):
    result = (
        transfers.vibration_json_export(spark, data_dir)
        .toArrow()
        .sort_by("record_id")
        .to_pylist()
    )
    source = (
        pq.read_table(f"{data_dir}/vibration_readings.parquet")
        .sort_by("record_id")
        .to_pylist()
    )
    for row, record in zip(result, source, strict=True):
        document = json.loads(row.pop("document"))
        timestamp = record["measured_at"]
        if record["velocity"] is not None and not math.isfinite(record["velocity"]):
            record["velocity"] = None
        assert row == record and list(document) == list(record)
        assert document == record | {
            "measured_at": timestamp and timestamp.isoformat(timespec="microseconds")
        }


def content_type(data: bytes) -> str:
    if data.startswith(
        (b"\x89PNG\r\n\x1a\n", b"\xff\xd8\xff", b"GIF87a", b"GIF89a", b"BM")
    ):
        return "image"
    if data.startswith(b"ID3") or (data[:4], data[8:12]) == (b"RIFF", b"WAVE"):
        return "audio"
    if data[4:8] == b"ftyp":
        return "video"
    is_html = data.lstrip().lower().startswith((b"<html", b"<!doctype html"))
    if (
        not data
        or is_html
        or b"\0" in data
        or data.decode(errors="ignore").encode() != data
    ):
        return "nothing"
    lines = [line for line in data.replace(b"\r\n", b"\n").split(b"\n") if line]
    delimiter_counts = [
        {line.count(delimiter) for line in lines} for delimiter in b",;\t"
    ]
    return (
        "csv"
        if len(lines) > 1
        and any(len(counts) == 1 and counts != {0} for counts in delimiter_counts)
        else "txt"
    )


def test_file_catalog(spark, data_dir):
    result = to_pandas(media.file_catalog(spark, data_dir), "file_name")
    files = load(data_dir, "media_files")
    assert result.catalog_id.is_unique and (result.catalog_id > 0).all()
    assert (result.file_type == files.file_bytes.map(content_type)).all()
    assert (
        result.size_mb == files.file_bytes.map(lambda data: round(len(data) / 2**20, 1))
    ).all()
    assert (result.created == files.created_at.dt.strftime("%Y-%m-%d %H:%M:%S")).all()


def test_file_metadata_catalog(spark, large_data_dir, tmp_path):
    result = to_pandas(
        media.file_metadata_catalog(spark, large_data_dir, str(tmp_path)), "file_name"
    )
    files = load(large_data_dir, "media_files")
    assert (result.file_type == files.file_bytes.map(content_type)).all()
    assert (result.created_at == files.created_at).all()
    assert (result.image_format.notna() == (result.file_type == "image")).all()
    assert result.sample_rate[result.file_type != "audio"].isna().all()
    assert result.sample_rate[result.file_type == "audio"].notna().mean() > 0.9
    for name, data in files.file_bytes[
        files.file_bytes.map(lambda data: data[8:12] == b"WAVE")
    ].items():
        with wave.open(io.BytesIO(data)) as wav:
            assert (result.sample_rate[name], result.channels[name]) == (
                wav.getframerate(),
                wav.getnchannels(),
            )
    assert len(pd.read_parquet(tmp_path / "metadata")) == len(files)


def test_resized_images_match_source_headers_and_pixels(spark, data_dir, tmp_path):
    result = to_pandas(
        media.image_square_resize(spark, data_dir, str(tmp_path)), "file_name"
    )
    files = load(data_dir, "media_files").file_bytes
    manifest = load(data_dir, "image_manifest")
    assert len(result) == len(set(manifest.split.items()))
    assert ((result.status == "absent") == ~result.index.isin(files.index)).all()
    assert (
        result[result.status != "ok"]
        .drop(columns=["split", "status"])
        .isna()
        .all()
        .all()
    )

    valid = result[result.status == "ok"].join(
        to_pandas(media.image_metadata(spark, data_dir), "file_name")
    )
    assert set(valid.image_format) == {"PNG", "JPEG", "GIF", "BMP"}
    assert (valid.side == valid[["width", "height"]].max(axis=1).clip(lower=256)).all()
    assert (valid.pad_left == (valid.side - valid.width) // 2).all() and (
        valid.pad_top == (valid.side - valid.height) // 2
    ).all()
    for name, row in valid.iterrows():
        rgba = 1.0 * (
            read_png(files[name])
            if row.image_format == "PNG"
            else read_with_java(spark, files[name])
        )
        rgba[..., :3] *= rgba[..., 3:] / 255
        channel_means = [row.mean_red, row.mean_green, row.mean_blue, row.mean_alpha]
        np.testing.assert_allclose(
            channel_means, rgba.sum(axis=(0, 1)) / row.side**2, atol=1e-3
        )

    stored = pd.read_parquet(tmp_path / "images")
    assert sorted(zip(stored.split, stored.out_name)) == sorted(
        zip(valid.split, valid.out_name)
    )
    assert (
        read_png(stored.png[0]).shape == (255, 255, 4)
        and not stored.out_name.str.endswith(".jpg").any()
    )


def test_image_tensors_sample_source_pixels(spark, data_dir, reports):
    result = to_pandas(media.image_tensors(spark, data_dir))
    files = load(data_dir, "media_files").file_bytes
    assert result.shear.abs().max() <= 0.15 and result.zoom.between(0.8, 1.2).all()
    assert 0.3 < result.flipped.mean() < 0.7
    assert reports["images"][0]["ok"] == len(result)
    for row in result.itertuples():
        if files[row.file_name].startswith(b"\x89PNG"):
            gray = read_png(files[row.file_name])[..., :3] @ [0.299, 0.587, 0.114] / 255
            row_indices, col_indices = (
                ((np.arange(64) + 0.5) * length / 64).astype(int)
                for length in gray.shape
            )
            np.testing.assert_allclose(
                row.pixels, gray[row_indices][:, col_indices].ravel(), atol=1e-6
            )
