"""Test reading, decoding and feature extraction for image files."""

import struct
import zlib

import numpy as np
import pytest
from featureworks.queries import streams
from tests import slow_images
from tests.slow_images import read_png, write_png
from tests.support import collect_by_key, read_records, write_files

NOISE_PIXELS = np.random.default_rng(3).integers(256, size=(9, 13, 4), dtype=np.uint8)
SAMPLE_PNG = write_png(NOISE_PIXELS[:, :, :3])


def make_solid_jpeg(luma, cb, cr):
    """Build a baseline JPEG containing one 8x8 block of a solid YCbCr colour."""

    def make_segment(marker, payload):
        return struct.pack(">BBH", 0xFF, marker, len(payload) + 2) + payload

    bits = ""
    for level in (luma - 128, cb - 128, cr - 128):
        size = abs(level).bit_length()
        bits += f"{size:04b}{level if level > 0 else level + 2**size - 1:0{size}b}0"
    bits += "1" * (-len(bits) % 8)
    parts = [
        make_segment(0xDB, bytes([0] + [8] * 64)),
        make_segment(
            0xC0, bytes([8, 0, 8, 0, 8, 3, 1, 0x11, 0, 2, 0x11, 0, 3, 0x11, 0])
        ),
        make_segment(0xC4, bytes([0x00, 0, 0, 0, 12] + [0] * 12 + list(range(12)))),
        make_segment(0xC4, bytes([0x10, 1] + [0] * 16)),
        make_segment(0xDA, bytes([3, 1, 0, 2, 0, 3, 0, 0, 63, 0])),
        int(bits, 2).to_bytes(len(bits) // 8).replace(b"\xff", b"\xff\0"),
    ]
    return b"\xff\xd8" + b"".join(parts) + b"\xff\xd9"


def is_readable(content):
    return content.endswith((b"\xff\xd9", b"IEND\xaeB`\x82"))


def label_from_path(path):
    parts = [part for part in path.split("/") if part]
    return parts[-2] if len(parts) > 2 else None


def assert_descriptor_matches(row, path, content):
    status_if_readable = "ok" if label_from_path(path) else "unlabelled"
    status = (
        "removed"
        if content is None
        else status_if_readable if is_readable(content) else "unreadable"
    )
    assert (row["label"], row["status"]) == (label_from_path(path), status)
    assert row["n_features"] == (8100 if status == "ok" else None)
    if status != "ok":
        assert row["feature_sum"] is None
    elif (image := read_png(content)) is not None:
        _, foreground_mask, masked_image = slow_images.remove_background(
            slow_images.resize(image)
        )
        assert row.get("kept_pixels", foreground_mask.sum()) == foreground_mask.sum()
        assert row["feature_sum"] == pytest.approx(
            slow_images.compute_hog(masked_image).sum(), rel=1e-6
        )


def make_png_chunk(chunk_type, data):
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def make_jpeg_with_declared_size(height, width):
    return make_solid_jpeg(100, 90, 170).replace(
        struct.pack(">BHH", 8, 8, 8), struct.pack(">BHH", 8, height, width)
    )


@pytest.fixture
def tree(tmp_path):
    contents = {
        "Photos/A/_first.png": SAMPLE_PNG,
        "Photos/A/.second.gz": SAMPLE_PNG,
        "Photos/_deep/é 1/B b+%20/x: [y].JPG": make_solid_jpeg(100, 90, 170),
        "Photos/loose.png": SAMPLE_PNG,
        "Photos/A/empty.png": b"",
    }
    write_files(tmp_path, contents)
    (tmp_path / "Photos/nothing here").mkdir()
    return str(tmp_path / "Photos"), contents


def test_stream_extracts_features_once_per_upload(spark, tables):
    uploads = {row["upload_id"]: row for row in read_records(tables, "leaf_uploads")}
    descriptors = collect_by_key(
        streams.stream_leaf_features(spark, tables), "upload_id"
    )
    assert descriptors.keys() == uploads.keys()
    for upload_id, row in descriptors.items():
        assert_descriptor_matches(
            row, uploads[upload_id]["file_path"], uploads[upload_id]["content"]
        )
