import numpy as np

from tabulith.operators.images import prepare_images
from tabulith.sources.images import (
    read_image_folder,
    filter_readable_images,
    unreadable_images,
)
from tests import bitmaps
from tests.comparing import assert_rows

PIXELS = np.random.default_rng(0).integers(0, 256, (3, 5, 3), dtype=np.uint8)


def assert_images_match_pixels(files_df, expected_count):
    images = prepare_images(filter_readable_images(files_df), 8, 4).collect()
    assert [(image.width, image.height) for image in images] == [
        (5, 3)
    ] * expected_count
    for image in images:
        pixels = np.frombuffer(image.pixels, "<f4").reshape(8, 4, 3)
        np.testing.assert_allclose(
            pixels, bitmaps.resize_image(PIXELS, 8, 4) / 255, atol=1e-6
        )


def test_bmp_layouts_decode_to_same_image(frame):
    layouts = [{}, {"top_down": True}, {"short_header": True}]
    assert_images_match_pixels(
        frame(
            "image_file binary", *[[bitmaps.encode(PIXELS, **opts)] for opts in layouts]
        ),
        3,
    )


def test_read_image_folder_handles_mixed_formats(spark, tmp_path):
    (tmp_path / "hand.bmp").write_bytes(bitmaps.encode(PIXELS))
    (tmp_path / "hand.png").write_bytes(bitmaps.encode_png(PIXELS))
    (tmp_path / "notes.txt").write_text("no image")
    files_df = read_image_folder(spark, str(tmp_path))
    assert_images_match_pixels(files_df, 2)
    assert [
        row.path.rpartition("/")[2] for row in unreadable_images(files_df).collect()
    ] == ["notes.txt"]


def test_unreadable_files_are_reported(frame):
    valid_bmp = bitmaps.encode(PIXELS)
    # Synthetic test files, deliberately corrupted.
    cases = [
        (None, "missing"),
        (b"", "not_bmp"),
        (b"BM", "cut_off"),
        (valid_bmp[:30], "cut_off"),
        (valid_bmp[:-1], "cut_off"),
        (valid_bmp[:18] + b"\xff\xff\xff\x7f" * 2 + valid_bmp[26:], "cut_off"),
        (bitmaps.encode(PIXELS, bits=8), "unsupported"),
    ]
    files_df = frame("image_file binary, expected string", *cases)
    assert_rows(unreadable_images(files_df), [(reason, reason) for _, reason in cases])
    assert filter_readable_images(files_df).isEmpty()
