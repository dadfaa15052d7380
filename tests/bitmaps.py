"""Unoptimised reference implementations for testing the library's image processing."""

import struct
import zlib

import numpy as np


def encode(
    pixels: np.ndarray,
    *,
    top_down: bool = False,
    bits: int = 24,
    short_header: bool = False
) -> bytes:
    height, width, _ = pixels.shape
    scanlines = [
        row.tobytes() + bytes(-3 * width % 4)
        for row in (pixels if top_down else pixels[::-1])
    ]
    if short_header:
        header = struct.pack("<IHHHH", 12, width, height, 1, bits)
    else:
        header = struct.pack(
            "<IiiHH24x", 40, width, -height if top_down else height, 1, bits
        )
    body = header + b"".join(scanlines)
    return struct.pack("<2sI4xI", b"BM", 14 + len(body), 14 + len(header)) + body


def encode_png(pixels: np.ndarray) -> bytes:
    chunks = [
        b"IHDR" + struct.pack(">IIBB3x", pixels.shape[1], pixels.shape[0], 8, 2),
        b"IDAT"
        + zlib.compress(b"".join(b"\0" + row[:, ::-1].tobytes() for row in pixels)),
        b"IEND",
    ]
    framed_chunks = [
        (len(chunk) - 4).to_bytes(4) + chunk + zlib.crc32(chunk).to_bytes(4)
        for chunk in chunks
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed_chunks)


def decode(data: bytes | None) -> np.ndarray | None:
    if data is None or len(data) < 54 or data[:2] != b"BM":
        return None
    offset, _, width, height = struct.unpack_from("<IIii", data, 10)
    stride = 3 * width + -3 * width % 4
    if len(data) < offset + stride * abs(height):
        return None
    scanlines = [
        list(data[offset + row * stride :][: 3 * width]) for row in range(abs(height))
    ]
    return np.array(scanlines if height < 0 else scanlines[::-1]).reshape(
        abs(height), width, 3
    )


def resize_image(pixels: np.ndarray, height: int, width: int) -> np.ndarray:
    def resample(values: np.ndarray, size: int) -> np.ndarray:
        return np.interp(
            (np.arange(size) + 0.5) * len(values) / size - 0.5,
            np.arange(len(values)),
            values,
        )

    return np.apply_along_axis(
        resample, 1, np.apply_along_axis(resample, 0, pixels, height), width
    )
