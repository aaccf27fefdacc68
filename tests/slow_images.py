"""Reference implementations of the image operations, plus a minimal PNG encoder and decoder."""

import math
import struct
import zlib
from fractions import Fraction
from itertools import product

import numpy as np


def decode_bgr(row):
    """Decode a raster row into a BGR image, or return None if the row is invalid."""
    height, width, channels, pixels = (
        row[name] for name in ("height", "width", "channels", "pixels")
    )
    if (
        None in (height, width, channels, pixels)
        or min(height, width) < 1
        or channels not in (1, 3, 4)
    ):
        return None
    if len(pixels) != height * width * channels:
        return None
    return np.array(list(pixels), np.uint8).reshape(height, width, -1)[
        :, :, [0, 0, 0] if channels == 1 else [0, 1, 2]
    ]


def resize(image):
    def interpolation_weights(size):
        positions = np.clip((np.arange(64) + 0.5) * size / 64 - 0.5, 0, size - 1)
        return np.maximum(0, 1 - np.abs(positions[:, None] - np.arange(size)))

    planes = [
        interpolation_weights(image.shape[0])
        @ image[:, :, channel]
        @ interpolation_weights(image.shape[1]).T
        for channel in range(3)
    ]
    return np.floor(np.dstack(planes) + 0.5).astype(np.uint8)


def to_lab(image):
    def convert(colour):
        b, g, r = (
            ((v / 255 + 0.055) / 1.055) ** 2.4 if v / 255 > 0.04045 else v / 255 / 12.92
            for v in colour
        )
        x = (0.412453 * r + 0.357580 * g + 0.180423 * b) / 0.950456
        y = 0.212671 * r + 0.715160 * g + 0.072169 * b
        z = (0.019334 * r + 0.119193 * g + 0.950227 * b) / 1.088754
        x, y, z = (
            math.cbrt(t) if t > 0.008856 else 7.787 * t + 16 / 116 for t in (x, y, z)
        )
        lab = (116 * y - 16) * 255 / 100, 500 * (x - y) + 128, 200 * (y - z) + 128
        return [min(max(math.floor(value + 0.5), 0), 255) for value in lab]

    colours, inverse_indices = np.unique(
        image.reshape(-1, 3), axis=0, return_inverse=True
    )
    return np.array([convert(colour) for colour in colours.tolist()], np.uint8)[
        inverse_indices
    ].reshape(image.shape)


def otsu(channel):
    def between_class_variance(threshold):
        low = channel[channel <= threshold]
        high = channel[channel > threshold]
        if not (low.size and high.size):
            return 0
        return (
            low.size
            * high.size
            * (
                Fraction(int(low.sum()), low.size)
                - Fraction(int(high.sum()), high.size)
            )
            ** 2
        )

    return max(range(256), key=between_class_variance)


def remove_background(image):
    """Return the Otsu threshold, the foreground mask and the image with its background zeroed."""
    channel = to_lab(image)[:, :, 1]
    threshold = otsu(channel)
    return (
        threshold,
        channel <= threshold,
        np.where((channel <= threshold)[:, :, None], image, 0).astype(np.uint8),
    )


def compute_hog(image):
    padded = np.pad(image.astype(int), [(1, 1), (1, 1), (0, 0)], "reflect")
    gradients = (
        padded[1:-1, 2:]
        - padded[1:-1, :-2]
        + 1j * (padded[2:, 1:-1] - padded[:-2, 1:-1])
    )
    max_gradients = np.take_along_axis(
        gradients,
        (gradients.real**2 + gradients.imag**2).argmax(axis=2, keepdims=True),
        axis=2,
    )
    angle_diffs = np.abs(
        np.angle(max_gradients, deg=True) % 180 - np.arange(10, 180, 20)
    )
    votes = np.abs(max_gradients) * np.maximum(
        0, 1 - np.minimum(angle_diffs, 180 - angle_diffs) / 20
    )

    axis_weights = [
        [
            math.exp(-((u - 8) ** 2) / 32) * max(0, 1 - abs(u - 3.5 - 8 * c) / 8)
            for u in range(16)
        ]
        for c in (0, 1)
    ]
    weights = np.array(
        [
            np.outer(y_weights, x_weights).ravel()
            for y_weights, x_weights in product(axis_weights, repeat=2)
        ]
    )
    features = []
    for window_y, window_x, block_y, block_x in product(
        range(0, 40, 8), range(0, 40, 8), (0, 8, 16), (0, 8, 16)
    ):
        top, left = window_y + block_y, window_x + block_x
        histogram = (
            weights @ votes[top : top + 16, left : left + 16].reshape(256, 9)
        ).ravel()
        clipped = np.minimum(histogram / (np.linalg.norm(histogram) + 3.6), 0.2)
        features.extend(clipped / (np.linalg.norm(clipped) + 0.001))
    return np.array(features)


def write_png(samples, palette=None):
    """Encode 8- or 16-bit grey, grey-alpha, RGB or RGBA samples, or palette indices, as a PNG."""

    def encode_chunk(chunk_type, data):
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    height, width, channels = samples.shape
    colour_type = 3 if palette is not None else {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    scanlines = b"".join(
        b"\0" + scanline.astype(scanline.dtype.newbyteorder(">")).tobytes()
        for scanline in samples
    )
    header = encode_chunk(
        b"IHDR",
        struct.pack(">IIBBxxx", width, height, 8 * samples.itemsize, colour_type),
    )
    palette_chunk = b"" if palette is None else encode_chunk(b"PLTE", palette.tobytes())
    return (
        b"\x89PNG\r\n\x1a\n"
        + header
        + palette_chunk
        + encode_chunk(b"IDAT", zlib.compress(scanlines))
        + encode_chunk(b"IEND", b"")
    )


def read_png(content):
    """Decode an 8-bit PNG into a BGR image, or return None if the content is truncated or not a PNG."""
    if not (content.startswith(b"\x89PNG") and content[-8:-4] == b"IEND"):
        return None
    chunks, offset = {}, 8
    while offset < len(content):
        length, chunk_type = struct.unpack(">I4s", content[offset : offset + 8])
        chunks[chunk_type] = (
            chunks.get(chunk_type, b"") + content[offset + 8 : offset + 8 + length]
        )
        offset += length + 12
    width, height, _, colour_type = struct.unpack(">IIBBxxx", chunks[b"IHDR"])
    channels = {0: 1, 2: 3, 3: 1, 6: 4}[colour_type]
    scanlines = [[0] * (channels + channels * width)]
    for filter_type, *filtered in (
        np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8)
        .reshape(height, -1)
        .tolist()
    ):
        scanline = [0] * channels
        for i, value in enumerate(filtered):
            left, up, upper_left = (
                scanline[i],
                scanlines[-1][i + channels],
                scanlines[-1][i],
            )
            paeth = filter_type == 4 and min(
                (left, up, upper_left),
                key=lambda predictor: abs(left + up - upper_left - predictor),
            )
            scanline.append(
                (value + (0, left, up, (left + up) // 2, paeth)[filter_type]) % 256
            )
        scanlines.append(scanline)
    samples = np.array(scanlines, np.uint8)[1:, channels:].reshape(
        height, width, channels
    )
    if colour_type == 3:
        samples = np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[
            samples[:, :, 0]
        ]
    return samples[:, :, [0, 0, 0] if colour_type == 0 else [2, 1, 0]]
