"""Pixel operations on a single image, represented as a ``height x width x 3`` array of BGR bytes."""

from __future__ import annotations

import functools
from fractions import Fraction

import numpy as np

# The sRGB transfer curve, and for X, Y and Z the weights of R, G and B followed by the D65 white point.
_LEVELS = np.arange(256)
_SRGB_TO_LINEAR = np.where(
    _LEVELS / 255 > 0.04045,
    ((_LEVELS / 255 + 0.055) / 1.055) ** 2.4,
    _LEVELS / 255 / 12.92,
)
_X_COEFFICIENTS = (0.412453, 0.357580, 0.180423, 0.950456)
_Y_COEFFICIENTS = (0.212671, 0.715160, 0.072169, 1.0)
_Z_COEFFICIENTS = (0.019334, 0.119193, 0.950227, 1.088754)


def as_bgr(pixels: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """Convert raw bytes to a BGR image. Greyscale is replicated across all three channels and alpha is dropped."""
    image = np.frombuffer(pixels, np.uint8).reshape(height, width, channels)
    return image.repeat(3, axis=2) if channels == 1 else image[:, :, :3]


@functools.lru_cache(maxsize=1024)
def _bilinear_taps(
    source: int, target: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lower and upper source index for each target index, and the upper's weight scaled by ``2 * target``."""
    centres = np.clip(
        (2 * np.arange(target) + 1) * source - target, 0, 2 * target * (source - 1)
    )
    lower_idx, weight = np.divmod(centres, 2 * target)
    return lower_idx, np.minimum(lower_idx + 1, source - 1), weight


def resize(image: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize with bilinear interpolation, using integer arithmetic for exact round-half-up behaviour."""
    top, bottom, y_weight = _bilinear_taps(image.shape[0], height)
    left, right, x_weight = _bilinear_taps(image.shape[1], width)
    y_weight = y_weight[:, None, None]
    x_weight = x_weight.repeat(3).reshape(width, 3)
    rows = image[top] * (2 * height - y_weight) + image[bottom] * y_weight
    weighted_sum = (
        rows.take(left, axis=1) * (2 * width - x_weight)
        + rows.take(right, axis=1) * x_weight
    )
    return ((weighted_sum + 2 * height * width) // (4 * height * width)).astype(
        np.uint8
    )


def _lab_terms(image: np.ndarray, *coefficients: tuple[float, ...]) -> list[np.ndarray]:
    blue, green, red = (
        _SRGB_TO_LINEAR.take(image[:, :, channel]) for channel in range(3)
    )
    ratios = [
        (r * red + g * green + b * blue) / white for r, g, b, white in coefficients
    ]
    return [
        np.where(ratio > 0.008856, np.cbrt(ratio), 7.787 * ratio + 16 / 116)
        for ratio in ratios
    ]


def _to_uint8(values: np.ndarray) -> np.ndarray:
    return np.clip(values + 0.5, 0, 255).astype(np.uint8)


def to_lab(image: np.ndarray) -> np.ndarray:
    """Convert to 8-bit CIELAB, with lightness scaled to 0..255 and the a and b channels offset by 128."""
    x, y, z = _lab_terms(image, _X_COEFFICIENTS, _Y_COEFFICIENTS, _Z_COEFFICIENTS)
    channels = (116 * y - 16) * 255 / 100, 500 * (x - y) + 128, 200 * (y - z) + 128
    return np.stack([_to_uint8(channel) for channel in channels], axis=2)


def lab_a_channel(image: np.ndarray) -> np.ndarray:
    """Compute only the a channel of :func:`to_lab`. Values below 128 are green and values above are red."""
    x, y = _lab_terms(image, _X_COEFFICIENTS, _Y_COEFFICIENTS)
    return _to_uint8(500 * (x - y) + 128)


def otsu_threshold(channel: np.ndarray) -> int:
    """Return the lowest inclusive threshold with maximal between-class variance (Otsu, 1979), or 0 for a flat channel."""
    histogram = np.bincount(channel.ravel(), minlength=256)
    levels = np.flatnonzero(histogram)[:-1]
    if not len(levels):
        return 0
    cum_sums = np.cumsum(histogram * _LEVELS)
    n_below = np.cumsum(histogram)[levels]
    n_above = channel.size - n_below
    scaled_diffs = (
        cum_sums[levels] * n_above - (cum_sums[-1] - cum_sums[levels]) * n_below
    )
    size_products = n_below * n_above
    scores = scaled_diffs.astype(float) ** 2 / size_products
    # Floating point cannot distinguish ties from near ties, so compare the top candidates as exact fractions.
    candidates = np.flatnonzero(scores >= scores.max() * (1 - 1e-12))
    return int(
        levels[
            max(
                candidates,
                key=lambda idx: Fraction(
                    int(scaled_diffs[idx]) ** 2, int(size_products[idx])
                ),
            )
        ]
    )


def segment_foreground(image: np.ndarray) -> tuple[int, np.ndarray]:
    """Return the Otsu threshold of the image's a channel and a mask of the green pixels at or below it."""
    channel = lab_a_channel(image)
    threshold = otsu_threshold(channel)
    return threshold, channel <= threshold


def apply_mask(image: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Set pixels to black where ``mask`` is false."""
    return image * mask.repeat(3).reshape(image.shape)
