"""Transformations for image DataFrames.

An image is stored in four columns: ``height``, ``width``, ``channels`` and ``pixels``. Pixels are row-major, top to
bottom, with one byte per channel in greyscale, BGR or BGRA format. Each operator replaces these columns with its output
and passes all others through. Outputs are null for invalid images; use :func:`filter_valid_images` to drop them first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featureworks.cluster import ship_library
from featureworks.functions import gradients, pixels
from featureworks.functions.gradients import DescriptorSettings
from featureworks.functions.matrices import iter_slices
from featureworks.operators.joins import (
    find_hot_keys,
    materialize_with_size,
    salted_join,
)
from featureworks.sources import java

IMAGE_COLUMNS = ("pixels", "height", "width", "channels")
MASKS_PER_SALT = 2000

_IMAGE_SCHEMA = "height int, width int, channels int, pixels binary"
_DESCRIPTOR_SCHEMA = (
    "threshold int, kept_pixels int, features array<float>, feature_sum double"
)
_IMAGES_PER_BATCH = 128


def is_sound() -> Column:
    """Return whether the image has valid dimensions that match the byte length of ``pixels``."""
    area = F.col("height").cast("bigint") * F.col("width")
    has_valid_shape = (
        (F.col("height") >= 1) & (F.col("width") >= 1) & F.col("channels").isin(1, 3, 4)
    )
    return F.coalesce(
        has_valid_shape
        & (F.octet_length("pixels") == F.try_multiply(area, F.col("channels"))),
        F.lit(False),
    )


def filter_valid_images(images: DataFrame) -> DataFrame:
    """Return the rows that contain a valid image."""
    return images.where(is_sound())


def resize(images: DataFrame, height: int = 64, width: int = 64) -> DataFrame:
    """Resize to a fixed size with bilinear interpolation, ignoring the aspect ratio."""
    return _map_images(
        images,
        lambda image: _stored(pixels.resize(image, height, width)),
        _IMAGE_SCHEMA,
    )


def to_lab(images: DataFrame) -> DataFrame:
    """Convert to 8-bit CIELAB, whose a* channel separates green foliage from the background."""
    return _map_images(
        images, lambda image: _stored(pixels.to_lab(image)), _IMAGE_SCHEMA
    )


def extract_lab_channel(images: DataFrame, channel: int = 1) -> DataFrame:
    """Extract one CIELAB channel as a single-channel image, with its ``min_value`` and ``max_value``."""

    def extract_channel(image: np.ndarray) -> tuple:
        plane = (
            pixels.lab_a_channel(image)
            if channel == 1
            else pixels.to_lab(image)[:, :, channel]
        )
        return *_stored(plane[:, :, None]), plane.min(), plane.max()

    return _map_images(
        images, extract_channel, f"{_IMAGE_SCHEMA}, min_value int, max_value int"
    )


def compute_channel_means(images: DataFrame) -> DataFrame:
    """Compute the mean intensity of each colour channel, keeping ``height`` and ``width``."""

    def compute_means(image: np.ndarray) -> tuple:
        return *image.shape[:2], *(image[:, :, channel].mean() for channel in range(3))

    return _map_images(
        images,
        compute_means,
        "height int, width int, mean_b double, mean_g double, mean_r double",
    )


def otsu_threshold(images: DataFrame) -> DataFrame:
    """Compute each image's Otsu ``threshold`` on the a* (green-red) channel and a mask of pixels at or below it."""

    def segment(image: np.ndarray) -> tuple:
        threshold, mask = pixels.segment_foreground(image)
        return threshold, np.count_nonzero(mask), (mask * np.uint8(255)).tobytes()

    return _map_images(
        images, segment, "threshold int, kept_pixels int, mask_pixels binary"
    )


def remove_background(images: DataFrame) -> DataFrame:
    """Set background pixels to black and count the foreground (greener) pixels as ``kept_pixels``."""

    def mask_background(image: np.ndarray) -> tuple:
        _, mask = pixels.segment_foreground(image)
        return *_stored(pixels.apply_mask(image, mask)), np.count_nonzero(mask)

    return _map_images(images, mask_background, f"{_IMAGE_SCHEMA}, kept_pixels int")


def describe(
    images: DataFrame, settings: DescriptorSettings = DescriptorSettings()
) -> DataFrame:
    """Resize, remove the background and extract gradient descriptors in one step, so pixels are sent to Python once.

    Outputs ``features`` and ``feature_sum``, plus ``threshold`` and ``kept_pixels`` from background removal.
    """
    return _map_images(
        images, lambda image: _compute_descriptor(image, settings), _DESCRIPTOR_SCHEMA
    )


def extract_descriptors_with_orientation(
    images: DataFrame, settings: DescriptorSettings = DescriptorSettings()
) -> DataFrame:
    """Like :func:`describe`, but add orientation statistics: image size and the means of the top and left halves."""

    def compute_orientation_stats(image: np.ndarray) -> tuple:
        height, width, _ = image.shape
        return (
            height,
            width,
            image[: (height + 1) // 2].mean(),
            image[:, : (width + 1) // 2].mean(),
        )

    result_ddl = f"height int, width int, mean_top double, mean_left double, {_DESCRIPTOR_SCHEMA}"
    return _map_images(
        images,
        lambda image: (
            *compute_orientation_stats(image),
            *_compute_descriptor(image, settings),
        ),
        result_ddl,
    )


def compute_foreground_ratios(
    images: DataFrame, by: Sequence[str], size: int = 64
) -> DataFrame:
    """Summarise the foreground ratio of resized valid images per group, and count images with no foreground."""

    def compute_ratio(image: np.ndarray) -> tuple:
        threshold, mask = pixels.segment_foreground(pixels.resize(image, size, size))
        return threshold, np.count_nonzero(mask) / mask.size

    ratios_df = _map_images(
        filter_valid_images(images).select(*by, *IMAGE_COLUMNS),
        compute_ratio,
        "threshold int, share double",
    )
    return ratios_df.groupBy(*by).agg(
        F.count("*").alias("n_images"),
        F.count_if(F.col("share") == 0).alias("n_blank"),
        F.avg("threshold").alias("mean_threshold"),
        F.min("share").alias("min_share"),
        F.avg("share").alias("mean_share"),
        F.max("share").alias("max_share"),
    )


def apply_masks(masks: DataFrame, images: DataFrame) -> DataFrame:
    """Apply each mask ``(mask_id, image_id, height, width, pixels)`` to its image, zeroing pixels where it is 0.

    ``status`` flags a missing image, an invalid image or a mask size mismatch. Images with many masks are salted
    across several tasks to avoid skew. Masking runs in the JVM, one image at a time, so pixels are not sent to Python.
    """
    masks = masks.select(
        "mask_id", "image_id", F.struct("height", "width", "pixels").alias("mask")
    )
    if (
        referenced_ids := materialize_with_size(masks.select("image_id").distinct())
    ).is_small:
        images = images.join(referenced_ids.for_join(), "image_id", "left_semi")
    images = images.select("image_id", *IMAGE_COLUMNS, is_sound().alias("is_sound"))
    joined_df = salted_join(
        masks,
        images,
        find_hot_keys(masks, ["image_id"], MASKS_PER_SALT),
        F.col("mask_id"),
    )

    size_matches = (
        (F.col("mask.height") == F.col("height"))
        & (F.col("mask.width") == F.col("width"))
        & (
            F.octet_length("mask.pixels")
            == F.col("height").cast("bigint") * F.col("width")
        )
    )
    status = (
        F.when(F.col("is_sound").isNull(), "no_image")
        .when(~F.col("is_sound"), "bad_image")
        .when(size_matches, "ok")
        .otherwise("bad_mask")
    )
    mask_fn = java.create_helper(masks.sparkSession, "MaskCutter").asFunction()
    masked_pixels = java.call_java_function(
        masks.sparkSession, mask_fn, F.col("pixels"), F.col("mask.pixels")
    )
    status_df = joined_df.withColumn("status", status)
    return status_df.select(
        "mask_id",
        "image_id",
        "status",
        F.when(F.col("status") == "ok", masked_pixels).alias("pixels"),
    )


def _compute_descriptor(image: np.ndarray, settings: DescriptorSettings) -> tuple:
    image = pixels.resize(image, settings.size, settings.size)
    threshold = None
    kept_pixels = None
    if settings.remove_background:
        threshold, mask = pixels.segment_foreground(image)
        image = pixels.apply_mask(image, mask)
        kept_pixels = np.count_nonzero(mask)
    features = gradients.describe(image, settings)
    return threshold, kept_pixels, features, features.sum(dtype=np.float64)


def _stored(image: np.ndarray) -> tuple:
    return *image.shape, image.tobytes()


def _map_images(
    images: DataFrame, map_fn: Callable[[np.ndarray], tuple], result_ddl: str
) -> DataFrame:
    """Apply ``map_fn`` to each valid image. Output batches are kept small because result rows can be wide."""
    ship_library(images.sparkSession)
    passthrough_cols = [name for name in images.columns if name not in IMAGE_COLUMNS]
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)
    null_row = (None,) * len(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[row_slice]
                for row_slice in iter_slices(len(batch), _IMAGES_PER_BATCH)
            ):
                rows = zip(
                    *(chunk[name].to_pylist() for name in ["_is_sound", *IMAGE_COLUMNS])
                )
                results = [
                    map_fn(pixels.as_bgr(*row[1:])) if row[0] else null_row
                    for row in rows
                ]
                columns = [
                    pa.array(column, field.type)
                    for column, field in zip(zip(*results), arrow_schema)
                ]
                yield pa.record_batch(
                    [*chunk.select(passthrough_cols).columns, *columns],
                    names=[*passthrough_cols, *arrow_schema.names],
                )

    output_schema = StructType(
        [*(images.schema[name] for name in passthrough_cols), *result_schema]
    )
    return images.withColumn("_is_sound", is_sound()).mapInArrow(
        process_batches, output_schema
    )
