"""Reports on the decoded images in ``leaf_rasters``. Invalid images are filtered out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featureworks.cluster import repartition_if_small
from featureworks.functions.gradients import DescriptorSettings
from featureworks.operators import images
from featureworks.plans.leaf_disease import compare_treatments
from featureworks.sources.tables import read_table

_BACKGROUND_VARIANTS = {
    "removed": DescriptorSettings(),
    "kept": DescriptorSettings(remove_background=False),
}


def image_resize(spark: SparkSession, tables: str) -> DataFrame:
    """Resize each image to 64x64 pixels."""
    return images.resize(_read_valid_images(spark, tables)).drop("channels")


def image_to_lab(spark: SparkSession, tables: str) -> DataFrame:
    """Convert each image to 8-bit CIELAB."""
    return images.to_lab(_read_valid_images(spark, tables)).drop("channels")


def image_channel(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the CIELAB a* (green-red) channel of each image."""
    return images.extract_lab_channel(_read_valid_images(spark, tables)).drop(
        "channels"
    )


def otsu_threshold(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each image's Otsu threshold on the green-red channel and its foreground (green) mask."""
    return images.otsu_threshold(_read_valid_images(spark, tables))


def image_apply_mask(spark: SparkSession, tables: str) -> DataFrame:
    """Zero the pixels outside each hand-drawn mask in ``leaf_masks``, or report why the mask cannot be applied."""
    return images.apply_masks(
        read_table(spark, tables, "leaf_masks"),
        read_table(spark, tables, "leaf_rasters"),
    )


def remove_background(spark: SparkSession, tables: str) -> DataFrame:
    """Zero the pixels outside each image's foreground (green) mask."""
    foreground_df = images.remove_background(_read_valid_images(spark, tables))
    return foreground_df.select("image_id", "height", "width", "kept_pixels", "pixels")


def hog_features(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the HOG descriptor of each resized image without background removal."""
    return images.describe(
        _read_valid_images(spark, tables), _BACKGROUND_VARIANTS["kept"]
    ).select("image_id", "features")


def image_descriptors(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the HOG descriptor of each image after resizing and background removal."""
    return images.describe(_read_valid_images(spark, tables, "label")).drop(
        "feature_sum"
    )


def foreground_by_class(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the fraction of pixels retained by background removal for each class."""
    return images.compute_foreground_ratios(
        _read_valid_images(spark, tables, "label"), ["label"]
    )


def background_removal_effect(spark: SparkSession, tables: str) -> DataFrame:
    """Compare k-NN scores on the same test images with and without background removal."""
    return compare_treatments(
        _read_valid_images(spark, tables, "label"), _BACKGROUND_VARIANTS
    )


def _read_valid_images(
    spark: SparkSession, tables: str, *extra_columns: str
) -> DataFrame:
    rasters = read_table(spark, tables, "leaf_rasters").select(
        "image_id", *extra_columns, *images.IMAGE_COLUMNS
    )
    return repartition_if_small(images.filter_valid_images(rasters), "image_id")
