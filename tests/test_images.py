"""Test the image operators against reference implementations."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featureworks.functions import pixels
from featureworks.operators import images
from featureworks.queries import rasters
from tests import slow_images, slow_models
from tests.support import (
    collect_by_key,
    get_executed_plan,
    read_records,
    write_with_table_schema,
)


def make_raster_row(image_id, image, label="odd"):
    dimensions = dict(zip(("height", "width", "channels"), image.shape))
    return {
        "image_id": image_id,
        "label": label,
        **dimensions,
        "pixels": image.astype(np.uint8).tobytes(),
    }


@pytest.fixture(scope="module")
def folder(tables, tmp_path_factory):
    """Write the standard rasters and masks, plus one-pixel-wide, random and solid-colour images and invalid rows."""
    random_ints = np.random.default_rng(1).integers
    shapes = [(1, 1, 3), (1, 70, 4), (90, 1, 3), (64, 64, 3), (5, 7, 1), (130, 33, 4)]
    valid_images = [random_ints(256, size=shape) for shape in shapes]
    valid_images += [np.zeros((8, 8, 3)), np.tile([10, 200, 30], (9, 9, 1))]
    base_row = make_raster_row(0, np.ones((2, 2, 3)))
    invalid_overrides = [
        {"height": -2, "width": -2},
        {"pixels": None},
        {"channels": None},
        {"pixels": b"1"},
    ]
    invalid_overrides += [
        {"width": 3, "channels": 2},
        {"height": 2**31 - 1, "width": 2**31 - 1, "channels": 4},
    ]
    edge_case_rows = [
        make_raster_row(index, image) for index, image in enumerate(valid_images)
    ]
    edge_case_rows += [
        {**base_row, **override, "image_id": 20 + index}
        for index, override in enumerate(invalid_overrides)
    ]
    masks = [
        (4, 5, 7, bytes([0, 1, 255, 0, 7] * 7)),
        (4, 7, 5, bytes(35)),
        (4, 5, 7, None),
        (4, None, 7, bytes(35)),
    ]
    masks += [(4, 5, 7, bytes(35)), (20, 2, 2, bytes(4)), (99, 1, 1, b"1")]
    columns = "mask_id", "image_id", "height", "width", "pixels"
    masks = [dict(zip(columns, (n, *mask))) for n, mask in enumerate(masks)]

    folder = tmp_path_factory.mktemp("rasters")
    write_with_table_schema(
        tables,
        "leaf_rasters",
        read_records(tables, "leaf_rasters") + edge_case_rows,
        folder / "leaf_rasters.parquet",
    )
    write_with_table_schema(
        tables,
        "leaf_masks",
        read_records(tables, "leaf_masks") + masks,
        folder / "leaf_masks.parquet",
    )
    return str(folder)


@pytest.fixture(scope="module")
def originals(folder):
    decoded = {
        row["image_id"]: slow_images.decode_bgr(row)
        for row in read_records(folder, "leaf_rasters")
    }
    return {image_id: image for image_id, image in decoded.items() if image is not None}


@pytest.fixture(scope="module")
def described(originals):
    """Return each resized image's threshold, foreground pixel count and HOG features with and without background."""
    results = {}
    for image_id, image in originals.items():
        resized = slow_images.resize(image)
        threshold, mask, foreground = slow_images.remove_background(resized)
        results[image_id] = (
            threshold,
            mask.sum(),
            {
                "removed": slow_images.compute_hog(foreground),
                "kept": slow_images.compute_hog(resized),
            },
        )
    return results


def pair_with_expected(df, expected):
    rows = collect_by_key(df, "image_id")
    assert rows.keys() == expected.keys()
    return [(rows[image_id], expected[image_id]) for image_id in rows]


def test_resize(spark, folder, originals):
    for row, image in pair_with_expected(
        rasters.image_resize(spark, folder), originals
    ):
        assert (row["height"], row["width"], row["pixels"]) == (
            64,
            64,
            slow_images.resize(image).tobytes(),
        )


def test_lab_conversion(spark, folder, originals):
    for row, image in pair_with_expected(
        rasters.image_to_lab(spark, folder), originals
    ):
        assert (row["height"], row["width"], row["pixels"]) == (
            *image.shape[:2],
            slow_images.to_lab(image).tobytes(),
        )


def test_channel_extraction(spark, folder, originals):
    for row, image in pair_with_expected(
        rasters.image_channel(spark, folder), originals
    ):
        channel = slow_images.to_lab(image)[:, :, 1]
        assert (row["pixels"], row["min_value"], row["max_value"]) == (
            channel.tobytes(),
            channel.min(),
            channel.max(),
        )


def test_threshold_and_background_removal(spark, folder, originals):
    foreground_rows = collect_by_key(
        rasters.remove_background(spark, folder), "image_id"
    )
    for row, image in pair_with_expected(
        rasters.otsu_threshold(spark, folder), originals
    ):
        threshold, mask, foreground = slow_images.remove_background(image)
        assert (row["threshold"], row["kept_pixels"]) == (threshold, mask.sum())
        assert list(row["mask_pixels"]) == (255 * mask).ravel().tolist()
        assert foreground_rows[row["image_id"]]["pixels"] == foreground.tobytes()
        assert foreground_rows[row["image_id"]]["kept_pixels"] == mask.sum()


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from([0, 1, 2, 100, 127, 154, 254, 255]), min_size=1, max_size=12
    )
)
def test_otsu_breaks_ties_with_lowest_threshold(values):
    channel = np.array(values, np.uint8)
    assert pixels.otsu_threshold(channel) == slow_images.otsu(channel)


def test_hog_descriptors(spark, folder, described):
    for row, (_, _, features) in pair_with_expected(
        rasters.hog_features(spark, folder), described
    ):
        np.testing.assert_allclose(row["features"], features["kept"], rtol=0, atol=1e-6)
    for row, (threshold, foreground_count, features) in pair_with_expected(
        rasters.image_descriptors(spark, folder), described
    ):
        assert (row["threshold"], row["kept_pixels"]) == (threshold, foreground_count)
        np.testing.assert_allclose(
            row["features"], features["removed"], rtol=0, atol=1e-6
        )


def test_foreground_by_class(spark, folder, described):
    stats_by_label = {}
    for row in read_records(folder, "leaf_rasters"):
        if row["image_id"] in described:
            stats_by_label.setdefault(row["label"], []).append(
                described[row["image_id"]][:2]
            )
    result = collect_by_key(rasters.foreground_by_class(spark, folder), "label")
    assert result.keys() == stats_by_label.keys()
    for label, stats in stats_by_label.items():
        thresholds, ratios = np.array(stats).T / [[1], [4096]]
        expected = [
            len(ratios),
            (ratios == 0).sum(),
            thresholds.mean(),
            ratios.min(),
            ratios.mean(),
            ratios.max(),
        ]
        assert list(result[label].values())[1:] == pytest.approx(expected)


def test_background_removal_effect(spark, folder, described):
    labels = {
        row["image_id"]: row["label"] for row in read_records(folder, "leaf_rasters")
    }
    train_ids, test_ids = map(
        sorted,
        slow_models.holdout_split(
            [image_id for image_id in described if labels[image_id] is not None]
        ),
    )
    result = collect_by_key(
        rasters.background_removal_effect(spark, folder), "treatment"
    )
    for treatment in ("removed", "kept"):
        x_train, x_test = (
            np.array([described[image_id][2][treatment] for image_id in split_ids])
            for split_ids in (train_ids, test_ids)
        )
        predictions = [
            labels[train_ids[np.square(x_train - query).sum(axis=1).argmin()]]
            for query in x_test
        ]
        expected = [
            len(train_ids),
            len(test_ids),
            *slow_models.scores(
                [labels[image_id] for image_id in test_ids], predictions
            ),
        ]
        assert list(result[treatment].values())[1:] == pytest.approx(expected)


@pytest.mark.parametrize("masks_per_salt", [images.MASKS_PER_SALT, 1])
def test_apply_masks(spark, folder, originals, monkeypatch, masks_per_salt):
    monkeypatch.setattr(images, "MASKS_PER_SALT", masks_per_salt)
    image_ids = {row["image_id"] for row in read_records(folder, "leaf_rasters")}
    expected = {}
    for mask in read_records(folder, "leaf_masks"):
        image = originals.get(mask["image_id"])
        outcome = ("bad_mask", None)
        if image is None:
            outcome = "bad_image" if mask["image_id"] in image_ids else "no_image", None
        elif (mask["height"], mask["width"], 3 * len(mask["pixels"] or b"")) == (
            *image.shape[:2],
            image.size,
        ):
            in_mask = np.array(list(mask["pixels"])).reshape(*image.shape[:2], 1) > 0
            outcome = "ok", np.where(in_mask, image, 0).astype(np.uint8).tobytes()
        expected[mask["mask_id"]] = outcome
    result = collect_by_key(rasters.image_apply_mask(spark, folder), "mask_id")
    assert {
        mask_id: (row["status"], row["pixels"]) for mask_id, row in result.items()
    } == expected


def test_describe_uses_single_map_in_arrow_without_shuffle(spark, folder):
    plan = get_executed_plan(
        images.describe(spark.read.parquet(f"{folder}/leaf_rasters.parquet"))
    )
    assert plan.count("MapInArrow") == 1 and "Exchange" not in plan


def test_apply_masks_uses_no_python_udfs(spark):
    arrays = [
        np.arange(1, 1 + 2 * channels).reshape(1, 2, channels) for channels in (1, 3, 4)
    ]
    rasters_df = spark.createDataFrame(
        [make_raster_row(*id_and_image) for id_and_image in enumerate(arrays)]
    )
    columns = ["mask_id", "image_id", "height", "width", "pixels"]
    result_df = images.apply_masks(
        spark.createDataFrame([(n, n, 1, 2, bytes([0, 9])) for n in range(3)], columns),
        rasters_df,
    )
    assert not any(
        keyword in get_executed_plan(result_df) for keyword in ("Arrow", "Python")
    )
    expected_pixels = [[2, 2, 2], [4, 5, 6], [5, 6, 7]]
    assert sorted(result_df.collect()) == [
        (n, n, "ok", bytes([0, 0, 0, *expected_pixels[n]])) for n in range(3)
    ]
