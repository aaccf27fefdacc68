"""Test that retraining promotes the better price model and that the registry always has a serving model."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureworks.plans import retraining
from featureworks.plans.pricing import PriceModel
from featureworks.sources.tables import read_table
from tests.support import collect_by_key


def test_promotes_better_model_and_keeps_serving_model_on_failure(
    spark, tiny_tables, tmp_path, monkeypatch
):
    listings_df = read_table(spark, tiny_tables, "car_listings")
    registry_dir = str(tmp_path)
    fuel = F.when(F.col("listing_id") % 10 == 0, "Hydrogen").otherwise(F.col("fuel"))
    drifted_df = listings_df.withColumns(
        {"selling_price": F.col("selling_price") * 3, "fuel": fuel}
    )
    retraining.deploy_initial_model(listings_df, registry_dir)
    initial_location = retraining.get_serving_location(spark, registry_dir)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(retraining, "_score", None)
        retraining.retrain(drifted_df, registry_dir)
    assert retraining.get_serving_location(spark, registry_dir) == initial_location

    stored, retrained = collect_by_key(
        retraining.retrain(drifted_df, registry_dir), "model_version"
    ).values()
    assert (stored["is_serving"], retrained["is_serving"]) == (False, True)
    assert (
        retraining.get_serving_location(spark, registry_dir)
        == f"{registry_dir}/{retrained['folder']}"
    )
    for row in (stored, retrained):
        examples = (
            PriceModel.load(spark, f"{registry_dir}/{row['folder']}")
            .predict_examples(drifted_df)
            .toPandas()
        )
        held_out = examples[examples.split_name == "test"]
        errors = (held_out.prediction - held_out.selling_price)[
            held_out.fuel != "Hydrogen"
        ]
        counts = (
            len(examples) - len(held_out),
            len(errors),
            held_out.prediction.isna().sum(),
        )
        assert (row["n_test"], row["n_unseen"]) == counts[1:] and row[
            "n_train"
        ] <= counts[0]
        assert (row["mae"], row["rmse"]) == pytest.approx(
            (errors.abs().mean(), np.sqrt((errors**2).mean()))
        )
    assert (
        stored["n_unseen"] > retrained["n_unseen"] == 0
        and retrained["n_train"] == counts[0]
    )

    (serving,) = retraining.retrain(drifted_df.limit(0), registry_dir).collect()
    assert (serving.model_version, serving.rmse, serving.is_serving) == (
        "stored",
        None,
        True,
    )
    assert serving.folder == retrained["folder"]
