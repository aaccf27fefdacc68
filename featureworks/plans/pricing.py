"""Used-car price regression on year, mileage and four categorical features."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureworks.functions.columns import all_of, is_finite
from featureworks.models import elastic_net
from featureworks.models.elastic_net import (
    ElasticNetParams,
    LinearModel,
    CrossValidationResult,
    weights_table,
)
from featureworks.operators import profile
from featureworks.operators.encoding import apply_category_index, fit_category_index
from featureworks.operators.joins import SizedTable, materialize_with_size
from featureworks.operators.regression_scores import (
    error_aggregates,
    fit_line_aggregates,
    with_line_value,
)
from featureworks.operators.splits import TEST, TRAIN, assign_folds, random_split, side
from featureworks.operators.versions import deduplicate_messages
from featureworks.plans.adverts import load_exports
from featureworks.sources.tables import create_local_dataframe
from featureworks.sources.versioned import (
    ValidatedTable,
    VersionedTable,
    publish,
    publish_all,
    read_published,
)

# Feature and label columns. The feature order matches the order of the model weights.
NUMERIC_COLUMNS = ("year", "km_driven")
CATEGORICAL_COLUMNS = ("fuel", "seller_type", "transmission", "owner")
FEATURE_COLUMNS = (*NUMERIC_COLUMNS, *(f"{name}_index" for name in CATEGORICAL_COLUMNS))
PRICE_COLUMN = "selling_price"

# Default grid for regularization tuning.
REG_PARAMS = (0.3, 10_000.0, 100_000.0)
L1_RATIOS = (0.0, 0.8, 1.0)


def has_required_inputs() -> Column:
    """Return a predicate for adverts with finite numeric features and non-null categorical features."""
    return all_of(
        [
            *(is_finite(F.col(name)) for name in NUMERIC_COLUMNS),
            *map(F.isnotnull, CATEGORICAL_COLUMNS),
        ]
    )


def is_complete() -> Column:
    """Return a predicate for adverts with all required inputs and a non-null price."""
    return has_required_inputs() & F.isnotnull(PRICE_COLUMN)


def build_examples(
    adverts: DataFrame, category_index: SizedTable | None = None
) -> DataFrame:
    """Return the complete adverts with their feature columns and ``split_name``.

    If ``category_index`` is not given, it is fitted on all adverts, including incomplete ones.
    """
    category_index = category_index or fit_category_index(adverts, CATEGORICAL_COLUMNS)
    return random_split(
        apply_category_index(
            adverts.filter(is_complete()), category_index, CATEGORICAL_COLUMNS
        ),
        "listing_id",
    )


@dataclass(frozen=True)
class PriceModel:
    """A linear model and the category index it was fitted with. ``regression`` is None if there were no training rows."""

    index: SizedTable
    regression: LinearModel | None

    @classmethod
    def fit(
        cls, adverts: DataFrame, params: ElasticNetParams = ElasticNetParams()
    ) -> Self:
        """Fit the category index in one pass, then fit the regression on the training split in a second pass."""
        index = fit_category_index(adverts, CATEGORICAL_COLUMNS)
        return cls(
            index,
            elastic_net.fit(
                side(build_examples(adverts, index), TRAIN),
                FEATURE_COLUMNS,
                PRICE_COLUMN,
                params,
            ),
        )

    def predict_examples(self, adverts: DataFrame) -> DataFrame:
        """Return the train and test rows from :func:`build_examples` with a ``prediction`` column."""
        return build_examples(adverts, self.index).withColumn(
            "prediction", self._prediction()
        )

    def price(self, adverts: DataFrame) -> DataFrame:
        """Add ``status`` and ``prediction``. The prediction is null for incomplete adverts and unseen categories."""
        status = (
            F.when(~has_required_inputs(), "incomplete")
            .when(all_of(map(F.isnotnull, FEATURE_COLUMNS)), "priced")
            .otherwise("unseen_category")
        )
        validated_df = apply_category_index(
            adverts, self.index, CATEGORICAL_COLUMNS
        ).withColumn("status", status)
        prediction = F.when(F.col("status") == "priced", self._prediction())
        return validated_df.select(
            *adverts.columns, "status", prediction.alias("prediction")
        )

    def weights(self) -> DataFrame:
        """Return the weights and intercept as ``(term, weight)`` rows."""
        return weights_table(self.index.frame.sparkSession, self.regression)

    def save(self, path: str) -> None:
        """Save the weights and category index in a single write so that they cannot get out of sync."""
        publish(
            self.index.frame.unionByName(
                self.weights().coalesce(1), allowMissingColumns=True
            ),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model saved at ``path``."""
        model_df = read_published(spark, path)
        terms = dict(
            model_df.filter(F.isnotnull("term")).select("term", "weight").collect()
        )
        regression = (
            LinearModel(
                {name: terms[name] for name in FEATURE_COLUMNS}, terms["intercept"]
            )
            if terms
            else None
        )
        return cls(
            materialize_with_size(
                model_df.filter(F.isnull("term")).drop("term", "weight")
            ),
            regression,
        )

    def _prediction(self) -> Column:
        return (
            self.regression.prediction()
            if self.regression
            else F.lit(None).cast("double")
        )


def build_price_report(
    spark: SparkSession,
    source: str,
    output_dir: str,
    params: ElasticNetParams = ElasticNetParams(max_iterations=10),
) -> dict[str, DataFrame]:
    """Load a directory of CSV exports, fit the price model and write an evaluation report.

    The files are parsed once, into ``<output_dir>/adverts``. The returned tables are also written to ``output_dir``:
    ``preview``, ``null_counts``, ``column_types``, ``incomplete`` (adverts with missing values), ``row_counts`` (used
    and excluded rows), ``weights``, ``errors`` (metrics and fit line per split) and ``test_points`` (scatter plot data).
    """
    exports = load_exports(spark, source, f"{output_dir}/adverts")
    adverts = exports.passed
    model = PriceModel.fit(adverts, params)
    scored_df = model.predict_examples(adverts).select(
        "listing_id", "split_name", PRICE_COLUMN, "prediction"
    )
    row_status = (
        F.when(F.col("status") == "rejected", "malformed")
        .when(is_complete(), "used")
        .otherwise("incomplete")
    )
    agg_exprs = [
        F.count("*").alias("n"),
        *error_aggregates(PRICE_COLUMN, "prediction"),
        *fit_line_aggregates(PRICE_COLUMN, "prediction"),
    ]
    tables = {
        "preview": profile.preview(adverts, adverts.columns),
        "null_counts": profile.profile_nulls(adverts.drop("file_name")),
        "column_types": profile.describe_schema(adverts.drop("file_name")).coalesce(1),
        "incomplete": adverts.filter(~is_complete()),
        "row_counts": exports.rows.groupBy(row_status.alias("fate")).agg(
            F.count("*").alias("n")
        ),
        "weights": model.weights().coalesce(1),
        "errors": scored_df.groupBy("split_name").agg(*agg_exprs),
        "test_points": with_line_value(
            scored_df.filter(F.col("split_name") == TEST),
            PRICE_COLUMN,
            "prediction",
            ["split_name"],
        ),
    }
    return publish_all(tables, output_dir)


def score_arrivals(
    arrivals: DataFrame, model_path: str, output_path: str
) -> ValidatedTable:
    """Deduplicate arrivals and score them with a saved model, quarantining rows that cannot be scored."""
    spark = arrivals.sparkSession
    deduped_df = deduplicate_messages(
        arrivals.select(
            "arrival_id", "listing_id", *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS
        ),
        "arrival_id",
    )
    scored_df = PriceModel.load(spark, model_path).price(deduped_df)
    published_df = VersionedTable(
        spark, output_path, scored_df.schema, partition_by=["status"]
    ).replace(scored_df)
    return ValidatedTable.of(
        published_df,
        "priced",
        [*deduped_df.columns, "prediction"],
        [*deduped_df.columns, "status"],
    )


def cross_validate(
    adverts: DataFrame, candidates: Sequence[ElasticNetParams] = (ElasticNetParams(),)
) -> CrossValidationResult:
    """Evaluate each candidate with 10-fold cross-validation on the training split."""
    folds_df = assign_folds(
        side(build_examples(adverts), TRAIN).select(
            "listing_id", *FEATURE_COLUMNS, PRICE_COLUMN
        ),
        "listing_id",
    )
    return elastic_net.cross_validate(
        folds_df, FEATURE_COLUMNS, PRICE_COLUMN, candidates
    )


def tune_regularization(
    adverts: DataFrame,
    output_dir: str,
    reg_params: Sequence[float] = REG_PARAMS,
    l1_ratios: Sequence[float] = L1_RATIOS,
) -> dict[str, DataFrame]:
    """Grid-search regularization strength and L1 ratio by CV RMSE; write the ``summary`` and best model's ``weights``."""
    spark = adverts.sparkSession
    candidates = [
        ElasticNetParams(reg_param, l1_ratio)
        for reg_param, l1_ratio in itertools.product(reg_params, l1_ratios)
    ]
    cv_result = cross_validate(adverts, candidates)
    mean_errors = cv_result.errors.groupBy("candidate_no")
    mean_errors = mean_errors.agg(
        F.avg("mae").alias("mean_mae"), F.avg("rmse").alias("mean_rmse")
    )

    param_rows = [
        (candidate_no, params.penalty, params.mix)
        for candidate_no, params in enumerate(candidates)
    ]
    params_df = create_local_dataframe(
        spark, param_rows, "candidate_no int, penalty double, mix double"
    )
    is_best = (
        F.row_number().over(
            Window.orderBy(F.asc_nulls_last("mean_rmse"), "candidate_no")
        )
        == 1
    )
    summary_df = publish(
        params_df.join(mean_errors, "candidate_no", "left").withColumn(
            "is_best", is_best
        ),
        f"{output_dir}/summary",
    )

    best_model = cv_result.models[summary_df.filter("is_best").first().candidate_no]
    return {
        "summary": summary_df,
        "weights": publish(
            weights_table(spark, best_model).coalesce(1), f"{output_dir}/weights"
        ),
    }
