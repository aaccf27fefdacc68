"""Run a featureworks job. Tables are Parquet; every job writes under its output path and prints a summary."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from featureworks.functions.gradients import DescriptorSettings
from featureworks.models.classifier import Family
from featureworks.models.families import MODEL_FAMILIES, families_with
from featureworks.plans import (
    adverts,
    classifiers,
    ingest,
    leaf_disease,
    photo_audit,
    photo_features,
    pricing,
    retraining,
)
from featureworks.sources.tables import stream_table
from featureworks.streaming import adverts as advert_streams
from featureworks.streaming import leaves as leaf_streams
from featureworks.streaming.job import StreamJob

type Report = dict[str, DataFrame]
type Families = Sequence[Family]

_SESSION_DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
_OPTION_KWARGS = {
    "every": {
        "help": "keep running at an interval such as '1 minute', instead of stopping once caught up"
    },
    "family": {"choices": list(MODEL_FAMILIES), "help": "the kind of classifier"},
    "landmarks": {
        "type": int,
        "help": "at how many samples the radial kernel is approximated",
    },
    "on_unreadable": {
        "choices": ["keep", "skip", "fail"],
        "help": "what to do with a file that does not decode",
    },
    "replicas": {
        "type": int,
        "help": "how many tasks train a net side by side; by default one per four cores",
    },
    "scanner_formats": {"action": "store_true", "help": "also read BMP and TIFF files"},
    "search": {"action": "store_true", "help": "also run the five grid searches"},
    "upright": {
        "action": "store_true",
        "help": "turn photos by their EXIF orientation",
    },
    "width": {"type": int, "help": "the number of features; by default the commonest"},
}
# Command parameters built from several CLI options: parameter name -> (factory, factory parameters to expose).
_ARGUMENT_FACTORIES = {
    "families": (families_with, ("landmarks", "replicas")),
    "settings": (DescriptorSettings, ("upright", "scanner_formats")),
}


def load_csv(spark: SparkSession, folder: str, output: str) -> Report:
    """Load a directory of CSV exports into a typed table, quarantining malformed lines."""
    return _count_by_status(adverts.load_exports(spark, folder, output).rows)


def ingest_csv(spark: SparkSession, folder: str, output: str) -> Report:
    """Recursively load CSV files of unknown schema into one typed table, matching columns by each file's header."""
    return {"columns": ingest.ingest_unknown_csv(spark, folder, output).columns}


def price_report(spark: SparkSession, folder: str, output: str) -> Report:
    """Fit the price regression on a directory of CSV exports and report its error metrics."""
    return pricing.build_price_report(spark, folder, output)


def store_listings(spark: SparkSession, listings: str, output: str) -> Report:
    """Initialize a listing table that incoming adverts can be upserted into."""
    return {
        "listings": adverts.initialize_listings(spark.read.parquet(listings), output)
    }


def merge_arrivals(spark: SparkSession, arrivals: str, output: str) -> Report:
    """Upsert new and updated adverts into a listing table."""
    return {
        "outcomes": adverts.upsert_arrivals(spark.read.parquet(arrivals), output)
        .groupBy("outcome")
        .count()
    }


def train_prices(spark: SparkSession, listings: str, output: str) -> Report:
    """Fit the price regression on a table of adverts and save the model."""
    model = pricing.PriceModel.fit(spark.read.parquet(listings))
    model.save(output)
    return {"weights": model.weights()}


def price_arrivals(
    spark: SparkSession, arrivals: str, model: str, output: str
) -> Report:
    """Predict prices for a table of incoming adverts with a saved model."""
    return _count_by_status(
        pricing.score_arrivals(spark.read.parquet(arrivals), model, output).rows
    )


def serve_prices(spark: SparkSession, listings: str, output: str) -> Report:
    """Fit the price regression on a stored listing table and deploy it to a new model registry."""
    retraining.deploy_initial_model(
        adverts.get_listing_table(spark, listings).read(), output
    )
    return {}


def retrain_prices(spark: SparkSession, listings: str, output: str) -> Report:
    """Retrain the price regression on a stored listing table and serve the better version from the registry."""
    return {
        "comparison": retraining.retrain(
            adverts.get_listing_table(spark, listings).read(), output
        )
    }


def scan_photos(
    spark: SparkSession,
    root: str,
    output: str,
    settings: DescriptorSettings,
    on_unreadable: str = "keep",
) -> Report:
    """Decode a directory tree of photos into a table of pixel data."""
    images_df = photo_audit.scan_photos(
        spark, root, output, on_unreadable, **settings.decoding
    )
    return {"formats": images_df.groupBy("file_format").count()}


def import_scans(spark: SparkSession, root: str, output: str) -> Report:
    """Decode a directory tree of images, including BMP and TIFF, quarantining unreadable files."""
    return _count_by_status(photo_audit.import_scans(spark, root, output).rows)


def describe_upright(spark: SparkSession, root: str, output: str) -> Report:
    """Apply EXIF orientation to a directory tree of phone photos and extract their descriptors."""
    return _count_by_status(photo_features.describe_upright(spark, root, output).rows)


def build_descriptors(
    spark: SparkSession,
    root: str,
    output: str,
    settings: DescriptorSettings,
    on_unreadable: str = "keep",
) -> Report:
    """Build a table of labelled descriptors from photos stored in one directory per class."""
    return _count_by_status(
        photo_features.build_descriptors(
            spark, root, output, settings, on_unreadable
        ).rows
    )


def refresh_descriptors(
    spark: SparkSession, uploads: str, output: str, settings: DescriptorSettings
) -> Report:
    """Apply a table of photo inserts, updates and deletes to a descriptor table."""
    return _count_by_status(
        photo_features.refresh_descriptors(
            spark.read.parquet(uploads), output, settings
        ).rows
    )


def study_photos(
    spark: SparkSession,
    root: str,
    output: str,
    settings: DescriptorSettings,
    families: Families,
    search: bool = False,
) -> Report:
    """Extract descriptors from per-class photo directories, then train, cross-validate and test five classifiers."""
    return leaf_disease.study_photos(spark, root, output, settings, search, families)


def train_photos(
    spark: SparkSession,
    root: str,
    output: str,
    settings: DescriptorSettings,
    families: Families,
    family: str = "svm",
) -> Report:
    """Fit a classifier on per-class photo directories and save it to OUTPUT/model."""
    leaf_disease.train_on_photos(
        spark, root, output, next(f for f in families if f.name == family), settings
    )
    return {}


def diagnose_uploads(
    spark: SparkSession, uploads: str, model: str, output: str
) -> Report:
    """Classify a table of uploaded photos with a saved classifier."""
    return _count_by_status(
        leaf_disease.diagnose_uploads(spark.read.parquet(uploads), model, output).rows
    )


def compare_classifiers(
    spark: SparkSession,
    samples: str,
    output: str,
    families: Families,
    width: int | None = None,
) -> Report:
    """Cross-validate and test five classifiers on a feature table."""
    return classifiers.compare_classifiers(
        spark.read.parquet(samples), output, width, families
    )


def search_classifiers(
    spark: SparkSession,
    samples: str,
    output: str,
    families: Families,
    width: int | None = None,
) -> Report:
    """Tune five classifiers on a feature table. Rerun to resume an interrupted search."""
    return {
        "winners": classifiers.search_classifiers(
            spark.read.parquet(samples), output, width, families
        )
    }


def label_samples(
    spark: SparkSession,
    samples: str,
    output: str,
    families: Families,
    width: int | None = None,
) -> Report:
    """Fit and save five classifiers, then use each to predict labels for a feature table's unlabelled samples."""
    return {
        "predictions": classifiers.label_samples(
            spark.read.parquet(samples), output, width, families
        )
    }


def stream_csv(
    spark: SparkSession, folder: str, output: str, every: str | None = None
) -> Report:
    """Load CSV exports as they land in a directory."""
    return _run_streaming_job(
        advert_streams.export_loader(spark, folder, output), every
    )


def stream_nulls(
    spark: SparkSession, arrivals: str, output: str, every: str | None = None
) -> Report:
    """Track daily null counts for the advert feed."""
    return _run_streaming_job(
        advert_streams.null_monitor(stream_table(spark, arrivals), output), every
    )


def stream_prices(
    spark: SparkSession,
    arrivals: str,
    listings: str,
    output: str,
    every: str | None = None,
) -> Report:
    """Maintain the latest predicted price for every advert in the feed."""
    job = advert_streams.price_scorer(
        stream_table(spark, arrivals), spark.read.parquet(listings), output
    )
    return _run_streaming_job(job, every)


def stream_errors(
    spark: SparkSession, estimates: str, output: str, every: str | None = None
) -> Report:
    """Track daily error metrics for each valuation model."""
    return _run_streaming_job(
        advert_streams.error_monitor(stream_table(spark, estimates), output), every
    )


def stream_uploads(
    spark: SparkSession, uploads: str, output: str, every: str | None = None
) -> Report:
    """Extract descriptors from photos as they are uploaded."""
    return _run_streaming_job(
        leaf_streams.upload_describer(stream_table(spark, uploads), output), every
    )


def stream_samples(
    spark: SparkSession,
    arriving: str,
    labelled: str,
    output: str,
    width: int | None = None,
    every: str | None = None,
) -> Report:
    """Classify incoming descriptors by their nearest labelled neighbour."""
    job = leaf_streams.sample_classifier(
        stream_table(spark, arriving), spark.read.parquet(labelled), output, width
    )
    return _run_streaming_job(job, every)


def stream_searches(
    spark: SparkSession, verdicts: str, runs: str, output: str, every: str | None = None
) -> Report:
    """Track the best candidate of each running hyperparameter search."""
    return _run_streaming_job(
        leaf_streams.search_tracker(
            stream_table(spark, verdicts), spark.read.parquet(runs), output
        ),
        every,
    )


COMMANDS = (
    *(load_csv, ingest_csv, price_report, store_listings, merge_arrivals),
    *(train_prices, price_arrivals, serve_prices, retrain_prices),
    *(
        scan_photos,
        import_scans,
        describe_upright,
        build_descriptors,
        refresh_descriptors,
    ),
    *(study_photos, train_photos, diagnose_uploads),
    *(compare_classifiers, search_classifiers, label_samples),
    *(
        stream_csv,
        stream_nulls,
        stream_prices,
        stream_errors,
        stream_uploads,
        stream_samples,
        stream_searches,
    ),
)


def _count_by_status(df: DataFrame) -> Report:
    return {"statuses": df.groupBy("status").count()}


def _run_streaming_job(job: StreamJob, every: str | None) -> Report:
    job.start(every).awaitTermination()
    return {"table": job.table.read()}


def _build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per function. Required parameters become positional arguments and the rest options."""
    parser = argparse.ArgumentParser(prog="featureworks", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="JOB")
    for command in COMMANDS:
        summary = command.__doc__
        subparser = subcommands.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            if name in _ARGUMENT_FACTORIES:
                factory, options = _ARGUMENT_FACTORIES[name]
                for option in options:
                    _add_argument(
                        subparser, inspect.signature(factory).parameters[option]
                    )
            else:
                _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, metavar=parameter.name.upper())
    else:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
            **_OPTION_KWARGS[parameter.name],
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and show the first rows of each table in its report."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    for name in (
        _ARGUMENT_FACTORIES.keys() & inspect.signature(command).parameters.keys()
    ):
        factory, options = _ARGUMENT_FACTORIES[name]
        arguments[name] = factory(
            **{option: arguments.pop(option) for option in options}
        )
    builder = SparkSession.builder.appName("featureworks").config(map=_SESSION_DEFAULTS)
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    for name, df in command(spark, **arguments).items():
        print(name)
        df.show()
