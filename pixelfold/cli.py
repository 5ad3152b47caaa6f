"""Turn labelled images into compact feature tables. Locations are paths or URIs that Spark can reach."""

from __future__ import annotations

import argparse
import functools
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.functions.pixels import UNIT_RANGE, Normalization
from pixelfold.operators.pca import N_COMPONENTS
from pixelfold.plans import (
    comparison,
    extraction,
    reduction,
    staging,
    transfer,
    whole_run,
)
from pixelfold.plans.outputs import Outputs
from pixelfold.sources.archives import DATASET_FOLDERS, find_archives
from pixelfold.sources.networks import Network, load_network, get_network_loaders
from pixelfold.sources.tables import (
    FEATURE_WIDTH,
    SCHEMAS,
    read_features,
    read_parquet,
    write_parquet,
)
from pixelfold.sources.tree import FileTree, count_files, read_files

MAX_DISPLAY_ROWS = 50
MAX_DISPLAY_VALUES = 4

OPTIONS = {
    "root": {
        "required": True,
        "help": "the top of the image tree; paths are reported relative to it",
    },
    "folder": {
        "default": "",
        "help": "the part of the tree to read, such as scaled/Training",
    },
    "pattern": {
        "default": FileTree.pattern,
        "help": "which file names to read (default: %(default)s)",
    },
    "roots": {"required": True, "nargs": "+", "help": "the folders to count"},
    "archives": {"required": True, "help": "a zip file, or a folder of them"},
    "keep": {
        "nargs": "+",
        "default": DATASET_FOLDERS,
        "help": "the top-level folders to unpack",
    },
    "network": {
        "required": True,
        "help": "an .onnx model file, or a Parquet table of layers",
    },
    "layer": {
        "help": "the layer whose output is the feature vector (default: the pooling before the classifier)"
    },
    "mean": {
        "type": float,
        "nargs": 3,
        "default": UNIT_RANGE.mean,
        "help": "subtracted from red, green and blue",
    },
    "std": {
        "type": float,
        "nargs": 3,
        "default": UNIT_RANGE.std,
        "help": "what they are then divided by",
    },
    "networks": {
        "required": True,
        "nargs": "+",
        "help": ".onnx files, or Parquet tables of model files",
    },
    "test-folder": {
        "required": True,
        "help": "the part of the tree to recognise, such as scaled/Test",
    },
    "features": {
        "required": True,
        "help": "a Parquet table of path, label and features",
    },
    "width": {
        "type": int,
        "default": FEATURE_WIDTH,
        "help": "values per feature vector (default: %(default)s)",
    },
    "model": {"required": True, "help": "a model file saved by an earlier run"},
    "output": {
        "required": True,
        "help": "the folder for results, models and quarantine",
    },
    "components": {
        "type": int,
        "default": N_COMPONENTS,
        "help": "how many to keep (default: %(default)s)",
    },
    "many-csv-files": {
        "action": "store_true",
        "help": "write the CSV export as many files instead of one",
    },
    "slices": {
        "type": int,
        "help": "commit features in this many slices, so that a stopped run can be resumed",
    },
    "partitions": {
        "type": int,
        "help": "deal the files out to this many tasks before they are read",
    },
    "cache": {
        "action": "store_true",
        "help": "cache the features between the fit and the projection",
    },
    "name": {
        "required": True,
        "help": "the module and name of a ready-made query, such as classes.knn_classify",
    },
    "data": {"required": True, "help": "the folder that holds the standard tables"},
    "save": {"help": "a Parquet table to overwrite with the whole result"},
    "strict": {"action": "store_true", "help": "fail on any problem file"},
}
INPUT_OPTIONS = ("root", "folder", "pattern")
NETWORK = ("network", "layer", "mean", "std")
EXPORT_OPTIONS = ("output", "components", "many-csv-files")
RUN_OPTIONS = (
    *INPUT_OPTIONS,
    *NETWORK,
    *EXPORT_OPTIONS,
    "slices",
    "partitions",
    "cache",
)


def _tree(options: argparse.Namespace) -> FileTree:
    return FileTree(options.root, options.folder, options.pattern)


def _normalization(options: argparse.Namespace) -> Normalization:
    return Normalization(tuple(options.mean), tuple(options.std))


def _network(spark: SparkSession, options: argparse.Namespace) -> Network:
    return load_network(spark, options.network, options.layer, _normalization(options))


def _run_options(options: argparse.Namespace) -> dict:
    return {
        "n_components": options.components,
        "single_file": not options.many_csv_files,
        "n_slices": options.slices,
        "partitions": options.partitions,
        "cache": options.cache,
    }


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Extract features from an image directory, reduce their dimensionality, and export Parquet and CSV."""
    network = _network(spark, options)
    return whole_run.run(
        spark, _tree(options), options.output, network, **_run_options(options)
    ).summary()


def deploy(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Extract archives into the image directory, then run the full pipeline on it."""
    archives = find_archives(spark, options.archives)
    network = _network(spark, options)
    _, result = whole_run.stage_and_run(
        archives,
        _tree(options),
        options.output,
        network,
        tuple(options.keep),
        **_run_options(options),
    )
    return result.summary()


def audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Report which archive entries would be extracted or rejected."""
    return staging.audit_archives(
        find_archives(spark, options.archives), tuple(options.keep)
    )


def stage(spark: SparkSession, options: argparse.Namespace) -> str:
    """Extract archives into the image directory."""
    archives = find_archives(spark, options.archives)
    result = staging.stage_archives(
        archives, options.root, Outputs(options.output), tuple(options.keep)
    )
    return f"{result.n_files} files staged"


def count(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the files under the given directories."""
    return count_files(spark, options.roots)


def validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Quarantine files that are not complete three-channel images."""
    quarantine = Outputs(options.output).quarantine("images")
    invalid_df = extraction.validate_images(
        read_files(spark, _tree(options)), quarantine, options.strict
    )
    return invalid_df.groupBy("problem").count()


def extract(spark: SparkSession, options: argparse.Namespace) -> str:
    """Extract features from an image directory and write the feature table."""
    return str(
        extraction.extract_features(
            spark, _tree(options), Outputs(options.output), _network(spark, options)
        )
    )


def reduce(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Reduce the dimensionality of a stored feature table, and export Parquet and CSV."""
    features_df = read_features(spark, options.features)
    outputs = Outputs(options.output)
    result = reduction.reduce_features(
        features_df, options.width, outputs, options.components
    )
    reduction.export(result, outputs, single_file=not options.many_csv_files)
    return reduction.summarize_run(features_df, result, outputs)


def score(spark: SparkSession, options: argparse.Namespace) -> str:
    """Compute component scores for a new image directory with a saved reducer."""
    outputs = Outputs(options.output)
    scores_df = transfer.score_images(
        spark, _tree(options), options.model, outputs, _network(spark, options)
    )
    return f"{scores_df.count()} rows in {outputs.reduced}"


def train(spark: SparkSession, options: argparse.Namespace) -> str:
    """Train a classifier on a directory of labelled images."""
    outputs = Outputs(options.output)
    network = _network(spark, options)
    return f"saved {transfer.train_recognizer(spark, _tree(options), outputs, network, options.components)}"


def recognize(spark: SparkSession, options: argparse.Namespace) -> str:
    """Predict class labels for an image directory with a saved classifier."""
    outputs = Outputs(options.output)
    evaluation = transfer.recognize_images(
        spark, _tree(options), options.model, outputs, _network(spark, options)
    )
    return f"accuracy {evaluation.accuracy}; predictions in {outputs.predictions}"


def compare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare models by running feature extraction, dimensionality reduction and classification with each."""
    loaders = {}
    for location in options.networks:
        if location.endswith(".onnx"):
            loaders[location] = functools.partial(
                load_network, spark, location, None, _normalization(options)
            )
        else:
            loaders |= get_network_loaders(
                read_parquet(spark, location, SCHEMAS["network_files"])
            )
    test_tree = FileTree(options.root, options.test_folder, options.pattern)
    return comparison.compare_networks(
        spark, _tree(options), test_tree, loaders, options.output
    )


def query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a built-in query and show its first rows, with vectors truncated."""
    result_df = pkgutil.resolve_name(f"pixelfold.queries.{options.name}")(
        spark, options.data
    )
    if options.save:
        result_df = write_parquet(result_df, options.save)
    array_cols = [name for name, dtype in result_df.dtypes if dtype.startswith("array")]
    return result_df.withColumns(
        {name: F.slice(name, 1, MAX_DISPLAY_VALUES) for name in array_cols}
    )


COMMANDS: dict[Callable, tuple[str, ...]] = {
    run: RUN_OPTIONS,
    deploy: ("archives", "keep", *RUN_OPTIONS),
    audit: ("archives", "keep"),
    stage: ("archives", "keep", "root", "output"),
    count: ("roots",),
    validate: (*INPUT_OPTIONS, "output", "strict"),
    extract: (*INPUT_OPTIONS, *NETWORK, "output"),
    reduce: ("features", "width", *EXPORT_OPTIONS),
    score: (*INPUT_OPTIONS, *NETWORK, "model", "output"),
    train: (*INPUT_OPTIONS, *NETWORK, "output", "components"),
    recognize: (*INPUT_OPTIONS, *NETWORK, "model", "output"),
    compare: (*INPUT_OPTIONS, "test-folder", "networks", "mean", "std", "output"),
    query: ("name", "data", "save"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pixelfold", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, option_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in option_names:
            subparser.add_argument(f"--{name}", **OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pixelfold").setLevel(logging.INFO)
    result = options.command(SparkSession.builder.getOrCreate(), options)
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    else:
        print(result)
