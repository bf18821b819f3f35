"""CLI commands for model training and scoring."""

from argparse import Namespace

from pyspark.sql import SparkSession

from flightloom.cli.options import (
    RESULT_OPTION,
    STATES_OPTION,
    Commands,
    deliver,
    open_states,
    option,
    required,
)
from flightloom.errors import JobError
from flightloom.learning.altitude import fill_altitudes, train_altitude_model
from flightloom.learning.faults import latest_labels, score_faults, train_fault_model
from flightloom.learning.outliers import score_outliers, train_outlier_model
from flightloom.learning.regimes import (
    assign_regimes,
    normal_flight_events,
    train_regimes,
)
from flightloom.schemas import VERDICT
from flightloom.workspace import materialize

commands = Commands()

SCORERS = {
    "faults": score_faults,
    "outliers": score_outliers,
    "regimes": lambda states, model_path: assign_regimes(
        normal_flight_events(states), model_path
    ),
    "altitude": fill_altitudes,
}
KIND_OPTION = option("kind", choices=SCORERS)


@commands.add(
    "train",
    KIND_OPTION,
    STATES_OPTION,
    required("--model", "new folder for the model"),
    option(
        "--verdicts",
        help="Parquet location of the analysts' verdicts, for the kind faults",
    ),
)
def train(spark: SparkSession, options: Namespace) -> None:
    """Train a model on the landed flight states and save it."""
    states = open_states(spark, options)
    if options.kind == "outliers":
        train_outlier_model(states, options.model)
    elif options.kind == "regimes":
        train_regimes(materialize(normal_flight_events(states)), options.model)
    elif options.kind == "altitude":
        train_altitude_model(states, options.model)
    elif options.verdicts:
        train_fault_model(
            states,
            latest_labels(spark.read.schema(VERDICT).parquet(options.verdicts)),
            options.model,
        )
    else:
        raise JobError("The kind faults needs --verdicts")


@commands.add(
    "score",
    KIND_OPTION,
    STATES_OPTION,
    required("--model", "folder that train saved the model in"),
    RESULT_OPTION,
)
def score(spark: SparkSession, options: Namespace) -> None:
    """Score landed flight states with a saved model."""
    deliver(SCORERS[options.kind](open_states(spark, options), options.model), options)
