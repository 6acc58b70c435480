"""Time-based train/test splitting, model fitting and persistence."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.dates import day_of
from barwise.sources.workspace import materialise

DEFAULT_CUTOFF = date(2025, 1, 1)


def split_by_time(
    examples: DataFrame, features: Sequence[str], cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split into training and test sets, assembling the given columns into a ``features`` vector.

    Training examples have an ``outcome_date`` before the cutoff, which prevents label leakage.
    Test examples have a ``date`` on or after the cutoff.
    """
    is_training = F.col("outcome_date") < day_of(cutoff)
    is_test = F.col("date") >= day_of(cutoff)
    materialised = materialise(examples.where(is_training | is_test))
    assembled = materialised.withColumn("features", array_to_vector(F.array(*features)))
    return assembled.where(is_training), assembled.where(is_test)


def fit_and_save(
    estimator: Estimator, training: DataFrame, model_dir: str
) -> tuple[Model, str]:
    """Fit a model and save it in a new subdirectory. Return the reloaded model and its path."""
    path = f"{model_dir}/{uuid.uuid4().hex}"
    model = estimator.fit(training)
    model.save(path)
    return type(model).load(path), path
