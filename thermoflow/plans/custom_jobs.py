"""Jobs that run user-supplied logic: predicates, flat maps, window reduces, keyed folds, timers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from thermoflow.operators import custom
from thermoflow.plans.readings_jobs import READING_COLUMNS, READING_JUMPS_SQL, readings
from thermoflow.session import new_run_dir
from thermoflow.sources.readings import event_time_readings
from thermoflow.sources.sinks import write_labelled
from thermoflow.streaming import folds


def user_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Readings kept by a user predicate built with a constructor parameter (above 30)."""
    return custom.user_filter(readings(spark, folder), custom.ThresholdPredicate(30.0)).select(*READING_COLUMNS)


FREEZING_MONITOR_SCHEMA = "seq long, id string, temperature double, message string, output string"


def freezing_monitor(batch: pd.DataFrame) -> pd.DataFrame:
    """A user function that emits zero, one or two rows per reading, tagged with their output.

    A reading goes to ``main``; below 32 degrees it also raises an alarm in
    ``freezing-alerts``.  A reading that is not a number is left out.
    """
    valid = batch.loc[batch["temperature"].notna(), ["seq", "id", "temperature"]]
    main = valid.assign(message=None, output="main")
    cold = valid[valid["temperature"] < 32.0]
    alarms = cold.assign(message="Freezing Alarm for " + cold["id"].astype(str), output="freezing-alerts")
    return pd.concat([main, alarms], ignore_index=True)


def user_flat_map(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver a user function's main output and its freezing alarms, each to its own folder.

    Returns both outputs as written, told apart by ``output``.
    """
    path = new_run_dir(spark, "user_flat_map") + "/outputs"
    outputs = custom.flat_map(readings(spark, folder), freezing_monitor, FREEZING_MONITOR_SCHEMA)
    return write_labelled(outputs, path).select("seq", "id", "temperature", "output", "message")


def window_user_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's readings per 10-second window folded with a user reduce (minimum)."""
    return custom.window_reduce(event_time_readings(readings(spark, folder)), np.minimum, "10 seconds")


def keyed_state_fold(spark: SparkSession, folder: str) -> DataFrame:
    """A user fold with per-sensor state over the readings in arrival order (jump alerts).

    The fold's state is the previous temperature, so ``lookback=1`` lets a sensor with
    a large share of the readings run as many blocks in parallel.
    """
    fold = folds.jump_fold(["seq", "id"])
    return custom.keyed_fold_batch(
        readings(spark, folder),
        ["id"],
        ["seq"],
        fold,
        "seq long, id string, previous_temperature double, temperature double",
        lookback=1,
    )


# The user fold computes the readings' jump alerts, so it answers to the same SQL.
FOLDED_JUMPS_SQL = READING_JUMPS_SQL


def keyed_process_timers(spark: SparkSession, folder: str) -> DataFrame:
    """User per-sensor logic with named states and timers (the rising alert on event time)."""
    from thermoflow.streaming.timers import rising_with_timers

    return rising_with_timers(spark, folder)
