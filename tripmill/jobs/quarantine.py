"""Quarantine invalid trips as dead letters and recover those that a correction makes valid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tripmill.catalog import query
from tripmill.corrections import (
    AMENDABLE_COLUMNS,
    VOID,
    get_latest_changes,
    with_corrections,
)
from tripmill.operators.sizing import materialize
from tripmill.session import run_concurrently
from tripmill.sinks.dead_letters import quarantine
from tripmill.sinks.files import Sink
from tripmill.sinks.runs import RunTable
from tripmill.sources.files import read_or_empty
from tripmill.sources.tables import load, load_tables
from tripmill.storage import new_scratch_path
from tripmill.trips import TRIP_RULES


def quarantine_invalid(trips: DataFrame, path: str) -> DataFrame:
    """Append invalid trips to a dead-letter folder and return the folder's full contents."""
    quarantine(TRIP_RULES.invalid(trips), path)
    return read_or_empty(trips.sparkSession, path, trips.schema)


def replay_dead_letters(
    dead_letters: DataFrame, corrections: DataFrame, output_dir: str
) -> DataFrame:
    """Revalidate dead letters with their latest corrections and return each with its `outcome`.

    Recovered trips overwrite `<output_dir>/recovered`, uncorrected and still invalid trips
    overwrite `<output_dir>/quarantine`, and voided trips are not written. The dead letters are left
    unchanged as a record of what was received, so a replay can be rerun, or run while other loads
    are appending to them.
    """
    change_kind = col("change_kind")
    outcome = (
        when(change_kind.isNull(), "uncorrected")
        .when(change_kind == VOID, "voided")
        .when(TRIP_RULES.verdict, "recovered")
        .otherwise("still_bad")
    )
    corrected = with_corrections(dead_letters, get_latest_changes(corrections))
    revalidated = materialize(
        corrected.select(*dead_letters.columns, outcome.alias("outcome"))
    )
    outcomes_by_output = {
        "recovered": ["recovered"],
        "quarantine": ["uncorrected", "still_bad"],
    }

    def write_output(name: str) -> None:
        output_df = revalidated.filter(
            col("outcome").isin(outcomes_by_output[name])
        ).drop("outcome")
        Sink(f"{output_dir}/{name}").write(output_df)

    run_concurrently(dead_letters.sparkSession, write_output, outcomes_by_output)
    return revalidated


@query
def sink_dead_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid trips unchanged, and read them back."""
    return quarantine_invalid(
        load(spark, data_dir, "trips"), new_scratch_path(spark, "dead_letter")
    )


@query
def dead_letter_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine two deliveries' invalid trips by run id; retrying the second is idempotent."""
    first_trips, later_trips = load_tables(spark, data_dir, "trips", "later_trips")
    path = new_scratch_path(spark, "dead_letter_runs")
    for run_id, trips in [
        ("first", first_trips),
        ("second", later_trips),
        ("second", later_trips),
    ]:
        quarantine(TRIP_RULES.invalid(trips), path, run_id)
    return (
        RunTable(spark, path)
        .read(later_trips.schema)
        .select("run_id", "trip_id", *TRIP_RULES.columns)
    )


@query
def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid trips, then recover those that are valid after correction."""
    trips, corrections = load_tables(spark, data_dir, "trips", "trip_corrections")
    output_dir = new_scratch_path(spark, "replay")
    dead_letters = quarantine_invalid(trips, f"{output_dir}/dead_letter")
    revalidated = replay_dead_letters(dead_letters, corrections, output_dir)
    return revalidated.select("trip_id", "outcome", *AMENDABLE_COLUMNS)
