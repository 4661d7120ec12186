"""Trip export jobs, each verified by reading back the files it wrote."""

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    desc,
    length,
    lit,
    regexp_replace,
)

from tripmill.catalog import query
from tripmill.functions.numbers import sum_counts
from tripmill.functions.times import epoch_seconds, epoch_to_timestamp_ntz
from tripmill.operators.ordering import read_with_row_numbers, write_sorted
from tripmill.session import run_concurrently
from tripmill.sinks.files import LOSSLESS_WRITE_OPTIONS, SAVE_MODES, Sink
from tripmill.sources.files import FORMATS, LOSSLESS_READ_OPTIONS, Source
from tripmill.sources.tables import load, load_tables
from tripmill.storage import new_scratch_path
from tripmill.trips import trip_date, valid_trips


def export_in_all_formats(df: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write a flat DataFrame to `<output_dir>/<format>` in each format and read each one back."""
    spark = df.sparkSession

    def export(file_format: str) -> DataFrame:
        path = f"{output_dir}/{file_format}"
        Sink(path, file_format, options=LOSSLESS_WRITE_OPTIONS[file_format]).write(df)
        return Source(
            path, file_format, LOSSLESS_READ_OPTIONS[file_format], df.schema
        ).read(spark)

    return dict(zip(FORMATS, run_concurrently(spark, export, FORMATS)))


def compute_control_totals(trips: DataFrame) -> DataFrame:
    """Compute control totals that detect records dropped, split or corrupted by an export."""
    visible_char_count = length(regexp_replace("dispatch_note", r"[\x00-\x20]+", ""))
    return trips.agg(
        count("*").alias("row_count"),
        count_distinct("trip_id").alias("distinct_trips"),
        epoch_to_timestamp_ntz(F.max(epoch_seconds("pickup_datetime"))).alias(
            "last_pickup"
        ),
        F.sum("base_passenger_fare").alias("total_fare"),
        sum_counts(visible_char_count).alias("note_chars"),
    )


def try_write_delivery(delivery: DataFrame, sink: Sink) -> bool:
    """Write a delivery, returning False if the write fails because the path already exists."""
    try:
        sink.write(delivery)
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        return False
    return True


def compare_save_modes(
    first_delivery: DataFrame, second_delivery: DataFrame, output_dir: str
) -> DataFrame:
    """Write two deliveries to `<output_dir>/<mode>` in each save mode and summarize the results."""
    spark = first_delivery.sparkSession

    def write_and_summarize(mode: str) -> DataFrame:
        sink = Sink(f"{output_dir}/{mode}", mode=mode)
        sink.write(first_delivery)
        write_failed = not try_write_delivery(second_delivery, sink)
        return sink.read_back(spark, first_delivery.schema).agg(
            lit(mode).alias("save_mode"),
            lit(write_failed).alias("write_failed"),
            count("*").alias("row_count"),
            count_distinct("trip_id").alias("distinct_trips"),
            F.sum("base_passenger_fare").alias("total_fare"),
        )

    return reduce(
        DataFrame.union, run_concurrently(spark, write_and_summarize, SAVE_MODES)
    )


def export_sorted_by_fare_desc(
    trips: DataFrame, path: str, num_files: int | None = None
) -> DataFrame:
    """Write trips sorted by descending fare and read them back with a `sort_position` column."""
    write_sorted(
        trips,
        [desc("base_passenger_fare"), "pickup_datetime", "trip_id"],
        path,
        num_files,
    )
    return read_with_row_numbers(
        trips.sparkSession, path, trips.schema, "sort_position"
    )


@query
def sink_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export trips as CSV, JSON, ORC and Parquet, and return control totals for each format."""
    columns = ["trip_id", "pickup_datetime", "base_passenger_fare", "dispatch_note"]
    trips = load(spark, data_dir, "trips").select(*columns)
    exports = export_in_all_formats(trips, new_scratch_path(spark, "formats"))
    totals = (
        compute_control_totals(exported_df).select(
            lit(file_format).alias("sink_format"), "*"
        )
        for file_format, exported_df in exports.items()
    )
    return reduce(DataFrame.union, totals)


@query
def sink_save_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a fare table after writing the later delivery in each save mode."""
    deliveries = load_tables(spark, data_dir, "trips", "later_trips")
    first_delivery, second_delivery = (
        trips.select("trip_id", "base_passenger_fare") for trips in deliveries
    )
    return compare_save_modes(
        first_delivery, second_delivery, new_scratch_path(spark, "save_modes")
    )


@query
def sorted_trip_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all trips, globally sorted by descending fare across the output files."""
    columns = ["trip_id", "pickup_datetime", "base_passenger_fare"]
    trips = load(spark, data_dir, "trips").select(*columns)
    return export_sorted_by_fare_desc(trips, new_scratch_path(spark, "sorted_trips"))


@query
def daily_zone_fares_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily trip counts and fares per zone in at most two files, for lightweight clients."""
    daily_fares = (
        valid_trips(load(spark, data_dir, "trips"))
        .groupBy("PULocationID", trip_date())
        .agg(
            count("*").alias("trip_count"),
            F.sum("base_passenger_fare").alias("total_fare"),
        )
    )
    sink = Sink(new_scratch_path(spark, "daily_zone_fares"), max_files=2)
    sink.write(daily_fares)
    return sink.read_back(spark, daily_fares.schema)
