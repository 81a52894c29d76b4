"""Data quality queries on the raw exports: valid, rejected, duplicate and missing samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.cluster.scratch import create_scratch_folder
from gaugebook.jobs.ingest import quarantine_lines
from gaugebook.operators import quality, samples
from gaugebook.plans.inputs import Inputs
from gaugebook.sources.exports import CsvExports
from gaugebook.sources.replay import write_files


def clean_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid export rows as typed samples with UTC timestamps."""
    return Inputs(spark, data_dir).samples


def rejected_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid rows to a quarantine table and read them back with their rejection reasons."""
    return quarantine_lines(
        Inputs(spark, data_dir).table("metric_samples"), create_scratch_folder(spark)
    )


def export_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid, late-arriving and misdated rows in each daily export."""
    return quality.export_quality_report(
        Inputs(spark, data_dir).table("metric_samples")
    )


def repeated_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate samples, which are double-counted in every statistic."""
    return quality.repeated_samples(Inputs(spark, data_dir).samples)


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each series with its time range, sample count and hourly coverage."""
    return quality.series_catalog(Inputs(spark, data_dir).samples)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a series has no samples, so anomalies would go undetected."""
    return quality.reporting_gaps(Inputs(spark, data_dir).samples)


def silent_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that are stale as of the latest export, allowing for their usual reporting gaps."""
    inputs = Inputs(spark, data_dir)
    (latest_export_date,) = (
        inputs.table("metric_samples").agg(F.max("export_date")).first()
    )
    return quality.silent_series(inputs.samples, latest_export_date)


def csv_export_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid samples from a folder of ad hoc CSV files with varying headers."""
    return samples.clean_samples(
        _create_csv_exports(spark, data_dir).lines().drop("export_date")
    )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each ad hoc CSV file has the columns required for ingestion."""
    return _create_csv_exports(spark, data_dir).header_check().drop("path")


def _create_csv_exports(spark: SparkSession, data_dir: str) -> CsvExports:
    return CsvExports(
        spark,
        write_files(Inputs(spark, data_dir).table("export_files")),
        encoded_names=True,
    )
