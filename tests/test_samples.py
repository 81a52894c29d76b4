from datetime import date, datetime, timezone
from gaugebook.operators.samples import clean_samples, parse_lines, get_rejected_lines
from gaugebook.schemas import METRIC_SAMPLES
from gaugebook.settings import MetricSettings
from tests.builders import at, column, day, every, line, records, samples, table


def utc(*fields):
    return datetime(*fields, tzinfo=timezone.utc)


def test_timestamps_are_parsed_strictly_in_utc(spark):
    # The malformed timestamps are synthetic test data.
    expected = {
        "2024-03-01T01:00:00+05:30": utc(2024, 2, 29, 19, 30),
        "2026-03-08 02:30:00": utc(2026, 3, 8, 2, 30),
        "2026-03-08T23:00:00-08:00": utc(2026, 3, 9, 7),
        "2026-03-08T23:00:00-00:30": utc(2026, 3, 8, 23, 30),
        "  2026-03-08  ": utc(2026, 3, 8),
        "2026-03-08T00:00:00.1234569Z": utc(2026, 3, 8, 0, 0, 0, 123456),
        "2026-03-08T00:00:00.5": utc(2026, 3, 8, 0, 0, 0, 500000),
        "1969-12-31T23:59:59Z": utc(1969, 12, 31, 23, 59, 59),
        **dict.fromkeys(
            [
                "2026-02-30T10:00:00Z",
                "2026-03-08T24:00:00Z",
                "2026-03-08T10:00:60Z",
                "0000-01-01",
            ]
        ),
        **dict.fromkeys(
            [
                "12:30:00",
                "2026",
                "2026-3-8",
                "2026-03-08T10:00",
                "2026-03-08Z",
                "2026-03-08\n",
            ]
        ),
        **dict.fromkeys(
            [
                "\t2026-03-08",
                "2026-03-08T10:00:00 UTC",
                "2026-03-08T10:00:00+0530",
                "now",
                "",
                None,
            ]
        ),
    }
    parsed_df = parse_lines(
        table(spark, METRIC_SAMPLES, [line(sample_time=text) for text in expected])
    )
    assert {
        row["sample_time"]: row["sample_ts"] for row in records(parsed_df)
    } == expected


def test_only_finite_decimal_values_are_valid(spark):
    valid_values = {
        "1e3": 1000.0,
        " +2.5 ": 2.5,
        "-.5": -0.5,
        "7.": 7.0,
        "1E-2": 0.01,
        "-0": 0.0,
    }
    invalid_values = [
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "12,5",
        "1d",
        "0x10",
        "1_000",
        "5%",
        ".",
        "1\n",
        "",
        None,
    ]
    lines_df = table(
        spark,
        METRIC_SAMPLES,
        [
            line(metric_value=text, labels=text)
            for text in [*valid_values, *invalid_values]
        ],
    )
    assert {
        row["labels"]: row["metric_value"] for row in records(clean_samples(lines_df))
    } == valid_values
    assert column(get_rejected_lines(lines_df), "reason") == ["bad_value"] * len(
        invalid_values
    )


def test_rejected_lines_are_returned_unchanged_with_first_validation_error(spark):
    invalid_lines = [
        line(sample_time="soon", metric_value="x", unit=None),
        line(metric_value="x", unit=""),
        line(region=""),
    ]
    lines_df = table(
        spark,
        METRIC_SAMPLES,
        [*invalid_lines, line(region="NA", labels=None, sample_date="1999-01-01")],
    )
    rejected_rows = records(get_rejected_lines(lines_df), "reason")
    assert [row.pop("reason") for row in rejected_rows] == [
        "bad_time",
        "bad_value",
        "missing_name",
    ]
    assert rejected_rows == records(table(spark, METRIC_SAMPLES, invalid_lines))
    [valid_row] = records(clean_samples(lines_df))
    assert (valid_row["region"], valid_row["labels"], valid_row["sample_day"]) == (
        "NA",
        "",
        date(2026, 3, 8),
    )


def test_lenient_parsing_allows_missing_seconds_and_offset_colon(spark):
    noon_timestamps = [
        "2026-03-08T12:00",
        "2026-03-08 12:00Z",
        "2026-03-08T13:00+0100",
        "2026-03-08T07:00:00.0-05",
    ]
    noon_timestamps += ["2026-03-08T17:30+05:30", "2026-03-08T12:00:00"]
    other_timestamps = ["2026-03-08", "2026-03-08T12", "2026-03-08T12:00+1", "12:00"]
    lines_df = table(
        spark,
        METRIC_SAMPLES,
        [line(sample_time=text) for text in noon_timestamps + other_timestamps],
    )
    assert column(
        clean_samples(lines_df, MetricSettings(loose_times=True)), "sample_ts"
    ) == [at(0), *[at(12)] * 6]
    assert clean_samples(lines_df).count() == 2
