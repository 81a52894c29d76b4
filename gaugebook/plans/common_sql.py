"""Shared SQL fragments for the DuckDB reference queries that define the expected results.

The reference queries favour readability over performance and share no logic with the Spark implementation.
"""

KEY_COLUMNS = "service, environment, region, metric_name"
SERIES_COLUMNS = f"{KEY_COLUMNS}, unit, labels"


def approx_equal(left: str, right: str) -> str:
    """Build a predicate that tests equality within a relative tolerance of 1e-12."""
    return f"({left} = {right} OR abs({left} - {right}) < 1e-12 * greatest(abs({left}), abs({right})))"


def reaches_threshold(value: str, threshold: str) -> str:
    return (
        f"coalesce({value} >= {threshold} OR {approx_equal(value, threshold)}, false)"
    )


def trend(current: str, previous: str) -> str:
    return f"""CASE WHEN {approx_equal(current, previous)} THEN 'flat' WHEN {current} > {previous} THEN 'up'
                    WHEN {current} < {previous} THEN 'down' ELSE 'flat' END"""


def mean(value: str) -> str:
    """Build SQL for the mean, summing as decimals so that values that cancel out give exactly 0."""
    return f"sum({value}::VARCHAR::DECIMAL(38, 18))::DOUBLE / count({value})"


def sample_stddev(value: str, over_clause: str = "") -> str:
    """Build SQL for the sample standard deviation: null for fewer than two values, 0 if all are approximately equal."""
    return f"""CASE WHEN count({value}) {over_clause} < 2 THEN NULL
                    WHEN {approx_equal(f"min({value}) {over_clause}", f"max({value}) {over_clause}")} THEN 0
                    ELSE stddev_samp({value}) {over_clause} END"""


def is_not_blank(text: str) -> str:
    return rf"coalesce(regexp_matches({text}, '[^\p{{Z}}\t-\r\x85]'), false)"
