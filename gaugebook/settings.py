"""Settings that affect results, grouped by pipeline stage. Cluster-dependent sizes are in ``cluster.sizing``."""

from dataclasses import dataclass

MINUTES_PER_DAY = 24 * 60


@dataclass(frozen=True)
class MetricSettings:
    """Settings for sample aggregation and anomaly detection.

    Attributes:
        window_minutes: Window length. Must divide a day evenly so that no window spans midnight.
        baseline_days: Number of historical dates used to compute a baseline.
        spike_zscore: Minimum absolute z-score for a window to count as a spike.
        saturation_suffix: Name suffix of metrics that are percentages of a capacity.
        saturation_p95: Minimum p95 for such a metric to count as saturated.
        shift_block: Number of windows on each side of a level shift.
        shift_sigmas: Level shift threshold, in standard deviations of the day.
        rolling_rows: Number of daily rollups used for the rolling z-score, including the current one.
        rolling_min_rows: Minimum number of rollups required for the rolling statistics.
        loose_times: Also parse timestamps without seconds, and offsets such as ``+0100`` or ``+01``.
    """

    window_minutes: int = 60
    baseline_days: int = 28
    spike_zscore: float = 2.0
    saturation_suffix: str = "_percent"
    saturation_p95: float = 85.0
    shift_block: int = 3
    shift_sigmas: float = 1.0
    rolling_rows: int = 28
    rolling_min_rows: int = 7
    loose_times: bool = False

    def __post_init__(self) -> None:
        if self.window_minutes < 1 or MINUTES_PER_DAY % self.window_minutes:
            raise ValueError(
                f"window_minutes must divide a day, got {self.window_minutes}"
            )
        _require_positive(self, "baseline_days", "shift_block", "rolling_rows")

    @property
    def window_seconds(self) -> int:
        return self.window_minutes * 60


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the number of hits and the speed/recall trade-off of approximate search.

    Attributes:
        default_k: Number of hits for a question that does not specify ``top_k``.
        first_cells: Number of index cells that an approximate search scans in its first pass.
        reach: How far the second pass looks beyond the k-th hit found in those cells, from 0 to 1.
            Lower is faster; 1 gives the exact result.
        fit_rows: Maximum number of vectors that one task clusters into cells. Larger sets are split using a sample
            of half this size, and a cell holds at most about a quarter of this size.
        region_cells: Target number of cells per region. The square root of the cell count is used if it is larger.
        max_cells: Maximum number of cells in a flat ``VectorIndex``, which bounds the broadcast of their centres.
            Building an index that needs more raises an error.
    """

    default_k: int = 6
    first_cells: int = 3
    reach: float = 0.4
    fit_rows: int = 16_384
    region_cells: int = 64
    max_cells: int = 262_144

    def __post_init__(self) -> None:
        _require_positive(self, "default_k", "first_cells", "region_cells", "max_cells")
        if self.fit_rows < 256:
            raise ValueError(f"fit_rows must be at least 256, got {self.fit_rows}")


@dataclass(frozen=True)
class HashingSettings:
    """Settings for the cost/recall trade-off of random-hyperplane locality-sensitive hashing (LSH).

    Attributes:
        recall: Target probability of retrieving a question's k-th nearest neighbour.
        tables: Number of hash tables; each card is in one bucket per table. More tables mean fewer candidates per
            question.
        bits: Number of hyperplanes per table. By default, chosen so that a bucket holds a few cards.
        max_free_bits: Maximum number of hyperplanes per table to probe on both sides. A question that needs more
            falls back to exact search.
    """

    recall: float = 0.95
    tables: int = 32
    bits: int | None = None
    max_free_bits: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.recall < 1
            and 1 <= self.tables <= 1024
            and (self.bits is None or 1 <= self.bits <= 52)
        ):
            raise ValueError(
                "recall must lie between 0 and 1, tables from 1 to 1024, and bits from 1 to 52"
            )


@dataclass(frozen=True)
class AnswerSettings:
    """Prompt text, fallback messages and call settings for the language model.

    Attributes:
        prompts_per_call: Maximum number of prompts per model call.
        max_retries: Number of times a failed prompt is retried individually before its error is final.
        retry_seconds: Delay before the first retry. Doubles with each subsequent retry (exponential backoff).
        prompts_per_save: Number of replies per checkpoint, if the job saves them. An interruption loses at most
            about this many.
    """

    instruction: str = (
        "Answer briefly from the context alone. Say so if it does not help."
    )
    no_hits_notice: str = "No relevant documents were found to answer your question."
    no_model_notice: str = "No answer model is configured."
    temperature: float = 0.0
    prompts_per_call: int = 32
    max_retries: int = 2
    retry_seconds: float = 1.0
    prompts_per_save: int = 100_000

    def __post_init__(self) -> None:
        _require_positive(self, "prompts_per_call", "max_retries", "prompts_per_save")


def _require_positive(settings: object, *names: str) -> None:
    for name in names:
        if getattr(settings, name) < 1:
            raise ValueError(
                f"{name} must be at least 1, got {getattr(settings, name)}"
            )


HOURLY_SETTINGS = MetricSettings()
QUARTER_HOURLY_SETTINGS = MetricSettings(window_minutes=15)
DEFAULT_SEARCH_SETTINGS = SearchSettings()
DEFAULT_HASHING_SETTINGS = HashingSettings()
DEFAULT_ANSWER_SETTINGS = AnswerSettings()
