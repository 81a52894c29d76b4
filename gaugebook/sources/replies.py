"""A cache of language model responses, to avoid paying for the same prompt twice."""

import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, when

from gaugebook.cluster.files import AnyPath
from gaugebook.cluster.scratch import COMPACT_WRITE_OPTIONS, materialize
from gaugebook.models import LanguageModelLoader
from gaugebook.schemas import CACHED_RESPONSES
from gaugebook.search.model_calls import ask_model
from gaugebook.settings import DEFAULT_ANSWER_SETTINGS, AnswerSettings
from gaugebook.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


class ReplyCache:
    """Cached answers and errors for one model, keyed by prompt. Each model and temperature has its own partition.

    Args:
        model_name: Unique model identifier, including the version. Defaults to the loader's name if the loader is
            a module-level class or function.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: AnyPath,
        load_model: LanguageModelLoader,
        model_name: str | None = None,
        settings: AnswerSettings = DEFAULT_ANSWER_SETTINGS,
    ):
        self._load_model = load_model
        self._settings = settings
        self._model = f"{model_name or _default_model_name(load_model)} at temperature {float(settings.temperature)}"
        self._table = VersionedTable(spark, path, CACHED_RESPONSES, sha2("model", 256))

    def read(self) -> DataFrame:
        """Read all of this model's answers and errors, including errors for prompts that later succeeded."""
        return self._table.read([hashlib.sha256(self._model.encode()).hexdigest()])

    def complete(self, prompts: DataFrame) -> DataFrame:
        """Return the response for each ``prompt_digest``, calling the model only if no answer is cached.

        Prompts must be distinct. The ``outcome`` is ``reused``, ``retried`` after an earlier failure, or ``new``.
        Responses are saved in batches of about ``prompts_per_save``, so an interrupted job loses only its last batch.
        """
        answer = F.max("answer").alias("answer")
        n_runs = count("*").alias("n_runs")
        cached = self.read().groupBy("prompt_digest").agg(answer, n_runs)
        outcome = (
            when(col("answer").isNotNull(), "reused")
            .when(col("n_runs") > 0, "retried")
            .otherwise("new")
        )
        joined = prompts.join(cached, "prompt_digest", "left").withColumn(
            "outcome", outcome
        )
        # Sort by digest so that each batch's range filter can skip the other prompts.
        joined = materialize(
            joined.sortWithinPartitions("prompt_digest"), options=COMPACT_WRITE_OPTIONS
        )
        cache_misses = joined.filter(col("answer").isNull())

        version = self._table.version()
        n_misses = cache_misses.count()
        n_batches = -(-n_misses // self._settings.prompts_per_save)
        lower_bounds = [
            f"{index * 16**8 // n_batches:08x}" for index in range(n_batches)
        ]
        for start, end in zip(lower_bounds, [*lower_bounds[1:], "g"]):
            batch = cache_misses.filter(
                (col("prompt_digest") >= start) & (col("prompt_digest") < end)
            )
            responses = ask_model(batch, self._load_model, self._settings)
            self._table.append(
                responses.withColumn("model", lit(self._model)), uuid.uuid4().hex
            )
        saved, _ = self._table.changes_since(version)
        if n_failed := saved.filter(col("error").isNotNull()).count():
            log.warning(
                "%s failed on %d of %d prompts; run again to retry them",
                self._model,
                n_failed,
                n_misses,
            )

        generated = saved.join(
            cache_misses.select("prompt_digest", "outcome"), "prompt_digest"
        )
        cache_hits = joined.filter(col("answer").isNotNull())
        return cache_hits.unionByName(generated, allowMissingColumns=True).select(
            "prompt_digest", "answer", "error", "outcome"
        )


def _default_model_name(load_model: LanguageModelLoader) -> str:
    name = getattr(load_model, "__qualname__", "")
    if not name.isidentifier():
        raise ValueError(
            "give the model a name, so that its saved replies cannot be taken for another model's"
        )
    return f"{load_model.__module__}:{name}"
