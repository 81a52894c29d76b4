"""Card retrieval for questions and saved searches. Filters are always applied before ranking."""

from collections.abc import Callable, Sequence
from operator import eq, ge, le

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    greatest,
    grouping,
    inline,
    least,
    lit,
    nanvl,
    nullif,
    size,
    struct,
    to_json,
    upper,
    when,
)

from gaugebook.cluster.sizing import computed_once
from gaugebook.cluster.skew import salted_join
from gaugebook.functions.text import render_template, is_blank
from gaugebook.functions.times import format_iso_timestamp
from gaugebook.schemas import (
    CARD_METADATA,
    QUESTION_FILTERS,
    USER_QUESTIONS,
    with_missing_columns,
)
from gaugebook.search.conditions import Condition
from gaugebook.search.neighbours import nearest, rank_hits
from gaugebook.search.tree import CellTree
from gaugebook.search.tree_search import exact_nearest, search_tree
from gaugebook.settings import DEFAULT_SEARCH_SETTINGS, SearchSettings

# The wildcard value that disables each question filter. Null also disables any filter.
FILTER_WILDCARDS = {
    "doc_type": "any",
    "environment": "any",
    "service": "",
    "region": "",
}

# Title template for a hit in a result list.
HIT_TITLE = "{hit_rank}. {doc_type} — {service} {metric_name} — {doc_date}"


def is_searchable() -> Column:
    """Return a predicate that is true for questions with non-blank text and an embedding."""
    return ~is_blank(col("question")) & col("embedding").isNotNull()


def active_filter(name: str) -> Column:
    """Return a question's filter value for the given column, or null if that filter is disabled."""
    return nullif(name, lit(FILTER_WILDCARDS[name]))


def as_unfiltered_questions(df: DataFrame, id_column: str, k: int) -> DataFrame:
    """Convert rows with an ``embedding`` into unfiltered top-k questions over the whole card store."""
    null_filters = [lit(None).cast("string").alias(name) for name in QUESTION_FILTERS]
    return df.select(id_column, "embedding", lit(k).alias("top_k"), *null_filters)


def question_hits(
    questions: DataFrame,
    cards: DataFrame,
    settings: SearchSettings = DEFAULT_SEARCH_SETTINGS,
    question_id: str = "question_id",
    join: Callable[
        [DataFrame, DataFrame, Sequence[Condition]], DataFrame
    ] = exact_nearest,
) -> DataFrame:
    """Return each question's ``top_k`` nearest cards among those that match all its active filters.

    Questions must have an ``embedding``; their text is never parsed. The search is exact unless a different
    nearest-neighbour ``join`` of probes and targets is given.
    """
    service = active_filter("service")
    probes = questions.select(
        col(question_id).alias("probe_id"),
        "embedding",
        _effective_top_k(settings).alias("k"),
        # Service is by far the most selective filter, so use it as the join key between questions and cards.
        when(service.isNotNull(), array(service)).alias("groups"),
        *QUESTION_FILTERS,
    )
    targets = cards.withColumn("group", col("service"))
    conditions = [
        Condition(col(name), eq, active_filter(name)) for name in QUESTION_FILTERS
    ]
    return join(probes, targets, conditions).withColumnRenamed("probe_id", question_id)


def tree_hits(
    questions: DataFrame,
    tree: CellTree,
    settings: SearchSettings = DEFAULT_SEARCH_SETTINGS,
    question_id: str = "question_id",
) -> DataFrame:
    """Return approximate ``question_hits`` over a tree's entries. The filter and ``top_k`` columns are optional."""

    def tree_join(
        probes: DataFrame, entries: DataFrame, conditions: Sequence[Condition]
    ) -> DataFrame:
        return search_tree(
            tree._replace(entries=entries), probes, conditions, settings
        ).hits

    return question_hits(
        with_missing_columns(questions, USER_QUESTIONS),
        tree.entries,
        settings,
        question_id,
        tree_join,
    )


def exclude_self_hits(hits: DataFrame, k: int) -> DataFrame:
    """Drop self-matches from a card-to-card search for k + 1 hits and return the top k remaining hits per card."""
    return rank_hits(
        hits.filter(col("probe_id") != col("doc_id")).withColumn("k", lit(k)), k
    )


def with_filter_counts(questions: DataFrame, cards: DataFrame) -> DataFrame:
    """Add the active filter count ``n_filters``, the matching card count ``n_matches``, and those cards' ``latest_date``.

    Card counts are pre-aggregated for every filter combination, so each question needs a single lookup.
    """
    card_counts = cards.groupBy(*QUESTION_FILTERS).agg(
        count("*").alias("n"), F.max("doc_date").alias("latest")
    )
    n_null_values = sum(
        (col(name).isNull() & (grouping(name) == 0)).cast("int")
        for name in QUESTION_FILTERS
    )
    subtotals = card_counts.cube(*QUESTION_FILTERS).agg(
        F.sum("n").alias("n_matches"),
        F.max("latest").alias("latest_date"),
        n_null_values.alias("n_null_values"),
    )
    # In the lookup, null must always mean "any", never a missing value in a card.
    lookup = subtotals.filter(col("n_null_values") == 0).select(
        array(*QUESTION_FILTERS).alias("filters"), "n_matches", "latest_date"
    )
    keyed_questions = questions.withColumn(
        "filters", array(*map(active_filter, QUESTION_FILTERS))
    )
    return (
        salted_join(keyed_questions, lookup, ["filters"], "left")
        .withColumn("n_filters", size(array_compact("filters")))
        .fillna({"n_matches": 0})
        .drop("filters")
    )


def with_hit_counts(
    questions: DataFrame,
    cards: DataFrame,
    settings: SearchSettings = DEFAULT_SEARCH_SETTINGS,
) -> DataFrame:
    """Add ``n_hits``, the number of hits a search would return for each question, without reading card embeddings."""
    n_hits = greatest(least(_effective_top_k(settings), col("n_matches")), lit(0)).cast(
        "int"
    )
    return with_filter_counts(questions, cards).withColumn(
        "n_hits", when(is_searchable(), n_hits).otherwise(0)
    )


def empty_search_hints(questions: DataFrame, cards: DataFrame) -> DataFrame:
    """For questions whose filters match no cards, count the matches with each active filter removed in turn."""
    filter_structs = [
        struct(
            lit(name).alias("filter_name"), active_filter(name).alias("filter_value")
        )
        for name in QUESTION_FILTERS
    ]
    relaxed_questions = (
        with_filter_counts(questions, cards)
        .filter(col("n_matches") == 0)
        .select("question_id", *QUESTION_FILTERS, inline(array(*filter_structs)))
        .dropna(subset=["filter_value"])
        .withColumns(
            {
                name: when(col("filter_name") != name, col(name))
                for name in QUESTION_FILTERS
            }
        )
    )
    return with_filter_counts(relaxed_questions, cards).select(
        "question_id",
        "filter_name",
        "filter_value",
        col("n_matches").alias("n_matches_without"),
    )


def saved_search_matches(searches: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the cards that satisfy all conditions of each saved search.

    Document type and region are the join keys, with null as a wildcard, so this is an equi-join regardless of
    the number of searches. Range conditions are applied after the join.
    """

    def explode_with_wildcard(name: str) -> Column:
        return explode(array_distinct(array(col(name), lit(None))))

    join_key = array("doc_type", "region").alias("scope")
    regions = coalesce(array_distinct(array_compact("regions")), array(lit(None)))
    bound_columns = ["date_from", "date_to", "min_abs_zscore"]
    keyed_searches = searches.withColumn("region", explode(regions)).select(
        join_key, "search_id", *bound_columns
    )
    exploded_cards = cards.withColumn(
        "doc_type", explode_with_wildcard("doc_type")
    ).withColumn("region", explode_with_wildcard("region"))
    matches = salted_join(
        exploded_cards.select(join_key, "doc_id", "doc_date", "zscore"),
        keyed_searches,
        ["scope"],
    )
    for value, compare, bound in _saved_search_range_conditions():
        matches = matches.filter(bound.isNull() | compare(value, bound))
    return matches.select("search_id", "doc_id", "doc_date")


def saved_search_hits(searches: DataFrame, cards: DataFrame, k: int) -> DataFrame:
    """Return each saved search's exact k nearest cards among those that satisfy its conditions."""
    probes = searches.withColumns(
        {"probe_id": col("search_id"), "k": lit(k), "groups": col("regions")}
    )
    conditions = [
        Condition(col("doc_type"), eq, col("doc_type")),
        *_saved_search_range_conditions(),
    ]
    hits = nearest(probes, cards.withColumn("group", col("region")), conditions)
    return hits.withColumnRenamed("probe_id", "search_id")


def with_card_columns(hits: DataFrame, cards: DataFrame, *columns: str) -> DataFrame:
    """Join the given card columns onto the hits. Searches rank only ids to avoid shuffling card text."""
    enriched_hits = salted_join(
        computed_once(hits), cards.select("doc_id", *columns), ["doc_id"]
    )
    return enriched_hits.select(*hits.columns, *columns)


def result_pages(hits: DataFrame, cards: DataFrame) -> DataFrame:
    """Format hits for display with a numbered title, the card text, and the card metadata as JSON."""
    title = render_template(
        HIT_TITLE,
        doc_type=upper(coalesce("doc_type", lit("summary"))),
        **{
            name: coalesce(col(name).cast("string"), lit(""))
            for name in ("service", "metric_name", "doc_date")
        },
    )
    return (
        with_card_columns(hits, cards, "card_text", *CARD_METADATA.names)
        .withColumns(
            {name: format_iso_timestamp(name) for name in ("win_start", "win_end")}
        )
        .select(
            *hits.columns,
            title.alias("title"),
            "card_text",
            to_json(struct(*CARD_METADATA.names), {"ignoreNullFields": "true"}).alias(
                "metadata_json"
            ),
        )
    )


def _effective_top_k(settings: SearchSettings) -> Column:
    return coalesce("top_k", lit(settings.default_k))


def _saved_search_range_conditions() -> list[Condition]:
    return [
        Condition(col("doc_date"), ge, col("date_from")),
        Condition(col("doc_date"), le, col("date_to")),
        Condition(F.abs(nanvl("zscore", lit(None))), ge, col("min_abs_zscore")),
    ]
