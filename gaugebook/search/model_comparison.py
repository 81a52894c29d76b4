"""Evaluate text models by whether they retrieve cards matching the values a question mentions.

No labelled answers are needed. If a question mentions a stored service, metric or date, the cards
that have those values and pass the question's filters count as relevant.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    create_map,
    explode,
    get,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from gaugebook.cluster.scratch import materialize
from gaugebook.cluster.skew import salted_join
from gaugebook.functions.text import is_blank
from gaugebook.schemas import QUESTION_FILTERS
from gaugebook.search.retrieval import active_filter, with_card_columns

MENTION_COLUMNS = ("service", "metric_name", "doc_date")

_NAME_CHARACTER = "[A-Za-z0-9_-]"
_RELEVANCE_COLUMNS = tuple(dict.fromkeys((*QUESTION_FILTERS, *MENTION_COLUMNS)))


def with_mentioned_values(questions: DataFrame, cards: DataFrame) -> DataFrame:
    """Add a ``named`` struct of the stored values mentioned for each of ``MENTION_COLUMNS``; drop questions with none.

    A value is mentioned if it occurs in the text with no adjacent ASCII letter, digit, ``_`` or ``-``. Questions and
    values are tokenized the same way, so a question's n-grams can be matched to the values with an equi-join.
    """
    value_map = create_map(
        *(
            entry
            for name in MENTION_COLUMNS
            for entry in (lit(name), col(name).cast("string"))
        )
    )
    values = cards.select(explode(value_map).alias("column", "value")).filter(
        ~is_blank(col("value"))
    )
    values = materialize(values.distinct())
    ngram_lengths = [
        length
        for (length,) in values.select(size(_tokenize("value"))).distinct().collect()
    ]

    def is_name_token(index: Column) -> Column:
        return coalesce(get("pieces", index).rlike(_NAME_CHARACTER), lit(False))

    start = col("start")
    end = col("start") + col("length")
    ngrams = (
        questions.select("question_id", _tokenize("question").alias("pieces"))
        .withColumn("start", explode(sequence(lit(0), size("pieces"))))
        .withColumn("length", explode(lit(ngram_lengths).cast("array<int>")))
        .filter(
            (end <= size("pieces")) & ~is_name_token(start - 1) & ~is_name_token(end)
        )
        .select(
            "question_id",
            array_join(F.slice("pieces", start + 1, "length"), "").alias("value"),
        )
    )
    mention_aggs = (
        collect_set(when(col("column") == name, col("value"))).alias(name)
        for name in MENTION_COLUMNS
    )
    mentions = (
        salted_join(ngrams, values, ["value"])
        .groupBy("question_id")
        .agg(struct(*mention_aggs).alias("named"))
    )
    return questions.join(mentions, "question_id")


def count_relevant_cards(questions: DataFrame, cards: DataFrame) -> DataFrame:
    """Count the relevant cards (``n_relevant``) for each question with ``named`` values.

    Each question is exploded into the value combinations it accepts, with null as a wildcard. Card counts are
    pre-aggregated for each null pattern that occurs, so each combination needs only one lookup.
    """
    combinations = questions.select("question_id", "named", *QUESTION_FILTERS)
    for name in _RELEVANCE_COLUMNS:
        combinations = combinations.withColumn(name, explode(_accepted_values(name)))
    combinations = materialize(
        combinations.select("question_id", array(*_RELEVANCE_COLUMNS).alias("values"))
    )
    patterns = (
        combinations.select(transform("values", lambda value: value.isNotNull()))
        .distinct()
        .collect()
    )

    pattern = explode(
        array(*(lit(flags) for (flags,) in patterns)).cast("array<array<boolean>>")
    )
    card_counts = (
        cards.groupBy(
            array(*(col(name).cast("string") for name in _RELEVANCE_COLUMNS)).alias(
                "own"
            )
        )
        .count()
        .withColumn("pattern", pattern)
        .groupBy(
            zip_with(
                "pattern",
                "own",
                lambda is_constrained, value: when(is_constrained, value),
            ).alias("values"),
            "pattern",
        )
        .agg(F.sum("count").alias("n_cards"))
        .filter(col("pattern") == transform("values", lambda value: value.isNotNull()))
    )
    relevant_counts = (
        salted_join(combinations, card_counts, ["values"])
        .groupBy("question_id")
        .agg(F.sum("n_cards").alias("n_relevant"))
    )
    return (
        questions.select("question_id")
        .join(relevant_counts, "question_id", "left")
        .fillna({"n_relevant": 0})
    )


def score_hits(questions: DataFrame, hits: DataFrame, cards: DataFrame) -> DataFrame:
    """Return each question's ranked hit ``ids``, relevant hit count (``right``) and reciprocal rank (``rr``)."""
    match_conditions = (
        (size(col("named")[name]) == 0)
        | array_contains(col("named")[name], col(name).cast("string"))
        for name in MENTION_COLUMNS
    )
    is_relevant = reduce(and_, match_conditions)
    ranked_hit = when(col("doc_id").isNotNull(), struct("hit_rank", "doc_id"))
    return (
        questions.select("question_id", "named")
        .join(with_card_columns(hits, cards, *MENTION_COLUMNS), "question_id", "left")
        .groupBy("question_id")
        .agg(
            sort_array(collect_list(ranked_hit))["doc_id"].alias("ids"),
            count_if(is_relevant).cast("int").alias("right"),
            coalesce(1 / F.min(when(is_relevant, col("hit_rank"))), lit(0.0)).alias(
                "rr"
            ),
        )
    )


def _tokenize(column_name: str) -> Column:
    """Split a text column into tokens: one per run of name characters and one per other character."""
    return regexp_extract_all(column_name, lit(f"(?s){_NAME_CHARACTER}+|."), 0)


def _accepted_values(column_name: str) -> Column:
    """Return the column values that satisfy both a question's mentions and its filter, or ``[null]`` if unconstrained."""
    filter_value = (
        active_filter(column_name)
        if column_name in QUESTION_FILTERS
        else lit(None).cast("string")
    )
    if column_name not in MENTION_COLUMNS:
        return array(filter_value)
    mentions = col("named")[column_name]
    matching_mentions = F.filter(
        mentions, lambda value: filter_value.isNull() | (value == filter_value)
    )
    return when(size(mentions) > 0, matching_mentions).otherwise(array(filter_value))
