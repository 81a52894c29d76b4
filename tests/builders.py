"""Test data builders. All services, metrics, cards and questions here are synthetic."""

import re
from datetime import date, datetime, timedelta, timezone
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from gaugebook import schemas
from gaugebook.sources.tables import TABLES, table_path

DAY = date(2026, 3, 8)
SERIES = {
    "service": "shop",
    "environment": "prod",
    "region": "north",
    "metric_name": "latency_ms",
    "unit": "ms",
    "labels": "",
}
HEADER = "timestamp,date,service,environment,region,metric_name,metric_value,unit,labels,source_csv"


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def at(hours: float) -> datetime:
    """Return the UTC timestamp ``hours`` after the start of ``DAY``."""
    return datetime(DAY.year, DAY.month, DAY.day, tzinfo=timezone.utc) + timedelta(
        hours=hours
    )


def table(spark, schema, rows) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_data_folder(path, **tables: list[dict]) -> str:
    """Write a data folder for the named queries. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            table_path(path, name),
        )
    return str(path)


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def records(df: DataFrame, *order_by: str) -> list[dict]:
    arrow_table = df.toArrow()
    return (
        arrow_table.sort_by([(name, "ascending") for name in order_by])
        if order_by
        else arrow_table
    ).to_pylist()


def column(df: DataFrame, name: str, *order_by: str) -> list:
    return [row[name] for row in records(df, *(order_by or [name]))]


def sample(hours: float, value: float, **overrides) -> dict:
    timestamp = at(hours)
    measurement = {
        "sample_ts": timestamp,
        "sample_day": timestamp.date(),
        "metric_value": float(value),
    }
    return {**SERIES, **measurement, "export_date": timestamp.date(), **overrides}


def samples(spark, rows) -> DataFrame:
    return table(spark, schemas.CLEAN_SAMPLES, rows)


def every(hours: float, values, **overrides) -> list[dict]:
    """Build samples spaced ``hours`` apart. A None value leaves a gap."""
    return [
        sample(step * hours, value, **overrides)
        for step, value in enumerate(values)
        if value is not None
    ]


def line(**overrides) -> dict:
    return {
        **SERIES,
        "export_date": DAY,
        "sample_time": "2026-03-08T00:00:00Z",
        "metric_value": "1",
        **overrides,
    }


def saved_window(day_offset: int, average: float | None, **overrides) -> dict:
    start = at(24 * day_offset)
    window = {
        "win_date": start.date(),
        "win_start": start,
        "win_end": start + timedelta(hours=1),
    }
    return {**SERIES, **window, "avg_value": average, **overrides}


def rule(target: float, **overrides) -> dict:
    return {
        "service": "shop",
        "metric_name": "latency_ms",
        "target_value": float(target),
        **overrides,
    }


def card(doc_id: str, embedding=(1.0, 0.0), **metadata) -> dict:
    return {
        "doc_id": doc_id,
        "card_text": f"text of {doc_id}",
        "embedding": list(embedding),
        **metadata,
    }


def question(question_id: int, embedding=(1.0, 0.0), **overrides) -> dict:
    vector = None if embedding is None else list(embedding)
    return {
        "question_id": question_id,
        "question": "what happened?",
        "embedding": vector,
        **overrides,
    }


def csv_text(rows) -> str:
    """Format samples as a CSV export with the full header."""
    template = "{instant},,{service},{environment},{region},{metric_name},{metric_value},{unit},{labels},"
    return (
        "\n".join(
            [
                HEADER,
                *(
                    template.format(instant=row["sample_ts"].isoformat(), **row)
                    for row in rows
                ),
            ]
        )
        + "\n"
    )


def default_vector(text: str | None) -> np.ndarray:
    """Embed text with a reference implementation of the default model (signed feature hashing)."""
    vector, occupied = np.zeros((2, 384))
    for term in set(re.findall(r"[^\W_]+(?:[-_][^\W_]+)*", (text or "").lower())):
        words = [
            (word, 1 if word[0] in "0123456789" else 4)
            for word in re.split("[-_]", term)
        ]
        for feature, weight in [*words, (term, 8)] if len(words) > 1 else words:
            checksum = crc32(feature.encode())
            vector[checksum % 384] += -weight if checksum >= 2**31 else weight
            occupied[checksum % 384] = 1
    vector = vector if vector.any() else occupied
    return vector / (np.linalg.norm(vector) or 1)


def with_default_vectors(rows: list[dict], text_col: str) -> list[dict]:
    return [{**row, "embedding": default_vector(row[text_col])} for row in rows]


def squared_distance(left, right) -> float:
    return float(np.square(np.float32(left).astype(float) - np.float32(right)).sum())


def passes_filters(query: dict, candidate: dict) -> bool:
    wildcards = {"doc_type": "any", "environment": "any", "service": "", "region": ""}
    return all(
        query.get(name) in (None, wildcards[name], candidate.get(name))
        for name in wildcards
    )


def brute_force_hits(query: dict, cards: list[dict]) -> list[tuple[float, str]]:
    """Return a question's top-k hits as (distance, doc_id), using exhaustive search."""
    k = 6 if query.get("top_k") is None else max(query["top_k"], 0)
    matches = (candidate for candidate in cards if passes_filters(query, candidate))
    return sorted(
        (squared_distance(query["embedding"], doc["embedding"]), doc["doc_id"])
        for doc in matches
    )[:k]


def hits_by_question(
    hits: DataFrame, question_id: str = "question_id"
) -> dict[int, list[tuple[float, str]]]:
    """Group hits by question as (distance, doc_id) in rank order, asserting that ranks are consecutive from 1."""
    grouped_hits: dict[int, list[tuple[float, str]]] = {}
    for hit in records(hits, question_id, "hit_rank"):
        grouped_hits.setdefault(hit[question_id], []).append(
            (hit["distance"], hit["doc_id"])
        )
        assert hit["hit_rank"] == len(grouped_hits[hit[question_id]])
    return grouped_hits
