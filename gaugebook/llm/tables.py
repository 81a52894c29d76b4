"""Read the corpus tables in a data directory, each stored as ``<name>.parquet``.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
- ``benchmark``: ``item_id``, ``text``
- ``labels``: ``doc_id``, ``quality``
- ``pages``: ``page_id``, ``url``
- ``embeddings``: ``vec_id``, ``embedding``, ``label``
"""

from pyspark.sql import DataFrame, SparkSession

from gaugebook.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, inferring the schema from its files because ids may be numbers or strings."""
    return spark.read.parquet(table_path(data_dir, name))
