"""Composite join keys for documents whose ids may be null or non-unique."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def document_key(doc_id: str, text: str) -> Column:
    """Return the null-safe join column ``key``, a struct of the document id and text hash."""
    return F.struct(
        F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash")
    ).alias("key")
