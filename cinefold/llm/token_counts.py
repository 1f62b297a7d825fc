"""Token counts without encoding: most pre-tokens are known to be one token.

Before any text is read, every string of the vocabulary is encoded by itself;
those that give a single token form the whole-token set. A pre-token in that set
counts as one at once, and only the rest goes through merging.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.llm.bpe import ByteBpe, default_vocabulary, load, over_pieces
from cinefold.llm.staging import read_table, small_batches


def whole_tokens(bpe: ByteBpe) -> list[str]:
    """The vocabulary's strings that encode alone as exactly one token."""
    strings = []
    for token in bpe.tokens:
        try:
            strings.append(token.decode())
        except UnicodeDecodeError:
            continue  # part of a character, never a pre-token
    return [piece for piece, ids in bpe.encode_pieces(s for s in strings if s and s not in bpe.special) if len(ids) == 4]


def count_tokens(docs: DataFrame, bpe: ByteBpe, text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every document: UTF-8 bytes and tokens of the whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast((bpe, dict.fromkeys(whole_tokens(bpe), 1)))

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, whole = shared.value
        known: dict[str, int] = {}
        for batch in small_batches(batches):
            known.update(whole)
            counts = [sum(found) for found in over_pieces(vocabulary, batch["text"], known, lambda ids: len(ids) // 4)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": counts})

    rows = docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text"))
    return rows.withColumn("n_bytes", F.octet_length("text").cast("long")).mapInPandas(
        each, "doc_id long, n_bytes long, n_tokens long"
    )


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than a context of ``limit`` holds."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"), load(vocabulary or default_vocabulary()))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
