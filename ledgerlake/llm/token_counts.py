"""Token counts of documents under a byte-pair vocabulary, without encoding them."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.llm.batches import map_slices, schema_of
from ledgerlake.llm.vocabulary import merge_counts


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer`` is the path of a byte-level byte-pair model in JSON.  Special
    strings inside a text count as one token each; none are added.  A null or
    empty text has no bytes and no tokens.
    """
    name = os.path.basename(tokenizer)
    docs.sparkSession.sparkContext.addFile(tokenizer)

    def counted(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = merge_counts(name)
        texts = [text or "" for text in batch.column(text_col).to_pylist()]
        sizes, tokens = [len(text.encode("utf-8")) for text in texts], [counts.count(text) for text in texts]
        return pa.record_batch([batch.column(id_col), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())], [id_col, "n_bytes", "n_tokens"])

    return map_slices(docs.select(id_col, text_col), text_col, counted, schema_of(docs, [id_col], "n_bytes long, n_tokens long"))
