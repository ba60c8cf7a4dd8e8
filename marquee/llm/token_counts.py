"""Token counts of whole texts, for budgeting and for filtering by context length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.pieces import byte_batches, encoder

# Characters encoded in one call of the tokenizer.
BATCH_CHARS = 1 << 20


def token_count(text: Column, tokenizer_file: str, batch_chars: int = BATCH_CHARS) -> Column:
    """Number of tokens of a text under a byte-level BPE ``tokenizer_file``; null counts 0.

    Only lengths leave the tokenizer's process. Texts are encoded in batches of equal size in
    characters, not rows, and a longer text is spread over several batches.
    """

    def count(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            totals = np.zeros(len(array), np.int64)
            for rows, parts in byte_batches((x.as_py() or "" for x in array), batch_chars):
                np.add.at(totals, rows, encoder(tokenizer_file).count(parts))
            yield pa.array(totals)

    return F.arrow_udf(count, "long")(text)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512, *,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Null and empty texts have 0 bytes and 0 tokens. Repeated rows are each counted; other
    columns are not read.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    return (docs.select(F.col(key), F.octet_length(content).cast("long").alias("n_bytes"),
                        token_count(F.col(text), tokenizer_file).alias("n_tokens"))
            .select("*", (F.col("n_tokens") > limit).alias("over_limit")))
