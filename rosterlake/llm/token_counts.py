"""Token counting with Arrow functions that return only lengths."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterlake.llm.corpus import doc_id, valid_utf8_text
from rosterlake.llm.tokenizer import BATCH_BYTES, broadcast_encoder_factory
from rosterlake.llm.words import to_byte_buffer


def count_tokens(
    documents: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row, using the given tokenizer file.

    Texts are encoded without a shuffle, in batches of ``batch_bytes`` regardless of row count. Longer texts are
    split only at points that cannot change their tokenization; see ``Encoder``.

    Null or empty text has zero bytes and zero tokens. Invalid UTF-8 bytes count as U+FFFD. Rows with null or
    duplicate ids are counted like any other.
    """
    encoder_factory = broadcast_encoder_factory(
        documents.sparkSession, tokenizer_path, batch_bytes
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_factory()
        for batch in batches:
            n_bytes = np.diff(to_byte_buffer(batch["text"])[1])
            columns = {
                "doc_id": batch["doc_id"],
                "n_bytes": n_bytes,
                "n_tokens": encoder.lengths(batch["text"]),
            }
            yield pa.record_batch(columns)

    return documents.select(doc_id(), valid_utf8_text()).mapInArrow(
        count_partition, "doc_id long, n_bytes long, n_tokens long"
    )
