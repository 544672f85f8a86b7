import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rosterlake.llm import queries, tokenizer
from rosterlake.llm.token_counts import count_tokens
from rosterlake.llm.token_store import read_token_store, write_token_store
from rosterlake.llm.tokenizer import Encoder, default_tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, RandomTextGenerator, make_documents_df
from tests.support import assert_rows_equal

# Fragments where a chunk boundary could change tokenization: whitespace, punctuation, contractions and a special token.
FRAGMENTS = [
    *filter(str.isspace, map(chr, range(0x3001))),
    *"    \n\n",
    *"aaé7..,!*)'😀\u180e語",
]
FRAGMENTS += ["'s", "the", "<|endoftext|>"]


def generate_edge_case_texts() -> list[str]:
    gen = RandomTextGenerator(12)
    return [
        "",
        *("".join(gen.choices(FRAGMENTS, k=gen.randrange(60))) for _ in range(1500)),
        "x" * 3000,
        "",
    ]


def encode_texts(
    texts: list[str | None], name: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode(texts)
    reference_tokenizer = Tokenizer.from_file(path)
    return [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
@pytest.mark.parametrize("batch_bytes", [50, tokenizer.BATCH_BYTES])
def test_batching_chunking_and_cache_eviction_preserve_tokens(
    monkeypatch, name, batch_bytes
):
    monkeypatch.setattr(tokenizer, "MEMORY_BYTES", 2000)
    path = Path(os.environ["TOKENIZER_DIR"], name)
    texts = generate_edge_case_texts()
    encoder = Encoder(path.suffix, path.read_bytes(), batch_bytes)
    expected = encode_texts(texts, name)
    ids, offsets = encoder.ids(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected
    assert encoder.lengths(pa.array(["skipped", *texts])[1:]).tolist() == list(
        map(len, expected)
    )


def test_counts_tokens_for_every_row_without_truncation(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "nameless"),
        (9, "twice"),
        (9, "twice"),
        (10, RandomTextGenerator(13).text(80_000)),
    ]
    lengths = map(len, encode_texts([text for _, text in rows]))
    expected = [
        (id, len((text or "").encode()), length)
        for (id, text), length in zip(rows, lengths)
    ]
    assert_rows_equal(
        count_tokens(
            make_documents_df(spark, rows), default_tokenizer(), batch_bytes=100_000
        ),
        expected,
    )
    assert count_tokens(make_documents_df(spark, []), default_tokenizer()).isEmpty()


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    invalid_df = spark.range(1).selectExpr("id AS doc_id", "string(X'61FF62') AS text")
    assert_rows_equal(
        count_tokens(invalid_df, default_tokenizer()),
        [(0, 5, len(encode_texts(["a\ufffdb"])[0]))],
    )


@pytest.mark.parametrize("end_id", [0, 70_000], ids=["16 bits", "32 bits"])
def test_token_store_round_trips_documents_in_id_order(spark, tmp_path, end_id):
    gen = RandomTextGenerator(14)
    path = str(tmp_path / "a store+%41")
    rows = [
        (None, "nameless"),
        (-5, "a"),
        (-5, "a"),
        (-5, "b"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, gen.text(60_000)),
    ]
    rows += [(id, gen.text(20)) for id in range(100, 400, 3)]
    write_token_store(
        make_documents_df(spark, gen.sample(rows, len(rows))),
        path,
        default_tokenizer(),
        end_id,
    )

    arrays = [
        np.array([*ids, end_id], "<u4")
        for ids in encode_texts([text for _, text in rows])
    ]
    offsets = accumulate(map(len, arrays), initial=0)
    expected = [
        (id, offset, array.tobytes())
        for (id, _), offset, array in zip(rows, offsets, arrays)
    ]
    assert_rows_equal(read_token_store(spark, path), expected)
    filtered_df = read_token_store(spark, path, col("doc_id").isin(1, 103, 109))
    assert_rows_equal(filtered_df, [row for row in expected if row[0] in (1, 103, 109)])
    with pytest.raises(FileExistsError):
        write_token_store(
            make_documents_df(spark, rows), path, default_tokenizer(), end_id
        )


def test_empty_token_store_is_readable(spark, tmp_path):
    write_token_store(
        make_documents_df(spark, []), str(tmp_path), default_tokenizer(), 0
    )
    assert read_token_store(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    ("place", "complaint"), [(10, "not written with the dictionary"), (-1, "checksum")]
)
def test_reading_corrupt_shard_raises(spark, tmp_path, place, complaint):
    write_token_store(
        make_documents_df(spark, [(1, "some text")]),
        str(tmp_path),
        default_tokenizer(),
        0,
    )
    (shard,) = tmp_path.glob("shard-*.bin")
    # Simulate corruption by flipping one bit in the header or the last frame.
    corrupted = bytearray(shard.read_bytes())
    corrupted[place] ^= 1
    shard.write_bytes(corrupted)
    with pytest.raises(Exception, match=complaint):
        read_token_store(spark, str(tmp_path)).collect()


def test_sample_counts_and_stored_tokens_are_exact_and_dictionary_improves_compression(
    spark, sample_data, tmp_path
):
    data_dir = f"{sample_data}/sf0.01"
    sample = (
        pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    arrays = [np.array([*ids, 0], "<u4") for ids in encode_texts(sample["text"])]
    counts = [
        (id, len(array) - 1, len(array) > 513)
        for id, array in zip(sample["doc_id"], arrays)
    ]
    assert_rows_equal(queries.token_counts(spark, data_dir).drop("n_bytes"), counts)

    offsets = accumulate(map(len, arrays), initial=0)
    checksums = zip(
        sample["doc_id"], offsets, map(len, arrays), map(zlib.crc32, arrays)
    )
    assert_rows_equal(
        queries.stored_token_ids(spark, data_dir, store=str(tmp_path)), checksums
    )
    size_without_dictionary = sum(
        len(zstandard.compress(array.astype("<u2").tobytes())) for array in arrays
    )
    assert (
        sum(shard.stat().st_size for shard in tmp_path.glob("shard-*.bin"))
        < 0.9 * size_without_dictionary
    )
