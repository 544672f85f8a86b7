from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rosterlake.llm import census
from rosterlake.llm.corpus import row_key, text_or_empty
from rosterlake.llm.words import hash_spans, mix64, split_lowercase_words
from tests.llm.support import RandomTextGenerator, make_documents_df


def test_counts_are_exact_when_small_and_never_underestimated(spark, monkeypatch):
    class WordKeys:
        def __init__(self, block: pa.Table):
            self.words = " ".join(block["text"].to_pylist()).split()
            self.keys = split_lowercase_words(block["text"]).hashes

        def report(self, counts: np.ndarray, _: np.ndarray) -> pa.Table:
            return pa.table({"word": self.words, "count": counts})

    monkeypatch.setattr(census, "BATCH_BYTES", 3000)
    monkeypatch.setattr(census, "KEYS_PER_SHARD", 500)
    text_gen = RandomTextGenerator(26)
    vocabulary = text_gen.words(2000)
    texts = [
        " ".join(
            text_gen.choices(vocabulary, [1 / rank for rank in range(1, 2001)], k=30)
        )
        for _ in range(300)
    ]
    true_counts = Counter(" ".join(texts).split())
    docs_df = make_documents_df(spark, enumerate(texts)).select(
        row_key(), text_or_empty()
    )
    results = census.count_keys_across_blocks(
        docs_df, WordKeys, "word string, count double", keys_per_byte=0.1
    ).collect()
    assert len(results) == true_counts.total()
    assert all(
        1 <= count / true_counts[word] <= (1 if true_counts[word] <= 12 else 1.25)
        for word, count in results
    )


@pytest.mark.parametrize(("fan_out", "hops"), [(8, 2), (4, 3)])
def test_multi_hop_routing_preserves_key_and_sibling_counts_and_bounds_fan_in(
    spark, monkeypatch, fan_out, hops
):
    class NumberKeys:
        def __init__(self, block: pa.Table):
            self.numbers = np.array(
                " ".join(block["text"].to_pylist()).split(), np.uint64
            )
            self.keys = mix64(self.numbers >> 1) << 1 | self.numbers & 1

        def report(self, counts: np.ndarray, sibling_counts: np.ndarray) -> pa.Table:
            return pa.table(
                {"number": self.numbers, "own": counts, "twin": sibling_counts}
            )

    original_answers = census._answers
    max_fan_in_per_hop = []

    def answers_spy(requests_df, spans):
        fan_in_df = requests_df.groupBy("shard", requests_df.sender % spans[0]).count()
        max_fan_in_per_hop.append(fan_in_df.agg({"count": "max"}).first()[0])
        return original_answers(requests_df, spans)

    monkeypatch.setattr(census, "_answers", answers_spy)
    monkeypatch.setattr(census, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(census, "BATCH_BYTES", 1000)
    monkeypatch.setattr(census, "KEYS_PER_SHARD", 100)
    numbers = np.random.default_rng(27).zipf(1.2, (300, 30)) % 3000
    true_counts = Counter(numbers.ravel().tolist())
    texts = [None, "", *(" ".join(map(str, row)) for row in numbers)]
    docs_df = make_documents_df(spark, enumerate(texts)).select(
        row_key(), text_or_empty()
    )
    results = census.count_keys_across_blocks(
        docs_df, NumberKeys, "number long, own double, twin double", 0.1
    ).collect()

    assert (
        len(results) == true_counts.total()
        and len(max_fan_in_per_hop) == hops
        and max(max_fan_in_per_hop) <= fan_out
    )
    for number, key_count, sibling_count in results:
        for actual, expected in (
            (key_count, true_counts[number]),
            (sibling_count, true_counts[number ^ 1]),
        ):
            assert (
                expected
                <= actual
                <= expected * (1 if expected <= 12 else 1.1 ** (hops + 1))
            )


@pytest.mark.parametrize("span", [1, 2, 256, 257, 70_000])
def test_request_key_encoding_round_trips(span):
    keys = np.unique(
        np.random.default_rng(28).integers(0, 5 * span << 32, 1000, np.uint64)
    )
    requests = census._encode_requests(pa.scalar(7), keys, np.ones(len(keys)), span)
    assert requests["shard"].to_pylist() == list(range(0, 5 * span, span))
    assert (
        np.concatenate(
            [census._decode_request_keys(requests.slice(row, 1)) for row in range(5)]
        ).tolist()
        == keys.tolist()
    )


def test_routing_uses_minimum_hops_for_fan_out_limit():
    assert [
        census.plan_routing_hops(num_shards)
        for num_shards in (1, 4096, 4097, 12_500_000)
    ] == [[1], [1], [65, 1], [3536, 1]]


def test_word_hash_depends_on_every_byte_and_length():
    words = [bytes(length) for length in range(40)] + [
        bytes(offset) + b"x" + bytes(39 - offset) for offset in range(40)
    ]
    ends = np.cumsum([len(word) for word in words * 2])
    hashes = hash_spans(
        np.frombuffer(b"".join(words * 2), np.uint8), np.append(0, ends[:-1]), ends
    ).tolist()
    assert hashes[:80] == hashes[80:] and len(set(hashes)) == 80
