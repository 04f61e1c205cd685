"""Test bucket boundaries against exhaustive search, and batches by round-tripping their tokens."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from gatetally.llm.packing import (
    find_bucket_boundaries,
    pack_batches,
    build_padded_batches,
)
from gatetally.llm.tokens import Tokenizer
from tests.llm.support import (
    make_corpus_df,
    make_documents,
    generate_text,
    with_edge_case_rows,
)


def padded_size(histogram, boundaries) -> int:
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@pytest.mark.parametrize("n_buckets", [1, 2, 3, 5, 20])
def test_bucket_boundaries_minimise_padding(n_buckets):
    rng = random.Random(n_buckets)
    for size in range(1, 11):
        histogram = {n: rng.choice([1, 2, 50]) for n in rng.sample(range(1, 40), size)}
        *shorter_lengths, max_length = sorted(histogram)
        candidates = combinations(shorter_lengths, min(n_buckets, size) - 1)
        min_padded_size = min(
            padded_size(histogram, [*candidate, max_length]) for candidate in candidates
        )
        boundaries = find_bucket_boundaries(histogram, n_buckets)
        assert (
            len(boundaries) <= n_buckets
            and padded_size(histogram, boundaries) == min_padded_size
        )


def test_encoder_matches_whole_text_encoding_and_round_trips_long_words():
    tokenizer = Tokenizer.from_file()
    rng = random.Random(1)
    encoding = tokenizer.encoding()
    encode = tokenizer.encoder()
    separators = ["  ", ".\n\n", " \n ", "'s "]
    text = "".join(generate_text(rng, 5) + rng.choice(separators) for _ in range(9000))
    assert encode(text).tolist() == [
        *encoding.encode_ordinary(text),
        tokenizer.end_of_text,
    ]
    for edge_case in ("a" * 100_000, " " * 100_000, "<|endoftext|>", ""):
        assert encoding.decode(encode(edge_case).tolist()[:-1]) == edge_case


def test_batches_contain_every_token_once_within_token_budget(spark, work):
    tokenizer = Tokenizer.from_file()
    rng = random.Random(2)
    texts = (generate_text(rng, int(rng.paretovariate(0.9))) for _ in range(400))
    rows = with_edge_case_rows(make_documents(texts))
    rows += [rows[0] | {"doc_id": 999, "text": generate_text(rng, 20_000)}] + [
        rows[1]
    ] * 150
    docs = make_corpus_df(work, rows, "bucket", "slot", "n_tokens", "row_no")
    settings = {"max_length": 64, "n_buckets": 4, "token_budget": 200}
    packed = pack_batches(docs, tokenizer, **settings)
    actual = packed.orderBy("batch_id", "slot").collect()

    encode = tokenizer.encoder()
    encoded_docs = [(row["doc_id"], encode(row["text"] or "").tolist()) for row in rows]
    chunks = [
        (i, pos // 64, *t[pos : pos + 64])
        for i, t in encoded_docs
        for pos in range(0, len(t), 64)
    ]
    assert Counter((r.doc_id, r.piece_no, *r.token_ids) for r in actual) == Counter(
        chunks
    )

    histogram = Counter(row.n_tokens for row in actual)
    batches = defaultdict(list)
    boundaries = find_bucket_boundaries(histogram, 4)
    assert sum(row.padded_length for row in actual) == padded_size(
        histogram, boundaries
    )
    for row in actual:
        assert (
            row.n_tokens
            == len(row.token_ids)
            <= row.padded_length
            == boundaries[row.bucket]
        )
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert [batch_id for batch_id, _ in batches] == list(range(len(batches)))
    assert all(slots == list(range(len(slots))) for slots in batches.values())
    free_slots = [200 // length - len(slots) for (_, length), slots in batches.items()]
    assert min(free_slots) == 0 and sum(map(bool, free_slots)) <= 4

    repacked = pack_batches(docs.repartition(5), tokenizer, **settings)
    assert repacked.orderBy("batch_id", "slot").collect() == actual
    padded_batches = (
        build_padded_batches(packed, pad_id=-1).orderBy("batch_id").collect()
    )
    expected_sequences = [
        row.token_ids + [-1] * (row.padded_length - row.n_tokens) for row in actual
    ]
    assert [
        seq for batch in padded_batches for seq in batch.input_ids
    ] == expected_sequences


def test_empty_table_produces_no_batches(spark, work):
    assert pack_batches(make_corpus_df(work, []), Tokenizer.from_file()).collect() == []
