import hashlib
import random
from functools import cache

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm import bpe, jobs, merging
from kerbline.llm.pre_tokens import SPLIT_PATTERN, split
from tests.llm.support import table, to_utf8_array, with_conflicting_columns
from tests.support import assert_rows_equal


@cache
def tokenizer() -> bpe.Tokenizer:
    return bpe.Tokenizer.from_file(jobs.VOCABULARY_FILE)


def make_reference_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def library() -> tiktoken.Encoding:
    return make_reference_encoding(tokenizer().ranks)


def test_rank_queue_pops_in_order_across_three_bitmap_levels():
    queue = merging.RankQueue(100_000)
    ranks = [
        0,
        63,
        64,
        4095,
        4096,
        99_999,
        *random.Random(0).sample(range(99_999), 300),
    ]
    for rank in ranks:
        queue.bucket(rank).append(1)
    assert [
        rank for rank, positions in iter(queue.pop, None) for _ in positions
    ] == sorted(ranks)


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.text("'' \n\x85\u2003stlrev1é!\u0301", max_size=12), min_size=1, max_size=4
    )
)
def test_pre_tokens_match_split_pattern(texts):
    expected = [
        [match.encode() for match in regex.findall(SPLIT_PATTERN, text)]
        for text in texts
    ]
    assert split(to_utf8_array(texts)).to_pylist() == expected


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text("the '\n\t\x1c\x85 sl1é!"), min_size=1, max_size=4))
def test_encoding_matches_tiktoken_and_round_trips(texts):
    token_ids = tokenizer().encode(to_utf8_array(texts))
    assert token_ids.to_pylist() == [library().encode_ordinary(text) for text in texts]
    assert tokenizer().decode(token_ids) == to_utf8_array(texts)


def test_unicode_splitting_matches_tiktoken():
    # Each byte pair merges unless it spans a pre-token boundary, so the token IDs reveal the next character's class.
    ranks = {bytes([byte]): byte for byte in range(256)}
    for pair in (bytes([first, second]) for first in b"a1!" for second in range(256)):
        ranks[pair] = len(ranks)
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [f"a{character}1{character}!{character}" for character in characters]
    reference = make_reference_encoding(ranks)
    actual = bpe.Tokenizer(ranks).encode(to_utf8_array(texts)).to_pylist()
    assert [
        text[1]
        for text, token_ids in zip(texts, actual, strict=True)
        if token_ids != reference.encode_ordinary(text)
    ] == []


@pytest.mark.parametrize("seed", range(5))
@pytest.mark.parametrize("fewest_together", [1, 20, 10**9])
def test_merge_order_matches_tiktoken_when_merges_create_lower_rank_pairs(
    seed, fewest_together, monkeypatch
):
    monkeypatch.setattr(merging, "FEWEST_TOGETHER", fewest_together)
    rng = random.Random(seed)
    ranks = {bytes([byte]): byte for byte in range(256)}
    for _ in range(60):
        ranks.setdefault(bytes(rng.choices(b"ab", k=rng.randint(2, 6))), len(ranks))
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(300)]
    assert bpe.Tokenizer(ranks).encode(to_utf8_array(texts)).to_pylist() == list(
        map(make_reference_encoding(ranks).encode_ordinary, texts)
    )


def test_very_long_pre_tokens():
    texts = [
        "a" * 20_000,
        "".join(random.Random(0).choices("thenoré", k=20_000)),
        "=" * 20_001,
    ]
    assert tokenizer().encode(to_utf8_array(texts)).to_pylist() == [
        library().encode_ordinary(text) for text in texts
    ]
    large_input = to_utf8_array(["theand" * 100_000])
    assert tokenizer().decode(tokenizer().encode(large_input)) == large_input


def test_edge_case_rows_round_trip(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "<|endoftext|>"),
        *[(3, "naïve 🙂")] * 2,
        (4, "many words " * 100_000),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    decoded_df = bpe.decode(bpe.encode(docs, tokenizer()), tokenizer())
    assert decoded_df.columns == [*docs.columns, "token_ids", "decoded"]
    assert_rows_equal(
        decoded_df.select("doc_id", "decoded"),
        [(doc_id, (text or "").encode()) for doc_id, text in rows],
    )
    assert bpe.encode(docs.limit(0), tokenizer(), verify=True).collect() == []


def test_decode_returns_null_for_invalid_token_ids(spark):
    token_ids_df = table(
        spark,
        enumerate([None, [None], [-1], [64, 10**6], []]),
        "number int, token_ids array<int>",
    )
    assert_rows_equal(
        bpe.decode(token_ids_df, tokenizer()).drop("token_ids"),
        [*((i, None) for i in range(4)), (4, b"")],
    )


def test_document_tokens_job_matches_tiktoken(spark, data_dir):
    expected = []
    for doc in jobs.read_corpus_table(spark, data_dir).collect():
        token_ids = library().encode_ordinary(doc.text)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), doc.text)
        )
        expected.append((doc.doc_id, len(token_ids), *digests))
    assert_rows_equal(jobs.document_tokens(spark, data_dir), expected)
