"""Test BPE token ids against tiktoken, and the encode/decode round trip."""

import os
import random
import struct
import sys
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from postpulse.llm import bpe, jobs
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    make_documents,
    random_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)
    )


@pytest.fixture(scope="module")
def library(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def encode_text(text, ranks):
    [words] = bpe.split_words(pa.array([text]))
    return [token for word in words for token in bpe.merge_word(word.encode(), ranks)]


@given(text=st.text() | st.text(" \n\t\x1c\u0085\u00a0'stlrea.1é日"))
def test_split_and_merge_match_tiktoken(ranks, library, text):
    assert encode_text(text, ranks) == library(text)


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(pattern):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    [matches] = bpe.split_words(pa.array([all_chars]), pattern)
    assert set(matches) == set(bytes(matcher.encode_ordinary(all_chars)).decode())


def test_encoded_documents_match_tiktoken_and_round_trip(
    spark, small_batches, ranks, library
):
    rng = random.Random(5)
    rows = [
        (i, f"It's {random_text(rng, rng.randrange(200))}  <|endoftext|>\n\n")
        for i in range(80)
    ]
    rows += [*EDGE_CASE_DOCUMENTS, (80, "a\U000323b0's 1\U00011de0'll \uffff\ua7ce't")]
    encoded = bpe.encode(
        with_clashing_columns(make_documents(spark, rows)), ranks, block_words=500
    )
    actual = bpe.decode(encoded, ranks).collect()
    assert Counter((doc_id, *ids, text) for doc_id, ids, text in actual) == Counter(
        (doc_id, *library(text or ""), (text or "").encode()) for doc_id, text in rows
    )


def test_report_digests_match_tiktoken_ids(spark, library):
    def build_expected_row(doc_id, text):
        ids = library(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            sha256(packed).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    report = jobs.tokenise(make_documents(spark, EDGE_CASE_DOCUMENTS)).drop("ids")
    assert row_multiset(report) == Counter(
        build_expected_row(doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS
    )


def test_handles_empty_block_and_empty_input(spark, ranks):
    assert bpe.encode(make_documents(spark, [(1, None)]), ranks).collect() == [(1, [])]
    assert bpe.decode(bpe.encode(make_documents(spark, []), ranks), ranks).count() == 0


def test_invalid_token_ids_decode_to_null(spark, ranks):
    id_lists = [[ranks[b"a"]], [], None, [None], [ranks[b"a"], -1], [len(ranks)]]
    encoded = spark.createDataFrame([(ids,) for ids in id_lists], "ids ARRAY<INT>")
    decoded = [row.decoded for row in bpe.decode(encoded, ranks).collect()]
    assert decoded == [b"a", b"", None, None, None, None]


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError):
        bpe.encode(make_documents(spark, []), {b"a": 0})
