"""Test that packed sequences exactly reproduce the token IDs from tokenizing each full text."""

import os
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.rows import create_df
from tests.support import assert_same_rows
from trackloom.llm.kernels import token_ids
from trackloom.llm.packing import decompose, assign_length_buckets, write_buckets


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_decompose_splits_into_power_of_two_chunks_and_preserves_token_ids(
    spark, like_a_cluster, name
):
    rng = random.Random(0)
    texts = [
        " ".join(generate_words(rng, num_words)) for num_words in [*range(40), 30_000]
    ]
    texts += [*EDGE_CASE_TEXTS, "it's <|endoftext|> we 've\n\u0301 12.50"]
    chunks_by_doc = defaultdict(list)
    for row in decompose(
        with_conflicting_columns(create_documents_df(spark, texts)),
        tokenizer_path(name),
        1,
        64,
    ).collect():
        chunks_by_doc[row.doc_id].append(row)

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    for doc_id, text in enumerate(texts):
        expected_ids, chunks = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ], sorted(chunks_by_doc[doc_id])
        lengths = [64] * (len(expected_ids) // 64) + [
            bit for bit in (32, 16, 8, 4, 2, 1) if len(expected_ids) & bit
        ]
        assert [(row.start, row.length) for row in chunks] == list(
            zip(accumulate([0, *lengths]), lengths)
        )
        assert {(row.doc_tokens, len(row.ids) // row.length) for row in chunks} == {
            (len(expected_ids), 4)
        }
        assert (
            np.frombuffer(b"".join(row.ids for row in chunks), "<u4").tolist()
            == expected_ids
        )


def test_per_word_encoding_matches_full_text_encoding_despite_cache_eviction(
    monkeypatch,
):
    monkeypatch.setattr(token_ids, "MAX_REMEMBERED_WORDS", 50)
    monkeypatch.setattr(token_ids, "WORDS_PER_CALL", 5)
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    fragments = [
        *"aAeEJsSt'1.,!?<|> \n\t\x00\x1c\x85\u00a0\u0301\u030c\u0338ßİΣ가\u11a8\U0001f3b7",
        "<|endoftext|>",
        "'re",
    ]
    encoder = token_ids.Encoder(tokenizer.to_str())
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(100)
        ] + ["<|ENDOFTEXT|>"]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def test_sequence_ids_are_unique_deterministic_and_ordered_by_bucket(spark, tmp_path):
    rng = random.Random(0)
    rows = [(i, " ".join(generate_words(rng, i))) for i in range(30)] * 2 + [
        (None, "no id"),
        (None, "no id"),
    ]
    chunks_df = decompose(create_df(spark, DOCUMENTS, rows), tokenizer_path(), 1, 16)
    sequences = assign_length_buckets(chunks_df).orderBy("sequence_id").collect()
    assert (
        len({row.sequence_id for row in sequences})
        == len(sequences)
        == chunks_df.count()
    )
    assert [2**row.bucket for row in sequences] == sorted(
        row.length for row in sequences
    )

    write_buckets(
        assign_length_buckets(chunks_df.repartition(5)), str(tmp_path / "packed")
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "packed")).select(*sequences[0].asDict()),
        sequences,
    )
    assert {
        row.length
        for row in spark.read.parquet(str(tmp_path / "packed/bucket=3")).collect()
    } == {8}


def test_handles_empty_input_and_rejects_non_power_of_two_max_length(spark):
    assert assign_length_buckets(
        decompose(create_documents_df(spark, []), tokenizer_path(), 1)
    ).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        decompose(create_documents_df(spark, []), tokenizer_path(), 1, max_length=1000)
