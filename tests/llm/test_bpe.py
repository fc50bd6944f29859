"""Tests that trie-based BPE encoding produces the same token IDs as the tokenizers library."""

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tableshift.llm.bpe import BpeTokenizer, resolve_tokenizer_path
from tableshift.llm.merges import Merges, TrieEncoder
from tableshift.llm.queries import TOKENIZER_FILE, token_digests
from tableshift.sources.scan import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose, read_sample_rows
from tests.support import to_multiset

TRICKY = [
    "It's  THEY'RE 'll o'clock '''s 1234 x²",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> <|endoftext </w> ÿ",
    "e \u0301 \u1112\u1161\u11ab \u2000x\u3000y\u2028z\u200b\ufeff \u1c89\U000105c0a\U000323b0",
    "a" * 30_001 + " " + "a" * 30_000 + "b",
    prose(0, 50_000, "ru"),
    "".join(map(chr, [*range(0x3000), *range(0xE000, 0x20000, 7)])),
]


def test_sample_digests_match_reference_tokenizer(spark, sample):
    reference = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER_FILE)))
    docs = read_sample_rows(sample, "documents")
    expected = []
    for row, encoded in zip(
        docs, reference.encode_batch([row["text"] for row in docs]), strict=True
    ):
        texts = " ".join(map(str, encoded.ids)), reference.decode(encoded.ids, False)
        expected.append(
            (
                row["doc_id"],
                len(encoded),
                *(sha256(t.encode()).hexdigest() for t in texts),
            )
        )
    assert to_multiset(token_digests(spark, sample)) == to_multiset(expected)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_duplicate_and_long_texts_match_reference_tokenizer(spark, name):
    reference = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    bpe = BpeTokenizer(resolve_tokenizer_path(name))
    docs_df = make_documents(spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *TRICKY])
    result_df = docs_df.withColumn("ids", bpe.encode("text")).withColumn(
        "back", bpe.decode("ids")
    )
    for row in result_df.collect():
        assert row.ids == reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == reference.decode(row.ids, skip_special_tokens=False)


def test_handles_nulls_unknown_ids_and_empty_input(spark):
    bpe = BpeTokenizer(resolve_tokenizer_path(TOKENIZER_FILE))
    ids_df = create_literal_df(
        spark, [(None,), ([],), ([0, None, -5, 10**6, 1],)], "ids array<int>"
    )
    assert to_multiset(ids_df.select(bpe.decode("ids"))) == to_multiset(
        [("",), ("",), ('! "',)]
    )
    assert make_documents(spark, [None]).select(bpe.round_trip("text")).first()[0] == (
        [],
        "",
    )
    assert make_documents(spark, []).select(bpe.encode("text")).collect() == []


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=25),
    st.lists(st.text("ab", min_size=1, max_size=14), unique=True),
)
def test_trie_encoder_matches_sequential_merges(index_pairs, words):
    vocab, merge_pairs = [b"a", b"b"], {}
    for index_pair in index_pairs:
        left, right = (index % len(vocab) for index in index_pair)
        if (merged_token := vocab[left] + vocab[right]) not in vocab and len(
            merged_token
        ) < 9:
            merge_pairs[len(vocab)] = left, right
            vocab.append(merged_token)
    ids, ranks = (
        {value: i for i, value in enumerate(values)}
        for values in (vocab, merge_pairs.values())
    )

    def apply_merges(tokens: list[int]) -> list[int]:
        pairs = enumerate(zip(tokens, tokens[1:], strict=False))
        rank, pos = min(
            ((ranks[pair], pos) for pos, pair in pairs if pair in ranks),
            default=(None, 0),
        )
        return (
            tokens
            if rank is None
            else apply_merges([*tokens[:pos], rank + 2, *tokens[pos + 2 :]])
        )

    actual = TrieEncoder(Merges(ids, ranks, merge_pairs, False)).encode(
        pa.array(words, pa.string())
    )
    assert actual.to_pylist() == [
        apply_merges(list(map("ab".index, word))) for word in words
    ]
