"""Check the backtracking BPE encoder and the decoder against the `tokenizers` library."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from clickwake.llm.bpe import Vocabulary, decode, encode, get_stable_characters
from clickwake.llm.queries import TOKENIZER_FILE, tokenize_documents
from tests.llm.support import create_documents_df, prose, read_sample_rows
from tests.support import to_multiset

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_TEXTS = [
    "",
    " \n\t ",
    "ΟΔΟΣ İstanbul e\u0301",
    "it's WE'LL !'s",
    "a<|endoftext|>b <|ENDOFTEXT|>",
]
EDGE_CASE_TEXTS += [
    "x\x1cy\xa0z\x00",
    "a" * 5000,
    "=" * 777 + "-" * 333,
    "1234 ½ 😀😀 日本語",
    "</w> ₜ\u0301",
]
EDGE_CASE_TEXTS += ["a" + " " * 100_000 + "\n 's  'd\u2003\x85 b "]


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_edge_case_and_random_texts_match_reference_tokenizer(tokenizer_dir, file):
    rng = random.Random(1)
    stable_chars = get_stable_characters()
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices("aabnt e!'s\n.0É", k=80)) for _ in range(500)
    ]
    texts += [
        " ".join(f"a{c}1{c}\u0301\u0323" for c in stable_chars[start : start + 50])
        for start in range(0, len(stable_chars), 50)
    ]
    vocabulary = Vocabulary(tokenizer_dir / file)
    reference = Tokenizer.from_file(str(tokenizer_dir / file))
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = vocabulary.encoder(pa.array(texts))
    assert ids.to_pylist() == expected
    assert vocabulary.decoder(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize("seed", range(10))
def test_backtracking_matches_standard_bpe_for_random_merges(tmp_path, seed):
    rng = random.Random(seed)
    subwords = ["a", "b"]
    merges = []
    while len(merges) < 25:
        if "".join(pair := tuple(rng.choices(subwords[:12], k=2))) not in subwords:
            merges.append(pair)
            subwords.append("".join(pair))
    tokens = [*pre_tokenizers.ByteLevel.alphabet(), *subwords[2:]]
    reference = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    reference.save(str(tmp_path / "random.json"))
    words = ["".join(rng.choices(subwords, k=rng.randint(1, 12))) for _ in range(300)]
    ids = Vocabulary(tmp_path / "random.json").encoder(pa.array(words))
    assert ids.to_pylist() == [reference.encode(word).ids for word in words]


def test_byte_level_round_trip_is_lossless_for_edge_case_rows(spark, tokenizer_dir):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, None),
        (51, prose(random.Random(2), 300_000)),
    ]
    rows += [(52, "twice")] * 2
    vocabulary = Vocabulary(tokenizer_dir / "byte_bpe_50k.json")
    encoded_df = encode(
        create_documents_df(spark, rows),
        vocabulary,
        keep=["doc_id", "token_ids", "dotted.name"],
    )
    assert encoded_df.columns == ["doc_id", "dotted.name", "token_ids"]
    assert to_multiset(decode(encoded_df, vocabulary)) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert (
        decode(encode(create_documents_df(spark, []), vocabulary), vocabulary).count()
        == 0
    )


def test_decode_skips_null_and_unknown_ids(spark, tokenizer_dir):
    rows = [(1, None), (2, []), (3, [None, 64, -5, 10**6, 65]), (4, [127])]
    encoded_df = spark.createDataFrame(
        rows, "doc_id BIGINT, token_ids ARRAY<INT>"
    ).coalesce(1)
    decoded_df = decode(encoded_df, Vocabulary(tokenizer_dir / "byte_bpe_50k.json"))
    assert set(to_multiset(decoded_df)) == {(1, ""), (2, ""), (3, "ab"), (4, "\ufffd")}


def test_rejects_unsupported_tokenizer(tmp_path):
    Tokenizer(models.BPE()).save(str(tmp_path / "plain.json"))
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(tmp_path / "plain.json")


def test_sample_documents_match_reference_tokenizer(spark, sample_dir, tokenizer_dir):
    reference = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
    expected = Counter()
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        ids = reference.encode(text, add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected[
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in digest_inputs),
        ] += 1
    assert to_multiset(tokenize_documents(spark, sample_dir)) == expected
