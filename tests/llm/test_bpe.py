import json
import os
import random
from hashlib import sha256
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from cellwave.errors import InputError
from cellwave.llm.bpe import decode_tokens, encode_texts
from cellwave.llm.queries import token_digests
from cellwave.llm.rows import read_table
from cellwave.llm.vocabulary import load_vocabulary
from tests.llm.support import (
    collect_by_id,
    make_documents,
    generate_text,
    with_clashing_columns,
)

FOLDER = os.environ.get("TOKENIZER_DIR")
WORDS = f"{FOLDER}/word_bpe_49k.json"
BYTES = f"{FOLDER}/byte_bpe_50k.json"


@pytest.fixture(autouse=True)
def vocabularies():
    if not FOLDER:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of the vocabularies", pytrace=False
        )


def make_edge_case_texts():
    rng = random.Random(4)
    fragments = [
        *"  \n\t\r\xa0\x85\x1c 　aAsS'1½!.éİẞΣς̣́中😀\x00",
        *("'ll", "'RE", "the", "ΟΔΟΣ", "слово"),
        *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
    ]
    latin_texts = [f"a{chr(c)}b {chr(c)}  {chr(c)}{chr(c)}'s" for c in range(0x250)]
    random_chars = [chr(c) for c in rng.sample(range(0xE000, 0x20000), 3000)]
    return [
        *(None, "", " ", "a" * 1001, "ha" * 777, "!" * 300, generate_text(0, 40_000)),
        generate_text(1, 1500).replace(" ", ""),
        *("".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)),
        *(" x".join(random_chars[i : i + 30]) for i in range(0, 3000, 30)),
        *latin_texts,
    ]


@pytest.mark.parametrize("path", [WORDS, BYTES], ids=["words", "bytes"])
def test_token_ids_and_decoded_texts_match_tokenizers_library(spark, path):
    texts = make_edge_case_texts()
    tokenizer = Tokenizer.from_file(path)
    docs = with_clashing_columns(make_documents(spark, texts))
    result = collect_by_id(encode_texts(docs, load_vocabulary(path), decoded=True))
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert result[doc_id] == (
            doc_id,
            ids,
            tokenizer.decode(ids, skip_special_tokens=False),
        ), text


def test_byte_level_round_trip_is_lossless(spark):
    texts = make_edge_case_texts()
    vocabulary = load_vocabulary(BYTES)
    decoded = decode_tokens(
        encode_texts(make_documents(spark, texts), vocabulary), vocabulary
    )
    assert sorted(decoded.collect()) == [
        (doc_id, text or "") for doc_id, text in enumerate(texts)
    ]


def test_token_digests_hashes_ids_and_decoded_texts(spark, sample_dir):
    tokenizer = Tokenizer.from_file(WORDS)
    result = collect_by_id(token_digests(spark, sample_dir))
    for row in read_table(spark, sample_dir, "documents").collect():
        ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = [sha256(text.encode()).hexdigest() for text in texts]
        assert result[row.doc_id] == (row.doc_id, len(ids), *digests)


def test_handles_nulls_duplicates_invalid_token_ids_and_empty_input(spark):
    vocabulary = load_vocabulary(BYTES)
    duplicate_docs = make_documents(spark, [(None, "a"), (None, "a")])
    assert encode_texts(duplicate_docs, vocabulary).collect() == [(None, [64])] * 2
    assert encode_texts(make_documents(spark, [None]), vocabulary).collect() == [
        (0, [])
    ]
    assert encode_texts(make_documents(spark, []), vocabulary).collect() == []
    token_rows = [(0, None), (1, [64, None, -1, 10**12, 65]), (2, [127])]
    encoded = spark.createDataFrame(
        token_rows, "doc_id bigint, token_ids array<bigint>"
    )
    assert dict(decode_tokens(encoded, vocabulary).collect()) == {
        0: "",
        1: "ab",
        2: "�",
    }


def test_rejects_tokenizer_with_unsupported_normalizer(tmp_path):
    config = json.loads(Path(WORDS).read_text(encoding="utf-8")) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(InputError, match="normalizer"):
        load_vocabulary(str(tmp_path / "other.json"))
