import hashlib
import random

import numpy as np
import pytest
import tiktoken
from pyspark.errors import PythonException

from tablewright.llm import jobs, tokens
from tablewright.llm.bpe import (
    SPLIT_PATTERN,
    WINDOW_BYTES,
    bpe_decode,
    bpe_encode,
    read_ranks,
)
from tests.helpers import rows, values
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def test_job_matches_tiktoken(spark, data_dir, corpus):
    encode = make_reference_encoder(
        read_ranks(tokens.tokenizer_file("byte_bpe_50k.tiktoken"))
    )
    expected = [
        (
            doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in corpus
        for ids in [encode(text)]
    ]
    assert sorted(rows(jobs.bpe_round_trip(spark, data_dir))) == sorted(expected)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_match_tiktoken_and_round_trip(documents, monkeypatch, name):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 1000)
    ranks = read_ranks(tokens.tokenizer_file(name))
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(" \n\t\r 　\u0085'stlre1.é한😀", k=60)) for _ in range(500)
    ]
    unicode_text = " ".join(
        f"a{chr(codepoint)}1{chr(codepoint)}  {chr(codepoint)}"
        for codepoint in range(0x530)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_texts,
        unicode_text,
        "a" * 5001,
        " " * 999 + "x",
        "=-" * 700,
        generate_text(1, 1_000_000),
    ]
    result = bpe_decode(
        bpe_encode(documents([(None, text) for text in texts]).coalesce(1), ranks),
        ranks,
    )
    encode = make_reference_encoder(ranks)
    assert rows(result, "token_ids", "decoded") == [
        (encode(text), (text or "").encode()) for text in texts
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_long_pretokens_match_tiktoken_across_window_boundaries(documents, name):
    ranks = read_ranks(tokens.tokenizer_file(name))
    rng = random.Random(1)
    periodic_texts = [" " + unit * 7001 for unit in ("a", "-", "0", "abc", "😀", "\n")]
    random_texts = [
        "".join(rng.choices(alphabet, k=30_000))
        for alphabet in ("ACGT", "日本語中文字", "etaoinshr")
    ]
    char_runs = "".join(rng.choice("-=*.") * rng.randrange(1, 900) for _ in range(10))
    boundary_texts = ["x" * (WINDOW_BYTES + offset) for offset in (-1, 0, 1)]
    texts = [*periodic_texts, *random_texts, char_runs, *boundary_texts]
    assert values(bpe_encode(documents(texts), ranks), "token_ids") == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_empty_input_and_null_or_unknown_token_ids(documents, frame):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 300}
    assert rows(bpe_decode(bpe_encode(documents([]), ranks), ranks)) == []
    assert rows(bpe_encode(documents(["abc"]), ranks), "token_ids") == [
        ((300).to_bytes(4, "little"),)
    ]
    assert rows(bpe_decode(frame("token_ids binary", [None]), ranks), "decoded") == [
        (b"",)
    ]
    with pytest.raises(PythonException, match="do not come from this vocabulary"):
        rows(
            bpe_decode(frame("token_ids binary", [(299).to_bytes(4, "little")]), ranks)
        )
