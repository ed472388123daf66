"""Corpus pipeline tests. The injected documents and PII are synthetic."""

import re

from tokenizers import Tokenizer

import corpus_pipeline
from tablewright.llm.tokens import tokenizer_file
from tablewright.plans.storage import materialize
from tests.helpers import rows


def test_each_stage_transforms_previous_stage_output(spark, frame, small_data_dir):
    source_df = spark.read.parquet(f"{small_data_dir}/documents.parquet")
    words = re.findall(
        "[a-z]+",
        " ".join(text for (text,) in rows(source_df.filter("lang = 'en'"), "text")),
    )[::-7]
    duplicate_text, unique_text, footer = (
        " ".join(words[start:end]) for start, end in ((0, 300), (300, 500), (500, 520))
    )
    injected = {
        -1: "한국어로 쓴 문장입니다. " * 30,
        -2: None,
        -3: f"{unique_text} jo@mail.example.org\n{footer}",
        -4: footer,
        -5: f"{duplicate_text} the\n{footer}",
        -6: duplicate_text,
        None: " ".join(words[600:700]),
    }
    injected_df = frame(
        "doc_id long, text string", [*injected.items(), (-6, duplicate_text)]
    )
    docs_df = source_df.unionByName(injected_df, allowMissingColumns=True).selectExpr(
        "*", "1 AS score", "2 AS n_lines", "3 AS row"
    )
    expected_dtypes, texts = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, small_data_dir))
        texts[name] = dict(rows(docs_df, "doc_id", "text"))
        assert docs_df.dtypes == expected_dtypes and set(
            rows(docs_df, "score", "n_lines", "row")
        ) == {(1, 2, 3)}

    assert texts["language_id"].keys() == {
        *range(source_df.count()),
        -3,
        -4,
        -5,
        -6,
        None,
    }
    assert (
        -4 not in texts["line_dedup"]
        and texts["line_dedup"][-5] == f"{duplicate_text} the"
    )
    assert injected.keys() & texts["near_duplicates"].keys() == {
        -3,
        -6,
        None,
    } and docs_df.count() == len(texts["pii"])
    assert (
        texts["pii"][-3] == f"{unique_text} [EMAIL]\n{footer}"
        and docs_df.filter("n_chars != length(text)").isEmpty()
    )

    segments_df = corpus_pipeline.pack_sequences(spark, docs_df, small_data_dir)
    encode = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")).encode
    token_counts = dict(rows(segments_df.groupBy("doc_id").sum("length")))
    assert token_counts == {
        doc_id: len(encode(text).ids) + 1 for doc_id, text in texts["pii"].items()
    }


def test_empty_corpus(spark, frame, tmp_path):
    frame("doc_id long, text string, lang string", []).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
