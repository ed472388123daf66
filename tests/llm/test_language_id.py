import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pandas.testing import assert_frame_equal

from tablewright.llm import arrays, jobs, kneser_ney
from tablewright.llm.language_id import fit_language_identifier
from tests.helpers import load, to_pandas, rows, values
from tests.llm.samples import EDGE_CASE_TEXTS

SYMBOLS = kneser_ney.build_symbol_table()


def extract_ngrams(*texts):
    return np.concatenate(
        [
            ngrams
            for ngrams, _ in kneser_ney.iter_ngram_batches(pa.array(texts), SYMBOLS)
        ]
    )


def test_held_out_accuracy(spark, large_data_dir):
    result = to_pandas(jobs.document_languages(spark, large_data_dir), "doc_id")
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result.index
    ]
    held_out = result.join(load(large_data_dir, "documents"))[result.held_out]
    assert (held_out.lang_pred == held_out.lang).mean() > 0.97
    assert held_out.rejected.mean() < 0.005 and result.score.between(0, 1).all()


def test_rejects_unknown_languages_when_models_exceed_broadcast_limit(
    spark, data_dir, documents, corpus
):
    identifier = fit_language_identifier(
        spark.read.parquet(f"{data_dir}/documents.parquet"), max_grams=16_000
    )
    assert sum(len(model[-1][0][0]) for model in identifier.models) <= 16_000
    unknown_lang_texts = [
        "Przyszłość języków jest trudna do przewidzenia, szczególnie wszystkich. " * 4,
        "한국어로 쓴 문장입니다. " * 9,
    ]
    predictions_df = identifier.transform(
        documents([*unknown_lang_texts, corpus[0][1], corpus[0][1] * 600])
    )
    assert values(predictions_df, "rejected") == [True, True, False, False]
    assert set(values(predictions_df, "lang_pred")) <= set(identifier.languages)


def generate_synthetic_languages(seed, count):
    """Generate (text, lang) pairs from two small alphabets and a large one. ``twin`` duplicates the ``small`` texts."""
    rng = random.Random(seed)
    alphabets = {
        "small": "abc ",
        "other": "bcdé ",
        "large": "한국어로쓴문장입니다日本語ab ",
    }
    texts = [
        ("".join(rng.choices(alphabet, k=80)), lang)
        for lang, alphabet in alphabets.items()
        for _ in range(count)
    ]
    return texts + [(text, "twin") for text, lang in texts if lang == "small"]


@pytest.mark.parametrize("max_grams", [1, 600])
def test_broadcast_limit_does_not_affect_results(
    frame, documents, many_partitions, max_grams
):
    train_df = frame("text string, lang string", generate_synthetic_languages(0, 60))
    docs_df = documents(
        [*(text for text, _ in generate_synthetic_languages(1, 5)), *EDGE_CASE_TEXTS]
    )
    baseline = fit_language_identifier(train_df)
    limited = fit_language_identifier(train_df, max_grams=max_grams)
    assert (
        limited.languages == baseline.languages
        and sum(len(model[-1][0][0]) for model in limited.models) <= max_grams
    )
    assert limited.usual == pytest.approx(
        baseline.usual
    ) and limited.tolerance == pytest.approx(baseline.tolerance)
    expected, actual = (
        to_pandas(identifier.transform(docs_df), "doc_id")
        for identifier in (baseline, limited)
    )
    assert_frame_equal(actual, expected, rtol=1e-5)


def test_skewed_models_retain_all_ngrams_when_total_fits_limit(frame):
    texts = generate_synthetic_languages(0, 60)
    languages = sorted({lang for _, lang in texts})
    ngram_counts = [
        len(set(extract_ngrams(*(text for text, lang in texts if lang == name))))
        for name in languages
    ]
    identifier = fit_language_identifier(
        frame("text string, lang string", texts), max_grams=sum(ngram_counts)
    )
    assert [len(model[-1][0][0]) for model in identifier.models] == ngram_counts


def test_ngrams_do_not_cross_document_boundaries():
    texts = ["Ab, c!", "", " 12", "É", "  x𝒜y z"]
    decoded = [
        ngram.tobytes().decode("utf-16-le", "replace")[::-1]
        for ngram in extract_ngrams(*texts)
    ]
    assert (
        decoded[:8] == ["   a", "  ab", " ab ", "ab c", "b c ", "   é", "  é ", "   x"]
        and len(decoded) == 13
    )


@pytest.mark.parametrize("context", ["the", "at ", "qqq", "zth"])
def test_probabilities_sum_to_one(context):
    model = kneser_ney.estimate_model(
        *arrays.count_values(extract_ngrams("the cat sat on the mat", "then that hat"))
    )
    continuations = extract_ngrams("a" + context)[3] << 16 | np.arange(
        1 << 16, dtype=np.uint64
    )
    assert kneser_ney.probabilities(model, continuations).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_lower_orders_use_continuation_counts():
    model = kneser_ney.estimate_model(
        *arrays.count_values(extract_ngrams("ax " * 50, "by cy dy ey"))
    )
    backoff_probs = kneser_ney.probabilities(
        model, np.array([extract_ngrams("qqqx")[3], extract_ngrams("qqqy")[3]])
    )
    assert backoff_probs[0] < backoff_probs[1]


def test_edge_case_rows_ties_and_empty_input(frame, documents):
    train_df = frame(
        "text string, lang string",
        [
            ("aaa", "y"),
            ("aaa", "x"),
            ("bbb", "z"),
            ("bbb", "z"),
            (None, "n"),
            ("ccc", None),
        ],
    )
    docs_df = documents([(None, None), (1, ""), (1, "12 !"), (2, "AAA"), (3, "bb")])
    undetermined = [("und", True, "own")] * 3
    predictions_df = fit_language_identifier(train_df).transform(docs_df)
    assert rows(predictions_df, "lang_pred", "rejected", "_verdict") == [
        *undetermined,
        ("x", False, "own"),
        ("z", False, "own"),
    ]
    assert values(predictions_df, "score")[:4] == pytest.approx(
        [0, 0, 0, 0.5], abs=1e-3
    )
    empty_identifier = fit_language_identifier(train_df.limit(0))
    assert rows(
        empty_identifier.transform(docs_df), "lang_pred", "rejected", "doc"
    ) == [*undetermined, *[("und", False, "own")] * 2]
    assert rows(empty_identifier.transform(docs_df.limit(0))) == []
