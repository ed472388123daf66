"""All names, addresses, numbers and credentials in this module are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest

from tablewright.llm import jobs, label_model
from tablewright.llm.pii import (
    find_personal_data,
    fit_span_classifier,
    mask_personal_data,
)
from tests.helpers import explain_plan, rows
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits(value)))
    )
    return 14 <= len(digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_job_preserves_base_spans_and_does_not_flag_clean_text(spark, data_dir, corpus):
    results_by_doc_id = {
        row[0]: row[1:] for row in rows(jobs.personal_data(spark, data_dir))
    }
    for doc_id, text in corpus:
        *counts, digest, spans = results_by_doc_id[doc_id]
        expected_spans = [
            "{}:{}:{}".format(*span) for span in find_reference_spans(text)
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_RULES
        ]
        assert digest == hashlib.sha256(
            ",".join(expected_spans).encode()
        ).hexdigest() and set(expected_spans) <= set(spans.split(","))
        assert spans.count("card") == len(re.findall(r"\b[0-9]{16}\b", text))
        assert not spans or re.search("[0-9]|AKIA", text)


def test_base_spans_match_reference_regex_on_random_and_long_inputs(
    documents, many_partitions
):
    rng = random.Random(0)
    fragments = [
        *"0011259..  -+@a_(😀é\n",
        "255",
        "256",
        "007",
        "b.c",
        "4111 1111 1111 1111",
        "+1 (555) 010",
        "1.2.3",
    ]
    random_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1500)]
    long_texts = [
        "1 " * 150_000,
        "1" * 5000,
        "a@b" + ".c" * 100_000,
        "é x@y.org 10.0.0.1, " * 5000,
    ]
    texts = [
        *random_texts,
        *long_texts,
        "a@b.c_d@e.f",
        "000000001.2.3.0255",
        *EDGE_CASE_TEXTS,
    ]
    df = documents(
        [
            *enumerate(texts),
            (None, random_texts[0]),
            (1, random_texts[1]),
            (1, random_texts[2]),
        ]
    )
    actual = rows(find_personal_data(df), "text", "spans")
    assert len(actual) == len(texts) + 3
    for text, spans in actual:
        assert [
            (s["kind"], s["start"], s["end"]) for s in spans if s["base"]
        ] == find_reference_spans(text)


def test_masking_follows_labeling_function_votes(documents):
    cases = {
        "Écris à jo@mail.example.org 😀 or +1 (555) 010-2345.": "Écris à [EMAIL] 😀 or [PHONE].",
        "Dear Dr. Quill, call (212) 555-0100 today": "Dear [NAME], call [LOCAL_PHONE] today",
        "Maria Quill lives at 12 Elm Street, SSN 219-09-9999": "[NAME] lives at [ADDRESS], SSN [NATIONAL_ID]",
        "a mistyped card 4111 1111 1111 1112 and password=made9up7": "a mistyped card [CARD] and [SECRET]",
        "overlapping root@10.0.0.1 and +1 555 010 2345@x.org end": "overlapping [EMAIL] and [PHONE] end",
        "IBAN DE12 5001 0517 0648 4898 90 please": "IBAN [IBAN] please",
    }
    clean_texts = [
        "order 7012345678901234",
        "ISBN 978-3-16-148410-0",
        "version 300.1.2.999",
        "the Robert Quill Institute",
    ]
    cases |= {
        text: text
        for text in [
            *clean_texts,
            "password=changeme",
            "in 2019 2020 2021 2022",
            generate_text(1, 99),
            None,
            "",
        ]
    }
    df = documents(list(cases))
    masked_df = mask_personal_data(df)
    assert masked_df.columns == df.columns and sorted(
        rows(masked_df, "doc_id", "text")
    ) == list(enumerate(cases.values()))
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", explain_plan(mask_personal_data(df.coalesce(1)))
    )


def test_masks_credentials_by_format_or_key_name(documents):
    filler = "made4up" * 6
    jwt = f"eyJ{filler}.eyJ{filler}.{filler}"
    private_key = "-----BEGIN {0}-----\n{1}\n{1}==\n-----END {0}-----".format(
        "RSA PRIVATE KEY", filler
    )
    secrets = [
        f"ghp_{filler}",
        f"sk-{filler}",
        f"xoxb-{filler}",
        jwt,
        f"token={jwt}",
        private_key,
    ]
    cases = {
        f"use {secret}. Then go": "use [SECRET]. Then go"
        for secret in [*secrets, "passwd = 'm4de!up'"]
    }
    cases['{"api_key": "made4up9"}'] = '{"[SECRET]}'
    clean_texts = [
        "a risk-based-approach-to-version-2b-planning",
        "sk-" + "x" * 30,
        "eyJ" * 100_000,
        "token: 'your-token'",
    ]
    cases |= {text: text for text in clean_texts}
    masked_df = mask_personal_data(documents(list(cases)))
    assert sorted(rows(masked_df, "doc_id", "text")) == list(enumerate(cases.values()))


def make_secret_assignment(seed):
    # Synthetic credential, used only in tests.
    return f'token = "{hashlib.sha1(str(seed).encode()).hexdigest()}"'


@pytest.mark.parametrize(
    "crowd",
    [
        [f"use {make_secret_assignment(-1)} here"] * 100,
        [f"parcel 70123456{i:08} left" for i in range(3000)],
    ],
    ids=["a third are copies", "distinct numbers with one vote"],
)
def test_masks_secret_assignments_in_skewed_corpus(documents, crowd):
    secret_texts = [f"use {make_secret_assignment(seed)} here" for seed in range(200)]
    clean_texts = ["token = read_token", "her secret: patience", "token: 'your-token'"]
    masked_texts = dict(
        rows(
            mask_personal_data(documents([*secret_texts, *clean_texts, *crowd])),
            "doc_id",
            "text",
        )
    )
    assert [masked_texts[doc_id] for doc_id in range(203)] == [
        "use [SECRET] here"
    ] * 200 + clean_texts


def test_duplicate_documents_and_passages_do_not_affect_fit(documents):
    texts = [
        f"use {make_secret_assignment(0)} here",
        "write to jo@mail.example.org",
        "ask Dr. Quill",
    ]
    duplicates = [
        *texts[:1] * 50,
        *(
            f"{generate_text(seed, 5)} {texts[2]} {generate_text(seed, 3)}"
            for seed in range(50)
        ),
    ]
    assert fit_span_classifier(documents([*texts, *duplicates])) == fit_span_classifier(
        documents(texts)
    )


def test_empty_input_returns_no_rows(documents):
    assert rows(mask_personal_data(documents([]))) == []


def test_label_model_recovers_reliabilities_and_classifier_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.65, 0.65, 0.62])
    labels = np.where(rng.random(20_000) < label_model.BASE_RATE, 1, -1)
    votes = (
        labels[:, None]
        * np.where(rng.random((20_000, 5)) < true_reliabilities, 1, -1)
        * (rng.random((20_000, 5)) < 0.8)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated_reliabilities, posteriors = label_model.estimate_reliabilities(
        patterns, counts
    )
    assert estimated_reliabilities == pytest.approx(true_reliabilities, abs=0.02)
    *weights, intercept = label_model.fit_soft_logistic(
        np.c_[patterns, np.ones(len(counts))], posteriors, counts, np.zeros(6)
    )
    majority_vote_accuracy = np.mean((votes.sum(axis=1) > 0) == (labels > 0))
    assert (
        np.mean((votes @ weights + intercept > 0) == (labels > 0))
        > majority_vote_accuracy + 0.03
    )
