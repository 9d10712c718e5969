"""Tests that secrets are masked and similar non-secrets are preserved. All credentials are synthetic."""

import random
import string

import numpy as np
import pytest

from creaseline.llm import secret_examples, secret_scan
from creaseline.llm.secret_scan import MASK, Candidate
from creaseline.session import create_local_frame
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_prose


def random_string(alphabet: str, length: int) -> str:
    return "".join(random.Random(length).choices(alphabet, k=length))


HEX = "0123456789abcdef"
MIXED = string.ascii_letters + string.digits
SECRETS = [
    ("{}", "AKIA" + random_string(string.ascii_uppercase, 16)),
    ("{}", "ghp_" + random_string(MIXED, 36)),
    ("password={}", random_string(HEX, 18)),
    ('token = "{}"', random_string(HEX, 40)),
    ("🙂 API_KEY: {}", random_string(MIXED, 32)),
    ("mysql://admin:{}@db.test/main", random_string(MIXED, 14)),
    (
        "{}",
        "\n".join(
            [
                "-----BEGIN RSA PRIVATE KEY-----",
                *[random_string(MIXED, 64)] * 2,
                "-----END RSA PRIVATE KEY-----",
            ]
        ),
    ),
]
NON_SECRETS = [
    f"commit {random_string(HEX, 40)}",
    "request_id=3f2a9c1e-77b0-4c1d-9a55-0e6b2d8f4a10",
    "password=your_password_here",
    'token = "xxxxxxxxxxxxxxxxxxxx"',
    "api_key=${SERVICE_API_KEY}",
    "Kalominratesvushionde",
    "4000123456789010",
    f"secret={MASK}",
]


@pytest.fixture(scope="module")
def model(spark):
    return secret_examples.train_baseline_model(
        make_documents(spark, [(0, None), (1, generate_prose(5000, 0))])
    )


def test_masks_secrets_and_preserves_non_secrets(spark, model):
    lines = [*(template.format(value) for template, value in SECRETS), *NON_SECRETS]
    masked_lines = [*(template.format(MASK) for template, _ in SECRETS), *NON_SECRETS]
    texts = [
        f"{generate_prose(20, i)} {line} {generate_prose(9, i)}"
        for i, line in enumerate(lines)
    ]
    rows = (
        secret_scan.scan(make_documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [
        f"{generate_prose(20, i)} {line} {generate_prose(9, i)}"
        for i, line in enumerate(masked_lines)
    ]
    assert all(row.n_candidates for row in rows)
    detected_secrets = [
        texts[row.doc_id][span.start : span.start + span.length]
        for row in rows
        for span in row.secrets
    ]
    assert detected_secrets == [value for _, value in SECRETS]


def test_masks_short_passwords_in_padded_assignments_and_urls_without_username(
    spark, model
):
    # These passwords are synthetic.
    paddings = [
        (" " * 8, " "),
        ("", " " * 5),
        ("\t" * 6, "\t" * 6),
        (" " * 60, " "),
        (" " * 5000, " " * 5000),
    ]
    padded_templates = [
        f"password{left}{separator}{right}{{}}"
        for left, right in paddings
        for separator in ":="
    ]
    secrets = [
        (template, "Hunter2024!")
        for template in (*padded_templates, "token:      my_pwd = {}")
    ]
    secrets.append(("redis://:{}@host", "s3cr3tPass"))
    non_secrets = [template.format("${SERVICE_PASSWORD}") for template, _ in secrets]
    texts = [*(template.format(value) for template, value in secrets), *non_secrets]
    rows = (
        secret_scan.scan(make_documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [
        *(template.format(MASK) for template, _ in secrets),
        *non_secrets,
    ]
    assert all(row.n_candidates for row in rows)


def test_classifies_held_out_findings_accurately(spark, model):
    held_out_rows = secret_examples.generate_findings(
        spark, sorted(model.dictionary), count=1500, seed=1
    ).collect()
    predictions = model.scores([Candidate(*row[:4]) for row in held_out_rows]) >= 0.5
    assert np.mean(predictions == [row.is_secret for row in held_out_rows]) > 0.98


def test_learns_benign_paths_from_custom_labels(spark):
    paths = ("fixtures/keys.txt", "deploy/keys.txt")
    rows = [
        (paths[i % 2], "key=", random_string(MIXED, 16 + i // 2), None, i % 2 == 1)
        for i in range(120)
    ]
    rows += [(None, None, None, None, True), ("a", "b", "c", "d", None)]
    findings = create_local_frame(spark, rows, secret_scan.FINDINGS_SCHEMA)
    scores = secret_scan.fit(findings, []).scores(
        [Candidate(path, "key=", random_string(MIXED, 90), "") for path in paths]
    )
    assert scores[0] < 0.5 < scores[1]


def test_redaction_preserves_rows_and_columns_of_edge_case_documents(spark, model):
    secret = f"password={random_string(HEX, 20)}"
    long_text = generate_prose(100_000, 1)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, f"{long_text} {secret}"),
        *[(50, f"{secret} {secret}")] * 2,
    ]
    documents = make_documents(spark, rows).coalesce(1)
    redacted_df = secret_scan.redact(documents, model)
    assert redacted_df.columns == documents.columns
    expected = [text and text.replace(secret, f"password={MASK}") for _, text in rows]
    assert [row.text for row in redacted_df.collect()] == expected
    assert secret_scan.scan(make_documents(spark, []), model).count() == 0
