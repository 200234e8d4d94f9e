"""Tests for secret and PII redaction. All credentials, names, numbers and addresses are fake."""

import base64
import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from postsieve.llm import queries
from postsieve.llm.pii import detect_pii, predict_probability, redact_pii
from postsieve.llm.secret_examples import DICTIONARY, generate_synthetic_findings
from postsieve.llm.secret_scan import (
    REDACTION_MARKER,
    SecretModel,
    build_training_set,
    redact_secrets,
    scan_secrets,
    train_secret_model,
)
from postsieve.llm.training import fit_soft_labels
from postsieve.session import configured
from tests.helpers import bag, table, urls, values
from tests.llm.corpus import make_documents, edge_case_rows
from tests.llm.handwritten_findings import NON_SECRETS, LEAKS

HEX_TOKEN = hashlib.sha1(b"made up").hexdigest()
RANDOM_TOKEN = re.sub(
    r"\W", "", base64.b64encode(hashlib.sha512(b"made up").digest()).decode()
)


def luhn(digits: str) -> bool:
    return (
        sum(sum(divmod(int(d) << n % 2, 10)) for n, d in enumerate(digits[::-1])) % 10
        == 0
    )


BASELINE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, _: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda _, digits: 16 <= len(digits) <= 19 and luhn(digits),
    ),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda _, digits: 8 <= len(digits) <= 15),
}


def baseline_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASELINE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def is_jvm_only(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not re.search("Python|Pandas|Arrow|RDD", plan)


@pytest.fixture(scope="module")
def model(spark):
    """Train the secret model with the slow codegen fallback disabled, so compile errors raise."""
    with configured(spark, {"spark.sql.codegen.fallback": "false"}):
        return queries.train_default_secret_model(spark)


def test_redacts_secrets_and_preserves_similar_non_secrets(spark, model):
    secrets = [
        ('🌱 token = "{}" more', HEX_TOKEN),
        ("STRIPE_API_KEY={}\nDEBUG=true", f"sk_live_{RANDOM_TOKEN[:24]}"),
        ("I pasted {} into the chat", f"ghp_{RANDOM_TOKEN[:36]}"),
        ("env: AWS_SECRET_ACCESS_KEY={}", RANDOM_TOKEN[5:45]),
        ("db_password: '{}'", "Tr0ub4dor#3x"),
    ]
    negatives = [
        f"fixed in commit {HEX_TOKEN} yesterday",
        'api_key = "your_api_key_here"',
        "token = AbstractSingletonProxyFactoryBean",
        "see /usr/lib/python3/dist-packages/requests2",
        "order 4845168114407329 has shipped",
    ]
    texts = [*(template.format(value) for template, value in secrets), *negatives]
    scanned = scan_secrets(make_documents(spark, texts), model)
    assert values(scanned, "text") == [
        *(template.format(REDACTION_MARKER) for template, _ in secrets),
        *negatives,
    ]
    assert [finding[:2] for finding in scanned.first().secrets] == [(11, 51)]
    assert is_jvm_only(scanned)


def test_detects_short_secrets_after_credential_keyword_and_any_whitespace(
    spark, model
):
    # These passwords and tokens are fake test data.
    secrets = [
        ("the password is {} for now", "Tr0ub4dor#3x"),
        ("Authorization: Bearer {}", "x7Kq2Zp9Lm"),
        ("my secret password is '{}'", "x7Kq2Zp9"),
        ("password:" + " " * 60 + "{}", "Tr0ub4dor#3x"),
        ("password" + " " * 60 + "=\t\t\t\t\t{}", "Tr0ub4dor#3x"),
        ("auth password={}", "Tr0ub4dor#3x"),
        ("a token ({}) leaked", f"ghp_{RANDOM_TOKEN[:36]}"),
        (
            "the key {}",
            f"-----BEGIN PRIVATE KEY-----\n{RANDOM_TOKEN}\n-----END PRIVATE KEY-----",
        ),
    ]
    negatives = [
        "the password is incorrect.",
        "a key difference between them",
        "the author Jonathan wrote it",
        "a secret (optional) can be given",
        "the token well-known to all",
    ]
    texts = [*(template.format(value) for template, value in secrets), *negatives]
    scanned = scan_secrets(make_documents(spark, texts), model)
    assert values(scanned, "text") == [
        *(template.format(REDACTION_MARKER) for template, _ in secrets),
        *negatives,
    ]


def test_fully_redacts_quoted_passwords_and_private_keys(spark, model):
    # These passwords and keys are fake test data.
    body = f"{RANDOM_TOKEN[:64]}\n{RANDOM_TOKEN[10:60]}=="
    encrypted = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{HEX_TOKEN[:32].upper()}\n\n{body}"

    def make_pem(kind: str, content: str) -> str:
        return f"-----BEGIN {kind}-----\n{content}\n-----END {kind}-----"

    passwords = [
        "hunt3r2",
        "aB3,xY9:kL2;pQ7",
        "x7Kq2Zp9;Lm4Qw8Rt",
        "correct horse battery staple",
    ]
    secrets = [('password = "{}" # ours', value) for value in passwords] + [
        ("Here:\n{}\nThanks", make_pem("RSA PRIVATE KEY", encrypted)),
        (
            "{}",
            make_pem(
                "PGP PRIVATE KEY BLOCK",
                f"Version: GnuPG v2.0 (GNU/Linux)\n\n{body}\n=a1B2",
            ),
        ),
        (
            '{{"private_key": "{}\\n", "id": 7}}',
            make_pem("PRIVATE KEY", body).replace("\n", "\\n"),
        ),
        ("cut off: {}", f"-----BEGIN RSA PRIVATE KEY-----\n{encrypted}"),
    ]
    negatives = [
        "tokenizer = AutoTokenizer.from_pretrained(name)",
        "max_tokens=config.max_len2",
        "author: JohnSmith1984",
        "keyboard: Logitech-K380",
    ]
    texts = [*(template.format(value) for template, value in secrets), *negatives]
    redacted = values(scan_secrets(make_documents(spark, texts), model), "text")
    expected = [
        *(template.format(REDACTION_MARKER) for template, _ in secrets),
        *negatives,
    ]
    for text, expected_text in zip(redacted, expected, strict=True):
        assert text.replace("\\n", "") == expected_text.replace("\\n", "")


def test_precision_and_recall_on_handwritten_examples(spark, model):
    leaks = [template.replace("§", value) for template, value in LEAKS]
    redacted = values(
        scan_secrets(make_documents(spark, [*leaks, *NON_SECRETS]), model), "text"
    )
    expected = [template.replace("§", REDACTION_MARKER) for template, _ in LEAKS]
    false_negatives = [
        text for text, expected_text in zip(redacted, expected) if text != expected_text
    ]
    false_positives = [
        line for line, text in zip(NON_SECRETS, redacted[len(leaks) :]) if text != line
    ]
    n_true_positives = len(leaks) - len(false_negatives)
    assert n_true_positives >= 0.9 * len(leaks) and n_true_positives >= 0.9 * (
        n_true_positives + len(false_positives)
    )


def test_random_forest_sql_score_matches_tree_votes(spark):
    examples = build_training_set(
        generate_synthetic_findings(spark, 400), DICTIONARY, 400
    )
    examples = examples.withColumn("features", array_to_vector("f"))
    forest = RandomForestClassifier(numTrees=5, maxDepth=6, seed=3).fit(examples)
    score = F.expr(SecretModel.of(forest, DICTIONARY).score_of("f"))
    for features, vote_fraction in values(examples.select("features", score)):
        assert vote_fraction == sum(tree.predict(features) for tree in forest.trees) / 5


def test_redacted_secrets_query_redacts_tokens_in_sample_data(spark, sample_dir):
    texts = dict(
        values(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    redacted = dict(
        values(queries.redacted_secrets(spark, sample_dir), "doc_id", "text")
    )
    token_pattern = re.compile('(?<=token = ")[0-9a-f]{40}')
    assert redacted != texts
    assert redacted == {
        doc_id: token_pattern.sub(REDACTION_MARKER, text)
        for doc_id, text in texts.items()
    }


def test_random_forest_generalizes_to_held_out_findings(spark, model):
    held_out = generate_synthetic_findings(spark, 7000).offset(6000)
    docs = held_out.select(
        F.col("is_secret").alias("doc_id"),
        F.concat("before", "value", F.lit(" "), "after").alias("text"),
        "path",
    )
    scanned = scan_secrets(docs, model, path_column="path")
    confusion_matrix = bag(scanned.select("doc_id", F.size("secrets") > 0))
    assert confusion_matrix[True, True] >= 10 * confusion_matrix[True, False]
    assert confusion_matrix[False, False] >= 25 * confusion_matrix[False, True]


def test_redaction_preserves_edge_case_rows_and_schema(spark, model):
    many_secrets = f'key = "{HEX_TOKEN}"; ' * 700
    docs = make_documents(
        spark, [*edge_case_rows(), (70, many_secrets), (71, "7" * 200_000)]
    )
    docs = docs.withColumns(
        {"source": F.lit(None).cast("string"), "n_chars": F.lit(-1)}
    )
    redacted = redact_secrets(docs, model)
    expected_text = many_secrets.replace(HEX_TOKEN, REDACTION_MARKER)
    assert redacted.dtypes == docs.dtypes
    assert values(redacted, "doc_id", "text", "n_chars") == [
        *((doc_id, text, -1) for doc_id, text in edge_case_rows()),
        (70, expected_text, len(expected_text)),
        (71, "7" * 200_000, -1),
    ]


def test_base_spans_match_regex_baseline(spark):
    fragments = "a b@c .d _ @ . - + ( ) 1 0 25 .256 .007 1.2.3.4 +49 4111111111111111 555-0100 é 🌱"
    rng = random.Random(1)
    fuzz_texts = [
        "".join(rng.choices([*fragments.split(), " "], k=40)) for _ in range(300)
    ]
    rows = [
        *edge_case_rows(),
        *enumerate(["a@b.c_d@e.f", *fuzz_texts], start=100),
        (None, "x@y.z"),
    ]
    rows += [rows[-2], rows[-1]]
    pii_df = detect_pii(make_documents(spark, rows))
    assert is_jvm_only(pii_df)
    assert Counter(
        (
            doc_id,
            *sorted((span.kind, span.start, span.end) for span in spans if span.base),
        )
        for doc_id, spans in values(pii_df)
    ) == Counter((doc_id, *sorted(baseline_spans(text))) for doc_id, text in rows)


def test_classifier_detects_pii_not_covered_by_rules(spark):
    redactions = {
        "Dear Maria Garcia, welcome.": "Dear <PERSON>, welcome.",
        "We saw Dr. Quillon Vantress today.": "We saw Dr. <PERSON> today.",
        "She lives at 12 Elm Street now.": "She lives at <ADDRESS> now.",
        "My SSN is 219-09-9999.": "My SSN is <SSN>.",
        "He was born on 12/03/1985.": "He was born on <BIRTHDATE>.",
        "Pay to DE89 3704 0044 0532 0130 00 soon": "Pay to <IBAN> soon",
        "Call (212) 555-0142 or +1 (212) 555-0143": "Call <LANDLINE> or <PHONE>",
        "root@10.0.0.1 wrote": "<EMAIL> wrote",
        "a@b" + ".c" * 50_000 + " " + "1 " * 50_000: "<EMAIL> " + "1 " * 50_000,
        "x" * 200_000 + " a@b.c" * 2000: "x" * 200_000 + " <EMAIL>" * 2000,
    }
    negatives = [
        "Under the Apache License, Version 2.0.",
        "released 12/03/2019",
        "Ha Ha Ha",
        None,
    ]
    docs = make_documents(spark, [*redactions, *negatives])
    redacted = redact_pii(docs)
    assert redacted.columns == docs.columns
    assert values(redacted.orderBy("doc_id"), "text") == [
        *redactions.values(),
        *negatives,
    ]


def test_fully_redacts_names_and_addresses_after_batch_write_in_same_session(
    spark, store
):
    store.batches.write(urls(spark, "a"), 1)
    redactions = {
        "I met Mary McDonald there.": "I met <PERSON> there.",
        "by Anna Maria Lopez Garcia, who": "by <PERSON>, who",
        "Dear John O'Brien,": "Dear <PERSON>,",
        "and Priya Sharma said": "and <PERSON> said",
        "ask Jean-Luc van der Meer or Mr. Quillon.": "ask <PERSON> or Mr. <PERSON>.",
        "said Zofia Wiśniewska today": "said <PERSON> today",
        "in der Hauptstraße 12, hinten": "in der <ADDRESS>, hinten",
        "an der Berliner Allee 7a links": "an der <ADDRESS> links",
        "au 12 rue de la Paix, merci": "au <ADDRESS>, merci",
        "en la Calle de Alcalá, 42 hoy": "en la <ADDRESS> hoy",
    }
    redacted = redact_pii(make_documents(spark, list(redactions))).orderBy("doc_id")
    assert values(redacted, "text") == list(redactions.values())


def test_classifier_sql_score_matches_model_probability(spark):
    rows = [([n % 7, 100 + n % 3, -n % 5, n % 7], n % 7 / 7, 1.0) for n in range(40)]
    examples = table(spark, "terms array<int>, posterior double, weight double", rows)
    examples = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=64
    ).transform(examples)
    classifier = fit_soft_labels(examples)
    scored = examples.select(
        "features", predict_probability(F.col("terms"), classifier)
    )
    for features, score in values(scored):
        assert score == pytest.approx(classifier.predictProbability(features)[1])


def test_pii_spans_query_lists_base_spans_by_kind(spark, sample_dir):
    texts = dict(
        values(queries.read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    rows = values(queries.pii_spans(spark, sample_dir))
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        expected = baseline_spans(texts[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in expected]
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in BASELINE_RULES
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert spans.split(",")[: len(serialized_spans)] == serialized_spans


def test_empty_input_returns_no_rows_and_fails_training(spark, model):
    assert values(detect_pii(make_documents(spark, []))) == []
    assert values(redact_pii(make_documents(spark, []))) == []
    assert values(scan_secrets(make_documents(spark, []), model)) == []
    with pytest.raises(ValueError, match="no labelled findings"):
        train_secret_model(generate_synthetic_findings(spark, 0))
