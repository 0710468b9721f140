"""Test PII detection against reference regexes, and disclosure scores against hand-computed cases.

All names, addresses and numbers in this file are fictitious.
"""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
import regex

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    collect_in_input_order,
    read_prepared_rows,
)
from zonecast.llm import sanitisation
from zonecast.llm.sanitisation import RedactionPolicy, sanitise
from zonecast.llm.support import tables

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        checksum = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * d, 10)) for d in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and checksum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def spans_of(row):
    return [tuple(span.values()) for span in row["spans"]]


def brute_force_spans(texts, policy=RedactionPolicy()):
    """Yield the redaction spans of each text by scoring every entity-term pair."""
    text_counts = Counter(texts)
    terms = {}
    entities = {}
    texts_by_term = defaultdict(set)
    texts_by_entity = defaultdict(set)
    for text in text_counts:
        masked_chars, entities[text] = list(text), set()
        for kind, start, end in reference_spans(text):
            masked_chars[start:end] = " " * (end - start)
            value = text[start:end].lower()
            key = value if kind in ("email", "ip") else re.sub(r"\D", "", value)
            entities[text].add((kind, key))
        terms[text] = list(regex.finditer(sanitisation.TERM, "".join(masked_chars)))
        for term in terms[text]:
            texts_by_term[term[0]].add(text)
        for entity in entities[text]:
            texts_by_entity[entity].add(text)

    def count_documents(distinct_texts):
        return sum(text_counts[text] for text in distinct_texts)

    def score_disclosure(entity, term):
        shared_texts = texts_by_entity[entity] & texts_by_term[term]
        smoothing = max(policy.least_support - len(shared_texts), 0)
        if smoothing and term[0].islower() and not any(map(str.isnumeric, term)):
            return 0
        probability = count_documents(shared_texts) / (
            count_documents(texts_by_term[term]) + smoothing
        )
        return 1 + math.log(probability) / math.log(
            len(texts) / count_documents(texts_by_entity[entity])
        )

    for text in texts:
        spans = reference_spans(text)
        for term in terms[text] if spans else ():
            max_score = max(
                score_disclosure(entity, term[0]) for entity in entities[text]
            )
            if max_score >= policy.generalise_from:
                kind = "identifier" if max_score >= policy.remove_from else "hint"
                spans.append((kind, *term.span()))
        yield sorted(spans, key=lambda span: span[1])


def make_contact_list(person_ids):
    return " ".join(f"Person{n} p{n}@example.org" for n in person_ids)


@pytest.mark.parametrize("few", [2, 1000])
def test_term_spans_match_brute_force(spark, monkeypatch, few):
    monkeypatch.setattr(sanitisation, "FEW_ENTITIES", few)
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeF", k=3)) for _ in range(150)]

    def make_page(person_ids):
        return " ".join([make_contact_list(person_ids), *rng.sample(words, 4)])

    texts = [
        make_page(range(40)),
        make_page(range(40)),
        make_page(range(25, 60)),
        make_page(range(0, 60, 7)),
    ]
    texts += [
        make_page(rng.sample(range(70), rng.choice((0, 1, 1, 2, 3)))) for _ in range(90)
    ]
    texts += [*rng.sample(texts, 20), *["plain"] * 300]
    result = collect_in_input_order(sanitise(documents(spark, enumerate(texts))))
    assert list(map(spans_of, result)) == list(brute_force_spans(texts))
    output_words = {word for row in result for word in row["sanitised"].split()}
    assert {"[NAME]", "[NUMBER]", "[TERM]"} <= output_words


@pytest.mark.parametrize("size", [300, 3000])
def test_cooccurrences_scale_linearly_for_contact_lists_with_individual_pages(
    spark, monkeypatch, size
):
    row_counts = []
    original_risky_terms = sanitisation._risky_terms

    def spy_risky_terms(cooccurrences_df, *args):
        row_counts.append(cooccurrences_df.count())
        return original_risky_terms(cooccurrences_df, *args)

    monkeypatch.setattr(sanitisation, "_risky_terms", spy_risky_terms)
    person_ids = range(size)
    texts = [
        make_contact_list(person_ids),
        make_contact_list(person_ids[::-1]),
        *(make_contact_list([n]) for n in person_ids),
    ]
    result = collect_in_input_order(sanitise(documents(spark, enumerate(texts))))
    assert all(
        row["sanitised"].split() == ["[EMAIL]"] * row["text"].count("@")
        for row in result
    )
    assert row_counts[0] <= 5 * size


def test_entity_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "1",
        "25",
        "256",
        "😀",
        "b@c.d",
        "1.2.3.4",
    ]
    fragments += ["4111111111111111", "0000 0000 0000", "+1 (555) 010-0199"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "0001.2.3.4.5.6.7.8",
        " ".join(["x@y.zz"] * 3000),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(600)]
    rows = [*enumerate(texts), (None, "a@b.c"), (1, "a@b.c"), (1, "a@b.c")]
    result = collect_in_input_order(
        sanitise(documents(spark, rows), RedactionPolicy(least_support=10_000))
    )
    assert list(map(spans_of, result)) == [reference_spans(text) for _, text in rows]
    for row in result:
        redacted_offsets = {
            i for _, start, end in spans_of(row) for i in range(start, end)
        }
        remaining_text = "".join(
            c for i, c in enumerate(row["text"] or "") if i not in redacted_offsets
        )
        assert re.sub(r"\[[A-Z]+\]", "", row["sanitised"] or "") == remaining_text
        assert (row["sanitised"] is None) == (row["text"] is None)


def test_redacts_terms_by_disclosure_score(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    # The email is in 3 of 400 documents, so its information content is ln(400 / 3) = 4.89. "Quill"
    # is in no other document (disclosure 1), "Marrow" in one more (0.94), "write" in 393 (0.004).
    # With one distinct text, smoothing gives "Copied" p = 3/4 (0.94); lower-case words are ignored.
    texts = [
        "😀 write Quill of Marrow: kim@example.org",
        "Marrow, Quill <Kim@Example.org> write" + " ." * 200 + " Quill",
        "\ufeffkim@example.org once Quill Marrow",
        "Marrow is a clean text",
        *["Copied name bo@example.org"] * 3,
        "a" * 500_000,
        "1 " * 200_000,
        "x@y" + ".z" * 100_000,
        *(f"write {n}" for n in range(390)),
    ]
    result = collect_in_input_order(sanitise(documents(spark, enumerate(texts))))
    assert [row["sanitised"] for row in result] == [
        "😀 write  of [NAME]: [EMAIL]",
        "[NAME],  <[EMAIL]> write" + " ." * 200 + " ",
        "\ufeff[EMAIL] once  [NAME]",
        texts[3],
        *["[NAME] name [EMAIL]"] * 3,
        *texts[7:9],
        "[EMAIL]",
        *texts[10:],
    ]
    term_spans = [("identifier", 8, 13), ("hint", 17, 23)]
    assert spans_of(result[0]) == [*term_spans, ("email", 25, 40)]


def test_scores_terms_for_entity_in_single_distinct_text(spark):
    # "Quill" has p = 1/2 and disclosure 1 - ln 2 / ln 400 = 0.88; "Marrow" has 100/101 and 0.99.
    texts = ["write Quill 4111111111111111", *["write Marrow bo@example.org"] * 100]
    texts += ["write"] * 299
    result = collect_in_input_order(sanitise(documents(spark, enumerate(texts))))
    expected = ["write [NAME] [CARD]", *["write  [EMAIL]"] * 100, *texts[101:]]
    assert [row["sanitised"] for row in result] == expected


def test_term_and_entity_cooccur_at_any_distance_within_document(spark):
    gap = " write" * 50
    texts = [f"Quill{gap} kim@example.org", f"Quill{gap} write kim@example.org"]
    texts += ["Marrow bo@example.org 10.0.0.1", f"Marrow{gap} bo@example.org 10.0.0.1"]
    texts += ["Quill@example.org", "Tansy4111111111111111", *["write"] * 394]
    result = collect_in_input_order(sanitise(documents(spark, enumerate(texts))))
    assert [row["sanitised"] for row in result] == [
        f"{gap} [EMAIL]",
        f"{gap} write [EMAIL]",
        " [EMAIL] [IP]",
        f"{gap} [EMAIL] [IP]",
        "[EMAIL]",
        "[NAME][CARD]",
        *texts[6:],
    ]


def test_job_matches_reference(job_rows, prepared):
    count_columns = [f"n_{kind}" for kind in PATTERNS]
    result = index_by_doc_id(
        job_rows("personal_data"), *count_columns, "base_sha256", "spans"
    )
    doc_ids, texts = zip(*read_prepared_rows(prepared))
    for doc_id, text, expected in zip(doc_ids, texts, brute_force_spans(texts)):
        entries = [":".join(map(str, span)) for span in reference_spans(text)]
        *counts, base_sha256, spans = result[doc_id]
        assert counts == [
            sum(entry.startswith(kind) for entry in entries) for kind in PATTERNS
        ]
        assert base_sha256 == hashlib.sha256(",".join(entries).encode()).hexdigest()
        assert spans == ",".join(":".join(map(str, span)) for span in expected)
