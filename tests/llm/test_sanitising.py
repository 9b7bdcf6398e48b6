"""Sanitisation against plain regular expressions and counts. All personal data here is made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from racetrace.llm import disclosure
from racetrace.llm.entities import build_keyword_entity_kind
from racetrace.llm.queries import personal_data
from racetrace.llm.sanitising import SanitisationPolicy, sanitise
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    with_conflicting_columns,
    documents,
    records,
    plan_uses_python,
    read_parquet_rows,
)
from tests.support import collect_tuples


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_ENTITY_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}


def reference_entities(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_ENTITY_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], [int(digit) for digit in re.findall("[0-9]", match[0])])
    ]


def reference_spans(
    texts: list[str], threshold: float = 0.9
) -> list[list[tuple[str, int, int]]]:
    entity_spans = {text: reference_entities(text) for text in texts}
    entities = {
        text: {
            (kind, text[start:end].lower()) for kind, start, end in entity_spans[text]
        }
        for text in entity_spans
    }
    terms = {
        text: {term.lower() for term in re.findall(r"[^\W_]+", text)}
        for text in entity_spans
    }
    pairs = {
        text: [(entity, term) for entity in entities[text] for term in terms[text]]
        for text in entity_spans
    }
    doc_counts = Counter(
        item for text in texts for item in (*entities[text], *terms[text], *pairs[text])
    )

    def discloses(entity: tuple, term: str) -> bool:
        if not doc_counts[entity, term]:
            return False
        pmi = math.log(
            doc_counts[entity, term]
            * len(texts)
            / (doc_counts[entity] * doc_counts[term])
        )
        return pmi >= threshold * math.log(len(texts) / doc_counts[entity]) > 0

    def find_term_spans(text: str) -> list[tuple[str, int, int]]:
        masked_offsets = {
            i for _, start, end in entity_spans[text] for i in range(start, end)
        }
        return [
            ("term", *match.span())
            for match in re.finditer(
                r"[^\W_]+",
                "".join(" " if i in masked_offsets else c for i, c in enumerate(text)),
            )
            if any(discloses(entity, match[0].lower()) for entity in entities[text])
        ]

    return [entity_spans[text] + find_term_spans(text) for text in texts]


def sanitise_texts(
    spark, texts: list[str], policy: SanitisationPolicy = SanitisationPolicy()
) -> list[dict]:
    return sorted(
        records(sanitise(documents(spark, list(enumerate(texts))), policy)),
        key=lambda row: row["doc_id"],
    )


def test_personal_data_query_matches_reference(spark, medium_dir):
    def format_spans(spans: list[tuple]) -> str:
        return ",".join(":".join(map(str, span)) for span in spans)

    rows = read_parquet_rows(medium_dir, "documents")
    expected = []
    for row, spans in zip(
        rows, reference_spans([row["text"] for row in rows]), strict=True
    ):
        kind_counts, encoded_entities = (
            Counter(span[0] for span in spans),
            format_spans(reference_entities(row["text"])).encode(),
        )
        counts = [kind_counts[kind] for kind in REFERENCE_ENTITY_RULES]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(encoded_entities).hexdigest(),
                format_spans(spans),
                kind_counts["term"],
            )
        )
    result_df = personal_data(spark, medium_dir)
    assert collect_tuples(result_df) == sorted(expected)
    assert not plan_uses_python(result_df)


def test_random_fragments_match_reference(spark):
    rng = random.Random(12)
    fragments = [
        *"@.-+ _()1é😀",
        "a",
        "Bee",
        "255",
        "0256",
        "007",
        "4111 1111 1111 1111",
        "+1 555 010",
        "x@y.z",
        "1.2.",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    expected = reference_spans(texts, 0.6)
    assert {span[0] for spans in expected for span in spans} == {
        *REFERENCE_ENTITY_RULES,
        "term",
    }
    actual = sanitise_texts(spark, texts, SanitisationPolicy(max_disclosure=0.6))
    assert [
        [(span["kind"], span["start"], span["end"]) for span in row["spans"]]
        for row in actual
    ] == expected


def test_disclosing_terms_are_generalised_or_removed(spark):
    letters = [
        f"😀 Letter {n} from Marigold of Zyzzyva, qi: MG@mail.example" for n in range(3)
    ]
    clean_texts = [f"Letter {n} from the market of mail example" for n in range(40)]
    duplicates = ["A copied secret of rare words at 192.0.2.1"] * 5
    actual = [
        row["text"] for row in sanitise_texts(spark, letters + clean_texts + duplicates)
    ]
    assert actual[:3] == [
        f"😀 Letter {n} from mar* of [REMOVED], [REMOVED]: [EMAIL]" for n in range(3)
    ]
    assert (
        actual[3:]
        == clean_texts
        + ["[REMOVED] [REMOVED] [REMOVED] of [REMOVED] [REMOVED] [REMOVED] [IP]"] * 5
    )


def test_generalises_name_cooccurring_with_email_in_one_distinct_text(spark):
    clean_texts = [f"Write to the market at {n}" for n in range(20)]
    for num_copies in (1, 3):
        actual = sanitise_texts(
            spark, ["Write to Marigold at mg@mail.example"] * num_copies + clean_texts
        )
        assert [row["text"] for row in actual] == [
            "Write to mar* at [EMAIL]"
        ] * num_copies + clean_texts


def test_supports_keyword_entities_and_custom_taxonomy(spark):
    policy = SanitisationPolicy(
        kinds=[build_keyword_entity_kind("illness", ["blue fever", "c++"])],
        max_disclosure=1,
        generalise=lambda term: f"if({term} IN ('bluexin', 'aspirin'), '[DRUG]', NULL)",
    )
    texts = [f"case {n}: Blue Fever needs bluexin" for n in range(3)] + [
        f"case {n} needs aspirin" for n in range(20)
    ]
    assert (
        sanitise_texts(spark, texts, policy)[0]["text"]
        == "case 0: [ILLNESS] needs [DRUG]"
    )


def test_masking_disclosing_term_without_its_entity_is_opt_in(spark):
    texts = [
        "Just bluexin",
        None,
        *(f"{n}: bluexin for a@mail.example" for n in range(9)),
    ]
    texts += [f"{n}: a blue mail for example" for n in range(60)]
    for everywhere, expected in ((False, "Just bluexin"), (True, "Just blu*")):
        actual = [
            row["text"]
            for row in sanitise_texts(
                spark, texts, SanitisationPolicy(everywhere=everywhere)
            )
        ]
        assert actual == [
            expected,
            None,
            *(f"{n}: blu* for [EMAIL]" for n in range(9)),
            *texts[11:],
        ]


def test_sanitises_large_near_duplicate_email_lists(spark):
    email_list = " ".join(f"member u{n}@mail.example" for n in range(20_000))
    actual = sanitise_texts(
        spark, [email_list, f"{email_list} again", "again and again"]
    )
    masked = " ".join(["[REMOVED] [EMAIL]"] * 20_000)
    assert [row["text"] for row in actual] == [
        masked,
        f"{masked} again",
        "again and again",
    ]


@pytest.mark.parametrize("crowd", [1, 4])
def test_overlapping_contact_lists_match_reference(spark, monkeypatch, crowd):
    rng = random.Random(8)
    contacts = [
        f"{rng.choice('abc')}{n % 50}x name{n} u{n}@mail.example" for n in range(120)
    ]
    texts = [
        " ".join(rng.sample(contacts, rng.choice([1, 1, 2, 3, 8, 30])))
        for _ in range(70)
    ]
    texts += texts[:9] + [f"name{rng.randrange(120)} or {n}" for n in range(300)]
    expected = reference_spans(texts)
    assert (
        0
        < sum(span[0] == "term" for spans in expected for span in spans)
        < 2 * " ".join(texts).count("@")
    )
    monkeypatch.setattr(disclosure, "CROWD", crowd)
    actual = sanitise_texts(spark, texts)
    assert [
        [(span["kind"], span["start"], span["end"]) for span in row["spans"]]
        for row in actual
    ] == expected


def test_sanitises_large_contact_list_whose_entries_all_occur_elsewhere(spark):
    contacts = [f"name{n} u{n}@mail.example" for n in range(20_000)]
    notes = [
        f"{prefix} {contact}" for contact in contacts for prefix in ("ask", "tell")
    ]
    actual = [
        row["text"]
        for row in sanitise_texts(
            spark, [" ".join(contacts), " ".join(contacts[1:]), *notes]
        )
    ]
    assert actual[:2] == [
        " ".join(["nam* [EMAIL]"] * count) for count in (20_000, 19_999)
    ]
    assert actual[2:] == ["ask nam* [EMAIL]", "tell nam* [EMAIL]"] * 20_000


def test_handles_edge_case_rows(spark):
    many_emails = " ".join(f"é u{n}@mail.example" for n in range(20_000))
    long_runs = (
        "7" * 300_000
        + " "
        + "a" * 300_000
        + " @ "
        + "1 " * 100_000
        + "z@"
        + "b." * 100_000
        + "c"
    )
    cases = [
        (None, "﻿at 10.0.0.1﻿", "﻿[REMOVED] [IP]﻿"),
        (1, None, None),
        (2, "", ""),
        (3, "call +4222222222222 now", "[REMOVED] [PHONE] [REMOVED]"),
        (3, "call +4222222222222 now", "[REMOVED] [PHONE] [REMOVED]"),
        (4, many_emails, " ".join(["[REMOVED] [EMAIL]"] * 20_000)),
        (5, long_runs, "[REMOVED] [REMOVED] @ " + "1 " * 100_000 + "[EMAIL]"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases])
    ).selectExpr("*", "'stale' AS spans")
    assert collect_tuples(sanitise(docs_df).drop("spans")) == [
        (doc_id, text, *CONFLICTING_COLUMNS) for doc_id, _, text in cases
    ]


def test_handles_empty_table_and_entity_in_every_document(spark):
    assert sanitise_texts(spark, []) == []
    actual = sanitise_texts(spark, [f"note {n} to a@mail.example" for n in range(4)])
    assert [row["text"] for row in actual] == [f"note {n} to [EMAIL]" for n in range(4)]
