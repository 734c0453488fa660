"""Secret scans. Every credential here is made up for the tests."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hearthlake.llm import queries, sieve
from hearthlake.llm.secret_scan import (
    DEFAULT_RULES,
    GENERIC_RULES,
    SecretRule,
    find_secrets,
)
from hearthlake.llm.trigram_index import candidate_bitmaps, trigram_postings
from hearthlake.llm.trigram_query import ANY_TEXT, AllOf, trigram_query, trigrams_in
from tests.llm import brute_force
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_dicts,
    get_shuffle_columns,
    collect_tuples,
)

HEX = "0123456789abcdef01234567"
TEXTS = [
    None,
    "",
    f'🏠 é İ PassWord" = "{HEX}" then {HEX[:-1]} and x{HEX}X',
    "token=token = abcdefgh apikey:123456,API_KEY :12345 secret\t=abcdefgh",
    f"AKIA{'X' * 15} AKIA{'X' * 16} akia{'X' * 16} ſecret=abcdefgh",
    f"-----BEGIN RSA PRIVATE KEY----- ghp_{'x' * 36} xoxb-0000000000",
    "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx db://me:made-up@host",
    "token=abcdef é " * 3000,
    "plain " * 200_000 + "passwd=at.the.end",
]


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


def test_builds_trigram_query_from_regex():
    assert trigram_query("AKIA[A-Z0-9]+") == AllOf(frozenset({"aki", "kia"}))
    assert trigrams_in(trigram_query("ab[cd]e.*(fgh)+(xyz)*")) == {
        "abc",
        "bce",
        "abd",
        "bde",
        "fgh",
    }
    for pattern in (
        "[0-9a-f]{24,}",
        "abc|x",
        "(abc)?",
        r"\p{L}abc",
        "[a[b]]cde",
        "[^a]bc",
        r"\Qa|b\E",
        r"\0101bc",
    ):
        assert trigram_query(pattern) == ANY_TEXT, pattern


ATOMS = st.sampled_from(["a", "B", "abc", "cab", "[ab]", "[^a]", "[a-c]", ".", r"\d"])
FORMS = st.sampled_from(["{}{}", "({}|{})", "({})?{}", "({})+{}", "{}({}){{2,3}}"])
PATTERNS = st.recursive(
    ATOMS, lambda inner: st.builds(str.format, FORMS, inner, inner), max_leaves=6
)


@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        trigram_query(pattern),
        data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True)),
    )


def test_posting_list_intersection_returns_candidates(frame):
    documents_df = frame(
        [
            (0, "an AKIA"),
            (1, "aki only"),
            (2, "kia, then aki"),
            (65, "xakiax"),
            (200, "none"),
        ]
    )
    query = {"access": trigram_query("AKIA.")}
    for postings_df in (
        trigram_postings(documents_df),
        trigram_postings(documents_df, {"aki", "kia"}),
    ):
        assert sorted(collect_tuples(candidate_bitmaps(postings_df, query))) == [
            (0, 0b101),
            (1, 0b10),
        ]


@pytest.mark.parametrize("sieve_words", [sieve.SIEVE_WORDS, 1])
def test_edge_case_rows_match_brute_force(frame, monkeypatch, sieve_words):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", sieve_words)
    rows = [
        *enumerate(TEXTS),
        (None, TEXTS[2]),
        (-70, TEXTS[3]),
        (4, TEXTS[4]),
        (4, TEXTS[2]),
        (2**62, TEXTS[4]),
    ]
    expected = [
        {"doc_id": doc_id, "findings": brute_force.secrets(text, DEFAULT_RULES)}
        for doc_id, text in rows
    ]
    assert {finding["kind"] for row in expected for finding in row["findings"]} == {
        rule.kind for rule in DEFAULT_RULES
    }
    assert_same_rows(collect_dicts(find_secrets(frame(rows))), expected)


def test_precomputed_index_selects_documents_to_verify(frame):
    rules = [SecretRule("indexed", "key-[0-9]+"), SecretRule("scanned", "[0-9]{4}")]
    documents_df = frame([(1, "key-1234"), (2, "key-5678")])
    result_df = find_secrets(
        documents_df, rules, trigram_postings(documents_df.where("doc_id = 1"))
    )
    assert sorted(collect_tuples(result_df.select("doc_id", "findings.kind"))) == [
        (1, ["indexed", "scanned"]),
        (2, ["scanned"]),
    ]
    assert find_secrets(frame([])).isEmpty()


def test_corpus_scan_runs_in_jvm_without_shuffling_text(spark, data_dir, corpus_texts):
    def format_findings(findings):
        return ",".join(
            "{kind}:{start}:{end}".format(**finding) for finding in findings
        )

    def build_expected_row(doc_id, text):
        generic_findings = brute_force.secrets(text, GENERIC_RULES)
        counts = (
            sum(finding["kind"] == rule.kind for finding in generic_findings)
            for rule in GENERIC_RULES
        )
        return (
            doc_id,
            *counts,
            brute_force.sha256(format_findings(generic_findings)),
            format_findings(brute_force.secrets(text, DEFAULT_RULES)),
        )

    spans_df = queries.secret_spans(spark, data_dir)
    assert not any("text#" in columns for columns in get_shuffle_columns(spans_df))
    assert sorted(collect_tuples(spans_df)) == sorted(
        build_expected_row(*document) for document in corpus_texts.items()
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(spans_df))
