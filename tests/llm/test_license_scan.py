import random

from tests.llm.corpus import create_documents_df
from tests.support import plan_of, collect_sorted_rows
from tripwell.llm.license_scan import scan_licenses
from tripwell.llm.license_templates import (
    BASE_TEMPLATES,
    STANDARD_TEMPLATES,
    LicenseTemplate,
)


def scan_license_matches(spark, texts, *templates):
    result_rows = sorted(
        scan_licenses(
            create_documents_df(spark, enumerate(texts)), *templates
        ).collect()
    )
    return [
        [(match.start, match.label) for match in row.matches] for row in result_rows
    ]


def test_phrase_search_matches_brute_force(spark):
    rng = random.Random(0)
    vocabulary = "mit apache general public license other".split()
    texts = [rng.choices(vocabulary, k=rng.randint(0, 60)) for _ in range(200)]
    phrases = [
        (template.text.lower().split(), template.label) for template in BASE_TEMPLATES
    ]
    expected = [
        [
            (start, label)
            for start in range(60)
            for phrase, label in phrases
            if words[start : start + len(phrase)] == phrase
        ]
        for words in texts
    ]
    assert scan_license_matches(spark, map(" ".join, texts), BASE_TEMPLATES) == expected


def test_lowercasing_and_word_delimiters_are_ascii_only(spark):
    texts = [
        "x_MIT--\nLicense!",
        "émit license",
        "mit\u00a0license",
        "MİT license",
        "mit license2",
    ]
    assert scan_license_matches(spark, texts) == [[(1, "mit")], [], [], [], []]


def test_each_template_matches_its_own_notice(spark):
    matches_per_doc = scan_license_matches(
        spark, [f"Two words {template.text} end" for template in STANDARD_TEMPLATES]
    )
    assert all(
        (2, template.label) in matches
        for template, matches in zip(STANDARD_TEMPLATES, matches_per_doc)
    )


def test_reworded_notice_matches_only_with_key_phrases(spark):
    # Both variants of the notice are synthetic test data.
    notice = (
        "Permission is hereby {}, free of charge, to anyone at all who is obtaining a copy of this "
        "program and associated documentation files, to deal in the Software without restriction"
    )
    granted_matches, refused_matches = scan_license_matches(
        spark, [notice.format("granted"), notice.format("refused")]
    )
    assert {label for _, label in granted_matches} == {"mit"} and refused_matches == []


def test_custom_templates_support_single_words_and_overlapping_matches(spark):
    templates = [
        LicenseTemplate("one", "copyleft"),
        LicenseTemplate("echo", "free free"),
    ]
    matches_per_doc = scan_license_matches(
        spark, ["Copyleft: free free free"], templates
    )
    assert matches_per_doc == [[(0, "one"), (1, "echo"), (2, "echo")]]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "no id"),
        (3, "the MIT license " * 30_000),
    ]
    result_df = scan_licenses(create_documents_df(spark, rows)).selectExpr(
        "doc_id", "n_words", "size(matches)"
    )
    assert collect_sorted_rows(result_df) == [
        (1, 0, 0),
        (2, 0, 0),
        (2, 0, 0),
        (3, 90_000, 30_000),
        (None, 2, 0),
    ]
    assert scan_licenses(create_documents_df(spark, [])).count() == 0


def test_scan_tokenizes_each_text_once_in_jvm(spark, sample_archive):
    plan = plan_of(
        scan_licenses(spark.read.parquet(f"{sample_archive}/documents.parquet"))
    )
    assert plan.count("regexp_extract_all") == 1
    assert not any(node in plan for node in ("Exchange", "Python", "from_json"))
