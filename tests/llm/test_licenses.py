import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_every_nth_word,
    generate_text,
    with_conflicting_columns,
)
from tipforge.llm.license_templates import TEMPLATES, LicenseTemplate
from tipforge.llm.licenses import WINNOW_WINDOW, find_license_matches, winnow

MIT = next(template.text for template in TEMPLATES if template[:2] == ("MIT", "text"))


def _scan_licenses(spark, texts, templates=TEMPLATES) -> list[list]:
    df = with_conflicting_columns(make_documents_df(spark, texts)).coalesce(1)
    matches_df = df.select("doc_id", find_license_matches(F.col("text"), templates))
    assert "Exchange" not in get_physical_plan(matches_df)
    return [matches for _, matches in sorted(matches_df.collect())]


@given(st.lists(st.integers(0, 5), min_size=1, max_size=20))
def test_winnowing_selects_minimum_hash_per_window(hashes):
    windows = (
        range(len(hashes))[n : n + WINNOW_WINDOW]
        for n in range(max(len(hashes) - WINNOW_WINDOW + 1, 1))
    )
    expected = {min(reversed(window), key=hashes.__getitem__) for window in windows}
    assert list(winnow(np.array(hashes))) == sorted(expected)


def test_each_template_matches_only_itself(spark):
    texts = [
        f"é {generate_text(n, n)}\n{template.text}\n{generate_text(n, 9)}"
        for n, template in enumerate(TEMPLATES)
    ]
    for text, template, (match,) in zip(
        texts, TEMPLATES, _scan_licenses(spark, texts), strict=True
    ):
        assert (match.license, match.template, match.coverage) == (*template[:2], 1.0)
        assert text[match.span_start : match.span_end] == template.text.rstrip("./")


def test_reports_coverage_for_reformatted_and_edited_texts(spark):
    words = MIT.split()
    commented_text = "/* " + MIT.upper().replace("\n", "\n * ") + " */"
    text_with_insertion = " ".join([*words[:80], generate_text(0, 20), *words[80:]])
    texts = [
        commented_text,
        text_with_insertion,
        replace_every_nth_word(MIT, 10),
        " ".join(words[:135]),
        " ".join(words[:60]),
    ]
    coverages = [
        [round(match.coverage, 1) for match in matches]
        for matches in _scan_licenses(spark, texts)
    ]
    assert coverages == [[1.0], [1.0], [0.9], [0.8], [0.4]]


def test_excerpt_is_reported_with_partial_coverage(spark):
    grant_clause = MIT[: MIT.index(". THE")]
    words = MIT.split()
    (full_match,), (match,) = _scan_licenses(
        spark, [MIT, f"{grant_clause} {generate_text(0, 50)}"]
    )
    assert (match.license, match.span_start, match.span_end) == (
        "MIT",
        0,
        len(grant_clause),
    )
    assert match.matched_words == len(grant_clause.replace("/", " ").split())
    assert match.coverage == match.matched_words / full_match.matched_words
    prefix_matches = _scan_licenses(spark, [" ".join(words[:15]), " ".join(words[:16])])
    assert [
        [match.matched_words for match in matches] for matches in prefix_matches
    ] == [[], [16]]


@pytest.mark.parametrize("license", ["MIT", "BSD-2-Clause", "BSD-3-Clause"])
def test_license_with_inserted_text_yields_single_full_match(spark, license):
    words = next(
        template.text for template in TEMPLATES if template[:2] == (license, "text")
    ).split()
    texts = [
        " ".join([*words[:60], generate_text(0, n), *words[60:]])
        for n in (54, 100, 5_000)
    ]
    for text, (match,) in zip(texts, _scan_licenses(spark, texts), strict=True):
        assert (match.license, match.coverage) == (license, 1.0)
        assert (match.span_start, match.span_end) == (0, len(text) - 1)


def test_matches_prefix_and_suffix_when_middle_is_replaced(spark):
    words = MIT.split()
    ((match,),) = _scan_licenses(
        spark, [" ".join([*words[:20], generate_text(0, 112), *words[-30:]])]
    )
    assert (match.license, match.matched_words) == ("MIT", 50)


def test_detects_notice_overlapping_excerpt_or_inside_another_license(spark):
    words = MIT.split()
    gpl_prefix = (
        "This program is free software: you can redistribute it and/or modify it"
    )
    texts = [
        f"{gpl_prefix} under the terms of the MIT License",
        " ".join([*words[:80], generate_text(0, 200), "under CC BY 4.0", *words[80:]]),
    ]
    licenses = [
        [match.license for match in matches] for matches in _scan_licenses(spark, texts)
    ]
    assert licenses == [["MIT"], ["MIT", "CC-BY-4.0"]]


def test_short_notice_differing_by_one_word_does_not_match(spark):
    texts = [
        "under the BSD License",
        "under CC BY-NC 2.0",
        "All rights",
        "reserved. Some rights",
    ]
    assert _scan_licenses(spark, [*texts, *EDGE_CASE_TEXTS]) == [[]] * 10


def test_reports_all_occurrences_in_very_long_text(spark):
    text = (
        "All rights reserved. " * 3_000
        + generate_text(0, 200_000)
        + f" {MIT} {MIT} Under CC BY-NC 4.0"
    )
    matches, duplicate_matches = _scan_licenses(spark, [text, text])
    assert (
        matches == duplicate_matches
        and len(matches) == 3_003
        and matches[-1].span_end == len(text)
    )
    assert [match.license for match in matches[-3:]] == ["MIT", "MIT", "CC-BY-NC-4.0"]


def test_ties_are_broken_by_template_order(spark):
    tied_templates = [
        LicenseTemplate(name, "notice", "free as in air") for name in ("B", "A")
    ]
    assert [
        match.license
        for match in _scan_licenses(spark, ["Free as in air!"], tied_templates)[0]
    ] == ["B"]


def test_empty_inputs_return_no_matches_and_too_short_template_raises(spark):
    assert _scan_licenses(spark, []) == [] and _scan_licenses(spark, [MIT], []) == [[]]
    with pytest.raises(ValueError, match="needs 3 to"):
        _scan_licenses(spark, [MIT], [LicenseTemplate("MIT", "name", "MIT")])
