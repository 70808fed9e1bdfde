import pytest

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_every_nth_word,
    generate_text,
    with_conflicting_columns,
)
from tipforge.cluster.bounded import create_local_df
from tipforge.llm.decontamination import drop_contaminated, find_contamination

ITEM = generate_text(100, 40)
LONG_ITEM = generate_text(101, 700)


def _make_benchmark_df(spark, *texts, ids=None):
    rows = zip(ids or range(len(texts)), texts, strict=True)
    return create_local_df(spark, rows, "item_id long, text string")


def _make_contaminated_text(passage: str, prefix_words: int, seed: int = 0) -> str:
    """Embed ``passage`` between words outside the item vocabulary, so no match extends by chance."""
    return f"{generate_text(seed, prefix_words)} as it says — {passage} — or so it says {generate_text(seed + 999, 150)}"


def test_reports_exact_span_at_any_offset(spark):
    texts = [
        _make_contaminated_text(ITEM, offset)
        for offset in (0, 100, 127, 128, 230, 255, 256, 200_000)
    ]
    texts += [ITEM, f"😀 {ITEM} {ITEM}"]
    matches_df = find_contamination(
        make_documents_df(spark, texts),
        _make_benchmark_df(spark, generate_text(102, 40), ITEM),
    )
    assert collect_sorted_rows(matches_df) == [
        (n, 1, 80, 40, 1.0, text.index(ITEM), text.index(ITEM) + len(ITEM))
        for n, text in enumerate(texts)
    ]


def test_detects_edited_copies_and_ignores_incidental_overlap(spark):
    words = ITEM.split()
    scores_by_leak = {
        ITEM.upper().replace(" ", ",\n"): 80,
        replace_every_nth_word(ITEM, 4): 2 * 30 - 9,
        replace_every_nth_word(ITEM, 6, ""): 2 * 34 - 6,
        " ".join([*words[:20], "as has been said before", *words[20:]]): 80 - 5,
        " ".join([*words[25:], *words[:25]]): 50,
        " ".join(words[10:23]): 26,
        " ".join(LONG_ITEM.split()[310:330]): 40,
    }
    clean_passages = [
        " ".join(words[10:22]),
        " ".join(sorted(words)),
        *EDGE_CASE_TEXTS[1:],
    ]
    texts = [
        _make_contaminated_text(passage, 300, seed)
        for seed, passage in enumerate([*scores_by_leak, *clean_passages])
    ]
    matches_df = find_contamination(
        make_documents_df(spark, texts), _make_benchmark_df(spark, ITEM, LONG_ITEM)
    )
    assert collect_sorted_rows(matches_df, "doc_id", "score") == list(
        enumerate(scores_by_leak.values())
    )


def test_detects_item_leaked_into_most_documents(spark, nothing_is_small):
    """All n-grams of the edited copy are frequent; only those broken by the edits are rare."""
    texts = [
        *(
            _make_contaminated_text(replace_every_nth_word(ITEM, 6), 20, seed)
            for seed in range(90)
        ),
        ITEM,
        generate_text(7, 300),
    ]
    matches_df = find_contamination(
        make_documents_df(spark, texts), _make_benchmark_df(spark, ITEM)
    )
    assert collect_sorted_rows(matches_df, "doc_id") == list(range(91))


@pytest.mark.parametrize("whole_copies", [0, 40])
@pytest.mark.parametrize("leaks", [1, 33, 1_000])
def test_detects_partial_leaks_regardless_of_frequency(spark, leaks, whole_copies):
    quoted_item = generate_text(103, 50)
    passages = [
        " ".join(quoted_item.split()[20:33]),
        replace_every_nth_word(ITEM, 4),
    ] * leaks
    passages += [quoted_item, ITEM] * whole_copies
    texts = [
        _make_contaminated_text(passage, 20, seed)
        for seed, passage in enumerate(passages, 200)
    ]
    matches_df = find_contamination(
        make_documents_df(spark, texts), _make_benchmark_df(spark, quoted_item, ITEM)
    )
    expected_scores = [26, 2 * 30 - 9] * leaks + [100, 80] * whole_copies
    assert collect_sorted_rows(matches_df, "doc_id", "item_id", "score") == [
        (n, n % 2, score) for n, score in enumerate(expected_scores)
    ]


def test_reports_per_document_spans_for_identical_passages(spark, nothing_is_small):
    """The excerpt is an exact match long enough to guarantee detection, with one distinct n-gram."""
    excerpt = " ".join(["na"] * 13)
    texts = [
        "x " * 128 * (n % 4) + _make_contaminated_text(excerpt, 150) for n in range(60)
    ]
    matches_df = find_contamination(
        make_documents_df(spark, texts), _make_benchmark_df(spark, f"{ITEM} {excerpt}")
    )
    assert collect_sorted_rows(matches_df, "doc_id", "span_start", "span_end") == [
        (n, text.index(excerpt), text.index(excerpt) + len(excerpt))
        for n, text in enumerate(texts)
    ]


def test_short_items_require_full_match(spark):
    items = [
        "red fox",
        "Who wrote it?",
        "one two three four five six",
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = _make_benchmark_df(spark, *items)
    texts = ["the red fox", "and who wrote it then", "one two three four five", None]
    assert collect_sorted_rows(
        find_contamination(make_documents_df(spark, texts), benchmark_df),
        "doc_id",
        "item_id",
    ) == [(1, 1)]


def test_drops_rows_by_text_despite_null_or_duplicate_ids(spark):
    clean_df = make_documents_df(
        spark,
        [generate_text(1, 90), generate_text(2, 90), None, "", ""],
        [None, 1, 2, 3, 3],
    )
    contaminated_df = make_documents_df(spark, [ITEM, ITEM, ITEM], [None, 1, 1])
    benchmark_df = with_conflicting_columns(
        _make_benchmark_df(spark, ITEM, ITEM, ids=[None, None])
    )
    docs_df = with_conflicting_columns(clean_df.union(contaminated_df))
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_rows(with_conflicting_columns(clean_df))
    matches = collect_sorted_rows(
        find_contamination(docs_df, benchmark_df), "doc_id", "item_id"
    )
    assert matches == [(None, None), (1, None), (1, None)]


@pytest.mark.parametrize(("texts", "items"), [([], [ITEM]), ([ITEM], [])])
def test_handles_empty_documents_or_benchmark(spark, texts, items):
    clean_df = drop_contaminated(
        make_documents_df(spark, texts), _make_benchmark_df(spark, *items)
    )
    assert collect_sorted_rows(clean_df, "text") == texts
