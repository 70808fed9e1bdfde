import re

import numpy as np
import pytest
import xxhash

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_every_nth_word,
    generate_text,
    with_conflicting_columns,
)
from tipforge.cluster.bounded import create_local_df
from tipforge.llm.simhash import (
    SimHashSettings,
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def plain_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def reference_component_roots(adjacency: np.ndarray) -> list[int]:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(len(adjacency))
    previous_roots = None
    while not np.array_equal(roots, previous_roots):
        previous_roots = roots
        roots = np.minimum(roots, np.where(adjacency, roots, len(roots)).min(1))
    return roots.tolist()


def hamming_adjacency_matrix(fingerprints, max_distance: int = 4) -> np.ndarray:
    bits = np.array(fingerprints, np.uint64)
    return np.bitwise_count(bits[:, None] ^ bits) <= max_distance


def test_groups_match_brute_force_pairwise_comparison(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "A  b\nC",
        "a b c d e",
        "x y " * 50,
        generate_text(0, 150_000),
    ]
    for original in (generate_text(seed, 400) for seed in range(1, 7)):
        texts += [
            original,
            original.upper(),
            *(replace_every_nth_word(original, n) for n in range(40, 400, 25)),
        ]
    fingerprints = list(map(plain_fingerprint, texts))
    components = reference_component_roots(hamming_adjacency_matrix(fingerprints))
    assert len(set(components)) < len(set(fingerprints)) - 30
    actual = collect_sorted_rows(
        find_near_duplicate_groups(make_documents_df(spark, texts))
    )
    assert [(fingerprint % 2**64, *group) for _, fingerprint, *group in actual] == [
        (fingerprints[n], root, components.count(root), root == n)
        for n, root in enumerate(components)
    ]


@pytest.mark.parametrize(
    ("distance", "cell_rows"), [(4, 1024), (4, 60), (1, 30), (0, 1)]
)
def test_edges_preserve_connectivity_with_skewed_cells(
    spark, many_partitions, distance, cell_rows
):
    rng = np.random.default_rng(3)
    centres = np.repeat(rng.integers(0, 2**64, 3, np.uint64), [700, 200, 100])
    flip_masks = np.packbits(
        rng.random((1_000, 64)) < np.linspace(0, 0.4, 64) ** 2
    ).view(np.uint64)
    fingerprints = np.unique(centres ^ flip_masks)
    node_ids = {
        value: n for n, value in enumerate(fingerprints.view(np.int64).tolist())
    }
    fingerprints_df = create_local_df(
        spark, [[value] for value in node_ids], "fingerprint long"
    )
    adjacency = np.zeros((len(fingerprints), len(fingerprints)), bool)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        for a, b in find_near_duplicate_edges(
            fingerprints_df, SimHashSettings(4, distance, cell_rows)
        ).collect():
            adjacency[node_ids[a], node_ids[b]] = adjacency[
                node_ids[b], node_ids[a]
            ] = True
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert reference_component_roots(adjacency) == reference_component_roots(
        hamming_adjacency_matrix(fingerprints, distance)
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark, nothing_is_small):
    text_a, text_b, text_c, text_d = (generate_text(seed, 60) for seed in range(4))
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (9, text_a),
        (None, text_b),
        (None, text_b),
        (5, text_c),
    ]
    rows += [(1, None), (2, ""), *((n, text_d) for n in range(100, 400))]
    ids, texts = zip(*rows, strict=True)
    df = with_conflicting_columns(make_documents_df(spark, texts, ids))
    deduplicated_df = drop_near_duplicates(df)
    expected_df = make_documents_df(
        spark, [text_a, text_b, text_c, None, text_d], [5, None, 5, 1, 100]
    )
    assert deduplicated_df.columns == df.columns
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        with_conflicting_columns(expected_df)
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_rejects_cell_rows_too_small_for_max_distance():
    with pytest.raises(ValueError, match="cell_rows"):
        SimHashSettings(max_distance=4, cell_rows=15)
