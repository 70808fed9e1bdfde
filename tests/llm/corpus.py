"""Synthetic texts and DataFrames for tests."""

import random

from tipforge.cluster.bounded import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Texts with no words, unusual whitespace or unusual characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "ÄÖ ß İ 😀 中文\x00x",
    "a\x1cb\x85c  d\n\n",
]

# Names that collide with the operators' internal and output columns.
CONFLICTING_COLUMNS = (
    "address carried id row salt host path node count fingerprint kept failed first identity"
    " domain document epoch n_tokens route task segment draw blocks _metadata"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ter un sa bri on del pu"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_every_nth_word(text: str, n: int, replacement: str = "zzz") -> str:
    """Replace every ``n``-th word of ``text`` with ``replacement``."""
    words = text.split()
    return " ".join(replacement if i % n == n - 1 else w for i, w in enumerate(words))


def make_documents_df(spark, texts, ids=None, langs=None, sources=None):
    count = len(texts)
    columns = (
        ids or range(count),
        texts,
        langs or ["en"] * count,
        sources or ["web"] * count,
    )
    return create_local_df(spark, zip(*columns, strict=True), DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    """Add columns with collision-prone names, each containing its own name as a literal."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b c"])
    )
