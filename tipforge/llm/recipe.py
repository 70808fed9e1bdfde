"""Default mixture weights and shard count for building a training set from ``documents``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipforge.llm.mixing import Mixture, sample_mixture
from tipforge.llm.rows import carried

SEED = 42
NUM_SHARDS = 8

# Curated sources by content domain. All other sources default to "web".
DOMAINS = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "encyclopedia": ("src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 0.45, "books": 0.2, "news": 0.2, "encyclopedia": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}

# Reweight the corpus using its total token count as the budget. Sources are weighted equally, and
# unlisted languages get a small default weight.
MIXTURE = Mixture(
    levels=("domain", "lang", "source"),
    weights={
        **{(domain,): weight for domain, weight in DOMAIN_WEIGHTS.items()},
        **{
            (domain, language): weight
            for domain in DOMAIN_WEIGHTS
            for language, weight in LANGUAGE_WEIGHTS.items()
        },
    },
    default_weight=0.02,
    max_epochs=2,
    seed=SEED,
)


def apply_default_mixture(documents: DataFrame) -> DataFrame:
    """Run ``sample_mixture`` with ``MIXTURE``.

    Each output row includes its ``domain`` and the full input row as a ``document`` struct.
    """
    domain_cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAINS.items()
    )
    with_domain_df = documents.select(
        "doc_id",
        "text",
        F.coalesce(*domain_cases, F.lit("web")).alias("domain"),
        "lang",
        "source",
        carried(documents.columns).alias("document"),
    )
    return sample_mixture(with_domain_df, MIXTURE)
