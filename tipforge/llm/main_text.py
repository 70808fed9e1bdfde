"""Extract the main text of a web page using shallow features (Kohlschütter et al. 2010).

Each page is flattened into text blocks. A decision tree classifies each block as content or
boilerplate using the word count and link density of the block and its two neighbours. Those
features alone cannot distinguish a one-line paragraph from a one-line advert, so the tree also uses
features from the surrounding markup.
"""

from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipforge.cluster.scratch import discard, materialize
from tipforge.cluster.threads import map_concurrently
from tipforge.functions.sql_text import typed_array_sql, literal
from tipforge.llm.html_blocks import extract_text_blocks
from tipforge.llm.rows import carried, column, unpacked

# SQL feature expressions for ``block``, the element at index ``n`` of ``blocks``. Word count and
# link density default to 0 for missing neighbours at the start and end of the page.
FEATURES = (
    "block.words",
    "block.link_density",
    "coalesce(get(blocks, n - 1).words, 0)",
    "coalesce(get(blocks, n - 1).link_density, 0)",
    "coalesce(get(blocks, n + 1).words, 0)",
    "coalesce(get(blocks, n + 1).link_density, 0)",
    "block.rank",
    "block.in_furniture",
    "block.in_article",
    "block.in_main",
)

# The tree's fixed root split. Pages with and without article markup differ so much that each group
# is trained separately, so neither biases the other's subtree.
_PAGE_HAS_ARTICLE_MARKUP = "block.in_article != 0"


@dataclass(frozen=True)
class MainTextExtractor:
    # The decision tree as a SQL predicate over ``FEATURES`` that is true for main text blocks.
    rule: str

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, max_depth: int = 8, min_leaf_blocks: int = 5
    ) -> "MainTextExtractor":
        """Train on pages with ``html`` and ``main_text`` (one block per line) columns.

        A null page has no blocks, and a null main text labels all of a page's blocks as
        boilerplate. If the input has no blocks at all, the extractor keeps every block.
        """
        lines = F.split(F.coalesce("main_text", F.lit("")), "\n")
        pages_df = labelled_df.select(
            extract_text_blocks(F.col("html")).alias("blocks"), lines.alias("lines")
        )
        examples_df = materialize(
            pages_df.selectExpr(f"""inline(transform(blocks, (block, n) -> struct(
                    {typed_array_sql(FEATURES)} AS features,
                    double(array_contains(lines, block.text)) AS label,
                    {_PAGE_HAS_ARTICLE_MARKUP} AS is_marked)))""")
        )

        def fit_subtree(has_markup: bool) -> str | None:
            subset_df = examples_df.filter(F.col("is_marked") == has_markup)
            if subset_df.isEmpty():
                return None
            classifier = DecisionTreeClassifier(
                maxDepth=max_depth, minInstancesPerNode=min_leaf_blocks, seed=0
            )
            tree = classifier.fit(
                subset_df.withColumn("features", array_to_vector("features"))
            )
            return _tree_to_sql(tree._call_java("rootNode"))

        markup_rule, no_markup_rule = map_concurrently(
            labelled_df.sparkSession, fit_subtree, [True, False]
        )
        discard(examples_df)
        fallback = markup_rule or no_markup_rule or "true"
        return cls(
            f"if({_PAGE_HAS_ARTICLE_MARKUP}, {markup_rule or fallback}, {no_markup_rule or fallback})"
        )

    def extract(self, pages_df: DataFrame, html: str = "html") -> DataFrame:
        """Add a ``text`` column with the main text blocks in page order, one per line.

        No shuffle is needed. Pages that are null, empty or have no main text get an empty string,
        and duplicate pages get the same text. An existing ``text`` column is replaced. Empty input
        returns no rows.
        """
        blocks_df = pages_df.select(
            carried(pages_df.columns), extract_text_blocks(column(html)).alias("blocks")
        )
        content_blocks = F.expr(f"filter(blocks, (block, n) -> {self.rule})")
        return unpacked(blocks_df, {"text": F.array_join(content_blocks["text"], "\n")})


def _tree_to_sql(node) -> str:
    if node.getClass().getSimpleName() == "LeafNode":
        return "true" if node.prediction() else "false"
    split = node.split()
    condition = f"{FEATURES[split.featureIndex()]} <= {literal(split.threshold())}"
    return f"if({condition}, {_tree_to_sql(node.leftChild())}, {_tree_to_sql(node.rightChild())})"
