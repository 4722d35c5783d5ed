"""Predict a product's goods class (NCM) from the words in its description.

The model is a table of word-to-class rules. Training is an aggregation and prediction is a join, so
neither the vocabulary nor the thousands of classes have to fit on one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tillbook.catalogue.quality import PRODUCT_KEY, with_goods_class
from tillbook.functions.sql import aliased_columns
from tillbook.functions.words import word_set
from tillbook.schemas import Catalogue

# Minimum rule confidence: the fraction of products containing a word that belong to the class.
MIN_RULE_SHARE = 0.2
HOLD_OUT_EVERY = 5


def learn_rules(labelled_products: DataFrame) -> DataFrame:
    """Learn ``word``-to-``ncm`` rules, each with a ``weight`` that increases with its confidence and support.

    Weights are integers, so their sums do not depend on the order of addition.
    """
    counts = (
        labelled_products.selectExpr("ncm", f"explode({word_set('descricao')}) AS word")
        .groupBy("word", "ncm")
        .count()
    )
    return (
        counts.selectExpr("*", "sum(count) OVER (PARTITION BY word) AS n_word")
        .filter(f"count >= n_word * {MIN_RULE_SHARE}")
        .selectExpr(
            "word", "ncm", "bigint(1e6 * pow(count / (n_word + 1), 2)) AS weight"
        )
    )


def suggest_classes(products: DataFrame, labelled_products: DataFrame) -> DataFrame:
    """Add ``suggested_ncm``: the class with the highest total rule weight, or the most common class if no rule matches."""
    predictions = (
        products.selectExpr(*PRODUCT_KEY, f"explode({word_set('descricao')}) AS word")
        .join(learn_rules(labelled_products), "word")
        .groupBy(*PRODUCT_KEY, "ncm")
        .agg(*aliased_columns(support="sum(weight)"))
        .groupBy(*PRODUCT_KEY)
        .agg(*aliased_columns(suggested_ncm="max(struct(support, ncm)).ncm"))
    )
    most_common_class = (
        labelled_products.groupBy("ncm")
        .count()
        .selectExpr("max(struct(count, ncm)).ncm")
    )
    suggestions = products.join(predictions, PRODUCT_KEY, "left")
    return suggestions.withColumn(
        "suggested_ncm", coalesce("suggested_ncm", most_common_class.scalar())
    )


def suggest_with_hold_out(catalogue: Catalogue) -> DataFrame:
    """Suggest classes for unlabelled products and, for evaluation, a 20% holdout of the labelled ones."""
    products = with_goods_class(catalogue)
    train_filter = f"ncm IS NOT NULL AND id % {HOLD_OUT_EVERY} != 0"
    suggestions = suggest_classes(
        products.filter(f"NOT ({train_filter})"), products.filter(train_filter)
    )
    return suggestions.selectExpr(*PRODUCT_KEY, "ncm AS known_ncm", "suggested_ncm")
