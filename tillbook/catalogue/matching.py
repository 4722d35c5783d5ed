"""Entity resolution and fuzzy matching for products and unknown product codes."""

from fractions import Fraction

from pyspark.sql import DataFrame

from tillbook.catalogue.quality import IS_BARCODE, PRODUCT_KEY
from tillbook.functions.sql import aliased_columns
from tillbook.functions.words import word_set, tokenize
from tillbook.operators import rows
from tillbook.operators.components import connected_components
from tillbook.operators.partitioning import repartition_if_small
from tillbook.operators.similarity import find_similar_sets
from tillbook.storage.scratch import stage

MIN_WORDS = 3
DUPLICATE_SIMILARITY_THRESHOLD = Fraction(3, 4)
MATCH_SIMILARITY_THRESHOLD = Fraction(3, 5)
COPIES_PER_SHARD = 256


def resolve_product_entities(products: DataFrame) -> DataFrame:
    """Build a cross-tenant master catalogue by clustering products linked transitively by barcode or description.

    Barcodes and descriptions are the graph's nodes, and each product is an edge between its barcode and
    its description. A barcode shared by a million products is then one node rather than a trillion edges.
    """
    match_keys = aliased_columns(
        barcode=f"if({IS_BARCODE}, codproduto, NULL)",
        wording=f"if(array_size(words) >= {MIN_WORDS}, concat_ws(' ', words), NULL)",
    )
    keyed_products = stage(
        repartition_if_small(products)
        .selectExpr("*", f"{tokenize('descricao')} AS words")
        .select(*PRODUCT_KEY, *match_keys)
    )
    components = connected_components(
        keyed_products.selectExpr("barcode AS a", "wording AS b")
    )
    members = (
        keyed_products.selectExpr(
            *PRODUCT_KEY, "coalesce(barcode, wording, concat(tenant, ':', id)) AS node"
        )
        .join(components, "node", "left")
        .selectExpr(*PRODUCT_KEY, "coalesce(component, node) AS cluster")
    )
    clusters = (
        members.groupBy("cluster", "tenant")
        .agg(*aliased_columns(id="min(id)", n_products="count(*)"))
        .groupBy("cluster")
        .agg(
            *aliased_columns(
                master="min(struct(tenant, id))",
                cluster_size="sum(n_products)",
                n_tenants="count(*)",
            )
        )
    )
    return members.join(clusters, "cluster").selectExpr(
        *PRODUCT_KEY,
        "master.tenant AS master_tenant",
        "master.id AS master_id",
        "cluster_size",
        "n_tenants",
    )


def find_near_duplicates(products: DataFrame) -> DataFrame:
    """Return all product pairs within a tenant whose descriptions share at least 75% of their words.

    Identical word sets are deduplicated before comparison. Matches are then joined back to products
    on a salted key, so the pairs for a frequent description are spread across many tasks.
    """
    tokenized = stage(_tokenize_descriptions(products)).filter(
        f"array_size(words) >= {MIN_WORDS}"
    )
    shard_count_expr = f"int(ceil(count(*) / {COPIES_PER_SHARD}))"
    word_sets = stage(
        tokenized.groupBy("tenant", "words").agg(
            *aliased_columns(n_shards=shard_count_expr)
        )
    )
    salted_products = tokenized.join(word_sets, ["tenant", "words"]).selectExpr(
        "tenant", "words AS words_b", "id AS id_b", "pmod(hash(id), n_shards) AS shard"
    )
    return (
        find_similar_sets(
            word_sets,
            word_sets.withColumnRenamed("n_shards", "tag"),
            DUPLICATE_SIMILARITY_THRESHOLD,
        )
        .selectExpr("*", "explode(sequence(0, tag - 1)) AS shard")
        .join(
            tokenized.selectExpr("tenant", "words AS words_a", "id AS id_a"),
            ["tenant", "words_a"],
        )
        .repartition(
            int(products.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "tenant",
            "words_b",
            "shard",
        )
        .join(salted_products, ["tenant", "words_b", "shard"])
        .filter("id_a < id_b")
        .select("tenant", "id_a", "id_b", "similarity")
    )


def match_unknown_codes(documents: DataFrame, products: DataFrame) -> DataFrame:
    """Match each sold code missing from a tenant's catalogue to the product closest to its printed name, if any.

    The documents must have been read with item details.
    """
    unknown_codes = stage(
        rows.find_unmatched_items(
            rows.items(documents)
            .groupBy("tenant", "cprod")
            .agg(*aliased_columns(sold_name="min(printed_name)")),
            products,
        ).filter("cprod IS NOT NULL")
    )
    tokenized_items = unknown_codes.selectExpr("*", f"{word_set('sold_name')} AS words")
    product_word_sets = stage(
        _tokenize_descriptions(products)
        .groupBy("tenant", "words")
        .agg(*aliased_columns(tag="min(id)"))
    )
    matches = find_similar_sets(
        tokenized_items.select("tenant", "words").distinct(),
        product_word_sets,
        MATCH_SIMILARITY_THRESHOLD,
        best_only=True,
    )
    return tokenized_items.join(
        matches.withColumnRenamed("words_a", "words"), ["tenant", "words"], "left"
    ).selectExpr("tenant", "cprod", "sold_name", "tag AS idproduto", "similarity")


def _tokenize_descriptions(products: DataFrame) -> DataFrame:
    return repartition_if_small(products).selectExpr(
        *PRODUCT_KEY, f"{word_set('descricao')} AS words"
    )
