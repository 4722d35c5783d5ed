import random

from tests.llm.support import generate_text, assert_rows_equal
from tillbook.llm.edit_distance import within_edits

PAIRS_SCHEMA = "text_a string, text_b string"


def test_prunes_pairs_sharing_only_a_passage_by_prefix_and_suffix(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    passage = generate_text(0, 40)
    templates = ["{0} {1}", "{1} {0}", "{0} {1} {0}"]
    rows = [
        tuple(template.format(generate_text(n + k, 40), passage) for k in (0, 50))
        for n in range(1, 11)
        for template in templates
    ]
    near_duplicates = [(passage, f"new start {passage[5:]} new end")]
    matches_df = within_edits(
        spark.createDataFrame(rows + near_duplicates, PAIRS_SCHEMA),
        "int(length(text_a) DIV 5)",
    )
    assert_rows_equal(matches_df, near_duplicates)

    plan_node = matches_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Generate":
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("numOutputRows").value() == len(near_duplicates)


def test_threshold_is_exact_for_prefix_and_suffix_edits(spark):
    rng, rows = random.Random(3), []
    for n in range(400):
        affix_a, affix_b = (
            "".join(rng.choices("abé漢𐐨", k=rng.randint(0, n % 30))) for _ in range(2)
        )
        common = generate_text(n, n % 25)
        rows += [
            (affix_a + common, affix_b + common),
            (common + affix_a, common + affix_b),
            (affix_a + common, common + affix_b),
        ]
    pairs_df = spark.createDataFrame(rows, PAIRS_SCHEMA).selectExpr(
        "*", "levenshtein(text_a, text_b) AS edits"
    )
    assert_rows_equal(within_edits(pairs_df, "edits").drop("edits"), rows)
    assert within_edits(pairs_df.filter("edits > 0"), "edits - 1").isEmpty()
