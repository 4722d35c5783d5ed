"""Tests for the models, evaluated on held-out data."""

import math
from collections import Counter
from datetime import timedelta
from random import Random

import pytest

from tests.support import documents as build
from tests.support.compare import (
    assert_same_rows,
    non_null_values,
    group_rows,
    live_lines,
    collect_rows,
)
from tests.support.dataset import Dataset
from tillbook.plans import models
from tillbook.plans.models import HOLD_OUT_FROM


@pytest.fixture(params=["sf0.01", "sf0.1"])
def realistic(request, sample):
    """Return a sample dataset. The synthetic tables are random, so they cannot be used to evaluate model quality."""
    return sample(request.param)


def test_ncm_suggestion_meets_holdout_accuracy_threshold(spark, realistic):
    held_out = [
        row
        for row in collect_rows(models.ncm_suggestion(spark, realistic.folder))
        if row["known_ncm"]
    ]
    assert (
        sum(row["suggested_ncm"] == row["known_ncm"] for row in held_out)
        >= 0.6 * len(held_out)
        > 0
    )


def test_ncm_suggestion_depends_only_on_description_without_label_leakage(
    spark, messy, tmp_path
):
    suggestions = collect_rows(models.ncm_suggestion(spark, messy.folder))
    products = group_rows(messy.rows.produto, "tenant", "id")
    joined_rows = [products[row["tenant"], row["id"]][0] | row for row in suggestions]
    assert len(non_null_values(suggestions, "suggested_ncm")) == len(suggestions)
    assert len(group_rows(joined_rows, "descricao", "suggested_ncm")) == len(
        group_rows(joined_rows, "descricao")
    )

    relabelled_rows = [
        row | {"ncm": "99999999"} if (row["idproduto"] or 0) % 5 == 0 else row
        for row in messy.rows.produtoimp
    ]
    relabelled_data = Dataset.write(
        tmp_path, produto=messy.rows.produto, produtoimp=relabelled_rows
    )
    assert_same_rows(
        models.ncm_suggestion(spark, relabelled_data.folder).drop("known_ncm"),
        suggestions,
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, realistic):
    rows = collect_rows(models.revenue_forecast(spark, realistic.folder))
    forecast_error, baseline_error = (
        sum(abs(float(row["actual"]) - float(row[name])) for row in rows)
        for name in ("forecast", "baseline")
    )
    assert forecast_error < baseline_error


def test_forecast_covers_every_company_without_holdout_leakage(spark, messy, tmp_path):
    rows = collect_rows(models.revenue_forecast(spark, messy.folder))
    lines = live_lines(messy.rows)
    daily_lines = group_rows(lines, "tenant", "idempresa", "data")
    assert len(rows) == 7 * len(
        {
            (tenant, company)
            for tenant, company, day in daily_lines
            if day < HOLD_OUT_FROM
        }
    )
    for row in rows:
        assert math.isfinite(row["forecast"]) and row["forecast"] >= 0
        for name, day in {
            "actual": row["sale_date"],
            "baseline": row["sale_date"] - timedelta(7),
        }.items():
            assert row[name] == sum(
                non_null_values(
                    daily_lines[row["tenant"], row["idempresa"], day], "subtotal"
                )
            )

    train_lines = [line for line in messy.rows.vendamov if line["data"] < HOLD_OUT_FROM]
    train_data = Dataset.write(tmp_path, venda=messy.rows.venda, vendamov=train_lines)
    assert_same_rows(
        models.revenue_forecast(spark, train_data.folder).drop("actual"), rows
    )


def basket_profiles(dataset):
    profiles = {}
    for sale_id, lines in group_rows(
        (row for row in live_lines(dataset.rows) if row["subtotal"] > 0), "idvenda"
    ).items():
        amount = sum(non_null_values(lines, "subtotal"))
        profiles[sale_id] = {
            group: float(sum(non_null_values(rows, "subtotal")) / amount)
            for group, rows in group_rows(lines, "idgrupo").items()
        }
    return profiles


def mean_profile(profiles):
    return {
        group: sum(profile.get(group, 0) for profile in profiles) / len(profiles)
        for group in set().union(*profiles)
    }


def sum_squared_errors(profiles):
    mean = mean_profile(profiles)
    return sum(
        (profile.get(group, 0) - share) ** 2
        for profile in profiles
        for group, share in mean.items()
    )


def test_basket_segments_meet_explained_variance_threshold(spark, realistic):
    profiles = basket_profiles(realistic)
    segments = group_rows(
        collect_rows(models.basket_segments(spark, realistic.folder)), "segment"
    )
    assert segments.keys() <= set(range(6))
    within_cluster_sse = sum(
        sum_squared_errors([profiles[row["idvenda"]] for row in rows])
        for rows in segments.values()
    )
    assert within_cluster_sse <= 0.6 * sum_squared_errors(list(profiles.values()))


def test_basket_segments_separate_rare_high_value_groups(spark, tmp_path):
    sales = [build.make_header(number) for number in range(60)]
    lines = []
    for number, sale in enumerate(sales):
        lines += [
            build.make_line(sale, group, "cheap", "0.01", idgrupo=group)
            for group in range(300)
        ]
        lines.append(
            build.make_line(sale, 300, "dear", "900.00", idgrupo=1000 + number % 6)
        )
    data = Dataset.write(tmp_path, venda=sales, vendamov=lines)
    profiles = basket_profiles(data)
    segments = group_rows(
        collect_rows(models.basket_segments(spark, data.folder)), "segment"
    )
    within_cluster_sse = sum(
        sum_squared_errors([profiles[row["idvenda"]] for row in rows])
        for rows in segments.values()
    )
    assert within_cluster_sse <= 0.6 * sum_squared_errors(list(profiles.values()))


def test_basket_segments_cover_every_basket_and_write_profiles(spark, messy, tmp_path):
    profiles = basket_profiles(messy)
    sales = collect_rows(
        models.basket_segments(spark, messy.folder, str(tmp_path / "out"))
    )
    assert {row["idvenda"]: row["n_groups"] for row in sales} == {
        sale_id: len(groups) for sale_id, groups in profiles.items()
    }
    expected = [
        {
            "segment": segment,
            "n_sales": len(rows),
            "idgrupo": group,
            "mean_share": share,
        }
        for segment, rows in group_rows(sales, "segment").items()
        for group, share in mean_profile(
            [profiles[row["idvenda"]] for row in rows]
        ).items()
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), expected)


def split_baskets(dataset):
    """Return, for each tenant, the training basket count per product code and the held-out baskets."""
    splits_by_tenant = {}
    for (tenant, _), lines in group_rows(
        live_lines(dataset.rows), "tenant", "idvenda"
    ).items():
        train_counts, holdout_baskets = splits_by_tenant.setdefault(
            tenant, (Counter(), [])
        )
        add_basket = (
            train_counts.update
            if max(non_null_values(lines, "data")) < HOLD_OUT_FROM
            else holdout_baskets.append
        )
        add_basket(set(non_null_values(lines, "codproduto")))
    return splits_by_tenant


def test_cross_sell_outperforms_best_seller_baseline(spark, realistic):
    suggestions = group_rows(
        collect_rows(models.cross_sell_model(spark, realistic.folder)),
        "tenant",
        "codproduto",
    )
    hits = Counter()
    for tenant, (train_counts, holdout_baskets) in split_baskets(realistic).items():
        best_sellers = sorted(
            train_counts, key=lambda code: (-train_counts[code], code)
        )[:6]
        for basket in holdout_baskets:
            for code in basket & train_counts.keys():
                hits["model"] += len(
                    basket.intersection(
                        non_null_values(suggestions[tenant, code], "suggested")
                    )
                )
                hits["best sellers"] += len(
                    basket.intersection(
                        [other for other in best_sellers if other != code][:5]
                    )
                )
    assert hits["model"] >= 1.2 * hits["best sellers"] > 0


def test_cross_sell_fills_available_slots_with_distinct_tenant_products(spark, dataset):
    suggestions = group_rows(
        collect_rows(models.cross_sell_model(spark, dataset.folder)),
        "tenant",
        "codproduto",
    )
    for tenant, (train_counts, _) in split_baskets(dataset).items():
        for code in train_counts:
            rows = suggestions.pop((tenant, code), [])
            n_slots = min(5, len(train_counts) - 1)
            assert sorted(non_null_values(rows, "slot")) == list(range(1, n_slots + 1))
            assert (
                len(
                    set(non_null_values(rows, "suggested"))
                    & train_counts.keys() - {code}
                )
                == n_slots
            )
    assert not suggestions


def test_till_fraud_alerts_only_on_injected_void_spike(spark, tmp_path):
    rng, sales = Random(3), []
    for number in range(1500):
        day, till = number // 150, number % 5
        is_voided = rng.random() < (0.5 if (day, till) == (4, 2) else 0.04)
        sales.append(
            build.make_header(
                number,
                series=till,
                data=build.NOON + timedelta(day),
                cancelado=is_voided,
            )
        )
    payments = [
        build.make_payment(sale, 1, idfinalizadora=rng.choice([1, 2])) for sale in sales
    ]
    daily_scores = collect_rows(
        models.till_fraud_scores(
            spark, Dataset.write(tmp_path, venda=sales, vendarec=payments).folder
        )
    )
    (alert,) = group_rows(daily_scores, "alert")[True]
    assert len(daily_scores) == 50 and sum(
        non_null_values(daily_scores, "n_receipts")
    ) == len(sales)
    assert (alert["caixa"], alert["sale_date"].day, alert["main_signal"]) == (
        "002",
        5,
        "voided",
    )


def test_till_fraud_scores_are_finite_on_messy_data(spark, messy):
    daily_scores = collect_rows(models.till_fraud_scores(spark, messy.folder))
    assert sum(non_null_values(daily_scores, "n_receipts")) == len(
        non_null_values(messy.rows.venda, "data")
    )
    assert all(
        math.isfinite(row["score"]) and row["score"] >= 0 for row in daily_scores
    )
