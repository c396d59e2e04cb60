"""Plan properties the jobs rely on at scale, read from ``explain`` output."""

from quarry.operators.ordering import sample_rows
from quarry.operators.joins import hashed_side
from quarry.operators.partitioning import spread_by_key
from quarry.plans import customers, enrichment, profiles, spending, transactions
from quarry.session import read_table
from tests.plan_text import plan_text


def test_aggregates_combine_before_the_shuffle(spark, small):
    plan = plan_text(transactions.customer_spend_totals(spark, small), "simple")
    # Parents print first: the partial aggregate sits below the exchange.
    assert plan.index("Exchange") < plan.index("partial_sum(amount")


def test_top_k_per_category_limits_before_the_shuffle(spark, small):
    plan = plan_text(enrichment.top_customers_per_category_job(spark, small))
    first_limit = plan.index("WindowGroupLimit")
    # Physical plans print parents first: the second (partial) limit sits below the exchange.
    assert plan.count("WindowGroupLimit") >= 2 and "Exchange" in plan[first_limit:]


def test_outer_joins_avoid_unsplittable_shapes(spark, small):
    assert "FullOuter" not in plan_text(customers.join_full_customers(spark, small))
    assert "RightOuter" not in plan_text(customers.join_right_customers(spark, small))


def test_dimension_is_broadcast(spark, small):
    plan = plan_text(customers.join_lookup_customers(spark, small))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan


def test_nested_fields_are_pruned(spark, small):
    plan = plan_text(profiles.flatten_profile_fields(spark, small))
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "items" not in schema and "city" in schema and "phone" in schema


def test_sort_spreads_ties(spark, small):
    plan = plan_text(transactions.sort_by_amount(spark, small))
    assert "rangepartitioning" in plan.lower() and "xxhash64" in plan


def test_key_sample_is_repeatable_arithmetic(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "k")
    got = {r.k for r in sample_rows(df, 0.1, 7, key="k").collect()}
    want = {k for k in range(20000) if ((k * 2654435761 + 7) % 2**32) < int(0.1 * 2**32)}
    assert got == want


def test_joins_with_customers_do_not_sort_the_feed(spark, small, monkeypatch):
    monkeypatch.setattr(customers, "hashed_side", lambda df: hashed_side(df, max_bytes=0))
    for job in (customers.join_inner_customers, customers.join_left_customers):
        plan = plan_text(job(spark, small))
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    for job in (customers.join_right_customers, customers.join_full_customers):
        assert "ShuffledHashJoin" in plan_text(job(spark, small))


def test_groups_with_many_keys_keep_their_partitions_apart(spark, small):
    for job in (transactions.customer_activity_span, transactions.conflicting_transaction_ids, spending.unusual_transactions):
        assert "REPARTITION_BY_NUM" in plan_text(job(spark, small))
    assert spread_by_key(spark.range(10), "id").rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_unusual_amounts_do_not_sort_the_feed(spark, small):
    for job in (spending.unusual_transactions, spending.review_cases):
        assert "SortMergeJoin" not in plan_text(job(spark, small))


def test_medians_move_no_grouped_amounts(spark, small):
    valid = enrichment.clean_transactions(read_table(spark, small, "transaction_records"))
    # Only the bands with a median and the medians themselves are moved in partitions that may be merged.
    assert plan_text(spending.usual_amounts(valid), "simple").count("ENSURE_REQUIREMENTS") == 2


def test_subtotals_count_customers_without_gathering_their_ids(spark, small):
    plan = plan_text(enrichment.revenue_subtotals_job(spark, small), "simple")
    levels = plan[:plan.index("Expand")]
    assert "customer_id" not in levels
