"""Jobs whose result leaves a choice open, checked by their laws on the odd tables."""

import math
import unicodedata
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from quarry.functions.text import JVM_TRIM_CHARS
from quarry.plans import customers, enrichment, payments, people, profiles, transactions
from quarry.session import read_table


def pdf(df):
    return df.toPandas()


def test_clean_customers_picks_one_whole_filled_row(spark, odd):
    raw = read_table(spark, odd, "customer_records").toPandas()
    filled = raw.fillna({"first_name": "Unknown", "last_name": "Unknown", "category": "Unknown"})
    allowed = set(map(tuple, filled.itertuples(index=False)))
    out = enrichment.clean_customers_job(spark, odd).toPandas()
    assert out.customer_id.is_unique and set(out.customer_id) == set(raw.customer_id)
    assert all(tuple(r) in allowed for r in out.itertuples(index=False))


def test_dedup_by_id_keeps_an_input_row(spark, odd):
    raw = {repr(tuple(r)) for r in read_table(spark, odd, "person_records").collect()}
    out = people.dedup_by_id(spark, odd).collect()
    assert len(out) == len({r.id for r in out}) == len({eval_id(k) for k in raw})
    assert all(repr(tuple(r)) in raw for r in out)


def eval_id(row_repr):
    return row_repr.split(",", 1)[0]


def test_top_transactions(spark, odd):
    clean = enrichment.clean_transactions_job(spark, odd).toPandas()
    got = transactions.top_transactions(spark, odd).collect()
    assert sorted(r.amount for r in got) == sorted(clean.amount.nlargest(10))
    assert [r.amount for r in got] == sorted((r.amount for r in got), reverse=True)


def test_sort_by_amount_order(spark, odd):
    got = [r.amount for r in transactions.sort_by_amount(spark, odd).select("amount").collect()]
    nan = [a for a in got if a is not None and math.isnan(a)]
    assert got[: len(nan)] == nan or all(math.isnan(a) for a in got[: len(nan)])
    nums = [a for a in got if a is not None and not math.isnan(a)]
    assert got[len(nan): len(nan) + len(nums)] == sorted(nums, reverse=True)
    assert all(a is None for a in got[len(nan) + len(nums):])


def test_sample_and_estimate_within_five_sigma(spark, odd):
    n = read_table(spark, odd, "transaction_records").count()
    sd = math.sqrt(n * 0.01 * 0.99)
    a = transactions.sample_transactions(spark, odd)
    k = a.count()
    assert abs(k - 0.01 * n) <= 5 * sd
    again = transactions.sample_transactions(spark, odd)
    assert Counter(repr(tuple(r)) for r in a.collect()) == Counter(repr(tuple(r)) for r in again.collect())
    est = transactions.estimate_row_count(spark, odd).first().estimated_rows
    assert abs(est - n) <= 5 * math.sqrt(99 * n)


def test_partitioning_laws(spark, odd):
    skew = transactions.partition_skew(spark, odd).toPandas()
    n = read_table(spark, odd, "transaction_records").count()
    assert skew.rows.sum() == n and math.isclose(skew.ratio.mean(), 1.0)
    parts = transactions.repartition_by_customer(spark, odd, 5)
    assert parts.rdd.getNumPartitions() == 5
    where = parts.select("customer_id", F.spark_partition_id().alias("p")).distinct()
    assert where.groupBy("customer_id").count().where("count > 1").count() == 0
    hot = where.where(F.col("customer_id") == 1000083).first()
    if hot is not None:
        assert skew.set_index("partition_id").rows[hot.p] >= 0.09 * n


def test_rank_amount_in_category_law(spark, odd):
    out = people.rank_amount_in_category(spark, odd).toPandas()
    assert len(out) == read_table(spark, odd, "person_records").count()
    for _, g in out.groupby(out.category.fillna("<null>"), dropna=False):
        assert sorted(g["rank"]) == list(range(1, len(g) + 1))


def test_explode_law(spark, odd):
    prof = read_table(spark, odd, "profile_records").toPandas()
    out = profiles.explode_profile_items(spark, odd).toPandas()
    want = {r.id: len(r["items"]) for _, r in prof.iterrows() if r["items"] is not None and len(r["items"])}
    assert out.groupby("id").size().to_dict() == want


def _enriched(spark, base):
    return enrichment.enriched_rows(*enrichment._inputs(spark, base)).toPandas()


def test_reports_agree_with_enriched_rows(spark, odd):
    e = _enriched(spark, odd)
    dated = e[e.year.notna()]
    monthly = enrichment.monthly_category_revenue_job(spark, odd).toPandas()
    want = dated.groupby([dated.category.fillna("<null>"), "year", "month"]).agg(n=("amount", "size"), revenue=("amount", "sum"))
    got = monthly.assign(category=monthly.category.fillna("<null>")).set_index(["category", "year", "month"])
    assert len(got) == len(want)
    for k, r in want.iterrows():
        assert got.loc[k].n == r.n and math.isclose(got.loc[k].revenue, r.revenue, rel_tol=1e-9)
    top = enrichment.top_customers_per_category_job(spark, odd).toPandas()
    spend = e.groupby([e.category.fillna("<null>"), "customer_id"]).amount.sum().reset_index()
    for cat, g in spend.groupby("category"):
        g = g.sort_values(["amount", "customer_id"], ascending=[False, True]).head(3)
        t = top[top.category.fillna("<null>") == cat].sort_values("position")
        assert list(t.customer_id) == list(g.customer_id)
        assert list(t.position) == list(range(1, len(g) + 1))


def test_lookup_keeps_every_transaction(spark, odd):
    out = customers.join_lookup_customers(spark, odd)
    assert out.count() == read_table(spark, odd, "transaction_records").count()
    dim = enrichment.clean_customers_job(spark, odd)
    assert out.where(F.col("first_name").isNotNull()).join(dim, ["customer_id", "first_name", "last_name", "category"],
                                                           "left_anti").count() == 0


def _py_case(spark, job, base, col_in, col_out, fn):
    rows = job(spark, base).select(col_in, col_out).collect()
    for r in rows:
        want = None if r[0] is None else fn(r[0])
        assert r[1] == want, (r[0], r[1], want)


def test_text_jobs_follow_unicode_defaults(spark, odd):
    _py_case(spark, people.lowercase_names, odd, "name", "name_lower", str.lower)
    _py_case(spark, people.standardize_names, odd, "name", "name_clean", lambda s: s.strip(" ").lower())
    src = [r.name for r in read_table(spark, odd, "person_records").select("name").collect()]
    norm = [r.normalized_name for r in people.normalize_names(spark, odd).collect()]
    sql = [r.clean_name for r in people.register_sql_normalize(spark, odd).collect()]
    want = [None if n is None else n.strip(JVM_TRIM_CHARS).lower() for n in src]
    assert norm == want and sql == want


def test_uppercase_all_strings(spark, odd):
    src = read_table(spark, odd, "person_records").toPandas()
    out = people.uppercase_all_strings(spark, odd).toPandas()
    assert list(out.columns) == list(src.columns)
    for c in ("name", "phone", "status", "category", "raw_column"):
        assert [None if v is None else v.upper() for v in src[c]] == list(out[c])
    assert src.id.tolist() == out.id.tolist()


def test_add_people_columns_and_stamp(spark, odd):
    out = people.add_people_columns(spark, odd, as_of="2024-05-06").collect()
    assert all(str(r.ingest_date) == "2024-05-06" for r in out)
    for r in out:
        assert r.name_lower == (None if r.name is None else r.name.lower())
        if r.amount is None:
            assert r.amount_usd is None
        elif math.isnan(r.amount):
            assert math.isnan(r.amount_usd)
        else:
            assert r.amount_usd == r.amount * 1.1
    got = payments.stamp_ingest_date(spark, odd, as_of="2024-05-06").select("ingest_date").distinct().collect()
    assert [str(r[0]) for r in got] == ["2024-05-06"]


def name_key(s):
    return " ".join(unicodedata.normalize("NFKC", s).casefold().split())


def test_vectorized_scalar_and_flat_map(spark, odd):
    for r in people.vectorized_scalar(spark, odd).collect():
        assert r.name_key == (None if r.name is None else name_key(r.name))
    src = read_table(spark, odd, "person_records").select("id", "name").collect()
    want = Counter()
    for r in src:
        if r.name is not None:
            for i, t in enumerate(unicodedata.normalize("NFKC", r.name).casefold().split()):
                want[(r.id, i + 1, t)] += 1
    got = Counter(tuple(r) for r in people.flat_map_name_tokens(spark, odd).collect())
    assert got == want


def test_warehouse_summary_matches_enriched_rows(spark, odd):
    out = enrichment.category_summary_to_warehouse_job(spark, odd).toPandas()
    tx, cu = enrichment._inputs(spark, odd)
    rows = enrichment.attach_customers(
        enrichment.derive_transaction_columns(enrichment.clean_transactions(tx)),
        enrichment.clean_customers(cu)).toPandas()
    want = rows.groupby(rows.category.fillna("<null>")).amount.agg(["size", "mean", "max"])
    got = out.assign(category=out.category.fillna("<null>")).set_index("category")
    assert sorted(got.index) == sorted(want.index)
    for k, r in want.iterrows():
        assert got.loc[k].total == r["size"]
        assert math.isclose(got.loc[k].avg_amount, r["mean"], rel_tol=1e-9)
        assert got.loc[k].max_amount == r["max"]
    assert isinstance(out, pd.DataFrame)


def test_canonical_segments(spark, odd):
    from quarry.functions.segments import SEGMENTS, canonical_segment

    vals = [" retail", "RETAIL ", "Public sector", "N/A", "-", "", None, "\tOnline", "Mystery"]
    df = spark.createDataFrame([(v,) for v in vals], "c string")
    got = [r[0] for r in df.select(canonical_segment("c")).collect()]
    assert got == ["Retail", "Retail", "Public Sector", "Unknown", "Unknown", "Unknown", "Unknown",
                   "Online", "Other"]
    out = enrichment.canonical_category_revenue_job(spark, odd).toPandas()
    e = _enriched(spark, odd)
    assert out.n.sum() == len(e) and math.isclose(out.revenue.sum(), e.amount.sum(), rel_tol=1e-9)
    assert set(out.segment) <= set(SEGMENTS) | {"Unknown", "Other"}


def test_city_spelling_variants(spark, odd):
    prof = read_table(spark, odd, "profile_records").collect()
    spell = Counter()
    for r in prof:
        city = r.details.address.city if r.details and r.details.address else None
        if city is not None:
            spell[(city.strip(JVM_TRIM_CHARS).lower(), city)] += 1
    keys = Counter(k for k, _ in spell)
    want = {(k, s, n) for (k, s), n in spell.items() if keys[k] > 1}
    got = {tuple(r) for r in profiles.city_spelling_variants(spark, odd).collect()}
    assert got == want and got
