"""Reports on a few made-up rows, with results worked out by hand from what each report promises."""

import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tillwise.plans import catalogue, changes, identity, org, profiles, purchases, search, shoppers, stock, web
from tillwise.sources.schemas import SCHEMAS


def run(spark, job, **tables):
    """The rows of ``job`` over tables given as lists of dicts; what a dict leaves out is null."""
    folder = tempfile.mkdtemp(prefix="by-hand-")
    for name, rows in tables.items():
        columns = SCHEMAS[name].fields
        text = [tuple(None if r.get(c.name) is None else str(r[c.name]) for c in columns) for r in rows]
        frame = spark.createDataFrame(text, ", ".join(f"{c.name} string" for c in columns))
        frame.select(*[F.col(c.name).cast(c.dataType) for c in columns]).write.parquet(f"{folder}/{name}.parquet")
    return sorted((tuple(r) for r in job(spark, folder).collect()), key=str)


def t(text):
    return datetime.fromisoformat(text)


FX = [dict(currency="EUR", rate_date="2024-01-01", usd_per_unit="2"), dict(currency="EUR", rate_date="2024-02-01", usd_per_unit="3")]


def test_last_touch(spark):
    def hit(i, visitor, time, source=None, purchase=None):
        return dict(hit_id=i, visitor_id=visitor, event_time=time, event_type="purchase" if purchase else "page_view", purchase_id=purchase,
                    url="https://shop.example/" + (f"?utm_source={source}" if source else ""))

    hits = [
        hit(1, "a", "2024-01-01 10:00:00", "Mail"), hit(2, "a", "2024-01-05 10:00:00", "ads"), hit(3, "a", "2024-01-05 10:00:00", "SEARCH"),
        hit(4, "a", "2024-01-12 10:00:00", purchase=1),              # exactly seven days: the higher hit_id wins the tie
        hit(5, "b", "2024-01-01 10:00:00", "mail"), hit(6, "b", "2024-01-08 10:00:01", purchase=2),   # a second too late
        hit(7, "c", "2024-01-01 10:00:00", purchase=3), hit(8, "c", "2024-01-01 10:00:01", "ads"),    # tagged only afterwards
        hit(9, "d", "2024-01-03 10:00:00", "ads"), hit(10, "d", "2024-01-03 11:00:00", purchase=3),   # credited by its first hit
        hit(11, "d", "2024-01-03 12:00:00", purchase=4), hit(11, "d", "2024-01-03 12:00:00", purchase=4), hit(12, "d", "2024-01-03 12:00:00", purchase=99),
    ]
    bought = [dict(purchase_id=i, status=s, purchased_at=f"2024-01-{d} 00:00:00", updated_at="2024-03-01 00:00:00", currency="EUR", total_amount=a)
              for i, s, d, a in [(1, "paid", 12, 10), (2, "paid", "08", None), (3, "paid", "01", 5), (4, "cancelled", "03", 7)]]
    assert run(spark, web.last_touch_attribution, web_hits=hits, purchases=bought, fx_rates=FX) == [("direct", 2, 10.0), ("search", 1, 20.0)]


PEOPLE = [dict(shopper_id=1, email=" A@x.example", city="Rome", tier="Gold", country=" it", signup_at="2024-01-10 00:00:00")]
FEED = [dict(change_id=i, shopper_id=s, op=op, changed_at=at, tier=tier, city=city) for i, s, op, at, tier, city in [
    (2, 1, "UPDATE ", "2024-02-01 00:00:00", "silver", None), (1, 1, "update", "2024-02-01 00:00:00", "bronze", "Pisa"),
    (3, 1, "delete", "2024-03-01 00:00:00", None, None), (4, 1, "insert", "2024-04-01 00:00:00", None, "Bari"),
    (4, 1, "insert", "2024-04-01 00:00:00", None, "Bari"), (5, 2, "update", "2024-02-15 00:00:00", "gold", None)]]


def test_shopper_history(spark):
    found = run(spark, changes.shopper_history_scd2, shoppers=PEOPLE, shopper_changes=FEED)
    assert found == [
        (1, t("2024-01-10"), t("2024-02-01"), "a@x.example", "Rome", "gold", "IT", False),
        (1, t("2024-02-01"), t("2024-03-01"), "a@x.example", "Pisa", "silver", "IT", False),
        (1, t("2024-04-01"), None, None, "Bari", None, None, True),
        (2, t("2024-02-15"), None, None, None, "gold", None, True)]


def test_purchases_see_the_shopper_of_their_moment(spark):
    early = [dict(change_id=9, shopper_id=3, op="update", changed_at="2024-01-05 00:00:00", tier="silver")]
    people = [*PEOPLE, dict(shopper_id=3, tier="gold ", city="Ulm", country="de", signup_at="2024-01-20 00:00:00")]
    moments = [(1, 1, "2024-01-09 23:59:59"), (2, 1, "2024-02-01 00:00:00"), (3, 1, "2024-03-01 00:00:00"), (4, 1, "2024-05-01 00:00:00"),
               (5, 3, "2024-01-04 00:00:00"), (6, 3, "2024-01-25 00:00:00"), (7, 77, "2024-01-25 00:00:00"), (8, None, "2024-01-25 00:00:00")]
    bought = [dict(purchase_id=i, shopper_id=s, purchased_at=at, updated_at=at, status="paid") for i, s, at in moments]
    found = run(spark, profiles.purchase_shopper_as_of, shoppers=people, shopper_changes=FEED + early, purchases=bought)
    assert [(r[0], *r[3:]) for r in found] == [
        (1, False, None, None, None), (2, True, "silver", "Pisa", "IT"), (3, False, None, None, None), (4, True, None, "Bari", None),
        (5, False, None, None, None), (6, True, "silver", "Ulm", "DE"), (7, False, None, None, None)]


def test_tier_migration_counts_those_present_at_both_ends(spark):
    found = run(spark, lambda s, d: profiles.shopper_tier_migration(s, d, "2024-01-01", "2024-05-01"), shoppers=PEOPLE, shopper_changes=FEED)
    # Shopper 1 signs up within January and is deleted at the start of March; after the return the tier is unknown.
    assert found == [(date(2024, m, 1), tier, tier, 1, 1.0) for m, tier in [(3, "gold"), (4, "gold"), (4, None), (5, "gold"), (5, None)]]


def test_price_audit_and_markdowns(spark):
    prices = [dict(product_id=1, valid_from=f"2024-{m}-01 00:00:00", price=p) for m, p in [("01", 100), ("02", 90), ("03", "80.99")]]
    bought = [dict(purchase_id=i, status="paid", currency="EUR", purchased_at=at, updated_at=at) for i, at in
              [(1, "2024-01-15 00:00:00"), (2, "2024-02-02 00:00:00"), (3, "2024-02-29 23:59:59"), (4, "2024-03-01 00:00:00"), (5, "2023-12-31 00:00:00")]]
    lines = [dict(purchase_id=i, line_no=1, product_id=1, quantity=i, unit_price=p) for i, p in [(1, "47.5"), (2, 32), (3, 30), (4, 27), (5, 50)]]
    audit = run(spark, catalogue.price_in_force_audit, product_prices=prices, purchases=bought, purchase_lines=lines + lines[:1], fx_rates=FX)
    # 47.5 is 95% of 50 and passes; 32 is above 105% of 30; before the first price there is none.
    assert [(r[0], r[5], r[6]) for r in audit] == [(2, 30.0, pytest.approx(32 / 30)), (5, None, None)]
    cuts = run(spark, catalogue.markdown_effect, product_prices=prices, purchases=bought, purchase_lines=lines + lines[:1], fx_rates=FX)
    # 90 is exactly 90% of 100 and no markdown.
    assert [(r[1], *r[4:]) for r in cuts] == [(t("2024-03-01"), 5, 4, 0.8)]


def test_month_close(spark):
    def row(i, status, bought, updated, amount):
        return dict(purchase_id=i, status=status, purchased_at=f"2024-{bought} 00:00:00", updated_at=f"2024-{updated} 00:00:00", currency="USD", total_amount=amount)

    rows = [row(1, "paid", "01-10", "01-10", 10), row(1, "cancelled", "01-10", "02-01", 10),      # cancelled once January was closed
            row(2, "placed", "01-31", "01-31", 20), row(2, "paid", "01-31", "01-31", 20), row(2, "paid", "01-31", "02-03", 25),
            row(3, "paid", "01-31", "02-05", 7), row(4, "cancelled", "01-02", "01-03", 99), row(5, "paid", "02-01", "02-01", None)]
    found = run(spark, purchases.month_close_restatement, purchases=[r for r in rows if r["status"] != "placed"], fx_rates=FX)
    assert found == [(date(2024, 1, 1), 2, 30.0, 2, 32.0, 1, 1, 2.0), (date(2024, 2, 1), 1, 0.0, 1, 0.0, 0, 0, 0.0)]


def test_navigation_across_hours_and_sessions(spark):
    def hit(i, time, path, kind="page_view"):
        return dict(hit_id=i, visitor_id="v", event_type=kind, event_time=f"2024-01-01 {time}", url=f"https://Shop.example{path}?q=1")

    hits = [hit(1, "10:50:00", ""), hit(2, "10:59:00", "/p/1"), hit(3, "11:20:00", "/x", "search"), hit(4, "11:50:00", "/p/2"),   # gaps of 30 minutes at most
            hit(5, "12:20:01", "/c/1"), hit(6, "12:20:01", "/C/1"), hit(6, "12:20:01", "/C/1")]
    assert run(spark, web.page_navigation_flow, web_hits=hits) == [
        ("/", "product", 1, 1, 1.0), ("/C/1", "(exit)", 1, 1, 1.0), ("category", "/C/1", 1, 1, 1.0),
        ("product", "(exit)", 1, 1, 0.5), ("product", "product", 1, 1, 0.5)]


def test_stock_out_cost(spark):
    counts = [dict(store_id=1, product_id=1, count_date=f"2024-01-0{d}", on_hand=n, counted_at=f"2024-01-0{d} {h}:00:00")
              for d, h, n in [(1, 10, 5), (1, 18, 0), (2, 10, 0), (2, 18, 3), (3, 10, 0), (3, 18, None)]]
    bought = [dict(purchase_id=i, store_id=1, status="paid", currency="USD", purchased_at=f"2024-01-0{i} 09:00:00", updated_at="2024-02-01 00:00:00") for i in (1, 2)]
    lines = [dict(purchase_id=i, line_no=1, product_id=1, quantity=2, unit_price=547) for i in (1, 2)]
    found = run(spark, stock.store_stockout_cost, stock_counts=counts, purchases=bought, purchase_lines=lines, fx_rates=FX,
                products=[dict(product_id=1, category="toys")])
    # Out on two days; the sale on the first of them is no baseline: 1094 over the 1094 other days.
    assert found == [(1, "toys", 1, 2, pytest.approx(2.0))]


def test_rfm_scores_of_tied_shoppers(spark):
    """Nine shoppers with one purchase tie in frequency; the tenth has two."""
    bought = [dict(purchase_id=i, shopper_id=min(i, 10), status="paid", currency="USD", purchased_at=f"2025-12-{i:02} 00:00:00",
                   updated_at="2025-12-31 00:00:00") for i in range(1, 12)]
    lines = [dict(purchase_id=i, line_no=1, product_id=1, quantity=1, unit_price=i) for i in range(1, 12)]
    found = {r[0]: r[4:7] for r in run(spark, shoppers.shopper_rfm_segments, purchases=bought, purchase_lines=lines, fx_rates=FX)}
    assert found == {i: ((i + 1) // 2, 5 if i == 10 else 1, (i + 1) // 2) for i in range(1, 11)}


def test_nobody_reports_to_themselves(spark):
    staff = [dict(staff_id=1, manager_id=1, salary=9), dict(staff_id=2, manager_id=1, salary=5), dict(staff_id=3, manager_id=3, salary=4)]
    assert [r[:4] for r in run(spark, org.manager_span_of_control, staff=staff)] == [(1, 1, 1, 1)]


def test_people_behind_visitors_and_accounts(spark):
    hits = [dict(hit_id=i, visitor_id=v, shopper_id=s) for i, (v, s) in enumerate([("a", 10), ("a", 10), ("b", 10), ("b", 20), ("c", None), ("d", 50), ("A", None)])]
    shoppers = [dict(shopper_id=i, email=e) for i, e in [(20, " X@example.com "), (9, "x@EXAMPLE.com"), (30, ""), (31, ""), (40, None)]]
    person = (9, 2, 3)
    assert run(spark, identity.visitor_identity_graph, web_hits=hits, shoppers=shoppers) == sorted([
        *(("shopper", i, *person) for i in ("10", "20", "9")), *(("visitor", v, *person) for v in "ab"), ("visitor", "c", None, 1, 0), ("visitor", "A", None, 1, 0),
        ("visitor", "d", 50, 1, 1), ("shopper", "50", 50, 1, 1), *(("shopper", str(i), i, 0, 1) for i in (30, 31, 40))], key=str)


def test_goods_missing_between_counts(spark):
    def count(time, on_hand, product=1):
        return dict(store_id=1, product_id=product, counted_at=time, count_date=time[:10], on_hand=on_hand)

    def sale(i, time, quantity, status="completed"):
        return (dict(purchase_id=i, store_id=1, purchased_at=time, updated_at=time, status=status, channel="store", currency="USD"),
                dict(purchase_id=i, line_no=1, product_id=1, quantity=quantity, unit_price=1))

    sales = [sale(1, "2024-01-01 08:00:00", 1),                      # at the first count: before the gap
             sale(2, "2024-01-02 08:00:00", 3),                      # at the second count: within it
             sale(3, "2024-01-01 12:00:00", 5, "cancelled"), sale(4, "2024-01-02 12:00:00", -2)]
    counts = [count("2024-01-01 08:00:00", 10), count("2024-01-02 08:00:00", 5), count("2024-01-02 10:00:00", None),
              count("2024-01-03 08:00:00", 6), count("2024-01-04 08:00:00", 9), count("2024-01-01 08:00:00", 4, 2), count("2024-01-02 08:00:00", 3, 2)]
    found = run(spark, stock.stock_shrinkage_audit, stock_counts=counts + counts[:1], purchases=[p for p, _ in sales],
                purchase_lines=[line for _, line in sales + sales[1:2]], products=[dict(product_id=1, unit_cost="2.50")])
    assert [(*r[1:8], r[8] and float(r[8])) for r in found] == [
        (1, t("2024-01-01 08:00:00"), t("2024-01-02 08:00:00"), 3, 7, 5, 2, 5.0),
        (1, t("2024-01-02 08:00:00"), t("2024-01-03 08:00:00"), -2, 7, 6, 1, 2.5),
        (2, t("2024-01-01 08:00:00"), t("2024-01-02 08:00:00"), 0, 4, 3, 1, None)]


def test_what_searches_lead_to(spark):
    def hit(i, visitor, time, kind, term=None, path="/"):
        return dict(hit_id=i, visitor_id=visitor, event_time=f"2024-01-01 {time}", event_type=kind, search_term=term, url=f"https://shop.example{path}")

    hits = [hit(1, "a", "10:50:00", "search", " Red  Shoes"), hit(2, "a", "11:05:00", "page_view", path="/p/7?x=1"), hit(3, "a", "11:20:00", "purchase"),
            hit(4, "a", "11:20:01", "add_to_cart"),                  # a second too late
            hit(5, "b", "10:00:00", "search", "red shoes"), hit(6, "b", "10:00:00", "search"), hit(7, "b", "10:01:00", "page_view", path="/p/7"),
            hit(8, "c", "10:00:00", "search", "red shoes"), hit(9, "c", "10:00:00", "page_view", path="/p/5"), hit(10, "c", "10:02:00", "page_view", path="/p/5"),
            hit(11, "d", "10:00:00", "search", "hat"), hit(12, "d", "10:01:00", "page_view", path="/p/99"), hit(13, "d", "10:02:00", "page_view", path="/p/07")]
    assert run(spark, search.search_outcomes, web_hits=hits + hits[:3], products=[dict(product_id=5), dict(product_id=7)]) == [
        ("hat", 1, 0, 0, 0, 0, None), ("red shoes", 3, 2, 0, 1, 1, 5)]
