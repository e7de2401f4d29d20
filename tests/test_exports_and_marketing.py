"""Exports without personal details, the report file, and small cases of searches, campaigns and shared contacts.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.conftest import as_rows, data_root
from tillroll.operators import marketing, profiles
from tillroll.plans import export, jobs, report
from tillroll.sources.tables import RawTables
from tillroll.star import StarSchema

NOON = dt.datetime(2024, 3, 31, 12, tzinfo=dt.timezone.utc)
EVENT = ("event_id string, customer_id string, session_id string, event_type string, "
         "event_timestamp timestamp, page_url string")


@pytest.fixture(scope="module")
def star(spark):
    return StarSchema(RawTables(spark, data_root("odd"))).tables()


def test_export_joins_by_token_and_holds_no_personal_data(spark, star, tmp_path):
    first = export.export_pseudonymised(star, str(tmp_path / "a"), b"one").collect()
    again = export.export_pseudonymised(star, str(tmp_path / "b"), b"one").collect()
    other = export.export_pseudonymised(star, str(tmp_path / "c"), b"two").collect()
    assert as_rows(first) == as_rows(again)
    assert not {r.customer_token for r in first} & {r.customer_token for r in other}
    ids = star["dim_customers"].select("customer_id").union(star["fact_orders"].select("customer_id")) \
        .union(star["fact_clickstream"].select("customer_id")).where("customer_id IS NOT NULL").distinct()
    assert len(first) == ids.count()
    for name in export.EXPORTED_TABLES:
        written = spark.read.parquet(str(tmp_path / "a" / name))
        assert written.count() == star[name].count()
        assert written.where("customer_token IS NULL").count() == star[name].where("customer_id IS NULL").count()
        assert not {"customer_id", *export.PERSONAL_COLUMNS} & set(written.columns)


def test_export_needs_a_secret(star, tmp_path):
    with pytest.raises(ValueError):
        export.export_pseudonymised(star, str(tmp_path), b"")


def test_secret_is_in_no_plan(star):
    table = star["fact_orders"].select(export.customer_token(b"hush-hush")("customer_id"))
    assert "hush" not in table._jdf.queryExecution().toString()


def test_report_file_reads_back(spark, star, tmp_path):
    path = str(tmp_path / "analysis_summary.md")
    for _ in range(2):
        report.write_report(jobs.report_lines(star), path)
    assert os.path.isfile(path)
    rows = report.read_report(spark, path).collect()
    assert {r.table_no for r in rows} == set(range(1, 8))
    counts = {r.cells[0]: r.cells[1] for r in rows if r.table_no == 1}
    assert counts == {name: str(df.count()) for name, df in star.items()}


def test_report_cells_keep_bars_spaces_and_nulls(spark, tmp_path):
    path = str(tmp_path / "report.md")
    table = spark.createDataFrame([(1, "a | b|", None, 1e9), (2, " x ", True, None), (3, "\\", False, 0.5)],
                                  "n int, t string, b boolean, m double")
    report.write_report(report.render_report([("One", table, ["n"])]), path)
    assert [r.cells for r in report.read_report(spark, path).orderBy("row_no").collect()] == [
        ["1", "a | b|", "", "1000000000.00"], ["2", " x ", "true", ""], ["3", "\\", "false", "0.50"]]


def test_search_terms_are_decoded(spark):
    urls = ["/s?q=Red+Shoes", "/s?a=1&q=%20red%20shoes&x", "/s?q=caf%C3%A9#top", "/s?q=50%", "/s?q=%FFx", "/s?q=", "/s?qq=no", None]
    events = spark.createDataFrame(
        [(f"E-{i}", None, f"S-{i}", "Search", NOON, u) for i, u in enumerate(urls)]
        + [("E-90", None, "S-0", "add_to_cart", NOON + dt.timedelta(minutes=1), None),
           ("E-91", None, "S-1", "add_to_cart", NOON, None)], EVENT)
    got = {r.term: r[1:] for r in marketing.search_term_report(events).collect()}
    assert got == {"red shoes": (2, 2, 1, 1, 0.5), "café": (1, 1, 0, 1, 0.0), "50%": (1, 1, 0, 1, 0.0), "%ffx": (1, 1, 0, 1, 0.0)}


def test_order_is_credited_to_the_latest_touch_within_thirty_days(spark):
    def touch(i, customer, ago, campaign):
        return (f"E-{i}", customer, "S", "view", NOON - ago, f"/p?utm_campaign={campaign}")

    day, second = dt.timedelta(days=1), dt.timedelta(seconds=1)
    events = spark.createDataFrame([
        touch(1, "C-1", 30 * day, "edge"), touch(2, "C-2", 30 * day + second, "late"), touch(3, "C-3", day, "old"),
        touch(4, "C-3", 0 * day, "tieA"), touch(5, "C-3", 0 * day, "tieB"), touch(6, "C-3", -second, "after"),
        touch(6, "C-3", -second, "after")], EVENT)
    orders = spark.createDataFrame(
        [("O-1", "C-1", NOON, 1.0), ("O-2", "C-2", NOON, 2.0), ("O-3", "C-3", NOON, None), ("O-4", None, NOON, 4.0),
         ("O-5", "C-3", None, 8.0), ("O-5", "C-3", None, 8.0)],
        "order_id string, customer_id string, order_timestamp timestamp, total_amount double")
    got = {r.campaign: r[1:] for r in marketing.campaign_attribution(events, orders).collect()}
    assert got == {"edge": (1, 1, 1, 1.0), "late": (1, 1, 0, None), "old": (1, 1, 0, None), "tieA": (1, 1, 0, None),
                   "tieB": (1, 1, 1, None), "after": (1, 1, 0, None), None: (0, 0, 3, 14.0)}


def test_shared_contacts_link_through_long_chains(spark):
    n = 40
    rows = [(f"C-{i:02}", f" Mail{i // 2}@X.example\t", f"+1 555 00{(i + 1) // 2:02}") for i in range(n)]
    rows += [("D-1", None, "12-34"), ("D-2", " ", "1234"), ("D-2", "", None)]
    customers = spark.createDataFrame(rows, "customer_id string, email string, phone_number string")
    got = {r.customer_id: (r.person_id, r.ids) for r in profiles.customer_identity_groups(customers).collect()}
    assert got == {f"C-{i:02}": ("C-00", n) for i in range(n)} | {"D-1": ("D-1", 1), "D-2": ("D-2", 1)}
    assert profiles.customer_identity_groups(customers.limit(0)).count() == 0
