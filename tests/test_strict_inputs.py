"""Malformed payloads, an absent snapshot store, ties and empty configuration, on rows made up here."""

import datetime as dt
import shutil

import pytest

from trendlens.plans import dashboard, history, movers
from trendlens.sources import landed
from trendlens.sources.schemas import CATEGORY_RULES, GAME_SNAPSHOTS, LISTING_DOCS, UNIVERSE_RESPONSES

T0 = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("body, status", [
    ('{"games":{"1":["a",5]}}', "ok"), (' {"games":{}} \n', "ok"), ('{"games":{}} x', "invalid_json"), ('{"games":{}}] x', "invalid_json"),
    ('{"games":{}}} x', "invalid_json"), ('{"games":{}},{"games":{}}', "invalid_json"), ("{'games':{}}", "invalid_json"),
    ("", "invalid_json"), (" ", "invalid_json"), ('{"games":{"1":["a",5]', "invalid_json"), (None, "invalid_json"),
    ('{"games":[1]}', "no_games"), ("5", "no_games"), ("[]", "no_games"), ('{"success":false}', "no_games"),
])
def test_a_listing_is_one_json_value(spark, body, status):
    docs = spark.createDataFrame([(1, T0, T0, body)], LISTING_DOCS)
    assert landed.parse_listing_docs(docs).first()["status"] == status


def test_malformed_entries_are_set_aside(spark):
    body = r'{"games":{"2":["a",5],"9":"[\"x\",7]","3":["b","5\n"],"4":["c","6"],"2":["d",7]}}'
    docs = spark.createDataFrame([(1, T0, T0, body)], LISTING_DOCS)
    found = [(r["src_pos"], r["name"], r["players"]) for r in landed.parse_listing(docs).orderBy("src_pos").collect()]
    assert found == [(0, "a", 5), (3, "c", 6), (4, "d", 7)]
    reasons = {r["raw_key"]: r["reason"] for r in landed.listing_quarantine(docs).collect()}
    assert reasons == {"9": "not_array", "3": "bad_players"}


def test_a_lookup_answer_is_one_json_value(spark):
    bodies = ['{"universeId":12}', '{"universeId":12} x', "{'universeId':12}", None]
    rows = spark.createDataFrame([(1, i, T0, 200, b) for i, b in enumerate(bodies)], UNIVERSE_RESPONSES)
    found = {r["place_id"]: r["universe_id"] for r in landed.parse_universe_responses(rows).collect()}
    assert found == {0: 12, 1: None, 2: None, 3: None}


def _samples(spark, *samples):
    return spark.createDataFrame([("c", 1, None, "g", n, None, None, None, None, T0 + dt.timedelta(days=day), run)
                                  for day, run, n in samples], GAME_SNAPSHOTS)


def test_a_breakout_rises_from_an_earlier_time(spark):
    found = history.emerging_games(_samples(spark, (0, 1, 4000), (1, 2, 3000), (1, 3, 12000))).collect()
    assert [(r["low_ts"].replace(tzinfo=None), r["low_players"], r["breakout_players"]) for r in found] == [
        (T0.astimezone().replace(tzinfo=None), 4000, 12000)]
    assert history.emerging_games(_samples(spark, (1, 2, 3000), (1, 3, 12000))).count() == 0


def test_totals_without_rules_have_a_total_row(spark):
    totals = dashboard.category_totals(_samples(spark, (0, 1, 5)), spark.createDataFrame([], CATEGORY_RULES)).collect()
    assert [tuple(r) for r in totals] == [(None, None, 0)]


@pytest.mark.parametrize("job, column", [(movers.mover_report_daily_job, "category"), (movers.mover_report_weekly_job, "category"),
                                         (dashboard.dashboard_export_job, None)])
def test_jobs_run_before_the_first_collection(spark, sf_dir, tmp_path, job, column):
    shutil.copy(f"{sf_dir}/category_rules.parquet", tmp_path)
    rows = job(spark, str(tmp_path)).collect()
    if column:
        assert len({r[column] for r in rows}) == spark.read.parquet(f"{tmp_path}/category_rules.parquet").count()
