"""End-to-end jobs: publish features, ingest a delimited sheet, round trips."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardpanel.jobs.feature_engineering import publish_features
from cardpanel.jobs.ingest import ingest_sheet
from cardpanel.jobs.sheet_decisions import sheet_to_decisions
from cardpanel.jobs.store_sync import sync_store
from cardpanel.operators import store as st
from cardpanel.plans import features, ingest, reference_sql, serving
from cardpanel.sources.online_store import OnlineStore
from cardpanel.sources.tables import ACCOUNTS, STATEMENTS
from tests.frames import compare_query, duck


def test_publish_features(spark, sf_tiny):
    out = tempfile.mkdtemp(prefix="cardpanel-job-")
    report = publish_features(spark, sf_tiny, out, os.path.join(sf_tiny, "online_records.parquet"))
    want = features.feature_engineering_run(spark, sf_tiny)
    offline = spark.read.parquet(f"{out}/offline/behavioral_features")
    assert sorted(offline.collect()) == sorted(want.collect())
    assert report["users"] == want.count()
    versions = OnlineStore(spark, f"{out}/online_store")
    store = st.store_rows(versions.read(report["online_version"])).collect()
    keys = {r[0] for r in store}
    assert {f"customer:{r[0]}" for r in want.select("user_id").collect()} <= keys
    # A rerun on the same inputs writes a new version with the same records.
    again = publish_features(spark, sf_tiny, out, os.path.join(sf_tiny, "online_records.parquet"))
    assert again["online_version"] != report["online_version"]
    assert sorted(st.store_rows(versions.read(again["online_version"])).collect()) == sorted(store)


def test_ingest_from_delimited_sheet(spark, sf_tiny):
    work = tempfile.mkdtemp(prefix="cardpanel-job-")
    sheet = spark.read.parquet(os.path.join(sf_tiny, "accounts.parquet"))
    # A banner line above the header, as spreadsheet exports carry (made up for the test).
    banner = spark.createDataFrame([tuple(["X"] + [None] * (len(ACCOUNTS.fields) - 1))],
                                   ",".join(f"c{i} string" for i in range(len(ACCOUNTS.fields))))
    header = spark.createDataFrame([tuple(f.name.upper() for f in ACCOUNTS.fields)], banner.schema)
    body = sheet.select(*[F.col(c).cast("string").alias(f"c{i}") for i, c in enumerate(sheet.columns)])
    banner.unionByName(header).unionByName(body).coalesce(1).write.option("header", "false") \
        .csv(f"{work}/sheet")
    ingest_sheet(spark, f"{work}/sheet", f"{work}/out", csv=True)
    got = sorted(spark.read.parquet(f"{work}/out/panel").collect())
    want = ingest.ingest_account_sheet(spark, sf_tiny)
    assert got == sorted(want.collect())
    # A rerun overwrites the output with the same rows.
    ingest_sheet(spark, f"{work}/sheet", f"{work}/out", csv=True)
    assert sorted(spark.read.parquet(f"{work}/out/panel").collect()) == got


def test_store_keeps_what_earlier_runs_published(spark):
    work = tempfile.mkdtemp(prefix="cardpanel-job-")
    for user in (1, 2):
        rows = [(user, m, 100.0, 50.0, 0) for m in range(3)]
        spark.createDataFrame(rows, STATEMENTS).write.parquet(f"{work}/in{user}/statements.parquet")
        spark.createDataFrame([], ACCOUNTS).write.parquet(f"{work}/in{user}/accounts.parquet")
        report = publish_features(spark, f"{work}/in{user}", f"{work}/out")
    store = OnlineStore(spark, f"{work}/out/online_store")
    first = store.read(report["online_version"]).collect()
    assert {r["record_key"] for r in first} == {"customer:1", "customer:2"}
    again = publish_features(spark, f"{work}/in2", f"{work}/out")
    assert sorted(store.read(again["online_version"]).collect()) == sorted(first)


def test_store_sync_is_repeatable(spark, sf_tiny):
    out = tempfile.mkdtemp(prefix="cardpanel-job-")
    paths = [os.path.join(sf_tiny, f"{t}.parquet") for t in ("feature_updates", "online_records")]
    runs = [sync_store(spark, paths[0], out, paths[1]) for _ in range(2)]
    first, second = (OnlineStore(spark, out).read(version) for version in runs)
    assert runs[0] != runs[1] and sorted(first.collect()) == sorted(second.collect())
    assert sorted(st.store_rows(first).collect()) == sorted(serving.online_store_sync(spark, sf_tiny).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sheet_to_decisions_equals_its_steps_in_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duck(path)
    con.execute(f"CREATE TABLE panel AS {reference_sql('ingest_account_sheet')}")
    con.execute("CREATE OR REPLACE VIEW statements AS SELECT * FROM panel")
    con.execute(f"CREATE TABLE f AS {reference_sql('behavioral_features')}")
    con.execute("CREATE TABLE old AS SELECT * FROM online_records")
    entries = ", ".join(f"{{'name': '{c}', 'value': CAST(CAST({c} AS DOUBLE) AS VARCHAR)}}" for c in st.FEATURE_FIELDS)
    con.execute(f"""CREATE OR REPLACE VIEW online_records AS
        SELECT 'customer:' || CAST(user_id AS VARCHAR) AS record_key, [{entries}] AS fields FROM f
        UNION ALL SELECT record_key, fields FROM old
        WHERE record_key NOT IN (SELECT 'customer:' || CAST(user_id AS VARCHAR) FROM f)""")
    problems = compare_query(sheet_to_decisions(spark, path), con, reference_sql("score_loan_requests"))
    assert not problems, problems
