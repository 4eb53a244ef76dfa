"""Tests that streaming results are independent of batching, message order, redeliveries and restarts."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import made_up
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.made_up import (
    START,
    csv_line,
    make_upsert_message,
    make_encounter,
    make_delete_message,
)
from tests.stops import stopped_after_commits
from wardbook import plain_sql
from wardbook.inputs import Inputs
from wardbook.models.marts import FCT_ENCOUNTER
from wardbook.models.staging import RAW_ENCOUNTERS
from wardbook.operators.reshape import create_local_table
from wardbook.plans import build, load
from wardbook.risk import prediction
from wardbook.sources.tables import stream_feed
from wardbook.sources.text_lines import stream_text
from wardbook.streaming import alerts, ingest, monitors, scoring, stays
from wardbook.streaming.keyed import KeyedTable, compute_covering_ranges

JOBS = {
    "stream_fact_upsert": stays.FactUpsert,
    "stream_category_rates": stays.CategoryRates,
    "stream_patient_totals": stays.PatientTotals,
    "stream_feed_quality": monitors.FeedQuality,
    "stream_dose_changes": monitors.DoseChanges,
    "stream_hospital_windows": monitors.HospitalWindows,
    "stream_readmission_alerts": alerts.ReadmissionAlerts,
}


class FeedHarness:
    """Writes message batches to a feed directory and starts a new job instance for each catch-up run."""

    def __init__(self, spark, tmp_path, job):
        self.spark, self.folder = spark, tmp_path / "feed"
        self.new_job = partial(job, spark, str(tmp_path / "job"))
        self.folder.mkdir()

    def deliver(self, messages) -> FeedHarness:
        table = (
            made_up.create_arrow_table("encounter_feed", messages)
            if isinstance(messages, list)
            else messages
        )
        pq.write_table(
            table, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )
        return self

    def catch_up(self):
        return self.new_job().catch_up(stream_feed(self.spark, str(self.folder)))

    def die_while_writing(self) -> None:
        """Run an append job and inject a task failure at the first odd message id."""
        job = self.new_job()
        original_transform = job.transform
        is_even = F.assert_true(
            F.col("message_id") % 2 == 0, "stopped by the test"
        ).isNull()
        job.transform = lambda df: original_transform(df).withColumn(
            "message_id", F.when(is_even, F.col("message_id"))
        )
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job.catch_up(stream_feed(self.spark, str(self.folder)))


@pytest.mark.parametrize("name", JOBS)
def test_results_match_sql_across_batches_and_restarts(
    spark, messy_dir, tmp_path, name
):
    messages = pq.read_table(f"{messy_dir}/encounter_feed.parquet")
    feed = FeedHarness(spark, tmp_path, JOBS[name])
    feed.deliver(messages[:400]).catch_up()

    feed.deliver(messages[400:700])
    if name == "stream_dose_changes":
        feed.die_while_writing()
    else:
        commits = {
            "stream_fact_upsert": 1,
            "stream_feed_quality": 1,
            "stream_patient_totals": 3,
        }.get(name, 2)
        with stopped_after_commits(commits, StreamingQueryException):
            feed.catch_up()

    feed.deliver(messages[700:]).catch_up()
    assert_matches_sql(feed.catch_up(), messy_dir, plain_sql.load_statement(name))


@pytest.mark.parametrize("name", JOBS)
def test_empty_feed_directory_returns_initial_result(spark, tmp_path, name):
    result = FeedHarness(spark, tmp_path, JOBS[name]).catch_up()
    assert_matches_sql(
        result, made_up.write_data_dir(tmp_path, {}), plain_sql.load_statement(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in JOBS
        if name not in ("stream_feed_quality", "stream_dose_changes")
    ],
)
def test_small_batch_scans_small_fraction_of_stored_state(
    spark, tmp_path, with_settings, monkeypatch, name
):
    with_settings({"parquet.page.row.count.limit": "200"})
    feed = FeedHarness(spark, tmp_path, JOBS[name])
    id_columns = ["message_id", "encounter_id", "patient_nbr"]
    backlog = made_up.create_df(
        spark, [make_upsert_message(0, 0)], "encounter_feed"
    ).selectExpr("*", "explode(sequence(1, 20000)) n")
    timestamp_exprs = dict.fromkeys(
        ["admitted_at", "discharged_at"], F.expr("discharged_at - make_dt_interval(n)")
    )
    backlog = backlog.withColumns(
        dict.fromkeys(id_columns, F.col("n").cast("bigint")) | timestamp_exprs
    ).drop("n")
    feed.deliver(backlog.toArrow()).catch_up()

    scans, original_scan = [], KeyedTable._scan
    monkeypatch.setattr(
        KeyedTable,
        "_scan",
        lambda *args: scans.append(original_scan(*args)) or scans[-1],
    )
    feed.deliver(
        [make_upsert_message(30_000, 30_000, 7), make_delete_message(30_001, 9_000)]
    ).catch_up()

    def count_scanned_rows(df) -> int:
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .metrics()
            .apply("numOutputRows")
            .value()
        )

    assert bool(scans) == (name != "stream_fact_upsert")
    assert sum(map(count_scanned_rows, scans)) <= 1_500


def test_stale_messages_do_not_overwrite_or_restore_rows(spark, tmp_path):
    feed = FeedHarness(spark, tmp_path, stays.FactUpsert)
    feed.deliver(
        [
            make_upsert_message(5, 1, race=None),
            make_delete_message(6, 2),
            make_delete_message(7, 3),
        ]
    ).catch_up()
    fact = feed.deliver(
        [
            make_upsert_message(1, 1),
            make_upsert_message(2, 2),
            make_upsert_message(8, 3),
            make_upsert_message(9, None),
        ]
    ).catch_up()
    assert collect_sorted_rows(fact.select("encounter_id", "message_id", "race")) == [
        (1, 5, None),
        (3, 8, "Asian"),
    ]


def test_patient_totals_retract_deleted_and_reassigned_encounters(
    spark, tmp_path, as_if_large
):
    feed = FeedHarness(spark, tmp_path, stays.PatientTotals)
    first_batch = [
        make_upsert_message(1, 10, 1),
        make_upsert_message(2, 20, 1),
        make_upsert_message(3, 30, 1, number_inpatient=0),
        make_upsert_message(4, 40, 2),
    ]
    feed.deliver(first_batch).catch_up()
    totals = feed.deliver(
        [
            make_upsert_message(5, 30, 3, readmitted="<30"),
            make_delete_message(6, 40),
            make_upsert_message(7, 5, 1),
        ]
    ).catch_up()
    assert collect_sorted_rows(
        totals.select(
            "patient_id",
            "total_encounters",
            "total_readmissions_30d",
            "last_encounter_id",
        )
    ) == [
        (1, 3, 0, 20),
        (3, 1, 1, 30),
    ]


def test_alert_requires_discharge_from_another_encounter_within_720_hours(
    spark, tmp_path
):
    def make_admission(message_id, encounter_id, patient_id, **offset):
        return make_upsert_message(
            message_id,
            encounter_id,
            patient_id,
            admitted_at=START + timedelta(**offset),
            discharged_at=None,
        )

    feed = FeedHarness(spark, tmp_path, alerts.ReadmissionAlerts)
    initial_alerts = feed.deliver(
        [
            make_admission(1, 11, 1, hours=720),
            make_admission(2, 12, 1, hours=720, microseconds=1),
            make_admission(3, 13, 1, hours=0),
            make_admission(4, 20, 2, hours=5),
            make_admission(5, 31, 3, days=20),
        ]
    ).catch_up()
    assert collect_sorted_rows(initial_alerts) == []
    same_encounter_discharge = make_upsert_message(
        9, 31, 3, discharged_at=START + timedelta(days=9)
    )
    actual = feed.deliver(
        [
            make_upsert_message(6, 10, 1),
            make_upsert_message(7, 20, 2),
            make_upsert_message(8, 30, 3),
            same_encounter_discharge,
        ]
    ).catch_up()
    assert collect_sorted_rows(actual) == [
        (1, 11, START + timedelta(hours=720)),
        (3, 31, START + timedelta(days=20)),
    ]


def test_each_message_is_scored_exactly_once(spark, messy_dir, tmp_path):
    model_path = str(tmp_path / "model")
    prediction.train(Inputs(spark, messy_dir).fact, "readmitted_30d_flag").save(
        model_path
    )
    feed = FeedHarness(
        spark, tmp_path, partial(scoring.RiskScores, model_path=model_path)
    )
    feed.deliver(
        [
            make_upsert_message(1, 1),
            make_upsert_message(1, 1),
            make_delete_message(2, 1),
            make_upsert_message(3, None),
        ]
    ).die_while_writing()
    feed.catch_up()
    first, second = collect_sorted_rows(
        feed.deliver(
            [make_upsert_message(1, 1), make_upsert_message(4, 2, readmitted="<30")]
        ).catch_up()
    )
    assert (first[:3], second[:3]) == ((1, 1, 0), (4, 2, 1))
    assert 0 < first[3] == second[3] < 1


def test_messages_are_deduplicated_before_shuffle(spark, tmp_path):
    feed = FeedHarness(spark, tmp_path, monitors.DoseChanges).deliver(
        [make_upsert_message(1, 1, None, insulin="Up")] * 500
    )
    query = feed.new_job().start(stream_feed(spark, str(feed.folder)))
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert (
        state_operator.numRowsUpdated,
        state_operator.customMetrics["numDroppedDuplicateRows"],
    ) == (1, 0)
    assert collect_sorted_rows(feed.new_job().read()) == [
        (1, "insulin", 1, None, START + timedelta(hours=1), 1)
    ]


def test_files_are_appended_to_raw_table_exactly_once_across_restarts(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    load.import_encounters(warehouse, made_up.create_df(spark, [make_encounter(9)]))

    def run_ingest():
        job = ingest.CsvIngest(warehouse, str(tmp_path / "job"))
        return job.catch_up(stream_text(spark, str(landing_dir), bytes_per_batch=1))

    assert collect_sorted_rows(run_ingest()) == []
    # Synthetic CSV lines, one of them deliberately malformed.
    (landing_dir / "a.csv").write_text(
        "\n".join(
            [
                made_up.HEADER,
                csv_line(make_encounter(1)),
                "",
                '2,"open',
                csv_line(make_encounter(1)),
            ]
        )
    )
    with stopped_after_commits(1, StreamingQueryException):
        run_ingest()
    (landing_dir / "b.csv").write_text(made_up.HEADER + "\n")
    (landing_dir / "c.csv").write_text(
        "\n".join([made_up.HEADER, csv_line(make_encounter(3))])
    )
    assert collect_sorted_rows(run_ingest()) == [
        ("a.csv", 5, 2, 1, 2, 14),
        ("b.csv", 1, 0, 0, 1, 0),
        ("c.csv", 2, 1, 0, 1, 7),
    ]

    for raw_df in (spark.table("raw.diabetic_data"), warehouse.read(RAW_ENCOUNTERS)):
        assert collect_sorted_rows(raw_df.select("encounter_id", "line_no")) == [
            (1, 2),
            (1, 5),
            (3, 2),
            (9, None),
        ]
    assert collect_sorted_rows(
        warehouse.read(load.REJECTED_LINES).select("line_no", "reason")
    ) == [(4, "broken_quoting")]
    assert build.build(warehouse)[FCT_ENCOUNTER].count() == 4
    assert warehouse.superseded_folders() == []


def test_keyed_table_reads_are_consistent_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], merge_every=2)
    expected = {}
    snapshots = []
    for batch_id, keys in enumerate([(1, 2, 3), (2,), (3, 4), (1,), (4, 5), (2,)]):
        table.upsert(
            create_local_table(
                spark, [(key, batch_id) for key in keys], "key bigint, value int"
            ),
            batch_id,
        )
        expected |= dict.fromkeys(keys, batch_id)
        snapshots.append(sorted(expected.items()))
    assert [collect_sorted_rows(table.read(before)) for before in (2, 3, 4, None)] == [
        snapshots[i] for i in (1, 2, 3, 5)
    ]
    assert collect_sorted_rows(table.find(spark.range(1, 3).toDF("key"), before=4)) == [
        (1, 3),
        (2, 1),
    ]
    assert collect_sorted_rows(table.find(spark.range(0).toDF("key"))) == []


def test_covering_ranges_include_all_keys_and_skip_large_gaps(spark):
    keys = spark.range(30_000).selectExpr(
        "IF(id < 15000, id * 7 - 50000, id + 1000000000) AS key"
    )
    (low, below_gap), (above_gap, high) = compute_covering_ranges(keys, "key")
    assert (
        low <= -50_000
        and 54_993 <= below_gap < 60_000
        and 10**9 < above_gap <= 10**9 + 15_000 <= high - 14_999
    )
