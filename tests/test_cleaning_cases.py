"""Hand-worked cleaning cases: each row's expected fact values were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from corridorlens.operators import clean
from tests.helpers import raw_frame

DAY = "2026-02-10"


def base(**over):
    """A completed transfer of 100 from USA to Mexico at 10:00, 10:10, 10:20 and 11:30 (made up for the test)."""
    row = {
        "transaction_id": "T1",
        "send_country": "USA",
        "receive_country": "Mexico",
        "currency_pair": "USD->MXN",
        "payout_method": "bank_transfer",
        "delivery_speed_label": "1-3 days",
        "amount_usd": "100.00",
        "status": "completed",
        "initiated_at": f"{DAY} 10:00:00",
        "authorized_at": f"{DAY} 10:10:00.000000",
        "in_transit_at": f"{DAY} 10:20:00.000000",
        "completed_at": f"{DAY} 11:30:00.000000",
    }
    row.update(over)
    return row


def facts_of(spark, rows):
    return {r["transaction_id"]: r for r in clean.build_facts(raw_frame(spark, rows)).collect()}


def one(spark, **over):
    out = facts_of(spark, [base(**over)])
    assert len(out) == 1
    return next(iter(out.values()))


def test_clean_row(spark):
    r = one(spark)
    assert r.timestamps_consistent is True
    assert r.time_to_completion_hours == 1.5
    assert r.lifecycle_stage == "completed"
    assert r.corridor == "USA -> Mexico"
    assert r.initiated_date == dt.date(2026, 2, 10)
    assert (r.is_completed, r.is_failed, r.is_dropped_off) == (True, False, False)


def test_fractional_time(spark):
    r = one(spark, completed_at=f"{DAY} 11:30:00.5")
    assert r.time_to_completion_hours == 5400.5 / 3600


def test_bad_time_keeps_row(spark):
    r = one(spark, initiated_at="not-a-time")
    assert r.initiated_at is None and r.initiated_date is None and r.time_to_completion_hours is None


@pytest.mark.parametrize(
    "text,value,valid",
    [
        ("0.01", 0.01, True),
        ("1000000", 1e6, True),
        ("1e3", 1000.0, True),
        (" 2E2\t", 200.0, True),
        (".5", 0.5, True),
        ("0", 0.0, False),
        ("-5", -5.0, False),
        ("1000000.01", 1000000.01, False),
        ("inf", float("inf"), False),
        ("-Infinity", float("-inf"), False),
        ("abc", None, False),
        ("1,000", None, False),
        ("$42.10", None, False),
        ("12d", None, False),
        ("0x1p3", None, False),
        ("NaN", None, False),
        ("nan", None, False),
        ("", None, False),
        (None, None, False),
    ],
)
def test_amounts(spark, text, value, valid):
    r = one(spark, amount_usd=text)
    assert r.amount_usd == value
    assert r.amount_is_valid is valid


def test_padding_and_case(spark):
    r = one(spark, send_country="\tusa ", status=" FAILED ")
    assert r.send_country == "usa"
    assert r.status == "failed"


@pytest.mark.parametrize("country", ["", " ", " None", "NA", "nan", "NaN", None, "\t"])
def test_placeholders(spark, country):
    r = one(spark, send_country=country)
    assert r.send_country == "unknown"
    assert r.corridor == "unknown -> Mexico"


def test_padded_token_is_kept_as_text(spark):
    # ' NA ' is not a token before trimming, so it stays as the text NA.
    r = one(spark, send_country=" NA ")
    assert r.send_country == "NA"


def test_status_none_is_not_a_placeholder(spark):
    r = one(spark, status="NONE")
    assert r.status == "none"
    assert r.is_dropped_off is True
    assert r.lifecycle_stage == "completed"  # from the completion time


def test_unicode_space_is_trimmed(spark):
    r = one(spark, receive_country="　Côte d'Ivoire ")
    assert r.receive_country == "Côte d'Ivoire"


def test_missing_id_dropped(spark):
    rows = [base(transaction_id=None), base(transaction_id="NA"), base(transaction_id="")]
    assert facts_of(spark, rows) == {}


def test_ids_not_trimmed(spark):
    out = facts_of(spark, [base(transaction_id="X"), base(transaction_id="X ")])
    assert set(out) == {"X", "X "}


def test_rank_beats_time(spark):
    rows = [
        base(status="completed", initiated_at=f"{DAY} 10:00:00", event_seq=1),
        base(status="failed", initiated_at=f"{DAY} 12:00:00", event_seq=2),
    ]
    assert facts_of(spark, rows)["T1"].status == "completed"


def test_unranked_status_loses(spark):
    rows = [base(status="refunded", event_seq=5), base(status="initiated", completed_at=None, event_seq=1)]
    assert facts_of(spark, rows)["T1"].status == "initiated"


def test_equal_rank_later_initiation_wins(spark):
    rows = [
        base(status="initiated", initiated_at=f"{DAY} 10:05:00", event_seq=1),
        base(status="initiated", initiated_at=f"{DAY} 10:00:00", event_seq=2),
    ]
    assert facts_of(spark, rows)["T1"].initiated_at == dt.datetime(2026, 2, 10, 10, 5)


def test_null_initiation_wins(spark):
    rows = [
        base(status="initiated", initiated_at=None, event_seq=1),
        base(status="initiated", initiated_at=f"{DAY} 10:00:00", event_seq=2),
    ]
    assert facts_of(spark, rows)["T1"].initiated_at is None


def test_full_tie_goes_to_larger_sequence(spark):
    rows = [base(amount_usd="abc", event_seq=7), base(amount_usd="100", event_seq=3)]
    r = facts_of(spark, rows)["T1"]
    assert r.amount_usd is None and r.event_seq == 7


def test_equal_times_pass(spark):
    t = f"{DAY} 10:00:00"
    r = one(spark, initiated_at=t, authorized_at=t, in_transit_at=t, completed_at=t)
    assert r.timestamps_consistent is True and r.time_to_completion_hours == 0.0


def test_inversion(spark):
    r = one(
        spark,
        authorized_at=f"{DAY} 11:30:00",
        in_transit_at=f"{DAY} 10:20:00",
        completed_at=f"{DAY} 10:10:00",
    )
    assert r.timestamps_consistent is False and r.time_to_completion_hours is None


def test_hidden_inversion_passes(spark):
    r = one(spark, authorized_at=None, in_transit_at=None, completed_at=f"{DAY} 09:00:00")
    assert r.timestamps_consistent is True and r.time_to_completion_hours == -1.0


@pytest.mark.parametrize(
    "times,stage",
    [
        ((None, None, None), "failed_initiated"),
        ((f"{DAY} 10:10:00", None, None), "failed_authorized"),
        ((None, f"{DAY} 10:20:00", None), "failed_in_transit"),
        ((f"{DAY} 10:10:00", f"{DAY} 10:20:00", f"{DAY} 11:30:00"), "completed"),
    ],
)
def test_failed_stages(spark, times, stage):
    a, t, c = times
    r = one(spark, status="failed", authorized_at=a, in_transit_at=t, completed_at=c)
    assert r.lifecycle_stage == stage
    assert r.is_failed is True
    assert r.time_to_completion_hours is None


def test_pending_is_unknown_stage(spark):
    r = one(spark, status="authorized", in_transit_at=None, completed_at=None)
    assert r.lifecycle_stage == "unknown" and r.is_dropped_off is True and r.is_failed is False


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-02-10T10:00:00Z", dt.datetime(2026, 2, 10, 10, 0)),
        ("2026-02-10 10:00:00.123456", dt.datetime(2026, 2, 10, 10, 0, 0, 123456)),
        ("2026-02-10 10:00:00.1", dt.datetime(2026, 2, 10, 10, 0, 0, 100000)),
        (" 2026-02-10 10:00:00 ", dt.datetime(2026, 2, 10, 10, 0)),
        ("2026-02-10", dt.datetime(2026, 2, 10)),
        ("31/02/2026 10:00", None),
        ("2026-02-29 10:00:00", None),
        ("2026-13-01 00:00:00", None),
        ("0000-00-00 00:00:00", None),
        ("2026-02-10 24:00:00", None),
        ("2026-2-10 10:00:00", None),
        ("NaT", None),
        ("null", None),
    ],
)
def test_stage_time_parsing(spark, text, expected):
    df = raw_frame(spark, [base(initiated_at=text)])
    got = clean.parse_stage_times(df).select("initiated_at").first()[0]
    assert got == expected


def test_missing_columns_named(spark):
    df = raw_frame(spark, [base()]).drop("status", "amount_usd")
    with pytest.raises(ValueError, match="amount_usd, status"):
        clean.build_facts(df)


def test_hot_id_collapses_to_one_row(spark):
    # One id with many snapshots spread over many partitions still gives one row.
    rows = [base(status="initiated", completed_at=None, event_seq=i) for i in range(200)]
    rows.append(base(status="completed", event_seq=17))
    df = raw_frame(spark, rows).repartition(16)
    out = clean.build_facts(df).collect()
    assert len(out) == 1 and out[0].status == "completed" and out[0].event_seq == 17


def test_result_ignores_partitioning(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/transfer_events.parquet")
    one_part = clean.build_facts(raw.coalesce(1)).select(F.sha2(F.to_json(F.struct("*")), 256).alias("h"))
    many = clean.build_facts(raw.repartition(13)).select(F.sha2(F.to_json(F.struct("*")), 256).alias("h"))
    assert one_part.exceptAll(many).count() == 0 and many.exceptAll(one_part).count() == 0


def test_results_ignore_session_time_zone(spark):
    # 02:30 on 2026-03-08 does not exist in New York (clocks jump from 02:00 to 03:00).
    from corridorlens.functions.parse import hour_of

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = one(
            spark,
            initiated_at="2026-03-08 01:30:00",
            authorized_at="2026-03-08 02:10:00",
            in_transit_at="2026-03-08 02:20:00",
            completed_at="2026-03-08 02:30:00.5",
        )
        assert r.time_to_completion_hours == 3600.5 / 3600
        df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 45),)], "t timestamp_ntz")
        assert df.select(hour_of(F.col("t"))).first()[0] == dt.datetime(2026, 3, 8, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
