"""Per-file defect counts against a brute-force pandas count on the odd tables."""

import os

import pandas as pd
import pyarrow.parquet as pq
from tripcast.schemas import FEEDS


def _expected(root):
    zones = set(pq.read_table(os.path.join(root, "zones.parquet")).column("LocationID").to_pylist())
    out = {}
    for name, feed in FEEDS.items():
        df = pq.read_table(os.path.join(root, f"{feed.table}.parquet")).to_pandas()
        ym = df["source_file"].str.extract(r"(\d{4})-(\d{2})")
        fy, fm = pd.to_numeric(ym[0]), pd.to_numeric(ym[1])
        ts = df[feed.time_col]
        in_month = (ts.dt.year == fy) & (ts.dt.month == fm)
        pu, do = df[feed.pu_col], df[feed.do_col]
        pay = df["payment_type"] if feed.has_payment else pd.Series([1] * len(df))
        if feed.fare_parts:
            fare_null = df[list(feed.fare_parts)].isna().any(axis=1)
        elif feed.has_fare:
            fare_null = df["total_amount"].isna()
        else:
            fare_null = pd.Series(False, index=df.index)
        for f, g in df.groupby("source_file"):
            i = g.index
            unknown = (pu[i].notna() & ~pu[i].isin(zones)) | (do[i].notna() & ~do[i].isin(zones))
            kept = in_month[i] & (pay[i].notna() & (pay[i] != 6) if feed.has_payment else True)
            out[(name, f)] = dict(
                rows=len(g),
                voided=int((pay[i] == 6).sum()) if feed.has_payment else 0,
                null_payment=int(pay[i].isna().sum()) if feed.has_payment else 0,
                null_zone=int((pu[i].isna() | do[i].isna()).sum()),
                unknown_zone=int(unknown.sum()),
                out_of_period=int((~in_month[i]).sum()),
                null_fare=int(fare_null[i].sum()),
                repeated=len(g) - len(g.drop_duplicates()),
                kept=int(kept.sum()),
            )
    return out


def test_null_profile_matches_brute_force(spark, data_dir):
    from tripcast.plans.reports import null_profile

    root = os.path.join(data_dir, "odd")
    got = {(r["table_name"], r["column_name"]): (r["n_null"], r["n_rows"]) for r in null_profile(spark, root).collect()}
    want = {}
    for feed in FEEDS.values():
        df = pq.read_table(os.path.join(root, f"{feed.table}.parquet")).to_pandas()
        for c in df.columns:
            n = int(df[c].isna().sum())
            if n:
                want[(feed.table, c)] = (n, len(df))
    assert got == want


def test_calendar_features_match_direct_computation(spark, data_dir):
    import datetime as dt

    from tripcast.plans.features import calendar_features, holiday_calendar

    root = os.path.join(data_dir, "sf0.001")
    cal = calendar_features(spark, root).where("PUBorough = 'Bronx'").toPandas().sort_values("timestamp_hour")
    hol = {r["holiday_date"] for r in holiday_calendar(spark, root).collect()}
    first, last = cal.timestamp_hour.min(), cal.timestamp_hour.max()
    day = dt.timedelta(days=1)
    for r in cal.itertuples(index=False):
        d = r.txn_date
        wd = (d.weekday() + 1) % 7
        # the same hour a day later / earlier, 0 when that hour is outside the series
        nxt = int(d + day in hol) if r.timestamp_hour + day <= last else 0
        prv = int(d - day in hol) if r.timestamp_hour - day >= first else 0
        assert (r.week_day, r.is_weekend, r.is_monday, r.is_friday) == (wd, int(wd in (6, 0)), int(wd == 1), int(wd == 5))
        assert (r.is_holiday, r.is_holiday_next_day, r.is_holiday_previous_day) == (int(d in hol), nxt, prv)
        assert r.is_long_weekend == int(d in hol and (wd in (5, 6, 0, 1) or nxt or prv))
