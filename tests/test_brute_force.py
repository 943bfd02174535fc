"""Queries without exact expected-result SQL, checked against plain-Python computations
over the same rows (read with DuckDB), including the odd-row tables."""

import collections
import datetime as dt
import math
import re
import statistics

import duckdb
import pytest

from panelflow import jobs
from panelflow.jobs import DEFAULT_AS_OF

FOLDERS = ["sf0.01", "odd"]


def rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con.execute(sql.replace("{d}", folder)).fetchall()


def _month(d):
    return d.replace(day=1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_episodes(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    exact = collections.defaultdict(set)
    n_rows = collections.Counter()
    for udate, ep in rows(d, "SELECT udate, episodeid FROM '{d}/viewing_daily.parquet'"):
        n_rows[_month(udate)] += 1
        if ep is not None:
            exact[_month(udate)].add(ep)
    got = {r.month: (r.episodes, r.n_rows) for r in jobs.approx_distinct_episodes(spark, d).collect()}
    assert set(got) == set(n_rows)
    for m, (est, n) in got.items():
        assert n == n_rows[m]
        true = len(exact[m])
        assert abs(est - true) <= 0.05 * true


def _within_rank(values, v, q):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    target = q * n
    return lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_visitor_quantiles(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    groups = collections.defaultdict(list)
    for platform, uv in rows(d, "SELECT platform, uniquevisitors FROM '{d}/viewing_daily.parquet'"):
        if uv is not None:
            groups[platform].append(uv)
    got = {r.platform: r for r in jobs.visitor_quantiles_approx(spark, d).collect()}
    assert set(got) == set(groups)
    for p, r in got.items():
        assert r.n == len(groups[p])
        assert _within_rank(groups[p], r.p50, 0.5) and _within_rank(groups[p], r.p99, 0.99)


def test_delivery_lag_quantiles(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {(r.table_name, r.tier): r for r in jobs.delivery_lag_quantiles(spark, d).collect()}
    for name, tcol in (("viewing_daily", "udate"), ("checkout_visits", "udate"), ("loan_applications", "date")):
        lags = collections.defaultdict(list)
        for tier, day, ts in rows(d, f"SELECT tier, {tcol}, delivered_at FROM '{{d}}/{name}.parquet'"):
            midnight = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
            lags[tier].append((ts - midnight).total_seconds() / 3600)
        for tier, values in lags.items():
            r = got[(name, tier)]
            assert r.n == len(values)
            for v, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
                assert _within_rank(values, v, q)


def test_sigma_clip(spark, data_root):
    d = f"{data_root}/sf0.01"
    totals = {}
    for udate, v in rows(d, "SELECT udate, SUM(uniquevisitors) FROM '{d}/viewing_daily.parquet' "
                            "WHERE udate >= DATE '2024-01-01' GROUP BY udate"):
        if v is not None:
            totals[udate] = int(v)
    kept, removed, rnd = dict(totals), {}, 0
    while kept:
        rnd += 1
        m = statistics.fmean(kept.values())
        s = statistics.pstdev(kept.values())
        if s == 0:
            break
        out = {k: v for k, v in kept.items() if abs(v - m) > 3 * s}
        if not out:
            break
        for k in out:
            removed[k] = (rnd, m, s)
            del kept[k]
    got = {r.udate: (r.round, r.mean, r.stddev) for r in jobs.visitor_series_sigma_clip(spark, d).collect()}
    assert set(got) == set(removed)
    for k, (rn, m, s) in removed.items():
        assert got[k][0] == rn and math.isclose(got[k][1], m, rel_tol=1e-9) and math.isclose(got[k][2], s, rel_tol=1e-9)


def test_late_data_watermark_totals(spark, data_root):
    d = f"{data_root}/sf0.01"
    on_time = collections.defaultdict(list)
    dropped = collections.Counter()
    for udate, uv, ts in rows(d, "SELECT udate, uniquevisitors, delivered_at FROM '{d}/viewing_daily.parquet'"):
        close = dt.datetime(udate.year, udate.month, udate.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=4)
        if ts < close:
            on_time[udate].append(uv)
        else:
            dropped[udate] += 1
    exp = {}
    for day, vals in on_time.items():
        nn = [v for v in vals if v is not None]
        exp[day] = (sum(nn) if nn else None, dropped[day])
    got = {r.udate: (r.visitors, r.dropped_rows) for r in _stream_closing_totals(spark, d).collect()}
    assert got == exp


def _feed_in_order(spark, df, ts_col, folder, cuts):
    """Land ``df`` in chunks of ``ts_col`` (oldest first), one write per chunk."""
    from pyspark.sql import functions as F

    edges = [None, *cuts, None]
    for i in range(len(edges) - 1):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(ts_col) >= F.lit(edges[i]))
        if edges[i + 1] is not None:
            cond = cond & (F.col(ts_col) < F.lit(edges[i + 1]))
        df.filter(cond).write.parquet(f"{folder}/c{i:03d}")
        yield


def _run_stream(spark, df, ts_col, cuts, start, scratch):
    land, out, ck = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ck"
    for _ in _feed_in_order(spark, df, ts_col, land, cuts):
        stream = spark.readStream.schema(df.schema).option("recursiveFileLookup", "true").parquet(land)
        start(stream, out, ck).awaitTermination()   # each chunk is a restart from the checkpoint
    return out


def _stream_closing_totals(spark, d):
    import tempfile

    from panelflow.streaming import watermark as SW

    cuts = [dt.datetime(2016, 1, 1), dt.datetime(2020, 1, 1), dt.datetime(2024, 11, 1)]
    df = spark.read.parquet(f"{d}/viewing_daily.parquet")
    out = _run_stream(spark, df, "delivered_at", cuts, SW.start_closing_totals, tempfile.mkdtemp(prefix="run-"))
    return SW.closing_totals(spark, out)


def test_landing_stream_discovery(spark, data_root, scratch):
    from panelflow.streaming import landing as SL

    d = f"{data_root}/sf0.01"
    exp = {}
    for key, landed in rows(d, "SELECT object_key, landed_at FROM '{d}/landing_objects.parquet'"):
        s = key.split("/")
        if s[0] not in ("batch", "auto_upload"):
            continue
        if len(s) == 5 and s[2]:
            t = s[1] + "$" + s[2]
        elif len(s) == 6 and s[1] and s[2] and s[3]:
            t = "$".join(s[1:4])
        else:
            continue
        first, fk, n = exp.get((s[0], t), (landed, key, 0))
        if (landed, key) < (first, fk):
            first, fk = landed, key
        exp[(s[0], t)] = (first, fk, n + 1)
    df = spark.read.parquet(f"{d}/landing_objects.parquet")
    out = _run_stream(spark, df, "landed_at", [dt.datetime(2020, 1, 1), dt.datetime(2024, 1, 1)],
                      SL.start_discovery, scratch)
    got = {(r.tier, r.table_id): (r.first_landed, r.first_key, r.n_objects)
           for r in SL.discovered_tables(spark, out).collect()}
    assert {k: (v[1], v[2]) for k, v in got.items()} == {k: (v[1], v[2]) for k, v in exp.items()}
    # collect() gives naive UTC datetimes (session and process time zone UTC).
    assert all(got[k][0].replace(tzinfo=dt.timezone.utc) == v[0] for k, v in exp.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_sidecars_and_headers(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    keys = [r[0] for r in rows(d, "SELECT object_key FROM '{d}/landing_objects.parquet'")]
    text = collections.defaultdict(list)
    for k, n, line in rows(d, "SELECT object_key, line_no, line FROM '{d}/landed_lines.parquet'"):
        text[k].append((n, line))
    dic = dict(rows(d, "SELECT column_name, sql_type FROM '{d}/column_dictionary.parquet'"))
    owners = collections.defaultdict(list)
    for k in keys:
        s = k.split("/")
        if s[0] != "batch" or ".schema" not in s[-1]:
            continue
        if len(s) == 5 and s[2]:
            owners[s[1] + "$" + s[2]].append(k)
        elif len(s) == 6 and s[1] and s[2] and s[3]:
            owners["$".join(s[1:4])].append(k)
    header = {t: "\n".join(x for _, x in sorted(text.get(max(ks), []))) for t, ks in owners.items()}
    got = {r.table_id: r.header for r in jobs.sidecar_match(spark, d).collect()}
    assert got == header
    exp_cols, exp_unknown = set(), set()
    for t, h in header.items():
        names = [re.sub(r"\s", "", x) for x in h.split("|")]
        if "" in names or len(set(names)) != len(names):
            continue
        for i, n in enumerate(names):
            ty = dic.get(n, "varchar(3000)")
            m = re.fullmatch(r"varchar\((\d+)\)", ty)
            exp_cols.add((t, i + 1, n, ty, int(m.group(1)) if m else None))
            if n not in dic:
                exp_unknown.add((t, n))
    assert {tuple(r) for r in jobs.schema_from_header(spark, d).collect()} == exp_cols
    assert {tuple(r) for r in jobs.unknown_columns(spark, d).collect()} == exp_unknown
    hist = collections.defaultdict(list)
    for t, ks in owners.items():
        for k in ks:
            hist[(t, re.sub(r"\s", "", "\n".join(x for _, x in sorted(text.get(k, [])))))].append(k)
    exp_hist = {(t, h): (len(ks), min(ks), max(ks), max(owners[t]) in ks) for (t, h), ks in hist.items()}
    got_hist = {(r.table_id, r.header): (r.n_sidecars, r.first_key, r.last_key, r.is_winner)
                for r in jobs.sidecar_history(spark, d).collect()}
    assert got_hist == exp_hist


def test_landing_freshness(spark, data_root):
    d = f"{data_root}/sf0.01"
    exp = {}
    for key, size, landed in rows(d, "SELECT object_key, size_bytes, landed_at FROM '{d}/landing_objects.parquet'"):
        s = key.split("/")
        name = s[-1]
        if s[0] not in ("batch", "auto_upload") or ".schema" in name or name[:1] in (".", "_"):
            continue
        if len(s) == 5 and s[2]:
            t = s[1] + "$" + s[2]
        elif len(s) == 6 and s[1] and s[2] and s[3]:
            t = "$".join(s[1:4])
        else:
            continue
        last, n, b = exp.get((s[0], t), (landed, 0, 0))
        exp[(s[0], t)] = (max(last, landed), n + 1, b + size)
    limit = DEFAULT_AS_OF - dt.timedelta(days=3)
    got = {(r.tier, r.table_id): (r.last_landed, r.n_files, r.total_bytes, r.stale)
           for r in jobs.landing_freshness(spark, d).collect()}
    assert {k: v[1:3] for k, v in got.items()} == {k: v[1:] for k, v in exp.items()}
    assert all(got[k][3] == (v[0] < limit) for k, v in exp.items())


def test_published_tables_reconcile(spark, data_root):
    out = jobs.consolidation_reconciliation(spark, f"{data_root}/sf0.01").collect()
    assert out and all(r.balanced for r in out)


def test_calendar_spine_and_run_dates(spark, data_root):
    d = f"{data_root}/sf0.01"
    lo, hi = rows(d, "SELECT MIN(udate), MAX(udate) FROM '{d}/viewing_daily.parquet'")[0]
    days = sorted(r.day for r in jobs.calendar_spine_job(spark, d).collect())
    assert days == [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
    landing_days = {ts.astimezone(dt.timezone.utc).date()
                    for (ts,) in rows(d, "SELECT landed_at FROM '{d}/landing_objects.parquet'")}
    got = {r.execution_date: (r.cutoff, r.from_date, r.cutoff_text) for r in jobs.run_dates_job(spark, d).collect()}
    assert set(got) == landing_days
    for ex, (cutoff, from_date, text) in got.items():
        assert cutoff == ex - dt.timedelta(days=3) and from_date == ex - dt.timedelta(days=4)
        assert text == cutoff.isoformat()


def test_staging_reset_leaves_nothing(spark, data_root):
    assert jobs.staging_reset(spark, f"{data_root}/sf0.01").count() == 0
