"""Brute-force pandas versions of the fund factor jobs, written from their definitions.

Slow and single-machine on purpose: every step is the literal definition
(dense panel, forward fill, per-date clipping, weighted mean) so the Spark plans
can be checked against it on small tables.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

HORIZONS = (20, 40, 60, 90, 120, 243)


def read(base, name):
    return pd.read_parquet(f"{base}/{name}.parquet")


def nan_to_none(s):
    return s.astype(float).where(~np.isnan(s.astype(float)))


def current(base):
    h = read(base, "unit_holdings").sort_values("update_time", kind="mergesort")
    return h.drop_duplicates(["unit_id", "date", "stk_code"], keep="last")


def span(base):
    h = read(base, "unit_holdings")
    return h["date"].min(), h["date"].max()


def months_back(d, m):
    y, mo = divmod(d.year * 12 + d.month - 1 - m, 12)
    mo += 1
    last = (dt.date(y + (mo == 12), mo % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(y, mo, min(d.day, last))


def dense_fill(obs: pd.DataFrame, dates, cols, start_mask=None):
    """Rows for each stock on every panel date from its first (masked) row; columns forward-filled."""
    dates = sorted(set(dates))
    out = []
    starts = obs if start_mask is None else obs[start_mask]
    first = starts.groupby("stk_code")["date"].min()
    for stk, f in first.items():
        g = obs[obs.stk_code == stk].groupby("date")[cols].agg(lambda s: s.dropna().iloc[0] if s.notna().any()
                                                               else np.nan)
        idx = [d for d in dates if d >= f]
        g = g.reindex(sorted(set(g.index) | set(idx))).ffill().reindex(idx)
        g["stk_code"] = stk
        out.append(g.rename_axis("date").reset_index())
    return pd.concat(out, ignore_index=True)


def winsorize(panel: pd.DataFrame, cols):
    out = panel.copy()
    by = out["date"]
    for c in cols:
        x = out[c].astype(float).replace([np.inf, -np.inf], np.nan)
        m = x.groupby(by).transform("median")
        mad = (x - m).abs().groupby(by).transform("median")
        use = mad.notna() & (mad > 0)
        x = x.where(~use, x.clip(m - 3 * 1.4826 * mad, m + 3 * 1.4826 * mad))
        mu = x.groupby(by).transform("mean")
        sd = x.groupby(by).transform(lambda v: v.std(ddof=1))
        use = sd.notna() & (sd > 0)
        out[c] = x.where(~use, x.clip(mu - 3 * sd, mu + 3 * sd))
    return out


def exposure(hold: pd.DataFrame, panel: pd.DataFrame, cols):
    h = hold[(hold.mv > 0) & hold.weight.notna() & np.isfinite(hold.weight)][["unit_id", "date", "stk_code", "weight"]]
    j = h.merge(panel, on=["date", "stk_code"])
    keys = [j["date"], j["unit_id"]]
    out = j[["date", "unit_id"]].drop_duplicates().set_index(["date", "unit_id"])
    for c in cols:
        has = j[c].notna()
        num = (j.weight * j[c]).where(has).groupby(keys).sum(min_count=1)
        den = j.weight.where(has).groupby(keys).sum(min_count=1)
        out[c] = (num / den.where(den != 0)).reindex(out.index)
    out = out.reset_index()
    out = out[out[cols].notna().any(axis=1)]
    return out.fillna({c: 0.0 for c in cols}).reset_index(drop=True)


def _derivatives(base, lo, hi):
    a = read(base, "derivative_a").drop_duplicates(["date", "stk_code"])
    h = read(base, "derivative_hk").drop_duplicates(["date", "stk_code"])
    a = a.rename(columns={"total_mv": "mv"})[["date", "stk_code", "mv", "float_mv", "pe_ttm", "pb_lf", "ps_ttm"]]
    h = h.assign(float_mv=h.total_mv).rename(columns={"total_mv": "mv", "pb": "pb_lf"})[
        ["date", "stk_code", "mv", "float_mv", "pe_ttm", "pb_lf", "ps_ttm"]]
    d = pd.concat([a, h], ignore_index=True)
    d = d[(d.date >= lo) & (d.date <= hi)]
    for c in ["mv", "float_mv", "pe_ttm", "pb_lf", "ps_ttm"]:
        d[c] = nan_to_none(d[c])
    return d


def recip(s):
    s = s.astype(float)
    return pd.Series(np.where(np.isinf(s), 0.0, np.where(s == 0, np.nan, 1.0 / s.where(s != 0, 1.0))), index=s.index) \
        .where(s.notna())


def value_job(base):
    b, e = span(base)
    d = _derivatives(base, months_back(b, 13), e)
    p = dense_fill(d, d.date, ["pe_ttm", "pb_lf", "ps_ttm"])
    p = p.assign(ep_ttm=recip(p.pe_ttm), bp_lf=recip(p.pb_lf), sp_ttm=recip(p.ps_ttm))
    p = p[(p.date >= b) & (p.date <= e)]
    cols = ["ep_ttm", "bp_lf", "sp_ttm"]
    return exposure(current(base), winsorize(p[["date", "stk_code", *cols]], cols), cols)


def basic_job(base):
    b, e = span(base)
    d = _derivatives(base, b - dt.timedelta(days=14), e)
    p = dense_fill(d, d.date, ["mv", "float_mv"])
    with np.errstate(all="ignore"):
        p["mv_log"] = np.where(p.mv > 0, np.log(p.mv.where(p.mv > 0, 1.0)), np.nan)
        p["float_mv_log"] = np.where(p.float_mv > 0, np.log(p.float_mv.where(p.float_mv > 0, 1.0)), np.nan)
    p = p[(p.date >= b) & (p.date <= e)]
    cal = read(base, "trade_calendar")
    days = sorted(cal[(cal.exchange == "SSE") & cal.is_open & (cal.cal_date >= b) & (cal.cal_date <= e)].cal_date)
    sb = read(base, "stock_basic")
    sb = sb[sb.list_date.notna()]
    ly = pd.DataFrame([(d, s, (d - l).days / 365.25) for s, l in zip(sb.stk_code, sb.list_date) for d in days],
                      columns=["date", "stk_code", "list_years"])
    with np.errstate(all="ignore"):
        ly["list_years_log"] = np.where(ly.list_years > 0, np.log(ly.list_years.where(ly.list_years > 0, 1.0)), np.nan)
    panel = p.merge(ly, on=["date", "stk_code"], how="outer")
    cols = ["mv", "float_mv", "mv_log", "float_mv_log", "list_years", "list_years_log"]
    return exposure(current(base), winsorize(panel[["date", "stk_code", *cols]], cols), cols)


def tech_job(base):
    b, e = span(base)
    t0 = months_back(b, 13)
    qa = read(base, "quote_a").drop_duplicates(["date", "stk_code"])
    qh = read(base, "quote_hk").drop_duplicates(["date", "stk_code"])
    q = pd.concat([qa, qh], ignore_index=True)
    q = q[(q.date >= t0) & (q.date <= e)]
    q["adj_close"], q["vol"] = nan_to_none(q.adj_close), nan_to_none(q.vol)
    price = dense_fill(q, q.date, ["adj_close"], q.adj_close.notna())
    out = []
    for stk, g in price.groupby("stk_code"):
        g = g.sort_values("date").copy()
        pr = g.adj_close
        ret = pr / pr.shift(1).where(pr.shift(1) != 0) - 1
        g["distance_1y"] = pr / pr.rolling(243, min_periods=1).max() - 1
        for t in HORIZONS:
            g[f"mom{t}"] = pr / pr.shift(t).where(pr.shift(t) != 0) - 1
            g[f"std{t}"] = ret.rolling(t).std() * 243 ** 0.5
        out.append(g)
    price = pd.concat(out)
    da = read(base, "derivative_a").drop_duplicates(["date", "stk_code"]).rename(columns={"free_share": "shares"})
    dh = read(base, "derivative_hk").drop_duplicates(["date", "stk_code"]).rename(columns={"float_share": "shares"})
    sh = pd.concat([da[["date", "stk_code", "shares"]], dh[["date", "stk_code", "shares"]]], ignore_index=True)
    sh = sh[(sh.date >= t0) & (sh.date <= e)]
    sh["shares"] = nan_to_none(sh.shares)
    obs = pd.concat([q[["date", "stk_code", "vol"]].assign(shares=np.nan), sh.assign(vol=np.nan)], ignore_index=True)
    turn = dense_fill(obs, obs.date, ["vol", "shares"], obs.vol.notna() | obs.shares.notna())
    out = []
    for stk, g in turn.groupby("stk_code"):
        g = g.sort_values("date").copy()
        t = g.vol / g.shares.where(g.shares != 0)
        for n in HORIZONS:
            g[f"turn{n}"] = t.rolling(n).mean()
        out.append(g)
    turn = pd.concat(out)
    cols_p = ["distance_1y"] + [f"{p}{t}" for t in HORIZONS for p in ("mom", "std")]
    cols_t = [f"turn{t}" for t in HORIZONS]
    panel = price[["date", "stk_code", *cols_p]].merge(turn[["date", "stk_code", *cols_t]], on=["date", "stk_code"],
                                                        how="outer")
    panel = panel[(panel.date >= b) & (panel.date <= e)]
    cols = ["distance_1y"] + [f"{p}{t}" for t in HORIZONS for p in ("mom", "std", "turn")]
    return exposure(current(base), winsorize(panel[["date", "stk_code", *cols]], cols), cols)


def forecast_job(base):
    b, e = span(base)
    t0 = months_back(b, 13)
    d = _derivatives(base, t0, e)[["date", "stk_code", "mv"]]
    d["mv"] = d.mv.replace([np.inf, -np.inf], np.nan)
    f = pd.concat([read(base, f"consensus_forecast_{m}") for m in ("a", "hk")])
    f = f[(f.date >= t0) & (f.date <= e) & f.net_profit.notna() & np.isfinite(f.net_profit.astype(float))]
    profits = {k: g.sort_values("date") for k, g in f.groupby(["stk_code", "fiscal_year"])}
    rows = []
    for stk, g in d[d.mv.notna()].sort_values("date").groupby("stk_code"):
        for day in sorted(set(d.date[(d.date >= b) & (d.date <= e)])):
            mv = g.mv[g.date <= day]
            known = profits.get((stk, day.year))
            known = known.net_profit[known.date <= day] if known is not None else []
            if len(mv) and len(known) and mv.iloc[-1] != 0:
                rows.append((day, stk, known.iloc[-1] / mv.iloc[-1]))
    x = winsorize(pd.DataFrame(rows, columns=["date", "stk_code", "ep_fwd"]), ["ep_fwd"])
    h = current(base)
    h = h[(h.mv > 0) & h.weight.notna()].merge(x, on=["date", "stk_code"], how="left")
    out = []
    for (day, unit), g in h.groupby(["date", "unit_id"]):
        own = g[g.ep_fwd.notna()]
        if len(own):
            w = own.weight.sum()
            out.append((day, unit, (own.weight * own.ep_fwd).sum() / w if w else None, w / g.weight.sum() if g.weight.sum() else None))
    return pd.DataFrame(out, columns=["date", "unit_id", "ep_fwd", "coverage"])
