"""Plain-Python versions of the rules, to check the Spark jobs against."""

from __future__ import annotations

import csv
import io
import json
import math
import re
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

TIME = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")


def parse_time(text):
    """UTC wall-clock time of event-time text, or None."""
    if text is None:
        return None
    m = TIME.match(text.strip(" "))
    if not m:
        return None
    try:
        t = datetime.strptime(f"{m.group(1)} {m.group(2)}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    if m.group(3):
        frac = (m.group(3)[1:] + "000000")[:6]
        t = t.replace(microsecond=int(frac))
    zone = m.group(4)
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        t -= sign * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def raw_frame(data_dir: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/transactions.parquet").to_pandas()


def clean_frame(data_dir: str) -> pd.DataFrame:
    """One row per TransactionId with a parsed time; NaN amounts as null."""
    df = raw_frame(data_dir).drop_duplicates("TransactionId").copy()
    df["TransactionStartTime"] = [parse_time(t) for t in df["TransactionStartTime"]]
    df = df[df["TransactionStartTime"].notna()].copy()
    df["Amount"] = df["Amount"].astype("float64")
    return df


def customer_stats(df: pd.DataFrame) -> dict:
    out = {}
    for cid, g in df[df["CustomerId"].notna()].groupby("CustomerId"):
        a = g["Amount"].dropna().to_numpy()
        n = len(a)
        out[cid] = (
            float(a.sum()) if n else 0.0,
            float(a.mean()) if n else 0.0,
            n,
            float(a.std(ddof=1)) if n >= 2 else 0.0,
        )
    return out


def woe(df: pd.DataFrame, cols: list[str], label: str = "is_high_risk") -> dict:
    """{(feature, category): woe} over rows with a label; null is a category."""
    df = df[df[label].notna()]
    out = {}
    for c in cols:
        cat = df[c].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v))
        groups = {}
        for k, y in zip(cat, df[label]):
            n, p = groups.get(k, (0, 0))
            groups[k] = (n + 1, p + int(y))
        good = {k: n - p + 0.5 for k, (n, p) in groups.items()}
        bad = {k: p + 0.5 for k, (n, p) in groups.items()}
        tg, tb = sum(good.values()), sum(bad.values())
        for k in groups:
            out[(c, k)] = 0.0 if len(groups) == 1 else math.log((good[k] / tg) / (bad[k] / tb))
    return out


def newton_logistic(x: np.ndarray, y: np.ndarray, c: float = 1.0, iters: int = 50) -> tuple[np.ndarray, float]:
    """Minimiser of C * sum(logloss) + |w|^2 / 2 with a free intercept."""
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[d, d] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-(xa @ beta)))
        grad = c * xa.T @ (p - y) + reg @ beta
        hess = c * (xa.T * (p * (1 - p))) @ xa + reg
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    return beta[:d], float(beta[d])


MISSING = {"NA", "N/A", "null", "NaN", ""}
HEADER = "TransactionId,BatchId,AccountId,SubscriptionId,CustomerId,CurrencyCode,CountryCode,ProviderId,ProductId,ProductCategory,ChannelId,Amount,Value,TransactionStartTime,PricingStrategy,FraudResult"
INTS = {"CountryCode", "Value", "PricingStrategy", "FraudResult"}


def parse_export(lines: pd.DataFrame) -> tuple[dict, dict]:
    """(accepted {(file, line): row dict}, rejected {(file, line): line}) with the csv module."""
    names = HEADER.split(",")
    ok, bad = {}, {}
    for rec in lines.sort_values(["file_name", "line_number"]).itertuples(index=False):
        text = rec.line[:-1] if rec.line.endswith("\r") else rec.line
        text = text.lstrip("﻿")
        if rec.line_number == 1 or text.strip() == "" or text == HEADER:
            continue
        fields = next(csv.reader(io.StringIO(text)))
        key = (rec.file_name, rec.line_number)
        if len(fields) != 16:
            bad[key] = rec.line
            continue
        row = {}
        for n, f in zip(names, fields):
            v = None if f in MISSING else f
            if v is not None and n in INTS:
                v = int(v) if re.fullmatch(r"[+-]?\d+", v) else "bad"
            elif v is not None and n == "Amount":
                try:
                    v = float(v)
                except ValueError:
                    v = "bad"
            elif v is not None and n == "TransactionStartTime":
                v = parse_time(v) or "bad"
            row[n] = v
        if "bad" in row.values():
            bad[key] = rec.line
        else:
            ok[key] = row
    return ok, bad


def request_values(body: str | None, names: list[str]) -> str | list[float]:
    """The field values of a request body, or the reason why it has none."""
    try:
        fields = json.loads(body or "")
    except ValueError:
        return "not_json_object"
    if not isinstance(fields, dict):
        return "not_json_object"
    if set(names) - set(fields):
        return "missing_field"
    if None in [fields[name] for name in names]:
        return "null_field"
    values = []
    for name in names:
        value, whole = fields[name], name.startswith("cat__")
        text = isinstance(value, str) and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value)
        if not text and (not isinstance(value, int | float) or whole and isinstance(value, bool)):
            return "invalid_value"
        number = float(value)
        if not math.isfinite(number) or whole and number % 1:
            return "invalid_value"
        values.append(number)
    return values
