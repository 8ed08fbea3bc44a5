from __future__ import annotations

from armwatch.schema import TXN_FEED


def txn_frame(spark, rows):
    """rows: tuples (seq, account_id, amount, ts_ms, zip_code[, ingest_ms])."""
    full = [tuple(r) + (r[3],) * (6 - len(r)) if len(r) < 6 else tuple(r) for r in rows]
    return spark.createDataFrame(full, TXN_FEED)


def as_dicts(rows):
    out = []
    for r in rows:
        r = tuple(r) + (r[3],) * (6 - len(r)) if len(r) < 6 else tuple(r)
        out.append(dict(seq=r[0], account_id=r[1], amount=r[2], ts_ms=r[3], zip_code=r[4], ingest_ms=r[5]))
    return out


def seqs(df):
    return sorted(r.seq for r in df.select("seq").collect())


def edge_rows(spec, account=1):
    """'0.5@0 100@1/B 600@2' -> rows; /B is zip 02115, /null a null zip."""
    rows = []
    for i, token in enumerate(spec.split(), start=1):
        zip_code = "01003"
        if "/" in token:
            token, z = token.split("/")
            zip_code = None if z == "null" else "02115"
        amount, secs = token.split("@")
        rows.append((i, account, float(amount), int(round(float(secs) * 1000)), zip_code))
    return rows
