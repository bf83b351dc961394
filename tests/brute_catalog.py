"""Catalog files read, routed and quarantined in plain Python, for checking the
Spark plans on small tables."""

from __future__ import annotations

import json
import lzma
import re

import duckdb

def decode(folder: str) -> list[tuple[str, dict | None]]:
    rows = duckdb.connect().execute(
        f"SELECT archivo, contenido FROM read_parquet('{folder}/raw_catalogo_etf.parquet')"
    ).fetchall()
    out = []
    for name, data in rows:
        try:
            d = lzma.LZMADecompressor()
            text = d.decompress(data)
            doc = json.loads(text.decode("utf-8")) if d.eof and not d.unused_data else None
            out.append((name, doc if isinstance(doc, dict) else None))
        except (lzma.LZMAError, ValueError):
            out.append((name, None))
    return out


def catalog_rows(folder: str) -> list[dict]:
    rows = []
    for name, doc in decode(folder):
        if doc is None:
            continue
        meta = (doc.get("Metadata") or [None])[0] or {}
        for pos, el in enumerate(meta.get("variable") or []):
            rows.append({"archivo": name, "pos": pos, "el": el})
    return rows


def roles(folder: str) -> dict:
    return dict(duckdb.connect().execute(
        f"SELECT role_node_uid, sector FROM read_parquet('{folder}/ref_roles_sector.parquet')"
    ).fetchall())


def stored_uids(folder: str) -> set:
    return {r[0] for r in duckdb.connect().execute(
        f"SELECT variable_uid FROM read_parquet('{folder}/dim_variables_etf.parquet') WHERE variable_uid IS NOT NULL"
    ).fetchall()}


def uuid_canonical(value):
    if value is None:
        return None
    h = value.replace("urn:", "").replace("uuid:", "").strip("{}").replace("-", "")
    if not re.fullmatch(r"[0-9a-fA-F]{32}", h):
        return None
    h = h.lower()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def routed(folder: str) -> list[dict]:
    """Place and UIDs of every catalog variable whose role belongs to a sector."""
    known = roles(folder)
    return [
        {"archivo": row["archivo"], "pos": row["pos"], "variable_uid": row["el"].get("uid"), "node_uid": row["el"].get("node_uid")}
        for row in catalog_rows(folder)
        if row["el"].get("role_node_uid") in known
    ]


def quarantine(rows: list[dict], stored: set | None = None) -> list[dict]:
    seen = set()
    out = []
    for p in sorted(rows, key=lambda x: (x["archivo"], x["pos"])):
        uid = p["variable_uid"]
        dup = uid in seen
        seen.add(uid)
        if uid is None:
            motivo = "null"
        elif uuid_canonical(uid) is None:
            motivo = "malformed"
        elif stored is not None and uid in stored:
            motivo = "stored"
        elif dup:
            motivo = "duplicate"
        else:
            motivo = None
        out.append({**p, "motivo": motivo})
    return out
