"""Catalog files with made-up variables, for tests of catalog loads."""

from __future__ import annotations

import datetime as dt
import json
import lzma

from gasledger.tables import SCHEMAS

NOON = dt.datetime(2025, 1, 1, 12)
ROLES = {"agriculture": "role-a", "lulucf": "role-l", "energy": "role-e"}


def table(spark, name, rows):
    """Rows given as dicts; columns left out are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def uid(n: int) -> str:
    return f"abcdef00-0000-4000-8000-{n:012d}"


def variable(n, name="[3.A. Cattle][x][Emissions][CH₄][total][kt]", sector="agriculture", **other):
    return {"uid": uid(n) if isinstance(n, int) else n, "name": name, "role_node_uid": ROLES.get(sector, sector)} | other


def catalog(spark, *files):
    """One compressed catalog file per list of variables; bytes are taken as they are."""
    rows = []
    for k, variables in enumerate(files):
        document = {"Metadata": [{"version": {"name": f"v{k}", "publication_date": "2024-05-01"}, "variable": variables}]}
        content = variables if isinstance(variables, bytes) else lzma.compress(json.dumps(document).encode())
        rows.append({"archivo": f"{k}.json.xz", "contenido": bytearray(content), "recibido_en": NOON})
    return table(spark, "raw_catalogo_etf", rows)


def roles(spark):
    return table(spark, "ref_roles_sector", [{"role_node_uid": r, "sector": s} for s, r in ROLES.items()])
