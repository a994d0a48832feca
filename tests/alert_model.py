"""A direct Python model of the alert flattening rules, used to check the Spark jobs."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

ATTRS = (
    "OBJECTID", "CLIENT_NAME", "SEQUENCE_NUMBER", "ALERT_ID", "POLYGON_NUMBER", "RECIPIENT_NAME",
    "RECIPIENT_ID", "ISSUE_DATE_TIME", "START_DATE_TIME", "END_DATE_TIME", "DISPLAY_DATE_TIME",
    "CLIENT_ID", "EVENT_TYPE", "SEVERITY", "CLIENT_EVENT_TYPE", "METEOROLOGIST_NAME", "TEXT",
    "CONTACT_PHONE_NUMBER",
)
STAGING = re.compile(r"/wx_alerts/26-06-[^/]*/[^/]+/[^/]+/[^/]+$")


def staging_lines(folder):
    rows = pq.read_table(f"{folder}/alert_lines.parquet").to_pylist()
    return [r for r in rows if STAGING.search(r["source_file"])]


def load(text):
    try:
        return True, json.loads(text)
    except (ValueError, TypeError):
        return False, None


def as_text(v):
    """Value of a key as a JSON tuple function gives it, in a comparable form."""
    if v is None:
        return None
    if isinstance(v, str):
        return ("s", v)
    if isinstance(v, bool):
        return ("s", "true" if v else "false")
    if isinstance(v, (int, float)):
        return ("n", float(v))
    return ("j", json.dumps(v, sort_keys=True))


def normalize(text, kind_hint=None):
    """Spark's text value in the same comparable form."""
    if text is None:
        return None
    ok, v = load(text)
    if kind_hint == "s":
        return ("s", text)
    if ok and isinstance(v, bool):
        return ("s", text)
    if ok and isinstance(v, (int, float)):
        return ("n", float(v))
    if ok and isinstance(v, (list, dict)):
        return ("j", json.dumps(v, sort_keys=True))
    return ("s", text)


def polygons(folder):
    out = []
    for r in staging_lines(folder):
        ok, doc = load(r["value"])
        if not ok or not isinstance(doc, dict) or not isinstance(doc.get("layers"), list):
            continue
        for layer in doc["layers"]:
            feats = layer.get("features") if isinstance(layer, dict) else None
            if not isinstance(feats, list):
                continue
            for f in feats:
                f = f if isinstance(f, dict) else {}
                geom = f.get("geometry")
                rings = geom.get("rings") if isinstance(geom, dict) else None
                attrs = f.get("attributes") if isinstance(f.get("attributes"), dict) else {}
                row = {"source_file": r["source_file"], "rings": rings}
                for a in ATTRS:
                    row[a] = attrs.get(a)
                out.append(row)
    return out


def quarantine(folder):
    out = []
    for r in staging_lines(folder):
        v = r["value"]
        if v.strip() == "":
            reason = "empty"
        else:
            ok, doc = load(v)
            if not ok:
                reason = "invalid_json"
            elif not isinstance(doc, dict) or not isinstance(doc.get("layers"), list):
                reason = "no_layers"
            elif not any(isinstance(l, dict) and isinstance(l.get("features"), list) and l["features"]
                         for l in doc["layers"]):
                reason = "no_features"
            else:
                continue
        out.append((r["source_file"], v, reason))
    return out
