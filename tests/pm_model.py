"""A direct, row-by-row Python model of the PM load rules, used to check the Spark jobs.

It reads the small input tables with pyarrow and applies each rule literally:
ElementTree parses a file, regular expressions find the key markers, and a
dictionary keeps the last non-null value of each counter.
"""

from __future__ import annotations

import json
import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INT_MAX = 2**31 - 1


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def digits_after(text, marker):
    if text is None:
        return None
    i = text.find(marker)
    if i < 0:
        return None
    m = re.search(r"[0-9]+", text[i + len(marker):])
    if not m:
        return None
    v = int(m.group(0))
    return v if v <= INT_MAX else None


def split_list(text):
    s = (text or "").rstrip(" ")
    return [] if s == "" else s.split(" ")


def value_of(token):
    if token in ("NIL", "null"):
        return None
    if NUMBER.match(token):
        return float(token)
    return None


def is_int(text):
    return text is not None and re.fullmatch(r"[+-]?[0-9]+", text) is not None and abs(int(text)) <= INT_MAX


def local(tag):
    return tag.rsplit("}", 1)[-1]


def children(el, name):
    return [c for c in el if local(c.tag) == name]


def parse(content):
    root = ET.fromstring(content.replace("\n", "").encode("utf-8"))
    begin = None
    for fh in children(root, "fileHeader"):
        for mc in children(fh, "measCollec"):
            begin = mc.get("beginTime")
    groups = []
    for md in children(root, "measData"):
        for mi in children(md, "measInfo"):
            types_el = children(mi, "measTypes")
            types = split_list(types_el[0].text if types_el else "")
            objects = []
            for mv in children(mi, "measValue"):
                res = children(mv, "measResults")
                objects.append((mv.get("measObjLdn"), (res[0].text or "") if res else ""))
            groups.append((mi.get("measInfoId"), ["C" + t for t in types], objects))
    return begin, groups


class Model:
    def __init__(self, folder):
        self.folder = folder
        fams = {}
        for r in sorted(table(folder, "om_group_lines"), key=lambda r: r["line_no"]):
            f = r["line"].split(",")
            if len(f) >= 2:
                fams[int(f[0])] = f[1]
        self.families = fams
        allowed = set()
        for r in table(folder, "counter_lines"):
            head = r["line"].split(",")[0]
            if "|" in head:
                fam, counter = head.split("|", 1)
                allowed.add((fam, counter))
        self.allowed = allowed
        self.schemas = {}
        for r in table(folder, "out_schemas"):
            fields = [f["name"] for f in json.loads(r["schema_text"])["fields"]]
            self.schemas[r["family"]] = fields
        self.files = table(folder, "pm_files")
        self.docs = {}
        self.reasons = {}
        for f in self.files:
            self.reasons[f["source_file"]] = self._judge(f)

    def _judge(self, f):
        content = f["content"]
        if len(content.encode("utf-8")) == 0:
            return "empty"
        try:
            begin, groups = parse(content)
        except ET.ParseError:
            return "malformed"
        if begin is None or len(begin) < 19:
            return "no_begin_time"
        path = f["source_file"]
        if digits_after(path, "RNC") is None:
            return "no_rnc"
        if any(not is_int(g[0]) for g in groups):
            return "bad_group_id"
        for gid, types, objects in groups:
            fam = self.families.get(int(gid))
            if fam is None:
                continue
            for ldn, _ in objects:
                if digits_after(ldn, "Label=") is None or digits_after(ldn, "CellID=") is None:
                    return "bad_key"
                if fam != "HSPA" and (digits_after(ldn, "UMTS:") is None or digits_after(ldn, "Cell ID") is None):
                    return "bad_key"
        for gid, types, objects in groups:
            fam = self.families.get(int(gid))
            if fam is None:
                continue
            for _, results in objects:
                for t, tok in zip(types, split_list(results)):
                    if (fam, t) in self.allowed and not (tok in ("NIL", "null") or NUMBER.match(tok)):
                        return "bad_value"
        self.docs[path] = (begin, groups, f)
        return None

    def begintime(self, begin):
        return begin.replace("T", " ", 1)[:19]

    def keyed_objects(self, days=None):
        """Yield (family, key, ord, allowed_pairs) for each object of a mapped group in usable files."""
        for path, (begin, groups, f) in self.docs.items():
            bt = self.begintime(begin)
            if days is not None and bt[:10] not in days:
                continue
            rnc = digits_after(path, "RNC")
            for gpos, (gid, types, objects) in enumerate(groups, 1):
                fam = self.families.get(int(gid))
                if fam is None:
                    continue
                for opos, (ldn, results) in enumerate(objects, 1):
                    key = (bt, rnc, digits_after(ldn, "Label="), digits_after(ldn, "CellID="))
                    if fam != "HSPA":
                        key = key + (digits_after(ldn, "UMTS:"), digits_after(ldn, "Cell ID"), path)
                    pairs = [
                        (tpos, t, value_of(tok))
                        for tpos, (t, tok) in enumerate(zip(types, split_list(results)), 1)
                        if (fam, t) in self.allowed
                    ]
                    yield fam, key, (path, gpos, opos), pairs

    def wide(self, family, days=None):
        """{key: {counter: value}} with the last non-null value of each counter."""
        out = {}
        for fam, key, ordv, pairs in self.keyed_objects(days):
            if fam != family:
                continue
            slot = out.setdefault(key, {})
            for tpos, counter, value in pairs:
                if value is None:
                    continue
                o = ordv + (tpos,)
                if counter not in slot or slot[counter][0] < o:
                    slot[counter] = (o, value)
        return {k: {c: v for c, (_, v) in d.items()} for k, d in out.items()}

    def fragments(self, family):
        out = {}
        for fam, key, ordv, pairs in self.keyed_objects():
            if fam != family:
                continue
            lst = out.setdefault(key, [])
            lst.extend((ordv + (tpos,), c, v) for tpos, c, v in pairs)
        return {k: [(c, v) for _, c, v in sorted(lst, key=lambda x: x[0])] for k, lst in out.items()}
