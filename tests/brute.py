"""A slow, direct re-statement of the flattening rules, used as a test oracle.

It walks each document with the standard-library parser, one report at a
time, and applies the rules in the plainest way: dictionaries, loops, no
Spark.  Tests compare the Spark jobs against it on small tables.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

LEGAL = re.compile(r"^[^\W\d][\w\-]*$")
TRUNCATED = [
    "batterycharging", "comments", "country", "device_identifier", "imei_2", "imei_3",
    "oppo_device_imeicache_1", "oppo_device_imeicache_2", "persist_sys_show_device_imei_1",
    "persist_sys_updater_imei_1", "persist_sys_updater_imei_2", "r_counter", "r_country",
    "r_erasure", "r_esim", "r_fmip", "r_frp", "r_location", "r_mdm", "r_place", "r_process",
    "r_region", "r_workstation", "ro_config_hw_imei_sv_enable_1",
    "ro_config_hw_imei_sv_show_two_2", "ro_imei_match_status_3", "ro_product_imeisv_3",
    "technician_name",
]


class _Dtd(Exception):
    pass


class _Builder(ET.TreeBuilder):
    def doctype(self, *args):
        raise _Dtd()


def read(text):
    if text is None:
        return "null", None
    if text == "":
        return "empty", None
    p = ET.XMLParser(target=_Builder())
    try:
        p.feed(text)
        return None, p.close()
    except _Dtd:
        return "dtd", None
    except ET.ParseError:
        return "malformed", None


def rename(el):
    name = el.get("name")
    if el.tag not in ("entry", "entries") or name is None:
        return el.tag
    s = name.replace(" ", "_").replace(".", "_")
    if s[:1].isdigit():
        s = s[2:] + s[:2][::-1]
    return s if s and LEGAL.match(s) else el.tag


def leaves_of(report):
    """(leaf_pos, renamed path, tag path, names, parent preorder, value)."""
    out = []
    counter = [0]

    def walk(el, path, tags, names, el_pos):
        for child in el:
            counter[0] += 1
            pos = counter[0]
            p = path + [rename(child)]
            t = tags + [child.tag]
            n = names + [child.get("name")]
            if len(child):
                walk(child, p, t, n, pos)
            else:
                out.append((len(out) + 1, p, t, n, el_pos, child.text, pos))

    walk(report, [], [], [], 0)
    return out


def items_of(report, container):
    """Item elements of a list container, document order, all containers."""
    found = []
    for data in report:
        if rename(data) != "wipe_data":
            continue
        for rep in data:
            if rename(rep) != container[0]:
                continue
            for cont in rep:
                if rename(cont) == container[1]:
                    found.extend(list(cont))
    return found


def sections_of(report):
    """Resolved section dicts and item dict lists of one report."""
    leaves = leaves_of(report)
    er_items = items_of(report, ("wipe_erasure_report", "erasures"))
    dk_items = items_of(report, ("wipe_hardware_report", "disks"))
    # map item element identity -> ordinal
    preorder = {}
    counter = [0]

    def number(el):
        for c in el:
            counter[0] += 1
            preorder[id(c)] = counter[0]
            number(c)

    number(report)
    er_ord = {preorder[id(e)]: i + 1 for i, e in enumerate(er_items)}
    dk_ord = {preorder[id(e)]: i + 1 for i, e in enumerate(dk_items)}
    groups = {}
    kept_rows = []
    # ancestors preorder per leaf: rebuild via a second walk
    anc_of = {}

    def walk(el, chain):
        for c in el:
            ch = chain + [preorder[id(c)]]
            if len(c):
                walk(c, ch)
            else:
                anc_of[preorder[id(c)]] = ch

    walk(report, [])
    for leaf_pos, path, _, _, parent, value, node in leaves:
        d = len(path)
        anc = anc_of[node]
        sec = None
        if d >= 3 and path[0] == "wipe_data" and path[1] == "description":
            sec, start = "description", 2
        elif d >= 5 and path[0] == "wipe_data" and path[1] == "wipe_hardware_report" and path[2] == "disks":
            sec, start = "disk", 4
        elif d >= 3 and path[0] == "wipe_data" and path[1] == "wipe_hardware_report" and path[2] != "disks":
            sec, start = "hardware", 2
        elif d >= 3 and path[0] == "wipe_data" and path[1] == "wipe_software_report":
            sec, start = "software", 2
        elif d >= 5 and path[0] == "wipe_data" and path[1] == "wipe_erasure_report" and path[2] == "erasures":
            sec, start = "erasure", 4
        elif d >= 2 and path[0] == "user_data":
            sec, start = "user_data", 1
        if sec is None:
            continue
        item = 0
        if sec == "erasure":
            item = er_ord[anc[3]]
        elif sec == "disk":
            item = dk_ord[anc[3]]
        key = (sec + "." + ".".join(path[start:])).lower()
        par = 0 if d - 1 == start else anc[d - 2]
        kept_rows.append((leaf_pos, sec, item, key, value))
        groups.setdefault((sec, item, key), []).append((leaf_pos, par, value))
    resolved = {}
    for (sec, item, key), rows in groups.items():
        first_parent = min(r[1] for r in rows)
        winner = max((r for r in rows if r[1] == first_parent), key=lambda r: r[0])
        resolved[(sec, item, key)] = (winner[2], min(r[0] for r in rows))

    def section(sec, item=0):
        entries = sorted(((fp, k, v) for (s, i, k), (v, fp) in resolved.items() if s == sec and i == item))
        return {k: v for _, k, v in entries}

    return {
        "description": section("description"),
        "hardware": section("hardware"),
        "software": section("software"),
        "user_data": section("user_data"),
        "erasures": [section("erasure", i + 1) for i in range(len(er_items))],
        "disks": [section("disk", i + 1) for i in range(len(dk_items))],
        "kept": kept_rows,
        "resolved": resolved,
        "leaves": leaves,
    }


def disk_fields(erasure, disks):
    if len(disks) == 0:
        return {}
    if len(disks) == 1:
        return dict(disks[0])
    if "erasure.target.type" not in erasure:
        return {}
    out = {}
    for d in disks:
        if "disk.type" in d and d["disk.type"] == erasure["erasure.target.type"]:
            out.update(d)
    return out


def records_of_report(nested):
    recs = []
    for e in nested["erasures"]:
        f = dict(e)
        f.update(nested["description"])
        f.update(nested["hardware"])
        f.update(disk_fields(e, nested["disks"]))
        f.update(nested["software"])
        f.update(nested["user_data"])
        recs.append(f)
    return recs


def reports_of(source_id, text):
    reason, root = read(text)
    if reason:
        return reason, []
    return None, [(source_id, pos, r) for pos, r in enumerate((c for c in root if c.tag == "report"), 1)]


def all_records(docs):
    """docs: iterable of (source_id, text). Returns records in record order:
    list of ((source_id, report_pos, erasure_pos), fields)."""
    out = []
    for sid, text in docs:
        _, reps = reports_of(sid, text)
        for _, pos, rep in reps:
            nested = sections_of(rep)
            for epos, f in enumerate(records_of_report(nested), 1):
                out.append(((sid, pos, epos), f))
    out.sort(key=lambda r: r[0])
    return out


def distinct(records):
    seen = set()
    out = []
    for key, f in records:
        c = frozenset((k, v) for k, v in f.items() if v is not None)
        if c in seen:
            continue
        seen.add(c)
        out.append((key, f))
    return out


def clean(records):
    out = []
    for key, f in distinct(records):
        if f.get("description.document_id") is None:
            continue
        g = {}
        for k, v in f.items():
            if v is not None and k.startswith("user_data.fields.") and k[len("user_data.fields."):] in TRUNCATED:
                v = v[:4000]
            g[k] = v
        out.append((key, g))
    return out


def columns(records):
    cols = {}
    for _, f in records:
        for k in f:
            if k not in cols:
                cols[k] = len(cols) + 1
    return cols
