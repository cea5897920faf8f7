"""Plain-Python restatement of the parsing and routing rules, for checking.

Written independently of the Spark code: it decodes each value with Python's
json module and applies the rules row by row. Only suitable for small inputs.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

JSON_WS = " \t\n\r"
PROGRAMMING = {"Computer programming", "Big Data", "Machine Learning", "Python", "Java",
               "Web Development"}
STATES = {
    "AK": "Alaska", "AL": "Alabama", "AR": "Arkansas", "AZ": "Arizona", "CA": "California",
    "CO": "Colorado", "CT": "Connecticut", "DC": "District of Columbia", "DE": "Delaware",
    "FL": "Florida", "GA": "Georgia", "HI": "Hawaii", "IA": "Iowa", "ID": "Idaho",
    "IL": "Illinois", "IN": "Indiana", "KS": "Kansas", "KY": "Kentucky", "LA": "Louisiana",
    "MA": "Massachusetts", "MD": "Maryland", "ME": "Maine", "MI": "Michigan",
    "MN": "Minnesota", "MO": "Missouri", "MS": "Mississippi", "MT": "Montana",
    "NC": "North Carolina", "ND": "North Dakota", "NE": "Nebraska", "NH": "New Hampshire",
    "NJ": "New Jersey", "NM": "New Mexico", "NV": "Nevada", "NY": "New York", "OH": "Ohio",
    "OK": "Oklahoma", "OR": "Oregon", "PA": "Pennsylvania", "RI": "Rhode Island",
    "SC": "South Carolina", "SD": "South Dakota", "TN": "Tennessee", "TX": "Texas",
    "UT": "Utah", "VA": "Virginia", "VT": "Vermont", "WA": "Washington", "WI": "Wisconsin",
    "WV": "West Virginia", "WY": "Wyoming", "GU": "Guam", "VI": "Virgin Islands",
    "PR": "Puerto Rico", "AE": "Armed forces - Europe", "AA": "Armed forces - America",
    "AP": "Armed forces - Pacific",
}


def _reject_constant(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(parse_constant=_reject_constant)


def document(value):
    """The leading JSON object of a value, or None."""
    if value is None:
        return None
    text = value.lstrip(JSON_WS)
    if not text.startswith("{"):
        return None
    try:
        obj, _ = _DECODER.raw_decode(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return json.dumps(v)


def field(doc, parent, name):
    p = doc.get(parent)
    if not isinstance(p, dict):
        return None
    return as_text(p.get(name))


def event_time_ms(doc):
    ev = doc.get("event")
    if not isinstance(ev, dict):
        return None
    t = ev.get("time")
    if isinstance(t, bool) or t is None:
        return None
    if isinstance(t, int):
        return t if -2**63 <= t < 2**63 else None
    if isinstance(t, str):
        m = re.fullmatch(r"[ \t\n\r\f\v]*(-?[0-9]+)[ \t\n\r\f\v]*", t)
        if m:
            n = int(m.group(1))
            return n if -2**63 <= n < 2**63 else None
    return None


def topic_names(doc):
    g = doc.get("group")
    if not isinstance(g, dict):
        return None
    ts = g.get("group_topics")
    if not isinstance(ts, list) or not all(isinstance(t, dict) for t in ts):
        return None
    return [as_text(t.get("topic_name")) for t in ts]


def parse(value):
    doc = document(value)
    if doc is None:
        return {"has_document": False}
    out = {"has_document": True,
           "event_name": field(doc, "event", "event_name"),
           "event_id": field(doc, "event", "event_id"),
           "event_time_ms": event_time_ms(doc),
           "topic_names": topic_names(doc)}
    for f in ["group_city", "group_country", "group_id", "group_name", "group_state"]:
        out[f] = field(doc, "group", f)
    return out


def time_text(ms):
    dt = datetime.fromtimestamp(ms // 1000, tz=timezone.utc)
    return dt.strftime("%a %b %d %H:%M:%S UTC %Y")


def is_us(p):
    return p.get("group_country") is not None and p["group_country"].lower() == "us"


def complete(p):
    return p["has_document"] and all(p.get(k) is not None for k in [
        "event_name", "event_id", "event_time_ms", "group_city", "group_country", "group_id",
        "group_name"])


def us_row(p):
    if not (complete(p) and is_us(p) and p["group_state"] is not None):
        return None
    return ((p["event_name"], p["event_id"], time_text(p["event_time_ms"])), p["group_city"],
            p["group_country"], p["group_id"], p["group_name"], STATES.get(p["group_state"]))


def programming_row(p):
    if not complete(p) or p["topic_names"] is None:
        return None
    if is_us(p) and p["group_state"] is None:
        return None
    if not any(t in PROGRAMMING for t in p["topic_names"]):
        return None
    state = STATES.get(p["group_state"]) if is_us(p) else ""
    return ((p["event_name"], p["event_id"], time_text(p["event_time_ms"])), p["topic_names"],
            p["group_city"], p["group_country"], p["group_id"], p["group_name"], state)


def json_kind(v, present=True):
    if not present:
        return "absent"
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, str):
        return "string"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, dict):
        return "object"
    return "array"


def document_types(value):
    """(field, json type) for the tracked fields of a document, or None."""
    doc = document_with_floats(value)
    if doc is None:
        return None
    out = []
    for parent in ["event", "group"]:
        out.append((parent, json_kind(doc.get(parent), parent in doc)))
    children = {"event": ["event_name", "event_id", "time"],
                "group": ["group_city", "group_country", "group_id", "group_name", "group_state",
                          "group_topics"]}
    for parent, keys in children.items():
        node = doc.get(parent)
        for k in keys:
            if isinstance(node, dict):
                out.append((f"{parent}.{k}", json_kind(node.get(k), k in node)))
            else:
                out.append((f"{parent}.{k}", "absent"))
    return out


class _Float(float):
    pass


_FLOAT_DECODER = json.JSONDecoder(parse_constant=_reject_constant, parse_float=_Float)


def document_with_floats(value):
    """Like document(), keeping 1.0 a float rather than folding it into an integer."""
    if value is None:
        return None
    text = value.lstrip(JSON_WS)
    if not text.startswith("{"):
        return None
    try:
        obj, _ = _FLOAT_DECODER.raw_decode(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def rsvp(value):
    """(rsvp_id, response, guests) of a document when rsvp_id is a JSON integer."""
    doc = document(value)
    if doc is None:
        return None
    rid = doc.get("rsvp_id")
    if not isinstance(rid, int) or isinstance(rid, bool):
        return None
    g = doc.get("guests")
    guests = g if isinstance(g, int) and not isinstance(g, bool) else None
    resp = doc.get("response")
    return rid, as_text(resp), guests
