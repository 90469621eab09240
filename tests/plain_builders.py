"""Plain-Python builders of the expected results, written independently of Spark.

They read the Parquet tables with pyarrow and follow the documented rules row
by row: slow, but simple enough to check by eye, which is what an expected
result needs.  Only small tables are fed to them.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

ACCOUNT_FIELDS = ["screen_name", "name", "description", "followers_count", "friends_count", "statuses_count"]
TEXT_FIELDS = {"screen_name", "name", "description"}


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def clean(value):
    """Strip double quotes from both ends, then backslash-n to a space."""
    if value is None:
        return None
    return value.strip('"').replace("\\n", " ")


def sparse(pairs):
    """An ordered dict of the pairs whose value is not None."""
    return {k: v for k, v in pairs if v is not None}


def account_doc(acc: dict) -> dict:
    return sparse((f, clean(acc[f]) if f in TEXT_FIELDS else acc[f]) for f in ACCOUNT_FIELDS)


def json_time(ts: dt.datetime | None):
    if ts is None:
        return None
    text = ts.strftime("%Y-%m-%dT%H:%M:%S")
    if ts.microsecond:
        text += ("." + f"{ts.microsecond:06d}").rstrip("0")
    return text


# --- a small recursive-descent WKT reader -----------------------------------

_TOKEN = re.compile(r"\s*([A-Za-z]+|\(|\)|,|[-+0-9.eE]+)")


def _tokens(text: str) -> list[str]:
    out, pos = [], 0
    text = text.strip()
    while pos < len(text):
        m = _TOKEN.match(text, pos)
        if not m:
            raise ValueError(f"bad WKT near {text[pos:pos + 20]!r}")
        out.append(m.group(1))
        pos = m.end()
    return out


def _number(token: str) -> float:
    return float(Decimal(token).quantize(Decimal("1e-9"), rounding=ROUND_HALF_UP))


class _Reader:
    def __init__(self, text: str):
        self.t = _tokens(text)
        self.i = 0

    def peek(self):
        return self.t[self.i] if self.i < len(self.t) else None

    def take(self, expected=None):
        tok = self.t[self.i]
        if expected is not None and tok != expected:
            raise ValueError(f"expected {expected}, got {tok}")
        self.i += 1
        return tok

    def position(self):
        nums = []
        while self.peek() not in (",", ")", None):
            nums.append(_number(self.take()))
        return nums

    def positions(self):
        # MULTIPOINT members may or may not have their own parentheses.
        self.take("(")
        out = []
        while True:
            if self.peek() == "(":
                self.take("(")
                out.append(self.position())
                self.take(")")
            else:
                out.append(self.position())
            if self.peek() == ",":
                self.take(",")
                continue
            self.take(")")
            return out

    def nested(self, depth):
        if depth == 1:
            return self.positions()
        self.take("(")
        out = [self.nested(depth - 1)]
        while self.peek() == ",":
            self.take(",")
            out.append(self.nested(depth - 1))
        self.take(")")
        return out

    def geometry(self):
        kw = self.take().upper()
        while self.peek() and self.peek().upper() in ("Z", "M", "ZM"):
            self.take()
        if kw.endswith("ZM") and kw not in GEO_TYPES:
            kw = kw[:-2]
        elif kw.endswith(("Z", "M")) and kw not in GEO_TYPES:
            kw = kw[:-1]
        if kw == "GEOMETRYCOLLECTION":
            self.take("(")
            members = [self.geometry()]
            while self.peek() == ",":
                self.take(",")
                members.append(self.geometry())
            self.take(")")
            return {"type": "GeometryCollection", "geometries": members}
        if kw == "POINT":
            self.take("(")
            coords = self.position()
            self.take(")")
        else:
            coords = self.nested(DEPTH[kw])
        return {"type": GEO_TYPES[kw], "coordinates": coords}


GEO_TYPES = {
    "POINT": "Point",
    "LINESTRING": "LineString",
    "POLYGON": "Polygon",
    "MULTIPOINT": "MultiPoint",
    "MULTILINESTRING": "MultiLineString",
    "MULTIPOLYGON": "MultiPolygon",
}
DEPTH = {"LINESTRING": 1, "MULTIPOINT": 1, "POLYGON": 2, "MULTILINESTRING": 2, "MULTIPOLYGON": 3}


def wkt_geojson(text: str | None):
    if text is None:
        return None
    return _Reader(text).geometry()


# --- documents ---------------------------------------------------------------


def build_documents(folder: str, any_root_parent: bool = False) -> list[tuple[str, dict]]:
    """(tweet_id, document) for every post row, times country and parent matches."""
    accounts = {a["id"]: account_doc(a) for a in rows(folder, "accounts")}
    hashtag_values = {h["id"]: h["value"] for h in rows(folder, "hashtags")}
    countries = defaultdict(list)
    for c in rows(folder, "countries"):
        countries[c["id"]].append(c)

    mentions = defaultdict(dict)
    for m in rows(folder, "tweet_mentions"):
        if m["account_id"] in accounts:
            doc = accounts[m["account_id"]]
            mentions[m["tweet_id"]][json.dumps(doc, sort_keys=True)] = doc
    hashtags = defaultdict(set)
    seen_tagged = set()
    for h in rows(folder, "tweet_hashtags"):
        if h["hashtag_id"] in hashtag_values:
            hashtags[h["tweet_id"]].add(hashtag_values[h["hashtag_id"]])
            seen_tagged.add(h["tweet_id"])

    tweets = rows(folder, "tweets")

    def post_docs(t):
        base = [
            ("content", clean(t["content"])),
            ("author", accounts.get(t["author_id"]) if t["author_id"] is not None else None),
            ("hashtags", sorted(hashtags[t["id"]], key=lambda v: (v is None, v or "")) if t["id"] in seen_tagged else None),
            ("mentions", list(mentions[t["id"]].values()) if t["id"] in mentions else None),
            ("location", wkt_geojson(t["location"])),
            ("retweet_count", t["retweet_count"]),
            ("favorite_count", t["favorite_count"]),
            ("happended_at", json_time(t["happended_at"])),
        ]
        matches = countries.get(t["country_id"], []) if t["country_id"] is not None else []
        for c in matches or [None]:
            extra = [("country_code", c["code"]), ("country_name", c["name"])] if c else []
            yield sparse(base + extra)

    roots = defaultdict(list)
    for t in tweets:
        if t["parent_id"] is None:
            eligible = any_root_parent or (t["id"] in mentions and t["id"] in seen_tagged)
            if eligible:
                roots[t["id"]].extend(post_docs(t))

    out = []
    for t in tweets:
        parents = roots.get(t["parent_id"], []) if t["parent_id"] is not None else []
        for doc in post_docs(t):
            for parent in parents or [None]:
                full = doc if parent is None else {**doc, "parent": parent}
                out.append((t["id"], full))
    return out


def canonical(doc) -> str:
    """JSON text with hashtags and mentions as sorted sets and coordinates as floats."""

    def norm(value, key=None):
        if isinstance(value, dict):
            return {k: norm(v, k) for k, v in value.items()}
        if isinstance(value, list):
            items = [norm(v) for v in value]
            if key in ("hashtags", "mentions"):
                return sorted(items, key=lambda v: json.dumps(v, sort_keys=True))
            return items
        if isinstance(value, (int, float)) and not isinstance(value, bool) and key is None:
            return float(value)
        return value

    return json.dumps(norm(doc), sort_keys=True, ensure_ascii=False)
