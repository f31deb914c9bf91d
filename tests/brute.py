"""Plain-Python versions of the capture rules, written independently of the Spark code."""

from __future__ import annotations

import re
from datetime import datetime
from html.parser import HTMLParser

METRIC_COLS = ["punctuality", "cleanliness", "staff_behaviour", "driving", "ac",
               "rest_stop_hygiene", "seat_comfort", "live_tracking"]


class _Links(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.links, self._open = [], None

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        d = dict(attrs)
        self._open = {"href": d.get("href"), "ok": d.get("class") == "route_link" and "href" in d, "text": []}

    def handle_endtag(self, tag):
        if tag == "a" and self._open is not None:
            if self._open["ok"]:
                self.links.append((self._open["href"], "".join(self._open["text"]).strip()))
            self._open = None

    def handle_data(self, data):
        if self._open is not None:
            self._open["text"].append(data)


def route_links(pages):
    out = []
    for page_id, html in pages:
        p = _Links()
        p.feed(html)
        for i, (href, text) in enumerate(p.links, start=1):
            out.append((page_id, i, href, text))
    return out


def category(name):
    rules = [(("Staff behavior", "Staff behaviour"), "Staff_Behaviour"),
             (("Seat / Sleep Comfort", "Seat comfort"), "Seat_comfort"),
             (("Punctuality",), "Punctuality"), (("Cleanliness",), "Cleanliness"), (("Driving",), "Driving"),
             (("AC",), "AC"), (("Rest stop hygiene",), "Rest_stop_hygiene"), (("Live tracking",), "Live_tracking")]
    for needles, target in rules:
        if any(n in name for n in needles):
            return target
    return None


def rating_categories(bus_ids, labels):
    """labels: (bus_id, container_rank, pos, label_text) tuples."""
    names = ["Punctuality", "Cleanliness", "Staff_Behaviour", "Driving", "AC", "Rest_stop_hygiene",
             "Seat_comfort", "Live_tracking"]
    out = {}
    for b in bus_ids:
        mine = [x for x in labels if x[0] == b]
        ranks = [x[1] for x in mine if x[3] is not None and x[3].strip() != ""]
        row = {n: ("N/A", -1) for n in names}
        if ranks:
            first = min(ranks)
            for _, rank, pos, text in mine:
                if rank != first or text is None:
                    continue
                m = re.match(r"^(.+?)\s*\((\d+)\)", text.strip())
                if not m:
                    continue
                cat = category(m.group(1).strip())
                if cat and pos > row[cat][1]:
                    row[cat] = (m.group(2), pos)
        out[b] = tuple(row[n][0] for n in names)
    return out


def declared(header):
    if header is None:
        return None
    m = re.search(r"(\d+)\s+reviews", header.lower())
    return int(m.group(1)) if m else None


def date_text(text):
    s = (text or "").strip()
    for fmt in ("%d %b %Y", "%d %B %Y"):
        try:
            return datetime.strptime(s, fmt).strftime("%m-%d-%Y")
        except ValueError:
            pass
    return s


def stars(aria):
    m = re.search(r"(\d+)\s*star", (aria or "").lower())
    return m.group(1) if m else "0"


def price(*spots):
    for s in spots:
        if s is not None and s.strip() != "":
            return s.strip()
    return ""
