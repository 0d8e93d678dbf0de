"""Results pages against a DOM walk with the standard-library parser; Elo against a plain loop."""

import math
import re
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from touchline.plans import JOBS
from touchline.sources.tables import table_path

SCORE = re.compile(r"([0-9]+)\s*[-–]\s*([0-9]+)")
VOID = {"br", "img", "meta", "link", "input", "hr"}


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = []  # (classes, parent index, text pieces)
        self.stack = []

    def handle_starttag(self, tag, attrs):
        classes = dict(attrs).get("class") or ""
        self.nodes.append({"classes": classes.split(), "parent": self.stack[-1] if self.stack else None,
                           "texts": [], "order": len(self.nodes)})
        if tag not in VOID:
            self.stack.append(len(self.nodes) - 1)

    def handle_endtag(self, tag):
        if tag not in VOID and self.stack:
            self.stack.pop()

    def handle_data(self, data):
        for i in self.stack:
            self.nodes[i]["texts"].append(data)


def _inside(nodes, i, ancestor):
    p = nodes[i]["parent"]
    while p is not None:
        if p == ancestor:
            return True
        p = nodes[p]["parent"]
    return False


def brute_force(html: str, limit: int = 100):
    t = _Tree()
    t.feed(html)
    nodes = t.nodes
    rows = []
    for i, n in enumerate(nodes):
        if "event__match" not in n["classes"]:
            continue
        inner = [j for j in range(i + 1, len(nodes)) if _inside(nodes, j, i)]
        home = [j for j in inner if "event__participant--home" in nodes[j]["classes"]]
        away = [j for j in inner if "event__participant--away" in nodes[j]["classes"]]
        m = SCORE.search(" | ".join(x.strip() for x in n["texts"] if x.strip()))
        if not (home and away and m):
            continue
        labels = [j for j in range(i) if {"date", "event__time"} & set(nodes[j]["classes"])]
        label, h, a = ("".join(x.strip() for x in nodes[j]["texts"]) if j is not None else "unknown" for j in (labels[-1] if labels else None, home[0], away[0]))
        rows.append((label, f"{h} {m.group(1)}-{m.group(2)} {a}"))
    rows = rows[:limit]
    for n in nodes:
        if len(rows) >= limit:
            break
        if "scoreboard" in n["classes"]:
            rows.append(("unknown", " | ".join(x.strip() for x in n["texts"] if x.strip())))
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_results_match_a_dom_walk(spark, folder):
    import os
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {}
    for r in JOBS["extract_page_results"](spark, data_dir).collect():
        got.setdefault(r.page_id, []).append((r.row_no, r.date_label, r.scoreline))
    pages = pq.read_table(table_path(data_dir, "result_pages")).to_pylist()
    for page in pages:
        want = brute_force(page["html"])
        have = [(lab, line) for _, lab, line in sorted(got.get(page["page_id"], []))]
        assert have == want, page["page_id"]


def test_nested_blocks_and_pieces(spark):
    """Made-up pages: list items as blocks, names with tags inside, digits next to each other, boards with several parts."""
    from touchline.sources.pages import extract_page_results
    block = ('<li class="x event__match"><span class="event__time">12.05. <b>18:00</b></span><div class="event__participant--home"><i>Ober</i> hausen</div>'
             '<div><div class="event__participant--away big">Nord<br>heim</div></div><em>1</em><div class="event__score">2 - 1</div></li>')
    pages = [(1, f'<p class="date">Mai</p><ul>{block}{block}</ul>'), (2, '<div class="event__match"><div class="event__participant--home">A</div>1-0</div>'),
             (3, '<div class="scoreboard"><div><div>A</div></div>3<br>-<div>1</div><div>B &amp; C</div></div><div class="scoreboards">x</div>'), (4, None), (5, "")]
    frame = spark.createDataFrame([(k, None, html) for k, html in pages], "page_id bigint, fetched_at timestamp_ntz, html string")
    found = [tuple(r) for r in extract_page_results(frame).orderBy("page_id", "row_no").collect()]
    assert found == [(1, 1, "Mai", "Oberhausen 2-1 Nordheim"), (1, 2, "12.05.18:00", "Oberhausen 2-1 Nordheim"), (3, 1, "unknown", "A | 3 | - | 1 | B & C")]


def test_elo_matches_a_plain_loop(spark, sf001):
    hist = sorted(pq.read_table(table_path(sf001, "match_results")).to_pylist(),
                  key=lambda r: (r["match_date"], r["match_id"]))
    seen, ratings, want = set(), {}, {}
    for r in hist:
        if r["home_score"] is None or r["away_score"] is None or r["match_id"] in seen:
            continue
        seen.add(r["match_id"])
        rh, ra = ratings.get(r["home_team"], 1500.0), ratings.get(r["away_team"], 1500.0)
        e = 1 / (1 + math.pow(10, -(rh + 100 - ra) / 400))
        s = 1.0 if r["home_score"] > r["away_score"] else 0.5 if r["home_score"] == r["away_score"] else 0.0
        ratings[r["home_team"]], ratings[r["away_team"]] = rh + 20 * (s - e), ra - 20 * (s - e)
        want[r["match_id"]] = (rh, ra, e)
    got = {r.match_id: (r.home_elo_pre, r.away_elo_pre, r.expected_home)
           for r in JOBS["elo_ratings"](spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)
    sweep = JOBS["elo_parameter_sweep"](spark, sf001).filter("k = 20 AND home_adv = 100").collect()
    assert {r.team: r.final_elo for r in sweep} == pytest.approx(ratings, abs=1e-9)
    assert sum(ratings.values()) == pytest.approx(1500.0 * len(ratings))
