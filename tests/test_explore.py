"""Jobs that look for structure in logs and texts, compared with plain Python versions."""

import datetime
import ipaddress
import math
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from loglex.operators import byte_ranges, misspellings, passages, site_map
from loglex.operators.access_log import parse_access_log
from loglex.operators.networks import busy_networks
from loglex.operators.phrase_search import search_phrases, write_phrase_index
from loglex.plans import explore

CORPUS = "corpus_file string, line_no bigint, line string"


def rows_of(df):
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len({repr(r) for r in found})
    return sorted(found, key=repr)


def terms(text):
    return [x.lower() for x in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text)]


def request(client="c", path="/", status="200", referer="-"):
    return f'{client} - - [19/Dec/2020:10:00:00 +0000] "GET {path} HTTP/1.1" {status} 1 "{referer}" "agent"'


def states(lines, manifest):
    """Ranges of equal state per file, byte by byte."""
    on_time, late, end = defaultdict(set), defaultdict(set), {f: size for f, size, _ in manifest}
    landed = {f: at for f, _, at in manifest}
    for f, at, line, received in lines:
        span = range(at, at + len(line.encode()) + 1)
        (on_time if f not in landed or received <= landed[f] else late)[f].update(span)
        end[f] = max(end.get(f, 0), span.stop)
    found = []
    for f, stop in end.items():
        of = ["on_time" if b in on_time[f] else "late" if b in late[f] else "missing" for b in range(stop)]
        cuts = [0, *(b for b in range(1, stop) if of[b] != of[b - 1]), stop]
        found += [(f, a, b, of[a]) for a, b in zip(cuts, cuts[1:], strict=False) if b > a]
    return sorted(found, key=repr)


def at(minute):
    return datetime.datetime(2020, 12, 19, 10, minute)


def test_delivery_ranges_grow_with_each_delivery(spark, scratch, monkeypatch):
    monkeypatch.setattr(byte_ranges, "STRETCH", 16)
    lines = [
        ("a", 0, "first é", at(1)), ("a", 9, "second", at(9)), ("a", 9, "second", at(9)), ("a", 16, "x" * 40, at(2)), ("a", 70, "", at(9)),
        ("a", 16, "x" * 40, at(9)), ("b", 5, "unlisted", at(9)), ("c", 0, "late", at(9)), ("c", 0, "late", at(9)),
    ]
    manifest = [("a", 80, at(5)), ("c", 3, at(5)), ("empty", 0, at(5)), ("lost", 7, at(5))]
    files = spark.createDataFrame(manifest, "log_file string, size_bytes bigint, landed_at timestamp_ntz")
    table = spark.createDataFrame(lines, "log_file string, byte_offset bigint, line string, received_at timestamp_ntz")
    assert rows_of(byte_ranges.log_delivery_ranges(table, files)) == states(lines, manifest)
    store = f"{scratch}/ranges"
    for k in (0, 2, 2, 5):  # the third delivery repeats the second
        part = spark.createDataFrame(lines[k : k + 3], table.schema)
        ranges = byte_ranges.stored_ranges(spark, store)
        known = {x[:2] for x in lines[: {0: 0, 2: 3, 5: 5}[k]]}
        if k != 2 or not known:
            fresh = {(r.log_file, r.byte_offset) for r in byte_ranges.undelivered_lines(part, ranges).collect()}
            assert fresh == {x[:2] for x in lines[k : k + 3]} - known
        byte_ranges.add_delivery(spark, store, part, files)
    byte_ranges.add_delivery(spark, store, table, files)
    assert byte_ranges.undelivered_lines(table, byte_ranges.stored_ranges(spark, store)).isEmpty()
    assert rows_of(byte_ranges.delivery_states(byte_ranges.stored_ranges(spark, store), files)) == states(lines, manifest)


def test_delivery_ranges_cover_each_file(spark, data_root):
    found = sorted(rows_of(explore.log_delivery_ranges(spark, f"{data_root}/sf0.001")))
    for before, r in zip([("",), *found], found, strict=False):
        assert r[1] == (before[2] if before[0] == r[0] else 0) and r[2] > r[1] and (before[0] != r[0] or before[3] != r[3])
    assert {r[3] for r in found} >= {"on_time", "late"}


def test_busy_networks_match_a_count_by_step(spark):
    clients = Counter({"10.1.2.3": 30, "10.1.2.4": 9, "10.1.9.9": 9, "10.200.0.1": 9, "2001:DB8::1": 20, "2001:db8:0:0:0:0:0:2": 9, "::ffff:1.2.3.4": 30, "2001:db8:1::": 9})
    clients += Counter({"01.2.3.4": 50, "1.2.3": 50, "1::2::3": 50, "12345::": 50, "::1%eth0": 50, ":::": 50, "-": 50, "1:2:3:4:5:6:7:8::": 50, "::1.2.3.256": 5})
    lines = spark.createDataFrame([(request(c),) for c, n in clients.items() for _ in range(n)], "line string")
    hits, own = Counter(), Counter()
    for c, n in clients.items():
        try:
            hits[ipaddress.ip_network("no zones" if "%" in c else c)] += n
        except ValueError:
            continue
    own, total, want = hits.copy(), sum(hits.values()), []
    for v4, v6 in ((32, 128), (24, 64), (16, 48), (8, 32)):
        up_hits, up_own = Counter(), Counter()
        for net in hits:
            up = net.supernet(new_prefix=v4 if net.version == 4 else v6)
            up_hits[up] += hits[net]
            up_own[up] += own[net]
        hits, own = up_hits, up_own
        for net in hits:
            if 100 * own[net] >= 8 * total:
                digits = f"{int(net.network_address):032x}"
                name = str(net.network_address) if net.version == 4 else ":".join(digits[k : k + 4] for k in range(0, 32, 4))
                want.append((net.version, name, net.prefixlen, hits[net], own[net]))
                own[net] = 0
    assert len(want) > 4 and rows_of(busy_networks(lines, percent=8)) == sorted(want, key=repr)
    assert busy_networks(lines.where("false")).count() == 0


def test_clicks_follow_the_shortest_chain_of_links(spark):
    host = "http://www.example.org"
    links = [(host + "/index.php?x", "/a"), (host + "/a", "/b?q=1"), (host + ":80/index.php#t", "/b"), (host + "/b", "/c"), (host, "/d"), ("http://other.org/a", "/e"), (host + "/lost", "/f"), (host + "/c", "/index.php")]
    lines = spark.createDataFrame([(request(path=p, referer=r),) for r, p in links * 2] + [("",), ("junk",)], "line string")
    want = {"/index.php": 0, "/a": 1, "/b": 1, "/c": 2, "/d": None, "/": None, "/e": None, "/f": None, "/lost": None}
    assert dict(rows_of(site_map.clicks_from_home(lines))) == want
    assert {c for _, c in rows_of(site_map.clicks_from_home(lines, home="/none"))} == {None}


def folded(paths, most):
    """Template of each path, folded from left to right."""
    done = {p: [] for p in paths}
    for k in range(max(p.count("/") for p in paths)):
        values = defaultdict(set)
        for p in paths:
            if k < p.count("/"):
                values[tuple(done[p])].add(p.split("/")[k + 1])
        before = {p: tuple(x) for p, x in done.items()}
        for p in paths:
            if k < p.count("/"):
                done[p].append("*" if len(values[before[p]]) > most else p.split("/")[k + 1])
    return {p: "/" + "/".join(x) for p, x in done.items()}


@pytest.mark.parametrize("most", [2, 50])
def test_url_templates_match_a_fold_of_all_paths(spark, data_root, most):
    lines = spark.read.parquet(f"{data_root}/sf0.001/access_lines.parquet").select("line")
    made_up = [f"/user/{k}/{x}" for k in range(60) for x in ("edit", "", "a/b")] + ["/", "//", "/user", "/*/x", "/user/7/edit?q=/1/2"]
    lines = lines.union(spark.createDataFrame([(request(path=p),) for p in made_up], "line string"))
    log = parse_access_log(lines).where(F.col("path").startswith("/") & F.col("status").rlike("^[23][0-9]{2}$"))
    hits = Counter(r.path.split("?")[0] for r in log.select("path").collect())
    want = defaultdict(lambda: [0, 0])
    for p, template in folded(list(hits), most).items():
        want[template][0] += 1
        want[template][1] += hits[p]
    assert rows_of(site_map.url_templates(lines, most)) == sorted(((t, *n) for t, n in want.items()), key=repr)


def test_phrase_search_matches_a_scan_of_all_lines(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/sf0.001/corpus_lines.parquet")
    phrases = ["the", "End of, chapter", "all rights reserved", "no no", "...", "never-found", "the"]
    lines = lines.select("corpus_file", "line_no", "line").union(spark.createDataFrame([("x", 1, "no no no, NO"), ("x", 2, "no, yes")], CORPUS))
    write_phrase_index(lines, f"{scratch}/index")
    known = [(r.corpus_file, r.line_no, r.line, t) for r in lines.collect() if (t := terms(r.line))]
    mean, want = sum(len(t) for *_, t in known) / len(known), []
    for phrase in dict.fromkeys(phrases):
        p = terms(phrase)
        found = [(f, n, x, len(t), k) for f, n, x, t in known if (k := sum(t[i : i + len(p)] == p for i in range(len(t) - len(p) + 1)) if p else 0)]
        rarity = math.log(1 + (len(known) - len(found) + 0.5) / (len(found) + 0.5))
        scored = sorted((-round(rarity * 2.2 * k / (k + 0.3 + 0.9 * d / mean), 6), f.encode(), n, f, x) for f, n, x, d, k in found)
        want += [(phrase, i, f, n, x, -s) for i, (s, _, n, f, x) in enumerate(scored[:10], 1)]
    got = rows_of(search_phrases(lines, f"{scratch}/index", phrases))
    want.sort(key=repr)
    assert [r[:5] for r in got] == [r[:5] for r in want] and len({r[0] for r in got}) == 3
    assert [r[5] for r in got] == pytest.approx([r[5] for r in want], abs=2e-6)


def common_passages(lines, run=8):
    """All shared passages, from the set of files of each run."""
    files, holders, want = defaultdict(list), defaultdict(set), []
    for f, n, line in sorted(lines):
        files[f] += [(t, n) for t in terms(line)]
    keys = {f: [tuple(t for t, _ in x[k : k + run]) for k in range(len(x) - run + 1)] for f, x in files.items()}
    for f, found in keys.items():
        for k in found:
            holders[k].add(f)
    for f, found in keys.items():
        starts = [k for k, key in enumerate(found) if len(holders[key]) > 1]
        while starts:
            n = next((i for i in range(1, len(starts)) if starts[i] - starts[i - 1] > run), len(starts))
            first, last = starts[0], starts[n - 1] + run - 1
            others = set().union(*(holders[found[k]] for k in starts[:n])) - {f}
            want.append((f, first + 1, last - first + 1, files[f][first][1], files[f][last][1], len(others)))
            starts = starts[n:]
    return sorted(want, key=repr)


@pytest.mark.parametrize("block", [10_000, 9])
def test_shared_passages_match_a_comparison_of_all_runs(spark, data_root, monkeypatch, block):
    monkeypatch.setattr(passages, "BLOCK", block)
    text = "one two three four five six seven eight nine ten"
    rows = [("a", 1, text), ("a", 2, text + " " + text), ("b", 1, "x one TWO three, four"), ("b", 2, ""), ("b", 5, "five six\tseven eight y " + text), ("c", 1, "e " * 30), ("d", 9, "e " * 9), ("f", 1, "alone " * 9)]
    if block == 10_000:
        rows += [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/corpus_lines.parquet").select("corpus_file", "line_no", "line").collect()]
    want = common_passages(rows)
    assert len(want) >= 5 and rows_of(passages.shared_passages(spark.createDataFrame(rows, CORPUS))) == want


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_misspellings_match_a_comparison_with_all_frequent_words(spark, data_root):
    long = "donaudampfschifffahrtsgesellschaft"
    # Made-up slips of a frequent word, a longer one and one at the length where the search changes.
    slips = ["kitchen"] * 300 + ["kitchin", "ktichen", "kitchens!", "itche", "kitch3n", "chicken"] + [long] * 250 + [long[1:-1], long + "ab", long.replace("f", "", 3)]
    slips += ["abcdefghijklmnopqrstuvwx"] * 100 + ["abcdefghijklmnopqrstuvwxyz", "acdefghijklmnopqrstuvw", "kitten"] + ["kitchem"] * 3 + ["kitchem"] * 2
    rows = [("x", k, w) for k, w in enumerate(slips)]
    rows += [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/corpus_lines.parquet").select("corpus_file", "line_no", "line").collect()]
    n = Counter(t for *_, line in rows for t in terms(line) if len(t) >= 5 and not regex.search(r"\p{Nd}", t))
    want = []
    for t in n:
        near = [(d, -n[s], s.encode(), s) for s in n if n[s] >= 100 * n[t] and abs(len(s) - len(t)) < 3 and 0 < (d := distance(t, s)) < 3]
        if near:
            d, _, _, s = min(near)
            want.append((t, s, d, n[t], n[s]))
    assert len(want) > 8
    assert rows_of(misspellings.likely_misspellings(spark.createDataFrame(rows, CORPUS))) == sorted(want, key=repr)
