"""Corpus operators against plain Python over small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from panelforge.llm import decontamination, html_text, mixing, quality_model, quality_rules, sharding, urls, warc

ODD_TEXTS = [None, "", " \n\t", "a", "x" * 5000, "ä ö b c", "a b\x0bc\x0cd\re"]


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_text_facts_equal_plain_counts(spark, prose):
    line = prose(3, 12)
    texts = [*ODD_TEXTS, f"{line}\n{line}\nq\n{line}", "a b " * 30, f"{prose(4, 40)} {line} {prose(5, 9)} {line}", prose(6, 4000), "## | <a> $5\n \n \n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        w = _words(text)
        windows = [tuple(w[k : k + 8]) for k in range(len(w) - 7)]
        twice = {k for k, n in Counter(windows).items() if n > 1}
        covered = {k + j for k, x in enumerate(windows) if x in twice for j in range(8)}
        lines = [x for x in (text or "").split("\n") if _words(x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert not (r.kept and (want[0] < 20 or 100 * want[4] > 30 * want[0]))
    assert quality_rules.judge_quality(docs.limit(0)).count() == 0


def test_rules_run_in_order_of_rejections_per_cost(spark):
    from pyspark.sql import functions as F

    sample = spark.range(1000)
    rules = [quality_rules.Rule("never", lambda: F.col("id") < 0), quality_rules.Rule("most", lambda: F.col("id") > 10)]
    assert [r.name for r in quality_rules.order_rules(sample, rules)] == ["most", "never"]


def test_shards_are_even_gapless_and_keep_small_groups_together(spark, prose):
    copies = prose(1, 50)
    texts = [*ODD_TEXTS, *(prose(i, 1 + i % 90) for i in range(3000)), *[copies] * 1500, *[prose(2, 30)] * 3]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    rows = sharding.shard_by_bytes(docs, 16).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    size, slots, groups = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        groups[texts[r.doc_id]].add(r.shard)
    assert set(size) == set(range(16))
    assert max(size.values()) - min(size.values()) < 0.08 * sum(size.values()) / 16 + 5001
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(groups[prose(2, 30)]) == 1
    assert len(groups[copies]) > 1
    assert sharding.shard_by_bytes(docs.limit(0), 16).count() == 0


def test_overfull_ranges_are_split_by_text(spark, prose):
    """Pairs of equal texts stay together, whatever the input's columns are called."""
    texts = [t for i in range(3000) for t in [prose(i, 8)] * 2] + [prose(9999, 60)] * 3000
    docs = spark.createDataFrame([(i, t, i, "k", "S") for i, t in enumerate(texts)], "doc_id long, text string, _row long, _key string, Size string")
    rows = sharding.shard_by_bytes(docs, 16, ranges_per_shard=2, bytes_per_piece=20_000).collect()
    shards = defaultdict(set)
    for r in rows:
        shards[texts[r.doc_id]].add(r.shard)
        assert (r["_row"], r["_key"], r["size"]) == (r.doc_id, "k", len(texts[r.doc_id]) + 1)
    assert len(rows) == len(texts) and len(shards.pop(prose(9999, 60))) > 1
    assert {len(s) for s in shards.values()} == {1}


@pytest.mark.parametrize("seed", range(8))
def test_budget_is_met_with_the_documents_there_are(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.choice(np.arange(1, 3000), 1 + seed * 40, replace=False)
    counts = rng.integers(1, 50, len(lengths))
    total = int((lengths * counts).sum())
    for budget in (0, 1, total // 3, total // 2 + 7, total):
        taken = mixing.fit_budget(lengths, counts, budget)
        assert (0 <= taken).all() and (taken <= counts).all()
        reached = int((taken * lengths).sum())
        assert reached <= budget
        if seed > 1:
            assert budget - reached <= (1 if budget > lengths.min() else lengths.min())


def test_sources_near_their_targets(spark, prose):
    rows = [(i, prose(i, 1 + i % 37), s) for i, s in enumerate(["b"] * 50 + ["a"] * 400 + [None] * 200 + ["c"] * 90)]
    rows += [(900, None, "a"), (901, "", None), (902, "w", "empty"), (902, "w", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    taken, total = Counter(), sum(r["size"] for r in got)
    for r in got:
        assert r["size"] == len(_words(dict((a, b) for a, b, _ in rows)[r.doc_id]))
        assert r.taken in (0, r["size"], 2 * r["size"], 3 * r["size"])
        taken[r.source] += r.taken
    target = {r.source: r.target for r in got}
    assert sum(target.values()) == pytest.approx(total)
    assert all(abs(taken[s] - t) <= 2 for s, t in target.items())
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert Counter((r.doc_id, r.taken) for r in again) == Counter((r.doc_id, r.taken) for r in got)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_capped_sources_pass_their_excess_on():
    assert mixing.source_targets([10, 60, 130], [5, 2, 1], 3) == pytest.approx([30, 340 / 3, 170 / 3])


def test_leaks_are_found_at_any_place_and_clean_texts_left_alone(spark, prose):
    items = [(i, prose(1000 + i, 15 + 3 * i)) for i in range(12)] + [(50, "Two words"), (51, None), (52, ""), (None, "x y z")]
    changed = items[9][1].split()
    changed[0], changed[-1] = "other", "word"
    docs = [(i, f"{prose(i, 7 * i)} {items[i][1].upper()}! {prose(50 + i, 20)}") for i in range(8)]
    docs += [(20, " ".join(changed)), (21, prose(7, 5000)), (22, None), (23, "two WORDS."), (24, items[10][1][: len(items[10][1]) // 2])]
    docs += [(25, f"{items[1][1]} {items[2][1]} {items[1][1]}")] * 2
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(frame, bench).collect()}
    assert got == {(i, i) for i in range(8)} | {(20, 9), (23, 50), (25, 1), (25, 2)}
    in_blocks = decontamination.find_leaks(frame, bench, decontamination.LeakSettings(block_shingles=40))
    assert {(r.doc_id, r.item_id) for r in in_blocks.collect()} == got
    assert decontamination.find_leaks(frame, bench.limit(0)).count() == 0
    assert decontamination.find_leaks(frame.limit(0), bench).count() == 0


def test_archives_give_every_payload_back(spark, tmp_path, prose):
    big = "<p>" + prose(1, 30_000)
    tricky = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nWARC/1.1"
    bodies = [None, "", big, tricky, big, "<b>ä€</b>", "WARC/1.1", "\r\n\r\n", "x" * 65_536]
    pages = [(i, f"http://a.b/{i}\r\nX: y WARC/1.1", b) for i, b in enumerate(bodies)] + [(5, None, bodies[5])]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    for compression in ("gzip", "none"):
        path = str(tmp_path / compression)
        warc.write_warc(frame.repartition(3), path, compression=compression)
        got = warc.read_payload_digests(spark, path).collect()
        first = {}
        for i, _, b in pages:
            first.setdefault(b or "", i)
        want = []
        for i, _, b in pages:
            data, origin = (b or "").encode(), first[b or ""]
            digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
            want.append((i, len(data), digest, "response" if i == origin else "revisit", None if i == origin else origin))
        assert Counter(map(tuple, got)) == Counter(want)
        chunks = warc.read_chunks(spark, path).where("page_id = 2").orderBy("chunk").collect()
        assert b"".join(c.body for c in chunks).decode() == big and len(chunks) > 2
    warc.write_warc(frame.limit(0), str(tmp_path / "none-at-all"))
    assert warc.read_payload_digests(spark, str(tmp_path / "none-at-all")).count() == 0


def test_archives_follow_the_format(spark, tmp_path, prose):
    """Read by the format's own rules: version line, headers, a block of the stated length, two empty lines."""
    bodies = [prose(1, 30_000), "short", "", "a WARC/1.1 b"]
    frame = spark.createDataFrame(list(enumerate(bodies)), "page_id long, html string").selectExpr("*", "concat('http://a.b/', page_id) AS url")
    warc.write_warc(frame.coalesce(1), str(tmp_path / "plain"), compression="none")
    payloads, totals = defaultdict(bytes), {}
    for file in (tmp_path / "plain").glob("part-*"):
        data = file.read_bytes()
        while data:
            head, _, data = data.partition(b"\r\n\r\n")
            version, *lines = head.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            size = int(fields["Content-Length"])
            block, data = data[:size], data[size:]
            assert version == "WARC/1.1" and len(block) == size and data.startswith(b"\r\n\r\n")
            data = data[4:]
            record = fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"])
            assert (fields["WARC-Type"] == "continuation") == ("WARC-Segment-Origin-ID" in fields)
            payloads[record] += block
            if "WARC-Segment-Total-Length" in fields:
                totals[record] = int(fields["WARC-Segment-Total-Length"])
    assert sorted(p.partition(b"\r\n\r\n")[2].decode() for p in payloads.values()) == sorted(bodies)
    assert len(totals) == 2 and all(len(payloads[r]) == n for r, n in totals.items())


def test_pages_render_by_block_list_and_table():
    page = """<html><head><title>T</title><style>p{}</style></head><body><h1>Head  line</h1><p>One <b>two</b>
    three<p hidden>gone<p style="display: none">gone<p>a&amp;b<br>c<ul><li>x<li>y<ol start=3><li>z</ol></ul>
    <table><tr><th>Name<th>N<tr><td>Ann<td>1<tr><td>Bo<td>22</table><script>var x="</p>"</script><pre>a
  b</pre>end"""
    assert html_text.render(page) == (
        "Head line\n\nOne two three\n\na&b\nc\n\n- x\n- y\n  3. z\n\nName  N\nAnn   1\nBo    22\n\na\n  b\n\nend"
    )


def test_odd_pages_have_a_text(spark):
    pages = [None, "", "<", "a < b", "<p", "</p></div>x", "<div>" * 5000 + "deep", "<!-- open", "<a title='>'>t</a>", "<td>c</td>", "<li>", "&#0;&bogus;"]
    frame = spark.createDataFrame([(i, p, "t") for i, p in enumerate(pages)], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in html_text.extract_text(frame).collect()}
    assert [got[i] for i in (0, 1, 3, 5, 6, 7, 8, 9, 10)] == ["", "", "a < b", "x", "deep", "", "t", "c", ""]
    assert len(got) == len(pages) and html_text.extract_text(frame.limit(0)).count() == 0


def test_deep_and_broken_pages_render_whole():
    assert html_text.render("<table><tr><td>" * 3000 + "deep") == "deep"
    assert html_text.render("<div hidden>" + "<b>" * 3000 + "hidden") == ""
    assert html_text.render("<title>T</title><p title='a>b'>one</p><a title=\"open>two</a> <b>three") == "one\n\ntwo three"
    wide = html_text.render("<table><tr><td>" + "w" * 5000 + "<td>x" + "<tr><td>a<td>b" * 500)
    assert wide.count("b") == 500 and len(wide) < 10_000


def test_hidden_parts_stay_hidden_at_any_depth():
    for depth in (0, 250, 255, 256, 257, 5000):
        page = "<div>" * depth + "<div hidden>no<b>no</b>no<i>no</i>no</div>yes" + "</div>" * depth + "<p>end"
        assert html_text.render(page).split() == ["yes", "end"], depth
    for page in ("<p><table><td>" + "<b>" * 50_000 + "<h1>x" * 50_000, "<i><td>" + "<b>" * 50_000 + "</i>" * 50_000, "<blockquote>x" * 20_000):
        assert len(html_text.render(page)) < 3_000_000


def test_cells_that_span_keep_columns_aligned():
    page = """<table><caption>Sales of the year, by region and half<tr><th rowspan=2>Region<th colspan=2>Half<th>Note
    <tr><th>first<th>second<th>of the auditors<tr><td>North<td>1<td>2<td>a<tr><td colspan=3>none in the South, as there was no shop<td>b</table>"""
    assert html_text.render(page).split("\n") == [
        "Sales of the year, by region and half",
        "Region  Half                             Note",
        "        first  second                    of the auditors",
        "North   1      2                         a",
        "none in the South, as there was no shop  b",
    ]
    assert html_text.render("<table><tr><td rowspan=0>a<td>b<tr><td>c<tbody><tr><td>d<td>e</table>") == "a  b\n   c\nd  e"


def test_wide_cells_are_aligned_within_the_padding():
    page = f"<table><tr><td>{'w' * 300}<td>x<tr><td>a<td>b</table>"
    assert html_text.render(page) == f"{'w' * 300}  x\na{' ' * 301}b"
    assert html_text.render(page, table_padding=800) == f"{'w' * 300}  x\na  b"


def test_fields_show_their_values():
    page = "Name<input value='Ann &amp; Bo'><input type=Submit value=Send>now<input type=hidden value=no><input type=checkbox value=no><input type=password value=no>"
    assert html_text.render(page) == "Name Ann & Bo Send now"


RULES = (urls.AddressRule("block", "bad.example/"), urls.AddressRule("allow", "good.example/"), urls.AddressRule("allow", "bad.example/ok/"))


def test_verdicts_follow_rules_first_and_links_then(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">t</a>' for h in hosts)
    rows = [
        ("http://bad.example/a", ""), ("http://WWW.Bad.example/ok/1?x=http://good.example/", ""), ("http://notbad.example/a", ""),
        ("https://good.example/", link("friend.example")), ("http://friend.example/1", link("good.example")),
        ("http://spammer.example#top", link("bad.example", "bad.example")), (None, None), ("no address", "x"), ("http://bad.example", None),
    ]
    pages = spark.createDataFrame([(i, u, h, "h") for i, (u, h) in enumerate(rows)], "page_id long, url string, html string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, RULES).collect()}
    assert got == {
        0: ("bad.example", "/a", "bad.example/", "block"), 1: ("www.bad.example", "/ok/1", "bad.example/ok/", "allow"),
        2: ("notbad.example", "/a", None, "allow"), 3: ("good.example", "/", "good.example/", "allow"),
        4: ("friend.example", "/1", None, "allow"), 5: ("spammer.example", "", None, "block"), 6: ("", "", None, "allow"),
        7: ("", "", None, "allow"), 8: ("bad.example", "", None, "block"),
    }
    assert urls.judge_urls(pages.limit(0), RULES).count() == 0


def test_distrust_from_far_away_blocks_nobody(spark):
    """A chain of hosts, each linking to the next and the last one to a blocked host."""
    rows = [(i, f"http://h{i}.example/", f'<a href="http://h{i + 1}.example/">') for i in range(12)]
    pages = spark.createDataFrame([*rows, (12, "http://h12.example/", "")], "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in urls.judge_urls(pages, [urls.AddressRule("block", "h12.example/")], urls.TrustSettings(tolerance=1e-4)).collect()}
    assert got[12] == got[11] == "block"
    assert got[0] == got[3] == "allow"


def test_drawings_and_open_dialogs_show_their_text():
    drawing = (
        "<p>Sales<svg><title>no</title><style/><desc>no</desc><defs><text>no</text></defs><metadata>no</metadata>"
        "<g><text x='1'>North <tspan>12</tspan></text><text>South</text></g></svg></p><p>end</p>"
    )
    assert html_text.render(drawing).split() == ["Sales", "North", "12", "South", "end"]
    assert html_text.render("a<dialog open>b</dialog><dialog>no</dialog><dialog class='x'>no</dialog>c").split() == ["a", "b", "c"]


def test_ranks_equal_the_settled_ones(spark):
    links = [("a", "b", 1), ("a", "c", 3), ("b", "c", 1), ("c", "a", 2)]
    got = urls.spread(spark.createDataFrame(links, "source string, target string, links long"), spark.createDataFrame([("a", 2)], "host string, weight long"))
    move = np.array([[0, 0.25, 0.75], [0, 0, 1], [1, 0, 0]])
    rank = np.linalg.solve(np.eye(3) - 0.85 * move.T, 0.15 * np.array([1.0, 0, 0]))
    assert {r.host: r["rank"] for r in got.collect()} == pytest.approx(dict(zip("abc", rank)))


def test_ranks_reach_the_end_of_a_long_chain(spark):
    links = spark.createDataFrame([(f"h{i}", f"h{i + 1}", 1) for i in range(12)], "source string, target string, links long")
    seeds = spark.createDataFrame([("h0", 1)], "host string, weight long")
    got = {r.host: r["rank"] for r in urls.spread(links, seeds).collect()}
    assert got == pytest.approx({f"h{i}": 0.15 * 0.85**i for i in range(13)})
    # A chain of any length settles, as what is passed on shrinks with every link.
    longer = spark.createDataFrame([(f"h{i}", f"h{i + 1}", 1) for i in range(2000)], "source string, target string, links long")
    got = {r.host: r["rank"] for r in urls.spread(longer, seeds, urls.TrustSettings(tolerance=1e-3)).collect()}
    assert got["h20"] == pytest.approx(0.15 * 0.85**20)
    with pytest.raises(RuntimeError, match="did not settle"):
        urls.spread(links, seeds, urls.TrustSettings(most_rounds=3))


def test_classifier_learns_from_labels_it_then_predicts(spark, prose):
    texts = [prose(i, 60) if i % 3 else prose(i, 60).replace(" ", "### ") for i in range(600)]
    docs = spark.createDataFrame([*enumerate(texts), (700, None), (701, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(5, None), (None, 1)], "doc_id long, quality int")
    model = quality_model.fit_quality_model(docs, labels, quality_model.BoostSettings(trees=20))
    got = {r.doc_id: r.score for r in quality_model.score_quality(docs, model).collect()}
    assert len(got) == 602 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] > 0.5) == (i % 3 > 0) for i in range(400, 600)]) > 0.98
    blank = quality_model.fit_quality_model(docs, labels.limit(0))
    assert {r.score for r in quality_model.score_quality(docs, blank).collect()} == {0.5}
    assert quality_model.score_quality(docs.limit(0), model).count() == 0


def test_held_out_labels_are_predicted(spark, small_dir):
    from pyspark.sql import functions as F

    from panelforge.llm.reports import quality_scores

    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    rows = quality_scores(spark, small_dir).where("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")
    ).first()
    assert rows[1] > 50 and rows[0] > 0.9
