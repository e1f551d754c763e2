"""Page operators on small pages made up for these tests."""

import hashlib
import subprocess
import sys

import numpy as np
import zstandard

from cardpanel.llm import html_text, url_filter, warc

PAGES = "page_id long, url string, html string, verdict string"
BODY = "<p>Rivers carry sand &amp; stones to the sea, and the sea\n gives some of it back.</p><p>So beaches <b>move</b>.<br>Slowly.</p>"


def pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(rows)], PAGES)


def test_urls_are_judged_by_the_longest_rule(spark):
    urls = ["http://a.example.com/en/1", "https://WWW.example.com/en/", "http://x.net/es/a?b=/en/", "http://x.net/de/", "http://notexample.com/en/x",
            "http://example.com", "no host", None, "", "http://net/fr/#x", "ftp://a.b.c.d.example.com/en/", "http://x.net/es"]
    found = url_filter.judge_urls(pages(spark, [(u, "") for u in urls]), ["com/", "www.example.com/en/"], ["example.com/en/", "net/es/", "net/fr/"])
    assert [(r.rule, r.verdict) for r in found.orderBy("page_id").collect()] == [
        ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), (None, "allow"), ("com/", "allow"),
        (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), ("net/fr/", "block"), ("example.com/en/", "block"), (None, "allow")]


def test_long_rule_lists(spark):
    rules = [f"site{k}.example/" for k in range(0, 300_000, 3)]
    urls = [f"http://www.site{k}.example/page" for k in range(0, 3000)]
    found = url_filter.judge_urls(pages(spark, [(u, "") for u in urls]), [], rules).collect()
    assert [r.verdict for r in sorted(found, key=lambda r: r.page_id)] == ["allow" if k % 3 else "block" for k in range(3000)]


def test_cascade_is_exact_however_small_its_filters(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "HASHES", 1)
    monkeypatch.setattr(url_filter, "BITS_PER_KEY", 1)
    monkeypatch.setattr(url_filter.math, "log2", lambda x: 0.5)
    universe = spark.range(3000).selectExpr("cast(id as string) key")
    listed = universe.where("key % 7 = 0")
    cascade = url_filter.BloomCascade.build(listed, universe)
    assert len(cascade.levels) > 2
    found = universe.where(cascade.contains(universe.key))
    assert found.exceptAll(listed).isEmpty() and found.count() == listed.count()


def test_archives_give_back_every_payload(spark):
    large = "<p>" + "payload " * 200
    rows = [("http://a/\r\nX: y", large), ("http://b/", "small"), (None, None), ("http://c/", large), ("http://d/", "small"), ("http://e/é", large + "é")]
    bundles = warc.write_bundles(pages(spark, rows).repartition(2)).cache()
    found = {int(r.page_id): r for r in warc.read_bundles(bundles).collect()}
    for i, (_, html) in enumerate(rows):
        data = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (found[i].record_type, found[i].refers_to) == (("revisit", "3") if i == 0 else ("response", None))
        assert found[i].payload == (None if i == 0 else bytearray(data))
    bundle = bundles.first()
    one = warc.read_record(bytes(bundle.content), *bundle.records[-1][1:])
    assert one["page_id"] == bundle.records[-1].page_id
    # An ordinary decoder reads the whole file and skips the seek table.
    plain = zstandard.ZstdDecompressor().stream_reader(bytes(bundle.content), read_across_frames=True).read()
    assert plain.count(b"WARC/1.1\r\n") == len(bundle.records)


def test_main_text_without_the_parts_around_it(spark):
    rows = [("u", f"<html><head><title>T{i}</title></head><body><nav><ul><li><a href='/'>Home {i}</a></li></ul></nav>"
                  f"<article><h1>Sand {i}</h1>{BODY * (1 + i % 4)}</article><footer>Contact {i}</footer></body></html>") for i in range(40)]
    other = ("<body><div class='menu'><a href='/a'>Start</a> <a href='/b'>News</a></div><div class='post-content'><h2>Dunes</h2>" + BODY * 3 +
             "</div><div id='comments'><p>I was there last year, very nice beach indeed.</p></div><script>x='<p>no</p>'</script></body>")
    table = pages(spark, [*rows, ("v", other), (None, None), ("w", "")])
    found = {r.page_id: r.text for r in html_text.extract_text(table, html_text.fit_extractor(table)).collect()}
    text = "Rivers carry sand & stones to the sea, and the sea gives some of it back.\n\nSo beaches move. Slowly."
    assert found[0] == f"Sand 0\n\n{text}" and found[1] == "\n\n".join(["Sand 1", text, text])
    assert found[40] == "\n\n".join(["Dunes", text, text, text])
    assert found[41] == found[42] == ""


def test_nothing_is_kept_below_a_dropped_node():
    page = html_text.Page("<div><p>a</p><p>b</p></div>")
    kept = page.choose(np.array([0.9, 0.01, 0.9, 0.2]))
    assert not kept[1:].any()


def test_archives_keep_repeated_and_missing_ids(spark):
    a, b, c = ("<p>" + letter * 1200 for letter in "abc")
    rows = [(1, "u", a, "x"), (1, "u", b, "x"), (2, "v", a, "x"), (None, "w", c, "x"), (None, "w", b, "x"), (None, "w", "small", "x")]
    table = spark.createDataFrame(rows, PAGES)
    found = warc.read_bundles(warc.write_bundles(table)).collect()
    digest = lambda html: hashlib.sha1(html.encode()).hexdigest()
    assert sorted(((r.page_id, r.payload_digest, r.refers_to) for r in found), key=str) == sorted(
        [("1", digest(a), "2"), ("1", digest(b), None), ("2", digest(a), None), (None, digest(c), None),
         (None, digest(b), "1"), (None, digest("small"), None)], key=str)
    assert {bytes(r.payload).decode() for r in found if r.payload is not None} == {a, b, c, "small"}
    assert warc.read_bundles(warc.write_bundles(table.limit(0))).collect() == []


FIT_FROM_MANY_PARTITIONS = """
from pyspark.sql import SparkSession, functions as F
from cardpanel.llm.html_text import fit_extractor
spark = (SparkSession.builder.master("local[4]").config("spark.driver.maxResultSize", "4m")
         .config("spark.ui.enabled", "false").getOrCreate())
words = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(50)), lambda k: F.sha2(F.concat("id", k).cast("binary"), 256)))
pages = spark.range(0, 4000, 1, 40).select(F.col("id").alias("page_id"), F.concat(F.lit("<article><p>"), words).alias("html"))
assert fit_extractor(pages) is not None
"""


def test_only_chosen_pages_reach_the_driver():
    subprocess.run([sys.executable, "-c", FIT_FROM_MANY_PARTITIONS], check=True, timeout=300)


def test_each_child_has_its_own_place():
    page = html_text.Page("<div>" + "<p>a</p>" * 80 + "</div>")
    assert len(set(page.features()[-80:, 6])) == 80
