"""Sharding, near duplicates, page extraction and personal data on small made-up tables."""

import hashlib
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from toolcrib.llm import (components, html_extract, near_copies, ngram_join,
                           sharding, vector_codes)


@pytest.mark.parametrize("most_starts", [sharding.MOST_STARTS, 3])
def test_shards_are_even_and_whole(spark, monkeypatch, most_starts):
    monkeypatch.setattr(sharding, "MOST_STARTS", most_starts)
    docs = spark.createDataFrame([(i % 7, f"text {i % 5}" if i % 11 else None, 1) for i in range(1003)], "doc_id long, text string, slot int")
    rows = sharding.shuffle_into_shards(docs, 10, bucket_bytes=2000).collect()
    shards = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(10)}
    assert sorted(map(len, shards.values())) == [100] * 7 + [101] * 3
    assert all(slots == list(range(len(slots))) for slots in shards.values())
    assert sorted(map(str, ((r.doc_id, r.text) for r in rows))) == sorted(map(str, ((r.doc_id, r.text) for r in docs.collect())))
    assert sharding.shuffle_into_shards(docs.limit(0), 10).count() == 0


def test_written_shards(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(500)], "doc_id long, text string")
    sharded = sharding.shuffle_into_shards(docs, 4).persist()
    sharding.write_shards(sharded, f"{tmp_path}/shards")
    want = {}
    for row in sharded.orderBy("slot").collect():
        want.setdefault(row.shard, []).append(row.doc_id)
    for shard in range(4):
        assert [r.doc_id for r in spark.read.parquet(f"{tmp_path}/shards/shard={shard}").orderBy("slot").collect()] == want[shard]
    sharded.unpersist()


def test_near_copies(spark):
    # Made-up texts: three groups of which one word in thirty differs, short equal ones, and a copy on another site.
    texts = [" ".join(f"w{g}x{i if i != k else 'other'}" for i in range(30 * 4)) for g in range(3) for k in range(5)]
    rows = [(i, "a", t) for i, t in enumerate(texts)] + [(20, "a", "one two"), (21, "a", "one  two"), (22, "a", ""), (23, "b", texts[0])]
    table = spark.createDataFrame([(i, s, near_copies.sketch(t)) for i, s, t in rows], "text_id long, site string, sketch binary")
    copies = {r.text_id for r in near_copies.near_copies(table, "site").collect()}
    assert copies == {i for i in range(15) if i % 5} | {21}
    assert near_copies.near_copies(table.limit(0), "site").count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_components_with_hubs(spark):
    rng = random.Random(12)
    edges = [(500, i) for i in range(501, 900)] + [(rng.randint(0, 1500), rng.randint(0, 1500)) for _ in range(500)]
    group = {n: n for edge in edges for n in edge if edge[0] != edge[1]}
    for a, b in edges:
        if a != b and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {n: low if g == high else g for n, g in group.items()}
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == group and len(found) == len(group)


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_groups_match_all_pairs(spark, monkeypatch, n, percent):
    rng = random.Random(n)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "one", "ONE", "one two", "two one"]
    for _ in range(12):
        text = rng.choices(words, k=rng.randint(4, 120))
        for _ in range(12):
            texts.append(" ".join(text))
            text = text.copy()
            text[rng.randrange(len(text))] = rng.choice(words)
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", 300)  # so that neighbourhoods are cut into blocks

    def grams(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()

    sets, group = [grams(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicate_groups(docs, n, percent).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert {r.doc_id for r in ngram_join.keep_one_of_each_group(docs, n, percent).collect()} == set(group)


@pytest.mark.parametrize("percent", [80, 90, 95])
def test_similar_texts_have_a_run_in_common(percent):
    rng = np.random.default_rng(percent)
    for union in [*range(1, 400), 3000]:
        for _ in range(20):
            grams = np.unique(rng.integers(0, 2**63, union, dtype=np.uint64))
            apart = rng.choice(union, union * (100 - percent) // 100, replace=False)
            one, other = (np.delete(grams, apart[side::2]) for side in (0, 1))
            if len(apart):
                assert np.intersect1d(ngram_join.run_keys(one, percent), ngram_join.run_keys(other, percent)).size, union


def test_main_text_of_pages(spark):
    # Made-up pages: what surrounds the main part differs in its tags or names. The part itself stays whole.
    page = ('<html><head><title>T</title></head><body><nav><a>Menu {0}</a></nav><div class="cookie-notice">ok?</div>'
            '<script>var a="</p>";</script><main><p>All rights kept</p><h1>News&nbsp;{0}</h1><p>First  <b>line</b>\n{0} &amp; more'
            '<p>Second<!-- no --> line {0}<form>Name</form><div id="comments"><p>me too</p></div></main><footer>end</footer>')
    rows = [(i, f"http://Site.org/{i}", page.format(i)) for i in range(12)] + [(50, None, None), (51, "x", ""), (52, "x", "a < b")]
    out = {r.page_id: r.text for r in html_extract.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out[3] == "All rights kept\nNews 3\nFirst line 3 & more\nSecond line 3"
    assert (out[50], out[51], out[52]) == ("", "", "a < b")


def test_copies_of_a_page_make_no_template(spark):
    rows = [(i, "http://a.org/x", "<article><p>One story</p><p>told often</p></article>") for i in range(20)]
    rows += [(20 + i, f"http://a.org/{i}", f"<article><p>Story {i}</p></article>") for i in range(4)]
    out = html_extract.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in out if r.page_id < 20} == {"One story\ntold often"} and len(out) == 24


@pytest.mark.parametrize("page", [
    '<body class="single no-sidebar"><p>Story</p><div class="sidebar">x</div></body>',
    '<body class="sidebar"><article class="post has-share share"><p>Story</p><div class="share-buttons">x</div></article>',
    '<div class="with-sidebar"><p>Story</p><div id="comments-area">x</div></div>',
    '<html><head><title>x</title><script>var a="<p>";</script><body><p>Story</p>',
    '<head><meta charset="utf-8"><title>x</title><p>Story</p>',
    '<body><form method=post><div class="menu">x</div><article><p>Story</p></article></form>',
    '<nav><a>x</a><article><p>Story</p></article>',
    '<div class="menu"><a>x</a><article><p>Story</p></article>',
    "<article><p data-x=it's>Story</p></article><footer>it's x</footer>",
    '<article><p class="advert">x<p>Story</p><h2 class="newsletter">x</h2><a class="share">x</a></article>',
    '<article><p>Story</p><img class="ad"><section class="comments"><article>x</article></section></article>',
    '<article><p>Story</p></article><article class="comment">x</article><aside><article>x</article></aside>',
    "<p>x</p>" + "<div>" * 80 + "<article>Story</article>" + "</div>" * 80 + "<p>x</p>",
    '<ul><li class="ad">x<li>Story</ul><table><tr><td class="menu">x</table>',
])
def test_page_layouts_keep_the_text(page):
    assert html_extract.slot_text(page, []) == "Story"


def test_near_copies_of_an_article_make_no_template(spark):
    # Made-up pages: one article under many urls, with another script, comment, menu and word each time.
    words = [f"word{i}" for i in range(90)]
    page = "<script>track({0})</script><!-- {0} --><nav>Menu {0}</nav><article><p>{1}</p><p>{2}</p><p>{3}</p></article>"
    rows = [(i, f"http://a.org/x?page={i}", page.format(i, " ".join(words[:40]), " ".join(words[40:]), f"Page {i}"))
            for i in range(30)]
    rows += [(100 + i, f"http://a.org/{i}", page.format(i, f"Story {i} of old", "All rights kept", i)) for i in range(6)]
    out = {r.page_id: r.text for r in html_extract.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(out[i] == f"{' '.join(words[:40])}\n{' '.join(words[40:])}\nPage {i}" for i in range(30))
    assert out[103] == "Story 3 of old\nAll rights kept\n3"


def test_template_finds_menus_without_telling_names(spark):
    # Made-up pages of a host that marks nothing: menus make up most of each page, and one article has many urls.
    menu = "".join(f"<li><a href=/{i}>Section number {i} of the site</a>" for i in range(60))
    page = f"<div class=x1><ul>{menu}</ul></div><div class=x2><h2>Method</h2><p>{{0}}</p><p>Serves four</p></div><div class=x3>All rights kept</div>"
    story = [f"Story {i}: " + " ".join(f"w{i}x{j}" for j in range(30)) for i in range(20)]
    rows = [(i, f"http://a.org/{i}", page.format(story[max(i - 30, 0)])) for i in range(50)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    out = {r.page_id: r.text for r in html_extract.extract_main_text(pages).collect()}
    assert out == {i: f"Method\n{story[max(i - 30, 0)]}\nServes four" for i in range(50)}
    assert "Section number 7" in html_extract.slot_text(rows[0][2], [])


# Made-up names, numbers, addresses and keys, none of them in the training lines.
UNSEEN = """
call us on [phone:(0171) 555-0177] soon
his phone is [phone:0221 555 0133], thanks
paid by card [card:4000 9999 8888 7776] today
the number [card:5000400030002001] was refused
we saw Mr [name:Owen Marsh] there
Dear [name:Nina], good day
my name is [name:Tom Hale] and I cook
ask Prof. [name:Ruth Bell], she knows
he lives at [address:33 Rose Lane] now
ship it to [address:105 Castle Road], please
SSN [id:001-02-0003] leaked
passport [id:K7654321] was stolen
password: [secret:qwerty99x] leaked
api_key = "[secret:77665544332211009988aabbccddeeff00112233]" works
as RFC 2000 2001 2002 say
isbn 978-1-23-456789-7 sold well
about 1,234,567,890 people live there
in 1984 and 2001 it rained. Nobody came
version 4.1. of the Tool License
room 12 is free. Others are not
the score was 3 to 2 after 90 minutes
on 2025-01-31 at 09:15 it opened
"""


def plain_patterns(text):
    """Kind, start and end of well-formed addresses and numbers, by one expression each."""
    def luhn(number):
        digits = [int(d) for d in number if d.isdigit()][::-1]
        return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0

    def count(number):
        return sum(d in "0123456789" for d in number)

    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= count(m) <= 19 and luhn(m)),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= count(m) <= 15)}
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (rule, holds) in rules.items() for m in re.finditer(rule, text) if holds(m[0])]


def test_pipeline_on_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    kept = corpus_pipeline.keep_good_quality(spark, docs, odd)
    cleaned = corpus_pipeline.drop_boilerplate_lines(spark, kept, odd)
    assert kept.dtypes == cleaned.dtypes == docs.dtypes
    out = corpus_pipeline.run(spark, odd)
    assert 0 < out.count() <= kept.count() and out.where("n_tokens = 0 OR n_tokens != size(token_ids)").count() == 0
