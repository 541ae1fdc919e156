"""Quality rules, boilerplate lines, benchmark text and url decisions on small made-up tables."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from toolcrib.llm import decontamination, line_dedup, quality_rules, url_filter

ODD_TEXTS = [None, "", " \n\t", "one", "a b c a b c a b c", "x y\nx y\n \nx y", "#a *b* |c| \u00a0 d", "w " * 5000,
             "A B C D " * 20, " ".join(f"word{i}" for i in range(60))]


def brute_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_and_ablation(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, n_words int")
    ledger = quality_rules.rule_ledger(docs)
    for row in ledger.collect():
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == brute_measures(ODD_TEXTS[row.doc_id]), row.doc_id
    assert [r.doc_id for r in ledger.where(quality_rules.passes("standard")).collect()] == [9]
    found = {(r.policy, r.rule): (r.n_failed, r.n_failed_only) for r in quality_rules.rule_ablation(ledger).collect()}
    assert found["base", "few_words"][0] == 7
    assert found["base", "repeated_words"] == (4, 2)
    assert quality_rules.rule_ledger(docs.limit(0)).count() == 0


def test_boilerplate_lines(spark):
    # Ten pages of one site share a line; a copied page must not make boilerplate of its own lines.
    rows = [(i, "site", f"Subscribe now \nstory {i}\n") for i in range(10)]
    rows += [(100 + i, "site", "the same story") for i in range(50)]
    rows += [(200, "other", "Subscribe now"), (201, None, "Subscribe now"), (202, "site", None), (203, "site", "Subscribe now")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    out = {r.doc_id: (r.text, r.n_dropped_lines) for r in line_dedup.drop_boilerplate(docs).collect()}
    assert out[3] == ("story 3\n", 1) and out[120] == ("the same story", 0)
    assert out[200][0] == out[201][0] == "Subscribe now"
    assert out[202] == (None, 0) and out[203] == ("", 1)
    assert len(out) == len(rows) and line_dedup.drop_boilerplate(docs.limit(0)).count() == 0


def test_long_lines_on_few_pages(spark):
    # Made-up pages: a passage on 3 % of a site's articles goes; an article told 20 times with small changes stays.
    passage = "This passage of more than forty characters stands on pages about other things"
    story = "\n".join(" ".join(f"word{i}" for i in range(n, n + 30)) for n in range(0, 120, 30))
    rows = [(i, "site", f"story {i} of its own\n{passage if i < 12 else 'short'} \nend {i}") for i in range(400)]
    rows += [(1000 + i, "site", f"{story}\nread {i} times") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    out = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs).collect()}
    assert all(out[i] == f"story {i} of its own\nend {i}" for i in range(12))
    assert all(out[1000 + i] == f"{story}\nread {i} times" for i in range(20))


def test_copies_do_not_hide_boilerplate(spark):
    # Made-up pages: a passage on 8 articles of a site goes, however often another article is told with small changes.
    passage = "This passage of more than forty characters stands on pages about other things"
    story = " ".join(f"word{i}" for i in range(60))
    rows = [(i, "site", f"story {i} of its own\n{passage}") for i in range(8)]
    rows += [(100 + i, "site", f"{story}\nThe very same old story told once more to all\nread {i} times") for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, site string, text string").withColumn("lines", F.lit(1))
    out = {r.doc_id: r for r in line_dedup.drop_boilerplate(docs, "site").collect()}
    assert all(out[i].text == f"story {i} of its own" for i in range(8))
    assert all(out[100 + i].n_dropped_lines == 0 for i in range(9000)) and out[0].site == "site" and out[0]["lines"] == 1


def test_boilerplate_equals_counting_in_python(spark):
    rng = random.Random(6)
    short = [f"line {i}" for i in range(40)]
    rows = [(i, rng.choice(["a", "b", None]), "\n".join([f"own {i}"] + [x for n, x in enumerate(short) if rng.random() < 0.4 / (n + 1)]))
            for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    out = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs).collect()}
    for site in ("a", "b", None):
        pages = [(i, t.split("\n")) for i, s, t in rows if s == site]
        holders = Counter(x for _, lines in pages for x in set(lines))
        dropped = {x for x, n in holders.items() if site and n >= 5 and n > 0.1 * len(pages)}
        assert bool(dropped) == bool(site)
        assert all(out[i] == "\n".join(x for x in lines if x not in dropped) for i, lines in pages)


def test_benchmark_text(spark):
    item = " ".join(f"w{i}" for i in range(20))
    bench = spark.createDataFrame([(10, item), (9, "Short, item!"), (9, "Short, item!"), (None, "lost id"), (3, None), (4, "")],
                                  "item_id long, text string")
    texts = [f"x {item.upper()} y", "w0 w1 w2", "a short-item b", None, "lost id here", "x " * 500 + "short item",
             " ".join(item.split()[4:17])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, items int")
    for block_words in (decontamination.BLOCK_WORDS, 20):  # in one block, and in several
        out = {r.doc_id: r for r in decontamination.find_benchmark_text(docs, bench, block_words=block_words).collect()}
        assert [out[i].n_hit for i in range(7)] == [20, 0, 2, 0, 2, 2, 13]
        assert [out[i]["items"] for i in range(7)] == [["10"], [], ["9"], [], [], ["9"], ["10"]]
        assert [out[i].contaminated for i in range(7)] == [True, False, True, False, True, False, True]
        assert [tuple(r) for r in out[0].hit_runs] == [(1, 21)]
    assert decontamination.find_benchmark_text(docs, bench.limit(0)).where("contaminated").count() == 0


@pytest.mark.parametrize("block_words", [decontamination.BLOCK_WORDS, 300])
def test_benchmark_text_equals_comparing_every_window(spark, block_words):
    rng = random.Random(3)
    words = ["a", "b", "C", "d7", "\u00e9"]
    items = [(rng.choice([None, *range(50)]), " ".join(rng.choices(words, k=rng.choice([1, 2, 5, 12, 13, 14, 40])))) for _ in range(60)]
    texts = [" ".join(rng.choices([*words, "x", "y"], k=rng.randint(0, 80))) for _ in range(80)]
    texts += [f"x {rng.choice(items)[1].lower()}, {rng.choice(texts)} {rng.choice(items)[1]}" for _ in range(80)]

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    out = {r.doc_id: r for r in decontamination.find_benchmark_text(docs, bench, block_words=block_words).collect()}
    for number, text in enumerate(texts):
        here, hit, found = split(text), set(), set()
        for item_id, item in items:
            item = split(item)
            size = min(13, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)}
            for i in range(len(here) - size + 1):
                if tuple(here[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(item_id)
        assert (out[number].n_words, out[number].n_hit) == (len(here), len(hit))
        assert out[number]["items"] == sorted(map(str, found - {None}))


def test_url_rules_and_aliases(spark):
    urls = ["http://WWW.Example.com/en/a", "https://m.example.com/en/b?x", "http://a.net/es/c", "http://a.net/de/c",
            "http://b.org/1", "http://b.org/2", "http://b.org/3", None, "no url", "http://notexample.com/en/", "x://c.org#f"]
    links = [(urls[2], urls[4]), (urls[4], urls[5]), (urls[2], urls[6]), (urls[9], urls[6]), (urls[1], urls[3]), (None, urls[0])]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    judged = {r.page_id: r for r in url_filter.judge_urls(pages, spark.createDataFrame(links, "url string, target string")).collect()}
    assert [judged[i].rule for i in range(4)] == ["www.example.com/en/", "example.com/en/", "net/es/", None]
    assert [judged[i].verdict for i in range(4)] == ["allow", "block", "block", "block"]
    # An alias that a rule allows outweighs a blocked one.
    assert {judged[i].verdict for i in (4, 5, 6)} == {"allow"}
    assert (judged[7].host, judged[7].path, judged[8].host, judged[8].verdict) == ("", "", "", "allow")
    assert (judged[9].rule, judged[10].host, judged[10].path) == ("com/", "c.org", "")


def test_verdicts_equal_a_walk_over_the_links(spark):
    rng = random.Random(9)
    urls = [f"http://{host}/{start}/{i}" for i in range(60) for host in ("a.com", "example.com", "b.org", "c.net")
            for start in (rng.choice(["en", "es", "de"]),)]
    links = [(rng.choice(urls), rng.choice(urls)) for _ in range(90)]
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}

    def rule(url):
        host, path = re.fullmatch(r"http://([^/]*)(/.*)", url).groups()
        fits = [r for r in rules for site, _, start in [r.partition("/")]
                if (host == site or host.endswith("." + site)) and path.startswith("/" + start)]
        return rules[max(fits, key=len)] if fits else None

    def aliases(url):
        seen, waiting = set(), [url]
        while waiting:
            here = waiting.pop()
            if here not in seen:
                seen.add(here)
                waiting += [b for a, b in links if a == here] + [a for a, b in links if b == here]
        return seen

    pages = spark.createDataFrame([(u, 1, 2) for u in urls], "url string, node int, found int")
    out = {r.url: r for r in url_filter.judge_urls(pages, spark.createDataFrame(links, "a string, b string")).collect()}
    for url in urls:
        ruled = {rule(u) for u in aliases(url)}
        assert out[url].verdict == (rule(url) or ("allow" if "allow" in ruled or "block" not in ruled else "block")), url
        assert (out[url].node, out[url].found) == (1, 2)
    assert url_filter.judge_urls(pages.limit(0), spark.createDataFrame([], "a string, b string")).count() == 0


def test_blocks_pass_to_equal_articles_only(spark):
    # Made-up pages; the second and the sixth url are blocked by a rule. The first page of the story has no url.
    page = "<script>track({0})</script><article><h1>News</h1><!-- {0} --><p>{1}</p></article>"
    rows = [(0, None, page.format(0, "one story")), (1, "http://f.net/es/1", page.format(1, "one story")),
            (2, "http://b.org/2", page.format(2, "one story")), (3, "http://c.org/3", page.format(3, "another story")),
            (4, "http://d.org/4", None), (5, "http://e.org/5", "<article> </article>"), (6, "http://f.net/es/6", None),
            (7, "http://g.net/es/7", "<article></article>"), (8, "http://h.org/8", "<p>no article</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    verdicts = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, url_filter.copy_links(pages)).collect()}
    assert {i for i, verdict in verdicts.items() if verdict == "block"} == {1, 2, 6, 7} and len(verdicts) == 9
