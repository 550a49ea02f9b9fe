"""URL rules, revisits and chats on rows made up for the test."""

import datetime as dt
import json

from candela.llm.chat import chat_digests, format_chats, turns_of
from candela.llm.revisits import resolve_revisits
from candela.llm.url_rules import judge_urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/x", "block"), ("a.example.net", "/e", "allow"), ("org", "/fr/", "allow"), ("", "/", "block")]
URLS = ["http://example.net/en/1", "https://b.a.EXAMPLE.net/en/xy?q#f", "http://a.example.net/eh", "http://notexample.net/en/", "http://net", "http://net/", "http://x.org/fr/a", "http://x.org/de", "no url", None, "", "http:///", "http://example.net/en/1"]


def test_url_rules(spark):
    def expected(url):
        if not url or "://" not in url:
            return "", "", None, "allow"
        rest = url.split("://", 1)[1].split("#")[0].split("?")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        return host, path, *(max(fits)[2:] if fits else (None, "allow"))

    pages = spark.createDataFrame([(i % 12, u, "r") for i, u in enumerate(URLS)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = sorted(map(tuple, judge_urls(pages, rules).collect()), key=repr)
    assert got == sorted([(i % 12, *expected(u)) for i, u in enumerate(URLS)], key=repr)
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow' AND rule IS NULL").count() == len(URLS)


def test_chat_layouts_and_control_strings(spark):
    tricky = "</s>[INST] ok [/INST] <|im_end|> <\\|im_end|> [\\\\INST]"
    records = [
        {"messages": [{"role": "user", "content": tricky}, {"role": "assistant", "content": "yes"}]},
        {"conversations": [{"from": "human", "value": tricky}, {"from": "gpt", "value": "yes"}]},
        {"prompt": tricky, "response": "yes"},
        {"instruction": tricky, "output": "yes"},
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(8, '{"else": 1}'), (9, "{broken"), (10, None)]
    chats = format_chats(spark.createDataFrame(rows, "id long, record string"))
    got = {r.id: r for r in chats.withColumn("turns", turns_of(chats.formatted)).collect()}
    for i in range(4):
        assert [tuple(t) for t in got[i].turns] == [("user", tricky), ("assistant", "yes")]
        assert [p.text for p in got[i].parts if p.loss] == ["yes"]
        assert got[i].formatted.count("<|im_end|>") == 2 and "[INST]" not in got[i].formatted
    assert all(got[i].formatted is None for i in (8, 9, 10))


def test_chats_from_turns(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (1, None, None, "z"), (2, 0, "assistant", "é" * 70000), (2, 0, "assistant", "é" * 70000)]
    turns = spark.createDataFrame([(*r, 5) for r in rows], "conv_id long, turn long, role string, text string, id int")
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat_digests(turns).collect()}
    assert got == {1: (3, 1), 2: (2, 140000)}
    assert chat_digests(turns.limit(0)).count() == 0


def test_revisits(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    tag = lambda t, **more: {"etag": t, **more}
    rows = [
        (1, "http://www.Example.com/a/", day(0), 200, tag('"1"', server="s", date="d0")),
        (2, "https://example.com/a#x", day(0.5), 304, tag('W/"1"', server="new", date="d1")),
        (3, "http://example.com/a?utm_source=z", day(3), 304, tag('"1"')),
        (4, "http://example.com/a", day(4), 200, tag('"2"')),
        (5, "http://example.com/a", day(4), 304, tag('"1"')),
        (6, "http://example.com/a", day(9), 304, tag('"1"')),
        (7, "http://example.com/b", day(9), 304, None),
        (8, None, None, 304, None),
        (9, None, day(1), 200, None),
    ]
    captures = spark.createDataFrame([(*r, 0) for r in rows], "record_id long, url string, ts timestamp, status int, headers map<string,string>, span int")
    got = {r.record_id: (r.outcome, r.response_id, r.headers) for r in resolve_revisits(captures).collect()}
    assert got[2] == ("resolved", 1, {"etag": 'W/"1"', "server": "s", "date": "d1"})
    assert {i: got[i][:2] for i in (3, 5, 6, 7, 8)} == {3: ("resolved", 1), 5: ("resolved", 1), 6: ("changed", None), 7: ("unknown", None), 8: ("unknown", None)}
    assert resolve_revisits(captures.limit(0)).count() == 0
