"""URL filtering: rules against a plain version, the model on URLs it has not seen."""

import random
import re

import pytest

from tillroll.llm import url_model
from tillroll.llm.url_model import UrlRule

SCHEMA = "page_id long, url string, score string, row string"
ODD = [None, "", "no scheme", "http://", "HTTP://WWW.Example.ORG", "http://a.example.org/es/x?u=1", "x://b.example.org/en/12#t"]
ODD += ["https://notorg/", "http://org/a", "http://a.com/FR/", "http://É.com/fr/x://y.org/", "http://a.com?x/fr/"]


def plain(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].translate({i: i + 32 for i in range(65, 91)}), m[2]) if m else ("", "")
    fits = [r for r in url_model.RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules_equal_a_plain_version(spark):
    df = spark.createDataFrame([(i, u, "clash", "clash") for i, u in enumerate([*ODD, *ODD])], SCHEMA)
    found = url_model.judge_urls(df, "url", ["page_id", "row"]).collect()
    assert len(found) == 2 * len(ODD)
    for r in found:
        host, path, rule, verdict = plain(ODD[r.page_id % len(ODD)])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict or verdict is None and r.verdict in ("allow", "block")
        assert host or path or r.verdict == "block"
    assert url_model.judge_urls(df.limit(0), "url", ["page_id"]).count() == 0


@pytest.mark.parametrize("host", ["known", "other"])
def test_undecided_urls_are_judged_by_what_they_look_like(spark, host):
    rng = random.Random(2)
    good, bad = ["news", "article", "guide"], ["casino", "win-cash", "xxx"]

    def url(words, host):
        return f"http://{host}.net/{rng.choice(words)}/{rng.choice(words)}-{rng.randrange(999)}"

    urls = [(url(words, h), words is good) for words in (good, bad) for h in ("yes" if words is good else "no", host) for _ in range(300)]
    df = spark.createDataFrame([(i, u, "", "") for i, (u, _) in enumerate(urls)], SCHEMA)
    rules = [UrlRule("yes.net", "/", "allow"), UrlRule("no.net", "/", "block")]
    found = url_model.judge_urls(df, "url", ["page_id"], rules).where("rule is null").collect()
    right = [(r.verdict == "allow") == urls[r.page_id][1] for r in found]
    assert len(right) == 600 and sum(right) / 600 > 0.95


def test_rare_sequences_and_what_follows_the_path_count(spark):
    rng = random.Random(5)
    filler = [f"http://{h}.net/{rng.randrange(10**9)}{'x' * 60}" for h in ("yes", "no") for _ in range(8000)]
    # Fewer than one in 50,000 characters belongs to these words, which stand in the query only.
    told = [f"http://{h}.net/?q={w}{i}" for h, w in (("yes", "recipe"), ("no", "malware")) for i in range(8) for _ in range(2)]
    asked = [f"http://other.net/?q={w}" for w in ("recipe", "malware")]
    df = spark.createDataFrame([(i, u, "", "") for i, u in enumerate([*filler, *told, *asked])], SCHEMA)
    rules = [UrlRule("yes.net", "/", "allow"), UrlRule("no.net", "/", "block")]
    found = url_model.judge_urls(df, "url", ["page_id"], rules).where("rule is null").orderBy("page_id").collect()
    assert found[0].score > found[1].score + 0.1
