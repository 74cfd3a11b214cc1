import random
from itertools import combinations

from cardlake.llm.url_rules import judge_urls, mine_rules


def test_harmless_sites_are_not_blocked_for_what_they_share_with_listed_ones(spark):
    draw = random.Random(7)  # all sites are made up for the test
    urls = [f"https://{draw.choice(('blog', 'www', 'm'))}.s{draw.randrange(40)}.example.{draw.choice(('com', 'net', 'org'))}/{draw.choice(('de', 'en', 'fr'))}/{n}" for n in range(1500)]
    urls += [f"https://casino-win.example.{draw.choice(('com', 'org'))}/en/{n}" for n in range(30)]
    harmless = ["https://bakery.com/de/brot", "https://win.example.at/en/", "https://blog.museum.at/de/", "https://m.school.org/de/7", "https://www.shop.com/en/"]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(harmless + urls)), "page_id long, url string")).collect()}
    assert [got[i].verdict for i in range(len(harmless))] == ["allow"] * len(harmless)
    assert {got[i].verdict for i in range(len(got) - 30, len(got))} == {"block"}


def test_mined_rules_equal_brute_force(spark):
    draw = random.Random(8)
    rows = [(draw.sample("abcdefg", draw.randrange(7)), draw.random() < .2) for _ in range(60)]
    rows = [(t, b or {"a", "b"} <= set(t) or {"c", "d", "e"} <= set(t)) for t, b in rows] + [([], False), (["z"], True), (["z"], True)]
    least, confidence, expected = 0.03, 0.95, set()
    for size in range(1, 9):
        for group in map(frozenset, combinations("abcdefgz", size)):
            labels = [b for t, b in rows if group <= set(t)]
            if sum(labels) >= max(1, least * len(rows)) and sum(labels) >= confidence * len(labels) and not any(r < group for r in expected):
                expected.add(group)
    assert set(mine_rules(spark.createDataFrame(rows, "tokens array<string>, is_blocked boolean").repartition(3), least, confidence)) == expected and len(expected) > 2


def test_tokens_that_always_stand_together_are_combined_once(spark):
    path = [f"p{i:02}" for i in range(60)]
    rows = [(path, False)] * 30 + [([*path, "x"], True)] * 5 + [(["x"], False)] * 5
    assert mine_rules(spark.createDataFrame(rows, "tokens array<string>, is_blocked boolean")) == [frozenset({"p00", "x"})]
