from itertools import product

import pyarrow as pa
import pytest

from starwright.llm.queries import URL_RULES
from starwright.llm.url_filter import apply_url_rules
from starwright.operators.frames import literal_table
from tests.llm.corpus import make_noisy_df

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
EXPECTED_VERDICTS = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.com/en/1": ("", "", None, "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "HTTP://A.B.Example.COM/en/x?y#z": (
        "a.b.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "://m.www.example.com/en/#": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://É.net/fr/a\nb://c": ("É.net", "/fr/a\nb://c", "net/fr/", "block"),
    "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
    "file:///es/": ("", "/es/", None, "allow"),
    f"http://{'a.' * 5000}net/es/{'b/' * 5000}": (
        f"{'a.' * 5000}net",
        f"/es/{'b/' * 5000}",
        "net/es/",
        "block",
    ),
}


def make_pages_df(spark, urls):
    return make_noisy_df(
        spark,
        list(enumerate(urls)),
        {"page_id": pa.int64(), "url": pa.string()},
        (None, None),
    )


def make_rules_df(spark, rules):
    return literal_table(spark, rules, "host string, path string, verdict string")


def test_longest_matching_rule_determines_verdict(spark):
    rows = apply_url_rules(
        make_pages_df(spark, EXPECTED_VERDICTS), make_rules_df(spark, URL_RULES)
    ).collect()
    assert len(rows) == len(EXPECTED_VERDICTS) + 3
    assert {row[0]: row[1:] for row in rows} == {
        None: EXPECTED_VERDICTS[None],
        **dict(enumerate(EXPECTED_VERDICTS.values())),
    }


def test_shuffle_join_with_hash_prefix_collisions_matches_brute_force(spread_out):
    hosts = [
        ".".join(labels)
        for size in (1, 2, 3)
        for labels in product(["a", "b", "ab"], repeat=size)
    ]
    paths = ["", "/", "/a", "/a/", "/ab", "/a/b", "/b/a/"]
    host_paths = list(product(hosts, paths))
    rules = [(*host_path, "allow") for host_path in host_paths[::5]] + [
        (*host_path, "block") for host_path in host_paths[3::4]
    ]
    expected = {None: (None, "block")}
    for page_id, (host, path) in enumerate(host_paths):
        matches = [
            (len(domain + prefix), verdict, len(domain), domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected[page_id] = (
            (max(matches)[3], max(matches)[1]) if matches else (None, "block")
        )

    rules_df = make_rules_df(
        spread_out, [*rules, *rules[:3], (None, "/", "allow"), ("", None, "allow")]
    )
    pages_df = make_pages_df(
        spread_out, [f"x://{host}{path}" for host, path in host_paths]
    )
    result_df = apply_url_rules(
        pages_df, rules_df, default="block", prefix_bytes=1, broadcast_bytes=0
    )
    assert {
        row.page_id: (row.rule, row.verdict) for row in result_df.collect()
    } == expected


def test_handles_empty_inputs_and_rejects_invalid_rules(spark):
    assert apply_url_rules(
        make_pages_df(spark, []), make_rules_df(spark, URL_RULES)
    ).isEmpty()
    assert {
        row[3:]
        for row in apply_url_rules(
            make_pages_df(spark, EXPECTED_VERDICTS), make_rules_df(spark, [])
        ).collect()
    } == {(None, "allow")}
    with pytest.raises(ValueError, match="2 rules"):
        apply_url_rules(
            make_pages_df(spark, []),
            make_rules_df(spark, [("a", "/", None), ("a", "b", "allow")]),
        )
