"""Filter URLs against an allow/block rule table of any size, using only DataFrame operations.

A rule consists of a host and a path. To avoid a cross join between URLs and rules, each URL is expanded into
the few candidate expressions (host suffix plus path prefix) that a rule could equal. Candidates are joined to
the rules on the first four bytes of their SHA-256 digest, and matches are verified against the full digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from starwright.llm.inputs import quoted_col, text_or_empty
from starwright.llm.runtime import store

VERDICTS = ("allow", "block")
BROADCAST_BYTES = 16 << 20

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_RULE_OVERHEAD_BYTES = 128


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase its ASCII letters."""
    return _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = 4,
    broadcast_bytes: int = BROADCAST_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Apply ``rules`` (host, path, verdict) to each row and return (page_id, host, path, rule, verdict).

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest match
    takes precedence; ties go to block rules, then to the longer host. If no rule matches, ``rule`` is null
    and the verdict is ``default``. A URL that is null or has no ``://`` gets an empty host and path and
    matches no rule. Rows are evaluated independently, so null IDs and duplicate rows are preserved. Other
    columns are ignored. A rule without a host is ignored, and a rule without a path matches every path.

    Regardless of its length, a URL produces at most one expression per combination of host label count and
    path length in the rules. The rules are broadcast if their estimated size is at most ``broadcast_bytes``,
    and shuffled otherwise.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    url = text_or_empty(url_column)
    parsed = pages.select(
        quoted_col(id_column).alias("page_id"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    rules = rules.select(
        _ascii_lower(col("host")).alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    )
    rules = rules.where("host != ''").withColumn("rule", concat("host", "path"))

    rule_stats = rules.agg(
        collect_set(size(split("host", r"\."))).alias("labels"),
        collect_set(when(col("path").endswith("/"), length("path"))).alias(
            "folder_lengths"
        ),
        collect_set(when(~col("path").endswith("/"), length("path"))).alias(
            "other_lengths"
        ),
        F.sum(octet_length("rule") + _RULE_OVERHEAD_BYTES).alias("size"),
        (
            count("*")
            - count_if(col("verdict").isin(*VERDICTS) & col("path").rlike(r"\A(/|\z)"))
        ).alias("bad"),
    ).first()
    if rule_stats.bad:
        raise ValueError(
            f"{rule_stats.bad} rules have a verdict other than {VERDICTS} or a path without a leading slash"
        )

    hashed_rules = _add_hash_prefix(rules, "rule", prefix_bytes).select(
        "prefix",
        col("digest").alias("rule_digest"),
        struct(length("rule"), "verdict", length("host"), "rule").alias("precedence"),
    )
    if (rule_stats.size or 0) <= broadcast_bytes:
        hashed_rules = broadcast(hashed_rules)

    expressions = (
        parsed.select("host", "path")
        .withColumn("suffix", explode(_host_suffixes(rule_stats.labels)))
        .withColumn(
            "beginning",
            explode(
                _path_prefixes(rule_stats.folder_lengths, rule_stats.other_lengths)
            ),
        )
        .select("host", "path", concat("suffix", "beginning").alias("expression"))
    )
    # Compare full digests inside the aggregate; a filter would be pushed down into the join key.
    match_precedence = when(col("digest") == col("rule_digest"), col("precedence"))
    best_matches = (
        _add_hash_prefix(expressions, "expression", prefix_bytes)
        .join(hashed_rules, "prefix")
        .groupBy("host", "path")
        .agg(F.max(match_precedence).alias("winner"))
    )
    # Materialize the matches as a plain join input so AQE can split partitions skewed by a hot URL.
    # Their size grows with the number of pages, so they are never broadcast.
    url_verdicts = store(
        best_matches.select("host", "path", "winner.rule", "winner.verdict")
    )
    return parsed.join(url_verdicts.hint("merge"), ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", lit(default)).alias("verdict"),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _add_hash_prefix(df: DataFrame, column: str, prefix_bytes: int) -> DataFrame:
    hashed_df = df.withColumn("digest", unhex(sha2(column, 256)))
    return hashed_df.withColumn("prefix", substring("digest", 1, prefix_bytes))


def _int_array_literal(values: list[int]) -> Column:
    return expr(f"cast(array({', '.join(map(str, sorted(values)))}) AS array<int>)")


def _host_suffixes(label_counts: list[int]) -> Column:
    suffixes = transform(
        _int_array_literal(label_counts),
        lambda n: call_function("substring_index", "host", lit("."), -n),
    )
    return array_distinct(suffixes)


def _path_prefixes(folder_lengths: list[int], other_lengths: list[int]) -> Column:
    slash_positions = F.filter(
        _int_array_literal(folder_lengths), lambda n: substring("path", n, 1) == "/"
    )
    return array_distinct(
        transform(
            concat(slash_positions, _int_array_literal(other_lengths)),
            lambda n: left("path", n),
        )
    )
