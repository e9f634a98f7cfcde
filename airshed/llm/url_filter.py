"""URL allowlist and blocklist matching by host and path, using only Spark built-in functions.

Each URL is expanded into the ``host suffix + path prefix`` expressions that a rule could match.
These are joined to the rules on the first four bytes of their SHA-256 digests. The few candidate
matches are verified against the full digest, and the longest verified rule sets the verdict.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    explode,
    inline,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from airshed.llm import frames

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PREFIX_HEX_DIGITS = 8


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame from a few ``(verdict, host, path)`` tuples. Read long lists from files."""
    entries = array(*[struct(*map(lit, rule)) for rule in rules])
    typed_entries = entries.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1).select(inline(typed_entries))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, id_column: str = "page_id", default: str = ALLOW
) -> DataFrame:
    """Match each page's ``url`` against ``rules`` and add ``host, path, rule, verdict``.

    ``rules`` has the columns ``verdict, host, path`` and may be of any size. A rule matches its
    host and all subdomains if its path is a prefix of the URL's path. The longest rule wins; ties
    go to the longer host, then to the blocking rule. If no rule matches, ``rule`` is null and the
    verdict is ``default``. A null rule path is treated as empty, and rules without a host or
    verdict are ignored.

    The host is everything between the first ``://`` and the next ``/``, ``?`` or ``#``, with ASCII
    letters lowercased. The path follows, up to ``?`` or ``#``. Both are empty if the URL is null or
    has no ``://``. URLs may be of any length. ``id_column`` is only used to salt frequent URLs
    across tasks, so it may be null or non-unique. Duplicate rows are preserved.
    """
    rules = _prepare_rules(rules)
    # Safe to collect: k distinct lengths require rules totalling about k * k / 2 characters.
    host_depths, path_lengths = rules.agg(
        collect_set(size(split("host", r"\."))), collect_set(F.length("path"))
    ).first()

    url = coalesce(col("url").cast("string"), lit(""))
    parsed = pages.select(
        frames.pack_row(pages.columns),
        xxhash64(id_column).alias("spread"),
        _lower_ascii(regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
    )
    join_keys = ["spread", "host", "path"]
    best_matches = (
        _expand_lookup_expressions(
            parsed.select(*join_keys), sorted(host_depths), sorted(path_lengths)
        )
        .join(
            rules.select("short", col("digest").alias("wanted"), "precedence"), "short"
        )
        .groupBy(*join_keys)
        .agg(
            F.max(when(col("digest") == col("wanted"), col("precedence"))).alias("won")
        )
    )
    new_columns = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("won.rule"),
        "verdict": coalesce("won.verdict", lit(default)),
    }
    return frames.unpack_row(parsed.join(best_matches, join_keys, "left"), new_columns)


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Normalize the valid rules and add digests and a ``precedence`` struct (highest wins)."""
    valid_rules = rules.filter(col("verdict").isNotNull() & (col("host") != "")).select(
        "verdict",
        _lower_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    rule = concat("host", "path")
    precedence = struct(
        F.length(rule),
        F.length("host"),
        col("verdict") == BLOCK,
        rule.alias("rule"),
        "verdict",
    )
    return _with_digest(valid_rules, "host", "path").withColumn(
        "precedence", precedence
    )


def _expand_lookup_expressions(
    urls: DataFrame, host_depths: list[int], path_lengths: list[int]
) -> DataFrame:
    """Explode URLs into hashed (host suffix, path prefix) pairs of the given depths and lengths."""
    suffixes = transform(
        lit(host_depths).cast("array<int>"),
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    prefixes = transform(
        lit(path_lengths).cast("array<int>"), lambda length: left(col("path"), length)
    )
    expanded = urls.withColumn("suffix", explode(array_distinct(suffixes))).withColumn(
        "prefix", explode(array_distinct(prefixes))
    )
    return _with_digest(expanded, "suffix", "prefix")


def _with_digest(df: DataFrame, host_column: str, path_column: str) -> DataFrame:
    # "#" never appears in a URL's host or path, so it is an unambiguous separator.
    digest = sha2(concat_ws("#", host_column, path_column), 256)
    digest_prefix = conv(substring("digest", 1, _PREFIX_HEX_DIGITS), 16, 10).cast(
        "long"
    )
    return df.withColumn("digest", digest).withColumn("short", digest_prefix)


def _lower_ascii(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())
