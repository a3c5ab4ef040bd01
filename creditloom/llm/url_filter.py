"""Evaluate URLs against an allowlist and blocklist of any size, using only DataFrame functions.

Entries are either exact canonical URLs or rules that match a host, its subdomains and a path
prefix. Each page URL is expanded into a few candidate lookup keys. A blocked Bloom filter discards
nearly all of them before any shuffle, and an exact hash join on the remaining candidates removes
the false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    translate,
    when,
)

from creditloom.llm.bloom import MAX_BLOCKS, BlockedBloomFilter
from creditloom.operators.frames import alias_columns, union_by_name
from creditloom.operators.joins import lookup_join
from creditloom.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETERS = ("utm_[a-z]+", "fbclid", "gclid", "msclkid", "ref")

# Broadcast the lookup table up to this estimated hash table size; above it, use a shuffle join.
MAX_BROADCAST_BYTES = 8 * 2**20
_BYTES_PER_ENTRY = 64

# Prefix that distinguishes exact-URL keys from rule keys. No host or path contains it.
_WHOLE_URL = "#"


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    max_blocks: int = MAX_BLOCKS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matching ``rule`` and ``verdict`` for each page.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains
    when its path is a prefix of the page's. The longest rule takes precedence; ties go to blocking
    rules, then to the lexicographically greatest. If no rule matches, ``rule`` is null and the page
    is blocked if and only if its canonical URL equals that of a ``url`` in ``blocked_urls``.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Entries without
    a host are ignored. A null rule path matches every path, and any verdict except allow blocks.
    """
    entries = materialize(_build_lookup_entries(rules, blocked_urls))
    # Collect one shape per distinct (label count, path length), however many rules share it.
    estimated_bytes, shapes = entries.agg(
        F.sum(octet_length("expression") + _BYTES_PER_ENTRY), collect_set("shape")
    ).first()
    pages = pages.select("page_id", col("url").cast("string"))
    url = col("url")
    lookup_key = col("expression")

    parsed_df = pages.select(
        url, *alias_columns(host=extract_host(url), path=extract_path(url))
    )
    candidate_keys = [
        concat(
            substring_index("host", ".", -num_labels), substring("path", 1, path_length)
        )
        for num_labels, path_length in sorted(shapes)
    ]
    if blocked_urls is not None or not candidate_keys:
        candidate_keys.append(concat(lit(_WHOLE_URL), canonicalize_url(url)))
    exploded_df = parsed_df.select(
        url, explode(array(*candidate_keys)).alias("expression")
    )
    bloom = BlockedBloomFilter.of(entries, lookup_key, max_blocks)
    candidates = bloom.possible_hits(exploded_df, lookup_key)

    join_hint = (
        "broadcast" if (estimated_bytes or 0) <= max_broadcast_bytes else "shuffle_hash"
    )
    matches = lookup_join(
        candidates, entries.drop("shape").hint(join_hint), "expression", how="inner"
    )
    rule = when(~lookup_key.startswith(_WHOLE_URL), lookup_key)
    precedence = struct(
        *alias_columns(length=length(rule), verdict=col("verdict"), rule=rule)
    )
    best_matches = matches.groupBy("url").agg(F.max(precedence).alias("winner"))
    return lookup_join(pages, best_matches, "url").select(
        "page_id",
        *alias_columns(
            host=extract_host(url),
            path=extract_path(url),
            rule=col("winner.rule"),
            verdict=coalesce("winner.verdict", lit(ALLOW)),
        ),
    )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(_extract_url_part(url, r"://([^/?#]*)"))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, r"://[^/?#]*([^?#]*)")


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    The scheme, user info, ``www.``, default port, trailing slash, fragment and tracking parameters
    are removed, and the remaining query parameters are sorted.
    """
    host = regexp_replace(
        extract_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?\z", ""
    )
    ignore_pattern = rf"^(?:(?:{'|'.join(TRACKING_PARAMETERS)})(?:=|\z)|\z)"
    params = split(_extract_url_part(url, r"://[^?#]*\??([^#]*)"), "&")
    query = array_join(
        sort_array(F.filter(params, lambda x: ~x.rlike(ignore_pattern))), "&"
    )
    path_and_query = concat_ws(
        "?", rtrim(extract_path(url), lit("/")), nullif(query, lit(""))
    )
    return concat(nullif(host, lit("")), path_and_query)


def _build_lookup_entries(
    rules: DataFrame, blocked_urls: DataFrame | None
) -> DataFrame:
    """Return one row per ``expression`` with its ``verdict`` and, for rules, its ``shape``."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    is_valid_rule = host.rlike(r"^[^/?#]+\z") & path.rlike(r"^(?:/|\z)")
    entry_dfs = [
        rules.filter(is_valid_rule).select(
            *alias_columns(
                expression=concat(host, path),
                blocks=~col("verdict").eqNullSafe(ALLOW),
                labels=size(split(host, r"\.")),
                length=length(path),
            )
        )
    ]
    if blocked_urls is not None:
        url_key = concat(lit(_WHOLE_URL), canonicalize_url(col("url")))
        entry_dfs.append(
            blocked_urls.select(*alias_columns(expression=url_key, blocks=lit(True)))
        )
    deduplicated_df = (
        union_by_name(entry_dfs)
        .groupBy("expression")
        .agg(
            *alias_columns(
                blocks=F.max("blocks"), labels=F.max("labels"), length=F.max("length")
            )
        )
    )
    return deduplicated_df.select(
        "expression",
        when(col("blocks"), BLOCK).otherwise(ALLOW).alias("verdict"),
        when(col("labels").isNotNull(), struct("labels", "length")).alias("shape"),
    )


def _extract_url_part(url: Column, pattern: str) -> Column:
    return coalesce(regexp_extract(url, pattern, 1), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
