"""Allow or block pages by host and path rules, without joining pages to rules.

Each URL generates a few candidate keys, each a host suffix plus a path prefix, that a matching rule could have. A
Bloom filter cascade built over all candidate keys in the corpus identifies the actual rules with no false positives.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenclock.llm.bloom_cascade import build_cascade
from kitchenclock.sources.storage import materialize

# A key is an action followed by a rule. The actions have equal length, and the one that wins ties sorts last.
ACTIONS = ("allow", "block")
ACTION_CHARS = 5

URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)"

# Keeps each broadcast cascade under 80 MB. Larger rule sets are applied in multiple passes.
RULES_PER_CASCADE = 10_000_000


def evaluate_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    rules_per_cascade: int = RULES_PER_CASCADE,
) -> DataFrame:
    """Return page_id, host, path, rule and verdict for each input row of page_id and url.

    ``rules`` has the columns action (allow or block), host and path. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest match (host plus path) determines the verdict, and block wins
    ties. If no rule matches, rule is null and the verdict is ``default``. A null rule path is treated as empty; a rule
    without a host never matches.

    The host runs from the first "://" to the next "/", "?" or "#", with A-Z lowercased, and the path continues to the
    next "?" or "#". Both are empty if the URL is null or has no "://".
    """
    if default not in ACTIONS:
        raise ValueError(f"default must be one of {ACTIONS}")
    rule_keys = _build_rule_keys(rules)
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    # Materialize the parsed URLs to freeze the key universe, so the cascade stays exact even if the pages change.
    urls = materialize(
        pages.select("page_id", _lower_ascii(host).alias("host"), path.alias("path"))
    )
    # Safe to collect: there is one shape per (action, host label count, path length), regardless of the rule count.
    candidate_keys = _candidate_keys(
        rule_keys.select("action", "n_labels", "path_chars").distinct().collect()
    )

    urls = urls.withColumn("fitting", F.array().cast("array<string>"))
    n_passes = -(-rule_keys.count() // rules_per_cascade)
    for pass_index in range(n_passes):
        urls = materialize(urls) if pass_index else urls
        rule_bucket = rule_keys.where(
            F.pmod(F.xxhash64("key"), F.lit(n_passes)) == pass_index
        ).select("key")
        cascade = build_cascade(rule_bucket, urls.select(candidate_keys.alias("keys")))
        urls = urls.withColumn(
            "fitting", F.concat("fitting", cascade.listed_among(candidate_keys))
        )

    longest_match = F.array_max(
        F.transform("fitting", lambda key: F.struct(F.length(key), key.alias("key")))
    )["key"]
    verdict = F.coalesce(F.left(longest_match, F.lit(ACTION_CHARS)), F.lit(default))
    rule = F.substr(longest_match, F.lit(ACTION_CHARS + 1))
    return urls.select(
        "page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict")
    )


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    if invalid_rule := rules.where(
        F.col("action").isNull() | ~F.col("action").isin(*ACTIONS)
    ).first():
        raise ValueError(
            f"a rule's action must be one of {ACTIONS}, got {invalid_rule.action!r}"
        )
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    matchable_rules = rules.where(
        (host != "") & ~host.contains("/") & ((path == "") | path.startswith("/"))
    )
    shape_cols = (
        "action",
        F.size(F.split(host, r"\.")).alias("n_labels"),
        F.length(path).alias("path_chars"),
    )
    return materialize(
        matchable_rules.select(
            F.concat("action", host, path).alias("key"), *shape_cols
        ).distinct()
    )


def _candidate_keys(shapes: Sequence[tuple[str, int, int]]) -> Column:
    """Return a URL's candidate rule keys, one for each rule shape that its host and path are long enough to match."""
    actions, n_labels, path_chars = (
        F.lit([shape[i] for shape in shapes]) for i in range(3)
    )
    all_shapes = F.arrays_zip(
        actions.alias("action"),
        n_labels.alias("n_labels"),
        path_chars.alias("path_chars"),
    )

    def is_applicable(shape: Column) -> Column:
        shorter_suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), 1 - shape["n_labels"]
        )
        return (shape["path_chars"] <= F.length("path")) & (
            shorter_suffix != F.col("host")
        )

    def build_key(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["n_labels"]
        )
        return F.concat(shape["action"], domain, F.left("path", shape["path_chars"]))

    return F.transform(F.filter(all_shapes, is_applicable), build_key)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
