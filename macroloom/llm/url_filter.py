"""Match URLs against host and path rules using a sort-merge range join.

With its labels reversed, `www.example.net` becomes `net.example.www.`, so a host and all its subdomains occupy the key
interval from `net.example.` up to `net.example/`. These intervals are either nested or disjoint, so a single pass over
URLs and rules in key order needs only a stack of the hosts containing the current key. Neither side is broadcast.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macroloom.llm.tasks import shuffle_partitions

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
SAMPLES_PER_PARTITION = 32


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, the best matching `rule` and its `verdict` for each page.

    `rules` has the columns `host`, `path` and `verdict` (allow or block), and may be of any size. A rule matches URLs
    on its host or any subdomain whose path starts with the rule's path. The longest rule wins; ties go to block, then
    to the longer host. If no rule matches, `rule` is null and the verdict is `default`.

    The host runs from the first `://` to `/`, `?` or `#`, with A-Z lower-cased; the path then runs to `?` or `#`.
    Both are empty for a URL that is null or lacks `://`, and neither is truncated. A null rule path matches every
    path; rules without a host or a valid verdict are ignored. Duplicate pages and rows with null ids are preserved,
    other columns are ignored, and either table may be empty.
    """
    url = F.coalesce("url", F.lit(""))
    urls = pages.select(
        "page_id",
        "url",
        _ascii_lower(F.regexp_extract(url, HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, HOST_AND_PATH, 2).alias("path"),
    ).withColumn("key", _reversed_host("."))
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    intervals = (
        valid_rules.select(
            _ascii_lower(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
            "verdict",
        )
        .distinct()
        .withColumn("key", _reversed_host("."))
    )

    # A skewed host spans several ranges, so salt its pages across them. Replicate rules to every range they overlap.
    bounds = _range_bounds(urls)
    first = _count_below(bounds, F.col("key"))
    last = _count_below(bounds, F.concat("key", F.lit("\0")))
    salted_urls = urls.withColumn(
        "range", first + F.pmod(F.hash("page_id", "url"), last - first + 1)
    )
    replicated_rules = intervals.withColumn(
        "range", F.explode(F.sequence(first, _count_below(bounds, _reversed_host("/"))))
    )
    merged = (
        salted_urls.unionByName(replicated_rules, allowMissingColumns=True)
        .repartition("range")
        .sortWithinPartitions("key", F.col("verdict").asc_nulls_last())
        .drop("range")
    )
    schema = (
        merged.select("page_id", "url", "host", "path")
        .schema.add("rule", "string")
        .add("verdict", "string")
    )
    return merged.mapInArrow(partial(_match_rules, default), schema)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host(suffix: str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit(suffix))


def _range_bounds(urls: DataFrame) -> list[str]:
    """Return keys that split the URLs into roughly equal ranges. Sampling affects load balancing, not results."""
    n_samples = SAMPLES_PER_PARTITION * shuffle_partitions(urls.sparkSession)
    sample = (
        urls.select("key", F.xxhash64("page_id", "url").alias("draw"))
        .orderBy("draw")
        .take(n_samples)
    )
    return sorted(row.key for row in sample)[
        SAMPLES_PER_PARTITION::SAMPLES_PER_PARTITION
    ]


def _count_below(bounds: list[str], key: Column) -> Column:
    """Count the sorted `bounds` that are less than `key`, using binary search."""
    if not bounds:
        return F.lit(0)
    table = F.lit(bounds)
    steps = F.lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda n, step: F.when(F.get(table, n + step - 1) < key, n + step).otherwise(n),
    )


@dataclass
class _HostRules:
    """The rules for one host, indexed by path length and then by path."""

    key: str
    host: str
    verdicts: dict[int, dict[str, str]] = field(default_factory=dict)

    def add(self, path: str, verdict: str) -> None:
        """Add a rule. Rules arrive sorted by verdict, so block overwrites allow."""
        self.verdicts.setdefault(len(path), {})[path] = verdict

    def fitting(self, path: str) -> Iterator[tuple[int, str, int, str]]:
        """Yield (length, verdict, host length, text) for each rule matching `path`; the largest takes precedence."""
        for length, by_path in self.verdicts.items():
            if verdict := by_path.get(path[:length]):
                yield len(self.host) + length, verdict, len(
                    self.host
                ), self.host + path[:length]


def _match_rules(
    default: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    stack: list[_HostRules] = []
    for batch in batches:
        rules, verdicts = [], []
        for key, host, path, verdict in zip(
            *batch.select(["key", "host", "path", "verdict"]).to_pydict().values()
        ):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is not None:
                if not stack or stack[-1].key != key:
                    stack.append(_HostRules(key, host))
                stack[-1].add(path, verdict)
                continue
            matches = (
                rule for host_rules in stack for rule in host_rules.fitting(path)
            )
            _, page_verdict, _, rule = max(matches, default=(0, default, 0, None))
            rules.append(rule)
            verdicts.append(page_verdict)
        pages = batch.filter(batch["verdict"].is_null()).select(
            ["page_id", "url", "host", "path"]
        )
        pages = pages.append_column("rule", pa.array(rules, pa.string()))
        yield pages.append_column("verdict", pa.array(verdicts, pa.string()))
