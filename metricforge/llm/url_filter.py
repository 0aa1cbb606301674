"""Accept or reject web pages by their url: site rules first, then a weighted vocabulary.

One Aho-Corasick automaton finds all terms of a url in a single pass. A hit counts only between
word boundaries (a letter or digit on neither side). One strict term rejects the url; soft terms
reject it when several distinct ones occur.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from metricforge.llm.session import ship_package

#: Terms of which one is enough to reject a url.
STRICT_TERMS = ("casino", "escort", "hentai", "porn", "pornhub", "sexcam", "viagra", "warez", "xxx")
#: Terms that also occur in harmless urls.
SOFT_TERMS = (
    "adult", "bet", "bets", "betting", "bonus", "cheap", "cracked", "dating", "deals", "free", "jackpot", "loan",
    "nude", "pills", "poker", "sexy", "slots", "torrent", "win", "winner",
)
#: Distinct soft terms that together reject a url.
SOFT_LIMIT = 2
#: (verdict, host and path): fits the host, its subdomains and all paths that start with the rule's.
SITE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def url_parts(url) -> tuple:
    """Host (A-Z lower-cased) and path of a url column; both empty for NULL or a url without `://`.

    The host ends at the first `/`, `?` or `#`, the path at the first `?` or `#`.
    """
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*(/[^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def rule_finder(rules: Sequence[tuple[str, str]]):
    """A function from host and path to the longest fitting rule, as (rule, verdict), or (None, None)."""
    by_host: dict[str, list[tuple[str, str, str]]] = {}
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        host, _, path = rule.partition("/")
        by_host.setdefault(host, []).append(("/" + path, rule, verdict))

    def find(host: str, path: str) -> tuple[str | None, str | None]:
        best: tuple[str | None, str | None] = (None, None)
        while host:
            for start, rule, verdict in by_host.get(host, ()):
                if path.startswith(start):
                    if best[0] is None or len(rule) > len(best[0]):
                        best = rule, verdict
                    break
            host = host.partition(".")[2]
        return best

    return find


def term_counter(terms: Mapping[str, bool]):
    """A function from text to (strict terms, soft terms) found in it; `terms` maps each term to whether it is strict."""
    automaton = ahocorasick.Automaton()
    for term, strict in terms.items():
        automaton.add_word(term, (term, strict))
    automaton.make_automaton()

    def count(text: str) -> tuple[list[str], list[str]]:
        found: tuple[set, set] = (set(), set())
        for end, (term, strict) in automaton.iter(text):
            start = end + 1 - len(term)
            if (start == 0 or not text[start - 1].isalnum()) and (end + 1 == len(text) or not text[end + 1].isalnum()):
                found[not strict].add(term)
        return sorted(found[0]), sorted(found[1])

    return count


def filter_urls(
    pages: DataFrame,
    url: str = "url",
    rules: Sequence[tuple[str, str]] = SITE_RULES,
    strict_terms: Sequence[str] = STRICT_TERMS,
    soft_terms: Sequence[str] = SOFT_TERMS,
    soft_limit: int = SOFT_LIMIT,
) -> DataFrame:
    """`pages` with a struct column `url_filter` (host, path, rule, verdict, strict_terms, soft_terms).

    Every row stays, repeated ones too. NULL and empty urls have no host, no rule and the verdict
    allow. A column called `url_filter` is replaced.
    """
    ship_package(pages.sparkSession)
    terms = {t: False for t in soft_terms} | {t: True for t in strict_terms}
    fields = ["rule", "verdict", "strict_terms", "soft_terms"]
    kinds = [pa.string(), pa.string(), pa.list_(pa.string()), pa.list_(pa.string())]

    @F.arrow_udf(StructType().add("rule", StringType()).add("verdict", StringType())
                 .add("strict_terms", ArrayType(StringType())).add("soft_terms", ArrayType(StringType())))
    def judge(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        find, count = rule_finder(rules), term_counter(terms)
        for urls, hosts, paths in batches:
            rows = []
            for text, host, path in zip(urls.to_pylist(), hosts.to_pylist(), paths.to_pylist(), strict=True):
                rule, verdict = find(host, path)
                strict, soft = count((text or "").lower())
                rejected = strict or len(soft) >= soft_limit
                rows.append((rule, verdict or ("block" if rejected else "allow"), strict, soft))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], fields)

    host, path = url_parts(F.col(url))
    judged = judge(F.col(url), host, path)
    return pages.withColumn("url_filter", judged).withColumn(
        "url_filter",
        F.struct(host.alias("host"), path.alias("path"), *[F.col("url_filter")[f].alias(f) for f in fields]),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the url of every row of `pages`."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).select("page_id", "url_filter.*")
