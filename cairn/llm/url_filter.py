"""URL verdicts from curated rules and from mined association rules.

Curated rules decide where they fit. For other URLs, FP-growth mines which
combinations of URL tokens go with blocked pages; rules with enough support and
confidence block the URLs that hold all their tokens. An inverted index from a
rule's rarest token finds the rules that can match.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.common import lower_ascii, saved

MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.8
_BLOCKED = "verdict=block"


@dataclass(frozen=True)
class HostRule:
    """A verdict for a host with its subdomains, below a path."""

    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Different parts of a URL: host labels, path segments and query parameters, without bare numbers."""
    query = F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^?#]*\?([^#]*)", 1), F.lit(""))

    def named(name: str, part: Column, mark: str) -> Column:
        return F.transform(F.split(part, mark), lambda x: F.when(~x.rlike(r"\A[0-9]*(\.[a-z]+)?\z"), F.concat(F.lit(name), x)))

    return F.array_sort(F.array_compact(F.array_distinct(F.concat(
        named("host:", url_host(url), r"\."), named("path:", url_path(url), "/"), named("query:", query, "&")))))


def curated_rule(host: Column, path: Column, rules: list[HostRule]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; nulls where none does."""
    ordered = sorted(rules, key=lambda r: (-len(str(r)), str(r)))
    fits = [((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path) for r in ordered]
    first = lambda values: F.coalesce(F.lit(None).cast("string"), *(F.when(f, F.lit(v)) for f, v in zip(fits, values)))
    return first([str(r) for r in ordered]), first([r.verdict for r in ordered])


def mine_block_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations of ``labelled(url, blocked)`` that go with blocked pages.

    Columns: ``tokens``, ``confidence``, ``support`` and ``key``, the token of
    the rule found in the fewest URLs. A rule that only adds tokens to a
    shorter one is left out. Null URLs and labels are ignored.
    """
    baskets = saved(labelled.select("url", "blocked").dropna().select(F.concat(url_tokens(F.col("url")), F.when(
        F.col("blocked"), F.array(F.lit(_BLOCKED))).otherwise(F.array().cast("array<string>"))).alias("items"))
        .filter(F.size("items") > 0), "url-baskets")
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = saved(model.associationRules.filter(F.col("consequent")[0] == _BLOCKED)
                  .select(F.array_sort("antecedent").alias("tokens"), "confidence", "support"), "url-rules")
    # One row a rule, and rules have a least support, so their number does not follow the input.
    longer = (rules.select("tokens", F.explode("tokens").alias("token"))
              .join(rules.select(F.col("tokens").alias("shorter"), F.col("tokens")[0].alias("token")), "token")
              .filter((F.size("shorter") < F.size("tokens")) & (F.size(F.array_except("shorter", "tokens")) == 0)))
    shortest = rules.join(longer.select("tokens").distinct(), "tokens", "left_anti")
    counts = baskets.select(F.explode("items").alias("token")).groupBy("token").count()
    keys = (shortest.select("tokens", F.explode("tokens").alias("token")).join(counts, "token")
            .groupBy("tokens").agg(F.min(F.struct("count", "token"))["token"].alias("key")))
    return shortest.join(keys, "tokens")


def judge_urls(pages: DataFrame, rules: list[HostRule], mined: DataFrame) -> DataFrame:
    """``(page_id, url, host, path, rule, verdict)`` for every row of ``pages``.

    ``rule`` is the curated rule that decides, else null; ``mined`` is what
    ``mine_block_rules`` returns. A URL that no rule matches is allowed, as is a
    null one. Repeated rows give repeated results; other columns are ignored.
    """
    url = F.col("url")
    own = pages.select("page_id", "url", url_host(url).alias("host"), url_path(url).alias("path"),
                       F.coalesce(url_tokens(url), F.array().cast("array<string>")).alias("tokens"))
    rule, verdict = curated_rule(F.col("host"), F.col("path"), rules)
    # URLs without their numbers are few, however many pages a host has.
    index = mined.select(F.col("key").alias("token"), F.col("tokens").alias("needed"))
    blocked = (own.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token")).join(index, "token")
               .filter(F.size(F.array_except("needed", "tokens")) == 0)
               .select("tokens", F.lit("block").alias("mined")).distinct())
    return (own.join(blocked, "tokens", "left")
            .select("page_id", "url", "host", "path", rule.alias("rule"),
                    F.coalesce(verdict, "mined", F.lit("allow")).alias("verdict")))
