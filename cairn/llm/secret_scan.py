"""Secrets in texts, judged by how many owners a value is found under.

Patterns find candidates. The hash of each value is then counted over the whole
corpus by distinct repositories and owners: a value copied under many owners is
an example from a manual or a tutorial, one that only few owners have and that
looks random is likely to be in use. Everything is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.common import saved

#: kind: pattern, the group that holds the value, and the least length of that value.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Long strings of mixed letters and digits. They count only where the corpus shows them to be in use.
KEY = (r"(?<![A-Za-z0-9+/_-])(?=[A-Z+/_0-9-]*[a-z])(?=[a-z+/_0-9-]*[A-Z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{24,}", 0, 24)
KINDS = (*PATTERNS, "key")
#: A value under so many owners is an example. Copies of one document lie under a few.
EXAMPLE_OWNERS = 6
#: Different characters that a value in use has at least; fewer look like a placeholder.
VARIED = 6
_STEP = 64


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """All matches of a pattern that are long enough, as structs with code point positions.

    The text between matches comes from ``split``; lengths summed up to a match
    give its start. Sums are taken over steps first, so long lists stay cheap.
    """
    rule = F.lit(pattern)

    def placed(matches: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), lambda x: F.length(x).cast("long"))
        return _let(gaps, lambda gap: _let(
            F.transform(matches, lambda x, i: F.length(x) + F.get(gap, i)), lambda both: _let(
                F.transform(F.sequence(F.lit(0), F.floor(F.size(both) / _STEP).cast("int")),
                            lambda s: _sum(F.slice(both, s * _STEP + 1, F.lit(_STEP)))), lambda steps: F.transform(
                    F.arrays_zip(matches.alias("m"), F.regexp_extract_all(text, rule, F.lit(group)).alias("v")),
                    lambda x, i: _let(
                        F.get(gap, i) + _sum(F.slice(steps, F.lit(1), F.floor(i / _STEP).cast("int")))
                        + _sum(F.slice(both, F.floor(i / _STEP).cast("int") * _STEP + 1, i % _STEP)),
                        lambda start: F.struct(
                            start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                            (start + F.length(x["m"])).alias("end"), x["v"].alias("value")))))))

    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint,value:string>>")
    found = _let(F.regexp_extract_all(text, rule, F.lit(0)), lambda m: F.when(F.size(m) > 0, placed(m)).otherwise(none))
    return F.filter(found, lambda s: F.length(s["value"]) >= least)


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """``(doc_id, secrets)`` for every row of ``docs``: spans by start, each with a verdict.

    A secret has ``start`` and ``end`` (code points, end exclusive), ``kind``,
    ``value_sha256``, ``owners``, ``repositories`` and ``verdict``: ``example``
    (under at least ``EXAMPLE_OWNERS`` owners), ``placeholder`` (few different
    characters) or ``live``. Matches of the named patterns are always listed,
    long mixed strings outside of them only when live. A null text counts as
    empty, a null owner or repository as none; repeated rows are listed again.
    """
    text = F.coalesce("text", F.lit(""))
    named = F.concat(*(_spans(text, kind, *rule) for kind, rule in PATTERNS.items()))
    found = saved(
        docs.select("doc_id", F.col(owner).cast("string").alias("owner"), F.col(repository).cast("string").alias("repository"),
                    named.alias("named"), _spans(text, "key", *KEY).alias("keys"))
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", "owner", "repository", F.concat("named", F.filter(
            "keys", lambda k: ~F.exists("named", lambda s: (s["start"] < k["end"]) & (k["start"] < s["end"])))).alias("spans")),
        "secret-candidates")
    each = (found.filter(F.size("spans") > 0).select("row", "doc_id", "owner", "repository", F.explode("spans").alias("s"))
            .withColumn("value_sha256", F.sha2("s.value", 256)))
    # Distinct pairs first, so that a value on very many rows is one row for each owner and repository.
    owners = each.select("value_sha256", "owner").distinct().groupBy("value_sha256").agg(F.count("owner").alias("owners"))
    repositories = (each.select("value_sha256", "repository").distinct()
                    .groupBy("value_sha256").agg(F.count("repository").alias("repositories")))
    varied = F.size(F.array_distinct(F.split("s.value", "")))
    verdict = (F.when(F.col("owners") >= EXAMPLE_OWNERS, "example").when(varied < VARIED, "placeholder").otherwise("live"))
    judged = (each.join(owners, "value_sha256").join(repositories, "value_sha256").withColumn("verdict", verdict)
              .withColumn("secret", F.struct(
                  "s.start", F.col("s.kind").alias("order"), "s.end", F.element_at(F.array(*map(F.lit, KINDS)), F.col("s.kind") + 1)
                  .alias("kind"), "value_sha256", "owners", "repositories", "verdict")))
    listed = F.when((F.col("secret.kind") != "key") | (F.col("verdict") == "live"), F.col("secret"))
    with_some = (judged.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(listed)).alias("secrets"))
                 .select("doc_id", F.transform("secrets", lambda s: s.dropFields("order")).alias("secrets")))
    kind = with_some.schema["secrets"].dataType
    return with_some.union(found.filter(F.size("spans") == 0).select("doc_id", F.array().cast(kind)))
