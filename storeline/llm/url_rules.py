"""Allow or block web pages by their URL.

Given rules for hosts and paths come first; the longest that fits decides.  For all
other URLs, combinations of URL tokens that go together with bad labels are mined by
FP-growth, and a URL that holds every token of such a combination is blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.llm.text import lower_ascii
from storeline.session import stored

BAD = "label:bad"
#: So many badly labelled URLs must hold a combination before it counts as evidence.
MIN_URLS = 5


@dataclass(frozen=True)
class HostRule:
    """``allow`` or ``block`` for a host with its subdomains, from ``path`` on."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (HostRule("allow", "com", "/"), HostRule("block", "example.com", "/en/"), HostRule("allow", "www.example.com", "/en/"),
         HostRule("block", "net", "/es/"), HostRule("block", "net", "/fr/"))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased; else empty."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple[HostRule, ...] = RULES) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, or NULL."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.name))]
    return F.coalesce(*fits) if fits else F.lit(None).cast("rule string, verdict string")


def url_tokens(url: Column) -> Column:
    """The tokens that combinations are made of.

    One token for each of nine places of a URL.  Their number does not grow with the
    URL, so neither do the combinations that two equal URLs share.
    """
    host, path = url_host(url), url_path(url)
    labels = F.split(host, r"\.")
    name = F.coalesce(F.try_element_at(labels, F.lit(-2)), F.lit(""))
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^=&#]*)", 1)
    places = {
        "scheme": F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^(.*?)://", 1),
        "top": F.substring_index(host, ".", -1), "name": name,
        "sub": F.when(F.size(labels) > 2, labels[0]), "parent": F.when(F.size(labels) > 3, labels[1]),
        "first": F.when(name.contains("-"), F.substring_index(name, "-", 1)),
        "folder": F.regexp_extract(path, "^/([^/]+)/", 1), "type": F.regexp_extract(path, r"\.([A-Za-z0-9]+)$", 1), "query": query}
    tokens = F.array(*[F.when(value != "", F.concat(F.lit(place + ":"), value)) for place, value in places.items()])
    return F.array_sort(F.array_compact(tokens))


def mine_bad_combinations(labelled: DataFrame, min_urls: int = MIN_URLS, min_confidence: float = 0.8) -> DataFrame:
    """Return ``(tokens, confidence, support)`` of token combinations that predict a bad label.

    ``labelled`` has columns ``url`` and ``bad`` (boolean).  At least
    ``min_urls`` bad URLs must hold a combination, however many are labelled.  A
    combination that contains a smaller one found as well is left out.
    """
    baskets = stored(labelled.where(F.col("bad").isNotNull()).select(
        F.concat(url_tokens(F.col("url")), F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>"))).alias("items")), "url-tokens")
    # Half a URL less, so that rounding the share up again gives the number itself.
    total, least = baskets.count(), min_urls - 0.5
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, least / max(total, 1)), minConfidence=min_confidence).fit(baskets)
    found = stored(model.associationRules.where((F.col("consequent") == F.array(F.lit(BAD))) & (F.col("support") * total > least))
                   .select(F.array_sort("antecedent").alias("tokens"), "confidence", "support"), "url-rules")
    # A smaller combination shares its first token with every larger one around it.
    smaller = found.select(F.col("tokens").alias("part"), F.col("tokens")[0].alias("token"))
    spread = found.select("tokens", F.explode("tokens").alias("token"))
    inside = (F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0)
    wide = spread.join(smaller, "token").where(inside).select("tokens").distinct()
    return found.join(wide, "tokens", "left_anti")


def match_combinations(token_sets: DataFrame, combinations: DataFrame) -> DataFrame:
    """The distinct ``tokens`` of ``token_sets`` that hold a whole combination.

    Combinations are listed under their first token; a URL looks up the lists of its own tokens.
    """
    index = combinations.groupBy(F.col("tokens")[0].alias("token")).agg(F.collect_set("tokens").alias("listed"))
    sought = token_sets.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
    whole = F.exists("listed", lambda c: F.size(F.array_except(c, F.col("tokens"))) == 0)
    return sought.join(index, "token").where(whole).select("tokens").distinct()


def judge_urls(pages: DataFrame, labelled: DataFrame, url_col: str = "url", rules: tuple[HostRule, ...] = RULES,
               min_urls: int = MIN_URLS, min_confidence: float = 0.8) -> DataFrame:
    """Add ``host, path, rule, verdict`` to the columns of ``pages``, for every row.

    Where no rule fits, ``rule`` is NULL and the mined combinations decide: ``block``
    if the URL holds one, else ``allow``.  So NULL and malformed URLs are allowed, as is
    everything when there are no labels.
    """
    row = F.struct(*(pages[c] for c in pages.columns))
    host, path = url_host(pages[url_col]), url_path(pages[url_col])
    seen = pages.select(row.alias("row"), host.alias("host"), path.alias("path"), url_tokens(pages[url_col]).alias("tokens"))
    blocked = match_combinations(seen, mine_bad_combinations(labelled, min_urls, min_confidence)).withColumnRenamed("tokens", "bad")
    given = fitting_rule(F.col("host"), F.col("path"), rules)
    mined = F.when(F.col("bad").isNotNull(), "block").otherwise("allow")
    return (seen.join(blocked, F.col("tokens") == F.col("bad"), "left")
            .select("row.*", "host", "path", given["rule"].alias("rule"), F.coalesce(given["verdict"], mined).alias("verdict")))
