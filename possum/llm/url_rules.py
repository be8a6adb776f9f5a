"""Allow and block rules for page addresses, in DataFrame functions only.

Every rule is filed under the rarest of its literal tokens, counted over all
addresses to be judged. An address is cut into tokens, which fetch the rules
filed under them; only those rules' regular expressions run on it. Rules
without a literal token are tried on every address.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPLIT = r"[^a-zA-Z0-9]+"


class Rule(NamedTuple):
    """A rule for a site or for a pattern.

    A site rule is ``host/path``: it fits the host and its subdomains where the
    address's path starts with the rule's. A pattern starts with ``*`` and is
    searched in host and path, with a dot before the host and a slash after the
    path; each further ``*`` stands for any characters. A host pattern starts
    with ``://*`` and is searched in the host without its top-level domain, with a
    dot at either end and hyphens read as dots, so ``://*.ads.`` finds the word in ``my-ads.com``.
    """

    text: str
    verdict: str  # allow or block


# Places of a site that hold no prose: sign-in, baskets, adverts and trackers.
PLACES = (
    "*/login/", "*/login.", "*/signin/", "*/signin.", "*/cart/", "*/cart.", "*/checkout/", "*/checkout.",
    "*/ads/", "*/tracking/", "*/cgi-bin/", "*/wp-admin/", "*.doubleclick.", "*/search/*/page/",
)
# Host names of gambling, pill, adult, advert and spam sites: these letters anywhere, or these whole words,
# some only in pairs, since each alone also names schools, clinics and news. The top-level domain is no word.
HOST_PARTS = ("casino", "gambling", "poker", "viagra", "porn", "adserver")
HOST_WORDS = (
    "bet", "bets", "betting", "slots", "roulette", "jackpot", "pill", "pills", "cialis", "xxx", "escorts",
    "adult.x", "adult.video", "adult.videos", "adult.cams", "sex.video", "sex.videos", "sex.cams", "sex.shop",
    "ads", "adverts", "tracker", "spam",
)
PATTERNS = tuple(Rule(p, "block") for p in (*PLACES, *(f"://*{p}" for p in HOST_PARTS), *(f"://*.{w}." for w in HOST_WORDS)))


def _literal(text: Column) -> Column:
    """A regular expression that matches ``text`` itself."""
    return F.regexp_replace(text, r"([^a-zA-Z0-9/*])", r"\\$1")


def _rule_table(spark, rules: list[Rule]) -> DataFrame:
    """Rules with their regular expression over ``host path`` and their literal tokens."""
    rows = spark.createDataFrame([(r.text, r.verdict) for r in rules], "rule string, verdict string")
    in_host = F.col("rule").startswith("://*")
    site = ~F.col("rule").startswith("*") & ~in_host
    text = F.when(in_host, F.expr("substring(rule, 5)")).otherwise(F.expr("substring(rule, 2)"))
    slash = F.expr("instr(rule, '/')")
    host = F.translate(F.expr("substring(rule, 1, instr(rule, '/') - 1)"), UPPER, LOWER)
    path = F.when(slash > 0, F.expr("substring(rule, instr(rule, '/'))"))
    pattern = F.regexp_replace(_literal(text), r"\*", "[^\\\\n]*")
    regex = F.when(site, F.concat(F.lit(r"^(?:[^\n]*\.)?"), _literal(host), F.lit("\n"), F.regexp_replace(_literal(path), r"\*", r"\\*")))
    # A token at the open end of a rule may go on in the address, so it can't be looked up.
    closed = F.regexp_extract_all(
        F.when(site, F.concat(F.lit("."), host, path)).otherwise(text),
        F.lit(r"(?<=[^a-zA-Z0-9*])([a-zA-Z0-9]+)(?=[^a-zA-Z0-9*])"), F.lit(1),
    )
    part = F.when(site, "site").when(in_host, "host").otherwise("address")
    return rows.select("rule", "verdict", part.alias("part"), regex.alias("sited"), pattern.alias("pattern"), closed.alias("tokens")).select(
        "rule", "verdict", "part", F.coalesce("sited", "pattern").alias("regex"), "tokens"
    )


def judge_urls(pages: DataFrame, rules: list[Rule], patterns: tuple[Rule, ...] = PATTERNS, url_column: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each address.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; the path goes on to ``?``, ``#`` or the end. Both are
    empty if the address is NULL or has no ``://``. Of the site ``rules`` that
    fit, the longest wins (then the alphabetically first) and is named in
    ``rule``. Without one, an address is blocked if any of ``patterns`` blocks
    it and none allows it, else allowed. Rows are kept as they are; columns
    with the four names are replaced.

    The rules are one value that every task holds, so they should be thousands
    rather than millions.
    """
    url = F.coalesce(F.col(url_column), F.lit(""))
    scheme = F.instr(url, "://")
    rest = F.when(scheme > 0, F.substring(url, scheme + 3, F.length(url))).otherwise(F.lit(""))
    judged = pages.withColumns({
        "host": F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
        "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
    })
    tokens = F.array_distinct(F.split(F.concat_ws("\n", "host", "path"), SPLIT))
    table = _rule_table(pages.sparkSession, [*rules, *patterns])
    literals = sorted({t for r in table.select("tokens").collect() for t in r.tokens})
    wanted = F.array(*[F.lit(t) for t in literals]) if literals else F.expr("cast(array() as array<string>)")
    seen = judged.select(F.explode(F.array_intersect(tokens, wanted)).alias("token")).groupBy("token").count()
    common = {r["token"]: r["count"] for r in seen.collect()}

    shelves: dict[str, list] = {}
    for row in table.collect():
        rarest = min(row.tokens, key=lambda t: (common.get(t, 0), t), default="")
        shelves.setdefault(rarest, []).append(row)
    entry = lambda r: F.struct(F.lit(r.rule).alias("rule"), F.lit(r.verdict).alias("verdict"), F.lit(r.part).alias("part"), F.lit(r.regex).alias("regex"))
    nothing = F.expr("cast(array() as array<struct<rule:string,verdict:string,part:string,regex:string>>)")
    filed = F.create_map(*[x for token, held in shelves.items() for x in (F.lit(token), F.array(*map(entry, held)))]) if shelves else None
    fetch = lambda t: F.coalesce(F.element_at(filed, t), nothing)
    known = F.array_intersect(F.concat(tokens, F.array(F.lit(""))), F.array(*[F.lit(t) for t in shelves])) if shelves else None
    candidates = F.flatten(F.transform(known, fetch)) if shelves else nothing
    address = F.concat(F.col("host"), F.lit("\n"), F.col("path"))
    joined = F.concat(F.lit("."), F.col("host"), F.col("path"), F.lit("/"))
    words = F.concat(F.lit("."), F.translate(F.regexp_replace("host", r"\.?[^.]*$", ""), "-", "."), F.lit("."))
    searched = lambda r: F.when(r["part"] == "site", address).when(r["part"] == "host", words).otherwise(joined)
    fitting = F.filter(candidates, lambda r: F.regexp_like(searched(r), r["regex"]))
    judged = judged.withColumn("rule", fitting)
    order = F.transform(F.filter("rule", lambda r: r["part"] == "site"), lambda r: F.struct((-F.length(r["rule"])).alias("size"), r["rule"].alias("rule"), r["verdict"].alias("verdict")))
    best = F.array_min(order)
    matched = F.filter("rule", lambda r: r["part"] != "site")
    by_pattern = F.when(
        F.exists(matched, lambda r: r["verdict"] == "block") & ~F.exists(matched, lambda r: r["verdict"] == "allow"), "block"
    ).otherwise("allow")
    return judged.withColumns({"verdict": F.coalesce(best["verdict"], by_pattern), "rule": best["rule"]})
