"""Judge URLs by domain rules, and by a logistic regression where no rule fits.

The regression works on hashed character n-grams of host and path. It is fitted on a small labelled
table of URLs; its coefficients then are one literal array in a plain SQL expression, so scoring a
web crawl is a single scan of the url column without Python and without a shuffle.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.common import let

BUCKETS = 4096
GRAMS = (3, 4)

# Words in the host names of sites that curated block lists hold, and of ordinary sites.
UNWANTED = """casino poker slots betting bets jackpot roulette gambling bingo porn xxx sex nude cams escorts hentai
    erotic adult milf pills viagra cialis pharma meds rx payday loans fastcash replica counterfeit crack keygen warez
    serials torrents seo backlinks spam linkfarm clicks prizes giveaway hotsingles hookup adtracker bannerads
    popunder""".split()
ORDINARY = """library university museum weather science thenews cityhall garden recipes history physics software travel
    health football literature cinema railways parliament teachers wildlife chemistry orchestra thread station nations
    thinkers mathematics theatre northern brothers tuition essex alphabet better between cashmere classics archive
    bank bakery bicycle council court doctor energy farm gazette hospital insurance journal kitchen language maps music
    painting research school tennis village water express sister exhibition mixed media medicine campus camping postal
    crackers spanish target serious""".split()
# Many hosts are invented names. Two common syllables make one, and nothing speaks against such a name.
SYLLABLES = """al an ar ba ble co de el en er fa in ing ka li lo ly ment mo ness no on or ra re ri sh st ta th ti tion to
    ver vi wo""".split()
# Both kinds of host names go with the same other words, ends and paths, so these tell nothing.
BESIDE = ["{}", "{}s", "{}online", "best{}", "free-{}", "{}-shop", "my{}", "{}24", "{}hub", "the{}", "{}-world", "top-{}",
          "{}club", "{}king", "real{}", "{}tube", "mega{}now", "new{}place", "go{}video", "all{}guide"]
PREFIXES = ["", "www.", "blog.", "m.", ""]
SUFFIXES = [".example.com", ".com", ".example.org", ".net", ".example.net", ".org", ".info"]
PATHS = ["/en/", "/fr/12", "/de/345.html", "/es/678", "/", "", "/index.php", "/2024/05/page", "/en/90.html"]


def seed_urls(spark: SparkSession) -> DataFrame:
    """(url, label): the built-in labelled table, 1 for hosts to block; both classes share prefixes, ends and paths."""
    rows = []
    unwanted, ordinary = ([form.format(word) for word in words for form in BESIDE] for words in (UNWANTED, ORDINARY))
    for label, names in ((1, unwanted), (0, ordinary + [a + b for a in SYLLABLES[::2] for b in SYLLABLES[1::2]])):
        rows += [(f"https://{PREFIXES[i % len(PREFIXES)]}{name}{SUFFIXES[i % len(SUFFIXES)]}{PATHS[i % len(PATHS)]}", label)
                 for i, name in enumerate(names)]
    return spark.createDataFrame(rows, "url string, label int")


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def host_of(url: Column) -> Column:
    """What follows the first '://' up to '/', '?', '#' or the end, A-Z in lower case; '' without '://'."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to '?', '#' or the end; '' without '://'."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _buckets(host: Column, path: Column) -> Column:
    """Hash buckets of the distinct character n-grams; host and path are kept apart by their marks."""
    def grams_of(text, n):
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.pmod(F.xxhash64(F.lit(n), F.substring(text, i, F.lit(n))),
                                                    F.lit(BUCKETS)))

    def grams(text):
        return F.array_distinct(F.concat(*[grams_of(text, n) for n in GRAMS]))

    return let(F.concat(F.lit("^"), host, F.lit("$"), path, F.lit("$")), grams)


def fit_url_model(labelled: DataFrame, regularisation: float = 0.0001) -> tuple[list[float], float]:
    """(coefficients, intercept) for (url, label 0/1); the table is small by intent.

    Rows without url or label are left out. With one class only, the model always gives that class.
    """
    rows = labelled.where(F.col("url").isNotNull() & F.col("label").isNotNull())
    classes = [r[0] for r in rows.select("label").distinct().limit(3).collect()]
    if len(classes) < 2:
        return [0.0] * BUCKETS, 20.0 if classes == [1] else -20.0
    found = _buckets(host_of(F.col("url")), path_of(F.col("url"))).cast("array<string>")
    rows = rows.select(F.col("label").cast("double").alias("label"), found.alias("found"))
    buckets = CountVectorizer(inputCol="found", outputCol="features", vocabSize=BUCKETS, binary=True).fit(rows)
    model = (LogisticRegression(maxIter=50, regParam=regularisation, standardization=False)
             .fit(buckets.transform(rows).select("label", "features")))
    coefficients = [0.0] * BUCKETS
    for bucket, weight in zip(buckets.vocabulary, model.coefficients):
        coefficients[int(bucket)] = round(float(weight), 6)
    return coefficients, float(model.intercept)


def _rule_for(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits the url, else null."""
    def fits(rule):
        domain, start = rule[1].split("/", 1)
        on_host = (host == domain) | host.endswith("." + domain)
        return on_host & path.startswith("/" + start)

    # Tried from the longest to the shortest; equal lengths in the order given.
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r[1])):
        chosen = F.when(fits(rule), F.struct(F.lit(rule[1]).alias("rule"), F.lit(rule[0]).alias("verdict"))
                        ).otherwise(chosen)
    return chosen


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], labelled: DataFrame | None = None,
               threshold: float = 0.5) -> DataFrame:
    """``pages`` (with a url column) plus host, path, rule, block_score and verdict.

    rules: ('allow' or 'block', 'domain/path start'). A rule fits its domain and all subdomains if
    the path starts with the rule's; the longest fitting rule decides, and rule is null where none
    fits. The others are blocked when the model gives at least ``threshold``. A missing url, or one
    without '://', has an empty host and path and is judged by the model like any other. Repeated
    rows are judged alike; columns of these names are replaced.
    """
    coefficients, intercept = fit_url_model(seed_urls(pages.sparkSession) if labelled is None else labelled)
    weights = F.expr("array(" + ",".join(f"{w!r}D" for w in coefficients) + ")")
    added = ("host", "path", "rule", "block_score", "verdict")
    kept = pages.select(*[c for c in pages.columns if c.lower() not in added])
    rows = kept.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    total = F.aggregate(_buckets(F.col("host"), F.col("path")), F.lit(intercept),
                        lambda acc, b: acc + F.get(weights, b.cast("int")))
    return (rows.withColumn("rule", _rule_for(F.col("host"), F.col("path"), rules))
            .withColumn("block_score", 1 / (1 + F.exp(-total)))
            .withColumn("verdict", F.coalesce(F.col("rule.verdict"),
                                              F.when(F.col("block_score") >= threshold, "block").otherwise("allow")))
            .withColumn("rule", F.col("rule.rule"))
            .select(*kept.columns, *added))
