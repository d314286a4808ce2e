"""Allow or block URLs by rules and, where no rule fits, by a learned classifier.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained from a small labelled URL table. Everything runs inside Spark's own
expressions and MLlib, so URLs are judged where they are read, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Kinds of sites that block lists and site directories name, by the verdict they should get.
SITE_NAMES = {
    "block": """
        adult adultchat adultfriends adserver adclicks adnetwork ads banners bets betting bingo bitcoin-doubler
        bonus-casino camgirls casino casinos cheap-cigarettes cheap-viagra cialis clickbait counterfeit cracks
        debt-relief diet-pills erotic escorts fake-watches forex-profit free-gift-cards free-money gambling
        get-followers hookup instant-loans jackpot keygen link-exchange lottery malware meds-online nude
        payday-loans pharmacy-discount phishing pills poker popunder porn prizes replica-bags roulette sex
        slots spam sportsbook spyware steroids sweepstakes torrents tracker tracking viagra warez webcams
        winner xxx
    """.split(),
    "allow": """
        academy airport archive arts astronomy bakery bank biology books bridge-club calendar camping
        chemistry chess church cinema city-council climate clinic college concerts cooking courts cycling
        dentist dictionary docs economics encyclopedia farm festival fire-brigade football forum furniture
        gallery garden geography government health history hospital hotel insurance journal kindergarten
        law library magazine maps mathematics medicine museum music newspaper nursery opera orchestra
        parks philosophy photos physics plumber poetry post radio railway recipes research restaurant
        sailing school science shop software sports theatre tickets tourism town-hall trains travel
        university weather wiki zoo
    """.split(),
}


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | F.endswith(host, F.lit("." + self.host))) & F.startswith(path, F.lit(self.path))


DEFAULT_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host after the first ``://``, A-Z lower-cased, and path up to ``?`` or ``#``.

    Both are empty for a null URL and for one without ``://``.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, parts, 1), UPPER, LOWER), F.regexp_extract(text, parts, 2)


def _grams(text: Column, mark: str) -> Column:
    """Strings of three to five characters of ``text``, digits alike, tagged with ``mark``."""
    framed = F.concat(F.lit("^"), F.regexp_replace(text, "[0-9]+", "0"), F.lit("$"))
    runs = [F.when(F.length(framed) >= size, F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(framed) - size + 1, F.lit(1))),
        lambda i, size=size: F.concat(F.lit(mark), F.substring(framed, i, F.lit(size)))))
        .otherwise(F.array().cast("array<string>")) for size in (3, 4, 5)]
    return F.concat(*runs)


def learn_urls(labelled: DataFrame, url_col: str = "url", verdict_col: str = "verdict",
               buckets: int = 1 << 14) -> PipelineModel:
    """Train the classifier on labelled URLs; each verdict is ``allow`` or ``block``."""
    host, path = host_and_path(F.col(url_col))
    known = labelled.where(F.col(verdict_col).isin("allow", "block")).select(
        F.concat(_grams(host, "h"), _grams(path, "p")).alias("grams"),
        (F.col(verdict_col) == "block").cast("double").alias("label"))
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="counts", numFeatures=buckets, binary=True),
        LogisticRegression(featuresCol="counts", labelCol="label", regParam=0.0003, standardization=False,
                           predictionCol="blocked", maxIter=25),
    ]).fit(known)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table: url and verdict.

    Every site name comes alone and joined to others of its verdict, with each ending,
    subdomain and language, so none of these tells anything.
    """
    names = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(verdict).alias("verdict"))
                      for verdict, group in SITE_NAMES.items() for i, first in enumerate(group)
                      for name in (first, f"{first}-{group[i - 7]}", f"{group[i - 16]}{first}")])
    places = F.array(*[F.struct(F.lit(sub).alias("sub"), F.lit(language).alias("language"))
                       for sub, language in (("", "en"), ("www.", "de"), ("m.", "fr"), ("blog.", "es"))])
    return (spark.range(0, 1, 1, 1).select(F.inline(names))
            .withColumn("ending", F.explode(F.array(F.lit("com"), F.lit("net"), F.lit("org"))))
            .withColumn("place", F.explode(places))
            .select(F.format_string("https://%s%s.example.%s/%s/1", "place.sub", "name", "ending", "place.language")
                    .alias("url"), "verdict"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES,
               url_col: str = "url") -> DataFrame:
    """``pages`` with a struct column ``judged``: host, path, rule and verdict.

    The longest rule that fits decides, and ``rule`` names it; otherwise ``rule`` is
    null and the classifier decides. URLs without a host are judged like any other.
    A column of ``pages`` named ``judged`` is replaced; no other name clashes.
    """
    host, path = host_and_path(F.col(url_col))
    split = pages.select(F.struct(*[c for c in pages.columns if c != "judged"]).alias("page"),
                         host.alias("host"), path.alias("path"))
    scored = learn_urls(labelled).transform(split.withColumn(
        "grams", F.concat(_grams(F.col("host"), "h"), _grams(F.col("path"), "p"))))
    fitting = [F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict")))
               for r in sorted(rules, key=lambda r: len(r.text), reverse=True)]
    learned = F.struct(F.lit(None).cast("string").alias("rule"),
                       F.when(F.col("blocked") == 1, "block").otherwise("allow").alias("verdict"))
    decision = F.coalesce(*fitting, learned)
    return (scored.withColumn("decision", decision)
            .select("page.*", F.struct("host", "path", "decision.rule", "decision.verdict").alias("judged")))
