"""URL filtering: listed rules first, gradient-boosted trees for all other urls.

A rule names a host and the start of a path. Urls that a rule fits are labelled by it, and
they teach the trees, which see only lexical features: lengths, depth, share of digits,
entropy of the characters, number of parameters, and how urls with the same host suffix
were labelled.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = ("url_length", "host_length", "path_length", "depth", "host_labels", "digits", "entropy",
            "parameters", "hyphens", "suffix_blocked", "suffix_seen")
HOST_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
              ("net/es/", "block"), ("net/fr/", "block"))

URL_RULES_SQL = r"""
WITH parts AS (
  SELECT page_id,
         translate(regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)', 1, 's'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                   'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '^.*?://[^/?#]*([^?#]*)', 1, 's') AS path
  FROM pages),
rules(rule, verdict) AS (VALUES ('com/', 'allow'), ('example.com/en/', 'block'), ('www.example.com/en/', 'allow'),
                                ('net/es/', 'block'), ('net/fr/', 'block')),
fits AS (
  SELECT page_id, max_by(rule, length(rule)) AS rule, max_by(verdict, length(rule)) AS rule_verdict
  FROM parts JOIN rules ON ends_with('.' || host, '.' || split_part(rule, '/', 1))
                       AND starts_with(path, substr(rule, strpos(rule, '/')))
  GROUP BY page_id)
SELECT page_id, host, path, rule, rule_verdict FROM parts LEFT JOIN fits USING (page_id)
"""


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://`` or for a null url."""
    text = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, letters, letters.lower()), F.regexp_extract(text, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null where none does."""
    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return F.concat(F.lit("."), host).endswith("." + name) & path.startswith(slash + start)

    longest_first = sorted(rules, key=lambda r: -len(r[0]))
    return F.coalesce(*[F.when(fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
                        for rule, verdict in longest_first])


def _entropy(text: Column) -> Column:
    """Bits per character."""
    length = F.char_length(text)

    def part(c: Column) -> Column:
        share = (length - F.char_length(F.replace(text, c, F.lit("")))) / length
        return -share * F.log2(share)

    terms = F.transform(F.array_distinct(F.split(text, "")), part)
    return F.when(length > 0, F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)).otherwise(0.0)


def _features(parts: DataFrame, suffixes: DataFrame) -> DataFrame:
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    url = F.coalesce("url", F.lit(""))
    return (parts.join(suffixes, "suffix", "left")
            .withColumns({
                "url_length": F.char_length(url).cast("double"),
                "host_length": F.char_length("host").cast("double"),
                "path_length": F.char_length("path").cast("double"),
                "depth": count(F.col("path"), "/+[^/]"),
                "host_labels": count(F.col("host"), r"[^.]+"),
                "digits": count(url, "[0-9]") / F.greatest(F.char_length(url), F.lit(1)),
                "entropy": _entropy(url),
                "parameters": count(url, "[?&][^&#]"),
                "hyphens": count(F.col("host"), "-"),
                "suffix_blocked": F.coalesce("suffix_blocked", F.lit(0.5)),
                "suffix_seen": F.log1p(F.coalesce("suffix_seen", F.lit(0))),
            }))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...], training_urls: int = 20_000, trees: int = 12,
               depth: int = 4, seed: int = 1) -> DataFrame:
    """Verdict on every row of ``pages`` (page_id, url).

    ``rules`` are pairs (host and start of path, ``allow`` or ``block``); a rule fits its
    host and all subdomains, and the longest that fits decides. The other urls get the
    verdict of trees fitted on about ``training_urls`` distinct urls that rules fit, drawn
    by hash. Where the rules label no url, or all alike, that one verdict (else ``allow``)
    holds for all. Returns page_id, host, path, rule, verdict and ``block_score`` (0 to 1;
    null where a rule decides). Null urls have an empty host and path and are judged too.
    """
    host, path = url_parts(F.col("url"))
    parts = (pages.select("page_id", "url").withColumns({"host": host, "path": path})
             .withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
             .withColumn("suffix", F.substring_index("host", ".", -2)))
    blocked = (F.col("fit.verdict") == "block").cast("int")
    labelled = parts.where("fit is not null")
    suffixes = labelled.groupBy("suffix").agg(((F.sum(blocked) + 1) / (F.count("*") + 2)).alias("suffix_blocked"),
                                              F.count("*").alias("suffix_seen"))
    totals = labelled.agg(F.count("*").alias("n"), F.sum(blocked).alias("blocked")).first()
    out = ["page_id", "host", "path", F.col("fit.rule").alias("rule")]
    if not 0 < (totals.blocked or 0) < totals.n:
        only = "block" if totals.n and totals.blocked else "allow"
        return parts.select(*out, F.coalesce("fit.verdict", F.lit(only)).alias("verdict"),
                            F.when(F.col("fit").isNull(), F.lit(float(only == "block"))).alias("block_score"))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    drawn = F.pmod(F.xxhash64("url", F.lit(seed)), F.lit(1 << 30)) < int((1 << 30) * min(1.0, training_urls / totals.n))
    sample = _features(labelled.where(drawn).dropDuplicates(["url"]), suffixes)
    model = (GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=32, seed=seed, labelCol="label")
             .fit(assembler.transform(sample.withColumn("label", blocked.cast("double"))).select("features", "label")))
    judged = model.transform(assembler.transform(_features(parts, suffixes)))
    score = vector_to_array("probability")[1]
    return judged.select(*out, F.coalesce("fit.verdict", F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"),
                         F.when(F.col("fit").isNull(), score).alias("block_score"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on every crawled page's url under the host rules."""
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet"), HOST_RULES)
