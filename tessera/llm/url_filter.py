"""URL filtering: host and path rules, and gradient-boosted trees for the URLs that no rule decides.

The trees read lexical features only and learn from labelled URLs. Where nobody has labelled any, hosts
that name a spam trade serve as blocked examples and all other hosts as allowed ones.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.steps import written
from tessera.sources.tables import scan

#: (verdict, host and path start); a rule holds for its host and all subdomains, and the longest wins.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: Words in a host name that mark a URL as a blocked example.
SPAM_TRADES = ("casino", "pills", "spam", "viagra", "porn", "betting", "payday", "replica")
FEATURES = (
    "length", "host_length", "host_labels", "hyphens", "depth", "digit_ratio", "entropy", "parameters",
    "suffix_block_rate", "folder_block_rate",
)
#: Labelled URLs that the trees learn from, at most; a larger set is thinned evenly by hash.
MOST_TRAINING_ROWS = 500_000


def with_url_parts(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (lower case) and ``path``; both are empty for a null URL or one without ``://``."""
    value = F.coalesce(F.col(url), F.lit(""))
    at = F.instr(value, "://")
    rest = F.when(at > 0, F.substring(value, at + 3, F.length(value))).otherwise("")
    return urls.withColumns({
        "host": F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), ascii_uppercase, ascii_lowercase),
        "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
    })


def matching_rule(rules: tuple[tuple[str, str], ...] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; both null if none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = text.partition("/")
        fits = F.concat(F.lit("."), F.col("host")).endswith("." + host) & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def with_url_features(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add the lexical features of every URL, and the suffix and first folder whose label rates count."""
    value = F.coalesce(F.col(url), F.lit(""))
    length = F.length(value)
    shares = F.transform(
        F.array_distinct(F.split(value, "")),
        lambda char: (length - F.length(F.replace(value, char, F.lit("")))) / length,
    )
    entropy = F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    return urls.withColumns({
        "length": length.cast("double"),
        "host_length": F.length("host").cast("double"),
        "host_labels": F.size(F.split("host", r"\.")).cast("double"),
        "hyphens": (F.length("host") - F.length(F.replace("host", F.lit("-"), F.lit("")))).cast("double"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda part: part != "")).cast("double"),
        "digit_ratio": F.when(length > 0, F.length(F.regexp_replace(value, r"[^0-9]", "")) / length).otherwise(0.0),
        "entropy": F.when(length > 0, entropy).otherwise(0.0),
        "parameters": F.size(F.regexp_extract_all(value, F.lit(r"[?&][^=&#]+="), F.lit(0))).cast("double"),
        "__suffix": F.regexp_extract("host", r"([^.]*)$", 1),
        "__folder": F.regexp_extract("path", r"^/([^/]*)/", 1),
    })


def label_rates(labelled: DataFrame, part: str, blocked: str, name: str) -> DataFrame:
    """Share of blocked URLs for every value of ``part``, smoothed towards one half.

    The table is written, so that Spark knows its size when it chooses how to join it.
    """
    rates = labelled.groupBy(part).agg(F.count("*").alias("__n"), F.sum(blocked).alias("__blocked"))
    return written(rates.select(part, ((F.col("__blocked") + 1) / (F.col("__n") + 2)).alias(name)))


def judge_urls(urls: DataFrame, labelled: DataFrame, url: str = "url", blocked: str = "blocked",
               most_training_rows: int = MOST_TRAINING_ROWS) -> DataFrame:
    """Add ``block_score``, the trees' probability that a URL should be blocked.

    ``labelled`` holds URLs with ``blocked`` 0 or 1; rows with a null label are left out. Both frames need
    the columns of :func:`with_url_parts`. Without labels of both kinds there is nothing to learn: the
    score is then the share of blocked labels, or 0 without any. Null, empty and repeated URLs get a score like any
    other, an empty table stays empty, and other columns come back as they were, whatever their names; only
    ``block_score`` is replaced.
    """
    urls = urls.drop("block_score")
    known = with_url_features(labelled.where(F.col(blocked).isNotNull()).select(
        F.col(url).alias("__url"), "host", "path", F.col(blocked).alias("__blocked")), "__url")
    known = known.select("__suffix", "__folder", *FEATURES[:-2], F.col("__blocked").cast("double").alias("__label"))
    total, positive = known.agg(F.count("*"), F.sum("__label")).first()
    if not total or positive in (0, total):
        return urls.withColumn("block_score", F.lit(float((positive or 0) / max(total, 1))))
    suffixes = label_rates(known, "__suffix", "__label", "suffix_block_rate")
    folders = label_rates(known, "__folder", "__label", "folder_block_rate")

    def vectors(frame: DataFrame) -> DataFrame:
        rated = frame.join(suffixes, "__suffix", "left").join(folders, "__folder", "left")
        rated = rated.fillna(0.5, ["suffix_block_rate", "folder_block_rate"])
        return VectorAssembler(inputCols=list(FEATURES), outputCol="__features").transform(rated)

    training = vectors(known)
    if total > most_training_rows:
        keep = F.pmod(F.xxhash64(*FEATURES, F.monotonically_increasing_id()), F.lit(1 << 20))
        training = training.where(keep < int((1 << 20) * most_training_rows / total))
    learner = GBTClassifier(
        featuresCol="__features", labelCol="__label", predictionCol="__prediction", maxIter=12, maxDepth=4, stepSize=0.3,
        seed=7,
    )
    learner.setRawPredictionCol("__raw").setProbabilityCol("__probability")
    trees = learner.fit(training.select("__features", "__label"))
    given = urls.select(F.struct("*").alias("__given"), F.col(url).alias("__url"), "host", "path")
    scored = trees.transform(vectors(with_url_features(given, "__url")))
    return scored.select("__given.*", vector_to_array("__probability")[1].alias("block_score"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL: by the longest fitting rule, else by the trees."""
    rule, verdict = matching_rule()
    pages = with_url_parts(scan(spark, data_dir, "pages").select("page_id", "url"))
    pages = pages.withColumns({"rule": rule, "__verdict": verdict})
    labelled = pages.where(F.col("host") != "").withColumn("blocked", F.col("host").rlike("|".join(SPAM_TRADES)).cast("int"))
    judged = judge_urls(pages, labelled)
    learned = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", "rule", F.coalesce("__verdict", learned).alias("verdict"), "block_score",
    )
