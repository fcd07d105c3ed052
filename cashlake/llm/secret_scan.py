"""Secrets in texts: strings that could be one, judged by a random forest.

A pattern finds every string that could be a key, token or password: long mixed strings anywhere,
whatever is assigned to a name such as ``password``, and passwords in URLs. Most are none: order
numbers, checksums, names of files, the word after "password:". A random forest tells them apart by
their length, changes between kinds of characters, cover by ordinary words, whether they are part of
a path, and the words beside them. All of it runs as DataFrame expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Names that secrets are assigned to.
NAMED = r"(?:passw[a-z]{0,4}|passphrase|pwd|secret|token|key|credentials?)[\"']?\s{0,2}[=:]\s{0,2}[\"']?"
#: Four characters at least that are assigned to such a name; a password in a URL; or at least 12
#: letters, digits and few other characters, with a digit, and no such character around. The first
#: looks back are for speed: they rule out most places at once.
CANDIDATE = (r"(?<=[=:\s\"'])(?<=[=:]\s{0,2}[\"']?)(?<=(?i:" + NAMED + r"))[^\s\"'<>;,]{3,}[^\s\"'<>;,.]"
             r"|(?<=:)(?<=://[^\s:@/]{0,64}:)[^\s:@/]{3,}(?=@)"
             r"|(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{12,}+={0,2}")
#: Ordinary words that make up names rather than secrets.
ORDINARY = ("example", "sample", "test", "demo", "your", "name", "image", "photo", "static", "file", "page", "order",
            "invoice", "report", "version", "release", "user", "data", "item", "number", "part", "list", "index", "required",
            "optional", "none", "null", "true", "false", "string", "value", "change", "reset", "forgot", "password", "secret")
#: Words before a secret, and before a string that only looks like one.
TELLS = "key|token|secret|passw|pwd|credential|auth|bearer|private"
EXCUSES = "commit|sha|md5|checksum|digest|hash|uuid|order|invoice|phone|card|account|isbn|revision|build"
BESIDE = 32
#: How well-known kinds of keys begin.
PREFIXES = "^(?:AKIA|ASIA|AIza|gh[opsu]_|glpat-|sk-|xox[abp]-|eyJ)"
FEATURES = ("size", "changes", "cased", "distinct", "digits", "letters", "ordinary", "path", "tells", "excuses", "assigned", "named",
            "prefixed", "in_url")
REDACTED = "[SECRET]"
#: Made-up texts to learn from: what stands around a candidate, the form of the candidate, and
#: whether it is a secret. Forms are filled with fresh characters for each example.
EXAMPLES = (
    ('token = "{}"', "hex40", 1), ("api_key: {}", "mixed32", 1), ("password={}", "hex18", 1), ("secret = '{}'", "mixed24", 1),
    ("Authorization: Bearer {}", "mixed40", 1), ("aws_secret_access_key = {}", "mixed40", 1), ("private key {}", "hex64", 1),
    ('"auth_token": "{}"', "hex32", 1), ("pwd: {}", "mixed16", 1), ("the access token {} expires", "mixed32", 1),
    ("commit {}", "hex40", 0), ("sha256 checksum {}", "hex64", 0), ("md5: {}", "hex32", 0), ("order number {}", "digits16", 0),
    ("paid by card {} today", "digits16", 0), ("they said {} and left", "digits16", 0), ("/static/img/{}.png", "hex32", 0),
    ("see example_report_{}", "digits12", 0), ("uuid {}", "hex32", 0), ("your_sample_token_{}", "digits12", 0),
    ('password = "{}"', "strong12", 1), ("password={}", "strong9", 1), ("passwd: {}", "mixed9", 1), ("password = {}", "plain7", 1),
    ("password: {}", "plain9", 1), ('api_key = "{}"', "letters24", 1), ("secret: {}", "letters20", 1), ("api key: '{}'", "lower24", 1),
    ("the id AKIA{} was", "upper16", 1), ("use ghp_{} here", "mixed36", 1), ("they left sk-{} there", "mixed40", 1),
    ("postgres://app:{}@db/main", "mixed10", 1), ("https://me:{}@host", "plain8", 1), ("password: {}", "lower8", 0),
    ("password: {}", "lower5", 0), ("the key: {}", "lower6", 0), ("token = {}", "lower7", 0), ("secret: {}", "lower10", 0),
    ("key={}", "lower4", 0), ("key: {}", "digits4", 0),
    ("phone {}", "digits12", 0), ("release-notes-version-{}", "digits12", 0), ("of the {} in that", "digits12", 0))


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each candidate: the id, ``start`` (from 0), ``candidate``, and the text
    ``before`` and ``after`` it, ``BESIDE`` characters at most."""
    text = F.col("_text")
    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).where(text.rlike(CANDIDATE))
            .withColumn("_row", F.monotonically_increasing_id())
            .withColumn("_found", F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)))
            .withColumn("_parts", F.split(text, CANDIDATE, -1)))
    after = F.transform(F.slice("_parts", F.lit(2), F.size("_found")), lambda x: F.substring(x, 1, BESIDE))
    before = F.transform(F.slice("_parts", F.lit(1), F.size("_found")),
                         lambda x: F.struct(F.length(x).alias("gap"), F.substring(x, -BESIDE, BESIDE).alias("before")))
    found = rows.select("_id", "_row", F.posexplode(F.arrays_zip(
        F.col("_found").alias("candidate"), before.alias("lead"), after.alias("after"))).alias("_at", "_one"))
    so_far = Window.partitionBy("_row").orderBy("_at")
    end = F.sum(F.col("_one.lead.gap") + F.length("_one.candidate")).over(so_far)
    return found.select(F.col("_id").alias(id_col), (end - F.length("_one.candidate")).alias("start"),
                        "_one.candidate", F.col("_one.lead.before").alias("before"), "_one.after")


def _changes(value: Column, kind: str) -> Column:
    """How often ``value`` goes from characters of ``kind`` to others or back, for each character."""
    border = f"(?<=[{kind}])(?=[^{kind}])|(?<=[^{kind}])(?=[{kind}])"
    return (F.length(F.regexp_replace(value, border, " ")) - F.length(value)) / F.length(value)


def with_features(found: DataFrame) -> DataFrame:
    """``found`` with the forest's features of each candidate."""
    value, lead = F.col("candidate"), F.lower("before")
    ordinary = F.regexp_replace(F.lower(value), "|".join(ORDINARY), "")
    columns = {
        "size": F.length(value), "changes": _changes(value, "0-9"), "cased": _changes(value, "A-Z"),
        "distinct": F.size(F.array_distinct(F.split(value, ""))),
        "digits": F.length(F.regexp_replace(value, "[^0-9]", "")) / F.length(value),
        "letters": F.length(F.regexp_replace(value, "[^A-Za-z]", "")) / F.length(value),
        "ordinary": 1 - F.length(ordinary) / F.length(value),
        "path": value.contains("/") | F.col("before").rlike(r"[/.\\]$") | F.col("after").rlike(r"^[/.\\][A-Za-z]"),
        "tells": lead.rlike(TELLS), "excuses": lead.rlike(EXCUSES), "assigned": lead.rlike(r"[=:]\s*[\"']?$"),
        "named": lead.rlike(NAMED + "$"), "prefixed": value.rlike(PREFIXES), "in_url": lead.rlike("://[^/]*:$") & F.col("after").startswith("@")}
    return found.withColumns({name: column.cast("double") for name, column in columns.items()})


def example_findings(spark: SparkSession, copies: int = 60) -> DataFrame:
    """Labelled findings (``label`` 1 for a secret) from ``EXAMPLES``, with ``copies`` of each."""
    shapes = spark.createDataFrame([(k, *row) for k, row in enumerate(EXAMPLES)], "k int, around string, form string, label int")
    rows = shapes.crossJoin(spark.range(copies))  # both are fixed and small
    seed = F.concat_ws("-", "k", "id")
    size = F.regexp_extract("form", "[0-9]+", 0).cast("int")
    mixed = F.translate(F.base64(F.unhex(F.sha2(seed, 512))), "+/=", "xyz")
    digits = F.translate(F.sha2(seed, 256), "abcdef", "012345")
    lower = F.translate(F.sha2(seed, 256), "0123456789", "ghilmnorst")
    kinds = {"hex": F.sha2(seed, 256), "mixed": mixed, "digits": digits, "lower": lower, "upper": F.upper(mixed),
             "letters": F.translate(mixed, "0123456789", "GHKLMPQRST"), "strong": F.translate(mixed, "abcdeABCDE", "@!#$%&*?+="),
             "plain": lower}
    value = F.element_at(F.create_map(*[x for kind, made in kinds.items() for x in (F.lit(kind), made)]), F.regexp_extract("form", "[a-z]+", 0))
    value = F.substring(value, F.lit(1), size)
    value = F.when(F.col("form").startswith("plain"), F.concat(value, F.col("id") % 10)).otherwise(value)
    text = F.concat(F.lit("in the "), F.replace("around", F.lit("{}"), value), F.lit(" of it"))
    texts = rows.select(F.struct("k", "id", "label").alias("_key"), text.alias("text"))
    return find_candidates(texts, "_key").select("candidate", "before", "after", "_key.label")


def fit_forest(findings: DataFrame, trees: int = 24, depth: int = 6) -> PipelineModel:
    """A forest from labelled findings: ``candidate``, ``before``, ``after`` and ``label``."""
    forest = RandomForestClassifier(featuresCol="_features", labelCol="label", numTrees=trees, maxDepth=depth, seed=7)
    fitted = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="_features"), forest]).fit(with_features(findings))
    # A copy leaves out the training summary. That refers to the session, which can't be sent to
    # tasks once a query in it has been observed.
    return fitted.copy()


def scan_secrets(docs: DataFrame, forest: PipelineModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each candidate in ``docs``: id, ``start``, ``candidate``, ``score`` from 0 to 1
    and ``secret`` (from 0.5 on). Null and empty texts have none; repeated rows have theirs
    each."""
    judged = forest.transform(with_features(find_candidates(docs, id_col, text_col)))
    score = vector_to_array("probability")[1]
    return judged.select(id_col, "start", "candidate", score.alias("score"), (score >= 0.5).alias("secret"))


def redact_secrets(docs: DataFrame, forest: PipelineModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``REDACTED`` in the place of every secret; all else stays as it is."""
    taken = "_" * (1 + max(map(len, docs.columns)))  # begins names that ``docs`` can't have
    owner, secrets = f"{taken}id", f"{taken}secrets"
    found = (scan_secrets(docs, forest, id_col, text_col).where("secret")
             .groupBy(F.col(id_col).alias(owner)).agg(F.collect_set("candidate").alias(secrets)))
    text = F.col(text_col)
    judged = F.transform(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)),
                         lambda x: F.when(F.array_contains(secrets, x), F.lit(REDACTED)).otherwise(x))
    joined = F.array_join(F.zip_with(F.split(text, CANDIDATE, -1), judged, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    columns = [F.when(F.col(secrets).isNull(), text).otherwise(joined).alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns]
    return docs.join(found, F.col(id_col) == F.col(owner), "left").select(*columns)
