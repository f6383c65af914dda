"""Secrets in documents, with a random forest that removes false positives.

Candidates are the values assigned to a secret's name, whatever they look like,
and long runs of key characters that are not plain words. The forest judges each by its length and make-up, its changes between letters, digits and signs, how
much of it dictionary words cover, whether a path or an assignment surrounds it,
and the words beside it. It is trained on labelled findings. Everything is a
DataFrame operation or runs in Spark's own machine learning library.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave import workspace

#: Characters kept on each side of a candidate.
BESIDE = 40
SECRET_NAMES = "token|secret|passwd|password|api[_-]?key|access[_-]?key|credential|auth"
#: A value after a secret's name. The first two conditions are quick and rule out most places. Without quotes it
#: ends at white space, at closing punctuation, or where the next setting begins.
ASSIGNED = (
    r"""(?<=[=:\s"'`])(?<=[=:]\s{0,20}["'`]?)(?<=(?i:""" + SECRET_NAMES + r""")["'`]?\s{0,20}[=:]\s{0,20}["'`]?)"""
    r"""(?:(?<=")(?!")[^"\\\r\n]*+(?:\\.[^"\\\r\n]*+)*+(?=")|(?<=')[^'\r\n]++(?=')|(?<=`)[^`\r\n]++(?=`)"""
    r"""|(?!["'`=:])(?:(?![&,;]\s*+["']?[\w.-]++["']?[=:]|[,;.)\]}>"'`]*+(?:\s|$))\S)++)"""
)
#: A long run with a digit, with a capital after a small letter, or in capitals alone.
RUN = (
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{16})"
    r"(?=[A-Za-z+/_-]*+[0-9]|[A-Z+/_-]*+[a-z][a-z+/_-]*+[A-Z]|[+/_-]*+[A-Z][A-Z+/_-]*+(?![a-z]))"
    r"[A-Za-z0-9+/_-]{16,}+={0,2}"
)
CANDIDATE = f"{ASSIGNED}|{RUN}"
FEATURES = ["length", "digits", "lower", "upper", "signs", "changes", "distinct", "covered", "assigned", "quoted", "path"]


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, place, candidate, before, after): every candidate of every whole text, in order."""
    found = docs.where(F.col("text").rlike(CANDIDATE)).select(
        "doc_id", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found"),
        F.split("text", CANDIDATE).alias("between"))
    # A name can end the candidate before its value.
    earlier = F.expr("if(place > 0, found[place - 1], '')").alias("earlier")
    return found.select("doc_id", "between", "found", F.posexplode("found").alias("place", "candidate")).select("*", earlier).select(
        "doc_id", "place", "candidate",
        F.expr(f"right(concat(earlier, between[place]), {BESIDE})").alias("before"),
        F.expr(f"left(between[place + 1], {BESIDE})").alias("after"))


def dictionary(findings: DataFrame, size: int = 500) -> list[str]:
    """The most frequent words of four letters or more beside the candidates."""
    words = findings.select(F.explode(F.regexp_extract_all(
        F.lower(F.concat_ws(" ", "before", "after")), F.lit(r"\b[a-z]{4,}\b"), F.lit(0))).alias("word"))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size)
    return [r["word"] for r in top.collect()]


def describe(findings: DataFrame, words: list[str]) -> DataFrame:
    """`findings` with the features of each candidate and the words beside it."""
    text, length = F.col("candidate"), F.length("candidate")

    def share(pattern: str):
        return F.regexp_count(text, F.lit(pattern)) / length

    known = "|".join(sorted(words, key=lambda w: (-len(w), w))) or r"\b\B"
    return findings.withColumns({
        "length": length.cast("double"), "digits": share("[0-9]"), "lower": share("[a-z]"), "upper": share("[A-Z]"),
        "signs": share("[^A-Za-z0-9]"),
        "changes": share("(?<=[0-9])[^0-9]|(?<=[A-Za-z])[^A-Za-z]|(?<=[^A-Za-z0-9])[A-Za-z0-9]"),
        "distinct": F.size(F.array_distinct(F.split(text, ""))) / length,
        "covered": 1 - F.length(F.regexp_replace(F.lower("candidate"), known, "")) / length,
        "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$").cast("double"),
        "quoted": (F.col("before").rlike("[\"'`]$") & F.col("after").rlike("^[\"'`]")).cast("double"),
        "path": (F.col("before").rlike(r"[./\\]$") | F.col("after").rlike(r"^[./\\]\w") | text.contains("/")).cast("double"),
        "beside": F.concat(
            F.slice(F.reverse(F.regexp_extract_all(F.lower("before"), F.lit(r"[\p{L}_]+"), F.lit(0))), 1, 2),
            F.slice(F.regexp_extract_all(F.lower("after"), F.lit(r"[\p{L}_]+"), F.lit(0)), 1, 1)),
    })


def rule_labels(findings: DataFrame) -> DataFrame:
    """`findings` with a `label` where a rule is sure: 1 for a value assigned to a secret's name, 0 for other numbers and words.

    A lone word after such a name may be prose and gets no label.
    Use reviewed findings instead where there are any.
    """
    named = F.col("before").rlike(rf"(?i)({SECRET_NAMES})[\"']?\s*[=:]\s*[\"']?$")
    harmless = F.col("candidate").rlike(r"^[0-9_-]+$") | F.col("candidate").rlike(r"(?i)^[a-z_/-]+[0-9]{1,4}$")
    word = F.col("candidate").rlike(r"^\p{L}\p{Ll}*$")
    return findings.withColumn("label", F.when(named & ~word, 1.0).when(harmless & ~named, 0.0))


def judge(findings: DataFrame, labelled: DataFrame, most: int = 20_000, trees: int = 20, seed: int = 0) -> DataFrame:
    """`findings` with `score`, the forest's probability that a candidate is a secret.

    `labelled` has the same columns and a `label` of 0, 1 or null (not used). At
    most about `most` labels train the forest, drawn by hash. Unless both kinds are
    labelled, nothing can be learned, and every candidate scores 1.
    """
    labelled = labelled.where("label is not null")
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return findings.withColumn("score", F.lit(1.0))
    share = min(1.0, most / sum(counts.values()))
    drawn = F.pmod(F.xxhash64("doc_id", "place", "candidate"), F.lit(1 << 20)) < share * (1 << 20)
    words = dictionary(findings)
    model = Pipeline(stages=[
        HashingTF(inputCol="beside", outputCol="neighbours", numFeatures=64, binary=True),
        VectorAssembler(inputCols=[*FEATURES, "neighbours"], outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=6, seed=seed, featureSubsetStrategy="sqrt"),
    ]).fit(describe(labelled.where(drawn), words))
    judged = model.transform(describe(findings, words))
    return judged.select(*findings.columns, vector_to_array("probability")[1].alias("score"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate secret of every document: doc_id, place, candidate, before, after, score and is_secret."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    findings = workspace.materialize(candidates(docs), spark, "secret-candidates")
    return judge(findings, rule_labels(findings)).withColumn("is_secret", F.col("score") >= 0.5)
