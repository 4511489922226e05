"""Finding secrets in texts, with a random forest that removes false positives.

Candidates are keys of a known format, values assigned to a secret's name, and long
runs of key characters with a digit. Labels, given or settled by format or wording,
decide where there are any. A forest that learns from them scores all others by
length, character transitions, dictionary words inside, whether they belong to a
path, and the words before them.

Built-in SQL functions and Spark's own forest do all the work. Null and empty
texts have no candidates. Every occurrence is a finding of its own, repeated rows
included. Without labelled findings of both kinds, the labels alone decide.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.tables import read, staged

CONTEXT_CHARS = 40
MAX_LABELLED = 20_000
PLACEHOLDER = "[SECRET]"

#: Formats that only issued keys have.
KNOWN_KEYS = r"(?:AKIA[0-9A-Z]{16}|ASIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|AIza[0-9A-Za-z_\-]{35}|xox[abprs]-[0-9A-Za-z\-]+|sk_live_[0-9A-Za-z]+)"
#: Words that announce a secret just before it, as in ``password=`` or ``token = "``.
KEY_NAMES = r"(?i:password|passwd|pwd|secret|token|api[_ -]?key|access[_ -]?key|auth|bearer|credential)(?i:s?)"
ASSIGNED = KEY_NAMES + r"[\"']?\s*[:=]\s*[\"']?$"
_KEY = rf"(?<![A-Za-z0-9]){KNOWN_KEYS}(?![A-Za-z0-9])"
_ASSIGNING = KEY_NAMES + r"[\"']?[\x20\t]{0,10}[:=][\x20\t]{0,10}[\"']?"
#: What is assigned on the same line: all between quotes, else up to a blank or quote, without closing punctuation.
#: The first two conditions are cheap and spare most places the third.
_VALUE = (
    r"(?<=[:=\x20\t\"'])(?<=[:=][\x20\t]{0,10}[\"']?)"
    rf"(?<={_ASSIGNING})"
    r"(?:(?<=\")[^\"\n]++(?=\")|(?<=')[^'\n]++(?=')|[^\s\"']*[^\s\"'.,;:)\]}>])"
)
#: A long run ends where a known key starts, so that the key is a candidate of its own.
CANDIDATE = rf"{_VALUE}|{_KEY}|(?:(?!{_KEY})[A-Za-z0-9+/_\-]){{12,}}+={{0,2}}"
#: Words before a hash or number that is meant to be seen.
HARMLESS_NAMES = r"(?i)(commit|sha-?1|sha-?256|md5|checksum|digest|revision|uuid|isbn|order|invoice|phone|card)\W{0,3}$"
#: Common parts of identifiers and file names.
DICTIONARY = (
    "about account address article content country create data date default document download email example "
    "file first group header image index info international item language last license list local message name "
    "news number option order page part password path people phone place product public question report request "
    "response result search section server service session setting source state status store street string "
    "system table test text time title token type update user value version video view world"
).split()

FEATURES = ("length", "digits", "capitals", "transitions", "distinct", "dictionary", "in_path", "named", "assigned", "quoted")


def _is_known_key() -> Column:
    return F.col("candidate").rlike(f"^{KNOWN_KEYS}$")


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, ordinal, candidate, before`` for every candidate of every whole text."""
    # a name such as MY_OLD_DB_PASSWORD is a long run itself, so the run before counts as context
    context = F.zip_with(
        F.array_prepend("candidate", F.lit("")), "other", lambda run, s: F.right(F.concat(run, s), F.lit(CONTEXT_CHARS))
    )
    return (
        docs.select(
            "doc_id",
            F.regexp_extract_all("text", F.lit(f"({CANDIDATE})"), 1).alias("candidate"),
            F.split("text", CANDIDATE, -1).alias("other"),
        )
        .select("doc_id", F.posexplode(F.arrays_zip("candidate", context.alias("before"))).alias("ordinal", "found"))
        .select("doc_id", "ordinal", "found.candidate", "found.before")
        .where(F.col("candidate").rlike("[0-9]") | _is_known_key() | F.col("before").rlike(f"{_ASSIGNING}$"))
    )


def with_features(found: DataFrame) -> DataFrame:
    """Add the numeric columns of :data:`FEATURES`."""
    text, before = F.col("candidate"), F.col("before")
    length = F.length(text)

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / length

    words = F.lit("|".join(DICTIONARY))
    in_words = length - F.length(F.regexp_replace(F.lower(text), words, F.lit("")))
    return found.withColumns(
        {
            "length": length.cast("double"),
            "digits": share("[0-9]"),
            "capitals": share("[A-Z]"),
            "transitions": share("(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])"),
            "distinct": F.size(F.array_distinct(F.split(text, ""))) / length,
            "dictionary": in_words / length,
            "in_path": (text.contains("/") | before.rlike(r"[/.@]$")).cast("double"),
            "named": before.rlike(KEY_NAMES).cast("double"),
            "assigned": before.rlike(r"[:=]\s*[\"']?$").cast("double"),
            "quoted": before.rlike("[\"']$").cast("double"),
        }
    )


def settled_label() -> Column:
    """1 or 0 where format or wording settle whether a candidate is a secret, else null."""
    text, before = F.col("candidate"), F.col("before")
    return (
        F.when(_is_known_key() | before.rlike(ASSIGNED), 1)
        .when(text.rlike("^[0-9]+$") | before.rlike(HARMLESS_NAMES), 0)
        .when(text.rlike(r"^[A-Za-z]+([_/\-]?[A-Za-z]+)*[_/\-]?[0-9]{1,4}$"), 0)
    )


def score(found: DataFrame, max_labelled: int = MAX_LABELLED, seed: int = 7) -> DataFrame:
    """Add ``score`` and ``is_secret`` to featured findings with a ``label`` column (1, 0 or null).

    A label decides. The forest scores the findings without one; it is fitted on at most
    ``max_labelled`` labelled findings, spread by hash.
    """
    labelled = found.where("label IS NOT NULL").orderBy(F.xxhash64("candidate", "doc_id")).limit(max_labelled)
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    training = staged(labelled.select(*FEATURES, F.col("label").cast("double")), "secret-labels")
    if training.select("label").distinct().count() < 2:
        return found.withColumns(
            {"score": F.coalesce(F.col("label").cast("double"), F.lit(0.0)), "is_secret": F.coalesce(F.col("label") == 1, F.lit(False))}
        )
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="label", numTrees=30, maxDepth=6, seed=seed, probabilityCol="_probability"
    ).fit(rows.transform(training))
    scored = forest.transform(rows.transform(found)).withColumn(
        "score", F.coalesce(F.col("label").cast("double"), vector_to_array("_probability")[1])
    )
    return scored.select(*found.columns, "score", (F.col("score") >= 0.5).alias("is_secret"))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """All candidates of ``docs`` with their score.

    ``labelled`` may give reviewed findings as ``candidate, is_secret``; others are
    labelled by :func:`settled_label`.
    """
    found = staged(with_features(candidates(docs)).withColumn("label", settled_label()), "secret-candidates")
    if labelled is not None:
        reviewed = labelled.groupBy("candidate").agg(F.max(F.col("is_secret").cast("int")).alias("_reviewed"))
        found = found.join(reviewed, "candidate", "left").withColumn("label", F.coalesce("_reviewed", "label")).drop("_reviewed")
    return score(found)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret replaced by a placeholder; other columns stay.

    A long secret with a digit goes wherever its text has it, even inside other strings. Any
    other may be a common word, so it goes only where it is a candidate. ``n_chars``, where present, follows the new text.
    """
    secrets = (
        find_secrets(docs.select("doc_id", "text"))
        .where("is_secret")
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.sort_array(F.collect_set(F.struct(F.length("candidate").alias("n"), "candidate")), asc=False).alias("_secrets"))
    )
    pieces = F.zip_with(
        F.split("text", CANDIDATE, -1),
        F.regexp_extract_all("text", F.lit(f"({CANDIDATE})"), 1),
        lambda other, found: F.concat(
            other,
            F.when(F.array_contains("_secrets.candidate", found), PLACEHOLDER).otherwise(F.coalesce(found, F.lit(""))),
        ),
    )
    anywhere = F.filter("_secrets", lambda s: (s["n"] >= 12) & s["candidate"].rlike("[0-9]"))
    cleaned = F.aggregate(anywhere, F.array_join(pieces, ""), lambda t, s: F.replace(t, s["candidate"], F.lit(PLACEHOLDER)))
    rows = docs.select("doc_id", "text", F.struct("*").alias("_row"))
    joined = rows.join(secrets, rows["doc_id"].eqNullSafe(secrets["_id"]), "left")
    text = F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(cleaned)
    columns = {c: F.col("_row").getField(c) for c in docs.columns} | {"text": text}
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("_secrets").isNull(), F.col("_row.n_chars")).otherwise(F.length(text))
        columns["n_chars"] = n_chars.cast(docs.schema["n_chars"].dataType)
    return joined.select(*(column.alias(c) for c, column in columns.items()))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate secret in the documents, scored."""
    found = find_secrets(read(spark, root, "documents", "doc_id", "text"))
    return found.select("doc_id", "ordinal", "candidate", "before", "label", "score", "is_secret")
