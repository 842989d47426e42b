"""Secrets in texts: candidate strings, and a random forest that removes false positives.

Candidates are long strings with a digit, and strings of any length and
characters that follow a telling name or stand as the password of a URL.

The forest sees a candidate's length, how often its characters change kind,
how much of it dictionary fragments cover, whether it is part of a path, and
the words beside it.  It learns from labelled findings: those passed to it, or
KNOWN_FINDINGS, labelled by hand, and the corpus's own findings whose format
settles the matter (:func:`labelled_by_format`).
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.llm.marks import marked
from dimloom.llm.saved import saved

CANDIDATE = r"[A-Za-z0-9+/_\-]{16,}+"
CONTEXT = 30  # characters on either side that are looked at
TRAINING_FINDINGS = 20_000  # labelled findings the forest is fitted on, at most
LEAST_PROBABILITY = 0.5
REDACTED = "[SECRET]"

# Fragments that are common in words and rare in random strings, words of placeholders, and runs typed in place of a value.
FRAGMENTS = (
    "the|ing|tion|ment|ent|and|for|ver|sch|ich|ein|est|ation|com|www|test|example|sample|index|data|file|name|user|page|html"
    "|your|here|change|replace|insert|enter|placeholder|dummy|fake|todo|none|null|key|token|secret|password|api|access|client|value|string|private|config|env"
    r"|x{3,}|\*{3,}|\.{3,}|0{4,}|12345*6*7*8*9*0*|abcd*e*f*"
)
# Findings labelled by hand, all made up: what stands before, the string, what stands after, and whether it is a secret.
KNOWN_FINDINGS = [
    ('api_key = "', "YOUR_API_KEY_HERE", '"', 0.0),
    ('token = "', "example-placeholder-1234", '"', 0.0),
    ('password = "', "changeme", '"', 0.0),
    ('password: "', "your-password", '"', 0.0),
    ("secret: ", "<your-secret-here>", "", 0.0),
    ("TOKEN=", "xxxxxxxxxxxxxxxxxxxx", "", 0.0),
    ("api_key: ", "${API_KEY_VALUE}", "", 0.0),
    ('access_key = "', "insert-access-key-here", '"', 0.0),
    ("password = '", "********", "'", 0.0),
    ('token: "', "test-token-12345678", '"', 0.0),
    ('secret = "', "dummy_secret_value_0000", '"', 0.0),
    ("://user:", "password", "@example.com", 0.0),
    ('token = "', "REPLACE_WITH_YOUR_TOKEN", '"', 0.0),
    ('api_key = "', "sample_api_key_abcdef123456", '"', 0.0),
    ('password = "', "kestrel7!q", '"', 1.0),
    ('password = "', "Gr4nite&9-otter!", '"', 1.0),
    ("password: ", "w1nterFjord", "", 1.0),
    ("pwd=", "9rT!vb2", "", 1.0),
    ("://app:", "q8mZk2Lw", "@db/x", 1.0),
    ("://admin:", "b1rchTree", "@host:5432", 1.0),
    ('token = "', "4be1970c2fd8a63be517", '"', 1.0),
    ('token = "', "c07a5d1be92f48360d7ce1b5a94f2038d6e71bfa", '"', 1.0),
    ('api_key = "', "Zk4vQ9sLr2Xw8Tn6Bf3Yh7Jd", '"', 1.0),
    ("secret_key: ", "p0Vt+7mQe/2RzLk9Ua4Hs6Xc1Nw", "", 1.0),
    ('secret = "', "mJ3$kf9-Lq", '"', 1.0),
    ("passwd = '", "ju5t-m3-and-y0u", "'", 1.0),
]
KNOWN_WEIGHT = 20.0  # of a finding labelled by hand, beside 1 for others
PLACEHOLDER = 0.5  # share of fragments from which on a format settles nothing
# Formats of keys that a provider issues.
ISSUED = r"^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^sk_live_[A-Za-z0-9]{24,}$|^xox[abp]-[A-Za-z0-9-]{20,}$|^AIza[A-Za-z0-9_\-]{35}$"
_NAME = r"(?i:password|passwd|pwd|secret|token|api_?key|access_?key|credential)(?i:s)?[\"']?\s*[=:]\s*"
NAMED = _NAME + r"[\"']?$"
# A value after a telling name: quoted, or unbroken up to closing punctuation.
ASSIGNED = _NAME + r"(?:\"[^\"\n]+(?=\")|'[^'\n]+(?=')|[^\s\"']*[^\s\"'.,;:)\]}>])"
IN_URL = r"://[^\s/:@]*:[^\s/@]+(?=@)"
# Words, and names or calls in program code, which without quotes are no values.
REFERENCE = r"^[\p{L}_][\p{L}_.]*([(\[].*)?$"
HARMLESS = r"^[0-9]+$|^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$|^[0-9]{4}-[0-9]{2}-[0-9]{2}[-_T]"
FEATURES = ["length", "changes", "digits", "upper", "covered", "in_path", "issued", "named", "beside_sample", "distinct", "quoted"]


def _places(text: Column, pattern: str, lead: str = "^") -> Column:
    """(candidate, before, after) for every match of ``pattern``, of which ``lead`` counts as surroundings."""
    pieces = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("between"))

    def places(piece: Column) -> Column:
        found, between = piece["found"], piece["between"]

        def place(match: Column, i: Column) -> Column:
            candidate = F.regexp_replace(match, lead, "")
            start = F.substring(match, F.lit(1), F.length(match) - F.length(candidate))
            before = F.concat(F.coalesce(F.get(found, i - 1), F.lit("")), F.get(between, i), start)
            after = F.concat(F.get(between, i + 1), F.coalesce(F.get(found, i + 1), F.lit("")))
            return F.struct(candidate.alias("candidate"), F.right(before, F.lit(CONTEXT)).alias("before"), F.left(after, F.lit(CONTEXT)).alias("after"))

        return F.transform(found, place)

    return F.flatten(F.transform(F.array(pieces), places))


def findings(docs: DataFrame) -> DataFrame:
    """(text_key, candidate, before, after): every candidate with the surroundings of each of its places."""
    texts = docs.where("text is not null").select(F.xxhash64("text").alias("text_key"), F.col("text").cast("string").alias("text"))
    text = F.col("text")
    long = F.filter(_places(text, CANDIDATE), lambda p: p["candidate"].rlike("[0-9]"))
    told = F.concat(_places(text, ASSIGNED, f"^{_NAME}[\"']?"), _places(text, IN_URL, "^://[^:]*:"))
    return texts.select("text_key", F.explode(F.array_distinct(F.concat(long, told))).alias("place")).select("text_key", "place.*")


def _named(candidate: Column, before: Column, after: Column) -> Column:
    """Whether a candidate is the value of a telling name or the password of a URL."""
    value = before.rlike(NAMED) & (before.rlike("[\"']$") | ~candidate.rlike(REFERENCE))
    return value | (before.rlike(r"(^|://)[^\s/:@]*:$") & after.startswith("@"))


def _share(text: Column, pattern: str) -> Column:
    """Share of a string's characters that matches of ``pattern`` take."""
    return 1 - F.length(F.regexp_replace(text, pattern, "")) / F.length(text)


def described(found: DataFrame) -> DataFrame:
    """``found`` with the FEATURES of each candidate."""
    x = F.col("candidate")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(x, "[0-9]+", "0"), "[a-z]+", "a"), "[A-Z]+", "A")
    return found.withColumns(
        {
            "length": F.length(x).cast("double"),
            "changes": F.length(kinds) / F.length(x),
            "digits": _share(x, "[0-9]"),
            "upper": _share(x, "[A-Z]"),
            "covered": F.round(_share(F.lower(x), FRAGMENTS), 1),
            "in_path": (F.col("before").rlike(r"[/.\\]$|https?:\S*$") | x.rlike("/.*/")).cast("double"),
            "issued": x.rlike(ISSUED).cast("double"),
            "named": _named(x, F.col("before"), F.col("after")).cast("double"),
            "beside_sample": F.concat("before", "after").rlike("(?i)example|sample|dummy|placeholder|checksum|sha|uuid|order|invoice").cast("double"),
            "distinct": F.size(F.array_distinct(F.split(x, ""))) / F.length(x),
            "quoted": F.col("before").rlike("[\"']$").cast("double"),
        }
    )


def labelled_by_format(found: DataFrame) -> DataFrame:
    """Findings whose format settles whether they are secrets, with ``label`` 1.0 or 0.0.

    Secrets: keys in a provider's format, strings assigned to a name such as
    password, and passwords of URLs.  Not secrets: plain numbers, identifiers,
    dates, and words or names in program code without quotes.  Strings that
    consist of words, as placeholders do, get no label whatever their name.
    """
    named = _named(F.col("candidate"), F.col("before"), F.col("after"))
    harmless = F.col("candidate").rlike(HARMLESS) | (F.col("candidate").rlike(REFERENCE) & ~named)
    secret = F.col("candidate").rlike(ISSUED) | named
    worded = _share(F.lower("candidate"), FRAGMENTS) >= PLACEHOLDER
    return found.withColumn("label", F.when(harmless, 0.0).when(secret & ~worded, 1.0)).where("label is not null")


def _known(found: DataFrame) -> DataFrame:
    """KNOWN_FINDINGS and those of ``found`` that their format labels, with weights."""
    known = found.sparkSession.createDataFrame([(0, x, before, after, label, KNOWN_WEIGHT) for before, x, after, label in KNOWN_FINDINGS], "text_key long, candidate string, before string, after string, label double, weight double")
    return labelled_by_format(found).withColumn("weight", F.lit(1.0)).unionByName(known)


def trained(labelled: DataFrame) -> RandomForestClassificationModel | None:
    """The forest, fitted on at most TRAINING_FINDINGS labelled findings; None unless both labels occur."""
    weight = F.col("weight") if "weight" in labelled.columns else F.lit(1.0)
    sample = described(labelled.withColumn("weight", weight)).orderBy(F.desc("weight"), F.xxhash64("candidate", "text_key")).limit(TRAINING_FINDINGS)
    sample = saved(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample).select("features", "label", "weight"), "training")
    if sample.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(numTrees=20, maxDepth=6, seed=7, weightCol="weight").fit(sample)


def secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """(text_key, candidate, before, after, probability, is_secret) for every candidate of every distinct text.

    ``labelled`` has the columns of :func:`findings` and ``label``.  Without
    enough labels to learn from, a provider's format or a telling name decides.
    The place with the highest probability counts for all places of a string.
    """
    found = saved(findings(docs).distinct(), "findings")
    forest = trained(_known(found) if labelled is None else labelled)
    scored = described(found)
    if forest is None:
        probability = F.greatest("issued", "named")
    else:
        scored = forest.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(scored))
        probability = vector_to_array("probability")[1]
    best = F.max(F.struct(F.col("probability"), F.col("before"), F.col("after"))).alias("best")
    scored = scored.select("text_key", "candidate", "before", "after", probability.alias("probability"))
    scored = scored.groupBy("text_key", "candidate").agg(best).select("text_key", "candidate", "best.before", "best.after", "best.probability")
    return saved(scored.withColumn("is_secret", F.col("probability") >= LEAST_PROBABILITY), "secrets")


def secret_report(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """(doc_id, n_candidates, n_secrets, secret_sha256s, highest_probability) for every document.

    Secrets appear only as hashes.  A null or empty text has no candidates;
    repeated rows are reported as often as they occur.
    """
    sure = F.when(F.col("is_secret"), F.sha2("candidate", 256))
    by_text = secrets(docs, labelled).groupBy("text_key").agg(F.count("*").alias("n_candidates"), F.count(sure).alias("n_secrets"), F.array_sort(F.collect_set(sure)).alias("secret_sha256s"), F.max("probability").alias("highest_probability"))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_key"))
    zero = F.lit(0).cast("long")
    return keyed.join(by_text, "text_key", "left").select(
        "doc_id", F.coalesce("n_candidates", zero).alias("n_candidates"), F.coalesce("n_secrets", zero).alias("n_secrets"), F.coalesce("secret_sha256s", F.array().cast("array<string>")).alias("secret_sha256s"), "highest_probability"
    )


def _hidden(text: Column, secret: Column) -> Column:
    """``text`` without ``secret``: a long string everywhere, others where they stand alone, plain words and numbers only as values."""
    start = F.when(secret.rlike(r"^(\p{L}+|[0-9]+)$"), r"(?<=[=:]\s{0,20}[\"']?)").otherwise(r"(?<![\p{L}0-9])")
    alone = F.concat(start, F.lit("\\Q"), F.replace(secret, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit(r"\E(?![\p{L}0-9])"))
    long = secret.rlike(f"^{CANDIDATE}$") & secret.rlike("[0-9]")
    return F.when(long, F.replace(text, secret, F.lit(REDACTED))).otherwise(F.regexp_replace(text, alone, F.lit(REDACTED)))


def redacted(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by REDACTED; all other columns and rows stay.

    Only documents that may hold a secret are joined with the findings; the others stay where they are.
    """
    columns = docs.columns
    by_text = secrets(docs, labelled).where("is_secret").groupBy("text_key").agg(F.sort_array(F.collect_set(F.struct(F.length("candidate").alias("length"), "candidate")), asc=False).alias("hidden"))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.xxhash64("text").alias("text_key"))
    keyed = marked(keyed, "text_key", by_text)
    hidden = F.aggregate("hidden", F.col("row.text"), lambda text, secret: _hidden(text, secret["candidate"]))
    text = F.when(F.col("hidden").isNull(), F.col("row.text")).otherwise(hidden)
    touched = keyed.where("marked").join(by_text, "text_key", "left").select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in columns])
    return touched.union(keyed.where("not marked").select("row.*"))
