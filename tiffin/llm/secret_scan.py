"""Scanning text for secrets such as tokens, keys and passwords.

Patterns find candidates: long runs of characters that keys are made of, with a
digit among them, and whatever is assigned to a name such as password or token.  Most
of them are harmless: checksums, asset names, order numbers, placeholders.  A random forest trained on labelled findings tells them apart by length,
changes between kinds of characters, how much of the candidate dictionary words
cover, signs of a path, and the words around it.

All steps are DataFrame operations and Spark's own machine learning.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: At least 16 characters of keys, with a digit among them.
CANDIDATE = r"(?=[A-Za-z_+/\-]*[0-9])[A-Za-z0-9_+/\-]{16,}={0,2}"
#: A name for something secret and an assignment, up to the value or its quote.
_NAMED = r"(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|key)[\w\-]{0,20}[\"'\]]{0,2}\s{0,4}(?:=>|:=|={1,2}|:)\s{0,4}"
ASSIGNMENT = rf"(?i){_NAMED}[\"'`]?[^\s\"'`]"
#: The place where an assigned value starts.
VALUE_START = rf"(?i)(?<={_NAMED}[\"'`]?)(?<![:=](?=[=>]))(?=[^\s\"'`])"
SEPARATORS = r"[\s\"'`<>(),;&]+"
NEIGHBOUR_SLOTS = 64
#: A word belongs to the dictionary from this share of all words on, so the
#: dictionary has at most as many words as this goes into one.
DICTIONARY_SHARE = 1e-6
#: Findings that a forest is trained on at most; more would not make it better.
MOST_FINDINGS = 200_000
MEASURES = ["length", "changes", "variety", "digits", "capitals", "covered", "slashes", "dots"]


def candidates(texts: DataFrame) -> DataFrame:
    """All candidates of a table with a ``text`` column.

    Keeps the other columns in struct ``row`` and adds ``word_no`` (the word's
    number in the text), ``candidate``, ``word`` and ``near``, the words around it.
    """
    words = F.split("row.text", SEPARATORS)
    rows = texts.select(F.struct("*").alias("row"))
    found = (
        rows.where(F.col("row.text").rlike(CANDIDATE)).withColumn("words", words)
        .select("row", "words", F.posexplode("words").alias("word_no", "word")).where(F.col("word").rlike(CANDIDATE))
        .withColumn("candidate", F.explode(F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0))))
    )
    near = F.concat_ws(" ", F.slice("words", F.greatest(F.col("word_no") - 1, F.lit(1)), F.least(F.col("word_no"), F.lit(2))), F.get("words", F.col("word_no") + 1))
    both = found.select("row", "words", "word_no", "word", "candidate").union(_assigned(rows.withColumn("words", words)))
    return both.select("row", "word_no", "word", near.alias("near"), "candidate")


def _assigned(rows: DataFrame) -> DataFrame:
    """Values assigned to names of secrets, except those that are such a run as a whole.

    A quoted value ends at its quote, another one at white space or a separator."""
    parts = rows.where(F.col("row.text").rlike(ASSIGNMENT)).withColumn("parts", F.split("row.text", VALUE_START))
    parts = parts.select("row", "words", "parts", F.posexplode("parts").alias("part_no", "part")).where("part_no > 0")
    before = F.split(F.array_join(F.slice("parts", F.lit(1), F.col("part_no")), ""), SEPARATORS)
    quote = F.right(F.get("parts", F.col("part_no") - 1), F.lit(1))
    # A value that holds an assignment itself goes on in the next part.
    rest = F.array_join(F.slice("parts", F.col("part_no") + 1, F.size("parts")), "")
    value = (
        F.when(quote.isin('"', "'", "`"), F.regexp_extract(F.split_part(F.split_part(rest, F.lit("\n"), F.lit(1)), quote, F.lit(1)), r"^.*\S", 0))
        .otherwise(F.regexp_extract("part", r"^[^\s\"'`<>(),;&]+", 0))
    )
    found = parts.select("row", "words", (F.size(before) - 1).alias("word_no"), F.element_at(before, -1).alias("lead"), value.alias("candidate"))
    return found.where((F.col("candidate") != "") & ~F.col("candidate").rlike(f"^{CANDIDATE}$")).select(
        "row", "words", "word_no", F.concat("lead", "candidate").alias("word"), "candidate"
    )


def dictionary(texts: DataFrame) -> DataFrame:
    """The common words of a corpus, of four letters or more."""
    words = texts.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<![\p{L}\p{N}])\p{L}{4,}(?![\p{L}\p{N}])"), F.lit(0))).alias("entry"))
    counted = words.groupBy("entry").agg(F.count("*").alias("n"))
    total = counted.agg(F.sum("n").alias("total"))
    return counted.join(F.broadcast(total), F.col("n") >= F.col("total") * DICTIONARY_SHARE).select("entry")


def _share(pattern: str) -> Column:
    return F.regexp_count("candidate", F.lit(pattern)) / F.length("candidate")


def measured(found: DataFrame, known: DataFrame) -> DataFrame:
    """Add the features that the forest reads."""
    parts = found.select("candidate").distinct().select(
        "candidate", F.explode(F.regexp_extract_all(F.lower("candidate"), F.lit(r"\p{L}{4,}"), F.lit(0))).alias("entry")
    )
    covered = parts.join(known, "entry", "left_semi").groupBy("candidate").agg(F.sum(F.length("entry")).alias("letters"))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("candidate", "[a-z]+", "a"), "[A-Z]+", "B"), "[0-9]+", "1")
    lead = F.expr("substring_index(word, candidate, 1)")
    around = F.regexp_extract_all(F.lower(F.concat_ws(" ", lead, F.regexp_replace("near", CANDIDATE, " "))), F.lit(r"\p{L}+"), F.lit(0))
    return found.join(covered, "candidate", "left").withColumns({
        "length": F.length("candidate").cast("double"),
        "changes": (F.length(kinds) - 1) / F.length("candidate"),
        "variety": F.size(F.array_distinct(F.split("candidate", ""))) / F.least(F.length("candidate"), F.lit(64)),
        "digits": _share("[0-9]"), "capitals": _share("[A-Z]"),
        "covered": F.coalesce(F.col("letters") / F.length("candidate"), F.lit(0.0)),
        "slashes": F.regexp_count("word", F.lit("[/\\\\]")).cast("double"),
        "dots": F.regexp_count("word", F.lit(r"\.[A-Za-z]")).cast("double"),
        "around": around,
    })


def train(findings: DataFrame, known: DataFrame, seed: int = 7) -> PipelineModel | None:
    """Train the forest on labelled findings: ``text`` with the finding in its
    surroundings, and ``is_secret``.  Of more than ``MOST_FINDINGS`` a random part
    is used.  Without a candidate of each kind there is nothing to learn and no model."""
    labelled = findings.where("text is not null and is_secret is not null").select("text", "is_secret")
    share = min(1.0, MOST_FINDINGS / max(1, labelled.count()))
    rows = measured(candidates(labelled.sample(share, seed) if share < 1 else labelled), known)
    rows = rows.withColumn("label", F.col("row.is_secret").cast("double"))
    if rows.select("label").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        HashingTF(inputCol="around", outputCol="neighbours", numFeatures=NEIGHBOUR_SLOTS, binary=True),
        VectorAssembler(inputCols=[*MEASURES, "neighbours"], outputCol="features"),
        RandomForestClassifier(numTrees=40, maxDepth=8, seed=seed),
    ]).fit(rows)


def scan(docs: DataFrame, model: PipelineModel | None, known: DataFrame) -> DataFrame:
    """Judge every candidate in documents (``doc_id``, ``text``).

    One row per candidate: ``doc_id``, ``word_no``, ``length``, ``sha256`` of the
    candidate (the secret itself isn't repeated), ``score`` from 0 to 1 and
    ``is_secret``.  Null and empty texts have no candidates.  Without a model every
    candidate counts as a secret, with score 1.
    """
    judged = measured(candidates(docs.select("doc_id", "text")), known)
    score = F.element_at(vector_to_array("probability"), 2) if model else F.lit(1.0)
    judged = model.transform(judged) if model else judged
    return judged.select(
        "row.doc_id", "word_no", F.col("length").cast("int").alias("length"), F.sha2("candidate", 256).alias("sha256"),
        score.alias("score"), (score >= 0.5).alias("is_secret"),
    )
