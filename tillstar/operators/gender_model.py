"""A gender model learned from first names, with the delivered codes as labels.

The fixed first-name dictionary misses many customers. This model learns from
the customers whose delivered code is F or M: the feature is the first word of
the name, folded (lower case, accents and decomposed marks removed), and the
model is a smoothed count of labels per first name, backed off to the name's
last two letters and then to the overall share for names never seen in
training (a one-feature naive Bayes with hierarchical smoothing).

Training is two ``groupBy`` aggregations, combined map-side before the shuffle;
the model tables have one row per distinct first name or ending, a number that
grows far slower than the customer table. Scoring is two equi-joins with them,
which AQE turns into broadcasts when they are small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import FEMALE, MALE, UNKNOWN_GENDER, gender_from_name

# Pseudo-counts: how many observations the backed-off estimate is worth.
NAME_SMOOTHING = 2.0
ENDING_SMOOTHING = 5.0
# A prediction replaces a missing dictionary entry only when this sure.
CONFIDENCE = 0.8

_PRECOMPOSED = "áàäâãéèëêíìïîóòöôõúùüûçñ"
_PLAIN = "aaaaaeeeeiiiiooooouuuucn"


def first_name(name: str | Column) -> Column:
    """First word of a name, lower case, accents and combining marks removed."""
    c = F.col(name) if isinstance(name, str) else name
    folded = F.translate(F.lower(F.regexp_replace(c, "\\p{M}+", "")), _PRECOMPOSED, _PLAIN)
    word = F.split(F.trim(F.regexp_replace(folded, "[^a-z]+", " ")), " ")[0]
    return F.when(F.length(word) > 0, word)


def code_label(code: str | Column) -> Column:
    """1.0 for a feminine code, 0.0 for a masculine one, null otherwise."""
    c = F.upper(F.trim(F.col(code) if isinstance(code, str) else code))
    return F.when(c == "F", F.lit(1.0)).when(c == "M", F.lit(0.0))


def labelled(customers: DataFrame) -> DataFrame:
    """One row per (customer, first name, label) among customers with an F or M code."""
    rows = customers.select("customer_id", first_name("customer_name").alias("first_name"),
                            code_label("gender").alias("label"))
    return rows.where(F.col("first_name").isNotNull() & F.col("label").isNotNull()).distinct()


@dataclass
class GenderModel:
    names: DataFrame     # first_name, n, n_female
    endings: DataFrame   # ending, n, n_female
    prior: float         # share of feminine labels

    def score(self, df: DataFrame, name_col: str = "customer_name") -> DataFrame:
        """Adds ``first_name`` and ``p_female`` (probability of a feminine label)."""
        out = df.withColumn("first_name", first_name(name_col)).withColumn(
            "_ending", F.substring("first_name", -2, 2))
        names = self.names.select("first_name", F.col("n").alias("_n"), F.col("n_female").alias("_nf"))
        ends = self.endings.select(F.col("ending").alias("_ending"), F.col("n").alias("_en"),
                                   F.col("n_female").alias("_enf"))
        out = out.join(names, "first_name", "left").join(ends, "_ending", "left")
        p_end = ((F.coalesce("_enf", F.lit(0.0)) + F.lit(ENDING_SMOOTHING * self.prior))
                 / (F.coalesce("_en", F.lit(0.0)) + F.lit(ENDING_SMOOTHING)))
        p = ((F.coalesce("_nf", F.lit(0.0)) + F.lit(NAME_SMOOTHING) * p_end)
             / (F.coalesce("_n", F.lit(0.0)) + F.lit(NAME_SMOOTHING)))
        p = F.when(F.col("first_name").isNull(), F.lit(None).cast("double")).otherwise(p)
        return out.withColumn("p_female", p).drop("_ending", "_n", "_nf", "_en", "_enf")


def train(examples: DataFrame) -> GenderModel:
    """Fit the model on ``labelled`` rows."""
    names = examples.groupBy("first_name").agg(F.count(F.lit(1)).cast("double").alias("n"),
                                                F.sum("label").alias("n_female"))
    endings = (names.withColumn("ending", F.substring("first_name", -2, 2))
               .groupBy("ending").agg(F.sum("n").alias("n"), F.sum("n_female").alias("n_female")))
    totals = names.agg(F.sum("n").alias("n"), F.sum("n_female").alias("f")).first()
    prior = (totals["f"] / totals["n"]) if totals and totals["n"] else 0.5
    return GenderModel(names, endings, prior)


def predicted_label(p: Column, confidence: float = 0.5) -> Column:
    return F.when(p >= confidence, F.lit(FEMALE)).when(p <= 1 - confidence, F.lit(MALE))


def holdout_split(examples: DataFrame, test_share_pct: int = 20) -> tuple[DataFrame, DataFrame]:
    """Deterministic split by customer id: the same customer is always on the same side."""
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(100))
    return examples.where(bucket >= test_share_pct), examples.where(bucket < test_share_pct)


def evaluate(model: GenderModel, test: DataFrame) -> DataFrame:
    """Held-out accuracy, the majority-label baseline and the number of test rows."""
    scored = model.score(test, "first_name").withColumn(
        "pred", F.when(F.col("p_female") >= 0.5, F.lit(1.0)).otherwise(F.lit(0.0)))
    baseline = 1.0 if model.prior >= 0.5 else 0.0
    return scored.agg(F.avg((F.col("pred") == F.col("label")).cast("double")).alias("accuracy"),
                      F.avg((F.col("label") == F.lit(baseline)).cast("double")).alias("baseline"),
                      F.count(F.lit(1)).alias("test_rows"))


def resolve_with_model(customers: DataFrame, model: GenderModel,
                       confidence: float = CONFIDENCE) -> DataFrame:
    """Per customer row: the dictionary's label, the model's, and the resolved label
    (dictionary first, then a confident model prediction, then the delivered code)."""
    scored = model.score(customers)
    code = code_label("gender")
    from_code = F.when(code == 1.0, F.lit(FEMALE)).when(code == 0.0, F.lit(MALE))
    dictionary = gender_from_name("customer_name")
    model_label = predicted_label(F.col("p_female"), confidence)
    return scored.select(
        "customer_id", "batch_id", "first_name", F.col("gender").alias("gender_code"),
        dictionary.alias("dictionary_gender"), predicted_label(F.col("p_female")).alias("model_gender"),
        F.round("p_female", 4).alias("p_female"),
        F.coalesce(dictionary, model_label, from_code, F.lit(UNKNOWN_GENDER)).alias("gender"))
