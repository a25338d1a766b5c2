"""Matching hand-typed sign-up cards to known customers, learned from clerks' reviews.

A card and a customer are compared only if they share a key that typing slips rarely
change altogether. Keys combine two facts each, so that a common name alone brings no
candidates:

- the name, one letter left out or none, with the city's first letters;
- the name, one letter left out or none, with the month of birth;
- the whole name with the province;
- the day of birth with the province.

Two names one slip apart (a letter lost, doubled, replaced or swapped with the next)
always have a shortened form in common. Each candidate pair is described by how alike its
names, cities, provinces and birth dates are, and a logistic regression fitted on the
reviewed pairs gives the probability that both are the same person.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import feed_columns
from .keys import delivered_order, last_row
from .matching import fold, similarity

FEATURES = ["name_likeness", "city_likeness", "city_missing", "province_same", "province_missing",
            "birth_same", "birth_near", "birth_missing"]
# Short forms of place names as they are written on cards.
SHORT_FORMS = {"pto": "puerto", "gral": "general", "sta": "santa", "va": "villa"}
HELD_OUT = 5  # every fifth card, by its hash, is kept from training


def _place(column: str) -> Column:
    """A folded place name with its first word written out, without spaces."""
    text = fold(column)
    for short, full in SHORT_FORMS.items():
        text = F.regexp_replace(text, f"^{short}\\b", full)
    return F.nullif(F.replace(text, F.lit(" "), F.lit("")), F.lit(""))


def person(rows: DataFrame) -> DataFrame:
    """Comparable forms of name, city, province and birth date; unusable ones are null."""
    name = F.nullif(F.replace(fold("customer_name"), F.lit(" "), F.lit("")), F.lit(""))
    return rows.select("customer_id", F.struct(
        name.alias("name"), _place("city").alias("city"), _place("province").alias("province"),
        F.expr("try_cast(birth_date AS date)").alias("birth")).alias("p"))


def latest_people(customers: DataFrame) -> DataFrame:
    """Each customer as last delivered."""
    ordered = customers.withColumn("_delivered", F.struct(
        "batch_id", delivered_order(feed_columns("customers"))))
    return person(last_row(ordered, ["customer_id"], "_delivered"))


def _with_keys(people: DataFrame) -> DataFrame:
    """One row per person and key."""
    name, province = F.col("p.name"), F.col("p.province")
    forms = F.concat(F.array(name), F.transform(
        F.sequence(F.lit(1), F.length(name)),
        lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))))
    # A key with a missing part is null and meets nothing.
    city = F.substring("p.city", 1, 3)
    month = F.date_format("p.birth", "yyyy-MM")
    keys = F.concat(
        F.transform(forms, lambda form: F.concat(F.lit("c|"), form, F.lit("|"), city)),
        F.transform(forms, lambda form: F.concat(F.lit("m|"), form, F.lit("|"), month)),
        F.array(F.concat(F.lit("p|"), name, F.lit("|"), province),
                F.concat(F.lit("b|"), F.col("p.birth").cast("string"), F.lit("|"), province)))
    return people.where(name.isNotNull()).select("*", F.explode(F.array_distinct(F.array_compact(
        F.transform(keys, lambda key: F.when(key.isNotNull(), F.xxhash64(key)))))).alias("key"))


def candidates(cards: DataFrame, people: DataFrame) -> DataFrame:
    """Pairs of card and customer that share a key, each once."""
    left = _with_keys(cards).select("key", F.col("customer_id").alias("signup_id"))
    right = _with_keys(people).select("key", "customer_id")
    return left.join(right, "key").select("signup_id", "customer_id").distinct()


def describe(pairs: DataFrame, cards: DataFrame, people: DataFrame) -> DataFrame:
    """The pairs with their features; pairs whose card or customer is unknown drop out."""
    both = (pairs.join(cards.select(F.col("customer_id").alias("signup_id"), F.col("p").alias("a")), "signup_id")
            .join(people.select("customer_id", F.col("p").alias("b")), "customer_id"))

    def missing(field: str) -> Column:
        return F.col(f"a.{field}").isNull() | F.col(f"b.{field}").isNull()

    def likeness(field: str) -> Column:
        return F.when(missing(field), F.lit(0.0)).otherwise(similarity(F.col(f"a.{field}"), F.col(f"b.{field}")))

    def flag(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False)).cast("double")

    days = F.abs(F.datediff("a.birth", "b.birth"))
    values = [likeness("name"), likeness("city"), flag(missing("city")),
              flag(F.col("a.province") == F.col("b.province")), flag(missing("province")),
              flag(days == 0), flag((days > 0) & (days < 10)), flag(missing("birth"))]
    return both.select(*pairs.columns, *[v.alias(n) for v, n in zip(values, FEATURES)])


def is_held_out(signup_id: str = "signup_id") -> Column:
    """Whether a card's reviews are kept from training."""
    return F.pmod(F.crc32(F.col(signup_id).cast("string")), F.lit(HELD_OUT)) == 0


def train(reviews: DataFrame, cards: DataFrame, people: DataFrame) -> PipelineModel:
    """A pair model fitted on all decided reviews of cards that aren't held out."""
    decided = reviews.where(F.col("same_person").isNotNull() & ~is_held_out())
    examples = describe(decided.select("signup_id", "customer_id", F.col("same_person").cast("double").alias("label")),
                        cards, people)
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(regParam=0.01, probabilityCol="chances")]).fit(examples)


def score(model: PipelineModel, described: DataFrame) -> DataFrame:
    """The pairs with the probability that card and customer are the same person."""
    return model.transform(described).withColumn("score", vector_to_array("chances")[1]).drop(
        "features", "rawPrediction", "chances", "prediction")


def match_cards(signups: DataFrame, customers: DataFrame, reviews: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per card: the likeliest known customer, or null below ``threshold``, and the score.

    Of equally likely customers the lowest id is taken. A card without a usable name or without
    candidates has score 0.
    """
    cards, people = person(signups), latest_people(customers)
    scored = score(train(reviews, cards, people), describe(candidates(cards, people), cards, people))
    best = scored.groupBy("signup_id").agg(F.max(F.struct("score", (-F.col("customer_id")).alias("id"))).alias("best"))
    found = F.coalesce("best.score", F.lit(0.0))
    return cards.select(F.col("customer_id").alias("signup_id")).join(best, "signup_id", "left").select(
        "signup_id", F.when(found >= threshold, -F.col("best.id")).alias("customer_id"), found.alias("score"))


def evaluate(signups: DataFrame, customers: DataFrame, reviews: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Recall and precision over the held-out reviews; a pair that shares no key counts as different."""
    cards, people = person(signups), latest_people(customers)
    model = train(reviews, cards, people)
    held_out = reviews.where(F.col("same_person").isNotNull() & is_held_out()).select(
        "signup_id", "customer_id", "same_person")
    compared = held_out.join(candidates(cards, people), ["signup_id", "customer_id"], "left_semi").distinct()
    same = score(model, describe(compared, cards, people)).where(F.col("score") >= threshold).select(
        "signup_id", "customer_id", F.lit(True).alias("found")).distinct()
    judged = held_out.join(same, ["signup_id", "customer_id"], "left").withColumn("found", F.coalesce("found", F.lit(False)))
    right = F.count_if(F.col("found") & F.col("same_person"))
    return judged.agg(F.count("*").alias("reviews"), (right / F.count_if("same_person")).alias("recall"),
                      (right / F.count_if("found")).alias("precision"))
