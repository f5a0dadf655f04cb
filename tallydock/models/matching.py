"""Record linkage: learn from manually labelled pairs whether two accounts belong to one person.

A logistic regression is trained on name, email, phone and birth date agreement features. Every
feature is symmetric, so swapping the two accounts cannot change the score.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.text import extract_digits, normalize_text, null_if_empty
from tallydock.skew import Lookup

# Placeholder that forms record when no birth date was given.
_DEFAULT_BIRTH_DATE = "1970-01-01"

# Maximum Levenshtein distance for a fuzzy match.
_MAX_EDIT_DISTANCE = 2

_REGULARIZATION = 0.002


def compare_accounts(
    pairs: DataFrame, members: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Add ``evidence``, a struct of features, to each pair. Features with missing inputs are 0."""
    accounts = Lookup.of(_normalize_accounts(members), ["_account"])
    enriched = pairs
    for key, side in ((left_key, "_left"), (right_key, "_right")):
        keyed_enriched, keyed_pairs = (
            df.withColumn("_account", F.col(key)) for df in (enriched, pairs)
        )
        enriched = accounts.attach(
            keyed_enriched, keyed_like=keyed_pairs
        ).withColumnRenamed("_details", side)
    features = _build_match_features(F.col("_left"), F.col("_right"))
    feature_columns = (
        F.zeroifnull(value.cast("double")).alias(name)
        for name, value in features.items()
    )
    return enriched.select(*pairs.columns, F.struct(*feature_columns).alias("evidence"))


@dataclass(frozen=True)
class MatchModel:
    """A linear model of the log odds of a match: an intercept and a weight for each feature."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(cls, pair_features: DataFrame, label_column: str) -> MatchModel:
        """Fit the model on pairs from :func:`compare_accounts` whose ``label_column`` is not null."""
        feature_names = pair_features.schema["evidence"].dataType.names
        training_data = pair_features.filter(F.col(label_column).isNotNull()).select(
            F.col(label_column).cast("double").alias("label"),
            array_to_vector(F.array("evidence.*")).alias("features"),
        )
        match_rate = training_data.agg(F.avg("label")).first()[0]
        if match_rate in (None, 0, 1):
            # Training needs both classes. Predict the observed class, or non-match if there are no labels.
            return cls(1.0 if match_rate else -1.0, {})
        model = LogisticRegression(regParam=_REGULARIZATION, tol=1e-4).fit(
            training_data
        )
        return cls(
            model.intercept,
            dict(zip(feature_names, model.coefficients.toArray().tolist())),
        )

    def score(self, pair_features: DataFrame) -> DataFrame:
        """Replace ``evidence`` with ``match_score``, from 0 to 1, and ``is_match``."""
        terms = (
            F.col("evidence")[name] * weight for name, weight in self.weights.items()
        )
        log_odds = sum(terms, F.lit(self.intercept))
        return (
            pair_features.withColumn("match_score", 1 / (1 + F.exp(-log_odds)))
            .withColumn("is_match", F.col("match_score") >= 0.5)
            .drop("evidence")
        )


def _normalize_accounts(members: DataFrame) -> DataFrame:
    """Return one row of normalized ``_details`` per account, taking the maximum of conflicting values."""
    email = normalize_text(F.col("email"))
    birth_date = F.col("birth_date")
    given_name_first = F.regexp_replace(
        normalize_text(F.col("full_name")), r"\A([^,]+), *(.+)\z", "$2 $1"
    )
    details = {
        "name": null_if_empty(given_name_first),
        "email": null_if_empty(email),
        "mailbox": null_if_empty(F.regexp_replace(email, r"(?s)@.*|[^\p{L}]", "")),
        "phone": null_if_empty(extract_digits(F.col("phone"))),
        "birth_date": F.when(
            birth_date != F.lit(_DEFAULT_BIRTH_DATE).cast("date"), birth_date
        ),
    }
    merged_details = F.struct(
        *(F.max(value).alias(name) for name, value in details.items())
    )
    valid_members = members.filter(F.col("dw_member_id").isNotNull())
    return valid_members.groupBy(F.col("dw_member_id").alias("_account")).agg(
        merged_details.alias("_details")
    )


def _build_match_features(left: Column, right: Column) -> dict[str, Column]:
    def is_fuzzy_match(left_text: Column, right_text: Column) -> Column:
        return F.levenshtein(left_text, right_text, _MAX_EDIT_DISTANCE) >= 0

    names = (left["name"], right["name"])
    given_names = [F.substring_index(name, " ", 1) for name in names]
    family_names = [F.substring_index(name, " ", -1) for name in names]
    same_initial = F.left(given_names[0], F.lit(1)) == F.left(given_names[1], F.lit(1))
    is_abbreviated = given_names[0].endswith(".") | given_names[1].endswith(".")
    agreements = {
        "name": is_fuzzy_match(*names),
        "given_name": F.when(is_abbreviated, same_initial).otherwise(
            is_fuzzy_match(*given_names)
        ),
        "family_name": is_fuzzy_match(*family_names),
        **{
            field: left[field] == right[field]
            for field in ("mailbox", "phone", "birth_date")
        },
    }
    return {
        "identical_name": names[0] == names[1],
        "same_email": left["email"] == right["email"],
        **{f"same_{field}": is_match for field, is_match in agreements.items()},
        **{f"other_{field}": ~is_match for field, is_match in agreements.items()},
    }
