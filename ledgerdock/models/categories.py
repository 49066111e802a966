"""Predict a transaction's merchant category with a backoff model.

The model is a lookup table of the most frequent category for each feature value seen in training. Each record
gets the prediction of its highest-priority feature that has a match in the model.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, struct, xxhash64

from ledgerdock.codes import DESCRIPTION_SEPARATOR
from ledgerdock.functions.banking import amount_band
from ledgerdock.functions.lists import explode_rows
from ledgerdock.operators.keyed import arrival_order_sql
from ledgerdock.operators.lookups import lookup_join
from ledgerdock.sources.storage import materialize

_DESCRIPTION_NAME_SQL = f"substring_index(description, '{DESCRIPTION_SEPARATOR}', 1)"
_NORMALIZED_NAME_SQL = f"lower(trim(coalesce(merchant_name, {_DESCRIPTION_NAME_SQL})))"

# Features in backoff order, most predictive first. The last is a constant fallback that matches every record.
FEATURES = {
    "exact_name": "merchant_name",
    "plain_name": _NORMALIZED_NAME_SQL,
    "described_name": f"lower(trim({_DESCRIPTION_NAME_SQL}))",
    "last_word": f"substring_index({_NORMALIZED_NAME_SQL}, ' ', -1)",
    "kind_of_payment": "concat_ws('|', transaction_type, channel, amount_band)",
    "any_record": "''",
}


def train_category_model(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Train the model on transactions whose category has a profile."""
    exploded_features = explode_rows(
        {"clue": f"'{feature}'", "value": value} for feature, value in FEATURES.items()
    )
    training_df = lookup_join(
        transactions,
        profiles.select("merchant_category"),
        "merchant_category",
        "transaction_id",
        "inner",
    )
    return (
        training_df.withColumn("amount_band", amount_band())
        .select("merchant_category", exploded_features)
        .filter("value IS NOT NULL")
        .groupBy("clue", "value", "merchant_category")
        .count()
        .groupBy("clue", "value")
        .agg(
            min_by(
                "merchant_category", struct(-col("count"), "merchant_category")
            ).alias("predicted_category"),
            # Smooth the denominator so a value seen only once doesn't get full confidence.
            (F.max("count") / (F.sum("count") + 1)).alias("confidence"),
        )
    )


def predict_categories(records: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_category`` and ``confidence`` to typed records, ignoring their existing category.

    Most records share their feature values with others, so each distinct combination is scored only once.
    """
    features_sql = ", ".join(
        f"concat('{feature}:', {value})" for feature, value in FEATURES.items()
    )
    featurized_df = (
        records.withColumn("amount_band", amount_band())
        .withColumn("clues", expr(f"array({features_sql})"))
        .withColumn("question", xxhash64("clues"))
    )
    exploded_df = (
        featurized_df.select("question", "clues")
        .distinct()
        .selectExpr("question", "posexplode(clues) AS (rank, clue)")
    )
    lookup_df = model.selectExpr(
        "concat(clue, ':', value) AS clue",
        "struct(predicted_category, confidence) AS answer",
    )
    predictions_df = (
        lookup_join(exploded_df, lookup_df, "clue", spread_by="question", how="inner")
        .groupBy("question")
        .agg(min_by("answer", "rank").alias("answer"))
    )
    return lookup_join(
        featurized_df,
        materialize(predictions_df),
        "question",
        arrival_order_sql(records),
    ).select(*records.columns, "answer.*")
