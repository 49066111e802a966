"""Frequency-based anomaly scoring of incoming records against historical data.

Each record is described by features, such as its channel given its category or the format of its id. A
feature's surprisal is the negative log of the fraction of historical rows whose value is at least as rare.
The score is the L2 norm of the surprisals, so one unseen value outweighs many uncommon ones.
"""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    concat_ws,
    every,
    greatest,
    inline,
    is_valid_utf8,
    isnull,
    lit,
    log,
    octet_length,
    sqrt,
    struct,
    transform,
)

from ledgerdock.functions.banking import amount_band, description_problem
from ledgerdock.functions.lists import nested_literal
from ledgerdock.operators.lookups import lookup_join
from ledgerdock.operators.ordered import with_running_totals
from ledgerdock.sources.storage import materialize

# SQL for each feature's value and for the context its frequency is conditioned on.
_NO_CONTEXT = "NULL"
ANOMALY_FEATURES = {
    "merchant_category": ("merchant_category", _NO_CONTEXT),
    "merchant_name": ("merchant_name", "merchant_category"),
    "channel": ("channel", "merchant_category"),
    "transaction_type": ("transaction_type", "merchant_category"),
    "amount_band": ("amount_band", "merchant_category"),
    "merchant_state": ("merchant_state", _NO_CONTEXT),
    "status": ("status", _NO_CONTEXT),
    "bsb": ("bsb", _NO_CONTEXT),
    "decade": ("year(transaction_date) DIV 10 * 10", _NO_CONTEXT),
    "hour": ("hour(transaction_date)", _NO_CONTEXT),
    "description": ("coalesce(description_problem, 'as_expected')", _NO_CONTEXT),
    "has_balance": ("balance_after IS NOT NULL", _NO_CONTEXT),
    "transaction_id_shape": (
        "translate(transaction_id, '0123456789abcdef', repeat('x', 16))",
        _NO_CONTEXT,
    ),
    "account_id_shape": (
        "translate(account_id, '0123456789', repeat('9', 10))",
        _NO_CONTEXT,
    ),
    "account_number_shape": (
        "translate(account_number, '0123456789', repeat('9', 10))",
        _NO_CONTEXT,
    ),
}

# A feature's model entries are inlined as literals up to this size (a few hundred values), and joined above it.
CONSTANT_BYTES = 16 * 1024


def train_anomaly_model(transactions: DataFrame) -> DataFrame:
    """Compute the ``surprise`` of each ``value`` per ``trait`` and ``context``. Null represents unseen values."""
    counts_df = materialize(
        _explode_features(transactions).groupBy("trait", "context", "value").count()
    )
    frequency_key = struct("trait", "context", "count").alias("rarity")
    # Window partitions stay small: one row per distinct count, and n rows have fewer than sqrt(2n) distinct counts.
    context_window = Window.partitionBy("trait", "context")
    total_rows, cumulative_rows = (
        F.sum("rows").over(window) + 1
        for window in (context_window, context_window.orderBy("count"))
    )
    surprisal_df = materialize(
        counts_df.groupBy("trait", "context", "count")
        .agg(F.sum("count").alias("rows"))
        .select(
            frequency_key,
            log(total_rows / cumulative_rows).alias("surprise"),
            log(total_rows).alias("unseen"),
        )
    )
    seen_df = lookup_join(
        counts_df.select(frequency_key, "value"),
        surprisal_df,
        "rarity",
        spread_by="value",
    )
    unseen_df = surprisal_df.selectExpr(
        "rarity.trait", "rarity.context", "string(NULL) AS value", "unseen AS surprise"
    )
    return seen_df.select("rarity.trait", "rarity.context", "value", "surprise").union(
        unseen_df.distinct()
    )


def rank_by_anomaly_score(
    records: DataFrame, model: DataFrame, already_caught: str = "false"
) -> DataFrame:
    """Return each typed feed record's anomaly ``score``, top contributing feature and ``rank`` by descending score.

    Records matching the ``already_caught`` predicate rank last so that known issues don't mask new ones. A
    feature with an unseen context scores zero, but the context itself is scored as a separate feature.
    """
    group_columns = ["record_no", "batch_date", "transaction_id", "already_caught"]
    scored_df = _score_records(
        records.withColumn("already_caught", F.expr(already_caught)), model
    )
    aggregated_df = materialize(
        scored_df.groupBy(*group_columns)
        .agg(
            sqrt(F.sum("squares") / 1e12).alias("score"),
            F.max("oddest").alias("oddest"),
        )
        .selectExpr(
            "* EXCEPT (oddest)",
            "oddest.trait AS oddest_trait",
            "oddest.value AS oddest_value",
        )
    )
    sortable_df = aggregated_df.selectExpr(
        "*", "0 AS everything", "-score AS descending"
    )
    ranked_df = with_running_totals(
        sortable_df,
        ["everything"],
        ["already_caught", "descending", "record_no"],
        rank=lit(1),
    )
    return ranked_df.select(*aggregated_df.columns, "rank")


def _score_records(records: DataFrame, model: DataFrame) -> DataFrame:
    """Add the sum of squared surprisals (``squares``) and the top feature (``oddest``), keeping one row per record.

    Joined features are scored last so that a shuffle join doesn't carry the other features' columns.
    """
    join_features = _features_requiring_join(model)
    entries = model.filter(~col("trait").isin(join_features)).collect()
    inline_features = F.filter(
        _feature_array(), lambda feature: ~feature["trait"].isin(join_features)
    )
    scored_df = _with_derived_features(records).withColumn(
        "rated", _score_with_literals(inline_features, entries)
    )
    sum_squares = aggregate(
        "rated",
        lit(0).cast("bigint"),
        lambda acc, x: acc + _fixed_point_square(x["surprise"]),
    )
    scored_df = scored_df.withColumns(
        {"squares": sum_squares, "oddest": array_max("rated")}
    )
    for feature in join_features:
        sum_squares = col("squares") + _fixed_point_square(col("rated.surprise"))
        top_feature = greatest("oddest", "rated")
        scored_df = _score_with_joins(scored_df, model, feature).withColumns(
            {"squares": sum_squares, "oddest": top_feature}
        )
    return scored_df


def _features_requiring_join(model: DataFrame) -> list[str]:
    """Return the features that can't be inlined because they exceed ``CONSTANT_BYTES`` or contain invalid UTF-8."""
    text = concat_ws(" ", "context", "value")
    can_inline = (F.sum(octet_length(text) + 8) <= CONSTANT_BYTES) & every(
        is_valid_utf8(text)
    )
    can_inline_by_feature = dict(model.groupBy("trait").agg(can_inline).collect())
    return [
        feature
        for feature in ANOMALY_FEATURES
        if not can_inline_by_feature.get(feature, True)
    ]


def _score_with_literals(features: Column, entries: list[Row]) -> Column:
    """Map a feature array to ``(surprise, trait, value)`` structs, using the model entries as map literals."""
    seen, unseen = {}, {}
    # Spark map lookups are linear scans, so put the most frequent values first.
    for entry in sorted(entries, key=lambda entry: entry.surprise):
        if entry.value is None:
            unseen.setdefault(entry.trait, {})[entry.context] = entry.surprise
        else:
            seen.setdefault(entry.trait, {}).setdefault(entry.context, {})[
                entry.value
            ] = entry.surprise
    by_value = nested_literal(seen, "map<string, map<string, map<string, double>>>")
    by_context = nested_literal(unseen, "map<string, map<string, double>>")

    def score_feature(feature: Column) -> Column:
        name = feature["trait"]
        context = feature["context"]
        value = feature["value"]
        return _score_struct(
            name, value, by_value[name][context][value], by_context[name][context]
        )

    return transform(features, score_feature)


def _score_with_joins(records: DataFrame, model: DataFrame, feature: str) -> DataFrame:
    """Score one feature by joining to the model, storing its ``(surprise, trait, value)`` struct in ``rated``."""
    value, context = (
        F.expr(_non_null_text_sql(expr)) for expr in ANOMALY_FEATURES[feature]
    )
    records = records.withColumns({"context": context, "value": value})
    for name, join_key in (
        ("unseen", struct("context")),
        ("seen", struct("context", "value")),
    ):
        lookup_df = model.filter(
            (col("trait") == feature) & (isnull("value") == (name == "unseen"))
        )
        # Materialize so the broadcast decision uses the size of this subset rather than the whole model.
        lookup_df = materialize(
            lookup_df.select(join_key.alias("key"), col("surprise").alias(name))
        )
        records = lookup_join(
            records.withColumn("key", join_key), lookup_df, "key", spread_by="record_no"
        )
    feature_score = _score_struct(
        lit(feature), col("value"), col("seen"), col("unseen")
    )
    return records.withColumn("rated", feature_score).drop("key", "seen", "unseen")


def _score_struct(
    feature: Column, value: Column, seen: Column, unseen: Column
) -> Column:
    return struct(
        coalesce(seen, unseen, lit(0.0)).alias("surprise"),
        feature.alias("trait"),
        value.alias("value"),
    )


def _fixed_point_square(surprisal: Column) -> Column:
    """Return the square as a fixed-point integer, so sums are order-independent and identical records tie exactly."""
    return (surprisal * surprisal * 1e12).cast("bigint")


def _explode_features(records: DataFrame) -> DataFrame:
    return _with_derived_features(records).select(inline(_feature_array()))


def _with_derived_features(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {"amount_band": amount_band(), "description_problem": description_problem()}
    )


def _feature_array() -> Column:
    """Build an array with one ``(trait, context, value)`` struct per feature."""
    struct_exprs = (
        f"struct('{feature}' AS trait, {_non_null_text_sql(context)} AS context, {_non_null_text_sql(value)} AS value)"
        for feature, (value, context) in ANOMALY_FEATURES.items()
    )
    return F.expr(f"array({', '.join(struct_exprs)})")


def _non_null_text_sql(value: str) -> str:
    """Return SQL that casts a value to string, replacing null with a placeholder."""
    return f"coalesce(string({value}), '(none)')"
