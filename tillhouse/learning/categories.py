"""Naive Bayes classifier that predicts a product's category from its name, material and description.

The model is a table of counts per word and category, and texts are scored by joining against it, so the same
model works for any vocabulary size and number of categories.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join, tiled_join
from tillhouse.sources.scratch import materialize

TEXT_FIELDS = ("product_name", "product_material", "product_description")
# Additive smoothing: the assumed vocabulary size, and the pseudocount added per word and category.
_POSSIBLE_WORDS, _SMOOTHING = 2**17, 0.1
_TEXT_KEY_SQL = f"md5(to_json(array({', '.join(TEXT_FIELDS)}))) AS text_key"


def _words() -> str:
    """Return SQL for the distinct tokens, prefixed by field index so a word is a separate feature in each field."""
    token_exprs = (
        rf"""transform(regexp_extract_all(lower(coalesce({field}, '')), r'[\p{{L}}\p{{M}}\p{{N}}]+', 0),
            word -> concat('{index}', word))"""
        for index, field in enumerate(TEXT_FIELDS)
    )
    return f"array_distinct(concat({', '.join(token_exprs)})) AS words"


def predict_categories(train_df: DataFrame, df: DataFrame) -> DataFrame:
    """Train on the ``product_category`` labels in ``train_df`` and add ``predicted_category`` to ``df``.

    Training texts are deduplicated per category so that bestsellers do not dominate the counts. Each text is
    assigned the most probable category it shares a word with, falling back to the majority class. The prediction
    is null if the training set is empty.
    """
    deduped_df = train_df.selectExpr(
        "product_category AS category", *TEXT_FIELDS
    ).distinct()
    examples_df = materialize(deduped_df.selectExpr("category", _words()))
    totals_df = examples_df.groupBy("category").agg(
        F.expr("count(*) AS examples"), F.expr("sum(size(words)) AS all_words")
    )
    majority_class = totals_df.selectExpr(
        "min_by(category, struct(-examples, category))"
    ).first()[0]
    counts_df = materialize(
        examples_df.selectExpr("category", "explode(words) AS word")
        .groupBy("word", "category")
        .count()
    )

    texts_df = df.select(*TEXT_FIELDS).distinct().selectExpr(_TEXT_KEY_SQL, _words())
    tokens_df = materialize(
        texts_df.selectExpr(
            "text_key", "size(words) AS length", "explode(words) AS word"
        )
    )
    scores = tiled_join(tokens_df, counts_df, ["word"]).groupBy(
        "text_key", "length", "category"
    )
    scores = materialize(
        scores.agg(F.expr(f"sum(log1p(count / {_SMOOTHING}D)) AS evidence"))
    )
    unseen_log_prob = (
        f"length * log({_SMOOTHING}D / (all_words + {_SMOOTHING * _POSSIBLE_WORDS}D))"
    )
    argmax_sql = f"min_by(category, struct(-round(log(examples) + {unseen_log_prob} + evidence, 9), category)) AS best"
    best_df = materialize(
        lookup_join(scores, totals_df, "category")
        .groupBy("text_key")
        .agg(F.expr(argmax_sql))
    )

    prediction_col = F.coalesce("best", F.lit(majority_class)).alias(
        "predicted_category"
    )
    return lookup_join(
        df.selectExpr("*", _TEXT_KEY_SQL), best_df, "text_key", "left"
    ).select(*df.columns, prediction_col)


def propose_categories(raw_df: DataFrame) -> DataFrame:
    """Predict categories for the unlabelled records and for a 25% holdout of the labelled ones.

    The holdout is split by a hash of the product name, so that accuracy is measured on unseen products.
    """
    subset_sql = """CASE WHEN product_category IS NULL OR product_category = '' THEN 'unlabelled'
        WHEN md5(coalesce(product_name, '')) < '4' THEN 'held_out' END AS subset"""
    records_df = raw_df.selectExpr(
        "raw_row_id", "product_category", *TEXT_FIELDS, subset_sql
    )
    predictions_df = predict_categories(
        records_df.filter("subset IS NULL"), records_df.filter("subset IS NOT NULL")
    )
    return predictions_df.select("raw_row_id", "subset", "predicted_category")
