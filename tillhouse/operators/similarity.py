"""An exact edit-distance self-join that avoids an all-pairs comparison within each group.

If the shorter of two texts is split into ``k + 1`` segments, ``k`` edits leave at least one segment intact, at
nearly the same position in the longer text (Li, Deng, Wang and Feng, "Pass-Join", 2011). Texts are therefore
bucketed by segment and compared only within a bucket.

A frequent segment, such as a company's legal suffix, produces an oversized bucket. Two matching texts are still
within ``k`` edits once their shared segment is removed, so oversized buckets are split recursively on the
remaining text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join, tiled_join
from tillhouse.sources.scratch import materialize

CROWDED = 64


def _explode_segments(entries_df: DataFrame, max_edits: int) -> DataFrame:
    """Explode each entry into one bucket per segment of its ``rest`` that could have stayed intact.

    ``span`` is the length of the shorter text's remainder. ``is_shorter`` flags the entries that represent that
    text: those whose segments were all extracted with no shift.
    """
    num_segments = max_edits + 1
    shifts = (
        (segment, shift)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
    )
    shift_structs = ", ".join(
        f"({segment} AS part, {shift} AS shift)" for segment, shift in shifts
    )
    return (
        entries_df.selectExpr("*", f"inline(array({shift_structs}))")
        .filter(f"abs(length(rest) - span - shift) <= {max_edits} - part")
        .selectExpr(
            "*",
            f"int(bigint(span) * part div {num_segments}) + shift AS start",
            f"int(bigint(span) * (part + 1) div {num_segments}) + shift AS stop",
        )
        .filter("start >= 0 AND stop <= length(rest)")
        .selectExpr(
            "group",
            "text",
            "xxhash64(bucket, span, part, substring(rest, start + 1, stop - start)) AS bucket",
            "concat(left(rest, start), substring(rest, stop + 1)) AS rest",
            "span - (stop - start) AS span",
            "is_shorter AND shift = 0 AS is_shorter",
        )
    )


def find_similar_texts(texts_df: DataFrame, max_edits: int) -> DataFrame:
    """Find the pairs of distinct texts in each group that are at most ``max_edits`` code point edits apart.

    Expects non-null ``group`` and ``text``. Returns ``group``, ``text_a`` < ``text_b`` and ``edit_distance``.
    """
    entries_df = (
        texts_df.select("group", "text")
        .distinct()
        .selectExpr(
            "*",
            f"explode(sequence(greatest(length(text) - {max_edits}, 0), length(text))) AS span",
        )
        .selectExpr(
            "*",
            "xxhash64(group) AS bucket",
            "text AS rest",
            "span = length(text) AS is_shorter",
        )
    )
    finalized_dfs = []
    while True:
        entries_df = materialize(_explode_segments(entries_df, max_edits))
        # Once the remainders are no longer than max_edits, all texts in a bucket match one another.
        buckets_df = materialize(
            entries_df.groupBy("bucket")
            .agg(
                F.expr("count(*) AS size"),
                F.expr("count_if(is_shorter) AS shorter"),
                F.expr("max(span) AS span"),
            )
            .filter("shorter > 0 AND size > 1")
            .selectExpr(
                "bucket", f"shorter > {CROWDED} AND span > {max_edits} AS crowded"
            )
        )
        entries_df = lookup_join(entries_df, buckets_df, "bucket")
        finalized_dfs.append(
            entries_df.filter("NOT crowded").select(
                "group", "bucket", "text", "is_shorter"
            )
        )
        if buckets_df.filter("crowded").isEmpty():
            break
        entries_df = entries_df.filter("crowded").drop("crowded")

    candidates_df = materialize(union_all(finalized_dfs))
    shorter_df = candidates_df.filter("is_shorter").selectExpr(
        "group", "bucket", "text AS other"
    )
    return (
        tiled_join(shorter_df, candidates_df.drop("is_shorter"), ["bucket", "group"])
        .filter("length(other) < length(text) OR other < text")
        .selectExpr(
            "group",
            "least(text, other) AS text_a",
            "greatest(text, other) AS text_b",
            f"levenshtein(text, other, {max_edits}) AS edit_distance",
        )
        .filter("edit_distance > 0")
        .distinct()
    )
