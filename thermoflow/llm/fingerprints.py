"""Document fingerprints by one-permutation MinHash, in DataFrame functions only.

Every word shingle is hashed once.  The top bits of a hash choose one of ``BINS`` bins and
each bin keeps its smallest hash.  An empty bin borrows from a filled one: the first in a
random order of bins that is its own and the same for all texts.  So borrowing is even over
the filled bins, which keeps the estimate unbiased with the least variance.  One hexadecimal digit per bin, the
lowest four bits, is stored.  Digits agree by chance in one of sixteen cases, and the
likeness of two fingerprints is corrected for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from thermoflow.llm.tables import written

BINS = 128
# Bins an empty one looks at in turn; if all are empty too, all filled bins are put in order.
TRIES = 10
_SHIFT = 57
_CHANCE = 1 / 16


def _bin(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, _SHIFT)


def with_fingerprint(df: DataFrame, text_col: str, out: str, shingle_words: int = 5) -> DataFrame:
    """``df`` with the fingerprint of a text column: ``BINS`` hexadecimal digits.

    A text with fewer words than a shingle is one shingle; a null, empty or blank text has an
    empty fingerprint.  Every step is a column of its own, so that it is computed once.
    """
    words = F.array_remove(F.split(F.coalesce(F.col(text_col), F.lit("")), r"[ \t\n\x0B\f\r]+"), "")
    shingle = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(shingle_words)])
    starts = F.sequence(F.lit(0), F.greatest(F.size("_words") - shingle_words, F.lit(0)))
    smallest = F.filter("_hashes", lambda h, i: (i == 0) | (_bin(h) != _bin(F.get("_hashes", i - 1))))
    filled = F.map_from_arrays(F.transform("_least", _bin), F.transform("_least", lambda h: F.lower(F.hex(h.bitwiseAND(F.lit(15))))))

    def digit(b: Column) -> Column:
        donor = F.array_min(F.transform("_least", lambda h: F.struct(F.xxhash64(b, _bin(h)).alias("order"), h.bitwiseAND(F.lit(15)).alias("bits"))))
        tries = [F.try_element_at("_filled", F.pmod(F.xxhash64(b, F.lit(k)), F.lit(BINS))) for k in range(TRIES)]
        return F.coalesce(F.try_element_at("_filled", b), *tries, F.lower(F.hex(donor["bits"])))

    return (
        df.withColumn("_words", words)
        .withColumn("_hashes", F.sort_array(F.transform(starts, shingle)))
        .withColumn("_least", smallest)
        .withColumn("_filled", filled)
        .withColumn(out, F.when(F.size("_filled") > 0, F.array_join(F.transform(F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")), digit), "")).otherwise(""))
        .drop("_words", "_hashes", "_least", "_filled")
    )


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the texts behind two fingerprints.

    Two empty fingerprints are alike; an empty one is like no other.
    """
    same = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substr(a, i, F.lit(1)) == F.substr(b, i, F.lit(1))))
    corrected = F.greatest(F.lit(0.0), (same / BINS - _CHANCE) / (1 - _CHANCE))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(corrected)


def with_next(rows: DataFrame, order: list[str], carried: list[str]) -> DataFrame:
    """``rows`` with the ``carried`` columns of the next (``next_*``) and previous row (``previous_*``).

    The first row follows the last.  Rows are cut into ranges; neighbours inside a range come
    from a window, those across borders from the ranges' first and last rows, one of each per
    range.
    """
    ranged = written(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "order")
    row = F.struct(*carried)
    inside = Window.partitionBy("range").orderBy(*order)
    key = F.struct(*order)
    ends = ranged.groupBy("range").agg(F.min_by(row, key).alias("first"), F.max_by(row, key).alias("last"))
    along = Window.orderBy("range")
    whole = along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    borders = ends.select(
        "range",
        F.coalesce(F.lead("first").over(along), F.first("first").over(whole)).alias("after"),
        F.coalesce(F.lag("last").over(along), F.last("last").over(whole)).alias("before"),
    )
    linked = ranged.withColumn("_next", F.lead(row).over(inside)).withColumn("_previous", F.lag(row).over(inside)).join(borders, "range")
    following, leading = F.coalesce("_next", "after"), F.coalesce("_previous", "before")
    return linked.select(*rows.columns, *[following[c].alias(f"next_{c}") for c in carried], *[leading[c].alias(f"previous_{c}") for c in carried])


def splice_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all texts and of their spliced versions, and how alike they are.

    A spliced text has its last quarter replaced by as much of the beginning of the next
    document's text (by ascending id; the first document follows the last).  Returns per input
    row ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``.  Null texts count as empty, rows without an id come first, and equal rows
    count as one document in the order.
    """
    first = F.lit(-(1 << 63))
    slim = docs.select(F.coalesce(F.col(id_col).cast("long"), first).alias("place"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    slim = slim.withColumn("content", F.xxhash64("text"))
    own = written(with_fingerprint(slim, "text", "fingerprint").select("place", "content", F.length("text").alias("n_chars"), "fingerprint"), "fingerprints")
    key = ["place", "content"]
    order = with_next(own.dropDuplicates(key), key, [*key, "n_chars", "fingerprint"])
    # Texts are shuffled once: the documents and the heads taken from them need the same columns.
    texts = slim.join(order, key)
    heads = texts.select(
        F.col("previous_place").alias("place"),
        F.col("previous_content").alias("content"),
        F.expr("left(text, previous_n_chars div 4)").alias("head"),
    )
    heads = heads.groupBy(*key).agg(F.first("head").alias("head"))
    edited = texts.join(heads, key).withColumn("edited", F.expr("concat(left(text, n_chars - n_chars div 4), head)"))
    return with_fingerprint(edited, "edited", "edited_fingerprint").select(
        F.nullif("place", first).alias("doc_id"),
        F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
