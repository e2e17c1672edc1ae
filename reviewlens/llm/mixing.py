"""Mixing sources to target weights.

Every document gets a random key from a hash, and each source is read in the order of its
keys until its budget of words is met, again from the start when the budget exceeds the
source. Where a source is cut follows from distributed prefix sums: key ranges are summed
first, and single documents only within the range that holds the cut. The cut is a key,
so each row's share is a plain comparison and no source is ever gathered in one task.

Words are runs of characters other than ASCII white space. A null text has none. A null
source is a source like any other, the last in order. Rows that repeat a doc_id and its
text share one key and are taken alike. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.columns import carry, restore
from reviewlens.workspace import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
KEY_RANGES = 1 << 12


def sized(documents: DataFrame) -> DataFrame:
    """Add a document's ``size`` in words and its random ``mix_key``."""
    return documents.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "mix_key": F.xxhash64("doc_id", "text")})


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), limit: int = 3) -> DataFrame:
    """Add a ``target`` to rows of (source, source_size). Sources in code-point order weigh
    ``weights``, repeating, and share the sum of all sizes; no target exceeds ``limit`` times
    its source, and what is over goes to the others by weight."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = cut_lineage(sizes.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double")))
    most = F.lit(float(limit)) * F.col("source_size")
    share, capped = 0.0, -1
    while True:
        over = most <= F.lit(share) * F.col("weight")
        total, used, weight, count = weighed.agg(
            F.sum("source_size"), F.sum(F.when(over, most).otherwise(0.0)),
            F.sum(F.when(over, 0.0).otherwise(F.col("weight"))), F.count_if(over)).first()
        if not weight or count == capped:
            break
        share, capped = (total - used) / weight, count
    return weighed.select("source", "source_size",
                          F.least(most, F.lit(share) * F.col("weight")).alias("target"))


def source_cuts(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each source's budget ends: whole ``epochs``, then all keys below ``cut_key``,
    then ``cut_words`` from each of the rows with that key."""
    words = F.round("target").cast("long")
    budgets = targets.withColumns({
        "epochs": F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0),
        "rest": F.when(F.col("source_size") > 0, words % F.col("source_size")).otherwise(0)})
    ranged = rows.withColumn("key_range", F.floor(F.col("mix_key") / F.lit(2.0 ** 64 / KEY_RANGES)))

    def crossing(sums: DataFrame, order: str) -> DataFrame:
        """The row of each source in which the running sum passes the rest."""
        before = F.sum("words").over(Window.partitionBy("source").orderBy(order)) - F.col("words")
        same = sums["source"].eqNullSafe(budgets["source"])
        return (sums.withColumn("before", before + F.col("passed")).join(budgets, same)
                .where("before <= rest and rest < before + words")
                .drop(budgets["source"]))

    ranges = crossing(ranged.groupBy("source", "key_range").agg(F.sum("size").alias("words"))
                      .withColumn("passed", F.lit(0)), "key_range")
    ranges = ranges.select(F.col("source").alias("cut_source"), F.col("key_range").alias("cut_range"),
                           F.col("before").alias("passed"))
    inside = ranged.join(ranges, ranged["source"].eqNullSafe(ranges["cut_source"])
                         & (ranged["key_range"] == ranges["cut_range"]))
    keys = crossing(inside.groupBy("source", "mix_key")
                    .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("copies"),
                         F.first("passed").alias("passed")), "mix_key")
    cuts = keys.select(F.col("source").alias("cut_source"), F.col("mix_key").alias("cut_key"),
                       F.floor((F.col("rest") - F.col("before")) / F.col("copies")).alias("cut_words"))
    return (budgets.join(cuts, budgets["source"].eqNullSafe(cuts["cut_source"]), "left")
            .select("source", "source_size", "target", "epochs", "cut_key", "cut_words"))


def mix(rows: DataFrame, weights: Sequence[int] = (1, 2, 3), limit: int = 3) -> DataFrame:
    """Add ``source_size``, ``target``, ``taken`` (words the mix takes from the row, repeats
    counted) and ``copies`` (how often it takes the row) to rows that ``sized`` has prepared."""
    narrow = cut_lineage(rows.select("source", "size", "mix_key"))
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    cuts = cut_lineage(source_cuts(narrow, source_targets(sizes, weights, limit))
                       .withColumnRenamed("source", "cut_source"))
    part = (F.when(F.col("mix_key") < F.col("cut_key"), F.col("size"))
            .when(F.col("mix_key") == F.col("cut_key"), F.col("cut_words")).otherwise(0))
    last = (F.col("mix_key") < F.col("cut_key")) | ((F.col("mix_key") == F.col("cut_key"))
                                                    & (F.col("cut_words") > 0))
    return (rows.join(cuts, rows["source"].eqNullSafe(cuts["cut_source"]), "left")
            .withColumns({"taken": (F.col("epochs") * F.col("size") + part).cast("long"),
                          "copies": F.col("epochs") + F.coalesce(last.cast("long"), F.lit(0))})
            .select(*rows.columns, "source_size", "target", "taken", "copies"))


def mixed_documents(documents: DataFrame, weights: Sequence[int] = (1, 2, 3), limit: int = 3) -> DataFrame:
    """The documents of the mix, each as often as it is taken. The one document at which a
    source's budget ends is cut after its last word within the budget."""
    rows = mix(sized(carry(documents, "doc_id", "text", "source")), weights, limit)
    copies = rows.where("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    words = F.least(F.col("taken") - (F.col("copy") - 1) * F.col("size"), F.col("size"))
    pieces = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    cut = F.array_join(F.slice(pieces, F.lit(1), words.cast("int")), "")
    taken = copies.withColumn("text", F.when(words < F.col("size"), cut).otherwise(F.col("text")))
    return restore(taken, documents.columns)
