"""Document fingerprints from the words that follow very common ones.

Common words such as "the" or "der" are anchors. Each anchor with the chain of the
next two content words is a signature, and a text's fingerprint is the set of
its signatures. Running text has many anchors, navigation and lists have few, so two
copies of an article stay alike when what surrounds them changes.

Texts are compared by the Jaccard similarity of their sets. To find similar texts in a whole
table, sets are partitioned by their length, as similar sets have similar lengths, and only
those that share one of their rarest signatures are compared. All of it is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waiverwire.session import materialize

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be but by for from had has have he her his in is it not of on or she that the their they this to was were "
    "which will with you "
    "aber als am auf aus bei das dass dem den der des die ein eine einem einen einer es für hat ich im ist mit nicht oder sich sie "
    "sind und von war wird zu zum zur "
    "au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour qui sa se "
    "ses son sont sur un une vous "
    "al como con del el ella ellos era esta está los las lo más no para pero por que su sus una unos y ya"
).split()
_ANCHOR_END, _WORD_END = "\u0002", "\u0001"


def with_signatures(rows: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``, the distinct signatures of the column ``text`` as hashes.

    The start of a text counts as an anchor, so that every text has at least one signature. A text
    without words has one for its characters.
    """
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    marked = F.transform(words, lambda w: F.concat(w, F.when(w.isin(ANCHORS), F.lit(_ANCHOR_END)).otherwise(F.lit(_WORD_END))))
    # Each unit is a content word after the anchors that lead to it.
    rows = rows.withColumn("_units", F.split(F.concat(F.lit("^" + _ANCHOR_END), F.array_join(marked, "")), _WORD_END))
    following = F.slice(F.transform("_units", lambda u: F.substring_index(u, _ANCHOR_END, -1)), 2, F.size("_units"))
    chains = F.filter(F.arrays_zip(F.col("_units").alias("unit"), following.alias("next")), lambda c: F.contains(c["unit"], F.lit(_ANCHOR_END)))
    hashed = F.array_distinct(F.transform(chains, lambda c: F.hash(c["unit"], c["next"])))
    wordless = F.element_at("_units", 1) == "^" + _ANCHOR_END
    return rows.withColumn(out, F.when(wordless & (F.size("_units") == 1), F.array(F.hash(text))).otherwise(hashed)).drop("_units")


def fingerprint(signatures: str) -> Column:
    """A set of signatures as text: eight hexadecimal digits for each, in order."""
    return F.array_join(F.transform(F.array_sort(signatures), lambda s: F.lower(F.right(F.concat(F.lit("0000000"), F.hex(s)), F.lit(8)))), "")


def likeness(one: str, other: str) -> Column:
    """Jaccard similarity of two sets of signatures; 0 where both are empty."""
    shared = F.size(F.array_intersect(one, other))
    both = F.size(one) + F.size(other) - shared
    return F.when(both > 0, shared / both).otherwise(F.lit(0.0))


def _fewest_shared(size: Column, percent: int) -> Column:
    """How many signatures a set of this size must share with one that is ``percent`` alike."""
    return F.floor((size * percent + 99) / 100).cast("int")


def similar_documents(docs: DataFrame, sought: Column, percent: int = 80) -> DataFrame:
    """For each document that ``sought`` holds for, all different fingerprints of the table that are at least ``percent`` alike.

    Returns doc_id, its fingerprint, similar_fingerprint, the smallest doc_id that has it (similar_id), how many
    documents have it (copies) and the likeness. Equal fingerprints count as one, so groups of copies are not expanded
    into pairs; other copies of the document itself are in the row whose two fingerprints are equal. ``docs`` has doc_id and
    text; a null text is an empty one. Every document is searched, whatever it shares with how many others.
    """
    rows = with_signatures(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(sought, F.lit(False)).alias("sought")), "text", "signatures")
    rows = materialize(rows.select("doc_id", "sought", "signatures", F.sha2(fingerprint("signatures"), 256).alias("set_id")), "signatures")
    sets = materialize(rows.groupBy("set_id").agg(F.any_value("signatures").alias("signatures"), F.min("doc_id").alias("similar_id"), F.count("*").alias("copies"),
                                                  F.max("sought").alias("sought")), "signature-sets")
    each = sets.select("set_id", "sought", F.size("signatures").alias("size"), F.explode("signatures").alias("signature"))
    counts = each.groupBy("signature").agg(F.count("*").alias("sets"))
    in_order = each.join(counts, "signature").groupBy("set_id", "sought", "size").agg(F.array_sort(F.collect_list(F.struct("sets", "signature"))).alias("ordered"))
    # Two similar sets share one of these, whichever of their signatures differ.
    rarest = F.slice("ordered", F.lit(1), F.col("size") - _fewest_shared(F.col("size"), percent) + 1)
    width = 1.0001 * math.log(100 / percent)  # similar lengths are at most one part away
    keyed = materialize(in_order.select("set_id", "sought", "size", F.floor(F.log(F.col("size")) / width).cast("int").alias("part"),
                                        F.explode(rarest).alias("r")).select("*", "r.signature").drop("r"), "rare-signatures")
    near = F.explode(F.array(*(F.col("part") + k for k in (-1, 0, 1)))).alias("part")
    one = keyed.where("sought").select(F.col("set_id").alias("one"), F.col("size").alias("one_size"), near, "signature")
    fits = F.least("size", "one_size") * 100 >= F.greatest("size", "one_size") * percent
    pairs = one.join(keyed, ["part", "signature"]).where(fits).select("one", F.col("set_id").alias("other")).distinct()
    compared = pairs.join(sets.select(F.col("set_id").alias("one"), F.col("signatures").alias("one_signatures")), "one").join(
        sets.withColumnsRenamed({"set_id": "other", "signatures": "other_signatures"}), "other").withColumn("likeness", likeness("one_signatures", "other_signatures"))
    found = compared.where(F.col("likeness") * 100 >= percent - 1e-9)
    return rows.where("sought").select("doc_id", F.col("set_id").alias("one")).join(found, "one").select(
        "doc_id", fingerprint("one_signatures").alias("fingerprint"), fingerprint("other_signatures").alias("similar_fingerprint"),
        "similar_id", "copies", "likeness")


def with_next(docs: DataFrame, columns: dict[str, str], prepare=lambda rows: rows) -> DataFrame:
    """Add columns of the next row by descending doc_id; the first row follows the last.

    ``columns`` maps new names to columns. ``prepare`` may add columns to the rows once they are in
    place. Rows are dealt by ranges of ids, so no task holds them all; the row that opens a range is also
    put at the end of the range before. Rows without an id come last; if no row has one, the last of them
    follows itself.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)], 100 * parts).alias("ids"), F.max("doc_id").alias("most")).first()
    opens = sorted({*(found["ids"] or []), *([] if found["most"] is None else [found["most"]])})
    bounds = F.array(*map(F.lit, opens)).cast("array<long>")
    own = F.size(F.filter(bounds, lambda b: b < F.col("doc_id"))) if opens else F.lit(0)
    own = F.when(F.col("doc_id").isNull(), 0).otherwise(own)
    places = F.array(F.struct(own.alias("range"), F.lit(False).alias("again")),
                     F.when(F.array_contains(bounds, F.col("doc_id")), F.struct(((own + 1) % max(1, len(opens))).alias("range"), F.lit(True).alias("again"))))
    dealt = docs.withColumn("_place", F.explode(F.array_compact(places))).select(*docs.columns, "_place.range", "_place.again")
    rows = prepare(dealt.repartition("range"))
    order = Window.partitionBy("range").orderBy("again", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    return (rows.withColumns({new: F.coalesce(F.lead(old).over(order), F.col(old)) for new, old in columns.items()})
            .where(~F.col("again")).drop("range", "again"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, beside that of an edited text whose last third is the next document's start."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(docs, {"next_text": "text", "next_signatures": "signatures"}, lambda r: with_signatures(r, "text", "signatures"))
    replaced = F.floor(F.length("text") / 3).cast("int")
    rows = rows.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.length("text") - replaced), F.substring("next_text", F.lit(1), replaced)))
    rows = with_signatures(rows, "edited", "edited_signatures")
    return rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                       fingerprint("signatures").alias("fingerprint"), fingerprint("edited_signatures").alias("edited_fingerprint"),
                       likeness("signatures", "edited_signatures").alias("near_edited"),
                       likeness("signatures", "next_signatures").alias("near_next"))
