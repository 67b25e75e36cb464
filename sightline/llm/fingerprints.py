"""Document fingerprints from closed syncmers, with the likeness to an edited text.

A window of K bytes is an anchor when the least hash among its inner substrings
of S bytes stands at one of its two edges. That depends on the window alone, so
the same passage gives the same anchors wherever it stands, and the anchors of a
text pieced together from known texts are theirs plus those across the joint.

A fingerprint lists anchors in the order of their first places, and two of them
are compared in that order: passages that moved count as changed. Texts with many
anchors keep only those with low hashes. The choice depends on the hash alone, so
it falls on the same passages in every text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Any 2 * K - S - 1 bytes hold an anchor: short texts, and scripts with several bytes a character, need a short window.
K = 12
S = 5
_BLOCK = 1 << 16
# A fingerprint holds half to all of this many anchors if the text has them, give or take chance.
ANCHORS = 64
_HASHES = 1 << 24


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _block_anchors(raw: Column, start: Column, end: Column) -> Column:
    """Anchors of the windows that start from byte ``start`` up to before ``end``."""
    last = K - S
    # The place in the block fills the low bits: it survives the filter, and of equal hashes the first is the least.
    marked = F.transform(F.sequence(start, end - 1 + last), lambda i: F.shiftleft(
        F.xxhash64(F.substring(raw, i + 1, F.lit(S))), 20).bitwiseOR((i - start).cast("long")))

    def least(value: Column, hashes: Column, places: list[Column]) -> Column:
        # Nested to the right, so that the first greater neighbour ends the test.
        return reduce(lambda rest, place: (value < hashes[place]) & rest, reversed(places), F.lit(True))

    def edges(hashes: Column) -> Column:
        windows = end - start
        first = F.filter(hashes, lambda h, i: (i < windows) & least(h, hashes, [i + j for j in range(1, last + 1)]))
        final = F.filter(hashes, lambda h, i: (i >= last) & least(h, hashes, [i - j for j in range(1, last + 1)]))
        place = F.lit((1 << 20) - 1)
        return F.sort_array(F.concat(F.transform(first, lambda h: h.bitwiseAND(place)),
                                     F.transform(final, lambda h: h.bitwiseAND(place) - last)))

    return F.transform(_let(marked, edges), lambda i: F.shiftleft(i + start, 32).bitwiseOR(
        F.xxhash64(F.substring(raw, (i + start + 1).cast("int"), F.lit(K))).bitwiseAND(F.lit(0xFFFFFFFF))))


def anchors(text: Column) -> Column:
    """The anchors of a text in order, each as byte position * 2**32 + a 32-bit hash.

    Texts are read in blocks, which bounds the memory that a long one takes.
    """
    return _let(text.cast("binary"), lambda raw: F.when(F.octet_length(raw) >= K, F.flatten(F.transform(
        F.sequence(F.lit(0), F.octet_length(raw) - K, F.lit(_BLOCK)),
        lambda start: _block_anchors(raw, start, F.least(start + _BLOCK, F.octet_length(raw) - K + 1)),
    ))).otherwise(F.array().cast("array<bigint>")))


def _low(hashes: Column, halvings: Column) -> Column:
    """The hashes in the lowest part of their range, which is halved ``halvings`` times."""
    return F.filter(hashes, lambda h: h * F.pow(F.lit(2.0), halvings) < _HASHES)


def _sketch(found: Column, text: Column) -> Column:
    """Halvings and kept anchor hashes in order of place; a text without anchors counts as one, an empty one as none."""
    every = (F.when(F.size(found) > 0, F.array_distinct(F.transform(found, lambda a: a.bitwiseAND(F.lit(_HASHES - 1)))))
             .when(F.octet_length(text) > 0, F.array(F.xxhash64(text).bitwiseAND(F.lit(_HASHES - 1))))
             .otherwise(F.array().cast("array<bigint>")))

    def kept(hashes: Column) -> Column:
        halvings = F.ceil(F.log2(F.greatest(F.size(hashes) / ANCHORS, F.lit(1.0)))).cast("int")
        return _let(halvings, lambda n: F.struct(n.alias("halvings"), _low(hashes, n).alias("hashes")))

    return _let(every, kept)


def _render(sketch: Column) -> Column:
    digits = F.array_join(F.transform(sketch["hashes"], lambda h: F.lpad(F.hex(h), 6, "0")), "")
    coded = F.base64(F.unhex(F.concat(F.lpad(F.hex(sketch["halvings"]), 2, "0"), digits)))
    # Spark may break long base64 into lines.
    return F.when(F.size(sketch["hashes"]) == 0, "").otherwise(F.translate(coded, "\r\n", ""))


def _likeness(a: Column, b: Column) -> Column:
    """One less the share of anchors that must be put in, taken out or replaced to make one fingerprint the other."""
    halvings = F.greatest(a["halvings"], b["halvings"])

    def letters(sketch: Column) -> Column:
        # One character for each anchor, so that the edit distance of texts compares anchors; 15 bits avoid surrogates.
        codes = F.transform(_low(sketch["hashes"], halvings), lambda h: F.lpad(F.hex(h.bitwiseAND(F.lit(0x7FFF))), 4, "0"))
        return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")

    def compared(pair: Column) -> Column:
        longer = F.greatest(F.char_length(pair["a"]), F.char_length(pair["b"]))
        return F.when(longer == 0, 0.0).otherwise(1.0 - F.levenshtein(pair["a"], pair["b"]) / longer)

    return F.when(a == b, 1.0).otherwise(_let(F.struct(letters(a).alias("a"), letters(b).alias("b")), compared))


def _with_next(documents: DataFrame, buckets: int) -> DataFrame:
    """Attach the next document's text and anchors, by descending doc_id; the first follows the last.

    Documents are split into ranges of doc_id. Each range also gets a copy of the
    one document that follows its last, so no order spans more than a range.
    """
    shares = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(documents.approxQuantile("doc_id", shares, 0.1 / buckets))) if shares else []
    cuts = F.array(*[F.lit(int(b)) for b in bounds]).cast("array<bigint>")
    # The number of bounds below an id; equal ids share a range.
    with_range = documents.withColumn("part", F.size(F.filter(cuts, lambda b: b < F.col("doc_id"))))
    highest = {r.part: r.top for r in with_range.groupBy("part").agg(F.max("doc_id").alias("top")).collect()}
    parts = sorted(highest)
    follows = {highest[parts[i - 1]]: part for i, part in enumerate(parts)}
    extra = F.create_map(*[F.lit(x).cast(t) for pair in follows.items() for x, t in zip(pair, ("bigint", "int"))])
    own = F.struct("part", F.lit(False).alias("copy"))
    copies = F.when(F.map_contains_key(extra, F.col("doc_id")),
                    F.array(own, F.struct(extra[F.col("doc_id")].alias("part"), F.lit(True).alias("copy"))))
    placed = (with_range.select("doc_id", "text", F.explode(F.coalesce(copies, F.array(own))).alias("at"))
              .select("doc_id", "text", "at.*").repartition("part").withColumn("anchors", anchors(F.col("text"))))
    order = Window.partitionBy("part").orderBy("copy", F.desc("doc_id"), "text")
    return (placed.withColumn("next_text", F.lead("text").over(order))
            .withColumn("next_anchors", F.lead("anchors").over(order))
            .filter(~F.col("copy")))


def fingerprint_documents(documents: DataFrame, buckets: int | None = None) -> DataFrame:
    """Fingerprint every whole text, and the text whose second half the next document replaces.

    The edited text keeps a document's code points but for the last half of them
    (rounded down), in whose place come as many from the start of the next
    document, or all if it is shorter. Returns doc_id, n_chars, edited_sha256,
    fingerprint and edited_fingerprint (base64 of one byte that tells how often the
    range of hashes was halved, and three bytes for each anchor), and near_edited
    and near_next, the likeness of the fingerprint to the edited text's and to the
    next document's, from 0 to 1.

    A null text is empty and has an empty fingerprint; texts without an anchor
    count as one anchor; a passage that a text repeats counts once, where it first
    stands; a single document follows itself. Repeated doc_ids
    should not occur, as what follows them is then settled by their text, and
    repeated rows of a range's highest id are each copied. Other columns are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    buckets = buckets or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    if rows.isEmpty():
        return _result(rows.withColumns({c: F.lit(None).cast(t) for c, t in (
            ("anchors", "array<bigint>"), ("next_text", "string"), ("next_anchors", "array<bigint>"))}))
    return _result(_with_next(rows, buckets))


def _result(paired: DataFrame) -> DataFrame:
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    cut = paired.select(
        "doc_id", "text", "anchors", "next_text", "next_anchors", n.cast("long").alias("n_chars"),
        F.substring("text", F.lit(1), n - half).alias("head"), F.substring("next_text", F.lit(1), half).alias("tail"))
    head, tail = F.octet_length("head"), F.octet_length("tail")
    # Windows across the joint lie within the last K - 1 bytes of the head and the first K - 1 of the tail.
    left = F.least(head, F.lit(K - 1))
    joint = F.concat(F.substring(F.col("head").cast("binary"), head - left + 1, left),
                     F.substring(F.col("tail").cast("binary"), F.lit(1), F.lit(K - 1)))
    merged = F.concat(
        F.filter("anchors", lambda a: F.shiftright(a, 32) <= head - K),
        anchors(joint),
        F.filter("next_anchors", lambda a: F.shiftright(a, 32) <= tail - K))
    edited = F.concat("head", "tail")
    hashed = cut.select(
        "doc_id", "n_chars", F.sha2(edited, 256).alias("edited_sha256"),
        _sketch(F.col("anchors"), F.col("text")).alias("own"),
        _sketch(F.col("next_anchors"), F.col("next_text")).alias("following"),
        _let(merged, lambda m: _sketch(m, edited)).alias("edited"))
    return hashed.select(
        "doc_id", "n_chars", "edited_sha256", _render(F.col("own")).alias("fingerprint"),
        _render(F.col("edited")).alias("edited_fingerprint"),
        _likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        _likeness(F.col("own"), F.col("following")).alias("near_next"))
