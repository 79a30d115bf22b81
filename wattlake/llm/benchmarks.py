"""Find documents that hold benchmark items, also with other numbers, names and units.

Numbers, names and units are replaced with typed placeholders, which leaves the
template of a text.  Windows of template words are hashed and joined with those
of the benchmark.  Where enough of an item's windows are found in a document,
the values behind the placeholders are compared: a re-parameterised item
replaces each value by one other throughout, while a chance match does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlake.operators.joins import bounded_broadcast
from wattlake.sources.tables import materialize

#: ASCII and general punctuation, symbols and spaces.
_BETWEEN = r"[\x00-/:-@\[-`{-\xBF\u2000-\u206F\u3000-\u303F]+"
#: What ends a sentence, in Latin and East Asian scripts.
_SENTENCE_END = r"[.!?\r\n\u3002\uFF01\uFF1F]+"
#: Units of measure and money that stand for one another after a number.
_UNITS = ("mm", "cm", "km", "mg", "kg", "ml", "kwh", "mph", "inches", "feet", "yards", "miles", "metres", "meters", "grams", "kilograms",
          "pounds", "litres", "liters", "gallons", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "percent",
          "cents", "dollars", "euros")
#: What each kind of placeholder replaces, applied in this order.  No other word begins with 0 afterwards, but
#: one with digits in it keeps its letters.  A name is a capitalised word within a sentence.
_TYPES = {
    "0": r"[0-9]+",
    "0name": r"\p{Lu}(?<=[\p{L}0,;:] \p{Lu})\p{Ll}[\p{L}0]*",
    "0 0unit": r"0 ?(?:" + "|".join(_UNITS) + r")(?![\p{L}0])",
}
_PLACEHOLDERS = ("0", "0name", "0unit")


def _words(text: Column) -> Column:
    """The words of a text, without the empty ones that splitting leaves beside opening and closing punctuation."""
    return F.array_remove(F.split(text, _BETWEEN), "")


def _template(text: Column) -> Column:
    """Lower-case text with placeholders."""
    for placeholder, pattern in _TYPES.items():
        text = F.regexp_replace(text, pattern, placeholder)
    return F.lower(text)


def _windows(texts: DataFrame, width: int, *more: Column) -> DataFrame:
    """Split ``text`` to template words and add ``windows``, the hashes of all runs of ``width`` of them.

    Explode them with ``explode_outer``: for a plain ``explode`` Spark tests
    the array's size before the texts are split, and so splits them again for every window.
    """
    words = texts.select("id", _words(_template(F.col("text"))).alias("words"), *more)
    return words.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word))).withColumn("windows", _runs(width))


def _runs(width: int) -> Column:
    """The hashes of all runs of ``width`` words, from those of the words; null if there are fewer words."""
    at = F.sequence(F.lit(0), F.size("hashes") - width)
    return F.when(F.size("hashes") >= width, F.transform(at, lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(width)])))


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    width: int = 5, share: float = 0.8,
) -> DataFrame:
    """Documents that hold at least ``share`` of an item's windows of ``width`` template words.

    Returns one row per document and item: ``id_col``, ``item_col``, ``matched``
    (share of the item's windows found) and ``consistent`` (share of
    its placeholder values that map one to one where the item is laid over the
    document in the best way).  Both reach ``share``.  Null
    texts hold nothing, and rows without an id are left out.  The template
    of an item with fewer words than a window fits much ordinary text, so such
    an item is found only where its own words, in any case, are a whole sentence or line, and without words never.  Rows that share an id count as one text.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id is not null and text is not null")
    items = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text")).filter("id is not null and text is not null")
    placed = _placed(items, width)
    asked = placed.select("item", "place", "window").distinct()
    sizes = asked.groupBy("item").agg(F.count_distinct("place").alias("size"))
    held = _windows(texts, width).select("id", F.explode_outer("windows").alias("window"))
    found = held.join(bounded_broadcast(asked), "window").groupBy("id", "item").agg(F.count_distinct("place").alias("n"))
    matches = found.join(sizes, "item").withColumn("matched", F.col("n") / F.col("size")).filter(F.col("matched") >= share)
    matches = materialize(matches.select("id", "item", "matched", "size"))

    # The few documents left are read again, with the values behind their placeholders.
    suspects = texts.join(bounded_broadcast(matches.select("id").distinct()), "id", "left_semi")
    slots = _slots(suspects, width).join(placed, "window").join(matches.select("id", "item", "size"), ["id", "item"])
    mapped = _alignments(slots, share).groupBy("id", "item").agg(F.max("consistent").alias("consistent"))
    out = matches.join(mapped, ["id", "item"]).filter(F.col("consistent") >= share)
    out = out.select("id", "item", "matched", "consistent").union(_short_items(texts, items, width))
    return out.withColumnsRenamed({"id": id_col, "item": item_col})


def _short_items(texts: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """The documents in which an item whose template is shorter than a window is a sentence or line of its own."""
    short = items.filter(F.size(_words(_template(F.col("text")))) < width).select(F.col("id").alias("item"), _phrase(F.col("text")).alias("phrase")).filter("phrase != ''")
    if short.isEmpty():
        return texts.sparkSession.createDataFrame([], T.StructType([
            texts.schema["id"], T.StructField("item", items.schema["id"].dataType), T.StructField("matched", T.DoubleType()), T.StructField("consistent", T.DoubleType())
        ]))
    parts = F.concat(F.split("text", _SENTENCE_END), F.split("text", r"[\r\n]+"))
    held = texts.select("id", F.explode_outer(F.array_distinct(F.transform(parts, _phrase))).alias("phrase"))
    found = held.join(bounded_broadcast(short), "phrase").select("id", "item").distinct()
    return found.select("id", "item", F.lit(1.0).alias("matched"), F.lit(1.0).alias("consistent"))


def _phrase(text: Column) -> Column:
    """The words of a text in lower case, without what stands between them."""
    return F.array_join(_words(F.lower(text)), " ")


def _alignments(slots: DataFrame, share: float) -> DataFrame:
    """How consistently values map along each way to lay an item over a document.

    An item laid at one shift is compared with the words it covers, so a
    template that repeats within the item or the document contradicts nothing.
    Every shift that alone covers ``share`` of the item is judged.  For copies
    with words put in or left out, one more alignment takes each place of the item at
    the shift that covers most of the item.
    """
    pairs = F.arrays_zip(F.col("item_values").alias("theirs"), F.col("values").alias("ours"))
    shifts = slots.groupBy("id", "item", "size", "copy", (F.col("at") - F.col("place")).alias("shift"))
    shifts = materialize(shifts.agg(F.collect_set(F.struct("place", pairs.alias("pairs"))).alias("places")))
    whole = shifts.filter(F.size("places") >= share * F.col("size")).select("id", "item", F.col("places.pairs").alias("pairs"))
    covering = shifts.select("id", "item", F.struct(-F.size("places"), "copy", "shift").alias("order"), F.explode("places").alias("at"))
    pieced = covering.groupBy("id", "item", "at.place").agg(F.min_by("at.pairs", "order").alias("pairs")).groupBy("id", "item").agg(F.collect_list("pairs").alias("pairs"))
    mapped = whole.union(pieced).withColumn("pairs", F.array_distinct(F.flatten("pairs")))
    one_to_one = F.least(*[F.size(F.array_distinct(f"pairs.{side}")) for side in ("theirs", "ours")]) / F.size("pairs")
    return mapped.select("id", "item", F.when(F.size("pairs") > 0, one_to_one).otherwise(1.0).alias("consistent"))


def _placed(items: DataFrame, width: int) -> DataFrame:
    """The windows of every item by their place, with the values behind their placeholders.

    An item's first word may be a name to a document that goes on before it, so both readings are given.
    """
    within = _slots(items.select("id", F.concat(F.lit("a "), "text").alias("text")), width).withColumn("at", F.col("at") - 1)
    rows = _slots(items, width).union(within).filter("at >= 0")
    return rows.select(F.col("id").alias("item"), F.col("at").alias("place"), "window", F.col("values").alias("item_values")).distinct()


def _slots(texts: DataFrame, width: int) -> DataFrame:
    """Each window's place and hash with the values behind its placeholders, in order; ``copy`` tells texts of one id apart."""
    apart = F.regexp_replace("text", r"([0-9]) ?(" + "|".join(_UNITS) + r")(?![\p{L}0-9])", "$1 $2")
    words = _windows(texts, width, _words(apart).alias("raw"), F.xxhash64("text").alias("copy"))
    at = F.when(F.col("windows").isNotNull(), F.sequence(F.lit(0), F.size("windows") - 1))
    slots = F.transform(at, lambda i: F.struct(i.alias("at"), F.get("windows", i).alias("window"), F.filter(F.transform(
        F.sequence(i, i + width - 1), lambda k: F.when(F.get("words", k).isin(*_PLACEHOLDERS), F.get("raw", k))), lambda v: v.isNotNull()).alias("values")))
    return words.select("id", "copy", F.explode_outer(slots).alias("slot")).select("id", "copy", "slot.at", "slot.window", "slot.values")
