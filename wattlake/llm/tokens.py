"""Byte-level BPE in Spark's own functions.

A text is split to pieces by the tokenizer's pattern, and each piece is merged
from bytes to tokens by a fold: as long as two neighbours together are a
token, the pair of lowest rank (the first of them, if equal) becomes one.
Frequent pieces are merged once and looked up afterwards; that saves time only,
since every other piece is merged where it stands.

Look-up tables are session variables holding an array of small maps, one for
each value of a hash, because Spark searches a map from end to end.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SLOTS = 1 << 17
_NEVER = 2**31 - 1
_HALF = 2**32
_SPACE = r"\p{IsWhite_Space}"
#: The pattern of GPT-2 style tokenizers, with white space as Unicode defines it.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + _SPACE + r"\p{L}\p{N}]+|" + _SPACE + r"+(?![^" + _SPACE + r"])|" + _SPACE + "+"
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a local ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in lines if line.strip())}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _lookup(table: Column, key: Column) -> Column:
    """The value of ``key`` in a table of hashed maps, or null."""
    return F.get(table, F.pmod(F.xxhash64(key), F.lit(_SLOTS)).cast("int"))[key]


def _set_variable(spark: SparkSession, name: str, rows: DataFrame) -> Column:
    """Keep the single value of ``rows`` in a session variable, which expressions hold as a literal."""
    kind = rows.schema[0].dataType.simpleString()
    spark.sql(f"DECLARE OR REPLACE VARIABLE {name} {kind}")
    spark.sql(f"SET VAR {name} = (SELECT * FROM {{rows}})", rows=rows)
    return F.expr(f"system.session.{name}")


class ByteBpe:
    """A byte-level BPE tokenizer over columns, from a table of token ranks.

    The ranks must hold every single byte, and ids are ranks.
    """

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.spark, self.pattern = spark, pattern
        self.name = "bpe_" + hashlib.sha1(repr(sorted(ranks.items())).encode()).hexdigest()[:16]
        slots: list[dict[bytes, int]] = [{} for _ in range(_SLOTS)]
        for piece, rank in ranks.items():
            slots[xxhash.xxh64_intdigest(piece, 42) % _SLOTS][piece] = rank
        pieces = [b""] * (max(ranks.values(), default=-1) + 1)
        for piece, rank in ranks.items():
            pieces[rank] = piece
        self.ranks = _set_variable(spark, f"{self.name}_ranks", spark.createDataFrame([(slots,)], "ranks array<map<binary,int>>"))
        self.pieces = _set_variable(spark, f"{self.name}_pieces", spark.createDataFrame([(pieces,)], "pieces array<binary>").select(F.col("pieces").cast("array<string>")))
        self.known: Column | None = None

    def split(self, text: Column) -> Column:
        """The pieces of a text that are encoded separately; none for a null text."""
        return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(self.pattern), F.lit(0))

    def merge(self, piece: Column) -> Column:
        """Token ids of one piece, by ranked merges of its bytes.

        The state is one number for each place between two parts: the rank of
        the parts' union in its upper half, the place in its lower half.  The
        smallest is the next merge; it is taken out, and its neighbours get new ranks.
        """
        piece = piece.cast("binary")

        def token(start: Column, end: Column) -> Column:
            return _let(F.substring(piece, start + 1, end - start), lambda part: _lookup(self.ranks, part))

        def place(mark: Column) -> Column:
            return mark.bitwiseAND(_HALF - 1).cast("int")

        def mark(start: Column, at: Column, end: Column) -> Column:
            return F.coalesce(token(start, end), F.lit(_NEVER)).cast("long") * _HALF + at

        def ranked(marks: Column, at: Column) -> Column:
            return mark(place(F.get(marks, at - 1)), place(F.get(marks, at)), place(F.get(marks, at + 1)))

        def without(marks: Column, best: Column) -> Column:
            last = F.size(marks) - 2

            def renew(at: Column) -> Column:
                return _let(F.array_remove(marks, best), lambda left: F.transform(left, lambda m, i: F.when(((i == at) | (i == at - 1)) & (i > 0) & (i < last), ranked(left, i)).otherwise(m)))

            return _let(F.array_position(marks, best).cast("int") - 1, renew)

        def step(marks: Column, _: Column) -> Column:
            return _let(F.array_min(marks), lambda best: F.when(best < _NEVER * _HALF, without(marks, best)).otherwise(marks))

        size = F.octet_length(piece)
        ends = F.lit(_NEVER * _HALF)
        start = F.transform(F.sequence(F.lit(0), size), lambda i: F.when((i > 0) & (i < size), mark(i - 1, i, i + 1)).otherwise(ends + i))
        tokens = F.aggregate(F.sequence(F.lit(2), size), start, step, lambda marks: F.transform(
            F.sequence(F.lit(1), F.size(marks) - 1), lambda i: token(place(F.get(marks, i - 1)), place(F.get(marks, i)))))
        whole = _lookup(self.ranks, piece)
        return F.when(whole.isNotNull(), F.array(whole)).otherwise(tokens)

    def remember(self, texts: DataFrame, text_col: str, most: int = 400_000) -> None:
        """Merge the ``most`` frequent pieces of some texts now, for :meth:`encode` to look up."""
        counted = texts.select(F.explode(self.split(F.col(text_col))).alias("piece")).groupBy("piece").count()
        frequent = counted.orderBy(F.desc("count"), "piece").limit(most).select("piece").repartition(64)
        merged = frequent.select(F.pmod(F.xxhash64(F.col("piece")), F.lit(_SLOTS)).alias("slot"), F.struct("piece", self.merge(F.col("piece")).alias("ids")).alias("entry"))
        slots = self.spark.range(_SLOTS).toDF("slot").join(merged, "slot", "left").groupBy("slot").agg(F.collect_list("entry").alias("entries"))
        rows = slots.agg(F.array_sort(F.collect_list(F.struct("slot", "entries"))).alias("slots"))
        self.known = _set_variable(self.spark, f"{self.name}_known", rows.select(F.transform("slots", lambda s: F.map_from_entries(s["entries"])).alias("known")))

    def encode(self, text: Column) -> Column:
        """Token ids of a text, without special tokens; none for a null or empty text."""
        if self.known is None:
            return F.flatten(F.transform(self.split(text), self.merge))
        return F.flatten(F.transform(self.split(text), lambda piece: F.coalesce(_lookup(self.known, piece), self.merge(piece))))

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for."""
        return F.array_join(F.transform(ids, lambda i: F.get(self.pieces, i)), "").cast("binary")


def encode_documents(docs: DataFrame, path: str | None = None, id_col: str = "doc_id", text_col: str = "text", sample_docs: int = 30_000) -> DataFrame:
    """Token ids of every document's whole text (``ids``), and the bytes they decode to (``decoded``).

    ``path`` is a ``.tiktoken`` rank file on the driver, by default the
    multilingual one in the folder that ``TOKENIZER_DIR`` names.  About
    ``sample_docs`` documents, chosen by a hash of their ids, are split first to
    find the frequent pieces.
    """
    bpe = ByteBpe(docs.sparkSession, read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    chance = min(1.0, sample_docs / max(1, docs.count()))
    bpe.remember(docs.filter(F.pmod(F.xxhash64(id_col), F.lit(1_000_003)) < int(1_000_003 * chance)), text_col)
    encoded = docs.select(F.col(id_col), bpe.encode(F.col(text_col)).alias("ids"))
    return encoded.select(id_col, "ids", bpe.decode(F.col("ids")).alias("decoded"))
