"""Modified Kneser-Ney model of four characters, from counts that Spark adds up.

The longest n-grams count occurrences, shorter ones in how many different
characters they continue. Each order takes a discount from n-grams seen once,
twice, and three times or more, and gives what it took to the next shorter order.

Every n-gram is predicted as if one occurrence of it had not been counted, the
one that is scored: a text must not vouch for itself. Where that was its only
occurrence, the shorter n-gram continues in one character less, and so on down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import land

# Share of a character that the language's other texts never hold.
UNSEEN = 1 / (1 << 16)
# Discounts where a language has no n-grams of an order that occur once, twice, three or four times.
USUAL_DISCOUNTS = (0.5, 1.0, 1.5)
# Shorter n-grams always get something, or what is new after a context would be impossible.
LEAST_DISCOUNT = 0.1


def share(count: Column, total: Column, kinds: list[Column], discounts: Column, shorter: Column, less: Column) -> Column:
    """Probability of an n-gram's last character. Its context holds ``total``, in
    ``kinds`` of n-grams seen once, twice and more; ``less`` (0 or 1) are left out."""
    left = count - less
    kinds = [kind + less * ((count == k + 1).cast("int") * F.lit(int(k < 3)) - (count == k).cast("int"))
             for k, kind in enumerate(kinds, 1)]
    taken = sum((F.get(discounts, F.lit(k)) * kind for k, kind in enumerate(kinds)), F.lit(0.0))
    own = F.when(left > 0, left - F.get(discounts, (F.least(left, F.lit(3)) - 1).cast("int"))).otherwise(0.0)
    return F.when(total > less, (own + taken * shorter) / (total - less)).otherwise(shorter)


def seen(count: str, first: Column | None = None) -> list[Column]:
    """How many n-grams count one, two, and three or more."""
    first = F.lit(True) if first is None else first
    return [F.count(F.when(first & test, 1)) for test in (F.col(count) == 1, F.col(count) == 2, F.col(count) >= 3)]


def discounts(count: str, first: Column | None = None) -> Column:
    """The three discounts of an order, from how many n-grams occur once to four times."""
    first = F.lit(True) if first is None else first
    n = [F.count(F.when(first & (F.col(count) == k), 1)) for k in range(1, 5)]
    part = n[0] / (n[0] + 2 * n[1])
    found = F.array(*[F.greatest(F.lit(LEAST_DISCOUNT), k - (k + 1) * part * n[k] / n[k - 1]) for k in range(1, 4)])
    return F.when(F.least(*n) > 0, found).otherwise(F.array(*map(F.lit, USUAL_DISCOUNTS)))


def over(window, columns: list[Column], name: str) -> dict[str, Column]:
    return {f"{name}{k}": column.over(window) for k, column in enumerate(columns, 1)}


def model(grams: DataFrame) -> DataFrame:
    """``grams`` with ``share``, the probability of ``d`` after ``a``, ``b``, ``c``.

    ``grams`` holds each n-gram of a ``language`` once: its characters ``a`` to
    ``d`` and ``n``, how often it occurs. Windows hold the n-grams around two
    characters, so their size follows the alphabet and not the corpus.
    """
    def around(*columns):
        return Window.partitionBy("language", *columns)

    first = F.col("a") == F.col("first_a")
    high = land(grams.repartition("language", "b", "c")
                .withColumns({"t4": F.sum("n").over(around("b", "c", "a")), **over(around("b", "c", "a"), seen("n"), "k4"),
                              "n3": F.count("a").over(around("b", "c", "d")), "first_a": F.min("a").over(around("b", "c", "d"))})
                .withColumns({"t3": F.count("a").over(around("b", "c")), **over(around("b", "c"), seen("n3", first), "k3")}), "long")
    pairs = land(high.where(first).groupBy("language", "c", "d").agg(F.count("b").alias("n2")), "pairs")
    single = pairs.groupBy("language", "d").agg(F.count("c").alias("n1"))
    # one row per language: landed, so that Spark knows its size when it plans the joins
    usual = land(high.groupBy("language").agg(discounts("n").alias("d4"), discounts("n3", first).alias("d3"))
                 .join(pairs.groupBy("language").agg(discounts("n2").alias("d2")), "language")
                 .join(single.groupBy("language").agg(discounts("n1").alias("d1"), F.sum("n1").alias("t1"),
                                                      *[kind.alias(f"k1{k}") for k, kind in enumerate(seen("n1"), 1)]), "language"), "discounts")

    def of_order(order: int, shorter: Column, less: Column) -> Column:
        count = F.col("n" if order == 4 else f"n{order}")
        return share(count, F.col(f"t{order}"), [F.col(f"k{order}{k}") for k in (1, 2, 3)], F.col(f"d{order}"), shorter, less)

    no, one = F.lit(0), F.lit(1)
    gone = (F.col("n2") == 1).cast("int")
    short = (pairs.withColumns({"t2": F.sum("n2").over(around("c")), **over(around("c"), seen("n2"), "k2")})
             .join(single, ["language", "d"]).join(usual.drop("d3", "d4"), "language")
             .select("language", "c", "d", of_order(2, of_order(1, F.lit(UNSEEN), no), no).alias("whole"),
                     of_order(2, of_order(1, F.lit(UNSEEN), gone), one).alias("less")))
    once = F.col("n") == 1
    three = of_order(3, F.when(once & (F.col("n3") == 1), F.col("less")).otherwise(F.col("whole")), once.cast("int"))
    return (high.join(short, ["language", "c", "d"]).join(usual.select("language", "d3", "d4"), "language")
            .select(*grams.columns, of_order(4, three, one).alias("share")))
